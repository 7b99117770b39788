"""Exact search for near-duplicate vectors: a metric range join within labels.

A cosine of at least ``c`` is a distance of at most sqrt(2 - 2c) between unit
vectors. Vectors are ordered by label and nearest pivot and packed into blocks, each
with the range of its distances to every pivot. By the triangle inequality two
blocks can hold a linked pair only if these ranges lie within that distance.
Blocks are paired by a cartesian product that reads the stored blocks again instead of copying
them, so that disk grows with the vectors and not with the pairs. Each pair of blocks
returns link counts and a spanning forest instead of all links.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promosight.llm.shared import connected_components
from promosight.llm.similar_texts import spanning_forest
from promosight.session import materialize

#: Vectors of a block; two blocks are compared at a time.
BLOCK = 2000
#: Blocks that a task holds while it reads the others.
HELD = 100


def unit(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=-1, keepdims=True)


def distances(values: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of the unit vectors of ``values`` to each pivot."""
    return np.sqrt(np.maximum(2 - 2 * unit(values.astype(float)) @ pivots.T, 0))


def link_vectors(vectors: DataFrame, cosine: float = 0.98, pivots: int = 8, id_column: str = "vec_id") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``, in double precision.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id that links lead to) and ``kept``
    (whether that is the row's own id). Only vectors of equal length are compared.
    Vectors that are null, zero or hold null or non-finite values, and those without
    label or id, link with nothing. Rows that repeat an id count as one vector.
    """
    good = vectors.where(F.col(id_column).isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
    # Single precision is kept as it is stored; sums and cosines are taken in double precision.
    kept = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    good = good.select(F.col(id_column).alias("id"), "label", F.col("embedding").cast(kept).alias("v"), F.size("embedding").alias("width"))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    good = good.where((square > 0) & (square < float("inf")))
    nth = F.row_number().over(Window.partitionBy("width").orderBy(F.xxhash64("id"), "id"))
    chosen = defaultdict(list)
    for width, v in good.withColumn("nth", nth).where(F.col("nth") <= pivots).select("width", "v").collect():
        chosen[width].append(v)
    if not chosen:
        return vectors.select(id_column, F.lit(0).cast("long").alias("n_links"), F.col(id_column).alias("component_id"),
                              F.col(id_column).isNotNull().alias("kept"))
    once = good.groupBy("id").agg(F.min(F.struct("label", "v", "width")).alias("x")).select("id", "x.*")
    blocks = _blocks(once, {width: unit(np.array(own, dtype=float)) for width, own in chosen.items()})
    parts = max(ceil(2 * sqrt(vectors.sparkSession.sparkContext.defaultParallelism)), ceil(vectors.count() / BLOCK / HELD))
    links = materialize(_block_links(materialize(blocks.repartition(parts)).coalesce(parts), cosine))
    counts = links.where("n > 0").groupBy("a").agg(F.sum("n").alias("n_links"))
    groups = connected_components(links.where("b is not null").select("a", "b"))
    found = vectors.select(id_column).join(counts.withColumnRenamed("a", id_column), id_column, "left").join(
        groups.withColumnRenamed("node", id_column), id_column, "left")
    component = F.coalesce("component", id_column)
    return found.select(id_column, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        F.coalesce(component == F.col(id_column), F.lit(False)).alias("kept"))


def _blocks(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Rows of up to ``BLOCK`` vectors of one width, with their first and last label and the nearest and farthest distance to each pivot."""
    def runs(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
        widths = batch["width"].to_numpy()
        starts = np.flatnonzero(np.append(True, widths[1:] != widths[:-1])) if len(widths) else []
        for start, stop in zip(starts, [*starts[1:], len(widths)], strict=True):
            own = batch.slice(start, stop - start)
            yield int(widths[start]), own, own["v"].flatten().to_numpy().reshape(len(own), -1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [distances(values, pivots[width]).argmin(axis=1) for width, _, values in runs(batch)]
            yield batch.append_column("cell", pa.array(np.concatenate([np.empty(0, int), *cells]).astype(np.int32)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for width, own, values in runs(batch):
                for at in range(0, len(own), BLOCK):
                    some, labels = values[at:at + BLOCK], own["label"].slice(at, BLOCK)
                    apart, block = distances(some, pivots[width]), block + 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), pa.array([width], pa.int32()), labels.slice(0, 1), labels.slice(len(labels) - 1),
                         pa.ListArray.from_arrays([0, len(labels)], labels), pa.array([apart.min(axis=0)]), pa.array([apart.max(axis=0)]),
                         pa.array([own["id"].slice(at, BLOCK).to_numpy().tobytes()]), pa.array([some.tobytes()])],
                        names=["block", "width", "first", "last", "labels", "nearest", "farthest", "ids", "v"])

    label, values = (vectors.schema[c].dataType.simpleString() for c in ("label", "v"))
    order = ("width", "label", "cell", "id")
    placed = vectors.select(F.col("id").cast("long"), "label", "v", "width").mapInArrow(place, f"id long, label {label}, v {values}, width int, cell int")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, f"block long, width int, first {label}, last {label}, labels array<{label}>, nearest array<double>, farthest array<double>, "
              "ids binary, v binary").withColumn("single", F.lit(values == "array<float>"))


def _block_links(blocks: DataFrame, cosine: float) -> DataFrame:
    """Rows with a vector ``a`` and either its number of links ``n`` in a pair of blocks or a linked vector ``b``."""
    reach = sqrt(max(2 - 2 * cosine, 0)) + 1e-6
    others = blocks.select(*(F.col(c).alias(f"other_{c}") for c in blocks.columns))

    def within(low: str, high: str):
        return F.forall(F.zip_with(low, high, lambda x, y: x - y <= reach), lambda near: near)

    pairs = blocks.hint("shuffle_replicate_nl").join(
        others, (F.col("block") <= F.col("other_block")) & (F.col("width") == F.col("other_width"))
        & (F.col("first") <= F.col("other_last")) & (F.col("other_first") <= F.col("last"))
        & within("nearest", "other_farthest") & within("other_nearest", "farthest"))

    def side(batch: pa.RecordBatch, row: int, prefix: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.frombuffer(batch[f"{prefix}ids"][row].as_buffer(), np.int64)
        values = np.frombuffer(batch[f"{prefix}v"][row].as_buffer(), np.float32 if batch["single"][row].as_py() else np.float64)
        return ids, batch[f"{prefix}labels"][row].values.to_numpy(zero_copy_only=False), values.reshape(len(ids), -1).astype(float)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                (a, label, v), (b, other_label, w) = side(batch, row, ""), side(batch, row, "other_")
                # Single precision finds the rows that may have links; its rounding stays below the slack.
                slack = 1e-7 * (v.shape[1] + 100)
                near = unit(v).astype(np.float32) @ unit(w).astype(np.float32).T >= cosine - slack
                i, j = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                norms, other_norms = np.linalg.norm(v[i], axis=1), np.linalg.norm(w[j], axis=1)
                linked = ((v[i] @ w[j].T >= cosine * norms[:, None] * other_norms) & (label[i][:, None] == other_label[j])
                          & (a[i][:, None] != b[j]))
                if linked.any():
                    yield _found(a[i], b[j], linked, batch["block"][row] == batch["other_block"][row])

    return pairs.select("block", "other_block", "single", "ids", "labels", "v", "other_ids", "other_labels", "other_v").mapInArrow(
        compare, "a long, n long, b long")


def _found(a: np.ndarray, b: np.ndarray, linked: np.ndarray, same: bool) -> pa.RecordBatch:
    """Link counts and a spanning forest of the links between two blocks, or within one."""
    ids, counts = (a, linked.sum(axis=1)) if same else (np.append(a, b), np.append(linked.sum(axis=1), linked.sum(axis=0)))
    if not same:
        both = np.zeros((len(ids), len(ids)), dtype=bool)
        both[:len(a), len(a):], both[len(a):, :len(a)] = linked, linked.T
        linked = both
    some, forest = np.flatnonzero(counts), np.array(spanning_forest(linked), dtype=np.int64).reshape(-1, 2)
    absent = np.arange(len(some) + len(forest)) < len(some)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(ids[some], ids[forest[:, 0]])), pa.array(np.append(counts[some], np.zeros(len(forest), np.int64))),
         pa.array(np.append(ids[some], ids[forest[:, 1]]), mask=absent)], names=["a", "n", "b"])
