"""Token files: every text's token ids in flat arrays that can be memory-mapped.

A folder of token files holds its documents in the order of their ids, spread
over parts. Each part has three flat little-endian files: ``tokens`` (unsigned 16-bit
ids, or 32-bit ones for vocabularies that need them), ``offsets`` (unsigned 64-bit:
where each document starts in the part, and the part's end) and ``documents``
(64-bit document ids). The Parquet table ``parts`` lists them with the number of
tokens before each part, a running sum over the parts before it.

A part's files carry a name of their own for every attempt to write them, and only
those of the attempt that succeeded are listed. A lost executor thus leaves at most
files that nobody reads.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promosight.llm.token_counts import PieceMemory, load_rules, text_slices
from promosight.session import join_path, work_path

#: Stands for a null document id in the files.
NO_ID = np.iinfo(np.int64).min
#: Documents that one task reads back at a time, and tokens that it holds at once.
DOCUMENTS_PER_READ, TOKENS_PER_READ = 100_000, 1 << 20


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address that all workers reach, and the path on it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class TokenPart:
    """One part of the token files; the tokens of document ``i`` are ``part[i]``.

    On a local or mounted folder the files are memory-mapped, so that only what
    is looked at is read.
    """

    def __init__(self, folder: str, name: str, width: int):
        self.system, self.base = _located(join_path(folder, name))
        self.kind = np.dtype(f"<u{width}")
        self.ids, self.offsets = self._array("documents", "<i8"), self._array("offsets", "<u8").astype(np.int64)
        self.tokens = self._open("tokens")

    def _open(self, what: str) -> pa.NativeFile:
        path = f"{self.base}.{what}"
        return pa.memory_map(path) if isinstance(self.system, fs.LocalFileSystem) else self.system.open_input_file(path)

    def _array(self, what: str, kind: str) -> np.ndarray:
        with self._open(what) as file:
            return np.frombuffer(file.read_buffer(), dtype=kind)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` to ``stop`` of the part."""
        self.tokens.seek(start * self.kind.itemsize)
        return np.frombuffer(self.tokens.read_buffer((stop - start) * self.kind.itemsize), dtype=self.kind)

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.read(self.offsets[i], self.offsets[i + 1])


def write_token_files(documents: DataFrame, vocabulary: str, path: str | None = None, end_id: int = 2,
                      id_column: str = "doc_id") -> str:
    """Write the tokens of every row's whole ``text``, each followed by ``end_id``, and return the folder.

    ``id_column`` must hold whole numbers; null ids come first. A null or empty text is ``end_id``
    alone. Rows with the same id all are written, in the order of their texts. Other
    columns are left out. Without ``path`` the files go to a new folder below the
    shared checkpoint folder. An empty table gives a folder without parts.
    """
    path = path or work_path(documents.sparkSession, "tokens", fresh=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, merger = load_rules(vocabulary)
        memory = PieceMemory(split, merger.ids)
        kind = np.dtype("<u2" if max(merger.width - 1, end_id, *merger.special.values(), 0) < 1 << 16 else "<u4")
        end = np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId()
        name, offsets, ids = f"{number:06d}-{uuid.uuid4().hex[:12]}", [0], []
        system, base = _located(join_path(path, name))
        system.create_dir(base.rsplit("/", 1)[0])
        with system.open_output_stream(f"{base}.tokens") as file:
            for batch in batches:
                ids.append(batch.column(0).fill_null(NO_ID).to_numpy())
                for _, texts in text_slices(batch.column(1)):
                    for pieces in memory.of_texts(texts):
                        tokens = np.frombuffer(b"".join(pieces) + end, "<u4")
                        offsets.append(offsets[-1] + len(tokens))
                        file.write(tokens.astype(kind))
        for what, values in (("offsets", np.array(offsets, "<u8")), ("documents", np.concatenate([*ids, np.empty(0, "<i8")]).astype("<i8"))):
            with system.open_output_stream(f"{base}.{what}") as file:
                file.write(values)
        if len(offsets) > 1:
            yield pa.RecordBatch.from_pylist([{"part": number, "name": name, "width": kind.itemsize, "documents": len(offsets) - 1,
                                               "tokens": offsets[-1]}])

    ordered = documents.select(F.col(id_column).cast("long").alias("id"), "text").repartitionByRange("id").sortWithinPartitions("id", "text")
    written = join_path(path, "written")
    ordered.mapInArrow(write, "part long, name string, width long, documents long, tokens long").write.parquet(written)
    parts = documents.sparkSession.read.parquet(written)
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts.withColumn("first_token", before).coalesce(1).write.parquet(join_path(path, "parts"))
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in a folder of token files.

    ``start`` counts the tokens of all documents before it. The checksum is that of
    the ids as little-endian 32-bit numbers, whatever their width in the files.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = TokenPart(path, row["name"], row["width"])
                first, stop = row["from"], min(row["from"] + DOCUMENTS_PER_READ, len(part))
                sums = []
                for i in range(first, stop):
                    crc = 0
                    for at in range(part.offsets[i], part.offsets[i + 1], TOKENS_PER_READ):
                        crc = zlib.crc32(part.read(at, min(at + TOKENS_PER_READ, part.offsets[i + 1])).astype("<u4"), crc)
                    sums.append(crc)
                ids, offsets = part.ids[first:stop], part.offsets[first:stop + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(offsets[:-1] + row["first_token"]), pa.array(np.diff(offsets)),
                     pa.array(sums, pa.int64())], names=["id", "start", "n_tokens", "ids_crc32"])

    parts = spark.read.parquet(join_path(path, "parts"))
    blocks = F.explode(F.sequence(F.lit(0), F.col("documents") - 1, F.lit(DOCUMENTS_PER_READ))).alias("from")
    return (parts.select("name", "width", "first_token", blocks).repartition(spark.sparkContext.defaultParallelism)
            .mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long"))
