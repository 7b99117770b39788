"""Ranked search: the best-matching documents for each of a set of query texts.

A term weighs more the fewer documents hold it, and counts for less in long
documents. All weights are whole numbers, so that scores do not depend on the order of
adding. Documents are read once, into vectors of the terms that the queries use.
Scores then come from dense matrix products: the weights of a tile of queries over
their own small vocabulary, times what each term counts for in a tile of documents.
Products run in float64 over so many terms at a time that no partial sum reaches
2**53, which keeps them exact, and are added up as 64-bit integers.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promosight.session import work_path

#: Letters and digits stay, A-Z as a-z, with every byte beyond ASCII; all else parts terms.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: No term counts for more than this in a document.
MAX_IMPACT = 1_000_000


@dataclass(frozen=True)
class Tiles:
    """Sizes that bound memory and leave results as they are.

    ``terms`` of the queries are looked for in one pass over the documents, and
    ``queries``, ``columns`` of their vocabulary and ``documents`` meet in one product.
    """

    terms: int = 1_000_000
    queries: int = 32
    columns: int = 4096
    documents: int = 512


def split_terms(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a text, in pieces of about ``size`` bytes."""
    text, at = text.translate(_FOLDED), 0
    while at < len(text):
        stop = text.find(b" ", at + size)
        stop = len(text) if stop < 0 else stop
        yield text[at:stop].split()
        at = stop


def term_vectors(documents: DataFrame, terms: dict[bytes, int], id_column: str = "doc_id") -> DataFrame:
    """``id``, ``length`` (all terms with repeats) and the numbers and counts of those in ``terms``, per document.

    Documents without terms are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, owner = [], [], []
            for row, text in enumerate(batch.column(1)):
                length = 0
                for words in split_terms(text.as_py() or b""):
                    length += len(words)
                    known = np.array([i for i in map(terms.get, words) if i is not None], dtype=np.int64)
                    found.append(known)
                    owner.append(np.full(len(known), row))
                lengths.append(length)
            key = np.concatenate([*owner, np.empty(0, np.int64)]) * len(terms) + np.concatenate([*found, np.empty(0, np.int64)])
            key, counts = np.unique(key, return_counts=True)
            rows, numbers = np.divmod(key, max(len(terms), 1))
            offsets = pa.array(np.searchsorted(rows, np.arange(len(lengths) + 1)), pa.int32())
            full = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(numbers, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], names=["id", "length", "terms", "counts"])
            yield full.filter(pa.array(np.array(lengths) > 0))

    return documents.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("binary")).mapInArrow(
        count, "id long, length long, terms array<int>, counts array<int>")


def _query_blocks(queries: DataFrame, id_column: str, limit: int) -> Iterator[dict[object, set[bytes]]]:
    """The terms of each query id, in blocks of about ``limit`` terms; rows with one id are one query."""
    block, held = {}, 0
    for own, text in queries.select(id_column, F.col("text").cast("binary")).orderBy(id_column).toLocalIterator():
        if held >= limit and own not in block:
            yield block
            block, held = {}, 0
        terms = block.setdefault(own, set())
        held -= len(terms)
        for words in split_terms(text or b""):
            terms.update(words)
        held += len(terms)
    if block:
        yield block


@dataclass
class QueryTile:
    """Weights of some queries (rows) for the terms that they use (columns).

    ``column`` gives the column of each of the corpus-wide term numbers, or -1.
    """

    first: int
    weights: np.ndarray
    column: np.ndarray


def _tiles(queries: list[np.ndarray], weight: np.ndarray, sizes: Tiles) -> list[QueryTile]:
    """Cut the queries, given as term numbers, into tiles whose products stay exact."""
    columns = min(sizes.columns, max(1, (2 ** 53 - 1) // (MAX_IMPACT * max(int(weight.max(initial=1)), 1))))
    out = []
    for first in range(0, len(queries), sizes.queries):
        own = queries[first:first + sizes.queries]
        used = np.unique(np.concatenate(own))
        for at in range(0, len(used), columns):
            part = used[at:at + columns]
            column = np.full(len(weight), -1, dtype=np.int32)
            column[part] = np.arange(len(part))
            weights = np.zeros((len(own), len(part)))
            for row, terms in enumerate(own):
                held = terms[column[terms] >= 0]
                weights[row, column[held]] = weight[held]
            out.append(QueryTile(first, weights, column))
    return out


@dataclass
class BestDocuments:
    """The ``k`` highest scores above 0 of each query so far; of equal scores those with the lower document ids."""

    k: int
    queries: int

    def __post_init__(self):
        self.query = self.score = self.document = np.empty(0, np.int64)
        self.least = np.ones(self.queries, np.int64)

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        """Take in the scores of all queries (rows) for some documents. A score equal to a query's lowest may win by its id."""
        query, at = np.nonzero(scores >= self.least[:, None])
        if not len(query):
            return
        query, score = np.concatenate([self.query, query]), np.concatenate([self.score, scores[query, at]])
        document = np.concatenate([self.document, documents[at]])
        order = np.lexsort((document, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[place < self.k]
        self.query, self.score, self.document = query[place < self.k], score[order], document[order]
        last = place[place < self.k] == self.k - 1
        self.least[self.query[last]] = self.score[last]


def _search_block(vectors: DataFrame, ids: list, queries: list[np.ndarray], n_terms: int, k: int, sizes: Tiles, id_type) -> DataFrame:
    """The best documents of some queries, given as arrays of term numbers."""
    n, total = vectors.agg(F.count("*"), F.sum("length")).first()
    held = np.zeros(n_terms, dtype=np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)
    shared = vectors.sparkSession.sparkContext.broadcast(_tiles(queries, weight, sizes))
    n_queries = len(queries)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(k, n_queries)
        for batch in batches:
            for at in range(0, batch.num_rows, sizes.documents):
                part = batch.slice(at, sizes.documents)
                lengths = part.column(1).to_numpy()
                tf, terms = part.column(3).flatten().to_numpy().astype(np.int64), part.column(2).flatten().to_numpy()
                row = np.repeat(np.arange(part.num_rows), np.diff(part.column(2).offsets.to_numpy()))
                size = 50 + 50 * lengths * n // total
                impact = 1_000_000_000 * tf // (1000 * tf + 20 * size[row])
                scores = np.zeros((n_queries, part.num_rows), dtype=np.int64)
                for tile in shared.value:
                    column = tile.column[terms]
                    known = column >= 0
                    dense = np.zeros((tile.weights.shape[1], part.num_rows))
                    dense[column[known], row[known]] = impact[known]
                    scores[tile.first:tile.first + len(tile.weights)] += (tile.weights @ dense).astype(np.int64)
                best.add(scores, part.column(0).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(best.query), pa.array(best.document), pa.array(best.score)],
                                         names=["query", "doc_id", "score"])

    found = vectors.where("id is not null").mapInArrow(score, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = vectors.sparkSession.createDataFrame(list(enumerate(ids)), f"query long, item_id {id_type}")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, queries: DataFrame, k: int = 50, sizes: Tiles = Tiles(), id_column: str = "doc_id",
           query_id: str = "item_id") -> DataFrame:
    """The ``k`` best documents for each query text: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Equal scores are ranked by ascending document id, and only scores above 0 are
    listed. Queries and documents have a ``text``; document ids are whole numbers. Rows with the
    same query id, null included, are one query with the terms of all. A text that is null or has no terms
    matches nothing. Documents with a null id count for the weights but are not
    listed; rows with the same document id are ranked each on its own. Other columns are ignored.
    """
    spark, id_type = documents.sparkSession, queries.schema[query_id].dataType.simpleString()
    results = []
    for block in _query_blocks(queries, query_id, sizes.terms):
        numbers = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
        if numbers:
            path = work_path(spark, "term_vectors", fresh=True)
            term_vectors(documents, numbers, id_column).write.parquet(path)
            own = [np.array(sorted(numbers[t] for t in terms), dtype=np.int64) for terms in block.values()]
            results.append(_search_block(spark.read.parquet(path), list(block), own, len(numbers), k, sizes, id_type))
    if not results:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return functools.reduce(DataFrame.union, results)
