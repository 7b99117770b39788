"""Jobs that apply the corpus operators to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads whole tables and returns one row per
document, page, vector or finding. Vocabulary files are looked up in the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promosight.llm import (
    benchmark_leaks,
    near_vectors,
    packing,
    page_archive,
    ranked_search,
    repeated_lines,
    repeated_passages,
    similar_texts,
    token_counts,
    token_files,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens laid into training sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), vocabulary())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 four-word shingles or more."""
    return similar_texts.similar_groups(table(spark, data_dir, "documents"), size=4, percent=85)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those in 35-word passages that occur elsewhere, and a digest of the rest."""
    kept = repeated_passages.remove_repeated(table(spark, data_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document has."""
    return repeated_lines.remove_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document contains, in their own words or slightly edited."""
    return benchmark_leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with one label and a cosine of 0.98 or more."""
    return near_vectors.link_vectors(table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as found in a web archive that was written from the pages and read again."""
    return page_archive.archive_pages(table(spark, data_dir, "pages"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by the words they share."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=50)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files that were written from the documents and read again."""
    path = token_files.write_token_files(table(spark, data_dir, "documents"), vocabulary())
    return token_files.read_token_files(spark, path).withColumnRenamed("id", "doc_id")
