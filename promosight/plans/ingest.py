"""Batch loading jobs: curated tables with quarantine, the enriched purchase table, and
the end-to-end run that chains every job for one data folder and resumes after a stop."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promosight.operators import overview
from promosight.operators.curation import (
    PURCHASE_COLUMNS,
    curate_purchases,
    split_valid_dimension,
    with_calendar,
)
from promosight.operators.fatigue import campaign_fatigue_report
from promosight.operators.features import customer_features
from promosight.operators.star import MASTER_COLUMNS, build_master
from promosight.session import join_path, table_exists, work_path
from promosight.sources import check_columns, read_checked, read_table
from promosight.sources.tables import read_csv

DIMENSION_KEYS = {"customers": "customer_id", "products": "product_id", "campaigns": "campaign_id"}


def write_by(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write one folder per value of ``column``, with few files each.

    Rows are first brought together by that column; adaptive execution cuts
    large values into several tasks. ``overwrite`` replaces the whole table.
    """
    (df.hint("rebalance", F.col(column)).write.mode(mode).option("partitionOverwriteMode", "static")
     .partitionBy(column).parquet(path))


def load_promo_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the four raw tables by column name, validate them and write curated copies.

    ``fmt`` is the format of the raw files, such as ``parquet``, ``json`` or ``csv`` (see :func:`load_csv_folder`).
    Returns one row per table with rows read, written, quarantined and dropped as copies.
    """
    if fmt == "csv":
        return load_csv_folder(spark, data_dir, output_dir)
    return _load({table: read_checked(spark, data_dir, table, fmt) for table in ("purchases", *DIMENSION_KEYS)}, output_dir)


def load_csv_folder(spark: SparkSession, csv_dir: str, output_dir: str | None = None, files: dict[str, str] | None = None) -> DataFrame:
    """Load the four retail tables from headed CSV files, with the results of :func:`load_promo_tables`.

    ``files`` names a table's file or folder of files where it is not ``<table>.csv``, such as
    ``{"purchases": "transactions.csv"}``. Columns are found by their header names, in any order. A row with
    a value that does not have its column's type goes to quarantine, which keeps the value's text. Every
    file is parsed once, into a typed table below the checkpoint folder.
    """
    staged = work_path(spark, "from_csv", fresh=True)
    texts = {table: check_columns(read_csv(spark, join_path(csv_dir, (files or {}).get(table, f"{table}.csv"))), table)
             for table in ("purchases", *DIMENSION_KEYS)}
    for table, rows in texts.items():
        rows.write.parquet(f"{staged}/{table}")
    return _load({table: spark.read.schema(rows.schema).parquet(f"{staged}/{table}") for table, rows in texts.items()}, output_dir)


def _load(tables: dict[str, DataFrame], output_dir: str | None) -> DataFrame:
    """Write curated and quarantined rows of checked tables below ``output_dir`` and count them."""
    spark = tables["purchases"].sparkSession
    out = output_dir or work_path(spark, "curated", fresh=True)
    stats = []
    valid, bad = curate_purchases(tables["purchases"])
    write_by(valid, "month", join_path(out, "purchases"))
    bad.write.mode("overwrite").parquet(join_path(out, "quarantine", "purchases"))
    read = tables["purchases"].count()
    written = spark.read.parquet(join_path(out, "purchases")).count()
    quarantined = spark.read.parquet(join_path(out, "quarantine", "purchases")).count()
    stats.append(("purchases", read, written, quarantined, read - written - quarantined))
    for table, key in DIMENSION_KEYS.items():
        good, bad = split_valid_dimension(tables[table], key)
        good.write.mode("overwrite").parquet(join_path(out, table))
        bad.write.mode("overwrite").parquet(join_path(out, "quarantine", table))
        n_good = spark.read.parquet(join_path(out, table)).count()
        n_bad = spark.read.parquet(join_path(out, "quarantine", table)).count()
        stats.append((table, n_good + n_bad, n_good, n_bad, 0))
    return spark.createDataFrame(stats, "table_name string, rows_read bigint, rows_written bigint, "
                                        "rows_quarantined bigint, copies_dropped bigint")


def loaded_purchases(spark: SparkSession, curated_path: str, months: list[str]) -> DataFrame:
    """Month and id of the purchases that a curated table holds for some months."""
    return spark.read.parquet(curated_path).where(F.col("month").isin(months)).select("month", "transaction_id")


def ingest_purchases(spark: SparkSession, data_dir: str, curated_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Append new valid distinct purchases to a curated table partitioned by month.

    Purchases already in the curated table (from an earlier or interrupted
    run) are left out with an anti-join on ``(month, transaction_id)``. Only the
    months that the input falls in are read for it. Rerunning over input that
    was partly loaded adds nothing twice.
    """
    base = work_path(spark, "ingest", fresh=True) if curated_path is None else None
    curated_path = curated_path or f"{base}/curated"
    quarantine_path = quarantine_path or (f"{base}/quarantine" if base else curated_path.rstrip("/") + "_quarantine")
    valid, bad = curate_purchases(read_checked(spark, data_dir, "purchases"))
    if table_exists(spark, curated_path):
        months = [row.month for row in with_calendar(read_checked(spark, data_dir, "purchases"))
                  .select("month").distinct().collect()]
        known = loaded_purchases(spark, curated_path, [m for m in months if m])
        valid = valid.join(known, ["month", "transaction_id"], "left_anti")
    if table_exists(spark, quarantine_path):
        bad = bad.join(spark.read.parquet(quarantine_path).select("transaction_id"), "transaction_id", "left_anti")
    write_by(valid, "month", curated_path, "append")
    bad.write.mode("append").parquet(quarantine_path)
    return spark.read.parquet(curated_path).select(*PURCHASE_COLUMNS)


def build_master_purchases(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the enriched purchase table partitioned by year and return it."""
    path = output_path or work_path(spark, "master", fresh=True)
    master = build_master(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "customers"),
                          read_table(spark, data_dir, "products"), read_table(spark, data_dir, "campaigns"))
    write_by(master, "year", path)
    return spark.read.parquet(path).select(*MASTER_COLUMNS)


def promo_analytics_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run loading, enrichment, features, overview, fatigue and scoring in order for one folder.

    Every step writes its table below ``output_dir`` once, and then a one-row
    table below ``done`` that says so. A step with that row is skipped and one
    that stopped half-way runs again, so a rerun resumes where the last run
    ended. The raw purchases are read by the first two steps alone; the others use the enriched table, which holds each
    purchase once, and the written customer features. Scoring loads the model that the training step saved. Returns one
    row per step with its status, rows and seconds.
    """
    from promosight.plans import scoring

    out = output_dir or work_path(spark, "run", fresh=True)

    def written(name: str) -> DataFrame:
        return spark.read.parquet(join_path(out, name))

    def saved(name: str, result: DataFrame) -> DataFrame:
        result.write.mode("overwrite").parquet(join_path(out, name))
        return written(name)

    steps = [
        ("curated_tables", lambda: saved("load_counts", load_promo_tables(spark, data_dir, join_path(out, "curated")))),
        ("master_purchases", lambda: build_master_purchases(spark, data_dir, join_path(out, "master"))),
        ("customer_features", lambda: saved("customer_features", customer_features(
            written("master"), read_table(spark, data_dir, "customers"), deduplicate=False))),
        ("revenue_kpis", lambda: saved("revenue_kpis", overview.revenue_kpis(written("master")))),
        ("monthly_revenue_split", lambda: saved("monthly_revenue_split", overview.monthly_revenue_split(written("master")))),
        ("fatigue_profile", lambda: saved("fatigue_profile", campaign_fatigue_report(written("master"), read_table(spark, data_dir, "campaigns")))),
        ("model_metrics", lambda: scoring.train_affinity_model(spark, data_dir, join_path(out, "model"), written("customer_features"))),
        ("scored_customers", lambda: scoring.score_customers(spark, data_dir, join_path(out, "scored_customers"),
                                                             join_path(out, "model"), written("customer_features"))),
    ]
    log = []
    for name, run in steps:
        marker = join_path(out, "done", name)
        if table_exists(spark, marker):
            log.append((name, "skipped", spark.read.parquet(marker).first().rows, 0.0))
            continue
        start = time.time()
        rows = run().count()
        spark.createDataFrame([(rows,)], "rows bigint").coalesce(1).write.mode("overwrite").parquet(marker)
        log.append((name, "done", rows, round(time.time() - start, 3)))
    return spark.createDataFrame(log, "step string, status string, rows bigint, seconds double").withColumn(
        "output_dir", F.lit(out))
