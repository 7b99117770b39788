"""Readers bind columns by name: shuffled and extra columns are fine, a missing one fails."""

from __future__ import annotations

import tempfile

import pytest

from promosight.plans import ingest
from promosight.sources import read_table
from promosight.sources.tables import MissingColumnError


def test_csv_round_trip_with_shuffled_columns(spark, sf0001):
    purchases = read_table(spark, sf0001, "purchases")
    folder = tempfile.mkdtemp(prefix="csv-")
    cols = list(reversed(purchases.columns)) + ["extra_note"]
    from pyspark.sql import functions as F
    (purchases.withColumn("extra_note", F.lit("x")).select(*cols)
     .write.option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(f"{folder}/purchases.csv"))
    back = read_table(spark, folder, "purchases", fmt="csv")
    assert back.columns == purchases.columns
    assert back.dtypes == purchases.dtypes
    assert back.exceptAll(purchases).count() == 0 and purchases.exceptAll(back).count() == 0


def test_missing_required_column_fails(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="missing-")
    read_table(spark, sf0001, "customers").drop("segment").write.parquet(f"{folder}/customers.parquet")
    with pytest.raises(MissingColumnError, match="segment"):
        read_table(spark, folder, "customers")


def test_load_counts_add_up(spark, sf0001):
    rows = {r.table_name: r for r in ingest.load_promo_tables(spark, sf0001, tempfile.mkdtemp(prefix="load-"))
            .collect()}
    assert set(rows) == {"purchases", "customers", "products", "campaigns"}
    for r in rows.values():
        assert r.rows_read == r.rows_written + r.rows_quarantined + r.copies_dropped
    assert rows["purchases"].copies_dropped > 0
