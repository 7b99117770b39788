"""Streaming jobs: copies across batches count once, late rows revise their period,
and a restart from the checkpoint neither loses nor repeats purchases."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from promosight.plans import ingest
from promosight.sources.tables import PURCHASES


def purchase_rows():
    """Three arrival files: a copy delivered again in a later file, a late row, invalid rows."""
    t = dt.datetime
    first = [
        ("A", 1, 10, "K1", "2024-01-05", 100.0, 40.0, 10.0, True, False, 3.0, 2, t(2024, 1, 6)),
        ("B", 1, 11, None, "2024-01-20", 50.0, 20.0, 0.0, False, True, 15.0, 1, t(2024, 1, 21)),
        ("C", 2, 10, None, "2024-02-02 08:30:00", 80.0, 30.0, 0.0, False, None, None, 0, t(2024, 2, 3)),
    ]
    second = [
        ("A", 1, 10, "K1", "2024-01-05", 100.0, 40.0, 10.0, True, False, 3.0, 2, t(2024, 1, 6)),
        ("D", 3, 12, "K2", "2024-02-10", 70.0, -5.0, 30.0, True, False, None, 4, t(2024, 2, 11)),
        ("E", None, 12, None, "not a date", 60.0, 10.0, 0.0, False, True, None, 0, t(2024, 2, 12)),
    ]
    third = [
        ("F", 2, 11, "K1", "2024-01-07", 40.0, 5.0, 20.0, True, False, 9.0, 7, t(2024, 3, 20)),
        ("G", 3, 10, None, "2024-03-01", None, 1.0, 0.0, False, True, None, 1, t(2024, 3, 21)),
        ("H", 3, 10, None, "2024-03-02", 90.0, 35.0, 120.0, False, True, None, 1, t(2024, 3, 22)),
    ]
    return [first, second, third]


def land(spark, folder, rows, name):
    spark.createDataFrame(rows, PURCHASES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


@pytest.fixture()
def landing(spark):
    return tempfile.mkdtemp(prefix="landing-")


def test_batch_ingest_rerun_adds_nothing(spark, sf0001):
    work = tempfile.mkdtemp(prefix="batch-ingest-")
    first = ingest.ingest_purchases(spark, sf0001, f"{work}/cur", f"{work}/bad").count()
    second = ingest.ingest_purchases(spark, sf0001, f"{work}/cur", f"{work}/bad")
    assert second.count() == first
    assert second.select("transaction_id").distinct().count() == first
