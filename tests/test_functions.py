"""Shared column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from promosight.functions import (
    CITY_TIERS,
    canonical,
    clip_unit,
    code_of,
    purchase_date,
    ratio,
    round_half_even,
)


def test_round_half_even_breaks_ties_to_even(spark):
    rows = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,), (0.125,), (0.375,), (2.675,)], "x double")
    out = rows.select(round_half_even("x", 0).alias("r0"), round_half_even("x", 2).alias("r2")).collect()
    assert [r.r0 for r in out] == [0.0, 2.0, 2.0, -0.0, 0.0, 0.0, 3.0]
    # 0.125 and 0.375 are exact binary ties. 2.675 is stored just below its decimal tie, but
    # 2.675 * 100 rounds to exactly 267.5, so scaling first (as NumPy and pandas do) gives 2.68.
    assert [r.r2 for r in out][4:] == [0.12, 0.38, 2.68]


def test_purchase_date_forms(spark):
    texts = [("2024-02-29",), ("2024-03-01 10:11:12",), ("2023-02-29",), ("2024-1-5",), ("junk",), (None,)]
    got = [r.d for r in spark.createDataFrame(texts, "t string").select(purchase_date("t").alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 3, 1), None, None, None, None]


def test_canonical_text_and_codes(spark):
    rows = spark.createDataFrame([(" tier 2",), ("TIER 3  ",), ("Tier 1",), ("Tier 4",), (None,), ("Tier  1",)],
                                 "t string")
    out = rows.select(canonical("t", CITY_TIERS).alias("c")).withColumn("k", code_of("c", CITY_TIERS)).collect()
    assert [r.c for r in out] == ["Tier 2", "Tier 3", "Tier 1", None, None, None]
    assert [r.k for r in out] == [2, 3, 1, None, None, None]


def test_clip_and_ratio_keep_nulls(spark):
    rows = spark.createDataFrame([(-0.5, 1.0), (0.4, 0.0), (1.7, None), (None, 2.0)], "a double, b double")
    out = rows.select(clip_unit("a").alias("c"), ratio("a", "b").alias("r")).collect()
    assert [r.c for r in out] == [0.0, 0.4, 1.0, None]
    assert [r.r for r in out] == [-0.5, None, None, None]
    assert spark.range(1).select(F.least(F.greatest(F.lit(None).cast("double"), F.lit(0.0)), F.lit(1.0))).first()[0] == 0.0
