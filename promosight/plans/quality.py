"""Data-quality jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promosight.operators import quality as qa
from promosight.sources import load_tables, read_table


def purchase_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return qa.purchase_quality_report(t["purchases"], t["customers"], t["products"], t["campaigns"])


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return qa.orphan_key_report(t["purchases"], t["customers"], t["products"], t["campaigns"])


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.late_arrival_report(read_table(spark, data_dir, "purchases"))
