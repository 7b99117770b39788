"""Trend jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promosight.operators import trends as tr
from promosight.sources import read_table


def segment_monthly_promo_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.segment_monthly_promo_share(read_table(spark, data_dir, "purchases"),
                                          read_table(spark, data_dir, "customers"))


def cohort_promo_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.cohort_promo_share_by_year(read_table(spark, data_dir, "purchases"))


def category_margin_erosion(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.category_margin_erosion(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))


def customer_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.customer_feature_snapshots(read_table(spark, data_dir, "purchases"))


def discount_band_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.discount_band_response(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))


def monthly_margin_erosion(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.monthly_margin_erosion(read_table(spark, data_dir, "purchases"))


def brand_tier_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.brand_tier_dependency(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))
