"""Overview jobs: revenue and margin headline figures over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promosight.operators import features as feat
from promosight.operators import overview as ov
from promosight.sources import read_table


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.revenue_kpis(read_table(spark, data_dir, "purchases"))


def margin_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.margin_kpis(read_table(spark, data_dir, "purchases"))


def affinity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.affinity_kpis(read_table(spark, data_dir, "customers"))


def monthly_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.monthly_revenue_split(read_table(spark, data_dir, "purchases"))


def affinity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.affinity_distribution(read_table(spark, data_dir, "customers"))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.category_revenue(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))


def yearly_promo_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.yearly_promo_share(read_table(spark, data_dir, "purchases"))


def full_price_margin_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.full_price_margin_baseline(read_table(spark, data_dir, "purchases"))
