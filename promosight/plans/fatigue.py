"""Campaign fatigue jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promosight.operators import fatigue as fa
from promosight.session import materialize, work_path
from promosight.sources import read_table


def _conversion(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return fa.campaign_conversion(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "campaigns"),
                                  keep)


def _series(spark: SparkSession, data_dir: str, min_runs: int = 5) -> DataFrame:
    """Run series built on a checkpointed conversion table (one row per run), so the
    purchase table is scanned once however often the series is reused."""
    return fa.campaign_series(materialize(_conversion(spark, data_dir)), min_runs)


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conversion(spark, data_dir)


def campaign_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir)


def conversion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.conversion_trend(_series(spark, data_dir))


def discount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.discount_trend(_series(spark, data_dir))


def discount_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.discount_reaction(_series(spark, data_dir))


def fatigue_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.fatigue_curves(_series(spark, data_dir))


def fatigue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fatigue profile, computed and not written."""
    return fa.fatigue_profile(_series(spark, data_dir))


def campaign_fatigue_report(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Compute the fatigue profile, write it as a Parquet table and return the written table."""
    path = output_path or work_path(spark, "fatigue_profile", fresh=True)
    fatigue_profile(spark, data_dir).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def first_last_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.first_last_gap(fatigue_profile(spark, data_dir))


def fatigue_deep_dive(spark: SparkSession, data_dir: str, types=None) -> DataFrame:
    return fa.fatigue_deep_dive(fatigue_profile(spark, data_dir), types)


def fatigue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.fatigue_summary(fatigue_profile(spark, data_dir))


def campaign_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.campaign_type_revenue(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "campaigns"))


def campaign_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.campaign_channel_conversion(_conversion(spark, data_dir, keep=("channel",)))
