"""Jobs on the returns of campaign runs and on purchases wrongly credited to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promosight.operators import attribution as at
from promosight.session import join_path, work_path
from promosight.sources import read_table


def campaign_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.campaign_return(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "campaigns"))


def campaign_attribution_audit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the purchases credited to campaign runs and, by themselves, the doubtful ones with their faults; return counts per run."""
    out, campaigns = output_dir or work_path(spark, "attribution", fresh=True), read_table(spark, data_dir, "campaigns")
    at.attributed_purchases(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "customers"), campaigns).write.mode(
        "overwrite").parquet(join_path(out, "attributed"))
    attributed = spark.read.parquet(join_path(out, "attributed"))
    attributed.where("size(faults) > 0").write.mode("overwrite").parquet(join_path(out, "doubtful"))
    return at.campaign_attribution_audit(attributed, campaigns)
