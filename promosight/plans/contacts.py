"""Jobs on the log of campaign messages and what the reached customers bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promosight.operators import contacts as ct
from promosight.session import join_path, work_path
from promosight.sources import read_table


def _exposures(spark: SparkSession, data_dir: str, attributes) -> DataFrame:
    exposed = ct.exposures(read_table(spark, data_dir, "campaign_contacts"), read_table(spark, data_dir, "campaigns"), attributes)
    return ct.exposure_purchases(exposed, read_table(spark, data_dir, "purchases"))


def campaign_overlap(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the exposures, marked as overlapping or single, and the customers with overlapping ones; return how both kinds convert."""
    out = output_dir or work_path(spark, "overlap", fresh=True)
    ct.overlapping_exposures(_exposures(spark, data_dir, ["start_date", "end_date"])).write.mode("overwrite").parquet(join_path(out, "exposures"))
    flagged = spark.read.parquet(join_path(out, "exposures"))
    ct.overlapping_runs(flagged).write.mode("overwrite").parquet(join_path(out, "overlapping_customers"))
    return ct.campaign_overlap(flagged)


def contact_fatigue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.contact_fatigue_curve(_exposures(spark, data_dir, ["campaign_type"]))


def campaign_pull_forward(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    return ct.campaign_pull_forward(*(read_table(spark, data_dir, t) for t in ("campaign_contacts", "campaigns", "purchases")), days)


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.campaign_uplift(*(read_table(spark, data_dir, t) for t in ("campaign_contacts", "campaigns", "customers", "purchases")))
