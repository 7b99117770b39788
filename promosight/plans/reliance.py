"""Jobs on how promotions change what customers buy later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promosight.functions import purchase_date, ratio
from promosight.operators import forecast as fc
from promosight.operators import reliance as rl
from promosight.session import materialize, work_path
from promosight.sources import read_table


def full_price_after_first_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.full_price_after_first_promo(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "customers"))


def promo_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.promo_cohort_retention(read_table(spark, data_dir, "purchases"))


def margin_recovery_simulation(spark: SparkSession, data_dir: str, points: float = 5.0) -> DataFrame:
    return rl.margin_recovery_simulation(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "customers"), points)


def promo_reliance_forecast(spark: SparkSession, data_dir: str, days: int = 90, as_of: dt.date | None = None,
                            output_path: str | None = None) -> DataFrame:
    """Forecast the promotional share of each customer's purchases in the ``days`` days after ``as_of``, beside what came.

    By default ``as_of`` lies ``days`` before the latest purchase, so that the forecast can be judged. The model learns from
    the four periods of ``days`` days up to ``as_of`` and knows no later purchase; the overall level is thus that of
    those periods. It is saved as ``model`` below ``output_path``, by default a new folder, next to
    ``next``: its forecast for the days after the latest purchase, which nobody knows yet.
    """
    if days < 1:
        raise ValueError("days must be positive")
    purchases = read_table(spark, data_dir, "purchases")
    latest = purchases.where("customer_id is not null").agg(F.max(purchase_date())).first()[0] or dt.date(1970, 1, 1)
    span = dt.timedelta(days)
    as_of = as_of or latest - span
    learnt = {f"before_{k}": as_of - k * span for k in range(4, 0, -1)} | {"now": as_of}
    histories = materialize(fc.customer_histories(purchases, read_table(spark, data_dir, "customers"),
                                                  learnt | {"after": as_of + span, "latest": latest}, days))
    model = fc.fit_promo_share(histories, list(learnt))
    path = output_path or work_path(spark, "promo_forecast", fresh=True)
    if model is not None:
        model.write().overwrite().save(f"{path}/model")
    fc.forecast_promo_share(model, histories, "latest").select("customer_id", "forecast_promo_pct").write.mode("overwrite").parquet(f"{path}/next")
    return fc.forecast_promo_share(model, histories, "now").select(
        "customer_id", "forecast_promo_pct", F.col("after.recent").alias("purchases_after"),
        (ratio("after.recent_promos", "after.recent") * 100).alias("actual_promo_pct"))
