"""Forecast of how much of a customer's coming purchases will be promotional.

One scan sums each customer's history up to several dates at once. The histories up to
earlier dates, each with what was bought after it, teach a logistic regression, which then
reads the history up to a later date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosight.functions import purchase_date, ratio
from promosight.operators.curation import distinct_purchases
from promosight.operators.features import encode_attributes
from promosight.operators.scoring import assemble
from promosight.operators.star import broadcast_if_small, clean_customers

ATTRIBUTES = ("age", "city_tier_enc", "segment_enc", "loyalty_tier_enc", "channel_enc")
FORECAST_FEATURES = ("promo_share", "recent_promo_share", "purchases_log", "recent_purchases_log", "discount_share", "days_quiet_log", *ATTRIBUTES)


def customer_histories(purchases: DataFrame, customers: DataFrame, dates: dict[str, dt.date], days: int) -> DataFrame:
    """Per customer, sums over the distinct purchases up to each of the named ``dates``, and the customer's attributes.

    Each name becomes a struct column, in which ``recent`` and ``recent_promos`` count the last ``days`` days before the
    date, the date included. Purchases without a customer or a valid date are left out.
    """
    facts = (distinct_purchases(purchases, ["customer_id", "transaction_date", "is_promotional", "discount_pct"])
             .withColumn("day", purchase_date()).where("customer_id is not null and day is not null"))
    promo, sums = F.col("is_promotional"), []
    for name, date in dates.items():
        until = F.col("day") <= F.lit(date)
        recent = until & (F.col("day") > F.lit(date - dt.timedelta(days)))
        sums.append(F.struct(
            F.count_if(until).alias("purchases"), F.count_if(until & promo).alias("promos"),
            F.count_if(recent).alias("recent"), F.count_if(recent & promo).alias("recent_promos"),
            F.avg(F.when(until, F.col("discount_pct"))).alias("discount"),
            F.datediff(F.lit(date), F.max(F.when(until, F.col("day")))).alias("quiet")).alias(name))
    known = encode_attributes(clean_customers(customers)).select("customer_id", *ATTRIBUTES)
    return facts.groupBy("customer_id").agg(*sums).join(broadcast_if_small(known), "customer_id", "left")


def history_features(histories: DataFrame, name: str) -> DataFrame:
    """The model's inputs from the sums called ``name``, for customers with a purchase by then.

    The recent share counts the whole history as one more purchase, so that it has a value without recent ones.
    """
    share = ratio(f"{name}.promos", f"{name}.purchases")
    return (histories.where(F.col(f"{name}.purchases") > 0)
            .withColumns({"promo_share": share,
                          "recent_promo_share": (F.col(f"{name}.recent_promos") + share) / (F.col(f"{name}.recent") + 1),
                          "purchases_log": F.log1p(f"{name}.purchases"), "recent_purchases_log": F.log1p(f"{name}.recent"),
                          "discount_share": F.col(f"{name}.discount") / 100, "days_quiet_log": F.log1p(f"{name}.quiet")}))


def fit_promo_share(histories: DataFrame, dates: list[str]) -> LogisticRegressionModel | None:
    """Learn the promotional share of each period between two neighbouring ``dates`` from the history up to its start.

    Several periods together keep one busy season from setting the level. Within a period every customer weighs the same,
    however many purchases the account has. If nobody bought in two of the periods, the share of the
    whole history up to the last date is learnt instead; None if there is no history at all.
    """
    def cases(start: str, share) -> DataFrame:
        return history_features(histories, start).withColumn("share", share).where("share is not null").select(*FORECAST_FEATURES, "share")

    rows = reduce(DataFrame.union, (cases(a, ratio(f"{b}.recent_promos", f"{b}.recent")) for a, b in pairwise(dates)))
    if rows.isEmpty():
        rows = cases(dates[-1], F.col("promo_share"))
        if rows.isEmpty():
            return None
    parts = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("share").alias("weight")),
                              F.struct(F.lit(0.0).alias("label"), (1 - F.col("share")).alias("weight"))))
    data = assemble(rows, FORECAST_FEATURES).select("features", parts.alias("part")).select("features", "part.*")
    return LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-9).fit(data)


def forecast_promo_share(model: LogisticRegressionModel | None, histories: DataFrame, name: str) -> DataFrame:
    """Add ``forecast_promo_pct`` for the days after the date called ``name``, for customers with a purchase by then."""
    rows = assemble(history_features(histories, name), FORECAST_FEATURES)
    if model is None:
        return rows.withColumn("forecast_promo_pct", F.lit(0.0))
    return model.transform(rows).withColumn("forecast_promo_pct", vector_to_array("probability")[1] * 100)
