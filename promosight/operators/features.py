"""Per-customer behaviour features: spend, discount reliance, erosion, cadence, recency.

Copies of purchases are found by their ids first, so that only they are shuffled as whole rows. Then
follow a grouped aggregate per customer (combined
map-side, so a reseller account with millions of rows leaves one partial row per
task) and a one-row global aggregate that gives the non-promotional margin
baseline and the latest purchase date. The one-row result is cross-joined, which
Spark executes as a broadcast of a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosight.functions import (
    AFFINITY_LABELS,
    CHANNELS,
    CITY_TIERS,
    LOYALTY_TIERS,
    SEGMENTS,
    clip_unit,
    code_of,
    purchase_date,
    ratio,
    round_half_even,
)
from promosight.operators.curation import distinct_by_repeated_ids, distinct_purchases
from promosight.session import materialize
from promosight.operators.star import CUSTOMER_ATTRIBUTES, customer_dimension

FEATURE_COLUMNS = (
    "customer_id", "total_transactions", "total_revenue", "avg_order_value", "avg_margin",
    "avg_discount_pct", "max_discount_pct", "promo_transactions", "full_price_transactions",
    "avg_days_between_purchases", "avg_campaign_exposure", "max_campaign_exposure",
    "promo_dependency_ratio", "full_price_rate", "margin_erosion_ratio", "customer_lifetime_days",
    "purchase_frequency", "recency_days", "discount_hunger_score",
) + CUSTOMER_ATTRIBUTES + (
    "city_tier_enc", "segment_enc", "loyalty_tier_enc", "channel_enc", "affinity_encoded",
)

_FACT_COLUMNS = ("customer_id", "transaction_date", "revenue", "margin", "discount_pct", "is_promotional",
                 "purchased_at_full_price", "days_since_last_purchase", "campaign_exposure_count")


def full_price_margin_baseline(purchases: DataFrame) -> DataFrame:
    """One row: the mean margin of non-promotional purchases, the yardstick of margin erosion."""
    facts = distinct_purchases(purchases, ["is_promotional", "margin"])
    return facts.agg(F.avg(F.when(~F.col("is_promotional"), F.col("margin"))).alias("baseline_margin"))


def customer_aggregates(facts: DataFrame) -> DataFrame:
    """Counts, sums, means and extremes of each customer's purchases (nulls skipped).

    Purchases without a customer form one extra group (null ``customer_id``);
    they still count towards the population figures. ``np_margin_sum`` and
    ``np_margin_n`` carry the non-promotional margin needed for the baseline.
    """
    promo = F.col("is_promotional")
    return (facts.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
                 F.avg("revenue").alias("avg_order_value"),
                 F.avg("margin").alias("avg_margin"),
                 F.avg("discount_pct").alias("avg_discount_pct"),
                 F.max("discount_pct").alias("max_discount_pct"),
                 F.count_if(promo).alias("promo_transactions"),
                 F.count_if(F.col("purchased_at_full_price")).alias("full_price_transactions"),
                 F.avg("days_since_last_purchase").alias("avg_days_between_purchases"),
                 F.avg("campaign_exposure_count").alias("avg_campaign_exposure"),
                 F.max("campaign_exposure_count").alias("max_campaign_exposure"),
                 F.max("purchase_date").alias("last_purchase_date"),
                 F.min("purchase_date").alias("first_purchase_date"),
                 F.sum(F.when(~promo, F.col("margin"))).alias("np_margin_sum"),
                 F.count(F.when(~promo, F.col("margin"))).alias("np_margin_n")))


def population_scalars(aggregates: DataFrame) -> DataFrame:
    """One row from the per-customer aggregates (null-customer group included):
    ``baseline_margin`` (mean margin of non-promotional purchases) and
    ``snapshot_date`` (latest purchase date of all purchases)."""
    return aggregates.agg(
        F.try_divide(F.sum("np_margin_sum"), F.sum("np_margin_n").cast("double")).alias("baseline_margin"),
        F.max("last_purchase_date").alias("snapshot_date"))


def promo_ratios(agg: DataFrame) -> DataFrame:
    """Add ``promo_dependency_ratio`` and ``full_price_rate``: shares of purchases, rounded to 4 places."""
    return (agg
            .withColumn("promo_dependency_ratio",
                        round_half_even(ratio("promo_transactions", "total_transactions"), 4))
            .withColumn("full_price_rate",
                        round_half_even(ratio("full_price_transactions", "total_transactions"), 4)))


def margin_erosion(agg: DataFrame) -> DataFrame:
    """Add ``margin_erosion_ratio = r4(clip(1 - avg_margin / baseline_margin, 0, 1))``; null stays null."""
    erosion = clip_unit(F.lit(1.0) - F.try_divide(F.col("avg_margin"), F.col("baseline_margin")))
    return agg.withColumn("margin_erosion_ratio", round_half_even(erosion, 4))


def purchase_cadence(agg: DataFrame) -> DataFrame:
    """Add ``customer_lifetime_days`` and ``purchase_frequency`` (purchases per 30 days, at least one period)."""
    lifetime = F.datediff("last_purchase_date", "first_purchase_date")
    months = lifetime / F.lit(30.0)
    span = F.when(months.isNull(), F.lit(None)).when(months < 1, F.lit(1.0)).otherwise(months)
    return (agg.withColumn("customer_lifetime_days", lifetime)
            .withColumn("purchase_frequency", round_half_even(F.col("total_transactions") / span, 4)))


def customer_recency(agg: DataFrame) -> DataFrame:
    """Add ``recency_days``: days from the customer's last purchase to ``snapshot_date`` (no wall clock)."""
    return agg.withColumn("recency_days", F.datediff("snapshot_date", "last_purchase_date"))


def discount_hunger(agg: DataFrame) -> DataFrame:
    """Add ``discount_hunger_score = r4(0.5 * promo_dependency_ratio + 0.5 * avg_discount_pct / 100)``,
    from the already rounded ratio."""
    score = F.lit(0.5) * F.col("promo_dependency_ratio") + F.lit(0.5) * (F.col("avg_discount_pct") / F.lit(100.0))
    return agg.withColumn("discount_hunger_score", round_half_even(score, 4))


def derive_ratios(agg: DataFrame) -> DataFrame:
    """Add the rounded ratios, erosion, cadence, recency and hunger score.

    Expects ``baseline_margin`` and ``snapshot_date`` columns. Rounding is part
    of the result: the hunger score is computed from the already rounded ratio.
    """
    return discount_hunger(customer_recency(purchase_cadence(margin_erosion(promo_ratios(agg)))))


def encode_attributes(df: DataFrame) -> DataFrame:
    """Fixed ordinal codes of the customer attributes; unknown values are null."""
    return (df
            .withColumn("city_tier_enc", code_of("city_tier", CITY_TIERS))
            .withColumn("segment_enc", code_of("segment", SEGMENTS))
            .withColumn("loyalty_tier_enc", code_of("loyalty_tier", LOYALTY_TIERS))
            .withColumn("channel_enc", code_of("preferred_channel", CHANNELS))
            .withColumn("affinity_encoded", code_of("discount_affinity_label", AFFINITY_LABELS, start=0)))


def customer_features(purchases: DataFrame, customers: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per customer with a purchase: behaviour features, attributes and codes.

    ``purchases`` holds raw rows (deduplicated here) unless ``deduplicate`` is
    false; ``transaction_date`` may be the raw text or a parsed date.
    """
    facts = distinct_by_repeated_ids(purchases, _FACT_COLUMNS) if deduplicate else purchases.select(*_FACT_COLUMNS)
    date_col = F.col("transaction_date")
    if dict(facts.dtypes)["transaction_date"] == "string":
        date_col = purchase_date("transaction_date")
    facts = facts.withColumn("purchase_date", date_col)
    # The per-customer table is read twice (population figures, then features); it is
    # checkpointed so the purchases are de-duplicated once.
    aggregates = materialize(customer_aggregates(facts))
    agg = aggregates.where(F.col("customer_id").isNotNull()).crossJoin(population_scalars(aggregates))
    features = derive_ratios(agg).drop("last_purchase_date", "first_purchase_date", "np_margin_sum",
                                       "np_margin_n", "baseline_margin", "snapshot_date")
    features = features.join(customer_dimension(customers), "customer_id", "left")
    return encode_attributes(features).select(*FEATURE_COLUMNS)


# Independent SQL (DuckDB) for the customer feature table.
def _canon(col, values):
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"CASE lower(trim({col})) {whens} END"


def _code(col, values, start=1):
    whens = " ".join(f"WHEN '{v}' THEN {i + start}" for i, v in enumerate(values))
    return f"(CASE {col} {whens} END)::INTEGER"


_DATE = ("CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}') "
         "THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END")

BUILD_CUSTOMER_FEATURES_SQL = f"""WITH p AS (SELECT DISTINCT * FROM purchases),
d AS (SELECT *, {_DATE} AS pd FROM p),
s AS (SELECT avg(margin) FILTER (WHERE NOT is_promotional) AS baseline, max(pd) AS snap FROM d),
a AS (SELECT customer_id, count(*) AS total_transactions, coalesce(sum(revenue), 0) AS total_revenue,
             avg(revenue) AS avg_order_value, avg(margin) AS avg_margin, avg(discount_pct) AS avg_discount_pct,
             max(discount_pct) AS max_discount_pct, count(*) FILTER (WHERE is_promotional) AS promo_transactions,
             count(*) FILTER (WHERE purchased_at_full_price) AS full_price_transactions,
             avg(days_since_last_purchase) AS avg_days_between_purchases,
             avg(campaign_exposure_count) AS avg_campaign_exposure,
             max(campaign_exposure_count) AS max_campaign_exposure, max(pd) AS last_d, min(pd) AS first_d
      FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT a.*, round_even(promo_transactions / total_transactions * 10000, 0) / 10000 AS promo_dependency_ratio,
             round_even(full_price_transactions / total_transactions * 10000, 0) / 10000 AS full_price_rate,
             round_even(CASE WHEN s.baseline IS NULL OR s.baseline = 0 THEN NULL
                             ELSE least(greatest(1 - avg_margin / s.baseline, 0), 1) END * 10000, 0) / 10000
                 AS margin_erosion_ratio,
             date_diff('day', first_d, last_d)::INTEGER AS customer_lifetime_days,
             round_even(total_transactions / CASE WHEN last_d IS NULL THEN NULL
                        ELSE greatest(date_diff('day', first_d, last_d) / 30.0, 1) END * 10000, 0) / 10000
                 AS purchase_frequency,
             date_diff('day', last_d, s.snap)::INTEGER AS recency_days
      FROM a CROSS JOIN s),
c AS (SELECT customer_id, CASE WHEN age BETWEEN 18 AND 120 THEN age END AS age, gender,
             {_canon('city_tier', CITY_TIERS)} AS city_tier, {_canon('segment', SEGMENTS)} AS segment,
             price_sensitivity_score, {_canon('loyalty_tier', LOYALTY_TIERS)} AS loyalty_tier,
             {_canon('preferred_channel', CHANNELS)} AS preferred_channel, discount_affinity_label FROM customers)
SELECT r.customer_id, total_transactions::BIGINT AS total_transactions, total_revenue, avg_order_value, avg_margin,
       avg_discount_pct, max_discount_pct, promo_transactions::BIGINT AS promo_transactions,
       full_price_transactions::BIGINT AS full_price_transactions, avg_days_between_purchases,
       avg_campaign_exposure, max_campaign_exposure::INTEGER AS max_campaign_exposure, promo_dependency_ratio,
       full_price_rate, margin_erosion_ratio, customer_lifetime_days, purchase_frequency, recency_days,
       round_even((0.5 * promo_dependency_ratio + 0.5 * (avg_discount_pct / 100)) * 10000, 0) / 10000
           AS discount_hunger_score,
       c.age, c.gender, c.city_tier, c.segment, c.price_sensitivity_score, c.loyalty_tier, c.preferred_channel,
       c.discount_affinity_label,
       {_code('c.city_tier', CITY_TIERS)} AS city_tier_enc, {_code('c.segment', SEGMENTS)} AS segment_enc,
       {_code('c.loyalty_tier', LOYALTY_TIERS)} AS loyalty_tier_enc,
       {_code('c.preferred_channel', CHANNELS)} AS channel_enc,
       {_code('c.discount_affinity_label', AFFINITY_LABELS, 0)} AS affinity_encoded
FROM r LEFT JOIN c USING (customer_id)"""
