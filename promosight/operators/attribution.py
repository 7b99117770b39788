"""What campaign runs earned, and which purchases credited to them look doubtful."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosight.functions import SEGMENTS, canonical, purchase_date, ratio
from promosight.operators.curation import distinct_purchases
from promosight.operators.star import broadcast_if_small, join_customers

FAULTS = ("undated", "before_start", "after_end", "not_promotional", "other_segment")


def campaign_return(purchases: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Margin of every run's purchases against the money spent on it."""
    earned = (distinct_purchases(purchases, ["campaign_id", "revenue", "margin"]).where("campaign_id is not null")
              .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin")))
    net = F.col("margin") - F.col("budget_spent")
    return (campaigns.select("campaign_id", "campaign_type", "budget_spent").join(earned, "campaign_id", "left")
            .fillna({"purchases": 0, "revenue": 0.0, "margin": 0.0})
            .select("campaign_id", "campaign_type", "purchases", "revenue", "margin", "budget_spent", net.alias("net_return"),
                    (ratio(net, "budget_spent") * 100).alias("return_pct"), ratio("budget_spent", "purchases").alias("cost_per_purchase")))


def attributed_purchases(purchases: DataFrame, customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every purchase that names a known run, with the array ``faults`` of what speaks against the run.

    The customer's segment is only compared where it is known and the run has one as its target.
    """
    runs = campaigns.select("campaign_id", "start_date", "end_date", F.trim("target_segment").alias("target"))
    facts = distinct_purchases(purchases, ["customer_id", "campaign_id", "transaction_date", "is_promotional"]).where("campaign_id is not null")
    joined = join_customers(facts.join(broadcast_if_small(runs), "campaign_id"), customers, ["segment"]).withColumn("day", purchase_date())
    other = (F.lower("target") != "all") & (F.coalesce(canonical("target", SEGMENTS), "target") != F.col("segment"))
    tests = (F.col("day").isNull(), F.col("day") < F.col("start_date"), F.col("day") > F.col("end_date"), ~F.col("is_promotional"), other)
    faults = F.array_compact(F.array(*(F.when(test, F.lit(name)) for test, name in zip(tests, FAULTS, strict=True))))
    return joined.select("campaign_id", "transaction_id", "customer_id", "transaction_date", faults.alias("faults"))


def campaign_attribution_audit(attributed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Purchases of every run, those with each fault, and those with at least one."""
    counts = attributed.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("purchases"), *(F.count_if(F.array_contains("faults", name)).alias(name) for name in FAULTS),
        F.count_if(F.size("faults") > 0).alias("doubtful"))
    return campaigns.select("campaign_id").join(counts, "campaign_id", "left").fillna(0)


# Independent SQL (DuckDB).
CAMPAIGN_RETURN_SQL = """WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT campaign_id, any_value(campaign_type) AS campaign_type, count(transaction_id)::BIGINT AS purchases, coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(margin), 0) AS margin, any_value(budget_spent) AS budget_spent, coalesce(sum(margin), 0) - any_value(budget_spent) AS net_return,
       (coalesce(sum(margin), 0) - any_value(budget_spent)) / nullif(any_value(budget_spent), 0) * 100 AS return_pct,
       any_value(budget_spent) / nullif(count(transaction_id), 0) AS cost_per_purchase
FROM campaigns LEFT JOIN p USING (campaign_id) GROUP BY 1"""

CAMPAIGN_ATTRIBUTION_AUDIT_SQL = """WITH p AS (SELECT DISTINCT * FROM purchases),
j AS (SELECT k.campaign_id, transaction_id, is_promotional, start_date, end_date, lower(trim(target_segment)) AS target,
             lower(trim(c.segment)) AS segment, CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
                                                     THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END AS day
      FROM campaigns k LEFT JOIN p USING (campaign_id) LEFT JOIN customers c USING (customer_id)),
f AS (SELECT campaign_id, transaction_id, transaction_id IS NOT NULL AND day IS NULL AS undated, coalesce(day < start_date, false) AS early,
             coalesce(day > end_date, false) AS late, coalesce(NOT is_promotional, false) AS regular,
             coalesce(target <> 'all' AND segment IN ('premium', 'regular', 'budget') AND segment <> target, false) AS other FROM j)
SELECT campaign_id, count(transaction_id)::BIGINT AS purchases, count(*) FILTER (WHERE undated)::BIGINT AS undated,
       count(*) FILTER (WHERE early)::BIGINT AS before_start, count(*) FILTER (WHERE late)::BIGINT AS after_end,
       count(*) FILTER (WHERE regular)::BIGINT AS not_promotional, count(*) FILTER (WHERE other)::BIGINT AS other_segment,
       count(*) FILTER (WHERE undated OR early OR late OR regular OR other)::BIGINT AS doubtful
FROM f GROUP BY 1"""
