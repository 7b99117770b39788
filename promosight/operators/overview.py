"""Business overview: how much revenue rides on promotions and what it costs in margin.

Each figure is one conditional aggregate over distinct purchases, so a single
scan answers several questions and the only shuffle is the de-duplication on
``transaction_id`` plus a tiny final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promosight.functions import purchase_date, ratio, round_half_even
from promosight.operators.curation import distinct_purchases
from promosight.operators.star import product_dimension


def _promo():
    return F.col("is_promotional")


def _revenue(cond=None):
    value = F.col("revenue") if cond is None else F.when(cond, F.col("revenue"))
    return F.coalesce(F.sum(value), F.lit(0.0))


def revenue_kpis(purchases: DataFrame) -> DataFrame:
    """Total revenue, promotional revenue and the promotional share (%) of revenue."""
    facts = distinct_purchases(purchases, ["revenue", "is_promotional"])
    agg = facts.agg(_revenue().alias("total_revenue"), _revenue(_promo()).alias("promo_revenue"))
    return agg.withColumn("promo_share_pct", ratio("promo_revenue", "total_revenue") * 100)


def margin_kpis(purchases: DataFrame) -> DataFrame:
    """Mean margin of promotional and other purchases, the loss per promo order and erosion %."""
    facts = distinct_purchases(purchases, ["margin", "is_promotional"])
    agg = facts.agg(F.avg(F.when(_promo(), F.col("margin"))).alias("promo_avg_margin"),
                    F.avg(F.when(~_promo(), F.col("margin"))).alias("nonpromo_avg_margin"))
    loss = F.col("nonpromo_avg_margin") - F.col("promo_avg_margin")
    return (agg.withColumn("margin_loss_per_promo_order", loss)
            .withColumn("margin_erosion_pct", ratio("margin_loss_per_promo_order", "nonpromo_avg_margin") * 100))


def affinity_kpis(customers: DataFrame) -> DataFrame:
    """Addicted and At-Risk customers and their share of all customers."""
    label = F.col("discount_affinity_label")
    agg = customers.agg(F.count_if(label == "Addicted").alias("addicted_customers"),
                        F.count_if(label == "At-Risk").alias("at_risk_customers"),
                        F.count(F.lit(1)).alias("total_customers"))
    total = F.col("total_customers")
    return (agg.withColumn("addicted_pct", ratio("addicted_customers", total) * 100)
            .withColumn("at_risk_pct", ratio("at_risk_customers", total) * 100)
            .withColumn("combined_pct", ratio(F.col("addicted_customers") + F.col("at_risk_customers"), total) * 100))


def monthly_revenue_split(purchases: DataFrame) -> DataFrame:
    """Revenue per month (``yyyy-MM``) from non-promotional and promotional purchases, in millions."""
    facts = distinct_purchases(purchases, ["transaction_date", "revenue", "is_promotional"])
    dated = facts.withColumn("month", F.date_format(purchase_date("transaction_date"), "yyyy-MM"))
    return (dated.where(F.col("month").isNotNull())
            .groupBy("month")
            .agg((_revenue(~_promo()) / 1e6).alias("nonpromo_revenue_m"),
                 (_revenue(_promo()) / 1e6).alias("promo_revenue_m"))
            .orderBy("month"))


def affinity_distribution(customers: DataFrame) -> DataFrame:
    """Customers per non-null affinity label, largest first, with % of labelled customers."""
    counts = (customers.where(F.col("discount_affinity_label").isNotNull())
              .groupBy(F.col("discount_affinity_label").alias("label"))
              .agg(F.count(F.lit(1)).alias("customers")))
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy()) * 100
    return counts.withColumn("pct", share).orderBy(F.desc("customers"), "label")


def category_revenue(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product category in millions, ascending; unknown products are left out."""
    facts = distinct_purchases(purchases, ["product_id", "revenue"])
    by_product = facts.groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    joined = by_product.join(product_dimension(products, ["category"]), "product_id", "inner")
    return (joined.where(F.col("category").isNotNull())
            .groupBy("category")
            .agg((F.coalesce(F.sum("revenue"), F.lit(0.0)) / 1e6).alias("revenue_m"))
            .orderBy("revenue_m", "category"))


def yearly_promo_share(purchases: DataFrame) -> DataFrame:
    """Promotional share of revenue per year (rounded to 0.1) and the plain mean of the yearly shares."""
    facts = distinct_purchases(purchases, ["transaction_date", "revenue", "is_promotional"])
    dated = facts.withColumn("year", F.year(purchase_date("transaction_date")))
    yearly = (dated.where(F.col("year").isNotNull())
              .groupBy("year")
              .agg(_revenue(_promo()).alias("promo"), _revenue(~_promo()).alias("nonpromo")))
    share = ratio("promo", F.col("promo") + F.col("nonpromo")) * 100
    return (yearly.withColumn("share", share)
            .select("year",
                    round_half_even("share", 1).alias("promo_share_pct"),
                    F.avg("share").over(Window.partitionBy()).alias("mean_share_pct"))
            .orderBy("year"))


# Independent SQL (DuckDB) stating what each overview query returns.
_DISTINCT = "WITH p AS (SELECT DISTINCT * FROM purchases)"
_DATE = ("CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}') "
         "THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END")

REVENUE_KPIS_SQL = f"""{_DISTINCT}
SELECT coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
       coalesce(sum(revenue) FILTER (WHERE is_promotional), 0)::DOUBLE AS promo_revenue,
       CASE WHEN coalesce(sum(revenue), 0) <> 0
            THEN coalesce(sum(revenue) FILTER (WHERE is_promotional), 0) / sum(revenue) * 100 END AS promo_share_pct
FROM p"""

MARGIN_KPIS_SQL = f"""{_DISTINCT},
a AS (SELECT avg(margin) FILTER (WHERE is_promotional) AS promo_avg_margin,
             avg(margin) FILTER (WHERE NOT is_promotional) AS nonpromo_avg_margin FROM p)
SELECT promo_avg_margin, nonpromo_avg_margin,
       nonpromo_avg_margin - promo_avg_margin AS margin_loss_per_promo_order,
       CASE WHEN nonpromo_avg_margin <> 0
            THEN (nonpromo_avg_margin - promo_avg_margin) / nonpromo_avg_margin * 100 END AS margin_erosion_pct
FROM a"""

AFFINITY_KPIS_SQL = """
SELECT count(*) FILTER (WHERE discount_affinity_label = 'Addicted')::BIGINT AS addicted_customers,
       count(*) FILTER (WHERE discount_affinity_label = 'At-Risk')::BIGINT AS at_risk_customers,
       count(*)::BIGINT AS total_customers,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE discount_affinity_label = 'Addicted') / count(*) * 100 END AS addicted_pct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE discount_affinity_label = 'At-Risk') / count(*) * 100 END AS at_risk_pct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE discount_affinity_label IN ('Addicted', 'At-Risk')) / count(*) * 100 END AS combined_pct
FROM customers"""

MONTHLY_REVENUE_SPLIT_SQL = f"""{_DISTINCT},
d AS (SELECT strftime({_DATE}, '%Y-%m') AS month, revenue, is_promotional FROM p)
SELECT month,
       coalesce(sum(revenue) FILTER (WHERE NOT is_promotional), 0) / 1e6 AS nonpromo_revenue_m,
       coalesce(sum(revenue) FILTER (WHERE is_promotional), 0) / 1e6 AS promo_revenue_m
FROM d WHERE month IS NOT NULL GROUP BY month ORDER BY month"""

AFFINITY_DISTRIBUTION_SQL = """
SELECT discount_affinity_label AS label, count(*)::BIGINT AS customers,
       count(*) / sum(count(*)) OVER () * 100 AS pct
FROM customers WHERE discount_affinity_label IS NOT NULL GROUP BY 1 ORDER BY customers DESC, label"""

CATEGORY_REVENUE_SQL = f"""{_DISTINCT}
SELECT pr.category, coalesce(sum(p.revenue), 0) / 1e6 AS revenue_m
FROM p JOIN products pr USING (product_id)
WHERE pr.category IS NOT NULL GROUP BY pr.category ORDER BY revenue_m, category"""

YEARLY_PROMO_SHARE_SQL = f"""{_DISTINCT},
y AS (SELECT year({_DATE})::INTEGER AS year,
             coalesce(sum(revenue) FILTER (WHERE is_promotional), 0) AS promo,
             coalesce(sum(revenue) FILTER (WHERE NOT is_promotional), 0) AS nonpromo
      FROM p GROUP BY 1),
s AS (SELECT year, CASE WHEN promo + nonpromo <> 0 THEN promo / (promo + nonpromo) * 100 END AS share
      FROM y WHERE year IS NOT NULL)
SELECT year, round_even(share * 10, 0) / 10 AS promo_share_pct, avg(share) OVER () AS mean_share_pct
FROM s ORDER BY year"""

FULL_PRICE_MARGIN_BASELINE_SQL = f"""{_DISTINCT}
SELECT avg(margin) FILTER (WHERE NOT is_promotional) AS baseline_margin FROM p"""
