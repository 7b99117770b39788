"""Revenue trends by segment, category and cohort, and quarter-end reliance snapshots.

Each job first aggregates purchases to a coarse grain (customer and month,
customer and year, product, customer and quarter), combining map-side, and
only then joins a dimension or expands over time. A reseller account with a
third of all purchases therefore contributes one row per period, never a hot
join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promosight.functions import purchase_date, ratio, round_half_even
from promosight.operators.curation import distinct_purchases
from promosight.operators.star import customer_dimension, product_dimension


def _promo_rev():
    return F.when(F.col("is_promotional"), F.col("revenue"))


def segment_monthly_promo_share(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, promotional revenue and promotional share per (customer segment, month)."""
    facts = distinct_purchases(purchases, ["customer_id", "transaction_date", "revenue", "is_promotional"])
    monthly = (facts.withColumn("month", F.date_format(purchase_date("transaction_date"), "yyyy-MM"))
               .where(F.col("month").isNotNull() & F.col("customer_id").isNotNull())
               .groupBy("customer_id", "month")
               .agg(F.sum("revenue").alias("rev"), F.sum(_promo_rev()).alias("promo")))
    seg = customer_dimension(customers, ["segment"]).where(F.col("segment").isNotNull())
    out = (monthly.join(seg, "customer_id")
           .groupBy("segment", "month")
           .agg(F.coalesce(F.sum("rev"), F.lit(0.0)).alias("revenue"),
                F.coalesce(F.sum("promo"), F.lit(0.0)).alias("promo_revenue")))
    return out.withColumn("promo_share_pct", ratio("promo_revenue", "revenue") * 100)


def cohort_promo_share_by_year(purchases: DataFrame) -> DataFrame:
    """Promotional share per (first-purchase-year cohort, year) with buying customers and revenue."""
    facts = distinct_purchases(purchases, ["customer_id", "transaction_date", "revenue", "is_promotional"])
    yearly = (facts.withColumn("year", F.year(purchase_date("transaction_date")))
              .where(F.col("year").isNotNull() & F.col("customer_id").isNotNull())
              .groupBy("customer_id", "year")
              .agg(F.sum("revenue").alias("rev"), F.sum(_promo_rev()).alias("promo")))
    cohort = yearly.withColumn("cohort_year", F.min("year").over(Window.partitionBy("customer_id")))
    out = cohort.groupBy("cohort_year", "year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("rev"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("promo"), F.lit(0.0)).alias("promo_revenue"))
    return out.select("cohort_year", "year", "customers", "revenue",
                      (ratio("promo_revenue", "revenue") * 100).alias("promo_share_pct"))


def category_margin_erosion(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: promotional and other mean margin, loss per promo order, erosion % and promo revenue share."""
    facts = distinct_purchases(purchases, ["product_id", "margin", "revenue", "is_promotional"])
    promo = F.col("is_promotional")
    per_product = facts.groupBy("product_id").agg(
        F.sum(F.when(promo, F.col("margin"))).alias("pm_sum"),
        F.count(F.when(promo, F.col("margin"))).alias("pm_n"),
        F.sum(F.when(~promo, F.col("margin"))).alias("nm_sum"),
        F.count(F.when(~promo, F.col("margin"))).alias("nm_n"),
        F.sum("revenue").alias("rev"),
        F.sum(_promo_rev()).alias("prev"))
    cat = product_dimension(products, ["category"]).where(F.col("category").isNotNull())
    agg = per_product.join(cat, "product_id").groupBy("category").agg(
        F.sum("pm_sum").alias("pm_sum"), F.sum("pm_n").alias("pm_n"),
        F.sum("nm_sum").alias("nm_sum"), F.sum("nm_n").alias("nm_n"),
        F.coalesce(F.sum("rev"), F.lit(0.0)).alias("rev"), F.coalesce(F.sum("prev"), F.lit(0.0)).alias("prev"))
    out = (agg.withColumn("promo_avg_margin", ratio("pm_sum", "pm_n"))
           .withColumn("nonpromo_avg_margin", ratio("nm_sum", "nm_n"))
           .withColumn("margin_loss_per_promo_order", F.col("nonpromo_avg_margin") - F.col("promo_avg_margin")))
    return out.select("category", "promo_avg_margin", "nonpromo_avg_margin", "margin_loss_per_promo_order",
                      (ratio("margin_loss_per_promo_order", "nonpromo_avg_margin") * 100).alias("erosion_pct"),
                      (ratio("prev", "rev") * 100).alias("promo_revenue_share_pct"))


def quarter_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Quarter-end dates from the quarter of ``first`` to the quarter of ``last``."""
    out = []
    y, q = first.year, (first.month - 1) // 3
    while True:
        nxt = dt.date(y + (q + 1) // 4, ((q + 1) % 4) * 3 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last and (not out or out[-1] >= last):
            break
        out.append(end)
        if end >= last:
            break
        y, q = nxt.year, (nxt.month - 1) // 3
    return out


def customer_feature_snapshots(purchases: DataFrame, first_snapshot: dt.date = dt.date(2021, 3, 31),
                               last_snapshot: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Quarter-end snapshots of each customer's discount reliance, using purchases up to each date.

    Purchases are summarised per (customer, quarter) first; each summary is then
    expanded to the snapshots at or after its quarter and summed, so the work is
    bounded by customers x quarters, not purchases x quarters.
    """
    ends = quarter_ends(first_snapshot, last_snapshot)
    facts = distinct_purchases(purchases, ["customer_id", "transaction_date", "discount_pct", "is_promotional"])
    d = purchase_date("transaction_date")
    base = F.lit(ends[0]).cast("date")
    # Index of the first snapshot on or after the purchase date; dates before the first snapshot map to 0.
    months = F.months_between(F.trunc(d, "quarter"), F.trunc(base, "quarter")).cast("int")
    idx = F.greatest(F.floor(months / 3).cast("int"), F.lit(0))
    per_quarter = (facts.withColumn("d", d).where(F.col("d").isNotNull() & F.col("customer_id").isNotNull())
                   .withColumn("qi", idx)
                   .where(F.col("qi") < len(ends))
                   .groupBy("customer_id", "qi")
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_promotional")).alias("promo"),
                        F.sum("discount_pct").alias("disc_sum"), F.count("discount_pct").alias("disc_n"),
                        F.max("d").alias("last_d")))
    snaps = F.array(*[F.lit(e) for e in ends])
    expanded = per_quarter.withColumn("si", F.explode(F.sequence(F.col("qi"), F.lit(len(ends) - 1))))
    cum = expanded.groupBy("customer_id", "si").agg(
        F.sum("n").alias("total_transactions"), F.sum("promo").alias("promo"),
        F.sum("disc_sum").alias("disc_sum"), F.sum("disc_n").alias("disc_n"), F.max("last_d").alias("last_d"))
    ratio_col = round_half_even(ratio("promo", "total_transactions"), 4)
    avg_disc = ratio("disc_sum", "disc_n")
    snap = F.element_at(snaps, F.col("si") + 1)
    return cum.select(
        snap.alias("snapshot_date"), "customer_id", "total_transactions",
        ratio_col.alias("promo_dependency_ratio"), avg_disc.alias("avg_discount_pct"),
        round_half_even(F.lit(0.5) * ratio_col + F.lit(0.5) * (avg_disc / 100), 4).alias("discount_hunger_score"),
        F.datediff(snap, F.col("last_d")).alias("recency_days"))


_DATE = ("CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}') "
         "THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END")
_CANON_SEGMENT = ("CASE lower(trim(segment)) WHEN 'premium' THEN 'Premium' WHEN 'regular' THEN 'Regular' "
                  "WHEN 'budget' THEN 'Budget' END")

# Independent SQL (DuckDB).
SEGMENT_MONTHLY_PROMO_SHARE_SQL = f"""WITH p AS (SELECT DISTINCT * FROM purchases),
c AS (SELECT customer_id, {_CANON_SEGMENT} AS segment FROM customers),
j AS (SELECT c.segment, strftime({_DATE}, '%Y-%m') AS month, p.revenue, p.is_promotional
      FROM p JOIN c USING (customer_id))
SELECT segment, month, coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(revenue) FILTER (WHERE is_promotional), 0) AS promo_revenue,
       CASE WHEN coalesce(sum(revenue), 0) <> 0
            THEN coalesce(sum(revenue) FILTER (WHERE is_promotional), 0) / sum(revenue) * 100 END AS promo_share_pct
FROM j WHERE segment IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2"""

COHORT_PROMO_SHARE_BY_YEAR_SQL = f"""WITH p AS (SELECT DISTINCT * FROM purchases),
d AS (SELECT customer_id, year({_DATE})::INTEGER AS year, revenue, is_promotional FROM p
      WHERE customer_id IS NOT NULL),
k AS (SELECT customer_id, min(year) AS cohort_year FROM d WHERE year IS NOT NULL GROUP BY 1)
SELECT k.cohort_year, d.year, count(DISTINCT d.customer_id)::BIGINT AS customers,
       coalesce(sum(d.revenue), 0) AS revenue,
       CASE WHEN coalesce(sum(d.revenue), 0) <> 0
            THEN coalesce(sum(d.revenue) FILTER (WHERE d.is_promotional), 0) / sum(d.revenue) * 100 END AS promo_share_pct
FROM d JOIN k USING (customer_id) WHERE d.year IS NOT NULL GROUP BY 1, 2"""

CATEGORY_MARGIN_EROSION_SQL = """WITH p AS (SELECT DISTINCT * FROM purchases),
a AS (SELECT pr.category, avg(p.margin) FILTER (WHERE p.is_promotional) AS promo_avg_margin,
             avg(p.margin) FILTER (WHERE NOT p.is_promotional) AS nonpromo_avg_margin,
             coalesce(sum(p.revenue), 0) AS rev,
             coalesce(sum(p.revenue) FILTER (WHERE p.is_promotional), 0) AS prev
      FROM p JOIN products pr USING (product_id) WHERE pr.category IS NOT NULL GROUP BY 1)
SELECT category, promo_avg_margin, nonpromo_avg_margin, nonpromo_avg_margin - promo_avg_margin AS margin_loss_per_promo_order,
       CASE WHEN nonpromo_avg_margin <> 0 THEN (nonpromo_avg_margin - promo_avg_margin) / nonpromo_avg_margin * 100 END AS erosion_pct,
       CASE WHEN rev <> 0 THEN prev / rev * 100 END AS promo_revenue_share_pct
FROM a"""

CUSTOMER_FEATURE_SNAPSHOTS_SQL = f"""WITH p AS (SELECT DISTINCT * FROM purchases),
d AS (SELECT customer_id, {_DATE} AS d, discount_pct, is_promotional FROM p WHERE customer_id IS NOT NULL),
s AS (SELECT (DATE '2021-01-01' + to_months(3 * (i + 1)) - INTERVAL 1 DAY)::DATE AS snapshot_date FROM range(16) t(i)),
j AS (SELECT s.snapshot_date, d.* FROM s JOIN d ON d.d <= s.snapshot_date),
a AS (SELECT snapshot_date, customer_id, count(*) AS total_transactions,
             round_even(count(*) FILTER (WHERE is_promotional) / count(*) * 10000, 0) / 10000 AS r,
             avg(discount_pct) AS avg_discount_pct, max(d) AS last_d
      FROM j GROUP BY 1, 2)
SELECT snapshot_date, customer_id, total_transactions::BIGINT AS total_transactions, r AS promo_dependency_ratio,
       avg_discount_pct, round_even((0.5 * r + 0.5 * (avg_discount_pct / 100)) * 10000, 0) / 10000 AS discount_hunger_score,
       date_diff('day', last_d, snapshot_date)::INTEGER AS recency_days
FROM a"""


# Discount bands: upper bounds (inclusive) and labels, in band order; above the last bound is "30+".
DISCOUNT_BANDS = ((0.0, "none"), (10.0, "0-10"), (20.0, "10-20"), (30.0, "20-30"))
TOP_BAND = "30+"


def discount_band(c="discount_pct"):
    """Band label and order of a discount: none, 0-10, 10-20, 20-30, 30+ (upper bounds inclusive)."""
    x = F.col(c)
    label = F.when(x.isNull(), F.lit(None))
    order = F.when(x.isNull(), F.lit(None))
    for i, (bound, name) in enumerate(DISCOUNT_BANDS):
        label = label.when(x <= bound, F.lit(name))
        order = order.when(x <= bound, F.lit(i + 1))
    return label.otherwise(F.lit(TOP_BAND)), order.otherwise(F.lit(len(DISCOUNT_BANDS) + 1))


def discount_band_response(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category and discount band: purchases, buyers, revenue and margin.

    Shows where deeper discounts stop adding purchases while margin keeps
    falling. Purchases are summarised per (product, band) before the product
    join, so the join sees one row per product and band.
    """
    facts = distinct_purchases(purchases, ["product_id", "customer_id", "discount_pct", "revenue", "margin"])
    label, order = discount_band()
    banded = facts.withColumn("discount_band", label).withColumn("band_order", order.cast("int")).where(
        F.col("discount_band").isNotNull())
    cat = product_dimension(products, ["category"]).where(F.col("category").isNotNull())
    per_product = banded.groupBy("product_id", "discount_band", "band_order", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev"), F.sum("margin").alias("mar"),
        F.count("margin").alias("mar_n"))
    joined = per_product.join(cat, "product_id")
    out = joined.groupBy("category", "discount_band", "band_order").agg(
        F.sum("n").cast("bigint").alias("purchases"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("rev"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("mar"), F.lit(0.0)).alias("margin"),
        F.sum("mar_n").alias("mar_n"))
    share = F.col("purchases") / F.sum("purchases").over(Window.partitionBy("category")) * 100
    return out.select("category", "discount_band", "band_order", "purchases", "customers", "revenue", "margin",
                      ratio("margin", "mar_n").alias("avg_margin"), share.alias("purchase_share_pct"))


def monthly_margin_erosion(purchases: DataFrame) -> DataFrame:
    """Per month: mean margin of promotional and other purchases, loss per promo order and erosion %."""
    facts = distinct_purchases(purchases, ["transaction_date", "margin", "is_promotional"])
    promo = F.col("is_promotional")
    monthly = (facts.withColumn("month", F.date_format(purchase_date("transaction_date"), "yyyy-MM"))
               .where(F.col("month").isNotNull())
               .groupBy("month")
               .agg(F.avg(F.when(promo, F.col("margin"))).alias("promo_avg_margin"),
                    F.avg(F.when(~promo, F.col("margin"))).alias("nonpromo_avg_margin")))
    loss = F.col("nonpromo_avg_margin") - F.col("promo_avg_margin")
    return monthly.select("month", "promo_avg_margin", "nonpromo_avg_margin",
                          loss.alias("margin_loss_per_promo_order"),
                          (ratio(loss, "nonpromo_avg_margin") * 100).alias("erosion_pct"))


DISCOUNT_BAND_RESPONSE_SQL = """WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT pr.category, p.customer_id, p.revenue, p.margin,
             CASE WHEN p.discount_pct <= 0 THEN 'none' WHEN p.discount_pct <= 10 THEN '0-10'
                  WHEN p.discount_pct <= 20 THEN '10-20' WHEN p.discount_pct <= 30 THEN '20-30' ELSE '30+' END
                 AS discount_band,
             (CASE WHEN p.discount_pct <= 0 THEN 1 WHEN p.discount_pct <= 10 THEN 2 WHEN p.discount_pct <= 20 THEN 3
                  WHEN p.discount_pct <= 30 THEN 4 ELSE 5 END)::INTEGER AS band_order
      FROM p JOIN products pr USING (product_id)
      WHERE pr.category IS NOT NULL AND p.discount_pct IS NOT NULL),
a AS (SELECT category, discount_band, band_order, count(*)::BIGINT AS purchases,
             count(DISTINCT customer_id)::BIGINT AS customers, coalesce(sum(revenue), 0) AS revenue,
             coalesce(sum(margin), 0) AS margin, avg(margin) AS avg_margin
      FROM b GROUP BY 1, 2, 3)
SELECT category, discount_band, band_order, purchases, customers, revenue, margin, avg_margin,
       purchases / sum(purchases) OVER (PARTITION BY category) * 100 AS purchase_share_pct
FROM a"""

MONTHLY_MARGIN_EROSION_SQL = f"""WITH p AS (SELECT DISTINCT * FROM purchases),
m AS (SELECT strftime({_DATE}, '%Y-%m') AS month,
             avg(margin) FILTER (WHERE is_promotional) AS promo_avg_margin,
             avg(margin) FILTER (WHERE NOT is_promotional) AS nonpromo_avg_margin
      FROM p GROUP BY 1)
SELECT month, promo_avg_margin, nonpromo_avg_margin, nonpromo_avg_margin - promo_avg_margin AS margin_loss_per_promo_order,
       CASE WHEN nonpromo_avg_margin <> 0
            THEN (nonpromo_avg_margin - promo_avg_margin) / nonpromo_avg_margin * 100 END AS erosion_pct
FROM m WHERE month IS NOT NULL"""


def brand_tier_dependency(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per product brand tier: purchases, full-price share, mean discount and margin, promotional revenue share.

    Purchases are summarised per product first (combined map-side), then joined
    to the product table once per product.
    """
    facts = distinct_purchases(purchases, ["product_id", "purchased_at_full_price", "discount_pct", "margin",
                                           "revenue", "is_promotional"])
    fp = F.col("purchased_at_full_price").cast("double")
    per_product = facts.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(fp).alias("fp_sum"), F.count(fp).alias("fp_n"),
        F.sum("discount_pct").alias("d_sum"), F.count("discount_pct").alias("d_n"),
        F.sum("margin").alias("m_sum"), F.count("margin").alias("m_n"),
        F.sum("revenue").alias("rev"), F.sum(_promo_rev()).alias("prev"))
    tiers = product_dimension(products, ["brand_tier"]).where(F.col("brand_tier").isNotNull())
    agg = per_product.join(tiers, "product_id").groupBy("brand_tier").agg(
        *[F.sum(c).alias(c) for c in ("n", "fp_sum", "fp_n", "d_sum", "d_n", "m_sum", "m_n")],
        F.coalesce(F.sum("rev"), F.lit(0.0)).alias("rev"), F.coalesce(F.sum("prev"), F.lit(0.0)).alias("prev"))
    return agg.select("brand_tier", F.col("n").cast("bigint").alias("purchases"),
                      (ratio("fp_sum", "fp_n") * 100).alias("full_price_pct"),
                      ratio("d_sum", "d_n").alias("avg_discount"),
                      ratio("m_sum", "m_n").alias("avg_margin"),
                      (ratio("prev", "rev") * 100).alias("promo_revenue_share_pct"))


BRAND_TIER_DEPENDENCY_SQL = """WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT pr.brand_tier, count(*)::BIGINT AS purchases,
       avg(p.purchased_at_full_price::DOUBLE) * 100 AS full_price_pct,
       avg(p.discount_pct) AS avg_discount, avg(p.margin) AS avg_margin,
       CASE WHEN coalesce(sum(p.revenue), 0) <> 0
            THEN coalesce(sum(p.revenue) FILTER (WHERE p.is_promotional), 0) / sum(p.revenue) * 100 END
           AS promo_revenue_share_pct
FROM p JOIN products pr USING (product_id) WHERE pr.brand_tier IS NOT NULL GROUP BY pr.brand_tier"""
