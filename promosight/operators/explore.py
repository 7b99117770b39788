"""Segment and product exploration over a filtered slice of enriched purchases.

:func:`filter_slice` applies eight tests to the enriched purchase table; the
other functions aggregate a slice. Range tests on purchase columns reach the
Parquet scan as pushed filters, and tests on customer or product attributes are
pushed into the dimension side of each join, which also turns the outer joins
into inner ones.

Shares called ``*_pct`` of rows are shares of purchase rows; shares of
customers say so and use exact distinct counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promosight.functions import AFFINITY_LABELS, CITY_TIERS, LOYALTY_TIERS, SEGMENTS, code_of, round_half_even
from promosight.operators.star import build_master

SLICE_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "transaction_date", "year", "revenue", "margin",
    "discount_pct", "purchased_at_full_price", "campaign_exposure_count", "age", "city_tier", "segment",
    "loyalty_tier", "preferred_channel", "discount_affinity_label", "product_name", "category", "sub_category",
)

TESTED_ATTRIBUTES = ("city_tier", "segment", "category", "discount_affinity_label", "age")


@dataclass(frozen=True)
class SliceFilter:
    """The eight tests of a slice. ``categories=None`` means every non-null category.

    Lists are membership tests (an empty list passes nothing); ranges are
    inclusive. A null value fails its test.
    """

    city_tiers: tuple = CITY_TIERS
    segments: tuple = SEGMENTS
    categories: tuple | None = None
    affinities: tuple = AFFINITY_LABELS
    years: tuple = (2021, 2022, 2023, 2024)
    age: tuple = (18, 70)
    exposure: tuple = (0, 50)
    discount: tuple = (0.0, 35.0)

    def attribute_condition(self):
        """The tests on customer and product attributes."""
        def member(col, values):
            values = list(values)
            return F.col(col).isin(values) if values else F.lit(False)

        return (member("city_tier", self.city_tiers)
                & member("segment", self.segments)
                & (F.col("category").isNotNull() if self.categories is None
                   else member("category", self.categories))
                & member("discount_affinity_label", self.affinities)
                & F.col("age").between(*self.age))

    def purchase_condition(self):
        """The tests on purchase columns alone. Repeated deliveries of a purchase are identical,
        so these can run before de-duplication and reach the Parquet scan."""
        from promosight.functions import purchase_date

        years = list(self.years)
        year_ok = F.year(purchase_date("transaction_date")).isin(years) if years else F.lit(False)
        return (F.col("campaign_exposure_count").between(*self.exposure)
                & F.col("discount_pct").between(*self.discount)
                & year_ok)


DEFAULT_SLICE = SliceFilter()

# Working-age buyers who lean on discounts for the goods that are promoted most.
BARGAIN_SLICE = SliceFilter(city_tiers=("Tier 1", "Tier 2"), segments=("Budget", "Regular"), categories=("Electronics", "Beauty"),
                            affinities=("At-Risk", "Addicted"), years=(2023, 2024), age=(25, 45))


def filter_slice(purchases: DataFrame, customers: DataFrame, products: DataFrame,
                 flt: SliceFilter = DEFAULT_SLICE, columns=SLICE_COLUMNS) -> DataFrame:
    """Enriched purchases passing all eight tests of ``flt``; only ``columns`` and the tested ones are read."""
    master = build_master(purchases.where(flt.purchase_condition()), customers, products,
                          columns={*columns, *TESTED_ATTRIBUTES})
    return master.where(flt.attribute_condition()).select(*columns)


def dimension_values(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Sorted distinct filter values: categories of purchased products and buying customer ids.

    Distinct values do not change with repeated deliveries, so purchases are
    read once and exploded into (dimension, id) pairs; the distinct pairs meet
    the product table once (only product pairs can match) and the result is made
    distinct as (dimension, value).
    """
    from promosight.operators.star import product_dimension

    pairs = F.explode(F.array(F.struct(F.lit("category").alias("dimension"), F.col("product_id").alias("id")),
                              F.struct(F.lit("customer_id").alias("dimension"), F.col("customer_id").alias("id"))))
    ids = purchases.select(pairs.alias("p")).select("p.*").where(F.col("id").isNotNull()).distinct()
    cats = product_dimension(products, ["category"])
    joined = ids.join(cats, (ids["dimension"] == F.lit("category")) & (ids["id"] == cats["product_id"]), "left")
    value = F.when(F.col("dimension") == "category", F.col("category")).otherwise(F.col("id").cast("string"))
    return (joined.select("dimension", value.alias("value")).where(F.col("value").isNotNull())
            .distinct().orderBy("dimension", "value"))


def _fp():
    """Full-price flag as 0/1; nulls stay null so means skip them."""
    return F.col("purchased_at_full_price").cast("double")


def slice_kpis(sl: DataFrame) -> DataFrame:
    """Customers, % of them Addicted, full-price % of rows, discount when discounted, margin."""
    agg = sl.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(F.when(F.col("discount_affinity_label") == "Addicted", F.col("customer_id")))
        .alias("addicted_customers"),
        (F.avg(_fp()) * 100).alias("full_price_pct"),
        F.avg(F.when(F.col("discount_pct") > 0, F.col("discount_pct"))).alias("avg_discount_when_discounted"),
        F.avg("margin").alias("avg_margin"))
    addicted = F.coalesce(F.try_divide(F.col("addicted_customers").cast("double"),
                                       F.col("customers").cast("double")) * 100, F.lit(0.0))
    return agg.select("customers", addicted.alias("addicted_pct"), "full_price_pct",
                      "avg_discount_when_discounted", "avg_margin")


def _label_mix(sl: DataFrame, group: str, total_name: str) -> DataFrame:
    """Distinct customers per (group, label) and per group, with the rounded share.

    One ``rollup`` over the distinct (group, label, customer) rows gives both
    levels in a single pass; the group total is then read off the small
    aggregated result with a window, so the slice is computed once.
    """
    distinct = (sl.where(F.col(group).isNotNull() & F.col("customer_id").isNotNull())
                .select(group, F.col("discount_affinity_label").alias("label"), "customer_id")
                .distinct())
    levels = distinct.rollup(group, "label").agg(F.count_distinct("customer_id").alias("customers"),
                                                 F.grouping_id().alias("_level"))
    levels = levels.where(F.col(group).isNotNull() & (F.col("_level") <= 1))
    total = F.max(F.when(F.col("_level") == 1, F.col("customers"))).over(Window.partitionBy(group))
    out = levels.withColumn(total_name, total).where(F.col("_level") == 0).drop("_level")
    return out.withColumn("pct", round_half_even(F.col("customers") / F.col(total_name) * 100, 1))


def affinity_mix_by_city(sl: DataFrame) -> DataFrame:
    """Affinity label mix of distinct customers within each city tier."""
    return _label_mix(sl, "city_tier", "tier_customers").select(
        "city_tier", "label", "customers", "tier_customers", "pct")


def affinity_mix_by_channel(sl: DataFrame) -> DataFrame:
    """Affinity label mix of distinct customers within each preferred channel (null channel left out)."""
    return _label_mix(sl, "preferred_channel", "channel_customers").select(
        "preferred_channel", "label", "customers", "channel_customers", "pct")


def approx_affinity_mix_by_city(sl: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per (tier, label) and per tier, from HyperLogLog++ sketches.

    Sketches merge map-side, so no per-customer shuffle is needed; one
    ``rollup`` gives both levels in a single pass. ``rsd`` is the target
    relative standard deviation of each estimate.
    """
    rows = sl.where(F.col("city_tier").isNotNull()).select(
        "city_tier", F.col("discount_affinity_label").alias("label"), "customer_id")
    levels = rows.rollup("city_tier", "label").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est"),
        F.grouping_id().alias("_level"))
    levels = levels.where(F.col("city_tier").isNotNull() & (F.col("_level") <= 1))
    total = F.max(F.when(F.col("_level") == 1, F.col("customers_est"))).over(Window.partitionBy("city_tier"))
    out = levels.withColumn("tier_customers_est", total).where(F.col("_level") == 0)
    return out.select("city_tier", "label", "customers_est", "tier_customers_est",
                      (F.try_divide(F.col("customers_est"), F.col("tier_customers_est")) * 100).alias("pct"))


def full_price_by_segment(sl: DataFrame) -> DataFrame:
    """Full-price share (%) of rows per (segment, affinity label)."""
    return (sl.groupBy("segment", F.col("discount_affinity_label").alias("label"))
            .agg((F.avg(_fp()) * 100).alias("full_price_pct")))


def margin_by_city_affinity(sl: DataFrame) -> DataFrame:
    """Mean margin per (city tier, affinity label)."""
    return (sl.groupBy("city_tier", F.col("discount_affinity_label").alias("label"))
            .agg(F.avg("margin").alias("avg_margin")))


def product_stats(sl: DataFrame) -> DataFrame:
    """Per product: purchases, full-price purchases and rate, discount, margin, revenue, Addicted rows."""
    agg = (sl.groupBy("product_id", "product_name", "category", "sub_category")
           .agg(F.count(F.lit(1)).alias("total_txns"),
                F.count_if(F.col("purchased_at_full_price")).alias("full_price_txns"),
                F.avg("discount_pct").alias("avg_discount"),
                F.avg("margin").alias("avg_margin"),
                F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
                F.count_if(F.col("discount_affinity_label") == "Addicted").alias("addicted_txns")))
    return (agg.withColumn("full_price_rate", F.col("full_price_txns") / F.col("total_txns"))
            .withColumn("addicted_pct", F.col("addicted_txns") / F.col("total_txns") * 100))


def worst_products(stats: DataFrame, n: int = 15, min_txns: int = 50) -> DataFrame:
    """The ``n`` products with the lowest full-price rate among those with ``min_txns`` purchases.

    A top-k: Spark keeps the best ``n`` per task and merges them, with no full
    sort. Ties go to the lower product id; ``rank`` runs 1..n. All columns of
    ``stats`` are kept.
    """
    if n < 1:
        raise ValueError("n must be positive")
    top = (stats.where(F.col("total_txns") >= min_txns)
           .orderBy("full_price_rate", "product_id").limit(n))
    return top.withColumn("rank", F.row_number().over(Window.orderBy("full_price_rate", "product_id")))


TOP_PRODUCTS_RANGE = (5, 30)


def discount_dependent_products(stats: DataFrame, n: int = 15, min_txns: int = 50) -> DataFrame:
    """Ranked products that most rarely sell at full price (see :func:`worst_products`); ``n`` is 5 to 30."""
    low, high = TOP_PRODUCTS_RANGE
    if not low <= n <= high:
        raise ValueError(f"n must be between {low} and {high}")
    return (worst_products(stats, n, min_txns)
            .select("rank", "product_id", "product_name", "category", "total_txns", "full_price_rate",
                    "avg_discount", "avg_margin", "total_revenue", "addicted_pct"))


def dependent_product_categories(worst: DataFrame) -> DataFrame:
    """Count and % of the selected products per category (null category is its own row)."""
    counts = worst.groupBy("category").agg(F.count(F.lit(1)).alias("products"))
    return counts.withColumn("pct", F.col("products") / F.sum("products").over(Window.partitionBy()) * 100)


def product_report(worst: DataFrame) -> DataFrame:
    """Display table of :func:`worst_products` rows with rounded, still numeric figures."""
    return (worst
            .select("rank", "product_name", "category", "sub_category", "total_txns",
                    round_half_even(F.col("full_price_rate") * 100, 1).alias("full_price_pct"),
                    round_half_even("avg_discount", 1).alias("avg_discount"),
                    round_half_even("avg_margin", 0).alias("avg_margin"),
                    round_half_even("addicted_pct", 1).alias("addicted_pct"),
                    round_half_even(F.col("total_revenue") / 1e6, 2).alias("revenue_m"))
            .orderBy("rank"))


def age_profile(sl: DataFrame) -> DataFrame:
    """Per exact age: full-price rate (0-1 and %), mean discount and distinct customers."""
    return (sl.groupBy("age")
            .agg(F.avg(_fp()).alias("full_price_rate"),
                 (F.avg(_fp()) * 100).alias("full_price_pct"),
                 F.avg("discount_pct").alias("avg_discount"),
                 F.count_distinct("customer_id").alias("customers")))


def full_price_by_loyalty(sl: DataFrame) -> DataFrame:
    """Full-price share (%) of rows per (loyalty tier, segment), ordered Gold, Silver, Bronze."""
    return (sl.where(F.col("loyalty_tier").isNotNull())
            .groupBy("loyalty_tier", "segment")
            .agg((F.avg(_fp()) * 100).alias("full_price_pct"))
            .withColumn("tier_order", code_of("loyalty_tier", LOYALTY_TIERS))
            .select("loyalty_tier", "segment", "tier_order", "full_price_pct")
            .orderBy("tier_order", "segment"))


MATRIX_METRICS = ("addicted_pct", "at_risk_pct", "full_price_pct", "avg_discount", "avg_margin")


def city_segment_matrix(sl: DataFrame) -> DataFrame:
    """City tier by segment grid of five metrics, one row per (tier, metric), rounded to 0.1."""
    label = F.col("discount_affinity_label")
    cells = (sl.groupBy("city_tier", "segment")
             .agg((F.avg((label == "Addicted").cast("double")) * 100).alias("addicted_pct"),
                  (F.avg((label == "At-Risk").cast("double")) * 100).alias("at_risk_pct"),
                  (F.avg(_fp()) * 100).alias("full_price_pct"),
                  F.avg("discount_pct").alias("avg_discount"),
                  F.avg("margin").alias("avg_margin")))
    long = cells.unpivot(["city_tier", "segment"], list(MATRIX_METRICS), "metric", "value")
    wide = long.groupBy("city_tier", "metric").pivot("segment", list(SEGMENTS)).agg(F.first("value"))
    return wide.select("city_tier", "metric", *[round_half_even(s, 1).alias(s) for s in SEGMENTS])


def category_affinity_matrix(sl: DataFrame) -> DataFrame:
    """Category by affinity label grid of the full-price share (%), rounded to 0.1."""
    wide = (sl.groupBy("category")
            .pivot("discount_affinity_label", list(AFFINITY_LABELS))
            .agg(F.avg(_fp()) * 100))
    return wide.select("category", *[round_half_even(F.col(f"`{lab}`"), 1).alias(lab.replace("-", "_"))
                                     for lab in AFFINITY_LABELS])


# Independent SQL (DuckDB) for the slice and its analyses.
def _canon(col, values):
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"CASE lower(trim({col})) {whens} END AS {col}"


_DATE = ("CASE WHEN regexp_full_match(substr(p.transaction_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}') "
         "THEN try_strptime(substr(p.transaction_date, 1, 10), '%Y-%m-%d')::DATE END")

MASTER_CTE = f"""WITH p AS (SELECT DISTINCT * FROM purchases),
c AS (SELECT customer_id, CASE WHEN age BETWEEN 18 AND 120 THEN age END AS age, gender,
             {_canon('city_tier', CITY_TIERS)}, {_canon('segment', SEGMENTS)}, price_sensitivity_score,
             {_canon('loyalty_tier', LOYALTY_TIERS)}, {_canon('preferred_channel', ('App', 'Website', 'In-Store'))},
             discount_affinity_label FROM customers),
m AS (SELECT p.transaction_id, p.customer_id, p.product_id, p.campaign_id, {_DATE} AS transaction_date,
             year({_DATE})::INTEGER AS year, strftime({_DATE}, '%Y-%m') AS month,
             p.revenue, p.margin, p.discount_pct, p.is_promotional, p.purchased_at_full_price,
             p.days_since_last_purchase, p.campaign_exposure_count,
             c.age, c.gender, c.city_tier, c.segment, c.price_sensitivity_score, c.loyalty_tier,
             c.preferred_channel, c.discount_affinity_label,
             pr.product_name, pr.category, pr.sub_category, pr.brand_tier,
             k.campaign_type, k.campaign_number_of_type, k.channel AS campaign_channel
      FROM p LEFT JOIN c USING (customer_id) LEFT JOIN products pr USING (product_id)
             LEFT JOIN campaigns k USING (campaign_id))"""

SLICE_CTE = MASTER_CTE + """,
s AS (SELECT * FROM m
      WHERE city_tier IN ('Tier 1', 'Tier 2', 'Tier 3') AND segment IN ('Premium', 'Regular', 'Budget')
        AND category IS NOT NULL AND discount_affinity_label IN ('Healthy', 'At-Risk', 'Addicted')
        AND year IN (2021, 2022, 2023, 2024) AND age BETWEEN 18 AND 70
        AND campaign_exposure_count BETWEEN 0 AND 50 AND discount_pct BETWEEN 0 AND 35)"""

BUILD_MASTER_PURCHASES_SQL = MASTER_CTE + "\nSELECT * FROM m"

FILTER_SLICE_SQL = SLICE_CTE + "\nSELECT " + ", ".join(SLICE_COLUMNS) + " FROM s"

SLICE_KPIS_SQL = SLICE_CTE + """
SELECT count(DISTINCT customer_id)::BIGINT AS customers,
       coalesce(count(DISTINCT customer_id) FILTER (WHERE discount_affinity_label = 'Addicted')
                / nullif(count(DISTINCT customer_id), 0) * 100, 0) AS addicted_pct,
       avg(purchased_at_full_price::DOUBLE) * 100 AS full_price_pct,
       avg(discount_pct) FILTER (WHERE discount_pct > 0) AS avg_discount_when_discounted,
       avg(margin) AS avg_margin
FROM s"""

AFFINITY_MIX_BY_CITY_SQL = SLICE_CTE + """,
d AS (SELECT city_tier, discount_affinity_label AS label, count(DISTINCT customer_id) AS customers
      FROM s GROUP BY 1, 2),
t AS (SELECT city_tier, count(DISTINCT customer_id) AS tier_customers FROM s GROUP BY 1)
SELECT city_tier, label, customers::BIGINT AS customers, tier_customers::BIGINT AS tier_customers,
       round_even(customers / tier_customers * 100 * 10, 0) / 10 AS pct
FROM d JOIN t USING (city_tier)"""

AFFINITY_MIX_BY_CHANNEL_SQL = SLICE_CTE + """,
d AS (SELECT preferred_channel, discount_affinity_label AS label, count(DISTINCT customer_id) AS customers
      FROM s WHERE preferred_channel IS NOT NULL GROUP BY 1, 2),
t AS (SELECT preferred_channel, count(DISTINCT customer_id) AS channel_customers
      FROM s WHERE preferred_channel IS NOT NULL GROUP BY 1)
SELECT preferred_channel, label, customers::BIGINT AS customers, channel_customers::BIGINT AS channel_customers,
       round_even(customers / channel_customers * 100 * 10, 0) / 10 AS pct
FROM d JOIN t USING (preferred_channel)"""

FULL_PRICE_BY_SEGMENT_SQL = SLICE_CTE + """
SELECT segment, discount_affinity_label AS label, avg(purchased_at_full_price::DOUBLE) * 100 AS full_price_pct
FROM s GROUP BY 1, 2"""

MARGIN_BY_CITY_AFFINITY_SQL = SLICE_CTE + """
SELECT city_tier, discount_affinity_label AS label, avg(margin) AS avg_margin FROM s GROUP BY 1, 2"""

PRODUCT_STATS_SQL = SLICE_CTE + """,
a AS (SELECT product_id, product_name, category, sub_category, count(*)::BIGINT AS total_txns,
             count(*) FILTER (WHERE purchased_at_full_price)::BIGINT AS full_price_txns,
             avg(discount_pct) AS avg_discount, avg(margin) AS avg_margin,
             coalesce(sum(revenue), 0) AS total_revenue,
             count(*) FILTER (WHERE discount_affinity_label = 'Addicted')::BIGINT AS addicted_txns
      FROM s GROUP BY 1, 2, 3, 4)
SELECT *, full_price_txns / total_txns AS full_price_rate, addicted_txns / total_txns * 100 AS addicted_pct FROM a"""

DISCOUNT_DEPENDENT_PRODUCTS_SQL = PRODUCT_STATS_SQL.replace(
    "SELECT *, full_price_txns / total_txns AS full_price_rate, addicted_txns / total_txns * 100 AS addicted_pct FROM a",
    """, st AS (SELECT *, full_price_txns / total_txns AS full_price_rate,
                 addicted_txns / total_txns * 100 AS addicted_pct FROM a)
SELECT (row_number() OVER (ORDER BY full_price_rate, product_id))::INTEGER AS rank, product_id, product_name,
       category, total_txns, full_price_rate, avg_discount, avg_margin, total_revenue, addicted_pct
FROM st WHERE total_txns >= 50 ORDER BY full_price_rate, product_id LIMIT 15""")

DEPENDENT_PRODUCT_CATEGORIES_SQL = f"""WITH w AS ({DISCOUNT_DEPENDENT_PRODUCTS_SQL})
SELECT category, count(*)::BIGINT AS products, count(*) / sum(count(*)) OVER () * 100 AS pct
FROM w GROUP BY category"""

PRODUCT_REPORT_SQL = f"""WITH w AS ({DISCOUNT_DEPENDENT_PRODUCTS_SQL.replace(
    "category, total_txns, full_price_rate", "category, sub_category, total_txns, full_price_rate")})
SELECT rank, product_name, category, sub_category, total_txns,
       round_even(full_price_rate * 100 * 10, 0) / 10 AS full_price_pct,
       round_even(avg_discount * 10, 0) / 10 AS avg_discount,
       round_even(avg_margin, 0) AS avg_margin,
       round_even(addicted_pct * 10, 0) / 10 AS addicted_pct,
       round_even(total_revenue / 1e6 * 100, 0) / 100 AS revenue_m
FROM w ORDER BY rank"""

AGE_PROFILE_SQL = SLICE_CTE + """
SELECT age, avg(purchased_at_full_price::DOUBLE) AS full_price_rate,
       avg(purchased_at_full_price::DOUBLE) * 100 AS full_price_pct,
       avg(discount_pct) AS avg_discount, count(DISTINCT customer_id)::BIGINT AS customers
FROM s GROUP BY age"""

FULL_PRICE_BY_LOYALTY_SQL = SLICE_CTE + """
SELECT loyalty_tier, segment,
       (CASE loyalty_tier WHEN 'Gold' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Bronze' THEN 3 END)::INTEGER AS tier_order,
       avg(purchased_at_full_price::DOUBLE) * 100 AS full_price_pct
FROM s WHERE loyalty_tier IS NOT NULL GROUP BY 1, 2 ORDER BY tier_order, segment"""

CITY_SEGMENT_MATRIX_SQL = SLICE_CTE + """,
cell AS (SELECT city_tier, segment,
                avg((discount_affinity_label = 'Addicted')::DOUBLE) * 100 AS addicted_pct,
                avg((discount_affinity_label = 'At-Risk')::DOUBLE) * 100 AS at_risk_pct,
                avg(purchased_at_full_price::DOUBLE) * 100 AS full_price_pct,
                avg(discount_pct) AS avg_discount, avg(margin) AS avg_margin
         FROM s GROUP BY 1, 2),
lng AS (UNPIVOT cell ON addicted_pct, at_risk_pct, full_price_pct, avg_discount, avg_margin
        INTO NAME metric VALUE value)
SELECT city_tier, metric,
       round_even(max(value) FILTER (WHERE segment = 'Premium') * 10, 0) / 10 AS Premium,
       round_even(max(value) FILTER (WHERE segment = 'Regular') * 10, 0) / 10 AS Regular,
       round_even(max(value) FILTER (WHERE segment = 'Budget') * 10, 0) / 10 AS Budget
FROM lng GROUP BY 1, 2"""

CATEGORY_AFFINITY_MATRIX_SQL = SLICE_CTE + """
SELECT category,
  round_even(avg(purchased_at_full_price::DOUBLE) FILTER (WHERE discount_affinity_label = 'Healthy') * 100 * 10, 0) / 10 AS Healthy,
  round_even(avg(purchased_at_full_price::DOUBLE) FILTER (WHERE discount_affinity_label = 'At-Risk') * 100 * 10, 0) / 10 AS At_Risk,
  round_even(avg(purchased_at_full_price::DOUBLE) FILTER (WHERE discount_affinity_label = 'Addicted') * 100 * 10, 0) / 10 AS Addicted
FROM s GROUP BY category"""

DIMENSION_VALUES_SQL = """WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT DISTINCT 'category' AS dimension, pr.category AS value FROM p JOIN products pr USING (product_id)
WHERE pr.category IS NOT NULL
UNION ALL
SELECT DISTINCT 'customer_id', customer_id::VARCHAR FROM p WHERE customer_id IS NOT NULL
ORDER BY 1, 2"""
