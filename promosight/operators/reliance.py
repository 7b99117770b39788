"""How buying changes once customers know promotions, and what less discount would bring.

Purchases are summed per customer and day before anything is measured from a
customer's first one. That spreads an account with a large part of all purchases over the tasks that read
them, and leaves at most one row for each of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promosight.functions import AFFINITY_LABELS, purchase_date, ratio
from promosight.operators.curation import distinct_purchases
from promosight.operators.star import broadcast_if_small, clean_customers

PERIODS, PERIOD_DAYS = 12, 30


def customer_days(purchases: DataFrame, columns, *sums) -> DataFrame:
    """``sums`` over the distinct dated purchases of each customer and ``day``, from the named purchase columns."""
    facts = distinct_purchases(purchases, ["customer_id", "transaction_date", *columns])
    return (facts.withColumn("day", purchase_date()).where("customer_id is not null and day is not null")
            .groupBy("customer_id", "day").agg(*sums))


def full_price_after_first_promo(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Full-price buying by calendar months since the customer's first promotional purchase, per given affinity label.

    Purchases on the day of that first one or before it are left out, as are customers who never bought on promotion.
    """
    full = F.col("purchased_at_full_price")
    days = customer_days(purchases, ["is_promotional", "purchased_at_full_price", "revenue"],
                         F.max("is_promotional").alias("promo"), F.count(F.lit(1)).alias("purchases"), F.count(full).alias("known"),
                         F.count_if(full).alias("full_price"), F.sum(F.when(full, F.col("revenue"))).alias("revenue"))
    first = F.min(F.when(F.col("promo"), F.col("day"))).over(Window.partitionBy("customer_id"))
    months = (F.year("day") - F.year("first")) * 12 + F.month("day") - F.month("first")
    after = days.withColumn("first", first).where("day > first").groupBy("customer_id", months.alias("months_since")).agg(
        *(F.sum(c).alias(c) for c in ("purchases", "known", "full_price", "revenue")))
    labels = customers.where(F.col("discount_affinity_label").isin(*AFFINITY_LABELS)).select(
        "customer_id", F.col("discount_affinity_label").alias("affinity_label"))
    return (after.join(broadcast_if_small(labels), "customer_id").groupBy("affinity_label", "months_since")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("purchases").alias("purchases"),
                 (ratio(F.sum("full_price"), F.sum("known")) * 100).alias("full_price_pct"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("full_price_revenue")))


def promo_cohort_retention(purchases: DataFrame) -> DataFrame:
    """The first year, in 30-day periods, of customers whose first day had a promotional purchase and of all others.

    Only customers who could be watched for the whole year are counted. The purchases are summed
    to one row per first day, kind of customer and period, which is a small table.
    """
    days = customer_days(purchases, ["is_promotional", "margin"], F.count(F.lit(1)).alias("purchases"),
                         F.count_if("is_promotional").alias("promos"), F.sum("margin").alias("margin"))
    own = Window.partitionBy("customer_id")
    days = days.withColumn("first", F.min("day").over(own))
    won = F.max(F.when(F.col("day") == F.col("first"), F.col("promos") > 0)).over(own)
    period = F.least(F.floor(F.datediff("day", "first") / PERIOD_DAYS), F.lit(PERIODS)).cast("int")
    sums = [F.sum(c).alias(c) for c in ("purchases", "promos", "margin")]
    small = (days.withColumns({"acquired_by": F.when(won, "promotion").otherwise("regular"), "period": period})
             .groupBy("customer_id", "first", "acquired_by", "period").agg(*sums, F.max("day").alias("last"))
             .groupBy("first", "acquired_by", "period").agg(*sums, F.max("last").alias("last"), F.count(F.lit(1)).alias("active_customers")))
    latest = F.max("last").over(Window.partitionBy())
    watched = small.withColumn("latest", latest).where(F.datediff("latest", "first") >= PERIODS * PERIOD_DAYS - 1)
    found = watched.groupBy("acquired_by").pivot("period", list(range(PERIODS))).agg(
        F.struct(F.sum("active_customers").alias("active"), *sums))
    empty = F.struct(*(F.lit(0).alias(c) for c in ("active", "purchases", "promos")), F.lit(0.0).alias("margin"))
    rows = found.select("acquired_by", F.posexplode(F.array(*(F.coalesce(F.when(F.col(f"`{p}`.active").isNotNull(), F.col(f"`{p}`")), empty)
                                                              for p in range(PERIODS)))).alias("period", "p"))
    kind = Window.partitionBy("acquired_by")
    customers = F.max(F.when(F.col("period") == 0, F.col("p.active"))).over(kind)
    return rows.withColumn("customers", customers).select(
        "acquired_by", "period", "customers", F.col("p.active").alias("active_customers"), (ratio("p.active", "customers") * 100).alias("retention_pct"),
        (ratio("p.promos", "p.purchases") * 100).alias("promo_pct"),
        (F.sum("p.margin").over(kind.orderBy("period")) / F.col("customers")).alias("margin_per_customer"))


def margin_recovery_simulation(purchases: DataFrame, customers: DataFrame, points: float = 5.0) -> DataFrame:
    """Margin per segment if the average discount of customers labelled Addicted fell by ``points``.

    Every discount shrinks by the same factor; items sold, list values and costs stay. The gain is thus a fixed share of what the
    discounts gave away, so that one scan gathers all that any value of ``points`` needs.
    """
    if points < 0:
        raise ValueError("points must not be negative")
    given = F.col("revenue") / (1 - F.col("discount_pct") / 100) * F.col("discount_pct") / 100
    sums = [F.sum(c).alias(c) for c in ("purchases", "discounts", "margin", "given")]
    spent = (distinct_purchases(purchases, ["customer_id", "revenue", "margin", "discount_pct"])
             .where("revenue is not null and discount_pct >= 0 and discount_pct < 100")
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("discount_pct").alias("discounts"),
                                         F.sum("margin").alias("margin"), F.sum(given).alias("given")))
    addicted = clean_customers(customers).where("discount_affinity_label = 'Addicted' and segment is not null").select("customer_id", "segment")
    average = F.col("avg_discount_pct")
    cut = F.when(average > 0, F.least(F.lit(float(points)) / average, F.lit(1.0))).otherwise(0.0)
    return (spent.join(broadcast_if_small(addicted), "customer_id").groupBy("segment").agg(*sums)
            .withColumn("avg_discount_pct", F.col("discounts") / F.col("purchases"))
            .withColumn("recovered_margin", F.col("given") * cut)
            .select("segment", "purchases", "avg_discount_pct", F.greatest(average - points, F.lit(0.0)).alias("projected_avg_discount_pct"),
                    "margin", (F.col("margin") + F.col("recovered_margin")).alias("projected_margin"), "recovered_margin"))


# Independent SQL (DuckDB).
_DATED = """WITH p AS (SELECT DISTINCT * FROM purchases),
d AS (SELECT *, CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
                     THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END AS day FROM p),
t AS (SELECT * FROM d WHERE day IS NOT NULL AND customer_id IS NOT NULL)"""

FULL_PRICE_AFTER_FIRST_PROMO_SQL = _DATED + """,
f AS (SELECT customer_id, min(day) AS first FROM t WHERE is_promotional GROUP BY 1)
SELECT discount_affinity_label AS affinity_label, date_diff('month', first, day)::INTEGER AS months_since,
       count(DISTINCT customer_id)::BIGINT AS customers, count(*)::BIGINT AS purchases,
       avg(purchased_at_full_price::DOUBLE) * 100 AS full_price_pct,
       coalesce(sum(revenue) FILTER (WHERE purchased_at_full_price), 0) AS full_price_revenue
FROM t JOIN f USING (customer_id) JOIN customers USING (customer_id)
WHERE day > first AND discount_affinity_label IN ('Healthy', 'At-Risk', 'Addicted') GROUP BY 1, 2"""

PROMO_COHORT_RETENTION_SQL = _DATED + """,
f AS (SELECT customer_id, min(day) AS first FROM t GROUP BY 1),
c AS (SELECT customer_id, first, CASE WHEN bool_or(is_promotional) THEN 'promotion' ELSE 'regular' END AS acquired_by
      FROM t JOIN f USING (customer_id) WHERE day = first AND first <= (SELECT max(day) FROM t) - 359 GROUP BY 1, 2),
n AS (SELECT acquired_by, count(*) AS customers FROM c GROUP BY 1),
g AS (SELECT acquired_by, customers, period FROM n, range(12) r(period)),
s AS (SELECT acquired_by, (day - first) // 30 AS period, customer_id, is_promotional, margin FROM t JOIN c USING (customer_id))
SELECT acquired_by, g.period::INTEGER AS period, any_value(customers)::BIGINT AS customers,
       count(DISTINCT customer_id)::BIGINT AS active_customers, count(DISTINCT customer_id) / any_value(customers) * 100 AS retention_pct,
       avg(is_promotional::DOUBLE) * 100 AS promo_pct,
       (SELECT sum(margin) FROM s x WHERE x.acquired_by = g.acquired_by AND x.period <= g.period) / any_value(customers) AS margin_per_customer
FROM g LEFT JOIN s USING (acquired_by, period) GROUP BY g.acquired_by, g.period"""

MARGIN_RECOVERY_SIMULATION_SQL = """WITH p AS (SELECT DISTINCT * FROM purchases),
c AS (SELECT customer_id, CASE lower(trim(segment)) WHEN 'premium' THEN 'Premium' WHEN 'regular' THEN 'Regular' WHEN 'budget' THEN 'Budget' END
             AS segment FROM customers WHERE discount_affinity_label = 'Addicted'),
s AS (SELECT segment, revenue, margin, discount_pct AS d, avg(discount_pct) OVER (PARTITION BY segment) AS average
      FROM p JOIN c USING (customer_id) WHERE segment IS NOT NULL AND revenue IS NOT NULL AND discount_pct >= 0 AND discount_pct < 100),
n AS (SELECT *, CASE WHEN average > 0 THEN d * greatest(0, 1 - 5 / average) ELSE d END AS new FROM s)
SELECT segment, count(*)::BIGINT AS purchases, avg(d) AS avg_discount_pct, avg(new) AS projected_avg_discount_pct, sum(margin) AS margin,
       sum(margin + revenue / (1 - d / 100) * (d - new) / 100) AS projected_margin,
       sum(revenue / (1 - d / 100) * (d - new) / 100) AS recovered_margin
FROM n GROUP BY 1"""
