"""Data-quality checks of the purchase feed: rule violations, orphan keys, late loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosight.functions import purchase_date
from promosight.operators.curation import distinct_purchases, gather_copies

QUALITY_RULES = ("repeated_row", "bad_date", "null_revenue", "discount_out_of_range", "null_customer",
                 "unknown_customer", "unknown_product", "unknown_campaign", "late_load")


KEY_COLUMNS = ("customer_id", "product_id", "campaign_id")


def key_purchases(facts: DataFrame) -> DataFrame:
    """Distinct purchases and revenue per (key column, key value as text), one pass for all three keys.

    Each purchase is exploded into its non-null customer, product and campaign
    keys and counted per key value (combined map-side), so a hot key costs one
    partial row per task.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_column"), F.col(k).cast("string").alias("key_value"),
                 F.col("revenue").alias("revenue")) for k in KEY_COLUMNS]))
    keys = facts.select(pairs.alias("k")).select("k.*").where(F.col("key_value").isNotNull())
    return keys.groupBy("key_column", "key_value").agg(
        F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def dimension_keys(customers: DataFrame, products: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every non-null key of the three dimensions as (key column, key value as text)."""
    parts = [(customers, "customer_id"), (products, "product_id"), (campaigns, "campaign_id")]
    out = None
    for dim, key in parts:
        rows = dim.where(F.col(key).isNotNull()).select(F.lit(key).alias("key_column"),
                                                        F.col(key).cast("string").alias("key_value"))
        out = rows if out is None else out.unionByName(rows)
    return out.distinct()


def orphan_keys(facts: DataFrame, customers: DataFrame, products: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Key values of distinct purchases that match no dimension row, with purchases and revenue."""
    return key_purchases(facts).join(dimension_keys(customers, products, campaigns),
                                     ["key_column", "key_value"], "left_anti")


_RULE_ROW = "__purchases__"


def purchase_quality_report(purchases: DataFrame, customers: DataFrame, products: DataFrame,
                            campaigns: DataFrame, late_after_days: int = 7, task_rows: int = 250_000) -> DataFrame:
    """Rows failing each of nine rules; every rule is reported, with 0 when none fail.

    ``repeated_row`` counts rows repeating an earlier ``transaction_id``; the
    other rules count distinct purchases. ``late_load`` means loaded more than
    ``late_after_days`` days after the end of the purchase date.

    One pass: grouping identical rows counts deliveries per purchase; each
    purchase then becomes one rule row plus one row per non-null key, all
    summed in a single aggregate; an anti-join against the dimension keys keeps
    the rule row (it has no key) and the orphan keys. Each task groups about ``task_rows`` purchases at most,
    so that its memory does not grow with the table.
    """
    cols = ["transaction_id", "customer_id", "product_id", "campaign_id", "transaction_date", "revenue",
            "discount_pct", "loaded_at"]
    facts = gather_copies(purchases.select(*cols), cols, task_rows).groupBy(*cols).agg(F.count(F.lit(1)).alias("deliveries"))
    d = purchase_date("transaction_date")
    late = F.col("loaded_at") > F.date_add(d, late_after_days + 1).cast("timestamp")
    rule_flags = {
        "repeated_row": F.col("deliveries") - 1,
        "bad_date": d.isNull().cast("long"),
        "null_revenue": F.col("revenue").isNull().cast("long"),
        "discount_out_of_range": ((F.col("discount_pct") < 0) | (F.col("discount_pct") > 100)).cast("long"),
        "null_customer": F.col("customer_id").isNull().cast("long"),
        "late_load": F.coalesce(late, F.lit(False)).cast("long"),
    }
    zero = F.lit(0).cast("long")

    def row(kind, value, **flags):
        return F.struct(F.lit(kind).alias("key_column"), value.alias("key_value"),
                        *[F.coalesce(flags.get(r, zero), zero).alias(r) for r in rule_flags])

    rows = F.explode(F.array(row(_RULE_ROW, F.lit(None).cast("string"), **rule_flags),
                             *[row(k, F.col(k).cast("string")) for k in KEY_COLUMNS]))
    exploded = facts.select(rows.alias("r")).select("r.*").where(
        (F.col("key_column") == _RULE_ROW) | F.col("key_value").isNotNull())
    agg = exploded.groupBy("key_column", "key_value").agg(
        F.count(F.lit(1)).alias("purchases"), *[F.sum(r).alias(r) for r in rule_flags])
    survivors = agg.join(dimension_keys(customers, products, campaigns), ["key_column", "key_value"], "left_anti")
    is_rules = F.col("key_column") == _RULE_ROW
    totals = survivors.agg(
        *[F.coalesce(F.sum(F.when(is_rules, F.col(r))), zero).alias(r) for r in rule_flags],
        *[F.coalesce(F.sum(F.when(F.col("key_column") == k, F.col("purchases"))), zero).alias(
            f"unknown_{k.split('_')[0]}") for k in KEY_COLUMNS])
    return totals.unpivot([], list(QUALITY_RULES), "rule", "rows_failing").select(
        "rule", F.col("rows_failing").cast("bigint").alias("rows_failing"))


def orphan_key_report(purchases: DataFrame, customers: DataFrame, products: DataFrame,
                      campaigns: DataFrame) -> DataFrame:
    """Purchase keys that point to no customer, product or campaign, with purchases and revenue."""
    facts = distinct_purchases(purchases, ["customer_id", "product_id", "campaign_id", "revenue"])
    return orphan_keys(facts, customers, products, campaigns).select(
        "key_column", "key_value", "purchases", "revenue")


def late_arrival_report(purchases: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per load date: rows, distinct purchases, rows loaded more than ``late_after_days`` after
    their purchase date, and the largest lateness in days."""
    rows = purchases.select("transaction_id", "transaction_date", "loaded_at").withColumn(
        "load_date", F.to_date("loaded_at"))
    lateness = F.datediff("load_date", purchase_date("transaction_date"))
    return (rows.where(F.col("load_date").isNotNull())
            .groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("transaction_id").alias("purchases"),
                 F.count_if(lateness > late_after_days).alias("late_rows"),
                 F.max(lateness).alias("max_lateness_days")))


_DATE = ("CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}') "
         "THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END")

# Independent SQL (DuckDB).
PURCHASE_QUALITY_REPORT_SQL = f"""WITH p AS (SELECT DISTINCT * FROM purchases),
f AS (SELECT p.*, {_DATE} AS d,
             p.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = p.customer_id) AS uc,
             p.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products x WHERE x.product_id = p.product_id) AS up,
             p.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaigns k WHERE k.campaign_id = p.campaign_id) AS uk
      FROM p),
w AS (SELECT (SELECT count(*) - count(DISTINCT transaction_id) FROM purchases) AS repeated_row,
             count(*) FILTER (WHERE d IS NULL) AS bad_date,
             count(*) FILTER (WHERE revenue IS NULL) AS null_revenue,
             count(*) FILTER (WHERE discount_pct < 0 OR discount_pct > 100) AS discount_out_of_range,
             count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
             count(*) FILTER (WHERE uc) AS unknown_customer,
             count(*) FILTER (WHERE up) AS unknown_product,
             count(*) FILTER (WHERE uk) AS unknown_campaign,
             count(*) FILTER (WHERE loaded_at > (d + INTERVAL 8 DAY)) AS late_load
      FROM f)
SELECT rule, rows_failing::BIGINT AS rows_failing FROM (UNPIVOT w ON COLUMNS(*) INTO NAME rule VALUE rows_failing)"""

ORPHAN_KEY_REPORT_SQL = """WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT 'customer_id' AS key_column, customer_id::VARCHAR AS key_value, count(*)::BIGINT AS purchases,
       coalesce(sum(revenue), 0) AS revenue
FROM p WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'product_id', product_id::VARCHAR, count(*)::BIGINT, coalesce(sum(revenue), 0)
FROM p WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'campaign_id', campaign_id, count(*)::BIGINT, coalesce(sum(revenue), 0)
FROM p WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
GROUP BY campaign_id"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT loaded_at::DATE AS load_date, count(*)::BIGINT AS rows, count(DISTINCT transaction_id)::BIGINT AS purchases,
       count(*) FILTER (WHERE date_diff('day', {_DATE}, loaded_at::DATE) > 2)::BIGINT AS late_rows,
       max(date_diff('day', {_DATE}, loaded_at::DATE))::INTEGER AS max_lateness_days
FROM purchases WHERE loaded_at IS NOT NULL GROUP BY 1"""
