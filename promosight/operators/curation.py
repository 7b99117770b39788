"""Curation of raw tables: one row per purchase, parsed dates, validation.

Purchases arrive with byte-for-byte repeats (a purchase delivered twice). Every
analysis counts a purchase once, so the first step is always
:func:`distinct_purchases`. It shuffles on the whole projected row, and a row
occurs at most a few times, so that shuffle cannot skew.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosight.functions import purchase_date
from promosight.session import materialize

PURCHASE_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "campaign_id", "transaction_date", "year", "month",
    "revenue", "margin", "discount_pct", "is_promotional", "purchased_at_full_price",
    "days_since_last_purchase", "campaign_exposure_count", "loaded_at",
)

# Validation rules of a purchase, by name.
PURCHASE_RULES = ("bad_date", "null_revenue", "discount_out_of_range")


def distinct_purchases(purchases: DataFrame, columns=None) -> DataFrame:
    """One row per ``transaction_id``; repeated deliveries of a purchase count once.

    Repeated deliveries are identical rows, so a ``distinct`` over the needed
    columns removes them exactly. It runs as a hash aggregate with partial
    de-duplication before the shuffle (``dropDuplicates`` on the id alone would
    carry the text columns through ``first`` and plan a sort of the fact
    table). ``columns`` narrows the projection before the shuffle. Without
    ``columns`` all columns are kept and ``loaded_at`` is the earliest
    delivery's.
    """
    if columns is not None:
        keep = ["transaction_id"] + [c for c in columns if c != "transaction_id"]
        return purchases.select(*keep).distinct()
    rest = [c for c in purchases.columns if c != "loaded_at"]
    if len(rest) == len(purchases.columns):
        return purchases.distinct()
    return (purchases.groupBy(*rest).agg(F.min("loaded_at").alias("loaded_at"))
            .select(*purchases.columns))


def distinct_by_repeated_ids(purchases: DataFrame, columns, max_repeated: int = 4_000_000) -> DataFrame:
    """The rows of :func:`distinct_purchases`, but only purchases whose id comes again are compared and shuffled.

    A first job finds the hashes of repeated ids; purchases with another hash have no copy. Beyond
    ``max_repeated`` hashes, too many to send to every task, all purchases are compared.
    """
    id_hash = F.xxhash64("transaction_id")
    repeated = materialize(purchases.groupBy(id_hash.alias("id_hash")).count().where("count > 1").select("id_hash"))
    if repeated.count() > max_repeated:
        return distinct_purchases(purchases, columns)
    rows, known = purchases.select("transaction_id", *[c for c in columns if c != "transaction_id"]), F.broadcast(repeated)
    once = rows.join(known, id_hash == F.col("id_hash"), "left_anti")
    return once.unionByName(distinct_purchases(rows.join(known, id_hash == F.col("id_hash"), "left_semi"), columns))


def gather_copies(purchases: DataFrame, columns: list[str], task_rows: int) -> DataFrame:
    """Purchases with equal ``columns`` in one task, where the session's shuffle partitions would hold more than ``task_rows`` each."""
    tasks = ceil(purchases.count() / task_rows)
    usual = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return purchases.repartition(tasks, *columns) if tasks > usual else purchases


def with_calendar(purchases: DataFrame) -> DataFrame:
    """Replace the date text by a date and add ``year`` (int) and ``month`` (``yyyy-MM``)."""
    d = purchase_date("transaction_date")
    return (purchases
            .withColumn("transaction_date", d)
            .withColumn("year", F.year("transaction_date"))
            .withColumn("month", F.date_format("transaction_date", "yyyy-MM")))


def problem_reasons(date_text="transaction_date"):
    """Array of the names of the rules a raw purchase row breaks (empty when valid)."""
    checks = [
        (purchase_date(date_text).isNull(), "bad_date"),
        (F.col("revenue").isNull(), "null_revenue"),
        ((F.col("discount_pct") < 0) | (F.col("discount_pct") > 100), "discount_out_of_range"),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull())


def split_valid_purchases(distinct_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct raw purchases into curated rows and quarantined rows with reasons.

    Curated rows keep every source column, with ``transaction_date`` as a date
    plus ``year`` and ``month``. Quarantined rows keep the raw text and gain
    ``reasons`` (array of rule names); values that could not be read stay in ``unreadable``.
    """
    reasons = problem_reasons()
    if "unreadable" in distinct_rows.columns:
        reasons = F.when(F.size("unreadable") > 0, F.array_append(reasons, F.lit("unreadable_value"))).otherwise(reasons)
    flagged = distinct_rows.withColumn("reasons", reasons)
    valid = with_calendar(flagged.where(F.size("reasons") == 0).drop("reasons")).select(*PURCHASE_COLUMNS)
    quarantined = flagged.where(F.size("reasons") > 0)
    return valid, quarantined


def curate_purchases(purchases: DataFrame, task_rows: int = 250_000) -> tuple[DataFrame, DataFrame]:
    """Deduplicate raw purchases, then split them into curated and quarantined rows.

    Each task compares about ``task_rows`` purchases at most, so that what it reads does not grow with the table.
    """
    alike = [c for c in purchases.columns if c != "loaded_at"]
    return split_valid_purchases(distinct_purchases(gather_copies(purchases, alike, task_rows)))


def split_valid_dimension(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a dimension table into rows with a unique non-null key and quarantined rows.

    A row is quarantined when its key is null, when the key appears more than
    once (then every row of that key is) or when a value is listed in ``unreadable``. Repeated keys are
    found with a grouped count, which combines map-side, and joined back by key.
    """
    repeated = (rows.where(F.col(key).isNotNull()).groupBy(key).count()
                .where(F.col("count") > 1).select(key, F.lit(True).alias("_repeated")))
    flagged = rows.join(repeated, key, "left")
    reason = (F.when(F.col(key).isNull(), F.lit("null_key"))
              .when(F.col("_repeated"), F.lit("repeated_key")))
    if "unreadable" in rows.columns:
        reason = F.when(F.size("unreadable") > 0, F.lit("unreadable_value")).otherwise(reason)
    flagged = flagged.withColumn("reason", reason).drop("_repeated")
    return flagged.where(F.col("reason").isNull()).drop("reason", "unreadable"), flagged.where(F.col("reason").isNotNull())


# Independent SQL (DuckDB) of the curated purchase table.
_DATE = ("CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}') "
         "THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END")

INGEST_PURCHASES_SQL = f"""WITH p AS (SELECT DISTINCT * FROM purchases),
d AS (SELECT *, {_DATE} AS pd FROM p)
SELECT transaction_id, customer_id, product_id, campaign_id, pd AS transaction_date, year(pd)::INTEGER AS year,
       strftime(pd, '%Y-%m') AS month, revenue, margin, discount_pct, is_promotional, purchased_at_full_price,
       days_since_last_purchase, campaign_exposure_count, loaded_at
FROM d WHERE pd IS NOT NULL AND revenue IS NOT NULL AND NOT coalesce(discount_pct < 0 OR discount_pct > 100, false)"""

LOAD_PROMO_TABLES_SQL = f"""WITH p AS (SELECT DISTINCT * FROM purchases),
bad AS (SELECT count(*) AS n FROM p WHERE {_DATE} IS NULL OR revenue IS NULL
        OR coalesce(discount_pct < 0 OR discount_pct > 100, false)),
dims AS (
  SELECT 'customers' AS table_name, count(*) AS rows_read,
         count(*) FILTER (WHERE customer_id IS NOT NULL AND k = 1) AS rows_written
  FROM (SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS k FROM customers)
  UNION ALL
  SELECT 'products', count(*), count(*) FILTER (WHERE product_id IS NOT NULL AND k = 1)
  FROM (SELECT product_id, count(*) OVER (PARTITION BY product_id) AS k FROM products)
  UNION ALL
  SELECT 'campaigns', count(*), count(*) FILTER (WHERE campaign_id IS NOT NULL AND k = 1)
  FROM (SELECT campaign_id, count(*) OVER (PARTITION BY campaign_id) AS k FROM campaigns))
SELECT 'purchases' AS table_name, (SELECT count(*) FROM purchases)::BIGINT AS rows_read,
       ((SELECT count(*) FROM p) - (SELECT n FROM bad))::BIGINT AS rows_written,
       (SELECT n FROM bad)::BIGINT AS rows_quarantined,
       ((SELECT count(*) FROM purchases) - (SELECT count(*) FROM p))::BIGINT AS copies_dropped
UNION ALL
SELECT table_name, rows_read::BIGINT, rows_written::BIGINT, (rows_read - rows_written)::BIGINT, 0::BIGINT FROM dims"""
