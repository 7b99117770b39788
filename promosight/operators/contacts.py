"""What contacting customers for campaign runs does to their buying.

An exposure is one customer reached for one known campaign run, however many messages
were sent. A customer has at most one exposure per run, so that even an account reached by
all runs stays small where exposures are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promosight.functions import AFFINITY_LABELS, SEGMENTS, purchase_date, ratio
from promosight.operators.curation import distinct_purchases
from promosight.operators.star import broadcast_if_small, clean_customers
from promosight.session import materialize

OVERLAPPING, SINGLE = "overlapping", "single"


def exposures(contacts: DataFrame, campaigns: DataFrame, attributes=()) -> DataFrame:
    """``customer_id``, ``campaign_id`` and ``first_contact`` of each exposure, with ``attributes`` of its run."""
    runs = broadcast_if_small(campaigns.select("campaign_id", *attributes))
    reached = (contacts.where("customer_id is not null and campaign_id is not null")
               .groupBy("customer_id", "campaign_id").agg(F.min("contacted_at").alias("first_contact")))
    return reached.join(runs, "campaign_id")


def exposure_purchases(exposed: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``purchases``: the distinct purchases by the exposed customer that name the run, at any date."""
    bought = (distinct_purchases(purchases, ["customer_id", "campaign_id"])
              .where("customer_id is not null and campaign_id is not null")
              .groupBy("customer_id", "campaign_id").agg(F.count(F.lit(1)).alias("purchases")))
    return exposed.join(bought, ["customer_id", "campaign_id"], "left").withColumn("purchases", F.coalesce("purchases", F.lit(0)))


def overlapping_exposures(exposed: DataFrame) -> DataFrame:
    """Add ``overlapping``: does the customer have an exposure to another, concurrent run?

    Runs are concurrent if each starts no later than the other ends. One pass
    over a customer's runs in order of their earlier date tells: a run meets one before it if
    the latest end so far reaches its start, and one after it if that starts by its own end. A
    run whose end precedes its start is concurrent with those that hold both dates. ``exposed`` needs
    ``start_date`` and ``end_date``.
    """
    valid = F.col("start_date") <= F.col("end_date")
    low, high = F.least("start_date", "end_date"), F.greatest("start_date", "end_date")
    order = Window.partitionBy("customer_id").orderBy(low, ~valid, "campaign_id")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    latest_end = F.max(F.when(valid, high)).over(before)
    next_start, next_turned = F.min(F.when(valid, low)).over(after), F.min(F.when(~valid, high)).over(after)
    meets = F.when(valid, F.coalesce(latest_end >= low, F.lit(False)) | F.coalesce(F.least(next_start, next_turned) <= high, F.lit(False))
                   ).otherwise(F.coalesce(latest_end >= high, F.lit(False)))
    return exposed.withColumn("overlapping", meets)


def overlapping_runs(flagged: DataFrame) -> DataFrame:
    """The customers with overlapping exposures and the ids of the runs concerned."""
    return (flagged.where("overlapping").groupBy("customer_id")
            .agg(F.array_sort(F.collect_set("campaign_id")).alias("campaign_ids")))


def campaign_overlap(flagged: DataFrame) -> DataFrame:
    """How overlapping and single exposures convert; always one row for each kind."""
    kind = F.when(F.col("overlapping"), OVERLAPPING).otherwise(SINGLE).alias("exposure_type")
    per_customer = flagged.groupBy(kind, "customer_id").agg(
        F.count(F.lit(1)).alias("exposures"), F.count_if(F.col("purchases") > 0).alias("converted"), F.sum("purchases").alias("purchases"))
    found = per_customer.groupBy("exposure_type").agg(
        F.count(F.lit(1)).alias("customers"), *(F.sum(c).alias(c) for c in ("exposures", "converted", "purchases")))
    kinds = flagged.sparkSession.createDataFrame([(OVERLAPPING,), (SINGLE,)], "exposure_type string")
    return (kinds.join(found, "exposure_type", "left").fillna(0)
            .withColumn("conversion_rate", ratio("purchases", "exposures") * 100))


def contact_fatigue_curve(exposed: DataFrame) -> DataFrame:
    """Conversion of a customer's first, second, ... exposure to each campaign type.

    ``exposed`` needs ``campaign_type`` and ``purchases``. Exposures are numbered by first contact, then by run id.
    """
    order = Window.partitionBy("customer_id", "campaign_type").orderBy("first_contact", "campaign_id")
    counted = (exposed.withColumn("exposure_no", F.row_number().over(order))
               .groupBy("campaign_type", "exposure_no")
               .agg(F.count(F.lit(1)).alias("exposures"), F.count_if(F.col("purchases") > 0).alias("converted")))
    return counted.withColumn("converted_pct", ratio("converted", "exposures") * 100)


def daily_purchases(purchases: DataFrame) -> DataFrame:
    """``n``, the distinct dated purchases of each customer and ``day``."""
    return (distinct_purchases(purchases, ["customer_id", "transaction_date"])
            .select("customer_id", purchase_date().alias("day")).where("customer_id is not null and day is not null")
            .groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n")))


def totals_at(daily: DataFrame, asked: DataFrame, key: str) -> DataFrame:
    """``asked`` (``key``, ``campaign_id``, ``day`` and more) with ``so_far``: the key's sum of ``n`` up to and including that day."""
    so_far = F.sum("n").over(Window.partitionBy(key).orderBy("day").rangeBetween(Window.unboundedPreceding, 0))
    return (daily.unionByName(asked, allowMissingColumns=True).withColumn("so_far", F.coalesce(so_far, F.lit(0)))
            .where("campaign_id is not null").drop("n"))


def campaign_pull_forward(contacts: DataFrame, campaigns: DataFrame, purchases: DataFrame, days: int = 14) -> DataFrame:
    """Daily purchases of each run's customers in the ``days`` before it, during it and in the ``days`` after it.

    All purchases of the reached customers count, whichever run they name. They are summed per
    customer and day first. The purchases within a span are then the difference of the customer's
    running totals at its ends, which are read off in one ordered pass over days and
    span ends, so that no purchase is joined to a run.
    """
    if days < 0:
        raise ValueError("days must not be negative")
    runs = campaigns.select("campaign_id", "start_date", "end_date")
    ends = F.array(F.date_sub("start_date", days + 1), F.date_sub("start_date", 1), F.col("end_date"), F.date_add("end_date", days))
    asked = exposures(contacts, campaigns, ["start_date", "end_date"]).select("customer_id", "campaign_id", F.posexplode(ends).alias("end", "day"))
    totals = (totals_at(daily_purchases(purchases), asked, "customer_id")
              .groupBy("campaign_id").agg(F.count_if(F.col("end") == 0).alias("customers"),
                                          *(F.sum(F.when(F.col("end") == k, F.col("so_far"))).alias(f"to_{k}") for k in range(4))))

    def per_day(first: int, length) -> F.Column:
        bought = F.coalesce(F.col(f"to_{first + 1}") - F.col(f"to_{first}"), F.lit(0))
        return F.when(length > 0, bought / length)

    before, after = F.col("before_per_day"), F.col("after_per_day")
    return (runs.join(totals, "campaign_id", "left")
            .select("campaign_id", F.coalesce("customers", F.lit(0)).alias("customers"), per_day(0, F.lit(days)).alias("before_per_day"),
                    per_day(1, F.datediff("end_date", "start_date") + 1).alias("during_per_day"), per_day(2, F.lit(days)).alias("after_per_day"))
            .withColumn("change_pct", ratio(after - before, before) * 100))


def campaign_uplift(contacts: DataFrame, campaigns: DataFrame, customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases that each run gained: the change of the customers it reached less that of like customers it didn't reach.

    A customer's change is its purchases during the run less those in the equally long span before. Like customers share segment
    and given affinity label. The change of those not reached is that of their whole group less that of
    the reached, so that only these are looked at one by one.
    """
    group = F.concat_ws(" ", "segment", "discount_affinity_label").alias("group")
    groups = (clean_customers(customers).where(F.col("segment").isNotNull() & F.col("discount_affinity_label").isin(*AFFINITY_LABELS))
              .select("customer_id", group))
    sizes, small = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size")), broadcast_if_small(groups)
    daily = materialize(daily_purchases(purchases).join(small, "customer_id"))
    length = F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0))
    start, end = F.date_sub("start_date", 1), F.greatest("end_date", F.date_sub("start_date", 1))
    points = F.explode(F.array(*(F.struct(day.alias("day"), F.lit(weight).alias("weight")) for day, weight in (
        (end, 1), (start, -2), (F.date_add("start_date", -1 - length), 1))))).alias("point")

    def change(rows: DataFrame, daily: DataFrame, key: str, *more: str) -> DataFrame:
        asked = rows.select(key, "campaign_id", *more, points).select(key, "campaign_id", *more, "point.*")
        return totals_at(daily, asked, key).withColumn("change", F.col("so_far") * F.col("weight"))

    reached = exposures(contacts, campaigns, ["start_date", "end_date"]).join(small, "customer_id")
    own = (change(reached, daily.drop("group"), "customer_id", "group").groupBy("campaign_id", "group")
           .agg((F.count(F.lit(1)) / 3).alias("reached"), F.sum("change").alias("own")))
    kinds = F.explode(F.array(*(F.lit(f"{segment} {label}") for segment in SEGMENTS for label in AFFINITY_LABELS))).alias("group")
    runs = campaigns.select("campaign_id", "start_date", "end_date", kinds)
    whole = (change(runs, daily.groupBy("group", "day").agg(F.sum("n").alias("n")), "group")
             .groupBy("campaign_id", "group").agg(F.sum("change").alias("whole")))
    others = F.col("size") - F.col("reached")
    found = (own.join(whole, ["campaign_id", "group"]).join(sizes, "group").where(others > 0)
             .withColumn("others", F.col("reached") * (F.col("whole") - F.col("own")) / others)
             .groupBy("campaign_id").agg(F.sum("reached").cast("long").alias("reached"), (F.sum("own") / F.sum("reached")).alias("reached_change"),
                                         (F.sum("others") / F.sum("reached")).alias("control_change")))
    uplift = F.col("reached_change") - F.col("control_change")
    return (campaigns.select("campaign_id").join(found, "campaign_id", "left")
            .select("campaign_id", F.coalesce("reached", F.lit(0)).alias("reached"), "reached_change", "control_change",
                    uplift.alias("uplift"), (uplift * F.col("reached")).alias("extra_purchases")))


# Independent SQL (DuckDB), which lists all pairs.
_EXPOSURES = """WITH p AS (SELECT DISTINCT * FROM purchases),
e AS (SELECT customer_id, campaign_id, min(contacted_at) AS reached_at FROM campaign_contacts
      WHERE customer_id IS NOT NULL AND campaign_id IN (SELECT campaign_id FROM campaigns) GROUP BY 1, 2),
b AS (SELECT e.customer_id, e.campaign_id, e.reached_at, k.campaign_type, k.start_date, k.end_date,
             (SELECT count(*) FROM p WHERE p.customer_id = e.customer_id AND p.campaign_id = e.campaign_id) AS n
      FROM e JOIN campaigns k USING (campaign_id))"""

CAMPAIGN_OVERLAP_SQL = _EXPOSURES + """,
o AS (SELECT *, EXISTS (SELECT 1 FROM b o WHERE o.customer_id = b.customer_id AND o.campaign_id <> b.campaign_id
                        AND o.start_date <= b.end_date AND b.start_date <= o.end_date) AS overlapping FROM b)
SELECT t.exposure_type, count(DISTINCT customer_id)::BIGINT AS customers, count(customer_id)::BIGINT AS exposures,
       count(*) FILTER (WHERE n > 0)::BIGINT AS converted, coalesce(sum(n), 0)::BIGINT AS purchases,
       sum(n) / nullif(count(customer_id), 0) * 100 AS conversion_rate
FROM (VALUES ('overlapping', true), ('single', false)) t(exposure_type, flag) LEFT JOIN o ON o.overlapping = t.flag GROUP BY 1"""

CONTACT_FATIGUE_CURVE_SQL = _EXPOSURES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id, campaign_type ORDER BY reached_at, campaign_id) AS exposure_no FROM b)
SELECT campaign_type, exposure_no::INTEGER AS exposure_no, count(*)::BIGINT AS exposures,
       count(*) FILTER (WHERE n > 0)::BIGINT AS converted, count(*) FILTER (WHERE n > 0) / count(*) * 100 AS converted_pct
FROM r GROUP BY 1, 2"""

CAMPAIGN_PULL_FORWARD_SQL = _EXPOSURES + """,
d AS (SELECT customer_id, CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
                               THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END AS day FROM p),
s AS (SELECT b.campaign_id, count(*) FILTER (WHERE day BETWEEN start_date - 14 AND start_date - 1) AS before,
             count(*) FILTER (WHERE day BETWEEN start_date AND end_date) AS during,
             count(*) FILTER (WHERE day BETWEEN end_date + 1 AND end_date + 14) AS after
      FROM b JOIN d USING (customer_id) GROUP BY 1),
c AS (SELECT campaign_id, count(*) AS customers FROM b GROUP BY 1)
SELECT k.campaign_id, coalesce(customers, 0)::BIGINT AS customers, coalesce(before, 0) / 14 AS before_per_day,
       CASE WHEN end_date >= start_date THEN coalesce(during, 0) / (end_date - start_date + 1) END AS during_per_day,
       coalesce(after, 0) / 14 AS after_per_day, (after - before) / nullif(before, 0) * 100 AS change_pct
FROM campaigns k LEFT JOIN s USING (campaign_id) LEFT JOIN c USING (campaign_id)"""

CAMPAIGN_UPLIFT_SQL = """WITH p AS (SELECT DISTINCT * FROM purchases),
d AS (SELECT customer_id, CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
                               THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END AS day FROM p),
g AS (SELECT customer_id, lower(trim(segment)) || discount_affinity_label AS grp FROM customers
      WHERE lower(trim(segment)) IN ('premium', 'regular', 'budget') AND discount_affinity_label IN ('Healthy', 'At-Risk', 'Addicted')),
m AS (SELECT k.campaign_id, customer_id, grp,
             (campaign_id, customer_id) IN (SELECT (campaign_id, customer_id) FROM campaign_contacts WHERE customer_id IS NOT NULL) AS reached
      FROM campaigns k, g),
b AS (SELECT campaign_id, customer_id, count(*) FILTER (WHERE day >= start_date) - count(*) FILTER (WHERE day < start_date) AS change
      FROM campaigns JOIN d ON day BETWEEN start_date - (end_date - start_date + 1)::INTEGER AND end_date AND end_date >= start_date GROUP BY 1, 2),
c AS (SELECT m.*, coalesce(change, 0) AS change FROM m LEFT JOIN b USING (campaign_id, customer_id)),
o AS (SELECT campaign_id, grp, avg(change) AS others FROM c WHERE NOT reached GROUP BY 1, 2),
r AS (SELECT campaign_id, count(*) AS reached, avg(change) AS rc, avg(others) AS cc FROM c JOIN o USING (campaign_id, grp) WHERE reached GROUP BY 1)
SELECT campaign_id, coalesce(reached, 0)::BIGINT AS reached, rc AS reached_change, cc AS control_change, rc - cc AS uplift,
       (rc - cc) * reached AS extra_purchases
FROM campaigns LEFT JOIN r USING (campaign_id)"""
