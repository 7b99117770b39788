"""Data-quality reports against independent SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from promosight.operators import quality as qa
from promosight.operators.curation import curate_purchases
from promosight.plans import quality as jobs
from promosight.sources.tables import PURCHASES
from tests.compare import assert_matches_sql

CASES = [
    ("purchase_quality_report", qa.PURCHASE_QUALITY_REPORT_SQL, ["rule"]),
    ("orphan_key_report", qa.ORPHAN_KEY_REPORT_SQL, ["key_column", "key_value"]),
    ("late_arrival_report", qa.LATE_ARRIVAL_REPORT_SQL, ["load_date"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_quality_matches_sql(spark, sf001, duck001, name, sql, keys):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), duck001, sql, keys, rel=1e-9)


def test_every_rule_reported(spark, sf001):
    rules = [r.rule for r in jobs.purchase_quality_report(spark, sf001).collect()]
    assert sorted(rules) == sorted(qa.QUALITY_RULES)


def test_each_rule_on_hand_rows(spark):
    import datetime as dt
    from promosight.sources.tables import CAMPAIGNS, CUSTOMERS, PRODUCTS, PURCHASES
    t = dt.datetime
    rows = [
        ("A", 1, 10, "K1", "2024-01-05", 10.0, 1.0, 5.0, True, False, None, 1, t(2024, 1, 6)),
        ("A", 1, 10, "K1", "2024-01-05", 10.0, 1.0, 5.0, True, False, None, 1, t(2024, 1, 6)),   # copy
        ("B", 1, 10, None, "2024-13-01", 10.0, 1.0, 0.0, False, True, None, 1, t(2024, 1, 6)),   # bad date
        ("C", 1, 10, None, "2024-01-05", None, 1.0, 0.0, False, True, None, 1, t(2024, 1, 6)),   # no revenue
        ("D", 1, 10, None, "2024-01-05", 10.0, 1.0, 120.0, True, False, None, 1, t(2024, 1, 6)),  # discount
        ("E", None, 10, None, "2024-01-05", 10.0, 1.0, 0.0, False, True, None, 1, t(2024, 1, 6)),  # guest
        ("F", 7, 99, "K9", "2024-01-05", 10.0, 1.0, 0.0, False, True, None, 1, t(2024, 1, 13)),   # 3 unknown keys
        ("G", 1, 10, None, "2024-01-05", 10.0, 1.0, 0.0, False, True, None, 1, t(2024, 1, 13, 0, 0, 1)),  # late
    ]
    customers = spark.createDataFrame([(1, 30, "F", "Tier 1", "Budget", 5.0, "Gold", "App", "Healthy")], CUSTOMERS)
    products = spark.createDataFrame([(10, "Kettle", "Home & Kitchen", "Small", "Mid", 10.0)], PRODUCTS)
    campaigns = spark.createDataFrame(
        [("K1", "Run 1", "Flash Sale", "Email", dt.date(2024, 1, 1), dt.date(2024, 1, 9), 10.0, "All", 1, 5.0, 100)],
        CAMPAIGNS)
    report = {r.rule: r.rows_failing for r in qa.purchase_quality_report(
        spark.createDataFrame(rows, PURCHASES), customers, products, campaigns).collect()}
    assert report == {"repeated_row": 1, "bad_date": 1, "null_revenue": 1, "discount_out_of_range": 1,
                      "null_customer": 1, "unknown_customer": 1, "unknown_product": 1, "unknown_campaign": 1,
                      "late_load": 1}


def test_late_arrival_on_hand_rows(spark):
    import datetime as dt
    from promosight.sources.tables import PURCHASES
    t = dt.datetime
    rows = [
        ("A", 1, 10, None, "2024-01-01", 10.0, 1.0, 0.0, False, True, None, 1, t(2024, 1, 3, 9)),   # 2 days
        ("A", 1, 10, None, "2024-01-01", 10.0, 1.0, 0.0, False, True, None, 1, t(2024, 1, 3, 9)),   # its copy
        ("B", 1, 10, None, "2023-12-31 23:00:00", 10.0, 1.0, 0.0, False, True, None, 1, t(2024, 1, 3, 10)),  # 3
        ("C", 1, 10, None, None, 10.0, 1.0, 0.0, False, True, None, 1, t(2024, 1, 4, 1)),             # undated
    ]
    out = {r.load_date: r for r in qa.late_arrival_report(spark.createDataFrame(rows, PURCHASES)).collect()}
    jan3, jan4 = out[dt.date(2024, 1, 3)], out[dt.date(2024, 1, 4)]
    assert (jan3.rows, jan3.purchases, jan3.late_rows, jan3.max_lateness_days) == (3, 2, 1, 3)
    assert (jan4.rows, jan4.purchases, jan4.late_rows, jan4.max_lateness_days) == (1, 1, 0, None)


def test_tasks_hold_a_bounded_number_of_purchases(spark):
    """More purchases are dealt to more tasks than the session's shuffle partitions; copies stay together."""
    rows = spark.range(40_000).selectExpr("id % 20000 AS transaction_id", "1 AS customer_id")
    dealt = qa.gather_copies(rows, ["transaction_id"], task_rows=1000).rdd.glom().map(lambda own: [r.transaction_id for r in own]).collect()
    assert len(dealt) == 40 and max(map(len, dealt)) < 1500
    assert sum(len(set(own)) for own in dealt) == 20_000


def test_curation_tasks_hold_a_bounded_number_of_purchases(spark):
    """Made-up purchases, each delivered twice: more of them go to more tasks, and the earliest delivery stays."""
    given = {"transaction_id": F.expr("string(id % 20000)"), "transaction_date": F.lit("2024-01-05"), "revenue": F.lit(1.0),
             "loaded_at": F.expr("timestamp_seconds(id)")}
    rows = spark.range(40_000).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PURCHASES]).localCheckpoint()
    valid, bad = curate_purchases(rows, task_rows=1000)
    own = valid.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max("loaded_at").cast("long").alias("last")).collect()
    assert len(own) == 40 and max(r.n for r in own) < 750 and sum(r.n for r in own) == 20_000
    assert max(r.last for r in own) < 20_000 and bad.isEmpty()
