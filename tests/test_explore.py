"""Slice analyses against independent SQL."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from promosight.operators import explore as ex
from promosight.plans import explore as jobs
from tests.compare import assert_frames_match, assert_matches_sql

CASES = [
    ("dimension_values", ex.DIMENSION_VALUES_SQL, ["dimension", "value"]),
    ("filter_slice", ex.FILTER_SLICE_SQL, ["transaction_id"]),
    ("slice_kpis", ex.SLICE_KPIS_SQL, []),
    ("affinity_mix_by_city", ex.AFFINITY_MIX_BY_CITY_SQL, ["city_tier", "label"]),
    ("affinity_mix_by_channel", ex.AFFINITY_MIX_BY_CHANNEL_SQL, ["preferred_channel", "label"]),
    ("full_price_by_segment", ex.FULL_PRICE_BY_SEGMENT_SQL, ["segment", "label"]),
    ("margin_by_city_affinity", ex.MARGIN_BY_CITY_AFFINITY_SQL, ["city_tier", "label"]),
    ("product_stats", ex.PRODUCT_STATS_SQL, ["product_id"]),
    ("discount_dependent_products", ex.DISCOUNT_DEPENDENT_PRODUCTS_SQL, ["rank"]),
    ("dependent_product_categories", ex.DEPENDENT_PRODUCT_CATEGORIES_SQL, ["category"]),
    ("product_report", ex.PRODUCT_REPORT_SQL, ["rank"]),
    ("age_profile", ex.AGE_PROFILE_SQL, ["age"]),
    ("full_price_by_loyalty", ex.FULL_PRICE_BY_LOYALTY_SQL, ["loyalty_tier", "segment"]),
    ("city_segment_matrix", ex.CITY_SEGMENT_MATRIX_SQL, ["city_tier", "metric"]),
    ("category_affinity_matrix", ex.CATEGORY_AFFINITY_MATRIX_SQL, ["category"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_explore_matches_sql(spark, sf001, duck001, name, sql, keys):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), duck001, sql, keys, rel=1e-9)


def test_enriched_keeps_every_purchase(spark, sf001, duck001):
    n = jobs.enriched_purchases(spark, sf001).count()
    assert n == duck001.execute("SELECT count(DISTINCT transaction_id) FROM purchases").fetchone()[0]


def test_approx_mix_within_tolerance(spark, sf001):
    exact = jobs.affinity_mix_by_city(spark, sf001).toPandas().set_index(["city_tier", "label"])
    approx = jobs.approx_affinity_mix_by_city(spark, sf001).toPandas().set_index(["city_tier", "label"])
    assert set(exact.index) == set(approx.index)
    joined = exact.join(approx, rsuffix="_est")
    close = (abs(joined.customers_est - joined.customers) <= 0.05 * joined.customers)
    assert close.mean() >= 0.95


def scanned_columns(df, key):
    """Columns of every file scan in the plan that reads ``key``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    found = [re.findall(r"(\w+):", schema) for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)]
    return [columns for columns in found if key in columns]


def test_slice_jobs_read_only_the_columns_they_use(spark, sf0001):
    (columns,) = scanned_columns(jobs.slice_kpis(spark, sf0001), "transaction_id")
    assert set(columns) == {"transaction_id", "customer_id", "product_id", "transaction_date", "margin", "discount_pct",
                            "purchased_at_full_price", "campaign_exposure_count"}
    (columns,) = scanned_columns(jobs.full_price_by_segment(spark, sf0001), "transaction_id")
    assert "margin" not in columns and "revenue" not in columns


def test_jobs_accept_a_filter(spark, sf0001):
    rows = jobs.full_price_by_segment(spark, sf0001, ex.SliceFilter(segments=["Premium"])).collect()
    assert {r.segment for r in rows} == {"Premium"}


def test_empty_list_passes_nothing(spark, sf001):
    from promosight.sources import read_table
    flt = ex.SliceFilter(segments=())
    sl = ex.filter_slice(read_table(spark, sf001, "purchases"), read_table(spark, sf001, "customers"),
                         read_table(spark, sf001, "products"), flt)
    assert sl.count() == 0
    k = ex.slice_kpis(sl).first()
    assert k.customers == 0 and k.addicted_pct == 0.0 and k.avg_margin is None


def test_bounds_are_inclusive(spark):
    import datetime as dt
    from promosight.sources.tables import CUSTOMERS, PRODUCTS, PURCHASES
    purchases = spark.createDataFrame([
        ("A", 1, 10, None, "2021-01-01", 10.0, 1.0, 35.0, True, False, None, 50, dt.datetime(2021, 1, 2)),
        ("B", 2, 10, None, "2024-12-31", 10.0, 1.0, 35.01, True, False, None, 0, dt.datetime(2025, 1, 2)),
        ("C", 3, 10, None, None, 10.0, 1.0, 0.0, False, True, None, 0, dt.datetime(2025, 1, 2)),
    ], PURCHASES)
    customers = spark.createDataFrame([
        (1, 70, "F", " tier 1", "BUDGET", 5.0, "Gold", "App  ", "Addicted"),
        (2, 18, "M", "Tier 2", "Regular", 5.0, "Gold", "App", "Healthy"),
        (3, 30, "M", "Tier 2", "Regular", 5.0, "Gold", "App", "Healthy"),
    ], CUSTOMERS)
    products = spark.createDataFrame([(10, "Kettle", "Home & Kitchen", "Small", "Mid", 10.0)], PRODUCTS)
    rows = ex.filter_slice(purchases, customers, products).select("transaction_id", "city_tier").collect()
    # A passes on every bound and its dirty text is canonicalised; B's discount is just out, C is undated.
    assert [(r.transaction_id, r.city_tier) for r in rows] == [("A", "Tier 1")]


def test_shuffle_join_path_equals_broadcast_path(spark, sf0001, monkeypatch):
    from promosight.operators import star
    from promosight.sources import read_table
    tables = [read_table(spark, sf0001, t) for t in ("purchases", "customers", "products", "campaigns")]
    broadcast = star.build_master(*tables).toPandas()
    # With no dimension small enough to broadcast, all are shuffle-joined in one pass.
    monkeypatch.setattr(star, "BROADCAST_MAX_ROWS", 0)
    joined = star.build_master(*tables)
    assert len(scanned_columns(joined, "transaction_id")) == 1
    shuffled = joined.toPandas()
    key = ["transaction_id"]
    a = broadcast.sort_values(key).reset_index(drop=True)
    b = shuffled.sort_values(key).reset_index(drop=True)
    assert a.equals(b)
    assert shuffled.customer_id.isna().sum() > 0


def test_top_products_bounds(spark, sf0001):
    from promosight.operators import explore as ex
    stats = jobs.product_stats(spark, sf0001)
    with pytest.raises(ValueError):
        ex.discount_dependent_products(stats, n=4)
    with pytest.raises(ValueError):
        ex.discount_dependent_products(stats, n=31)
    ranked = ex.discount_dependent_products(stats, n=5, min_txns=1).toPandas()
    assert list(ranked["rank"]) == [1, 2, 3, 4, 5]
    assert ranked.full_price_rate.is_monotonic_increasing


def test_addicted_share_of_customers_versus_rows(spark):
    import datetime as dt
    from promosight.sources.tables import CUSTOMERS, PRODUCTS, PURCHASES
    t = dt.datetime
    rows = [(f"T{i}", 1, 10, None, "2023-03-0" + str(i + 1), 10.0, 2.0, 5.0, True, False, None, 3, t(2023, 3, 9))
            for i in range(3)]
    rows.append(("T9", 2, 10, None, "2023-03-05", 10.0, 4.0, 0.0, False, True, None, 1, t(2023, 3, 9)))
    customers = spark.createDataFrame([(1, 30, "F", "Tier 1", "Budget", 5.0, "Gold", "App", "Addicted"),
                                       (2, 40, "M", "Tier 1", "Budget", 5.0, "Gold", "App", "Healthy")], CUSTOMERS)
    products = spark.createDataFrame([(10, "Kettle", "Home & Kitchen", "Small", "Mid", 10.0)], PRODUCTS)
    sl = ex.filter_slice(spark.createDataFrame(rows, PURCHASES), customers, products)
    assert ex.slice_kpis(sl).first().addicted_pct == 50.0
    grid = {r.metric: r for r in ex.city_segment_matrix(sl).collect()}
    assert grid["addicted_pct"].Budget == 75.0 and grid["addicted_pct"].Premium is None
    assert grid["full_price_pct"].Budget == 25.0


def test_minimum_purchases_and_tie_order(spark):
    stats = spark.createDataFrame(
        [(30, "A", "Toys", 49, 0.1), (20, "B", "Toys", 50, 0.1), (10, "C", "Toys", 80, 0.1), (40, "D", "Toys", 90, 0.05)],
        "product_id bigint, product_name string, category string, total_txns bigint, full_price_rate double")
    stats = (stats.withColumn("avg_discount", F.lit(1.0)).withColumn("avg_margin", F.lit(1.0))
             .withColumn("total_revenue", F.lit(1.0)).withColumn("addicted_pct", F.lit(0.0)))
    ranked = ex.discount_dependent_products(stats, n=5, min_txns=50).collect()
    assert [(r.rank, r.product_id) for r in ranked] == [(1, 40), (2, 10), (3, 20)]


def test_explorer_run_writes_what_each_job_gives(spark, sf001, tmp_path):
    flt, out = ex.SliceFilter(segments=("Budget", "Regular"), years=(2022, 2023), age=(20, 60)), str(tmp_path / "out")
    counts = {r.table_name: r.table_rows for r in jobs.explorer_run(spark, sf001, out, flt, min_txns=5).collect()}
    assert len(counts) == 14
    for name, rows in counts.items():
        options = {"min_txns": 5} if name in ("discount_dependent_products", "dependent_product_categories", "product_report") else {}
        expected, written = getattr(jobs, name)(spark, sf001, flt=flt, **options).toPandas(), spark.read.parquet(f"{out}/{name}").toPandas()
        assert len(written) == rows > 0
        assert_frames_match(written, expected, [c for c in expected.columns if expected[c].dtype == object or "int" in str(expected[c].dtype)])


def test_explorer_run_on_an_empty_slice_replaces_the_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    jobs.explorer_run(spark, sf0001, out)
    counts = {r.table_name: r.table_rows for r in jobs.explorer_run(spark, sf0001, out, ex.SliceFilter(years=())).collect()}
    assert counts.pop("slice_kpis") == 1
    assert len(counts) == 13 and not any(counts.values())
