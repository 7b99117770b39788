"""Customer feature table and its derivatives: independent SQL, hand cases and split properties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from promosight.operators import cohorts as co
from promosight.operators import features as feat
from promosight.plans import customers as jobs
from promosight.sources import read_table
from promosight.sources.tables import CUSTOMERS, PURCHASES
from tests.compare import assert_matches_sql

CASES = [
    ("build_customer_features", feat.BUILD_CUSTOMER_FEATURES_SQL, ["customer_id"]),
    ("feature_matrix", co.FEATURE_MATRIX_SQL, ["customer_id"]),
    ("population_benchmarks", co.POPULATION_BENCHMARKS_SQL, ["metric"]),
    ("cohort_comparison", co.COHORT_COMPARISON_SQL, ["customer_id", "metric"]),
    ("customer_lookup", co.CUSTOMER_LOOKUP_SQL, ["customer_id"]),
    ("profile_features", co.PROFILE_FEATURES_SQL, ["profile_id"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_customer_jobs_match_sql(spark, sf001, duck001, name, sql, keys):
    # Values rounded to 4 places can sit on a rounding tie that the engines break differently.
    assert_matches_sql(getattr(jobs, name)(spark, sf001), duck001, sql, keys, rel=1e-9, abs_tol=1.01e-4)


def test_hand_worked_features(spark):
    rows = [
        ("T1", 1, 10, None, "2024-01-01", 100.0, 40.0, 0.0, False, True, None, 1, dt.datetime(2024, 1, 2)),
        ("T2", 1, 10, "C1", "2024-01-31", 80.0, 20.0, 20.0, True, False, 30.0, 2, dt.datetime(2024, 2, 1)),
        ("T3", 1, 11, "C1", "2024-03-01", 90.0, 30.0, 10.0, True, False, 30.0, 3, dt.datetime(2024, 3, 2)),
        ("T4", 2, 11, None, "2024-03-11", 200.0, 80.0, 0.0, False, True, None, 0, dt.datetime(2024, 3, 12)),
        ("T5", 3, 12, "C2", "2024-02-10", 70.0, -10.0, 30.0, True, False, None, 5, dt.datetime(2024, 2, 11)),
        ("T5", 3, 12, "C2", "2024-02-10", 70.0, -10.0, 30.0, True, False, None, 5, dt.datetime(2024, 2, 11)),
    ]
    customers = [(1, 30, "F", "Tier 1", "Premium", 5.0, "Gold", "App", "Healthy"),
                 (2, 7, "M", " tier 2", "BUDGET", 5.0, "Silver", "Website  ", "Addicted")]
    out = {r.customer_id: r for r in feat.customer_features(
        spark.createDataFrame(rows, PURCHASES), spark.createDataFrame(customers, CUSTOMERS)).collect()}
    a, b, c = out[1], out[2], out[3]
    assert (a.promo_dependency_ratio, a.full_price_rate, a.margin_erosion_ratio) == (0.6667, 0.3333, 0.5)
    assert (a.customer_lifetime_days, a.purchase_frequency, a.recency_days) == (60, 1.5, 10)
    assert a.discount_hunger_score == 0.3833
    assert (b.promo_dependency_ratio, b.margin_erosion_ratio, b.recency_days) == (0.0, 0.0, 0)
    assert (c.total_transactions, c.margin_erosion_ratio, c.recency_days, c.discount_hunger_score) == (1, 1.0, 30, 0.65)
    # Dirty text is canonicalised, an impossible age is dropped, and an unknown customer has null codes.
    assert (b.city_tier, b.segment, b.preferred_channel, b.age, b.segment_enc) == ("Tier 2", "Budget", "Website", None, 3)
    assert c.city_tier_enc is None and c.affinity_encoded is None


def test_stratified_split_is_exact_and_stable(spark, sf001):
    matrix = co.feature_matrix(jobs.customer_features_table(spark, sf001))
    split = co.stratified_split(matrix).toPandas()
    n = len(split)
    test = split[split.split == "test"]
    assert len(test) == -(-n * 2 // 10)
    for label, grp in split.groupby("label"):
        share = len(grp) / n * len(test)
        assert abs((grp.split == "test").sum() - share) < 1
    again = co.stratified_split(matrix.repartition(7)).toPandas()
    assert split.sort_values("customer_id").split.tolist() == again.sort_values("customer_id").split.tolist()


def test_stratified_split_with_many_buckets(spark):
    # Enough rows per class that the split ranks only inside one hash bucket per class.
    rows = spark.range(0, 30001).select(F.col("id").alias("customer_id"), (F.col("id") % 3).cast("int").alias("label"))
    split = co.stratified_split(rows).groupBy("label", "split").count().collect()
    counts = {(r.label, r.split): r["count"] for r in split}
    assert sum(v for (lab, s), v in counts.items() if s == "test") == 6001
    assert sorted(counts[(lab, "test")] for lab in range(3)) == [2000, 2000, 2001]


def test_class_quotas_largest_remainder():
    assert co.class_quotas({0: 5, 1: 3, 2: 2}, 3) == {0: 1, 1: 1, 2: 1}
    assert sum(co.class_quotas({0: 277, 1: 203, 2: 90}, 114).values()) == 114


def test_approx_benchmarks_close_to_exact(spark, sf001):
    features = jobs.customer_features_table(spark, sf001)
    exact = {r.metric: r for r in co.population_benchmarks(features).collect()}
    approx = {r.metric: r for r in co.approx_population_benchmarks(features).collect()}
    for m, r in exact.items():
        assert approx[m].mean_pct == pytest.approx(r.mean_pct)
        col, div = {x[0]: (x[1], x[2]) for x in co.BENCHMARK_METRICS}[m]
        values = sorted(v[0] / div * 100 for v in features.select(col).collect() if v[0] is not None)
        rank_exact = sum(1 for v in values if v < r.danger_pct)
        rank_approx = sum(1 for v in values if v < approx[m].danger_pct)
        assert abs(rank_exact - rank_approx) <= 0.01 * len(values) + 1


def test_exact_quantiles_against_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    data = {"a": rng.normal(size=5000).round(2), "b": rng.integers(0, 5, size=777).astype(float),
            "c": np.array([1.0, 2.0, 4.0, 8.0]), "d": np.array([3.5])}
    rows = [(m, float(v)) for m, vs in data.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "metric string, value double")
    qs = {"a": 0.75, "b": 0.25, "c": 0.75, "d": 0.75}
    # A coarse sketch makes the exact step rank wide brackets; the answer must not change.
    for accuracy in (100, 100_000):
        got = {r.metric: r.quantile for r in co.exact_quantiles(df, qs, accuracy).collect()}
        for m, q in qs.items():
            assert got[m] == pytest.approx(float(np.quantile(data[m], q)), abs=1e-12), (m, accuracy)


def test_stratified_split_equals_brute_force(spark):
    # Many rows per class so the bucketed selection runs; compare with a full sort per class.
    from pyspark.sql import functions as F
    rows = spark.range(0, 20000).select((F.col("id") * 7919 % 1000003).alias("customer_id"),
                                        F.when(F.col("id") % 10 < 5, 0).when(F.col("id") % 10 < 8, 1)
                                        .otherwise(2).cast("int").alias("label"))
    got = co.stratified_split(rows, test_size=0.2, seed=42).toPandas().set_index("customer_id").split
    hashed = rows.withColumn("h", F.xxhash64(F.lit(42), F.col("customer_id"))).toPandas()
    quotas = co.class_quotas(hashed.groupby("label").size().to_dict(), -(-len(hashed) * 2 // 10))
    expected = set()
    for label, grp in hashed.groupby("label"):
        expected |= set(grp.sort_values(["h", "customer_id"]).customer_id.head(quotas[label]))
    assert set(got[got == "test"].index) == expected


def test_cohort_comparison_edge_rules(spark):
    feats = spark.createDataFrame(
        [(1, 0.5, 0.2, 10.0, 25.0), (2, 0.5, 0.8, 30.0, None), (3, 0.2, 0.5, 20.0, 5.0)],
        "customer_id bigint, promo_dependency_ratio double, full_price_rate double, "
        "avg_discount_pct double, avg_campaign_exposure double")
    bench = spark.createDataFrame([("promo_dependency", 50.0, 60.0), ("full_price", 50.0, 30.0),
                                   ("discount", 20.0, 25.0), ("exposure", 30.0, 40.0)],
                                  "metric string, mean_pct double, danger_pct double")
    out = {(r.customer_id, r.metric): r for r in co.cohort_comparison(feats, bench).collect()}
    assert out[(1, "promo_dependency")].is_bad is False          # equal to the mean
    assert out[(1, "full_price")].is_bad is True                 # below the mean is bad here
    assert out[(2, "full_price")].is_bad is False
    assert out[(2, "discount")].gap_points == pytest.approx(10.0) and out[(2, "discount")].is_bad is True
    assert out[(2, "exposure")].value_pct is None and out[(2, "exposure")].is_bad is None
    assert out[(3, "exposure")].value_pct == pytest.approx(10.0)


def test_profile_features_form_defaults(spark):
    from promosight.sources.tables import PROFILES
    import datetime as dt
    # A what-if profile with the what-if form's default values, and one with dirty text and no margin.
    rows = [(1, 35, "Premium", "Tier 1", "Gold", "App", 5.0, 40, 0.4, 10.0, 20.0, 15000.0, 4000.0, 30, 10.0, 20,
             20.0, dt.datetime(2025, 1, 5)),
            (2, None, " budget", "TIER 3", None, "Kiosk", 5.0, 10, 1.0, 30.0, 35.0, 500.0, None, 400, 50.0, 50,
             0.0, dt.datetime(2025, 2, 5))]
    out = {r.profile_id: r for r in co.profile_features(spark.createDataFrame(rows, PROFILES)).collect()}
    a, b = out[1], out[2]
    assert a.full_price_rate == pytest.approx(0.6)
    assert a.margin_erosion_ratio == pytest.approx(1 - 4000 / 5897)
    assert a.purchase_frequency == pytest.approx(40 / (335 / 30))
    assert a.discount_hunger_score == pytest.approx(0.25)
    assert (a.city_tier_enc, a.segment_enc, a.loyalty_tier_enc, a.channel_enc) == (1, 1, 1, 1)
    assert b.margin_erosion_ratio is None and b.purchase_frequency == 10
    assert (b.city_tier_enc, b.segment_enc, b.loyalty_tier_enc, b.channel_enc) == (3, 3, None, None)


def test_profile_without_recency_has_no_frequency(spark, sf0001):
    profiles = read_table(spark, sf0001, "profiles").limit(1)
    unknown = co.profile_features(profiles.withColumn("recency_days", F.lit(None).cast("int"))).first()
    assert unknown.recency_days is None and unknown.purchase_frequency is None
    late = co.profile_features(profiles.withColumn("recency_days", F.lit(360))).first()
    assert late.purchase_frequency == late.total_transactions
