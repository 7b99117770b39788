"""Trend jobs against independent SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from promosight.operators import trends as tr
from promosight.plans import trends as jobs
from tests.compare import assert_matches_sql

CASES = [
    ("segment_monthly_promo_share", tr.SEGMENT_MONTHLY_PROMO_SHARE_SQL, ["segment", "month"]),
    ("cohort_promo_share_by_year", tr.COHORT_PROMO_SHARE_BY_YEAR_SQL, ["cohort_year", "year"]),
    ("category_margin_erosion", tr.CATEGORY_MARGIN_EROSION_SQL, ["category"]),
    ("customer_feature_snapshots", tr.CUSTOMER_FEATURE_SNAPSHOTS_SQL, ["snapshot_date", "customer_id"]),
    ("discount_band_response", tr.DISCOUNT_BAND_RESPONSE_SQL, ["category", "discount_band"]),
    ("monthly_margin_erosion", tr.MONTHLY_MARGIN_EROSION_SQL, ["month"]),
    ("brand_tier_dependency", tr.BRAND_TIER_DEPENDENCY_SQL, ["brand_tier"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_trends_match_sql(spark, sf001, duck001, name, sql, keys):
    # Values rounded to 4 places may sit on a rounding tie; the two engines sum in a
    # different order, so a tie can break either way by one unit in the last place.
    assert_matches_sql(getattr(jobs, name)(spark, sf001), duck001, sql, keys, rel=1e-9, abs_tol=1.01e-4)


def test_quarter_ends():
    ends = tr.quarter_ends(dt.date(2021, 3, 31), dt.date(2024, 12, 31))
    assert len(ends) == 16 and ends[0] == dt.date(2021, 3, 31) and ends[1] == dt.date(2021, 6, 30)
    assert ends[-1] == dt.date(2024, 12, 31)


def test_snapshots_on_hand_rows(spark):
    from promosight.sources.tables import PURCHASES
    t = dt.datetime
    rows = [
        ("A", 1, 10, None, "2020-12-31", 10.0, 1.0, 0.0, False, True, None, 1, t(2021, 1, 1)),   # before 2021
        ("B", 1, 10, "K", "2021-05-10", 10.0, 1.0, 20.0, True, False, None, 1, t(2021, 5, 11)),
        ("C", 1, 10, None, "2025-01-02", 10.0, 1.0, 0.0, False, True, None, 1, t(2025, 1, 3)),   # after the last
        ("D", None, 10, None, "2021-02-01", 10.0, 1.0, 0.0, False, True, None, 1, t(2021, 2, 2)),  # no customer
    ]
    snaps = tr.customer_feature_snapshots(spark.createDataFrame(rows, PURCHASES)).orderBy("snapshot_date").collect()
    assert len(snaps) == 16 and {r.customer_id for r in snaps} == {1}
    first, second, last = snaps[0], snaps[1], snaps[-1]
    assert (first.snapshot_date, first.total_transactions, first.promo_dependency_ratio) == (dt.date(2021, 3, 31), 1, 0.0)
    assert first.recency_days == 90
    assert (second.snapshot_date, second.total_transactions, second.promo_dependency_ratio) == \
        (dt.date(2021, 6, 30), 2, 0.5)
    assert (second.avg_discount_pct, second.discount_hunger_score, second.recency_days) == (10.0, 0.3, 51)
    assert (last.snapshot_date, last.total_transactions, last.recency_days) == (dt.date(2024, 12, 31), 2, 1331)


def test_cohorts_on_hand_rows(spark):
    from promosight.sources.tables import PURCHASES
    t = dt.datetime
    rows = [
        ("A", 1, 10, None, "2021-03-01", 100.0, 1.0, 0.0, False, True, None, 1, t(2021, 3, 2)),
        ("B", 1, 10, "K", "2022-03-01", 50.0, 1.0, 10.0, True, False, None, 1, t(2022, 3, 2)),
        ("C", 2, 10, "K", "2022-05-01", 30.0, 1.0, 10.0, True, False, None, 1, t(2022, 5, 2)),
        ("C", 2, 10, "K", "2022-05-01", 30.0, 1.0, 10.0, True, False, None, 1, t(2022, 5, 2)),   # copy
        ("D", 2, 10, None, None, 70.0, 1.0, 0.0, False, True, None, 1, t(2022, 6, 2)),          # undated
        ("E", None, 10, None, "2021-01-01", 5.0, 1.0, 0.0, False, True, None, 1, t(2021, 1, 2)),   # guest
    ]
    out = {(r.cohort_year, r.year): r for r in
           tr.cohort_promo_share_by_year(spark.createDataFrame(rows, PURCHASES)).collect()}
    assert set(out) == {(2021, 2021), (2021, 2022), (2022, 2022)}
    assert (out[(2021, 2021)].customers, out[(2021, 2021)].promo_share_pct) == (1, 0.0)
    assert (out[(2021, 2022)].revenue, out[(2021, 2022)].promo_share_pct) == (50.0, 100.0)
    assert (out[(2022, 2022)].customers, out[(2022, 2022)].revenue) == (1, 30.0)
