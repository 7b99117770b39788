"""Contact analyses against independent SQL and hand-worked cases with made-up customers."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from promosight.operators import contacts as ct
from promosight.plans import contacts
from tests.compare import assert_matches_sql
from tests.conftest import duck_for

CASES = {
    "campaign_overlap": (ct.CAMPAIGN_OVERLAP_SQL, ["exposure_type"]),
    "contact_fatigue_curve": (ct.CONTACT_FATIGUE_CURVE_SQL, ["campaign_type", "exposure_no"]),
    "campaign_uplift": (ct.CAMPAIGN_UPLIFT_SQL, ["campaign_id"]),
    "campaign_pull_forward": (ct.CAMPAIGN_PULL_FORWARD_SQL, ["campaign_id"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_jobs_match_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    assert_matches_sql(getattr(contacts, name)(spark, path), duck_for(path), *CASES[name])


def test_overlaps_equal_brute_force(spark):
    """Random runs of up to eight per customer, some of which end before they start."""
    rnd, day = random.Random(3), dt.date(2023, 1, 1)
    rows = [(c, f"run{k}", day + dt.timedelta(rnd.randrange(60)), day + dt.timedelta(rnd.randrange(60)) if rnd.random() < 0.3 else None)
            for c in range(300) for k in range(rnd.randint(1, 8))]
    rows = [(c, run, start, end or start + dt.timedelta(rnd.randrange(9))) for c, run, start, end in rows]
    expected = {(c, run): any(c == c2 and run != r2 and start <= e2 and s2 <= end for c2, r2, s2, e2 in rows) for c, run, start, end in rows}
    got = ct.overlapping_exposures(spark.createDataFrame(rows, "customer_id long, campaign_id string, start_date date, end_date date")).collect()
    assert {(r.customer_id, r.campaign_id): r.overlapping for r in got} == expected
    assert 0 < sum(expected.values()) < len(expected)


@pytest.fixture
def runs(spark):
    return spark.createDataFrame([("a", dt.date(2023, 3, 10), dt.date(2023, 3, 11)), ("none", dt.date(2023, 3, 10), dt.date(2023, 3, 10)),
                                  ("turned", dt.date(2023, 3, 10), dt.date(2023, 3, 9))], "campaign_id string, start_date date, end_date date")


def test_purchases_around_a_run(spark, runs):
    """The customer buys 1 in the two days before, 4 during and 3 in the two days after; a copy and a stranger's purchase don't count."""
    contacts_ = spark.createDataFrame([(1, "a"), (1, "a"), (1, "turned"), (None, "a"), (1, "unknown")], "customer_id long, campaign_id string")
    contacts_ = contacts_.selectExpr("*", "timestamp '2023-03-10 08:00:00' AS contacted_at")
    days = ["2023-03-07", "2023-03-08", *["2023-03-10 09:00:00"] * 3, "2023-03-11", "2023-03-12", "2023-03-13", "2023-03-13", "2023-03-14", "n/a", None]
    bought = [(f"t{i}", 1, d) for i, d in enumerate(days)] + [("t1", 1, "2023-03-08"), ("x", 2, "2023-03-10"), ("y", None, "2023-03-10")]
    got = {r.campaign_id: tuple(r)[1:] for r in ct.campaign_pull_forward(
        contacts_, runs, spark.createDataFrame(bought, "transaction_id string, customer_id long, transaction_date string"), days=2).collect()}
    assert got == {"a": (1, 0.5, 2.0, 1.5, 200.0), "none": (0, 0.0, 0.0, 0.0, None), "turned": (1, 0.5, None, 2.0, 300.0)}


def test_overlapping_customers_are_written(spark, sf0001, tmp_path):
    rows = {r.exposure_type: r for r in contacts.campaign_overlap(spark, sf0001, str(tmp_path / "out")).collect()}
    written = spark.read.parquet(str(tmp_path / "out" / "overlapping_customers")).collect()
    assert len(written) == rows["overlapping"].customers
    assert sum(len(r.campaign_ids) for r in written) == rows["overlapping"].exposures
    assert all(len(r.campaign_ids) > 1 for r in written)
