"""Reliance, attribution and reaction analyses against independent SQL, and limits worked by hand."""

from __future__ import annotations

import os

import pytest

from promosight.operators import attribution as at
from promosight.operators import fatigue as fa
from promosight.operators import reliance as rl
from promosight.plans import attribution, fatigue, reliance
from tests.compare import assert_matches_sql
from tests.conftest import duck_for

CASES = [
    (attribution.campaign_return, at.CAMPAIGN_RETURN_SQL, ["campaign_id"]),
    (attribution.campaign_attribution_audit, at.CAMPAIGN_ATTRIBUTION_AUDIT_SQL, ["campaign_id"]),
    (reliance.full_price_after_first_promo, rl.FULL_PRICE_AFTER_FIRST_PROMO_SQL, ["affinity_label", "months_since"]),
    (reliance.promo_cohort_retention, rl.PROMO_COHORT_RETENTION_SQL, ["acquired_by", "period"]),
    (reliance.margin_recovery_simulation, rl.MARGIN_RECOVERY_SIMULATION_SQL, ["segment"]),
    (fatigue.discount_reaction, fa.DISCOUNT_REACTION_SQL, ["campaign_type"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql", "keys"), CASES, ids=[job.__name__ for job, _, _ in CASES])
def test_jobs_match_sql(spark, data_root, folder, job, sql, keys):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    assert_matches_sql(job(spark, path), duck_for(path), sql, keys, rel=1e-7, abs_tol=1e-6)


def test_doubtful_purchases_are_written(spark, sf0001, tmp_path):
    counts = attribution.campaign_attribution_audit(spark, sf0001, str(tmp_path / "out")).agg({"doubtful": "sum"}).first()[0]
    doubtful = spark.read.parquet(str(tmp_path / "out" / "doubtful"))
    assert doubtful.count() == counts > 0
    assert doubtful.where("size(faults) = 0").isEmpty()


def test_margin_recovery_bounds(spark):
    """Two made-up customers; 100 list value at 20% and 10% off, then a cut beyond the average."""
    purchases = spark.createDataFrame([("a", 1, 80.0, 30.0, 20.0), ("a", 1, 80.0, 30.0, 20.0), ("b", 1, 90.0, 40.0, 10.0), ("c", 1, None, 1.0, 5.0),
                                       ("d", 1, 5.0, 1.0, 100.0), ("e", 2, 5.0, 7.0, 0.0)],
                                      "transaction_id string, customer_id long, revenue double, margin double, discount_pct double")
    customers = spark.createDataFrame([(1, " budget", "Addicted"), (2, "Premium", "Addicted")], "customer_id long, segment string, discount_affinity_label string")
    customers = customers.selectExpr("*", "'Tier 1' AS city_tier", "'Gold' AS loyalty_tier", "'App' AS preferred_channel", "30 AS age")
    for points, gained in ((0, 0), (7.5, 15), (99, 30)):
        got = {r.segment: r for r in rl.margin_recovery_simulation(purchases, customers, points).collect()}
        assert got["Budget"].recovered_margin == pytest.approx(gained) and got["Budget"].projected_margin == pytest.approx(70 + gained)
        assert tuple(got["Premium"]) == ("Premium", 1, 0.0, 0.0, 7.0, 7.0, 0.0)
    with pytest.raises(ValueError):
        rl.margin_recovery_simulation(purchases, customers, -1)
