"""Campaign fatigue against brute-force computations and hand-worked series."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from promosight.functions import slope_p_value
from promosight.operators import fatigue as fa
from promosight.plans import fatigue as jobs
from tests.compare import assert_matches_sql


def t_test_p(r: float, n: int) -> float:
    """Two-sided p-value of a slope by numerical integration of Student's t density."""
    v = n - 2
    if r >= 1:
        return 0.0
    t = abs(r) * math.sqrt(v / (1 - r * r))
    const = math.exp(math.lgamma((v + 1) / 2) - math.lgamma(v / 2)) / math.sqrt(v * math.pi)
    xs = np.linspace(0.0, t, 200001)
    ys = const * (1 + xs * xs / v) ** (-(v + 1) / 2)
    return float(1 - 2 * np.trapezoid(ys, xs))


def smooth(values, n):
    w = min(7, max(3, n // 6))
    out = []
    for i in range(n):
        acc = Decimal(0)
        for j in range(i - w // 2, i + w - w // 2):
            src = -j - 1 if j < 0 else (2 * n - 1 - j if j >= n else j)
            acc += Decimal(repr(values[src]))
        out.append(float((acc / w).quantize(Decimal("0.001"), ROUND_HALF_EVEN)))
    return out


def test_p_value_expression_matches_integration(spark):
    cases = [(r, n) for n in (4, 5, 6, 7, 12, 21, 40, 57) for r in (0.0, 0.05, 0.3, 0.62, 0.9, 0.99)]
    df = spark.createDataFrame(cases, "r double, n int").select("r", "n", slope_p_value("r", "n").alias("p"))
    for row in df.collect():
        assert row.p == pytest.approx(t_test_p(row.r, row.n), abs=1e-7), (row.r, row.n)


def test_trends_and_curves_match_brute_force(spark, sf001):
    series = jobs.campaign_series(spark, sf001).toPandas()
    trend = {r.campaign_type: r for r in jobs.conversion_trend(spark, sf001).collect()}
    curves = jobs.fatigue_curves(spark, sf001).toPandas()
    for ctype, grp in series.groupby("campaign_type"):
        grp = grp.sort_values("pos")
        x = grp.campaign_number_of_type.to_numpy(float)
        y = grp.conversion_rate.to_numpy(float)
        slope = np.polyfit(x, y, 1)[0]
        r = abs(np.corrcoef(x, y)[0, 1])
        assert trend[ctype].slope_conv == pytest.approx(round(slope, 4), abs=1.01e-4)
        assert trend[ctype].p_value == pytest.approx(round(t_test_p(r, len(x)), 4), abs=1.01e-4)
        mine = curves[curves.campaign_type == ctype].sort_values("pos")
        assert mine.conv_smooth.tolist() == smooth(y.tolist(), len(y))
        assert mine.disc_smooth.tolist() == smooth(grp.discount_pct.tolist(), len(y))


def _series(spark, conv, disc=None):
    rows = [("T", f"C{i:02d}", i + 1, i, len(conv), float(c), float(disc[i] if disc else 10.0))
            for i, c in enumerate(conv)]
    return spark.createDataFrame(rows, "campaign_type string, campaign_id string, campaign_number_of_type int, "
                                       "pos int, n int, conversion_rate double, discount_pct double")


def test_hand_worked_series(spark):
    prof = fa.fatigue_profile(_series(spark, [10, 8, 9, 5, 3])).first()
    assert prof.conv_smooth == [9.333, 9.0, 7.333, 5.667, 3.667]
    assert (prof.first5_conv, prof.last5_conv, prof.decay_pct) == (7.0, 7.0, 0.0)
    assert (prof.slope_conv, prof.p_value) == (-1.7, 0.0259)
    assert (prof.trend, prof.significant, prof.decay_direction) == ("Decaying", True, "flat")

    desc = fa.fatigue_profile(_series(spark, list(range(24, 0, -1)))).first()
    assert desc.conv_smooth[:3] == [23.5, 23.25, 22.5] and desc.conv_smooth[-2:] == [2.5, 1.75]
    assert (desc.first5_conv, desc.last5_conv, desc.decay_pct, desc.slope_conv, desc.p_value) == \
        (22.25, 3.55, 84.0, -1.0, 0.0)

    flat = fa.fatigue_profile(_series(spark, [0, 0, 0, 0, 0])).first()
    assert (flat.slope_conv, flat.p_value, flat.decay_pct) == (0.0, 1.0, 0.0)


def test_conversion_edge_cases(spark):
    campaigns = spark.createDataFrame(
        [("A", "X", "Email", 10.0, 1, 100), ("B", "X", "Email", 12.0, 2, 0), ("C", "X", "Email", 9.0, 3, 50)],
        "campaign_id string, campaign_type string, channel string, discount_pct double, "
        "campaign_number_of_type int, reach bigint")
    counts = spark.createDataFrame([("A", 3), ("B", 2), ("Z", 9)], "campaign_id string, tx_count bigint")
    conv = {r.campaign_id: r for r in fa.conversion_from_counts(campaigns, counts).collect()}
    # No purchases: rate 0; zero reach: null rate; unknown campaign Z is ignored.
    assert (conv["A"].conversion_rate, conv["B"].conversion_rate, conv["C"].conversion_rate) == (3.0, None, 0.0)
    assert conv["C"].tx_count == 0 and "Z" not in conv
    assert fa.campaign_series(fa.conversion_from_counts(campaigns, counts)).count() == 0


SQL_CASES = [
    ("campaign_conversion", fa.CAMPAIGN_CONVERSION_SQL, ["campaign_id"]),
    ("campaign_series", fa.CAMPAIGN_SERIES_SQL, ["campaign_id"]),
    ("campaign_type_revenue", fa.CAMPAIGN_TYPE_REVENUE_SQL, ["campaign_type"]),
    ("campaign_channel_conversion", fa.CAMPAIGN_CHANNEL_CONVERSION_SQL, ["channel"]),
]


@pytest.mark.parametrize("name,sql,keys", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_campaign_jobs_match_sql(spark, sf001, duck001, name, sql, keys):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), duck001, sql, keys)


def test_report_views_are_consistent(spark, sf001):
    prof = {r.campaign_type: r for r in jobs.fatigue_profile(spark, sf001).collect()}
    gaps = {r.campaign_type: r for r in jobs.first_last_gap(spark, sf001).collect()}
    dive = jobs.fatigue_deep_dive(spark, sf001, types=["Flash Sale", "No Such Type"]).toPandas()
    assert set(dive.campaign_type) == {"Flash Sale"}
    assert dive.sort_values("pos").conv_smooth.tolist() == prof["Flash Sale"].conv_smooth
    for t, p in prof.items():
        assert gaps[t].gap_points == pytest.approx(p.first5_conv - p.last5_conv)
        assert len(p.x) == len(p.conv_raw) == len(p.conv_smooth) == p.n
    assert jobs.fatigue_summary(spark, sf001).count() == len(prof)
    assert "Bundle Deal" not in prof
    written = jobs.campaign_fatigue_report(spark, sf001)
    assert written.count() == len(prof)
    assert written.where(F.size("x") != F.col("n")).count() == 0


@pytest.mark.parametrize("n", [5, 12, 18, 24, 36, 42, 50])
def test_smoothing_keeps_constant_series_constant(spark, n):
    # Widths 3 to 7 with mirrored edges: every smoothed point of a constant series is the constant.
    curves = fa.fatigue_curves(_series(spark, [2.345] * n, [12.5] * n)).collect()
    assert len(curves) == n
    assert {r.conv_smooth for r in curves} == {2.345} and {r.disc_smooth for r in curves} == {12.5}


def test_smoothing_random_series_against_brute_force(spark):
    rng = np.random.default_rng(11)
    rows, expected = [], {}
    for t in range(40):
        n = int(rng.integers(5, 61))
        conv = [round(float(v), 3) for v in rng.uniform(0, 5, n)]
        disc = [round(float(v), 2) for v in rng.uniform(5, 35, n)]
        # Run numbers with gaps: smoothing follows position, not the number.
        numbers = sorted(rng.choice(200, n, replace=False) + 1)
        for i in range(n):
            rows.append((f"T{t}", f"C{t}-{i}", int(numbers[i]), i, n, conv[i], disc[i]))
        expected[f"T{t}"] = (smooth(conv, n), smooth(disc, n))
    series = spark.createDataFrame(rows, "campaign_type string, campaign_id string, campaign_number_of_type int, "
                                         "pos int, n int, conversion_rate double, discount_pct double")
    got = fa.fatigue_curves(series).toPandas()
    for t, (conv_s, disc_s) in expected.items():
        mine = got[got.campaign_type == t].sort_values("pos")
        assert mine.conv_smooth.tolist() == conv_s
        assert mine.disc_smooth.tolist() == disc_s


def test_raw_conversion_rounds_like_scaled_doubles(spark):
    # Values on a decimal tie at 2 places round as NumPy rounds doubles: scale, then half-to-even.
    values = [1.735, 1.745, 0.015, 2.675, 1.005, 0.125]
    curves = fa.fatigue_curves(_series(spark, values)).orderBy("pos").collect()
    assert [r.conv_raw for r in curves] == [float(np.round(v, 2)) for v in values]
