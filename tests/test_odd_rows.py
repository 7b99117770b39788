"""The small folder of odd rows (nulls, repeated rows, repeated keys, dirty text) against independent SQL."""

from __future__ import annotations

import os

import pytest

from promosight.operators import explore as ex
from promosight.operators import features as feat
from promosight.operators import overview as ov
from promosight.operators import quality as qa
from promosight.plans import customers, explore, overview, quality
from tests.compare import assert_matches_sql
from tests.conftest import duck_for

CASES = [
    (overview.revenue_kpis, ov.REVENUE_KPIS_SQL, []),
    (overview.monthly_revenue_split, ov.MONTHLY_REVENUE_SPLIT_SQL, ["month"]),
    (overview.category_revenue, ov.CATEGORY_REVENUE_SQL, ["category"]),
    (explore.slice_kpis, ex.SLICE_KPIS_SQL, []),
    (explore.product_stats, ex.PRODUCT_STATS_SQL, ["product_id"]),
    (explore.city_segment_matrix, ex.CITY_SEGMENT_MATRIX_SQL, ["city_tier", "metric"]),
    (quality.purchase_quality_report, qa.PURCHASE_QUALITY_REPORT_SQL, ["rule"]),
    (quality.orphan_key_report, qa.ORPHAN_KEY_REPORT_SQL, ["key_column", "key_value"]),
    (customers.build_customer_features, feat.BUILD_CUSTOMER_FEATURES_SQL, ["customer_id"]),
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, job, sql, keys):
    # Values rounded to 4 places can sit on a rounding tie that the engines break differently.
    assert_matches_sql(job(spark, odd_dir), duck_for(odd_dir), sql, keys, rel=1e-9, abs_tol=1.01e-4)
