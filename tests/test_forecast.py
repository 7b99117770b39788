"""The forecast of promotional buying: judged by what customers bought later, blind to it in learning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from promosight.plans import reliance
from promosight.sources.tables import CUSTOMERS, PURCHASES
from tests.compare import assert_matches_sql

# Independent SQL (DuckDB) of the two columns that are counted.
COUNTED_SQL = """WITH t AS (SELECT customer_id, is_promotional, try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE AS day
           FROM (SELECT DISTINCT * FROM purchases) WHERE customer_id IS NOT NULL),
a AS (SELECT max(day) - 90 AS as_of FROM t)
SELECT customer_id, count(*) FILTER (WHERE day > as_of)::BIGINT AS purchases_after,
       avg(is_promotional::DOUBLE) FILTER (WHERE day > as_of) * 100 AS actual_promo_pct
FROM t, a WHERE day IS NOT NULL GROUP BY 1 HAVING min(day) <= any_value(as_of)"""


def test_forecast_orders_customers_by_what_follows(spark, sf001, duck001, tmp_path):
    out = str(tmp_path / "forecast")
    found = reliance.promo_reliance_forecast(spark, sf001, output_path=out)
    assert_matches_sql(found.drop("forecast_promo_pct"), duck001, COUNTED_SQL, ["customer_id"])
    rows = found.toPandas()
    assert rows.forecast_promo_pct.between(0, 100).all()
    known = rows.dropna().sort_values("forecast_promo_pct")
    half = len(known) // 2
    assert half > 50 and known.actual_promo_pct[half:].mean() > known.actual_promo_pct[:half].mean() + 10
    assert LogisticRegressionModel.load(f"{out}/model").numFeatures > 0
    assert spark.read.parquet(f"{out}/next").count() >= len(rows)


def test_later_purchases_do_not_change_a_forecast(spark, sf0001, tmp_path):
    as_of = dt.date(2024, 3, 31)
    purchases = spark.read.parquet(f"{sf0001}/purchases.parquet")
    purchases.where("transaction_date < '2024-04-01'").write.parquet(str(tmp_path / "purchases.parquet"))
    spark.read.parquet(f"{sf0001}/customers.parquet").write.parquet(str(tmp_path / "customers.parquet"))
    whole, cut = (reliance.promo_reliance_forecast(spark, d, as_of=as_of).toPandas().set_index("customer_id").sort_index()
                  for d in (sf0001, str(tmp_path)))
    assert whole.forecast_promo_pct.to_dict() == pytest.approx(cut.forecast_promo_pct.to_dict(), abs=1e-6)
    assert whole.purchases_after.sum() > 0 == cut.purchases_after.sum()


@pytest.mark.parametrize("promotional", [[], [True], [False], [True, False]])
def test_short_histories(spark, tmp_path, promotional):
    """No purchase, or purchases of one customer on a single day each, long before the latest one."""
    rows = [(str(i), 7, 1, None, f"2024-01-0{i + 1}", 5.0, 1.0, None, promo, None, None, None, dt.datetime(2024, 5, 1))
            for i, promo in enumerate(promotional)]
    rows += [("last", 8, 1, None, "2024-09-01", 5.0, 1.0, 0.0, True, False, None, 0, dt.datetime(2024, 9, 2))] if rows else []
    spark.createDataFrame(rows, PURCHASES).write.parquet(str(tmp_path / "purchases.parquet"))
    spark.createDataFrame([], CUSTOMERS).write.parquet(str(tmp_path / "customers.parquet"))
    got = reliance.promo_reliance_forecast(spark, str(tmp_path)).collect()
    assert [(r.customer_id, r.purchases_after, r.actual_promo_pct) for r in got] == ([(7, 0, None)] if promotional else [])
    if promotional:
        assert got[0].forecast_promo_pct == pytest.approx(100 * sum(promotional) / len(promotional), abs=1)
