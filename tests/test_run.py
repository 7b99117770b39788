"""Table writes, and the end-to-end run that resumes where it stopped."""

from __future__ import annotations

import os
import tempfile

from promosight.plans import customers, fatigue, ingest, overview
from promosight.sources import read_table
from tests.compare import assert_frames_match


def test_run_resumes(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-")
    first = {r.step: r for r in ingest.promo_analytics_run(spark, sf0001, out).collect()}
    assert all(r.status == "done" for r in first.values())
    assert list(first) == ["curated_tables", "master_purchases", "customer_features", "revenue_kpis",
                           "monthly_revenue_split", "fatigue_profile", "model_metrics", "scored_customers"]
    for name, job in (("revenue_kpis", overview.revenue_kpis), ("monthly_revenue_split", overview.monthly_revenue_split),
                      ("customer_features", customers.build_customer_features), ("fatigue_profile", fatigue.fatigue_profile)):
        expected = job(spark, sf0001).toPandas()
        assert_frames_match(spark.read.parquet(f"{out}/{name}").toPandas(), expected, list(expected.columns[:1]), rel=1e-9, abs_tol=1.01e-4)
    second = {r.step: r for r in ingest.promo_analytics_run(spark, sf0001, out).collect()}
    assert all(r.status == "skipped" for r in second.values())
    assert {k: r.rows for k, r in second.items()} == {k: r.rows for k, r in first.items()}
    # A step that left a table but no completion row has stopped half-way.
    os.rename(f"{out}/done/master_purchases", f"{out}/stopped")
    third = {r.step: r for r in ingest.promo_analytics_run(spark, sf0001, out).collect()}
    assert [k for k, r in third.items() if r.status == "done"] == ["master_purchases"]
    assert third["master_purchases"].rows == first["master_purchases"].rows


def test_loading_csv_into_a_used_folder(spark, sf0001):
    raw, out = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="loaded-")
    full = {r.table_name: r for r in ingest.load_promo_tables(spark, sf0001, out).collect()}
    for table in ("purchases", "customers", "products", "campaigns"):
        rows = read_table(spark, sf0001, table)
        if table == "purchases":
            rows = rows.where("transaction_date < '2022-01-01'")
        rows.write.option("header", True).csv(f"{raw}/{table}.csv")
    part = {r.table_name: r for r in ingest.load_promo_tables(spark, raw, out, fmt="csv").collect()}
    for counts in (full, part):
        for r in counts.values():
            assert r.rows_read == r.rows_written + r.rows_quarantined + r.copies_dropped
            assert min(r.rows_written, r.rows_quarantined, r.copies_dropped) >= 0
    assert 0 < part["purchases"].rows_written < full["purchases"].rows_written
    assert part["customers"] == full["customers"]
    folders = [d for d in os.listdir(f"{out}/purchases") if d.startswith("month=")]
    assert folders and all(d < "month=2022" for d in folders)
    assert all(len([f for f in os.listdir(f"{out}/purchases/{d}") if f.endswith(".parquet")]) == 1 for d in folders)


def test_rerun_reads_only_the_months_of_the_input(spark, sf0001):
    out = tempfile.mkdtemp(prefix="curated-")
    first = ingest.ingest_purchases(spark, sf0001, f"{out}/cur", f"{out}/bad").count()
    assert ingest.ingest_purchases(spark, sf0001, f"{out}/cur", f"{out}/bad").count() == first
    known = ingest.loaded_purchases(spark, f"{out}/cur", ["2022-03"])
    plan = spark._jvm.PythonSQLUtils.explainString(known._jdf.queryExecution(), "formatted")
    assert "2022-03" in plan.split("PartitionFilters")[1].splitlines()[0]
    assert {r.month for r in known.select("month").distinct().collect()} == {"2022-03"}


def test_enriched_table_is_partitioned_by_year(spark, sf0001):
    out = tempfile.mkdtemp(prefix="master-")
    master = ingest.build_master_purchases(spark, sf0001, f"{out}/master")
    years = sorted(d for d in os.listdir(f"{out}/master") if d.startswith("year="))
    assert years and all(d.split("=")[1] in {"2021", "2022", "2023", "2024", "__HIVE_DEFAULT_PARTITION__"}
                         for d in years)
    assert master.count() == master.select("transaction_id").distinct().count()


def test_curated_purchases_are_partitioned_by_month(spark, sf0001):
    out = tempfile.mkdtemp(prefix="curated-")
    ingest.ingest_purchases(spark, sf0001, f"{out}/cur", f"{out}/bad")
    months = [d for d in os.listdir(f"{out}/cur") if d.startswith("month=")]
    assert len(months) == 48
