"""Exploration jobs: a slice of enriched purchases and its analyses.

Every job but the first two accepts a :class:`~promosight.operators.explore.SliceFilter`,
and reads only the columns that its figures and the filter use.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from promosight.operators import explore as ex
from promosight.operators.star import build_master
from promosight.session import join_path, work_path
from promosight.sources import read_table


FULL_PRICE, LABEL = "purchased_at_full_price", "discount_affinity_label"
PRODUCT_STATS_COLUMNS = ("product_id", "product_name", "category", "sub_category", FULL_PRICE, "discount_pct",
                         "margin", "revenue", LABEL)


def _slice(spark: SparkSession, data_dir: str, flt: ex.SliceFilter, columns=ex.SLICE_COLUMNS) -> DataFrame:
    return ex.filter_slice(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "customers"),
                           read_table(spark, data_dir, "products"), flt, columns)


def enriched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with its customer, product and campaign attributes (not written)."""
    return build_master(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "customers"),
                        read_table(spark, data_dir, "products"), read_table(spark, data_dir, "campaigns"))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.dimension_values(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))


def filter_slice(spark: SparkSession, data_dir: str, flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return _slice(spark, data_dir, flt)


def slice_kpis(spark: SparkSession, data_dir: str, flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.slice_kpis(_slice(spark, data_dir, flt, ("customer_id", LABEL, FULL_PRICE, "discount_pct", "margin")))


def affinity_mix_by_city(spark: SparkSession, data_dir: str, flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.affinity_mix_by_city(_slice(spark, data_dir, flt, ("customer_id", "city_tier", LABEL)))


def approx_affinity_mix_by_city(spark: SparkSession, data_dir: str, flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.approx_affinity_mix_by_city(_slice(spark, data_dir, flt, ("customer_id", "city_tier", LABEL)))


def affinity_mix_by_channel(spark: SparkSession, data_dir: str, flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.affinity_mix_by_channel(_slice(spark, data_dir, flt, ("customer_id", "preferred_channel", LABEL)))


def full_price_by_segment(spark: SparkSession, data_dir: str, flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.full_price_by_segment(_slice(spark, data_dir, flt, ("segment", LABEL, FULL_PRICE)))


def margin_by_city_affinity(spark: SparkSession, data_dir: str, flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.margin_by_city_affinity(_slice(spark, data_dir, flt, ("city_tier", LABEL, "margin")))


def product_stats(spark: SparkSession, data_dir: str, flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.product_stats(_slice(spark, data_dir, flt, PRODUCT_STATS_COLUMNS))


def discount_dependent_products(spark: SparkSession, data_dir: str, n: int = 15, min_txns: int = 50,
                                flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.discount_dependent_products(product_stats(spark, data_dir, flt), n, min_txns)


def dependent_product_categories(spark: SparkSession, data_dir: str, n: int = 15, min_txns: int = 50,
                                 flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.dependent_product_categories(ex.worst_products(product_stats(spark, data_dir, flt), n, min_txns))


def product_report(spark: SparkSession, data_dir: str, n: int = 15, min_txns: int = 50,
                   flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.product_report(ex.worst_products(product_stats(spark, data_dir, flt), n, min_txns))


def age_profile(spark: SparkSession, data_dir: str, flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.age_profile(_slice(spark, data_dir, flt, ("customer_id", "age", FULL_PRICE, "discount_pct")))


def full_price_by_loyalty(spark: SparkSession, data_dir: str, flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.full_price_by_loyalty(_slice(spark, data_dir, flt, ("loyalty_tier", "segment", FULL_PRICE)))


def city_segment_matrix(spark: SparkSession, data_dir: str, flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.city_segment_matrix(_slice(spark, data_dir, flt, ("city_tier", "segment", LABEL, FULL_PRICE, "discount_pct", "margin")))


def category_affinity_matrix(spark: SparkSession, data_dir: str, flt: ex.SliceFilter = ex.DEFAULT_SLICE) -> DataFrame:
    return ex.category_affinity_matrix(_slice(spark, data_dir, flt, ("category", LABEL, FULL_PRICE)))


def explorer_run(spark: SparkSession, data_dir: str, output_dir: str | None = None, flt: ex.SliceFilter = ex.BARGAIN_SLICE,
                 n: int = 15, min_txns: int = 50) -> DataFrame:
    """Write the slice that ``flt`` selects and every breakdown of it below ``output_dir``.

    The purchases are read once, to write the slice; the breakdowns read the columns that they
    need from there, those of products from the written product figures. Running again into the same folder replaces
    the tables. Returns each table's name and rows.
    """
    out = output_dir or work_path(spark, "explorer", fresh=True)

    def saved(name: str, result: DataFrame) -> DataFrame:
        result.write.mode("overwrite").parquet(join_path(out, name))
        return spark.read.schema(result.schema).parquet(join_path(out, name))

    sl = saved("filter_slice", _slice(spark, data_dir, flt))
    stats = saved("product_stats", ex.product_stats(sl))
    worst = ex.worst_products(stats, n, min_txns)
    results = {
        "slice_kpis": ex.slice_kpis(sl),
        "affinity_mix_by_city": ex.affinity_mix_by_city(sl),
        "full_price_by_segment": ex.full_price_by_segment(sl),
        "margin_by_city_affinity": ex.margin_by_city_affinity(sl),
        "discount_dependent_products": ex.discount_dependent_products(stats, n, min_txns),
        "dependent_product_categories": ex.dependent_product_categories(worst),
        "product_report": ex.product_report(worst),
        "age_profile": ex.age_profile(sl),
        "affinity_mix_by_channel": ex.affinity_mix_by_channel(sl),
        "full_price_by_loyalty": ex.full_price_by_loyalty(sl),
        "city_segment_matrix": ex.city_segment_matrix(sl),
        "category_affinity_matrix": ex.category_affinity_matrix(sl),
    }
    with ThreadPoolExecutor(4) as pool:  # small jobs, which would leave most of a cluster idle one by one
        tables = dict(zip(results, pool.map(saved, results, results.values()), strict=True))
    tables |= {"filter_slice": sl, "product_stats": stats}
    return spark.createDataFrame([(name, table.count()) for name, table in tables.items()], "table_name string, table_rows bigint")
