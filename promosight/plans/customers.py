"""Customer-level jobs: the feature table and what is derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promosight.operators import cohorts as co
from promosight.operators import features as feat
from promosight.session import materialize, work_path
from promosight.sources import read_table


def customer_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer feature table, computed once and checkpointed for reuse by later steps."""
    return materialize(feat.customer_features(read_table(spark, data_dir, "purchases"),
                                              read_table(spark, data_dir, "customers")))


def build_customer_features(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Compute the customer feature table, write it keyed by ``customer_id`` and return it."""
    path = output_path or work_path(spark, "customer_features", fresh=True)
    features = feat.customer_features(read_table(spark, data_dir, "purchases"),
                                      read_table(spark, data_dir, "customers"))
    features.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.feature_matrix(feat.customer_features(read_table(spark, data_dir, "purchases"),
                                                    read_table(spark, data_dir, "customers")))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.stratified_split(co.feature_matrix(customer_features_table(spark, data_dir)))


def population_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.population_benchmarks(feat.customer_features(read_table(spark, data_dir, "purchases"),
                                                           read_table(spark, data_dir, "customers")))


def approx_population_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.approx_population_benchmarks(feat.customer_features(read_table(spark, data_dir, "purchases"),
                                                                  read_table(spark, data_dir, "customers")))


def cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    features = customer_features_table(spark, data_dir)
    return co.cohort_comparison(features, materialize(co.population_benchmarks(features)))


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.customer_lookup(customer_features_table(spark, data_dir),
                              read_table(spark, data_dir, "score_requests"))


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.profile_features(read_table(spark, data_dir, "profiles")).select(*co.PROFILE_FEATURE_COLUMNS)
