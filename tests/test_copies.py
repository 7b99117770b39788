"""Purchases delivered more than once count once, whichever way their copies are found."""

import pytest
from pyspark.sql import functions as F

from promosight.operators.curation import distinct_by_repeated_ids


@pytest.mark.parametrize("max_repeated", [10, 0])
def test_copies_found_by_repeated_ids(spark, max_repeated):
    rows = [("a", 1, 5.0), ("a", 1, 5.0), ("b", 1, 5.0), ("c", None, 2.0), ("c", None, 2.0), ("c", 2, 2.0), (None, 3, None), (None, 3, None), (None, 4, 1.0)]
    purchases = spark.createDataFrame(rows, "transaction_id string, customer_id long, revenue double")
    found = distinct_by_repeated_ids(purchases, ["customer_id", "revenue"], max_repeated)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, set(rows)))


def test_purchases_without_copies_are_not_shuffled(spark):
    purchases = spark.range(1000, numPartitions=2).selectExpr("cast(id as string) as transaction_id", "id % 7 as customer_id")
    found = distinct_by_repeated_ids(purchases.union(purchases.limit(1)), ["customer_id"])
    parts = found.groupBy(F.spark_partition_id()).count().collect()
    assert sorted(r["count"] for r in parts) == [1, 499, 500]
