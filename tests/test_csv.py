"""CSV files with quotes, commas and line breaks load like typed tables; unreadable rows are set aside."""

from __future__ import annotations

import csv
import os

import pytest

from promosight.plans import ingest
from promosight.sources import read_table
from promosight.sources.tables import MissingColumnError, read_csv

PRODUCT = "category,list_price,product_id,extra,brand_tier,sub_category,product_name\n"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_texts_come_back_unchanged(spark, tmp_path):
    names = ['a "big" lamp, red', "two\nlines", "dos\r\nline", "cr\rline", "\n", "  outer space ", 'ends in "', "back\\slash", "été 中文 \U0001f600", "'", "null", '"']
    with open(tmp_path / "texts.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([["n", "text"], *enumerate(names, 10)])
    with open(tmp_path / "dos.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([["n", "text"], [1, "dos\r\nline"], [2, "x"]])
    write(tmp_path, "empty.csv", 'n,text\n1,\n2,""\n')
    assert [r.text for r in read_csv(spark, str(tmp_path / "texts.csv")).orderBy("n").collect()] == names
    assert [r.text for r in read_csv(spark, str(tmp_path / "dos.csv")).orderBy("n").collect()] == ["dos\nline", "x"]
    assert {r.n: r.text for r in read_csv(spark, str(tmp_path / "empty.csv")).collect()} == {"1": None, "2": ""}


@pytest.fixture
def folder(spark, sf0001, tmp_path):
    """The retail tables as CSV, with a products file written by hand."""
    for table in ("purchases", "customers", "campaigns"):
        rows = read_table(spark, sf0001, table).toPandas()
        rows[sorted(rows.columns)].to_csv(tmp_path / f"{table}.csv", index=False)
    write(tmp_path, "products.csv", PRODUCT + 'Toys,9.5,1,x,Mid,Cars,"a ""big"" car, red"\nToys,abc,2,x,Mid,Cars,price\nToys,1,3.0,x,Mid,Cars,"two\nlines"\n'
          "Toys,1,4.5,x,Mid,Cars,key\nToys,1,5\nToys,1,6,x,Mid,Cars,name,more\nToys,,7,x,,,\n")
    return str(tmp_path)


def test_rows_of_a_wrong_type_are_quarantined(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    counts = {r.table_name: tuple(r)[1:] for r in ingest.load_csv_folder(spark, folder, out).collect()}
    assert counts["products"] == (7, 3, 4, 0)
    good = {r.product_id: (r.product_name, r.list_price) for r in spark.read.parquet(f"{out}/products").collect()}
    assert good == {1: ('a "big" car, red', 9.5), 3: ("two\nlines", 1.0), 7: (None, None)}
    bad = {r.product_id: (r.reason, [tuple(x) for x in r.unreadable]) for r in spark.read.parquet(f"{out}/quarantine/products").collect()}
    assert bad == {2: ("unreadable_value", [("list_price", "abc")]), None: ("unreadable_value", [("product_id", "4.5")]),
                   5: ("unreadable_value", [(None, "Toys,1,5")]), 6: ("unreadable_value", [(None, "Toys,1,6,x,Mid,Cars,name,more")])}


def test_csv_loads_like_typed_tables(spark, folder, sf0001, tmp_path):
    """Written with pandas, which writes whole numbers with a point where a column has gaps."""
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    from_csv = {r.table_name: r for r in ingest.load_csv_folder(spark, folder, a).collect()}
    typed = {r.table_name: r for r in ingest.load_promo_tables(spark, sf0001, b).collect()}
    for table in ("purchases", "customers", "campaigns"):
        assert from_csv[table] == typed[table]
        for part in (table, f"quarantine/{table}"):
            left, right = spark.read.parquet(f"{a}/{part}"), spark.read.parquet(f"{b}/{part}")
            assert left.dtypes == right.dtypes
            assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_missing_column_and_unlike_headers_fail(spark, folder):
    write(folder, "short.csv", "product_id,product_name\n1,x\n")
    with pytest.raises(MissingColumnError, match="category"):
        ingest.load_csv_folder(spark, folder, files={"products": "short.csv"})
    write(f"{folder}/mixed", "a.csv", "n,text\n1,x\n")
    write(f"{folder}/mixed", "b.csv", "text,n\nx,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, f"{folder}/mixed").collect()
