"""Declared schemas of the retail tables and readers that bind columns by name.

Input files may order their columns differently or carry extra ones; readers
select the declared columns by name, cast them to the declared types and fail
with a clear message when a required column is missing. Parquet, CSV (with a
header row), JSON and ORC inputs are supported.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("margin", T.DoubleType()),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("is_promotional", T.BooleanType()),
    T.StructField("purchased_at_full_price", T.BooleanType()),
    T.StructField("days_since_last_purchase", T.DoubleType()),
    T.StructField("campaign_exposure_count", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city_tier", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("price_sensitivity_score", T.DoubleType()),
    T.StructField("loyalty_tier", T.StringType()),
    T.StructField("preferred_channel", T.StringType()),
    T.StructField("discount_affinity_label", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("brand_tier", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
])

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("campaign_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("target_segment", T.StringType()),
    T.StructField("campaign_number_of_type", T.IntegerType()),
    T.StructField("budget_spent", T.DoubleType()),
    T.StructField("reach", T.LongType()),
])

PROFILES = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("segment", T.StringType()),
    T.StructField("city_tier", T.StringType()),
    T.StructField("loyalty_tier", T.StringType()),
    T.StructField("preferred_channel", T.StringType()),
    T.StructField("price_sensitivity_score", T.DoubleType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("promo_dependency_ratio", T.DoubleType()),
    T.StructField("avg_discount_pct", T.DoubleType()),
    T.StructField("max_discount_pct", T.DoubleType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("avg_margin", T.DoubleType()),
    T.StructField("recency_days", T.IntegerType()),
    T.StructField("avg_campaign_exposure", T.DoubleType()),
    T.StructField("max_campaign_exposure", T.IntegerType()),
    T.StructField("avg_days_between_purchases", T.DoubleType()),
    T.StructField("submitted_at", T.TimestampType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("requested_by", T.StringType()),
])

CAMPAIGN_CONTACTS = T.StructType([
    T.StructField("contact_id", T.LongType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("contacted_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "purchases": PURCHASES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "campaigns": CAMPAIGNS,
    "profiles": PROFILES,
    "score_requests": SCORE_REQUESTS,
    "campaign_contacts": CAMPAIGN_CONTACTS,
}

# Columns an analysis cannot do without; the rest of a schema may be absent.
REQUIRED: dict[str, tuple[str, ...]] = {
    "purchases": tuple(f.name for f in PURCHASES.fields),
    "customers": ("customer_id", "age", "city_tier", "segment", "price_sensitivity_score",
                  "loyalty_tier", "preferred_channel", "discount_affinity_label"),
    "products": ("product_id", "product_name", "category", "sub_category"),
    "campaigns": ("campaign_id", "campaign_type", "channel", "discount_pct",
                  "campaign_number_of_type", "reach"),
    "profiles": tuple(f.name for f in PROFILES.fields),
    "score_requests": ("request_id", "customer_id", "requested_at"),
    "campaign_contacts": ("campaign_id", "customer_id", "contacted_at"),
}

TABLE_NAMES = tuple(SCHEMAS)


class MissingColumnError(ValueError):
    """A required input column is absent."""


#: Column of raw CSV rows that holds the text of rows with more or fewer fields than the header.
MALFORMED = "_malformed_row"
#: Column of checked rows with the name and text of every value that has not its column's type.
UNREADABLE = "unreadable"


def _present_columns(df: DataFrame, table: str) -> dict[str, str]:
    """The input's columns by lower-case name; raises :class:`MissingColumnError` if a required one is absent."""
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in REQUIRED[table] if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {', '.join(missing)}")
    return present


def bind_columns(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` by name and cast them.

    Extra input columns are dropped. A missing required column raises
    :class:`MissingColumnError`; a missing optional column becomes a typed null.
    A value that does not convert fails the job; :func:`check_columns` keeps it instead.
    """
    present, types = _present_columns(df, table), {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in SCHEMAS[table].fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(f"`{source}`")
        if types[source] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name) if source != field.name or types[source] != field.dataType else col)
    return df.select(cols)


def _converted(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """``col`` in the target type, or null; whole numbers may be written with zeros after the point."""
    if isinstance(source, T.StringType) and isinstance(target, (T.IntegerType, T.LongType)):
        col = F.regexp_replace(col, r"^(\s*[+-]?\d+)\.0*(\s*)$", "$1")
    return col.try_cast(target)


def check_columns(df: DataFrame, table: str) -> DataFrame:
    """The declared columns as in :func:`bind_columns`, and what could not be read.

    A value without its column's type becomes null there and is listed in
    ``unreadable`` with its column and text, so that a load can set the row aside as it came.
    A CSV row with more or fewer fields than its header is listed as a whole, without a column.
    """
    present, types = _present_columns(df, table), {f.name: f.dataType for f in df.schema.fields}
    cols, unread = [], []
    for field in SCHEMAS[table].fields:
        source = present.get(field.name.lower())
        if source is None or types[source] == field.dataType:
            cols.append((F.lit(None).cast(field.dataType) if source is None else F.col(f"`{source}`")).alias(field.name))
            continue
        raw = F.col(f"`{source}`")
        typed = _converted(raw, types[source], field.dataType)
        cols.append(typed.alias(field.name))
        unread.append(F.when(raw.isNotNull() & typed.isNull(), F.struct(F.lit(field.name).alias("column"), raw.cast("string").alias("value"))))
    if MALFORMED in df.columns:
        unread.append(F.when(F.col(MALFORMED).isNotNull(), F.struct(F.lit(None).cast("string").alias("column"), F.col(MALFORMED).alias("value"))))
    found = F.array_compact(F.array(*unread)) if unread else F.array()
    return df.select(*cols, found.cast("array<struct<column:string,value:string>>").alias(UNREADABLE))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All fields of headed CSV files as text, and ``MALFORMED``.

    Quoted fields may hold commas, line breaks and doubled quotes. An empty field is
    null and a quoted empty one is empty text. Texts are read unchanged, but in files whose rows end in a
    carriage return and line feed, such a pair inside a text becomes a line feed. As only a reader that starts at the top of a
    file can tell line breaks inside quotes from others, a file is read by one task: large
    tables should come as many files. All files of a path must have the same header.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', enforceSchema=False,
                                nullValue=f"null {uuid.uuid4().hex}", columnNameOfCorruptRecord=MALFORMED)
    names = reader.csv(path).columns
    return reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in [*names, MALFORMED]])).csv(path)


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a file or folder as it is, columns untouched."""
    if fmt == "csv":
        return read_csv(spark, path)
    return spark.read.format(fmt).load(path)


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return bind_columns(read_raw(spark, table_path(data_dir, table, fmt), fmt), table)


def read_checked(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table like :func:`read_table`, with the values of a wrong type in ``unreadable``."""
    return check_columns(read_raw(spark, table_path(data_dir, table, fmt), fmt), table)


def load_tables(spark: SparkSession, data_dir: str, tables=("purchases", "customers", "products", "campaigns"),
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several tables of a data folder; the result is keyed by table name."""
    return {t: read_table(spark, data_dir, t, fmt) for t in tables}
