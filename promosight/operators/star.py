"""The enriched purchase table: purchases left-joined to their three dimensions.

A dimension is broadcast when a count shows it within ``BROADCAST_MAX_ROWS`` and
``BROADCAST_MAX_BYTES``. A larger one is shuffle-joined in one pass over the
purchases: rows with a null key are spread over all partitions, and adaptive
execution splits skewed ones such as that holding a reseller account's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosight.functions import CHANNELS, CITY_TIERS, LOYALTY_TIERS, SEGMENTS, canonical
from promosight.operators.curation import distinct_purchases, with_calendar

CUSTOMER_ATTRIBUTES = ("age", "gender", "city_tier", "segment", "price_sensitivity_score",
                       "loyalty_tier", "preferred_channel", "discount_affinity_label")
PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category", "brand_tier")
CAMPAIGN_ATTRIBUTES = ("campaign_type", "campaign_number_of_type", "campaign_channel")

MASTER_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "campaign_id", "transaction_date", "year", "month",
    "revenue", "margin", "discount_pct", "is_promotional", "purchased_at_full_price",
    "days_since_last_purchase", "campaign_exposure_count",
) + CUSTOMER_ATTRIBUTES + PRODUCT_ATTRIBUTES + CAMPAIGN_ATTRIBUTES

MIN_AGE, MAX_AGE = 18, 120


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customer attributes in canonical form.

    Tier, segment, loyalty and channel text is matched to its known values
    trimmed and case-insensitively (``' tier 2'`` becomes ``'Tier 2'``), anything
    else becomes null; impossible ages (outside 18 to 120) become null.
    """
    return (customers
            .withColumn("city_tier", canonical("city_tier", CITY_TIERS))
            .withColumn("segment", canonical("segment", SEGMENTS))
            .withColumn("loyalty_tier", canonical("loyalty_tier", LOYALTY_TIERS))
            .withColumn("preferred_channel", canonical("preferred_channel", CHANNELS))
            .withColumn("age", F.when(F.col("age").between(MIN_AGE, MAX_AGE), F.col("age"))))


def customer_dimension(customers: DataFrame, attributes=CUSTOMER_ATTRIBUTES) -> DataFrame:
    return clean_customers(customers).select("customer_id", *attributes)


def product_dimension(products: DataFrame, attributes=PRODUCT_ATTRIBUTES) -> DataFrame:
    return products.select("product_id", *attributes)


def campaign_dimension(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("campaign_id", "campaign_type", "campaign_number_of_type",
                            F.col("channel").alias("campaign_channel"))


# Largest dimension that is broadcast explicitly; larger ones are left to Spark's planner.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 128 << 20


def broadcast_if_small(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``dim`` for broadcast when it has at most ``max_rows`` rows and its values fit the byte bound.

    Both are counted in one small job over the dimension. Beyond a bound the plain
    DataFrame is returned and Spark picks a shuffle join, with adaptive
    execution splitting skewed partitions.
    """
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in dim.schema.fields if f.dataType.typeName() == "string"]
    size = sum(texts, F.lit(8 * len(dim.columns)))
    rows, total = dim.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(dim) if rows <= limit and total <= BROADCAST_MAX_BYTES else dim


def left_join_dimension(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left-join a dimension by ``key``, keeping every fact row.

    A dimension within the broadcast bounds is broadcast. A larger one is
    shuffle-joined. Fact rows with a null key (guest checkouts, purchases outside
    campaigns) match nothing, but would all land in one partition; a second join
    key, a hash of the row where ``key`` is null, spreads them.
    """
    small = broadcast_if_small(dim)
    if small is not dim:
        return facts.join(small, key, "left")
    other = dim.withColumnRenamed(key, "_key")
    spread = F.coalesce(F.col(key).cast("string"), F.xxhash64(*facts.columns).cast("string"))
    return (facts.withColumn("_spread", spread)
            .join(other.withColumn("_same", F.col("_key").cast("string")),
                  (F.col(key) == F.col("_key")) & (F.col("_spread") == F.col("_same")), "left")
            .drop("_key", "_same", "_spread"))


def join_customers(facts: DataFrame, customers: DataFrame, attributes=CUSTOMER_ATTRIBUTES) -> DataFrame:
    """Left-join customer attributes by ``customer_id``; unknown or null ids keep the row."""
    return left_join_dimension(facts, customer_dimension(customers, attributes), "customer_id")


def join_products(facts: DataFrame, products: DataFrame, attributes=PRODUCT_ATTRIBUTES) -> DataFrame:
    """Left-join product attributes by ``product_id``."""
    return left_join_dimension(facts, product_dimension(products, attributes), "product_id")


def join_campaigns(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Left-join campaign type, run number and channel (as ``campaign_channel``).

    Most purchases have no campaign. The campaign list is broadcast whenever its
    size allows, which keeps the fact side unshuffled.
    """
    return left_join_dimension(facts, campaign_dimension(campaigns), "campaign_id")


def build_master(purchases: DataFrame, customers: DataFrame, products: DataFrame,
                 campaigns: DataFrame | None = None, deduplicate: bool = True, columns=None) -> DataFrame:
    """One row per purchase with its customer, product and campaign attributes.

    ``purchases`` is the raw table (deduplicated here) unless ``deduplicate`` is
    false. Leaving out ``campaigns`` skips that join for analyses that read no
    campaign attribute. ``columns`` names the wanted ones of ``MASTER_COLUMNS``:
    de-duplication groups by every column it is given, so only those named here
    are read and shuffled.
    """
    wanted = [c for c in MASTER_COLUMNS if (columns is None or c in columns)
              and (campaigns is not None or c not in CAMPAIGN_ATTRIBUTES)]
    needed = {"transaction_id", "customer_id", "product_id", *wanted}
    if needed & {"year", "month"}:
        needed.add("transaction_date")
    if campaigns is not None:
        needed.add("campaign_id")
    facts = purchases.select(*[c for c in purchases.columns if c in needed and c not in ("year", "month")])
    if deduplicate:
        facts = distinct_purchases(facts)
    if "transaction_date" in needed:
        facts = with_calendar(facts)
    attributes = [[c for c in names if c in wanted] for names in (CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES)]
    enriched = join_products(join_customers(facts, customers, attributes[0]), products, attributes[1])
    if campaigns is not None:
        enriched = join_campaigns(enriched, campaigns)
    return enriched.select(*wanted)
