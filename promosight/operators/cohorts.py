"""Customer-level model inputs and population comparisons.

Works on the customer feature table (one row per customer). The stratified
split selects exactly ``ceil(test_size * N)`` customers without ever placing a
whole class in one task: each customer gets a seeded hash, classes are
histogrammed by hash bucket, the bucket holding each class's cut-off is found
from cumulative bucket counts, and only the rows of that one bucket per class
are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promosight.functions import CHANNELS, CITY_TIERS, LOYALTY_TIERS, SEGMENTS, canonical, code_of
from promosight.session import materialize

MODEL_FEATURES = (
    "total_transactions", "avg_order_value", "avg_margin", "avg_discount_pct", "max_discount_pct",
    "promo_dependency_ratio", "full_price_rate", "margin_erosion_ratio", "avg_days_between_purchases",
    "avg_campaign_exposure", "max_campaign_exposure", "recency_days", "purchase_frequency",
    "discount_hunger_score", "age", "price_sensitivity_score", "city_tier_enc", "segment_enc",
    "loyalty_tier_enc", "channel_enc",
)

# The four reliance measures: name, feature, divisor to a 0-1 share, danger quantile.
# Each is shown as (feature / divisor) * 100.
BENCHMARK_METRICS = (
    ("promo_dependency", "promo_dependency_ratio", 1.0, 0.75),
    ("full_price", "full_price_rate", 1.0, 0.25),
    ("discount", "avg_discount_pct", 100.0, 0.75),
    ("exposure", "avg_campaign_exposure", 50.0, 0.75),
)


def _scaled(col: str, divisor: float):
    c = F.col(col).cast("double")
    return (c if divisor == 1.0 else c / F.lit(divisor)) * F.lit(100.0)

DEFAULT_MARGIN_BASELINE = 5897.0


def feature_matrix(features: DataFrame) -> DataFrame:
    """The 20 model features as doubles with nulls as 0, and ``label`` = the affinity code."""
    cols = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in MODEL_FEATURES]
    return features.select("customer_id", *cols, F.col("affinity_encoded").cast("int").alias("label"))


def _metric_values(features: DataFrame) -> DataFrame:
    """Long table (customer_id, metric, value_pct) of the four measures scaled to 0-100."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), _scaled(col, scale).alias("value_pct"))
        for name, col, scale, _ in BENCHMARK_METRICS]))
    return features.select("customer_id", stack.alias("m")).select("customer_id", "m.metric", "m.value_pct")


def _danger_q():
    pairs = []
    for name, _, _, q in BENCHMARK_METRICS:
        pairs += [F.lit(name), F.lit(q)]
    return F.create_map(*pairs)


def _bracket(vals: DataFrame, quantiles: dict, accuracy: int, margin: float) -> DataFrame:
    """Per metric: the wanted ranks, sketch values ``lo``/``hi`` around them, rows below ``lo``
    and whether the bracket really holds the ranks (``ok``)."""
    levels = sorted(set(float(q) for q in quantiles.values()))
    pcts = [x for q in levels for x in (max(q - margin, 0.0), min(q + margin, 1.0))]
    slot = F.create_map(*[x for k, v in quantiles.items() for x in (F.lit(k), F.lit(levels.index(float(v))))])
    bounds = vals.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"), F.first("q").alias("q"),
        F.min("value").alias("vmin"), F.max("value").alias("vmax"),
        F.percentile_approx("value", pcts, accuracy).alias("ab"))
    i = slot[F.col("metric")]
    bounds = (bounds.withColumn("pos", F.col("q") * (F.col("n") - 1))
              .withColumn("lo_rank", F.floor("pos").cast("long"))
              .withColumn("hi_rank", F.ceil("pos").cast("long"))
              .withColumn("lo", F.element_at("ab", i * 2 + 1)).withColumn("hi", F.element_at("ab", i * 2 + 2)))
    tally = vals.join(F.broadcast(bounds.select("metric", "lo", "hi")), "metric").groupBy("metric").agg(
        F.count_if(F.col("value") < F.col("lo")).alias("below"),
        F.count_if(F.col("value") <= F.col("hi")).alias("upto"))
    return bounds.join(tally, "metric").withColumn(
        "ok", (F.col("below") <= F.col("lo_rank")) & (F.col("upto") > F.col("hi_rank"))).drop("ab")


def exact_quantiles(values: DataFrame, quantiles: dict, accuracy: int = 100_000) -> DataFrame:
    """Exact linearly interpolated quantile of ``value`` per ``metric``, without one big task.

    ``values`` has columns ``metric`` and ``value``; ``quantiles`` maps a metric
    to its quantile. A mergeable sketch (``percentile_approx``, rank error at
    most N/accuracy) gives two values that bracket the wanted ranks; rows
    below the bracket are only counted, and the values inside it (about
    4N/accuracy rows, fewer after grouping equal values) are ranked exactly.
    A bracket that misses is widened tenfold, twice; only then does the metric
    fall back to its full value range.
    """
    qmap = F.create_map(*[x for k, v in quantiles.items() for x in (F.lit(k), F.lit(float(v)))])
    # Read three times below (sketch, bracket check, exact ranking), so checkpointed once.
    vals = materialize(values.where(F.col("value").isNotNull()).select("metric", "value")
                       .withColumn("q", qmap[F.col("metric")]))
    # Bracket each wanted rank with the sketch; widen the bracket tenfold if one misses.
    for margin in (2.0 / accuracy, 20.0 / accuracy, 200.0 / accuracy):
        checked = materialize(_bracket(vals, quantiles, accuracy, margin))
        if checked.where(~F.col("ok")).limit(1).count() == 0:
            break
    checked = (checked.withColumn("lo", F.when(F.col("ok"), F.col("lo")).otherwise(F.col("vmin")))
               .withColumn("hi", F.when(F.col("ok"), F.col("hi")).otherwise(F.col("vmax")))
               .withColumn("below", F.when(F.col("ok"), F.col("below")).otherwise(F.lit(0)))
               .select("metric", "lo", "hi", "below", "lo_rank", "hi_rank", "pos"))
    inside = (vals.join(F.broadcast(checked.select("metric", "lo", "hi")), "metric")
              .where(F.col("value").between(F.col("lo"), F.col("hi")))
              .groupBy("metric", "value").agg(F.count(F.lit(1)).alias("cnt")))
    order = Window.partitionBy("metric").orderBy("value")
    ranked = (inside.withColumn("end", F.sum("cnt").over(order))
              .join(F.broadcast(checked), "metric")
              .withColumn("first_rank", F.col("below") + F.col("end") - F.col("cnt"))
              .withColumn("last_rank", F.col("below") + F.col("end") - 1))
    at = ranked.groupBy("metric").agg(
        F.first("pos").alias("pos"), F.first("lo_rank").alias("lo_rank"),
        F.min(F.when(F.col("last_rank") >= F.col("lo_rank"), F.col("value"))).alias("v_lo"),
        F.min(F.when(F.col("last_rank") >= F.col("hi_rank"), F.col("value"))).alias("v_hi"))
    frac = F.col("pos") - F.col("lo_rank")
    return at.select("metric", (F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))).alias("quantile"))


def population_benchmarks(features: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Mean and danger quantile (exact, linear interpolation) of each reliance measure, in %.

    The danger level is p25 for the full-price rate and p75 for the others.
    """
    long = materialize(_metric_values(features).select("metric", F.col("value_pct").alias("value")))
    means = long.groupBy("metric").agg(F.avg("value").alias("mean_pct"))
    danger = exact_quantiles(long, {name: q for name, _, _, q in BENCHMARK_METRICS}, accuracy)
    order = F.create_map(*[x for i, (name, *_) in enumerate(BENCHMARK_METRICS) for x in (F.lit(name), F.lit(i))])
    names = features.sparkSession.createDataFrame([(name,) for name, *_ in BENCHMARK_METRICS], "metric string")
    return (names.join(means, "metric", "left").join(danger, "metric", "left")
            .select("metric", F.col("mean_pct").cast("double").alias("mean_pct"),
                    F.col("quantile").cast("double").alias("danger_pct"))
            .orderBy(order[F.col("metric")]))


def approx_population_benchmarks(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact means with approximate quantiles (Greenwald-Khanna sketches merged map-side).

    With the default accuracy the returned value's rank is within 1/10000 of the
    row count of the exact quantile's rank.
    """
    aggs = []
    for name, col, scale, q in BENCHMARK_METRICS:
        v = _scaled(col, scale)
        aggs += [F.avg(v).alias(f"{name}__mean"),
                 F.percentile_approx(v, q, accuracy).alias(f"{name}__danger")]
    return _long_benchmarks(features.agg(*aggs))


def _long_benchmarks(wide: DataFrame) -> DataFrame:
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(f"{name}__mean").cast("double").alias("mean_pct"),
                 F.col(f"{name}__danger").cast("double").alias("danger_pct"))
        for name, *_ in BENCHMARK_METRICS]))
    return wide.select(rows.alias("r")).select("r.metric", "r.mean_pct", "r.danger_pct")


def cohort_comparison(features: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Each customer's four measures against the population mean, flagging the bad side.

    Above the mean is bad, except for the full-price rate where below is bad; a
    tie is not bad. The four-row benchmark table is broadcast.
    """
    values = _metric_values(features)
    joined = values.join(F.broadcast(benchmarks.select("metric", "mean_pct")), "metric")
    gap = F.col("value_pct") - F.col("mean_pct")
    bad = F.when(F.col("value_pct").isNull(), F.lit(None)).when(
        F.col("metric") == "full_price", gap < 0).otherwise(gap > 0)
    return joined.select("customer_id", "metric", "value_pct", "mean_pct", gap.alias("gap_points"),
                         bad.alias("is_bad"))


def _bucket_bits(n: int, target_rows: int = 4096) -> int:
    return max(1, min(30, math.ceil(math.log2(max(n, 1) / target_rows)) if n > target_rows else 1))


def stratified_split(matrix: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable train/test split of labelled rows keeping class proportions.

    The test split has ``ceil(test_size * N)`` rows shared among classes in
    proportion to class size, remainders to the largest fractions (ties by
    label). Within a class, the rows with the smallest seeded hash of
    ``customer_id`` are taken, so the result does not depend on partitioning.
    """
    labelled = matrix.where(F.col("label").isNotNull()).select("customer_id", "label")
    h = F.xxhash64(F.lit(seed), F.col("customer_id"))
    keyed = labelled.withColumn("h", h)
    class_counts = {r["label"]: r["n"] for r in keyed.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(class_counts.values())
    quotas = class_quotas(class_counts, math.ceil(test_size * total - 1e-9))
    bits = _bucket_bits(max(class_counts.values(), default=1))
    keyed = keyed.withColumn("b", F.shiftright(F.col("h"), 64 - bits))
    hist = keyed.groupBy("label", "b").agg(F.count(F.lit(1)).alias("cnt"))
    quota_map = F.create_map(*[x for k, v in quotas.items() for x in (F.lit(k), F.lit(v))]) if quotas else None
    if quota_map is None:
        return keyed.select("customer_id", "label", F.lit("train").alias("split"))
    cum = hist.withColumn("upto", F.sum("cnt").over(Window.partitionBy("label").orderBy("b")))
    cum = cum.withColumn("before", F.col("upto") - F.col("cnt")).withColumn("quota", quota_map[F.col("label")])
    cut = (cum.where((F.col("before") < F.col("quota")) & (F.col("upto") >= F.col("quota")))
           .select("label", F.col("b").alias("cut_b"), (F.col("quota") - F.col("before")).alias("take")))
    marked = keyed.join(F.broadcast(cut), "label", "left")
    in_cut = marked.where(F.col("b") == F.col("cut_b"))
    ranked = in_cut.withColumn("r", F.row_number().over(Window.partitionBy("label").orderBy("h", "customer_id")))
    cut_test = ranked.where(F.col("r") <= F.col("take")).select("customer_id", F.lit(True).alias("_cut_test"))
    split = (marked.join(cut_test, "customer_id", "left")
             .withColumn("split", F.when(F.col("cut_b").isNotNull() & (F.col("b") < F.col("cut_b")), "test")
                         .when(F.col("_cut_test"), "test").otherwise("train")))
    return split.select("customer_id", "label", "split")


def class_quotas(class_counts: dict, test_total: int) -> dict:
    """Share ``test_total`` among classes in proportion to size; largest remainders first, ties by label."""
    total = sum(class_counts.values())
    if total == 0:
        return {}
    exact = {k: v * test_total / total for k, v in class_counts.items()}
    quotas = {k: math.floor(x) for k, x in exact.items()}
    left = test_total - sum(quotas.values())
    for k in sorted(exact, key=lambda k: (-(exact[k] - quotas[k]), k))[:left]:
        quotas[k] += 1
    return quotas


def profile_features(profiles: DataFrame, baseline: float = DEFAULT_MARGIN_BASELINE) -> DataFrame:
    """Model features derived from what-if profile summaries, unrounded.

    ``baseline`` is the non-promotional mean margin used for erosion. Without
    ``recency_days`` the active months are unknown and ``purchase_frequency`` is null.
    """
    p = profiles
    months = F.when(F.col("recency_days").isNotNull(),
                    F.greatest(F.lit(1.0), (F.lit(365) - F.col("recency_days")) / F.lit(30.0)))
    erosion = F.when(F.col("avg_margin").isNotNull(),
                     F.greatest(F.lit(0.0), F.lit(1.0) - F.col("avg_margin") / F.lit(float(baseline))))
    return p.select(
        "profile_id",
        (F.lit(1.0) - F.col("promo_dependency_ratio")).alias("full_price_rate"),
        erosion.alias("margin_erosion_ratio"),
        (F.col("total_transactions") / months).alias("purchase_frequency"),
        (F.lit(0.5) * F.col("promo_dependency_ratio") + F.lit(0.5) * (F.col("avg_discount_pct") / 100))
        .alias("discount_hunger_score"),
        code_of(canonical("city_tier", CITY_TIERS), CITY_TIERS).alias("city_tier_enc"),
        code_of(canonical("segment", SEGMENTS), SEGMENTS).alias("segment_enc"),
        code_of(canonical("loyalty_tier", LOYALTY_TIERS), LOYALTY_TIERS).alias("loyalty_tier_enc"),
        code_of(canonical("preferred_channel", CHANNELS), CHANNELS).alias("channel_enc"),
        "total_transactions", "promo_dependency_ratio", "avg_discount_pct", "recency_days",
        # Pass-through inputs the model also reads.
        "avg_order_value", "avg_margin", "max_discount_pct", "avg_days_between_purchases",
        "avg_campaign_exposure", "max_campaign_exposure", "age", "price_sensitivity_score")


PROFILE_FEATURE_COLUMNS = ("profile_id", "full_price_rate", "margin_erosion_ratio", "purchase_frequency",
                           "discount_hunger_score", "city_tier_enc", "segment_enc", "loyalty_tier_enc",
                           "channel_enc", "total_transactions", "promo_dependency_ratio", "avg_discount_pct",
                           "recency_days")


LOOKUP_FEATURES = ("total_transactions", "promo_dependency_ratio", "full_price_rate", "avg_discount_pct",
                   "discount_hunger_score", "margin_erosion_ratio", "purchase_frequency", "recency_days")


def customer_lookup(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Profile fields and model features (as in :func:`feature_matrix`) of requested customers.

    Requested ids are made distinct first and semi-joined, so a customer asked
    about many times costs one row; ids without purchases have no feature row
    and are absent.
    """
    ids = requests.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    picked = features.join(ids, "customer_id", "left_semi")
    return picked.select("customer_id", "segment", "city_tier", "loyalty_tier", "age", "preferred_channel",
                         "discount_affinity_label",
                         *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in LOOKUP_FEATURES])


# Independent SQL (DuckDB), built on the customer feature table's SQL.
def _features_sql():
    from promosight.operators.features import BUILD_CUSTOMER_FEATURES_SQL
    return BUILD_CUSTOMER_FEATURES_SQL


FEATURE_MATRIX_SQL = f"""WITH f AS ({_features_sql()})
SELECT customer_id, {", ".join(f"coalesce({c}::DOUBLE, 0) AS {c}" for c in MODEL_FEATURES)},
       affinity_encoded AS label FROM f"""

_VALUES = " UNION ALL ".join(
    f"SELECT customer_id, '{name}' AS metric, "
    f"{col}::DOUBLE{'' if div == 1.0 else f' / {div}'} * 100 AS value_pct, {q} AS q FROM f"
    for name, col, div, q in BENCHMARK_METRICS)

POPULATION_BENCHMARKS_SQL = f"""WITH f AS ({_features_sql()}), v AS ({_VALUES})
SELECT metric, avg(value_pct) AS mean_pct,
       CASE WHEN metric = 'full_price' THEN quantile_cont(value_pct, 0.25) ELSE quantile_cont(value_pct, 0.75) END
           AS danger_pct
FROM v GROUP BY metric"""

COHORT_COMPARISON_SQL = f"""WITH f AS ({_features_sql()}), v AS ({_VALUES}),
m AS (SELECT metric, avg(value_pct) AS mean_pct FROM v GROUP BY metric)
SELECT v.customer_id, v.metric, v.value_pct, m.mean_pct, v.value_pct - m.mean_pct AS gap_points,
       CASE WHEN v.value_pct IS NULL THEN NULL WHEN v.metric = 'full_price' THEN v.value_pct < m.mean_pct
            ELSE v.value_pct > m.mean_pct END AS is_bad
FROM v JOIN m USING (metric)"""

CUSTOMER_LOOKUP_SQL = f"""WITH f AS ({_features_sql()})
SELECT customer_id, segment, city_tier, loyalty_tier, age, preferred_channel, discount_affinity_label,
       {", ".join(f"coalesce({c}::DOUBLE, 0) AS {c}" for c in LOOKUP_FEATURES)}
FROM f WHERE customer_id IN (SELECT customer_id FROM score_requests WHERE customer_id IS NOT NULL)"""

PROFILE_FEATURES_SQL = """
SELECT profile_id, 1 - promo_dependency_ratio AS full_price_rate,
       CASE WHEN avg_margin IS NOT NULL THEN greatest(0, 1 - avg_margin / 5897.0) END AS margin_erosion_ratio,
       CASE WHEN recency_days IS NOT NULL THEN total_transactions / greatest(1.0, (365 - recency_days) / 30.0) END
           AS purchase_frequency,
       0.5 * promo_dependency_ratio + 0.5 * (avg_discount_pct / 100) AS discount_hunger_score,
       (CASE lower(trim(city_tier)) WHEN 'tier 1' THEN 1 WHEN 'tier 2' THEN 2 WHEN 'tier 3' THEN 3 END)::INTEGER AS city_tier_enc,
       (CASE lower(trim(segment)) WHEN 'premium' THEN 1 WHEN 'regular' THEN 2 WHEN 'budget' THEN 3 END)::INTEGER AS segment_enc,
       (CASE lower(trim(loyalty_tier)) WHEN 'gold' THEN 1 WHEN 'silver' THEN 2 WHEN 'bronze' THEN 3 END)::INTEGER AS loyalty_tier_enc,
       (CASE lower(trim(preferred_channel)) WHEN 'app' THEN 1 WHEN 'website' THEN 2 WHEN 'in-store' THEN 3 END)::INTEGER AS channel_enc,
       total_transactions, promo_dependency_ratio, avg_discount_pct, recency_days
FROM profiles"""
