"""Campaign fatigue: does a campaign type convert worse, and discount deeper, the more it runs?

The fact table is touched once, to count distinct purchases per campaign
(combined map-side, so the result has one row per campaign run). Everything
after that works on the campaign runs, a small dimension: run series are
ordered by the given repetition number (not by date), trends are least-squares
fits with a t-test p-value evaluated as a JVM expression, and curves are
centred moving means with mirrored edges, computed by expanding each run into
its window positions and joining back.

Curve values are rounded at every stage, as the published figures are. Single
values are rounded as doubles, scaled first (as NumPy does); means of rounded
values are taken in exact decimal arithmetic, so a mean that falls exactly on a
tie rounds half-to-even on its true value rather than on the binary noise of one
particular summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promosight.functions import ratio, round_half_even, slope_p_value
from promosight.operators.curation import distinct_purchases
from promosight.operators.star import broadcast_if_small

CONVERSION_COLUMNS = ("campaign_id", "campaign_type", "campaign_number_of_type", "discount_pct", "reach",
                      "tx_count", "conversion_rate")


def campaign_tx_counts(purchases: DataFrame) -> DataFrame:
    """Distinct purchases per non-null ``campaign_id``."""
    facts = distinct_purchases(purchases, ["campaign_id"])
    return (facts.where(F.col("campaign_id").isNotNull())
            .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("tx_count")))


def conversion_from_counts(campaigns: DataFrame, counts: DataFrame, keep=()) -> DataFrame:
    """Every campaign run with its purchase count (0 when none) and conversion per 100 reached.

    ``conversion_rate = r3(tx_count / reach * 100)``; null when reach is 0 or null.
    Counts for unknown campaigns find no run and are ignored.
    """
    runs = campaigns.select("campaign_id", "campaign_type", "campaign_number_of_type", "discount_pct", "reach",
                            *keep)
    joined = runs.join(counts, "campaign_id", "left").withColumn("tx_count", F.coalesce("tx_count", F.lit(0)))
    rate = F.when(F.col("reach") != 0, round_half_even(F.col("tx_count") / F.col("reach") * 100, 3))
    return joined.withColumn("conversion_rate", rate).select(*CONVERSION_COLUMNS, *keep)


def campaign_conversion(purchases: DataFrame, campaigns: DataFrame, keep=()) -> DataFrame:
    """Conversion of every campaign run: distinct attributed purchases per hundred people reached."""
    return conversion_from_counts(campaigns, campaign_tx_counts(purchases), keep)


def campaign_series(conversion: DataFrame, min_runs: int = 5) -> DataFrame:
    """Runs with a conversion rate, ordered per type by run number (ties by id).

    Adds the 0-based ``pos`` and the run count ``n``; types with fewer than
    ``min_runs`` runs are dropped.
    """
    rated = conversion.where(F.col("conversion_rate").isNotNull())
    order = Window.partitionBy("campaign_type").orderBy("campaign_number_of_type", "campaign_id")
    whole = Window.partitionBy("campaign_type")
    series = (rated.withColumn("pos", (F.row_number().over(order) - 1).cast("int"))
              .withColumn("n", F.count(F.lit(1)).over(whole).cast("int")))
    return (series.where(F.col("n") >= min_runs)
            .select("campaign_type", "campaign_id", "campaign_number_of_type", "pos", "n",
                    "conversion_rate", "discount_pct"))


def linear_trend(series: DataFrame, y: str, slope_name: str, p_name: str) -> DataFrame:
    """Per type: least-squares slope of ``y`` on the run number and its two-sided p-value.

    Both are rounded half-to-even to 4 places. Zero variance in either variable
    gives slope 0 and p-value 1.
    """
    x = F.col("campaign_number_of_type").cast("double")
    yy = F.col(y).cast("double")
    agg = series.groupBy("campaign_type").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.regr_slope(yy, x).alias("_slope"),
        F.regr_sxx(yy, x).alias("_sxx"),
        F.regr_syy(yy, x).alias("_syy"),
        F.regr_sxy(yy, x).alias("_sxy"))
    flat = (F.col("_sxx") <= 0) | (F.col("_syy") <= 0) | F.col("_slope").isNull()
    r = F.abs(F.col("_sxy")) / F.sqrt(F.col("_sxx") * F.col("_syy"))
    return agg.select(
        "campaign_type", "n",
        F.when(flat, F.lit(0.0)).otherwise(round_half_even("_slope", 4)).alias(slope_name),
        F.when(flat, F.lit(1.0)).otherwise(round_half_even(slope_p_value(r, F.col("n")), 4)).alias(p_name))


def conversion_trend(series: DataFrame) -> DataFrame:
    """Per type: trend of conversion over run number (``slope_conv``, ``p_value``)."""
    return linear_trend(series, "conversion_rate", "slope_conv", "p_value")


def discount_trend(series: DataFrame) -> DataFrame:
    """Per type: trend of the campaign discount over run number (``slope_disc``, ``p_value_disc``)."""
    return linear_trend(series, "discount_pct", "slope_disc", "p_value_disc")


def smoothing_width(n) -> F.Column:
    """Window width of a type with ``n`` runs: ``min(7, max(3, n div 6))``."""
    return F.least(F.lit(7), F.greatest(F.lit(3), F.floor(n / 6).cast("int")))


def _exact(c, scale: int = 10):
    return F.col(c).cast(f"decimal(20,{scale})")


def fatigue_curves(series: DataFrame) -> DataFrame:
    """Smoothed conversion and discount per run, with mirrored edges.

    Point ``i`` averages positions ``i - w div 2`` to ``i + w - 1 - w div 2``; a
    position ``j < 0`` reads ``-j - 1`` and ``j >= n`` reads ``2n - 1 - j``. Values
    are rounded to 3 places (``conv_raw`` to 2).
    """
    w = smoothing_width(F.col("n"))
    half = F.floor(w / 2).cast("int")
    spread = (series.select("campaign_type", "pos", "n", w.alias("w"),
                            F.explode(F.sequence(F.col("pos") - half, F.col("pos") + w - 1 - half)).alias("j"))
              .withColumn("src", F.when(F.col("j") < 0, -F.col("j") - 1)
                          .when(F.col("j") >= F.col("n"), 2 * F.col("n") - 1 - F.col("j"))
                          .otherwise(F.col("j"))))
    values = series.select("campaign_type", F.col("pos").alias("src"),
                           _exact("conversion_rate").alias("cv"), _exact("discount_pct").alias("dv"))
    smooth = (spread.join(values, ["campaign_type", "src"])
              .groupBy("campaign_type", "pos")
              .agg(F.sum("cv").alias("cs"), F.sum("dv").alias("ds"), F.first("w").alias("w")))
    smooth = smooth.select(
        "campaign_type", "pos",
        F.bround(F.col("cs") / F.col("w"), 3).cast("double").alias("conv_smooth"),
        F.bround(F.col("ds") / F.col("w"), 3).cast("double").alias("disc_smooth"))
    return (series.join(smooth, ["campaign_type", "pos"])
            .select("campaign_type", "pos", "campaign_number_of_type",
                    round_half_even("conversion_rate", 2).alias("conv_raw"),
                    "conv_smooth", "disc_smooth", "discount_pct"))


def _edge_mean(col: str, first: bool):
    pick = (F.col("pos") < 5) if first else (F.col("pos") >= F.col("n") - 5)
    value = F.when(pick, _exact(col))
    return F.bround(F.sum(value) / F.count(value), 2).cast("double")


def first_last_means(curves: DataFrame) -> DataFrame:
    """Per type: means of the first five and last five smoothed points, rounded to 2 places.

    ``curves`` needs ``n`` beside the curve columns; the two sets overlap when
    a type has fewer than ten runs.
    """
    return curves.groupBy("campaign_type").agg(
        _edge_mean("conv_smooth", True).alias("first5_conv"),
        _edge_mean("conv_smooth", False).alias("last5_conv"),
        _edge_mean("disc_smooth", True).alias("first5_disc"),
        _edge_mean("disc_smooth", False).alias("last5_disc"))


def decay_and_escalation(means: DataFrame) -> DataFrame:
    """Add ``decay_pct`` (0 unless the first-five conversion is positive) and ``disc_escalation``."""
    f5c, l5c = F.col("first5_conv"), F.col("last5_conv")
    decay = F.when(f5c > 0, round_half_even((f5c - l5c) / f5c * 100, 1)).otherwise(F.lit(0.0))
    return (means.withColumn("decay_pct", decay)
            .withColumn("disc_escalation", round_half_even(F.col("last5_disc") - F.col("first5_disc"), 1)))


def fatigue_profile(series: DataFrame) -> DataFrame:
    """One row per campaign type: trend, first/last-five means, decay, escalation, curves and verdicts."""
    curves = fatigue_curves(series).join(series.select("campaign_type", "pos", "n"), ["campaign_type", "pos"])
    point = F.struct("pos", F.col("campaign_number_of_type").alias("x"), "conv_raw", "conv_smooth", "disc_smooth")
    shaped = curves.groupBy("campaign_type").agg(F.array_sort(F.collect_list(point)).alias("_points"))
    prof = (conversion_trend(series)
            .join(decay_and_escalation(first_last_means(curves)), "campaign_type")
            .join(shaped, "campaign_type")
            .withColumn("x", F.transform("_points", lambda p: p["x"]))
            .withColumn("conv_raw", F.transform("_points", lambda p: p["conv_raw"]))
            .withColumn("conv_smooth", F.transform("_points", lambda p: p["conv_smooth"]))
            .withColumn("disc_smooth", F.transform("_points", lambda p: p["disc_smooth"])))
    return fatigue_verdicts(prof).select(
        "campaign_type", "n", "slope_conv", "p_value", "first5_conv", "last5_conv", "decay_pct", "first5_disc",
        "last5_disc", "disc_escalation", "x", "conv_raw", "conv_smooth", "disc_smooth", "decay_direction",
        "trend", "significant")


def fatigue_verdicts(profile: DataFrame) -> DataFrame:
    """Decay direction, trend and significance; all tests strict, on the rounded values."""
    d, s = F.col("decay_pct"), F.col("slope_conv")
    return (profile
            .withColumn("decay_direction", F.when(d > 5, "down").when(d < -5, "up").otherwise("flat"))
            .withColumn("trend", F.when(s < -0.05, "Decaying").when(s > 0.05, "Growing").otherwise("Stable"))
            .withColumn("significant", F.col("p_value") < 0.05))


def campaign_fatigue_report(purchases: DataFrame, campaigns: DataFrame, min_runs: int = 5) -> DataFrame:
    """The fatigue profile of every campaign type with at least ``min_runs`` rated runs.

    The per-run conversion table (one row per campaign run) is checkpointed, so
    the purchases are scanned once although the profile reads the runs several
    times.
    """
    from promosight.session import materialize

    return fatigue_profile(campaign_series(materialize(campaign_conversion(purchases, campaigns)), min_runs))


def first_last_gap(profile: DataFrame) -> DataFrame:
    """Conversion gap in points between the first and last five runs, its direction and materiality."""
    gap = F.col("first5_conv") - F.col("last5_conv")
    return profile.select(
        "campaign_type", gap.alias("gap_points"),
        F.when(gap > 0, "down").when(gap < 0, "up").otherwise("flat").alias("direction"),
        (F.abs(gap) > 1).alias("material"))


def fatigue_deep_dive(profile: DataFrame, types=None) -> DataFrame:
    """Both smoothed curves per run of the chosen types with the type's first/last means repeated."""
    chosen = profile if types is None else profile.where(F.col("campaign_type").isin(list(types)))
    zipped = F.arrays_zip(F.col("x").alias("x"), F.col("conv_smooth").alias("conv_smooth"),
                          F.col("disc_smooth").alias("disc_smooth"))
    rows = chosen.select("campaign_type", "first5_conv", "last5_conv", "first5_disc", "last5_disc",
                         "disc_escalation", F.posexplode(zipped).alias("pos", "pt"))
    return rows.select("campaign_type", F.col("pos").cast("int").alias("pos"), F.col("pt.x").alias("x"),
                       F.col("pt.conv_smooth").alias("conv_smooth"), F.col("pt.disc_smooth").alias("disc_smooth"),
                       "first5_conv", "last5_conv", "first5_disc", "last5_disc", "disc_escalation")


def fatigue_summary(profile: DataFrame) -> DataFrame:
    """Summary of every eligible type: runs, trend, significance, first/last five, decay, escalation."""
    return profile.select("campaign_type", "n", "slope_conv", "p_value", "significant", "first5_conv",
                          "last5_conv", "decay_pct", "disc_escalation")


def discount_reaction(series: DataFrame) -> DataFrame:
    """After a run that converted worse than the one before it, is the type's next discount raised more often?

    Looks at every run of :func:`campaign_series` with a run on both sides. A run that converted
    as well as the one before counts as neither fall nor rise.
    """
    order = Window.partitionBy("campaign_type").orderBy("pos")
    rate, before, then = F.col("conversion_rate"), F.col("before"), F.col("next_discount")
    inner = series.withColumns({"before": F.lag("conversion_rate").over(order), "next_discount": F.lead("discount_pct").over(order)})
    known, raised = before.isNotNull() & then.isNotNull(), then > F.col("discount_pct")
    counts = inner.groupBy("campaign_type").agg(
        *(agg for name, changed in (("fall", rate < before), ("rise", rate > before))
          for agg in (F.count_if(known & changed).alias(f"{name}s"), F.count_if(known & changed & raised).alias(f"raised_after_{name}"))))
    return counts.select("campaign_type", *(c for name in ("fall", "rise") for c in (
        f"{name}s", f"raised_after_{name}", (ratio(f"raised_after_{name}", f"{name}s") * 100).alias(f"raised_after_{name}_pct"))))


def campaign_type_revenue(purchases: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Revenue, margin, discount and distinct buyers of purchases attributed to each campaign type."""
    facts = distinct_purchases(purchases, ["campaign_id", "customer_id", "revenue", "margin", "discount_pct"])
    types = broadcast_if_small(campaigns.select("campaign_id", "campaign_type"))
    joined = facts.where(F.col("campaign_id").isNotNull()).join(types, "campaign_id", "inner")
    return joined.groupBy("campaign_type").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.avg("margin").alias("avg_margin"),
        F.avg("discount_pct").alias("avg_discount"),
        F.count_distinct("customer_id").alias("customers"))


def campaign_channel_conversion(conversion_with_channel: DataFrame) -> DataFrame:
    """Conversion per campaign channel pooled over its runs with reach above zero."""
    live = F.col("reach") > 0
    agg = conversion_with_channel.groupBy("channel").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum(F.when(live, F.col("reach"))), F.lit(0)).cast("bigint").alias("reach"),
        F.coalesce(F.sum(F.when(live, F.col("tx_count"))), F.lit(0)).cast("bigint").alias("tx_count"))
    return agg.withColumn("conversion_pct", ratio("tx_count", "reach") * 100)


# Independent SQL (DuckDB).
CAMPAIGN_CONVERSION_SQL = """WITH p AS (SELECT DISTINCT * FROM purchases),
t AS (SELECT campaign_id, count(*) AS tx_count FROM p WHERE campaign_id IS NOT NULL GROUP BY 1)
SELECT c.campaign_id, c.campaign_type, c.campaign_number_of_type, c.discount_pct, c.reach,
       coalesce(t.tx_count, 0)::BIGINT AS tx_count,
       CASE WHEN c.reach <> 0 THEN round_even(coalesce(t.tx_count, 0) / c.reach * 100 * 1000, 0) / 1000 END
           AS conversion_rate
FROM campaigns c LEFT JOIN t USING (campaign_id)"""

CAMPAIGN_SERIES_SQL = f"""WITH cc AS ({CAMPAIGN_CONVERSION_SQL}),
r AS (SELECT *, (row_number() OVER (PARTITION BY campaign_type ORDER BY campaign_number_of_type, campaign_id) - 1)::INTEGER AS pos,
             (count(*) OVER (PARTITION BY campaign_type))::INTEGER AS n
      FROM cc WHERE conversion_rate IS NOT NULL)
SELECT campaign_type, campaign_id, campaign_number_of_type, pos, n, conversion_rate, discount_pct
FROM r WHERE n >= 5"""

DISCOUNT_REACTION_SQL = f"""WITH s AS ({CAMPAIGN_SERIES_SQL}),
m AS (SELECT b.campaign_type, sign(b.conversion_rate - a.conversion_rate) AS change, c.discount_pct > b.discount_pct AS raised
      FROM s b JOIN s a ON a.campaign_type = b.campaign_type AND a.pos = b.pos - 1
               JOIN s c ON c.campaign_type = b.campaign_type AND c.pos = b.pos + 1),
n AS (SELECT campaign_type, count(*) FILTER (WHERE change < 0) AS falls, count(*) FILTER (WHERE change < 0 AND raised) AS rf,
             count(*) FILTER (WHERE change > 0) AS rises, count(*) FILTER (WHERE change > 0 AND raised) AS rr
      FROM (SELECT DISTINCT campaign_type FROM s) LEFT JOIN m USING (campaign_type) GROUP BY 1)
SELECT campaign_type, falls::BIGINT AS falls, rf::BIGINT AS raised_after_fall, rf / nullif(falls, 0) * 100 AS raised_after_fall_pct,
       rises::BIGINT AS rises, rr::BIGINT AS raised_after_rise, rr / nullif(rises, 0) * 100 AS raised_after_rise_pct
FROM n"""

CAMPAIGN_TYPE_REVENUE_SQL = """WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT c.campaign_type, count(*)::BIGINT AS purchases, coalesce(sum(p.revenue), 0) AS revenue,
       avg(p.margin) AS avg_margin, avg(p.discount_pct) AS avg_discount,
       count(DISTINCT p.customer_id)::BIGINT AS customers
FROM p JOIN campaigns c USING (campaign_id) GROUP BY 1"""

CAMPAIGN_CHANNEL_CONVERSION_SQL = f"""WITH cc AS ({CAMPAIGN_CONVERSION_SQL}),
j AS (SELECT cc.*, c.channel FROM cc JOIN campaigns c USING (campaign_id))
SELECT channel, count(*)::BIGINT AS runs,
       coalesce(sum(reach) FILTER (WHERE reach > 0), 0)::BIGINT AS reach,
       coalesce(sum(tx_count) FILTER (WHERE reach > 0), 0)::BIGINT AS tx_count,
       CASE WHEN coalesce(sum(reach) FILTER (WHERE reach > 0), 0) <> 0
            THEN sum(tx_count) FILTER (WHERE reach > 0) / sum(reach) FILTER (WHERE reach > 0) * 100 END
           AS conversion_pct
FROM j GROUP BY channel"""
