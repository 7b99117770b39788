"""Scalar and aggregate column expressions used across the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known values of the customer attributes, in code order (code 1, 2, 3).
CITY_TIERS = ("Tier 1", "Tier 2", "Tier 3")
SEGMENTS = ("Premium", "Regular", "Budget")
LOYALTY_TIERS = ("Gold", "Silver", "Bronze")
CHANNELS = ("App", "Website", "In-Store")

# Discount-affinity classes in label order; the model's class index is the position.
AFFINITY_LABELS = ("Healthy", "At-Risk", "Addicted")
AFFINITY_CODES = {label: code for code, label in enumerate(AFFINITY_LABELS)}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to the even neighbour.

    ``rint(x * 10^n) / 10^n`` rounds the scaled value half-to-even, which is what
    NumPy's ``round`` does on doubles; Spark's ``round`` rounds ties away from zero.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def purchase_date(c="transaction_date") -> Column:
    """The calendar date in the first ten characters of a date text, or null.

    Accepts ``YYYY-MM-DD`` optionally followed by a clock time; anything that is
    not a valid ISO date gives null instead of an error.
    """
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def canonical(c, values) -> Column:
    """Match text to known values, trimmed and case-insensitive; unknown text is null."""
    pairs = []
    for v in values:
        pairs += [F.lit(v.lower()), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.lower(F.trim(_col(c))))


def code_of(c, values, start: int = 1) -> Column:
    """Ordinal code of an exact known value (``start`` for the first); else null."""
    pairs = []
    for i, v in enumerate(values):
        pairs += [F.lit(v), F.lit(i + start)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def ratio(num, den) -> Column:
    """``num / den`` as a double, null when the divisor is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def clip_unit(c) -> Column:
    """Clip to [0, 1] keeping nulls null (``least``/``greatest`` would turn null into a bound)."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(None)).when(x < 0, F.lit(0.0)).when(x > 1, F.lit(1.0)).otherwise(x)


def slope_p_value(r, n) -> Column:
    """Two-sided p-value of the t test that a least-squares slope is zero.

    ``r`` is the absolute correlation and ``n`` the number of points, so the test
    has ``v = n - 2`` degrees of freedom. Student's t distribution has a closed
    finite series for integer ``v`` (Abramowitz and Stegun 26.7.3 and 26.7.4);
    with ``c2 = 1 - r^2``, ``o = v mod 2`` and terms ``t0 = 1``,
    ``tk = t(k-1) * c2 * (2k - 1 + o) / (2k + o)``, let ``S`` be the sum of the
    first ``v div 2`` terms. Then ``p = 1 - r * S`` for even ``v`` and
    ``p = 1 - (2/pi) * (asin(r) + r * sqrt(c2) * S)`` for odd ``v``.
    The series is evaluated with a higher-order ``aggregate`` so it stays a
    single JVM expression per group.
    """
    rr = F.least(F.greatest(_col(r), F.lit(0.0)), F.lit(1.0))
    v = _col(n).cast("int") - F.lit(2)
    half = F.floor(v / 2).cast("int")
    odd = (v % 2).cast("double")
    c2 = F.lit(1.0) - rr * rr
    ks = F.when(half >= 2, F.sequence(F.lit(1), half - 1)).otherwise(F.array().cast("array<int>"))
    init = F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s"))

    def step(acc, k):
        kd = k.cast("double")
        t = acc["t"] * c2 * (F.lit(2.0) * kd - F.lit(1.0) + odd) / (F.lit(2.0) * kd + odd)
        return F.struct(t.alias("t"), (acc["s"] + t).alias("s"))

    series = F.aggregate(ks, init, step, lambda acc: acc["s"])
    s = F.when(half >= 1, series).otherwise(F.lit(0.0))
    even_p = F.lit(1.0) - rr * s
    odd_p = F.lit(1.0) - F.lit(2.0 / 3.141592653589793) * (F.asin(rr) + rr * F.sqrt(c2) * s)
    p = F.when(odd == 0, even_p).otherwise(odd_p)
    return F.when(v >= 1, F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))
