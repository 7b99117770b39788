"""Column expressions shared by the operators; all run inside the JVM."""

from promosight.functions.expressions import (
    AFFINITY_CODES,
    AFFINITY_LABELS,
    CHANNELS,
    CITY_TIERS,
    LOYALTY_TIERS,
    SEGMENTS,
    canonical,
    clip_unit,
    code_of,
    purchase_date,
    ratio,
    round_half_even,
    slope_p_value,
)

__all__ = [
    "AFFINITY_CODES", "AFFINITY_LABELS", "CHANNELS", "CITY_TIERS", "LOYALTY_TIERS", "SEGMENTS",
    "canonical", "clip_unit", "code_of", "purchase_date", "ratio", "round_half_even", "slope_p_value",
]
