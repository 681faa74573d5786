"""The pricing rule and the dashboard's labels, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.config import DEFAULT_PRICING, PricingConfig

HOTSPOT_YES = "\U0001F525 Yes"
HOTSPOT_NO = "No"


def demand_ratio(demand: Column, supply: Column) -> Column:
    """demand / max(supply, 1) as a double: zero supply counts as one."""
    return demand.cast("double") / F.greatest(supply, F.lit(1))


def surge_multiplier(demand: Column, supply: Column, cfg: PricingConfig = DEFAULT_PRICING) -> Column:
    """The ratio held within [floor, cap] when demand exceeds supply, else the floor."""
    clamped = F.least(F.greatest(demand_ratio(demand, supply), F.lit(cfg.floor)), F.lit(cfg.cap))
    return F.when(demand > supply, clamped).otherwise(F.lit(cfg.floor))


def is_hotspot(multiplier: Column, cfg: PricingConfig = DEFAULT_PRICING) -> Column:
    """Hotspot when the multiplier is strictly above the threshold."""
    return multiplier > F.lit(cfg.hotspot_threshold)


def surge_tier(multiplier: Column, cfg: PricingConfig = DEFAULT_PRICING) -> Column:
    """'active', 'elevated' or 'normal', the dashboard's severity tier."""
    return (
        F.when(multiplier >= F.lit(cfg.active_tier_at), F.lit("active"))
        .when(multiplier > F.lit(cfg.elevated_tier_above), F.lit("elevated"))
        .otherwise(F.lit("normal"))
    )


def multiplier_label(multiplier: Column) -> Column:
    """'x' and the multiplier with two decimals, half up on its exact binary value.

    Cents of the fraction are computed in integer arithmetic: f * 2^52 is an
    exact integer, so (f * 2^52 * 100 + 2^51) >> 52 is round-half-up of 100 * f
    with no decimal rounding error (1.025 is just below 41/40 in binary and
    gives x1.02; 1.125 is exact and gives x1.13).  A full hundred carries.
    """
    whole = F.floor(multiplier)
    scaled = ((multiplier - whole) * F.lit(float(2**52))).cast("long")
    cents = F.shiftright(scaled * F.lit(100) + F.lit(2**51), 52)
    return F.concat(
        F.lit("x"),
        (whole + F.floor(cents / 100)).cast("string"),
        F.lit("."),
        F.lpad(F.pmod(cents, F.lit(100)).cast("string"), 2, "0"),
    )


def hotspot_label(flag: Column) -> Column:
    """The fire emoji and 'Yes' for a hotspot, otherwise 'No'."""
    return F.when(flag, F.lit(HOTSPOT_YES)).otherwise(F.lit(HOTSPOT_NO))
