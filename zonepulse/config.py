"""Tunable constants of the surge model, with the production defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PricingConfig:
    """How events become a price multiplier.

    The defaults are the marketplace's pricing rule: demand and supply are
    counted in 5-minute tumbling windows, the multiplier is demand divided by
    max(supply, 1), held between 1 and 5, and a zone is a hotspot when the
    multiplier is strictly above 2.  Late events are accepted until the
    watermark (highest event time seen minus ``watermark_delay``) passes the
    end of their window.
    """

    window: str = "5 minutes"
    watermark_delay: str = "5 minutes"
    demand_type: str = "ride_request"
    supply_type: str = "driver_available"
    floor: float = 1.0
    cap: float = 5.0
    hotspot_threshold: float = 2.0
    # Dashboard severity tiers: 'active' at or above the first bound,
    # 'elevated' strictly above the second, otherwise 'normal'.
    active_tier_at: float = 2.0
    elevated_tier_above: float = 1.2


@dataclass(frozen=True)
class GridConfig:
    """The zone grid: codes ZONE-<row letter><column digit> on 0.01 degree cells.

    Cell (row r, column c) is centred at (origin_lat + step * r,
    origin_lon + step * c) and spans half a step either side.
    """

    rows: int = 5
    cols: int = 5
    origin_lat: float = 40.75
    origin_lon: float = -73.98
    step: float = 0.01


DEFAULT_PRICING = PricingConfig()
DEFAULT_GRID = GridConfig()

# Ride lifecycle event types that pricing ignores.
LIFECYCLE_TYPES = ("ride_accepted", "ride_started", "ride_completed")
