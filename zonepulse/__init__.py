"""zonepulse: surge pricing analytics for a ride marketplace on Apache Spark.

Raw ride events arrive as JSON messages on a stream. zonepulse decodes them,
counts demand (ride requests) and supply (available drivers) per zone in
event-time windows, turns the imbalance into a capped price multiplier with a
hotspot flag, keeps every emitted revision in a restart-safe update log and
serves history, board and ranking views of that log.

Everything is plain DataFrame / Structured Streaming code; the same
transforms serve batch tables and live streams.
"""

from zonepulse.config import GridConfig, PricingConfig

__all__ = ["GridConfig", "PricingConfig"]
