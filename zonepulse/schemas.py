"""Fixed schemas of the raw stream, the ride event and the surge result."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of one ride event, in wire order.
EVENT_FIELDS = (
    "request_id",
    "rider_id",
    "driver_id",
    "event_type",
    "pickup_lat",
    "pickup_lon",
    "dropoff_lat",
    "dropoff_lon",
    "zone_id",
    "event_time",
)

_DOUBLE_FIELDS = {"pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"}

EVENT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name in _DOUBLE_FIELDS else T.StringType(), True)
        for name in EVENT_FIELDS
    ]
)


def event_schema(fields=EVENT_FIELDS) -> T.StructType:
    """The event schema restricted to ``fields``.

    Parsing only the members a job needs keeps the JSON decoder from
    materialising the rest.
    """
    return T.StructType([f for f in EVENT_SCHEMA.fields if f.name in set(fields)])


# One record of the ride event topic as a stream consumer lands it.
RAW_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("broker_time", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

RECORD_KEY = ("topic", "kafka_partition", "kafka_offset")

# The surge result row, as the job emits and the log stores it.
RESULT_COLUMNS = (
    "window_start",
    "window_end",
    "zone_id",
    "demand_count",
    "supply_count",
    "surge_multiplier",
    "is_hotspot",
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("zone_id", T.StringType(), True),
        T.StructField("demand_count", T.LongType(), True),
        T.StructField("supply_count", T.LongType(), True),
        T.StructField("surge_multiplier", T.DoubleType(), True),
        T.StructField("is_hotspot", T.BooleanType(), True),
    ]
)

# The update log: every emitted revision, tagged with the job run and micro-batch.
LOG_COLUMNS = ("run_id", "batch_id") + RESULT_COLUMNS

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
    + list(RESULT_SCHEMA.fields)
)

# One line of an old newline-delimited log object.
LEGACY_LINE_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
