"""Decode raw ride-event messages and encode events and results as JSON.

The decode is built from Spark's own JSON, variant and string expressions
(no Python UDF), so the same function serves a batch table and a streaming
DataFrame and runs entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonepulse.schemas import EVENT_FIELDS, RECORD_KEY, event_schema

# An ISO-8601 event time: date, 'T' or one space, hh:mm:ss, an optional
# fraction of up to 6 digits and an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_EVENT_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Wire format of result times, such as 2025-03-05T06:00:00.000Z.
RESULT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_DOUBLE_FIELDS = ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp; no offset means UTC, anything else is null.

    The text is checked against the ISO shape first, because a plain cast also
    accepts bare dates and other loose forms.  A missing offset is made an
    explicit 'Z' so the result does not depend on the session time zone.
    """
    zoned = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_EVENT_TIME), zoned.try_cast("timestamp"))


# Spark's JSON reader renders a number, boolean, object or array found where
# text is expected as its JSON text.  Text of that shape is re-read through a
# variant parse of the payload, which knows the member's JSON type.  Only text
# of that shape takes the branch (ids, types and zone codes never do), so the
# extra parse costs nothing on clean data.
_JSON_RENDERING = r"^(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z|true\z|false\z|null\z|\{|\[)"

# Strict JSON: no 'single quotes' and no bare NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _text_member(parsed: Column, name: str, text: Column) -> Column:
    member = F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")
    exact = F.when(F.schema_of_variant(member) == F.lit("STRING"), member.cast("string"))
    return F.when(parsed.rlike(_JSON_RENDERING), exact).otherwise(parsed)


def _finite(x: Column) -> Column:
    # JSON has no NaN or infinity; the parser only yields them from quoted
    # strings such as "NaN", which are text, not numbers.
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def followed(text: Column, first: str, then: str) -> Column:
    """``text`` as member ``first`` of an object, and a number after it as member ``then``.

    If text is one whole JSON value, exactly these two members are found.
    """
    return F.concat(F.lit(f'{{"{first}":'), text, F.lit(f',"{then}":1}}'))


def stands_alone(text: Column, wrapped: Column) -> Column:
    """True if no JSON member or value follows the first one in ``text``, as :func:`followed` wrapped it.

    Text in braces whose first closing brace is its last character is the common case
    and needs no second look at the JSON.
    """
    flat = text.startswith("{") & (F.instr(text, "}") == F.length(text))
    return F.when(flat, True).otherwise(F.size(F.json_object_keys(wrapped)) == 2)


def is_decoded(df: DataFrame) -> bool:
    """True for an already decoded events table (typed fields and ``event_ts``, no payload)."""
    return "value" not in df.columns and {"event_ts", *EVENT_FIELDS} <= set(df.columns)


def decode_events(
    raw: DataFrame,
    fields=EVENT_FIELDS,
    keep=RECORD_KEY,
    with_ts: bool = True,
) -> DataFrame:
    """Decode the ``value`` payload of raw records into typed event fields.

    A value that is one JSON object gives its members; a missing or mistyped
    member is null and unknown members are ignored.  Any other value (null,
    empty, an array, non-JSON or cut-off text) gives all fields null.  Text is
    kept byte for byte.  With ``with_ts`` an ``event_ts`` timestamp is added.

    Only ``fields`` (plus ``event_time`` when needed) are parsed, so jobs that
    use a few members do not pay for the rest.  ``keep`` names raw columns to
    carry along.

    ``raw`` may also be an events table landed earlier (see
    :mod:`zonepulse.sources.events_table`); its typed columns are then used
    as they are, so a report reads two or three Parquet columns instead of
    parsing every payload again.

    The parsed members come out of a generator (one row per record).  The
    optimizer cannot push a filter beneath a generator, so a later filter on
    a decoded field, or on a grouping key built from one, stays above the
    parse; pushed into a plain projection it would re-parse the payload once
    per referenced field.
    """
    wanted = list(fields)
    if is_decoded(raw):
        # An events table landed by this decode: read the typed columns as they are.
        cols = list(keep) + wanted + (["event_ts"] if with_ts else [])
        return raw.select(*cols)
    parse = set(wanted) | ({"event_time"} if with_ts else set())
    schema = event_schema(parse)
    # A generator evaluates each use of an expression anew, so the text is made beneath it.
    raw = raw.select(*dict.fromkeys(keep), payload_text(F.col("value")).alias("_text"))
    text = F.col("_text")
    # The payload is parsed as a member that another one follows.  That one is only
    # found if the payload is one whole JSON value.
    wrapper = T.StructType([T.StructField("_event", schema), T.StructField("_end", T.IntegerType())])
    wrapped = followed(text, "_event", "_end")
    parsed = F.when(stands_alone(text, wrapped), F.from_json(wrapped, wrapper, _STRICT))
    staged = raw.select("*", F.inline(F.array(parsed))) if schema.fields else raw

    def member(name: str) -> Column:
        return F.when(F.col("_end") == 1, F.col(f"_event.{name}"))

    cols = [F.col(c) for c in keep]
    for name in wanted:
        c = member(name)
        c = _finite(c) if name in _DOUBLE_FIELDS else _text_member(c, name, text)
        cols.append(c.alias(name))
    if with_ts:
        cols.append(parse_event_time(member("event_time")).alias("event_ts"))
    return staged.select(*cols)


def iso_micros_text(ts: Column) -> Column:
    """A UTC timestamp as yyyy-MM-ddTHH:mm:ss.ffffff, the fraction left out when zero."""
    frac = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(
            F.lit("")
        ),
    )


def event_json(events: DataFrame) -> Column:
    """One event as a JSON object of its ten fields in wire order, nulls explicit.

    ``event_time`` is written from ``event_ts`` in its normalised UTC form.
    """
    members = [
        (iso_micros_text(F.col("event_ts")) if f == "event_time" else F.col(f)).alias(f)
        for f in EVENT_FIELDS
    ]
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def result_struct(prefix: str = "") -> Column:
    """The seven result fields with times as wire text, ready for ``to_json``."""
    p = prefix
    return F.struct(
        F.date_format(F.col(f"{p}window_start"), RESULT_TIME_FORMAT).alias("window_start"),
        F.date_format(F.col(f"{p}window_end"), RESULT_TIME_FORMAT).alias("window_end"),
        F.col(f"{p}zone_id").alias("zone_id"),
        F.col(f"{p}demand_count").alias("demand_count"),
        F.col(f"{p}supply_count").alias("supply_count"),
        F.col(f"{p}surge_multiplier").alias("surge_multiplier"),
        F.col(f"{p}is_hotspot").alias("is_hotspot"),
    )


def result_json() -> Column:
    """One result row as a JSON line; a null zone is left out of the object."""
    return F.to_json(result_struct())
