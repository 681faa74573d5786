"""Old newline-delimited log objects, in every encoding they occur in.

Older deployments appended result objects to one text object per
deployment.  Lines may be padded or blank, carry a carriage return, start with
an empty array ``[]`` (alone or glued to the first object), hold a JSON array
of objects, repeat after a double append, or be cut off at the end.  Lines are
parsed independently, so the work spreads over any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.codec import followed, stands_alone

_ITEM = (
    "struct<window_start:string,window_end:string,zone_id:string,demand_count:bigint,"
    "supply_count:bigint,surge_multiplier:double,is_hotspot:boolean>"
)
_SPACE = r"^\s+|\s+$"


def legacy_text(line: Column) -> Column:
    """A line stripped of surrounding white space and of one leading '[]'."""
    t = F.regexp_replace(line, _SPACE, "")
    return F.when(t.startswith("[]"), F.regexp_replace(F.substring(t, 3, 1 << 30), _SPACE, "")).otherwise(t)


def _items(text: Column) -> Column:
    """Result objects of a text that is one JSON object or an array of objects, else null.

    The text is parsed as a member that another one follows, which is only found
    if nothing stands after the text's own value.
    """
    wrapped = followed(text, "p", "end")
    v = F.try_parse_json(wrapped)
    one = F.try_variant_get(v, "$.p", _ITEM)
    parts = F.try_variant_get(v, "$.p", "array<variant>")
    objects = F.forall(parts, lambda x: F.schema_of_variant(x).startswith("OBJECT"))
    many = F.when(objects, F.try_variant_get(v, "$.p", f"array<{_ITEM}>"))
    items = F.when(one.isNotNull(), F.array(one)).otherwise(many)
    return F.when((F.try_variant_get(v, "$.end", "int") == 1) & stands_alone(text, wrapped), items)


def parse_legacy_lines(lines: DataFrame) -> DataFrame:
    """Result rows of legacy lines: one per object, ``item`` numbering array elements from 1.

    Blank text gives no row; neither does text that is not an object or an
    array of objects (see :func:`legacy_rejects`).
    """
    staged = lines.select("object_name", "line_no", _items(legacy_text(F.col("line"))).alias("_items"))
    exploded = staged.select("object_name", "line_no", F.posexplode("_items").alias("_pos", "_o"))
    return exploded.select(
        "object_name",
        "line_no",
        (F.col("_pos") + 1).cast("int").alias("item"),
        F.col("_o.window_start").try_cast("timestamp").alias("window_start"),
        F.col("_o.window_end").try_cast("timestamp").alias("window_end"),
        F.col("_o.zone_id").alias("zone_id"),
        F.col("_o.demand_count").alias("demand_count"),
        F.col("_o.supply_count").alias("supply_count"),
        F.col("_o.surge_multiplier").alias("surge_multiplier"),
        F.col("_o.is_hotspot").alias("is_hotspot"),
    )


def legacy_rejects(lines: DataFrame) -> DataFrame:
    """Lines that hold text but no readable object, for quarantine."""
    text = legacy_text(F.col("line"))
    staged = lines.select("object_name", "line_no", "line", text.alias("_t"), _items(text).alias("_i"))
    return staged.where((F.length("_t") > 0) & F.coalesce(F.size("_i") <= 0, F.lit(True))).select(
        "object_name", "line_no", "line"
    )
