"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import data_dir
from zonepulse.functions.codec import decode_events
from zonepulse.operators import stream_quality as Q
from zonepulse.operators import surge_analytics as A
from zonepulse.operators.counting import surge_results
from zonepulse.sources.tables import ride_messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_on_decoded_fields_parse_each_payload_once(spark):
    raw = ride_messages(spark, data_dir("sf0.001"))
    for df in (Q.zone_mismatch(raw), Q.lifecycle_counts(raw), surge_results(raw).where(F.col("zone_id") == "ZONE-C3")):
        assert _plan(df).count("from_json(") == 1


def test_payloads_are_made_text_once(spark):
    raw = spark.range(1).select(F.col("id").cast("string").cast("binary").alias("value"))
    assert _plan(decode_events(raw, fields=("event_type", "zone_id"), keep=())).count("makeValid") == 1


def test_window_counts_combine_before_the_shuffle(spark):
    plan = _plan(surge_results(ride_messages(spark, data_dir("sf0.001"))))
    assert "partial_count" in plan and plan.count("Exchange hashpartitioning") == 1


def test_deduplicated_surge_reads_the_records_once(spark):
    plan = _plan(A.dedup_surge(ride_messages(spark, data_dir("sf0.001"))))
    assert plan.count("FileScan parquet") == 1 and plan.count("from_json(") == 1
