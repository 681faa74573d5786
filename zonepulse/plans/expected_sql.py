"""Expected-result SQL (DuckDB dialect) that states what several jobs return.

Each constant is one query over the landed tables registered as views under
their own names (ride_messages, ride_archive, surge_log, restart_log, legacy_log_lines).  The test
suite runs them in DuckDB and compares with the Spark jobs.  Times come out as
naive UTC timestamps.
"""

from __future__ import annotations

# Decoded events: the ten fields plus event_ts, with the job's decode rules
# (one JSON object, members of the right JSON type, strict ISO event time).
_DECODE = r"""
msg AS (
  SELECT topic, kafka_partition, kafka_offset, timezone('UTC', broker_time) AS broker_time,
         value, try(decode(value)) AS txt
  FROM ride_messages
),
obj AS (
  SELECT *, CASE WHEN coalesce(try(json_valid(txt)), false) AND json_type(txt) = 'OBJECT'
                 THEN txt::JSON END AS o
  FROM msg
),
fields AS (
  SELECT topic, kafka_partition, kafka_offset, broker_time, value, txt, o,
    CASE WHEN json_type(o, '$.request_id') = 'VARCHAR' THEN o ->> '$.request_id' END AS request_id,
    CASE WHEN json_type(o, '$.rider_id') = 'VARCHAR' THEN o ->> '$.rider_id' END AS rider_id,
    CASE WHEN json_type(o, '$.driver_id') = 'VARCHAR' THEN o ->> '$.driver_id' END AS driver_id,
    CASE WHEN json_type(o, '$.event_type') = 'VARCHAR' THEN o ->> '$.event_type' END AS event_type,
    CASE WHEN json_type(o, '$.pickup_lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (o ->> '$.pickup_lat')::DOUBLE END AS pickup_lat,
    CASE WHEN json_type(o, '$.pickup_lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (o ->> '$.pickup_lon')::DOUBLE END AS pickup_lon,
    CASE WHEN json_type(o, '$.dropoff_lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (o ->> '$.dropoff_lat')::DOUBLE END AS dropoff_lat,
    CASE WHEN json_type(o, '$.dropoff_lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (o ->> '$.dropoff_lon')::DOUBLE END AS dropoff_lon,
    CASE WHEN json_type(o, '$.zone_id') = 'VARCHAR' THEN o ->> '$.zone_id' END AS zone_id,
    CASE WHEN json_type(o, '$.event_time') = 'VARCHAR' THEN o ->> '$.event_time' END AS event_time
  FROM obj
),
events AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN timezone('UTC', try_cast(
           CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN event_time
                ELSE event_time || '+00:00' END AS TIMESTAMPTZ)) END AS event_ts
  FROM fields
)"""


def _windowed(minutes: int, source: str = "events") -> str:
    return rf"""
counts_{minutes} AS (
  SELECT time_bucket(INTERVAL {minutes} MINUTE, event_ts, TIMESTAMP '1970-01-01') AS window_start,
         zone_id,
         count(*) FILTER (WHERE event_type = 'ride_request') AS demand_count,
         count(*) FILTER (WHERE event_type = 'driver_available') AS supply_count
  FROM {source} WHERE event_ts IS NOT NULL
  GROUP BY ALL
)"""


def _priced(minutes: int, floor: float = 1.0, cap: float = 5.0, hot: float = 2.0) -> str:
    return rf"""
surge_{minutes} AS (
  SELECT window_start, window_start + INTERVAL {minutes} MINUTE AS window_end, zone_id,
         demand_count, supply_count,
         CASE WHEN demand_count > supply_count
              THEN least(greatest(demand_count::DOUBLE / greatest(supply_count, 1), {floor}), {cap})
              ELSE {floor} END AS surge_multiplier
  FROM counts_{minutes}
),
priced_{minutes} AS (
  SELECT *, surge_multiplier > {hot} AS is_hotspot FROM surge_{minutes}
)"""


SURGE_ROWS = "WITH " + _DECODE + "," + _windowed(5) + "," + _priced(5)

# Surge rows over the stream and the archive counted together.
_WITH_ARCHIVE = "WITH " + _DECODE + """,
both_tables AS (
  SELECT event_ts, event_type, zone_id FROM events
  UNION ALL SELECT timezone('UTC', event_ts), event_type, zone_id FROM ride_archive),""" + (
    _windowed(5, "both_tables") + "," + _priced(5)
)

DECODED_MESSAGES_SQL = "WITH " + _DECODE + """
SELECT topic, kafka_partition, kafka_offset, request_id, rider_id, driver_id, event_type,
       pickup_lat, pickup_lon, dropoff_lat, dropoff_lon, zone_id, event_time, event_ts
FROM events"""

DEMAND_SUPPLY_COUNTS_SQL = "WITH " + _DECODE + "," + _windowed(5) + """
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, zone_id,
       demand_count, supply_count
FROM counts_5"""

SURGE_5MIN_SQL = SURGE_ROWS + """
SELECT window_start, window_end, zone_id, demand_count, supply_count, surge_multiplier, is_hotspot
FROM priced_5"""

SURGE_DAILY_SQL = "WITH " + _DECODE + "," + _windowed(1440) + "," + _priced(1440) + """
SELECT window_start, window_end, zone_id, demand_count, supply_count, surge_multiplier, is_hotspot
FROM priced_1440"""

SURGE_CUSTOM_PRICING_SQL = (
    "WITH " + _DECODE + "," + _windowed(10) + "," + _priced(10, 1.0, 3.0, 1.5) + """
SELECT window_start, window_end, zone_id, demand_count, supply_count, surge_multiplier, is_hotspot
FROM priced_10"""
)

DEMAND_SUPPLY_RATIO_SQL = "WITH " + _DECODE + "," + _windowed(5) + """
SELECT window_start, zone_id, demand_count, supply_count,
       demand_count::DOUBLE / greatest(supply_count, 1) AS ratio,
       demand_count::DOUBLE / greatest(supply_count, 1) > 5.0 AS capped
FROM counts_5"""

SURGE_TIERS_SQL = SURGE_ROWS + """
SELECT window_start, zone_id, demand_count, supply_count, surge_multiplier, is_hotspot,
       CASE WHEN surge_multiplier >= 2.0 THEN 'active'
            WHEN surge_multiplier > 1.2 THEN 'elevated' ELSE 'normal' END AS tier
FROM priced_5"""

# Labels round 100 * m half up on the exact binary value, in integer arithmetic.
_LABEL = """'x' || ((((surge_multiplier * 4503599627370496)::BIGINT * 100 + 2251799813685248) >> 52) // 100)::VARCHAR
  || '.' || lpad(((((surge_multiplier * 4503599627370496)::BIGINT * 100 + 2251799813685248) >> 52) % 100)::VARCHAR, 2, '0')"""

SURGE_LABELS_SQL = SURGE_ROWS + f"""
SELECT window_start, zone_id, surge_multiplier,
       {_LABEL} AS multiplier_label,
       CASE WHEN is_hotspot THEN '\U0001F525 Yes' ELSE 'No' END AS hotspot_label
FROM priced_5"""

# ---------------------------------------------------------------------------
# Update-log views.  Log order: run_id, batch_id, window_start, zone_id (null
# last), demand_count, supply_count.

_LOG = """
log AS (
  SELECT run_id, batch_id, timezone('UTC', window_start) AS window_start,
         timezone('UTC', window_end) AS window_end, zone_id, demand_count, supply_count,
         surge_multiplier, is_hotspot
  FROM surge_log
)"""
_DESC = ("run_id DESC, batch_id DESC, window_start DESC, zone_id DESC NULLS FIRST, "
         "demand_count DESC, supply_count DESC")
_ASC = "run_id, batch_id, window_start, zone_id NULLS LAST, demand_count, supply_count"
_ROW = ("run_id, batch_id, window_start, window_end, zone_id, demand_count, supply_count, "
        "surge_multiplier, is_hotspot")

_COMPACTED = f"""
compacted AS (
  SELECT {_ROW} FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start, zone_id ORDER BY {_DESC}) AS rn
    FROM log) WHERE rn = 1
)"""
_CURRENT = f"""
current_board AS (
  SELECT {_ROW} FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY window_start DESC) AS rn
    FROM compacted) WHERE rn = 1
)"""

LOG_READ_SQL = f"WITH {_LOG} SELECT {_ROW} FROM log"

LOG_COMPACTED_SQL = f"""WITH {_LOG}, {_COMPACTED}
SELECT window_start, window_end, zone_id, demand_count, supply_count, surge_multiplier,
       is_hotspot, run_id, batch_id FROM compacted"""

BOARD_LAST_SQL = f"""WITH {_LOG}
SELECT zone_id, run_id, batch_id, window_start, window_end, demand_count, supply_count,
       surge_multiplier, is_hotspot FROM (
  SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY {_DESC}) AS rn FROM log)
WHERE rn = 1"""

_LOWEST = f"""
lowest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY surge_multiplier, {_DESC}) AS rn
    FROM log) WHERE rn = 1
)"""

BOARD_LOWEST_SQL = f"""WITH {_LOG}, {_LOWEST}
SELECT zone_id, run_id, batch_id, window_start, demand_count, supply_count, surge_multiplier,
       is_hotspot FROM lowest"""

BOARD_PEAK_SQL = f"""WITH {_LOG}
SELECT zone_id, run_id, batch_id, window_start, demand_count, supply_count, surge_multiplier,
       is_hotspot FROM (
  SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY surge_multiplier DESC, {_DESC}) AS rn
  FROM log) WHERE rn = 1"""

BOARD_POSITIONS_SQL = f"""WITH {_LOG}, {_LOWEST}
SELECT (row_number() OVER (ORDER BY surge_multiplier DESC, {_ASC}))::INTEGER AS position,
       zone_id, surge_multiplier, window_start FROM lowest"""

BOARD_CURRENT_SQL = f"""WITH {_LOG}, {_COMPACTED}, {_CURRENT}
SELECT zone_id, window_start, window_end, demand_count, supply_count, surge_multiplier,
       is_hotspot, run_id, batch_id FROM current_board"""

BOARD_TOP_K_SQL = f"""WITH {_LOG}, {_COMPACTED}, {_CURRENT}
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY surge_multiplier DESC, zone_id NULLS LAST))::INTEGER AS rank,
         zone_id, window_start, demand_count, supply_count, surge_multiplier, is_hotspot
  FROM current_board) WHERE rank <= 5"""

_LOG_LABEL = _LABEL
_TIER = """CASE WHEN surge_multiplier >= 2.0 THEN 'active'
            WHEN surge_multiplier > 1.2 THEN 'elevated' ELSE 'normal' END"""
_HOT = "CASE WHEN is_hotspot THEN '\U0001F525 Yes' ELSE 'No' END"

DASHBOARD_BOARD_SQL = f"""WITH {_LOG}
SELECT (row_number() OVER (ORDER BY zone_id NULLS LAST))::INTEGER AS position, zone_id,
       window_start, demand_count, supply_count, surge_multiplier, {_LOG_LABEL} AS multiplier_label,
       {_TIER} AS tier, is_hotspot, {_HOT} AS hotspot_label
FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY {_DESC}) AS rn FROM log)
WHERE rn = 1"""

HISTORY_BY_ZONE_SQL = f"""WITH {_LOG}
SELECT row_number() OVER (ORDER BY zone_id NULLS LAST, run_id, batch_id, window_start,
                                   demand_count, supply_count) AS position,
       zone_id, run_id, batch_id, window_start, demand_count, supply_count,
       {_LOG_LABEL} AS multiplier_label, {_TIER} AS tier, {_HOT} AS hotspot_label
FROM log"""

HISTORY_BY_SURGE_SQL = f"""WITH {_LOG}
SELECT row_number() OVER (ORDER BY surge_multiplier DESC, {_ASC}) AS position,
       zone_id, run_id, batch_id, window_start, demand_count, supply_count, surge_multiplier,
       {_LOG_LABEL} AS multiplier_label, {_TIER} AS tier, {_HOT} AS hotspot_label
FROM log"""

ZONES_PRESENT_SQL = f"WITH {_LOG} SELECT zone_id, count(*) AS rows FROM log GROUP BY zone_id"

BOARD_CHANGES_SQL = f"""WITH {_LOG},
old_board AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY {_DESC}) AS rn
                 FROM log WHERE window_start < TIMESTAMP '2025-03-05 07:00:00') WHERE rn = 1),
new_board AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY {_DESC}) AS rn
                 FROM log WHERE window_start >= TIMESTAMP '2025-03-05 07:00:00') WHERE rn = 1)
SELECT CASE WHEN n.rn IS NOT NULL THEN n.zone_id ELSE o.zone_id END AS zone_id,
       CASE WHEN o.rn IS NOT NULL AND n.rn IS NOT NULL THEN 'update'
            WHEN n.rn IS NOT NULL THEN 'insert' ELSE 'retire' END AS action,
       o.surge_multiplier AS old_multiplier, n.window_start AS new_window_start,
       n.surge_multiplier AS new_multiplier
FROM old_board o FULL OUTER JOIN new_board n ON o.zone_id IS NOT DISTINCT FROM n.zone_id"""

HOTSPOT_TRANSITIONS_SQL = f"""WITH {_LOG}, {_COMPACTED},
prev AS (
  SELECT zone_id, window_start, surge_multiplier, is_hotspot,
         lag(window_start) OVER (PARTITION BY zone_id ORDER BY window_start) AS prev_window_start,
         lag(is_hotspot) OVER (PARTITION BY zone_id ORDER BY window_start) AS prev_hotspot
  FROM compacted)
SELECT zone_id, window_start, surge_multiplier, prev_window_start FROM prev
WHERE is_hotspot AND (prev_window_start IS NULL OR NOT prev_hotspot)"""

LOG_HOURLY_ROLLUP_SQL = f"""WITH {_LOG}, {_COMPACTED},
hourly AS (
  SELECT date_trunc('hour', window_start) AS hour_start, zone_id, count(*) AS windows,
         sum(demand_count)::BIGINT AS demand_count, sum(supply_count)::BIGINT AS supply_count
  FROM compacted GROUP BY ALL),
priced AS (
  SELECT *, CASE WHEN demand_count > supply_count
                 THEN least(greatest(demand_count::DOUBLE / greatest(supply_count, 1), 1.0), 5.0)
                 ELSE 1.0 END AS surge_multiplier FROM hourly)
SELECT *, surge_multiplier > 2.0 AS is_hotspot FROM priced"""

LOG_REVISION_COUNTS_SQL = f"""WITH {_LOG},
per_batch AS (
  SELECT run_id, window_start, zone_id, batch_id, count(*) AS rows,
         min(demand_count) AS min_d, max(demand_count) AS max_d,
         min(supply_count) AS min_s, max(supply_count) AS max_s
  FROM log GROUP BY ALL),
flagged AS (
  SELECT *, coalesce(min_d < max(max_d) OVER w OR min_s < max(max_s) OVER w, false) AS went_down
  FROM per_batch
  WINDOW w AS (PARTITION BY run_id, window_start, zone_id ORDER BY batch_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT run_id, window_start, zone_id, sum(rows)::BIGINT AS rows, count(*) AS revisions,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       arg_max(max_d, (batch_id, max_d, max_s)) AS final_demand,
       arg_max(max_s, (batch_id, max_d, max_s)) AS final_supply,
       bool_or(went_down) AS decreased
FROM flagged GROUP BY run_id, window_start, zone_id"""

LOG_REPLAYED_BATCHES_SQL = f"""WITH {_LOG},
copies AS (SELECT {_ROW}, count(*) AS n FROM log GROUP BY ALL)
SELECT run_id, batch_id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS extra_rows
FROM copies GROUP BY run_id, batch_id HAVING sum(n) > count(*)"""

LOG_RETENTION_SQL = f"""WITH {_LOG}
SELECT {_ROW} FROM log WHERE window_end > TIMESTAMP '2025-03-07 00:00:00'"""

LOG_TRUNCATE_SQL = f"WITH {_LOG} SELECT {_ROW} FROM log WHERE false"

STREAM_LOG_SINK_SQL = f"WITH {_LOG} SELECT DISTINCT {_ROW} FROM log"

_LEGACY = r"""
legacy_text AS (
  SELECT object_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t0
  FROM legacy_log_lines),
legacy_clean AS (
  SELECT object_name, line_no,
         CASE WHEN starts_with(t0, '[]') THEN regexp_replace(t0[3:], '^\s+|\s+$', '', 'g')
              ELSE t0 END AS t
  FROM legacy_text),
legacy_json AS (
  SELECT object_name, line_no,
         CASE WHEN coalesce(try(json_valid(t)), false) THEN t::JSON END AS j
  FROM legacy_clean),
legacy_array AS (
  SELECT object_name, line_no, j, unnest(range(json_array_length(j)::BIGINT)) AS i
  FROM legacy_json WHERE json_type(j) = 'ARRAY'),
legacy_items AS (
  SELECT object_name, line_no, 1 AS item, j AS o FROM legacy_json WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT object_name, line_no, i + 1, json_extract(j, '$[' || i || ']') FROM legacy_array),
legacy AS (
  SELECT object_name, line_no, item::INTEGER AS item,
         timezone('UTC', (o ->> '$.window_start')::TIMESTAMPTZ) AS window_start,
         timezone('UTC', (o ->> '$.window_end')::TIMESTAMPTZ) AS window_end,
         o ->> '$.zone_id' AS zone_id,
         (o ->> '$.demand_count')::BIGINT AS demand_count,
         (o ->> '$.supply_count')::BIGINT AS supply_count,
         (o ->> '$.surge_multiplier')::DOUBLE AS surge_multiplier,
         (o ->> '$.is_hotspot')::BOOLEAN AS is_hotspot
  FROM legacy_items)"""

LOG_LEGACY_READ_SQL = f"WITH {_LEGACY} SELECT * FROM legacy"

LOG_APPEND_SQL = f"""WITH {_LOG}, {_LEGACY}
SELECT 'log' AS source, {_ROW} FROM log
UNION ALL
SELECT 'legacy', NULL::BIGINT, NULL::BIGINT, window_start, window_end, zone_id, demand_count,
       supply_count, surge_multiplier, is_hotspot FROM legacy"""

# ---------------------------------------------------------------------------
# Reports over the raw stream.

_TIMED = "timed AS (SELECT * FROM events WHERE event_ts IS NOT NULL)"

EVENT_REJECTS_SQL = "WITH " + _DECODE + r"""
SELECT topic, kafka_partition, kafka_offset, broker_time,
       CASE WHEN o IS NULL THEN 'not_an_object'
            WHEN coalesce(json_type(o, '$.event_time'), 'NULL') <> 'VARCHAR' THEN 'no_event_time'
            ELSE 'bad_event_time' END AS reason,
       coalesce(txt, regexp_replace(replace(value::VARCHAR, '\x22', '"'), '\\x[89A-F][0-9A-F]', '�', 'g')) AS payload
FROM events WHERE event_ts IS NULL"""

PARTITION_OFFSETS_SQL = """
SELECT topic, kafka_partition, count(*) AS records, min(kafka_offset) AS min_offset,
       max(kafka_offset) AS max_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing_offsets,
       timezone('UTC', min(broker_time)) AS first_broker_time,
       timezone('UTC', max(broker_time)) AS last_broker_time,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS empty_values
FROM ride_messages GROUP BY topic, kafka_partition"""

DUPLICATE_PAYLOADS_SQL = "WITH " + _DECODE + """,
grouped AS (
  SELECT broker_time::DATE AS arrival_day, zone_id, count(*) AS records,
         count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values
  FROM events GROUP BY ALL),
repeats AS (
  SELECT arrival_day, zone_id, count(*) AS repeated_requests FROM (
    SELECT broker_time::DATE AS arrival_day, zone_id, request_id FROM events
    WHERE request_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL)
SELECT g.arrival_day, g.zone_id, g.records, g.distinct_values::BIGINT AS distinct_values,
       (g.records - g.distinct_values)::BIGINT AS extra_copies,
       coalesce(r.repeated_requests, 0) AS repeated_requests
FROM grouped g LEFT JOIN repeats r
  ON g.arrival_day = r.arrival_day AND g.zone_id IS NOT DISTINCT FROM r.zone_id"""

EVENT_TYPE_MIX_SQL = "WITH " + _DECODE + """,
counts AS (SELECT zone_id, event_type, count(*) AS events FROM events GROUP BY ALL)
SELECT zone_id, event_type, events, events / sum(events) OVER (PARTITION BY zone_id) AS share
FROM counts"""

_PARSE = """
CASE WHEN regexp_full_match(zone_id, 'ZONE-[A-Z][1-9]') THEN ascii(zone_id[6]) - 65 END AS grid_row,
CASE WHEN regexp_full_match(zone_id, 'ZONE-[A-Z][1-9]') THEN zone_id[7]::INTEGER - 1 END AS grid_col"""

ZONE_CODE_PARSE_SQL = "WITH " + _DECODE + f""",
counts AS (SELECT zone_id, count(*) AS events FROM events GROUP BY ALL),
parsed AS (SELECT zone_id, events, {_PARSE} FROM counts)
SELECT zone_id, events, grid_row::INTEGER AS grid_row, grid_col::INTEGER AS grid_col,
       coalesce(grid_row < 5 AND grid_col < 5, false) AS on_grid
FROM parsed"""

ZONE_MISMATCH_SQL = "WITH " + _DECODE + f""",
parsed AS (SELECT *, {_PARSE} FROM events),
named AS (
  SELECT * FROM parsed
  WHERE grid_row < 5 AND grid_col < 5 AND pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL),
located AS (
  SELECT *,
    CASE WHEN pickup_lat >= 40.745 AND pickup_lat < 40.755 THEN 0
         WHEN pickup_lat >= 40.745 + 0.01 AND pickup_lat < 40.755 + 0.01 THEN 1
         WHEN pickup_lat >= 40.745 + 0.02 AND pickup_lat < 40.755 + 0.02 THEN 2
         WHEN pickup_lat >= 40.745 + 0.03 AND pickup_lat < 40.755 + 0.03 THEN 3
         WHEN pickup_lat >= 40.745 + 0.04 AND pickup_lat < 40.755 + 0.04 THEN 4 END AS lr,
    CASE WHEN pickup_lon >= -73.985 AND pickup_lon < -73.975 THEN 0
         WHEN pickup_lon >= -73.985 + 0.01 AND pickup_lon < -73.975 + 0.01 THEN 1
         WHEN pickup_lon >= -73.985 + 0.02 AND pickup_lon < -73.975 + 0.02 THEN 2
         WHEN pickup_lon >= -73.985 + 0.03 AND pickup_lon < -73.975 + 0.03 THEN 3
         WHEN pickup_lon >= -73.985 + 0.04 AND pickup_lon < -73.975 + 0.04 THEN 4 END AS lc
  FROM named
  WHERE NOT (pickup_lat >= 40.745 + 0.01 * grid_row AND pickup_lat < 40.755 + 0.01 * grid_row
             AND pickup_lon >= -73.985 + 0.01 * grid_col AND pickup_lon < -73.975 + 0.01 * grid_col))
SELECT topic, kafka_partition, kafka_offset, zone_id, pickup_lat, pickup_lon,
       CASE WHEN lr IS NOT NULL AND lc IS NOT NULL THEN 'ZONE-' || chr(65 + lr) || (lc + 1)::VARCHAR END
         AS implied_zone
FROM located"""

LATE_EVENT_SHARE_SQL = "WITH " + _DECODE + "," + _TIMED + """,
lagged AS (SELECT *, epoch_us(broker_time) - epoch_us(event_ts) AS lag FROM timed)
SELECT date_trunc('hour', broker_time) AS arrival_hour, zone_id, count(*) AS events,
       count(*) FILTER (WHERE lag > 60000000) AS late_1m,
       count(*) FILTER (WHERE lag > 300000000) AS late_5m,
       count(*) FILTER (WHERE lag < 0) AS ahead,
       (count(*) FILTER (WHERE lag > 60000000)) / count(*) AS late_share
FROM lagged GROUP BY ALL"""

LIFECYCLE_COUNTS_SQL = "WITH " + _DECODE + "," + _TIMED + """
SELECT date_trunc('hour', event_ts) AS hour_start, zone_id,
       count(*) FILTER (WHERE event_type = 'ride_accepted') AS accepted,
       count(*) FILTER (WHERE event_type = 'ride_started') AS started,
       count(*) FILTER (WHERE event_type = 'ride_completed') AS completed
FROM timed WHERE event_type IN ('ride_accepted', 'ride_started', 'ride_completed')
GROUP BY ALL"""

ACTIVE_RIDERS_EXACT_SQL = "WITH " + _DECODE + "," + _TIMED + """
SELECT event_ts::DATE AS day, zone_id,
       count(DISTINCT CASE WHEN event_type = 'ride_request' THEN rider_id END) AS riders,
       count(DISTINCT CASE WHEN event_type = 'driver_available' THEN driver_id END) AS drivers
FROM timed GROUP BY ALL"""

ZONE_SUMMARY_SQL = SURGE_ROWS + """,
traffic AS (
  SELECT zone_id, count(*) AS events,
         count(*) FILTER (WHERE event_type = 'ride_request') AS demand_count,
         count(*) FILTER (WHERE event_type = 'driver_available') AS supply_count
  FROM events WHERE event_ts IS NOT NULL GROUP BY ALL),
windows AS (
  SELECT zone_id, count(*) AS windows, count(*) FILTER (WHERE is_hotspot) AS hotspot_windows,
         count(*) FILTER (WHERE demand_count::DOUBLE / greatest(supply_count, 1) > 5) AS capped_windows,
         max(surge_multiplier) AS max_multiplier, min(window_start) AS first_window,
         max(window_start) AS last_window
  FROM priced_5 GROUP BY ALL)
SELECT t.zone_id, t.events, t.demand_count, t.supply_count, w.windows, w.hotspot_windows,
       w.capped_windows, w.max_multiplier, w.first_window, w.last_window
FROM traffic t JOIN windows w ON t.zone_id IS NOT DISTINCT FROM w.zone_id"""

ZONE_HOUR_PROFILE_SQL = SURGE_ROWS + """
SELECT zone_id, hour(window_start)::INTEGER AS hour_of_day, count(*) AS windows,
       avg(surge_multiplier) AS mean_multiplier, avg(is_hotspot::DOUBLE) AS hotspot_share,
       sum(demand_count)::BIGINT AS demand_count, sum(supply_count)::BIGINT AS supply_count
FROM priced_5 GROUP BY ALL"""

ZONE_HOUR_OF_WEEK_PROFILE_SQL = _WITH_ARCHIVE + """
SELECT zone_id, ((isodow(window_start) - 1) * 24 + hour(window_start))::INTEGER AS hour_of_week, count(*) AS windows,
       avg(surge_multiplier) AS mean_multiplier, avg(is_hotspot::DOUBLE) AS hotspot_share
FROM priced_5 GROUP BY ALL"""

TIER_MINUTES_SQL = SURGE_ROWS + """
SELECT zone_id, window_start::DATE AS day,
       5 * count(*) FILTER (WHERE surge_multiplier <= 1.2) AS normal_minutes,
       5 * count(*) FILTER (WHERE surge_multiplier > 1.2 AND surge_multiplier < 2.0) AS elevated_minutes,
       5 * count(*) FILTER (WHERE surge_multiplier >= 2.0) AS active_minutes,
       5 * count(*) FILTER (WHERE is_hotspot) AS hotspot_minutes
FROM priced_5 GROUP BY ALL"""

HOTSPOT_EPISODES_SQL = SURGE_ROWS + """,
hot AS (
  SELECT *, epoch_us(window_start) // 300000000
            - row_number() OVER (PARTITION BY zone_id ORDER BY window_start) AS run
  FROM priced_5 WHERE is_hotspot)
SELECT zone_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS windows, max(surge_multiplier) AS peak_multiplier,
       sum(demand_count)::BIGINT AS demand_count
FROM hot GROUP BY zone_id, run"""

SURGE_DEDUP_SQL = "WITH " + _DECODE + """,
firsts AS (
  SELECT event_ts, event_type, zone_id FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY broker_time, kafka_partition, kafka_offset) AS rn
    FROM events WHERE request_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT event_ts, event_type, zone_id FROM events WHERE request_id IS NULL),
counts AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS window_start, zone_id,
         count(*) FILTER (WHERE event_type = 'ride_request') AS demand_count,
         count(*) FILTER (WHERE event_type = 'driver_available') AS supply_count
  FROM firsts WHERE event_ts IS NOT NULL GROUP BY ALL),
priced AS (
  SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, zone_id, demand_count,
         supply_count,
         CASE WHEN demand_count > supply_count
              THEN least(greatest(demand_count::DOUBLE / greatest(supply_count, 1), 1.0), 5.0)
              ELSE 1.0 END AS surge_multiplier
  FROM counts)
SELECT *, surge_multiplier > 2.0 AS is_hotspot FROM priced"""

# uniform(seed, purpose, key...) = first 8 hex digits of md5('seed|purpose|key...') / 2^32
_LATE_DRAW = "(('0x' || md5(concat_ws('|', '42', 'late', topic, kafka_partition, kafka_offset))[1:8])::UBIGINT / 4294967296.0)"
_SHIFT_DRAW = "(('0x' || md5(concat_ws('|', '42', 'shift', topic, kafka_partition, kafka_offset))[1:8])::UBIGINT / 4294967296.0)"

INJECT_LATE_SQL = "WITH " + _DECODE + "," + _TIMED + f""",
drawn AS (
  SELECT topic, kafka_partition, kafka_offset, event_ts, {_LATE_DRAW} < 0.10 AS is_late,
         60000000 + floor({_SHIFT_DRAW} * 240000000)::BIGINT AS shift
  FROM timed),
shifted AS (
  SELECT *, CASE WHEN is_late THEN make_timestamp(epoch_us(event_ts) - shift) ELSE event_ts END
            AS shifted_ts
  FROM drawn)
SELECT topic, kafka_partition, kafka_offset, event_ts, is_late, shifted_ts,
       strftime(shifted_ts, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(shifted_ts) % 1000000 <> 0
               THEN '.' || lpad((epoch_us(shifted_ts) % 1000000)::VARCHAR, 6, '0') ELSE '' END
         AS event_time_text
FROM shifted"""

# ---------------------------------------------------------------------------
# The surge stream under an hourly micro-batch plan: batch n drops an event
# whose window ends at or before M(n-2) - 5 minutes, M(k) being the largest
# event time in batches 0..k.

_REPLAY = """
hours AS (
  SELECT date_trunc('hour', broker_time) AS batch_hour, count(*) AS input_rows,
         count(*) FILTER (WHERE event_ts IS NULL) AS rejected_rows, max(event_ts) AS hour_max
  FROM events GROUP BY 1),
batches AS (
  SELECT batch_hour, input_rows, rejected_rows,
         (row_number() OVER (ORDER BY batch_hour) - 1)::BIGINT AS batch_id,
         max(hour_max) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS max_event_time
  FROM hours),
plan AS (
  SELECT *, lag(max_event_time, 2) OVER (ORDER BY batch_id) - INTERVAL 5 MINUTE AS late_watermark
  FROM batches),
tagged AS (
  SELECT e.topic, e.kafka_partition, e.kafka_offset, e.zone_id, e.event_type, e.event_ts,
         p.batch_id, p.late_watermark,
         time_bucket(INTERVAL 5 MINUTE, e.event_ts, TIMESTAMP '1970-01-01') AS window_start,
         time_bucket(INTERVAL 5 MINUTE, e.event_ts, TIMESTAMP '1970-01-01') + INTERVAL 5 MINUTE
           AS window_end
  FROM events e JOIN plan p ON date_trunc('hour', e.broker_time) = p.batch_hour),
flagged AS (
  SELECT *, coalesce(event_ts IS NOT NULL AND late_watermark IS NOT NULL
                     AND window_end <= late_watermark, false) AS dropped
  FROM tagged),
per_batch AS (
  SELECT batch_id, window_start, window_end, zone_id,
         count(*) FILTER (WHERE event_type = 'ride_request') AS d,
         count(*) FILTER (WHERE event_type = 'driver_available') AS s
  FROM flagged WHERE event_ts IS NOT NULL AND NOT dropped GROUP BY ALL),
updates AS (
  SELECT batch_id, window_start, window_end, zone_id,
         sum(d) OVER k::BIGINT AS demand_count, sum(s) OVER k::BIGINT AS supply_count
  FROM per_batch
  WINDOW k AS (PARTITION BY window_start, zone_id ORDER BY batch_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
priced_updates AS (
  SELECT *, CASE WHEN demand_count > supply_count
                 THEN least(greatest(demand_count::DOUBLE / greatest(supply_count, 1), 1.0), 5.0)
                 ELSE 1.0 END AS surge_multiplier
  FROM updates)"""

STREAM_UPDATES_SQL = "WITH " + _DECODE + "," + _REPLAY + """
SELECT batch_id, window_start, window_end, zone_id, demand_count, supply_count, surge_multiplier,
       surge_multiplier > 2.0 AS is_hotspot
FROM priced_updates"""

STREAM_LATE_DROPS_SQL = "WITH " + _DECODE + "," + _REPLAY + """
SELECT topic, kafka_partition, kafka_offset, batch_id, zone_id, event_type, event_ts, window_end,
       late_watermark
FROM flagged WHERE dropped"""

STREAM_DROPPED_COUNTS_SQL = "WITH " + _DECODE + "," + _REPLAY + """,
per AS (
  SELECT batch_id, count(*) FILTER (WHERE dropped) AS dropped_rows,
         count(DISTINCT (window_start, zone_id)) FILTER (WHERE event_ts IS NOT NULL AND NOT dropped)
           AS updated_keys
  FROM flagged GROUP BY batch_id)
SELECT p.batch_id, p.batch_hour, p.input_rows, p.rejected_rows,
       coalesce(x.dropped_rows, 0) AS dropped_rows, coalesce(x.updated_keys, 0) AS updated_keys,
       p.max_event_time, p.late_watermark
FROM plan p LEFT JOIN per x ON p.batch_id = x.batch_id"""

STREAM_HOTSPOT_ALERTS_SQL = "WITH " + _DECODE + "," + _REPLAY + """
SELECT window_start, zone_id, batch_id, demand_count, supply_count, surge_multiplier FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, zone_id ORDER BY batch_id) AS rn
  FROM priced_updates WHERE surge_multiplier > 2.0) WHERE rn = 1"""

# Read as one micro-batch nothing is late: the final state equals the batch result.
SURGE_STREAM_JOB_SQL = SURGE_ROWS + """
SELECT 1::BIGINT AS run_id, 0::BIGINT AS batch_id, window_start, window_end, zone_id,
       demand_count, supply_count, surge_multiplier, is_hotspot
FROM priced_5"""

STREAM_CURRENT_BOARD_SQL = SURGE_ROWS + """
SELECT zone_id, window_start, window_end, demand_count, supply_count, surge_multiplier, is_hotspot
FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY window_start DESC) AS rn
      FROM priced_5) WHERE rn = 1"""

SURGE_BACKFILL_SQL = SURGE_5MIN_SQL

LEGACY_QUARANTINE_SQL = r"""WITH
legacy_text AS (
  SELECT object_name, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t0
  FROM legacy_log_lines),
legacy_clean AS (
  SELECT object_name, line_no, line,
         CASE WHEN starts_with(t0, '[]') THEN regexp_replace(t0[3:], '^\s+|\s+$', '', 'g')
              ELSE t0 END AS t
  FROM legacy_text)
SELECT object_name, line_no, line FROM legacy_clean
WHERE length(t) > 0
  AND NOT coalesce(try(json_valid(t)) AND (json_type(t) = 'OBJECT'
                   OR (json_type(t) = 'ARRAY' AND json_array_length(t) > 0)), false)"""

LOG_DAILY_SUMMARY_SQL = f"""WITH {_LOG}, {_COMPACTED}
SELECT window_start::DATE AS day, zone_id, count(*) AS windows,
       sum(demand_count)::BIGINT AS demand_count, sum(supply_count)::BIGINT AS supply_count,
       count(*) FILTER (WHERE is_hotspot) AS hotspot_windows, max(surge_multiplier) AS max_multiplier,
       max(window_start) AS last_window
FROM compacted GROUP BY ALL"""

# Connected groups of edge-adjacent hotspot cells per window, by recursive reachability.
HOTSPOT_CLUSTERS_SQL = "WITH RECURSIVE " + _DECODE + "," + _windowed(5) + "," + _priced(5) + """,
hot AS (
  SELECT window_start, zone_id, ascii(zone_id[6]) - 65 AS r, zone_id[7]::INTEGER - 1 AS c
  FROM priced_5
  WHERE is_hotspot AND regexp_full_match(zone_id, 'ZONE-[A-Z][1-9]')
    AND ascii(zone_id[6]) - 65 < 5 AND zone_id[7]::INTEGER - 1 < 5),
reach AS (
  SELECT window_start, zone_id AS src, zone_id, r, c FROM hot
  UNION
  SELECT h.window_start, reach.src, h.zone_id, h.r, h.c
  FROM reach JOIN hot h
    ON h.window_start = reach.window_start AND abs(h.r - reach.r) + abs(h.c - reach.c) = 1)
SELECT window_start, src AS zone_id, min(zone_id) AS cluster_id,
       count(DISTINCT zone_id)::INTEGER AS cluster_size
FROM reach GROUP BY window_start, src"""

EVENTS_LANDING_SQL = "WITH " + _DECODE + """
SELECT topic, kafka_partition, kafka_offset, broker_time, request_id, rider_id, driver_id,
       event_type, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon, zone_id, event_time, event_ts
FROM events"""


LOG_RUN_OVERLAP_SQL = f"""WITH {_LOG},
per_run AS (
  SELECT window_start, zone_id, run_id,
         arg_max(demand_count, (batch_id, demand_count, supply_count)) AS d,
         arg_max(supply_count, (batch_id, demand_count, supply_count)) AS s
  FROM log GROUP BY ALL),
keyed AS (
  SELECT window_start, zone_id, count(*) AS runs,
         min(run_id) AS first_run, arg_min(d, run_id) AS first_demand, arg_min(s, run_id) AS first_supply,
         max(run_id) AS last_run, arg_max(d, run_id) AS last_demand, arg_max(s, run_id) AS last_supply
  FROM per_run GROUP BY ALL)
SELECT *, first_demand = last_demand AND first_supply = last_supply AS agree
FROM keyed WHERE runs > 1"""


# A request costs what its zone's newest window that ended by then cost.
RIDE_QUOTES_SQL = SURGE_ROWS + """,
requests AS (
  SELECT *, coalesce(zone_id, '') AS z, zone_id IS NULL AS no_zone
  FROM events WHERE event_type = 'ride_request' AND event_ts IS NOT NULL),
finished AS (SELECT *, coalesce(zone_id, '') AS z, zone_id IS NULL AS no_zone FROM priced_5)
SELECT r.topic, r.kafka_partition, r.kafka_offset, r.request_id, r.rider_id, r.zone_id, r.event_ts,
       f.window_start AS priced_window, coalesce(f.surge_multiplier, 1.0) AS surge_multiplier,
       coalesce(f.is_hotspot, false) AS is_hotspot
FROM requests r ASOF LEFT JOIN finished f
  ON r.z = f.z AND r.no_zone = f.no_zone AND r.event_ts >= f.window_end"""

# Drop-off cells are counted in steps of 0.01 degrees from the grid's corner.
TRIP_FLOWS_SQL = "WITH " + _DECODE + """,
steps AS (
  SELECT event_ts::DATE AS day, zone_id,
         round(dropoff_lat * 1000000) - 40745000 AS up, round(dropoff_lon * 1000000) + 73985000 AS along
  FROM events WHERE event_type = 'ride_request' AND event_ts IS NOT NULL),
flows AS (
  SELECT day, zone_id,
         CASE WHEN up >= 0 AND up < 50000 AND along >= 0 AND along < 50000
              THEN 'ZONE-' || chr(65 + floor(up / 10000)::INTEGER) || (floor(along / 10000)::INTEGER + 1) END
           AS dropoff_zone, count(*) AS requests
  FROM steps GROUP BY ALL)
SELECT *, requests / sum(requests) OVER (PARTITION BY day, zone_id) AS share FROM flows"""

UNUSUAL_DEMAND_SQL = "WITH " + _DECODE + """,
demand AS (
  SELECT date_trunc('hour', event_ts) AS h, zone_id, count(*) AS n
  FROM (SELECT event_ts, event_type, zone_id FROM events
        UNION ALL SELECT timezone('UTC', event_ts), event_type, zone_id FROM ride_archive)
  WHERE event_type = 'ride_request' GROUP BY ALL),
hours AS (
  SELECT h.t AS hour_start, 'ZONE-' || r.r || c.c AS zone_id
  FROM generate_series(TIMESTAMP '2025-03-03', TIMESTAMP '2025-03-09 23:00', INTERVAL 1 HOUR) h(t),
       (SELECT unnest(['A', 'B', 'C', 'D', 'E'])) r(r), generate_series(1, 5) c(c)),
compared AS (
  SELECT hour_start, hours.zone_id,
         coalesce(sum(n) FILTER (WHERE h = hour_start), 0)::BIGINT AS demand_count,
         coalesce(sum(n) FILTER (WHERE h < hour_start), 0) / 4 AS usual_demand
  FROM hours LEFT JOIN demand
    ON demand.zone_id = hours.zone_id
   AND h IN (hour_start, hour_start - INTERVAL 7 DAY, hour_start - INTERVAL 14 DAY,
             hour_start - INTERVAL 21 DAY, hour_start - INTERVAL 28 DAY)
  GROUP BY ALL)
SELECT *, (demand_count - usual_demand) ** 2 > 9 * greatest(usual_demand, 1) AS is_unusual FROM compared"""

SURGE_AUDIT_SQL = SURGE_ROWS + "," + _REPLAY + """,
streamed AS (
  SELECT * FROM priced_updates
  QUALIFY row_number() OVER (PARTITION BY window_start, zone_id ORDER BY batch_id DESC) = 1)
SELECT f.window_start, f.zone_id, f.demand_count - coalesce(s.demand_count, 0) AS lost_demand,
       f.supply_count - coalesce(s.supply_count, 0) AS lost_supply,
       s.surge_multiplier AS streamed_multiplier, f.surge_multiplier AS full_multiplier,
       coalesce(s.surge_multiplier > 2.0, false) <> f.is_hotspot AS hotspot_changed
FROM priced_5 f LEFT JOIN streamed s
  ON s.window_start = f.window_start AND s.zone_id IS NOT DISTINCT FROM f.zone_id
WHERE s.batch_id IS NULL OR s.demand_count <> f.demand_count OR s.supply_count <> f.supply_count"""

LIVE_QUOTES_SQL = SURGE_ROWS + """,
timed AS (
  SELECT *, coalesce(zone_id, '') AS z, zone_id IS NULL AS no_zone,
         time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS w
  FROM events WHERE event_ts IS NOT NULL),
requests AS (SELECT * FROM timed WHERE event_type = 'ride_request'),
earlier AS (
  SELECT r.topic, r.kafka_partition, r.kafka_offset, e.w,
         count(*) FILTER (WHERE e.event_type = 'ride_request') AS d,
         count(*) FILTER (WHERE e.event_type = 'driver_available') AS s
  FROM requests r JOIN timed e
    ON e.z = r.z AND e.no_zone = r.no_zone AND e.broker_time <= r.broker_time AND e.w < r.w
  GROUP BY ALL),
known AS (
  SELECT * FROM earlier
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY w DESC) = 1),
final AS (SELECT *, coalesce(zone_id, '') AS z, zone_id IS NULL AS no_zone FROM priced_5)
SELECT r.topic, r.kafka_partition, r.kafka_offset, r.request_id, r.zone_id, r.event_ts, k.w AS quoted_window,
       CASE WHEN k.d > k.s THEN least(k.d::DOUBLE / greatest(k.s, 1), 5.0) ELSE 1.0 END AS quoted_multiplier,
       f.window_start AS final_window, coalesce(f.surge_multiplier, 1.0) AS final_multiplier
FROM requests r
LEFT JOIN known k USING (topic, kafka_partition, kafka_offset)
ASOF LEFT JOIN final f ON r.z = f.z AND r.no_zone = f.no_zone AND r.event_ts >= f.window_end"""

DRIVER_SHIFTS_SQL = "WITH " + _DECODE + """,
steps AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY driver_id ORDER BY event_ts) > INTERVAL 2 HOUR, true)
    AS begins
  FROM events WHERE driver_id IS NOT NULL AND event_ts IS NOT NULL),
shifts AS (
  SELECT *, sum(begins::INTEGER) OVER (PARTITION BY driver_id ORDER BY event_ts) AS shift FROM steps)
SELECT driver_id, min(event_ts) AS shift_start, max(event_ts) AS shift_end,
       coalesce(list_sort(list(DISTINCT zone_id) FILTER (WHERE zone_id IS NOT NULL)), []) AS zones,
       count(DISTINCT request_id) FILTER (WHERE event_type = 'ride_completed') AS rides
FROM shifts GROUP BY driver_id, shift"""

# Exact counts, which the sketches come close to.
ACTIVE_PEOPLE_SQL = "WITH " + _DECODE + """,
seen AS (
  SELECT DISTINCT date_trunc('hour', event_ts) AS h, zone_id,
         CASE WHEN event_type = 'ride_request' THEN rider_id END AS rider,
         CASE WHEN event_type = 'driver_available' THEN driver_id END AS driver
  FROM events WHERE event_ts IS NOT NULL)
SELECT h + to_hours(later::INTEGER) AS as_of, zone_id, count(DISTINCT rider) AS riders, count(DISTINCT driver) AS drivers
FROM seen, generate_series(1, 24) later(later) GROUP BY ALL"""

LOG_STITCH_SQL = """
WITH revisions AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, window_start, zone_id ORDER BY batch_id DESC, demand_count DESC, supply_count DESC) AS newest
  FROM restart_log),
final AS (SELECT *, count(*) OVER (PARTITION BY window_start, zone_id) AS runs FROM revisions WHERE newest = 1)
SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, zone_id, demand_count,
       supply_count, surge_multiplier, is_hotspot, run_id, runs
FROM final
QUALIFY row_number() OVER (PARTITION BY window_start, zone_id ORDER BY demand_count + supply_count DESC, run_id DESC) = 1"""

SURGE_RESPONSE_SQL = _WITH_ARCHIVE + """,
zones AS (SELECT 'ZONE-' || r || c AS zone_id FROM (SELECT unnest(['A', 'B', 'C', 'D', 'E'])) r(r), generate_series(1, 5) c(c)),
every AS (
  SELECT zones.zone_id, t.t, coalesce(demand_count, 0) AS d, coalesce(supply_count, 0) AS s, coalesce(is_hotspot, false) AS hot
  FROM zones CROSS JOIN generate_series(TIMESTAMP '2025-02-03', TIMESTAMP '2025-03-09 23:55', INTERVAL 5 MINUTE) t(t)
  LEFT JOIN priced_5 p ON p.zone_id = zones.zone_id AND p.window_start = t.t),
marked AS (
  SELECT *, hot AND NOT coalesce(lag(hot) OVER (PARTITION BY zone_id ORDER BY t), false) AS start FROM every),
others AS (
  SELECT a.zone_id, a.t, avg(b.d) AS ud, avg(b.s) AS us
  FROM every a JOIN every b ON a.zone_id = b.zone_id AND a.t <> b.t AND (epoch(a.t)::BIGINT - epoch(b.t)::BIGINT) % 604800 = 0
  GROUP BY ALL),
steps AS (SELECT zone_id, k::INTEGER AS windows_after FROM zones, generate_series(-6, 12) k(k)),
around AS (
  SELECT m.zone_id, k::INTEGER AS windows_after, e.d, e.s, ud, us
  FROM marked m CROSS JOIN generate_series(-6, 12) k(k)
  JOIN every e ON e.zone_id = m.zone_id AND e.t = m.t + to_minutes(5 * k::INTEGER)
  JOIN others o ON o.zone_id = e.zone_id AND o.t = e.t
  WHERE m.start)
SELECT steps.zone_id, steps.windows_after, count(d) AS starts, avg(d) AS mean_demand, avg(s) AS mean_supply,
       avg(ud) AS usual_demand, avg(us) AS usual_supply
FROM steps LEFT JOIN around USING (zone_id, windows_after) GROUP BY ALL"""
