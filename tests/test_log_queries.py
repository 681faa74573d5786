"""Update-log jobs against their expected-result SQL."""

import pytest

from tests.helpers import assert_same_rows, data_dir
from zonepulse.plans import log_queries as Q
from zonepulse.plans import expected_sql as R

CASES = [
    (Q.log_read, R.LOG_READ_SQL),
    (Q.log_compacted, R.LOG_COMPACTED_SQL),
    (Q.board_last, R.BOARD_LAST_SQL),
    (Q.board_lowest, R.BOARD_LOWEST_SQL),
    (Q.board_peak, R.BOARD_PEAK_SQL),
    (Q.board_positions, R.BOARD_POSITIONS_SQL),
    (Q.board_current, R.BOARD_CURRENT_SQL),
    (Q.board_top_k, R.BOARD_TOP_K_SQL),
    (Q.dashboard_board, R.DASHBOARD_BOARD_SQL),
    (Q.history_by_zone, R.HISTORY_BY_ZONE_SQL),
    (Q.history_by_surge, R.HISTORY_BY_SURGE_SQL),
    (Q.zones_present, R.ZONES_PRESENT_SQL),
    (Q.board_changes, R.BOARD_CHANGES_SQL),
    (Q.hotspot_transitions, R.HOTSPOT_TRANSITIONS_SQL),
    (Q.log_hourly_rollup, R.LOG_HOURLY_ROLLUP_SQL),
    (Q.log_revision_counts, R.LOG_REVISION_COUNTS_SQL),
    (Q.log_daily_summary, R.LOG_DAILY_SUMMARY_SQL),
    (Q.log_run_overlap, R.LOG_RUN_OVERLAP_SQL),
    (Q.log_replayed_batches, R.LOG_REPLAYED_BATCHES_SQL),
    (Q.log_retention, R.LOG_RETENTION_SQL),
    (Q.log_stitch, R.LOG_STITCH_SQL),
    (Q.log_truncate, R.LOG_TRUNCATE_SQL),
    (Q.stream_log_sink, R.STREAM_LOG_SINK_SQL),
    (Q.legacy_rows, R.LOG_LEGACY_READ_SQL),
    (Q.log_append, R.LOG_APPEND_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf, job, sql):
    base = data_dir(sf)
    n = assert_same_rows(job(spark, base), base, sql)
    assert n > 0 or job in (Q.log_truncate, Q.log_retention, Q.log_run_overlap)
