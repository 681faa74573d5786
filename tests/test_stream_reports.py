"""Stream reports against expected-result SQL, brute force and their stated bounds."""

import pytest

from tests.helpers import assert_same_rows, data_dir
from zonepulse.plans import expected_sql as R
from zonepulse.plans import stream_reports as S

CASES = [
    (S.event_rejects, R.EVENT_REJECTS_SQL),
    (S.events_landing, R.EVENTS_LANDING_SQL),
    (S.partition_offsets, R.PARTITION_OFFSETS_SQL),
    (S.duplicate_payloads, R.DUPLICATE_PAYLOADS_SQL),
    (S.event_type_mix, R.EVENT_TYPE_MIX_SQL),
    (S.zone_code_parse, R.ZONE_CODE_PARSE_SQL),
    (S.zone_mismatch, R.ZONE_MISMATCH_SQL),
    (S.late_event_share, R.LATE_EVENT_SHARE_SQL),
    (S.lifecycle_counts, R.LIFECYCLE_COUNTS_SQL),
    (S.active_riders_exact, R.ACTIVE_RIDERS_EXACT_SQL),
    (S.zone_summary, R.ZONE_SUMMARY_SQL),
    (S.zone_hour_profile, R.ZONE_HOUR_PROFILE_SQL),
    (S.zone_hour_of_week_profile, R.ZONE_HOUR_OF_WEEK_PROFILE_SQL),
    (S.tier_minutes, R.TIER_MINUTES_SQL),
    (S.hotspot_episodes, R.HOTSPOT_EPISODES_SQL),
    (S.hotspot_clusters, R.HOTSPOT_CLUSTERS_SQL),
    (S.surge_dedup, R.SURGE_DEDUP_SQL),
    (S.inject_late, R.INJECT_LATE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf, job, sql):
    base = data_dir(sf)
    assert assert_same_rows(job(spark, base), base, sql) > 0
