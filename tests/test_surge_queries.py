"""Surge jobs against their expected-result SQL over the landed tables."""

import pytest

from tests.helpers import assert_same_rows, data_dir
from zonepulse.plans import expected_sql as R
from zonepulse.plans import surge as S

CASES = [
    (S.decoded_messages, R.DECODED_MESSAGES_SQL),
    (S.demand_supply_counts, R.DEMAND_SUPPLY_COUNTS_SQL),
    (S.surge_5min, R.SURGE_5MIN_SQL),
    (S.surge_daily, R.SURGE_DAILY_SQL),
    (S.surge_with_pricing, R.SURGE_CUSTOM_PRICING_SQL),
    (S.demand_supply_ratio, R.DEMAND_SUPPLY_RATIO_SQL),
    (S.surge_tiers, R.SURGE_TIERS_SQL),
    (S.surge_labels, R.SURGE_LABELS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf, job, sql):
    base = data_dir(sf)
    assert assert_same_rows(job(spark, base), base, sql) > 0


def test_backfill_matches_and_rerun_is_idempotent(spark, tmp_path):
    from zonepulse.sources.results_table import read_results
    from zonepulse.sources.tables import ride_messages

    base = data_dir("sf0.01")
    raw = ride_messages(spark, base)
    table, quarantine = str(tmp_path / "results"), str(tmp_path / "quarantine")
    S.backfill_surge(raw, table, quarantine)
    first = read_results(spark, table)
    assert_same_rows(first, base, R.SURGE_5MIN_SQL)
    S.backfill_surge(raw, table, quarantine)
    assert_same_rows(read_results(spark, table), base, R.SURGE_5MIN_SQL)
    assert spark.read.parquet(quarantine).count() > 0
