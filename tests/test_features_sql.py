"""Feature jobs compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from linepulse.plans import locations, recharges, traffic
from tests.conftest import check_against_sql

CASES = [
    (traffic.outgoing_voice, traffic.OUTGOING_VOICE_SQL),
    (traffic.calls_by_network, traffic.CALLS_BY_NETWORK_SQL),
    (traffic.calls_by_destination, traffic.CALLS_BY_DESTINATION_SQL),
    (traffic.top_destinations, traffic.TOP_DESTINATIONS_SQL),
    (traffic.data_usage, traffic.DATA_USAGE_SQL),
    (traffic.network_share_per_subscriber, traffic.NETWORK_SHARE_PER_SUBSCRIBER_SQL),
    (traffic.daily_network_traffic, traffic.DAILY_NETWORK_TRAFFIC_SQL),
    (traffic.late_rows_by_day, traffic.LATE_ROWS_BY_DAY_SQL),
    (traffic.imei_sharing, traffic.IMEI_SHARING_SQL),
    (locations.dominant_location_day, locations.DOMINANT_LOCATION_DAY_SQL),
    (locations.dominant_location_night, locations.DOMINANT_LOCATION_NIGHT_SQL),
    (locations.day_night_area_mismatch, locations.DAY_NIGHT_AREA_MISMATCH_SQL),
    (locations.area_presence_daily, locations.AREA_PRESENCE_DAILY_SQL),
    (recharges.recharge_rfm, recharges.RECHARGE_RFM_SQL),
    (recharges.dominant_market, recharges.DOMINANT_MARKET_SQL),
    (recharges.ranked_markets, recharges.RANKED_MARKETS_SQL),
    (recharges.recharge_summary, recharges.RECHARGE_SUMMARY_SQL),
    (recharges.recharge_daily_average, recharges.RECHARGE_DAILY_AVERAGE_SQL),
    (recharges.recharge_intervals, recharges.RECHARGE_INTERVALS_SQL),
    (recharges.topup_trend, recharges.TOPUP_TREND_SQL),
    (recharges.topup_retention, recharges.TOPUP_RETENTION_SQL),
    (traffic.handset_changes, traffic.HANDSET_CHANGES_SQL),
    (traffic.data_usage_weekly, traffic.DATA_USAGE_WEEKLY_SQL),
    (traffic.approx_distinct_destinations_per_caller, traffic.APPROX_DISTINCT_DESTINATIONS_PER_CALLER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    check_against_sql(job(spark, source), source, sql)
