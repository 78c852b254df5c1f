"""Every query that has reference SQL returns exactly what DuckDB returns
for that SQL over the same tables: on the small scale folder and on the
folder of odd rows (NULLs, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from farelake.plans import accounts, batch, building_blocks, daily_run, full_run, graph, incremental, landing, marts, publication, quality, reports, streams, zone_load
from farelake.operators.drift import COLUMN_DRIFT_SQL
from farelake.streaming.silence import VENDOR_SILENCES_SQL
from tests.conftest import duck_for
from tests.helpers import bag, duck_rows, spark_rows

CASES = {
    "payment_type_mart": (marts.payment_type_mart_query, marts.PAYMENT_TYPE_MART_SQL),
    "rate_code_type_mart": (marts.rate_code_type_mart_query, marts.RATE_CODE_TYPE_MART_SQL),
    "location_frequency_mart": (marts.location_frequency_mart_query, marts.LOCATION_FREQUENCY_MART_SQL),
    "fare_by_distance_mart": (marts.fare_by_distance_mart_query, marts.FARE_BY_DISTANCE_MART_SQL),
    "tip_by_payment_mart": (marts.tip_by_payment_mart_query, marts.TIP_BY_PAYMENT_MART_SQL),
    "clean_row_count": (marts.clean_row_count_query, marts.CLEAN_ROW_COUNT_SQL),
    "mart_reconciliation": (marts.mart_reconciliation_query, marts.MART_RECONCILIATION_SQL),
    "silver": (batch.silver_enrichment_query, batch.SILVER_ROWS_SQL),
    "silver_files": (batch.write_silver_files_query, batch.SILVER_ROWS_SQL),
    "gold_partitions": (batch.gold_marts_refresh_query, batch.GOLD_PARTITION_ROWS_SQL),
    "gold_backfill": (batch.gold_month_backfill_query, batch.BACKFILLED_PARTITION_ROWS_SQL),
    "declared_scan": (batch.scan_declared_schema_query, batch.DECLARED_TRIP_COLUMNS_SQL),
    "zone_load": (zone_load.zone_dimension_load_query, zone_load.STORED_ZONE_TABLE_SQL),
    "zone_upsert": (zone_load.zone_table_upsert_query, zone_load.UPSERTED_ZONE_TABLE_SQL),
    "zone_upsert_declarative": (zone_load.upserted_zone_table_query, zone_load.UPSERTED_ZONE_TABLE_SQL),
    "zone_read": (zone_load.read_zone_table_query, zone_load.STORED_ZONE_TABLE_SQL),
    "zone_create": (zone_load.create_zone_table_query, zone_load.STORED_ZONE_TABLE_SQL),
    "zone_normalize": (zone_load.normalize_missing_tokens_query, zone_load.NORMALIZED_ZONE_ROWS_QUERY_SQL),
    "zone_first_wins": (zone_load.dedupe_zone_first_wins_query, zone_load.FIRST_LINE_PER_DELIVERY_KEY_SQL),
    "zone_inserts": (zone_load.zone_rows_to_insert_query, zone_load.DELIVERY_3_INSERTS_SQL),
    "zone_history": (zone_load.zone_dimension_history_query, zone_load.ZONE_HISTORY_SQL),
    "zone_changes": (zone_load.zone_delivery_changes_query, zone_load.IGNORED_ZONE_CHANGES_SQL),
    "zone_collisions": (zone_load.zone_name_collisions_query, zone_load.ZONE_NAME_COLLISIONS_SQL),
    "monthly_revenue": (reports.monthly_revenue_summary_query, reports.MONTHLY_REVENUE_SUMMARY_SQL),
    "daily_totals": (reports.daily_trip_totals_query, reports.DAILY_TRIP_TOTALS_SQL),
    "hourly_pickups": (reports.hourly_pickups_by_zone_query, reports.HOURLY_PICKUPS_BY_ZONE_SQL),
    "pair_flows": (reports.zone_pair_flows_query, reports.ZONE_PAIR_FLOWS_SQL),
    "top_pairs": (reports.top_zone_pairs_by_month_query, reports.TOP_ZONE_PAIRS_BY_MONTH_SQL),
    "borough_flows": (reports.borough_flow_matrix_query, reports.BOROUGH_FLOW_MATRIX_SQL),
    "airport_trips": (reports.airport_trips_by_rate_code_query, reports.AIRPORT_TRIPS_BY_RATE_CODE_SQL),
    "duration_by_distance": (reports.trip_duration_by_distance_query, reports.TRIP_DURATION_BY_DISTANCE_SQL),
    "tip_rate": (reports.tip_rate_by_pickup_zone_query, reports.TIP_RATE_BY_PICKUP_ZONE_SQL),
    "vendor_share": (reports.vendor_monthly_share_query, reports.VENDOR_MONTHLY_SHARE_SQL),
    "passenger_counts": (reports.passenger_count_distribution_query, reports.PASSENGER_COUNT_DISTRIBUTION_SQL),
    "zone_rank": (reports.zone_pickup_rank_by_month_query, reports.ZONE_PICKUP_RANK_BY_MONTH_SQL),
    "running_revenue": (reports.running_daily_revenue_query, reports.RUNNING_DAILY_REVENUE_SQL),
    "rolling_borough": (reports.rolling_7day_trips_by_borough_query, reports.ROLLING_7DAY_TRIPS_BY_BOROUGH_SQL),
    "zone_mom": (reports.zone_month_over_month_query, reports.ZONE_MONTH_OVER_MONTH_SQL),
    "rate_mismatch": (reports.rate_code_location_mismatch_query, reports.RATE_CODE_LOCATION_MISMATCH_SQL),
    "weekday_hour": (reports.weekday_hour_fare_matrix_query, reports.WEEKDAY_HOUR_FARE_MATRIX_SQL),
    "congestion": (reports.congestion_surcharge_by_borough_query, reports.CONGESTION_SURCHARGE_BY_BOROUGH_SQL),
    "quarantine": (quality.quarantine_bad_trips_query, quality.QUARANTINE_SQL),
    "late_rows": (quality.late_trip_rows_query, quality.LATE_TRIP_ROWS_SQL),
    "quality_report": (quality.trip_quality_report_query, quality.TRIP_QUALITY_REPORT_SQL),
    "duplicates": (quality.duplicate_trip_rows_query, quality.DUPLICATE_TRIP_ROWS_SQL),
    "dedupe_silver": (quality.dedupe_silver_query, quality.DEDUPE_SILVER_SQL),
    "orphans": (quality.orphan_location_ids_query, quality.ORPHAN_LOCATION_IDS_SQL),
    "total_mismatch": (quality.total_amount_mismatch_query, quality.TOTAL_AMOUNT_MISMATCH_SQL),
    "speed": (quality.implausible_speed_trips_query, quality.IMPLAUSIBLE_SPEED_TRIPS_SQL),
    "refunds": (quality.refund_reversal_pairs_query, quality.REFUND_REVERSAL_PAIRS_SQL),
    "arrival_audit": (quality.file_arrival_audit_query, quality.FILE_ARRIVAL_AUDIT_SQL),
    "ledger": (accounts.settled_trip_ledger_query, accounts.SETTLED_TRIP_LEDGER_SQL),
    "under_way": (accounts.trips_under_way_query, accounts.TRIPS_UNDER_WAY_BY_HOUR_SQL),
    "next_pickup": (accounts.next_pickup_after_dropoff_query, accounts.NEXT_PICKUP_AFTER_DROPOFF_SQL),
    "daily_run": (daily_run.daily_gold_run_query, daily_run.DAILY_RUN_REPORT_SQL),
    "landing": (landing.bronze_landing_query, landing.LANDED_ROWS_SQL),
    "incremental_silver": (incremental.silver_incremental_merge_query, batch.SILVER_ROWS_SQL),
    "chain": (full_run.trips_to_gold_run_query, full_run.CHAIN_REPORT_SQL),
    "stream_silver": (streams.stream_bronze_to_silver_query, streams.STREAMED_SILVER_SQL),
    "stream_payments": (streams.stream_monthly_payment_totals_query, streams.STREAMED_PAYMENT_TOTALS_SQL),
    "stream_zone_hours": (streams.stream_zone_activity_windows_query, streams.ZONE_HOUR_COUNTS_SQL),
    "stream_silences": (streams.stream_vendor_silence_query, VENDOR_SILENCES_SQL),
    "fastest_routes": (graph.zone_fastest_routes_query, graph.ZONE_FASTEST_ROUTES_SQL),
    "public_release": (publication.public_trip_release_query, publication.PUBLIC_TRIP_RELEASE_SQL),
    "season_drift": (publication.season_drift_report_query, COLUMN_DRIFT_SQL),
    "stream_dedupe": (streams.stream_dedupe_trips_query, streams.DISTINCT_TRIP_ROWS_SQL),
    "stream_landing": (streams.stream_file_landing_query, streams.STREAMED_LANDED_FILES_SQL),
    "glob_scan": (building_blocks.scan_parquet_glob_query, building_blocks.SILVER_GLOB_SQL),
    "passenger_filter": (building_blocks.filter_not_null_query, building_blocks.FILTER_NOT_NULL_SQL),
    "pickup_zone_join": (building_blocks.join_pickup_zone_query, building_blocks.JOIN_PICKUP_ZONE_SQL),
    "trip_ends": (building_blocks.union_trip_ends_query, building_blocks.UNION_TRIP_ENDS_SQL),
    "order_month_count": (building_blocks.sort_month_count_query, building_blocks.SORT_MONTH_COUNT_SQL),
    "order_month_label": (building_blocks.sort_month_label_query, building_blocks.SORT_MONTH_LABEL_SQL),
    "order_month_avg_tip": (building_blocks.sort_month_avg_tip_query, building_blocks.SORT_MONTH_AVG_TIP_SQL),
    "month_key": (building_blocks.month_bucket_query, building_blocks.MONTH_BUCKET_SQL),
    "payment_labels": (building_blocks.decode_payment_type_query, building_blocks.DECODE_PAYMENT_TYPE_SQL),
    "rate_code_labels": (building_blocks.decode_rate_code_query, building_blocks.DECODE_RATE_CODE_SQL),
    "distance_labels": (building_blocks.distance_bucket_query, building_blocks.DISTANCE_BUCKET_SQL),
}

# The odd-rows folder is checked for the queries whose semantics the odd
# rows stress most: NULL keys, repeats and repeated zone keys.
ODD_CASES = [
    "payment_type_mart", "location_frequency_mart", "fare_by_distance_mart", "tip_by_payment_mart",
    "clean_row_count", "silver", "zone_load", "zone_upsert", "zone_history", "zone_changes",
    "zone_collisions", "monthly_revenue", "top_pairs", "zone_rank", "rolling_borough", "zone_mom",
    "quarantine", "quality_report", "duplicates", "dedupe_silver", "orphans", "refunds", "ledger",
    "arrival_audit", "landing", "chain", "passenger_filter", "payment_labels", "rate_code_labels",
    "distance_labels", "month_key",
]


def _check(spark, folder, name):
    fn, sql = CASES[name]
    df = fn(spark, folder)
    cols, expected = duck_rows(duck_for(folder), sql)
    assert df.columns == cols
    assert bag(spark_rows(df)) == bag(expected)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


# Queries over the odd trips with zones that load, so NULL ids, repeats and
# odd values flow through enrichment, marts and reports.
ODD_TRIP_CASES = [
    name for name in sorted(CASES)
    if not name.startswith(("zone_", "stream_", "gold_", "silver_files", "incremental", "glob"))
]


@pytest.mark.parametrize("name", ODD_TRIP_CASES)
def test_matches_reference_sql_on_odd_trips(spark, odd_trips_dir, name):
    _check(spark, odd_trips_dir, name)
