"""Every query with expected-rows SQL returns exactly the SQL's rows."""

import pytest

from ridelake.plans import history_queries as hq
from ridelake.plans import lake_queries as lq
from ridelake.plans import month_queries as mq
from tests.sql_check import assert_matches

REPORTS = [
    (mq.unify_trips, mq.UNIFY_TRIPS_SQL),
    (mq.cleaning_summary, mq.CLEANING_SUMMARY_SQL),
    (mq.rides_by_type, mq.RIDES_BY_TYPE_SQL),
    (mq.top_type_report, mq.TOP_TYPE_REPORT_SQL),
    (mq.ride_kpis, mq.RIDE_KPIS_SQL),
    (mq.label_report, mq.LABEL_REPORT_SQL),
    (mq.type_share, mq.TYPE_SHARE_SQL),
    (mq.daily_rides_by_type, mq.DAILY_RIDES_BY_TYPE_SQL),
    (mq.hourly_rides_by_type, mq.HOURLY_RIDES_BY_TYPE_SQL),
    (mq.rides_by_type_quarter, mq.RIDES_BY_TYPE_QUARTER_SQL),
    (mq.preview_head_rides, mq.PREVIEW_HEAD_RIDES_SQL),
    (mq.preview_tail, mq.PREVIEW_TAIL_SQL),
    (mq.preview_sources, mq.PREVIEW_SOURCES_SQL),
    (mq.clean_yellow_trips, mq.CLEAN_YELLOW_TRIPS_SQL),
    (mq.clean_green_trips, mq.CLEAN_GREEN_TRIPS_SQL),
    (mq.clean_fhv_trips, mq.CLEAN_FHV_TRIPS_SQL),
    (mq.clean_fhvhv_trips, mq.CLEAN_FHVHV_TRIPS_SQL),
    (mq.scan_months, mq.SCAN_MONTHS_SQL),
    (hq.cleaning_summary_all_months, hq.CLEANING_SUMMARY_ALL_MONTHS_SQL),
    (hq.rides_by_type_by_month, hq.RIDES_BY_TYPE_BY_MONTH_SQL),
    (hq.top_type_by_month, hq.TOP_TYPE_BY_MONTH_SQL),
    (hq.kpis_by_month, hq.KPIS_BY_MONTH_SQL),
    (hq.monthly_ride_trend, hq.MONTHLY_RIDE_TREND_SQL),
    (hq.drop_reasons, hq.DROP_REASONS_SQL),
    (hq.stray_month_rows, hq.STRAY_MONTH_ROWS_SQL),
    (hq.duplicate_rows_audit, hq.DUPLICATE_ROWS_AUDIT_SQL),
    (hq.null_profile, hq.NULL_PROFILE_SQL),
    (hq.schema_drift_report, hq.SCHEMA_DRIFT_REPORT_SQL),
    (hq.zone_travel_times, hq.ZONE_TRAVEL_TIMES_SQL),
    (hq.daily_peak_rides, hq.DAILY_PEAK_RIDES_SQL),
    (hq.last_dropoff_in_zone, hq.LAST_DROPOFF_IN_ZONE_SQL),
    (hq.competing_rides, hq.COMPETING_RIDES_SQL),
    (hq.base_active_stretches, hq.BASE_ACTIVE_STRETCHES_SQL),
    (hq.rides_drilldown, hq.RIDES_DRILLDOWN_SQL),
    (lq.profile_schemas, lq.PROFILE_SCHEMAS_SQL),
    (lq.validate_sources, lq.VALIDATE_SOURCES_SQL),
]


@pytest.mark.parametrize("query,sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
def test_report_matches_sql(spark, tables_medium, query, sql):
    assert_matches(query(spark, tables_medium), tables_medium, sql)


@pytest.mark.parametrize("query,sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, tables_odd, query, sql):
    assert_matches(query(spark, tables_odd), tables_odd, sql)


def test_laws_hold(spark, tables_medium):
    summary = {r.type: r for r in mq.cleaning_summary(spark, tables_medium).collect()}
    rides = {r.type: r.rides for r in mq.rides_by_type(spark, tables_medium).collect()}
    for type_, row in summary.items():
        assert row.total_rows == row.dropped_rows + row.summary_rows
        assert row.dropoff_before_pickup <= row.dropped_rows
        assert rides.get(type_, 0) == row.summary_rows
    assert sum(rides.values()) == mq.unify_trips(spark, tables_medium).count()
    reasons = {}
    for r in hq.drop_reasons(spark, tables_medium).collect():
        reasons[(r.type, r.year_month)] = reasons.get((r.type, r.year_month), 0) + r.rows
    for r in hq.cleaning_summary_all_months(spark, tables_medium).collect():
        assert reasons.get((r.type, r.year_month), 0) == r.dropped_rows
    assert abs(sum(r.share for r in mq.type_share(spark, tables_medium).collect()) - 1.0) < 1e-9
    for per_slot in (mq.daily_rides_by_type, mq.hourly_rides_by_type):
        sums = {}
        for r in per_slot(spark, tables_medium).collect():
            sums[r.type] = sums.get(r.type, 0) + r.rides
        assert sums == rides


def test_profiles(spark, tables_small):
    schemas = lq.profile_schemas(spark, tables_small).collect()
    fhv = [(r.position, r.column_name, r.data_type) for r in schemas if r.file == "fhv_tripdata_2024-01.parquet"]
    assert fhv[:3] == [(1, "dispatching_base_num", "string"), (2, "pickup_datetime", "timestamp_ntz"), (3, "dropOff_datetime", "timestamp_ntz")]
    assert all(r.column_name != "file_month" for r in schemas)
    checks = lq.validate_sources(spark, tables_small).collect()
    assert len(checks) == 8 and all(r.ok and r.present for r in checks)
    drift = {r.column_key: r for r in hq.schema_drift_report(spark, tables_small).collect()}
    assert drift["dropoff_datetime"].spellings == ["dropOff_datetime", "dropoff_datetime"]
    assert drift["payment_type"].data_types == ["bigint", "double"]
    nulls = {(r.type, r.column_name): r for r in hq.null_profile(spark, tables_small).collect()}
    assert nulls[("fhv", "dispatching_base_num")].null_rows == 0
    sizes = lq.profile_file_sizes(spark, tables_small).collect()
    assert {r.file.split("/")[2] for r in sizes} == {"yellow", "green", "fhv", "fhvhv"}
    assert all(r.size_mb == round(r.size_bytes / 1048576, 2) for r in sizes)
    inventory = lq.lake_inventory(spark, tables_small).collect()
    assert len(inventory) == 24 and all(r.files >= 1 for r in inventory)


def test_lake_laws(spark, tables_small):
    assert lq.rides_by_type_sql(spark, tables_small).collect() == mq.rides_by_type(spark, tables_small).collect()
    kept = {r.type: r["count"] for r in mq.unify_trips(spark, tables_small).groupBy("type").count().collect()}
    quarantined = {
        r.type: r["count"] for r in lq.quarantine_rejected_trips(spark, tables_small).groupBy("type").count().collect()
    }
    totals = {r.type: r.total_rows for r in mq.cleaning_summary(spark, tables_small).collect()}
    assert {t: kept.get(t, 0) + quarantined.get(t, 0) for t in totals} == totals
    backfilled = {
        (r.year_month, r.type): r["count"]
        for r in lq.backfill_months(spark, tables_small).groupBy("year_month", "type").count().collect()
    }
    summary = {(r.year_month, r.type): r.summary_rows for r in hq.cleaning_summary_all_months(spark, tables_small).collect()}
    assert backfilled == {k: v for k, v in summary.items() if v > 0}
