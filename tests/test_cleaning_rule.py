import pytest
from pyspark.sql import functions as F

from ridelake.model import DEFAULT_SPECS, FHV, Period, SourceSpec
from ridelake.operators import cleaning, quality
from tests.edge_rows import EDGE_ROWS, edge_frame

JANUARY = Period.month("2024-01")
ZONES = ["UTC", "America/New_York", "Asia/Bangkok"]


@pytest.fixture(params=ZONES)
def zone(request, spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("spec", DEFAULT_SPECS, ids=lambda s: s.type)
def test_kept_rows_are_exactly_the_expected_ids(spark, zone, spec):
    df = edge_frame(spark, spec.pickup_col, spec.dropoff_col)
    kept = sorted(r.extra for r in cleaning.clean_trips(df, spec, JANUARY).collect())
    assert kept == [r[0] for r in EDGE_ROWS if r[3]]


@pytest.mark.parametrize("spec", DEFAULT_SPECS, ids=lambda s: s.type)
def test_summary_with_dropoff(spark, zone, spec):
    df = edge_frame(spark, spec.pickup_col, spec.dropoff_col)
    row = quality.cleaning_summary([(spec, df)], JANUARY, "2024-01").collect()[0]
    assert (row.total_rows, row.dropped_rows, row.dropoff_before_pickup, row.summary_rows) == (13, 7, 2, 6)
    assert row.file == f"{spec.type}_tripdata_2024-01.parquet"


def test_summary_without_dropoff(spark, zone):
    spec = SourceSpec("solo", "pickup_datetime")
    df = edge_frame(spark, "pickup_datetime", None)
    row = quality.cleaning_summary([(spec, df)], JANUARY, "2024-01").collect()[0]
    assert (row.total_rows, row.dropped_rows, row.dropoff_before_pickup, row.summary_rows) == (13, 5, None, 8)


def test_kept_pickups_keep_their_wall_clock_value(spark, zone):
    df = edge_frame(spark, FHV.pickup_col, FHV.dropoff_col, ids={3, 4})
    rides = cleaning.unify_trips([(FHV, df)], JANUARY)
    got = sorted(str(r.pickup_datetime) for r in rides.collect())
    assert got == ["2024-01-01 00:00:00", "2024-01-31 23:59:59.999999"]
    assert rides.schema["pickup_datetime"].dataType.simpleString() == "timestamp_ntz"


def test_cleaning_is_idempotent(spark):
    spec = DEFAULT_SPECS[0]
    once = cleaning.clean_trips(edge_frame(spark, spec.pickup_col, spec.dropoff_col), spec, JANUARY)
    twice = cleaning.clean_trips(once, spec, JANUARY)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_drop_reasons_follow_the_order(spark):
    spec = DEFAULT_SPECS[3]
    df = edge_frame(spark, spec.pickup_col, spec.dropoff_col)
    rows = quality.rejected_rows([(spec, df)], JANUARY).collect()
    by_reason = {}
    for r in rows:
        by_reason[r.reason] = by_reason.get(r.reason, 0) + 1
    # 10 and 12 null pickup; 11 null dropoff; 5, 6 and 9 outside; 8 inverted
    assert by_reason == {"null_pickup": 2, "null_dropoff": 1, "outside_month": 3, "dropoff_before_pickup": 1}


def test_text_timestamps_parse_or_drop(spark):
    # made-up text values for the test: one valid, three that must become null
    texts = ["2024-01-05 10:00:00", "junk", "", "2024-02-30 00:00:00"]
    df = spark.createDataFrame([(t, "2024-01-05 10:30:00") for t in texts], "p string, d string")
    spec = SourceSpec("text", "p", "d")
    kept = cleaning.clean_trips(df, spec, JANUARY).collect()
    assert [r.p for r in kept] == ["2024-01-05 10:00:00"]
    rides = cleaning.unify_trips([(spec, df)], JANUARY)
    assert [str(r.pickup_datetime) for r in rides.collect()] == ["2024-01-05 10:00:00"]


def test_year_end_window():
    december = Period.month("2024-12")
    assert (december.start_text, december.end_text) == ("2024-12-01 00:00:00", "2025-01-01 00:00:00")
    assert Period.months("2024-01", "2024-03").end_text == "2024-04-01 00:00:00"
    assert december.label == "Dec 2024" and december.compact_label == "Dec2024"


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(cleaning.MissingColumns, match="tpep_pickup_datetime"):
        cleaning.clean_trips(df, DEFAULT_SPECS[0], JANUARY)


def test_dropoff_matches_without_regard_to_case(spark):
    df = edge_frame(spark, "pickup_datetime", "dropoff_datetime")
    kept = cleaning.clean_trips(df, FHV, JANUARY)  # FHV spells dropOff_datetime
    assert kept.count() == 6


def test_per_row_month_window_matches_fixed_window(spark, zone):
    spec = DEFAULT_SPECS[1]
    df = edge_frame(spark, spec.pickup_col, spec.dropoff_col).withColumn("file_month", F.lit("2024-01"))
    by_month = cleaning.unify_trips_by_month([(spec, df)])
    fixed = cleaning.unify_trips([(spec, df.drop("file_month"))], JANUARY)
    assert sorted(r.pickup_datetime for r in by_month.collect()) == sorted(r.pickup_datetime for r in fixed.collect())
    assert {r.year_month for r in by_month.collect()} == {"2024-01"}


def test_validation_reports_types_and_fails_on_missing_columns(spark):
    good = edge_frame(spark, "pickup_datetime", "DROPOFF_DATETIME")  # any case matches
    text = spark.createDataFrame([("2024-01-05 10:00:00", "2024-01-05 10:30:00")], "lpep_pickup_datetime string, lpep_dropoff_datetime string")
    numeric = spark.createDataFrame([(1, 2)], "tpep_pickup_datetime int, tpep_dropoff_datetime int")
    from ridelake.model import FHVHV, GREEN, YELLOW

    sources = [(FHV, good), (GREEN, text), (YELLOW, numeric)]
    rows = {(r.type, r.role): (r.expected_column, r.present, r.data_type, r.ok) for r in cleaning.validate_sources(spark, sources, types_too=False).collect()}
    assert len(rows) == 6
    assert rows[("fhv", "dropoff")] == ("dropOff_datetime", True, "timestamp_ntz", True)
    assert rows[("green", "pickup")] == ("lpep_pickup_datetime", True, "string", True)
    assert rows[("yellow", "pickup")] == ("tpep_pickup_datetime", True, "int", False)
    with pytest.raises(cleaning.MissingColumns) as failure:
        cleaning.validate_sources(spark, sources)
    assert "yellow" in str(failure.value) and "green" not in str(failure.value)

    lacking = spark.createDataFrame([(1,)], "hvfhs_license_num int").withColumn("pickup_datetime", F.lit(None).cast("timestamp"))
    with pytest.raises(cleaning.MissingColumns) as failure:
        cleaning.validate_sources(spark, [*sources, (FHVHV, lacking)], types_too=False)
    assert "fhvhv (dropoff column dropoff_datetime: missing)" in str(failure.value) and "yellow" not in str(failure.value)
