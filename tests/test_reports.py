import pytest
from pyspark.sql import functions as F

from ridelake.model import DEFAULT_SPECS, FHV, GREEN, YELLOW, Period
from ridelake.operators import cleaning, quality, reports
from tests.edge_rows import edge_frame

JANUARY = Period.month("2024-01")


def _rides(spark, counts):
    rows = [("2024-01-10 10:00:00", t) for t, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "p string, type string").select(
        F.col("p").cast("timestamp_ntz").alias("pickup_datetime"), "type"
    )


def test_tie_goes_to_smallest_type(spark):
    counts = reports.rides_by_type(_rides(spark, {"yellow": 3, "green": 3, "fhv": 1}))
    assert [tuple(r) for r in counts.collect()] == [("green", 3), ("yellow", 3), ("fhv", 1)]
    assert [tuple(r) for r in reports.top_type(counts).collect()] == [("green", 3)]
    assert [tuple(r) for r in reports.ride_kpis(counts).collect()] == [(7, "green")]
    report = reports.top_type_report(counts, "Jan 2024").collect()
    assert report[0].headline == "Top taxi type (Jan 2024): 'green' --- 3 rides"


def test_headline_uses_thousands_separators(spark):
    counts = spark.createDataFrame([("fhvhv", 94147)], "type string, rides bigint")
    row = reports.top_type_report(counts, "Jan 2024").collect()[0]
    assert row.headline == "Top taxi type (Jan 2024): 'fhvhv' --- 94,147 rides"


def test_nothing_survives(spark):
    spec = DEFAULT_SPECS[0]
    df = edge_frame(spark, spec.pickup_col, spec.dropoff_col, ids={5, 6, 12})
    rides = cleaning.unify_trips([(spec, df)], JANUARY)
    counts = reports.rides_by_type(rides)
    assert counts.count() == 0
    assert reports.top_type(counts).count() == 0
    assert reports.top_type_report(counts, "Jan 2024").count() == 0
    assert [tuple(r) for r in reports.ride_kpis(counts).collect()] == [(0, None)]
    assert reports.type_share(counts).count() == 0


def test_empty_source_reports_zeros(spark):
    empty = edge_frame(spark, GREEN.pickup_col, GREEN.dropoff_col).limit(0)
    summary = quality.cleaning_summary([(GREEN, empty)], JANUARY, "2024-01").collect()
    assert [(r.type, r.total_rows, r.dropped_rows, r.dropoff_before_pickup, r.summary_rows) for r in summary] == [
        ("green", 0, 0, 0, 0)
    ]
    assert reports.rides_by_type(cleaning.unify_trips([(GREEN, empty)], JANUARY)).count() == 0


def test_label_report_and_share(spark):
    counts = reports.rides_by_type(_rides(spark, {"yellow": 1, "fhvhv": 3}))
    assert reports.label_report(counts).columns == ["Taxi Type", "Rides"]
    shares = {r.type: r.share for r in reports.type_share(counts).collect()}
    assert shares == {"fhvhv": 0.75, "yellow": 0.25}


def test_rides_without_type_fail_by_name(spark):
    rides = _rides(spark, {"yellow": 1}).drop("type")
    with pytest.raises(cleaning.MissingColumns, match="type"):
        reports.rides_by_type(rides)


def test_trend_only_counts_the_calendar_month_before(spark):
    kept = spark.createDataFrame(
        [("2024-01", "fhv", 10), ("2024-02", "fhv", 0), ("2024-03", "fhv", 15), ("2024-04", "fhv", 30)],
        "year_month string, type string, rides bigint",
    )
    rows = {r.year_month: (r.prev_rides, r.change, r.pct_change) for r in reports.monthly_trend(kept).collect()}
    assert rows == {"2024-01": (None, None, None), "2024-03": (None, None, None), "2024-04": (15, 15, 1.0)}


def test_kpis_by_month_keeps_months_without_rides(spark):
    kept = spark.createDataFrame(
        [("2024-01", "fhv", 0), ("2024-01", "green", 0), ("2024-02", "fhv", 2), ("2024-02", "green", 2)],
        "year_month string, type string, rides bigint",
    )
    rows = {r.year_month: (r.total_rides, r.top_type) for r in reports.kpis_by_month(kept).collect()}
    assert rows == {"2024-01": (0, None), "2024-02": (4, "fhv")}


def test_previews_are_numbered_and_ordered(spark):
    rides = _rides(spark, {"yellow": 2}).unionByName(
        spark.createDataFrame([("2024-01-01 00:00:00", "fhv"), ("2024-01-31 00:00:00", "green")], "p string, type string")
        .select(F.col("p").cast("timestamp_ntz").alias("pickup_datetime"), "type")
    )
    from ridelake.operators import previews

    head = [(r.row_number, str(r.pickup_datetime), r.type) for r in previews.preview_head(rides, ["pickup_datetime", "type"], 2).collect()]
    assert head == [(1, "2024-01-01 00:00:00", "fhv"), (2, "2024-01-10 10:00:00", "yellow")]
    tail = [(r.row_number, r.type) for r in previews.preview_tail(rides, ["pickup_datetime", "type"], 2).orderBy("row_number").collect()]
    assert tail == [(1, "yellow"), (2, "green")]


def test_preview_sources_puts_nulls_last(spark):
    from ridelake.operators import previews

    df = edge_frame(spark, YELLOW.pickup_col, YELLOW.dropoff_col)
    rows = previews.preview_sources([(YELLOW, df)], n=20).orderBy("row_number").collect()
    assert len(rows) == 13
    assert rows[-1].pickup_datetime is None and rows[-1].dropoff_datetime is None
    assert str(rows[0].pickup_datetime) == "2023-12-20 12:00:00"


def test_null_profile_counts_nulls_only(spark):
    # made-up rows: blank text and NaN are values, not nulls
    df = spark.createDataFrame([("", float("nan")), (None, None), (" ", 1.0)], "s string, x double")
    rows = {r.column_name: (r.rows, r.null_rows, r.null_share) for r in quality.null_profile([(FHV, df)]).collect()}
    assert rows == {"s": (3, 1, 1 / 3), "x": (3, 1, 1 / 3)}


def test_duplicate_audit_treats_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [("2024-01", None, "a"), ("2024-01", None, "a"), ("2024-01", None, "A"), ("2024-01", 1, "a ")],
        "file_month string, n int, s string",
    )
    row = quality.duplicate_rows_audit([(FHV, df)]).collect()[0]
    assert (row.total_rows, row.distinct_rows, row.duplicate_rows) == (4, 3, 1)


def test_duplicate_audit_tells_rows_apart_as_grouping_by_all_columns_does(spark):
    text = ["", "a", None, "\0"]
    number = [0.0, -0.0, float("nan"), None, 1e-300]
    rows = [("2024-01", s, t, x, ids) for s in text for t in text for x in number for ids in ([], [None], [1], None)]
    df = spark.createDataFrame(rows + rows[::3], "file_month string, s string, `t.t` string, x double, ids array<int>")
    row = quality.duplicate_rows_audit([(FHV, df)]).collect()[0]
    assert (row.total_rows, row.distinct_rows) == (df.count(), df.distinct().count())
    assert row.distinct_rows == 4 * 4 * 4 * 4  # the two zeros are equal


def test_dashboard_query_on_a_missing_table_states_why(spark):
    with pytest.raises(reports.QueryFailed, match="TABLE_OR_VIEW_NOT_FOUND"):
        reports.rides_by_type_sql(spark, "no_such_db.processed_all_rides")


def test_unordered_preview_takes_any_n_rows(spark):
    from ridelake.operators import previews

    rides = _rides(spark, {"yellow": 4, "green": 3})
    rows = previews.preview_head(rides, n=5).collect()
    assert [r.row_number for r in rows] == [1, 2, 3, 4, 5] and rows[0].__fields__ == ["row_number", "pickup_datetime", "type"]


def test_top_type_by_month_breaks_ties_by_name(spark):
    kept = spark.createDataFrame(
        [("2024-01", "yellow", 5), ("2024-01", "green", 5), ("2024-01", "fhv", 1), ("2024-02", "fhv", 0)],
        "year_month string, type string, rides bigint",
    )
    rows = {r.year_month: (r.type, r.rides) for r in reports.top_type_by_month(kept).collect()}
    assert rows == {"2024-01": ("green", 5)}
    ranked = [tuple(r) for r in reports.rides_by_type_by_month(kept).collect()]
    assert ranked == [("2024-01", "green", 5), ("2024-01", "yellow", 5), ("2024-01", "fhv", 1)]
