"""The Spark cleaning rule against a direct Python statement of it, on generated rows."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.model import FHVHV, Period
from ridelake.operators import quality

START, END = datetime(2024, 1, 1), datetime(2024, 2, 1)
# instants near the edges of the month, plus anywhere in a wider span
NEAR_EDGES = st.sampled_from([START, END, START - timedelta(microseconds=1), END - timedelta(microseconds=1)])
ANYWHERE = st.datetimes(min_value=datetime(2023, 11, 1), max_value=datetime(2024, 3, 31))
INSTANT = st.one_of(NEAR_EDGES, ANYWHERE, st.none())
ROW = st.tuples(INSTANT, st.one_of(INSTANT, st.integers(-3, 3).map(lambda s: timedelta(seconds=s))))


def _rows(raw):
    """Dropoffs given as offsets are taken relative to the pickup, to reach ties and near-ties."""
    rows = []
    for pickup, drop in raw:
        if isinstance(drop, timedelta):
            drop = None if pickup is None else pickup + drop
        rows.append((pickup, drop))
    return rows


def _expected(rows):
    kept = sum(1 for p, d in rows if p is not None and d is not None and START <= p < END and d >= p)
    inverted = sum(1 for p, d in rows if p is not None and d is not None and d < p)
    return len(rows), len(rows) - kept, inverted, kept


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=40))
def test_summary_matches_the_rule(spark, raw):
    rows = _rows(raw)
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz").select(
        F.col("p").alias(FHVHV.pickup_col), F.col("d").alias(FHVHV.dropoff_col)
    )
    row = quality.cleaning_summary([(FHVHV, df)], Period.month("2024-01"), "2024-01").collect()[0]
    assert (row.total_rows, row.dropped_rows, row.dropoff_before_pickup, row.summary_rows) == _expected(rows)


MONTHS = {"2023-12": (datetime(2023, 12, 1), datetime(2024, 1, 1)), "2024-01": (START, END), "2024-02": (END, datetime(2024, 3, 1))}


def _expected_by_month(rows):
    out = {}
    for month, p, d in rows:
        start, end = MONTHS[month]
        total, dropped, inverted, kept = out.get(month, (0, 0, 0, 0))
        keep = p is not None and d is not None and start <= p < end and d >= p
        inv = p is not None and d is not None and d < p
        out[month] = (total + 1, dropped + (not keep), inverted + inv, kept + keep)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(sorted(MONTHS)), ROW), max_size=40))
def test_all_month_summary_matches_the_rule(spark, raw):
    rows = [(month, *pair) for month, pair in zip((m for m, _ in raw), _rows([r for _, r in raw]))]
    df = spark.createDataFrame(rows, "file_month string, p timestamp_ntz, d timestamp_ntz").select(
        "file_month", F.col("p").alias(FHVHV.pickup_col), F.col("d").alias(FHVHV.dropoff_col)
    )
    got = {
        r.year_month: (r.total_rows, r.dropped_rows, r.dropoff_before_pickup, r.summary_rows)
        for r in quality.cleaning_summary_by_month([(FHVHV, df)]).collect()
    }
    assert got == _expected_by_month(rows)


def _expected_reasons(rows):
    out = {}
    for month, p, d in rows:
        start, end = MONTHS[month]
        if p is None:
            reason = "null_pickup"
        elif d is None:
            reason = "null_dropoff"
        elif not start <= p < end:
            reason = "outside_month"
        elif d < p:
            reason = "dropoff_before_pickup"
        else:
            continue
        out[(month, reason)] = out.get((month, reason), 0) + 1
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(sorted(MONTHS)), ROW), max_size=40))
def test_drop_reasons_match_the_rule(spark, raw):
    rows = [(month, *pair) for month, pair in zip((m for m, _ in raw), _rows([r for _, r in raw]))]
    df = spark.createDataFrame(rows, "file_month string, p timestamp_ntz, d timestamp_ntz").select(
        "file_month", F.col("p").alias(FHVHV.pickup_col), F.col("d").alias(FHVHV.dropoff_col)
    )
    got = {(r.year_month, r.reason): r.rows for r in quality.drop_reasons_by_month([(FHVHV, df)]).collect()}
    assert got == _expected_reasons(rows)
