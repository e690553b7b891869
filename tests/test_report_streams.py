"""Streams over reported rides: closed hours, late rides, silences and distinct rides, with a stop
between any two arrivals. All rides are made up for the tests."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from ridelake.model import GREEN
from ridelake.streaming import distinct, reports

HOUR = timedelta(hours=1)
START = datetime(2024, 3, 9, 20)  # clocks change in New York in the night


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(request, spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def made_up_rides(seed, n=60):
    rng = random.Random(seed)
    rides = []
    for _ in range(n):
        pickup = START + timedelta(hours=rng.choice([0, 1, 2, 9, 10, 16, 17]), minutes=rng.choice([0, 0, 30, 59]))
        rides.append((rng.choice("ab"), pickup, pickup + timedelta(minutes=rng.choice([0, 5, 60, 90, 150]))))
    return [*rides, ("b", START + timedelta(hours=11), START + timedelta(hours=11))]


def arrive(spark, folder, rides, by, run, stops=(2, 9.5, 16)):
    """Write the rides in order of a column, and run the streams after each of several parts."""
    bounds = [START - HOUR, *(START + timedelta(hours=h) for h in stops), START + timedelta(days=9)]
    for since, until in zip(bounds, bounds[1:]):
        part = [r for r in rides if since <= r[by] < until]
        spark.createDataFrame(part, reports.REPORT_SCHEMA).write.mode("append").parquet(f"{folder}/reports")
        run()


def test_hours_are_published_once(spark, scratch, zone):
    rides, published = made_up_rides(1), []

    def run():
        for start, name in ((reports.start_hourly_rides_stream, "hours"), (reports.start_late_rides_stream, "late")):
            start(spark, f"{scratch}/reports", f"{scratch}/{name}", f"{scratch}/_{name}").awaitTermination()
        rows = spark.read.schema(reports.COUNT_SCHEMA).parquet(f"{scratch}/hours").where("type IS NOT NULL").collect()
        published.append({(r.pickup_hour, r.type): r.rides for r in rows})
        assert len(published[-1]) == len(rows)

    arrive(spark, scratch, rides, 2, run)
    reports.mark_time(spark, f"{scratch}/reports", START + timedelta(days=10))
    run()
    run()  # nothing new: nothing changes
    for before, after in zip(published, published[1:]):
        assert before.items() <= after.items()
    assert len(published[0]) < len(published[2]) < len(published[-1])
    want = defaultdict(lambda: [0, 0])
    for type_, pickup, dropoff in rides:
        hour = pickup.replace(minute=0)
        want[hour, type_][dropoff >= hour + 2 * HOUR] += 1
    got = reports.read_hourly_rides(spark, f"{scratch}/hours", f"{scratch}/late").collect()
    assert {(r.pickup_hour, r.type): [r.rides, r.late_rides] for r in got} == dict(want)


def test_one_alert_per_silence(spark, scratch, zone):
    rides, alerts = made_up_rides(2), []

    def run():
        reports.start_silence_stream(spark, f"{scratch}/reports", f"{scratch}/alerts", f"{scratch}/_alerts").awaitTermination()
        alerts.append(Counter(map(tuple, reports.read_alerts(spark, f"{scratch}/alerts").collect())))

    arrive(spark, scratch, rides, 1, run)
    latest = max(r[1] for r in rides)
    reports.mark_time(spark, f"{scratch}/reports", latest + 6 * HOUR - timedelta(milliseconds=1))
    run()
    assert all(since != latest for _, since, _ in alerts[-1])  # not yet due
    reports.mark_time(spark, f"{scratch}/reports", latest + 6 * HOUR)
    run()
    run()
    want = Counter()
    for type_ in "ab":
        times = sorted({r[1] for r in rides if r[0] == type_})
        for before, after in zip(times, [*times[1:], latest + 6 * HOUR]):
            if after - before >= 6 * HOUR:
                want[type_, before, before + 6 * HOUR] += 1
    assert alerts[-1] == want and len(want) > 3
    assert all(before <= after for before, after in zip(alerts, alerts[1:]))


def test_repeated_rides_are_stored_once(spark, scratch):
    schema = "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, flag string, fare double"

    def ride(month, day, flag=None, fare=None):
        return datetime(2024, month, day), datetime(2024, month, day, 1), flag, fare

    def deliver(name, month, rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/{name}/{GREEN.file_name(f'2024-{month:02}')}")
        query = distinct.start_distinct_rides_stream(spark, f"{scratch}/in", GREEN, f"{scratch}/rides", f"{scratch}/_rides")
        query.awaitTermination()
        stored = distinct.read_distinct_rides(spark, f"{scratch}/rides", [GREEN]).collect()
        return Counter((r.year_month, r.pickup_datetime.day) for r in stored), query.lastProgress

    january = [ride(1, 1), ride(1, 1), ride(1, 1, "N"), ride(1, 1, "n"), ride(1, 31, None, 0.5), ride(2, 1)]
    first, _ = deliver("a", 1, january)
    assert first == {("2024-01", 1): 3, ("2024-01", 31): 1}
    # The same file with one more row: only that is new.
    second, _ = deliver("b", 1, [*january, ride(1, 2)])
    assert second == first + Counter({("2024-01", 2): 1})
    third, progress = deliver("c", 2, [ride(2, 29), ride(2, 29), ride(1, 1)])
    assert third == second + Counter({("2024-02", 29): 1})
    assert progress.stateOperators[0].numRowsTotal == 1  # January is forgotten
    fourth, _ = deliver("d", 1, january)
    assert fourth == third
