"""Rides that meet in zones, activity and drill-down against plain-Python statements of them."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, product

import pytest

from ridelake.model import FHV, FHVHV, GREEN, YELLOW
from ridelake.operators import rides, zones

START = datetime(2024, 1, 31, 22, 0)
SPECS = (YELLOW, GREEN, FHV)


def made_up_rides(seed: int, n: int = 150) -> list[tuple]:
    """Rides made up for the test: (type, pickup, dropoff, from, to) around midnight, many of them at
    one instant, of no length, in unknown zones or repeated."""
    rng = random.Random(seed)
    moment = lambda: START + timedelta(minutes=rng.choice([0, 1, 59, 60, 61, 115, 119]), microseconds=rng.choice([0, 0, 0, 1]))
    rows = []
    for _ in range(n):
        pickup = moment()
        dropoff = pickup + timedelta(minutes=rng.choice([0, 1, 30, 60, 200]))
        rows.append((rng.choice(SPECS).type, pickup, dropoff, rng.choice([1.0, 1.0, 1.0, 265.0, 0.0, 1.5, None]), rng.choice([1.0, 265.0, 266.0, None])))
    return rows + rows[: n // 10]


def delivered(spark, rows, specs=SPECS):
    schema = "{} timestamp_ntz, {} timestamp_ntz, PULocationID double, DOlocationID double, file_month string"
    return [
        (spec, spark.createDataFrame([(*r[1:], "2024-01") for r in rows if r[0] == spec.type], schema.format(spec.pickup_col, spec.dropoff_col)))
        for spec in specs
    ]


def valid(zone):
    return zone is not None and 1 <= zone <= 265 and zone == int(zone)


@pytest.mark.parametrize("seed", [1, 2])
def test_last_dropoff_before_each_pickup(spark, seed):
    rows = made_up_rides(seed)
    want = Counter()
    for type_, pickup, _, zone, _ in rows:
        if valid(zone):
            before = [r[2] for r in rows if r[0] == type_ and r[4] == zone and r[2] < pickup]
            want[type_, pickup, int(zone), max(before, default=None)] += 1
    assert Counter(map(tuple, zones.last_dropoff_in_zone(delivered(spark, rows)).collect())) == want


@pytest.mark.parametrize("seed", [3, 4])
def test_competing_pairs_are_counted_once(spark, seed):
    rows = made_up_rides(seed)
    want = Counter()
    for a, b in combinations(rows, 2):
        if a[0] != b[0] and valid(a[3]) and a[3] == b[3] and max(a[1], b[1]) < min(a[2], b[2]):
            want[int(a[3]), *sorted((a[0], b[0]))] += 1
    got = zones.competing_rides(delivered(spark, rows)).collect()
    assert {tuple(r)[:3]: r.pairs for r in got} == dict(want) and len(got) == len(want)


def test_drilldown_levels(spark):
    rows = made_up_rides(5)
    keys = [("2024-01", r[0], r[1].hour, int(r[3]) if valid(r[3]) else None) for r in rows]
    want = Counter()
    for key, kept in product(keys, product([True, False], repeat=4)):
        level = ",".join(name for name, k in zip(rides.DRILL_KEYS, kept) if k)
        want[level, *(v if k else None for v, k in zip(key, kept))] += 1
    got = {tuple(r)[:5]: r.rides for r in rides.rides_drilldown(delivered(spark, rows)).collect()}
    assert got == dict(want)


def test_stretches_end_after_exactly_the_break(spark):
    schema = "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, file_month string"
    at = lambda minutes, micros=0: START + timedelta(minutes=minutes - 600, microseconds=micros)
    one = [("B1", at(0)), (" b1\t", at(59)), ("B1", at(118)), ("B1", at(178)), ("B1", at(237, 999_999)), ("b2", at(5)), (None, at(7))]
    rows = [(base, pickup, pickup, 1, 1, "2024-01") for base, pickup in [*one, ("B1", at(178))]]
    got = rides.base_active_stretches([(FHVHV, spark.createDataFrame(rows, schema))]).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("B1", at(0), at(118), 3), ("B1", at(178), at(237, 999_999), 3), ("B2", at(5), at(5), 1), (None, at(7), at(7), 1)], key=str
    )


def test_nothing_kept(spark):
    none = delivered(spark, [])
    assert zones.last_dropoff_in_zone(none).count() == zones.competing_rides(none).count() == rides.rides_drilldown(none).count() == 0
