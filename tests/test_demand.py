"""Expected rides per zone and hour, against the same rule in plain Python."""

from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import pytest

from ridelake.model import Period
from ridelake.operators import demand
from ridelake.plans.history_queries import forecast_zone_demand
from ridelake.plans.trip_sql import KEPT_RIDES_SQL
from tests.sql_check import expected_rows

JANUARY, FEBRUARY = Period.month("2024-01"), Period.month("2024-02")
COLUMNS = "pickup_location double, pickup_datetime timestamp_ntz"


def made_up_rides(n, seed=3):
    random = Random(seed)
    at = lambda: datetime(2024, 1, 1) + timedelta(minutes=random.randrange(31 * 24 * 60))
    return [(random.choice([1.0, 1.0, 1.0, 7.0, 265.0, 0.0, 266.0, 2.5, None]), at()) for _ in range(n)]


def plain_forecast(rides, prior):
    """Zone -> hour of the coming month -> expected rides."""
    known = [(int(z), at) for z, at in rides if z in (1.0, 7.0, 265.0)]
    own, city = Counter(z for z, _ in known), Counter((at.weekday(), at.hour) for _, at in known)
    seen = Counter((z, at.hour) for z, at in known)
    days = Counter((date(2024, 1, 1) + timedelta(i)).weekday() for i in range(31))
    follow = lambda z, w, h: own[z] * city[w, h] / len(known)
    out = {}
    for i in range(29 * 24):
        at = datetime(2024, 2, 1) + timedelta(hours=i)
        for z in (1, 7, 265):
            usual = sum(follow(z, w, at.hour) for w in range(7))
            out[z, at] = follow(z, at.weekday(), at.hour) * (seen[z, at.hour] + prior) / (usual + prior) / days[at.weekday()]
    return out


@pytest.mark.parametrize("prior", [1.0, 20.0])
def test_forecast_follows_its_rule(spark, prior):
    rides = made_up_rides(2000)
    got = {(r.pickup_zone, r.pickup_hour): r.forecast for r in demand.forecast_demand(spark.createDataFrame(rides, COLUMNS), JANUARY, FEBRUARY, prior).collect()}
    assert len(got) == 265 * 29 * 24
    want = plain_forecast(rides, prior)
    assert all(got[key] == pytest.approx(value) for key, value in want.items())
    assert all(value == 0 for key, value in got.items() if key not in want)


def test_no_rides_and_a_history_too_short(spark):
    none = spark.createDataFrame([], COLUMNS)
    rows = demand.with_actual_rides(demand.forecast_demand(none, JANUARY, FEBRUARY), none).where("rides <> 0 OR forecast <> 0 OR forecast IS NULL")
    assert rows.count() == 0
    with pytest.raises(ValueError, match="weekday is missing"):
        demand.forecast_demand(none, Period(date(2024, 1, 1), date(2024, 1, 5)), FEBRUARY)


@pytest.mark.parametrize("tables", ["tables_medium", "tables_odd"])
def test_june_is_forecast_no_worse_than_by_plain_means(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sql = KEPT_RIDES_SQL + "SELECT pickup_zone, date_trunc('hour', pickup), count(*) FROM rides WHERE pickup_zone IS NOT NULL GROUP BY ALL"
    rides = {(z, at): n for z, at, n in expected_rows(folder, sql)}
    means = Counter()
    for (z, at), n in rides.items():
        if at < datetime(2024, 6, 1):
            means[z, at.hour] += n / 152
    rows = forecast_zone_demand(spark, folder).collect()
    assert len(rows) == len({(r.pickup_zone, r.pickup_hour) for r in rows}) == 265 * 30 * 24
    assert all(r.rides == rides.get((r.pickup_zone, r.pickup_hour), 0) and r.forecast >= 0 for r in rows)
    error = sum((r.forecast - r.rides) ** 2 for r in rows)
    assert error <= sum((means[r.pickup_zone, r.pickup_hour.hour] - r.rides) ** 2 for r in rows)
    assert sum(r.forecast for r in rows) == pytest.approx(sum(r.rides for r in rows), rel=0.2)
