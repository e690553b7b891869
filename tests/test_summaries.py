"""Stored monthly summaries answer any period within their stated errors."""

from bisect import bisect_left, bisect_right

import pytest

from ridelake.model import DEFAULT_SPECS
from ridelake.plans import summaries
from ridelake.plans.lake_queries import PERIOD_FIGURES_SQL, period_summaries
from ridelake.sources.delivery import TableDelivery
from ridelake.sources.lake import Lake
from tests.sql_check import expected_rows


def assert_close(got, rides, routes, seconds):
    assert got.rides == rides == len(seconds)
    assert abs(got.routes - routes) <= max(1, 0.05 * routes)
    for value, share in ((got.median_seconds, 0.5), (got.p95_seconds, 0.95)):
        ranks = bisect_left(seconds, value), bisect_right(seconds, value)
        slack = max(1, 0.01 * rides)
        assert ranks[0] - slack <= share * rides <= ranks[1] + slack, (value, ranks, rides)


@pytest.mark.parametrize("tables", ["tables_medium", "tables_odd"])
def test_every_period_is_close_to_its_exact_figures(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = {row[:3]: row[3:] for row in expected_rows(folder, PERIOD_FIGURES_SQL)}
    got = period_summaries(spark, folder).collect()
    assert {(r.type, r.from_month, r.to_month) for r in got} == set(exact) and len(got) == len(exact)
    for row in got:
        assert_close(row, *exact[row.type, row.from_month, row.to_month])


def test_a_month_is_added_or_replaced_alone(spark, scratch, tables_small):
    lake = Lake(spark, f"{scratch}/lake", database="summaries")
    delivery = TableDelivery(spark, tables_small)
    files = lambda month: sorted(lake.fs.glob(f"{lake.path(summaries.SUMMARY_DIR)}/year_month={month}/part-*"))
    summaries.store_month_summaries(lake, delivery, ["2024-01", "2024-03"])
    before = {m: files(m) for m in ("2024-01", "2024-03")}
    assert all(before.values())
    # February is missing: its periods are there, from the other months.
    periods = {(r.type, r.from_month, r.to_month): r.rides for r in summaries.summarise_all_periods(lake).collect()}
    assert periods["yellow", "2024-01", "2024-02"] == periods["yellow", "2024-01", "2024-01"]
    assert ("yellow", "2024-02", "2024-02") not in periods

    summaries.store_month_summaries(lake, delivery, ["2024-02"])
    summaries.store_month_summaries(lake, delivery, ["2024-03"])
    assert files("2024-01") == before["2024-01"] and files("2024-03") != before["2024-03"]
    exact = {row[:3]: row[3:] for row in expected_rows(tables_small, PERIOD_FIGURES_SQL)}
    quarter = summaries.summarise_period(lake, "2024-01", "2024-03").collect()
    assert {r.type for r in quarter} == {spec.type for spec in DEFAULT_SPECS}
    for row in quarter:
        assert_close(row, *exact[row.type, "2024-01", "2024-03"])


def test_nothing_stored(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake", database="no_summaries")
    lake.register_table(summaries.SUMMARY_TABLE, summaries.SUMMARY_DIR, summaries.SUMMARY_DDL, ("year_month",))
    assert summaries.summarise_all_periods(lake).count() == 0
