"""Delivered tables laid out as file_month=YYYY-MM/ folders give the same
results, with the month filter turned into partition pruning."""

import pytest

from ridelake.model import DEFAULT_SPECS
from ridelake.plans import history_queries as hq
from ridelake.plans import month_queries as mq


@pytest.fixture(scope="module")
def partitioned(spark, tables_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("partitioned"))
    for spec in DEFAULT_SPECS:
        source = f"{tables_small}/{spec.table}.parquet"
        spark.read.parquet(source).write.partitionBy("file_month").parquet(f"{root}/{spec.table}.parquet")
    return root


@pytest.mark.parametrize(
    "query", [mq.unify_trips, mq.cleaning_summary, mq.rides_by_type, hq.cleaning_summary_all_months, hq.drop_reasons]
)
def test_same_results(spark, tables_small, partitioned, query):
    assert sorted(query(spark, partitioned).collect()) == sorted(query(spark, tables_small).collect())


def test_month_filter_prunes_partitions(spark, partitioned):
    plan = mq.unify_trips(spark, partitioned)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(file_month") == 4
