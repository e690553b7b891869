"""Landing keeps good copies, reports what is missing and reads each table once."""

import os

import pytest
from pyspark.sql import functions as F

from ridelake.model import DEFAULT_SPECS, FHV, FHVHV, GREEN, YELLOW, Period
from ridelake.operators.cleaning import validate_sources
from ridelake.operators.quality import rejected_rows
from ridelake.functions.timestamps import nanos_to_timestamp
from ridelake.plans import lake_queries, monthly
from ridelake.sources import inventory
from ridelake.sources.delivery import FileDelivery, OverlayDelivery, TableDelivery
from ridelake.sources.lake import PROCESSED_TABLE, Lake
from tests.sql_check import assert_matches


def link_tables(tables: str, folder: str, without: str) -> str:
    os.makedirs(folder)
    for spec in DEFAULT_SPECS:
        if spec.table != without:
            os.symlink(f"{tables}/{spec.table}.parquet", f"{folder}/{spec.table}.parquet")
    return folder


def test_a_failed_landing_leaves_the_earlier_copy(spark, scratch, tables_small):
    lake = Lake(spark, os.path.join(scratch, "lake"), database="safe_landing")
    assert lake.land(TableDelivery(spark, tables_small), GREEN, "2024-01").status == "SUCCESS"
    landed = lake.path(lake.raw_target(GREEN, "2024-01"))
    before = spark.read.parquet(landed).count()

    class Broken(TableDelivery):
        def delivered(self, spec, months=None):
            return super().delivered(spec, months).withColumn("VendorID", F.raise_error(F.lit("broken while writing")).cast("int"))

    outcome = lake.land(Broken(spark, tables_small), GREEN, "2024-01")
    assert outcome.status == "ERROR" and outcome.error
    assert spark.read.parquet(landed).count() == before > 0


def test_a_late_service_leaves_the_processed_table_unchanged(spark, scratch, tables_small):
    lake = Lake(spark, os.path.join(scratch, "lake"), database="late_service")
    before = monthly.run_month(lake, TableDelivery(spark, tables_small), "2024-01").count()
    late = link_tables(tables_small, os.path.join(scratch, "late"), FHVHV.table)
    rows = spark.read.parquet(f"{tables_small}/{FHVHV.table}.parquet")
    rows.where("file_month <> '2024-01'").write.parquet(f"{late}/{FHVHV.table}.parquet")
    with pytest.raises(monthly.RunFailed, match="fhvhv_tripdata_2024-01.parquet"):
        monthly.run_month(lake, TableDelivery(spark, late), "2024-01")
    assert lake.table(PROCESSED_TABLE).count() == before


def test_an_absent_table_does_not_stop_the_others(spark, scratch, tables_small, monkeypatch):
    lake = Lake(spark, os.path.join(scratch, "a lake"), database="absent_table")
    delivery = TableDelivery(spark, link_tables(tables_small, os.path.join(scratch, "some"), GREEN.table))
    asked = []
    monkeypatch.setattr(TableDelivery, "delivered", lambda self, spec, months=None, f=TableDelivery.delivered: asked.append(spec.type) or f(self, spec, months))
    months = delivery.months()
    asked.clear()
    landings = lake.ingest(delivery, months)
    assert sorted(asked) == sorted(spec.type for spec in DEFAULT_SPECS)
    assert len(landings) == 4 * len(months) and {x.type for x in landings if x.status == "ERROR"} == {"green"}
    # the lake's folder has a space in its name
    held = {(r.type, r.year_month): r.rows for r in inventory.raw_zone_inventory(spark, lake.root).collect()}
    counts = spark.read.parquet(f"{tables_small}/{YELLOW.table}.parquet").groupBy("file_month").count().collect()
    assert {m: n for (t, m), n in held.items() if t == "yellow"} == {r.file_month: r["count"] for r in counts}
    assert all(r.size_bytes > 0 and r.file.startswith("raw/2024/") for r in inventory.file_sizes(spark, lake.root).collect())
    assert inventory.raw_zone_schemas(spark, lake.root).count() > 0


def test_months_found_only_among_corrections(spark, scratch, tables_small):
    spark.read.parquet(f"{tables_small}/{GREEN.table}.parquet").drop("file_month").limit(3).write.parquet(f"{scratch}/green_tripdata_2025-01.parquet")
    both = OverlayDelivery(FileDelivery(spark, scratch), TableDelivery(spark, tables_small))
    assert both.months([GREEN])[-1] == "2025-01" and both.delivered(GREEN).where("file_month = '2025-01'").count() == 3


def test_nanoseconds_are_cut_not_rounded(spark):
    micros = spark.range(1, 10**6, 7).select((F.col("id") + 1_706_000_000_000_000).alias("us"))
    found = micros.select("us", nanos_to_timestamp(F.col("us") * 1000 + 999).alias("t"))
    assert found.where("unix_micros(cast(t as timestamp)) <> us").count() == 0


def test_unusable_types_are_reported_and_text_is_quarantined(spark):
    numbers = spark.createDataFrame([(1, 2)], "pickup_datetime int, dropOff_datetime int")
    assert not any(r.ok for r in validate_sources(spark, [(FHV, numbers)], types_too=False).collect())
    text = spark.createDataFrame([("junk", "2024-01-02 00:00:00")], "pickup_datetime string, dropOff_datetime string")
    typed = text.select(F.lit(None).cast("timestamp_ntz").alias("lpep_pickup_datetime"), F.lit(None).cast("timestamp_ntz").alias("lpep_dropoff_datetime"))
    rows = rejected_rows([(FHV, text), (GREEN, typed)], Period.month("2024-01")).collect()
    assert {(r.type, r.pickup_datetime, r.reason) for r in rows} == {("fhv", None, "null_pickup"), ("green", None, "null_pickup")}


def test_dashboard_figures_come_from_the_processed_table(spark, tables_small):
    assert_matches(lake_queries.dashboard_kpis(spark, tables_small), tables_small, lake_queries.DASHBOARD_KPIS_SQL)


def test_a_failed_move_marks_only_its_own_month(spark, scratch, tables_small, monkeypatch):
    lake, months = Lake(spark, f"{scratch}/lake", database="one_failed_move"), ["2024-01", "2024-02", "2024-03"]
    put_in_place = lake._put_in_place

    def fail_once(copy, relative):
        if "2024-02" in relative:
            raise OSError("no space")
        put_in_place(copy, relative)

    monkeypatch.setattr(lake, "_put_in_place", fail_once)
    landings = lake.land_months(TableDelivery(spark, tables_small), YELLOW, months)
    assert [(x.status, x.error) for x in landings] == [("SUCCESS", None), ("ERROR", "OSError: no space"), ("SUCCESS", None)]
    assert [lake.fs.exists(lake.path(lake.raw_target(YELLOW, m))) for m in months] == [True, False, True]


def test_mixed_months_land_in_few_files(spark, scratch, tables_small):
    """However many tasks read the table, a small month is one file."""
    rows = spark.read.parquet(f"{tables_small}/yellow_trips.parquet").repartition(12)
    rows.write.parquet(f"{scratch}/mixed/yellow_trips.parquet")
    lake, delivery = Lake(spark, f"{scratch}/lake", database="mixed_months"), TableDelivery(spark, f"{scratch}/mixed")
    months = delivery.months([YELLOW])
    assert all(x.status == "SUCCESS" for x in lake.land_months(delivery, YELLOW, months))
    for month in months:
        folder = lake.path(lake.raw_target(YELLOW, month))
        assert len(lake.fs.glob(f"{folder}/part-*")) == 1
        assert spark.read.parquet(folder).count() == rows.where(f"file_month = '{month}'").count()
