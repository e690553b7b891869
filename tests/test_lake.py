import os

import pytest
from pyspark.sql import functions as F

from ridelake.model import DEFAULT_SPECS, FHV, GREEN, YELLOW, SourceSpec
from ridelake.plans import monthly
from ridelake.sources import inventory
from ridelake.sources.delivery import FileDelivery, MissingFile, OverlayDelivery, TableDelivery
from ridelake.sources.lake import ERROR, PROCESSED_TABLE, SUCCESS, ExportFailed, Lake, MissingTable
from tests.edge_rows import edge_frame


def _file_delivery(spark, folder, months_by_spec):
    """Write the edge rows as monthly files named like the services' files."""
    for spec, months in months_by_spec.items():
        for m in months:
            df = edge_frame(spark, spec.pickup_col, spec.dropoff_col)
            shifted = df.withColumn(spec.pickup_col, F.col(spec.pickup_col) + F.expr(f"make_interval(0, {int(m[5:]) - 1})"))
            if spec.dropoff_col:
                shifted = shifted.withColumn(spec.dropoff_col, F.col(spec.dropoff_col) + F.expr(f"make_interval(0, {int(m[5:]) - 1})"))
            shifted.write.parquet(f"{folder}/{spec.file_name(m)}")
    return FileDelivery(spark, folder)


def _lake(spark, scratch, name="lake"):
    return Lake(spark, os.path.join(scratch, name), database=f"t_{os.path.basename(scratch).replace('-', '_')}_{name}")


def test_landing_copies_every_row_and_reports(spark, scratch, tables_small):
    lake = _lake(spark, scratch)
    delivery = TableDelivery(spark, tables_small)
    report = monthly.ingest_month(lake, delivery, "2024-01").collect()
    assert {(r.type, r.status, r.error) for r in report} == {(s.type, SUCCESS, None) for s in DEFAULT_SPECS}
    for spec in DEFAULT_SPECS:
        landed = spark.read.parquet(lake.path(Lake.raw_target(spec, "2024-01")))
        source = delivery.month_file(spec, "2024-01")
        assert landed.columns == source.columns
        assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0


def test_missing_file_is_reported_and_stops_the_run(spark, scratch):
    delivery = _file_delivery(spark, os.path.join(scratch, "in"), {YELLOW: ["2024-01"], FHV: ["2024-01"]})
    lake = _lake(spark, scratch)
    monthly.run_month(lake, _file_delivery(spark, os.path.join(scratch, "full"), {s: ["2024-01"] for s in DEFAULT_SPECS}), "2024-01")
    before = sorted(lake.table(PROCESSED_TABLE).collect())
    report = {r.type: r for r in monthly.ingest_month(lake, delivery, "2024-01", (YELLOW, GREEN, FHV)).collect()}
    assert report["yellow"].status == SUCCESS and report["fhv"].status == SUCCESS
    assert report["green"].status == ERROR and "green_tripdata_2024-01.parquet" in report["green"].error
    with pytest.raises(monthly.RunFailed, match="green_tripdata_2024-01.parquet"):
        monthly.run_month(lake, delivery, "2024-01", (YELLOW, GREEN, FHV))
    assert sorted(lake.table(PROCESSED_TABLE).collect()) == before


def test_rerun_replaces_only_its_month(spark, scratch):
    delivery = _file_delivery(spark, os.path.join(scratch, "in"), {s: ["2024-01", "2024-02"] for s in DEFAULT_SPECS})
    lake = _lake(spark, scratch)
    for m in ("2024-01", "2024-01", "2024-02"):
        table = monthly.run_month(lake, delivery, m)
    counts = {(r.year_month, r.type): r["count"] for r in table.groupBy("year_month", "type").count().collect()}
    assert counts == {(m, s.type): 6 for m in ("2024-01", "2024-02") for s in DEFAULT_SPECS}
    # a later run with nothing kept still clears its month
    empty = FileDelivery(spark, os.path.join(scratch, "empty"))
    for spec in DEFAULT_SPECS:
        edge_frame(spark, spec.pickup_col, spec.dropoff_col, ids={12}).write.parquet(f"{empty.root}/{spec.file_name('2024-02')}")
    table = monthly.run_month(lake, empty, "2024-02")
    assert {r.year_month for r in table.select("year_month").distinct().collect()} == {"2024-01"}


def test_run_order_does_not_matter(spark, scratch):
    delivery = _file_delivery(spark, os.path.join(scratch, "in"), {s: ["2024-01", "2024-02"] for s in DEFAULT_SPECS})
    forward = monthly.backfill(_lake(spark, scratch, "a"), delivery, ["2024-01", "2024-02"]).collect()
    backward = monthly.backfill(_lake(spark, scratch, "b"), delivery, ["2024-02", "2024-01"]).collect()
    assert sorted(forward) == sorted(backward) and len(forward) == 48


def test_missing_column_stops_the_run_before_writing(spark, scratch):
    folder = os.path.join(scratch, "in")
    delivery = _file_delivery(spark, folder, {s: ["2024-01"] for s in DEFAULT_SPECS if s is not FHV})
    spark.createDataFrame([(1,)], "pickup_datetime int").write.parquet(f"{folder}/{FHV.file_name('2024-01')}")
    lake = _lake(spark, scratch)
    with pytest.raises(Exception, match="fhv"):
        monthly.run_month(lake, delivery, "2024-01")
    assert not lake.has_table(PROCESSED_TABLE)


def test_unregistered_table_is_named(spark, scratch):
    lake = _lake(spark, scratch)
    with pytest.raises(MissingTable, match="raw_yellow"):
        lake.scan_catalog([YELLOW])
    with pytest.raises(MissingTable, match="raw_yellow"):
        monthly.transform_month(lake, "2024-01", [YELLOW])
    assert not os.path.exists(lake.path("processed/all_rides").replace("file:", ""))


def test_registered_tables_see_relanded_files(spark, scratch):
    folder = os.path.join(scratch, "in")
    delivery = _file_delivery(spark, folder, {YELLOW: ["2024-01"]})
    lake = _lake(spark, scratch)
    monthly.require_landed(lake.ingest(delivery, ["2024-01"], [YELLOW]))
    first = {r.rows for r in monthly.register_raw_tables(lake, "2024-01", [YELLOW]).collect()}
    fixed = FileDelivery(spark, os.path.join(scratch, "fix"))
    edge_frame(spark, YELLOW.pickup_col, YELLOW.dropoff_col, ids={1, 2}).write.parquet(
        f"{fixed.root}/{YELLOW.file_name('2024-01')}"
    )
    monthly.require_landed(lake.ingest(OverlayDelivery(fixed, delivery), ["2024-01"], [YELLOW]))
    second = monthly.register_raw_tables(lake, "2024-01", [YELLOW]).collect()
    assert first == {13} and [(r.table_name, r.rows, r.columns) for r in second] == [("raw_yellow", 2, 3)]


def test_single_file_export(spark, scratch):
    lake = _lake(spark, scratch)
    rides = spark.range(100).repartition(7).select(F.col("id"))
    final = lake.export_single_file(rides, "processed/all_rides", "final_all_rides_Jan2024.parquet")
    folder = lake.path("processed/all_rides").replace("file:", "")
    assert os.listdir(folder) == ["final_all_rides_Jan2024.parquet"]
    assert sorted(r.id for r in spark.read.parquet(final).collect()) == list(range(100))
    # replacing the folder again leaves one file
    lake.export_single_file(rides.limit(3), "processed/all_rides", "final_all_rides_Jan2024.parquet")
    assert os.listdir(folder) == ["final_all_rides_Jan2024.parquet"]
    # nothing to export still leaves one file carrying the schema
    empty = lake.export_single_file(rides.where("id < 0"), "processed/all_rides", "final_all_rides_Jan2024.parquet")
    assert os.listdir(folder) == ["final_all_rides_Jan2024.parquet"]
    assert spark.read.parquet(empty).count() == 0 and spark.read.parquet(empty).columns == ["id"]
    with pytest.raises(ValueError):
        lake.export_single_file(rides, "processed/all_rides", "nested/name.parquet")
    assert issubclass(ExportFailed, Exception)


def test_transform_month_writes_one_named_file(spark, scratch):
    delivery = _file_delivery(spark, os.path.join(scratch, "in"), {s: ["2024-01"] for s in DEFAULT_SPECS})
    lake = _lake(spark, scratch)
    monthly.require_landed(lake.ingest(delivery, ["2024-01"]))
    lake.register_raw_tables("2024-01")
    out = monthly.transform_month(lake, "2024-01")
    assert out.count() == 24
    assert os.listdir(lake.path("processed/all_rides").replace("file:", "")) == ["final_all_rides_Jan2024.parquet"]


def test_file_sizes_list_landed_files_including_empty_sources(spark, scratch):
    folder = os.path.join(scratch, "in")
    delivery = _file_delivery(spark, folder, {YELLOW: ["2024-01"]})
    edge_frame(spark, GREEN.pickup_col, GREEN.dropoff_col).limit(0).write.parquet(f"{folder}/{GREEN.file_name('2024-01')}")
    lake = _lake(spark, scratch)
    report = {r.type: r.status for r in monthly.ingest_month(lake, delivery, "2024-01", (YELLOW, GREEN)).collect()}
    assert report == {"yellow": SUCCESS, "green": SUCCESS}
    sizes = inventory.file_sizes(spark, lake.root, "raw/2024").collect()
    assert {r.file.split("/")[2] for r in sizes} == {"yellow", "green"}
    assert all(r.file.startswith("raw/2024/") and r.size_mb == round(r.size_bytes / 1048576, 2) for r in sizes)
    zone = {(r.type, r.year_month): (r.rows, r.files) for r in inventory.raw_zone_inventory(spark, lake.root).collect()}
    assert zone[("yellow", "2024-01")][0] == 13 and zone[("green", "2024-01")][0] == 0


def test_schema_drift_between_months(spark, scratch):
    folder = os.path.join(scratch, "in")
    spec = SourceSpec("drifty", "pickup_datetime", "dropoff_datetime")
    base = edge_frame(spark, spec.pickup_col, spec.dropoff_col)
    base.withColumn("fare", F.lit(1).cast("bigint")).write.parquet(f"{folder}/{spec.file_name('2024-01')}")
    base.withColumn("fare", F.lit(1.5)).write.parquet(f"{folder}/{spec.file_name('2024-02')}")
    delivery = FileDelivery(spark, folder)
    from ridelake.operators import cleaning

    rides = cleaning.unify_trips_by_month([(spec, delivery.delivered(spec))])
    # January keeps its six; the February copy is judged by February, where only
    # row 5 (pickup 2024-02-01 00:00:00) lies in the window
    assert rides.count() == 7
    profile = inventory.schema_profile(
        spark, [(spec.file_name(m), delivery.month_file(spec, m)) for m in ("2024-01", "2024-02")]
    )
    assert {r.data_type for r in profile.where("column_name = 'fare'").collect()} == {"bigint", "double"}


def test_missing_file_raises_missing_file(spark, scratch):
    with pytest.raises(MissingFile):
        FileDelivery(spark, scratch).month_file(YELLOW, "2024-01")


def test_millisecond_timestamps_load_and_clean(spark, scratch):
    import datetime

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    table = pa.table(
        {
            "pickup_datetime": pa.array(
                [datetime.datetime(2024, 1, 31, 23, 59, 59, 999000), datetime.datetime(2024, 2, 1)], type=pa.timestamp("ms")
            ),
            "dropoff_datetime": pa.array(
                [datetime.datetime(2024, 2, 1, 0, 5), datetime.datetime(2024, 2, 1, 0, 5)], type=pa.timestamp("ms")
            ),
        }
    )
    pq.write_table(table, f"{folder}/{SourceSpec('ms', 'x').file_name('2024-01')}")
    spec = SourceSpec("ms", "pickup_datetime", "dropoff_datetime")
    from ridelake.model import Period
    from ridelake.operators import cleaning

    df = FileDelivery(spark, folder).month_file(spec, "2024-01")
    rides = cleaning.unify_trips([(spec, df)], Period.month("2024-01")).collect()
    assert [str(r.pickup_datetime) for r in rides] == ["2024-01-31 23:59:59.999000"]


def test_rerun_recovers_from_a_stopped_run(spark, scratch):
    delivery = _file_delivery(spark, os.path.join(scratch, "in"), {s: ["2024-01"] for s in DEFAULT_SPECS})
    lake = _lake(spark, scratch)
    monthly.run_month(lake, delivery, "2024-01")
    # made up for the test: leftovers of a write that stopped midway, an extra data file in the partition
    partition = lake.path("processed/all_rides_by_month/year_month=2024-01")
    spark.createDataFrame([("2024-01-05 00:00:00", "junk")], "p string, type string").select(
        F.col("p").cast("timestamp_ntz").alias("pickup_datetime"), "type"
    ).write.mode("append").parquet(partition)
    assert lake.table(PROCESSED_TABLE).where("type = 'junk'").count() == 1
    table = monthly.run_month(lake, delivery, "2024-01")
    assert table.where("type = 'junk'").count() == 0 and table.count() == 24


def test_file_sizes_include_zero_byte_files(spark, scratch):
    # made up for the test: a zero-byte file, as a broken copy would leave it
    folder = os.path.join(scratch, "lake", "raw", "2024", "yellow", "yellow_tripdata_2024-01.parquet")
    os.makedirs(folder)
    open(os.path.join(folder, "part-00000.parquet"), "w").close()
    spark.range(3).write.parquet(os.path.join(scratch, "lake", "raw", "2024", "green", "green_tripdata_2024-01.parquet"))
    sizes = {r.file: r.size_bytes for r in inventory.file_sizes(spark, os.path.join(scratch, "lake")).collect()}
    assert sizes["raw/2024/yellow/yellow_tripdata_2024-01.parquet/part-00000.parquet"] == 0
    green = os.path.join(scratch, "lake", "raw", "2024", "green", "green_tripdata_2024-01.parquet")
    parts = [n for n in os.listdir(green) if n.startswith("part-")]
    assert len(sizes) == 1 + len(parts)
    assert all(v == os.path.getsize(os.path.join(green, k.rsplit("/", 1)[1])) for k, v in sizes.items() if "green" in k)


def test_nanosecond_timestamps_truncate_to_microseconds(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    last_nano_of_january = 1706745599999999999  # 2024-01-31 23:59:59.999999999
    table = pa.table(
        {
            "pickup_datetime": pa.array([last_nano_of_january, 1706745600000000000, None], type=pa.timestamp("ns")),
            "dropoff_datetime": pa.array([1706745600000000001, 1706745600000000001, 1706745600000000001], type=pa.timestamp("ns")),
            "fare": pa.array([1, 2, 3], type=pa.int64()),
        }
    )
    spec = SourceSpec("nano", "pickup_datetime", "dropoff_datetime")
    pq.write_table(table, f"{folder}/{spec.file_name('2024-01')}")
    from ridelake.model import Period
    from ridelake.operators import cleaning

    df = FileDelivery(spark, folder, nanosecond_timestamps=True).month_file(spec, "2024-01")
    assert df.schema["fare"].dataType.simpleString() == "bigint"
    rides = cleaning.unify_trips([(spec, df)], Period.month("2024-01")).collect()
    assert [str(r.pickup_datetime) for r in rides] == ["2024-01-31 23:59:59.999999"]


def test_quarantine_sits_beside_the_processed_table(spark, scratch):
    delivery = _file_delivery(spark, os.path.join(scratch, "in"), {s: ["2024-01"] for s in DEFAULT_SPECS})
    lake = _lake(spark, scratch)
    before = sorted(monthly.run_month(lake, delivery, "2024-01").collect())
    rejected = monthly.quarantine_month(lake, delivery, "2024-01")
    assert rejected.count() == 4 * 7 and sorted(lake.table(PROCESSED_TABLE).collect()) == before
    reasons = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert reasons == {"null_pickup": 8, "null_dropoff": 4, "outside_month": 12, "dropoff_before_pickup": 4}
    assert os.path.isdir(lake.path("processed/quarantine_rejected_trips/year_month=2024-01").replace("file:", ""))


def test_month_partition_gets_few_files_from_many_splits(spark, scratch, tables_medium):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        delivery = TableDelivery(spark, tables_medium)
        scan_tasks = delivery.month_file(DEFAULT_SPECS[3], "2024-01").rdd.getNumPartitions()
        lake = _lake(spark, scratch)
        monthly.run_month(lake, delivery, "2024-01")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    partition = lake.path("processed/all_rides_by_month/year_month=2024-01").replace("file:", "")
    files = [n for n in os.listdir(partition) if n.startswith("part-")]
    assert scan_tasks > 8 and 1 <= len(files) <= 4


def test_missing_delivered_table_is_reported_by_the_landing(spark, scratch, tables_small):
    import shutil

    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for spec in DEFAULT_SPECS:
        if spec is not GREEN:
            shutil.copy(f"{tables_small}/{spec.table}.parquet", folder)
    delivery = TableDelivery(spark, folder)
    delivery.resolve(DEFAULT_SPECS)
    lake = _lake(spark, scratch)
    report = {r.type: (r.status, r.error) for r in monthly.ingest_month(lake, delivery, "2024-01").collect()}
    assert report["green"][0] == ERROR and "green_trips.parquet" in report["green"][1]
    assert all(report[t] == (SUCCESS, None) for t in ("yellow", "fhv", "fhvhv"))
