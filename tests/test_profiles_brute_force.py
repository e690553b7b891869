"""Profiles without checking SQL, compared with a direct reading of the files by pyarrow."""

import os
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq

from ridelake.model import DEFAULT_SPECS
from ridelake.plans import history_queries as hq
from ridelake.plans import lake_queries as lq

# Spark's names for the Parquet types these tables use
SPARK_NAMES = {"int32": "int", "int64": "bigint", "double": "double", "string": "string", "timestamp[us]": "timestamp_ntz"}


def _tables(tables_dir):
    return {spec.type: pq.read_table(f"{tables_dir}/{spec.table}.parquet") for spec in DEFAULT_SPECS}


def test_null_profile(spark, tables_odd):
    expected = {}
    for type_, table in _tables(tables_odd).items():
        for name in table.column_names:
            if name != "file_month":
                nulls = table.column(name).null_count
                expected[(type_, name)] = (table.num_rows, nulls, nulls / table.num_rows)
    got = {(r.type, r.column_name): (r.rows, r.null_rows, r.null_share) for r in hq.null_profile(spark, tables_odd).collect()}
    assert got == expected


def test_profile_schemas(spark, tables_small):
    expected = set()
    for type_, table in _tables(tables_small).items():
        fields = [f for f in table.schema if f.name != "file_month"]
        for position, field in enumerate(fields, start=1):
            expected.add((f"{type_}_tripdata_2024-01.parquet", position, field.name, SPARK_NAMES[str(field.type)]))
    got = {tuple(r) for r in lq.profile_schemas(spark, tables_small).collect()}
    assert got == expected


def test_schema_drift_report(spark, tables_small):
    spellings, types, sources = defaultdict(set), defaultdict(set), defaultdict(set)
    for type_, table in _tables(tables_small).items():
        for field in table.schema:
            if field.name == "file_month":
                continue
            key = field.name.lower()
            spellings[key].add(field.name)
            types[key].add(SPARK_NAMES[str(field.type)])
            sources[key].add(type_)
    expected = {k: (sorted(spellings[k]), sorted(types[k]), sorted(sources[k]), len(sources[k])) for k in spellings}
    got = {r.column_key: (r.spellings, r.data_types, r.sources, r.n_sources) for r in hq.schema_drift_report(spark, tables_small).collect()}
    assert got == expected


def test_lake_inventory_and_file_sizes(spark, tables_small):
    rows = defaultdict(int)
    for type_, table in _tables(tables_small).items():
        for month, n in zip(*[c.to_pylist() for c in pc.value_counts(table.column("file_month")).flatten()]):
            rows[(type_, month)] = n
    inventory = lq.lake_inventory(spark, tables_small).collect()
    assert {(r.type, r.year_month): r.rows for r in inventory} == dict(rows)
    assert all(r.files >= 1 and r.size_mb == round(r.size_bytes / 1048576, 2) for r in inventory)
    sizes = lq.profile_file_sizes(spark, tables_small).collect()
    assert sizes and all(r.size_mb == round(r.size_bytes / 1048576, 2) for r in sizes)


def test_file_sizes_match_the_file_system(spark, scratch, tables_small):
    from ridelake.plans import monthly
    from ridelake.sources import inventory
    from ridelake.sources.delivery import TableDelivery
    from ridelake.sources.lake import Lake

    lake = Lake(spark, os.path.join(scratch, "lake"), database="sizes_check")
    monthly.require_landed(lake.ingest(TableDelivery(spark, tables_small), ["2024-01"]))
    root = lake.root.removeprefix("file:")
    on_disk = {}
    for folder, _, files in os.walk(os.path.join(root, "raw")):
        for name in files:
            if not name.startswith((".", "_")):
                path = os.path.join(folder, name)
                on_disk[os.path.relpath(path, root)] = os.path.getsize(path)
    got = {r.file: r.size_bytes for r in inventory.file_sizes(spark, lake.root).collect()}
    assert got == on_disk


def test_lake_schema_profile(spark, tables_small):
    expected = set()
    for type_, table in _tables(tables_small).items():
        months = set(table.column("file_month").to_pylist())
        fields = [f for f in table.schema if f.name != "file_month"]
        for month in months:
            for position, field in enumerate(fields, start=1):
                expected.add((type_, month, position, field.name, SPARK_NAMES[str(field.type)]))
    rows = lq.lake_schema_profile(spark, tables_small).collect()
    assert {(r.type, r.year_month, r.position, r.column_name, r.data_type) for r in rows} == expected
    assert all(r.part_files >= 1 for r in rows)


def test_footer_profile_shows_drift_between_parts(spark, scratch):
    from pyspark.sql import functions as F

    from ridelake.sources import inventory

    target = os.path.join(scratch, "lake", "raw", "2024", "fhv", "fhv_tripdata_2024-03.parquet")
    base = spark.range(2).select(F.col("id").cast("timestamp").cast("timestamp_ntz").alias("pickup_datetime"))
    base.withColumn("fare", F.lit(1).cast("bigint")).coalesce(1).write.parquet(target)
    base.withColumn("fare", F.lit(1.5)).coalesce(1).write.mode("append").parquet(target)
    rows = inventory.raw_zone_schemas(spark, os.path.join(scratch, "lake")).collect()
    fare = sorted((r.data_type, r.part_files) for r in rows if r.column_name == "fare")
    assert fare == [("bigint", 1), ("double", 1)]
    assert {(r.type, r.year_month) for r in rows} == {("fhv", "2024-03")}
