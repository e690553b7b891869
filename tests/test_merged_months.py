"""Monthly files with different columns and types, published as one table."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import types as T

from ridelake.model import YELLOW
from ridelake.plans.merged import SchemaConflict, merged_schema, publish_merged, wider_type
from ridelake.sources.delivery import FileDelivery
from ridelake.sources.lake import Lake, SUCCESS

# Made-up files: month, columns, rows. Later ones rename, widen, add and drop columns.
FILES = {
    "2023-11": ("id int, Fee float, `odd name` string, price decimal(5,2), day date", [(1, 0.5, "a", Decimal("1.25"), None), (1, 0.5, "a", Decimal("1.25"), None), (None, None, None, None, None)]),
    "2023-12": ("price decimal(8,3), ID bigint, fee double", [(Decimal("12345.678"), 2**40, 0.1), (None, 1, float("nan"))]),
    "2024-01": ("iD smallint, extra boolean, day timestamp_ntz", []),
    "2024-02": ("EXTRA boolean, id tinyint, fee int", [(True, 7, 2**31 - 1)]),
}


def published(spark, scratch, name, months=None):
    for month, (columns, rows) in FILES.items():
        spark.createDataFrame(rows, columns).write.mode("overwrite").parquet(f"{scratch}/{name}-files/{YELLOW.file_name(month)}")
    lake = Lake(spark, f"{scratch}/{name}", database=name)
    assert all(x.status == SUCCESS for x in lake.ingest(FileDelivery(spark, f"{scratch}/{name}-files"), sorted(FILES), [YELLOW]))
    return lake, publish_merged(lake, YELLOW, list(FILES) if months is None else months)


def comparable(rows):
    """Rows as dicts, whatever the case of their columns and the type of their numbers."""
    number = lambda v: float(v) if type(v) in (int, Decimal) else v
    return sorted(repr(sorted((name.lower(), number(value)) for name, value in row.items())) for row in rows)


def test_no_value_is_lost(spark, scratch):
    lake, table = published(spark, scratch, "merged_values")
    # Each column is spelt as in the earliest file that has it.
    assert [f"{f.name} {f.dataType.simpleString()}" for f in table.schema] == [
        "id bigint", "Fee double", "odd name string", "price decimal(8,3)", "day timestamp_ntz", "extra boolean", "file_month string",
    ]
    want = []
    for month, (columns, rows) in FILES.items():
        names = T.StructType.fromDDL(columns).fieldNames()
        want += [dict.fromkeys(["id", "fee", "odd name", "price", "day", "extra"]) | {n.lower(): v for n, v in zip(names, row)} | {"file_month": month} for row in rows]
    assert comparable(row.asDict() for row in table.collect()) == comparable(want)
    # Filters on widened columns hold in files of the narrower type too.
    assert table.where("id > 3000000000").count() == 1 and table.where("id = 4294967297").count() == 0
    assert table.where("id = 1").count() == 3 and table.where("price = 1.25").count() == 2
    assert lake.table("merged_yellow").where("file_month = '2024-02'").count() == 1


def test_the_order_of_months_does_not_matter(spark, scratch):
    months = list(FILES)
    lake, table = published(spark, scratch, "merged_order", months)
    schema, rows = table.schema, sorted(map(repr, table.collect()))
    for seed in range(3):
        again = publish_merged(lake, YELLOW, Random(seed).sample(months * 2, len(months) * 2))
        assert again.schema == schema and sorted(map(repr, again.collect())) == rows


def test_a_conflict_names_file_and_column_and_leaves_the_table(spark, scratch):
    lake, table = published(spark, scratch, "merged_conflict")
    before = table.count()
    spark.createDataFrame([("x",)], "FEE string").write.parquet(f"{scratch}/merged_conflict-files/{YELLOW.file_name('2024-03')}")
    lake.ingest(FileDelivery(spark, f"{scratch}/merged_conflict-files"), ["2024-03"], [YELLOW])
    with pytest.raises(SchemaConflict, match="yellow_tripdata_2024-03.parquet: column FEE is string.*double"):
        publish_merged(lake, YELLOW, [*FILES, "2024-03"])
    assert lake.table("merged_yellow").count() == before


@pytest.mark.parametrize(
    "a, b, wider",
    [
        ("tinyint", "int", "int"),
        ("int", "float", "double"),  # a float holds whole numbers up to 2^24 only
        ("bigint", "double", None),
        ("bigint", "float", None),
        ("decimal(38,0)", "decimal(10,2)", None),
        ("decimal(4,2)", "int", "decimal(12,2)"),
        ("decimal(4,2)", "double", None),
        ("timestamp", "timestamp_ntz", None),
        ("string", "int", None),
    ],
)
def test_types_are_only_widened_without_loss(a, b, wider):
    a, b = (T.StructType.fromDDL(f"c {t}")["c"].dataType for t in (a, b))
    for found in (wider_type(a, b), wider_type(b, a)):
        assert (found and found.simpleString()) == wider


def test_given_schemas_stay_as_they_are():
    first, second = T.StructType.fromDDL("a int"), T.StructType.fromDDL("A bigint")
    assert merged_schema([("x", first), ("y", second)]).simpleString() == "struct<a:bigint>"
    assert first.simpleString() == "struct<a:int>" and merged_schema([]).fields == []
