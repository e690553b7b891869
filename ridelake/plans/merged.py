"""One catalog table over all of a service's landed files, whose columns changed over time.

No row is copied: each landed file is a partition of the table, and Spark's Parquet reader gives its
columns the table's names and wider types while it reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ridelake.model import SourceSpec
from ridelake.sources.delivery import FILE_MONTH
from ridelake.sources.lake import Lake, LakeError

#: Whole-number types by width, with the decimal digits that their values can have.
_WHOLE_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 20}


class SchemaConflict(LakeError):
    """A file's column can't be combined with that of earlier files without losing values."""


def _as_decimal(kind: T.DataType) -> T.DecimalType | None:
    if isinstance(kind, T.DecimalType):
        return kind
    digits = _WHOLE_DIGITS.get(kind.simpleString())
    return T.DecimalType(digits, 0) if digits else None


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The narrowest type that holds every value of both unchanged, or None if there is none."""
    if a == b:
        return a
    names = {a.simpleString(), b.simpleString()}
    if names <= set(_WHOLE_DIGITS):
        return max(a, b, key=lambda kind: _WHOLE_DIGITS[kind.simpleString()])
    if names <= {"tinyint", "smallint", "int", "float", "double"}:  # a double holds every 32-bit number
        return T.DoubleType()
    if names == {"date", "timestamp_ntz"}:
        return T.TimestampNTZType()
    if (x := _as_decimal(a)) and (y := _as_decimal(b)):
        scale = max(x.scale, y.scale)
        digits = max(x.precision - x.scale, y.precision - y.scale) + scale
        return T.DecimalType(digits, scale) if digits <= 38 else None
    return None


def merged_schema(files: Iterable[tuple[str, T.StructType]]) -> T.StructType:
    """The columns of all files, given as (name, schema) from the earliest to the latest.

    Columns match whatever their case. Each is spelt as in the earliest file that has it and has a
    type that holds the values of every file. Raises ``SchemaConflict`` where there is no such type.
    """
    merged: dict[str, T.StructField] = {}
    for file, schema in files:
        for field in schema.fields:
            known = merged.setdefault(field.name.lower(), T.StructField(field.name, field.dataType))
            kind = wider_type(known.dataType, field.dataType)
            if kind is None:
                raise SchemaConflict(
                    f"{file}: column {field.name} is {field.dataType.simpleString()}, which can't be combined with "
                    f"{known.dataType.simpleString()} of earlier files without loss"
                )
            known.dataType = kind
    return T.StructType(list(merged.values()))


def publish_merged(lake: Lake, spec: SourceSpec, months: Sequence[str]) -> DataFrame:
    """Register ``merged_{type}`` over the service's landed files of these months and read it by name.

    The table has every row of every file as it was landed, with ``file_month`` as its partition
    column; a column that a file lacks is null in its rows. After files were added or replaced,
    publish it again. If columns can't be combined, the table stays as it was.
    """
    months = sorted(set(months))
    paths = [lake.path(lake.raw_target(spec, month)) for month in months]
    with ThreadPoolExecutor(8) as pool:  # a landed file's parts share one schema, so each read opens one footer
        schemas = list(pool.map(lambda path: lake.spark.read.parquet(path).schema, paths))
    schema = merged_schema(zip(map(spec.file_name, months), schemas))
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
    name = f"merged_{spec.type}"
    lake.register_table(name, f"processed/{name}", f"{columns}, {FILE_MONTH} STRING", partition_by=(FILE_MONTH,))
    lake.add_partitions(name, FILE_MONTH, dict(zip(months, paths)))
    return lake.table(name)
