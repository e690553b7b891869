"""Profiling of landed files and source schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.formatting import size_mb
from ridelake.sources.fs import LakeFileSystem

# Landed paths look like raw/{YYYY}/{type}/{type}_tripdata_{YYYY-MM}.parquet/part-....
_TARGET = r"(raw/\d{4}/[^/]+/([^/]+)_tripdata_(\d{4}-\d{2})\.parquet)/"


def file_sizes(spark: SparkSession, root: str, under: str = "raw") -> DataFrame:
    """Every data file of the landed months below ``root/under`` with its stored length.

    Spark's driver finds the month folders; executors list the files in them, and
    open none. Names starting with ``_`` or ``.`` (commit markers, checksums) are
    skipped as Spark's readers skip them. ``file`` is relative to ``root``.
    """
    fs = LakeFileSystem(spark)
    base = fs.qualify(root.rstrip("/"))
    found = [folder[len(base) + 1 :] for folder in fs.glob(f"{base}/raw/*/*/*_tripdata_*.parquet")]
    folders = spark.createDataFrame([(f,) for f in found if f"{f}/".startswith(under.strip("/") + "/")], "folder string")
    listed = folders.mapInArrow(_file_lister(base, _arrow_location()), "file string, size_bytes bigint")
    return listed.withColumn("size_mb", size_mb(F.col("size_bytes")))


def _arrow_location():
    """For executors, which need not have this package: a file URI as Arrow's file system and a path in it."""

    def locate(uri: str, clients: dict):
        import pyarrow.fs as pafs

        if uri.startswith("file:"):
            uri = "file:///" + uri[len("file:") :].lstrip("/")
        scheme, _, rest = uri.replace("s3a://", "s3://", 1).partition("://")
        host = rest.split("/", 1)[0]
        if (scheme, host) not in clients:
            clients[(scheme, host)] = pafs.FileSystem.from_uri(f"{scheme}://{host}/")[0]
        # object stores address "bucket/key"; HDFS and local files an absolute path
        return clients[(scheme, host)], "/" + rest.split("/", 1)[1] if scheme in ("hdfs", "viewfs") else rest

    return locate


def _file_lister(base: str, locate):
    """The executor side of ``file_sizes``."""

    def list_files(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        clients: dict = {}
        for batch in batches:
            names, sizes = [], []
            for folder in batch.column(0).to_pylist():
                fs, path = locate(f"{base}/{folder}", clients)
                for info in fs.get_file_info(pafs.FileSelector(path)):
                    if info.is_file and info.base_name[0] not in "_.":
                        names.append(f"{folder}/{info.base_name}")
                        sizes.append(info.size)
            yield pa.RecordBatch.from_pydict({"file": pa.array(names, pa.string()), "size_bytes": pa.array(sizes, pa.int64())})

    return list_files


def raw_zone_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and bytes per landed (type, month) of the raw zone.

    Rows come from one scan of every landed file that reads no column, only
    each row's file path (the read schema names a placeholder column, so no
    footer is sampled for a schema and services with different columns share
    the scan); bytes from the listing. Both sides are reduced to one row per
    landed month file before they meet.
    """
    base = root.rstrip("/")
    files = (
        file_sizes(spark, base)
        .where(F.col("file").rlike(r"^raw/\d{4}/"))
        .select(
            F.regexp_extract(F.concat(F.col("file"), F.lit("/")), _TARGET, 1).alias("target"),
            F.regexp_extract(F.concat(F.col("file"), F.lit("/")), _TARGET, 2).alias("type"),
            F.regexp_extract(F.concat(F.col("file"), F.lit("/")), _TARGET, 3).alias("year_month"),
            "size_bytes",
        )
        .where(F.col("target") != "")
        .groupBy("target", "type", "year_month")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
    )
    rows = (
        spark.read.schema("row_count_only int")
        .option("recursiveFileLookup", "true")
        .parquet(f"{base}/raw")
        .select(F.regexp_extract(F.col("_metadata.file_path"), _TARGET, 1).alias("target"))
        .groupBy("target")
        .agg(F.count("*").alias("rows"))
    )
    return files.join(rows, "target", "left").select(
        "type",
        "year_month",
        F.col("files").cast("bigint").alias("files"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        size_mb(F.col("size_bytes")).alias("size_mb"),
    )


SCHEMA_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]
)


def schema_profile(spark: SparkSession, files: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Each file's columns in stored order with Spark's type names.

    Only schemas are consulted (Parquet footers, read while Spark resolves the
    files), so a file with no rows still lists its columns.
    """
    rows = [
        (name, position, field.name, field.dataType.simpleString())
        for name, df in files
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA_PROFILE_SCHEMA)


# Spark's names for the Arrow types of Parquet columns it reads
_SPARK_TYPE_NAMES = {
    "bool": "boolean",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
    "large_string": "string",
    "binary": "binary",
    "large_binary": "binary",
    "date32[day]": "date",
}

FOOTER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]
)


def _footer_reader(type_names: dict[str, str], locate):
    """The executor side of ``footer_schemas``.

    Built as a closure with everything it needs, so it is shipped by value and
    executors need pyarrow but not this package.
    """

    def spark_type_name(arrow_type) -> str:
        """Spark's lower-case name for a Parquet column's Arrow type."""
        import pyarrow as pa

        if pa.types.is_timestamp(arrow_type):
            return "timestamp" if arrow_type.tz else "timestamp_ntz"
        if pa.types.is_decimal(arrow_type):
            return f"decimal({arrow_type.precision},{arrow_type.scale})"
        return type_names.get(str(arrow_type), str(arrow_type))

    def read_footers(batches):
        """For each file path of each batch, the columns of its Parquet footer."""
        import pyarrow as pa
        import pyarrow.parquet as pq

        out_schema = pa.schema(
            [("path", pa.string()), ("position", pa.int32()), ("column_name", pa.string()), ("data_type", pa.string())]
        )
        clients = {}  # one file-system client per scheme and host, reused across the task's files
        for batch in batches:
            rows = {name: [] for name in out_schema.names}
            for uri in batch.column(0).to_pylist():
                fs, path = locate(uri, clients)
                with fs.open_input_file(path) as handle:
                    schema = pq.read_schema(handle)
                for position, field in enumerate(schema, start=1):
                    rows["path"].append(uri)
                    rows["position"].append(position)
                    rows["column_name"].append(field.name)
                    rows["data_type"].append(spark_type_name(field.type))
            yield pa.RecordBatch.from_pydict(rows, schema=out_schema)

    return read_footers


def footer_schemas(spark: SparkSession, root: str, under: str = "raw") -> DataFrame:
    """Every Parquet file's columns below ``root/under`` as its footer stores them.

    The file list comes from a ``binaryFile`` scan that reads no content, so
    the paths are spread over the executors, and each executor reads only the
    footers of its files. Work grows with the number of files, not their size.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(f"{root.rstrip('/')}/{under}")
        .select("path")
    )
    return listing.mapInArrow(_footer_reader(dict(_SPARK_TYPE_NAMES), _arrow_location()), FOOTER_SCHEMA)


def raw_zone_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Columns of each landed (type, month) file as stored, with the number of
    its part files that store each column that way: a column at one position
    with two types, or missing from some parts, shows as drift."""
    footers = footer_schemas(spark, root).select(
        F.regexp_extract(F.col("path"), _TARGET, 2).alias("type"),
        F.regexp_extract(F.col("path"), _TARGET, 3).alias("year_month"),
        "position",
        "column_name",
        "data_type",
    )
    return (
        footers.where(F.col("type") != "")
        .groupBy("type", "year_month", "position", "column_name", "data_type")
        .agg(F.count(F.lit(1)).alias("part_files"))
    )
