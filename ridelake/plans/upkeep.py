"""Keep the lake in step with what is delivered: rebuild only what changed, and find what differs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.model import DEFAULT_SPECS, SourceSpec
from ridelake.operators.cleaning import Sources, judged_rows, union_sources
from ridelake.operators.quality import changed_rows
from ridelake.plans.monthly import require_landed, run_month
from ridelake.sources.delivery import FILE_MONTH, Delivery, MissingFile
from ridelake.sources.inventory import raw_zone_inventory
from ridelake.sources.lake import PROCESSED_TABLE, Lake

FILES_TABLE = "refreshed_files"
FILES_DIR = "processed/refreshed_files"
FILES_DDL = "type STRING, fingerprint STRING, published BOOLEAN, year_month STRING"

WAITING, BUILT, REBUILT, UNCHANGED = "waiting", "built", "rebuilt", "unchanged"


def _delivered(delivery: Delivery, specs: Sequence[SourceSpec]) -> list[tuple[SourceSpec, DataFrame]]:
    """The services of which anything is delivered."""
    found = []
    for spec in specs:
        try:
            found.append((spec, delivery.delivered(spec)))
        except MissingFile:
            continue
    return found


def file_fingerprints(delivered: Sources) -> DataFrame:
    """(type, year_month, fingerprint) of each delivered file: equal for the same columns and rows,
    in whatever order these are stored. One pass over each service."""
    parts = []
    for spec, df in delivered:
        names = sorted(c for c in df.columns if c != FILE_MONTH)
        columns = [F.col(f"`{c}`") for c in names]
        row = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(20,0)")
        sums = df.groupBy(F.col(FILE_MONTH).alias("year_month")).agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("rows"))
        fingerprint = F.sha2(F.concat_ws(":", F.lit(",".join(names)), "n", "rows"), 256)
        parts.append(sums.select(F.lit(spec.type).alias("type"), "year_month", fingerprint.alias("fingerprint")))
    return union_sources(parts)


def refresh_changed_months(lake: Lake, delivery: Delivery, specs: Sequence[SourceSpec] = DEFAULT_SPECS) -> DataFrame:
    """Land new and changed files and rebuild their months in ``processed_all_rides``.

    Returns one row per delivered month: ``action`` (waiting, built, rebuilt or unchanged),
    ``missing`` (services without a file, or with one without rows) and ``rides``, the month's rows
    in the processed table afterwards. A month that misses a file waits: its files are landed, its
    partition stays as it is.

    The lake remembers each landed file's fingerprint and whether its month was published since. It
    does so after each step, so a run that stops is made up for by the next one.
    """
    spark, by_type = lake.spark, {spec.type: spec for spec in specs}
    sources = _delivered(delivery, specs)
    now: dict[str, dict[str, str]] = {}
    for row in file_fingerprints(sources).collect() if sources else []:  # services x months
        now.setdefault(row.year_month, {})[row.type] = row.fingerprint
    known: dict[str, dict[str, tuple[str, bool]]] = {}
    for row in lake.table(FILES_TABLE).collect() if lake.has_table(FILES_TABLE) else []:
        known.setdefault(row.year_month, {})[row.type] = row.fingerprint, row.published
    earlier = set()
    if lake.has_table(PROCESSED_TABLE):
        earlier = {row.year_month for row in lake.table(PROCESSED_TABLE).select("year_month").distinct().collect()}

    def remember(month: str, published: bool) -> None:
        rows = spark.createDataFrame([(t, f, published) for t, f in now[month].items()], "type string, fingerprint string, published boolean")
        lake.overwrite_month(FILES_TABLE, FILES_DIR, FILES_DDL, rows.columns, rows, month)

    changed = {m: [t for t, f in files.items() if known.get(m, {}).get(t, ("", False))[0] != f] for m, files in now.items()}
    for type_, spec in by_type.items():
        if months := sorted(m for m, types in changed.items() if type_ in types):
            require_landed(lake.ingest(delivery, months, [spec]))
    report = []
    for month, files in sorted(now.items()):
        missing = sorted(set(by_type) - set(files))
        if changed[month]:
            remember(month, published=False)
        if missing:
            action = WAITING
        elif not changed[month] and all(published for _, published in known[month].values()):
            action = UNCHANGED
        else:
            run_month(lake, delivery, month, specs, land=False)
            remember(month, published=True)
            action = REBUILT if month in earlier else BUILT
        report.append((month, action, missing))
    out = spark.createDataFrame(report, "year_month string, action string, missing array<string>")
    if not lake.has_table(PROCESSED_TABLE):
        return out.withColumn("rides", F.lit(0).cast("bigint"))
    rides = lake.table(PROCESSED_TABLE).groupBy("year_month").agg(F.count(F.lit(1)).alias("rides"))
    return out.join(rides, "year_month", "left").select(*out.columns, F.coalesce("rides", F.lit(0)).alias("rides"))


def redelivery_changes(lake: Lake, delivery: Delivery, spec: SourceSpec, year_month: str) -> DataFrame:
    """``changed_rows`` of a month's file between the copy that was landed and what is delivered now,
    for review before the new file is landed in its place. Nothing in the lake changes."""
    landed = lake.spark.read.parquet(lake.path(lake.raw_target(spec, year_month)))
    return changed_rows(landed, delivery.month_file(spec, year_month))


def reconcile(lake: Lake, delivery: Delivery, specs: Sequence[SourceSpec] = DEFAULT_SPECS) -> DataFrame:
    """Row counts of each service and month as delivered, landed, kept by the cleaning and published.

    ``complete`` tells whether all delivered rows are landed and all kept ones published. A month
    found in one place only is listed too, with 0 for the others. Nothing in the lake changes.
    """
    counts = ["delivered_rows", "landed_rows", "kept_rows", "published_rows"]
    places = []
    if sources := _delivered(delivery, specs):
        places.append(judged_rows(sources).groupBy("type", "year_month").agg(F.count(F.lit(1)).alias(counts[0]), F.count_if("kept").alias(counts[2])))
    if lake.fs.exists(lake.path("raw")):
        places.append(raw_zone_inventory(lake.spark, lake.root).select("type", "year_month", F.col("rows").alias(counts[1])))
    if lake.has_table(PROCESSED_TABLE):
        places.append(lake.table(PROCESSED_TABLE).groupBy("type", "year_month").agg(F.count(F.lit(1)).alias(counts[3])))
    if not places:
        return lake.spark.createDataFrame([], f"type string, year_month string, {', '.join(f'{c} bigint' for c in counts)}, complete boolean")
    aligned = [df.select("type", "year_month", *[F.col(c) if c in df.columns else F.lit(0).cast("bigint").alias(c) for c in counts]) for df in places]
    found = union_sources(aligned).groupBy("type", "year_month").agg(*[F.sum(c).alias(c) for c in counts])
    complete = (F.col("landed_rows") == F.col("delivered_rows")) & (F.col("published_rows") == F.col("kept_rows"))
    return found.withColumn("complete", complete)
