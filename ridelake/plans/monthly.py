"""The monthly refresh of the lake, step by step and as one job.

``run_month`` lands the four services' files for a month, catalogs them,
checks them, cleans and combines them, and replaces that month's partition of
``processed_all_rides``. Any failed landing, missing table or missing column
stops the run before the processed table is touched.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.model import DEFAULT_SPECS, Period, SourceSpec
from ridelake.operators.cleaning import unify_trips, union_sources, validate_sources
from ridelake.operators.quality import rejected_rows
from ridelake.sources.delivery import Delivery
from ridelake.sources.lake import (
    EXPORT_DIR,
    PROCESSED_TABLE,
    QUARANTINE_TABLE,
    SUCCESS,
    Lake,
    LakeError,
    Landing,
)


class RunFailed(LakeError):
    """The monthly run stopped before transforming; the message says why."""


def ingest_month(
    lake: Lake, delivery: Delivery, year_month: str, specs: Sequence[SourceSpec] = DEFAULT_SPECS
) -> DataFrame:
    """Land each service's file for one month and report the outcome per file."""
    return lake.ingest_report(lake.ingest(delivery, [year_month], specs))


def ingest_months(
    lake: Lake, delivery: Delivery, months: Iterable[str], specs: Sequence[SourceSpec] = DEFAULT_SPECS
) -> DataFrame:
    """Land every service's file for several months; one outcome row per file."""
    return lake.ingest_report(lake.ingest(delivery, list(months), specs))


def register_raw_tables(lake: Lake, year_month: str, specs: Sequence[SourceSpec] = DEFAULT_SPECS) -> DataFrame:
    """Create or replace ``raw_{type}`` over the landed files of a month and
    read each back by name: one row per table with its row and column counts."""
    names = lake.register_raw_tables(year_month, specs)
    parts = []
    for spec in specs:
        table = lake.spark.table(names[spec.type])
        parts.append(
            table.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(spec.raw_table).alias("table_name"),
                F.lit(spec.type).alias("type"),
                "rows",
                F.lit(len(table.columns)).cast("int").alias("columns"),
            )
        )
    return union_sources(parts)


def require_landed(landings: list[Landing]) -> None:
    """Raise ``RunFailed`` naming every file whose landing did not succeed."""
    failed = [x for x in landings if x.status != SUCCESS]
    if failed:
        raise RunFailed("landing failed for " + "; ".join(f"{x.file}: {x.error}" for x in failed))


def _catalog_sources(lake: Lake, specs: Sequence[SourceSpec]) -> list[tuple[SourceSpec, DataFrame]]:
    frames = lake.scan_catalog(specs)
    sources = [(spec, frames[spec.type]) for spec in specs]
    validate_sources(lake.spark, sources)
    return sources


def transform_month(lake: Lake, year_month: str, specs: Sequence[SourceSpec] = DEFAULT_SPECS) -> DataFrame:
    """Read the registered raw tables by name, clean and combine them, and
    replace the export folder with one file ``final_all_rides_{Mon}{YYYY}.parquet``.

    Fails naming an unreadable table before anything is written. Returns the
    written file read back.
    """
    period = Period.month(year_month)
    sources = _catalog_sources(lake, specs)
    rides = unify_trips(sources, period)
    final = lake.export_single_file(rides, EXPORT_DIR, f"final_all_rides_{period.compact_label}.parquet")
    return lake.spark.read.parquet(final)


def run_month(
    lake: Lake,
    delivery: Delivery,
    year_month: str,
    specs: Sequence[SourceSpec] = DEFAULT_SPECS,
    land: bool = True,
) -> DataFrame:
    """Refresh one month of the lake and return ``processed_all_rides``.

    With ``land=False`` the month's files must already be in the raw zone.
    """
    if land:
        require_landed(lake.ingest(delivery, [year_month], specs))
    lake.register_raw_tables(year_month, specs)
    sources = _catalog_sources(lake, specs)
    rides = unify_trips(sources, Period.month(year_month))
    lake.write_rides_month(rides, year_month)
    return lake.table(PROCESSED_TABLE)


def backfill(
    lake: Lake, delivery: Delivery, months: Iterable[str] | None = None, specs: Sequence[SourceSpec] = DEFAULT_SPECS
) -> DataFrame:
    """``run_month`` for every delivered month (or the given ones), in order.

    All files are landed first in one batch (landing is the heavy part and
    files land concurrently); nothing is transformed unless every file landed.
    Each month then replaces only its own partition, so the order does not
    matter and a stopped backfill can simply be run again.
    """
    months = list(delivery.months(specs) if months is None else months)
    require_landed(lake.ingest(delivery, months, specs))
    for year_month in months:
        run_month(lake, delivery, year_month, specs, land=False)
    return lake.table(PROCESSED_TABLE)


def quarantine_month(
    lake: Lake, delivery: Delivery, year_month: str, specs: Sequence[SourceSpec] = DEFAULT_SPECS
) -> DataFrame:
    """Set the month's dropped rows aside, with reasons, in
    ``quarantine_rejected_trips`` beside the processed table (which is not touched)."""
    sources = [(spec, delivery.month_file(spec, year_month)) for spec in specs]
    validate_sources(lake.spark, sources)
    lake.write_quarantine_month(rejected_rows(sources, Period.month(year_month)), year_month)
    return lake.table(QUARANTINE_TABLE)
