"""Reading deliveries, landing them in the lake, catalog tables and sinks."""

from ridelake.sources.delivery import (
    FILE_MONTH,
    Delivery,
    FileDelivery,
    MissingFile,
    OverlayDelivery,
    TableDelivery,
    scan_months,
    scan_parquet,
)
from ridelake.sources.inventory import (
    file_sizes,
    footer_schemas,
    raw_zone_inventory,
    raw_zone_schemas,
    schema_profile,
)
from ridelake.sources.lake import ERROR, SUCCESS, ExportFailed, Lake, LakeError, Landing, MissingTable, write_rides

__all__ = [
    "ERROR",
    "FILE_MONTH",
    "SUCCESS",
    "Delivery",
    "ExportFailed",
    "FileDelivery",
    "Lake",
    "LakeError",
    "Landing",
    "MissingFile",
    "MissingTable",
    "OverlayDelivery",
    "TableDelivery",
    "file_sizes",
    "footer_schemas",
    "raw_zone_inventory",
    "raw_zone_schemas",
    "scan_months",
    "scan_parquet",
    "schema_profile",
    "write_rides",
]
