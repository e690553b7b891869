"""ridelake: land, clean, combine and report monthly trip files of ride
services with Spark's DataFrame and SQL APIs."""

from ridelake.model import DEFAULT_SPECS, FHV, FHVHV, GREEN, YELLOW, Period, SourceSpec

__all__ = ["DEFAULT_SPECS", "FHV", "FHVHV", "GREEN", "YELLOW", "Period", "SourceSpec"]
