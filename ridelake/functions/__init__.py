"""Column expressions: timestamp handling, the cleaning rule, formatting."""

from ridelake.functions.formatting import file_name, format_count, headline, raw_key, size_mb
from ridelake.functions.predicates import (
    DROP_REASONS,
    chronological,
    drop_reason,
    in_period,
    inverted,
    keep_rule,
    not_null,
)
from ridelake.functions.timestamps import (
    month_bounds,
    month_end,
    month_start,
    nanos_to_timestamp,
    normalize_timestamp,
    ntz_literal,
    period_bounds,
    previous_year_month,
    year_month_of,
)

__all__ = [
    "DROP_REASONS",
    "chronological",
    "drop_reason",
    "file_name",
    "format_count",
    "headline",
    "in_period",
    "inverted",
    "keep_rule",
    "month_bounds",
    "month_end",
    "month_start",
    "nanos_to_timestamp",
    "normalize_timestamp",
    "not_null",
    "ntz_literal",
    "period_bounds",
    "previous_year_month",
    "raw_key",
    "size_mb",
    "year_month_of",
]
