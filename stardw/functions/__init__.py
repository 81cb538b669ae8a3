"""Column expressions shared by every job: keys, UTC times, orderings, predicates."""

from stardw.functions.keys import (
    UNKNOWN_SK,
    month_of,
    surrogate_key,
    ts_literal,
    utc_date,
    utc_instant,
    utc_text,
    utc_wall,
    version_key,
)
from stardw.functions.predicates import changed, changed_columns, values_differ

__all__ = [
    "UNKNOWN_SK",
    "changed",
    "changed_columns",
    "month_of",
    "surrogate_key",
    "ts_literal",
    "utc_date",
    "utc_instant",
    "utc_text",
    "utc_wall",
    "values_differ",
    "version_key",
]
