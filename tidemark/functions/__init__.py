"""Column expressions shared by the operators; all built-in Spark functions."""

from tidemark.functions.compare import differs, empty_if_null, tracked_equal
from tidemark.functions.rules import all_hold, not_null, positive
from tidemark.functions.timestamps import ISO_DATETIME_PATTERN, parse_iso_utc

__all__ = [
    "ISO_DATETIME_PATTERN", "all_hold", "differs", "empty_if_null", "not_null",
    "parse_iso_utc", "positive", "tracked_equal",
]
