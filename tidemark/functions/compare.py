"""Change detection between two versions of a row."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, NULL counting as ''. Exact, case-sensitive text compare."""
    pairs = [empty_if_null(a) != empty_if_null(b) for a, b in zip(left, right, strict=True)]
    return reduce(lambda x, y: x | y, pairs)


def tracked_equal(a: Column, b: Column) -> Column:
    return empty_if_null(a) == empty_if_null(b)
