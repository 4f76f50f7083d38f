"""Validation rules as boolean columns. A rule that yields NULL counts as failed."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_null(*names: str) -> list[Column]:
    return [F.col(n).isNotNull() for n in names]


def positive(*names: str) -> list[Column]:
    # NaN > 0 holds in Spark, so NaN passes; NULL, zero and negatives fail.
    return [F.col(n) > 0 for n in names]


def all_hold(rules: list[Column]) -> Column:
    return F.coalesce(reduce(lambda a, b: a & b, rules), F.lit(False))
