"""Fraud screening: large amounts, bursts, and spending in different cities within a short time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.feeds import CUSTOMER_KEY
from tidemark.functions import parse_iso_utc

KEY = CUSTOMER_KEY
# Longer slots repeat fewer rows, shorter ones spread a busy customer over more tasks.
SLOT_SPANS = 2


def comparable_city(city: Column) -> Column:
    """The city without regard to case and outer spaces or tabs; NULL if nothing is left."""
    name = F.lower(F.trim(city, F.lit(" \t")))
    return F.when(name != "", name)


def recent_activity(rows: DataFrame, span_seconds: int, count: int) -> DataFrame:
    """Adds two times of the same customer, each NULL or older if it isn't within ``span_seconds`` before the row.

    ``nth_last``: of the last ``count`` rows up to this one, the time of the first.
    ``elsewhere``: the last time in another city. ``rows`` have ``customer_id``,
    ``event_time`` and ``_city``. Rows of the same time count for each other.

    Time is cut into slots of a few spans, and a customer's slots go to different
    tasks. Rows in the last span of a slot are also sent to the next one. A slot is
    read once in order of time with running values, so the work grows with the rows
    even if a slot holds very many.
    """
    def slot(seconds: Column) -> Column:
        return F.floor(seconds / F.lit(SLOT_SPANS * span_seconds))

    at, copy = F.unix_seconds("event_time"), F.col("_copy")
    needed = (rows.withColumn("_copy", F.explode(F.array(F.lit(False), F.lit(True))))
              .where(~copy | (slot(at + span_seconds) != slot(at))))
    # Rows without a time are in no slot; their hash spreads them, as a customer may have many.
    placed = F.coalesce(slot(F.when(copy, at + span_seconds).otherwise(at)), F.xxhash64(*rows.columns))
    slots = needed.select(
        KEY, "event_time", "_city", "_copy", placed.alias("_slot"),
        *(F.when(~copy, F.col(c)).alias(c) for c in rows.columns if c not in (KEY, "event_time", "_city")))

    in_order = Window.partitionBy(KEY, "_slot").orderBy("event_time")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("_city").isNotNull(), F.col("event_time"))
    steps = slots.select("*", F.lag("event_time", count - 1).over(in_order).alias("_nth"),
                         F.last("_city", ignorenulls=True).over(before).alias("_from"),
                         F.last(known, ignorenulls=True).over(before).alias("_left"))
    # Up to a row, the last change of city left the last other city.
    left = F.when(F.col("_from") != F.col("_city"), F.col("_left"))
    found = steps.withColumns({"nth_last": F.max("_nth").over(so_far), "elsewhere": F.max(left).over(so_far)})
    return found.where(~copy).select(*rows.columns, "nth_last", "elsewhere")


def suspicious(transactions: DataFrame, *, amount_limit: float = 100_000, span_seconds: int = 3600,
               count_limit: int = 5) -> DataFrame:
    """Transactions with at least one of three flags, one row each.

    ``high_value``: the amount reaches the limit and is a number. ``frequent``: the
    customer made ``count_limit`` or more within the span up to this one. ``moved``:
    one of those was in another city; an unknown city differs from none. Rows
    without a readable event time can only be ``high_value``.
    """
    rows = transactions.select("transaction_id", KEY, parse_iso_utc(F.col("event_timestamp")).alias("event_time"), "amount", "city",
                               comparable_city(F.col("city")).alias("_city"))
    since = F.col("event_time") - F.make_dt_interval(secs=F.lit(span_seconds))
    flags = {"high_value": (F.col("amount") >= amount_limit) & ~F.isnan("amount"), "frequent": F.col("nth_last") >= since,
             "moved": F.col("_city").isNotNull() & (F.col("elsewhere") >= since)}
    seen = recent_activity(rows, span_seconds, count_limit)
    return (seen.withColumns({name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()})
            .where("high_value OR frequent OR moved")
            .select("transaction_id", KEY, "event_time", "amount", "city", "high_value", "frequent", "moved"))
