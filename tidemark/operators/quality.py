"""Silver rules, deduplication, lineage stamp and dimension staging."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.feeds import CUSTOMER_KEY, STAGING_LIMITS, TRACKED, Feed
from tidemark.functions import all_hold, not_null, parse_iso_utc, positive
from tidemark.operators.ranking import ascending, first_per_key


def is_valid(feed: Feed) -> Column:
    """The feed's silver rules as one boolean; an undecidable rule counts as failed."""
    return all_hold(not_null(*feed.required) + positive(*feed.positive))


def failed_fields(feed: Feed) -> Column:
    """Names of the fields whose silver rule fails, in the order of the rules."""
    rules = zip((*feed.required, *feed.positive), not_null(*feed.required) + positive(*feed.positive), strict=True)
    return F.array_compact(F.array(*(F.when(~F.coalesce(holds, F.lit(False)), F.lit(name)) for name, holds in rules)))


def validate(df: DataFrame, feed: Feed) -> DataFrame:
    """Rows that pass the silver rules, unchanged, repeats kept.

    Filters on the bare conjunction (a NULL result drops the row just as false does),
    so the not-null and range rules reach the Parquet scan as pushed filters.
    """
    return df.where(reduce(lambda a, b: a & b, not_null(*feed.required) + positive(*feed.positive)))


def rejected(df: DataFrame, feed: Feed) -> DataFrame:
    return df.where(~is_valid(feed))


def dedupe(df: DataFrame, feed: Feed) -> DataFrame:
    """One row per dedup key (exact text, NULLs equal): earliest arrival, then the
    feed's tie-breakers, then the smallest other columns, NULLs last."""
    return first_per_key(df, feed.dedupe_keys, ascending(feed.survivor_order()))


def since(df: DataFrame, ts_col: str, mark_micros: int | None, *, date_parts: bool = False) -> DataFrame:
    """Rows strictly after the mark; all rows without one.

    With ``date_parts`` the bronze ``year/month/day`` columns (UTC date of the same
    clock) get an extra filter, which becomes a partition filter on a partitioned layer.
    """
    if mark_micros is None:
        return df
    mark = F.timestamp_micros(F.lit(mark_micros))
    cond = F.col(ts_col) > mark
    if date_parts:
        utc_date = (datetime(1970, 1, 1) + timedelta(microseconds=mark_micros)).date()  # in any session zone
        cond = cond & (F.make_date("year", "month", "day") >= F.lit(utc_date))
    return df.where(cond)


def between_marks(df: DataFrame, ts_col: str, low_micros: int | None, high_micros: int) -> DataFrame:
    """Rows with low < ts <= high (no lower bound when ``low_micros`` is None)."""
    high = F.timestamp_micros(F.lit(high_micros))
    return since(df, ts_col, low_micros).where(F.col(ts_col) <= high)


def on_days(df: DataFrame, first: date, last: date) -> DataFrame:
    """Rows whose ``year/month/day`` lies in a range of days.

    The date itself can't be compared before a row is read. The same range as plain
    comparisons of the three columns lets the scan skip files and row groups of other days.
    """
    bounds = [f"(year {sign} {d.year} OR year = {d.year} AND (month {sign} {d.month} OR month = {d.month} AND day {sign}= {d.day}))"
              for sign, d in ((">", first), ("<", last))]
    return df.where(" AND ".join(bounds)).where(F.make_date("year", "month", "day").between(F.lit(first), F.lit(last)))


def stamp_lineage(df: DataFrame, run_ts: Column, source_layer: str = "bronze") -> DataFrame:
    return df.withColumns({"processed_timestamp": run_ts, "source_layer": F.lit(source_layer)})


def refine_rows(increment: DataFrame, feed: Feed, run_ts: Column) -> DataFrame:
    """Bronze increment to silver rows: validate, deduplicate, stamp lineage."""
    return stamp_lineage(dedupe(validate(increment, feed), feed), run_ts)


def stage_latest(silver: DataFrame) -> DataFrame:
    """Each customer's newest update: greatest parsed update time (NULLs last), then the
    latest arrival, then the smallest tracked values. Update time comes out parsed."""
    parsed = silver.withColumn("_update_ts", parse_iso_utc(F.col("update_timestamp")))
    order = [F.col("_update_ts").desc_nulls_last(), F.col("ingestion_time").desc_nulls_last(),
             *ascending(TRACKED)]
    latest = first_per_key(parsed, [CUSTOMER_KEY], order)
    return latest.select(CUSTOMER_KEY, *TRACKED, F.col("_update_ts").alias("update_timestamp"))


def length_violations(staged: DataFrame, limits: dict[str, int] = STAGING_LIMITS) -> DataFrame:
    """One row per staged customer and column whose value exceeds its limit in characters."""
    checks = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.length(F.col(name)).alias("value_length"),
                 F.lit(limit).alias("max_length"))
        for name, limit in limits.items()
    ])
    return (staged.select(CUSTOMER_KEY, F.inline(checks))
            .where(F.col("value_length") > F.col("max_length"))
            .select(CUSTOMER_KEY, "column_name", F.col("value_length").cast("int"),
                    F.col("max_length").cast("int")))
