"""Type-2 slowly changing dimension maintenance, entirely in Spark.

Semantics of one merge at run time R, per staged business key:
  no current row            -> open a version [R, NULL)
  differs from a current row -> close every current row at R, open a version [R, NULL)
  equal to its current row  -> nothing
Keys that are not staged are never touched; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.feeds import CUSTOMER_KEY, TRACKED
from tidemark.functions import differs
from tidemark.operators.keys import number_rows
from tidemark.session import materialize

KEY = CUSTOMER_KEY
DIMENSION_COLUMNS = schemas.names(schemas.CUSTOMER_DIMENSION)
CLASS_ORDER = {"new": 0, "changed": 1}


def current_rows(dim: DataFrame) -> DataFrame:
    """Open versions: rows flagged current (a NULL flag is not current; pushed to the scan)."""
    return dim.where(F.col("is_current"))


def closed_rows(dim: DataFrame) -> DataFrame:
    return dim.where(~F.coalesce(F.col("is_current"), F.lit(False)))


def classify(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged rows plus ``change_class``: 'new', 'changed' or 'unchanged'.

    One left join of staged rows to current rows, then a per-key aggregate that
    reuses the join's hash partitioning: each side is scanned and shuffled once.
    A key with several current rows is 'changed' if it differs from any of them.
    """
    current = current_rows(dim).select(KEY, F.lit(True).alias("_has_current"),
                                       *[F.col(c).alias(f"_cur_{c}") for c in TRACKED])
    change = differs([F.col(c) for c in TRACKED], [F.col(f"_cur_{c}") for c in TRACKED])
    carried = [c for c in staged.columns if c != KEY]
    per_key = (staged.join(current, KEY, "left")
               .groupBy(KEY)
               .agg(*[F.first(c).alias(c) for c in carried],
                    F.max("_has_current").alias("_has_current"),
                    F.max(F.when(F.col("_has_current"), change)).alias("_changed")))
    return (per_key.withColumn("change_class",
                               F.when(F.col("_has_current").isNull(), "new")
                               .when(F.col("_changed"), "changed")
                               .otherwise("unchanged"))
            .select(KEY, *carried, "change_class"))


def changed_rows(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged rows differing from at least one current row of their key (the change set)."""
    return classify(staged, dim).where(F.col("change_class") == "changed").drop("change_class")


def next_key_base(dim: DataFrame) -> Column:
    """Largest surrogate key in use (0 for an empty dimension), fetched as one scalar."""
    top = dim.agg(F.coalesce(F.max("customer_sk"), F.lit(0)).alias("m")).first()["m"]
    return F.lit(int(top)).cast("long")


def open_versions(rows: DataFrame, run_ts: Column, start_sk: Column) -> DataFrame:
    """New current versions valid from R. Keys follow ``start_sk``: new keys first, then
    changed keys, each by business key. ``rows`` carries ``change_class``."""
    ranked = rows.withColumn("_class_rank", F.when(F.col("change_class") == "new", 0).otherwise(1))
    numbered = number_rows(ranked, ["_class_rank", KEY], start_sk, "customer_sk")
    return numbered.select(
        "customer_sk", KEY, *TRACKED,
        run_ts.alias("effective_from"), F.lit(None).cast("timestamp").alias("effective_to"),
        F.lit(True).alias("is_current"), run_ts.alias("created_at"),
    )


def new_rows(staged: DataFrame, dim: DataFrame, run_ts: Column) -> DataFrame:
    """First versions for staged keys without a current row, numbered after max(customer_sk)."""
    fresh = classify(staged, dim).where(F.col("change_class") == "new")
    return open_versions(fresh, run_ts, next_key_base(dim))


def expire(current: DataFrame, changed_keys: DataFrame, run_ts: Column) -> DataFrame:
    """Every current row with ``_closing`` set when its key changed; closed rows get
    effective_to = R and is_current false. Other rows pass through unchanged."""
    marks = changed_keys.select(KEY).distinct().withColumn("_closing", F.lit(True))
    joined = current.join(marks, KEY, "left")
    closing = F.coalesce(F.col("_closing"), F.lit(False))
    return joined.select(
        *[F.when(closing, run_ts).otherwise(F.col(c)).alias(c) if c == "effective_to"
          else F.when(closing, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
          else F.col(c) for c in DIMENSION_COLUMNS],
        closing.alias("_closing"),
    )


def rows_to_expire(staged: DataFrame, dim: DataFrame, run_ts: Column) -> DataFrame:
    """Current rows that a changed staged row closes, with their closing time set."""
    changed = classify(staged, dim).where(F.col("change_class") == "changed")
    return expire(current_rows(dim), changed, run_ts).where("_closing").drop("_closing")


def merge_current(current: DataFrame, classified: DataFrame, run_ts: Column, start_sk: Column) -> DataFrame:
    """Apply one merge to the current rows only. Output has a ``state`` column:
    'current' for the new set of open versions, 'closed' for rows closed by this run.
    Closed history never needs rewriting, so a run touches only open versions."""
    opened = open_versions(classified.where(F.col("change_class").isin("new", "changed")), run_ts, start_sk)
    changed = classified.where(F.col("change_class") == "changed")
    touched = expire(current.select(*DIMENSION_COLUMNS), changed, run_ts)
    return (touched.withColumn("state", F.when(F.col("_closing"), "closed").otherwise("current"))
            .drop("_closing")
            .unionByName(opened.withColumn("state", F.lit("current"))))


def scd2_merge(dim: DataFrame, staged: DataFrame, run_ts: Column, classified: DataFrame | None = None) -> DataFrame:
    """The whole dimension after merging ``staged`` (one row per key) at run time R."""
    classified = classified if classified is not None else materialize(classify(staged, dim))
    merged = merge_current(current_rows(dim), classified, run_ts, next_key_base(dim)).drop("state")
    return closed_rows(dim).select(*DIMENSION_COLUMNS).unionByName(merged)


def empty_dimension(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.CUSTOMER_DIMENSION)
