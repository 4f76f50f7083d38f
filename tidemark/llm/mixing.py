"""Mixing sources to target weights along a curriculum that changes over time.

Every source has a share of the words to train on and a schedule that says how
its weight drifts during training. The integral of the schedule is the source's
cumulative demand; its inverse gives the moment at which a document's words are
due, and documents are range-sorted by that moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 1_000


def _cycled(values: tuple[float, ...], place: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (place % len(values) + 1).cast("int")).cast("double")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], drifts: tuple[float, ...],
                   share: float, most_repeats: float) -> DataFrame:
    """``source, source_size, target, drift``: the words to take from each source.

    Sources get the weights in turn, in the order of their names' code points,
    null last. A target stops at ``most_repeats`` times the source's size and the
    excess goes to the others by weight: targets are ``min(cap, level * weight)``
    at the one level that gives ``share`` times all words.
    """
    one_row = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = (sizes.withColumn("place", F.row_number().over(one_row) - 1)
              .withColumn("weight", _cycled(weights, F.col("place")))
              .withColumn("drift", _cycled(drifts, F.col("place")))
              .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    # Sources fill up in the order of full_at; the level is the first that the rest can bear.
    filling = Window.orderBy("full_at", "place")
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("level", left / open_weight)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level")))
                        .over(everything)["level"])
            .select("source", "source_size", "drift",
                    F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")).alias("target")))


def _moment(taken: Column, target: Column, drift: Column) -> Column:
    """When a source's demand reaches a number of words, from 0 to 1.

    Its weight at time t is 1 + drift * (1 - 2t) times its mean, so the demand
    is t + drift * t * (1 - t) of the target, which this inverts.
    """
    part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), taken / target))
    root = F.sqrt(F.greatest(F.lit(0.0), F.pow(1 + drift, F.lit(2)) - 4 * drift * part))
    return F.when(target > 0, F.coalesce(2 * part / F.nullif(1 + drift + root, F.lit(0.0)), F.lit(0.0)))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), drifts: tuple[float, ...] = (0.5, 0.0, -0.5),
        share: float = 1.5, most_repeats: float = 2, key: str = "doc_id") -> DataFrame:
    """What the mix takes of each document, and when.

    Returns ``doc_id, source, size, source_size, target, taken, position,
    second_position``. A source is a stream of its documents in an order drawn
    from their ids, over and over until its target is reached; ``taken`` counts
    the words of a document in that stretch, repeats included, so that only the
    last document of a source is taken in part. ``position`` and
    ``second_position`` are the moments, from 0 to 1, at which its first and
    second pass start, null if it has none.

    A null text has size 0 and is never taken; null sources count as one source;
    rows that are equal are taken like different documents. An empty table gives
    an empty result. Drifts lie from -1 to 1, ``most_repeats`` is at most 2.
    ``key`` names a column that tells rows apart where ids don't; it is returned too.
    """
    if not 0 < most_repeats <= 2:
        raise ValueError("most_repeats must be over 0 and at most 2")
    ids = list(dict.fromkeys(("doc_id", key)))
    # Rows without an id are spread by what else they have.
    order = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64(key, F.col("text").cast("string")))
    rows = docs.select(
        *ids, order.alias("at"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORDS)), F.lit(0)).cast("bigint").alias("size"))
    # Cumulative sizes without a window over a whole source: slices of the order first, then rows in a slice.
    slices = max(1, docs.count() // ROWS_PER_SLICE)
    rows = rows.withColumn("slice", F.pmod(F.shiftrightunsigned("at", 33), F.lit(slices)))
    by_slice = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    up_to = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    by_slice = by_slice.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(up_to), F.lit(0)))
    targets = source_targets(by_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, drifts, share, most_repeats)
    plan = (by_slice.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select("s.source", "slice", "slice_start", "source_size", "target", "drift"))
    in_slice = (Window.partitionBy("source", "slice").orderBy("at", "doc_id", "size", *ids[1:])
                .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("start", F.coalesce(F.sum("size").over(in_slice), F.lit(0))).alias("r")
              .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.slice") == F.col("p.slice")))
              .select(*ids, "r.source", "size", "source_size", "target", "drift",
                      (F.col("start") + F.col("slice_start")).alias("start")))

    def words(start: Column) -> Column:
        room = F.floor(F.col("target")).cast("bigint") - start
        return F.greatest(F.lit(0), F.least(F.col("size"), room))

    again = F.col("start") + F.col("source_size")
    return placed.select(
        *ids, "source", "size", "source_size", "target", (words(F.col("start")) + words(again)).alias("taken"),
        F.when(words(F.col("start")) > 0, _moment(F.col("start"), F.col("target"), F.col("drift"))).alias("position"),
        F.when(words(again) > 0, _moment(again, F.col("target"), F.col("drift"))).alias("second_position"))


def training_order(docs: DataFrame, mixed: DataFrame, position: str | None = None, key: str = "doc_id") -> DataFrame:
    """The documents that a mix takes, each as often as it does, range-sorted by position.

    The last document of a source stays whole. Columns are those of ``docs``,
    whose ``key`` must be unique and not null. ``position`` names one more for the moment of each
    row, which tables need: their files are not read in the order of writing.
    """
    moments = mixed.where(F.col("position").isNotNull()).select(
        F.col(key).alias("_taken_id"),
        F.explode(F.array_compact(F.array("position", "second_position"))).alias("_moment"))
    return (docs.join(moments, docs[key] == F.col("_taken_id"))
            .repartitionByRange("_moment", "_taken_id").sortWithinPartitions("_moment", "_taken_id")
            .select(*[docs[c] for c in docs.columns], *([F.col("_moment").alias(position)] if position else [])))
