"""Document fingerprints: every shingle hash in a fixed fraction of the hash range.

Such sketches grow with the document, so they merge by union and tell how much
of a short text a long one contains. Answers are estimates: short shingles and a
fraction of a half leave texts of a few words enough hashes to compare. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 3
FRACTION = 0.5
CHARS_PER_RANGE = 6_000_000


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, fraction: float = FRACTION) -> Column:
    """The shingle hashes of a text in the lowest ``fraction`` of their range, distinct and in order.

    A text with fewer words than a shingle counts as one shingle; the least hash
    always stays, so only texts without words have an empty sketch.
    """
    highest = int(-(1 << 63) + fraction * (1 << 64)) - 1
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        whole = F.array(F.aggregate(h, F.lit(17).cast("bigint"), lambda a, x: F.xxhash64(a, x)))
        rolled = F.transform(F.sequence(F.lit(1), F.size(h) - shingle_words + 1),
                             lambda i: F.xxhash64(*[F.get(h, i + k - 1) for k in range(shingle_words)]))
        return F.when(F.size(h) == 0, F.array().cast("array<bigint>")).when(F.size(h) < shingle_words, whole).otherwise(rolled)

    def below(all_of_them: Column) -> Column:
        kept = F.filter(all_of_them, lambda x: x <= highest)
        return F.when((F.size(kept) == 0) & (F.size(all_of_them) > 0), F.array(F.array_min(all_of_them))).otherwise(
            F.sort_array(F.array_distinct(kept)))

    # A one-element transform names an intermediate value, so that it is computed once.
    return F.get(F.transform(F.array(hashes), lambda h: F.get(F.transform(F.array(shingles(h)), below), F.lit(0))), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles behind two sketches; two empty ones are alike."""
    common = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - common
    return F.when(union == 0, F.lit(1.0)).otherwise(common / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles behind ``a`` that ``b`` has too; 1 if ``a`` is empty."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two texts together."""
    return F.array_sort(F.array_union(a, b))


def to_text(hashes: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, hashes`` with the next document's as ``next_text`` and ``next_hashes``.

    The order is that of ``doc_id``, null last and equal ids by text; after the
    last document comes the first. Null texts are empty. Ids are cut into ranges
    of about equal numbers of documents, so that no task holds the whole order;
    the first text of each range closes the one before.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chars = rows.agg(F.sum(F.char_length("text"))).first()[0] or 0
    shares = [i / (chars // CHARS_PER_RANGE + 1) for i in range(1, chars // CHARS_PER_RANGE + 1)]
    bounds = rows.agg(F.percentile_approx("doc_id", shares, 100_000)).first()[0] if shares else []
    bounds = sorted(set(bounds or []))
    # The range of an id is the number of bounds up to it.
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    rows = rows.withColumn("part", F.when(F.col("doc_id").isNull(), len(bounds)).otherwise(part))
    order = Window.partitionBy("part").orderBy(F.col("doc_id").asc_nulls_last(), "text")
    placed = (rows.withColumn("next_text", F.lead("text").over(order))
              .withColumn("hashes", sketch(F.col("text")))
              .withColumn("next_hashes", F.lead("hashes").over(order)))
    # One row for each range, so both tables below are as small as the list of bounds.
    firsts = rows.groupBy("part").agg(F.min("doc_id").alias("first_id"))
    heads = (rows.join(F.broadcast(firsts.withColumnRenamed("part", "first_part")),
                       (F.col("part") == F.col("first_part")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
             .groupBy("part").agg(F.min("text").alias("head")))
    every = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("part", F.coalesce(F.lead("head").over(Window.orderBy("part")),
                                            F.first("head").over(every)).alias("head"))
    return placed.join(F.broadcast(heads), "part", "left").select(
        "doc_id", "text", "hashes", F.coalesce("next_text", "head").alias("next_text"),
        F.coalesce("next_hashes", sketch(F.col("head"))).alias("next_hashes"))
