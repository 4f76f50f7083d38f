"""Phrases whose words belong together, mined from counts of all short word sequences.

Counts are kept as streams sorted by phrase. Read in prefix order, a stream meets
the counts of what each phrase begins with and of what extends it to the right;
read in suffix order, those of what it ends with and of what extends it to the
left. Each is one merge join of two sorted streams.

Only sequences that are frequent in all texts together become rows. Documents are
dealt into buckets, and a bucket first asks which of its sequences those are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import shards
from tidemark.llm.components import written
from tidemark.llm.text_arrays import are_in, gather, hash_spans, hash_windows, lower, mix, split_words, strings, utf8

# No phrase goes over these; space and tab only part its words.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*(ord(c) for c in ".,;:!?"), *range(0x0A, 0x0E)]] = True
# A bucket asks by the upper 48 bits of its hashes. Two that agree there by chance only make more rows to count.
ASKED_BITS = np.uint64((1 << 64) - (1 << 16))


def _sequences(table: pa.Table, longest: int):
    """The words of a bucket and all their sequences.

    Returns the bytes, start and end of each word, the text of each word, and for
    each length the place and hash of every sequence. Hashes differ by language.
    """
    raw, offsets = utf8(table["text"])
    raw = lower(raw)
    borders = np.unique(np.concatenate([offsets, np.flatnonzero(PIECE_ENDS[raw]) + 1]))
    raw = np.where(PIECE_ENDS[raw], np.uint8(0x20), raw)
    starts, ends, first = split_words(raw, borders)
    text = np.searchsorted(offsets, starts, side="right") - 1
    names, name_offsets = utf8(table["lang"])
    language = mix(hash_spans(names, name_offsets[:-1], name_offsets[1:]))[text]
    words = hash_spans(raw, starts, ends) ^ language
    return raw, starts, ends, text, [hash_windows(words, first, n) for n in range(1, longest + 1)]


def phrase_counts(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang, words, phrase, n`` of every sequence of up to ``longest`` words that occurs ``least`` times or more.

    Rows with 0 words hold the number of all words of a language.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets = size // shards.BUCKET_BYTES + 1
    layout = shards.Layout(buckets, (buckets - 1).bit_length(), size)
    # Copies of one text are spread by their ids.
    key = F.xxhash64("text", *(c for c in docs.columns if c == "doc_id"))
    dealt = docs.select(F.pmod(key, F.lit(buckets)).cast("int").alias("bucket"),
                        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def ask(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        keys, count = np.unique(np.concatenate([h for _, h in _sequences(table, longest)[4]]) & ASKED_BITS, return_counts=True)
        # Up to the limit is enough to tell whether all buckets together reach it.
        count = np.minimum(count, least).astype(np.min_scalar_type(least))
        parts = layout.cut(keys)
        return pa.table({"shard": pa.array([s for s, _, _ in parts], pa.int32()),
                         "bucket": pa.array([key[0].as_py()] * len(parts), pa.int32()),
                         "hashes": pa.array([shards.pack_sorted(keys[a:b]) for _, a, b in parts], pa.binary()),
                         "counts": pa.array([count[a:b].tobytes() for _, a, b in parts], pa.binary())})

    def answer(key: tuple[pa.Scalar], questions: pa.Table) -> pa.Table:
        asked = [shards.unpack_sorted(x.as_py(), np.uint64) for x in questions["hashes"]]
        count = np.concatenate([np.frombuffer(x.as_py(), np.min_scalar_type(least)) for x in questions["counts"]])
        _, of_key = np.unique(np.concatenate(asked), return_inverse=True)
        frequent = np.bincount(of_key, count)[of_key] >= least
        return shards.answer_table(questions, 0, np.split(frequent, np.cumsum([len(x) for x in asked])[:-1]))

    def collect(key: tuple[pa.Scalar], table: pa.Table, answers: pa.Table) -> pa.Table:
        raw, starts, ends, text, sequences = _sequences(table, longest)
        # With counts it sorts, which takes far less time than the hash table that it builds without.
        keys, _ = np.unique(np.concatenate([h for _, h in sequences]) & ASKED_BITS, return_counts=True)
        keys = keys[shards.read_answers(answers, 0, layout.cut(keys), len(keys))]
        lang = table["lang"].combine_chunks()
        totals = pa.table({"lang": lang.take(pa.array(text)), "n": np.ones(len(text), np.int64)}).group_by("lang").aggregate([("n", "sum")])
        out = [pa.table({"lang": totals["lang"], "words": pa.array([0] * len(totals), pa.int32()),
                         "phrase": pa.array([""] * len(totals), pa.string()), "n": totals["n_sum"]})]
        # All words with one space after each, so that a sequence is one span.
        spaced, place = gather(np.append(raw, np.uint8(0x20)), starts, ends + 1)
        spaced[place[1:] - 1] = 0x20
        for size_, (at, hashes) in enumerate(sequences, 1):
            if not len(keys):
                break
            distinct, first, n = np.unique(hashes, return_index=True, return_counts=True)
            frequent = are_in(distinct & ASKED_BITS, keys)
            at, n = at[first[frequent]], n[frequent]
            out.append(pa.table({"lang": lang.take(pa.array(text[at])), "words": pa.array([size_] * len(at), pa.int32()),
                                 "phrase": strings(spaced, place[at], place[at + size_] - 1), "n": n}))
        return pa.concat_tables(out)

    by_bucket = dealt.groupBy("bucket")
    answers = (by_bucket.applyInArrow(ask, "shard int, bucket int, hashes binary, counts binary")
               .groupBy("shard").applyInArrow(answer, shards.ANSWERS))
    found = by_bucket.cogroup(answers.groupBy("bucket")).applyInArrow(collect, "lang string, words int, phrase string, n bigint")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where(f"words = 0 OR n >= {least}")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, most: int = 2000, covered: int = 80) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of the ``most`` best phrases of each language.

    Phrases have 2 to ``longest`` words, A-Z in lower case, and occur ``a`` times,
    at least ``least``. Of all cuts in two the one with the lowest score counts:
    two million times ``a`` over the counts of both parts, ``l`` and ``r``,
    rounded down; the first of equal ones. ``n`` is the number of all words of the
    language. A phrase within a longer one that has ``covered`` percent of its
    occurrences is left out. Equal scores go by ``a``, then by phrase.

    Null texts have no words; a null language counts as ``und``. Repeated rows
    count each time. Only ``lang`` and ``text`` matter of the columns, and
    ``doc_id``, if there is one, for spreading copies. A task holds one bucket of
    texts, or a single text that is longer.
    """
    counts = written(phrase_counts(docs, least, longest), "phrase-counts")
    phrases = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
    known = counts.where("words > 0")
    begins = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")).hint("merge")
    ends = known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")).hint("merge")
    # Exact whole numbers of up to 38 digits.
    score = F.expr("cast(a AS decimal(20, 0)) * 2000000 div cast(l + r AS decimal(20, 0))")
    scored = (cuts.join(begins, ["lang", "left"]).join(ends, ["lang", "rest"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # A longer phrase has each of its parts at least as often as itself, so one more word on either side decides.
    longer = (cuts.where("k = words - 1").select("lang", F.col("left").alias("phrase"), F.col("a").alias("extended"))
              .unionAll(cuts.where("k = 1").select("lang", "rest", "a"))
              .groupBy("lang", "phrase").agg(F.max("extended").alias("extended")))
    free = scored.join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        f"extended IS NULL OR cast(extended AS decimal(20, 0)) * 100 < cast(a AS decimal(20, 0)) * {covered}")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where("words = 0").select("lang", "n")
    return (free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
