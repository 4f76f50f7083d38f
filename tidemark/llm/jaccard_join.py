"""Join of near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles have one order for all documents, rare ones first. Two similar sets
then share at least k shingles among the first few more than k of each: their
k-prefixes. Every document picks its own k by the estimated cost of its
candidates: a longer prefix lets fewer pairs through to verification.

The result is the classes that the links make. Copies are one set from the
start. The others are compared with few members of each class first and class
by class after that, so that a large group of near copies isn't spelled out in
pairs, yet no link between two classes is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import shards
from tidemark.llm.components import components, interpreted, no_links, written
from tidemark.llm.text_arrays import give_back_memory, hash_spans, hash_windows, lower, mix, pieces, split_words, utf8

# Shingle counts are estimated in a table of fixed size: 2 ** 20 cells, kept as one byte each.
CELL_BITS = 20
CELL_PARTS = 16
LONGEST = 8
VERIFY_COST = 20.0
SUMMARY_CELLS = 256
# Sets are compared by the upper 48 bits of their hashes.
KEPT_SHIFT = np.uint64(16)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's start.

    A text with fewer words than a shingle has all of them as one.
    """
    raw, offsets = utf8(texts)
    raw = lower(raw)
    starts, ends, first = split_words(raw, offsets)
    hashes = hash_spans(raw, starts, ends)
    at, shingles = hash_windows(hashes, first, words)
    text = np.searchsorted(first, at, side="right") - 1
    count = np.diff(first)
    for size in range(1, words):
        short = np.flatnonzero(count == size)
        total = hashes[first[short]]
        for k in range(1, size):
            total = mix(total) + hashes[first[short] + k]
        shingles = np.concatenate([shingles, mix(total + np.uint64(size))])
        text = np.concatenate([text, short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def summary(shingles: np.ndarray) -> np.ndarray:
    """How many of the hashes fall into each cell, 255 meaning that many or more.

    Two sets share at most the sum of the lesser counts.
    """
    counts = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=SUMMARY_CELLS)
    return np.minimum(counts, 255).astype(np.uint8)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, digest``: the size of each document's set and a hash of its members."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces(whole, most_bytes=1 << 20)):
            shingles, first = shingle_sets(batch["text"], words)
            sums = np.zeros(len(shingles) + 1, np.uint64)
            np.cumsum(mix(shingles ^ np.uint64(0x5DEECE66D)), out=sums[1:])
            digest = mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(first)), pa.array(digest.view(np.int64))],
                                             ["doc_id", "n_shingles", "digest"])
        give_back_memory()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, digest bigint")


def frequency_levels(docs: DataFrame, words: int) -> np.ndarray:
    """For each cell of shingle hashes, twice the binary logarithm of its number of shingles in all texts."""
    size = (1 << CELL_BITS) // CELL_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in (part for whole in batches for part in pieces(whole, most_bytes=1 << 20)):
            raw, offsets = utf8(batch["text"])
            raw = lower(raw)
            starts, ends, first = split_words(raw, offsets)
            _, shingles = hash_windows(hash_spans(raw, starts, ends), first, words)
            counts += np.bincount(_cells(shingles), minlength=1 << CELL_BITS).astype(np.uint32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(CELL_PARTS), pa.int32()),
             pa.array([shards.pack(counts[i * size:(i + 1) * size]) for i in range(CELL_PARTS)], pa.binary())],
            ["part", "counts"])
        give_back_memory()

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in tables:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                total[part] = total.get(part, 0) + shards.unpack(counts, np.uint32).astype(np.int64)
        for part, counts in total.items():
            level = np.round(2 * np.log2(counts + 1)).astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([level], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    rows = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, schema)
            .repartition("part").mapInArrow(add, schema).collect())  # 2 ** 20 bytes in all
    levels = np.zeros(1 << CELL_BITS, np.uint8)
    for part, counts in rows:
        levels[part * size:(part + 1) * size] = np.frombuffer(counts, np.uint8)
    return levels


def prefix_lengths(levels: np.ndarray, first: np.ndarray, percent: int, usual: float) -> tuple[np.ndarray, np.ndarray]:
    """k of each document, and the length of its k-prefix.

    ``levels`` are those of the ordered shingles, ``usual`` the count of a cell
    that holds only rare ones. At most sum / k documents share k of the
    shingles whose lists have ``sum`` entries together; k is the one for which
    reading the lists and verifying that many is cheapest.
    """
    n = np.diff(first)
    spare = n - (percent * n + 99) // 100
    lists = np.concatenate([[0], np.cumsum(np.maximum(2.0 ** (levels / 2) - 1.5 * usual, 0.01))])
    best, best_cost = np.ones(len(n), np.int64), np.full(len(n), np.inf)
    for k in range(1, LONGEST + 1):
        entries = lists[first[:-1] + np.minimum(spare + k, n)] - lists[first[:-1]]
        cost = np.where(k <= n - spare, entries * (1 + VERIFY_COST / k) + 0.5 * k, np.inf)
        better = cost < best_cost
        best[better], best_cost[better] = k, cost[better]
    return best, np.minimum(spare + best, n)


def candidates(docs: DataFrame, chosen: DataFrame, words: int, percent: int) -> DataFrame:
    """Documents that share a prefix shingle with another one.

    Returns ``doc_id, n, k, shared, rest, cells, shingles``: the size of the set,
    the document's k, the prefix shingles that occur in other prefixes too, how
    many shingles the set has from each of those on, the number of shingles in
    each of SUMMARY_CELLS cells, and all hashes. Only documents in ``chosen``
    take part.
    """
    rows, layout = shards.bucketed(docs.withColumn("doc_id", F.col("doc_id").cast("bigint")))
    levels = frequency_levels(docs, words)
    usual = float(np.median(2.0 ** (levels / 2)))

    def prefixes(table: pa.Table, members: pa.Table):
        known = np.isin(shards.ids_in_order(table), members["doc_id"].to_numpy())
        table = shards.in_order(table.filter(pa.array(known)))
        shingles, first = shingle_sets(table["text"], words)
        level = levels[_cells(shingles)]
        order = np.lexsort((shingles, level, np.repeat(np.arange(len(table)), np.diff(first))))
        shingles, level = shingles[order], level[order]
        k, length = prefix_lengths(level, first, percent, usual)
        inside = np.flatnonzero(np.arange(len(shingles)) < np.repeat(first[:-1] + length, np.diff(first)))
        keys, count = np.unique(shingles[inside], return_counts=True)
        return table, shingles, first, k, inside, keys, count

    def ask(key: tuple[pa.Scalar], table: pa.Table, members: pa.Table) -> pa.Table:
        keys = prefixes(table, members)[5]
        give_back_memory()
        parts = layout.cut(keys)
        return pa.table({"shard": pa.array([s for s, _, _ in parts], pa.int32()),
                         "bucket": pa.array([key[0].as_py()] * len(parts), pa.int32()),
                         "hashes": pa.array([shards.pack_sorted(keys[a:b]) for _, a, b in parts], pa.binary())})

    def answer(key: tuple[pa.Scalar], questions: pa.Table) -> pa.Table:
        asked = [shards.unpack_sorted(x.as_py(), np.uint64) for x in questions["hashes"]]
        _, of_key, count = np.unique(np.concatenate(asked), return_inverse=True, return_counts=True)
        return shards.answer_table(questions, 0, np.split(count[of_key] > 1, np.cumsum([len(x) for x in asked])[:-1]))

    def collect(key: tuple[pa.Scalar], table: pa.Table, right: pa.Table) -> pa.Table:
        has_id = right["doc_id"].is_valid()
        table, shingles, first, k, inside, keys, count = prefixes(table, right.filter(has_id))
        answers = right.filter(right["kind"].is_valid())
        common = shards.read_answers(answers, 0, layout.cut(keys), len(keys)) | (count > 1)
        inside = inside[common[np.searchsorted(keys, shingles[inside])]]
        cut = np.searchsorted(inside, first)
        some = np.flatnonzero(np.diff(cut))
        sets = [np.sort(shingles[first[i]:first[i + 1]]) for i in some]
        give_back_memory()
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(some)), "n": np.diff(first)[some], "k": k[some],
            "shared": pa.array([shingles[inside[cut[i]:cut[i + 1]]].view(np.int64) for i in some], pa.list_(pa.int64())),
            "rest": pa.array([first[i + 1] - inside[cut[i]:cut[i + 1]] for i in some], pa.list_(pa.int64())),
            "cells": pa.array([summary(x).tobytes() for x in sets], pa.binary()),
            "shingles": pa.array([shards.pack_sorted(x >> KEPT_SHIFT) for x in sets], pa.binary())})

    by_bucket = rows.groupBy("bucket")
    members = chosen.select(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(layout.buckets)).cast("int").alias("bucket"),
                            "doc_id")
    answers = (by_bucket.cogroup(members.groupBy("bucket")).applyInArrow(ask, "shard int, bucket int, hashes binary")
               .groupBy("shard").applyInArrow(answer, shards.ANSWERS))
    right = answers.unionByName(members, allowMissingColumns=True)
    return by_bucket.cogroup(right.groupBy("bucket")).applyInArrow(
        collect, "doc_id bigint, n bigint, k bigint, shared array<bigint>, rest array<bigint>, cells binary, "
                 "shingles binary")


def _both(pairs: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs ``u, v`` with the columns of the one as ``u_...`` and of the other as ``v_...``."""
    for side in "uv":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns)), side)
    return pairs.select("u", "v", *(f"{side}_{c}" for side in "uv" for c in columns))


def _filtered(pairs: DataFrame, test: Callable[..., bool], columns: list[str]) -> DataFrame:
    """The pairs whose values pass a test of ``u``'s values and then ``v``'s."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 64) for whole in batches for i in range(0, whole.num_rows, 64)):
            values = [batch[f"{side}_{c}"].to_pylist() for side in "uv" for c in columns]
            yield batch.select(["u", "v"]).filter(pa.array([test(*x) for x in zip(*values, strict=True)], pa.bool_()))
        give_back_memory()

    return pairs.mapInArrow(run, "u bigint, v bigint")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u, v`` of documents that are similar.

    Prefixes and summaries, which are short, rule out most pairs; the sets of
    the others are compared. Neither test can lose a similar pair.
    """
    def alike(common: int, a: int, b: int) -> bool:
        return 100 * common >= percent * (a + b - common)

    def possible(n_a, k_a, shared_a, cells_a, n_b, k_b, shared_b, cells_b) -> bool:
        if len(set(shared_a).intersection(shared_b)) < min(k_a, k_b):
            return False
        least = np.minimum(np.frombuffer(cells_a, np.uint8), np.frombuffer(cells_b, np.uint8))
        return int(least.max()) == 255 or alike(int(least.sum()), n_a, n_b)

    def similar(a, b) -> bool:
        a, b = shards.unpack_sorted(a, np.uint64), shards.unpack_sorted(b, np.uint64)
        return alike(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))

    short = ["n", "k", "shared", "cells"]
    left = written(_filtered(_both(pairs, sets, short), possible, short), "pairs")
    # Only the sets in question travel. Spark sends their ids to the scan if it finds them small.
    ids = written(left.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(), "ids")
    return _filtered(_both(left, sets.join(ids, "doc_id", "left_semi"), ["shingles"]), similar, ["shingles"])


def may_reach(rest: Column, n: Column, other_n: Column, percent: int) -> Column:
    """Whether two sets of these sizes can be similar when the one has ``rest`` shingles from their first common one on."""
    return rest * (100 + percent) >= percent * (n + other_n)


def by_size(lists: DataFrame, percent: int) -> DataFrame:
    """The lists, each cut into lists of sets whose sizes allow them to be similar.

    A band reaches from a size to the largest that may still be similar to it, so
    similar sets lie in the same band or in neighbouring ones. Each list holds
    two neighbouring bands. Most documents that have a shingle in common by
    chance differ in size and so share no list.
    """
    width = math.log(100 / percent) + 1e-9  # a little more, as logarithms are rounded
    band = F.floor(F.log("n") / width)
    return (lists.withColumn("band", F.explode(F.array(band, band + 1)))
            .withColumn("shingle", F.xxhash64("shingle", "band")).drop("band"))


def useful_lists(lists: DataFrame, percent: int) -> DataFrame:
    """The lists without what can't show a new pair.

    The documents of a shared passage mostly have the same shingles in common:
    of lists with the same members only the first in the order stays, where the
    members have the most shingles left. A document leaves a list when it has
    too few left there to be similar to even the smallest set.
    """
    members = lists.groupBy("shingle").agg(
        F.count("*").alias("c"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("h"),
        F.sum("rest").alias("left"), F.min("n").alias("least_n"))
    first = members.where("c > 1").groupBy("c", "h").agg(
        F.max_by("shingle", "left").alias("shingle"), F.min("least_n").alias("least_n"))
    return (lists.join(first.select("shingle", "least_n"), "shingle")
            .where(may_reach(F.col("rest"), F.col("n"), F.col("least_n"), percent)).drop("least_n"))


def link_classes(sets: DataFrame, percent: int, most_rounds: int = 4) -> DataFrame:
    """``u, v`` for each candidate that is in a class with a smaller one, the smallest being ``v``.

    In each round every list of documents with a common prefix shingle names one
    member, and those of other classes are compared with it. First it is the
    member with the fewest shingles of its own, which is in the middle of a group
    of near copies and so similar to most that link with any. Once the pairs of
    different classes are few, or a round links hardly any more, all of those
    pairs are compared.
    """
    lists = sets.select("doc_id", "n", F.inline(F.arrays_zip("shared", "rest"))).withColumnRenamed("shared", "shingle")
    lists = written(useful_lists(by_size(lists, percent), percent), "lists")
    links, n_links, stuck = no_links(sets.sparkSession), 0, False
    columns = ["doc_id", "n", "rest", "root"]
    for turn in range(most_rounds + 1):
        labelled = (lists.join(links.select(F.col("u").alias("doc_id"), F.col("v").alias("root")), "doc_id", "left")
                    .withColumn("root", F.coalesce("root", "doc_id")))
        in_class = labelled.groupBy("shingle", "root").agg(F.count("*").alias("c"))
        mixed = (in_class.groupBy("shingle").agg(F.sum("c").alias("c"), F.sum(F.col("c") * F.col("c")).alias("same"))
                 .where("c * c > same"))
        work = mixed.agg(F.sum("c"), F.sum((F.col("c") * F.col("c") - F.col("same")) / 2)).first()
        if not work[0]:
            return links
        last = stuck or turn == most_rounds or turn > 0 and work[1] <= 8 * work[0]
        ours = labelled.join(mixed.select("shingle"), "shingle")
        if last:
            others = ours.select("shingle", *(F.col(c).alias(f"other_{c}") for c in columns))
        else:
            # Later the member is one by chance.
            rank = -F.col("rest") / F.col("n") if turn == 0 else F.xxhash64("doc_id", "shingle", F.lit(turn))
            named = F.min(F.struct(rank.alias("rank"), *columns))
            others = ours.groupBy("shingle").agg(named.alias("o")).select(
                "shingle", *(F.col(f"o.{c}").alias(f"other_{c}") for c in columns))
        low, high = F.least("n", "other_n"), F.greatest("n", "other_n")
        possible = ((F.col("root") != F.col("other_root")) & (100 * low >= percent * high)
                    & may_reach(F.least("rest", "other_rest"), low, high, percent))
        if last:
            possible &= F.col("other_doc_id") < F.col("doc_id")
        pairs = (ours.join(others, "shingle").where(possible)
                 .select(F.greatest("doc_id", "other_doc_id").alias("u"), F.least("doc_id", "other_doc_id").alias("v"))
                 .distinct())
        links = components(links.unionAll(verified(pairs, sets, percent)))
        if last:
            return links
        before, n_links = n_links, links.count()
        stuck = n_links <= 1.1 * before
    return links


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link when the Jaccard similarity of their sets of ``words``-word
    shingles, A-Z in lower case, is ``percent`` or more; ``component_id`` is the
    smallest id that links lead to, the document's own if there is none. Null
    and empty texts have no shingles and link with nothing. Rows without an id
    link with nothing, unless copies of a text that has one. Rows of equal ids
    and different texts are judged by their own texts. Other columns are left
    out.
    """
    sizes = written(profiles(docs, words), "shingles")
    linked = sizes.where("n_shingles > 0 AND doc_id IS NOT NULL")
    copies = linked.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    sets = written(candidates(docs, copies.select(F.col("first_id").alias("doc_id")).distinct(), words, percent), "candidates")
    with interpreted(docs.sparkSession):
        classes = link_classes(sets, percent)
    roots = copies.join(classes, copies["first_id"] == classes["u"], "left").select(
        "digest", "n_shingles", F.coalesce("v", "first_id").alias("root"))
    found = sizes.join(roots, ["digest", "n_shingles"], "left")
    return found.select("doc_id", "n_shingles",
                        F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id")).alias("component_id"))
