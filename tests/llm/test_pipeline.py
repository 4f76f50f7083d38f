"""The stages from raw documents to token ids, on small made-up tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import mixing
from tidemark.llm.components import written

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng, n_words):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(n_words))


def row(doc_id, text, source="a"):
    return doc_id, text, "en", source, len(text)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_ids_come_in_training_order(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame(
        [row(i, made_up_text(rng, rng.randint(5, 60)), rng.choice("abc")) for i in range(300)], COLUMNS)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    # A table's files may be read in any order.
    shuffled = written(mixed.orderBy(F.xxhash64("doc_id", "text")), "shuffled")
    got = [(r.position, r.doc_id) for r in corpus_pipeline.encode(spark, shuffled, "").collect()]
    want = sorted((p, r.doc_id) for r in mixing.mix(docs).collect() for p in (r.position, r.second_position) if p is not None)
    assert got == want


def test_rows_without_an_id_and_repeated_rows(spark, tmp_path):
    rng = random.Random(8)
    texts = [made_up_text(rng, 80) for _ in range(40)]
    rows = [row(i, text) for i, text in enumerate(texts[:30])]
    nameless = [row(None, text) for text in texts[30:38]]
    same_id = [row(99, text) for text in texts[38:]]
    docs = spark.createDataFrame([*rows, *nameless, *same_id, rows[3], rows[3], nameless[0]], COLUMNS).repartition(4)
    spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    def found(table):
        return sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in table.collect())

    once = sorted((i is None, i or 0, text) for i, text, *_ in [*rows, *nameless, *same_id])
    good = written(corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)), "good")
    assert good.columns == docs.columns and found(good) == found(docs)
    lines = written(corpus_pipeline.drop_repeated_lines(spark, good, ""), "lines")
    assert found(lines) == once
    assert found(corpus_pipeline.keep_one_of_each_class(spark, lines, "")) == once
    assert found(corpus_pipeline.keep_one_of_each_class(spark, docs, "")) == once
    # One source is taken one and a half times: every row once or twice.
    mixed = found(corpus_pipeline.mix_sources(spark, docs, ""))
    assert set(mixed) == set(once)
    assert all(found(docs).count(r) <= mixed.count(r) <= 2 * found(docs).count(r) for r in once)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_columns_named_like_those_of_the_stages(spark, tmp_path):
    rng = random.Random(9)
    docs = spark.createDataFrame([row(i, made_up_text(rng, 70), rng.choice("ab")) for i in range(60)], COLUMNS)
    spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    extra = docs.select("*", *(F.lit(7).alias(c) for c in ("score", "n_words", "kept", "position", "Row_key", "size", "_text")))
    plain, wide = docs, extra
    for name, stage in corpus_pipeline.STAGES:
        plain, wide = (written(stage(spark, x, str(tmp_path)), "stage") for x in (plain, wide))
        assert sorted(plain.select("doc_id").collect()) == sorted(wide.select("doc_id").collect()) != [], name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert set(extra.columns) <= set(wide.columns) and wide.where("score = 7 AND Row_key = 7 AND position = 7").count() == wide.count()
    assert sorted(plain.collect()) == sorted(wide.collect())
