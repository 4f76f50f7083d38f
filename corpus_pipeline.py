"""From raw documents to token ids: the corpus operators one after the other.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before
it kept. Stages return the columns of ``docs``, from the second on with a key for
each row; mixing adds each row's ``position`` in training, and the last returns the
token ids in that order. Rows without an id and repeated ids are documents like others,
and documents may have any further columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import byte_bpe, jaccard_join, line_dedup, mixing, quality_rules
from tidemark.llm.components import small_batches, written
from tidemark.llm.queries import tokenizer_file


# Columns that the stages add: what tells rows apart, as ids may be null or repeated, and the moment in training.
KEY, POSITION = "row_key", "position"


def added_name(docs: DataFrame, role: str) -> str | None:
    """The column that a stage added for a role. Its metadata tells it from one that came with the documents."""
    return next((f.name for f in docs.schema if f.metadata.get("added_as") == role), None)


def _add(docs: DataFrame, role: str, values: Column) -> DataFrame:
    """The documents with one more column, under a name that they don't have yet."""
    name, taken = role, {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return docs.withColumn(name, values.alias(name, metadata={"added_as": role}))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of its own for each row, in the order of ``doc_id``, null last; and the key's name.

    Ids that are numbers and tell all rows apart are the keys.
    """
    small_batches(docs.sparkSession)
    if added_name(docs, KEY):
        return docs, added_name(docs, KEY)
    repeated = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    if docs.schema["doc_id"].dataType == T.LongType() and repeated.isEmpty():
        docs = _add(docs, KEY, F.col("doc_id"))
    else:
        order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
        # Written, because the keys would differ if they were computed again.
        docs = written(_add(docs.repartitionByRange(*order).sortWithinPartitions(*order), KEY, F.monotonically_increasing_id()),
                       "numbered")
    return docs, added_name(docs, KEY)


def _by_key(docs: DataFrame, key: str) -> DataFrame:
    """The documents with their keys as ids."""
    return docs.select(F.col(key).alias("doc_id"), "text")


def _with_text(docs: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` with the texts of ``changed``; ``n_chars`` follows the text."""
    new = changed.select(F.col("doc_id").alias("_key"), F.col("text").alias("_text"))
    values = {"text": new["_text"], "n_chars": F.char_length(new["_text"]).cast("bigint")}
    return docs.join(new, docs[key] == new["_key"]).select(*(values.get(c, docs[c]).alias(c) for c in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    small_batches(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    # All but the text travel as one value, so that no name can clash with those of the rules.
    row = F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row")
    judged = quality_rules.quality_rules(docs.select("doc_id", "text", row), labels, carried=("text", "row"))
    return judged.where("kept").select(*(F.col("text") if f.name == "text" else F.col("row")[f.name].alias(f.name, metadata=f.metadata)
                                         for f in docs.schema))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those with nothing left go."""
    docs, key = numbered(docs)
    kept = line_dedup.drop_repeated_lines(_by_key(docs, key))
    return _with_text(docs, kept.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")), key)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near duplicates: 80 % similarity in 5-word shingles."""
    docs, key = numbered(docs)
    classes = jaccard_join.near_duplicate_classes(_by_key(docs, key))
    first = classes.where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return docs.join(first, key, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often and in the order in which training meets them, with their position from 0 to 1."""
    docs, key = numbered(docs)
    ordered = mixing.training_order(docs, mixing.mix(docs, key=key), position="_position", key=key)
    return _add(ordered, POSITION, F.col("_position")).drop("_position")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Byte-level BPE token ids and ``position`` of each document, in the order of training."""
    small_batches(spark)
    model = byte_bpe.sentencepiece_model(tokenizer_file("byte_bpe_50k.tiktoken").read_bytes())
    position, key = added_name(docs, POSITION), added_name(docs, KEY)
    # Sorted before encoding, since a range shuffle computes its input twice.
    ordered = docs.repartitionByRange(position, key).sortWithinPartitions(position, key)
    return byte_bpe.encode(ordered.select("doc_id", "text", F.col(position).alias("position")), model, carried=("position",))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared scratch folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
