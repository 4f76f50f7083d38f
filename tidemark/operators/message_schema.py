"""Which fields the messages of a topic have, with which JSON types, against the feed's schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.messages import STRICT, is_single_object

# The first word of a value's SQL type, for the JSON types that aren't numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair)), kind), F.lit("number"))


def schema_report(records: DataFrame, expected: list[str], feed: str) -> DataFrame:
    """One row per top-level field and JSON type: how many distinct records have it, and when.

    ``missing`` stands for messages without an expected field. Messages that aren't a
    single JSON object form one row without a field, ``unreadable``. If a message
    repeats a name, its last value counts.
    """
    def entry(name: Column, kind: Column) -> Column:
        return F.struct(name.alias("field"), kind.alias("json_type"))

    text = F.col("value").cast("string")
    entries = F.when(is_single_object(text), F.reverse(F.map_entries(F.from_json(text, "map<string,variant>", STRICT))))
    names = F.transform("entries", lambda e: e["key"])
    last = F.filter("entries", lambda e, i: F.array_position(names, e["key"]) == i + 1)
    missing = F.transform(F.array_except(F.array(*map(F.lit, expected)), names), lambda name: entry(name, F.lit("missing")))
    fields = F.concat(F.transform(last, lambda e: entry(e["key"], json_type(e["value"]))), missing)
    unreadable = F.array(entry(F.lit(None).cast("string"), F.lit("unreadable")))
    # Records repeated whole are copies; what they hold is short by now.
    per_record = (records.select("topic", "partition", "offset", "timestamp", entries.alias("entries"))
                  .withColumn("fields", F.coalesce(fields, unreadable)).drop("entries").dropDuplicates(["topic", "partition", "offset"]))
    return (per_record.select("timestamp", F.inline("fields")).groupBy("field", "json_type")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .select(F.lit(feed).alias("feed"), "field", "json_type", F.coalesce(F.col("field").isin(expected), F.lit(False)).alias("known"),
                    "messages", "first_seen", "last_seen"))
