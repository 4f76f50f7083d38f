"""Topic records: decode and parse JSON payloads, and encode rows as messages."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


STRICT = {"allowSingleQuotes": "false"}


def is_single_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    A JSON reader stops at the end of the first value. So the text is read as the
    first element of an array whose second element is the text's own hash: that
    one comes second only if the first ended where it should.
    """
    mark = F.xxhash64(text).cast("string")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT)
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & (F.get(elements, F.lit(1)) == mark)


def numbers_as_text(text: Column, names: Sequence[str]) -> Column:
    """The JSON text with the numbers of the named fields in quotes, so that 1.50 isn't read as 1.5."""
    fields = "|".join(re.escape(n) for n in names)
    return F.regexp_replace(text, rf'(?<!\\)"({fields})"(\s*:\s*)(-?[0-9][0-9.eE+-]*)', '"$1"$2"$3"')


def parse_messages(records: DataFrame, payload: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record with the payload fields flattened, after the ``keep`` columns.

    Field names match case-sensitively; missing fields and JSON nulls give NULL; a
    number in a string field keeps its JSON text; a quoted number in a double field
    gives NULL; NaN stays NaN, but in quotes it is text. A value that is not a single
    JSON object (more than one, text after it, single quotes) gives all-NULL fields;
    no record is dropped.
    """
    doubles = [f.name for f in payload.fields if isinstance(f.dataType, T.DoubleType | T.FloatType)]
    strings = [f.name for f in payload.fields if isinstance(f.dataType, T.StringType)]
    text = F.col("_text")
    parsed = F.when(is_single_object(text), F.from_json(numbers_as_text(text, strings), payload, STRICT))
    # A generator, as the optimizer would repeat a plain expression for every field.
    rows = (records.select(*(F.col(k).alias(f"_keep_{k}") for k in keep), F.col("value").cast("string").alias("_text"))
            .select("*", F.inline(F.array(parsed))))

    def number(name: str) -> Column:
        """The field, unless it is a special value that the message has in quotes."""
        value = F.col(name)
        special = F.isnan(value) | (F.abs(value) == float("inf"))
        return F.when(~F.coalesce(special, F.lit(False)) | ~text.rlike(f'"{name}"\\s*:\\s*"'), value).alias(name)

    return rows.select(*(F.col(f"_keep_{k}").alias(k) for k in keep),
                       *(number(f.name) if f.name in doubles else f.name for f in payload.fields))


def encode_messages(rows: DataFrame, payload: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows to JSON message text holding exactly the payload fields, NULLs written as null.

    ``to_json`` writes non-finite doubles as quoted strings, which would read back as
    text; they are unquoted so a double field stays a JSON number (NaN, Infinity).
    """
    text = F.to_json(F.struct(*[F.col(f.name) for f in payload.fields]), {"ignoreNullFields": "false"})
    for f in payload.fields:
        if isinstance(f.dataType, T.DoubleType | T.FloatType):
            text = F.regexp_replace(text, f'"{f.name}":"(NaN|Infinity|-Infinity)"', f'"{f.name}":$1')
    return rows.select(text.alias("value"), *keep)


def write_text(messages: DataFrame, folder: str) -> DataFrame:
    """Publish messages as a text folder, one message per line; returns them read back."""
    messages.select("value").write.mode("errorifexists").text(folder)
    return messages.sparkSession.read.text(folder)
