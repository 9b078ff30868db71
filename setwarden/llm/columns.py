"""Column expressions and joins that the operators share."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """A text column, with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """A text column, with null read as empty and malformed UTF-8 as U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name))


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and hand it to `body`.

    An expression that is used inside a lambda is otherwise evaluated again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """A join key for a document that is never null, and tells apart texts that share an id."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(
    rows: DataFrame, record: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of a struct as columns, evaluating the struct once."""
    holder = unique_column_name(rows, "_record")
    fields = {name: F.col(holder)[name] for name in names}
    return rows.withColumn(holder, record).withColumns(fields).drop(holder)


def left_join_on_key(rows: DataFrame, key: Column, facts: DataFrame) -> DataFrame:
    """Add the columns of `facts`, which has one row per `key`; they are null where it has none.

    The join has a partitioning of its own, so adaptive execution can split a hot key.
    """
    names = [name for name in facts.columns if name != "key"]
    on, spread, holder = (
        unique_column_name(rows, name) for name in ("_key", "_key_hash", "_facts")
    )
    keyed = rows.withColumns({on: key, spread: F.hash(key)})
    packed = facts.select(
        F.col("key").alias(on),
        F.hash("key").alias(spread),
        F.struct(*names).alias(holder),
    )
    joined = keyed.join(packed, [spread, on], "left")
    return with_struct_fields(joined, F.col(holder), names).drop(on, spread, holder)
