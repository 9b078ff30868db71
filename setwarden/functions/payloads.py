"""Parse and encode payloads, which are newline-delimited lists of values.

Normalization turns lines into tokens (trimmed, lowercased, deduplicated) and then into values
(URL-decoded). Decoding runs last, so uppercase letters, padding and line breaks must be
percent-encoded to be preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from setwarden.functions.text import strip_padding


def has_values(payload: Column) -> Column:
    """Return false if the payload is null or consists only of line terminators.

    An empty payload counts as having one value: the empty string.
    """
    return payload.isNotNull() & ~payload.rlike(r"\A[\r\n]++\z")


def split_lines(payload: Column) -> Column:
    """Split a payload that satisfies `has_values` into lines, dropping trailing empty lines."""
    line_feed = F.lit("\n")
    normalized = F.replace(
        F.replace(payload, F.lit("\r\n"), line_feed), F.lit("\r"), line_feed
    )
    return F.split(F.rtrim(normalized, line_feed), "\n")


def tokens(payload: Column) -> Column:
    """Return the distinct lines after trimming and lowercasing."""
    return F.array_distinct(F.transform(split_lines(F.lower(payload)), strip_padding))


def values(payload: Column) -> Column:
    """Return one URL-decoded value per token. The payload must have no malformed escapes.

    Different tokens can decode to the same value, so the array may contain duplicates.
    """
    return F.transform(
        tokens(payload),
        lambda token: F.when(is_encoded(token), F.try_url_decode(token)).otherwise(
            token
        ),
    )


def is_encoded(text: Column) -> Column:
    """Check whether URL decoding could change the text. Most values are plain and can skip it."""
    return text.contains("%") | text.contains("+")


def has_duplicates(items: Column) -> Column:
    """Check whether an array contains duplicates, evaluating `items` only once."""
    return F.exists(
        F.array(items), lambda array: F.size(F.array_distinct(array)) < F.size(array)
    )


def encode_line(value: Column) -> Column:
    """Encode a value as a payload line that round-trips through normalization.

    Form encoding leaves uppercase ASCII letters unescaped and normalization would lowercase them,
    so values that contain any have every byte percent-encoded.
    """
    fully_escaped = F.regexp_replace(F.hex(value), "(..)", "%$1")
    return F.when(value.rlike("[A-Z]"), fully_escaped).otherwise(F.url_encode(value))
