"""String helpers for trimming, URL decoding, parsing and building normalized comparison keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding is the space and all control characters below it. Non-breaking spaces are not included.
PADDING_CHARS = "".join(map(chr, range(0x21)))

MALFORMED_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def strip_padding(text: Column) -> Column:
    """Remove leading and trailing padding."""
    return F.btrim(text, F.lit(PADDING_CHARS))


def has_malformed_escape(text: Column) -> Column:
    """Check whether any `%` is not followed by two hexadecimal digits."""
    return text.contains("%") & text.rlike(MALFORMED_ESCAPE_PATTERN)


def url_decode(text: Column) -> Column:
    """Decode form-encoded UTF-8 once, returning null for a malformed escape.

    The explicit check is needed because the JVM's decoder accepts escapes such as `%+1`.
    """
    return F.when(~has_malformed_escape(text), F.try_url_decode(text))


def parse_long(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, returning null otherwise."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def match_key(value: Column | str) -> Column:
    """Return the value's key under a database collation that ignores case and trailing spaces."""
    return F.rtrim(F.lower(value))


def loose_key(value: Column | str) -> Column:
    """Lowercase the value and strip its padding to match what the caller most likely intended."""
    return strip_padding(F.lower(value))
