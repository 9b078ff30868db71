"""Parse logged URIs without raising errors on malformed input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from setwarden.functions.text import has_malformed_escape, url_decode

# Matches an optional scheme and host, then the route. Captures the next segment as the action.
ACTION_ROUTE_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?]*)?/admin/actions/([^/?]+)"


def matches_action_route(uri: Column) -> Column:
    """Check whether the URI matches the action route."""
    return uri.isNotNull() & uri.rlike(ACTION_ROUTE_PATTERN)


def extract_action(uri: Column) -> Column:
    """Return the percent-decoded action segment, or null if malformed. `+` is literal in paths."""
    segment = F.regexp_extract(uri, ACTION_ROUTE_PATTERN, 1)
    return url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def parse_query_params(uri: Column, names: Sequence[str]) -> Column:
    """Map each of `names` to its first well-formed value in the query string, or null if absent."""
    pairs = F.split(_substring_after(uri, "[?]"), "&")
    entries = F.transform(
        F.filter(pairs, lambda pair: ~has_malformed_escape(pair)), _parse_query_pair
    )

    def get_first_value(name: Column) -> Column:
        return F.get(F.filter(entries, lambda entry: entry["name"] == name), 0)["value"]

    keys = F.array(*map(F.lit, names))
    return F.map_from_arrays(keys, F.transform(keys, get_first_value))


def _parse_query_pair(pair: Column) -> Column:
    return F.struct(
        F.try_url_decode(F.substring_index(pair, "=", 1)).alias("name"),
        F.try_url_decode(_substring_after(pair, "=")).alias("value"),
    )


def _substring_after(text: Column, separator: str) -> Column:
    return F.coalesce(F.get(F.split(text, separator, 2), 1), F.lit(""))
