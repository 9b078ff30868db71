"""Parse spooled JSON Lines request files, which may contain truncated and unrelated lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setwarden.plans.checkpoints import checkpoint

LOADED = "loaded"
REPEAT = "repeat"
CORRUPT = "corrupt"
REQUEST_COLUMNS = ("seq", "ts", "action", "params", "payload")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# A STRING field accepts any JSON value as text; a VARIANT preserves whether a number was quoted.
_LINE_SCHEMA = "seq VARIANT, ts STRING, action STRING, params STRING"
_TEXT_FIELDS_SCHEMA = "action STRING, params STRING, payload STRING"

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"

# Matches the next number outside a string (group 2) and the text before it (group 1).
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
_QUOTED_BRACE_PATTERN = r'"(?:\{|\\u007[bB])'


def load_lines(lines: DataFrame) -> DataFrame:
    """Parse and classify spooled lines, and checkpoint the result for reuse."""
    return checkpoint(classify_lines(checkpoint(parse_lines(lines))))


def get_loaded_requests(classified_lines: DataFrame) -> DataFrame:
    """Return the request columns of the lines classified as loaded."""
    return classified_lines.filter(F.col("verdict") == LOADED).select(*REQUEST_COLUMNS)


def get_quarantined_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the corrupt and duplicate lines in raw form, with their `verdict`."""
    return classified_lines.filter(F.col("verdict") != LOADED).drop(*REQUEST_COLUMNS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `raw_line` into the request columns, which are all null for an invalid line.

    A valid line is exactly one JSON object with an integer `seq`, a valid ISO 8601 `ts` with an
    explicit offset, and `params` that is an object if present. A non-string JSON value in a string
    field is kept as compact JSON text, with number literals preserved exactly.
    """
    line = F.col("raw_line")
    # The JSON parser would round and reformat numbers, so quote each one and wrap it in markers.
    marker = F.concat(F.lit("#"), F.md5(line))
    marked_line = F.regexp_replace(
        line, _NEXT_NUMBER_PATTERN, F.format_string('$1"%s$2%s"', marker, marker)
    )

    def strip_markers(text: Column) -> Column:
        for token in (
            F.concat(F.lit('"'), marker),
            F.concat(marker, F.lit('"')),
            marker,
        ):
            text = F.replace(text, token)
        return text

    # Mask leading braces in strings, so that `params` starting with a brace must be an object.
    parsed = (
        _parse_single_json_object(
            lines, F.regexp_replace(line, _QUOTED_BRACE_PATTERN, '"_')
        )
        .withColumn(
            "texts", F.from_json(marked_line, _TEXT_FIELDS_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "entries",
            F.from_json("texts.params", "MAP<STRING, STRING>", _STRICT_JSON_OPTIONS),
        )
    )
    typed = parsed.withColumns(
        {
            "seq": F.expr(
                "IF(schema_of_variant(sent.seq) = 'BIGINT', sent.seq::BIGINT, NULL)"
            ),
            "ts": F.when(
                F.col("sent.ts").rlike(_ISO_TIMESTAMP_PATTERN),
                F.col("sent.ts").try_cast("timestamp"),
            ),
            "action": strip_markers(F.col("texts.action")),
            "params": F.transform_values(
                _deduplicate_map_keys(F.col("entries")),
                lambda _, value: strip_markers(value),
            ),
            "payload": strip_markers(F.col("texts.payload")),
        }
    )
    is_valid = F.expr(
        "seq IS NOT NULL AND ts IS NOT NULL"
        " AND (sent.params IS NULL OR (entries IS NOT NULL AND startswith(sent.params, '{')))"
    )
    request_columns = [
        F.when(is_valid, F.col(name)).alias(name) for name in REQUEST_COLUMNS
    ]
    return typed.select(*lines.columns, *request_columns)


def classify_lines(parsed: DataFrame) -> DataFrame:
    """Add a `verdict`: loaded for the first valid line per `seq`, otherwise repeat or corrupt."""
    first_lines = (
        parsed.filter("seq IS NOT NULL")
        .groupBy("seq")
        .agg(F.min("line_id").alias("line_id"))
    )
    flagged = parsed.join(
        first_lines.selectExpr("line_id", "true AS is_first"), "line_id", "left"
    )
    verdict = (
        F.when(F.isnull("seq"), CORRUPT)
        .when(F.col("is_first"), LOADED)
        .otherwise(REPEAT)
    )
    return flagged.withColumn("verdict", verdict).drop("is_first")


def _parse_single_json_object(lines: DataFrame, line: Column) -> DataFrame:
    """Add the parsed fields as `sent`, which is null unless the line is exactly one JSON object.

    Spark's JSON parser ignores anything after the first value. To detect trailing content, the line
    is parsed as the first element of an array whose second element must be a per-line sentinel.
    """
    sentinel = F.xxhash64(line).cast("string")
    json_array = F.concat(
        F.lit("["), line, F.lit(',{"action":"'), sentinel, F.lit('"}]')
    )
    items = F.col("items")
    is_single_object = (F.size(items) == 2) & (F.get(items, 1)["action"] == sentinel)
    return lines.withColumn(
        "items",
        F.from_json(json_array, f"ARRAY<STRUCT<{_LINE_SCHEMA}>>", _STRICT_JSON_OPTIONS),
    ).withColumn("sent", F.when(is_single_object, F.get(items, 0)))


def _deduplicate_map_keys(map_column: Column) -> Column:
    """Keep the last value for each map key, since the JSON parser retains duplicate keys."""
    keys = F.array_distinct(F.map_keys(map_column))

    def get_last_value(key: Column) -> Column:
        matching_entries = F.filter(
            F.map_entries(map_column), lambda entry: entry["key"] == key
        )
        return F.element_at(matching_entries, -1)["value"]

    return F.map_from_arrays(keys, F.transform(keys, get_last_value))
