"""Chat formatting with round-trip validation: the output must parse back into its source turns.

The grammar of a formatted conversation is

    conversation = { OPEN field SEPARATOR field CLOSE newline }
    field        = any text without a marker

The parser treats an escape character as "take the next character literally" when it precedes
another escape character or the second character of a marker. Each turn is rendered, parsed and
compared with its source, using progressively stronger escaping until the two are identical.
Text that causes no conflict, such as most code and LaTeX, is therefore left unchanged.
Everything is implemented with Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setwarden.llm.columns import bind_once, valid_utf8_text


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a turn's role and text, and the character that escapes them in content."""

    open: str = "<turn>"
    separator: str = "<text>"
    close: str = "</turn>"
    escape: str = "\\"

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            self.escape in marker for marker in self.markers
        ):
            raise ValueError(
                "the escape sign must be one character that is in no marker"
            )
        if len(set(self.markers)) < 3 or min(map(len, self.markers)) < 2:
            raise ValueError("markers must differ and have at least two characters")
        for marker in self.markers:
            suffixes = tuple(marker[start:] for start in range(1, len(marker)))
            for other in self.markers:
                if other.startswith(suffixes) or (other != marker and other in marker):
                    raise ValueError(
                        f"the markers {marker!r} and {other!r} can overlap"
                    )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.open, self.separator, self.close

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from fields that are already escaped."""
        terminator = F.lit(self.close + "\n")
        return F.concat(F.lit(self.open), role, F.lit(self.separator), text, terminator)

    def parse(self, formatted: Column) -> Column:
        """Parse a conversation into an array of `(role, text)`, stopping at the first syntax error."""
        first_chars = "".join(_escape_regex(marker[0]) for marker in self.markers)
        # Possessive quantifiers avoid backtracking and recursion, regardless of text length.
        field_pattern = f"((?:[^{first_chars}]++|(?!{self._any_marker()}).)*+)"
        turn_pattern = F.lit(
            r"(?s)\G" + field_pattern.join(map(_escape_regex, self.markers)) + r"\n"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: _turn_struct(self.unescape(role), self.unescape(text)),
        )

    def unescape(self, field: Column) -> Column:
        """Return the original content of an escaped field."""
        escapable_chars = _escape_regex(
            self.escape + "".join(marker[1] for marker in self.markers)
        )
        return F.regexp_replace(
            field, f"{_escape_regex(self.escape)}([{escapable_chars}])", "$1"
        )

    def escapings(self) -> list[Callable[[Column], Column]]:
        """Return the escaping strategies from weakest to strongest. The last always round-trips."""
        escape_replacement = "\\" + self.escape

        def escape_markers(field: Column) -> Column:
            return F.regexp_replace(
                field, f"(?s)(?={self._any_marker()})(.)", "$1" + escape_replacement
            )

        def escape_all(field: Column) -> Column:
            return escape_markers(
                F.replace(field, F.lit(self.escape), F.lit(self.escape * 2))
            )

        return [lambda field: field, escape_markers, escape_all]

    def _any_marker(self) -> str:
        return "|".join(map(_escape_regex, self.markers))


DEFAULT_TEMPLATE = ChatTemplate()


def format_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render each `(conv_id, turn, role, text)` row independently, without a shuffle.

    Returns `conv_id`, `turn`, `source` (role and text, with nulls as empty strings), `written` (role
    and text after escaping), and the `rendered` turn. Suitable for conversations of any length.
    """
    source = _turn_struct(valid_utf8_text("role"), valid_utf8_text("text"))
    return (
        turns.select("conv_id", "turn", source.alias("source"))
        .withColumn("written", _escape_for_round_trip(F.col("source"), template))
        .withColumn(
            "rendered", template.render(F.col("written.role"), F.col("written.text"))
        )
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as one training text per conversation.

    Returns `conv_id`, `formatted`, `loss_spans` (the zero-based `start` and the `length`, in code
    points, of each `trained_role` text), `n_escaped_turns`, and `round_trip`, which is true if the
    full text parses back into the source turns.

    A null role or text is treated as empty. Turns are ordered by `turn` (nulls last), then by role
    and text; duplicate rows are kept as repeated turns. Rows with a null `conv_id` are dropped, as
    are all other columns. Turns are escaped map-side and grouped in a single shuffle. Each
    conversation becomes one output row, so it must fit in an executor's memory.
    """
    # To reduce shuffle size, carry the escaped form only when it differs from the source.
    escaped_turns = format_turns(
        turns.filter(F.col("conv_id").isNotNull()), template
    ).selectExpr(
        "conv_id", "turn", "source", "IF(written = source, NULL, written) AS escaped"
    )
    output_turn = F.coalesce("escaped", "source")
    rendered = template.render(output_turn.role, output_turn.text)
    cumulative_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.col("turn").asc_nulls_last(), "source")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    text_end = (
        F.sum(F.length(rendered)).over(cumulative_window) - len(template.close) - 1
    )
    length = F.length(output_turn.text).cast("long")
    span = F.struct((text_end - length).alias("start"), length.alias("length"))
    conversations = (
        escaped_turns.withColumns({"span": span, "rendered": rendered})
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("span", "source", "rendered"))).alias(
                "turns"
            ),
            F.count("escaped").alias("n_escaped_turns"),
        )
    )
    loss_turns = F.filter("turns", lambda turn: turn.source.role == trained_role)
    return conversations.withColumn(
        "formatted", F.array_join("turns.rendered", "")
    ).select(
        "conv_id",
        "formatted",
        loss_turns["span"].alias("loss_spans"),
        "n_escaped_turns",
        (template.parse(F.col("formatted")) == F.col("turns.source")).alias(
            "round_trip"
        ),
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Return the text of the loss spans, unescaped and concatenated without a separator."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Include the preceding character so that a leading U+FEFF is not read as a byte order mark.
        span_bytes = F.substring(
            utf32, (span.start.cast("int") - 1) * 4 + 1, (span.length + 1) * 4
        )
        return template.unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # UTF-32 is fixed-width, so a span can be located without scanning the preceding text.
    return bind_once(
        F.encode(formatted, "UTF-32"),
        lambda utf32: F.array_join(
            F.transform(loss_spans, lambda span: extract_span(utf32, span)), ""
        ),
    )


def _escape_for_round_trip(source: Column, template: ChatTemplate) -> Column:
    """Escape a turn with the weakest strategy that round-trips."""

    def try_escape(escape_fn: Callable[[Column], Column]) -> Column:
        return bind_once(
            _turn_struct(escape_fn(source.role), escape_fn(source.text)),
            lambda turn: F.when(
                template.parse(template.render(turn.role, turn.text))
                == F.array(source),
                turn,
            ),
        )

    round_trip_error = F.raise_error(
        F.lit("a turn does not parse back under any escaping")
    )
    return F.coalesce(*map(try_escape, template.escapings()), round_trip_error)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
