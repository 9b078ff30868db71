"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from setwarden.llm.chat import ChatTemplate, format_conversations, extract_loss_text
from setwarden.llm.queries import compute_chat_digests
from setwarden.llm.tables import SCHEMAS
from tests.helpers import assert_rows_equal, get_executed_plan, create_df

TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", "$"),
]


def turns(spark, rows):
    return create_df(spark, SCHEMAS["conversations"], rows)


@pytest.mark.parametrize("template", TEMPLATES)
def test_content_with_markers_and_escape_characters_round_trips(spark, template):
    rng = random.Random(1)
    roles = ["user", "assistant", template.close]
    parts = [
        *template.markers,
        template.escape,
        *"<|/t\n\r\ufeff😀",
        "### Assistant: ",
        "turn>",
    ]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(parts, k=n % 7)))
            for n in rng.sample(range(50), rng.randint(1, 6))
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, conv_turns in conversations.items()
        for n, turn in enumerate(conv_turns)
    ]
    formatted_df = format_conversations(
        turns(spark, rng.sample(rows, len(rows))), template
    )
    text_col = F.col("formatted")
    parsed_rows = formatted_df.select(
        "*",
        template.parse(text_col),
        extract_loss_text(text_col, F.col("loss_spans"), template),
    ).collect()
    assert len(parsed_rows) == len(conversations)
    for row in parsed_rows:
        expected_turns = conversations[row.conv_id]
        assert row.round_trip and [tuple(turn) for turn in row[-2]] == expected_turns
        assert row[-1] == "".join(
            content for role, content in expected_turns if role == "assistant"
        )
        assert all(
            row.formatted.count(marker) == len(expected_turns)
            for marker in template.markers
        )


def test_escapes_only_conflicting_content(spark):
    contents = [r"\frac{a}{b} <b>", r"\a </turn>", r"\t </turn>"]
    rows = [(n, 0, "assistant", content) for n, content in enumerate(contents)]
    escaped = [r"\frac{a}{b} <b>", r"\a <\/turn>", r"\\t <\/turn>"]
    assert_rows_equal(
        format_conversations(turns(spark, rows)).select(
            "formatted", "loss_spans.length"
        ),
        [
            (f"<turn>assistant<text>{content}</turn>\n", [len(content)])
            for content in escaped
        ],
    )


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "<\\t" * 300_000
    rows = [(1, None, "user", "last"), (1, 5, None, None), (None, 0, "user", "lost")]
    rows += [
        *((1, 2, "user", content) for content in "baa"),
        (2, 0, "assistant", long_text),
    ]
    turns_df = turns(spark, rows).withColumns(
        dict.fromkeys(["source", "span", "turns"], F.lit(0))
    )
    digests_df = compute_chat_digests(format_conversations(turns_df))
    transcripts = {
        1: "user\na\nuser\na\nuser\nb\n\n\nuser\nlast\n",
        2: f"assistant\n{long_text}\n",
    }
    expected_hashes = {
        conv_id: sha256(text.encode()).hexdigest()
        for conv_id, text in transcripts.items()
    }
    assert_rows_equal(
        digests_df.select(
            "conv_id", "n_turns", "turns_sha256", "loss_chars", "round_trip"
        ),
        [
            (1, 5, expected_hashes[1], 0, True),
            (2, 1, expected_hashes[2], len(long_text), True),
        ],
    )
    plan = get_executed_plan(digests_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_empty_input_returns_no_conversations(spark):
    assert_rows_equal(format_conversations(turns(spark, [])), [])


@pytest.mark.parametrize("markers", ["## <a> <b>", "<a> <a> <b>", "<\\> ab cd"])
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers.split())
