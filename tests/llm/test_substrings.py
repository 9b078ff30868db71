"""Test suffix arrays against naive sorting, and substring deduplication against brute force."""

import os
import random
import re
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from setwarden.llm.kernels.suffix_array import permuted_lcp, build_suffix_array
from setwarden.llm.substrings import remove_repeated_substrings
from tests.llm.helpers import (
    collect_and_check_rows,
    documents,
    generate_random_text,
    texts,
)


def reference_deduplicate_substrings(rows, window=50):
    """Return the retained bytes and the removed spans for each `(doc_id, text)` row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window, results = {}, []
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"\1" * window
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
                removed_spans,
            )
        )
    return results


def assert_matches_reference(spark, rows, window=50, **options):
    actual = collect_and_check_rows(
        remove_repeated_substrings(documents(spark, rows), window, **options)
    )
    assert len(actual) == len(rows)
    expected = reference_deduplicate_substrings(
        [(row["doc_id"], row["text"]) for row in actual], window
    )
    assert [(row["kept"], row["removed"]) for row in actual] == expected


@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaab" * 4]), max_size=60)
)
@settings(deadline=None, max_examples=300, database=None)
def test_suffix_array_and_lcp_match_reference(parts):
    data = b"".join(parts)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    adjacent_pairs = pairwise([len(data), *suffix_array])
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]])) for a, b in adjacent_pairs
    ]
    assert permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp


def test_suffix_array_handles_worst_case_recursion_on_fibonacci_word():
    previous, data = b"b", b"a"
    while len(data) < 4_000:
        previous, data = data, data + previous
    assert build_suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 3_000), (50, 2**20), (9, 20_000)]
)
def test_deduplicates_passages_across_shards_with_skewed_anchors(
    spark, window, shard_bytes
):
    rng = random.Random(1)
    passages = [*texts(2, 8, 25), "a" * 120, "ab" * 70]
    common_passage = generate_random_text(rng, 12)

    def generate_text():
        parts = [
            rng.choice(passages)[rng.randrange(40) :][: rng.randint(40, 130)]
            for _ in "ab"
        ]
        return generate_random_text(rng, rng.randint(0, 2)).join(
            [*parts, common_passage * (rng.random() < 0.5)]
        )

    corpus = [generate_text() for _ in range(120)]
    rows = list(zip(rng.sample(range(-99, 99), 150), corpus + corpus[:30]))
    assert_matches_reference(spark, rows, window, shard_bytes=shard_bytes)


def test_handles_edge_case_rows_and_window_boundaries(spark):
    long_text, passage, full_window = (
        *texts(3, 1, 40_000),
        *texts(4, 1, 30),
        "0123456789" * 5,
    )
    rows = [
        (1, None),
        (2, ""),
        (3, full_window),
        (4, full_window[:49]),
        (5, full_window[:49]),
        (6, f"é{full_window}é"),
    ]
    rows += [
        (7, passage + passage),
        (7, passage + passage),
        (7, passage + "!"),
        (None, full_window),
        (None, long_text),
    ]
    rows += [
        (8, long_text),
        (2**63 - 1, long_text[5_000:200_000] + passage[:25]),
        (10, passage[25:49]),
    ]
    assert_matches_reference(spark, rows)


@pytest.mark.parametrize("count", [0, 3])
def test_handles_tables_without_repeated_substrings(spark, count):
    assert_matches_reference(spark, list(enumerate(texts(5, count, 40))))
