"""Test benchmark decontamination against a reference edit distance. All data is synthetic."""

import random

import numpy as np
import pytest

from setwarden.llm.decontamination import (
    ContaminationSettings,
    drop_contaminated,
    flag_contaminated,
)
from setwarden.llm.kernels.edit_search import EditSearch, WalkIndex, infix_distance
from setwarden.llm.tables import SCHEMAS
from tests.helpers import create_df
from tests.llm.helpers import (
    collect_and_check_rows,
    documents,
    generate_random_text,
    texts,
    count_text_shuffles,
)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, item, n_edits):
    edited = bytearray(item)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice([b"", b"z", b"z" + edited[pos : pos + 1]])
    return bytes(edited)


def test_bit_parallel_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(500):
        pattern, text = (
            bytes(rng.choices(b"ab", k=rng.randint(min_length, 80)))
            for min_length in (1, 0)
        )
        assert infix_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_embedding_keeps_edited_strings_close_and_unrelated_strings_distant():
    item, other = (text.encode()[:200] for text in texts(1, 2, 60))
    windows = np.array(
        [list(window + b"\0") for window in (item, item[1:] + b"z", other)], np.uint8
    )
    embeddings = WalkIndex([item], n_walks=32, n_samples=8, seed=0).embed(windows)
    _, shifted_distance, unrelated_distance = (embeddings != embeddings[:, :, :1]).mean(
        axis=(0, 1)
    )
    assert shifted_distance < 0.25 and unrelated_distance > 0.8


@pytest.mark.parametrize(
    ("share_of_edits", "least"), [(0, 1.0), (0.5, 0.98), (1, 0.95)]
)
def test_search_meets_target_recall_without_false_positives(share_of_edits, least):
    rng = random.Random(2)
    items = [generate_random_text(rng, rng.randint(5, 90)).encode() for _ in range(400)]
    searcher = EditSearch(items, edit_rate=0.1, recall=0.95, seed=0)
    corpus = [
        generate_random_text(rng, n % 3 * 20).encode()
        + apply_random_edits(rng, item, int(share_of_edits * searcher.budgets[n]))
        + generate_random_text(rng, n % 2 * 20).encode()
        for n, item in enumerate(items)
    ]
    matches = searcher.search(
        corpus + [apply_random_edits(rng, item, len(item) // 2) for item in items]
    )
    assert len(matches) >= least * len(items)
    assert all(text_idx == item_idx for text_idx, item_idx, _ in matches)
    assert all(
        distance == reference_edit_distance(items[n], corpus[n])
        for n, _, distance in matches[:15]
    )


def test_flags_contamination_in_blocks_regardless_of_case_and_position(spark):
    items = texts(3, 4, 30)
    clean_texts = texts(4, 3, 200)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_texts[0] + " yes"),
        (4, items[0][:90] + clean_texts[1]),
    ]
    rows += [
        (5, f"{clean_texts[2]} {items[0].upper().replace(' ', ', ')}\n{items[1]}")
    ] * 2
    rows += [
        (6, "and so on " * 200_000 + items[2].replace(" ", "", 2)),
        (None, items[3]),
    ]
    benchmark_rows = [
        *zip([0, 1, 2, None], items),
        (0, items[0]),
        (7, None),
        (8, ""),
        (9, "yes"),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], benchmark_rows)
    block_config = ContaminationSettings(block_bytes=600)
    actual = collect_and_check_rows(
        flag_contaminated(docs_df, benchmark_df, block_config)
    )
    assert [
        (row["contaminated"], row["item_ids"], row["edit_distance"]) for row in actual
    ] == [
        *[(False, [], None)] * 3,
        (True, [0], None),
        *[(True, [0, 1], 0)] * 2,
        (True, [2], 2),
        (True, [], 0),
    ]
    for config, expected_ids in (
        (block_config, [1, 2, 3]),
        (ContaminationSettings(excerpt_bytes=None), [1, 2, 3, 4]),
    ):
        remaining_rows = collect_and_check_rows(
            drop_contaminated(docs_df, benchmark_df, config)
        )
        assert [row["doc_id"] for row in remaining_rows] == expected_ids


def test_flags_long_excerpts_and_ignores_short_excerpts(spark):
    item, prefix, suffix = (text.replace("é", "e") for text in texts(6, 3, 50))
    excerpts = [
        item[start : start + size]
        for size in (80, 40)
        for start in range(len(item) - size + 1)
    ]
    docs_df = documents(
        spark, enumerate(f"{prefix} {excerpt} {suffix}" for excerpt in excerpts)
    )
    benchmark_df = create_df(
        spark, SCHEMAS["benchmark"], [(1, item), (2, item.upper())]
    )
    actual = [
        row["item_ids"]
        for row in collect_and_check_rows(flag_contaminated(docs_df, benchmark_df))
    ]
    assert actual == [[1, 2] if len(excerpt) == 80 else [] for excerpt in excerpts]


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, "some text of a sufficient length")])
    benchmark_df = create_df(
        spark, SCHEMAS["benchmark"], [(1, "some text of a sufficient length")]
    )
    assert not collect_and_check_rows(
        flag_contaminated(docs_df, benchmark_df.limit(0))
    )[0]["contaminated"]
    assert (
        collect_and_check_rows(flag_contaminated(docs_df.limit(0), benchmark_df)) == []
    )


def test_handles_long_and_repetitive_items(spark):
    [long_text], zeros = texts(5, 1, 30_000), "0 " * 400
    docs_df = documents(
        spark,
        enumerate([long_text, long_text[50_000:52_500], "0 " * 500_000, "0 " * 100]),
    )
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], [(1, long_text), (2, zeros)])
    actual = collect_and_check_rows(flag_contaminated(docs_df, benchmark_df))
    assert [row["item_ids"] for row in actual] == [[1], [1], [2], []]


def test_drop_contaminated_does_not_shuffle_text(spark):
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], [(1, *texts(0, 1, 30))])
    assert (
        count_text_shuffles(
            spark, lambda docs_df: drop_contaminated(docs_df, benchmark_df)
        )
        == 0
    )
