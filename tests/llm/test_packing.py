"""Test tokenization against the reference tokenizer, and bin packing against exhaustive search."""

import os
import random
from array import array
from collections import defaultdict
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from setwarden.llm.kernels.bin_completion import (
    best_fit_decreasing,
    lower_bound,
    pack_sizes,
)
from setwarden.llm.packing import assemble_sequences, pack_pieces
from setwarden.llm.tokens import TextEncoder, tokenize_into_pieces
from tests.llm.helpers import collect_and_check_rows, documents, texts


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def optimal_bin_count(sizes, capacity):
    @cache
    def count_min_bins(item_idx, loads):
        if item_idx == len(sizes):
            return len(loads)
        candidates = [
            tuple(sorted([*loads[:n], load + sizes[item_idx], *loads[n + 1 :]]))
            for n, load in enumerate((*loads, 0))
            if load + sizes[item_idx] <= capacity
        ]
        return min(count_min_bins(item_idx + 1, candidate) for candidate in candidates)

    return count_min_bins(0, ())


def group_and_check_sequences(pieces, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and fit capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [
            piece["offset"] for piece in sequence_pieces
        ] == offsets and total_length <= capacity
    return sequences


def test_small_packings_are_optimal_even_when_best_fit_is_not():
    rng, n_improved = random.Random(1), 0
    for n in range(600):
        sizes = [
            rng.randint(*rng.choice([(1, 40), (7, 20), (7, 20)])) for _ in range(n % 12)
        ]
        bins = pack_sizes(sizes, 40, max_steps=10**6)
        assert sorted(size for contents in bins for size in contents) == sorted(sizes)
        assert all(sum(contents) <= 40 for contents in bins)
        assert (
            lower_bound(sizes, 40)
            <= len(bins)
            == optimal_bin_count(sorted(sizes)[::-1], 40)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 40))
    assert n_improved > 0


def test_large_search_reduces_bin_count_and_zero_steps_returns_incumbent():
    rng = random.Random(2)
    sizes = [rng.randint(200, 900) for _ in range(3_000)]
    incumbent = best_fit_decreasing(sizes, 2_048)
    assert pack_sizes(sizes, 2_048, max_steps=0) == incumbent
    assert (
        len(pack_sizes(sizes, 2_048, 10**6))
        <= lower_bound(sizes, 2_048) + 1
        < len(incumbent)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_tokenizer_ids(name):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    parts = [*map(chr, range(256)), *"İΣ東😀\u0301\u2003"]
    parts += ["the", "'s", " ", "\n", "<|endoftext|>"] * 30
    corpus = ["".join(rng.choices(parts, k=n % 25)) for n in range(4_000)]
    encoder = TextEncoder(tokenizer)
    actual = [
        ids
        for _, batch in encoder.encode(pa.array(corpus))
        for ids in batch.to_pylist()
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in corpus]
    assert [array("I", ids).tolist() for ids in actual] == expected
    assert encoder.by_word == name.startswith("word")


def test_documents_round_trip_through_packed_sequences(spark):
    corpus = [None, "", "a " * 31, "a " * 32, *texts(4, 40, 5), *texts(5, 1, 2_000)]
    pieces_df = tokenize_into_pieces(
        documents(spark, enumerate(corpus)), get_tokenizer_path(), 32
    )
    packed_df = pack_pieces(pieces_df, 32, shard_pieces=100)
    rows = packed_df.orderBy("doc_id", "piece").toArrow().to_pylist()
    tokens_by_sequence = {
        row[0]: array("I", row.ids) for row in assemble_sequences(packed_df).collect()
    }
    assert tokens_by_sequence.keys() == group_and_check_sequences(rows, 32).keys()
    tokens_by_doc = defaultdict(list)
    for row in rows:
        assert row["start"] == len(tokens_by_doc[row["doc_id"]]) == 32 * row["piece"]
        tokens_by_doc[row["doc_id"]] += tokens_by_sequence[row["sequence_id"]][
            row["offset"] :
        ][: row["length"]]
    encode = Tokenizer.from_file(get_tokenizer_path()).encode
    expected = [
        encode(text or "", add_special_tokens=False).ids + [0] for text in corpus
    ]
    assert list(tokens_by_doc.values()) == expected


def test_handles_edge_case_pieces_and_empty_table(spark):
    rows = [(1, 0, 4)] * 50 + [(None, None, 6), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces_df = documents(spark, rows, "doc_id BIGINT, piece INT, length BIGINT")
    packed_rows = collect_and_check_rows(
        pack_pieces(pieces_df.withColumn("offset", F.lit("old")), 10)
    )
    assert [row["doc_id"] for row in packed_rows if row["sequence_id"] is None] == [
        2,
        3,
        4,
    ]
    assert (
        len(
            group_and_check_sequences(
                [row for row in packed_rows if row["sequence_id"] is not None], 10
            )
        )
        == 26
    )
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), get_tokenizer_path())
    ).isEmpty()
