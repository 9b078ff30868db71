"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from setwarden.llm.kernels.pigeonring import PigeonringScheme
from setwarden.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    cluster_fingerprints,
    group_near_duplicates_sql,
)
from tests.helpers import assert_rows_equal, create_df
from tests.llm.helpers import (
    collect_and_check_rows,
    documents,
    texts,
    count_text_shuffles,
)


def simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=4):
    """Return the smallest index in each fingerprint's connected component."""
    component_ids = {}
    for start in range(len(fingerprints)):
        queue = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        for node in queue:
            for other, bits in enumerate(fingerprints):
                if (
                    other not in component_ids
                    and (fingerprints[node] ^ bits).bit_count() <= max_distance
                ):
                    component_ids[other] = start
                    queue.append(other)
    return [component_ids[node] for node in range(len(fingerprints))]


@pytest.mark.parametrize(
    ("n_segments", "distance"), [(6, 4), (7, 4), (8, 4), (2, 0), (9, 7)]
)
def test_pairs_within_distance_share_key_and_viable_chain(n_segments, distance):
    rng = random.Random(1)
    scheme = PigeonringScheme(n_segments, distance)
    differences = np.array(
        [
            sum(1 << bit for bit in rng.sample(range(64), distance))
            for _ in range(20_000)
        ],
        np.uint64,
    )
    matched_indices = set()
    for start, mask in scheme.keys():
        viable_indices = scheme.viable(differences, np.full(len(differences), start))
        matched_indices.update(
            viable_indices[differences[viable_indices] & np.uint64(mask) == 0].tolist()
        )
    assert len(matched_indices) == len(differences)


def test_chain_filter_prunes_nearly_all_random_key_collisions():
    scheme = PigeonringScheme(6, 4)
    start, mask = scheme.keys()[0]
    differences = np.random.default_rng(1).integers(
        0, 2**64, 10_000, np.uint64
    ) & ~np.uint64(mask)
    assert len(scheme.viable(differences, np.full(10_000, start))) < 10


@pytest.mark.parametrize("tile_size", [5, 2_048])
def test_chained_and_dense_clusters_match_reference(spark, tile_size):
    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1]
    for n in range(900):
        base_fingerprint = rng.choice(
            [
                fingerprints[0],
                fingerprints[-1],
                rng.choice(fingerprints),
                rng.getrandbits(64),
            ]
        )
        fingerprints.append(
            base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n % 7))
        )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = create_df(
        spark, "doc_id BIGINT, fingerprint BIGINT", list(enumerate(signed_fingerprints))
    )
    assert_rows_equal(
        cluster_fingerprints(nodes_df, 4, tile_size),
        set(zip(signed_fingerprints, reference_connected_components(fingerprints))),
    )


def test_fingerprints_and_groups_match_reference_for_edge_case_texts(spark):
    originals = texts(1, 5, 900)
    corpus = [*originals, *(text.replace(" ", " x ", 1) for text in originals)]
    corpus += [originals[0].upper()]
    corpus += [
        None,
        "",
        " \n\v",
        "One",
        "one two\x1cthree",
        "É a b c d",
        "a b c d e " * 14_000,
    ]
    rows = collect_and_check_rows(
        group_near_duplicates(documents(spark, enumerate(corpus)))
    )
    fingerprints = list(map(simhash, corpus))
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert [row["component_id"] for row in rows] == reference_connected_components(
        fingerprints
    )
    assert reference_connected_components(fingerprints)[5:10] == [0, 1, 2, 3, 4]


def test_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (None, "a b"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    actual = [
        tuple(row.values())
        for row in collect_and_check_rows(drop_near_duplicates(docs_df))
    ]
    assert actual == [(1, "A  b"), (4, None), (None, "c")]
    assert collect_and_check_rows(drop_near_duplicates(docs_df.limit(0))) == []


def test_drop_near_duplicates_shuffles_text_once(spark):
    assert count_text_shuffles(spark, drop_near_duplicates) == 1


@pytest.mark.parametrize("tile_size", [4, 2_048])
def test_sql_grouping_matches_reference(spark, tile_size):
    rng = random.Random(7)
    corpus = [None, "", " \t", "One two", "one\x0bTWO", "É", "é"]
    for text in texts(7, 4, 300):
        words = text.split()
        for _ in range(25):
            words[rng.randrange(len(words))] = "edit"
            corpus.append(" ".join(words))
    expected = list(
        enumerate(reference_connected_components(list(map(simhash, corpus))))
    )
    docs_df = documents(spark, [*enumerate(corpus), (9, corpus[9]), (None, corpus[3])])
    actual_df = group_near_duplicates_sql(docs_df, tile_size=tile_size).select(
        "key.doc_id", "component_id"
    )
    assert_rows_equal(actual_df, [*expected, (None, 3)])
