"""Near-duplicate detection with SimHash fingerprints and exact pigeonring search.

Fingerprints are deduplicated, then bucketed by the matching segments of a chain
(`kernels/pigeonring.py`). Large buckets are split into tiles of bounded size, and each task emits
only a spanning forest of the edges it finds rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setwarden.llm.columns import (
    left_join_on_key,
    ascii_lower,
    bind_once,
    document_key,
    unique_column_name,
    text_or_empty,
    split_words,
)
from setwarden.llm.kernels.arrays import slices_by_weight
from setwarden.llm.kernels.pigeonring import PigeonringScheme, union_edges
from setwarden.plans.checkpoints import checkpoint_with_count, write_scratch_table
from setwarden.plans.components import connected_components
from setwarden.plans.joins import join_skewed

SEED = 42
_FINGERPRINT_BATCH_SIZE = 1 << 16


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a long.

    Shingles are sequences of `shingle_words` ASCII-lowercased words, duplicates included; a shorter
    text is a single shingle. A bit is set if it is set in the XXH64 hash of more than half of the
    shingles, so a text without words hashes to zero.
    """

    def compute_simhash(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for offset in range(0, len(hashes), 65_535):
            bits = np.unpackbits(hashes[offset : offset + 65_535].view(np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_simhash(text.as_py()) for text in texts), "<i8"
            )
        )

    return simhash(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 2_048,
) -> DataFrame:
    """Add each text's `fingerprint` and `component_id`, the smallest `doc_id` in its group.

    Groups are the connected components of texts whose fingerprints differ in at most `max_distance`
    bits. The search is exact; `tile_size` only bounds the work per tile.

    A null text is treated as empty, and all texts without words have fingerprint zero. Duplicate
    rows get the same result. A row with a null `doc_id` is grouped like any other but never
    supplies the `component_id`.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, tile_size)
    return left_join_on_key(docs, document_key(), groups.drop("n_rows"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 2_048,
) -> DataFrame:
    """Keep one row per group, the one with the smallest `doc_id`, with its columns unchanged.

    Ties between rows with the same id and text are broken arbitrarily. Only those rows are shuffled
    a second time.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, tile_size)
    representatives = write_scratch_table(
        groups.filter("key.doc_id <=> component_id").select(
            "key", F.expr("n_rows > 1 AS repeated")
        )
    )
    key_col = unique_column_name(docs, "_key")
    keyed = docs.withColumn(key_col, document_key())
    unique_rows, duplicate_rows = (
        keyed.join(
            representatives.filter(condition).select(F.col("key").alias(key_col)),
            key_col,
            "left_semi",
        )
        for condition in ("NOT repeated", "repeated")
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates([key_col])).drop(
        key_col
    )


def group_near_duplicates_sql(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 2_048,
) -> DataFrame:
    """Return one row per `document_key`, as `key`, with its `component_id`, using only Spark SQL.

    The groups match `group_near_duplicates`, except that malformed UTF-8 is decoded as U+FFFD.
    This uses more CPU time but runs no Python on the executors.
    """
    fingerprints = write_scratch_table(_compute_fingerprints_sql(docs, shingle_words))
    groups = _find_components(fingerprints, max_distance, tile_size, _find_edges_sql)
    return join_skewed(fingerprints, groups, ["fingerprint"]).select(
        F.struct("doc_id", "text_hash").alias("key"), "component_id"
    )


def _compute_fingerprints_sql(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the `fingerprint` per `doc_id` and `text_hash`, summing bits before the shuffle."""

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(F.concat_ws(" ", F.slice(words, start, shingle_words)))

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        return F.when(F.size(words) > 0, F.transform(starts, hash_shingle))

    shingles = F.explode_outer(
        bind_once(split_words(ascii_lower(text_or_empty())), hash_shingles)
    )
    # Each sum packs the counts for two bit positions, one in each 32-bit half of a long.
    packed_counts = (
        F.expr(f"sum((shingle >> {bit}) & {1 << 32 | 1}L)") for bit in range(32)
    )
    bit_count = f"shiftright(votes[bit % 32], bit & 32) & {2**32 - 1}L"
    set_majority_bit = (
        f"(bits, bit) -> bits | IF(2 * ({bit_count}) > voters, shiftleft(1L, bit), 0L)"
    )
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key.*", shingles.alias("shingle"))
        .groupBy("doc_id", "text_hash")
        .agg(F.count("shingle").alias("voters"), F.array(*packed_counts).alias("votes"))
        .withColumn(
            "fingerprint", F.expr(f"aggregate(sequence(0, 63), 0L, {set_majority_bit})")
        )
        .drop("voters", "votes")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    simhash = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = write_scratch_table(
        docs.select(document_key().alias("key"), simhash)
        .groupBy("key", "fingerprint")
        .agg(F.count("*").alias("n_rows"))
    )
    nodes = fingerprints.select("fingerprint", "key.doc_id")
    return join_skewed(
        fingerprints,
        cluster_fingerprints(nodes, max_distance, tile_size),
        ["fingerprint"],
    )


def cluster_fingerprints(
    nodes: DataFrame, max_distance: int, tile_size: int = 2_048
) -> DataFrame:
    """Map each `fingerprint` in `nodes` to `component_id`, the smallest `doc_id` in its group."""
    return _find_components(nodes, max_distance, tile_size, _find_edges_arrow)


def _find_components(
    nodes: DataFrame,
    max_distance: int,
    tile_size: int,
    find_edges: Callable[[DataFrame, PigeonringScheme], DataFrame],
) -> DataFrame:
    distinct_nodes = nodes.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    distinct_nodes, n_nodes = checkpoint_with_count(distinct_nodes)
    ring = PigeonringScheme.sized_for(n_nodes, max_distance)
    edges = find_edges(_build_tiles(distinct_nodes, ring, tile_size), ring)
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    connected_nodes = distinct_nodes.join(labels, "fingerprint")
    component_ids = connected_nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    assignments = join_skewed(labels, component_ids, ["component"], "inner")
    return distinct_nodes.join(assignments, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _build_tiles(
    fingerprints: DataFrame, ring: PigeonringScheme, tile_size: int
) -> DataFrame:
    """Group fingerprints by key into tiles: a whole small bucket, or two blocks of a large one.

    `members` lists the `n_lower` entries of the lower block, followed by the higher block, if any.
    """
    keys = ", ".join(
        f"struct({start} AS start, {np.uint64(mask).astype(np.int64)}L AS mask)"
        for start, mask in ring.keys()
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"inline(array({keys}))"
    ).selectExpr(
        "fingerprint", "start", "xxhash64(start, mask, fingerprint & mask) AS bucket"
    )
    candidate_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    block_counts = candidate_buckets.selectExpr(
        "bucket", f"int(ceil(count / {tile_size})) AS n_blocks"
    )
    return (
        join_skewed(bucketed, block_counts, ["bucket"], "inner")
        .selectExpr("*", "int(pmod(xxhash64(fingerprint), n_blocks)) AS block")
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS partner")
        .groupBy(
            "bucket",
            "start",
            F.least("block", "partner"),
            F.greatest("block", "partner"),
        )
        .agg(
            F.expr(
                "collect_list(fingerprint) FILTER (WHERE block <= partner) AS lower"
            ),
            F.expr(
                "collect_list(fingerprint) FILTER (WHERE block > partner) AS higher"
            ),
        )
        .selectExpr(
            "start", "size(lower) AS n_lower", "concat(lower, higher) AS members"
        )
    )


def _find_edges_sql(tiles: DataFrame, ring: PigeonringScheme) -> DataFrame:
    """Emit an edge from each fingerprint to the smallest one connected to it within its tile."""

    def merge_groups(groups: Column, member: Column) -> Column:
        def is_close(group: Column) -> Column:
            return F.exists(
                group, lambda x: F.bit_count(x.bitwiseXOR(member)) <= ring.max_distance
            )

        merged = F.concat(F.flatten(F.filter(groups, is_close)), F.array(member))
        return F.concat(
            F.filter(groups, lambda group: ~is_close(group)), F.array(merged)
        )

    groups = F.aggregate(
        "members", F.array().cast("array<array<bigint>>"), merge_groups
    )
    return (
        tiles.select(
            F.explode(F.filter(groups, lambda group: F.size(group) > 1)).alias("linked")
        )
        .select("linked", F.array_min("linked").alias("b"))
        .select(F.explode("linked").alias("a"), "b")
        .distinct()
    )


def _find_edges_arrow(tiles: DataFrame, ring: PigeonringScheme) -> DataFrame:
    return tiles.mapInArrow(
        partial(_iter_spanning_edges, ring=ring), "a BIGINT, b BIGINT"
    )


def _iter_spanning_edges(
    batches: Iterator[pa.RecordBatch], ring: PigeonringScheme
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices_by_weight(
            batch["members"].value_lengths().to_numpy(), _FINGERPRINT_BATCH_SIZE
        ):
            yield _compute_tile_edges(batch[rows], ring)


def _compute_tile_edges(
    tiles: pa.RecordBatch, ring: PigeonringScheme
) -> pa.RecordBatch:
    """Emit an edge from each fingerprint to the smallest one connected to it within these tiles."""
    sizes = tiles["members"].value_lengths().to_numpy().astype(np.int64)
    fingerprints = tiles["members"].flatten().to_numpy()
    ends = np.repeat(np.cumsum(sizes), sizes)
    splits = ends - np.repeat(sizes - tiles["n_lower"].to_numpy(), sizes)
    # One-block tiles compare each fingerprint with later ones; two-block tiles, lower with higher.
    indices = np.arange(len(fingerprints))
    scan_starts = np.where(
        splits == ends, indices + 1, np.where(indices < splits, splits, ends)
    )
    chain_starts = np.repeat(tiles["start"].to_numpy(), sizes)

    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in ring.close_pairs(
        fingerprints.view(np.uint64), chain_starts, scan_starts, ends - scan_starts
    ):
        roots = union_edges(roots, node_ids[left], node_ids[right])
    is_non_root = roots != np.arange(len(distinct))
    return pa.record_batch(
        {"a": distinct[is_non_root], "b": distinct[roots[is_non_root]]}
    )
