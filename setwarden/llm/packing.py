"""Pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are hash-partitioned into shards, so each shard reflects the corpus's length distribution.
Each shard is then packed by bin completion (`kernels/bin_completion.py`). With thousands of sequences
per shard, packing shards independently costs about one partially filled sequence per shard.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.llm.kernels.bin_completion import pack_sizes
from setwarden.plans.checkpoints import write_scratch_table

# Above this many shards, a task packs multiple shards sequentially.
_MAX_TASKS = 20_000


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = 2_048,
    shard_pieces: int = 20_000,
    steps_per_piece: int = 200,
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` to each row of `doc_id`, `piece` and `length`.

    The pieces in a sequence are contiguous from offset 0 and total at most `max_tokens`. The search
    is limited by `steps_per_piece`, and its result is never worse than best-fit-decreasing. The
    limit is a step count rather than a timeout, so task retries are deterministic.

    Every row is assigned exactly once and keeps its other columns, including duplicates and rows
    with a null id. Rows whose `length` is null or outside 1 to `max_tokens` cannot be packed and get
    a null `sequence_id` and `offset`.
    """
    pieces = write_scratch_table(pieces.drop("sequence_id", "offset"))
    n_shards = math.ceil(pieces.count() / shard_pieces) or 1
    # Salt the hash with the scratch table's row index so that identical rows also spread across shards.
    row_hash = F.xxhash64(
        "doc_id", "piece", pieces.metadataColumn("_metadata").row_index
    )
    sharded_pieces = pieces.select(
        "doc_id",
        "piece",
        "length",
        F.struct("*").alias("row"),
        F.pmod(row_hash, F.lit(n_shards)).alias("shard"),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = shard["length"].fill_null(0).to_pylist()
        rows_by_length = defaultdict(list)
        for row, length in enumerate(lengths):
            rows_by_length[length].append(row)
        valid_lengths = [length for length in lengths if 1 <= length <= max_tokens]
        bin_ids, offsets = np.full((2, len(lengths)), -1)
        for bin_id, bin_lengths in enumerate(
            pack_sizes(valid_lengths, max_tokens, steps_per_piece * shard_pieces)
        ):
            offset = 0
            for length in bin_lengths:
                row = rows_by_length[length].pop()
                bin_ids[row], offsets[row] = bin_id, offset
                offset += length
        sequence_ids = bin_ids * n_shards + shard["shard"].to_numpy()
        assignment_cols = [
            pa.array(values, mask=bin_ids < 0) for values in (sequence_ids, offsets)
        ]
        return pa.table(
            [shard["row"], *assignment_cols], ["row", "sequence_id", "offset"]
        )

    schema = (
        sharded_pieces.select("row")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    # The rows are small but the search is CPU-heavy, so fix the partition count to prevent AQE coalescing.
    shards = sharded_pieces.repartition(min(n_shards, _MAX_TASKS), "shard").groupBy(
        "shard"
    )
    return shards.applyInArrow(pack_shard, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token `ids` of packed pieces into one row per `sequence_id`.

    Returns each sequence's `ids` along with the `doc_ids` and `offsets` of its pieces, which mark
    the boundaries for attention masking.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.expr(
                "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
