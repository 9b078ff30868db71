"""Exact removal of repeated substrings with suffix arrays (Lee et al., 2022), in shards.

One suffix array over a corpus does not fit any machine, and arrays over shards of documents miss
the repeats between shards. So texts are sharded by content instead (`kernels/segments.py`):

1. Texts are cut into segments, and only the segments' anchors are shuffled, to find those that two
   different texts have. No other segment can hold a repeat, and most text ends here.
2. The remaining segments go to the shard of their anchor, where all copies of a window meet.
3. Each shard builds a suffix array by induced sorting, and reads from its common prefixes which
   windows a document with a smaller id also has.
4. Those spans go back to their documents and are cut out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setwarden.llm.columns import (
    document_key,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from setwarden.llm.kernels.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_batches_by_bytes,
)
from setwarden.llm.kernels.segments import (
    Segments,
    split_into_segments,
    find_min_owners,
    hash_windows,
    windows_per_segment,
)
from setwarden.plans.checkpoints import checkpoint_with_metrics, write_scratch_table
from setwarden.plans.joins import join_skewed

# The most crowded anchors whose windows are dealt out one by one. Any others go whole to their
# shard, which gives the same result in a larger task.
MAX_HOT_ANCHORS = 1_000_000

_SLICE_BYTES = 8 * 1024**2


def remove_repeated_substrings(
    docs: DataFrame, window: int = 50, shard_bytes: int = 3 * 1024**2
) -> DataFrame:
    """Remove each byte in a `window`-byte string that a document with a smaller `doc_id` has too.

    Adds `kept`, the remaining UTF-8 bytes of `text`, and `removed`, the maximal removed runs as
    `start` and `end` byte offsets. A cut can fall inside a character, which is why `kept` is
    binary. Strings are judged on the input and never cross documents. `shard_bytes` is the usual
    amount of text under one suffix array, and has no effect on the result.

    A null text is empty. Rows with one id don't remove from each other, so repeated rows get the
    same result. A row without an id has no place in the order: it neither loses nor removes text.
    """
    if window < 8:
        raise ValueError("window must be at least 8 bytes")
    text = text_or_empty().cast("binary")
    key = unique_column_name(docs, "_key")
    keyed = docs.withColumn(key, document_key())
    long_enough = keyed.filter(F.col("doc_id").isNotNull() & (F.length(text) >= window))
    texts = long_enough.select(f"{key}.*", text.alias("text"))

    copies, totals = checkpoint_with_metrics(
        _mark_exact_duplicates(texts), n_bytes=F.sum("n_bytes")
    )
    # A bucket's anchors take about as much working memory as a shard's text.
    n_buckets = (
        math.ceil(3 * totals["n_bytes"] / windows_per_segment(window) / shard_bytes)
        or 1
    )
    cutter = _Segmenter(window, n_buckets)
    max_segments = max(shard_bytes // (2 * window), 2)
    shared = write_scratch_table(
        _find_shared_anchors(texts.drop("doc_id"), cutter, max_segments)
    )

    of_key = F.struct("doc_id", "text_hash").alias(key)
    wanted = (
        shared.filter("crowd = 0")
        .groupBy("text_hash")
        .agg(F.collect_list("anchor").alias("anchors"))
        .join(copies.filter("doc_id = first_id").distinct(), "text_hash")
        .select(of_key, "anchors")
    )
    # This join and the last one take the same columns, so that one shuffle of the text serves both.
    suspects = (
        keyed.select("doc_id", "text", key)
        .join(wanted.hint("shuffle_hash"), key)
        .select(
            F.col("doc_id").cast("long"),
            f"{key}.text_hash",
            text.alias("text"),
            "anchors",
        )
    )
    segments = _build_sharded_segments(suspects, shared, cutter, shard_bytes)
    repeats = segments.groupBy("shard").applyInArrow(
        lambda shard: _find_repeated_spans(shard, window),
        "doc_id BIGINT, text_hash BIGINT, span BIGINT",
    )
    whole_copies = copies.filter("doc_id > first_id").selectExpr(
        "doc_id", "text_hash", "n_bytes AS span"
    )
    spans = unique_column_name(keyed, "_spans")
    per_document = (
        repeats.unionByName(whole_copies)
        .groupBy(of_key)
        .agg(F.collect_list("span").alias(spans))
    )
    joined = keyed.join(per_document.hint("shuffle_hash"), key, "left")
    return with_struct_fields(
        joined, _remove_spans(text, F.col(spans)), ["kept", "removed"]
    ).drop(key, spans)


@dataclass(frozen=True)
class _Segmenter:
    """Cuts batches into segments whose anchors are a bucket number and 32 more bits.

    Anchors that are equal by chance only send a little more text to the shards.
    """

    window: int
    n_buckets: int

    def cut(self, batch: pa.RecordBatch) -> tuple[bytes, np.ndarray, Segments]:
        texts = batch["text"].to_pylist()
        data = b"".join(texts)
        offsets = lengths_to_offsets(map(len, texts))
        segments = split_into_segments(data, offsets, self.window)
        anchors = (segments.anchors % np.uint64(self.n_buckets << 32)).view(np.int64)
        return data, offsets, segments._replace(anchors=anchors)


def _strip_bucket_bits(anchors: np.ndarray) -> np.ndarray:
    """Anchors without their bucket number, which is all of them that is shuffled."""
    return anchors.astype(np.int32)


def _mark_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Give each document the `first_id` of its text. Later copies go whole, and need no search."""
    digests = texts.selectExpr(
        "doc_id",
        "text_hash",
        "unhex(sha2(text, 256)) AS digest",
        "bigint(length(text)) AS n_bytes",
    )
    digests = write_scratch_table(digests)
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    return join_skewed(digests, firsts, ["digest"], "inner").drop("digest")


def _partition_with_salting(
    keys: np.ndarray, holders: np.ndarray, homes: np.ndarray, salt: int, n_parts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal records, sorted by key, so that a key's home part gets one holder's from each batch.

    The records of a key's first holder go home. If the key has other holders, all its records also
    go to a part chosen by `salt`, and are compared with each other there. Returns which records
    are sent, their parts, and weights that add up, at home, to the key's number of records.

    Where a record goes depends on its batch. Tasks therefore sort their texts first, so that one
    which runs again after the loss of an executor forms the same batches.
    """
    firsts = run_starts(keys)
    sizes = np.diff(firsts, append=len(keys))
    weights = np.zeros(len(keys), np.int32)
    weights[firsts] = sizes
    is_home = holders == np.repeat(holders[firsts], sizes)
    home = np.flatnonzero(is_home)
    company = np.flatnonzero(
        np.repeat(~np.logical_and.reduceat(is_home, firsts), sizes)
    )
    parts = np.append(homes[home], (homes[company] + salt) % n_parts)
    return np.append(home, company), parts, np.pad(weights[home], (0, len(company)))


def _find_shared_anchors(
    texts: DataFrame, cutter: _Segmenter, max_segments: int
) -> DataFrame:
    """Each `anchor` that a text shares with another, and the `crowd` of each crowded anchor."""

    def deal_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            batch = batch.take(np.unique(batch["text_hash"], return_index=True)[1])
            data, _, segments = cutter.cut(batch)
            order = np.argsort(segments.anchors)
            anchors = segments.anchors[order]
            rows = segments.rows[order]
            salt = xxhash.xxh32_intdigest(data)
            sent, buckets, weights = _partition_with_salting(
                anchors, rows, anchors >> 32, salt, cutter.n_buckets
            )
            # Runs of one text's hash are what makes the lists compress well.
            order = np.argsort(buckets * len(batch) + rows[sent])
            sent = sent[order]
            buckets = buckets[order]
            weights = weights[order]
            firsts = run_starts(buckets)
            lists = {
                "anchors": _strip_bucket_bits(anchors[sent]),
                "text_hashes": batch["text_hash"].to_numpy()[rows[sent]],
                "weights": weights,
            }
            columns = {
                name: to_list_array(values, firsts) for name, values in lists.items()
            }
            yield pa.record_batch({"bucket": buckets[firsts], **columns})

    def find_shared(bucket: pa.Table) -> pa.Table:
        anchors, hashes, weights = (
            pc.list_flatten(c).to_numpy() for c in bucket.columns[1:]
        )
        order = np.argsort(anchors)
        anchors, hashes, firsts = (
            anchors[order],
            hashes[order],
            run_starts(anchors[order]),
        )
        crowds = np.add.reduceat(weights[order], firsts, dtype=np.int64)
        crowded = anchors[firsts[crowds > max_segments]]
        varied = np.minimum.reduceat(hashes, firsts) != np.maximum.reduceat(
            hashes, firsts
        )
        shared = np.flatnonzero(np.repeat(varied, np.diff(firsts, append=len(anchors))))
        shared = shared[np.argsort(hashes[shared])]
        return pa.table(
            {
                "text_hash": np.append(hashes[shared], np.zeros_like(crowded)),
                "anchor": np.append(anchors[shared], crowded),
                "crowd": np.append(
                    np.zeros_like(shared), crowds[crowds > max_segments]
                ),
            }
        )

    dealt = texts.sortWithinPartitions("text_hash").mapInArrow(
        deal_anchors,
        "bucket BIGINT, anchors ARRAY<INT>, text_hashes ARRAY<BIGINT>, weights ARRAY<INT>",
    )
    schema = "text_hash BIGINT, anchor INT, crowd BIGINT"
    return dealt.groupBy("bucket").applyInArrow(find_shared, schema)


def _build_sharded_segments(
    suspects: DataFrame, shared: DataFrame, cutter: _Segmenter, shard_bytes: int
) -> DataFrame:
    """Each `segment` of the suspect texts that has one of their `anchors`, with its `shard`."""
    crowded = (
        shared.filter("crowd > 0").orderBy(F.desc("crowd"), "anchor").select("anchor")
    )
    crowded_anchors = crowded.limit(MAX_HOT_ANCHORS).toArrow()["anchor"].to_numpy()
    segment_bytes = cutter.window + windows_per_segment(cutter.window)
    n_shards = math.ceil(shared.count() * segment_bytes / shard_bytes) or 1
    return suspects.sortWithinPartitions("doc_id", "text_hash").mapInArrow(
        partial(
            _route_segments_to_shards,
            cutter=cutter,
            crowded=crowded_anchors,
            n_shards=n_shards,
        ),
        "shard BIGINT, segment BINARY, doc_id BIGINT, text_hash BIGINT, start BIGINT",
    )


def _route_segments_to_shards(
    batches: Iterator[pa.RecordBatch],
    cutter: _Segmenter,
    crowded: np.ndarray,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Send the segments that have a shared anchor to their shards. Texts come in order of id."""
    window = cutter.window
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES // 4):
        data, offsets, segments = cutter.cut(batch)
        is_shared = pc.is_in(
            _strip_bucket_bits(segments.anchors), batch["anchors"].flatten()
        )
        segments = segments.select(np.flatnonzero(is_shared))
        # All windows of a segment must overlap, so that its repeated ones form a single span.
        segments = segments.split(
            np.where(np.isin(_strip_bucket_bits(segments.anchors), crowded), 1, window)
        )
        homes = segments.anchors.astype(np.uint64)
        single = np.isin(_strip_bucket_bits(segments.anchors), crowded)
        homes[single] = hash_windows(data, segments.starts[single], window)
        homes = (homes % np.uint64(n_shards)).view(np.int64)

        bounds = zip(
            segments.starts.tolist(), (segments.n_windows + window - 1).tolist()
        )
        pieces = pa.array(
            [data[start : start + size] for start, size in bounds], pa.binary()
        )
        contents = pieces.dictionary_encode().indices.to_numpy()
        order = np.argsort(contents, kind="stable")
        holders = batch["doc_id"].to_numpy()[segments.rows]
        salt = xxhash.xxh32_intdigest(data)
        sent, shards, _ = _partition_with_salting(
            contents[order], holders[order], homes[order], salt, n_shards
        )
        sent = order[sent]
        rows = segments.rows[sent]
        yield pa.record_batch(
            {
                "shard": shards,
                "segment": pieces.take(sent),
                "doc_id": batch["doc_id"].take(rows),
                "text_hash": batch["text_hash"].take(rows),
                "start": segments.starts[sent] - offsets[rows],
            }
        )


def _find_repeated_spans(shard: pa.Table, window: int) -> pa.Table:
    """Each document's spans, as `start << 32 | end`, of windows that an earlier one has too."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    doc_ids, hashes, starts = (
        shard[name].to_numpy() for name in ("doc_id", "text_hash", "start")
    )
    encoded = shard["segment"].combine_chunks().dictionary_encode()
    distinct = encoded.dictionary.to_pylist()
    content = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(map(len, distinct))
    owners = doc_ids[np.unique(content, return_index=True)[1]]
    earliest = find_min_owners(b"".join(distinct), offsets, owners, window)

    n_windows = (np.diff(offsets) - window + 1)[content]
    rows = np.repeat(np.arange(len(shard)), n_windows)
    places = concat_ranges(offsets[content], n_windows)
    repeated = earliest[places] < doc_ids[rows]
    rows = rows[repeated]
    begins = starts[rows] + places[repeated] - offsets[content[rows]]
    firsts = run_starts(rows)
    spans = begins[firsts] << 32 | np.maximum.reduceat(begins, firsts) + window
    rows = rows[firsts]
    return pa.table({"doc_id": doc_ids[rows], "text_hash": hashes[rows], "span": spans})


def _remove_spans(text: Column, spans: Column) -> Column:
    """Merge a document's spans into maximal runs, and drop their bytes."""
    run = pa.struct({"start": pa.int64(), "end": pa.int64()})
    record = pa.struct({"kept": pa.binary(), "removed": pa.list_(run)})

    def of_document(
        data: bytes, packed: pa.Array | None
    ) -> tuple[bytes, list[tuple[int, int]]]:
        if packed is None:
            return data, []
        ordered = np.sort(packed.to_numpy())
        starts, ends = ordered >> 32, np.maximum.accumulate(ordered & 0xFFFFFFFF)
        gaps = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, gaps)].tolist(),
            ends[np.append(gaps, True)].tolist(),
        )
        kept = (data[low:high] for low, high in zip([0, *ends], [*starts, len(data)]))
        return b"".join(kept), list(zip(starts, ends))

    @F.arrow_udf("kept BINARY, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>")
    def cut_out(texts: pa.Array, packed: pa.Array) -> pa.Array:
        return pa.array(
            [of_document(t.as_py(), p.values) for t, p in zip(texts, packed)], record
        )

    return cut_out(text, spans)
