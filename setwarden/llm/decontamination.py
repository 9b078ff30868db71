"""Detect documents that contain an exact or approximate match of a benchmark item or excerpt.

Items are indexed by their CGK embeddings (`kernels/edit_search.py`). The index is shipped to the
executors, so documents are searched map-side without a shuffle. A benchmark too large for one index
is split into blocks; each block takes one pass, and the matches are joined back to the documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from setwarden.llm.columns import (
    left_join_on_key,
    document_key,
    unique_column_name,
    valid_utf8_text,
)
from setwarden.llm.kernels.arrays import split_batches_by_bytes
from setwarden.llm.kernels.edit_search import BLOCK_BYTES, EditSearch
from setwarden.plans.checkpoints import write_scratch_table
from setwarden.plans.joins import union_by_name

_SLICE_BYTES = 8 * 1024**2
_BYTES_PER_ITEM = 64
_MATCHES_SCHEMA = "ARRAY<STRUCT<item_id: BIGINT, edit_distance: INT>>"
_SEPARATORS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)

# The id of the pattern's source item, and whether matching the pattern counts as a full-item match.
_PatternSource = tuple[int | None, bool]


@dataclass(frozen=True)
class ContaminationSettings:
    """Settings for contamination matching. Texts are compared as the UTF-8 bytes from `normalise`.

    A passage matches an item if their edit distance is at most `edit_rate` times the item's length
    in bytes. Exact matches are always found; matches at the maximum edit distance are found with
    probability `recall`. Items shorter than `min_item_bytes` are skipped, since they could occur in
    any text by chance. Items longer than `max_item_bytes` are split into equal parts, and a match
    on any part counts as a full-item match.

    A text may quote only part of an item, or an upstream filter may have removed one of its lines.
    Overlapping excerpts of `excerpt_bytes` are therefore also searched, which finds any verbatim
    passage at least 25% longer than that. Repetitive excerpts are not evidence of contamination and
    are skipped. Set `excerpt_bytes` to None to match full items only.

    Each index covers about `block_bytes` of items and is roughly 100 times that size.
    """

    edit_rate: float = 0.1
    recall: float = 0.95
    min_item_bytes: int = 20
    max_item_bytes: int = 1_000
    excerpt_bytes: int | None = 64
    block_bytes: int = 1024**2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.edit_rate < 1 / BLOCK_BYTES
            or self.min_item_bytes < BLOCK_BYTES
        ):
            raise ValueError(
                f"edit_rate must be under 1/{BLOCK_BYTES}, and items have {BLOCK_BYTES} bytes"
            )
        if self.excerpt_bytes is not None and self.excerpt_bytes < self.min_item_bytes:
            raise ValueError("excerpt_bytes must be at least min_item_bytes")


DEFAULT_SETTINGS = ContaminationSettings()


def normalise(text: str) -> bytes:
    """Lowercase text and collapse each run of ASCII whitespace and punctuation into one space."""
    return b" ".join(text.lower().encode().translate(_SEPARATORS_TO_SPACE).split())


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the matched `item_ids`, a `contaminated` flag, and the minimum `edit_distance` of any
    full-item match, which is null if there is no such match.

    `benchmark` has `item_id` and `text` columns. Null and empty texts never match, and an empty
    benchmark flags nothing. An item with a null id flags a document but is omitted from `item_ids`.
    Duplicate rows get the same result, and duplicate items are listed once.
    """
    matches_col = unique_column_name(docs, "_leaks")
    matches = F.col(matches_col)
    result_columns = {
        "item_ids": F.sort_array(F.array_distinct(F.array_compact(matches["item_id"]))),
        "edit_distance": F.array_min(matches["edit_distance"]),
        "contaminated": F.size(matches) > 0,
    }
    return (
        _with_benchmark_matches(docs, matches_col, benchmark, settings)
        .withColumns(result_columns)
        .drop(matches_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving the columns unchanged."""
    matches_col = unique_column_name(docs, "_leaks")
    return (
        _with_benchmark_matches(docs, matches_col, benchmark, settings)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _with_benchmark_matches(
    docs: DataFrame,
    matches_col: str,
    benchmark: DataFrame,
    settings: ContaminationSettings,
) -> DataFrame:
    """Add `matches_col`, an array of each document's `(item_id, edit_distance)` matches."""
    items = benchmark.select(
        F.col("item_id").cast("long"), valid_utf8_text().alias("text")
    )
    n_bytes = items.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / settings.block_bytes)

    def find_block_matches(block_id: int) -> Column:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        return _find_matches(
            _build_patterns(block.distinct().collect(), settings), settings
        )

    if n_blocks == 1:
        return docs.withColumn(matches_col, find_block_matches(0))
    key = document_key()
    block_matches = [
        write_scratch_table(
            docs.select(
                key.alias("key"),
                F.explode(find_block_matches(block_id)).alias(matches_col),
            )
        )
        for block_id in range(n_blocks)
    ]
    matches_by_doc = (
        union_by_name(*block_matches)
        .groupBy("key")
        .agg(F.collect_set(matches_col).alias(matches_col))
    )
    return left_join_on_key(docs, key, write_scratch_table(matches_by_doc)).withColumn(
        matches_col, F.coalesce(matches_col, F.array().cast(_MATCHES_SCHEMA))
    )


def _build_patterns(
    items: Iterable[Row], settings: ContaminationSettings
) -> dict[bytes, set[_PatternSource]]:
    """Map each search pattern to the benchmark items it was derived from."""
    pattern_sources = defaultdict(set)
    for item_id, text in items:
        item = normalise(text)
        for part in _parts(item, settings.max_item_bytes):
            if len(part) >= settings.min_item_bytes:
                pattern_sources[part].add((item_id, True))
        for excerpt in _iter_excerpts(item, settings.excerpt_bytes):
            pattern_sources[excerpt].add((item_id, False))
    return pattern_sources


def _parts(item: bytes, max_bytes: int) -> list[bytes]:
    n_parts = math.ceil(len(item) / max_bytes)
    return [
        item[i * len(item) // n_parts : (i + 1) * len(item) // n_parts]
        for i in range(n_parts)
    ]


def _iter_excerpts(item: bytes, size: int | None) -> Iterator[bytes]:
    if size is None or len(item) <= size:
        return
    for start in (*range(0, len(item) - size, size // 4), len(item) - size):
        excerpt = item[start : start + size]
        if 2 * len({excerpt[offset : offset + 4] for offset in range(size - 3)}) > size:
            yield excerpt


def _find_matches(
    pattern_sources: dict[bytes, set[_PatternSource]], settings: ContaminationSettings
) -> Column:
    """Return an array column of the benchmark items whose patterns match each row's `text`."""
    if not pattern_sources:
        return F.array().cast(_MATCHES_SCHEMA)
    index = EditSearch(
        sorted(pattern_sources), settings.edit_rate, settings.recall, settings.seed
    )
    sources_by_pattern_id = [tuple(pattern_sources[pattern]) for pattern in index.items]
    match_type = pa.struct({"item_id": pa.int64(), "edit_distance": pa.int32()})

    @F.arrow_udf(_MATCHES_SCHEMA)
    def search(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            texts = [normalise(text.as_py()) for text in batch["text"]]
            matches = [set() for _ in texts]
            for row_index, pattern_id, distance in index.search(texts):
                for item_id, is_full_match in sources_by_pattern_id[pattern_id]:
                    matches[row_index].add(
                        (item_id, distance if is_full_match else None)
                    )
            yield pa.array(map(list, matches), pa.list_(match_type))

    return search(valid_utf8_text())
