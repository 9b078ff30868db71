"""Tokenize documents and split long ones into pieces that fit a training sequence."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from setwarden.llm.columns import valid_utf8_text
from setwarden.llm.kernels.arrays import (
    concat_ranges,
    slices_by_weight,
    split_batches_by_bytes,
)

ID_BYTES = 4

# Each distinct word is encoded once per slice, so large slices are more efficient. The token ids
# of a slice are then assembled in smaller chunks.
_SLICE_BYTES = 32 * 1024**2
_WORDS_AT_ONCE = 1 << 18
_STEMS_AT_ONCE = 256
# The tokenizer model treats the matched stem and its trailing punctuation as one pre-token each.
_PLAIN_WORD_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[[:punct:]]*)$"
_PROBE_TEXT = "It's  Zoë's 12 Öl-Übung, señor!\n\tÉté… ΟΔΟΣ 東京 e\u0301 \u0301x (ok) Done. Next; so"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2_048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id` and split into pieces of at most `max_tokens`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (packed little-endian uint32). `tokenizer_path` is a `tokenizers` JSON file on the driver;
    its content is shipped to the executors.

    A null or empty text yields one piece containing only `eos_token_id`. Every row is tokenized,
    including duplicates and rows with a null id. Other columns are dropped.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    eos_bytes = array("I", [eos_token_id]).tobytes()
    piece_bytes = max_tokens * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(Tokenizer.from_str(tokenizer_json))
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            for row_slice, encoded in encoder.encode(batch["text"]):
                encoded_docs = [ids + eos_bytes for ids in encoded.to_pylist()]
                piece_offsets = [
                    range(0, len(ids), piece_bytes) for ids in encoded_docs
                ]
                piece_counts = np.array(list(map(len, piece_offsets)))
                columns = [
                    batch["doc_id"][row_slice].take(
                        np.arange(len(piece_counts)).repeat(piece_counts)
                    ),
                    concat_ranges(np.zeros_like(piece_counts), piece_counts).astype(
                        np.int32
                    ),
                    [
                        ids[start : start + piece_bytes]
                        for ids, starts in zip(encoded_docs, piece_offsets)
                        for start in starts
                    ],
                ]
                yield pa.record_batch(columns, ["doc_id", "piece", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id BIGINT, piece INT, ids BINARY"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


class TextEncoder:
    """Encode texts as packed token ids, without special tokens.

    If the tokenizer has an end-of-word suffix and encodes words independently (checked on a probe
    text), each distinct word is encoded only once. This is about 10x faster than encoding whole
    texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.by_word = False
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            # Lowercase stems can skip the tokenizer's own normalization and splitting.
            self._of_stems = Tokenizer(tokenizer.model)
            self._of_stems.pre_tokenizer = pre_tokenizers.Sequence(
                [
                    pre_tokenizers.WhitespaceSplit(),
                    pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
                ]
            )
            vocabulary = tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
            probe = pa.array([_PROBE_TEXT])
            self.by_word = next(self._encode_words(probe))[1].equals(
                self._encode_whole(probe)
            )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        """Yield consecutive row slices, each with one binary value of token ids per text."""
        if self.by_word:
            return self._encode_words(texts)
        return iter([(slice(None), self._encode_whole(texts))])

    def _encode_words(self, texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        word_lists = pc.ascii_split_whitespace(texts)
        offsets = word_lists.offsets.to_numpy()
        words = word_lists.flatten().dictionary_encode()
        del word_lists
        stems, punctuation = pc.extract_regex(
            words.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        ids = pc.binary_join_element_wise(
            _encode_distinct(self._encode_stems, pc.utf8_lower(stems)).fill_null(b""),
            _encode_distinct(
                self._encode_whole, pc.coalesce(punctuation, words.dictionary)
            ),
            b"",
        )
        for row_slice in slices_by_weight(np.diff(offsets), _WORDS_AT_ONCE):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            slice_ids = ids.take(words.indices[bounds[0] : bounds[-1]])
            yield row_slice, pc.binary_join(
                pa.ListArray.from_arrays(bounds - bounds[0], slice_ids), b""
            )

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        ids = array("I")
        for start in range(0, len(stems), _STEMS_AT_ONCE):
            joined = " ".join(
                stems[start : start + _STEMS_AT_ONCE].to_numpy(zero_copy_only=False)
            )
            ids.extend(_encode_text(self._of_stems, joined))
        word_ends = np.flatnonzero(self._ends_word[np.array(ids, np.int64)]) + 1
        offsets = (np.append(0, word_ends) * ID_BYTES).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(stems), buffers)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        packed = [
            _encode_text(self._tokenizer, text.as_py()).tobytes() for text in texts
        ]
        return pa.array(packed, pa.binary())


def _encode_text(tokenizer: Tokenizer, text: str) -> array:
    return array(
        "I", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    )


def _encode_distinct(
    encode_fn: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode_fn(dict_array.dictionary).take(dict_array.indices)
