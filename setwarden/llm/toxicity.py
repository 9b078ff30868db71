"""Score toxicity with a weighted finite-state grammar of clauses.

The grammar (`kernels/abuse_grammar.py`) assigns each clause a weight, and a text's score is
`1 - exp(-total weight)`: the probability that at least one of its clauses is abusive. The grammar's
structure is fixed, while its insult lexicon is learned from labeled documents so that it covers
the languages and slang of the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setwarden.llm.columns import (
    bind_once,
    valid_utf8_text,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from setwarden.llm.kernels.abuse_grammar import (
    LETTERS_PATTERN,
    SEED_INSULTS,
    ClauseScorer,
    candidate_terms,
)
from setwarden.llm.kernels.arrays import split_batches_by_bytes
from setwarden.plans.checkpoints import checkpoint

# Pseudo-counts of non-toxic occurrences per term. This smoothing keeps words that appear in a few
# toxic texts by chance out of the lexicon. Seed insults need less evidence.
_DOUBT, _DOUBT_OF_SEEDS = 2.0, 0.1
_MIN_STRENGTH = 0.02
_FIT_STEPS = 300
_SLICE_BYTES = 4 * 1024**2


def score_toxicity(
    docs: DataFrame, lexicon: Mapping[str, float] | None = None
) -> DataFrame:
    """Add `score` (0 to 1), `n_clauses` (matched clauses) and `worst_clause`, using only `text`.

    `lexicon` comes from `learn_lexicon`; without it, only common English insults are detected. A
    text that is null, empty or has no matching clause scores 0 and has a null `worst_clause`. Each
    row is scored on its full text without a shuffle, so duplicate rows get the same score.
    """
    lexicon = dict(lexicon or {})
    fields = {
        "score": pa.float64(),
        "n_clauses": pa.int32(),
        "worst_clause": pa.string(),
    }

    @F.arrow_udf("score DOUBLE, n_clauses INT, worst_clause STRING")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ClauseScorer(lexicon)

        def score_text(text: str) -> tuple[float, int, str | None]:
            matches = list(scorer.matches(text))
            total_weight = sum(weight for weight, _ in matches)
            return (
                1 - math.exp(-total_weight),
                len(matches),
                max(matches)[1] if matches else None,
            )

        for texts in batches:
            yield pa.array(
                [score_text(text.as_py()) for text in texts], pa.struct(fields)
            )

    return with_struct_fields(docs, score_udf(valid_utf8_text()), list(fields))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labeled_docs: int = 20_000,
    min_toxic_texts: int = 3,
    min_precision: float = 0.5,
) -> dict[str, float]:
    """Learn the strengths of insulting words and stems from `labels` (`doc_id`, `toxic`).

    The fit uses at most `max_labeled_docs` labeled documents, sampled by a hash of their ids. A
    term is a candidate if it occurs in at least `min_toxic_texts` toxic texts and at least
    `min_precision` of the texts containing it are toxic. Strengths are fitted jointly by maximum
    likelihood, which eliminates terms that merely co-occur with real insults.

    Label rows containing a null are ignored, and a document with several labels is toxic if any of
    them is. Exact duplicates and most near-duplicates count once. Without toxic labels, the lexicon
    is empty.
    """
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labeled_docs)
    )
    labeled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = checkpoint(_deduplicate_by_minhash(labeled_docs))
    candidates = (
        sample.mapInArrow(_count_terms, "term STRING, n_texts BIGINT, n_toxic BIGINT")
        .groupBy("term")
        .agg(F.sum("n_texts").alias("n_texts"), F.sum("n_toxic").alias("n_toxic"))
        .filter(
            f"n_toxic >= {min_toxic_texts} AND n_toxic >= {min_precision} * n_texts"
        )
        .orderBy(F.desc("n_toxic"), "term")
    )
    terms = _drop_redundant_stems(
        {row.term: row.n_texts for row in candidates.collect()}
    )
    return (
        _fit_strengths(terms, _build_term_count_table(sample, terms)) if terms else {}
    )


def _drop_redundant_stems(doc_freqs: Mapping[str, int]) -> list[str]:
    """Drop each stem that is a prefix of a longer term with the same document frequency."""
    redundant_stems = {
        term[:length]
        for term, count in doc_freqs.items()
        for length in range(len(term))
        if doc_freqs.get(term[:length]) == count
    }
    return [term for term in doc_freqs if term not in redundant_stems]


def _deduplicate_by_minhash(labeled_docs: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash signature, computed over five-word shingles."""

    def compute_minhash(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1)))
        return F.array_min(
            F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, 5)))
        )

    return (
        labeled_docs.withColumn(
            "signature", bind_once(split_words(text_or_empty()), compute_minhash)
        )
        .groupBy("toxic", "signature")
        .agg(F.min(valid_utf8_text()).alias("text"))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per slice, over all texts and over toxic texts."""
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        doc_freqs, toxic_doc_freqs = Counter(), Counter()
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            terms = {
                term
                for word in set(LETTERS_PATTERN.findall(text.lower()))
                for term in candidate_terms(word)
            }
            doc_freqs.update(terms)
            toxic_doc_freqs.update(terms if is_toxic else ())
        if doc_freqs:
            columns = [
                list(doc_freqs),
                list(doc_freqs.values()),
                [toxic_doc_freqs[term] for term in doc_freqs],
            ]
            yield pa.record_batch(columns, ["term", "n_texts", "n_toxic"])


def _build_term_count_table(sample: DataFrame, terms: list[str]) -> pa.Table:
    """Collect each sampled text's label, term indices (`numbers`) and term `counts`."""
    term_to_index = {term: index for index, term in enumerate(terms)}
    result_type = pa.struct(
        {"numbers": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
    )

    def count_text_terms(text: str) -> tuple[list[int], list[int]]:
        term_counts = Counter()
        for word, word_count in Counter(LETTERS_PATTERN.findall(text.lower())).items():
            for term in term_to_index.keys() & candidate_terms(word):
                term_counts[term_to_index[term]] += word_count
        return list(term_counts), list(term_counts.values())

    @F.arrow_udf("numbers ARRAY<INT>, counts ARRAY<INT>")
    def count_terms_udf(texts: pa.Array) -> pa.Array:
        return pa.array([count_text_terms(text.as_py()) for text in texts], result_type)

    counts_df = sample.select(
        "toxic", "signature", count_terms_udf("text").alias("uses")
    )
    table = counts_df.select("toxic", "signature", "uses.*").toArrow()
    return table.sort_by([("toxic", "ascending"), ("signature", "ascending")])


def _fit_strengths(terms: list[str], term_counts: pa.Table) -> dict[str, float]:
    """Maximize the likelihood of `P(toxic) = 1 - exp(-background - sum(count * strength))`.

    Each expectation-maximization step distributes responsibility for a toxic text among its terms.
    """
    is_toxic = term_counts["toxic"].to_numpy()
    text_idx = np.repeat(
        np.arange(len(is_toxic)),
        pc.list_value_length(term_counts["numbers"]).to_numpy(),
    )
    term_idx, counts = (
        pc.list_flatten(term_counts[name]).to_numpy() for name in ("numbers", "counts")
    )
    pseudo_counts = np.where(
        np.isin(terms, [word + " " for word in SEED_INSULTS]), _DOUBT_OF_SEEDS, _DOUBT
    )
    exposure = np.bincount(term_idx, counts, len(terms)) + pseudo_counts
    strengths, background = np.full(len(terms), 0.1), 0.01
    for _ in range(_FIT_STEPS):
        weights = background + np.bincount(
            text_idx, counts * strengths[term_idx], len(is_toxic)
        )
        update_ratio = is_toxic / -np.expm1(-weights)
        strengths *= (
            np.bincount(term_idx, counts * update_ratio[text_idx], len(terms))
            / exposure
        )
        background = max(background * update_ratio.mean(), 1e-9)
    return {
        t: round(float(s), 4) for t, s in zip(terms, strengths) if s >= _MIN_STRENGTH
    }
