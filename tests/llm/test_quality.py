"""Test quality statistics against pure Python, and robust covariance on known distributions."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from setwarden.llm import robust_covariance
from setwarden.llm.quality import evaluate_quality, text_statistics
from setwarden.llm.robust_covariance import RobustCovariance, chi_square_quantile
from tests.helpers import assert_rows_equal, create_df
from tests.llm.helpers import DOCUMENTS_SCHEMA, collect_and_check_rows, documents, texts

COHORT_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang STRING, source STRING"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_text_statistics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    n_adjacent_repeats = sum(
        word == prev_word for prev_word, word in zip(words, words[1:])
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_dup_lines,
        len(repeated_positions),
        n_adjacent_repeats,
    )


def test_statistics_match_reference_for_random_and_long_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "a\n", "😀#\t", "\n", "\u00a0\r\n"]
    corpus = ["".join(rng.choices(parts, k=n % 60)) for n in range(400)] + [
        "x y\n" * 100_000
    ]
    stats_df = create_df(spark, DOCUMENTS_SCHEMA, list(enumerate(corpus))).select(
        "doc_id", F.inline(F.array(text_statistics(F.col("text"))))
    )
    assert_rows_equal(
        stats_df,
        [(n, *reference_text_statistics(text)) for n, text in enumerate(corpus)],
    )


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.975, 4) == pytest.approx(11.143, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_estimate_tolerates_and_detects_one_third_outliers(spark, monkeypatch):
    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_GROUPS", 0)
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    rows = []
    for cohort in (0, 50):
        inliers = rng.multivariate_normal([cohort, 0], covariance, 2_000)
        outliers = rng.normal([cohort + 4, -4], 1, (1_000, 2))
        rows += [
            (cohort, n >= 2_000, vector)
            for n, vector in enumerate([*inliers, *outliers])
        ]
    vectors_df = create_df(
        spark, "cohort BIGINT, planted BOOLEAN, vector ARRAY<DOUBLE>", rows
    )
    model = RobustCovariance(vectors_df, noise=[0.01, 0.01])
    for cohort, center, (a, b, c), _ in model.estimates.collect():
        cholesky_factor = np.array([[a, 0], [b, c]])
        assert center == pytest.approx([cohort, 0], abs=0.1)
        assert cholesky_factor @ cholesky_factor.T == pytest.approx(covariance, abs=0.2)
    is_outlier = F.col("squared_distance") > chi_square_quantile(0.999, 2)
    assert (
        model.distances(vectors_df).filter(is_outlier != F.col("planted")).count() < 20
    )


def test_uses_per_source_baseline_with_fallback_for_small_sources(spark):
    prose_texts, junk_text = texts(1, 130, 200), " ### ".join(texts(2, 99, 1))
    tabular_texts = [text.replace(" ", " | ") for text in texts(3, 61, 100)]
    rows = [(text, "en", "news", True) for text in prose_texts[:60]]
    rows += [(text, "en", "tables", True) for text in tabular_texts[:60]]
    rows += [
        (text, None, str(n % 9) if n else None, True)
        for n, text in enumerate(prose_texts[60:])
    ]
    rows += [(tabular_texts[60], "en", "news", False), (junk_text, None, "1", False)]
    rows += [(junk_text, "en", "news", False)] * 200
    rows += [(re.sub(r"\S+ ", r"\g<0>" * 4, prose_texts[0]), "en", "news", False)]
    rows += [
        (text, "en", "news", False) for text in (None, "", "too short", "a b c " * 50)
    ]
    doc_rows = [(n, *row[:3]) for n, row in enumerate(rows)]
    actual = collect_and_check_rows(
        evaluate_quality(
            documents(spark, [*doc_rows, doc_rows[-1]], COHORT_DOCUMENTS_SCHEMA)
        )
    )
    assert [row["kept"] for row in actual] == [*(row[3] for row in rows), False]
    assert [row["base_failed"] for row in actual] == [False] * (len(rows) - 4) + [
        True
    ] * 5


@pytest.mark.parametrize("count", [0, 1])
def test_handles_empty_and_single_row_tables(spark, count):
    docs_df = documents(
        spark, [(None, texts(1, 1, 50)[0], None, None)] * count, COHORT_DOCUMENTS_SCHEMA
    )
    assert [
        row["kept"] for row in collect_and_check_rows(evaluate_quality(docs_df))
    ] == [True] * count
