"""Quality filtering with fixed base rules and outlier detection per language and source.

Each text is summarized by a few statistics, which are transformed into an approximately normal
feature vector. A document is rejected if its vector is too far from the robust centre of its
cohort. This needs no per-language or per-source thresholds, and catches unusual combinations of
individually normal values. Everything is implemented as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setwarden.llm.columns import (
    WORD_PATTERN,
    left_join_on_key,
    bind_once,
    text_or_empty,
    split_words,
)
from setwarden.llm.robust_covariance import RobustCovariance, chi_square_quantile
from setwarden.plans.checkpoints import write_scratch_table
from setwarden.plans.joins import join_skewed

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
]

# Feature expressions, each mapped to its noise floor (a standard deviation). Square roots stabilize
# the variance of ratios, and adding 4 to the line count smooths the ratio for texts with few lines.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_dup_lines / (n_lines + 4))": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_echo_words / n_words)": 0.1,
}


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    confidence: float = 0.999,
    min_cohort_size: int = 50,
) -> DataFrame:
    """Add the `STAT_COLUMNS` for `text`, `base_failed`, the Mahalanobis `distance` and `kept`.

    A text fails the base rules if it has no words or fewer than `min_words`, or if more than
    `max_repeat_percent` of them are in repeated windows; its distance is then null. Other texts are
    kept if their squared distance is at most the chi-square quantile at `confidence`.

    A document's cohort is its `lang` and `source`. Cohorts with fewer than `min_cohort_size`
    distinct texts fall back to the language, then to the whole corpus. A null `lang` or `source` is
    treated as a regular value, and a null text as empty. Texts are deduplicated before fitting, so
    duplicates can't bias the estimate and all get the same result.
    """
    key = F.struct("lang", "source", F.unhex(F.md5(text_or_empty())).alias("digest"))
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    stats = write_scratch_table(
        docs.select(
            key.alias("key"), F.inline(F.array(text_statistics(text_or_empty())))
        )
        .distinct()
        .withColumn(
            "base_failed", (F.col("n_words") < max(min_words, 1)) | too_repetitive
        )
    )
    vectors = stats.filter("NOT base_failed").select(
        "key",
        F.array(*map(F.expr, FEATURES)).alias("vector"),
        _cohort_ids().alias("cohorts"),
    )
    cohort_mapping = write_scratch_table(_choose_cohorts(vectors, min_cohort_size))
    members = vectors.select(F.explode("cohorts").alias("cohort"), "vector")
    members = join_skewed(
        members, cohort_mapping.select("cohort").distinct(), ["cohort"], "inner"
    )
    model = RobustCovariance(
        write_scratch_table(members.hint("rebalance")), list(FEATURES.values())
    )

    distances = model.distances(
        join_skewed(vectors, cohort_mapping, ["cohorts"], "inner")
    )
    threshold = chi_square_quantile(confidence, len(FEATURES))
    results = stats.join(
        distances.select("key", "squared_distance"), "key", "left"
    ).select(
        *stats.columns,
        F.round(F.sqrt("squared_distance"), 6).alias("distance"),
        F.coalesce(F.col("squared_distance") <= threshold, F.lit(False)).alias("kept"),
    )
    return left_join_on_key(docs, key, results)


def text_statistics(text: Column) -> Column:
    """Return a struct with the `STAT_COLUMNS` of a text, computed without a shuffle.

    `word_chars` counts the code points in words, `n_lines` the lines containing a word,
    `n_dup_lines` those that duplicate an earlier line, `n_repeat_words` the words in windows of
    `REPEAT_WINDOW` words that occur more than once, and `n_echo_words` the words equal to the
    previous word. Windows are compared by a 64-bit hash.
    """

    def build_stats(words: Column, lines: Column) -> Column:
        values = [
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1))),
        ]
        return F.struct(
            *(n.cast("long").alias(name) for name, n in zip(STAT_COLUMNS, values))
        )

    content_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        split_words(text),
        lambda words: bind_once(content_lines, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(1), n_windows)

    def hash_window(start: Column) -> Column:
        return F.xxhash64(F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)))

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.hash.isin(
                F.get(sorted_windows, i - 1).hash, F.get(sorted_windows, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = F.transform(
            repeat_starts,
            lambda start, i: F.least(
                start - F.get(repeat_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        return F.when(F.size(F.array_distinct(hashes)) == n_windows, 0).otherwise(
            bind_once(
                bind_once(F.sort_array(windows), find_repeat_starts),
                count_covered_words,
            )
        )

    return F.when(n_windows < 2, 0).otherwise(
        bind_once(F.transform(starts, hash_window), count_from_hashes)
    )


def _cohort_ids() -> Column:
    """Return the ids of a text's cohorts, from the most specific to the whole corpus."""
    levels = [["key.lang", "key.source"], ["key.lang"]]
    return F.array(
        *(F.xxhash64(F.to_json(F.array(*level))) for level in levels), F.lit(0)
    )


def _choose_cohorts(vectors: DataFrame, min_cohort_size: int) -> DataFrame:
    """Map each `cohorts` array to its most specific `cohort` that meets the minimum size."""
    source_counts = vectors.groupBy("cohorts").agg(F.count("*").alias("in_source"))
    source_counts = source_counts.withColumn("language", F.col("cohorts")[1])
    language_counts = source_counts.groupBy("language").agg(
        F.sum("in_source").alias("in_language")
    )
    level = (
        F.when(F.col("in_source") >= min_cohort_size, 0)
        .when(F.col("in_language") >= min_cohort_size, 1)
        .otherwise(2)
    )
    cohort_sizes = join_skewed(source_counts, language_counts, ["language"], "inner")
    return cohort_sizes.select("cohorts", F.get("cohorts", level).alias("cohort"))
