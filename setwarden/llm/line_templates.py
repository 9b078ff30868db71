"""Line deduplication with a fixed-depth template tree, based on the Drain log parser (He et al., 2017).

Lines such as "Posted by ann on 3 May" and "Posted by bob on 9 May" differ but are the same
boilerplate. Each line is assigned a template in four steps:

1. Mask tokens that are clearly variable (numbers, URLs, e-mail addresses).
2. Route the line to a leaf of the tree, first by token count and then by leading tokens.
3. Rank its fields by support: the number of texts in the leaf with the same value at that position.
   The most frequent fields form the line's core and the rest are wildcards, even if their values
   repeat often in a large corpus. A core shared by enough texts is a template.
4. Assign a line with an infrequent core to the template whose majority values it overlaps most,
   provided the overlap is large enough.

Drain runs the last steps one line at a time, so its templates depend on input order. Using counts
makes the result order-independent, and the aggregation can be distributed over any number of tasks
regardless of leaf size. All steps are Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setwarden.llm.columns import (
    WORD_PATTERN,
    left_join_on_key,
    bind_once,
    document_key,
    split_words,
)
from setwarden.plans.checkpoints import drop_scratch_table, write_scratch_table
from setwarden.plans.joins import join_skewed, union_by_name

WILDCARD = "<*>"
# A field is normally one token. In lines with more tokens than this, adjacent tokens share a field.
FIELDS_PER_LINE = 16
# About ten words. Two texts are unlikely to share a line this long by chance.
LONG_LINE_BYTES = 50

_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


def drop_template_lines(
    docs: DataFrame,
    min_texts: int = 10,
    leading_tokens: int = 2,
    min_similarity: float = 0.6,
    keep_first: bool = False,
    long_line_bytes: int | None = LONG_LINE_BYTES,
) -> DataFrame:
    """Remove lines from `text` whose template occurs in at least `min_texts` distinct texts.

    Adds `dropped_lines`, the zero-based numbers of the removed lines. The remaining lines are
    unchanged and joined by line feeds. `min_similarity` is the fraction of a line's fields that must
    be constant. With `keep_first`, each template's lines are kept in the text with the smallest
    `doc_id`, so one copy of widely duplicated prose is retained. Ties are broken by text hash.

    An exact duplicate line of at least `long_line_bytes` only needs to occur in two texts, and is
    removed from all but the first. Pass None to leave such lines to `drop_repeated_lines`.

    Identical texts are counted once and get identical results, so duplicate documents or rows do
    not cause their own lines to be treated as boilerplate. Blank lines and null texts are preserved,
    and lines with only variable tokens are compared unmasked. Every row is kept, even if all its
    lines are removed.
    """
    all_lines = write_scratch_table(_parse_lines(docs, leading_tokens))
    frequent_leaves = _find_frequent_nodes(all_lines, "leaf", min_texts).select("leaf")
    lines = write_scratch_table(
        join_skewed(all_lines, frequent_leaves, ["leaf"], "inner")
    )
    drop_scratch_table(all_lines)
    lines = lines.withColumn("variant", F.xxhash64("leaf", "fields"))

    templates = _assign_templates(lines, min_texts, min_similarity)
    matched = join_skewed(lines.drop("leaf", "fields"), templates, ["variant"], "inner")
    removals = join_skewed(
        matched,
        _find_frequent_nodes(matched, "template", min_texts),
        ["template"],
        "inner",
    )
    if keep_first:
        removals = removals.filter("text_hash != first_text")
    if long_line_bytes is not None:
        long_lines = _explode_long_lines(docs, long_line_bytes)
        duplicates = join_skewed(
            long_lines, _find_frequent_nodes(long_lines, "line", 2), ["line"], "inner"
        )
        removals = union_by_name(removals, duplicates.filter("text_hash != first_text"))
    return _apply_line_removals(docs, removals)


def drop_repeated_lines(
    docs: DataFrame, groups: DataFrame, long_line_bytes: int = LONG_LINE_BYTES
) -> DataFrame:
    """Deduplicate long lines, keeping each only in the first near-duplicate group that contains it.

    `groups` has one row per `document_key`, in `key`, with the group's smallest `doc_id` in
    `component_id`. That document represents the group, so near-duplicates do not remove each other's
    lines and leave fragments. Adds `dropped_lines`, and preserves all rows, blank lines and null texts.
    """
    lines = _explode_long_lines(docs, long_line_bytes).withColumn(
        "key", F.struct("doc_id", "text_hash")
    )
    lines = join_skewed(lines, groups, ["key"], "inner")
    first_groups = (
        lines.filter("doc_id <=> component_id")
        .select("line", "component_id")
        .distinct()
        .groupBy("line")
        .agg(F.min("component_id").alias("first_group"), F.count("*").alias("n_groups"))
        .filter("n_groups > 1")
    )
    duplicates = join_skewed(lines, first_groups, ["line"], "inner")
    return _apply_line_removals(
        docs, duplicates.filter("NOT component_id <=> first_group")
    )


def _explode_long_lines(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return one row per non-blank line of at least `min_bytes`, with its hash in `line`."""
    return write_scratch_table(
        docs.select(document_key().alias("key"), "text")
        .select(
            "key.*", F.posexplode(F.split("text", "\n")).alias("line_number", "line")
        )
        .filter(
            (F.octet_length("line") >= min_bytes) & F.col("line").rlike(WORD_PATTERN)
        )
        .withColumn("line", F.xxhash64("line"))
    )


def _apply_line_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the lines in `removals` from `text` and record their line numbers in `dropped_lines`."""
    removals_by_doc = removals.groupBy(
        F.struct("doc_id", "text_hash").alias("key")
    ).agg(F.sort_array(F.collect_set("line_number")).alias("dropped_lines"))

    line_numbers = F.col("dropped_lines")
    return left_join_on_key(docs, document_key(), removals_by_doc).withColumns(
        {
            "text": F.when(line_numbers.isNull(), F.col("text")).otherwise(
                _text_without_lines(line_numbers)
            ),
            "dropped_lines": F.coalesce(line_numbers, F.array().cast("array<int>")),
        }
    )


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return one row per non-blank line, with its leaf hash and field hashes."""
    line = F.col("line")
    tokens = F.col("tokens")
    n_tokens = F.size("tokens")
    n_fields = F.least(n_tokens, F.lit(FIELDS_PER_LINE))

    def hash_field(index: Column) -> Column:
        start, end = (
            F.floor(i.cast("long") * n_tokens / n_fields) for i in (index, index + 1)
        )
        return F.hash(F.slice(tokens, start.cast("int") + 1, (end - start).cast("int")))

    # Exploding a single-element array makes tokenisation a separate plan step, so it runs once per line.
    tokenised = F.explode(
        F.array(
            bind_once(
                split_words(line), lambda words: _mask_variable_tokens(line, words)
            )
        )
    )
    return (
        docs.select(document_key().alias("key"), "text")
        .select(
            "key.*", F.posexplode(F.split("text", "\n")).alias("line_number", "line")
        )
        .select("doc_id", "text_hash", "line_number", tokenised.alias("tokens"))
        .filter(n_tokens > 0)
        .select(
            "doc_id",
            "text_hash",
            "line_number",
            F.xxhash64(n_tokens, F.slice(tokens, 1, leading_tokens)).alias("leaf"),
            F.transform(F.sequence(F.lit(0), n_fields - 1), hash_field).alias("fields"),
        )
    )


def _mask_variable_tokens(line: Column, words: Column) -> Column:
    def mask_token(word: Column) -> Column:
        return F.when(word.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(word)

    is_mixed = line.rlike(_VARIABLE_TOKEN_PATTERN) & F.exists(
        words, lambda word: ~word.rlike(_VARIABLE_TOKEN_PATTERN)
    )
    return F.when(is_mixed, F.transform(words, mask_token)).otherwise(words)


def _find_frequent_nodes(lines: DataFrame, node_col: str, min_texts: int) -> DataFrame:
    """Return the tree nodes found in at least `min_texts` distinct texts, each with its first text."""
    # Order by id, then by hash. A struct key would also work, but forces a sort-based aggregation.
    sort_key = F.col("doc_id").cast("decimal(19, 0)") * 10**17 + F.pmod(
        "text_hash", F.lit(10**17)
    )
    return (
        lines.groupBy(node_col, "text_hash")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy(node_col)
        .agg(
            F.count("*").alias("n_texts"),
            F.coalesce(F.min_by("text_hash", sort_key), F.min("text_hash")).alias(
                "first_text"
            ),
        )
        .filter(F.col("n_texts") >= min_texts)
    )


def _extract_template_cores(
    lines: DataFrame, min_texts: int, min_similarity: float
) -> DataFrame:
    """Return the distinct masked lines that have enough frequent fields to form a `core`.

    The `common` column lists those fields in descending order of support.
    """
    fields = (
        lines.groupBy("variant", "leaf", "fields")
        .agg(F.count_distinct("text_hash").alias("n_texts"))
        .selectExpr(
            "*", "size(fields) AS n_fields", "posexplode(fields) AS (at, value)"
        )
        .selectExpr(
            "variant", "n_texts", "n_fields", "at", "xxhash64(leaf, at, value) AS field"
        )
    )
    field_support = fields.groupBy("field").agg(F.sum("n_texts").alias("support"))
    field_support = field_support.filter(F.col("support") >= min_texts)
    ranked_fields = F.sort_array(
        F.collect_list(F.struct(-F.col("support"), "at", "field"))
    )
    n_fields = F.col("n_fields")
    valid_core_sizes = F.filter(
        F.sequence(F.lit(1), n_fields), lambda size: size / n_fields >= min_similarity
    )
    return (
        join_skewed(fields, field_support, ["field"], "inner")
        .groupBy("variant", "n_texts", "n_fields")
        .agg(ranked_fields["field"].alias("common"))
        .select(
            "variant",
            "n_texts",
            "common",
            F.get(valid_core_sizes, 0).alias("core_size"),
        )
        .filter("size(common) >= core_size")
        .withColumn("core", F.expr("xxhash64(slice(common, 1, core_size))"))
    )


def _assign_templates(
    lines: DataFrame, min_texts: int, min_similarity: float
) -> DataFrame:
    """Map each distinct masked line to its `template`, omitting lines that match none."""
    variants = write_scratch_table(
        _extract_template_cores(lines, min_texts, min_similarity)
    )
    lines_with_core = join_skewed(
        lines, variants.select("variant", "core"), ["variant"], "inner"
    )
    frequent_cores = _find_frequent_nodes(
        lines_with_core, "core", min_texts
    ).selectExpr("core", "core AS template")
    variants = write_scratch_table(join_skewed(variants, frequent_cores, ["core"]))
    matched = variants.filter("template IS NOT NULL")
    unmatched = variants.filter("template IS NULL")
    return matched.select("variant", "template").union(
        _match_nearest_template(unmatched.drop("template"), matched)
    )


def _match_nearest_template(unmatched: DataFrame, matched: DataFrame) -> DataFrame:
    """Assign each unmatched line the `template` it shares the most fields with, at least `core_size`.

    Only a template's majority fields count: those present in more than half of its lines.
    """
    template_totals = matched.groupBy("template").agg(F.sum("n_texts").alias("total"))
    field_support = (
        matched.select("template", "n_texts", F.explode("common").alias("field"))
        .groupBy("template", "field")
        .agg(F.sum("n_texts").alias("support"))
    )
    majority_fields = (
        join_skewed(field_support, template_totals, ["template"], "inner")
        .filter("2 * support > total")
        .groupBy("template", "total")
        .agg(F.collect_list("field").alias("usual"))
        .withColumn("field", F.explode("usual"))
    )
    # Prefix filter: a match must share a field beyond the `core_size - 1` most frequent, so skip those.
    probes = unmatched.withColumn(
        "field", F.expr("explode(slice(common, core_size, size(common)))")
    )
    return (
        join_skewed(probes, majority_fields, ["field"], "inner")
        .withColumn("n_shared", F.size(F.array_intersect("common", "usual")))
        .filter("n_shared >= core_size")
        .groupBy("variant")
        .agg(
            F.max(F.struct("n_shared", "total", "template"))["template"].alias(
                "template"
            )
        )
    )


def _text_without_lines(line_numbers: Column) -> Column:
    """Return `text` without the given lines, in linear time. `line_numbers` must be sorted ascending."""

    def join_remaining_lines(lines: Column) -> Column:
        lower_bounds = F.array_prepend(line_numbers, -1)
        upper_bounds = F.array_append(line_numbers, F.size(lines))
        runs = F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(lines, low + 2, high - low - 1),
        )
        return F.array_join(F.flatten(runs), "\n")

    return bind_once(F.split("text", "\n"), join_remaining_lines)
