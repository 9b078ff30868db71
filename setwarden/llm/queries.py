"""Queries that run each operator on a full table of a corpus directory, with production settings.

Each query takes `(spark, source)`. Where an operator's output is large, the query returns digests
and counts instead, which is enough to audit a run or to compare two runs.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setwarden.llm import chat, quality, urls
from setwarden.llm.columns import text_or_empty
from setwarden.llm.decontamination import flag_contaminated
from setwarden.llm.extraction import extract_main_text
from setwarden.llm.line_templates import drop_template_lines
from setwarden.llm.packing import pack_pieces
from setwarden.llm.simhash import group_near_duplicates
from setwarden.llm.substrings import remove_repeated_substrings
from setwarden.llm.tables import read_corpus_table
from setwarden.llm.tokens import tokenize_into_pieces
from setwarden.llm.toxicity import learn_lexicon, score_toxicity

URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)
# DuckDB SQL equivalent of `url_verdicts` that checks every rule against every URL.
URL_VERDICTS_SQL = f"""
WITH located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, suffix || prefix AS rule, coalesce(decision, 'allow') AS verdict
FROM located LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) AS rules(decision, suffix, prefix)
    ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, decision DESC) = 1
"""
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2_048


def compute_chat_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and hash their turns and the text selected by the loss mask."""
    text = F.col("formatted")
    parsed = formatted.withColumns(
        {
            "turns": chat.DEFAULT_TEMPLATE.parse(text),
            "trained": chat.extract_loss_text(text, F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length(text).cast("long").alias("formatted_chars"),
        "n_escaped_turns",
        "round_trip",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL."""
    pages = read_corpus_table(spark, source, "pages")
    results = urls.apply_url_rules(pages, urls.create_rules_df(spark, URL_RULES))
    return results.select("page_id", "host", "path", "rule", "verdict")


def is_held_out() -> Column:
    """Return true for the 20% of documents held out for evaluation and excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def learn_corpus_lexicon(spark: SparkSession, source: str) -> dict[str, float]:
    """Learn a toxicity lexicon from the corpus labels, excluding the held-out split."""
    labels = read_corpus_table(spark, source, "labels").filter(~is_held_out())
    return learn_lexicon(read_corpus_table(spark, source, "documents"), labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity. Rows with a null id are scored but never held out."""
    docs = read_corpus_table(spark, source, "documents")
    return score_toxicity(docs, learn_corpus_lexicon(spark, source)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
    )


def texts_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus from each document."""
    return drop_template_lines(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        "text",
        F.length(text_or_empty()).cast("long").alias("n_chars"),
        F.size("dropped_lines").cast("long").alias("n_dropped_lines"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest `doc_id` in its group."""
    grouped = group_near_duplicates(read_corpus_table(spark, source, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return grouped.select("doc_id", hex_fingerprint, "component_id")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    results = quality.evaluate_quality(read_corpus_table(spark, source, "documents"))
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *stat_columns, "base_failed", "kept", "distance")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents containing benchmark items, with the match count and edit distance."""
    docs, items = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items).select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("long").alias("n_items"),
        F.get("item_ids", 0).alias("first_item_id"),
        "edit_distance",
    )


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a digest of the remainder."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeated_substrings(
        read_corpus_table(spark, source, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in a packed sequence, with a checksum instead of its token ids.

    The tokenizer is loaded from `tokenizer_dir`, or from `$TOKENIZER_DIR` by default.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_corpus_table(spark, source, "documents"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_corpus_table(spark, source, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
