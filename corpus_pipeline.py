"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, which also holds
the `labels` and `benchmark` tables. All stages except the last return the `documents` schema.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setwarden.llm.decontamination import drop_contaminated
from setwarden.llm.line_templates import drop_repeated_lines, drop_template_lines
from setwarden.llm.queries import (
    TOXICITY_THRESHOLD,
    learn_corpus_lexicon,
    build_packing_plan,
)
from setwarden.llm.simhash import drop_near_duplicates, group_near_duplicates_sql
from setwarden.llm.tables import read_corpus_table
from setwarden.llm.toxicity import score_toxicity
from setwarden.plans.checkpoints import drop_scratch_table, write_scratch_table
from setwarden.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
NEAR_DEDUP_PARAMS = {"shingle_words": 4, "max_distance": 4}


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scoring at or above the toxicity threshold. Null and empty texts are kept."""
    scored_df = score_toxicity(docs, learn_corpus_lexicon(spark, sf_dir))
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate template lines and long lines across documents, and recompute `n_chars`.

    Each repeated line is kept only in the first document that contains it. Near-duplicates keep
    their shared long lines so that the next stage can still detect them. No rows are dropped, even
    if their text ends up empty. A null text stays null and gets an `n_chars` of 0.
    """
    cleaned_df = drop_template_lines(docs, keep_first=True, long_line_bytes=None)
    cleaned_df = write_scratch_table(cleaned_df.select(DOCUMENT_COLUMNS))
    groups_df = write_scratch_table(
        group_near_duplicates_sql(cleaned_df, **NEAR_DEDUP_PARAMS)
    )
    cleaned_df = drop_repeated_lines(cleaned_df, groups_df)
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return cleaned_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to the first document per SimHash group. Texts without words form one group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), **NEAR_DEDUP_PARAMS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark_df)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null text counts as one end token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results in shared storage."""
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    docs = write_scratch_table(
        first_stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)
    )
    for stage in middle_stages:
        output_df = write_scratch_table(stage(spark, docs, sf_dir))
        drop_scratch_table(docs)
        docs = output_df
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write the packing plan to a new directory."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
