"""Helpers for building small test corpora. All text is synthetic."""

import os
import random

from tests.helpers import LARGE_DATA_SETTINGS, create_df, recorded_stages, settings

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
# Names the operators use for temporary columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "_key",
    "_key_hash",
    "_facts",
    "_record",
    "_spans",
    "anchors",
    "count",
    "a.b",
]


def get_sample_data_dir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def generate_random_text(rng, n_words):
    """Generate random words, varied enough that no two texts share a passage by chance."""
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def texts(seed, count, n_words):
    rng = random.Random(seed)
    return [generate_random_text(rng, n_words) for _ in range(count)]


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame, adding `CONFLICTING_COLUMN_NAMES` columns set to their own names."""
    extra_columns = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_df(spark, schema, list(rows))
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def collect_and_check_rows(df):
    """Assert that the extra columns are preserved, then return the rows without them as dicts sorted by id."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        row.pop(name) == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    id_column = df.columns[0]
    return sorted(rows, key=lambda row: (row[id_column] is None, row[id_column] or 0))


def count_text_shuffles(spark, operator):
    """Estimate how many times an operator shuffles the corpus text with broadcast joins disabled."""
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts(0, 100, 2_000))))

    def measure_shuffle_bytes(transform):
        with settings(spark, LARGE_DATA_SETTINGS), recorded_stages(spark) as stages:
            transform(docs_df).write.format("noop").mode("append").save()
        return sum(stage.shuffleWriteBytes() for stage in stages)

    return round(
        measure_shuffle_bytes(operator)
        / measure_shuffle_bytes(lambda df: df.repartition(16))
    )
