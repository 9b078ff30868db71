"""Test the full-table queries on the sample corpus, and the pipeline on synthetic corpora."""

import html
import re
import zlib
from array import array
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from setwarden.llm import queries
from setwarden.llm.kernels.bin_completion import lower_bound
from setwarden.llm.tables import SCHEMAS
from setwarden.plans.checkpoints import write_scratch_table
from tests.helpers import assert_rows_equal, create_df
from tests.llm.helpers import get_sample_data_dir, texts
from tests.llm.test_line_templates import reference_remove_template_lines
from tests.llm.test_packing import group_and_check_sequences, get_tokenizer_path
from tests.llm.test_quality import reference_text_statistics
from tests.llm.test_simhash import reference_connected_components, simhash
from tests.llm.test_substrings import reference_deduplicate_substrings
from tests.llm.test_urls import reference_url_verdict


def table(name, *columns):
    rows = pq.read_table(
        f"{get_sample_data_dir()}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


@pytest.fixture(scope="module")
def corpus():
    return dict(table("documents", "doc_id", "text"))


def test_url_verdicts(spark):
    expected = [
        (page_id, *reference_url_verdict(url, queries.URL_RULES))
        for page_id, url in table("pages", "page_id", "url")
    ]
    actual = queries.url_verdicts(spark, get_sample_data_dir()).toArrow()
    assert_rows_equal(actual, expected)
    with duckdb.connect() as connection:
        connection.register(
            "pages", pq.read_table(f"{get_sample_data_dir()}/pages.parquet")
        )
        assert_rows_equal(
            actual, connection.execute(queries.URL_VERDICTS_SQL).fetchall()
        )


def test_texts_without_boilerplate(spark, corpus):
    actual_df = queries.texts_without_boilerplate(spark, get_sample_data_dir()).select(
        "doc_id", "text"
    )
    assert_rows_equal(
        actual_df,
        zip(corpus, reference_remove_template_lines(list(corpus.values()), 10, 0.6)),
    )


def test_near_duplicate_groups(spark, corpus):
    doc_ids = list(corpus)
    fingerprints = list(map(simhash, corpus.values()))
    expected = zip(
        doc_ids,
        (f"{bits:016x}" for bits in fingerprints),
        (doc_ids[n] for n in reference_connected_components(fingerprints)),
    )
    assert_rows_equal(
        queries.near_duplicate_groups(spark, get_sample_data_dir()), expected
    )


def test_quality_verdicts(spark, corpus):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, get_sample_data_dir()).collect()
    }
    for doc_id, text in corpus.items():
        n_words, n_chars, n_symbols, _, n_dup_lines, n_repeated_words, _ = (
            reference_text_statistics(text)
        )
        base_failed = n_words < 20 or 100 * n_repeated_words > 30 * n_words
        assert rows_by_id[doc_id][1:7] == (
            n_words,
            n_chars,
            n_symbols,
            n_dup_lines,
            n_repeated_words,
            base_failed,
        )
    labels = table("labels", "doc_id", "quality")
    for label in (0, 1):
        predictions = [
            rows_by_id[doc_id].kept for doc_id, quality in labels if quality == label
        ]
        assert predictions.count(bool(label)) >= 0.95 * len(predictions)


def test_benchmark_leaks(spark, corpus):
    items = table("benchmark", "item_id", "text")
    expected = [
        (doc_id, sum(item in text for _, item in items))
        for doc_id, text in corpus.items()
    ]
    assert_rows_equal(
        queries.benchmark_leaks(spark, get_sample_data_dir()).select(
            "doc_id", "n_items"
        ),
        expected,
    )


def test_repeated_substrings(spark, corpus):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, removed_spans) in zip(
            corpus.items(), reference_deduplicate_substrings(corpus.items())
        )
    ]
    assert_rows_equal(
        queries.repeated_substrings(spark, get_sample_data_dir()), expected
    )


def test_packed_documents(spark, corpus):
    tokenizer, expected = Tokenizer.from_file(get_tokenizer_path()), []
    for doc_id, text in corpus.items():
        token_ids = array(
            "I", [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        )
        pieces = [
            token_ids[start : start + 2_048]
            for start in range(0, len(token_ids), 2_048)
        ]
        expected += [
            (doc_id, n, 2_048 * n, len(p), zlib.crc32(p)) for n, p in enumerate(pieces)
        ]
    actual = queries.packed_documents(spark, get_sample_data_dir()).toArrow()
    assert_rows_equal(
        actual.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )
    assert len(group_and_check_sequences(actual.to_pylist(), 2_048)) == lower_bound(
        [row[3] for row in expected], 2_048
    )


def test_page_texts(spark):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = [
        (page_id, extract_article_text(page_html))
        for page_id, page_html in table("pages", "page_id", "html")
    ]
    assert_rows_equal(
        queries.page_texts(spark, get_sample_data_dir()).select("page_id", "text"),
        expected,
    )


def write_corpus(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        create_df(spark, SCHEMAS[name], tables.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    bodies, [item] = texts(1, 14, 600), texts(2, 1, 30)
    # Synthetic cases: a toxic line, a template line, an exact duplicate, a near duplicate,
    # a benchmark leak, a null text and an empty text.
    corpus = [f"{body}\nPage {n} of 14" for n, body in enumerate(bodies)]
    corpus[1] += "\nYou are an idiot."
    corpus[2] = f"{item} {corpus[2]}"
    corpus += [corpus[3], corpus[4].replace(" ", " x ", 1), None, ""]
    rows = [(n, text, None, "web", None) for n, text in enumerate(corpus)]
    data_dir = write_corpus(
        spark, tmp_path, documents=[*rows, rows[5]], benchmark=[(1, item)]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df, remaining_ids = docs_df.selectExpr("*", "1 AS score", "1 AS key"), set(
        range(len(corpus))
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{1}, set(), {14, 15, 17}, {2}]
    ):
        docs_df, remaining_ids = (
            write_scratch_table(stage(spark, docs_df, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    expected_docs = [(0, corpus[0]), *list(enumerate(bodies))[3:], (16, None)]
    assert_rows_equal(
        docs_df, [(n, text, None, "web", len(text or "")) for n, text in expected_docs]
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir), queries.build_packing_plan(docs_df)
    )


def test_keeps_shared_passage_once_and_fully_removes_near_duplicate(spark):
    [passage], (a, b, c) = texts(5, 1, 60), texts(6, 3, 2_000)
    # Synthetic cases: two distinct texts that share a passage, and a near duplicate of the second.
    corpus = [f"{a}\n{passage}", f"{b}\n{passage}\n{c}", f"{b}\n{passage}\n{c} x"]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(corpus)]
    docs_df = create_df(spark, SCHEMAS["documents"], rows)
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = write_scratch_table(stage(spark, docs_df, ""))
    assert_rows_equal(
        docs_df.select("doc_id", "text"), [(0, corpus[0]), (1, f"{b}\n{c}")]
    )


def test_line_dedup_runs_without_python_workers(spark, monkeypatch):
    [passage], (a, b) = texts(5, 1, 60), texts(6, 2, 2_000)
    corpus = [f"{a}\n{passage}", f"{b}\n{passage}", f"{b} x\n{passage}"]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(corpus)]
    docs_df = create_df(spark, SCHEMAS["documents"], rows)
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    actual_df = corpus_pipeline.remove_boilerplate_lines(spark, docs_df, "").select(
        "doc_id", "text"
    )
    assert_rows_equal(actual_df, enumerate([corpus[0], b, f"{b} x"]))


def test_detects_contamination_after_line_dedup_removes_part_of_item(spark, tmp_path):
    item = "\n".join(texts(3, 3, 16))
    bodies = texts(4, 13, 100)
    # Synthetic cases: twelve texts that share the item's middle line, and one uncontaminated text.
    corpus = [f"{body} {item} {body[::-1]}" for body in bodies[:12]] + bodies[12:]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(corpus)]
    data_dir = write_corpus(spark, tmp_path, documents=rows, benchmark=[(1, item)])
    assert_rows_equal(corpus_pipeline.run(spark, data_dir).select("doc_id"), [(12,)])


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_corpus(spark, tmp_path)), [])
