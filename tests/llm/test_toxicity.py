"""Tests for the clause grammar and the learned lexicon. All abusive text is synthetic test data."""

import random
import zlib
from itertools import product

import pytest

from setwarden.llm.kernels.abuse_grammar import ClauseScorer
from setwarden.llm.kernels.transducers import Transducer
from setwarden.llm.queries import learn_corpus_lexicon, toxicity_scores
from setwarden.llm.toxicity import learn_lexicon, score_toxicity
from tests.helpers import create_df
from tests.llm.helpers import (
    collect_and_check_rows,
    documents,
    generate_random_text,
    get_sample_data_dir,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
ABUSIVE_TEXTS = [
    "You are an idiot.",
    "Fine weather. you’re such a stupid, pathetic loser!",
    "I will kill you",
    "I am going to hurt you.",
    "Ich werde dich töten.",
    "I said you are a moron.",
    "That is not fine, you idiot.",
    "She said hello, but you are an idiot.",
    "We will burn your house.",
    "Someone should shoot you.",
]
BENIGN_TEXTS = [
    "You are not an idiot.",
    "You aren't stupid.",
    "She said you are an idiot.",
    '"You idiot," he shouted.',
    "I will never hurt you.",
    "Kill the process and take out the trash.",
    "You should not shoot them. Thank you. Pig farming is hard.",
    "The idiotype was classified.",
    "This will destroy your data.",
    "Careful, you will hurt yourself.",
    "Beat them until fluffy.",
    "Take out your trash.",
]


def test_clauses_are_scored_by_context_not_keywords(spark):
    rows = collect_and_check_rows(
        score_toxicity(documents(spark, enumerate(ABUSIVE_TEXTS + BENIGN_TEXTS)))
    )
    assert [row["text"] for row in rows if row["score"] >= 0.5] == ABUSIVE_TEXTS
    assert rows[0]["worst_clause"] == "you are an idiot"


def test_negation_and_reported_speech_lower_learned_insult_score():
    scorer = ClauseScorer({"zork": 9.0})
    texts = ["ein Zorkel", "du bist kein Zorkel", "er sagte du bist ein Zorkel"]
    plain, negated, reported = (
        sum(weight for weight, _ in scorer.matches(text)) for text in texts
    )
    assert plain > 0.7 > max(negated, reported)


def test_composed_transducer_weight_matches_sequential_application():
    rng = random.Random(1)

    def make_random_transducer():
        arcs = {
            key: [(rng.choice("ab"), rng.random(), rng.randrange(3)) for _ in range(2)]
            for key in product(range(3), "ab")
        }
        return Transducer.build(
            "ab", 0, lambda *key: arcs[key], lambda state: state + 1
        )

    def enumerate_paths(transducer, symbols):
        paths = [("", 1.0, 0)]
        for symbol in symbols:
            paths = [
                (output + arc_output, path_weight * weight, next_state)
                for output, path_weight, state in paths
                for arc_output, weight, next_state in transducer.arcs[state, symbol]
            ]
        return [
            (output, weight * transducer.final_weights[state])
            for output, weight, state in paths
        ]

    first = make_random_transducer()
    second = make_random_transducer()
    for symbols in product("ab", repeat=4):
        expected = sum(
            a * b
            for intermediate, a in enumerate_paths(first, symbols)
            for _, b in enumerate_paths(second, intermediate)
        )
        assert first.compose(second).total_weight(
            (s, 1) for s in symbols
        ) == pytest.approx(expected)


def test_lexicon_learns_stems_and_ignores_duplicate_documents(spark):
    rng = random.Random(2)
    rows = [
        generate_random_text(rng, 40)
        + f" zork{generate_random_text(rng, 1)} zork{generate_random_text(rng, 1)}"
        * (n < 15)
        for n in range(150)
    ]
    rows += [rows[0]] * 40 + [None]
    labels = [(n, int(n < 15 or n >= 150)) for n in range(len(rows))] + [
        (None, 1),
        (20, None),
    ]
    lexicon = learn_lexicon(
        documents(spark, enumerate(rows)), create_df(spark, LABELS_SCHEMA, labels * 2)
    )
    assert list(lexicon) == ["zork"]


def test_lexicon_learns_rare_insult_among_many_frequent_ones(spark):
    common_words = ["".join(letters) for letters in product("bcdfghj", repeat=4)]
    words = common_words * 4 + ["zorkel"] * 3 + ["fine"] * 5_000
    docs_df = documents(spark, [(n, f"{n} {word}") for n, word in enumerate(words)])
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(word != "fine")) for n, word in enumerate(words)]
    )
    assert set(learn_lexicon(docs_df, labels_df)) == {
        f"{word} " for word in [*common_words, "zorkel"]
    }


def test_handles_edge_case_rows_and_empty_tables(spark):
    long_text = "fine words " * 300_000 + "you idiot"
    docs_df = documents(
        spark, [(1, None), (2, ""), (3, long_text), (3, long_text), (None, "you idiot")]
    )
    assert learn_lexicon(docs_df, create_df(spark, LABELS_SCHEMA, [])) == {}
    assert [
        round(row["score"]) for row in collect_and_check_rows(score_toxicity(docs_df))
    ] == [0, 0, 1, 1, 1]
    assert collect_and_check_rows(score_toxicity(docs_df.limit(0))) == []


# About 5% of the toxic labels are on garbled texts that no longer contain an abusive word.
@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_precision_and_recall_on_held_out_labels(spark, scale, least):
    data_dir = get_sample_data_dir(scale)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_rows = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    predicted_ids = {row.doc_id for row in held_out_rows if row.predicted}
    toxic_ids = {row.doc_id for row in held_out_rows if row.toxic}
    assert (
        len(predicted_ids & toxic_ids)
        >= least * max(len(predicted_ids), len(toxic_ids))
        > 0
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(100) if zlib.crc32(str(n).encode()) % 5 == 0]
    rows = [(n, f"{n} " + "zorkel " * 3 * (n in held_out_ids)) for n in range(100)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n in held_out_ids)) for n in range(100)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert learn_corpus_lexicon(spark, str(tmp_path)) == {}
