"""Test line deduplication against a pure-Python template tree. All lines are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from setwarden.llm.line_templates import FIELDS_PER_LINE, drop_template_lines
from tests.helpers import settings
from tests.llm.helpers import (
    collect_and_check_rows,
    documents,
    generate_random_text,
    texts,
)


def get_template_path(line):
    words = line.split()
    masked = ["<*>" if re.search(r"[0-9@]|://", word) else word for word in words]
    tokens = words if set(masked) == {"<*>"} else masked
    n_tokens = len(tokens)
    n_fields = min(len(tokens), FIELDS_PER_LINE)
    fields = (
        tuple(tokens[i * n_tokens // n_fields : (i + 1) * n_tokens // n_fields])
        for i in range(n_fields)
    )
    return tuple(((n_tokens, *tokens[:2]), i, field) for i, field in enumerate(fields))


def reference_remove_template_lines(corpus, min_texts, similarity):
    texts_by_path = defaultdict(set)
    for text in corpus:
        for line in text.split("\n"):
            texts_by_path[get_template_path(line)].add(text)
    support = Counter(
        field
        for path, path_texts in texts_by_path.items()
        for field in path
        for _ in path_texts
    )
    paths_by_core = defaultdict(list)
    for path in filter(None, texts_by_path):
        core_size = next(
            n for n in range(1, len(path) + 1) if n / len(path) >= similarity
        )
        paths_by_core[
            frozenset(sorted(path, key=lambda field: -support[field])[:core_size])
        ].append(path)
    dropped_paths = set()
    for core, paths in paths_by_core.items():
        if len(set().union(*(texts_by_path[path] for path in paths))) >= min_texts:
            occurrences = [path for path in paths for _ in texts_by_path[path]]
            field_counts = Counter(field for path in occurrences for field in path)
            majority_fields = {
                field
                for field, count in field_counts.items()
                if 2 * count > len(occurrences)
            }
            dropped_paths.update(
                paths,
                (
                    p
                    for p in texts_by_path
                    if len(majority_fields.intersection(p)) >= len(core)
                ),
            )
    first_text_by_line = {
        line: text for text in reversed(corpus) for line in text.split("\n")
    }

    def should_keep(line, text):
        is_duplicate = (
            line.split()
            and len(line.encode()) >= 50
            and first_text_by_line[line] != text
        )
        return get_template_path(line) not in dropped_paths and not is_duplicate

    return [
        "\n".join(line for line in text.split("\n") if should_keep(line, text))
        for text in corpus
    ]


def test_random_lines_match_reference(spark):
    rng = random.Random(1)

    def generate_line():
        n_words = rng.choice([0, 1, 2, 3, 5, 20, 37])
        base_words = [
            rng.choice(["a", "b", "c", "7", "x@y"]) if n < 4 else "z"
            for n in range(n_words)
        ]
        return " ".join(
            generate_random_text(rng, 1) if rng.random() < 0.2 else word
            for word in base_words
        )

    corpus = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(250)
    ]
    corpus += corpus[:20]
    rows = collect_and_check_rows(
        drop_template_lines(documents(spark, enumerate(corpus)), min_texts=4)
    )
    assert (
        [row["text"] for row in rows]
        == reference_remove_template_lines(corpus, 4, 0.6)
        != corpus
    )


def test_generalises_variable_fields_and_keeps_prose(spark):
    bodies, names = texts(1, 12, 30), texts(2, 12, 1)
    corpus = [
        f"Posted by {name} on {n} May\n{body}\n\nPosted by {name} {name}x {name}y {name}z"
        for n, (name, body) in enumerate(zip(names, bodies))
    ]
    docs_df = documents(spark, enumerate(corpus))
    assert [
        row["dropped_lines"]
        for row in collect_and_check_rows(drop_template_lines(docs_df))
    ] == [[0]] * 12
    keep_first_rows = collect_and_check_rows(
        drop_template_lines(docs_df, keep_first=True)
    )
    assert [row["text"] for row in keep_first_rows] == [
        corpus[0],
        *(t.split("\n", 1)[1] for t in corpus[1:]),
    ]


@pytest.mark.parametrize("n_docs", [200, 20_000])
def test_drops_template_regardless_of_value_frequency(spark, n_docs):
    rng = random.Random(4)
    names = texts(5, 200, 1)
    cities = texts(6, 200, 1)
    bodies = texts(7, n_docs, 6)
    corpus = [
        f"Posted by {rng.choice(names)} in {rng.choice(cities)} on 3 May\n{body}"
        for body in bodies
    ]
    rows = collect_and_check_rows(
        drop_template_lines(documents(spark, enumerate(corpus)))
    )
    assert [row["text"] for row in rows] == bodies


def test_drops_rare_variants_of_frequent_line(spark):
    line = "Sign up for our weekly letter right now"
    lines = [line] * 30 + [line.replace(word, "other") for word in line.split()[2:]]
    corpus = [f"{line}\n{body}" for line, body in zip(lines, texts(8, len(lines), 6))]
    rows = collect_and_check_rows(
        drop_template_lines(documents(spark, enumerate(corpus)))
    )
    assert [row["dropped_lines"] for row in rows] == [[0]] * len(lines)


def test_detects_template_in_leaf_dominated_by_prose(spark):
    names, cities = texts(9, 12, 1), texts(10, 12, 1)
    template_lines = [
        f"Posted by {name} in {city} on 3 May" for name in names for city in cities
    ]
    prose_lines = [f"Posted by {words}" for words in texts(11, 3_000, 6)]
    rows = collect_and_check_rows(
        drop_template_lines(documents(spark, enumerate(template_lines + prose_lines)))
    )
    assert [row["text"] for row in rows] == [""] * len(template_lines) + prose_lines


def test_keeps_long_duplicate_line_only_in_first_text(spark):
    [passage], blank_line = texts(12, 1, 60), " " * 80
    corpus = [
        f"{body}\n{passage}\nThank you.\n{blank_line}" for body in texts(13, 2, 30)
    ]
    rows = collect_and_check_rows(
        drop_template_lines(documents(spark, enumerate(corpus * 2)))
    )
    assert [row["dropped_lines"] for row in rows] == [[], [1], [], [1]]


def test_handles_edge_case_rows_duplicates_and_empty_table(spark):
    long_text = "Share this\nkept\n" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(4, "Share this")] * 2,
        (None, "Share  this\n "),
    ]
    rows += [(n, "a much copied text") for n in range(10, 40)]
    docs_df = documents(spark, rows)
    actual = [
        row["text"]
        for row in collect_and_check_rows(drop_template_lines(docs_df, min_texts=3))
    ]
    assert actual == [
        None,
        "",
        "kept\n" * 50_000,
        "",
        "",
        *["a much copied text"] * 30,
        " ",
    ]
    assert collect_and_check_rows(drop_template_lines(docs_df.limit(0))) == []


def test_keep_first_is_deterministic_with_duplicate_ids(spark):
    rows = [(2**63 - 1, f"{body}\nShare this") for body in texts(3, 12, 5)]
    results = []
    for ordered_rows, n_partitions in ((rows, "1"), (rows[::-1], "7")):
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            actual = collect_and_check_rows(
                drop_template_lines(documents(spark, ordered_rows), keep_first=True)
            )
        results.append([row["text"] for row in actual if not row["dropped_lines"]])
    assert results[0] == results[1] and len(results[0]) == 1
