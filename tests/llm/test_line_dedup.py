"""Tests for line-level deduplication. All pages and log lines are synthetic."""

import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

from riskloom.llm.line_dedup import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_lines,
)
from riskloom.sources.workspace import materialize
from tests.llm.support import make_documents_df, generate_words
from tests.support import collect_by_key, get_physical_plan

TREE = TemplateTree(min_documents=3)
NAMES = ["Ann", "Bo", "Cy", "Di"]


def make_pages() -> list[tuple[int, str]]:
    return [
        (
            doc_id,
            f"Page {doc_id} of 9\n{name} tells a story\n\n"
            f"This page was edited by {name} on {doc_id} May\n"
            f"It was a {name}-like {name}ish day{name}\n{doc_id} {doc_id}.5",
        )
        for doc_id, name in enumerate(NAMES)
    ]


def reference_line_dedup(texts: dict[int, str], tree: TemplateTree) -> dict[int, str]:
    def is_literal(token: str) -> bool:
        return not re.search("[0-9]", token)

    def get_leaf_key(tokens: tuple) -> tuple:
        return len(tokens), *(
            t if is_literal(t) else "" for t in tokens[: tree.leading_tokens]
        )

    def get_template(tokens: tuple) -> tuple:
        keep_mask = [
            is_literal(token)
            and support[get_leaf_key(tokens), position, token] >= tree.min_documents
            for position, token in enumerate(tokens)
        ]
        can_generalize = any(keep_mask) and sum(keep_mask) >= tree.similarity * sum(
            map(is_literal, tokens)
        )
        masked_tokens = (
            token if keep else "" for token, keep in zip(tokens, keep_mask)
        )
        return get_leaf_key(tokens), *(masked_tokens if can_generalize else tokens)

    lines = {
        (doc_id, tuple(line.split()))
        for doc_id, text in texts.items()
        for line in text.split("\n")
    }
    support = Counter(
        (get_leaf_key(tokens), *indexed_token)
        for _, tokens in lines
        for indexed_token in enumerate(tokens)
    )
    doc_ids_by_template = defaultdict(set)
    for doc_id, tokens in lines:
        doc_ids_by_template[get_template(tokens)].add(doc_id if tokens else None)
    return {
        doc_id: "\n".join(
            line
            for line in text.split("\n")
            if len(doc_ids_by_template[get_template(tuple(line.split()))])
            < tree.min_documents
        )
        for doc_id, text in texts.items()
    }


def test_generalizes_variable_fields_but_not_prose_or_numeric_lines(spark):
    report_df = find_recurring_lines(
        make_documents_df(spark, make_pages()), TREE
    ).report()
    assert sorted(report_df.collect()) == [
        ("Page <*> of <*>", 4, 0),
        ("This page was edited by <*> on <*> May", 4, 0),
    ]


def test_optionally_keeps_template_lines_in_first_document(spark):
    cleaned = collect_by_key(
        drop_recurring_lines(make_documents_df(spark, make_pages()), TREE, True),
        "doc_id",
    )
    assert cleaned[0][1:] == (make_pages()[0][1], 0)
    assert cleaned[1][1:] == (
        "Bo tells a story\n\nIt was a Bo-like Boish dayBo\n1 1.5",
        2,
    )


def test_keeps_first_occurrence_of_passage_shared_by_two_documents(spark):
    rng = random.Random(2)
    passage, report, short_line, unique_line = (
        " ".join(generate_words(rng, n)) for n in (51, 80, 50, 90)
    )
    texts = {
        1: f"{passage}\n{short_line}",
        2: f"{short_line}\n{passage}\n{report} says Ann",
        3: f"{unique_line}\n{report} says Bo\n{unique_line}",
    }
    tree = TemplateTree(passage_tokens=50)
    cleaned_df = drop_recurring_lines(make_documents_df(spark, texts.items()), tree)
    assert sorted(cleaned_df.collect()) == [
        (1, texts[1], 0),
        (2, f"{short_line}\n{report} says Ann", 1),
        (3, f"{unique_line}\n{unique_line}", 1),
    ]


def test_treats_consecutive_short_lines_as_passage(spark):
    rng = random.Random(4)
    a, b, c, d, unique_line = (
        " ".join(generate_words(rng, n)) for n in (30, 20, 1, 5, 9)
    )
    texts = {
        1: f"{a}\n{b}\n{c}\n{d}",
        2: f"Mine\n{a}\n\n{b}\n{c}\n{d}\nMine too",
        3: f"{a}\n{b}\n{unique_line}\n{c}\n{d}",
        4: f"{d}\n{c}\n{b}\n{a}",
    }
    documents_df = make_documents_df(spark, [*texts.items(), (2, texts[2])])
    cleaned_df = drop_recurring_lines(documents_df, TemplateTree(passage_tokens=50))
    unchanged_rows = [(doc_id, texts[doc_id], 0) for doc_id in (1, 3, 4)]
    assert Counter(map(tuple, cleaned_df.collect())) == Counter(
        unchanged_rows + [(2, "Mine\n\nMine too", 4)] * 2
    )


def test_random_lines_match_brute_force_without_python_udfs(
    spark, too_large_to_broadcast
):
    rng = random.Random(3)

    def generate_line() -> str:
        vocabulary = ["a", "a", "a", "b", "7", *generate_words(rng, 1)]
        return " ".join(rng.choices(vocabulary, k=rng.randint(0, 7)))

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    texts = {
        doc_id: "\n".join(["on every page", *(generate_line() for _ in range(4))])
        for doc_id in range(150)
    }
    plans = []
    with patch("riskloom.llm.line_dedup.materialize", record_plan_and_materialize):
        cleaned_df = drop_recurring_lines(make_documents_df(spark, texts.items()), TREE)
    assert dict(cleaned_df.select("doc_id", "text").collect()) == reference_line_dedup(
        texts, TREE
    )
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_physical_plan(cleaned_df)])
    )


def test_edge_case_rows(spark):
    long_line = " ".join(generate_words(random.Random(1), 30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (None, f" {long_line}\r\nmine"),
        (4, long_line),
    ]
    rows += [
        (5, f"{long_line}\n\n{long_line}"),
        *[(6, "one document\none document")] * 3,
    ]
    conflicting_columns = ("line", "lines", "row", "document", "dropped", "a.b")
    cleaned_df = drop_recurring_lines(
        make_documents_df(spark, rows, *conflicting_columns, "n_lines_dropped"), TREE
    )
    actual = cleaned_df.collect()
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *conflicting_columns,
        "n_lines_dropped",
    ]
    assert {row[2:-1] for row in actual} == {conflicting_columns}
    assert Counter((*row[:2], row[-1]) for row in actual) == Counter(
        [(*row, 0) for row in rows[:3] + rows[-3:]]
        + [(None, "mine", 1), (4, "", 1), (5, "", 2)]
    )


def test_empty_input(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []
