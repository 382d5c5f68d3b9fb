import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm.exact_dedup import exact_duplicates, sha256
from riskloom.llm.jobs import find_exact_duplicates
from riskloom.sql import load_sql_definition
from tests.llm.support import make_documents_df
from tests.support import assert_same_table, collect_by_key, run_duckdb_sql

LONG_TEXT = "é" * 2_000_000


def test_job_matches_sql_definition(spark, sample):
    expected = run_duckdb_sql(load_sql_definition("exact_duplicate_groups"), sample)
    assert_same_table(find_exact_duplicates(spark, sample), expected)


@pytest.mark.usefixtures("too_large_to_broadcast")
@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sha256", "colliding"])
def test_groups_skewed_text_by_content_across_batches_and_salts(spark, digest):
    texts = {
        doc_id: "hot" if doc_id % 3 == 0 else f"{doc_id % 700:03}"
        for doc_id in range(3000)
    }
    actual = collect_by_key(
        exact_duplicates(make_documents_df(spark, texts.items()), digest=digest),
        "doc_id",
    )
    group_sizes = Counter(texts.values())
    max_id_by_text = {text: doc_id for doc_id, text in texts.items()}
    for doc_id, text in texts.items():
        assert actual[doc_id][1:4] == (
            max_id_by_text[text],
            group_sizes[text],
            doc_id == max_id_by_text[text],
        )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, LONG_TEXT),
        (5, LONG_TEXT),
        (6, f"{LONG_TEXT}."),
        (None, LONG_TEXT),
    ]
    rows += [(7, "twice"), (7, "twice"), (None, "nameless")]
    actual = exact_duplicates(
        make_documents_df(spark, rows, "id", "digest", "salt", "kept")
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        [
            *[(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (6, 6, 1, True)],
            *[(4, 5, 3, False), (5, 5, 3, True), (None, 5, 3, False)],
            *[(7, 7, 2, True), (7, 7, 2, False), (None, None, 1, True)],
        ]
    )
    assert {row.digest for row in actual if row.keep_id == 2} == {
        hashlib.sha256().hexdigest()
    }


def test_compares_texts_after_normalization(spark):
    documents_df = make_documents_df(spark, [(1, "Same"), (2, "sAME"), (3, "other")])
    result_df = exact_duplicates(documents_df, normalize=F.lower)
    assert dict(result_df.select("doc_id", "keep_id").collect()) == {1: 2, 2: 2, 3: 3}


def test_empty_input(spark):
    assert exact_duplicates(make_documents_df(spark, [])).collect() == []
