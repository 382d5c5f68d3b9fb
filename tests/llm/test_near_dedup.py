import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.chosen_path import ChosenPathForest, find_candidate_edges
from riskloom.llm.components import EDGE_SCHEMA, connected_components
from riskloom.llm.jobs import find_near_duplicates
from riskloom.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from riskloom.sources.workspace import create_small_df
from riskloom.sql import load_sql_definition
from tests.llm.support import (
    make_documents_df,
    generate_words,
    reference_connected_components,
)
from tests.support import assert_same_table, run_duckdb_sql, get_sample_folder


def test_job_matches_sql_definition(spark):
    sample_dir = get_sample_folder("sf0.01")
    expected = run_duckdb_sql(load_sql_definition("word_pair_components"), sample_dir)
    assert_same_table(find_near_duplicates(spark, sample_dir), expected)


def test_group_exceeding_node_and_block_limits_matches_brute_force(spark):
    rng = random.Random(5)
    base_words, sliding_window, texts = (
        generate_words(rng, 80),
        generate_words(rng, 80),
        [],
    )
    for _ in range(250):
        texts.append(base_words[:])
        for position in rng.sample(range(80), rng.randint(0, 7)):
            texts[-1][position] = rng.choice(["x", "y"])
    for _ in range(60):
        texts.append(sliding_window := sliding_window[6:] + generate_words(rng, 6))
    texts += [generate_words(rng, 80) for _ in range(40)]
    rng.shuffle(texts)

    shingle_sets = [set(zip(words, words[1:])) for words in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    documents_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    groups_df = near_duplicate_groups(
        documents_df, 2, ChosenPathForest(node_limit=8), block_weight=10_000
    )
    expected = reference_connected_components(range(len(texts)), edges)
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected
    assert 60 in Counter(expected.values()).values()


@pytest.mark.parametrize("recall", [0.5, 0.9999])
def test_meets_target_recall_at_similarity_threshold(spark, recall):
    forest = ChosenPathForest(recall=recall, max_depth=3)
    n_pairs = 1000
    tokens = np.random.default_rng(1).integers(2**63, size=(n_pairs, 100))
    flattened_sets = np.hstack([tokens[:, :90], tokens[:, 10:]]).ravel()
    sketches = forest.sketch(flattened_sets, np.arange(0, len(flattened_sets) + 1, 90))
    sketches_df = spark.createDataFrame(
        pa.table({"id": range(2 * n_pairs), "sketch": sketches})
    )
    edges = set(find_candidate_edges(sketches_df, forest).collect())
    assert all(row.id // 2 == row.root // 2 for row in edges)
    assert recall <= len(edges) / n_pairs < recall + 0.4


def test_finds_components_of_long_paths_and_hubs_when_edges_exceed_task_limit(spark):
    rng = random.Random(2)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (700, 701),
    ]
    components_df = connected_components(
        create_small_df(spark, edges * 2, EDGE_SCHEMA), links_per_task=200
    )
    expected = reference_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    assert sorted(components_df.collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


def test_edge_case_rows(spark):
    words = generate_words(random.Random(1), 150_000, "abcdefghijklmnopqrstuvwxyz")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Just Two"),
        (5, "just\ttwo "),
        (6, "two just"),
    ]
    rows += [(7, "É"), (8, "é"), (None, "just two"), (5, "just\ttwo ")]
    rows += [
        (10, " ".join(words)),
        (9, " ".join(words[:-1000])),
        (11, " ".join(words[:100_000])),
    ]
    rows += [(12, "a b c d e f g h i"), (13, "a b c d e f g h"), (14, "c d e f g h i")]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows, "id", "root", "sketch", "kept")
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        [
            *[(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (None, 1, None, True)],
            *[(4, 1, 4, True), (5, 1, 4, False), (5, 1, 4, False), (6, 1, 6, True)],
            *[(7, 1, 7, True), (8, 1, 8, True)],
            *[(9, 148_996, 9, True), (10, 149_996, 9, False), (11, 99_996, 11, True)],
            *[(12, 5, 12, True), (13, 4, 12, False), (14, 3, 14, True)],
        ]
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (3, "other"),
        (None, "same"),
        (4, None),
    ]
    deduplicated_rows = drop_near_duplicates(
        make_documents_df(spark, rows, "id", "row")
    ).collect()
    assert Counter(deduplicated_rows) == Counter(
        (*row, "id", "row") for row in rows[1:2] + rows[3:]
    )


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
