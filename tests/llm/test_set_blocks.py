import random
from collections import defaultdict
from itertools import combinations, count, islice
from unittest.mock import patch

import pytest

from riskloom.llm import set_blocks
from riskloom.llm.link_bounds import find_candidate_endpoints
from riskloom.sources.workspace import create_small_df
from tests.llm.support import reference_connected_components


def make_single_cluster_df(spark, token_sets: list[tuple[int, list[int]]]):
    rows = [(set_id, 0, set_id, sorted(tokens)) for set_id, tokens in token_sets]
    return create_small_df(
        spark, rows, "id bigint, cluster bigint, root bigint, tokens array<bigint>"
    )


def reference_similar_pairs(
    token_sets: list[tuple[int, list[int]]],
) -> list[tuple[int, int]]:
    pairs = combinations([(set_id, set(tokens)) for set_id, tokens in token_sets], 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if i != j and 5 * len(a & b) >= 4 * len(a | b)
    ]


def verify_and_count_compared_sets(
    spark, token_sets: list[tuple[int, list[int]]]
) -> int:
    """Assert that components match brute force and return the number of sets sent for comparison."""
    members_df = make_single_cluster_df(spark, token_sets).drop("root")
    with patch.object(set_blocks, "_compare", wraps=set_blocks._compare) as compare_spy:
        edges = set_blocks.find_verified_edges(
            members_df, 0.8, block_weight=10_000
        ).collect()

    set_ids = range(len(token_sets))
    assert reference_connected_components(
        set_ids, edges
    ) == reference_connected_components(set_ids, reference_similar_pairs(token_sets))
    exploded_dfs = (
        call.args[0].selectExpr(f"explode({call.args[1]})")
        for call in compare_spy.call_args_list
    )
    return sum(df.count() for df in exploded_dfs)


def test_bounds_preserve_all_edges_and_separate_unrelated_sets(spark):
    rng = random.Random(3)
    unique_tokens = count(1000)
    token_sets = []
    for _ in range(30):
        base_tokens = [*range(40), *islice(unique_tokens, rng.randint(8, 30))]
        for _ in range(10):
            sampled_tokens = rng.sample(
                base_tokens, len(base_tokens) - rng.randint(0, 8)
            )
            token_sets.append(
                (
                    len(token_sets),
                    [*sampled_tokens, *islice(unique_tokens, rng.randint(0, 8))],
                )
            )
    # Add two pairs exactly at the Jaccard threshold, an ID with two sets, and duplicate rows.
    token_sets += [(300, [-1, -2, -3, -4]), (301, [-1, -2, -3, -4, -5])]
    token_sets += [
        (302, list(range(100, 109))),
        (0, list(range(101, 110))),
        *token_sets[:20],
    ]

    endpoints = find_candidate_endpoints(
        make_single_cluster_df(spark, token_sets), 0.8
    ).collect()
    groups_by_id = defaultdict(set)
    anchor_groups_by_id = defaultdict(set)
    for endpoint in endpoints:
        groups_by_id[endpoint.id].add(endpoint.circle)
        anchor_groups_by_id[endpoint.id].update([endpoint.circle] * endpoint.is_anchor)
    family_by_id = {endpoint.id: endpoint.family for endpoint in endpoints}
    assert all(endpoint.family == family_by_id[endpoint.id] for endpoint in endpoints)
    edges = reference_similar_pairs(token_sets)
    assert len(edges) > 100 and {(300, 301), (302, 0)} <= set(edges)
    for src, dst in edges:
        assert family_by_id[src] == family_by_id[dst]
        assert (
            groups_by_id[src]
            & groups_by_id[dst]
            & (anchor_groups_by_id[src] | anchor_groups_by_id[dst])
        )
    assert len(set(family_by_id.values())) > 10


@pytest.mark.parametrize("with_template", [False, True])
def test_avoids_all_pairs_comparison_for_pages_sharing_a_template(spark, with_template):
    """Each page meets the similarity threshold with the bare template, but not with other pages."""
    unique_tokens = count(100)
    template = list(range(100))
    token_sets = [
        (set_id, [*template, *islice(unique_tokens, 20)]) for set_id in range(600)
    ]
    token_sets += [(600, template)] * with_template
    assert verify_and_count_compared_sets(spark, token_sets) < 4 * len(token_sets)


def test_avoids_all_pairs_comparison_for_near_duplicate_chain(spark):
    """Each revision is similar to the next two, except where three rewrites break the chain."""
    set_ids = random.Random(5).sample(range(1200), 1200)
    starts = (2 * step + 4 * (step // 300) for step in range(1200))
    token_sets = [
        (set_id, list(range(start, start + 40)))
        for set_id, start in zip(set_ids, starts)
    ]
    assert (
        len(
            set(
                reference_connected_components(
                    set_ids, reference_similar_pairs(token_sets)
                ).values()
            )
        )
        == 4
    )
    assert verify_and_count_compared_sets(spark, token_sets) < 10 * len(token_sets)
