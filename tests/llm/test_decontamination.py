"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
from collections import Counter
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from riskloom.llm.tiling import greedy_string_tiling
from riskloom.sources.workspace import create_small_df
from tests.llm.support import make_documents_df, generate_words
from tests.support import collect_by_key


def reference_greedy_tiling(
    pattern: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    pattern = [*pattern, "end of pattern"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for p, t in product(range(len(pattern)), range(len(text))):
            length = 0
            while pattern[p + length] == text[t + length]:
                length += 1
            longest_match = (
                (p, t, length) if length > longest_match[2] else longest_match
            )
        p, t, length = longest_match
        if length < min_length:
            return tiles
        pattern[p : p + length], text[t : t + length] = ["used"] * length, [
            "spent"
        ] * length
        tiles.append(longest_match)


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 1), max_size=40)] * 2, st.integers(1, 4))
def test_rolling_hash_tiling_matches_brute_force(pattern, text, min_length):
    assert greedy_string_tiling(pattern, text, min_length) == reference_greedy_tiling(
        pattern, text, min_length
    )


def test_finds_all_contamination_when_items_share_a_prompt(
    spark, too_large_to_broadcast
):
    rng = random.Random(9)
    prompt = generate_words(rng, 9)
    items = [prompt + generate_words(rng, rng.randint(4, 25)) for _ in range(12)]
    texts = []
    for _ in range(120):
        item = rng.choice(items)
        starts = rng.choices(range(len(item)), k=rng.randint(0, 4))
        fragments = [
            prompt * rng.randint(0, 1),
            *(item[start : start + 7] for start in starts),
        ]
        texts.append(
            [
                word
                for fragment in fragments
                for word in generate_words(rng, 3) + fragment
            ]
        )

    tiles_by_pair = {
        (doc_id, item_id): sorted(reference_greedy_tiling(item, text, 4))
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
    }
    expected = {
        (doc_id, item_id): tiles
        for (doc_id, item_id), tiles in tiles_by_pair.items()
        if 2 * sum(length for _, _, length in tiles) >= len(items[item_id])
    }
    documents_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    matches = find_contamination(
        documents_df, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    ).collect()
    assert {(row.document.id, row.item_id): row.tiles for row in matches} == expected
    assert 20 < len(matches) == len(expected) < len(tiles_by_pair) / 3


def test_edge_case_rows(spark):
    rng = random.Random(1)
    first, second, third = (" ".join(generate_words(rng, 6)) for _ in range(3))
    item = f"{first} {second} {third}"
    items = [(8, item), (7, item), (7, item), (None, None), (2, ""), (3, "too short")]
    filler = " ".join(generate_words(rng, 200_000))
    rows = [
        (1, f"{third.upper()}! Unrelated words.\n{first}; {second}"),
        (2, f"{filler} {second} {third}"),
        (3, f"{first} {first} {first}"),
        *[(4, None), (5, ""), (6, "too short"), (None, item), (None, item), (3, item)],
    ]
    documents_df = make_documents_df(spark, rows, "item_id", "document", "row", "best")
    actual = flag_contaminated(documents_df, make_benchmark_df(spark, items)).collect()
    assert {(row.document, row.row, row.best) for row in actual} == {
        ("document", "row", "best")
    }
    flags = Counter(
        (r.doc_id, r.contaminated, r.n_items, r.item_id, r.coverage) for r in actual
    )
    assert flags == Counter(
        [(doc_id, True, 2, 7, 1.0) for doc_id in (1, 3, None, None)]
        + [(2, True, 2, 7, 12 / 18)]
        + [(doc_id, False, 0, None, None) for doc_id in (3, 4, 5, 6)]
    )


def test_empty_benchmark_or_documents(spark):
    documents_df = make_documents_df(spark, [(1, "a few plain words here")])
    assert collect_by_key(
        drop_contaminated(documents_df, make_benchmark_df(spark, [])), "doc_id"
    ).keys() == {1}
    benchmark_df = make_benchmark_df(spark, [(1, "a few plain words here")])
    assert flag_contaminated(make_documents_df(spark, []), benchmark_df).collect() == []
