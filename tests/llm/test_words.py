import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import slice_by_bytes, to_list_array
from riskloom.llm.groups import add_salt, join_group_totals
from riskloom.llm.words import (
    TokenizedTexts,
    split_normalized_words,
    split_on_whitespace,
)
from tests.support import get_max_partition_fraction


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    return to_list_array(
        tokenized.vocabulary.take(tokenized.codes), tokenized.offsets
    ).to_pylist()


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\x85\xa0"), min_size=1))
def test_splits_on_ascii_whitespace_only(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert (
        decode_words(split_on_whitespace(pa.array(["skipped", *texts])[1:])) == expected
    )


def test_normalized_words_ignore_case_punctuation_and_unicode_form():
    texts = pa.array(["It's  ＦＩＮＥ—Café 42!", "", "...", "漢字ok"])
    expected = [["it", "s", "fine", "cafe\u0301", "42"], [], [], ["漢", "字", "ok"]]
    assert decode_words(split_normalized_words(texts)) == expected


def test_slice_by_bytes_never_splits_a_text():
    texts = pa.array(["a" * size for size in (4, 4, 4, 50, 0, 4)])
    assert slice_by_bytes(texts, 10) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert slice_by_bytes(texts[:0]) == []


def test_join_group_totals_spreads_hot_key_across_partitions(spark, spread_out):
    df = spark.range(3000).selectExpr("id", "if(id < 2400, -1, id DIV 3) AS key")
    joined_df = join_group_totals(
        add_salt(df, "id"), ["key"], "size > 1", size="count(*)"
    )
    assert dict(joined_df.groupBy("size").count().collect()) == {2400: 2400, 3: 600}
    assert get_max_partition_fraction(joined_df) < 0.3
