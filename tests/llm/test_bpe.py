import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import parquet
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.arrays import sizes_to_offsets
from riskloom.llm.bpe import BytePairTokenizer
from riskloom.llm.jobs import TOKENIZER_FILE, tokenize_documents
from riskloom.llm.merge_tree import Merges, apply_bpe_merges
from tests.llm.support import make_documents_df
from tests.support import collect_by_key

# Synthetic text fragments that normalizers and pre-tokenizers often handle inconsistently.
TEXT_FRAGMENTS = [
    *(
        "the",
        "THE",
        "it's",
        "'LL",
        "aaaa",
        "1234",
        "?!",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\0",
    ),
    *(
        "\xa0",
        "\x85",
        "\x1c",
        "\u2003",
        "\u200b",
        "e\u0301",
        "\u0301",
        "İ",
        "ΟΔΟΣ",
        "ẞ",
        "ǅ",
        "Ⅷ",
    ),
    *("漢字", "한글", "하", "😀", "\U0001e4d0", ".", ",", "..."),
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|", "</w>"),
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_bpe_merge(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(word, word[1:])) if p in ranks
    ]:
        rank, position = min(candidates)
        word = [*word[:position], merges[rank][2], *word[position + 2 :]]
    return word


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=8),
    st.lists(
        st.tuples(*[st.integers(0, 4)] * 3),
        max_size=15,
        unique_by=lambda merge: merge[:2],
    ),
)
def test_merges_leftmost_lowest_rank_pair_first(words, merges):
    symbols = np.array([symbol for word in words for symbol in word], np.int32)
    ids, offsets = apply_bpe_merges(
        symbols, sizes_to_offsets(list(map(len, words))), Merges.of(merges)
    )
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_bpe_merge(word, merges) for word in words]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_texts_match_hugging_face_tokenizer(spark, name):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    texts += [None, "", " ", "twice", "twice", "ab" * 3000, "many words, " * 50_000]
    tokenizer = BytePairTokenizer.from_file(spark, get_tokenizer_path(name))
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoded_df = make_documents_df(spark, enumerate(texts), "ids").withColumn(
        "ids", tokenizer.encode("text")
    )
    actual = collect_by_key(
        encoded_df.select("doc_id", "ids", tokenizer.decode("ids")), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id][1:] == (
            ids,
            hf_tokenizer.decode(ids, skip_special_tokens=False),
        ), repr(text)
        assert name == TOKENIZER_FILE or actual[doc_id][2] == (text or "")


def test_skips_null_and_unknown_ids_and_handles_empty_input(spark):
    tokenizer = BytePairTokenizer.from_file(spark, get_tokenizer_path(TOKENIZER_FILE))
    ids_df = spark.sql(
        "VALUES (array(0, NULL, -7, 999999, 1)), (array()), (NULL)"
    ).toDF("ids")
    assert ids_df.select(tokenizer.decode(ids_df.ids)).collect() == [
        ('! "',),
        ("",),
        ("",),
    ]
    assert (
        make_documents_df(spark, [])
        .select(tokenizer.round_trip(F.col("text")))
        .collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BytePairTokenizer.from_file(spark, str(tmp_path / "changed.json"))


def test_job_hashes_token_ids_and_decoded_text(spark, sample):
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    actual = collect_by_key(tokenize_documents(spark, sample), "doc_id")
    for row in parquet.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = hf_tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), hf_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        assert actual.pop(row["doc_id"])[1:] == (len(ids), *digests)
    assert not actual
