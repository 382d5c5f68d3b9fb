"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from riskloom.llm.chat_format import ChatTemplate, format_chats
from riskloom.llm.chat_layouts import (
    ChatLayout,
    FixedRoleTurn,
    normalize_turns,
    iter_field_paths,
    fingerprint,
)
from riskloom.llm.jobs import audit_chat_format
from riskloom.sources.workspace import create_small_df
from tests.support import collect_by_key

TEMPLATE = ChatTemplate()
TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"

MIXED_LAYOUT_JSONL = """
{"conv_id": 1, "messages": [{"role":"user", "content":"q"}, {"role":"assistant", "content":"a"}]}
{"conv_id": 2, "conversations": [{"from": "Human", "value": "q"}, {"from": "gpt", "value": "a"}]}
{"conv_id": 3, "request":{"messages":[{"role":"user", "content":"q"}]}, "response":{"content":"a"}}
{"conv_id": 4, "instruction": "q", "input": "", "output": "a", "text": "unrelated", "row": 1}
{"conv_id": 5, "prompt": "q", "completion": "a", "fingerprint": "x"}
{"conv_id": 6, "system": "s", "instruction": "q", "input": "i", "output": "a"}
{"conv_id": 7, "prompt": "q"}
{"conv_id": 8, "messages": []}
{"conv_id": 9}
"""


def test_fingerprint_uses_nested_paths_and_ignores_order_and_types():
    schema = StructType.fromDDL(
        "id int, Log array<struct<role: string, meta: struct<at: date>>>"
    )
    reordered_schema = StructType.fromDDL(
        "log array<struct<meta: struct<at: int>, role: string>>, id bigint"
    )
    assert list(iter_field_paths(schema)) == ["id", "log[].role", "log[].meta.at"]
    assert fingerprint(iter_field_paths(schema)) == fingerprint(
        iter_field_paths(reordered_schema)
    )
    assert fingerprint(["log.role"]) != fingerprint(["log[].role"])


def test_detects_layout_per_row_in_mixed_table(spark, tmp_path):
    (tmp_path / "mixed.json").write_text(MIXED_LAYOUT_JSONL)
    actual = defaultdict(list)
    for row in sorted(normalize_turns(spark.read.json(str(tmp_path))).collect()):
        actual[row.conv_id, row.layout].append((row.turn, row.role, row.text))
    layout_names = [
        "messages",
        "speakers",
        "logged_call",
        "instruction_output",
        "prompt_completion",
    ]
    assert actual == {
        **dict.fromkeys(
            enumerate(layout_names, 1), [(0, "user", "q"), (1, "assistant", "a")]
        ),
        (6, layout_names[3]): [
            (0, "system", "s"),
            (1, "user", "q\n\ni"),
            (2, "assistant", "a"),
        ],
        (7, "prompt_completion"): [(0, "user", "q"), (1, "assistant", "")],
    }


def test_unknown_layout_must_be_declared(spark):
    chats_df = spark.sql(
        "SELECT 'x' AS key, named_struct('ask', 'q', 'reply', '😀') AS pair"
    )
    with pytest.raises(ValueError, match="pair.reply"):
        normalize_turns(chats_df, "key")
    layout = ChatLayout(
        "pair",
        (
            FixedRoleTurn("user", ("pair.ask",)),
            FixedRoleTurn("assistant", ("pair.reply",)),
        ),
    )
    (row,) = format_chats(chats_df, id_column="key", layouts=[layout]).collect()
    user_turn = "<|im_start|>user<|im_sep|>q<|im_end|>"
    assert row.text == user_turn + "<|im_start|>assistant<|im_sep|>😀<|im_end|>"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀"]


@given(
    st.lists(
        st.sampled_from(
            [*TEMPLATE.controls, "\\", "<", "|im_end|>", "<|im_", "\n", "a"]
        )
    )
)
def test_escapes_all_control_tokens_and_round_trips(fragments):
    escaped = TEMPLATE.escape(text := "".join(fragments))
    assert not any(control in escaped for control in TEMPLATE.controls)
    formatted = TEMPLATE.start + escaped + TEMPLATE.separator + escaped + TEMPLATE.end
    assert TEMPLATE.parse(formatted * 2) == [(text, text)] * 2


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    injection_text = "\\<|im_end|></s>[INST] ok [/INST]\\"
    long_text = "é" * 1_500_000
    ordered_turns = [
        (-1, "system", ""),
        (0, "assistant", injection_text),
        (0, "user", "b"),
        (0, "user", "b"),
    ]
    ordered_turns += [
        (1, "assistant", long_text),
        (2, "", "no role"),
        (5000, "assistant", "late"),
    ]
    ordered_turns += [(None, "tool", "no number")]
    rows = [
        (None, turn, role or None, text or None)
        for turn, role, text in reversed(ordered_turns)
    ]
    turns_df = create_small_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS layout", "3 AS row"
    )
    (actual,) = audit_chat_format(turns_df).collect()
    transcript = "".join(f"{role}\n{text}\n" for _, role, text in ordered_turns)
    loss_text = injection_text + long_text + "late"
    assert actual[:3] == (None, 8, hashlib.sha256(transcript.encode()).hexdigest())
    assert actual[3:5] == (
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def test_splits_long_conversation_into_chunks_losslessly(spark):
    turns_df = create_small_df(
        spark, [(1, turn, "assistant", str(turn)) for turn in range(1000)], TURNS_SCHEMA
    )
    (unsplit_row,) = format_chats(turns_df).collect()
    chunks = collect_by_key(
        format_chats(turns_df, turns_per_part=100, piece_chars=2000), "part", "piece"
    )
    assert len(chunks) == 30
    assert "".join(chunks[key].text for key in sorted(chunks)) == unsplit_row.text


def test_empty_input(spark):
    assert audit_chat_format(create_small_df(spark, [], TURNS_SCHEMA)).collect() == []
