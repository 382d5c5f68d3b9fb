"""Format conversations for training, with turn delimiters, escaped text and a loss mask."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import map_partitions
from riskloom.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns

_CHUNK_SCHEMA = """
    part bigint, piece int, text string, loss_spans array<struct<start: int, end: int>>
"""


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Roles and text are escaped so they cannot inject these markers or the ``reserved`` strings of
    other templates: a backslash is inserted after the control string's first character, and
    existing backslashes are doubled to keep the escaping reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for control in self.controls:
            if len(control) < 2 or "\\" in control:
                raise ValueError(f"The control string {control!r} cannot be escaped")
        first_chars = {marker[0] for marker in self.controls[:3]}
        if any(first_chars.intersection(marker[1:]) for marker in self.controls[:3]):
            raise ValueError(
                "A marker's first character must not occur inside any marker"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn.removeprefix(self.start) for turn in formatted.split(self.end)[:-1]
        )
        pairs = (turn.split(self.separator) for turn in turns)
        return [(self.unescape(role), self.unescape(text)) for role, text in pairs]

    @cached_property
    def _to_escape(self) -> re.Pattern:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"\\", *patterns]))


def format_chats(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    layouts: Sequence[ChatLayout] = LAYOUTS,
    turns_per_part: int = 1024,
    piece_chars: int = 2**20,
) -> DataFrame:
    """Format rows of any layout as ``conv_id``, ``part``, ``piece``, ``text`` and ``loss_spans``.

    Each loss span is a zero-based, end-exclusive code point range covering the escaped text of a
    turn in ``learned_roles``. A conversation usually produces one row. A very long one is
    distributed across tasks in parts of ``turns_per_part`` turns, and split at the next turn
    boundary after ``piece_chars`` characters. Concatenating its rows in part and piece order gives
    the full text.

    Turns are sorted by turn number (nulls last), with ties broken by role and text. All null ids
    are treated as one conversation. See ``normalize_turns`` for other edge cases.
    """
    part = F.expr(f"coalesce(turn DIV {turns_per_part}, {2**63 - 1})")
    turns_df = (
        normalize_turns(df, id_column, layouts).drop("layout").withColumn("part", part)
    )
    sorted_df = turns_df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", F.asc_nulls_last("turn"), "role", "text"
    )

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for key, turns in groupby(rows, itemgetter("conv_id", "part")):
            for chunk_index, chunk in enumerate(
                _render_chunks(turns, template, piece_chars)
            ):
                yield *key, chunk_index, *chunk

    id_type = turns_df.schema["conv_id"].dataType.simpleString()
    return map_partitions(
        sorted_df, render_partition, f"conv_id {id_type}, {_CHUNK_SCHEMA}"
    )


def _render_chunks(
    turns: Iterable[dict], template: ChatTemplate, piece_chars: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    rendered_turns, loss_spans, length = [], [], 0
    for turn in turns:
        header = template.start + template.escape(turn["role"]) + template.separator
        body = template.escape(turn["text"])
        if turn["role"] in template.learned_roles:
            loss_spans.append((length + len(header), length + len(header) + len(body)))
        rendered_turns.append(header + body + template.end)
        length += len(rendered_turns[-1])
        if length >= piece_chars:
            yield "".join(rendered_turns), loss_spans
            rendered_turns, loss_spans, length = [], [], 0
    if rendered_turns:
        yield "".join(rendered_turns), loss_spans
