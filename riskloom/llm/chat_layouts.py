"""Bring prompt, instruction and message layouts into one table of turns.

A layout is declared by the nested fields that it reads, and is known by a hash of their paths. Each
row is fingerprinted by the paths that it fills, so one table may mix layouts, as a folder of JSON
files from several sources does. Only built-in functions touch the rows.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from riskloom.llm.groups import column

# Other names that datasets use for the two main roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn of a fixed role, whose text is the filled ones of some fields, a blank line apart.

    An ``optional`` turn is left out if it is empty. Only the first field of any other is required.
    """

    role: str
    fields: tuple[str, ...]
    optional: bool = False

    @property
    def required(self) -> tuple[str, ...]:
        return () if self.optional else self.fields[:1]

    def turns(self, paths: set[str]) -> Column:
        parts = [
            _resolve_field(path).cast("string") for path in self.fields if path in paths
        ]
        text = F.concat_ws("\n\n", *[F.nullif(part, F.lit("")) for part in parts])
        turns = F.array(_turn_struct(F.lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class DynamicRoleTurns:
    """Turns that name their own role: one from two fields, or one per element of a ``list[]``."""

    role: str
    text: str

    @property
    def required(self) -> tuple[str, ...]:
        return self.role, self.text

    def turns(self, paths: set[str]) -> Column:
        if "[]" in self.role:
            return F.zip_with(
                _resolve_field(self.role), _resolve_field(self.text), _turn_struct
            )
        return F.array(
            _turn_struct(_resolve_field(self.role), _resolve_field(self.text))
        )


@dataclass(frozen=True)
class ChatLayout:
    """The parts of a row, in the order spoken. If rows are single turns, a field numbers them."""

    name: str
    parts: tuple[FixedRoleTurn | DynamicRoleTurns, ...]
    turn_field: str | None = None

    @property
    def required(self) -> list[str]:
        paths = {path for part in self.parts for path in part.required}
        return sorted(paths | {self.turn_field} if self.turn_field else paths)


_SYSTEM_TURN = FixedRoleTurn("system", ("system", "system_prompt"), optional=True)


def _prompt_response_layout(
    name: str, asked: tuple[str, ...], answer: str
) -> ChatLayout:
    return ChatLayout(
        name,
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", asked),
            FixedRoleTurn("assistant", (answer,)),
        ),
    )


# Where several fit a row, the first is taken.
LAYOUTS = (
    ChatLayout("turn_rows", (DynamicRoleTurns("role", "text"),), turn_field="turn"),
    ChatLayout(
        "messages",
        (_SYSTEM_TURN, DynamicRoleTurns("messages[].role", "messages[].content")),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            DynamicRoleTurns("conversations[].from", "conversations[].value"),
        ),
    ),
    ChatLayout(
        "logged_call",
        (
            DynamicRoleTurns("request.messages[].role", "request.messages[].content"),
            FixedRoleTurn("assistant", ("response.content",)),
        ),
    ),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question",), "answer"),
)


def iter_field_paths(kind: DataType, path: str = "") -> Iterator[str]:
    """The lower-case path of every leaf of a schema, such as ``messages[].role``."""
    if isinstance(kind, StructType):
        for field in kind:
            name = field.name.lower().replace(".", "..")
            yield from iter_field_paths(field.dataType, f"{path}.{name}")
    elif isinstance(kind, ArrayType):
        yield from iter_field_paths(kind.elementType, f"{path}[]")
    else:
        yield path[1:]


def fingerprint(paths: Iterable[str]) -> str:
    """A hash of some field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def normalize_turns(
    rows: DataFrame, id_column: str = "conv_id", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """A row per turn: ``conv_id``, ``turn``, ``role``, ``text``, and the ``layout`` it came in.

    A row takes the first layout whose fields it fills, else the first of which it fills any, else
    the first that the schema has. Null roles and texts become empty; null ids and turn numbers stay
    null. A null or empty list has no turns, and repeated rows repeat theirs. Fields that no layout
    names are ignored. No rows give no rows, but a schema without any of the layouts is an error.
    """
    paths = set(iter_field_paths(rows.schema))
    known = {fingerprint(layout.required): layout for layout in reversed(layouts)}
    offered = (fingerprint(paths.intersection(layout.required)) for layout in layouts)
    fitting = {key: known[key] for key in offered if key in known}
    if not fitting:
        raise ValueError(f"No layout is declared for the fields {sorted(paths)}")

    filled = {key: _non_null_fingerprint(layout) for key, layout in fitting.items()}
    whole = [F.when(found == key, key) for key, found in filled.items()]
    partial = [F.when(found != fingerprint([]), key) for key, found in filled.items()]
    packed = rows.select(
        column(rows, id_column).alias("conv_id"), F.struct("*").alias("row")
    )
    chosen = F.coalesce(*whole, *partial, F.lit(next(iter(fitting))))
    marked = packed.withColumn("fingerprint", chosen)

    mappings = [
        F.when(marked.fingerprint == key, _extract_turns(fitting[key], paths))
        for key in fitting
    ]
    turns = marked.select("conv_id", F.inline(F.coalesce(*mappings)))
    aliases = F.create_map(
        *[F.lit(name) for pair in ROLE_ALIASES.items() for name in pair]
    )
    return turns.withColumn(
        "role", F.coalesce(F.try_element_at(aliases, F.lower("role")), "role")
    )


def _non_null_fingerprint(layout: ChatLayout) -> Column:
    """The ``fingerprint`` of those of a layout's paths that are not null in a row."""
    present = [
        F.when(_resolve_field(path).isNotNull(), path) for path in layout.required
    ]
    return F.sha2(F.concat_ws("\n", *present), 256)


def _extract_turns(layout: ChatLayout, paths: set[str]) -> Column:
    def numbered(turn: Column, place: Column) -> Column:
        number = _resolve_field(layout.turn_field) if layout.turn_field else place
        return F.struct(
            number.cast("bigint").alias("turn"),
            turn.role.alias("role"),
            turn.text.alias("text"),
            F.lit(layout.name).alias("layout"),
        )

    parts = F.array(*[part.turns(paths) for part in layout.parts])
    return F.transform(F.flatten(F.array_compact(parts)), numbered)


def _turn_struct(role: Column, text: Column) -> Column:
    role, text = (F.coalesce(value.cast("string"), F.lit("")) for value in (role, text))
    return F.struct(role.alias("role"), text.alias("text"))


def _resolve_field(path: str) -> Column:
    field = F.col("row")
    for name in path.replace("[]", "").split("."):
        field = field.getField(name)
    return field
