"""Run NumPy and Arrow code over a column, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Working arrays are some tens of times the size of their text, so a task takes this much at once.
SLICE_BYTES = 2**20


def map_text_batches(
    text: Column,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to runs of whole texts. Null reaches it as the empty text."""

    @F.arrow_udf(return_type)
    def mapped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_bytes(texts, slice_bytes):
                yield function(texts[rows])

    return mapped(F.coalesce(text, F.lit("")))


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Cut the rows into runs of about ``slice_bytes``. No text is ever cut."""
    sizes = pc.binary_length(texts).to_numpy()
    run = sizes_to_offsets(sizes)[:-1] // slice_bytes
    starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[dict]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition through a generator, which reads rows by name and yields tuples."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            batch[at : at + 256]
            for batch in batches
            for at in range(0, len(batch), 256)
        )
        waiting, size = [], 0
        for row in function(row for piece in pieces for row in piece.to_pylist()):
            waiting.append(row)
            size += sum(
                len(value) if isinstance(value, str | bytes) else 64 for value in row
            )
            if size >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*waiting)), schema=arrow_schema)
                waiting, size = [], 0
        if waiting:
            yield pa.record_batch(list(zip(*waiting)), schema=arrow_schema)

    return rows.mapInArrow(run, struct)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some lists starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """The number of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_to_positions(offsets: np.ndarray) -> np.ndarray:
    """The position of each element in its own list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Values laid end to end, as one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and the offsets of lists of numbers."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length, as one struct per row."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values, laid end to end, and their offsets."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
