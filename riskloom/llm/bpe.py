"""Encode text to BPE token ids and decode it back, using a ``tokenizer.json`` file.

BPE merges are applied in ``merge_tree``. Only the normaliser and pre-tokenizer are run by the
``tokenizers`` package, since their results depend on its own Unicode tables. Text is first split
at word boundaries that neither step crosses, so a task encodes each distinct chunk only once.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    sizes_to_offsets,
    slice_by_bytes,
    to_list_array,
    to_struct_array,
    utf8_bytes,
)
from riskloom.llm.merge_tree import Merges, apply_bpe_merges

# A task clears its cache of encoded chunks once the estimated size exceeds this limit.
CACHE_BYTES = 96 * 2**20
_CACHE_BYTES_PER_CHUNK = 160

_UNSUPPORTED_IN_MODEL = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_IN_TOKEN = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class BytePairTokenizer:
    """Column functions that match the ``tokenizers`` package for a byte-level BPE tokenizer.

    Special tokens are neither added nor skipped, and there is no truncation or padding; special
    token text encodes to its id. Null or empty text encodes to an empty array, and a null or empty
    array decodes to an empty string. Null and unknown ids are skipped. Rows are processed
    independently, with no length limit.
    """

    definition: Broadcast

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "BytePairTokenizer":
        """Load and broadcast a local tokenizer file, whose size is bounded by its vocabulary."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        model = config["model"]
        vocab = config["model"]["vocab"]
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        suffix = model.get("end_of_word_suffix") or ""
        # Token ids by code point: row 0 for within a word, row 1 for the end of a word.
        alphabet = tokenizers.pre_tokenizers.ByteLevel.alphabet()
        char_ids = np.zeros((2, max(map(ord, alphabet)) + 1), np.int32)
        for char in alphabet:
            char_ids[:, ord(char)] = vocab[char], vocab[char + suffix]
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        definition = {
            "splitter": json.dumps(config | empty_model),
            "added": added_tokens,
            "letters": char_ids,
            "merges": tuple(
                Merges.of((vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs)
            ),
            "tokens": pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
            ),
            "decodes_bytes": config["decoder"] is not None,
        }
        return cls(spark.sparkContext.broadcast(definition))

    def encode(self, text: Column) -> Column:
        """Encode text to an array of token ids."""

        @F.arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _BpeEncoder(self.definition.value).encode_all(batches)

        return encode_udf(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. If no decoder is configured, tokens are joined with spaces."""

        @F.arrow_udf("string")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return _decode(id_lists, self.definition.value)

        return decode_udf(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

        @F.arrow_udf("ids array<int>, decoded string")
        def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in _BpeEncoder(self.definition.value).encode_all(batches):
                yield to_struct_array(
                    ids=ids, decoded=_decode(ids, self.definition.value)
                )

        return round_trip_udf(text)


class _BpeEncoder:
    def __init__(self, definition: dict):
        tokenizer = tokenizers.Tokenizer.from_str(definition["splitter"])
        self.normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.added = definition["added"]
        self.letters = definition["letters"]
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.merges = Merges(*definition["merges"])
        self.cache: dict[str, bytes] = {}
        self.cache_bytes = 0

    def encode_all(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for batch in batches:
            texts = batch.fill_null("")
            for row_slice in slice_by_bytes(texts, 2 * 2**20):
                yield self._encode(texts[row_slice])

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, chunk_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        if self.cache_bytes > CACHE_BYTES:
            self.cache, self.cache_bytes = {}, 0
        self._learn([chunk for chunk in distinct_chunks if chunk not in self.cache])
        packed_ids = pa.array(
            [self.cache[chunk] for chunk in distinct_chunks], pa.binary()
        )
        data, offsets = utf8_bytes(packed_ids.take(dict_encoded.indices))
        return to_list_array(data.view(np.int32), offsets[chunk_offsets] // 4)

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks and cache their token ids as packed bytes."""
        words, word_offsets, added_token_ids = [], [0], {}
        for chunk in chunks:
            for part in self.added_pattern.split(chunk):
                if part in self.added:
                    # Use an arbitrary one-character word as a placeholder for the added token.
                    added_token_ids[len(words)] = self.added[part]
                    words.append("!")
                else:
                    words += [word for word, _ in self.split(self.normalize(part))]
            word_offsets.append(len(words))

        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self.letters[0, code_points]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self.letters[1, code_points[word_ends]]
        symbols[word_ends[list(added_token_ids)]] = list(added_token_ids.values())
        ids, offsets = apply_bpe_merges(symbols, offsets, self.merges)

        data = ids.tobytes()
        byte_offsets = (4 * offsets[word_offsets]).tolist()
        self.cache.update(
            zip(chunks, (data[a:b] for a, b in zip(byte_offsets, byte_offsets[1:])))
        )
        self.cache_bytes += (
            len(chunks) * _CACHE_BYTES_PER_CHUNK + len(data) + len(code_points)
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning the chunks and each text's offset into them.

    A chunk starts at a space next to a visible ASCII character, or at a period or comma after a-z.
    """
    data, offsets = utf8_bytes(texts)
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    after_letter = np.pad((data >= ord("a")) & (data <= ord("z")), 1)[:-2]
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.append(
        (data == 0x20) & (is_visible[:-2] | is_visible[2:]) | is_punct & after_letter,
        True,
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(bounds, offsets)


def _decode(id_lists: pa.ListArray, definition: dict) -> pa.Array:
    # The last entry is a null sentinel for out-of-vocabulary ids.
    id_to_token = definition["tokens"]
    ids = np.clip(
        id_lists.flatten().fill_null(-1).to_numpy(), -1, len(id_to_token) - 1
    ) % len(id_to_token)
    tokens = id_to_token.take(ids)
    valid_offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))
    offsets = valid_offsets[
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    if not definition["decodes_bytes"]:
        return pc.binary_join(to_list_array(tokens.drop_null(), offsets), " ")
    # Visible Latin-1 bytes map to themselves; the rest map, in order, to code points from 256.
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    byte_decoder = dict(enumerate(sorted(set(range(256)) - visible_bytes), 256))
    joined = pc.binary_join(to_list_array(tokens.drop_null(), offsets), "").to_pylist()
    texts = [
        text.translate(byte_decoder).encode("latin-1").decode(errors="replace")
        for text in joined
    ]
    return pa.array(texts, pa.string())


def _validate_tokenizer_config(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported = [name for name in _UNSUPPORTED_IN_MODEL if config["model"].get(name)]
    if config["model"]["type"] != "BPE":
        unsupported.append("a model other than BPE")
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        unsupported.append("words that are not plain bytes")
    elif last_step is pre_tokenizer and not pre_tokenizer.get("use_regex", True):
        unsupported.append("texts that are not split into words")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append("this decoder")
    for token in config["added_tokens"]:
        if any(map(token.get, _UNSUPPORTED_IN_TOKEN)) or re.search(
            "[ .,]", token["content"]
        ):
            unsupported.append(f"the added token {token['content']!r}")
    if unsupported:
        raise ValueError(f"No support for {', '.join(unsupported)}")
