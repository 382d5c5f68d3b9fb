"""Tokenise texts into 64-bit word hashes. Each distinct word in a batch is hashed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.arrays import sizes_to_offsets, offsets_to_positions, to_list_array

# An odd multiplier: 2^64 divided by the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# These scripts have no spaces between words, so each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


class TokenizedTexts(NamedTuple):
    """A batch of texts as a flat array of dictionary-encoded words, with per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalising the tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    offsets = sizes_to_offsets(tokens.value_lengths().to_numpy())
    return _drop_empty_words(
        TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lower-case, NFKD-normalised words of letters and digits."""
    raw_tokens = split_on_whitespace(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(raw_tokens.vocabulary, "NFKD"))
    spaced = pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    parts = pc.split_pattern_regex(spaced, _NON_WORD_PATTERN)
    part_codes = to_list_array(np.arange(len(parts.values)), parts.offsets.to_numpy())
    codes_per_token = part_codes.take(raw_tokens.codes)
    offsets = codes_per_token.offsets.to_numpy()[raw_tokens.offsets]
    return _drop_empty_words(
        TokenizedTexts(parts.values, codes_per_token.values.to_numpy(), offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``width``-word window starting at each word, and whether it is full."""
    remaining = np.repeat(np.diff(offsets), np.diff(offsets)) - offsets_to_positions(
        offsets
    )
    padded = np.pad(hashes, (0, width))
    windows = np.zeros_like(hashes)
    for step in range(width):
        windows = windows * _HASH_BASE + padded[step : step + len(hashes)] * (
            remaining > step
        )
    return mix64(windows), remaining >= width


def _drop_empty_words(words: TokenizedTexts) -> TokenizedTexts:
    is_word = (pc.binary_length(words.vocabulary).to_numpy() > 0)[words.codes]
    return TokenizedTexts(
        words.vocabulary, words.codes[is_word], sizes_to_offsets(is_word)[words.offsets]
    )
