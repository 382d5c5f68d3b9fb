"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 1_000_003

# The search length starts at this multiple of the minimum match length and halves on each pass.
_FIRST_SEARCH_FACTOR = 4

# None never matches. It represents a gap, or a token already marked as part of a tile.
Tokens = list[int | None]


class Tile(NamedTuple):
    """A contiguous run of tokens shared by a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int | None], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to ``min_length``.

    Tiles never overlap, and may appear in a different order in the two sequences. Ties are broken
    by the earliest position in the pattern, then in the text.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = min_length * _FIRST_SEARCH_FACTOR
    while search_length >= min_length:
        heap = sorted(
            (-length, p, t)
            for p, t, length in _find_maximal_matches(pattern, text, search_length)
        )
        while heap:
            neg_length, p, t = heapq.heappop(heap)
            match = Tile(p, t, -neg_length)
            unmarked_runs = list(
                _split_unmarked_runs(pattern, text, match, search_length)
            )
            if unmarked_runs == [match]:
                pattern[p : p + match.length] = text[t : t + match.length] = [
                    None
                ] * match.length
                tiles.append(match)
            else:
                for p, t, length in unmarked_runs:
                    heapq.heappush(heap, (-length, p, t))
        search_length //= 2
    return tiles


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, search_length: int
) -> Iterator[Tile]:
    """Yield the maximal common runs of at least ``search_length`` unmarked tokens."""
    starts_by_hash = defaultdict(list)
    for p, fingerprint in _rolling_hashes(pattern, search_length):
        starts_by_hash[fingerprint].append(p)
    for t, fingerprint in (
        _rolling_hashes(text, search_length) if starts_by_hash else ()
    ):
        for p in starts_by_hash.get(fingerprint, ()):
            if not (p and t and _tokens_match(pattern[p - 1], text[t - 1])):
                length = 0
                max_length = min(len(pattern) - p, len(text) - t)
                while length < max_length and _tokens_match(
                    pattern[p + length], text[t + length]
                ):
                    length += 1
                if length >= search_length:
                    yield Tile(p, t, length)


def _rolling_hashes(tokens: Tokens, window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin fingerprint of every window with no marked tokens."""
    base_power = pow(_BASE, window_size, _MODULUS)
    fingerprint = run_length = 0
    for end, token in enumerate(tokens, 1):
        if token is None:
            fingerprint = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[end - window_size - 1] * base_power
            if run_length > window_size
            else 0
        )
        fingerprint = (fingerprint * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= window_size:
            yield end - window_size, fingerprint


def _split_unmarked_runs(
    pattern: Tokens, text: Tokens, match: Tile, search_length: int
) -> Iterator[Tile]:
    """Yield the runs of at least ``search_length`` tokens in ``match`` that are still unmarked."""
    p, t, length = match
    for is_unmarked, run in groupby(
        range(length), lambda i: _tokens_match(pattern[p + i], text[t + i])
    ):
        if is_unmarked and len(offsets := list(run)) >= search_length:
            yield Tile(p + offsets[0], t + offsets[0], len(offsets))


def _tokens_match(left: int | None, right: int | None) -> bool:
    return left is not None and left == right
