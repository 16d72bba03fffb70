"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

from bisect import bisect_left
from collections import defaultdict, deque

import numpy as np

from erario.llm.kernels.batches import isin_sorted, lengths_to_offsets
from erario.llm.kernels.words import HASH_MULTIPLIER

_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


class _TilingSequence:
    """A sequence of word hashes that tracks which positions are covered by tiles."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.is_marked = np.zeros(len(words), bool)
        self._sums = np.append(
            np.uint64(0),
            (words * np.full(len(words), HASH_MULTIPLIER).cumprod()).cumsum(),
        )
        self._scales = np.full(len(words), _MULTIPLIER_INVERSE).cumprod()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and Karp-Rabin hashes of all unmarked windows of the given length."""
        marked_counts = lengths_to_offsets(self.is_marked)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._scales[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is unmarked. Tiles are marked longest first, so checking both ends is enough."""
        return not (self.is_marked[start] or self.is_marked[start + length - 1])


def find_greedy_tiles(
    item_words: np.ndarray, text_words: np.ndarray, min_length: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping matches as ``(item_start, text_start, length)`` tuples.

    Matches are marked longest first. Ties are broken by earliest position in the item, then in the text.
    """
    item = _TilingSequence(item_words)
    positions = _find_candidate_positions(item, _TilingSequence(text_words), min_length)
    text = _TilingSequence(text_words[positions])
    text.is_marked = positions < 0

    def has_no_match(length: int) -> bool:
        return not isin_sorted(
            text.windows(length)[1], np.sort(item.windows(length)[1])
        ).any()

    tiles = []
    lengths = range(min_length, min(len(item_words), len(positions)) + 1)
    while lengths := lengths[: bisect_left(lengths, True, key=has_no_match)]:
        tiles += _mark_matches(item, text, lengths[-1])
        lengths = range(
            min_length, min(lengths[-1], np.count_nonzero(~item.is_marked) + 1)
        )
    return [
        (item_start, int(positions[text_start]), length)
        for item_start, text_start, length in tiles
    ]


def _find_candidate_positions(
    item: _TilingSequence, text: _TilingSequence, length: int
) -> np.ndarray:
    """Return the text positions a tile could cover, with -1 marking each gap. Later passes search only these."""
    starts, hashes = text.windows(length)
    positions = np.unique(
        starts[isin_sorted(hashes, np.sort(item.windows(length)[1])), None]
        + np.arange(length)
    )
    return np.insert(positions, 1 + np.flatnonzero(np.diff(positions) > 1), -1)


def _mark_matches(
    item: _TilingSequence, text: _TilingSequence, length: int
) -> list[tuple[int, int, int]]:
    (item_starts, item_hashes), (text_starts, text_hashes) = item.windows(
        length
    ), text.windows(length)
    is_shared = isin_sorted(text_hashes, np.sort(item_hashes))
    text_starts_by_hash = defaultdict(deque)
    for window_hash, start in zip(
        text_hashes[is_shared].tolist(), text_starts[is_shared].tolist()
    ):
        text_starts_by_hash[window_hash].append(start)

    tiles = []
    for window_hash, start in zip(item_hashes.tolist(), item_starts.tolist()):
        while text_starts_by_hash[window_hash] and item.is_free(start, length):
            text_start = text_starts_by_hash[window_hash].popleft()
            item_span = slice(start, start + length)
            text_span = slice(text_start, text_start + length)
            if text.is_free(text_start, length) and np.array_equal(
                item.words[item_span], text.words[text_span]
            ):
                item.is_marked[item_span] = text.is_marked[text_span] = True
                tiles.append((start, text_start, length))
    return tiles
