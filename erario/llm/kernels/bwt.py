"""Repeated substring detection by merging per-shard Burrows-Wheeler transforms (BWTs).

The merge refines an *interleave*, the order in which the shards' sorted suffixes alternate, as in Holt and McMillan,
"Merging of multi-string BWTs with applications" (2014). Their algorithm advances one symbol per pass. Here each pass
doubles the comparison depth by following each shard's links from a suffix to a later one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from erario.llm.kernels.batches import (
    lengths_to_offsets,
    ranges,
    run_start_mask,
    find_true_runs,
)

# Approximate number of symbols per shard, small enough to sort within the CPU cache.
SHARD_SYMBOLS = 2**16

_END, _SEPARATOR, _FIRST_BYTE = range(3)


@dataclass(frozen=True)
class Transform:
    """A shard's BWT (``symbols``) and suffix array (``starts``)."""

    symbols: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> "Transform":
        """Build the transform by prefix doubling. ``text`` must end with a sentinel smaller than all other symbols."""
        suffix_array = text.argsort(kind="stable")
        rows = np.arange(len(text))
        keys = text[suffix_array]
        rank, depth = np.empty(len(text), np.int64), 1
        while True:
            is_run_start = run_start_mask(keys)
            rank[suffix_array[rows]] = np.maximum.accumulate(rows * is_run_start)
            rows = rows[~(is_run_start & np.append(is_run_start[1:], True))]
            if not len(rows):
                return cls(text[suffix_array - 1], suffix_array)
            tied_suffixes = suffix_array[rows]
            keys = rank[tied_suffixes] << 32 | rank[tied_suffixes + depth]
            order = keys.argsort()
            suffix_array[rows], keys, depth = (
                tied_suffixes[order],
                keys[order],
                2 * depth,
            )


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWTs' interleave, sorted to ``depth``, and its longest common prefix (LCP) array, capped at ``depth``.

    Rows are numbered consecutively across all transforms. The interleave lists them in suffix order, and LCP entry
    ``i`` is the length of the prefix shared by interleave entries ``i`` and ``i + 1``.
    """
    offsets = lengths_to_offsets(map(len, transforms))
    # The inverse of the last-to-first (LF) mapping links each suffix to the next shorter one.
    links = np.concatenate(
        [
            offset + symbols.argsort(kind="stable")
            for offset, symbols in zip(offsets, transforms)
        ]
    )
    links, keys = links.astype(np.int32), np.concatenate(transforms)[links]
    passes = []
    while True:
        # Keys are already sorted within each transform, so the stable sort only has to merge those runs.
        interleave = keys.argsort(kind="stable")
        rank = np.empty(len(keys), np.int32)
        rank[interleave] = run_start_mask(keys[interleave]).cumsum(dtype=np.int32)
        passes.append((rank, links))
        if 2 ** (len(passes) - 1) >= depth or rank[interleave[-1]] == len(rank):
            return interleave, _common_prefix_lengths(interleave, passes).clip(
                max=depth
            )
        keys = rank.astype(np.int64) << 32 | rank.take(links)
        links = links.take(links)


def _common_prefix_lengths(
    interleave: np.ndarray, passes: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the LCP array by binary lifting: rows with equal rank after pass ``n`` share ``2 ** n`` symbols."""
    left = interleave[:-1].astype(np.int32)
    right = interleave[1:].astype(np.int32)
    lengths = np.zeros(len(left), np.int32)
    while passes:
        rank, links = passes.pop()
        matches = np.flatnonzero(rank.take(left) == rank.take(right))
        lengths[matches] += 2 ** len(passes)
        left[matches], right[matches] = links.take(left[matches]), links.take(
            right[matches]
        )
    return lengths


def find_repeated_spans(
    strings: Sequence[bytes], is_copied: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the string index, start and stop of spans covering all repeated substrings of ``length`` bytes.

    ``is_copied`` flags strings that represent multiple identical copies.
    """
    sizes = np.array([len(string) for string in strings])
    offsets = lengths_to_offsets(sizes + 1)
    text = np.frombuffer(b" ".join([*strings, b""]), np.uint8) + np.uint16(_FIRST_BYTE)
    text[offsets[1:] - 1] = _SEPARATOR

    # Adjacent strings tend to be similar, so round-robin sharding leaves each shard few ties to resolve.
    n_shards = min(-(-len(text) // SHARD_SYMBOLS), len(strings))
    transforms, positions = [], []
    for shard in range(n_shards):
        shard_positions = ranges(
            offsets[:-1][shard::n_shards], sizes[shard::n_shards] + 1
        )
        transform = Transform.of(np.append(text[shard_positions[:-1]], np.uint16(_END)))
        transforms.append(transform.symbols)
        positions.append(shard_positions[transform.starts])
    interleave, lcp = merge(transforms, length)

    # Weight each suffix by the occurrences it represents; 0 if fewer than ``length`` bytes remain in its string.
    n_windows = (sizes - length + 1).clip(0)
    weights = np.zeros(len(text), np.uint8)
    weights[ranges(offsets[:-1], n_windows)] = np.repeat(1 + is_copied, n_windows)
    suffix_array = np.concatenate(positions)[interleave]
    interval_ids = lengths_to_offsets(lcp < length)
    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffix_array] = (np.bincount(interval_ids, weights[suffix_array]) > 1)[
        interval_ids
    ]
    starts, stops = find_true_runs(is_repeated)
    string_idx = offsets.searchsorted(starts, "right") - 1
    return (
        string_idx,
        starts - offsets[string_idx],
        stops - offsets[string_idx] + length - 1,
    )
