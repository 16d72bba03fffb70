"""Anchors (minimizers): values that depend only on a window's bytes and are shared by many consecutive windows."""

from collections.abc import Callable, Sequence

import numpy as np

from erario.llm.kernels.batches import lengths_to_offsets, run_start_mask
from erario.llm.kernels.words import HASH_MULTIPLIER, mix

_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * HASH_MULTIPLIER)
_CHUNK_WINDOWS = 2**15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def find_anchor_runs(
    texts: Sequence[bytes], window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find runs of windows whose anchor, the leftmost minimum-hash substring of ``anchor_bytes``, has the same position.

    Returns each run's text index, the start and exclusive stop of its window offsets, and its anchor hash.
    Every window belongs to exactly one run, and a run never contains two identical windows.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    chunk_runs = [np.zeros((3, 0), np.int64)]
    for chunk_start in range(0, len(data) - window_bytes + 1, _CHUNK_WINDOWS):
        chunk = _BYTE_HASHES.take(
            data[chunk_start : chunk_start + _CHUNK_WINDOWS + window_bytes - 1]
        )
        hashes = _sliding_window_reduce(chunk, anchor_bytes, _hash_pair)
        # Pack the position into the low 32 bits so that each window's minimum also gives its argmin.
        packed = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_window_reduce(
            packed,
            window_bytes - anchor_bytes + 1,
            lambda one, other, _: np.minimum(one, other),
        )
        run_starts = np.flatnonzero(run_start_mask(minima))
        positions = (minima[run_starts] & _LOW_32_BITS_MASK).view(np.int64)
        chunk_runs.append(
            [
                chunk_start + run_starts,
                chunk_start + positions,
                hashes[positions].view(np.int64),
            ]
        )
    runs = np.hstack(chunk_runs)
    run_starts, _, anchors = runs[:, run_start_mask(runs[1])]

    # Windows can cross text boundaries. Split the runs there and drop windows that do not fit within one text.
    offsets = lengths_to_offsets(map(len, texts))
    bounds = np.union1d(run_starts, offsets)
    text_idx = offsets.searchsorted(bounds[:-1], "right") - 1
    stops = np.minimum(bounds[1:], offsets[text_idx + 1] - window_bytes + 1)
    is_valid = bounds[:-1] < stops
    text_idx = text_idx[is_valid]
    starts = bounds[:-1][is_valid]
    stops = stops[is_valid]
    return (
        text_idx,
        starts - offsets[text_idx],
        stops - offsets[text_idx],
        anchors[run_starts.searchsorted(starts, "right") - 1],
    )


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining two subwindows, which may overlap."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:], current_width.bit_length())
        current_width += shift
    return values


def _hash_pair(one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
    return one * (_BYTE_HASHES[step] | 1) + other
