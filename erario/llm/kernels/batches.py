"""Helpers for slicing a task's input texts and working with concatenated array segments."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Intermediate arrays are many times larger than the input text. This slice size keeps them in the CPU cache.
SLICE_BYTES = 2**18


def iter_text_slices(
    column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield lists of whole texts in order, flushing each once it reaches ``max_bytes``. Nulls become empty bytes."""
    texts, size = [], 0
    for text in _iter_bytes(column):
        texts.append(text)
        # Add a per-row overhead so that the row count stays bounded even when texts are empty.
        size += len(text) + 256
        if size >= max_bytes:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def collect_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Collect a text column into a list of bytes. Use only for columns known to be small."""
    return list(_iter_bytes(column))


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield ``(rows, texts)`` for each slice of the ``text`` column."""
    for batch in batches:
        offset = 0
        for texts in iter_text_slices(batch["text"], max_bytes):
            yield batch.slice(offset, len(texts)), texts
            offset += len(texts)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Test each value for membership in a sorted array using binary search."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _iter_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    return (
        value.as_buffer().to_pybytes() if value.is_valid else b"" for value in column
    )
