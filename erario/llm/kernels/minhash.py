"""One-permutation MinHash, with exact Jaccard verification of candidate pairs.

Empty bins are filled as in Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from collections.abc import Sequence

import numpy as np

from erario.llm.kernels.batches import isin_sorted, lengths_to_offsets, run_start_mask
from erario.llm.kernels.words import HASH_MULTIPLIER, Words, mix, shingles


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than ``width`` words forms one shingle."""
    word_hashes = Words.between_spaces(texts, lower=True).hashes_by_text()
    sorted_shingles = (
        np.sort(shingles(words, min(width, len(words)))) for words in word_hashes
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


class MinHasher:
    """Computes MinHash signatures of ``bands * band_rows`` bins from a single hash per shingle."""

    def __init__(self, bands: int, band_rows: int) -> None:
        self._bands, self._bins = bands, bands * band_rows
        keys = mix(
            np.arange(1, self._bins**2 + 1, dtype=np.uint64) * HASH_MULTIPLIER
        ).reshape(self._bins, self._bins)
        np.fill_diagonal(keys, 0)
        # Each bin has its own random probe sequence over all bins, starting with itself.
        self._probed = keys.argsort(axis=0)
        self._attempt = self._probed.argsort(axis=0).astype(np.uint16)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the per-bin minimum of the sorted ``hashes``. Empty bins copy the first non-empty bin they probe."""
        bins = ((hashes >> 32) * self._bins >> 32).view(np.int64)
        is_bin_start = run_start_mask(bins)
        filled_bins = bins[is_bin_start]
        min_hashes = np.empty(self._bins, np.uint64)
        min_hashes[filled_bins] = hashes[is_bin_start]
        return min_hashes[
            self._probed[self._attempt[filled_bins].min(axis=0), np.arange(self._bins)]
        ]

    def buckets(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return LSH bucket keys, with one row per set and one column per band. Keys of empty sets are meaningless."""
        signatures = np.zeros((len(sets), self._bins), np.uint64)
        for row, hashes in enumerate(sets):
            if len(hashes):
                signatures[row] = self.signature(hashes)
        salted_hashes = mix(
            signatures + np.arange(self._bins, dtype=np.uint64) * HASH_MULTIPLIER
        )
        return (
            salted_hashes.reshape(len(sets), self._bands, -1).sum(axis=2).view(np.int64)
        )


def cluster_similar_sets(
    labels: np.ndarray,
    sets: Sequence[np.ndarray],
    buckets: np.ndarray,
    min_percent: int,
) -> np.ndarray:
    """Return the minimum label in each set's connected component. Sets with equal labels start out connected.

    Each set is compared with later sets that share a bucket with it and belong to another component. Components are
    merged if the Jaccard similarity is at least ``min_percent`` percent. A group of near-duplicates is therefore
    fully merged as soon as its first member is processed.
    """
    labels = labels.copy()
    sizes = np.array([len(hashes) for hashes in sets])
    bitsets = _build_shared_shingle_bitsets(sets, sizes)
    for row in np.flatnonzero(sizes[:-1]):
        size = sizes[row]
        matches = row + np.flatnonzero(labels[row:] != labels[row])
        matches = matches[
            100 * np.minimum(sizes[matches], size)
            >= min_percent * np.maximum(sizes[matches], size)
        ]
        matches = matches[(buckets[matches] == buckets[row]).any(axis=1)]
        n_shared = np.bitwise_count(bitsets[matches] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        matches = matches[
            100 * n_shared >= min_percent * (size + sizes[matches] - n_shared)
        ]
        if len(matches):
            merged_labels = np.sort(np.append(labels[matches], labels[row]))
            labels[isin_sorted(labels, merged_labels)] = merged_labels[0]
    return labels


def _build_shared_shingle_bitsets(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Build one bitset per set, with a bit for each shingle that occurs in at least two sets."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = np.arange(len(sets)).repeat(sizes)[is_shared]
    columns = lengths_to_offsets(counts > 1)[shingle_ids[is_shared]]
    bitsets = np.zeros((len(sets), columns.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets.ravel(),
        rows * bitsets.shape[1] + columns // 64,
        1 << (columns % 64).view(np.uint64),
    )
    return bitsets
