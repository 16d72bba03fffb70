"""Latent semantic analysis (LSA) text embeddings and weighted k-nearest-neighbour voting."""

from collections.abc import Sequence

import numpy as np

from erario.llm.kernels.words import Words, shingles

# Feature dimensions for hashed words, hashed word shapes (unigrams and bigrams), and log2-bucketed counts.
_WORD_TERMS = 1024
_SHAPE_TERMS = 448
_SCALE_STEPS = 32
N_TERMS = _WORD_TERMS + _SHAPE_TERMS + 2 * _SCALE_STEPS

# A word's shape is its first and last byte, with letters and digits mapped to their character class.
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint64)
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("a") : ord("z") + 1] = _SHAPE_OF_BYTE[0x80:] = ord("a")
_PHRASE_WORDS = 4
_LENGTH_WEIGHT = 0.05
_VOTE_BLOCK_SIZE = 128
# Even unrelated texts have high cosine similarity, so votes are weighted by the similarity raised to this power.
VOTE_POWER = 16


def term_frequencies(texts: Sequence[bytes]) -> np.ndarray:
    """Return one feature row per text. The word, word shape and phrase repetition groups are each L1-normalised."""
    words = Words.between_spaces(texts, lower=False)
    hashes = words.hashes()
    text_index = words.text_index
    shapes = (
        _SHAPE_OF_BYTE[words.data[words.starts]] << 8
        | _SHAPE_OF_BYTE[words.data[words.stops - 1]]
    )

    def hash_ngrams(
        values: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams = shingles(values, ngram_size)
        is_within_text = text_index[: len(ngrams)] == text_index[ngram_size - 1 :]
        return text_index[: len(ngrams)][is_within_text], (
            ngrams[is_within_text] >> 32
        ).view(np.int64)

    def count_terms(
        rows: np.ndarray,
        columns: np.ndarray,
        width: int,
        weights: np.ndarray | None = None,
    ) -> np.ndarray:
        return np.bincount(rows * width + columns, weights, len(texts) * width).reshape(
            len(texts), width
        )

    def count_ngrams(
        values: np.ndarray, ngram_size: int, n_features: int
    ) -> np.ndarray:
        rows, keys = hash_ngrams(values, ngram_size)
        return count_terms(rows, keys * n_features >> 32, n_features)

    rows, keys = hash_ngrams(hashes, _PHRASE_WORDS)
    phrases, phrase_counts = np.unique(rows << 32 | keys, return_counts=True)
    feature_groups = [
        count_ngrams(hashes, 1, _WORD_TERMS),
        count_ngrams(shapes, 1, _SHAPE_TERMS) + count_ngrams(shapes, 2, _SHAPE_TERMS),
        count_terms(
            phrases >> 32, _bit_length(phrase_counts), _SCALE_STEPS, phrase_counts
        ),
    ]
    length_features = count_terms(
        np.arange(len(texts)), _bit_length(words.counts), _SCALE_STEPS
    )
    frequencies = [
        counts / counts.sum(axis=1, keepdims=True).clip(1) for counts in feature_groups
    ]
    return np.hstack([*frequencies, _LENGTH_WEIGHT * length_features], dtype=np.float32)


def fit_projection(terms: np.ndarray, n_dimensions: int) -> np.ndarray:
    """Fit a projection from term frequencies onto the leading right singular vectors of their TF-IDF matrix."""
    idf = (
        np.log(
            (len(terms) + 1) / (np.count_nonzero(terms, axis=0) + 1), dtype=np.float32
        )
        + 1
    )
    gram = np.zeros((N_TERMS, N_TERMS))
    for start in range(0, len(terms), 1024):
        tfidf = _normalize_rows(np.sqrt(terms[start : start + 1024]) * idf)
        gram += tfidf.T @ tfidf
    return (
        idf[:, None] * np.linalg.eigh(gram).eigenvectors[:, ::-1][:, :n_dimensions]
    ).astype(np.float32)


def embed(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Return L2-normalised embeddings. A text with no known terms maps to the zero vector."""
    return _normalize_rows(np.sqrt(terms) @ projection)


def knn_vote(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of each vector's nearest examples, including ties at the cutoff.

    A vector with no similar examples falls back to the mean of all labels, or 0.5 if there are no labels.
    """
    scores = np.full(len(vectors), labels.mean() if len(labels) else 0.5)
    for start in range(0, len(vectors) if len(labels) else 0, _VOTE_BLOCK_SIZE):
        cosines = vectors[start : start + _VOTE_BLOCK_SIZE] @ examples.T
        kth = max(len(labels) - n_neighbours, 0)
        rows, neighbours = np.nonzero(
            cosines >= np.partition(cosines, kth, axis=1)[:, kth, None].clip(1e-6)
        )
        weights = cosines[rows, neighbours].astype(float) ** VOTE_POWER
        total, positive = (
            np.bincount(rows, votes, len(cosines))
            for votes in (weights, weights * labels[neighbours])
        )
        np.divide(
            positive,
            total,
            out=scores[start : start + _VOTE_BLOCK_SIZE],
            where=total > 0,
        )
    return scores


def _bit_length(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count, capped at ``_SCALE_STEPS - 1``."""
    return np.frexp(counts)[1].clip(max=_SCALE_STEPS - 1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-12)
