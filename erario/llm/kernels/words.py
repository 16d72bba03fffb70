"""Vectorised word tokenization and 64-bit hashing of words and shingles."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from erario.llm.kernels.batches import lengths_to_offsets, ranges, find_true_runs

# 2 ** 64 divided by the golden ratio: an odd multiplier with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [2 ** (8 * length) - 1 for length in range(_CHUNK_BYTES + 1)], np.uint64
)

_WHITESPACE_TABLE = bytes(
    _SPACE if bytes([code]).isspace() else code for code in range(256)
)
_WHITESPACE_LOWERCASE_TABLE = _WHITESPACE_TABLE.lower()
_ASCII_FOLD_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in range(256)
).lower()
# First two bytes of the three-byte UTF-8 sequences for general and CJK punctuation.
_PUNCTUATION_PREFIXES = (0xE280, 0xE281, 0xE380)


def _build_two_byte_fold_table() -> np.ndarray:
    """Build a lookup table that lowercases two-byte Latin, Greek and Cyrillic letters and maps symbols to spaces."""
    table = np.arange(2**16, dtype=np.uint16)
    for character in map(chr, [*range(0x80, 0x300), *range(0x370, 0x590)]):
        folded = character.lower().encode() if character.isalnum() else b"  "
        if len(folded) == 2:
            table[int.from_bytes(character.encode())] = int.from_bytes(folded)
    return table


_TWO_BYTE_FOLD_TABLE = _build_two_byte_fold_table()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word ``i`` is ``data[starts[i]:stops[i]]``; text ``j`` starts at word ``bounds[j]``.

    ``data`` has the layout of ``concat_with_padding(texts)``, with every non-word byte replaced by a space.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: Sequence[bytes], lower: bool) -> "Words":
        """Split texts on ASCII whitespace, optionally lowercasing ASCII letters."""
        return cls._split(
            np.frombuffer(
                concat_with_padding(texts).translate(
                    _WHITESPACE_LOWERCASE_TABLE if lower else _WHITESPACE_TABLE
                ),
                np.uint8,
            ),
            texts,
        )

    @classmethod
    def folded(cls, texts: Sequence[bytes]) -> "Words":
        """Split texts into lowercase alphanumeric words."""
        data = np.frombuffer(
            concat_with_padding(texts).translate(_ASCII_FOLD_TABLE), np.uint8
        ).copy()
        lead_offsets = np.flatnonzero(data >= 0xC2)
        byte_pairs = data[lead_offsets].astype(np.uint16) << 8 | data[lead_offsets + 1]
        folded = _TWO_BYTE_FOLD_TABLE[byte_pairs]
        data[lead_offsets], data[lead_offsets + 1] = folded >> 8, folded & 0xFF
        data[
            lead_offsets[np.isin(byte_pairs, _PUNCTUATION_PREFIXES), None]
            + np.arange(3)
        ] = _SPACE
        return cls._split(data, texts)

    @classmethod
    def _split(cls, data: np.ndarray, texts: Sequence[bytes]) -> "Words":
        starts, stops = map(np.ascontiguousarray, find_true_runs(data != _SPACE))
        return cls(
            data,
            starts,
            stops,
            starts.searchsorted(lengths_to_offsets(len(text) + 1 for text in texts)),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def text_index(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, using only its first ``max_bytes`` bytes if given."""
        lengths = (self.stops - self.starts).clip(0, max_bytes)
        hashes = mix(
            self._chunks(self.starts, lengths)
            + lengths.view(np.uint64) * HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > _CHUNK_BYTES)
        n_extra_chunks = (lengths[long_words] - 1) // _CHUNK_BYTES
        offsets = ranges(np.ones_like(n_extra_chunks), n_extra_chunks) * _CHUNK_BYTES
        word_index = np.repeat(long_words, n_extra_chunks)
        chunks = self._chunks(
            self.starts[word_index] + offsets, lengths[word_index] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            mix(chunks - offsets.view(np.uint64) * HASH_MULTIPLIER),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return hashes

    def hashes_by_text(self) -> list[np.ndarray]:
        """Return the word hashes grouped by text."""
        hashes = self.hashes()
        return [hashes[start:stop] for start, stop in pairwise(self.bounds.tolist())]

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        strided_view = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return strided_view[starts] & _CHUNK_MASKS.take(lengths, mode="clip")


def concat_with_padding(texts: Sequence[bytes]) -> bytes:
    """Concatenate texts with a newline after each, padding with spaces so a full chunk can be read at any word."""
    return b"\n".join([*texts, b" " * _CHUNK_BYTES])


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, width):
        hashes = hashes * HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
    return mix(hashes)
