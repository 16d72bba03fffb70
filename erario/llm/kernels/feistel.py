"""Keyed permutations of integer ranges of any size, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import hashlib
import hmac
from collections.abc import Sequence
from math import isqrt, prod

_ROUNDS = 10


class Permutation:
    """A pseudorandom permutation of ``range(size)``, independent for each key and tweak."""

    def __init__(self, key: bytes, tweak: str, size: int) -> None:
        self._size, self._half = size, isqrt(size - 1) + 1
        self._keyed = hashlib.shake_256(
            hmac.digest(key, f"{size}:{tweak}".encode(), "sha256")
        )
        # Use 16 bytes more than a half-block needs so that modulo bias is negligible.
        self._draw_bytes = self._half.bit_length() // 8 + 17

    def encrypt(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._half)
            for round_idx in range(_ROUNDS):
                left, right = right, (left + self._draw(round_idx, right)) % self._half
            if (value := left * self._half + right) < self._size:
                return value

    def decrypt(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._half)
            for round_idx in reversed(range(_ROUNDS)):
                left, right = (right - self._draw(round_idx, left)) % self._half, left
            if (value := left * self._half + right) < self._size:
                return value

    def _draw(self, round_idx: int, half_block: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(b"%d:%d" % (round_idx, half_block))
        return int.from_bytes(hasher.digest(self._draw_bytes))


class FormatPreservingCipher:
    """Maps a value to its successor in a keyed cycle over all values of its format, so there are no fixed points.

    Set ``direction`` to -1 to decrypt by mapping to the predecessor.
    """

    def __init__(self, key: bytes, direction: int = 1) -> None:
        self._key, self._direction = key, direction

    def number(self, tweak: str, value: int, domain: range) -> int:
        """Map ``value`` to another integer in ``domain``."""
        return self.fields(tweak, [value], [domain])[0]

    def fields(self, tweak: str, values: Sequence, domains: Sequence[Sequence]) -> list:
        """Map ``values`` to another combination from ``domains``, permuting all fields as one mixed-radix integer."""
        rank, size = 0, prod(map(len, domains))
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        permutation = Permutation(self._key, tweak, size)
        rank = permutation.encrypt((permutation.decrypt(rank) + self._direction) % size)
        replacements = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            replacements.append(domain[index])
        return replacements[::-1]
