"""Keyed permutations over integer ranges of arbitrary size (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib

_ROUNDS = 10


class FeistelPermutation:
    """A balanced Feistel network over ``range(size)``, determined by the key, tweak and size.

    The block width is the smallest even number of bits that covers the range. Out-of-range results
    are re-encrypted until they fall within it (cycle walking).
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._keyed = hashlib.shake_256(hashlib.sha256(key).digest())
        self._keyed.update(f"{tweak}:{size:x}:".encode())

    def encrypt(self, value: int) -> int:
        return self._walk(value, range(_ROUNDS))

    def decrypt(self, value: int) -> int:
        return self._walk(value, range(_ROUNDS)[::-1])

    def rotate(self, value: int, steps: int) -> int:
        """Advance ``value`` by ``steps`` positions in the keyed cyclic order.

        Unlike ``encrypt``, a single step has no fixed points.
        """
        return self.decrypt((self.encrypt(value) + steps) % self._size)

    def _walk(self, value: int, rounds: range) -> int:
        half_bytes = (self._half_bits + 7) // 8
        mask = (1 << self._half_bits) - 1
        while True:
            left = value >> self._half_bits
            right = value & mask
            for round_index in rounds:
                hasher = self._keyed.copy()
                hasher.update(bytes([round_index]) + right.to_bytes(half_bytes))
                left, right = right, left ^ (
                    int.from_bytes(hasher.digest(half_bytes)) & mask
                )
            value = (right << self._half_bits) | left
            if value < self._size:
                return value
