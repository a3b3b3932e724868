"""Keyed permutation of an arbitrary integer range, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). This is not a certified
cipher, and small domains offer little protection against chosen-plaintext attacks.
"""

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class FeistelCipher:
    """An independent permutation (or its inverse) for each ``key``, ``tweak`` and domain size."""

    def __init__(self, key: bytes, tweak: str, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._secret = (
            hashlib.sha256(key).digest() + hashlib.sha256(tweak.encode()).digest()
        )
        self._inverse = inverse

    def permute(self, value: int, size: int) -> int:
        """Map ``value`` to its permuted value in ``range(size)``."""
        if not 0 <= value < size:
            raise ValueError("the value is outside the range")
        modulus = math.isqrt(size - 1) + 1
        n_bytes = modulus.bit_length() // 8 + 9
        seed = self._secret + size.to_bytes(2 * n_bytes)

        def round_function(round_index: int, half: int) -> int:
            stream = hashlib.shake_256(
                seed + bytes([round_index]) + half.to_bytes(n_bytes)
            )
            return int.from_bytes(stream.digest(n_bytes))

        while True:
            left, right = divmod(value, modulus)
            if self._inverse:
                for round_index in reversed(range(_ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value

    def permute_fields(self, values: Sequence, domains: Sequence[Sequence]) -> list:
        """Map ``values`` to its permuted tuple in the Cartesian product of ``domains``."""
        rank = 0
        for value, domain in zip(values, domains):
            rank = rank * len(domain) + domain.index(value)
        rank = self.permute(rank, math.prod(map(len, domains)))
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]
