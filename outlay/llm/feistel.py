"""A keyed permutation over an integer range of arbitrary size.

A Feistel network permutes a nearly square grid that covers the range. Cycle walking reapplies it
until the result is in range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

import hmac
from dataclasses import dataclass, field
from math import isqrt

ROUNDS = 12
MIN_KEY_BYTES = 16


@dataclass(frozen=True)
class FeistelCipher:
    """A cipher with one permutation per domain size and tweak. Set ``inverse`` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if len(self.key) < MIN_KEY_BYTES:
            raise ValueError(f"A key needs at least {MIN_KEY_BYTES} bytes")

    def derange(self, value: int, domain_size: int, tweak: str) -> int:
        """Return the next value in a keyed cyclic ordering of ``range(domain_size)``.

        No value maps to itself, provided the domain has more than one value.
        """
        position = self._permute(value, domain_size, tweak, backwards=False) + (
            -1 if self.inverse else 1
        )
        return self._permute(position % domain_size, domain_size, tweak, backwards=True)

    def _permute(
        self, value: int, domain_size: int, tweak: str, backwards: bool
    ) -> int:
        num_rows = isqrt(domain_size - 1) + 1
        moduli = num_rows, -(-domain_size // num_rows)
        while True:
            halves = list(divmod(value, moduli[1]))
            for round_index in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
                target_half = round_index % 2
                message = f"{tweak}|{domain_size}|{round_index}|{halves[1 - target_half]}".encode()
                round_output = int.from_bytes(hmac.digest(self.key, message, "sha512"))
                halves[target_half] += -round_output if backwards else round_output
                halves[target_half] %= moduli[target_half]
            value = halves[0] * moduli[1] + halves[1]
            if value < domain_size:
                return value
