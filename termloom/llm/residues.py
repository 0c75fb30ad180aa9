"""Exact integer matrix multiplication using float32 arithmetic in a residue number system.

Entries reduced modulo a small prime are small enough to multiply and add in float32 without
rounding. One matrix product per prime gives the residues of the exact result. The Chinese remainder
theorem reconstructs the signed result if the product of the primes exceeds twice its magnitude.
"""

from __future__ import annotations

import math

import numpy as np

#: The largest primes below 256, enough to represent a 64-bit product.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

# A sum of this many products of residues up to 125 stays below 2**24, so it is exact in float32.
_PANEL_WIDTH = 1024


def select_primes(left: np.ndarray, right: np.ndarray) -> tuple[int, ...]:
    """Return the fewest primes that cover the Cauchy-Schwarz bound on the rows' inner products."""
    bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    )
    if bound >= 2.0**63:
        raise OverflowError("the inner products may not fit 64 bits")
    valid_counts = (
        n for n in range(1, len(PRIMES) + 1) if math.prod(PRIMES[:n]) > 2.01 * bound + 4
    )
    return PRIMES[: next(valid_counts)]


def to_residues(matrix: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Return the zero-centered residues of ``matrix`` as one float32 matrix per prime."""
    return np.stack(
        [((matrix + p // 2) % p - p // 2).astype(np.float32) for p in primes]
    )


def _centered_mod(values: np.ndarray, prime: int) -> np.ndarray:
    return values - prime * np.rint(values / prime)


def inner_products(
    left: np.ndarray, right: np.ndarray, primes: tuple[int, ...]
) -> np.ndarray:
    """Compute exact pairwise row inner products from the residues ``left`` and ``right``."""
    digits = []
    for prime, left_mod, right_mod in zip(primes, left, right):
        residue = np.zeros((len(left_mod), len(right_mod)), np.float32)
        for start in range(0, left_mod.shape[1], _PANEL_WIDTH):
            panel = slice(start, start + _PANEL_WIDTH)
            residue = _centered_mod(
                residue + left_mod[:, panel] @ right_mod[:, panel].T, prime
            )
        # Garner's algorithm: each residue yields one signed mixed-radix digit.
        for prev_prime, digit in zip(primes, digits):
            residue = _centered_mod(
                (residue - digit) * pow(prev_prime, -1, prime), prime
            )
        digits.append(residue)

    products = digits.pop().astype(np.int64)
    for prime, digit in reversed(list(zip(primes, digits))):
        products *= prime
        products += digit.astype(np.int8)
    return products
