"""Exact integer matrix products from small float32 products, one for each of several primes.

Whole numbers are taken modulo a few small primes, as remainders between minus and plus half
the prime. Products of such remainders add up exactly in float32 while their sum stays below
2^22, so a plain float32 product gives each score modulo each prime. The Chinese remainder
theorem puts the score together again, digit by digit in a mixed-radix system, sign included.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Remainders of primes below this fit a signed byte.
LARGEST = 256
#: Sums up to here are exact in float32, and so is the rounding that takes their remainder.
EXACT = 1 << 22


@lru_cache(maxsize=None)
def primes_for(bound: int) -> tuple[int, ...]:
    """The largest odd primes below 256 whose product exceeds ``2 * bound``, in descending order."""
    odd = [p for p in range(LARGEST - 1, 2, -2) if all(p % q for q in range(3, 16, 2) if q < p)]
    product, taken = 1, []
    for p in odd:
        if product > 2 * bound:
            break
        product *= p
        taken.append(p)
    return tuple(taken)


def remainder(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders of whole float32 numbers below 2^22 in size, from -(prime-1)/2 to (prime-1)/2."""
    return x - np.float32(prime) * np.rint(x / np.float32(prime))


def components(whole: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """A matrix of whole numbers as one float32 matrix of remainders for each prime."""
    found = []
    for p in primes:
        left = whole % p
        found.append(np.where(left > p // 2, left - p, left).astype(np.float32))
    return found


def product(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """``a @ b.T`` as exact 64-bit numbers, both given as their :func:`components`.

    The result is right where it is at most half the primes' product in size and fits 64 bits.
    """
    total, weight, digits = 0, 1, []
    for k, p in enumerate(primes):
        step = max(1, EXACT // (p // 2) ** 2 - 1)
        rest = np.zeros((len(a[k]), len(b[k])), np.float32)
        for at in range(0, a[k].shape[1], step):
            rest = remainder(rest + a[k][:, at:at + step] @ b[k][:, at:at + step].T, p)
        for q, digit in zip(primes, digits):
            rest = remainder((rest - digit) * np.float32(pow(q, -1, p)), p)
        digits.append(rest)
        # Weights beyond 64 bits wrap around, and so does the sum: its true value fits.
        total = total + rest.astype(np.int64) * np.int64((weight + (1 << 63)) % (1 << 64) - (1 << 63))
        weight *= p
    return total if digits else np.zeros((len(a), len(b)), np.int64)
