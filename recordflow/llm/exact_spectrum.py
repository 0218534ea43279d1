"""Eigenvalues and eigenvectors of integer symmetric matrices, from the exact characteristic polynomial.

The matrices are scatter matrices: symmetric, without negative eigenvalues. The
polynomial is found modulo many primes and put together afterwards, so the
primes can be dealt out. Its roots are all real, and then the changes of sign in
the coefficients of ``f(x + a)`` count exactly the roots above ``a``. Counts alone
therefore locate each root to any precision, repeated roots included.
"""

from __future__ import annotations

from math import comb, isqrt

import numpy as np

EXTRA_BITS = 128  # binary places to which a root is known
WORK_BITS = 320  # binary places of the elimination behind an eigenvector


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases decide every number below 2**32."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x in (1, n - 1):
            continue
        for _ in range(twos - 1):
            x = x * x % n
            if x == n - 1:
                break
        else:
            return False
    return True


def primes_for(trace: int, size: int) -> list[int]:
    """Primes below 2**31 whose product exceeds twice every coefficient."""
    largest = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    found, product, n = [], 1, (1 << 31) - 1
    while product <= 2 * largest:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo a prime, the constant one first.

    The matrix is brought to Hessenberg form by similarity, column by column.
    """
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for j in range(size - 2):
        below = np.flatnonzero(h[j + 1 :, j])
        if not len(below):
            continue
        pivot = j + 1 + int(below[0])
        h[[j + 1, pivot]] = h[[pivot, j + 1]]
        h[:, [j + 1, pivot]] = h[:, [pivot, j + 1]]
        factor = h[j + 2 :, j] * pow(int(h[j + 1, j]), -1, p) % p
        h[j + 2 :] = (h[j + 2 :] - factor[:, None] * h[j + 1] % p) % p
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2 :] * factor % p).sum(1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    chain = np.zeros(0, np.int64)  # products of the entries below the diagonal, down to the current row
    for k in range(size):
        if k:
            chain = np.append(chain, 1) * h[k, k - 1] % p
        weights = np.append(h[:k, k] * chain % p, h[k, k])
        leading[k + 1] = -(weights[:, None] * leading[: k + 1] % p).sum(0) % p
        leading[k + 1, 1:] = (leading[k + 1, 1:] + leading[k, :-1]) % p
    return leading[size]


def combine(primes: list[int], residues: np.ndarray) -> list[int]:
    """Whole coefficients from their remainders, a row for each prime (Chinese remainders)."""
    product = 1
    for p in primes:
        product *= p
    weights = [product // p * pow(product // p, -1, p) for p in primes]
    found = []
    for column in residues.T.tolist():
        value = sum(w * r for w, r in zip(weights, column, strict=True)) % product
        found.append(value - product if 2 * value > product else value)
    return found


def roots_above(polynomial: list[int], a: int, places: int) -> int:
    """How many roots exceed ``a / 2**places``, for a polynomial with real roots only."""
    degree = len(polynomial) - 1
    c = [v << (places * (degree - k)) for k, v in enumerate(polynomial)]
    for low in range(degree):
        carried = c[degree]
        for k in range(degree - 1, low - 1, -1):
            carried = c[k] = c[k] + a * carried
    signs = [v > 0 for v in c if v]
    return sum(x != y for x, y in zip(signs, signs[1:], strict=False))


def root(polynomial: list[int], rank: int) -> tuple[int, int, int]:
    """The root of a rank (1: largest), with EXTRA_BITS binary places.

    Also returns how many roots agree with it to that precision, and how many of
    those have a smaller rank. The root must be positive.
    """
    low, high = 0, (-polynomial[-2] + 1) << EXTRA_BITS  # the roots' sum bounds each of them
    while high - low > 1:
        middle = (low + high) // 2
        if roots_above(polynomial, middle, EXTRA_BITS) >= rank:
            low = middle
        else:
            high = middle
    above = roots_above(polynomial, high, EXTRA_BITS)
    return high, roots_above(polynomial, low, EXTRA_BITS) - above, rank - 1 - above


def _eliminate(a: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Upper triangle of a fixed-point matrix, and the steps that lead to it."""
    steps = []
    for j in range(len(a)):
        pivot = j + int(np.argmax(np.abs(a[j:, j])))
        a[[j, pivot]] = a[[pivot, j]]
        if a[j, j] == 0:
            a[j, j] = 1  # singular as far as the precision goes: any small pivot will do
        factor = (a[j + 1 :, j] << WORK_BITS) // a[j, j]
        if len(factor):
            a[j + 1 :, j:] -= (factor[:, None] * a[j, j:]) >> WORK_BITS
        steps.append((pivot, factor))
    return a, steps


def null_vector(matrix: np.ndarray, value: int, alike: int, index: int) -> np.ndarray:
    """Unit eigenvector for a root found by ``root``, to double precision.

    Inverse iteration on ``matrix - value``. Where ``alike`` roots agree, their
    vectors are the same orthonormal basis in every call, and ``index`` picks one.
    """
    size = len(matrix)
    shifted = matrix.astype(object) << EXTRA_BITS
    shifted[np.diag_indices(size)] -= value
    upper, steps = _eliminate(shifted << (WORK_BITS - EXTRA_BITS))
    start = np.random.default_rng(0).integers(1, 1 << 30, (alike, size))
    basis = []
    for vector in start.astype(object) << WORK_BITS:
        for _ in range(3):
            for j, (pivot, factor) in enumerate(steps):
                vector[[j, pivot]] = vector[[pivot, j]]
                vector[j + 1 :] -= (factor * vector[j]) >> WORK_BITS
            for j in range(size - 1, -1, -1):
                vector[j] = ((vector[j] - ((upper[j, j + 1 :] * vector[j + 1 :]).sum() >> WORK_BITS)) << WORK_BITS) // upper[j, j]
            for other in basis:
                vector = vector - ((other * ((vector * other).sum() >> WORK_BITS)) >> WORK_BITS)
            vector = (vector << WORK_BITS) // max(isqrt(int((vector * vector).sum())), 1)
        basis.append(vector)
    unit = np.array([v / (1 << WORK_BITS) for v in basis[index]])
    return unit if unit[np.argmax(np.abs(unit))] > 0 else -unit
