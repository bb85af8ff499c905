"""Exact integer matrix multiplication using Strassen's algorithm (Strassen 1969)."""

from __future__ import annotations

import numpy as np

LEAF_SIDE = 16
MAX_LANES = 4


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the four quadrants in row-major order, zero-padding odd dimensions first."""
    height, width = matrix.shape
    if height % 2 or width % 2:
        matrix = np.pad(matrix, ((0, height % 2), (0, width % 2)))
    rows, columns = (dim // 2 for dim in matrix.shape)
    return (
        matrix[:rows, :columns],
        matrix[:rows, columns:],
        matrix[rows:, :columns],
        matrix[rows:, columns:],
    )


def strassen_product(
    a: np.ndarray, b: np.ndarray, leaf_side: int = LEAF_SIDE
) -> np.ndarray:
    """Compute int64 ``a @ b`` from seven half-size products, recursing until a dimension is at most ``leaf_side``.

    Intermediate sums may overflow. The identities hold modulo 2**64, so every entry that fits in int64 is exact.
    """
    if min(*a.shape, b.shape[1]) <= leaf_side:
        return a @ b
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(a), _split_quadrants(
        b
    )
    m1 = strassen_product(a11 + a22, b11 + b22, leaf_side)
    m2 = strassen_product(a21 + a22, b11, leaf_side)
    m3 = strassen_product(a11, b12 - b22, leaf_side)
    m4 = strassen_product(a22, b21 - b11, leaf_side)
    m5 = strassen_product(a11 + a12, b22, leaf_side)
    m6 = strassen_product(a21 - a11, b11 + b12, leaf_side)
    m7 = strassen_product(a12 - a22, b21 + b22, leaf_side)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[
        : len(a), : b.shape[1]
    ]


def packed_product(
    a: np.ndarray, b: np.ndarray, bound: int, leaf_side: int = LEAF_SIDE
) -> np.ndarray:
    """Compute ``a @ b`` faster using bit packing. No entry of the result may exceed ``bound`` in absolute value.

    The recursion is linear in ``b``, so several columns can be packed into *lanes* of one int64, each wide enough for
    ``bound``, and multiplied together. Results are unpacked from the same lanes. Carries between lanes cancel out.
    """
    lanes = min(64 // (bound.bit_length() + 1), MAX_LANES)
    if lanes < 2:
        return strassen_product(a, b, leaf_side)
    lane_bits = 64 // lanes
    width = -(-b.shape[1] // lanes)
    shifts = np.arange(lanes)[:, None] * lane_bits
    bias = 1 << lane_bits - 1
    shifted_b = (
        np.pad(b, ((0, 0), (0, lanes * width - b.shape[1]))).reshape(
            len(b), lanes, width
        )
        << shifts
    )
    # Bias each lane by half its range so that negative results do not borrow from the next lane.
    packed = (
        strassen_product(a, shifted_b.sum(axis=1), leaf_side) + (bias << shifts).sum()
    )
    product = packed[:, None, :] >> shifts
    product &= 2 * bias - 1
    product -= bias
    return product.reshape(len(a), lanes * width)[:, : b.shape[1]]
