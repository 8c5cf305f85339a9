"""Exact inner products of integer vectors using Strassen's algorithm (1969): seven half-size products instead of eight.

The extra additions and subtractions lose precision in floating point, but not with integers. Even if an intermediate
value overflows, the arithmetic is correct modulo 2**64, so every result that fits in 64 bits is exact.
"""

import numpy as np

# Minimum dimension after a split. Below this, the extra additions cost more than the multiplication they save.
LEAF_SIZE = 32


def zero_pad(matrix: np.ndarray, height: int, width: int) -> np.ndarray:
    if matrix.shape == (height, width):
        return matrix
    padded = np.zeros((height, width), np.int64)
    padded[: len(matrix), : matrix.shape[1]] = matrix
    return padded


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the upper-left, upper-right, lower-left and lower-right quadrants, zero-padding odd dimensions."""
    height, width = ((dim + 1) // 2 for dim in matrix.shape)
    padded = zero_pad(matrix, 2 * height, 2 * width)
    return (
        padded[:height, :width],
        padded[:height, width:],
        padded[height:, :width],
        padded[height:, width:],
    )


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute `left @ right.T` for two int64 matrices with the same number of columns."""
    if min(*left.shape, len(right)) < 2 * leaf_size:
        return np.einsum("ik,jk->ij", left, right)
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b21, b12, b22 = _split_quadrants(right)
    m1 = inner_products(a11 + a22, b11 + b22, leaf_size)
    m2 = inner_products(a21 + a22, b11, leaf_size)
    m3 = inner_products(a11, b12 - b22, leaf_size)
    m4 = inner_products(a22, b21 - b11, leaf_size)
    m5 = inner_products(a11 + a12, b22, leaf_size)
    m6 = inner_products(a21 - a11, b11 + b12, leaf_size)
    m7 = inner_products(a12 - a22, b21 + b22, leaf_size)
    product = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return product[: len(left), : len(right)]
