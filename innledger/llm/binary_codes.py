"""Binary quantisation with an unbiased cosine estimator and error bound (RaBitQ; Gao and Long, 2024).

Each unit vector is randomly rotated and encoded as one sign bit per dimension. The code's inner product
with a query vector, divided by a stored correction factor (its inner product with the original vector),
is an unbiased estimate of cosine similarity. Four bits per dimension are enough for the query vector,
and stochastic rounding keeps the estimate unbiased.
"""

from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
_LEVELS = 15


class Codes(NamedTuple):
    """Quantised vectors, one per row.

    Holds the packed ``signs``, the correction ``factor`` and the packed 4-bit ``levels``, which
    dequantise to ``low + step * level``.
    """

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    low: np.ndarray
    step: np.ndarray

    def take(self, indices: np.ndarray) -> "Codes":
        return Codes(*(values[indices] for values in self))


class Quantiser:
    """Quantises unit vectors of a fixed dimension. Tasks using the same seed build identical quantisers."""

    def __init__(self, dimension: int, seed: int):
        rng = np.random.default_rng([seed, dimension])
        num_bits = -(-dimension // _WORD_BITS) * _WORD_BITS
        q, r = np.linalg.qr(rng.standard_normal((num_bits, dimension)))
        self._rotation = (q * np.sign(np.diag(r))).T
        self._dither = rng.random(num_bits)

    def encode(self, unit_vectors: np.ndarray) -> Codes:
        rotated = unit_vectors @ self._rotation
        low = rotated.min(axis=1)
        step = (rotated.max(axis=1) - low) / _LEVELS
        levels = np.minimum(
            (rotated - low[:, None]) / step[:, None] + self._dither, _LEVELS
        ).astype(np.uint8)
        factor = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        factor, low, step = (
            values.astype(np.float32) for values in (factor, low, step)
        )
        return Codes(
            np.packbits(rotated > 0, axis=1),
            factor,
            levels[:, ::2] << 4 | levels[:, 1::2],
            low,
            step,
        )


def estimate_cosines(left: Codes, right: Codes) -> np.ndarray:
    """Estimate the cosine similarity matrix between ``left`` (rows) and ``right`` (columns)."""
    signs = np.unpackbits(left.signs, axis=1).astype(np.float32) * 2 - 1
    levels = np.stack([right.levels >> 4, right.levels & 15], axis=2).reshape(
        -1, signs.shape[1]
    )
    # The matrix product contains only small integers, so every task computes an identical estimate for a pair.
    products = (
        signs @ levels.T.astype(np.float32) * right.step
        + signs.sum(axis=1)[:, None] * right.low
    )
    return products / (left.factor[:, None] * np.float32(np.sqrt(signs.shape[1])))


def may_reach(
    left: Codes, right: Codes, threshold: float, z_score: float
) -> np.ndarray:
    """Return a mask of the pairs whose upper confidence bound on cosine similarity is at least ``threshold``.

    The bound is the estimate plus ``z_score`` standard errors, computed for a pair exactly at the threshold.
    """
    num_bits = 8 * left.signs.shape[1]
    sign_variance = (1 - left.factor**2) * np.float32(
        (1 - threshold**2) / (num_bits - 1)
    )
    std_error = (
        np.sqrt(np.maximum(sign_variance, 0)[:, None] + right.step**2 / 4)
        / left.factor[:, None]
    )
    return estimate_cosines(left, right) + np.float32(z_score) * std_error >= threshold
