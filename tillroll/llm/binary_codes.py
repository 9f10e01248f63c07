"""Binary quantisation of randomly rotated unit vectors to estimate cosine similarity (RaBitQ; Gao and Long, 2024).

Let ``s`` be the unit vector with the signs of ``x``, stored as one bit per dimension. Then ``<s, y> / <s, x>`` is an
unbiased estimator of ``<x, y>`` over random rotations, with a variance derived from the stored correction factor
``<s, x>``. The other vector ``y`` is quantised to four bits per dimension with stochastic rounding, which keeps the
estimate unbiased.
"""

import numpy as np

from tillroll.llm.arrays import splitmix64

_MAX_QUANTISATION_LEVEL = 15


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random orthogonal matrix whose size is ``dimensions`` rounded up to a multiple of 64."""
    size = 64 * max(1, -(-dimensions // 64))
    orthogonal, triangular = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(size, size))
    )
    return orthogonal * np.sign(np.diag(triangular))


def get_code_dtype(dimensions: int) -> np.dtype:
    """Return the structured dtype of a code: sign bits, correction factor, and quantised vector with its scale."""
    signs = ("signs", np.uint8, dimensions // 8)
    levels = ("levels", np.uint8, dimensions // 2)
    return np.dtype(
        [signs, ("factor", "<f4"), levels, ("lowest", "<f4"), ("step", "<f4")]
    )


def encode(rotated: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Quantise rotated unit vectors. ``ids`` seed the stochastic rounding, so codes are deterministic across tasks."""
    dimensions = rotated.shape[1]
    row_min = rotated.min(axis=1, keepdims=True)
    step = (
        np.maximum(rotated.max(axis=1, keepdims=True) - row_min, 1e-9)
        / _MAX_QUANTISATION_LEVEL
    )
    rounding_noise = (
        splitmix64(splitmix64(ids)[:, None] + np.arange(dimensions, dtype=np.uint64))
        >> 11
    ) / 2**53
    levels = np.minimum(
        (rotated - row_min) / step + rounding_noise, _MAX_QUANTISATION_LEVEL
    ).astype(np.uint8)

    codes = np.empty(len(rotated), get_code_dtype(dimensions))
    codes["signs"], codes["factor"] = (
        np.packbits(rotated > 0, axis=1),
        np.abs(rotated).sum(axis=1) / dimensions**0.5,
    )
    codes["levels"], codes["lowest"], codes["step"] = (
        levels[:, ::2] << 4 | levels[:, 1::2],
        row_min[:, 0],
        step[:, 0],
    )
    return codes


def estimate_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an unbiased cosine similarity estimate for each pair of left and right codes."""
    signs = np.unpackbits(left["signs"], axis=1).astype(np.float32) * 2 - 1
    levels = np.stack([right["levels"] >> 4, right["levels"] & 15], axis=2).reshape(
        len(right), signs.shape[1]
    )
    dequantised = right["lowest"][:, None] + right["step"][:, None] * levels
    return (signs / (left["factor"][:, None] * signs.shape[1] ** 0.5)) @ dequantised.T


def may_reach_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float, num_std: float
) -> np.ndarray:
    """Return a mask of pairs whose estimated cosine is at least ``threshold`` minus ``num_std`` standard deviations."""
    dimensions = 8 * left["signs"].shape[1]
    squared_factor = left["factor"][:, None] ** 2
    sign_variance = (
        np.maximum(1 - squared_factor, 0) * (1 - threshold**2) / (dimensions - 1)
    )
    rounding_variance = right["step"] ** 2 / 4
    return (
        estimate_cosines(left, right)
        + num_std * np.sqrt((sign_variance + rounding_variance) / squared_factor)
        >= threshold
    )
