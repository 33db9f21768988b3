"""One-bit vector quantization with a random rotation, and the inner-product bounds it provides.

Each vector is multiplied by a fixed random rotation and encoded as the signs of its coordinates
(Gao and Long, 2024). Its alignment, the length of its projection onto that code, is stored with it.
The residuals of the vector and of a query are both orthogonal to the code, so by the Cauchy-Schwarz
inequality they contribute at most the product of their norms to the inner product.
"""

import math

import numpy as np

QUERY_BITS = 6
# Conservative allowance for floating-point error in a bound, relative to the two vectors' norms.
_ROUNDING_MARGIN = 1e-6


def random_rotation(n_dimensions: int) -> np.ndarray:
    gaussian = np.random.default_rng(0).normal(size=(n_dimensions, n_dimensions))
    return np.linalg.qr(gaussian).Q


def code_type(n_dimensions: int) -> np.dtype:
    """Return the code dtype: `signs` packed into 64-bit words, `alignment` and `residual` norm."""
    n_words = math.ceil(n_dimensions / 64)
    return np.dtype(
        [("signs", "<u8", (n_words,)), ("alignment", "<f8"), ("residual", "<f8")]
    )


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Quantize each row of `vectors` to one bit per dimension."""
    n_dimensions = vectors.shape[1]
    rotated = vectors @ rotation
    magnitudes = np.abs(rotated)
    codes = np.empty(len(vectors), code_type(n_dimensions))
    codes["signs"] = _pack_bits(rotated > 0)
    codes["alignment"] = magnitudes.sum(axis=1) / math.sqrt(n_dimensions)
    codes["residual"] = magnitudes.std(axis=1) * math.sqrt(n_dimensions)
    return codes


def score_intervals(
    codes: np.ndarray, query: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product of `query` with each encoded vector."""
    sqrt_dim = math.sqrt(len(query))
    rotated = query @ rotation
    query_norm = np.linalg.norm(rotated)
    min_value = rotated.min()
    step = np.ptp(rotated) / (2**QUERY_BITS - 1) or 1.0
    levels = np.rint((rotated - min_value) / step).astype(np.int64)
    quantized = min_value + step * levels
    quantization_error = np.abs(rotated - quantized).sum() / sqrt_dim

    # Sum the quantized query over each code's positive coordinates, one bit plane at a time.
    signs = np.ascontiguousarray(codes["signs"])
    positive_sum = min_value * np.bitwise_count(signs).sum(axis=1)
    for bit, plane in enumerate(
        _pack_bits(levels >> np.arange(QUERY_BITS)[:, None] & 1)
    ):
        positive_sum += step * 2**bit * np.bitwise_count(signs & plane).sum(axis=1)
    projection = (2 * positive_sum - quantized.sum()) / sqrt_dim

    alignment = codes["alignment"]
    residual = codes["residual"]
    min_projection = np.maximum(np.abs(projection) - quantization_error, 0)
    max_query_residual = np.sqrt(np.maximum(query_norm**2 - min_projection**2, 0))
    error_bound = alignment * quantization_error + residual * max_query_residual
    error_bound += _ROUNDING_MARGIN * query_norm * (alignment + residual)
    return alignment * projection - error_bound, alignment * projection + error_bound


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(
        "<u8"
    )
