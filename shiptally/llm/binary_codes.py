"""Binary quantization of vectors for estimating inner products with error bounds.

The method is RaBitQ (Gao and Long, SIGMOD 2024). A unit vector is randomly rotated and only its
signs are kept, along with a correction factor: the cosine between the vector and its signs. The
signs divided by that factor equal the vector in expectation over rotations. Each vector is encoded
under two independent rotations, so the product of one vector's first code and another's second is
an unbiased estimate of their inner product that needs neither original vector.

Embeddings often share a dominant direction, which would make their codes nearly identical. Each
vector's *residual* from a centre is therefore encoded instead, with its norm as a third factor.
"""

from itertools import product
from typing import NamedTuple

import numpy as np

MIN_CODE_BITS = 256
NUM_CANDIDATE_BITS = 64


class Quantizer:
    """RaBitQ quantizer for one dimensionality. Its two rotations are deterministic given a seed."""

    def __init__(self, dimensions: int, seed: int):
        # Zero-pad low-dimensional vectors before rotating, since more bits tighten the bounds.
        self.bits = max(MIN_CODE_BITS, -(-dimensions // 8) * 8)
        gaussian = np.random.default_rng([seed, dimensions]).normal(
            size=(2, self.bits, dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        self._rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode unit vectors as signs (vectors x 2 x bits) and correction factors (vectors x 2)."""
        rotated = np.stack(
            [unit_vectors @ rotation.T for rotation in self._rotations], axis=1
        )
        return rotated > 0, np.abs(rotated).sum(axis=2) / np.sqrt(self.bits)

    def planes(self) -> np.ndarray:
        """Return the unit normal of the hyperplane for each bit common to all code lengths."""
        normals = np.vstack(self._rotations)[: 2 * MIN_CODE_BITS]
        return normals / np.linalg.norm(normals, axis=1, keepdims=True)

    def estimate(
        self,
        signs: np.ndarray,
        factors: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the pairwise inner products of the vectors indexed by `left` and `right`.
        Also return a bound on each estimate's standard deviation; the error is sub-Gaussian.
        """

        def decode(rows: np.ndarray, rotation_idx: int) -> np.ndarray:
            scale = np.sqrt(self.bits) * factors[rows, rotation_idx, None]
            return (
                (2.0 * signs[rows, rotation_idx] - 1)
                @ self._rotations[rotation_idx]
                / scale
            )

        pair_factors = np.outer(factors[left, 0], factors[right, 1])
        std_bound = np.sqrt(
            np.maximum(1 / (pair_factors * pair_factors) - 1, 0) / (self.bits - 1)
        )
        return decode(left, 0) @ decode(right, 1).T, std_bound


class VectorDistribution(NamedTuple):
    """Summary statistics of a set of unit vectors, used to tune LSH.

    `mean` is the norm of the mean vector; `closest` is the highest cosine with it to plan for.
    """

    vectors: int
    dimensions: int
    mean: float
    closest: float

    def near_differs(self, shift: float, threshold: float) -> float:
        """Return the bit mismatch probability for a pair at the similarity threshold.

        `shift` is the centre's distance from the origin along the mean direction.
        """
        min_sq_norm = np.clip(1 - 2 * shift * self.closest + shift**2, 1e-9, 1)
        prob = np.arccos(max(-1, 1 - (1 - threshold) / min_sq_norm)) / np.pi
        # Add a margin, since the fraction of mismatched bits varies from pair to pair.
        return min(0.99, prob + 2 * np.sqrt(prob * (1 - prob) / (2 * MIN_CODE_BITS)))

    def random_differs(self, shift: float) -> float:
        """Return the bit mismatch probability for a random pair of vectors."""
        mean_sq_norm = max(1 - 2 * shift * self.mean + shift**2, 1e-9)
        return np.arccos(min(1, (self.mean - shift) ** 2 / mean_sq_norm)) / np.pi


class LshBands:
    """Bit-sampling LSH. Vectors are compared only if they match on every bit of some band.

    Wider bands give smaller buckets, but more bands are then needed to keep the false negative
    rate for a pair exactly at the threshold within `miss_rate`. The band width and the centre's
    `shift` minimize the number of comparisons, costing each bucket as at least `bucket_size` vectors.
    """

    def __init__(
        self,
        distribution: VectorDistribution,
        threshold: float,
        bucket_size: int,
        miss_rate: float,
        seed: int,
    ):
        def required_bands(shift: float, width: int) -> float:
            collision_prob = (1 - distribution.near_differs(shift, threshold)) ** width
            return np.ceil(np.log(miss_rate) / np.log1p(-collision_prob))

        def estimate_cost(shift: float, width: int) -> float:
            expected_bucket_size = (
                distribution.vectors * (1 - distribution.random_differs(shift)) ** width
            )
            return required_bands(shift, width) * max(bucket_size, expected_bucket_size)

        param_grid = product(np.linspace(0, distribution.mean, 21), range(1, 63))
        self.shift, width = min(param_grid, key=lambda params: estimate_cost(*params))
        self.count = int(required_bands(self.shift, width))
        rng = np.random.default_rng(seed)
        planes = Quantizer(distribution.dimensions, seed).planes()
        sq_cosines = (planes @ planes.T) ** 2
        self._positions = np.stack(
            [_select_orthogonal_bits(sq_cosines, width, rng) for _ in range(self.count)]
        )

    def buckets(self, signs: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each band (vectors x bands)."""
        sampled_bits = signs.reshape(len(signs), -1)[:, self._positions]
        return sampled_bits @ (1 << np.arange(sampled_bits.shape[2]))


def _select_orthogonal_bits(
    sq_cosines: np.ndarray, width: int, rng: np.random.Generator
) -> list[int]:
    """Sample bits with nearly orthogonal hyperplanes, which keeps bucket sizes balanced."""
    selected = []
    for _ in range(width):
        candidates = rng.choice(
            np.delete(np.arange(len(sq_cosines)), selected), NUM_CANDIDATE_BITS
        )
        selected.append(
            candidates[sq_cosines[candidates][:, selected].sum(axis=1).argmin()]
        )
    return selected
