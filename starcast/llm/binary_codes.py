"""Binary codes for unit vectors using iterative quantization (ITQ), split for multi-index hashing.

The rotation follows Gong and Lazebnik, "Iterative quantization", 2011: it aligns the centered data
as closely as possible with the vertices of a hypercube, which balances the bits. Each substring of
a code is the key for one hash table, as in Norouzi, Punjani and Fleet, "Fast search in Hamming
space with multi-index hashing", 2012. A rotation yields one bit per dimension, so longer codes
need multiple rotations.
"""

from dataclasses import dataclass

import numpy as np

MAX_TABLES = 64

_ITERATIONS = 15


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes with ``bits`` bits per substring.

    Codes of similar vectors are within Hamming distance ``radius``.
    """

    mean: np.ndarray
    projection: np.ndarray
    bits: int
    radius: int = 0

    @property
    def tables(self) -> int:
        """The number of hash tables, one per code substring."""
        return self.projection.shape[1] // self.bits

    @property
    def substring_type(self) -> np.dtype:
        """The smallest unsigned dtype that can hold a substring."""
        return np.min_scalar_type((1 << self.bits) - 1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of substrings."""
        signs = ((vectors - self.mean) @ self.projection > 0).reshape(
            len(vectors), self.tables, -1
        )
        substrings = np.zeros(signs.shape[:2], self.substring_type)
        for bit in range(self.bits):
            substrings |= signs[:, :, bit].astype(self.substring_type) << bit
        return substrings


def learn_quantiser(
    sample: np.ndarray, cosine: float, target_recall: float, bits: int, seed: int
) -> Quantiser:
    """Fit a quantizer with the fewest tables that reach ``target_recall`` at similarity ``cosine``.

    Recall is estimated by pairing sampled vectors with synthetic neighbors at exactly that cosine
    similarity. If no table count reaches the target, the substring length is reduced from ``bits``.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centered = sample - mean
    axes = np.linalg.eigh(centered.T @ centered)[1][:, ::-1][:, : MAX_TABLES * bits]
    reduced = (centered @ axes).astype(np.float32)
    num_rotations = -(-MAX_TABLES * bits // axes.shape[1])
    projection = np.hstack(
        [axes @ learn_rotation(reduced, rng) for _ in range(num_rotations)]
    )

    queries = rng.choice(sample, 2048)
    neighbors = _sample_at_cosine(
        queries, rng.choice(centered, len(queries)), cosine, rng
    )
    for num_bits in range(bits, 0, -1):
        candidate = Quantiser(mean, projection[:, : MAX_TABLES * num_bits], num_bits)
        diff_bits = candidate.codes(queries) ^ candidate.codes(neighbors)
        cumulative_recall = np.logical_or.accumulate(diff_bits == 0, axis=1).mean(
            axis=0
        )
        if cumulative_recall[-1] >= target_recall:
            num_tables = int(np.argmax(cumulative_recall >= target_recall)) + 1
            distances = np.bitwise_count(diff_bits[:, :num_tables]).sum(axis=1)
            radius = int(distances.max() + 2 * distances.std())
            return Quantiser(
                mean, projection[:, : num_tables * num_bits], num_bits, radius
            )
    # The sample is effectively a single point at this threshold, so fall back to one bucket.
    return Quantiser(mean, np.zeros((len(mean), 1)), 1)


def learn_rotation(centered: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation from a random start, alternating binarization and Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(centered.shape[1],) * 2))[0].astype(
        centered.dtype
    )
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(centered.T @ np.copysign(1, centered @ rotation))
        rotation = u @ vt
    return rotation


def _sample_at_cosine(
    vectors: np.ndarray, directions: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = directions + rng.normal(scale=1e-3, size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
