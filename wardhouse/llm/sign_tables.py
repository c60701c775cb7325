"""Random-hyperplane locality-sensitive hashing (LSH) that also separates vectors clustered in one direction.

Hyperplanes through the origin put most such vectors on the same side, making nearly every pair a candidate. Here
the hyperplanes pass through a centre shifted towards the mean vector. Centring also widens the angle between
similar vectors, especially near the centre. Each vector is therefore inserted into as many tables as its worst-case
angle to a possible match requires, which bounds the false-negative probability for any choice of centre.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from wardhouse.llm.ragged import lengths_to_offsets

_TABLE_BATCH_SIZE = 8
_NUM_CANDIDATE_SHIFTS = 32
# Minimum distance from the centre to any unit vector, as a multiple of the maximum match distance.
# This bounds the number of tables per vector.
_MARGIN = 1.5


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH tables with `bits` hyperplanes each. A pair at the `threshold` is missed with probability `miss_chance`."""

    bits: int
    threshold: float
    miss_chance: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, false_negative_rate: float
    ) -> Self:
        """Create tables with enough bits to make collisions rare among `n_vectors` unrelated vectors."""
        return cls(max(16, n_vectors.bit_length() + 2), threshold, false_negative_rate)

    @property
    def tables(self) -> int:
        """The number of tables per vector when the hyperplanes pass through the origin."""
        return int(self.tables_needed(1.0, 0.0))

    def collision(self, cosine: np.ndarray) -> np.ndarray:
        """Return the single-table collision probability for two vectors with the given cosine similarity."""
        return (1 - np.arccos(np.clip(cosine, -1, 1)) / math.pi) ** self.bits

    def tables_needed(self, radius: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Return the table count for a unit vector at `radius` from a centre that is `shift` from the origin."""
        tangent_sq = radius**2 - self._link_length**2
        # By the law of cosines, a neighbour at this radius gives the widest angle.
        neighbour_radius = np.maximum(np.sqrt(np.maximum(tangent_sq, 0)), 1 - shift)
        p_collision = self.collision(
            (tangent_sq + neighbour_radius**2) / (2 * radius * neighbour_radius)
        )
        return np.ceil(math.log(self.miss_chance) / np.log1p(-p_collision)).astype(
            np.int64
        )

    def centre(self, mean: np.ndarray, n_vectors: int) -> np.ndarray:
        """Choose the centre along the unit vectors' mean that minimizes the number of keys plus random collisions."""
        mean_norm = np.linalg.norm(mean)
        shifts = np.linspace(
            0,
            np.clip(1 - _MARGIN * self._link_length, 0, mean_norm),
            _NUM_CANDIDATE_SHIFTS,
        )
        radii = np.sqrt(1 - 2 * shifts * mean_norm + shifts**2)
        expected_collisions = n_vectors * self.collision(
            ((mean_norm - shifts) / radii) ** 2
        )
        best_shift = shifts[
            (self.tables_needed(radii, shifts) * (1 + expected_collisions)).argmin()
        ]
        return mean * (best_shift / mean_norm) if best_shift else np.zeros_like(mean)

    def place(self, vectors: np.ndarray) -> list[tuple[bytes, int]]:
        """L2-normalize each vector and pair it with a bucket key shared by most of its near-duplicates."""

        def normalize_and_bucket(matrix: np.ndarray) -> Iterable[tuple[bytes, int]]:
            # Scaling by the largest component first keeps the squares from overflowing.
            unit_vectors = matrix / np.abs(matrix).max(axis=1, keepdims=True)
            unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
            return zip(
                map(np.ndarray.tobytes, unit_vectors),
                self._keys(unit_vectors, 0)[:, 0].tolist(),
            )

        return _apply_by_length(normalize_and_bucket, vectors)

    def hash(
        self, unit_vectors: Iterable[bytes], centres: np.ndarray
    ) -> list[np.ndarray]:
        """Hash each unit vector relative to its centre, using as many tables as it needs starting from the first."""
        return _apply_by_length(
            self._hashed, list(map(np.frombuffer, unit_vectors)), centres
        )

    @property
    def _link_length(self) -> float:
        return math.sqrt(2 - 2 * self.threshold)

    def _hashed(
        self, unit_vectors: np.ndarray, centres: np.ndarray
    ) -> list[np.ndarray]:
        directions = unit_vectors - centres
        table_counts = self.tables_needed(
            np.linalg.norm(directions, axis=1), np.linalg.norm(centres, axis=1)
        )
        offsets = lengths_to_offsets(table_counts)
        keys = np.empty(offsets[-1], np.int64)
        for first_table in range(0, table_counts.max(), _TABLE_BATCH_SIZE):
            rows = np.flatnonzero(table_counts > first_table)
            table_ids = first_table + np.arange(_TABLE_BATCH_SIZE)
            is_needed = table_ids < table_counts[rows, None]
            keys[(offsets[rows, None] + table_ids)[is_needed]] = self._keys(
                directions[rows], first_table
            )[is_needed]
        return np.split(keys, offsets[1:-1])

    def _keys(self, directions: np.ndarray, first_table: int) -> np.ndarray:
        shape = (directions.shape[1], _TABLE_BATCH_SIZE * self.bits)
        hyperplanes = np.random.default_rng([self.seed, first_table]).standard_normal(
            shape
        )
        return (directions @ hyperplanes > 0).reshape(
            -1, _TABLE_BATCH_SIZE, self.bits
        ) @ (1 << np.arange(self.bits))


def _apply_by_length(func: Callable[..., Iterable], *columns: np.ndarray) -> list:
    """Group rows by vector length, call `func` with one matrix per column, and return the results in input order."""
    lengths = np.fromiter(map(len, columns[0]), np.int64)
    results = [None] * len(lengths)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for row, result in zip(
            rows, func(*(np.stack([column[row] for row in rows]) for column in columns))
        ):
            results[row] = result
    return results
