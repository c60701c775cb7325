"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch with one byte per register.

Each element has an exponentially distributed arrival time in every register. A register stores the
minimum arrival time, quantized on a logarithmic scale, so the probability that two sets have the same
value in a register is at least their Jaccard similarity.
"""

import math
from functools import reduce

import numpy as np

from wardhouse.llm.hashing import GOLDEN_GAMMA, mix64

NUM_REGISTERS = 256
BASE = 1.125
# At this rate, the 256 register values cover cardinalities from one to hundreds of millions.
_RATE = 16.0
_MAX_REGISTER_VALUE = 255
_ELEMENT_BATCH_SIZE = 100_000
_SIMILARITY_GRID = np.linspace(0, 1, 51)


def sketch(elements: np.ndarray) -> np.ndarray:
    """Compute the registers for a set of 64-bit hashes, in batches. An empty set gives all zeros."""
    batch_starts = range(0, len(elements) + 1, _ELEMENT_BATCH_SIZE)
    return reduce(
        merge,
        (
            _sketch_batch(elements[start : start + _ELEMENT_BATCH_SIZE])
            for start in batch_starts
        ),
    )


def _sketch_batch(elements: np.ndarray) -> np.ndarray:
    """Sample arrival times for a batch of elements and quantize the minimum of each register.

    An element's arrival times are sampled in ascending order with exponential spacings, each for a random
    register. Sampling stops once the element cannot lower any minimum, so the cost is close to one draw per element.
    """
    min_times = np.full(NUM_REGISTERS, np.inf)
    last_times = np.zeros(len(elements))
    n_drawn = 0
    expected_draws = NUM_REGISTERS * math.log(NUM_REGISTERS) / max(len(elements), 1)
    while len(elements):
        n_steps = math.ceil(expected_draws) + 2
        draws = mix64(
            elements
            + GOLDEN_GAMMA
            * np.arange(n_drawn + 1, n_drawn + n_steps + 1, dtype=np.uint64)[:, None]
        )
        times = last_times - np.log(((draws >> 12) + 0.5) * 2.0**-52).cumsum(axis=0)
        np.minimum.at(
            min_times,
            (draws & (NUM_REGISTERS - 1)).view(np.int64).ravel(),
            times.ravel(),
        )
        is_active = times[-1] < min_times.max()
        elements = elements[is_active]
        last_times = times[-1][is_active]
        n_drawn = n_drawn + n_steps
    levels = np.floor(1 - np.log(min_times / (_RATE * NUM_REGISTERS)) / math.log(BASE))
    return levels.clip(0, _MAX_REGISTER_VALUE).astype(np.uint8)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(first, second)


def estimate_similarity(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to several others by maximum likelihood on a 50-step grid.

    The likelihood uses the counts of higher, lower and equal registers, given the set sizes. This is
    more precise than using only the fraction of equal registers.
    """
    size_fraction = (size / (size + other_sizes))[:, None]
    similarities = (
        np.minimum(
            size_fraction / (1 - size_fraction), (1 - size_fraction) / size_fraction
        )
        * _SIMILARITY_GRID
    )
    p_higher = _prob_register_higher(size_fraction - (1 - size_fraction) * similarities)
    p_lower = _prob_register_higher(1 - size_fraction - size_fraction * similarities)
    n_higher = (registers > other_registers).sum(1, keepdims=True)
    n_lower = (registers < other_registers).sum(1, keepdims=True)
    n_equal = NUM_REGISTERS - n_higher - n_lower
    log_likelihood = (
        n_higher * np.log(p_higher)
        + n_lower * np.log(p_lower)
        + n_equal * np.log1p(-p_higher - p_lower)
    )
    return similarities[np.arange(len(other_registers)), log_likelihood.argmax(axis=1)]


def _prob_register_higher(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is higher, given the fraction of the union unique to that set."""
    return (np.log1p(-exclusive_fraction * (1 - 1 / BASE)) / -math.log(BASE)).clip(
        1e-12, 1 - 1e-9
    )
