"""A linear-chain conditional random field over words, with affix, n-gram and lexicon features."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import regex

from wardhouse.llm.hashing import GOLDEN_GAMMA, mix64
from wardhouse.llm.ragged import lengths_to_offsets, ranges

# Longer runs of letters, e.g. in scripts without spaces, are labelled in chunks of this length.
_MAX_WORD_LENGTH = 32
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 5
_WORDS_AT_ONCE = 100_000
# Feature ids below this offset are reserved for unhashed features: the bias and one per language lexicon.
_HASHED_FEATURE_OFFSET = 1024
MAX_LANGUAGES = _HASHED_FEATURE_OFFSET - 1


class Alphabet:
    """Code point lookup table mapping letters to lowercase, combining marks to themselves and all others to 0."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.view("<U1")
        self.is_letter = np.strings.isalpha(characters)
        self.folded = np.where(self.is_letter, code_points, 0)
        for marks in regex.finditer(
            r"\p{M}+", code_points.tobytes().decode("utf-32-le", "surrogatepass")
        ):
            self.folded[slice(*marks.span())] = code_points[slice(*marks.span())]
        capitals = np.flatnonzero(self.is_letter & np.strings.istitle(characters))
        self.folded[capitals] = [
            ord(chr(code_point).lower()[0]) for code_point in capitals
        ]


@dataclass(frozen=True)
class Words:
    """Words stored as `starts` and `lengths` into an array of case-folded code points."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: slice | np.ndarray) -> Self:
        return type(self)(self.letters, self.starts[index], self.lengths[index])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        positions = ranges(self.starts, self.lengths)
        packed = (
            (positions - np.repeat(self.starts, self.lengths)) << 32
            | self.letters[positions]
        ).view(np.uint64)
        return np.add.reduceat(mix64(packed), lengths_to_offsets(self.lengths)[:-1])


def split_words(
    texts: Sequence[str], alphabet: Alphabet
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Split texts into runs of letters and combining marks. Also return each text's word and code point offsets."""
    code_points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), "<u4")
    letters = alphabet.folded[code_points]
    starts, stops = (np.flatnonzero(np.diff(letters > 0)) + 1).reshape(-1, 2).T
    has_letter = np.logical_or.reduceat(alphabet.is_letter[code_points], starts)
    chunk_counts = has_letter * -((starts - stops) // _MAX_WORD_LENGTH)
    starts = np.repeat(starts, chunk_counts) + _MAX_WORD_LENGTH * ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    words = Words(
        letters,
        starts,
        np.minimum(np.repeat(stops, chunk_counts) - starts, _MAX_WORD_LENGTH),
    )
    text_offsets = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
    return words, np.searchsorted(starts, text_offsets), text_offsets


@dataclass(frozen=True)
class FeatureExtractor:
    """Maps words to sparse feature ids. The lexicon is given as sorted word hashes and their labels."""

    lexicon: np.ndarray
    lexicon_labels: np.ndarray
    bits: int

    def __len__(self) -> int:
        return _HASHED_FEATURE_OFFSET + (1 << self.bits)

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and feature ids, with one element per feature occurrence."""
        all_words = np.arange(len(words))
        hashes = words.hashes()
        starts, stops = (
            np.searchsorted(self.lexicon, hashes, side) for side in ("left", "right")
        )
        lexicon_hits = (
            np.repeat(all_words, stops - starts),
            1 + self.lexicon_labels[ranges(starts, stops - starts)],
        )
        hashed = [
            (
                word_indices,
                _HASHED_FEATURE_OFFSET + (codes >> 64 - self.bits).view(np.int64),
            )
            for word_indices, codes in _hash_subwords(words)
        ]
        word_indices, feature_ids = zip(
            (all_words, np.zeros_like(all_words)), lexicon_hits, *hashed
        )
        return np.concatenate(word_indices), np.concatenate(feature_ids)


def _hash_subwords(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hashes for the character n-grams, prefixes and suffixes of each length."""
    word_indices = np.repeat(np.arange(len(words)), words.lengths)
    positions = ranges(words.starts, words.lengths)
    stops = words.starts + words.lengths
    all_words = np.arange(len(words))
    subword_specs = [
        (
            word_indices,
            positions,
            stops[word_indices] - positions,
            1,
            _MAX_NGRAM_LENGTH,
        ),
        (all_words, words.starts, words.lengths, 1, _MAX_AFFIX_LENGTH),
        (all_words, stops - 1, words.lengths, -1, _MAX_AFFIX_LENGTH),
    ]
    for subword_type, (
        word_indices,
        positions,
        remaining,
        direction,
        max_length,
    ) in enumerate(subword_specs):
        hashes = np.full(len(positions), subword_type << 32, np.uint64)
        for step in range(max_length):
            mask = remaining > step
            word_indices = word_indices[mask]
            positions = positions[mask]
            remaining = remaining[mask]
            hashes = hashes[mask]
            hashes = (
                hashes ^ hashes >> 29 ^ words.letters[positions + direction * step]
            ) * GOLDEN_GAMMA
            yield word_indices, hashes


class Posterior(NamedTuple):
    """Marginal label probabilities per word and expected label transition counts."""

    marginals: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the posterior of the sequences starting at `offsets` from per-word emission scores.

    Vectorized across sequences. Words are packed in time-major order, longest sequence first, so the
    sequences still active at each time step form a contiguous slice.
    """
    lengths = np.diff(offsets)
    ranks = (-lengths).argsort(kind="stable").argsort()
    time_steps = ranges(np.zeros_like(lengths), lengths)
    step_offsets = lengths_to_offsets(np.bincount(time_steps))
    positions = step_offsets[time_steps] + np.repeat(ranks, lengths)
    emissions = np.empty(scores.shape)
    emissions[positions] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    bounds = step_offsets.tolist()
    steps = list(zip(bounds, bounds[1:], bounds[2:]))

    forward = emissions / emissions.sum(axis=1, keepdims=True)
    for prev_start, start, stop in steps:
        unscaled = (
            forward[prev_start : prev_start + stop - start]
            @ exp_transitions
            * emissions[start:stop]
        )
        scale = unscaled.sum(axis=1, keepdims=True)
        forward[start:stop] = unscaled / scale
        emissions[start:stop] /= scale
    backward = np.ones(scores.shape)
    for prev_start, start, stop in reversed(steps):
        emissions[start:stop] *= backward[start:stop]
        backward[prev_start : prev_start + stop - start] = (
            emissions[start:stop] @ exp_transitions.T
        )
    non_initial = np.flatnonzero(time_steps)
    expected_counts = exp_transitions * (
        forward[positions[non_initial - 1]].T @ emissions[positions[non_initial]]
    )
    return Posterior((forward * backward)[positions], expected_counts)


@dataclass(frozen=True)
class Crf:
    """Linear-chain CRF. `weights` is indexed by (label, feature) and `transitions` by (previous label, next label)."""

    features: FeatureExtractor
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: Words, offsets: np.ndarray) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its entire sequence."""
        scores = np.empty((len(words), len(self.weights)), np.float32)
        for start in range(0, len(words), _WORDS_AT_ONCE):
            batch = words[start : start + _WORDS_AT_ONCE]
            inverse_indices = (
                pa.array(batch.hashes()).dictionary_encode().indices.to_numpy()
            )
            unique_indices = np.empty(inverse_indices.max() + 1, np.int64)
            unique_indices[inverse_indices] = np.arange(len(batch))
            scores[start : start + len(batch)] = self.scores(
                *self.features.of(batch[unique_indices])
            )[inverse_indices]
        return forward_backward(scores, offsets, self.transitions).marginals

    def scores(self, word_indices: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        """Compute emission scores by summing feature weights for each word and label."""
        return np.stack(
            [np.bincount(word_indices, row[feature_ids]) for row in self.weights],
            axis=1,
        )

    def gradient(
        self, words: Words, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the active feature ids and the log-likelihood gradients for their weights and the transitions."""
        word_indices, feature_ids = self.features.of(words)
        posterior = forward_backward(
            self.scores(word_indices, feature_ids), offsets, self.transitions
        )
        one_hot = np.eye(len(self.weights))[labels]
        active = np.bincount(feature_ids) > 0
        columns = (np.cumsum(active) - 1)[feature_ids]
        grads = np.stack(
            [
                np.bincount(columns, errors[word_indices])
                for errors in (one_hot - posterior.marginals).T
            ]
        )
        non_initial = np.setdiff1d(np.arange(len(words)), offsets)
        return (
            np.flatnonzero(active),
            grads,
            one_hot[non_initial - 1].T @ one_hot[non_initial] - posterior.transitions,
        )


@dataclass(frozen=True)
class CrfTrainer:
    """Trains a CRF by maximizing the L2-regularized conditional likelihood with AdaGrad.

    Labels are per passage, so code-switched training text is synthesized: each of the `steps` samples `runs`
    word spans with a mean length of `run_words` and concatenates them into sequences of `sequence_words`.
    Languages are sampled uniformly.
    """

    steps: int = 200
    runs: int = 200
    run_words: int = 20
    sequence_words: int = 64
    rate: float = 0.1
    transition_rate: float = 0.5
    l2: float = 0.01

    def fit(self, features: FeatureExtractor, words: Words, labels: np.ndarray) -> Crf:
        """Train deterministically on words sorted by label, then text order. Labels must be contiguous from 0."""
        bounds = lengths_to_offsets(np.bincount(labels))
        num_labels = len(bounds) - 1
        model = Crf(
            features,
            np.zeros((num_labels, len(features)), np.float32),
            np.zeros((num_labels, num_labels)),
        )
        weight_sum_sq = np.ones_like(model.weights)
        transition_sum_sq = np.ones((num_labels, num_labels))
        rng = np.random.default_rng(0)
        for _ in range(self.steps):
            sampled_labels = rng.integers(num_labels, size=self.runs)
            starts = rng.integers(bounds[sampled_labels], bounds[sampled_labels + 1])
            lengths = np.minimum(
                rng.geometric(1 / self.run_words, self.runs),
                bounds[sampled_labels + 1] - starts,
            )
            indices = ranges(starts, lengths)
            offsets = np.append(
                np.arange(0, len(indices), self.sequence_words), len(indices)
            )
            columns, weight_grads, transition_grads = model.gradient(
                words[indices], offsets, labels[indices]
            )
            weight_grads -= self.l2 * model.weights[:, columns]
            weight_sum_sq[:, columns] += weight_grads**2
            transition_sum_sq += transition_grads**2
            model.weights[:, columns] += (
                self.rate * weight_grads / np.sqrt(weight_sum_sq[:, columns])
            )
            model.transitions[:] += (
                self.transition_rate * transition_grads / np.sqrt(transition_sum_sq)
            )
        return model
