"""64-bit hashing of words and n-grams into NumPy arrays."""

import re
from collections.abc import Iterator, Sequence
from itertools import chain
from operator import itemgetter

import numpy as np
import xxhash

# Matches a visible ASCII character followed by a space.
WORD_END = rb"[!-~](?= )"
_WORD_END = re.compile(WORD_END)
_ANY_SPACE = re.compile(rb"\s")
_PORTION_BYTES = 500_000

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def iter_text_chunks(text: bytes, word_end: re.Pattern = _WORD_END) -> Iterator[bytes]:
    """Yield chunks of about 500 KB, split at word boundaries, to avoid holding all words in memory at once."""
    start = 0
    while boundary := word_end.search(text, start + _PORTION_BYTES):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def hash_words(text: bytes, prefix_bytes: int | None = None) -> np.ndarray:
    """Split on ASCII whitespace and hash each word, or only its first `prefix_bytes` bytes if set."""
    words = chain.from_iterable(map(bytes.split, iter_text_chunks(text, _ANY_SPACE)))
    if prefix_bytes:
        words = map(itemgetter(slice(prefix_bytes)), words)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def hash_ngrams(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return one n-gram hash per position, combining the word hashes at the given ascending `offsets`.

    Offsets (0, 1, 2) give trigrams and (0, 2) give skip-grams. Each offset pattern uses a different hash seed.
    """
    count = max(len(words) - offsets[-1], 0)
    hashes = np.full(count, sum(1 << offset for offset in offsets), np.uint64)
    for offset in offsets:
        hashes *= GOLDEN_GAMMA
        hashes ^= words[offset : offset + count]
    return mix64(hashes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.delete(
        sorted_values, np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    )
