"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning
that encoding the pair in isolation yields the same two tokens. Each prefix therefore has one valid last
token: the one compatible with the last token of the remaining prefix. Backtracking through a table of these
tokens recovers the encoding, and the table can be extended incrementally as bytes are appended.
"""

import base64
import math
import os
from array import array
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np
import regex

from wardhouse.llm.hashing import WORD_END, iter_text_chunks

# Pre-tokenization pattern of the 50k byte-level vocabularies: contractions, words, numbers, symbols, whitespace.
# It always splits at a `WORD_END` regardless of context, so texts can be encoded in chunks.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1
_BYTES_AT_ONCE = 500_000
# With this many active pieces or fewer, a scalar loop is faster than a vectorized step.
_FEW_PIECES = 16
# A worker resets its transition cache once it reaches this many rows (72 bytes each).
_MAX_ROWS = 700_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary from a file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines if line.strip())
        }


class Vocabulary:
    """Ranked BPE tokens with a pairwise compatibility check. Must include a token for every single byte."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.tokens = np.full(max(ranks.values()) + 1, None)
        self.sizes = np.zeros(max(ranks.values()) + 1, int)
        for token, rank in ranks.items():
            self.tokens[rank], self.sizes[rank] = token, len(token)
        # A stem is a proper prefix of a token; the empty stem has index 0.
        self.stems = sorted(
            {token[:size] for token in ranks for size in range(len(token))}
        )
        self.stem_numbers = {stem: index for index, stem in enumerate(self.stems)}
        self._histories: dict[int, list[tuple[bytes, bytes, float]]] = {}

    def stay_apart(self, first: int, second: int) -> bool:
        """Return whether BPE produces `second` after `first` (or `_NO_TOKEN`) without merging across the boundary."""
        right = self._history(second)
        is_reachable = right[-1][0] == self.tokens[second]
        if not is_reachable or first == _NO_TOKEN:
            return is_reachable
        left = self._history(first)
        left_step = 0
        right_step = 0
        while True:
            (_, left_edge, left_rank), (right_edge, _, right_rank) = (
                left[left_step],
                right[right_step],
            )
            boundary_rank = self.ranks.get(left_edge + right_edge, math.inf)
            # On a rank tie, the leftmost pair merges first.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _history(self, rank: int) -> list[tuple[bytes, bytes, float]]:
        """Return a token's merge history as one (first part, last part, next merge rank) tuple per step."""
        if rank in self._histories:
            return self._histories[rank]
        parts = [bytes([value]) for value in self.tokens[rank]]
        history = self._histories.setdefault(rank, [])
        while True:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            min_rank = min(ranks, default=math.inf)
            history.append((parts[0], parts[-1], min_rank))
            if min_rank == math.inf:
                return history
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


class PrefixEncoder:
    """The dynamic program as a lazily built state machine. A state (`entry`) is a row index, 0 for the empty prefix.

    Later states depend only on a prefix's partial matches: each stem it ends with, paired with the preceding
    token. Prefixes with the same partial matches share a state, so each transition is computed once and
    cached. A transition uses two rows of 16 links, one for each nibble of the byte.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary, self.rows = vocabulary, 1
        self._links = np.zeros((_MAX_ROWS, 16), np.int32)
        # Per state: the last token, and the token matching the entire prefix, if any.
        self._tokens = np.zeros((_MAX_ROWS, 2), np.int32)
        self._open_ends: list[bytes | None] = [
            array("i", [_NO_TOKEN, 0, _NO_TOKEN]).tobytes()
        ]
        self._entries: dict[bytes, int] = {}

    def last_tokens(self, states: np.ndarray) -> np.ndarray:
        """Return the last token for each prefix state."""
        return self._tokens[states, 0]

    def append(self, entry: int, suffix: bytes) -> np.ndarray:
        """Return the state reached after each byte of `suffix`, starting from state `entry`."""
        return np.fromiter(
            accumulate(suffix, self._step, initial=entry), np.int32, len(suffix) + 1
        )[1:]

    def encode(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode contiguous pieces of `data`, returning the token ids and the offset of each token's last byte.

        A piece that exactly matches a token is encoded as that token, regardless of how its bytes would merge.
        """
        table = self._table(data, starts, stops)
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        ends = stops - 1
        ids[ends] = exact_matches = self._tokens[table[ends], 1]
        active = np.flatnonzero(exact_matches == _NO_TOKEN)
        while len(active):
            starts, ends = starts[active], ends[active]
            ids[ends] = last_ids = self.last_tokens(table[ends])
            ends = ends - self._vocabulary.sizes[last_ids]
            active = np.flatnonzero(ends >= starts)
        ends = np.flatnonzero(ids != _NO_TOKEN)
        return ids[ends], ends

    def _table(
        self, data: np.ndarray, positions: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Compute the state after each byte of each piece, vectorized across pieces."""
        table = np.empty(len(data), np.int32)
        states = np.zeros(len(positions), np.int32)
        while len(positions) > _FEW_PIECES:
            values = data[positions]
            links = self._links.ravel()
            nibble_rows = links.take(states * 16 + (values >> 4))
            next_states = links.take(nibble_rows * 16 + (values & 15))
            uncached = np.flatnonzero((nibble_rows == 0) | (next_states == 0))
            next_states[uncached] = list(
                map(self._step, states[uncached].tolist(), values[uncached].tolist())
            )
            table[positions] = next_states
            active = np.flatnonzero(positions + 1 < stops)
            positions = positions[active] + 1
            stops = stops[active]
            states = next_states[active]
        for position, stop, state in zip(positions, stops, states.tolist()):
            table[position:stop] = self.append(state, data[position:stop].tobytes())
        return table

    def _step(self, entry: int, value: int) -> int:
        if not (nibble_row := self._links.item(entry, value >> 4)):
            nibble_row = self._links[entry, value >> 4] = self._new_row(None)
        if not (next_state := self._links.item(nibble_row, value & 15)):
            next_state = self._links[nibble_row, value & 15] = self._work_out(
                entry, bytes([value])
            )
        return next_state

    def _work_out(self, entry: int, byte: bytes) -> int:
        """Compute the next state. Exactly one token ending at `byte` is compatible with its preceding token."""
        vocabulary = self._vocabulary
        state_key = array("i", self._open_ends[entry])
        last_id = _NO_TOKEN
        exact_match = _NO_TOKEN
        partial_matches = []
        for stem, prev_id in zip(state_key[1::2], state_key[2::2]):
            suffix = vocabulary.stems[stem] + byte
            if (rank := vocabulary.ranks.get(suffix)) is not None:
                exact_match = rank if prev_id == _NO_TOKEN else exact_match
                last_id = (
                    rank
                    if last_id == _NO_TOKEN and vocabulary.stay_apart(prev_id, rank)
                    else last_id
                )
            if suffix in vocabulary.stem_numbers:
                partial_matches += vocabulary.stem_numbers[suffix], prev_id
        next_key = array("i", [exact_match, *partial_matches, 0, last_id]).tobytes()
        if next_key not in self._entries:
            row = self._entries[next_key] = self._new_row(next_key)
            self._tokens[row] = last_id, exact_match
        return self._entries[next_key]

    def _new_row(self, state_key: bytes | None) -> int:
        if self.rows == len(self._links):
            pad_width = (0, self.rows // 2 + 1), (0, 0)
            self._links, self._tokens = np.pad(self._links, pad_width), np.pad(
                self._tokens, pad_width
            )
        self._open_ends.append(state_key)
        self.rows += 1
        return self.rows - 1


class BytePairCodec:
    """BPE tokenizer for UTF-8 text. Encodes each split pattern match independently and has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._vocabulary = Vocabulary(ranks)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._encoder = PrefixEncoder(self._vocabulary)

    def __reduce__(self) -> tuple:
        return type(self), (self._vocabulary.ranks,)

    def encode(self, text: bytes) -> np.ndarray:
        """Encode a single text into token ids."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode each text into token ids, batching short texts and chunking long ones."""
        chunks_by_text = [list(iter_text_chunks(text)) for text in texts]
        chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
        batch_ids = np.cumsum(list(map(len, chunks))) // _BYTES_AT_ONCE
        bounds = pairwise([*np.unique(batch_ids, return_index=True)[1], len(chunks)])
        encoded = (
            ids
            for start, stop in bounds
            for ids in self._encode_together(chunks[start:stop])
        )
        return [
            np.concatenate([next(encoded) for _ in text_chunks])
            for text_chunks in chunks_by_text
        ]

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids into bytes."""
        chunks = np.split(ids, range(_BYTES_AT_ONCE, len(ids), _BYTES_AT_ONCE))
        return b"".join(
            b"".join(self._vocabulary.tokens[chunk].tolist()) for chunk in chunks
        )

    def reencode(self, ids: np.ndarray, new_text: bytes) -> np.ndarray:
        """Update a text's token ids after an append or edit, re-encoding only the changed span of words."""
        old_text = self.decode(ids)
        prefix_len = len(os.path.commonprefix([old_text, new_text]))
        suffix_len = len(
            os.path.commonprefix(
                [old_text[prefix_len:][::-1], new_text[prefix_len:][::-1]]
            )
        )
        left_match = regex.search(WORD_END, old_text, regex.REVERSE, endpos=prefix_len)
        right_match = regex.search(WORD_END, old_text, pos=len(old_text) - suffix_len)
        start = left_match.end() if left_match else 0
        stop = right_match.end() if right_match else len(old_text)
        token_stops = self._vocabulary.sizes[ids].cumsum()
        changed_ids = self.encode(
            new_text[start : stop + len(new_text) - len(old_text)]
        )
        return np.concatenate(
            [ids[token_stops <= start], changed_ids, ids[token_stops > stop]]
        )

    def _encode_together(self, chunks: list[bytes]) -> list[np.ndarray]:
        if self._encoder.rows >= _MAX_ROWS:
            self._encoder = PrefixEncoder(self._vocabulary)
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        piece_lengths = array("q", [0])
        for text in texts:
            piece_lengths.extend(
                map(len, self._pattern.findall(text, concurrent=False))
            )
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        piece_offsets = char_offsets[np.cumsum(piece_lengths)]
        ids, ends = self._encoder.encode(data, piece_offsets[:-1], piece_offsets[1:])
        return np.split(
            ids, ends.searchsorted(char_offsets[np.cumsum(list(map(len, texts)))[:-1]])
        )
