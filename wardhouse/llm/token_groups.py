"""Align two tokenizations of the same bytes by pointer jumping. All operations work on a batch of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardhouse.llm.ragged import lengths_to_offsets


def find_terminal_nodes(successors: np.ndarray) -> np.ndarray:
    """Return the self-referencing node that ends each successor chain. Each iteration doubles the jump distance."""
    while not np.array_equal(next_successors := successors[successors], successors):
        successors = next_successors
    return successors


@dataclass(frozen=True)
class Tokens:
    """Tokens of concatenated texts: their ids, their end byte offsets, and the index of each text's first token."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Alignment:
    """Alignment between tokenizations `a` and `b` of the same texts.

    Each token points to the rightmost overlapping token in the other tokenization, which is the one
    containing its last byte. Two tokens that end at the same byte point to each other, and the `a` token
    becomes the terminal node of their group. The pointers also correspond exactly to the links (pairs of
    overlapping tokens): in each pair, the token that ends first points to the other.

    Methods named after a column return one value per text, with positions relative to that text.
    """

    def __init__(self, a: Tokens, b: Tokens) -> None:
        self._a, self._b = a, b
        self._a_to_b = np.searchsorted(b.ends, a.ends)
        self._b_to_a = np.searchsorted(a.ends, b.ends)
        n_a = len(a.ids)
        is_terminal = b.ends[self._a_to_b] == a.ends
        successors = np.concatenate(
            [np.where(is_terminal, np.arange(n_a), n_a + self._a_to_b), self._b_to_a]
        )
        terminals_before = lengths_to_offsets(is_terminal)
        self._a_groups, self._b_groups = np.split(
            terminals_before[find_terminal_nodes(successors)], [n_a]
        )
        self._group_offsets = terminals_before[a.offsets]
        self._link_offsets = a.offsets + b.offsets - self._group_offsets

    def n_a(self) -> pa.Array:
        """Return the number of `a` tokens."""
        return pa.array(np.diff(self._a.offsets))

    def n_b(self) -> pa.Array:
        """Return the number of `b` tokens."""
        return pa.array(np.diff(self._b.offsets))

    def n_groups(self) -> pa.Array:
        """Return the number of token end offsets shared by both tokenizations."""
        return pa.array(np.diff(self._group_offsets))

    def n_links(self) -> pa.Array:
        """Return the number of overlapping token pairs."""
        return pa.array(np.diff(self._link_offsets))

    def a_tokens(self) -> pa.Array:
        """Return the `id`, `end` byte offset and `group` of each `a` token."""
        return self._tokens(self._a, self._a_groups)

    def b_tokens(self) -> pa.Array:
        """Return the `id`, `end` byte offset and `group` of each `b` token."""
        return self._tokens(self._b, self._b_groups)

    def links(self) -> pa.Array:
        """Return the positions `a` and `b` of each overlapping token pair, in text order."""
        a_idx, b_idx = self._linked
        counts = np.diff(self._link_offsets)
        a_starts = np.repeat(self._a.offsets[:-1], counts)
        b_starts = np.repeat(self._b.offsets[:-1], counts)
        return _to_list_array(
            self._link_offsets, a=a_idx - a_starts, b=b_idx - b_starts
        )

    def id_pairs(self) -> pa.Array:
        """Return each distinct linked (`a_id`, `b_id`) pair with its number of `links` in the text."""
        a_ids = self._a.ids[self._linked[0]]
        b_ids = self._b.ids[self._linked[1]]
        n_texts = len(self._link_offsets) - 1
        shape = (max(n_texts, 1), a_ids.max(initial=0) + 1, b_ids.max(initial=0) + 1)
        keys = np.ravel_multi_index(
            (np.repeat(np.arange(n_texts), np.diff(self._link_offsets)), a_ids, b_ids),
            shape,
        )
        keys.sort()
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        text_idx, a_id, b_id = np.unravel_index(keys[run_starts], shape)
        offsets = np.searchsorted(text_idx, np.arange(n_texts + 1))
        return _to_list_array(
            offsets, a_id=a_id, b_id=b_id, links=np.diff(run_starts, append=len(keys))
        )

    def groups(self) -> pa.Array:
        """Return the token ids by group, formatted as `a1,a2|b1;a3|b2,b3`."""
        a, b = self._a, self._b
        a_bounds, b_bounds = (
            lengths_to_offsets(np.bincount(groups))
            for groups in (self._a_groups, self._b_groups)
        )
        ids = np.empty(len(a.ids) + len(b.ids), np.int32)
        ids[np.arange(len(a.ids)) + b_bounds[self._a_groups]] = a.ids
        ids[np.arange(len(b.ids)) + a_bounds[self._b_groups + 1]] = b.ids
        separators = np.zeros(len(ids), np.int8)
        separators[a_bounds[1:] + b_bounds[:-1] - 1] = 1
        separators[a_bounds[1:] + b_bounds[1:] - 1] = 2
        entries = pc.binary_join_element_wise(
            pc.cast(ids, pa.string()), pc.take([",", "|", ";"], separators), ""
        )
        entry_offsets = np.frombuffer(entries.buffers()[1], np.int32, len(ids) + 1)
        buffer = np.frombuffer(entries.buffers()[2], np.uint8, entry_offsets[-1])
        bounds = entry_offsets[a.offsets + b.offsets]
        return pa.array(
            [
                buffer[start:stop][:-1].tobytes()
                for start, stop in zip(bounds, bounds[1:])
            ],
            pa.string(),
        )

    @cached_property
    def _linked(self) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.empty((2, self._link_offsets[-1]), np.int64)
        a_idx = np.arange(len(self._a_to_b))
        b_idx = np.arange(len(self._b_to_a))
        # Between consecutive links, one token index advances; at a group boundary, both do.
        a_link_idx = a_idx + self._a_to_b - self._a_groups
        b_link_idx = b_idx + self._b_to_a - self._b_groups
        a[a_link_idx], b[a_link_idx] = a_idx, self._a_to_b
        a[b_link_idx], b[b_link_idx] = self._b_to_a, b_idx
        return a, b

    def _tokens(self, tokens: Tokens, groups: np.ndarray) -> pa.Array:
        counts = np.diff(tokens.offsets)
        first_byte = np.repeat(np.append(0, tokens.ends)[tokens.offsets[:-1]], counts)
        first_group = np.repeat(self._group_offsets[:-1], counts)
        return _to_list_array(
            tokens.offsets,
            id=tokens.ids,
            end=tokens.ends - first_byte,
            group=groups - first_group,
        )


def _to_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    entries = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
