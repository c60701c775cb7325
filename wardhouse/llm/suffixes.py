"""Per-task operations on a sparse suffix array: selecting suffixes and sorting a bucket of them.

A window is any substring of `length` bytes. Its anchor is its minimizer: the position in the window where
the next `lead` bytes have the lowest hash. Identical windows have anchors at the same offset, so all
duplicates can be found among the suffixes that start at anchors, about one in forty. Each suffix is
shuffled as a segment: the bytes covered by all the windows that share its anchor.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wardhouse.llm.hashing import GOLDEN_GAMMA, mix64

SPANS_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc", "tie", "start", "stop")),
        ("text", pa.binary()),
    ]
)

_WORD_BYTES = 8
_POSITION_MASK = np.uint64(2**24 - 1)


def multikey_quicksort(words: np.ndarray) -> np.ndarray:
    """Return the indices that sort the columns of `words` lexicographically (Bentley and Sedgewick, 1997).

    Each range is partitioned three ways on one word, and the equal partition advances to the next word, so
    a common prefix is read only once. All unsorted ranges are processed in one vectorized pass per level.
    """
    max_depth, count = words.shape
    flat_words = words.ravel()
    rng = np.random.default_rng(0)
    order = np.arange(count)
    indices = np.arange(count)
    starts = np.array([0])
    sizes = np.array([count])
    depths = np.array([0])
    while len(indices):
        offsets = sizes.cumsum() - sizes
        keys = flat_words[np.repeat(depths * count, sizes) + indices]
        pivots = np.repeat(
            keys[offsets + (rng.random(len(sizes)) * sizes).astype(int)], sizes
        )
        less, greater = keys < pivots, keys > pivots
        n_less = np.add.reduceat(less, offsets, dtype=int)
        n_greater = np.add.reduceat(greater, offsets, dtype=int)
        indices = np.concatenate(
            [
                indices.compress(less),
                indices.compress(less == greater),
                indices.compress(greater),
            ]
        )
        starts = np.concatenate([starts, starts + n_less, starts + sizes - n_greater])
        depths = np.concatenate([depths, depths + 1, depths])
        sizes = np.concatenate([n_less, sizes - n_less - n_greater, n_greater])
        needs_sort = (sizes > 1) & (depths < max_depth)
        is_active = np.repeat(needs_sort, sizes)
        finished = np.flatnonzero(~is_active)
        order[
            np.repeat(starts - sizes.cumsum() + sizes, sizes * ~needs_sort) + finished
        ] = indices[finished]
        remaining = np.flatnonzero(needs_sort)
        indices = indices.compress(is_active)
        starts = starts[remaining]
        sizes = sizes[remaining]
        depths = depths[remaining]
    return order


@dataclass(frozen=True)
class Windows:
    """Duplicate detection over sliding windows of `length` bytes."""

    length: int

    def __post_init__(self) -> None:
        if self.length < _WORD_BYTES:
            raise ValueError(f"a window needs at least {_WORD_BYTES} bytes")

    @property
    def lead(self) -> int:
        """Byte length of the prefix contained in all of a suffix's windows: about `length / 4`, word-aligned."""
        return _WORD_BYTES * max(1, self.length // (4 * _WORD_BYTES))

    def suffixes(self, chunks: pa.RecordBatch) -> pa.Table:
        """Extract anchored suffixes from text chunks (`doc`, `tie`, `start`, `text`), each at least one window long.

        In each output row, `start` and `text` describe the segment and `before` is the anchor's offset within it.
        Periodic text produces runs of identical segments; only the first is emitted, and `echoes` counts the rest.
        """
        texts = chunks["text"].to_pylist()
        data = b"".join(texts)
        sizes = np.array(list(map(len, texts)))
        chunk_starts = sizes.cumsum() - sizes
        window_stops = chunk_starts + sizes - self.length + 1
        anchors = self._anchors(data)
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[chunk_starts] = is_boundary[window_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_ids = chunk_starts.searchsorted(boundaries[:-1], "right") - 1
        in_chunk = boundaries[:-1] < window_stops[chunk_ids]
        chunk_ids, starts, stops = (
            chunk_ids[in_chunk],
            boundaries[:-1][in_chunk],
            boundaries[1:][in_chunk] + self.length - 1,
        )
        segments = pa.array(
            [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
            pa.binary(),
        )
        is_repeat = np.asarray(pc.equal(segments[1:], segments[:-1])) & (
            chunk_ids[1:] == chunk_ids[:-1]
        )
        run_starts = np.flatnonzero(np.concatenate([[True], ~is_repeat]))
        chunk_ids, starts = chunk_ids[run_starts], starts[run_starts]
        prefixes = sliding_window_view(np.frombuffer(data, np.uint8), self.lead)[
            anchors[starts]
        ]
        return pa.table(
            {
                "doc": chunks["doc"].take(chunk_ids),
                "tie": chunks["tie"].take(chunk_ids),
                "start": (
                    starts + (np.asarray(chunks["start"]) - chunk_starts)[chunk_ids]
                ).astype(np.int32),
                "before": (anchors[starts] - starts).astype(
                    np.min_scalar_type(self.length)
                ),
                "echoes": (np.diff(run_starts, append=len(segments)) - 1).astype(
                    np.int32
                ),
                "text": segments.take(run_starts),
                "lead": pa.Array.from_buffers(
                    pa.binary(self.lead), len(prefixes), [None, pa.py_buffer(prefixes)]
                ),
            }
        )

    def _anchors(self, data: bytes) -> np.ndarray:
        """Find each window's anchor using a sliding minimum over hashes with the position packed in the low bits."""
        word_hashes = mix64(
            np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=(1,)).copy()
        )
        count = len(data) - self.lead + 1
        hashes = word_hashes[:count].copy()
        for offset in range(_WORD_BYTES, self.lead, _WORD_BYTES):
            hashes *= GOLDEN_GAMMA
            hashes += word_hashes[offset : offset + count]
        hashes &= ~_POSITION_MASK
        hashes |= np.arange(count, dtype=np.uint64)
        n_covered = 1
        n_candidates = self.length - self.lead + 1
        while step := min(n_covered, n_candidates - n_covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered += step
        return (hashes & _POSITION_MASK).view(np.int64)

    def repeats(self, bucket: pa.Table) -> pa.Table:
        """Sort a bucket and return the spans (`doc`, `tie`, `start`, `stop`) of windows that occur earlier in it.

        The first occurrence of each segment flagged `straddles` is also returned, along with its `text`,
        so that it can be compared across bucket boundaries.
        """
        bucket = bucket.filter(self._contested(bucket))
        if not bucket.num_rows:
            return SPANS_SCHEMA.empty_table()
        sizes = np.asarray(pc.binary_length(bucket["text"]))
        order, prefix_ids, segment_ids = self._sorted(bucket, sizes)
        rows = (
            bucket.drop_columns("text")
            .to_pandas(use_threads=False)
            .astype({"before": int, "start": int})
        )
        rows = (
            rows.assign(stop=rows.start + sizes)
            .iloc[order]
            .assign(group=prefix_ids, kind=segment_ids)
        )
        periodic = rows[rows.echoes > 0]
        period = periodic.stop - periodic.start - self.length + 1
        periodic_spans = periodic.assign(
            start=periodic.start + period, stop=periodic.stop + periodic.echoes * period
        )

        position_cols = ["doc", "tie", "start"]
        rows = rows.sort_values(position_cols).drop_duplicates(position_cols)
        is_duplicate = rows.kind.duplicated()
        distinct_rows = rows[~is_duplicate]
        candidates = distinct_rows[
            ~distinct_rows.straddles & distinct_rows.group.duplicated(keep=False)
        ]
        spans = pd.concat(
            [
                periodic_spans,
                rows[is_duplicate],
                self._partial_repeats(candidates, bucket),
            ]
        )
        boundary_rows = distinct_rows[distinct_rows.straddles]
        result = pd.concat([spans, boundary_rows])
        texts = [
            pa.nulls(len(spans), pa.binary()),
            *bucket["text"].take(boundary_rows.index.to_numpy()).chunks,
        ]
        return pa.table(
            [
                *(result[name].to_numpy() for name in (*position_cols, "stop")),
                pa.concat_arrays(texts),
            ],
            schema=SPANS_SCHEMA,
        )

    def _contested(self, bucket: pa.Table) -> np.ndarray:
        """Sort by prefix only and return a mask of suffixes that may contain a duplicate. Most prefixes are unique."""
        data, _, anchors = _flatten_segments(bucket)
        prefixes = _pack_words(sliding_window_view(data, self.lead)[anchors])
        order = multikey_quicksort(prefixes)
        adjacent_matches = np.flatnonzero(
            (np.diff(prefixes[:, order]) == 0).all(axis=0)
        )
        is_candidate = np.asarray(bucket["straddles"]) | (
            np.asarray(bucket["echoes"]) > 0
        )
        is_candidate[order[adjacent_matches]] = is_candidate[
            order[adjacent_matches + 1]
        ] = True
        return is_candidate

    def _sorted(
        self, bucket: pa.Table, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the suffix sort order and, in that order, group IDs for equal prefixes and for equal segments."""
        anchor_and_size = np.column_stack([bucket["before"], sizes]).astype(np.uint32)
        words = _pack_words(*self._contexts(bucket), anchor_and_size)
        order = multikey_quicksort(words)
        differs = np.array([np.diff(word[order]) != 0 for word in words])
        is_new_prefix = differs[: self.lead // _WORD_BYTES].any(axis=0)
        is_new_segment = differs.any(axis=0)
        return (
            order,
            np.append(0, is_new_prefix.cumsum()),
            np.append(0, is_new_segment.cumsum()),
        )

    def _contexts(self, bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's bytes read forwards and backwards from its anchor, zero-padded to whole words."""
        data, offsets, anchors = _flatten_segments(bucket)
        forward_width, backward_width = (
            size // _WORD_BYTES * _WORD_BYTES + _WORD_BYTES
            for size in (self.length, self.length - self.lead)
        )
        return (
            _padded_slices(data, anchors, offsets[1:] - anchors, forward_width),
            _padded_slices(
                data[::-1], len(data) - anchors, anchors - offsets[:-1], backward_width
            ),
        )

    def _partial_repeats(self, rows: pd.DataFrame, bucket: pa.Table) -> pd.DataFrame:
        """Given distinct segments in corpus order, return the spans covered by windows found in an earlier segment.

        Two windows that start `anchor_offset` bytes before their anchors are equal if their longest common
        prefix (LCP) covers that many bytes in the backward order and the rest of the window in the forward order.
        """
        if rows.empty:
            return rows
        forward_ctx, backward_ctx = self._contexts(bucket.take(rows.index.to_numpy()))
        forward_order = rows.kind.to_numpy().argsort()
        backward_order = multikey_quicksort(_pack_words(backward_ctx))
        forward_lcp = _common_prefix_lengths(forward_ctx[forward_order])
        backward_lcp = _common_prefix_lengths(backward_ctx[backward_order])
        forward_rank = forward_order.argsort()
        backward_rank = backward_order.argsort()
        bytes_before = rows.before.to_numpy()
        anchors = (rows.start + rows.before).to_numpy()
        bytes_after = rows.stop.to_numpy() - anchors
        starts, stops = anchors.copy(), anchors.copy()
        for anchor_offset in range(self.length - self.lead + 1):
            eligible = np.flatnonzero(
                (bytes_before >= anchor_offset)
                & (bytes_after >= self.length - anchor_offset)
            )
            forward_groups = (forward_lcp < self.length - anchor_offset).cumsum()[
                forward_rank[eligible]
            ]
            backward_groups = (backward_lcp < anchor_offset).cumsum()[
                backward_rank[eligible]
            ]
            duplicates = eligible[
                pd.Index(
                    forward_groups * (len(rows) + 1) + backward_groups
                ).duplicated()
            ]
            starts[duplicates] = anchors[duplicates] - anchor_offset
            stops[duplicates] = np.maximum(
                stops[duplicates], starts[duplicates] + self.length
            )
        return rows.assign(start=starts, stop=stops)[stops > starts]


def _flatten_segments(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's segments as a flat byte array, with their offsets and anchors. Requires one Arrow chunk."""
    (texts,) = bucket["text"].chunks
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2], np.uint8),
        offsets,
        offsets[:-1] + np.asarray(bucket["before"], int),
    )


def _padded_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    slices = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    slices *= np.tri(width + 1, width, -1, np.uint8)[sizes]
    return slices


def _pack_words(*arrays: np.ndarray) -> np.ndarray:
    """Concatenate each row's bytes across arrays and pack them into a column of 64-bit words, preserving sort order."""
    words = [array.view(">u8").T for array in arrays]
    return np.concatenate(
        words, out=np.empty((sum(map(len, words)), len(arrays[0])), np.uint64)
    )


def _common_prefix_lengths(sorted_rows: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix with the previous row. The last byte is padding."""
    differs = sorted_rows[1:] != sorted_rows[:-1]
    differs[:, -1] = True
    return np.concatenate([[0], differs.argmax(axis=1)])
