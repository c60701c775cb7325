"""Remove repeated passages using a distributed suffix array.

Sampled splitters range-partition the suffixes by prefix, and each bucket is sorted within a
task (see `suffixes`). Prefixes too frequent for one bucket are salted across several, and their
suffixes that remain after the local sorts are compared across bucket boundaries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.llm.frames import (
    join_results,
    utf8_bytes,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from wardhouse.llm.hashing import mix64
from wardhouse.llm.suffixes import SPANS_SCHEMA, Windows
from wardhouse.llm.tasks import (
    limit_arrow_batch_size,
    make_row_udf,
    release_memory,
    broadcast_model,
)
from wardhouse.operators.joins import lookup

_CHUNK_BYTES = 16_384
_ANCHOR_BATCH_BYTES = 200_000
_PACK_BATCH_SIZE = 200_000
_PACKED_SCHEMA = "range int, parcel binary"
_BUCKETS_PER_TASK = 2
# Sample one in `_CHUNK_SAMPLING_FACTOR` chunks, then downsample their suffixes to about `_SAMPLES_PER_BUCKET`.
_CHUNK_SAMPLING_FACTOR = 16
_SAMPLES_PER_BUCKET = 64


@dataclass(frozen=True)
class SortLimits:
    """Memory limits for the distributed sort. They do not affect the result.

    A bucket holds about `bucket_suffixes` suffixes. Each shuffle routes to at most `fan_out` ranges so that
    payloads stay large enough to compress; more buckets require more shuffles. A corpus with more than
    `wave_buckets` buckets is sorted in several passes, which limits the size of the broadcast splitters.
    """

    bucket_suffixes: int = 80_000
    fan_out: int = 512
    wave_buckets: int = 262_144


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, limits: SortLimits = SortLimits()
) -> DataFrame:
    """Remove from each document (`doc_id`, `text`) the bytes covered by a `length`-byte substring seen earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same text. Matches are exact
    on the input's UTF-8 bytes, may overlap and never cross document boundaries. Adds `n_bytes`,
    `n_removed`, `removed_spans` (maximal runs, as `start` and `stop` byte offsets) and `kept_bytes`.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Different texts with the
    same id are ordered by hash; rows with the same id and text count as one document and get identical results.
    Other columns pass through unless an added column has the same name. Empty input gives empty output.
    """
    spans_col = unique_column_name(docs, "spans")
    remove_udf = make_row_udf(
        _remove_spans,
        "n_bytes long, n_removed long, removed_spans array<struct<start: long, stop: long>>, kept_bytes binary",
    )
    return with_struct_fields(
        _with_spans(docs, spans_col, length, limits),
        remove_udf(utf8_bytes("text"), spans_col),
    ).drop(spans_col)


def deduplicate_passages(
    docs: DataFrame, length: int = 100, limits: SortLimits = SortLimits()
) -> DataFrame:
    """Remove repeated passages from `text` as in `remove_repeated_passages`, returning only the input columns.

    Partial UTF-8 characters are dropped, as are documents reduced to whitespace.
    Documents with nothing to remove, including null and empty ones, are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    # Marked nondeterministic only to stop the optimizer from copying the UDF into the filter and running it twice.
    remove_udf = make_row_udf(
        lambda *row: _remove_spans(*row)[-1].decode(errors="ignore"), "string"
    ).asNondeterministic()
    text = F.when(F.isnull(spans_col), F.col("text")).otherwise(
        remove_udf(utf8_bytes("text"), spans_col)
    )
    deduplicated = _with_spans(docs, spans_col, length, limits).withColumn("text", text)
    return deduplicated.where(F.isnull(spans_col) | F.col("text").rlike(r"\S")).drop(
        spans_col
    )


def find_repeated_spans(
    docs: DataFrame, windows: Windows, limits: SortLimits
) -> DataFrame:
    """Return overlapping spans (`doc`, `tie`, `start`, `stop`) that together cover exactly the windows seen earlier."""
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    chunks = _split_into_chunks(docs, windows.length)
    downsample_factor = max(
        1, limits.bucket_suffixes // (_CHUNK_SAMPLING_FACTOR * _SAMPLES_PER_BUCKET)
    )
    sample = materialize(_sample_prefixes(chunks, windows, downsample_factor))
    spacing = max(
        1, limits.bucket_suffixes // (_CHUNK_SAMPLING_FACTOR * downsample_factor)
    )
    n_buckets = sample.count() // spacing + 1
    # Each shuffle keeps a copy of its pass on disk, so using as many passes as shuffles keeps disk usage constant.
    n_passes = max(
        math.ceil(n_buckets / limits.wave_buckets),
        len(_shuffle_strides(n_buckets, limits.fan_out)),
    )
    pass_splitters = (
        _choose_splitters(sample, windows, spacing, pass_id, n_passes)
        for pass_id in range(n_passes)
    )
    pass_results = (
        materialize(_run_sort_pass(chunks, windows, splitters, limits.fan_out))
        for splitters in pass_splitters
    )
    spans = reduce(DataFrame.union, pass_results)
    cross_boundary_spans = _find_cross_boundary_spans(
        spans.where(F.col("text").isNotNull()), windows.length
    )
    return spans.where(F.col("text").isNull()).drop("text").union(cross_boundary_spans)


def _with_spans(
    docs: DataFrame, spans_col: str, length: int, limits: SortLimits
) -> DataFrame:
    """Add each document's spans from `find_repeated_spans` as alternating starts and stops, or null if it has none."""
    bounds = F.flatten(F.collect_list(F.array("start", "stop"))).alias(spans_col)
    spans_by_doc = (
        find_repeated_spans(docs, Windows(length), limits)
        .groupBy("doc", "tie")
        .agg(bounds)
    )
    return join_results(docs, spans_by_doc, _document_key())


def _document_key() -> dict[str, Column]:
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        "tie": F.xxhash64(F.col("doc_id").isNull(), utf8_bytes("text")),
    }


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size so that every window lies in exactly one chunk."""
    texts = docs.select(*_document_key().values(), utf8_bytes("text")).toDF(
        "doc", "tie", "text"
    )
    last_start = F.length("text") - length
    starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(_CHUNK_BYTES))
    )
    chunk = F.substring("text", F.col("start") + 1, _CHUNK_BYTES + length - 1)
    return texts.withColumn("start", F.explode(starts)).withColumn("text", chunk)


def _suffix_tables(
    windows: Windows, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch["text"])) // _ANCHOR_BATCH_BYTES
        for start, stop in pairwise(
            [*np.unique(slice_ids, return_index=True)[1], batch.num_rows]
        ):
            yield windows.suffixes(batch.slice(start, stop - start))


def _suffix_prefixes(suffixes: pa.Table) -> np.ndarray:
    prefixes = suffixes["lead"].combine_chunks()
    return np.frombuffer(
        prefixes.buffers()[1], f"S{prefixes.type.byte_width}", len(prefixes)
    )


def _prefix_hashes(prefixes: np.ndarray) -> np.ndarray:
    """Return a hash of each prefix, used to assign suffixes to sort passes."""
    return (
        mix64(prefixes.view(np.uint64)).reshape(len(prefixes), -1).sum(axis=1) >> 1
    ).astype(np.int64)


def _position_salts(suffixes: pa.Table) -> np.ndarray:
    """Return a salt for each suffix that depends only on its position."""
    doc, tie, start = (
        np.asarray(suffixes[name]).astype(np.uint64) for name in ("doc", "tie", "start")
    )
    return (mix64(mix64(doc) + tie + start) >> 1).astype(np.int64)


def _sample_prefixes(
    chunks: DataFrame, windows: Windows, downsample_factor: int
) -> DataFrame:
    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _suffix_tables(windows, batches):
            prefixes = pa.table(
                {
                    "lead": suffixes["lead"].cast(pa.binary()),
                    "lot": _prefix_hashes(_suffix_prefixes(suffixes)),
                }
            )
            yield from prefixes.filter(
                _position_salts(suffixes) % downsample_factor == 0
            ).to_batches()

    sampled_chunks = chunks.where(
        F.xxhash64("doc", "tie", "start") % _CHUNK_SAMPLING_FACTOR == 0
    )
    return sampled_chunks.mapInArrow(sample_partition, "lead binary, lot long")


@dataclass(frozen=True)
class _Splitters:
    """Bucket upper bounds for one sort pass. A prefix selected n times is the bound of n buckets."""

    leads: np.ndarray
    first_buckets: np.ndarray
    wave: int
    waves: int

    def assign(self, suffixes: pa.Table) -> pa.Table:
        """Return this pass's suffixes with `bucket` and `straddles` (whether the prefix spans several buckets)."""
        prefixes = _suffix_prefixes(suffixes)
        splitter_index = self.leads.searchsorted(prefixes)
        first_bucket = self.first_buckets[splitter_index]
        n_buckets = np.where(
            self.leads[splitter_index] == prefixes,
            self.first_buckets[splitter_index + 1] - first_bucket,
            1,
        )
        assigned = (
            suffixes.drop_columns("lead")
            .append_column(
                "bucket", pa.array(first_bucket + _position_salts(suffixes) % n_buckets)
            )
            .append_column("straddles", pa.array(n_buckets > 1))
        )
        return assigned.filter(_prefix_hashes(prefixes) % self.waves == self.wave)


def _choose_splitters(
    sample: DataFrame, windows: Windows, spacing: int, pass_id: int, n_passes: int
) -> _Splitters:
    """Sort the pass's sampled prefixes and select every `spacing`-th one as a splitter."""
    selected = (
        sample.where(F.col("lot") % n_passes == pass_id)
        .orderBy("lead", F.monotonically_increasing_id())
        .select(
            "lead", (F.monotonically_increasing_id() % 2**33).alias("rank_in_partition")
        )
        .where(F.col("rank_in_partition") % spacing == spacing - 1)
    )
    prefix_counts = (
        materialize(selected).groupBy("lead").count().toArrow().sort_by("lead")
    )
    prefixes = np.array(
        [*prefix_counts["lead"].to_pylist(), b"\xff" * windows.lead], f"S{windows.lead}"
    )
    return _Splitters(
        prefixes,
        np.cumsum([0, *prefix_counts["count"].to_pylist(), 1]),
        pass_id,
        n_passes,
    )


def _shuffle_strides(n_buckets: int, fan_out: int) -> list[int]:
    """Return the number of buckets per range for each successive shuffle."""
    strides = [1]
    while strides[0] * fan_out < n_buckets:
        strides.insert(0, strides[0] * fan_out)
    return strides


def _run_sort_pass(
    chunks: DataFrame, windows: Windows, splitters: _Splitters, fan_out: int
) -> DataFrame:
    splitters_bc = broadcast_model(chunks.sparkSession, splitters)
    n_buckets = int(splitters.first_buckets[-1])
    coarsest_stride, *finer_strides = _shuffle_strides(n_buckets, fan_out)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_suffixes(
            map(splitters_bc.value.assign, _suffix_tables(windows, batches)),
            coarsest_stride,
        )

    def reroute(
        stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _pack_suffixes(_unpack_suffixes(batches), stride)

    def sort_bucket(packed: pa.Table) -> pa.Table:
        spans = windows.repeats(
            pa.concat_tables(_unpack_suffixes(packed.to_batches())).combine_chunks()
        )
        release_memory()
        return spans

    packed = chunks.mapInArrow(route, _PACKED_SCHEMA)
    for stride in finer_strides:
        # Salt by source partition, not by content: a retried task may pack the same suffixes into different payloads.
        salted = packed.repartition(
            "range", F.spark_partition_id() % (stride * fan_out)
        )
        packed = salted.sortWithinPartitions("range").mapInArrow(
            partial(reroute, stride), _PACKED_SCHEMA
        )
    partitioned = packed.repartitionById(
        math.ceil(n_buckets / _BUCKETS_PER_TASK), "range"
    )
    return partitioned.groupBy("range").applyInArrow(
        sort_bucket, from_arrow_schema(SPANS_SCHEMA)
    )


def _pack_suffixes(tables: Iterator[pa.Table], stride: int) -> Iterator[pa.RecordBatch]:
    """Pack suffixes into one compressed row per range, which takes a third of the space of one row per suffix."""
    release_memory()
    buffer, n_rows = [], 0
    for table in tables:
        buffer.append(table)
        n_rows += table.num_rows
        if n_rows >= _PACK_BATCH_SIZE:
            yield _flush_suffix_buffer(buffer, stride)
            n_rows = 0
    if n_rows:
        yield _flush_suffix_buffer(buffer, stride)
    release_memory()


def _flush_suffix_buffer(buffer: list[pa.Table], stride: int) -> pa.RecordBatch:
    """Serialize the buffered suffixes into one payload per range. Clears `buffer` once concatenated to free memory."""
    suffixes = pa.concat_tables(buffer).combine_chunks()
    buffer.clear()
    ranges = np.asarray(suffixes["bucket"]) // stride
    order = ranges.argsort(kind="stable")
    range_ids, offsets = np.unique(ranges[order], return_index=True)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for row_indices in np.split(order, offsets[1:]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, suffixes.schema, options=options) as stream:
            stream.write(suffixes.take(row_indices))
        payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {"range": range_ids.astype(np.int32), "parcel": pa.array(payloads, pa.binary())}
    )


def _unpack_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for payload in batch["parcel"]:
            yield pa.ipc.open_stream(payload.as_py(), options=options).read_all()


def _find_cross_boundary_spans(segments: DataFrame, length: int) -> DataFrame:
    """Return a span for every occurrence of a window in the text segments except its earliest."""
    windows = segments.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length("text") - length))
    ).select(
        F.substring("text", F.col("offset") + 1, length).alias("window"),
        F.struct("doc", "tie", (F.col("start") + F.col("offset")).alias("start")).alias(
            "place"
        ),
    )
    earliest = windows.groupBy("window").agg(
        F.min("place").alias("earliest"), F.count("*").alias("places")
    )
    # Avoid a broadcast join: Spark estimates both sides from `segments`, but they are many times larger.
    return (
        lookup(
            windows,
            earliest.where(F.col("places") > 1).hint("merge"),
            ["window"],
            required=True,
        )
        .where(F.col("place") > F.col("earliest"))
        .select("place.*", (F.col("place.start") + length).alias("stop"))
    )


def _remove_spans(
    text: bytes, bounds: np.ndarray | None
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    """Merge spans, given as alternating starts and stops, into maximal runs and remove them from the text."""
    if bounds is None:
        return len(text), 0, [], text
    starts, stops = np.sort(bounds[::2]), np.sort(bounds[1::2])
    has_gap = starts[1:] > stops[:-1]
    starts, stops = (
        starts[np.append(True, has_gap)].tolist(),
        stops[np.append(has_gap, True)].tolist(),
    )
    kept_bytes = b"".join(
        text[start:stop] for start, stop in zip([0, *stops], [*starts, len(text)])
    )
    return len(text), len(text) - len(kept_bytes), list(zip(starts, stops)), kept_bytes
