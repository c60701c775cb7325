"""Weighted source mixing by sampling blocks of words, using only native Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.frames import (
    WORD,
    join_results,
    materialize,
    text_or_empty,
    unique_column_name,
    evaluate_once,
)

MAX_SOURCES = 1_000_000

_DOCUMENTS_PER_BUCKET = 2_000
_SHUFFLE_ROUNDS = 24


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` are assigned cyclically to sources sorted by code point, nulls last. The total word budget,
    `budget` times the corpus word count, is split by weight. Each source is capped at `max_epochs` times its
    own word count, and any excess is redistributed to the others. Output shards contain `shard_blocks`
    blocks of `block_words` words.
    """

    weights: Sequence[float] = (1,)
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                *self.weights,
                self.budget,
                self.max_epochs,
                self.block_words,
                self.shard_blocks,
            )
            <= 0
        ):
            raise ValueError("weights, budget, epochs and sizes must be positive")


@dataclass(frozen=True)
class MixResult:
    """A data mix, represented as three tables that share the join key `source_no`.

    `sources` has one row per `source`, with its `source_size` and `target`. `packed` has one row per input
    row: `doc_id`, `fingerprint`, `size`, and the `offset` of its first word in its source's word stream.
    `placements` maps word ranges (`offset`, `first_word`, `words`) to an output `shard` and `slot`, and
    records the source `epoch`.
    """

    sources: DataFrame
    packed: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, `target` and `taken` (words sampled, including repeats)."""
        sampled_counts = self.placements.groupBy("source_no", "offset").agg(
            F.sum("words").alias("taken")
        )
        return (
            self.packed.join(sampled_counts, ["source_no", "offset"], "left")
            .join(self.sources, "source_no")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                F.coalesce("taken", F.lit(0)).alias("taken"),
                "source",
            )
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled document and epoch, with the columns of `docs` and `text` cut to the sampled words."""
        spans_col = unique_column_name(docs, "runs")
        spans = F.sort_array(F.collect_list(F.struct("first_word", "words")))
        doc_spans = (
            self.placements.groupBy("doc_id", "fingerprint", "offset", "size", "epoch")
            .agg(F.when(F.sum("words") < F.col("size"), spans).alias(spans_col))
            .select("doc_id", "fingerprint", spans_col)
        )
        sampled_docs = join_results(
            docs,
            doc_spans,
            {"doc_id": F.col("doc_id"), "fingerprint": _fingerprint()},
            "inner",
            once=True,
        )
        text = F.when(F.isnull(spans_col), F.col("text")).otherwise(
            _slice_words(F.col(spans_col))
        )
        return sampled_docs.withColumn("text", text).drop(spans_col)


def mix_sources(docs: DataFrame, config: MixConfig) -> MixResult:
    """Mix documents (`doc_id`, `source`, `text`) so each source contributes its target, rounded to whole words.

    Each source's documents are concatenated in hash order and split into blocks. Block counts are sampled
    per output shard and source. The resulting slots are mapped through a pseudorandom permutation of the
    source's blocks, reseeded each epoch, and joined to the blocks by index. Document text is never
    shuffled, and the result is deterministic. Raises ValueError for more than `MAX_SOURCES` sources.

    Null and blank texts have no words and are never sampled; long texts span multiple blocks. Null sources
    and ids are treated as ordinary values. Duplicate rows and ids count as separate documents. Other columns
    are only used to distinguish rows. Empty input produces empty tables.
    """
    word_count = F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("long")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            _fingerprint().alias("fingerprint"),
            word_count.alias("size"),
        )
    )
    source_totals = materialize(
        doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("rows")
        )
    )
    if source_totals.count() > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    sources = materialize(_allocate_targets(source_totals, config))
    packed = materialize(_pack_documents(doc_sizes, sources, config.seed))
    # Materialize, or Spark would estimate the size from the small pre-explode counts and broadcast the blocks.
    sampled_blocks = materialize(_sample_blocks(sources, config))
    return MixResult(
        sources, packed, _place_documents(packed, sampled_blocks, config.block_words)
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of [0, `size`) seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _fingerprint() -> Column:
    return F.xxhash64("text", F.to_json(F.struct("*").dropFields("text")))


def _slice_words(spans: Column) -> Column:
    """Extract the words of `text` covered by `spans`, preserving each word's trailing whitespace."""
    tokens = F.regexp_extract_all("text", F.lit(rf"{WORD}\s*"), 0)
    slices = evaluate_once(
        tokens,
        lambda words: F.transform(
            spans, lambda span: F.slice(words, span.first_word + 1, span.words)
        ),
    )
    return F.array_join(F.flatten(slices), "")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _div(dividend + (divisor - 1), divisor)


def _repartition_for_explode(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition before an explode. The explicit partition count stops AQE from coalescing the small input into one task."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def _allocate_targets(source_totals: DataFrame, config: MixConfig) -> DataFrame:
    """Number the sources and allocate targets by water-filling: the lowest capacity-to-weight ratios saturate first."""
    weights = F.array(*(F.lit(float(weight)) for weight in config.weights))
    numbered = source_totals.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    weight = weights[F.col("source_no") % len(config.weights)]
    capacity = F.col("source_size") * config.max_epochs
    fill_window = Window.orderBy(capacity / weight, "source_no")
    global_window = Window.partitionBy()
    remaining_budget = F.sum("source_size").over(global_window) * config.budget - (
        F.sum(capacity).over(fill_window) - capacity
    )
    remaining_weight = F.sum(weight).over(global_window) - (
        F.sum(weight).over(fill_window) - weight
    )
    # Each level assumes exactly the preceding sources are saturated. It rises while that holds, then falls, so take the max.
    return (
        numbered.withColumn("level", remaining_budget / remaining_weight)
        .withColumn(
            "target",
            F.least(
                capacity.cast("double"), weight * F.max("level").over(global_window)
            ),
        )
        .drop("level")
    )


def _pack_documents(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Compute each document's word offset in its source. Prefix sums are bucketed (`lane`) to avoid skew from hot sources."""
    bucket_counts = sources.select(
        "source",
        "source_no",
        _ceil_div(F.col("rows"), _DOCUMENTS_PER_BUCKET).alias("lanes"),
    )
    bucketed = join_results(
        doc_sizes, bucket_counts, {"source": F.col("source")}
    ).withColumn("lane", F.pmod(F.xxhash64("fingerprint", F.lit(seed)), F.col("lanes")))
    bucket_offsets = (
        bucketed.groupBy("source_no", "lane")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "lane_start",
            F.sum("words").over(Window.partitionBy("source_no").orderBy("lane"))
            - F.col("words"),
        )
    )
    bucket_window = Window.partitionBy("source_no", "lane").orderBy(
        F.xxhash64(F.lit(seed), "fingerprint"), "doc_id"
    )
    end_offset = F.col("lane_start") + F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(bucket_offsets, ["source_no", "lane"]).select(
        "doc_id",
        "fingerprint",
        "source_no",
        "size",
        F.when(F.col("size") > 0, end_offset - F.col("size")).alias("offset"),
    )


def _sample_blocks(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a source word range (`block`, `start`, `stop`, `epoch`) to each `slot` of each `shard`."""
    block_words = config.block_words
    source_size = F.col("source_size")
    target_words = F.round("target").cast("long")
    blocks_per_epoch = _ceil_div(source_size, block_words)
    quota = _div(target_words, source_size) * blocks_per_epoch + _ceil_div(
        target_words % source_size, block_words
    )
    counts = _shard_counts(
        sources.filter(target_words > 0).select("source_no", quota.alias("quota")),
        config,
    )
    count = F.col("count")
    slots = (
        counts.withColumn(
            "first_slot",
            F.sum(count).over(Window.partitionBy("shard").orderBy("source_no")) - count,
        )
        .withColumn("shard_slots", F.sum(count).over(Window.partitionBy("shard")))
        .withColumn(
            "first_draw",
            F.sum(count).over(Window.partitionBy("source_no").orderBy("shard")) - count,
        )
        .join(sources, "source_no")
        .transform(_repartition_for_explode, "shard", "source_no")
        .withColumn("step", F.explode(F.sequence(F.lit(0), count - 1)))
    )
    sample_idx = F.col("first_draw") + F.col("step")
    epoch = _div(sample_idx, blocks_per_epoch)
    idx_in_epoch = sample_idx % blocks_per_epoch
    full_blocks = _div(source_size, block_words)
    # A source's partial block comes last in every epoch, and its final sampled block is truncated to the target.
    key = F.xxhash64(F.lit(config.seed), "source_no", epoch)
    block = F.when(
        idx_in_epoch < full_blocks, permute_index(idx_in_epoch, full_blocks, key)
    ).otherwise(idx_in_epoch)
    word_count = F.least(
        F.lit(block_words),
        F.least(source_size, target_words - epoch * source_size)
        - idx_in_epoch * block_words,
    )
    slot = permute_index(
        F.col("first_slot") + F.col("step"),
        F.col("shard_slots"),
        F.xxhash64("shard", F.lit(config.seed)),
    )
    start = F.col("block") * block_words
    return (
        slots.select("source_no", "shard", slot, epoch, block, word_count)
        .toDF("source_no", "shard", "slot", "epoch", "block", "words")
        .withColumns({"start": start, "stop": start + F.col("words")})
        .drop("words")
    )


def _shard_counts(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Sample block counts per shard and source from a multinomial conditioned on the source quotas.

    Independent sampling would miss the targets and exceed the epoch limit. Randomly permuting one index
    (`ticket`) per required block gives the same distribution, conditioned on every quota being met.
    """
    quota = F.col("quota")
    batch_size = config.shard_blocks
    batches = quotas.select(
        "source_no",
        quota,
        (F.sum(quota).over(Window.orderBy("source_no")) - quota).alias("first_ticket"),
        F.sum(quota).over(Window.partitionBy()).alias("tickets"),
    ).withColumn("batch", F.explode(F.sequence(F.lit(0), quota - 1, F.lit(batch_size))))
    block_indices = _repartition_for_explode(batches, "source_no", "batch").withColumn(
        "ticket",
        F.explode(F.sequence("batch", F.least(F.col("batch") + batch_size, quota) - 1)),
    )
    position = permute_index(
        F.col("first_ticket") + F.col("ticket"), F.col("tickets"), F.lit(config.seed)
    )
    return block_indices.groupBy(
        "source_no", _div(position, config.shard_blocks).alias("shard")
    ).count()


def _place_documents(
    packed: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    offset = F.col("offset")
    end = F.col("offset") + F.col("size")
    overlaps = packed.withColumn(
        "block",
        F.explode(F.sequence(_div(offset, block_words), _div(end - 1, block_words))),
    )
    start = F.greatest(offset, "start")
    stop = F.least(end, "stop")
    return (
        overlaps.join(sampled_blocks, ["source_no", "block"])
        .filter(start < stop)
        .withColumns(
            {
                "first_word": (start - offset).cast("int"),
                "words": (stop - start).cast("int"),
            }
        )
        .drop("start", "stop")
    )
