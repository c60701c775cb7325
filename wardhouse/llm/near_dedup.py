"""Near-duplicate detection: LSH banding of SetSketch registers, a likelihood prefilter, then exact Jaccard checks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm import setsketch
from wardhouse.llm.components import (
    connected_components,
    with_component,
    with_component_id,
)
from wardhouse.llm.frames import (
    join_results,
    utf8_bytes,
    materialize,
    with_struct_fields,
    working_tables,
)
from wardhouse.llm.hashing import hash_ngrams, hash_words, sorted_distinct
from wardhouse.llm.tasks import make_row_udf
from wardhouse.llm.tiles import (
    Member,
    compare_tiles,
    find_skewed_buckets,
    replicate_to_tiles,
)
from wardhouse.operators.joins import flag_key_exists, having_key, lookup

BLOCK_SHINGLES = 1_000_000

# A pair is verified unless its estimated similarity is this many standard errors below the threshold.
_PREFILTER_STD_ERRORS = 6
# Fixed per-member overhead added to the shingle count. Limits the number of short texts in a block.
_MEMBER_LOAD = 1000
# Sentinel `team` for all components proven mutually dissimilar. Never collides with a node id.
_DISSIMILAR = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the word shingles of two texts must have a Jaccard similarity of at least `percent`."""

    percent: int = 80
    shingle_words: int = 5
    miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if not 10 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must lie between 10 and 100, and a shingle needs a word"
            )

    @property
    def band_width(self) -> int:
        """The widest band, in registers, whose false negative rate at the threshold is at most `miss_chance`."""
        return max(
            width
            for width in range(1, 17)
            if (1 - (self.percent / 100) ** width) ** (setsketch.NUM_REGISTERS // width)
            <= self.miss_chance
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
        words = hash_words(text.lower())
        return sorted_distinct(
            hash_ngrams(words, range(min(len(words), self.shingle_words) or 1))
        )

    def sketch(self, text: bytes) -> tuple[int, bytes]:
        """Return the cardinality and SetSketch registers of the text's shingle set."""
        shingles = self.shingles(text)
        return len(shingles), setsketch.sketch(shingles).tobytes()

    def holds(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = np.count_nonzero(
            first.take(first.searchsorted(second), mode="clip") == second
        )
        return 100 * n_shared >= self.percent * (len(first) + len(second) - n_shared)

    def link_tile(
        self, left: list[Member], right: list[Member]
    ) -> Iterator[tuple[int, int]]:
        """Yield enough edges to connect all near duplicates in a tile that belong to different clusters (`team`)."""
        members = left if left is right else left + right
        registers = np.frombuffer(
            b"".join(member["registers"] for member in members), np.uint8
        )
        registers = registers.reshape(len(members), -1)
        shingle_sets = [
            np.frombuffer(member["shingles"], np.uint64) for member in members
        ]
        sizes = np.array(list(map(len, shingle_sets)))
        clusters = np.array([member["team"] for member in members])
        width = self.band_width
        threshold = self.percent / 100
        bands = (
            registers[:, : setsketch.NUM_REGISTERS // width * width]
            .copy()
            .view(f"S{width}")
        )
        cutoff = threshold - _PREFILTER_STD_ERRORS * math.sqrt(
            threshold * (1 - threshold) / setsketch.NUM_REGISTERS
        )
        labels = np.arange(len(members))
        for index, member in enumerate(left):
            start = index + 1 if left is right else len(left)
            others = start + np.flatnonzero(
                (clusters[start:] != clusters[index])
                & (labels[start:] != labels[index])
            )
            # A pair is compared only in the first band that it shares.
            others = others[
                (bands[others, : member["band"]] != bands[index, : member["band"]]).all(
                    axis=1
                )
            ]
            if not len(others):
                continue
            estimates = setsketch.estimate_similarity(
                registers[index], sizes[index], registers[others], sizes[others]
            )
            for other in others[estimates >= cutoff]:
                if labels[other] != labels[index] and self.holds(
                    shingle_sets[index], shingle_sets[other]
                ):
                    labels[labels == labels[other]] = labels[index]
                    yield member["node"], members[other]["node"]


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) into connected components of near duplicates.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the component)
    and `kept` (whether the row has that id). Words are split on ASCII whitespace, and only A-Z are
    lowercased. Exact duplicates are merged first. All members of an LSH bucket are then compared with one
    pivot, which resolves most groups in linear time. In buckets skewed by boilerplate, shingle counts
    prove most members mutually dissimilar, also in linear time. The remaining members are compared
    in tiles of about `block_shingles` shingles per block, so no edge is dropped.

    Texts are never truncated. Null, empty and blank texts have no shingles and match nothing. Rows that
    share an id are each evaluated on their own text, and duplicate rows get identical results. A null id
    is never chosen over a non-null id in its component. Other columns are ignored. Empty input gives empty output.
    """
    return _assign_duplicate_groups(docs, config, block_shingles).drop(
        "component", "digest"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by `group_near_duplicates`.

    The row with the smallest id is kept. Ties are broken by the lowest text digest.
    """
    kept = _assign_duplicate_groups(docs, config, BLOCK_SHINGLES).filter("kept")
    canonical = (
        kept.groupBy("component", "doc_id")
        .agg(F.min("digest").alias("digest"))
        .drop("component")
    )
    return join_results(
        docs,
        canonical,
        {"doc_id": F.col("doc_id"), "digest": _text_digest()},
        "inner",
        once=True,
    )


def _assign_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    hashed_docs = docs.select(
        "doc_id", _text_digest().alias("digest"), utf8_bytes("text").alias("text")
    )
    nodes = materialize(
        with_struct_fields(
            hashed_docs,
            make_row_udf(config.sketch, "n_shingles long, registers binary")("text"),
        )
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    groups = with_component_id(
        nodes, _find_components(hashed_docs, nodes, config, block_shingles)
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    is_canonical = F.col("doc_id").eqNullSafe(component_id)
    return hashed_docs.join(groups, "digest").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "component",
        "digest",
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Find components of distinct texts by comparing with bucket pivots, then across the remaining clusters."""
    with working_tables() as write_temp:
        non_pivots = write_temp(_non_pivot_members(nodes, config.band_width))
        stars = non_pivots.select(
            "pivot", F.explode(F.array("pivot", "node")).alias("node")
        )
        shingle_sets = write_temp(
            _build_shingle_sets(
                docs, nodes.join(stars.select("node").distinct(), "node"), config
            )
        )
        loads = shingle_sets.select(
            "node", (F.col("n_shingles") + _MEMBER_LOAD).alias("load")
        )

        def find_edges(members: DataFrame) -> DataFrame:
            tiles = replicate_to_tiles(members, block_shingles).join(
                shingle_sets.drop("n_shingles"), "node"
            )
            return write_temp(compare_tiles(tiles, config.link_tile, ["node", "other"]))

        is_pivot = (F.col("node") == F.col("pivot")).alias("team")
        star_members = stars.distinct().select(
            F.col("pivot").alias("bucket"), "node", F.lit(0).alias("band"), is_pivot
        )
        star_edges = find_edges(star_members.join(loads, "node"))
        clustered = with_component(non_pivots, connected_components(star_edges)).join(
            loads, "node"
        )
        members = write_temp(
            clustered.select(
                "bucket", "node", "band", "load", F.col("component").alias("team")
            )
        )
        skewed_buckets = write_temp(find_skewed_buckets(members, block_shingles))
        if not skewed_buckets.isEmpty():
            skewed_nodes = write_temp(
                having_key(members, skewed_buckets, ["bucket"])
                .select("node", "team")
                .distinct()
            )
            members = _merge_dissimilar_groups(
                members,
                skewed_buckets,
                find_dissimilar_clusters(
                    shingle_sets.join(skewed_nodes, "node"), config
                ),
            )
        return connected_components(star_edges.union(find_edges(members)))


def find_dissimilar_clusters(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Given shingle sets (`node`, `team`, `shingles`), return the clusters (`team`) proven mutually dissimilar.

    A shingle is exclusive if no other cluster contains it. Of two sets, take the one with fewer exclusive
    shingles: their intersection is at most its shared count, and their union is at least the intersection plus
    twice its exclusive count. Two sets whose Jaccard upper bounds are both below the threshold cannot match.
    """
    to_array_udf = make_row_udf(
        lambda shingles: np.frombuffer(shingles, np.int64), "array<long>"
    )
    exploded = shingle_sets.select(
        "node", "team", F.explode(to_array_udf("shingles")).alias("shingle")
    )
    is_shared = (F.min("team") != F.max("team")).alias("common")
    n_shared = F.count("common")
    below_threshold = 100 * n_shared < config.percent * (2 * F.count("*") - n_shared)
    with working_tables() as write_temp:
        shared = write_temp(exploded.groupBy("shingle").agg(is_shared).filter("common"))
        node_flags = (
            lookup(exploded, shared, ["shingle"])
            .groupBy("node", "team")
            .agg(below_threshold.alias("unlike"))
        )
        cluster_flags = node_flags.groupBy("team").agg(
            F.bool_and("unlike").alias("unlike")
        )
        return materialize(cluster_flags.filter("unlike").select("team"))


def _merge_dissimilar_groups(
    members: DataFrame, skewed_buckets: DataFrame, dissimilar: DataFrame
) -> DataFrame:
    """Merge the dissimilar clusters in each skewed bucket so they are compared only with its other members."""
    flagged = flag_key_exists(
        flag_key_exists(members, skewed_buckets, ["bucket"], "crowded"),
        dissimilar,
        ["team"],
        "unlike",
    )
    cluster_id = F.when(F.col("crowded") & F.col("unlike"), _DISSIMILAR).otherwise(
        F.col("team")
    )
    return flagged.withColumn("team", cluster_id).drop("crowded", "unlike")


def _text_digest() -> Column:
    return F.unhex(F.sha2(utf8_bytes("text"), 256))


def _non_pivot_members(nodes: DataFrame, width: int) -> DataFrame:
    """Return the members of each LSH bucket except its `pivot`, the lowest node id."""
    band_hashes = [
        F.xxhash64(F.lit(start), F.substring("registers", start + 1, width))
        for start in range(0, setsketch.NUM_REGISTERS - width + 1, width)
    ]
    members = nodes.filter(F.col("n_shingles") > 0).select(
        "node", F.posexplode(F.array(*band_hashes)).alias("band", "bucket")
    )
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    candidate_buckets = pivots.filter(F.col("size") > 1).drop("size")
    return lookup(members, candidate_buckets, ["bucket"], required=True).filter(
        F.col("node") != F.col("pivot")
    )


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute each candidate node's shingle set from the text of its first document."""
    candidate_docs = candidates.withColumnRenamed("first_id", "doc_id")
    texts = join_results(
        docs,
        candidate_docs,
        {"doc_id": F.col("doc_id"), "digest": F.col("digest")},
        "inner",
    )
    shingles_udf = make_row_udf(lambda text: config.shingles(text).tobytes(), "binary")
    return texts.dropDuplicates(["node"]).select(
        "node", "n_shingles", "registers", shingles_udf("text").alias("shingles")
    )
