"""Main text extraction from HTML: boosted trees score each DOM node, then decoding selects a consistent subtree."""

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.boosting import BoostedTrees
from wardhouse.llm.dom import DomForest
from wardhouse.llm.frames import utf8_bytes
from wardhouse.llm.page_layouts import annotated_page
from wardhouse.llm.tasks import make_batch_udf, make_row_udf, broadcast_model


def generate_layout_examples(spark: SparkSession, num_pages: int = 1_500) -> DataFrame:
    """Generate annotated `html` in common layouts, for training alone or alongside hand-annotated pages."""
    return spark.range(num_pages, numPartitions=4).select(
        make_row_udf(annotated_page, "string")("id").alias("html")
    )


def fit_extractor(annotated_pages: DataFrame, max_nodes: int = 60_000) -> BoostedTrees:
    """Train a main-text node classifier on a hash-based sample of up to `max_nodes` nodes from annotated pages.

    In the `html` column, `data-main="1"` marks an element as main text and `data-main="0"` excludes part of it.
    Null or empty HTML is treated as a page without main text. Duplicate rows each count, and other columns
    are ignored. Training is deterministic. Raises ValueError on empty input.
    """

    def extract_examples(html: bytes) -> list[tuple[bytes, bool]]:
        forest = DomForest([html.decode(errors="replace")])
        return list(
            zip(map(np.ndarray.tobytes, forest.features().T), forest.labels().tolist())
        )

    nodes = annotated_pages.select(
        F.xxhash64("html").alias("page"),
        F.inline(
            make_row_udf(
                extract_examples, "array<struct<features: binary, main: boolean>>"
            )(utf8_bytes("html"))
        ),
    )
    sample = (
        nodes.orderBy(F.xxhash64("page", "features"), "main").limit(max_nodes).collect()
    )
    if not sample:
        raise ValueError("an extractor needs annotated pages to learn from")
    features = np.frombuffer(
        b"".join(row.features for row in sample), np.float32
    ).reshape(len(sample), -1)
    return BoostedTrees.fit(features.T.copy(), np.array([row.main for row in sample]))


def save_extractor(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    """Save the model to a new directory as a Parquet table with one row per tree."""
    columns = {name: list(values) for name, values in vars(model).items()}
    spark.createDataFrame(
        pa.table({"tree": np.arange(len(model.leaves)), **columns})
    ).write.parquet(path)


def load_extractor(spark: SparkSession, path: str) -> BoostedTrees:
    """Load a model written by `save_extractor`."""
    table = spark.read.parquet(path).toArrow().sort_by("tree").drop_columns("tree")
    return BoostedTrees(
        **{name: np.array(values) for name, values in table.to_pydict().items()}
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add the main `text` extracted from each page's full `html`, and its length in code points as `n_chars`.

    Character references are decoded, and blocks are joined in document order with single spaces. Scripts,
    styles and comments are always excluded. Pages are processed independently without a shuffle, so duplicate
    rows get identical results. Null or empty HTML and pages without an article produce an empty string.
    Other columns pass through unless overwritten by an output column. Empty input produces empty output.
    """
    model_broadcast = broadcast_model(pages.sparkSession, model)

    def extract_batch(html_batch: np.ndarray) -> list[str]:
        forest = DomForest(html.decode(errors="replace") for html in html_batch)
        selected = select_best_subtrees(
            forest.parents, model_broadcast.value.log_odds(forest.features())
        )
        return [
            " ".join(
                "".join(
                    compress(forest.texts[start:stop], selected[start:stop])
                ).split()
            )
            for start, stop in pairwise([*forest.roots, len(selected)])
        ]

    extracted = pages.withColumn(
        "text", make_batch_udf(extract_batch, "string")(utf8_bytes("html"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def select_best_subtrees(parents: list[int], log_odds: np.ndarray) -> list[bool]:
    """Return a mask of the most likely set of nodes in which every selected node's parent is also selected.

    Parents must precede their children, and a root is its own parent. A bottom-up pass scores each node as
    its log-odds plus its children's positive scores. A top-down pass selects a node if its score is positive
    and its parent is selected, so all text under a rejected ancestor is dropped.
    """
    subtree_scores = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    selected = [score > 0 for score in subtree_scores]
    for node, parent in enumerate(parents):
        selected[node] = selected[node] and selected[parent]
    return selected
