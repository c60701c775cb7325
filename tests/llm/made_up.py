"""Synthetic documents and DataFrame helpers for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SYLLABLES = "ka lo mi ne su ra te vo chi ba dé ön ul ex ip or an yu ze qua".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to "extra" whose names collide with an operator's own, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*names, "_record", "odd.name")}
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        node in plan for node in ("BatchEval", "ArrowEval", "InArrow", "InPandas")
    )
