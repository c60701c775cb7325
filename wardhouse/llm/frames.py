"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.storage import folders

WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return text_or_empty(column).cast("binary")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if it is reused inside array functions."""
    return F.transform(F.array(value), func)[0]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` in shared storage for the application's lifetime and release its shuffle files immediately."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return folders.materialized(df)


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` that writes temporary tables, deleted when the `with` block exits."""
    with ExitStack() as stack:

        def write_temp(df: DataFrame) -> DataFrame:
            with _shuffle_cleanup_enabled(df.sparkSession):
                return stack.enter_context(folders.spooled(df))

        yield write_temp


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "record")
    with_struct = df.withColumn(name, struct_col)
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in with_struct.schema[name].dataType.names}
    ).drop(name)


def join_results(
    df: DataFrame,
    results: DataFrame,
    keys: Mapping[str, Column],
    how: str = "left",
    *,
    once: bool = False,
) -> DataFrame:
    """Join the non-key columns of `results` onto `df`. `keys` maps each join key in `results` to an expression on `df`.

    The join is null-safe. If `once` is set, `df` is deduplicated on the join keys without an extra shuffle.
    Joined columns replace existing columns with the same names; all others pass through.
    """
    join_key = unique_column_name(df, "key")
    aliases = {
        column: unique_column_name(df, f"found_{column}")
        for column in results.columns
        if column not in keys
    }
    # Cast both keys to one type first: a cast inside the join would prevent reuse of the deduplication shuffle.
    key_type = results.select(*keys).schema.simpleString()
    left_df = df.withColumn(join_key, F.struct(*keys.values()).cast(key_type))
    right_df = results.select(F.struct(*keys).cast(key_type), *aliases).toDF(
        join_key, *aliases.values()
    )
    joined = (left_df.dropDuplicates([join_key]) if once else left_df).join(
        right_df, join_key, how
    )
    return joined.withColumns(
        {column: F.col(alias) for column, alias in aliases.items()}
    ).drop(join_key, *aliases.values())
