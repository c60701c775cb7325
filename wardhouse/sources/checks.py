"""Validate source extracts against their declared schema and key."""

from functools import reduce
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.polls import POLLED_AT
from wardhouse.operators.sets import union_all
from wardhouse.plans.parallel import run_in_parallel
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import SourceTable


class InvalidExtractError(Exception):
    """Raised when an extract violates its declared schema or key."""


def check_schema(source: Extracts, table: SourceTable) -> None:
    """Raise if any file with recent rows is missing a declared column or has a type mismatch.

    Reading with an explicit schema would silently fill a missing column with nulls, and schema inference
    for the whole extract samples only one file. Instead, Spark tasks merge the Parquet footers, which fails on
    conflicting types, and look for all-null columns. Only files flagged by these checks are inspected individually.
    """
    spark, path = source.spark, source.path(table)
    expected_types = {name: table.type_of(name) for name in table.schema.names}
    inferred_types = dict(spark.read.parquet(path).dtypes)

    def check_types(actual_types: dict[str, str], location: str) -> None:
        invalid_cols = [
            name
            for name in expected_types
            if actual_types.get(name) != expected_types[name]
        ]
        if invalid_cols:
            errors = (
                f"{name} is {actual_types.get(name, 'missing')}, not {expected_types[name]}"
                for name in invalid_cols
            )
            raise InvalidExtractError(f"{location}: " + "; ".join(errors))

    def check_file(file_path: str) -> None:
        partition_types = {
            name: dtype
            for name, dtype in inferred_types.items()
            if f"/{name}=" in file_path
        }
        check_types(
            partition_types | dict(spark.read.parquet(file_path).dtypes), file_path
        )

    def collect_file_paths(files_df: DataFrame) -> list[str]:
        return sorted(
            unquote(row.file_path)
            for row in files_df.select("file_path").distinct().collect()
        )

    check_types(inferred_types, table.name)
    df = union_all(
        scan.select("*", "_metadata.file_path") for scan in source.recent_scans(table)
    )
    # An incremental run lists one night's files; a full run uses the extract's directory instead.
    if not (recent_paths := collect_file_paths(df) if source.is_windowed else [path]):
        return
    try:
        check_types(
            inferred_types
            | dict(spark.read.parquet(*recent_paths, mergeSchema=True).dtypes),
            table.name,
        )
        flagged_df = (
            df.groupBy("file_path")
            .agg(F.least(*map(F.count, expected_types)).alias("values"))
            .filter("values = 0")
        )
    except (InvalidExtractError, Py4JJavaError, PySparkException):
        flagged_df = df
    run_in_parallel(spark, check_file, collect_file_paths(flagged_df))


def check_poll_key(source: Extracts, table: SourceTable) -> None:
    """Raise if a recent poll has a row without its key, or different rows for one key."""
    df = source.recent_rows(table)
    poll_key_cols = [*table.key, POLLED_AT]
    # Shuffle a hash instead of the full row. xxhash64 ignores nulls, so include each column's null flag.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    poll_keys_df = (
        df.select(*poll_key_cols, row_hash.alias("digest"))
        .groupBy(*poll_key_cols)
        .agg((F.min("digest") != F.max("digest")).alias("rows_differ"))
    )
    violations_df = poll_keys_df.filter(
        reduce(or_, map(F.isnull, poll_key_cols), F.col("rows_differ"))
    )
    first_violation = violations_df.agg(F.min(F.struct(*poll_key_cols))).first()[0]
    if first_violation is not None:
        key = first_violation.asDict()
        reason = (
            "a row lacks its key"
            if None in key.values()
            else "a poll holds different rows for one key"
        )
        raise InvalidExtractError(f"{table.name}: {reason}: {key}")
