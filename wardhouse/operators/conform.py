"""Schema enforcement and row-level validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_OCCURRENCE = "_occurrence"


def conform_to_schema(
    df: DataFrame, schema: StructType, *, lenient: bool = False
) -> DataFrame:
    """Select exactly the columns of `schema`, in schema order and cast to the declared types.

    A missing column or a failed cast raises an error, or yields null if `lenient`.
    """
    cast = "TRY_CAST" if lenient else "CAST"
    missing_cols = set(schema.names) - set(df.columns) if lenient else set()
    select_exprs = []
    for field in schema:
        value = "NULL" if field.name in missing_cols else f"`{field.name}`"
        select_exprs.append(
            f"{cast}({value} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*select_exprs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return conform_to_schema(spark.range(0).select(), schema, lenient=True).limit(0)


def fail_on_condition(
    df: DataFrame, condition: Column, error_prefix: str, context_cols: Sequence[str]
) -> DataFrame:
    """Pass rows through unchanged, but fail the job if one matches `condition`, reporting its `context_cols`.

    The check is evaluated lazily by whichever job reads the rows, so it needs no extra scan.
    """
    message = F.concat(F.lit(f"{error_prefix}: "), F.to_json(F.struct(*context_cols)))
    return df.filter(F.when(condition, F.raise_error(message)).otherwise(True))


def require_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pass rows through unchanged, but fail the job on a duplicate key. Nulls compare as equal."""
    numbered_df = df.withColumn(
        _OCCURRENCE, F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    )
    return fail_on_condition(
        numbered_df, F.col(_OCCURRENCE) > 1, "more than one row for a key", key
    ).drop(_OCCURRENCE)
