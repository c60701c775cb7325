"""Change detection between a batch and a stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.joins import join_records
from wardhouse.operators.sets import union_all

CHANGE_TYPE = "change_type"
INSERTED = "inserted"
MODIFIED = "modified"
UNCHANGED = "unchanged"

_STORED_VALUES = "_stored_values"
_IS_IN_BATCH = "_is_delivered"
_PLACE = "_place"


def detect_changes(
    batch_df: DataFrame,
    stored_df: DataFrame,
    key: Sequence[str],
    *,
    compare: Sequence[str] | None = None,
    newer_by: str | None = None,
    keep_old: Sequence[str] = (),
    null_in_key: bool = True,
) -> DataFrame:
    """Label each batch row 'inserted', 'modified' or 'unchanged' in a new `change_type` column.

    A row is inserted if its key is not in `stored_df`, and modified if it differs from the stored row in any
    `compare` column (default: all non-key columns). Comparisons use typed values rather than hashes and are
    null-safe, including on the key. With `newer_by`, a row is modified only if that column has increased, and
    no other stored column is read for the comparison. Each `keep_old` column of the stored row is added as
    `old_<name>`. Disabling `null_in_key` avoids reshuffling inputs that are already partitioned by the key.
    """
    if newer_by is not None:
        compare = [newer_by]
    elif compare is None:
        compare = [name for name in batch_df.columns if name not in key]
    values = F.struct(*compare)
    old_df = stored_df.select(
        *key,
        values.alias(_STORED_VALUES),
        *(F.col(name).alias(f"old_{name}") for name in keep_old),
    )
    old_values = F.col(_STORED_VALUES)
    is_modified = values != old_values if newer_by is None else values > old_values
    change_type = (
        F.when(old_values.isNull(), INSERTED)
        .when(is_modified, MODIFIED)
        .otherwise(UNCHANGED)
    )
    joined_df = join_records(batch_df, old_df, key, "left", null_safe=null_in_key)
    return joined_df.withColumn(CHANGE_TYPE, change_type).drop(_STORED_VALUES)


def detect_latest_changes(
    batch_df: DataFrame,
    stored_df: DataFrame,
    key: Sequence[str],
    newer_by: str,
    num_partitions: int,
    keep_old: Sequence[str] = (),
) -> DataFrame:
    """Return the latest batch row per key by `newer_by`, labelled as in `detect_changes` using that column.

    Both inputs share a single shuffle, which also range-partitions the result by key into `num_partitions`.
    All rows for a key go to one task, so the inputs must not have hot keys.
    """
    old_df = stored_df.select(*key, F.struct(newer_by, *keep_old).alias(_STORED_VALUES))
    combined_df = union_all([batch_df, old_df]).repartitionByRange(num_partitions, *key)
    # Within each key, the stored row sorts first, immediately followed by the latest batch row.
    window = Window.partitionBy(*key).orderBy(_IS_IN_BATCH, F.desc(newer_by))
    ranked_df = combined_df.withColumn(
        _IS_IN_BATCH, F.isnull(_STORED_VALUES)
    ).withColumns(
        {
            _PLACE: F.row_number().over(window),
            _STORED_VALUES: F.lag(_STORED_VALUES).over(window),
        }
    )
    old_values = F.col(_STORED_VALUES)
    latest_df = ranked_df.filter(
        F.col(_IS_IN_BATCH) & ((F.col(_PLACE) == 1) | old_values.isNotNull())
    )
    is_newer = F.struct(newer_by) > F.struct(old_values[newer_by].alias(newer_by))
    change_type = (
        F.when(old_values.isNull(), INSERTED)
        .when(is_newer, MODIFIED)
        .otherwise(UNCHANGED)
    )
    old_cols = (old_values[name].alias(f"old_{name}") for name in keep_old)
    return latest_df.select(
        *batch_df.columns, *old_cols, change_type.alias(CHANGE_TYPE)
    )


def change_counts() -> list[Column]:
    """Return one row-count aggregate per change type, aliased to that type."""
    return [
        F.expr(f"count_if({CHANGE_TYPE} = '{kind}') AS {kind}")
        for kind in (INSERTED, MODIFIED, UNCHANGED)
    ]
