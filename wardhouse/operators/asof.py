"""As-of (point-in-time) join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.joins import lookup

_BUCKET = "_bucket"
_FINAL_BUCKET = "_final_bucket"
_SLOT = "_slot"
_VALID_UNTIL = "_until"


def asof_join(
    df: DataFrame,
    history: DataFrame,
    join_keys: Sequence[str],
    time: str,
    known_at: str,
    bucket_days: int = 7,
) -> DataFrame:
    """Left-join each row to the `history` rows with the same key and the latest `known_at` at or before its `time`.

    Ties produce one output row each. Unmatched rows are kept with nulls, and null keys and timestamps
    never match.

    History timestamps are converted to validity periods and assigned to the time buckets they overlap.
    Each row is compared only with the periods for its key and bucket, at most one of which matches. This
    avoids sorting `df` per key or joining each row to all of its earlier history. Choose `bucket_days`
    so that a bucket contains few distinct timestamps per key.
    """

    def to_bucket(column: str) -> Column:
        return F.floor(F.unix_date(F.to_date(column)) / bucket_days)

    timestamps = (
        history.select(*join_keys, known_at)
        .dropna()
        .distinct()
        .withColumn(_BUCKET, to_bucket(known_at))
    )
    # History is constant after a key's last timestamp, so later buckets are clamped to the one that follows it.
    final_buckets = timestamps.groupBy(*join_keys).agg(
        (F.max(_BUCKET) + 1).alias(_FINAL_BUCKET)
    )
    bucket_key = F.struct(
        *join_keys, F.least(to_bucket(time), _FINAL_BUCKET).alias(_BUCKET)
    )
    bucketed = lookup(df, final_buckets, join_keys).withColumn(_SLOT, bucket_key)

    periods = _build_validity_periods(timestamps, join_keys, known_at)
    in_period = (F.col(time) >= F.col(known_at)) & (
        F.isnull(_VALID_UNTIL) | (F.col(time) < F.col(_VALID_UNTIL))
    )
    joined = bucketed.join(
        periods, (bucketed[_SLOT] == periods[_SLOT]) & in_period, "left"
    )
    return lookup(
        joined.drop(_SLOT, _FINAL_BUCKET, _VALID_UNTIL), history, [*join_keys, known_at]
    )


def _build_validity_periods(
    timestamps: DataFrame, join_keys: Sequence[str], known_at: str
) -> DataFrame:
    """Build periods per key and bucket from its timestamps and the latest earlier one, each valid until the next."""
    next_bucket = F.col(_BUCKET) + 1
    next_nonempty_bucket = F.lead(_BUCKET).over(
        Window.partitionBy(*join_keys).orderBy(_BUCKET)
    )
    forward_filled = (
        timestamps.groupBy(*join_keys, _BUCKET)
        .agg(F.max(known_at).alias(known_at))
        .withColumn(
            _BUCKET,
            F.sequence(next_bucket, F.coalesce(next_nonempty_bucket, next_bucket)),
        )
        .withColumn(_BUCKET, F.explode(_BUCKET))
    )
    valid_until = F.lead(known_at).over(
        Window.partitionBy(*join_keys, _BUCKET).orderBy(known_at)
    )
    return timestamps.unionByName(forward_filled).select(
        F.struct(*join_keys, _BUCKET).alias(_SLOT),
        known_at,
        valid_until.alias(_VALID_UNTIL),
    )
