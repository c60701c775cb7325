"""Merging any number of polls into a table in one pass, as if they were loaded sequentially.

Each operator takes the stored rows and a batch of polls, and returns only the rows to write, with
their `change_type`. A key's stored row is the first entry in its timeline. Polls that are not newer
than the stored row are ignored, which makes loads idempotent.

Rows are deduplicated before the shuffle, so a timeline has at most one entry per poll. Its length
is bounded by the polling schedule, not by the row count of a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardhouse.functions.values import holds, int_flag, null_to_zero
from wardhouse.operators.changes import (
    CHANGE_TYPE,
    INSERTED,
    MODIFIED,
    UNCHANGED,
    change_counts,
)
from wardhouse.operators.conform import fail_on_condition
from wardhouse.operators.joins import join_records
from wardhouse.operators.sets import union_all

POLLED_AT = "polled_at"

INSERT_STAMP = "insert_stamp"
UPDATE_STAMP = "update_stamp"

SCD_START = "scd_start"
SCD_END = "scd_end"
SCD_ACTIVE = "scd_active"

ACCEPTED_AT = "accepted_at"
LAST_POLLED_AT = "last_polled_at"
REFUSED_POLLS = "refused_polls"
NEWLY_REFUSED = "newly_refused"

_DUPLICATE_COUNT = "_copies"
_IS_STORED = "_is_stored"
_STORED_AT = "_stored_at"
_IS_CONFLICT = "_is_conflict"
_IS_CHANGE = "_is_change"
_IS_LAST = "_is_last"
_IS_REFUSED = "_is_refused"
_OUTCOME = "_outcome"


def _poll_order_window(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).orderBy(POLLED_AT)


def _is_first_or_changed(
    columns: Sequence[str], key: Sequence[str], order: Sequence[str] = (POLLED_AT,)
) -> Column:
    """Return whether a row is the first for its key or differs from the previous row (null-safe)."""

    def quote_columns(names: Sequence[str]) -> str:
        return ", ".join(f"`{name}`" for name in names)

    # Compare columns individually: lagging a struct of them would add a second copy of each row to the shuffle.
    window = f"OVER (PARTITION BY {quote_columns(key)} ORDER BY {quote_columns(order)})"
    change_conditions = [
        f"`{name}` IS DISTINCT FROM lag(`{name}`) {window}" for name in columns
    ]
    return F.expr(" OR ".join([f"row_number() {window} = 1", *change_conditions]))


def _build_timelines(
    stored_df: DataFrame,
    stored_at: Column,
    polls_df: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Union each key's stored row, dated `stored_at`, with its distinct later polls, flagging `tracked_cols` changes."""
    baseline_df = stored_df.withColumns({POLLED_AT: stored_at, _IS_STORED: F.lit(True)})
    # The stored row sorts after the polls it already reflects, so the first new poll is compared against it.
    order = (POLLED_AT, _IS_STORED)
    window = Window.partitionBy(*key).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_stored = F.col(_IS_STORED)
    polled_at = F.col(POLLED_AT)
    combined_df = union_all(
        [polls_df.distinct().withColumn(_IS_STORED, F.lit(False)), baseline_df]
    ).withColumns(
        {
            _STORED_AT: F.max(F.when(is_stored, polled_at)).over(unbounded_window),
            _IS_CONFLICT: ~is_stored & (F.lag(polled_at).over(window) == polled_at),
            _IS_CHANGE: _is_first_or_changed(tracked_cols, key, order),
        }
    )
    valid_df = fail_on_condition(
        combined_df,
        F.col(_IS_CONFLICT),
        "a poll holds different rows for one key",
        [*key, POLLED_AT],
    )
    return valid_df.filter(
        f"{_IS_STORED} OR {_STORED_AT} IS NULL OR {POLLED_AT} > {_STORED_AT}"
    ).drop(_IS_CONFLICT)


def _drop_unchanged_polls(timelines_df: DataFrame) -> DataFrame:
    """Keep the stored rows and any polls that start a timeline or change a tracked column."""
    return timelines_df.filter(f"{_IS_STORED} OR {_IS_CHANGE}").drop(_IS_CHANGE)


def _value_columns(polls_df: DataFrame, key: Sequence[str]) -> list[str]:
    return [name for name in polls_df.columns if name != POLLED_AT and name not in key]


def _key_change_type() -> Column:
    return F.when(F.isnull(_STORED_AT), INSERTED).otherwise(MODIFIED).alias(CHANGE_TYPE)


def find_late_polls(
    stored_df: DataFrame, stored_at: Column, polls_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return late-arriving polls: those older than the latest `stored_at` for their key."""
    latest_df = stored_df.groupBy(*key).agg(F.max(stored_at).alias(_STORED_AT))
    return (
        join_records(polls_df, latest_df, key, "inner")
        .filter(F.col(POLLED_AT) < F.col(_STORED_AT))
        .drop(_STORED_AT)
    )


def compute_poll_metrics(polls_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count `source_rows` per poll, split into duplicate (`repeated_rows`), inserted, modified and unchanged rows."""
    deduplicated_df = polls_df.groupBy(*polls_df.columns).agg(
        F.count("*").alias(_DUPLICATE_COUNT)
    )
    change_type = (
        F.when(F.row_number().over(_poll_order_window(key)) == 1, INSERTED)
        .when(_is_first_or_changed(_value_columns(polls_df, key), key), MODIFIED)
        .otherwise(UNCHANGED)
    )
    return (
        deduplicated_df.withColumn(CHANGE_TYPE, change_type)
        .groupBy(POLLED_AT)
        .agg(
            F.sum(_DUPLICATE_COUNT).alias("source_rows"),
            (F.sum(_DUPLICATE_COUNT) - F.count("*")).alias("repeated_rows"),
            *change_counts(),
        )
    )


def upsert_polls(
    stored_df: DataFrame, polls_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert polls, overwriting a key's row whenever its values change and recording the poll timestamp.

    `insert_stamp` is the time of the key's first poll; `update_stamp` is the time of its last actual change.
    """
    value_cols = _value_columns(polls_df, key)
    timelines_df = _build_timelines(
        stored_df, F.coalesce(UPDATE_STAMP, INSERT_STAMP), polls_df, key, value_cols
    )
    window = _poll_order_window(key)
    timestamped_df = _drop_unchanged_polls(timelines_df).withColumns(
        {
            INSERT_STAMP: F.first(F.coalesce(INSERT_STAMP, POLLED_AT)).over(window),
            UPDATE_STAMP: F.when(F.row_number().over(window) > 1, F.col(POLLED_AT)),
            _IS_LAST: F.lead(POLLED_AT).over(window).isNull(),
        }
    )
    changed_df = timestamped_df.filter(f"{_IS_LAST} AND NOT {_IS_STORED}")
    return changed_df.select(
        *key, *value_cols, INSERT_STAMP, UPDATE_STAMP, _key_change_type()
    )


def upsert_guarded_polls(
    stored_df: DataFrame,
    polls_df: DataFrame,
    key: Sequence[str],
    is_protected: Column,
    guard_cols: Sequence[str],
) -> DataFrame:
    """Upsert polls, rejecting any that would overwrite a protected row with an unprotected one.

    Protection applies as long as `guard_cols` are unchanged. `accepted_at` is the time of the last
    accepted poll and `last_polled_at` the time of the last poll seen. `refused_polls` is the cumulative
    rejection count, and `newly_refused` is the count for this batch.
    """
    timelines_df = _build_timelines(
        stored_df, F.col(LAST_POLLED_AT), polls_df, key, guard_cols
    )

    def last_time(condition: Column) -> Column:
        return F.max(F.when(condition, F.col(POLLED_AT))).over(_poll_order_window(key))

    # A rejected poll matches the stored row on `guard_cols`, so runs of equal values in the timeline
    # are also runs in the table. Once a row is protected, it stays protected until the run ends.
    is_rejected = ~holds(is_protected) & holds(
        last_time(is_protected) >= last_time(F.col(_IS_STORED) | F.col(_IS_CHANGE))
    )
    flagged_df = timelines_df.withColumns(
        {_IS_REFUSED: is_rejected, ACCEPTED_AT: F.coalesce(ACCEPTED_AT, POLLED_AT)}
    )
    row = F.struct(*_value_columns(polls_df, key), ACCEPTED_AT)
    last_accepted = F.max_by(row, F.when(~F.col(_IS_REFUSED), F.col(POLLED_AT)))
    return _resolve_timelines(
        flagged_df,
        key,
        F.struct(last_accepted.alias("row"), F.count_if(_IS_REFUSED).alias("refused")),
    )


def upsert_lifecycle_polls(
    stored_df: DataFrame,
    polls_df: DataFrame,
    key: Sequence[str],
    late_key: str,
    is_open: Column,
) -> DataFrame:
    """Upsert records where one key column, `late_key`, is only assigned later in their lifecycle.

    While the stored row `is_open`, any poll replaces it. After that, only polls with the same `late_key`
    are accepted and the rest are rejected. Adds the same columns as `upsert_guarded_polls`.
    """
    timelines_df = _build_timelines(stored_df, F.col(LAST_POLLED_AT), polls_df, key)
    row = F.struct(
        *_value_columns(polls_df, key),
        F.coalesce(ACCEPTED_AT, POLLED_AT).alias(ACCEPTED_AT),
    )
    entry = F.struct(
        POLLED_AT,
        holds(is_open).alias("is_open"),
        row.alias("row"),
        F.lit(0).alias("refused"),
    )

    def apply_poll(state: Column, poll: Column) -> Column:
        is_accepted = state["is_open"] | state["row"][late_key].eqNullSafe(
            poll["row"][late_key]
        )
        return (
            F.when(is_accepted, poll)
            .otherwise(state)
            .withField("refused", state["refused"] + int_flag(~is_accepted))
        )

    # Accepting a poll depends on which earlier polls were accepted, which a window function cannot
    # express. Fold over the timeline instead; it has only one entry per poll.
    entries = F.sort_array(F.collect_list(entry))
    return _resolve_timelines(
        timelines_df, key, F.aggregate(entries, F.get(entries, 0), apply_poll)
    )


def _resolve_timelines(
    timelines_df: DataFrame, key: Sequence[str], outcome: Column
) -> DataFrame:
    """Return one row per key with new polls. The `outcome` aggregate gives the final `row` and `refused` count."""
    resolved_df = timelines_df.groupBy(*key, _STORED_AT).agg(
        outcome.alias(_OUTCOME),
        F.max(POLLED_AT).alias(LAST_POLLED_AT),
        F.max(REFUSED_POLLS).alias(REFUSED_POLLS),
    )
    rejected_count = F.col(f"{_OUTCOME}.refused")
    return resolved_df.filter(f"{LAST_POLLED_AT} IS DISTINCT FROM {_STORED_AT}").select(
        *key,
        f"{_OUTCOME}.row.*",
        (null_to_zero(REFUSED_POLLS) + rejected_count).alias(REFUSED_POLLS),
        rejected_count.alias(NEWLY_REFUSED),
        LAST_POLLED_AT,
        _key_change_type(),
    )
