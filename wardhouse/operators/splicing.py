"""SCD Type 2 merges that support late-arriving and out-of-order polls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.changes import CHANGE_TYPE, INSERTED, MODIFIED
from wardhouse.operators.conform import fail_on_condition
from wardhouse.operators.numbering import add_row_numbers
from wardhouse.operators.polls import POLLED_AT, SCD_ACTIVE, SCD_END, SCD_START
from wardhouse.operators.sets import union_all

# For a version superseded by a late-arriving poll, the start of the version that now covers it; otherwise null.
REPLACEMENT_START = "replacement_start"
IS_FIRST_VERSION = "is_first_version"

# Timeline entry types, in order of precedence when timestamps tie.
_VERSION, _POLL, _SIGHTING = range(3)


def merge_scd2_polls(
    versions_df: DataFrame,
    sightings_df: DataFrame | None,
    polls_df: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the 'inserted' and 'modified' versions needed for an SCD2 history to reflect all polls in time order.

    A poll opens a version if it is the record's first or differs from the previous poll in any of `tracked_cols`
    (default: all value columns). A version is valid until the next; a record missing from a poll is not closed.

    `versions_df` holds the stored versions of the polled records. `sightings_df` logs the key and timestamp of
    their previously loaded polls, at least from the oldest new poll onward. A sighting takes its values from the
    version that covered it, and opens a new version if it follows a late-arriving poll with different values.
    A stored version that now equals its predecessor is retained with its other columns, but ends at its own
    start and has `replacement_start` set. A later batch can reinstate it. Reloading a poll is idempotent.
    If `sightings_df` is None, the polls are treated as full histories and also correct stored versions' values.

    A timeline has one entry per poll, so its length is bounded by the polling schedule, not the duplicate count.
    """
    value_cols = [
        name for name in polls_df.columns if name != POLLED_AT and name not in key
    ]

    def to_entries(df: DataFrame, kind: int) -> DataFrame:
        return df.withColumns(
            {"_values": F.struct(*value_cols), "_kind": F.lit(kind)}
        ).drop(*value_cols)

    window_spec = (
        f"PARTITION BY {', '.join(f'`{name}`' for name in key)} ORDER BY {POLLED_AT}"
    )
    window = f"OVER ({window_spec}, _kind)"
    entry_dfs = [
        to_entries(polls_df.distinct(), _POLL),
        to_entries(versions_df.withColumnRenamed(SCD_START, POLLED_AT), _VERSION),
    ]
    if sightings_df is None:
        effective_values = f"coalesce(last(if(_kind = {_POLL}, _values, NULL), true) OVER ({window_spec}), _values)"
        is_corrected = f"_values != {effective_values}"
    else:
        entry_dfs.append(
            sightings_df.select(*key, POLLED_AT, F.lit(_SIGHTING).alias("_kind"))
        )
        effective_values = f"coalesce(_values, last(if(_kind = {_VERSION}, _values, NULL), true) {window})"
        is_corrected = "false"
    timelines_df = union_all(entry_dfs).withColumns(
        {
            "_values": F.expr(effective_values),
            "_is_corrected": F.expr(is_corrected),
            "_repeats": F.expr(
                f"if(lag({POLLED_AT}) {window} = {POLLED_AT}, lag(_kind) {window}, NULL)"
            ),
        }
    )
    state = (
        f"struct({', '.join(f'_values.`{name}`' for name in tracked_cols)})"
        if tracked_cols
        else "_values"
    )
    is_conflict = F.expr(f"_kind = {_POLL} AND _repeats = {_POLL}")
    valid_df = fail_on_condition(
        timelines_df,
        is_conflict,
        "a poll holds different rows for one key",
        [*key, POLLED_AT],
    )
    version_starts_df = (
        valid_df.filter(F.isnull("_repeats") | is_conflict)
        .withColumn(
            "_start",
            F.expr(
                f"if({state} IS DISTINCT FROM lag({state}) {window}, {POLLED_AT}, NULL)"
            ),
        )
        .filter(f"_start IS NOT NULL OR _kind = {_VERSION}")
    )
    next_start = f"lead(_start) IGNORE NULLS {window}"
    merged_df = version_starts_df.withColumns(
        {
            "_was": F.struct(SCD_END, REPLACEMENT_START),
            SCD_START: F.col(POLLED_AT),
            SCD_END: F.expr(f"if(_start IS NULL, {POLLED_AT}, {next_start})"),
            SCD_ACTIVE: F.expr(f"int(_start IS NOT NULL AND {next_start} IS NULL)"),
            REPLACEMENT_START: F.expr(
                f"if(_start IS NULL, max(_start) {window}, NULL)"
            ),
            IS_FIRST_VERSION: F.expr(f"row_number() {window} = 1"),
            CHANGE_TYPE: F.when(F.col("_kind") == _VERSION, MODIFIED).otherwise(
                INSERTED
            ),
        }
    )
    changed_df = merged_df.filter(
        f"_kind != {_VERSION} OR _is_corrected OR _was != struct({SCD_END}, {REPLACEMENT_START})"
    )
    temp_cols = (
        POLLED_AT,
        "_values",
        "_kind",
        "_is_corrected",
        "_repeats",
        "_start",
        "_was",
    )
    return changed_df.select("*", "_values.*").drop(*temp_cols)


def assign_surrogate_keys(
    versions_df: DataFrame, surrogate_col: str, tiebreakers: Sequence[str], max_key: int
) -> DataFrame:
    """Assign consecutive surrogate keys after `max_key` to the versions opened by `merge_scd2_polls`.

    Keys are ordered by start time, then changed records before new ones, then `tiebreakers`. Because time sorts
    first, polls that arrive in order get the same keys regardless of batching. Stored versions keep their keys.
    """
    order = [F.isnotnull(surrogate_col), SCD_START, IS_FIRST_VERSION, *tiebreakers]
    numbered_df = add_row_numbers(versions_df, order, "_number", start=max_key + 1)
    return numbered_df.withColumn(
        surrogate_col, F.coalesce(surrogate_col, "_number")
    ).drop("_number")
