"""Definitions of the tables that jobs write."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardhouse.operators.polls import (
    ACCEPTED_AT,
    INSERT_STAMP,
    LAST_POLLED_AT,
    REFUSED_POLLS,
    UPDATE_STAMP,
)

# Layers, which are the top-level directories of a warehouse.
STAGING = "staging"
WAREHOUSE = "warehouse"
FEEDS = "feeds"
AUDIT = "audit"
QUARANTINE = "quarantine"
STATE = "state"
PROGRESS = "progress"

# For tables that mostly serve small-batch lookups, whose files can be far smaller than is optimal for a scan.
SMALL_FILE_ROWS = 2_048

# The reason a staged row is excluded from publishing; null for published rows.
EXCLUSION_REASON = "held_back"

# Set to 1 once an outbound row is delivered to its consumer, and reset to 0 whenever the row changes.
IS_SENT = "is_sent"

# Soft-delete flag: true in the tombstone row for a key that a restatement no longer contains.
IS_WITHDRAWN = "is_withdrawn"

# State columns that let a table reject polls and still be loaded in arbitrary batches.
POLL_OUTCOME_COLUMNS = f"{ACCEPTED_AT} timestamp_ntz, {REFUSED_POLLS} bigint, {LAST_POLLED_AT} timestamp_ntz"


def columns(names: str) -> tuple[str, ...]:
    """Parse a comma-separated list of column names."""
    return tuple(name.strip() for name in names.split(","))


@dataclass(frozen=True)
class Table:
    """A table definition, consisting of a DDL column list and a merge key.

    A `stamped` table also stores audit timestamps: the run times of each row's insert and last update.
    An `outbound` table tracks whether each row has been sent. A load fails on a null in any key column
    unless `null_in_key` is set, which makes key comparisons null-safe at the cost of extra shuffles.
    A `restated` table is loaded only by `Warehouse.restate`, which can soft-delete rows. An
    `immutable` table is append-only, so reads need not check for superseded row versions.

    In an unpartitioned table, files are range-clustered by the key or by the `clustered_by` columns,
    whose values must never change for a given key. Lookups on those columns open few files, and
    `least_file_rows` can reduce the file size. A `counter` column is a sequence starting at 1.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    layer: str = WAREHOUSE
    partition_by: tuple[str, ...] = ()
    stamped: bool = True
    outbound: bool = False
    null_in_key: bool = False
    restated: bool = False
    clustered_by: tuple[str, ...] = ()
    least_file_rows: int | None = None
    counter: str | None = None
    immutable: bool = False

    @property
    def file_order(self) -> tuple[str, ...]:
        """The columns by which the table's files are range-clustered."""
        return () if self.partition_by else self.clustered_by or self.key[:2]

    @property
    def location(self) -> str:
        """The table's path relative to the warehouse root."""
        return f"{self.layer}/{self.name}"

    @cached_property
    def schema(self) -> StructType:
        """The schema of the declared columns."""
        return StructType.fromDDL(self.columns)

    @cached_property
    def stored_schema(self) -> StructType:
        """The declared schema plus the metadata columns added on load."""
        fields = list(self.schema.fields)
        if self.outbound:
            fields.append(StructField(IS_SENT, IntegerType()))
        if self.restated:
            fields.append(StructField(IS_WITHDRAWN, BooleanType()))
        if self.stamped:
            fields += [
                StructField(name, TimestampNTZType())
                for name in (INSERT_STAMP, UPDATE_STAMP)
            ]
        return StructType(fields)

    @cached_property
    def staged(self) -> Self:
        """The corresponding staging table, which also retains rows excluded from publishing."""
        return replace(
            self,
            columns=f"{self.columns}, {EXCLUSION_REASON} string",
            layer=STAGING,
            outbound=False,
        )
