"""Loading SCD Type 2 dimensions, which keep one row per version of a record."""

from dataclasses import dataclass
from functools import cached_property, partial
from operator import call

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardhouse.operators.joins import join_records
from wardhouse.operators.polls import POLLED_AT, SCD_ACTIVE, SCD_END, SCD_START
from wardhouse.operators.splicing import (
    REPLACEMENT_START,
    assign_surrogate_keys,
    merge_scd2_polls,
)
from wardhouse.plans.parallel import run_in_parallel
from wardhouse.plans.tables import STAGING, Table
from wardhouse.plans.warehouse import LoadCounts, Warehouse
from wardhouse.storage.folders import materialized, spooled

VERSION_COLUMNS = f"""{SCD_START} timestamp_ntz, {SCD_END} timestamp_ntz, {SCD_ACTIVE} int,
    {REPLACEMENT_START} timestamp_ntz"""


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension whose versions are independent of the order in which polls arrive.

    A change in any `tracked` column (default: all) opens a version. If there is a `surrogate` key column,
    versions with the same start time are numbered by `surrogate_order` (default: the record key).
    A version superseded by a late-arriving poll stays in the table, since facts may reference its
    surrogate key, and points to the version that replaces it.
    """

    table: Table
    record_key: tuple[str, ...]
    tracked: tuple[str, ...] | None = None
    surrogate: str | None = None
    surrogate_order: tuple[str, ...] | None = None

    @cached_property
    def sightings(self) -> Table:
        """Log of when each record was polled. An unchanged poll may need to open a version once a late poll arrives."""
        key_ddl = ", ".join(
            f"{name} {self.table.schema[name].dataType.simpleString()}"
            for name in self.record_key
        )
        schema_ddl = f"{key_ddl}, {POLLED_AT} timestamp_ntz"
        table_name = f"{self.table.name}_sightings"
        return Table(
            table_name,
            schema_ddl,
            layer=STAGING,
            stamped=False,
            clustered_by=self.record_key,
        )

    def load(self, warehouse: Warehouse, polls_df: DataFrame) -> LoadCounts:
        """Merge polls of any age into only the affected records' histories, closing and opening versions in one write.

        Sightings are written separately; if a load fails between the two writes, rerun it to recover.
        """
        key = self.record_key
        sighting_cols = self.sightings.schema.names
        sightings_df = polls_df.select(*sighting_cols).distinct()
        if not warehouse.has(self.table):
            initial_load = partial(
                self._write,
                warehouse,
                warehouse.read(self.table),
                sightings_df.limit(0),
                polls_df,
            )
            return run_in_parallel(
                warehouse.spark,
                call,
                [
                    initial_load,
                    partial(warehouse.replace, self.sightings, sightings_df),
                ],
            )[0]
        observation = Observation()
        with spooled(
            sightings_df.observe(
                observation, F.min(POLLED_AT).cast("string").alias("oldest")
            )
        ) as sightings_df:
            min_polled_at = F.lit(observation.get["oldest"]).cast("timestamp_ntz")
            existing_df = warehouse.read_for(self.sightings, sightings_df, key).filter(
                F.col(POLLED_AT) >= min_polled_at
            )
            counts = self._write(
                warehouse,
                warehouse.read_for(self.table, sightings_df, key),
                existing_df,
                polls_df,
            )
            warehouse.append(
                self.sightings,
                join_records(sightings_df, existing_df, sighting_cols, "left_anti"),
            )
        return counts

    def restate(self, warehouse: Warehouse, polls_df: DataFrame) -> LoadCounts:
        """Restate the versions of the records in `polls_df`, which holds their full, recomputed histories."""
        return self._write(
            warehouse,
            warehouse.read_for(self.table, polls_df, self.record_key),
            None,
            polls_df,
        )

    def versions(
        self, warehouse: Warehouse, filter_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the non-superseded versions, optionally only for the record keys in a small `filter_df`."""
        if filter_df is None:
            stored_df = warehouse.read(self.table)
        else:
            keys_df = materialized(filter_df.select(*self.record_key).distinct())
            stored_df = warehouse.read_for(self.table, keys_df, self.record_key)
        return (
            stored_df.select(*self.table.schema.names)
            .filter(F.isnull(REPLACEMENT_START))
            .drop(REPLACEMENT_START)
        )

    def active(self, warehouse: Warehouse) -> DataFrame:
        """Return the current version of every record."""
        return self.versions(warehouse).filter(F.col(SCD_ACTIVE) == 1)

    def changed_by(self, warehouse: Warehouse, polls_df: DataFrame) -> DataFrame:
        """Return the keys of the records for which the already loaded `polls_df` opened a version."""
        starts_df = self.versions(warehouse, polls_df).select(
            *self.record_key, F.col(SCD_START).alias(POLLED_AT)
        )
        return join_records(
            starts_df,
            polls_df.select(*starts_df.columns).distinct(),
            starts_df.columns,
            "inner",
        ).drop(POLLED_AT)

    def _write(
        self,
        warehouse: Warehouse,
        stored_df: DataFrame,
        sightings_df: DataFrame | None,
        polls_df: DataFrame,
    ) -> LoadCounts:
        poll_cols = [
            name
            for name in polls_df.columns
            if name in (POLLED_AT, *self.table.schema.names)
        ]
        versions_df = merge_scd2_polls(
            stored_df,
            sightings_df,
            polls_df.select(*poll_cols),
            self.record_key,
            self.tracked,
        )
        if self.surrogate:
            max_key = warehouse.highest(self.table, self.surrogate)
            versions_df = assign_surrogate_keys(
                versions_df,
                self.surrogate,
                self.surrogate_order or self.record_key,
                max_key,
            )
        return warehouse.apply(self.table, versions_df)
