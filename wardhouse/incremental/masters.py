"""Change detection for master data, which arrives as full snapshots without timestamps.

Each job keeps a snapshot of only the master columns it uses, as of its last successful run. A record counts as
corrected if it has since been inserted, deleted or updated in one of those columns. Re-exporting a catalog, or
adding a purchase that the job does not use, therefore causes no facts to be recomputed.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.sets import union_all
from wardhouse.plans.tables import PROGRESS, Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.schemas import Corrections

_IS_PENDING = "is_pending"
_IS_COPY = "is_copy"


class MasterSnapshot:
    """A consumer's last snapshot of the master columns it depends on, for comparison with the current `source_df`."""

    def __init__(
        self,
        warehouse: Warehouse,
        consumer: str,
        dependency: Corrections,
        source_df: DataFrame,
    ) -> None:
        master = dependency.table
        column_names = (*dependency.table.key, *dependency.columns)
        schema_ddl = ", ".join(
            f"{name} {master.type_of(name)}" for name in column_names
        )
        name = ".".join((consumer, master.name, *dependency.columns))
        self._warehouse = warehouse
        self._follows = dependency
        self._table = Table(
            name, f"{schema_ddl}, {_IS_PENDING} boolean", layer=PROGRESS, stamped=False
        )
        self._present = source_df.select(*column_names, F.lit(False).alias(_IS_PENDING))
        self._is_current = False

    @cached_property
    def corrected(self) -> DataFrame | None:
        """The keys of the corrected records (all keys if no snapshot exists yet), or None if there are none.

        The keys are first persisted as pending. A correction that a failed run partially applied is therefore
        reprocessed by the next run, even if it was reverted in the meantime.
        """
        warehouse = self._warehouse
        key = self._follows.table.key
        snapshots = {True: warehouse.rows(self._table), False: self._present}
        combined_df = union_all(
            [
                df.withColumn(_IS_COPY, F.lit(is_copy))
                for is_copy, df in snapshots.items()
            ]
        )
        diff_df = combined_df.groupBy(*self._present.columns).agg(
            (F.min(_IS_COPY) == F.max(_IS_COPY)).alias("differs")
        )
        pending_columns = {
            **dict.fromkeys(self._follows.columns, F.lit(None)),
            _IS_PENDING: F.lit(True),
        }
        pending_df = diff_df.filter("differs").select(*key).withColumns(pending_columns)
        self._is_current = not warehouse.append(self._table, pending_df)
        return (
            None
            if self._is_current
            else warehouse.rows(self._table).filter(_IS_PENDING).select(*key)
        )

    def commit(self) -> None:
        """Overwrite the snapshot with the current source records, unless it is already up to date."""
        if not self._is_current:
            self._warehouse.replace(self._table, self._present)
