"""Fan-out writes of one extract to multiple warehouses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardhouse.operators.conform import conform_to_schema
from wardhouse.plans.parallel import run_in_parallel
from wardhouse.plans.tables import Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.storage.folders import spooled


class TargetWriteError(Exception):
    """Raised when a write to a fan-out target fails."""

    def __init__(self, target_name: str, table: Table) -> None:
        super().__init__(
            f"could not append to {table.location} of target {target_name!r}"
        )
        self.target_name = target_name


def fan_out(df: DataFrame, table: Table, targets: Mapping[str, Warehouse]) -> None:
    """Compute `df` once and append it to `table` in every target warehouse.

    A failing target does not block the others. Keys that already exist in a target are skipped,
    so the load is idempotent and safe to retry after a failure.
    """
    with spooled(conform_to_schema(df, table.schema)) as extract_df:

        def append_to_target(target_name: str) -> None:
            try:
                targets[target_name].append(table, extract_df, once_per=table.key)
            except Exception as error:
                raise TargetWriteError(target_name, table) from error

        run_in_parallel(df.sparkSession, append_to_target, targets)
