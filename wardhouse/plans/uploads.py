"""Load workbooks uploaded by staff. File names sort in upload order."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.plans.tables import QUARANTINE, Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources import workbooks as sheet
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import ORG_UNITS
from wardhouse.storage.folders import spooled

log = logging.getLogger(__name__)

UNREADABLE_WORKBOOKS = Table(
    "unreadable_workbooks",
    "file_name string, problem string",
    key=("file_name",),
    layer=QUARANTINE,
)


def read_uploaded_workbooks(
    source: Extracts, workbook_dir: str | None = None
) -> DataFrame:
    """Read workbooks from `workbook_dir`, or from the org units extract if no directory is given."""
    if workbook_dir is None:
        return sheet.extract_unit_workbooks(source.current(ORG_UNITS))
    return sheet.read_workbooks(source.spark, workbook_dir)


@contextmanager
def unpacked_sheets(
    warehouse: Warehouse, workbooks: DataFrame, sheet_name: str, columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the named sheet of each workbook, parsed once for the `with` block. Unreadable files are quarantined."""
    with spooled(sheet.read_sheets(workbooks, sheet_name, columns)) as sheets_df:
        unreadable_df = sheet.filter_files_by_status(sheets_df, sheet.UNREADABLE)
        if num_quarantined := warehouse.append(
            UNREADABLE_WORKBOOKS, unreadable_df, once_per=UNREADABLE_WORKBOOKS.key
        ):
            log.warning(
                "%d unreadable workbooks, listed in %s",
                num_quarantined,
                UNREADABLE_WORKBOOKS.location,
            )
        yield sheets_df


def overwrite_from_latest_upload(
    warehouse: Warehouse,
    table: Table,
    workbooks: DataFrame,
    sheet_name: str,
    columns: Sequence[str],
) -> None:
    """Overwrite a table with the non-empty rows, as text, of the latest readable workbook containing the sheet.

    Each upload supersedes all earlier ones, so only the latest is written. If there is none, the table is unchanged.
    """
    with unpacked_sheets(warehouse, workbooks, sheet_name, columns) as sheets_df:
        latest_file_name = (
            sheet.filter_files_by_status(sheets_df, sheet.READ)
            .agg(F.max("file_name"))
            .first()[0]
        )
        if latest_file_name is not None:
            latest_df = sheet.filter_data_rows(sheets_df).filter(
                F.col("file_name") == latest_file_name
            )
            text_df = latest_df.withColumns(
                {name: sheet.cell_text(name) for name in columns}
            )
            warehouse.replace(table, text_df.dropna(how="all", subset=list(columns)))
