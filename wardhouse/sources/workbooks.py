"""Read uploaded .xlsx workbooks into DataFrames.

Spark distributes the files across tasks, which only extract raw cells. Type casting, validation and
selection between uploads are done on the resulting DataFrame.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from wardhouse.functions.numbers import parse_decimal, whole_number
from wardhouse.functions.times import parse_date_strict
from wardhouse.sources import xlsx

# Values of `file_status`.
READ = "read"
NO_SUCH_SHEET = "no_such_sheet"
UNREADABLE = "unreadable"

HEADER_ROW = 1

# Serialize the parser with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the `file_name` and `content` of every .xlsx file in a folder."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    )
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"), "content"
    )


def extract_unit_workbooks(units: DataFrame) -> DataFrame:
    """Return the `file_name` and `content` of every workbook uploaded by a unit, rebalanced across partitions."""
    return units.select(F.inline("workbooks")).hint("rebalance")


def read_sheets(
    workbooks: DataFrame, sheet_name: str, columns: Sequence[str]
) -> DataFrame:
    """Parse the named sheet of every workbook, assigning `columns` by position starting at column A.

    Each file produces one row with its `file_status` and, if it is unreadable, the error in `problem`. Each
    sheet row produces one row with a `sheet_row` number and a (kind, text) struct per non-empty cell.
    """
    cell_columns = ", ".join(
        f"{name} struct<kind: string, text: string>" for name in columns
    )
    schema = StructType.fromDDL(
        f"file_name string, file_status string, problem string, sheet_row int, {cell_columns}"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_workbook(file_name: str, content: bytes | None) -> list[dict]:
        try:
            rows = xlsx.read_sheet_rows(content or b"", sheet_name, len(columns))
        except xlsx.CORRUPT_WORKBOOK_ERRORS as error:
            return [
                {
                    "file_name": file_name,
                    "file_status": UNREADABLE,
                    "problem": repr(error),
                }
            ]
        status_record = {
            "file_name": file_name,
            "file_status": NO_SUCH_SHEET if rows is None else READ,
        }
        records = (
            {"file_name": file_name, "sheet_row": num, **dict(zip(columns, row))}
            for num, row in rows or ()
        )
        return [status_record, *records]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                yield pa.RecordBatch.from_pylist(
                    parse_workbook(file_name.as_py(), content.as_py()), arrow_schema
                )

    return workbooks.select("file_name", "content").mapInArrow(parse_batches, schema)


def filter_data_rows(sheets: DataFrame) -> DataFrame:
    """Return the sheet rows below the header."""
    return sheets.where(F.col("sheet_row") > HEADER_ROW).drop("file_status", "problem")


def filter_files_by_status(sheets: DataFrame, status: str) -> DataFrame:
    """Return the `file_name` and `problem` of workbooks with the given status."""
    return sheets.where(F.col("file_status") == status).select("file_name", "problem")


def _text_if(cell: str, *kinds: str) -> Column:
    return F.when(F.col(f"{cell}.kind").isin(*kinds), cell_text(cell))


def cell_text(cell: str) -> Column:
    """Return a cell's text with whitespace preserved, or null for a missing cell."""
    return F.col(f"{cell}.text")


def cell_date(cell: str) -> Column:
    """Parse a date cell or valid yyyy-MM-dd string as a date; return null otherwise."""
    return parse_date_strict(_text_if(cell, xlsx.DATE, xlsx.TEXT))


def cell_integer(cell: str) -> Column:
    """Parse an integer-valued number or a string of digits as a bigint; return null otherwise."""
    number = _text_if(cell, xlsx.NUMBER).try_cast(DecimalType(38, 19))
    return F.when(number % 1 == 0, number.try_cast("bigint")).otherwise(
        whole_number(_text_if(cell, xlsx.TEXT))
    )


def cell_decimal(cell: str, precision: int, scale: int) -> Column:
    """Parse a number or plain decimal string as a decimal, rounding half away from zero; return null otherwise."""
    number = _text_if(cell, xlsx.NUMBER).try_cast(DecimalType(precision, scale))
    return F.coalesce(
        number, parse_decimal(_text_if(cell, xlsx.TEXT), precision, scale)
    )
