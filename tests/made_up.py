"""Helpers for building small test inputs. All people, numbers and texts in the tests are synthetic."""

import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.jobs import Job
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.sources.schemas import SOURCE_TABLES, SourceTable


def at(text: str) -> datetime:
    """Parse 'MM-DD' or 'MM-DD HH:MM[:SS]' as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def day(text: str) -> date:
    """Parse 'MM-DD' as a date in 2024."""
    return at(text).date()


def records(field_names: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by space-separated field names. Shorter tuples omit the trailing fields."""
    return [dict(zip(field_names.split(), row)) for row in rows]


def _arrow_table(schema_ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling omitted columns with null."""
    return spark.createDataFrame(
        _arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison, optionally selecting DataFrame columns."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def evaluate(
    spark: SparkSession, expression: Column, schema_ddl: str, inputs: Sequence[Any]
) -> list:
    """Evaluate an expression for each input, given as a row tuple or, for a single column, a bare value."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in create_df(spark, schema_ddl, rows).select(expression).collect()
    ]


class HospitalFixture:
    """Initially empty source extracts that tests append files to, and a warehouse that jobs load from them."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.source_dir = folder / "source"
        self.warehouse_dir = folder / "warehouse"
        for table in SOURCE_TABLES:
            self.extract_dir(table).mkdir(parents=True)
            self.deliver(table)

    def extract_dir(self, table: SourceTable) -> Path:
        """Return the directory containing a table's extract files."""
        return self.source_dir / f"{table.name}.parquet"

    def deliver(self, table: SourceTable, *rows: dict, **defaults: Any) -> None:
        """Append one Parquet file to an extract, using `defaults` for fields that a row omits."""
        folder = self.extract_dir(table)
        file_no = len(list(folder.iterdir()))
        rows_with_defaults = (
            {"polled_at": at("01-02"), **defaults, **row} for row in rows
        )
        # Write then rename, so that a running stream never sees a partial file.
        pq.write_table(
            _arrow_table(table.columns, rows_with_defaults), folder / "_incoming"
        )
        (folder / "_incoming").rename(folder / f"{file_no:04d}.parquet")

    def backdate(self, table: SourceTable, arrival_time: datetime) -> None:
        """Set the modification time of every file in an extract to `arrival_time`."""
        for file in self.extract_dir(table).iterdir():
            os.utime(file, (0, arrival_time.timestamp()))

    def take_back_last(self, table: SourceTable) -> None:
        """Delete the latest file, as a source system does before sending a corrected one."""
        max(self.extract_dir(table).iterdir()).unlink()

    def run(
        self, job: Job, run_time: datetime = DEFAULT_SETTINGS.run_time, **options: Any
    ) -> DataFrame:
        """Run a job on the delivered extracts. `options` accepts both job options and load window settings."""
        window = {
            name: options.pop(name)
            for name in ("since", "only_new", "until")
            if name in options
        }
        return job(
            self.spark,
            str(self.source_dir),
            Settings(str(self.warehouse_dir), run_time, **window),
            **options,
        )
