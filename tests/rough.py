"""Generate deliberately corrupted copies of the sample extracts. All corruption is synthetic.

Any value that the source systems do not guarantee may be replaced with null, an edge case or another row's value.
Records are also re-polled with different corruption, and some rows are duplicated.
"""

import os
import random
import shutil
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from wardhouse.sources.schemas import SOURCE_TABLES, SourceTable

FIRST_LOAD_CUTOFF = datetime(2024, 3, 20)

# Besides each table's key, the source systems guarantee that these are populated and, for IDs, unique.
PROTECTED_COLUMNS = {
    "polled_at",
    "feed",
    "work_date",
    "order_ref",
    "observations.obj_id",
    "locations.location_id",
    "beds.bed_id",
    "workbooks",
    "national_codes",
    "concepts.option_label",
    "prices.payplan_id",
    "queue_id",
    "role_no",
    "seq_no",
    "dispenses.order_id",
}
ARRAYS_WITH_DUPLICATES = {"stays", "letters", "accounts", "purchases"}
EDGE_CASE_STRINGS = (
    "",
    " ",
    "0",
    "-0.125",
    "0.001",
    "2.675",
    "1e3",
    "9" * 45,
    "1|",
    "|9|x",
    "^",
    "2^",
    "PEG.",
    "C5.",
    "tdk",
    "é",
)


class _DataCorruptor:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.last_seen: dict[str, Any] = {}

    def record(
        self, record: dict, parent: str, key_columns: tuple[str, ...] = ()
    ) -> dict:
        return {
            name: (
                value
                if {name, f"{parent}.{name}"} & {*PROTECTED_COLUMNS, *key_columns}
                else self.value(value, name, parent)
            )
            for name, value in record.items()
        }

    def value(self, value: Any, name: str, parent: str) -> Any:
        draw = self.random.random()
        previous_value, self.last_seen[f"{parent}.{name}"] = (
            self.last_seen.get(f"{parent}.{name}"),
            value,
        )
        if draw < 0.06:
            return None if draw < 0.04 else previous_value
        if isinstance(value, dict):
            return self.record(value, name)
        if isinstance(value, list):
            entries = [self.record(entry, name) for entry in value]
            return (
                entries + entries[:1]
                if name in ARRAYS_WITH_DUPLICATES and draw < 0.2
                else entries
            )
        return self.random.choice(self.variants(value)) if draw < 0.11 else value

    @staticmethod
    def variants(value: Any) -> tuple:
        if isinstance(value, str):
            return (
                *EDGE_CASE_STRINGS,
                *(
                    value.swapcase(),
                    f" {value} ",
                    f"{value}\n",
                    f"\t{value}",
                    value[:-1],
                )
                * 3,
            )
        if isinstance(value, datetime):
            return (
                value.replace(hour=0, minute=0, second=0),
                value + timedelta(microseconds=700_000),
                value - timedelta(9),
            )
        if isinstance(value, Decimal):
            return Decimal(0), -value, value + Decimal("0.5")
        return (0, value + 1) if type(value) is int else (value,)

    def table(self, table: SourceTable, rows: list[dict]) -> list[dict]:
        rows = list({repr(row): row for row in rows}.values())
        if table.is_polled:
            repolled_rows = self.random.sample(rows, len(rows) // 2)
            rows += [
                {**row, "polled_at": row["polled_at"] + timedelta(days=4, hours=1)}
                for row in repolled_rows
            ]
        rows = [self.record(row, table.name, table.key) for row in rows]
        allows_duplicates = table.is_polled or table.name in (
            "observations",
            "attendance_punches",
        )
        return rows + rows[::7] if allows_duplicates else rows


def write_corrupted_copy(source_dir: Path, target_dir: Path, seed: int = 1) -> None:
    """Write a corrupted copy of every extract."""
    corruptor = _DataCorruptor(seed)
    for table in SOURCE_TABLES:
        extract = pq.read_table(source_dir / f"{table.name}.parquet")
        rows = corruptor.table(table, extract.to_pylist())
        pq.write_table(
            pa.Table.from_pylist(rows, extract.schema),
            target_dir / f"{table.name}.parquet",
        )


def write_split_extracts(
    extracts_dir: Path, early_dir: Path, complete_dir: Path
) -> None:
    """Split the extracts at `FIRST_LOAD_CUTOFF`. About 20% of non-master rows with no poll time arrive late."""
    rng = random.Random(3)
    for table in SOURCE_TABLES:
        extract = pq.read_table(extracts_dir / f"{table.name}.parquet")
        is_early = pa.array(
            not table.active_at or rng.random() < 0.8 for _ in range(len(extract))
        )
        if table.is_polled:
            is_early = pc.less(extract["polled_at"], FIRST_LOAD_CUTOFF)
        for source_dir in (early_dir, complete_dir):
            (table_dir := source_dir / f"{table.name}.parquet").mkdir(parents=True)
            pq.write_table(extract.filter(is_early), table_dir / "early.parquet")
            os.utime(table_dir / "early.parquet", (0, datetime(2024, 3, 1).timestamp()))
        pq.write_table(extract.filter(pc.invert(is_early)), table_dir / "late.parquet")


def write_uncorrected(complete_dir: Path, target_dir: Path) -> None:
    """Copy the extracts, simulating uncorrected master data: records are missing or have one wrong value."""
    rng = random.Random(5)
    shutil.copytree(complete_dir, target_dir)
    for table in SOURCE_TABLES:
        if table.active_at is None:
            path = target_dir / f"{table.name}.parquet" / "early.parquet"
            master = pq.read_table(path)
            rows, corrupted_rows = master.to_pylist(), []
            for row in rng.sample(rows, len(rows) * 4 // 5):
                populated_columns = [
                    name
                    for name, value in row.items()
                    if value and name not in table.key
                ]
                columns_to_corrupt = rng.sample(
                    populated_columns, min(len(populated_columns), 1)
                )
                corrupted_rows.append(
                    row | {name: rng.choice(rows)[name] for name in columns_to_corrupt}
                )
            pq.write_table(pa.Table.from_pylist(corrupted_rows, master.schema), path)
