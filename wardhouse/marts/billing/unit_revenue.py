"""Revenue per period and unit, loaded from workbooks uploaded by finance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import case_when
from wardhouse.operators.ranking import get_first_per_key
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import QUARANTINE, Table
from wardhouse.plans.uploads import unpacked_sheets, read_uploaded_workbooks
from wardhouse.sources.workbooks import (
    cell_date,
    cell_decimal,
    cell_text,
    cell_integer,
    filter_data_rows,
)

UNIT_REVENUE = Table(
    "fact_unit_revenue",
    "period_date date, unit_id bigint, unit_name string, revenue decimal(30,2)",
    key=("period_date", "unit_id"),
    null_in_key=True,
)
REJECTED_REVENUE_ROWS = Table(
    "unit_revenue_rows",
    "file_name string, sheet_row int, reason string, cells array<string>",
    key=("file_name", "sheet_row"),
    layer=QUARANTINE,
)

REVENUE_SHEET = "DWH"
SHEET_COLUMNS = ("period_date", "unit_id", "unit_name", "revenue")


def parse_revenue_rows(sheets: DataFrame) -> DataFrame:
    """Parse revenue sheet rows into typed columns, adding the raw `cells` and a rejection `reason` if invalid."""
    parsed = filter_data_rows(sheets).withColumns(
        {
            "cells": F.array(*map(cell_text, SHEET_COLUMNS)),
            "period_date": cell_date("period_date"),
            "unit_id": cell_integer("unit_id"),
            "unit_name": cell_text("unit_name"),
            "revenue": cell_decimal("revenue", 30, 2),
        }
    )
    return parsed.withColumn(
        "reason",
        case_when((F.isnull(name), f"invalid_{name}") for name in UNIT_REVENUE.key),
    )


def fact_unit_revenue(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Upsert revenue per period and unit from uploaded workbooks. Later uploads override earlier ones.

    Uploads are read from the unit extract, or from the .xlsx files in `workbook_dir`. Unreadable files
    and rows without a valid period or unit are quarantined with a rejection reason.
    """
    source, warehouse = settings.open(spark, source_dir)
    with unpacked_sheets(
        warehouse,
        read_uploaded_workbooks(source, workbook_dir),
        REVENUE_SHEET,
        SHEET_COLUMNS,
    ) as sheets:
        parsed = parse_revenue_rows(sheets)
        warehouse.append(
            REJECTED_REVENUE_ROWS,
            parsed.filter(F.isnotnull("reason")),
            once_per=REJECTED_REVENUE_ROWS.key,
        )
        latest_first = [F.desc("file_name"), F.desc("sheet_row")]
        warehouse.merge(
            UNIT_REVENUE,
            get_first_per_key(
                parsed.filter(F.isnull("reason")), UNIT_REVENUE.key, latest_first
            ),
        )
    return warehouse.rows(UNIT_REVENUE)
