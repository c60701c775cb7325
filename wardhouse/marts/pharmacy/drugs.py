"""Drug master data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import STAGING, Table
from wardhouse.plans.uploads import (
    overwrite_from_latest_upload,
    read_uploaded_workbooks,
)
from wardhouse.sources.schemas import CATALOG_OBJECTS

NATIONAL_DRUG_CODES = Table(
    "dim_drug",
    "obj_id string, map_id bigint, national_code string, national_name string, status string",
    key=("obj_id", "map_id"),
)
DRUG_LIST = Table(
    "drug_list",
    "sheet_row int, file_name string, drug_id string, drug_name string",
    key=("sheet_row",),
    layer=STAGING,
)

DRUG_LIST_SHEET = "Sheet1"


def extract_national_drug_codes(catalog: DataFrame) -> DataFrame:
    """Return distinct mappings from local drugs to national codes, excluding those marked as duplicates."""
    mappings = catalog.select("obj_id", F.inline(F.array_distinct("national_codes")))
    return mappings.filter(
        F.isnotnull("national_code") & (F.col("status") != "duplicate")
    )


def dim_drug(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the mappings from local drugs to the national drug catalog."""
    source, warehouse = settings.open(spark, source_dir)
    warehouse.merge(
        NATIONAL_DRUG_CODES,
        extract_national_drug_codes(source.current(CATALOG_OBJECTS)),
    )
    return warehouse.rows(NATIONAL_DRUG_CODES)


def lookup_drug_list_replace(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Overwrite the manually maintained drug list with the latest readable upload.

    Uploads are read from the hospital units' extract, or from the .xlsx files in `workbook_dir`.
    """
    source, warehouse = settings.open(spark, source_dir)
    workbooks = read_uploaded_workbooks(source, workbook_dir)
    overwrite_from_latest_upload(
        warehouse, DRUG_LIST, workbooks, DRUG_LIST_SHEET, ["drug_id", "drug_name"]
    )
    return warehouse.rows(DRUG_LIST)
