"""Service categorization and list tariff lookups for orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.text import contains_any
from wardhouse.functions.values import case_when
from wardhouse.hospital import is_ehr_order
from wardhouse.operators.joins import lookup
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.sources.schemas import CATALOG_OBJECTS, ORG_UNITS, SERVICE_ORDERS

# Service categories.
CONSULTATION = "jalan"
WARD_VISIT = "visitasi"
ANCILLARY = "penunjang"
PROCEDURE = "tindakan"

# Ancillary services are matched by unit name keywords, service name keywords or service name prefixes.
ANCILLARY_UNIT_WORDS = ("lab", "radiologi")
ANCILLARY_WORDS = (
    "usg",
    "sgpt",
    "sgot",
    "osmolaritas plasma",
    "ferritin",
    "ultrasound",
    "ekg",
    "eeg",
    "tinja",
    "trigli",
    "puasa",
    "gliko",
    "hb",
    "sputum",
)
ANCILLARY_PREFIXES = ("ct ", "mri ", "anti ")

# HIS also bills for transport, administration and linen, which count as ancillary for HIS orders.
HIS_ANCILLARY_WORDS = ("transportasi", "administrasi")
HIS_ANCILLARY_PREFIXES = ("kain laken ",)


def get_list_tariffs(catalog: DataFrame) -> DataFrame:
    """Return the `list_tariff` for each service and payer."""
    return catalog.select("obj_id", F.inline("prices")).withColumnRenamed(
        "tariff", "list_tariff"
    )


def with_list_tariff(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the `list_tariff` for each order's service and payer, or null if there is no match."""
    return lookup(orders, get_list_tariffs(catalog), ["obj_id", "payplan_id"])


def categorize_by_name(catalog: DataFrame) -> DataFrame:
    """Derive each service's `named_category` from the name rules shared by EHR and HIS; null if none match."""
    rules = [
        (contains_any("obj_name", "konsul"), CONSULTATION),
        (contains_any("obj_name", "visit"), WARD_VISIT),
        (
            contains_any("obj_name", *ANCILLARY_WORDS, at_start=ANCILLARY_PREFIXES),
            ANCILLARY,
        ),
    ]
    return catalog.select(
        "obj_id", "obj_name", case_when(rules).alias("named_category")
    )


def with_category(orders: DataFrame, catalog: DataFrame, units: DataFrame) -> DataFrame:
    """Add the service `category` to orders. Name matching runs once per service and unit rather than per order."""
    services = categorize_by_name(catalog).select(
        "obj_id",
        "named_category",
        contains_any(
            "obj_name", *HIS_ANCILLARY_WORDS, at_start=HIS_ANCILLARY_PREFIXES
        ).alias("ancillary_in_his"),
    )
    unit_flags = units.select(
        "org_id",
        contains_any("org_name", *ANCILLARY_UNIT_WORDS).alias("ancillary_unit"),
    )
    is_ancillary = F.col("ancillary_unit") | (
        F.col("ancillary_in_his") & ~is_ehr_order()
    )
    return (
        lookup(lookup(orders, services, ["obj_id"]), unit_flags, ["org_id"])
        .withColumn(
            "category",
            F.coalesce(
                "named_category", F.when(is_ancillary, ANCILLARY).otherwise(PROCEDURE)
            ),
        )
        .drop("named_category", "ancillary_in_his", "ancillary_unit")
    )


def order_service_category(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify every order as a consultation, ward visit, ancillary service or procedure."""
    source = settings.source(spark, source_dir)
    orders = with_category(
        source.recent(SERVICE_ORDERS),
        source.current(CATALOG_OBJECTS),
        source.current(ORG_UNITS),
    )
    return orders.select("order_id", "category")
