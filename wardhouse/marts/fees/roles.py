"""Clinician roles on an order and each role's share of the tariff."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.numbers import parse_canonical_id
from wardhouse.functions.text import contains_any, token_at
from wardhouse.functions.values import null_if, null_to_dash, null_to_zero
from wardhouse.hospital import is_ehr_order, order_system
from wardhouse.incremental.jobs import incremental
from wardhouse.operators.joins import lookup
from wardhouse.operators.nested import explode_entries, sum_array
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import STAGING, Table
from wardhouse.sources.schemas import CATALOG_OBJECTS, SERVICE_ORDERS

ROLE_KEY = ("order_id", "role_no")
FEE_TYPE = "decimal(30,2)"

ORDER_ROLES = Table(
    "order_roles",
    """order_id string, role_no int, source_system int, role_obj_id string, role_tariff decimal(15,2),
    discount decimal(15,2), ordered_at timestamp_ntz, created_at timestamp_ntz""",
    key=ROLE_KEY,
    layer=STAGING,
)
ORDER_DETAILS = Table(
    "order_details",
    """order_id string, role_no int, doctor_ref string, role_obj_id string, role_name string,
    role_tariff decimal(15,2), discount decimal(15,2), facility_fee decimal(30,2)""",
    key=ROLE_KEY,
    layer=STAGING,
)

# Account ID prefix of the EHR tariff components allocated to the facility.
FACILITY_ACCOUNT_PREFIX = "SRN"


def clinician_fee(role: Column) -> Column:
    """Return a role's tariff minus its discount, or 0 if either is null."""
    return null_to_zero(role["tariff"] - role["discount"])


def performer_ref(role: Column) -> Column:
    """Extract an EHR role's raw clinician reference: the token after the dot in `PEG.<employee id>`."""
    return token_at(role["performer"], ".", 2)


def performer_id(role: Column) -> Column:
    """Parse the employee ID from an EHR role, returning null if it is missing or invalid."""
    return parse_canonical_id(performer_ref(role))


def facility_component_total() -> Column:
    """Sum an EHR order's facility components, returning null if it has none."""
    facility_accounts = F.filter(
        "accounts",
        lambda account: contains_any(
            account["account_id"], at_start=[FACILITY_ACCOUNT_PREFIX]
        ),
    )
    return sum_array(facility_accounts["amount"], FEE_TYPE)


def order_roles(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per role. Orders without roles are retained as role 0 with zero amounts."""
    return explode_entries(orders, "order_roles", "role", keep_empty=True).select(
        "order_id",
        null_to_zero("role.role_no").alias("role_no"),
        order_system().alias("source_system"),
        null_if("role.role_obj_id", "").alias("role_obj_id"),
        null_to_zero("role.tariff").alias("role_tariff"),
        null_to_zero("role.discount").alias("discount"),
        "ordered_at",
        "created_at",
    )


def build_order_details(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per EHR order role, with the raw clinician reference, role name and order's facility fee."""
    ehr_orders = orders.filter(is_ehr_order()).withColumn(
        "facility_fee", facility_component_total()
    )
    roles = explode_entries(ehr_orders, "order_roles", "role").select(
        "order_id",
        "role.role_no",
        null_to_dash(performer_ref(F.col("role"))).alias("doctor_ref"),
        "role.role_obj_id",
        F.col("role.tariff").alias("role_tariff"),
        "role.discount",
        "facility_fee",
    )
    return lookup(
        roles,
        catalog.select("obj_id", F.col("obj_name").alias("role_name")),
        {"obj_id": "role_obj_id"},
    )


@incremental(ORDER_ROLES)
def fact_order_role(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage the tariff and discount per clinician role for EHR and HIS orders."""
    source, warehouse = settings.open(spark, source_dir)
    warehouse.merge(ORDER_ROLES, order_roles(source.recent(SERVICE_ORDERS)))
    return warehouse.rows(ORDER_ROLES)


@incremental(ORDER_DETAILS)
def fact_order_detail(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage every EHR order role with the facility fee, including roles whose clinician is unknown."""
    source, warehouse = settings.open(spark, source_dir)
    role_name_corrections = CATALOG_OBJECTS.corrections(
        "obj_name", named_in="order_roles.role_obj_id"
    )
    orders = source.recent(SERVICE_ORDERS, following=[role_name_corrections])
    warehouse.merge(
        ORDER_DETAILS, build_order_details(orders, source.current(CATALOG_OBJECTS))
    )
    return warehouse.rows(ORDER_DETAILS)
