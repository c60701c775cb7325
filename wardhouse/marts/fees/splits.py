"""Split each order's tariff between its clinicians and the facility.

EHR itemizes the facility components. HIS does not, so its facility fee is the residual: the list price minus
the clinician fees. Both systems load the same fee table. Role fees are summed within each order's array
before it is exploded, which avoids a window function or a second shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import DayRange
from wardhouse.functions.values import code_label, null_to_dash, null_to_zero
from wardhouse.hospital import (
    executive_payer_class,
    insurer_payer_class,
    is_ehr_order,
    is_insured,
)
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.fees.roles import (
    FEE_TYPE,
    ROLE_KEY,
    clinician_fee,
    facility_component_total,
    performer_id,
)
from wardhouse.marts.fees.services import with_category, with_list_tariff
from wardhouse.marts.workforce.staff import staff_with_units
from wardhouse.operators.joins import lookup
from wardhouse.operators.nested import explode_entries, sum_array
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table, columns
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import CATALOG_OBJECTS, ORG_UNITS, SERVICE_ORDERS, STAFF

FEES = Table(
    "fact_fees",
    """order_id string, role_no int, patient_id bigint, admission_id bigint, org_id bigint, obj_id string,
    category string, employee_id bigint, doctor_name string, staff_group string, order_year int, order_month int,
    status string, paid string, payer_class string, list_tariff decimal(15,2), clinician_fee decimal(30,2),
    facility_fee decimal(30,2)""",
    key=ROLE_KEY,
)

_RESIDUAL_REPORT_COLUMNS = columns(
    """order_id, role_no, employee_id, doctor_name, staff_group, obj_id, status, payer_class, list_tariff,
    clinician_fee, facility_fee"""
)
_COMPONENTS_REPORT_COLUMNS = columns(
    """order_id, role_no, employee_id, doctor_name, order_year, order_month, status, payer_class, list_tariff,
    clinician_fee, facility_fee"""
)

# HIS services that earn no fee: placeholders and the hospital's administration charges.
NO_FEE_SERVICES = ("", "0", "40904", "36171")

# The HIS role whose share is not paid to a clinician.
NON_CLINICIAN_ROLE = "42386"

# Maps EHR statuses to the two statuses used in fee reports.
STATUS_MAPPING = {"new": "normal", "cancelled": "nullified"}

# Employee IDs that an order may reference. False positives only cause the order to be reprocessed.
_HIS_CLINICIANS_EXPR = "order_roles.employee_id"
_EHR_CLINICIANS_EXPR = "transform(order_roles.performer, performer -> try_cast(split_part(performer, '.', 2) AS bigint))"


def has_employee(role: Column) -> Column:
    """Check whether a HIS role has an assigned employee."""
    return role["employee_id"] != 0


def is_clinician_role(role: Column) -> Column:
    """Check whether a HIS role has an assigned employee and earns a clinician fee."""
    return has_employee(role) & (role["role_obj_id"] != NON_CLINICIAN_ROLE)


def compute_residual_fees(
    orders: DataFrame,
    catalog: DataFrame,
    earns_fee: Callable[[Column], Column] = is_clinician_role,
) -> DataFrame:
    """Return one row per fee-earning role for HIS orders not covered by national insurance.

    The facility fee is the list price minus the sum of those roles' fees, and can be negative. It is 0 when
    the list price is missing or zero.
    """
    chargeable_orders = orders.filter(
        ~is_ehr_order() & ~is_insured() & ~F.col("obj_id").isin(*NO_FEE_SERVICES)
    )
    priced_orders = with_list_tariff(chargeable_orders, catalog).withColumns(
        {
            "list_tariff": null_to_zero("list_tariff"),
            "order_roles": F.filter("order_roles", earns_fee),
        }
    )
    list_tariff = F.col("list_tariff")
    residual = list_tariff - sum_array(
        F.transform("order_roles", clinician_fee), FEE_TYPE
    )
    order_fees = priced_orders.withColumn(
        "facility_fee", F.when(list_tariff == 0, 0).otherwise(residual)
    )
    role = F.col("role")
    return explode_entries(order_fees, "order_roles", "role").withColumns(
        {
            "role_no": role["role_no"],
            "employee_id": role["employee_id"],
            "clinician_fee": clinician_fee(role),
            "payer_class": executive_payer_class(),
        }
    )


def compute_component_fees(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per EHR order role, with the sum of the order's facility components as the facility fee."""
    priced_orders = with_list_tariff(
        orders.filter(is_ehr_order()), catalog
    ).withColumns(
        {
            "list_tariff": null_to_zero("list_tariff"),
            "facility_fee": facility_component_total(),
            "status": F.coalesce(code_label("status", STATUS_MAPPING), "status"),
            "payer_class": insurer_payer_class(),
        }
    )
    role = F.col("role")
    return explode_entries(priced_orders, "order_roles", "role").withColumns(
        {
            "role_no": role["role_no"],
            "employee_id": performer_id(role),
            "clinician_fee": clinician_fee(role),
        }
    )


def _get_orders_to_process(
    source: Extracts, days: DayRange | None, clinician_ids_expr: str
) -> DataFrame:
    """Return the orders created within `days`.

    If `days` is None, return recent orders plus those whose service, unit or clinicians were corrected.
    """
    if days:
        return source.current_where(SERVICE_ORDERS, days.covers("created_at"))
    unit_corrections = ORG_UNITS.corrections("org_name")
    staff_corrections = STAFF.corrections(
        "employee_name", "org_id", named_in=clinician_ids_expr, via=unit_corrections
    )
    return source.recent(
        SERVICE_ORDERS,
        following=[
            CATALOG_OBJECTS.corrections("obj_name", "prices"),
            unit_corrections,
            staff_corrections,
        ],
    )


def _enrich_fees(
    fees: DataFrame, source: Extracts, *, known_clinicians_only: bool
) -> DataFrame:
    """Add the service category, order year and month, clinician name and staff group to fee rows."""
    units = source.current(ORG_UNITS)
    categorized_fees = with_category(fees, source.current(CATALOG_OBJECTS), units)
    clinicians = staff_with_units(source.current(STAFF), units)
    return lookup(
        categorized_fees, clinicians, ["employee_id"], required=known_clinicians_only
    ).withColumns(
        {
            "doctor_name": null_to_dash("employee_name"),
            "staff_group": null_to_dash("org_name"),
            "order_year": F.year("ordered_at"),
            "order_month": F.month("ordered_at"),
        }
    )


@incremental(FEES)
def fact_fee_residual(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: DayRange | None = None,
) -> DataFrame:
    """Split the list price of HIS orders between clinicians and facility, and merge the result into the fee table.

    `days` selects orders by creation date (default: any date). Returns the table's HIS rows.
    """
    source, warehouse = settings.open(spark, source_dir)
    fees = compute_residual_fees(
        _get_orders_to_process(source, days, _HIS_CLINICIANS_EXPR),
        source.current(CATALOG_OBJECTS),
    )
    warehouse.merge(FEES, _enrich_fees(fees, source, known_clinicians_only=False))
    return (
        warehouse.read(FEES).filter(~is_ehr_order()).select(*_RESIDUAL_REPORT_COLUMNS)
    )


@incremental(FEES)
def fact_fee_components(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: DayRange | None = None,
) -> DataFrame:
    """Merge the fees of known clinicians on EHR orders, with the facility's share, into the fee table.

    `days` selects orders by creation date (default: any date). Returns the table's EHR rows.
    """
    source, warehouse = settings.open(spark, source_dir)
    fees = compute_component_fees(
        _get_orders_to_process(source, days, _EHR_CLINICIANS_EXPR),
        source.current(CATALOG_OBJECTS),
    )
    warehouse.merge(FEES, _enrich_fees(fees, source, known_clinicians_only=True))
    return (
        warehouse.read(FEES).filter(is_ehr_order()).select(*_COMPONENTS_REPORT_COLUMNS)
    )
