"""Fact tables built from the order lines that payroll has verified in its incentive mart."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import month_start
from wardhouse.functions.values import null_if
from wardhouse.hospital import (
    executive_payer_class,
    insurer_payer_class,
    is_ehr_order,
    scheme_payer_class,
)
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.fees.roles import ROLE_KEY
from wardhouse.marts.fees.services import with_list_tariff
from wardhouse.marts.workforce.staff import is_active, staff_with_units
from wardhouse.operators.joins import lookup
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import CATALOG_OBJECTS, ORG_UNITS, SERVICE_ORDERS, STAFF

REMUNERATION = Table(
    "fact_remuneration",
    """order_id string, role_no int, pay_month date, employee_id bigint, doctor_name string, tariff decimal(15,2),
    fee decimal(15,2), remuneration decimal(15,2), pay_scheme string, payer_class string""",
    key=ROLE_KEY,
    partition_by=("pay_month",),
)
PROCEDURES = Table(
    "fact_procedure",
    """order_id string, obj_id string, obj_name string, ministry_category string, employee_id bigint,
    employee_name string, org_name string, fee decimal(15,2), list_tariff decimal(15,2), payer_class string,
    verified_at timestamp_ntz""",
)

# Columns that uniquely identify a verified procedure; the rest are descriptive attributes.
_PROCEDURE_DEDUP_KEY = ("order_id", "employee_id", "fee", "verified_at")


def _verified_lines(orders: DataFrame) -> DataFrame:
    lines = orders.select(
        "order_id", "obj_id", "payplan_id", "tariff", F.inline("mart_lines")
    )
    return lines.filter(F.isnotnull("verified_at"))


def build_remuneration_lines(
    orders: DataFrame, catalog: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return verified, non-nullified incentive lines with their pay month. EHR lines are limited to active staff.

    The pay scheme is either fee-for-service (FFS) or fee-for-performance (FFP).
    """
    clinicians = staff.select(
        "employee_id",
        F.col("employee_name").alias("doctor_name"),
        is_active().alias("is_active"),
    )
    lines = with_list_tariff(
        _verified_lines(orders).filter(F.col("status") != "nullified"), catalog
    )
    payable_lines = lookup(lines, clinicians, ["employee_id"]).filter(
        ~is_ehr_order() | F.col("is_active")
    )
    ehr_tariff = F.coalesce(null_if("list_tariff", 0), "tariff")
    return payable_lines.withColumns(
        {
            "pay_month": month_start("verified_at"),
            "tariff": F.when(is_ehr_order(), ehr_tariff).otherwise(
                F.col("list_tariff")
            ),
            "pay_scheme": F.when(F.col("scheme") == "f", "FFS").otherwise("FFP"),
            "payer_class": F.when(is_ehr_order(), scheme_payer_class()).otherwise(
                executive_payer_class()
            ),
        }
    )


def build_verified_procedures(
    orders: DataFrame, catalog: DataFrame, staff: DataFrame, units: DataFrame
) -> DataFrame:
    """Return deduplicated verified lines for services that have a ministry category."""
    lines = (
        _verified_lines(orders)
        .select(*_PROCEDURE_DEDUP_KEY, "obj_id", "payplan_id")
        .distinct()
    )
    reportable_services = catalog.select(
        "obj_id", "obj_name", "ministry_category"
    ).filter(F.isnotnull("ministry_category"))
    priced_lines = with_list_tariff(
        lookup(lines, reportable_services, ["obj_id"], required=True), catalog
    )
    return lookup(
        priced_lines, staff_with_units(staff, units), ["employee_id"]
    ).withColumn("payer_class", insurer_payer_class())


@incremental(REMUNERATION)
def fact_remuneration(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Append clinicians' verified incentive lines with tariff, pay scheme and payer class.

    `months` selects the pay months to load by any date within each (default: all). Lines already loaded are skipped.
    """
    source, warehouse = settings.open(spark, source_dir)
    lines = build_remuneration_lines(
        source.recent(SERVICE_ORDERS),
        source.current(CATALOG_OBJECTS),
        source.current(STAFF),
    )
    if months is not None:
        lines = lines.filter(
            F.col("pay_month").isin([month.replace(day=1) for month in months])
        )
    warehouse.append(REMUNERATION, lines, once_per=ROLE_KEY)
    return warehouse.rows(REMUNERATION)


@incremental(PROCEDURES)
def fact_procedure(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append newly verified procedures with clinician, list price and category for ministry reporting."""
    source, warehouse = settings.open(spark, source_dir)
    lookups = map(source.current, (CATALOG_OBJECTS, STAFF, ORG_UNITS))
    procedures = build_verified_procedures(source.recent(SERVICE_ORDERS), *lookups)
    warehouse.append(PROCEDURES, procedures, once_per=_PROCEDURE_DEDUP_KEY)
    return warehouse.rows(PROCEDURES)
