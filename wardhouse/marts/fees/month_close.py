"""Payroll month-end close: reconcile incentive lines against order roles."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import month_start
from wardhouse.functions.values import case_when
from wardhouse.hospital import is_ehr_order
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.fees.roles import ROLE_KEY, clinician_fee
from wardhouse.marts.fees.tariff_bridge import (
    PROCEDURE_TARIFFS,
    verified_lines,
    with_procedure_tariff,
)
from wardhouse.operators.joins import flag_key_exists, join_records
from wardhouse.operators.nested import explode_entries
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import AUDIT, Table
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.schemas import CATALOG_OBJECTS, SERVICE_ORDERS

log = logging.getLogger(__name__)

RECONCILED_ROLES = Table(
    "payroll_reconciliation",
    """order_id string, role_no int, pay_month date, role_obj_id string, role_fee decimal(30,2),
    mart_fee decimal(15,2), finding string, proc_tariff bigint, obj_id string""",
    key=("pay_month", *ROLE_KEY),
    partition_by=("pay_month",),
    restated=True,
)
MONTH_TOTALS = Table(
    "payroll_totals",
    "pay_month date, finding string, roles bigint, role_fees decimal(38,2), mart_fees decimal(38,2)",
    key=("pay_month", "finding"),
    layer=AUDIT,
    restated=True,
)
# Orders still stored under a closed `pay_month` after a later close assigned them to another month.
MOVED_ORDERS = Table(
    "payroll_moved_orders",
    "order_id string, pay_month date, moved_to date",
    key=("order_id", "pay_month"),
    layer=AUDIT,
    restated=True,
)


def _pay_month() -> Column:
    return month_start(F.array_min("mart_lines.verified_at"))


def reconcile_roles(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each verified order's roles with its verified lines, returning one row per role number in either.

    HIS verifies at order level, so all roles get the tariff. In EHR, only roles with a verified line get it.
    """

    def find_entry_by_role_no(entries: Column) -> Column:
        return F.get(
            F.filter(entries, lambda entry: entry["role_no"] == F.col("role_no")), 0
        )

    role_numbers = F.array_union(
        verified_lines()["role_no"], F.coalesce("order_roles.role_no", F.array())
    )
    verified_orders = with_procedure_tariff(
        orders.filter(_pay_month().isNotNull()), catalog
    )
    role_line_pairs = explode_entries(
        verified_orders, role_numbers, "role_no"
    ).withColumns(
        {
            "role": find_entry_by_role_no(F.col("order_roles")),
            "line": find_entry_by_role_no(verified_lines()),
        }
    )
    role, line = F.col("role"), F.col("line")
    finding_rules = [
        (role.isNull(), "no_role"),
        (line.isNull(), "no_line"),
        (clinician_fee(role) == line["fee"], "agreed"),
    ]
    return role_line_pairs.select(
        *ROLE_KEY,
        "obj_id",
        _pay_month().alias("pay_month"),
        "role.role_obj_id",
        F.when(role.isNotNull(), clinician_fee(role)).alias("role_fee"),
        line["fee"].alias("mart_fee"),
        case_when(finding_rules, default="differs").alias("finding"),
        F.when(
            role.isNotNull() & (line.isNotNull() | ~is_ehr_order()),
            F.col("proc_tariff"),
        ).alias("proc_tariff"),
    )


def _record_moved_orders(warehouse: Warehouse, in_current_close: Column) -> None:
    """Record orders in the current close that also appear in other months, replacing their previous audit rows."""
    order_months = warehouse.rows(RECONCILED_ROLES).select(*MOVED_ORDERS.key).distinct()
    closed_orders = order_months.filter(in_current_close).withColumnRenamed(
        "pay_month", "moved_to"
    )
    existing_moves = flag_key_exists(
        warehouse.read(MOVED_ORDERS), closed_orders, ["order_id"], "is_seen"
    )
    detected_moves = join_records(
        order_months.filter(~in_current_close), closed_orders, ["order_id"], "inner"
    )
    if moved_count := warehouse.restate(
        MOVED_ORDERS,
        detected_moves,
        existing_moves.filter(in_current_close | F.col("is_seen")),
    ).inserted:
        log.warning(
            "%d orders have left a month that was closed before; see %s",
            moved_count,
            MOVED_ORDERS.location,
        )


@incremental()
def payroll_month_close(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Reconcile the roles of verified orders with their incentive lines, and publish new tariffs to payroll.

    `months` selects the months to close by any date within each (default: all). Other months and previously
    published tariffs are left unchanged. Totals per month and finding are written to the audit layer.
    An order that moved out of a previously closed month is returned only under its new month, and the move is
    recorded in the audit layer.
    """

    def is_selected_month(month: Column) -> Column:
        return (
            F.lit(True)
            if months is None
            else month.isin([day.replace(day=1) for day in months])
        )

    source, warehouse = settings.open(spark, source_dir)
    in_current_close = is_selected_month(F.col("pay_month"))
    orders = source.current_where(
        SERVICE_ORDERS, None if months is None else is_selected_month(_pay_month())
    )
    roles = reconcile_roles(orders, source.current(CATALOG_OBJECTS))
    warehouse.restate(
        RECONCILED_ROLES,
        roles,
        warehouse.read(RECONCILED_ROLES).filter(in_current_close),
    )
    _record_moved_orders(warehouse, in_current_close)

    closed_roles = warehouse.rows(RECONCILED_ROLES).filter(in_current_close)
    load_no = F.lit(warehouse.highest(PROCEDURE_TARIFFS, "load_no") + 1).alias(
        "load_no"
    )
    tariffs = closed_roles.filter(F.isnotnull("proc_tariff")).select(
        *PROCEDURE_TARIFFS.key, "proc_tariff", load_no
    )
    warehouse.append(
        PROCEDURE_TARIFFS, tariffs.distinct(), once_per=PROCEDURE_TARIFFS.key
    )
    totals = closed_roles.groupBy(*MONTH_TOTALS.key).agg(
        F.count("*").alias("roles"),
        F.sum("role_fee").alias("role_fees"),
        F.sum("mart_fee").alias("mart_fees"),
    )
    warehouse.restate(
        MONTH_TOTALS, totals, warehouse.read(MONTH_TOTALS).filter(in_current_close)
    )
    stored_roles = warehouse.rows(RECONCILED_ROLES).drop("obj_id")
    return join_records(
        stored_roles, warehouse.read(MOVED_ORDERS), MOVED_ORDERS.key, "left_anti"
    )
