"""Procedure tariff feed for payroll. It is insert-only because published tariffs may already have been paid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.hospital import is_ehr_order, is_insured
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.fees.services import get_list_tariffs
from wardhouse.operators.joins import flag_key_exists, lookup
from wardhouse.operators.nested import explode_entries
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import AUDIT, FEEDS, Table
from wardhouse.sources.schemas import CATALOG_OBJECTS, SERVICE_ORDERS

PROCEDURE_TARIFFS = Table(
    "procedure_tariffs",
    "order_id string, obj_id string, role_obj_id string, proc_tariff bigint, load_no int",
    key=("order_id", "obj_id", "role_obj_id"),
    null_in_key=True,
    layer=FEEDS,
    counter="load_no",
)
STALE_TARIFFS = Table("stale_procedure_tariffs", PROCEDURE_TARIFFS.columns, layer=AUDIT)


def verified_lines() -> Column:
    """Return the order's incentive mart lines that payroll has verified."""
    return F.filter("mart_lines", lambda line: line["verified_at"].isNotNull())


def with_procedure_tariff(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `proc_tariff`, the order's tariff rounded to an integer using half-even rounding.

    For EHR orders, it is null unless the service is on the insurer's price list, and a tariff of 0 falls back
    to that list price.
    """
    insured_prices = (
        get_list_tariffs(catalog)
        .filter(is_insured())
        .drop("payplan_id")
        .withColumn("is_listed", F.lit(True))
    )
    tariff = F.when(
        is_ehr_order() & (F.col("tariff") == 0), F.col("list_tariff")
    ).otherwise(F.col("tariff"))
    payable_tariff = F.when(
        ~is_ehr_order() | F.col("is_listed"), F.bround(tariff).cast("bigint")
    )
    return lookup(orders, insured_prices, ["obj_id"]).withColumn(
        "proc_tariff", payable_tariff
    )


def build_procedure_tariffs(
    orders: DataFrame, catalog: DataFrame, *, all_roles: bool = False
) -> DataFrame:
    """Return the procedure tariff for each order and verified role type.

    Some hospital wings verify at order level; with `all_roles`, one verified line covers all of an order's roles.
    """
    lines = verified_lines()
    if all_roles:
        verified_roles = F.when(F.size(lines) > 0, F.col("order_roles"))
    else:
        verified_roles = F.filter(
            "order_roles",
            lambda role: F.array_contains(lines["role_no"], role["role_no"]),
        )
    priced_orders = with_procedure_tariff(orders, catalog).filter(
        F.isnotnull("proc_tariff")
    )
    roles = explode_entries(
        priced_orders, F.array_distinct(verified_roles["role_obj_id"]), "role_obj_id"
    )
    return roles.select(*PROCEDURE_TARIFFS.key, "proc_tariff")


@incremental(PROCEDURE_TARIFFS)
def procedure_tariff_bridge(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    all_roles: bool = False
) -> DataFrame:
    """Publish new procedure tariffs to payroll without updating existing ones.

    Returns all published tariffs with the load number that inserted each and an `is_stale` flag, which is true
    when this run's extract yields a different amount. The differing amounts are written to the audit layer.
    """
    source, warehouse = settings.open(spark, source_dir)
    load_no = warehouse.highest(PROCEDURE_TARIFFS, "load_no")
    for extracts, target in settings.instalments(source, warehouse, PROCEDURE_TARIFFS):
        load_no += 1
        orders = extracts.recent(SERVICE_ORDERS)
        catalog = extracts.current(CATALOG_OBJECTS)
        tariffs = build_procedure_tariffs(
            orders, catalog, all_roles=all_roles
        ).withColumn("load_no", F.lit(load_no))
        target.insert_missing(
            PROCEDURE_TARIFFS, tariffs, compare=["proc_tariff"], unapplied=STALE_TARIFFS
        )
    published_tariffs = warehouse.rows(PROCEDURE_TARIFFS)
    stale_tariffs = warehouse.read(STALE_TARIFFS)
    return flag_key_exists(
        published_tariffs,
        stale_tariffs,
        PROCEDURE_TARIFFS.key,
        "is_stale",
        null_safe=True,
    )
