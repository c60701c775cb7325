"""Pathology requests matched to their billing transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import code_label, null_to_dash, fill_null
from wardhouse.hospital import EHR, HIS
from wardhouse.incremental.jobs import incremental
from wardhouse.operators.joins import lookup
from wardhouse.operators.nested import explode_entries
from wardhouse.operators.ranking import Ranking, get_first_per_key, filter_top_ranked
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import (
    BILLING_TRANSACTIONS,
    CATALOG_OBJECTS,
    ENCOUNTER_KEY,
    LAB_REQUESTS,
    SERVICE_ORDERS,
)
from wardhouse.storage.folders import spooled

_REQUEST_KEY = ("form_number", "obj_id")

PATHOLOGY_ORDERS = Table(
    "fact_pathology_order",
    """form_number bigint, obj_id string, transaction_id string, patient_id bigint, admission_id bigint,
    form_type string, billed_obj_id string, billing_id string, final_at timestamp_ntz""",
    key=(*_REQUEST_KEY, "transaction_id"),
    restated=True,
)

# Pathology form kinds mapped to their display names.
FORM_TYPES = {
    "his": "Histopatologi",
    "htk": "Histokimia",
    "imuno": "Imunohistokimia",
    "patmol": "Patologi Molekuler",
    "sito": "Sitopatologi",
}

# Ledgers searched for a request's transactions, in priority order.
HIS_LEDGER = "his"
LEDGER_TIERS = (HIS_LEDGER, "ehr_insured", "ehr_self")

# Placeholder `transaction_id` and `billing_id` for unbilled requests.
NOT_BILLED = "0"

_REQUESTED_SERVICE_KEY = (*ENCOUNTER_KEY, "obj_id")


def get_approved_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the first approved pathology line per form and service, with the equivalent EHR service id."""
    approved = (
        requests.filter((F.col("status") == "approved") & (F.trim("obj_id") != ""))
        .withColumn("form_type", code_label("form_kind", FORM_TYPES))
        .filter(F.isnotnull("form_type"))
    )
    first_lines = get_first_per_key(approved, _REQUEST_KEY, ["order_no"])
    ehr_mapping = catalog.select("obj_id", "ehr_obj_id")
    return lookup(
        first_lines.select("form_number", *_REQUESTED_SERVICE_KEY, "form_type"),
        ehr_mapping,
        ["obj_id"],
    )


def find_candidate_transactions(
    requests: DataFrame, orders: DataFrame, transactions: DataFrame
) -> DataFrame:
    """For each encounter and requested service, return the transactions on its orders' bills with their `tier`.

    HIS matches paid orders for the service itself; EHR matches non-nullified orders for its EHR equivalent.
    Requested services and matched bills are deduplicated, so repeated requests and orders cause no join fan-out.
    """
    is_his = F.col("system") == HIS
    requested_services = (
        explode_entries(
            requests.select(*_REQUESTED_SERVICE_KEY, "ehr_obj_id").distinct(),
            F.lit([HIS, EHR]),
            "system",
        )
        .withColumn(
            "ordered_obj_id",
            F.when(is_his, F.col("obj_id")).otherwise(F.col("ehr_obj_id")),
        )
        .drop("ehr_obj_id")
    )
    billable_orders = (
        explode_entries(orders, F.lit([HIS, EHR]), "system")
        .filter(
            F.when(is_his, F.col("paid") == "1").otherwise(
                F.col("status") != "nullified"
            )
        )
        .select(
            *ENCOUNTER_KEY,
            F.col("obj_id").alias("ordered_obj_id"),
            "system",
            "billing_id"
        )
    )
    bills = lookup(
        billable_orders,
        requested_services,
        [*ENCOUNTER_KEY, "ordered_obj_id", "system"],
        required=True,
    ).distinct()
    ledger_entries = transactions.filter(F.col("ledger").isin(*LEDGER_TIERS)).select(
        "transaction_id",
        "billing_id",
        "final_at",
        F.when(F.col("ledger") == HIS_LEDGER, HIS).otherwise(EHR).alias("system"),
        F.array_position(F.lit(list(LEDGER_TIERS)), F.col("ledger")).alias("tier"),
    )
    return lookup(ledger_entries, bills, ["billing_id", "system"], required=True)


def match_requests_to_transactions(
    requests: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return one row per request and top-tier transaction, or one placeholder row for an unbilled request."""
    top_candidates = filter_top_ranked(
        candidates, Ranking(_REQUESTED_SERVICE_KEY, by="tier")
    )
    return lookup(requests, top_candidates, _REQUESTED_SERVICE_KEY).withColumns(
        {
            "transaction_id": fill_null("transaction_id", NOT_BILLED),
            "billing_id": fill_null("billing_id", NOT_BILLED),
            "billed_obj_id": F.when(F.col("system") == HIS, F.col("obj_id")).otherwise(
                null_to_dash("ehr_obj_id")
            ),
        }
    )


@incremental(PATHOLOGY_ORDERS)
def fact_pathology_order(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load approved pathology requests with their billing, preferring HIS, then insured EHR, then self-pay EHR.

    Superseded rows, such as the placeholder for a request that has since been billed, are soft-deleted:
    they remain in storage and are listed by `Warehouse.withdrawn`, but are not returned.
    """
    source, warehouse = settings.open(spark, source_dir)
    billing_changes = source.touched(
        SERVICE_ORDERS,
        ENCOUNTER_KEY,
        [source.touched(BILLING_TRANSACTIONS, ["billing_id"])],
    )
    catalog_corrections = CATALOG_OBJECTS.corrections("ehr_obj_id")
    lines = source.recent(
        LAB_REQUESTS,
        whole_groups=_REQUEST_KEY,
        following=[billing_changes, catalog_corrections],
    )
    with spooled(
        get_approved_requests(lines, source.current(CATALOG_OBJECTS))
    ) as requests:
        orders = source.current(SERVICE_ORDERS, near=requests, by=ENCOUNTER_KEY)
        transactions = source.current(
            BILLING_TRANSACTIONS, near=orders, by=["billing_id"]
        )
        with spooled(
            find_candidate_transactions(requests, orders, transactions)
        ) as candidates:
            existing = warehouse.read_for(PATHOLOGY_ORDERS, requests, _REQUEST_KEY)
            warehouse.restate(
                PATHOLOGY_ORDERS,
                match_requests_to_transactions(requests, candidates),
                existing,
            )
    return warehouse.rows(PATHOLOGY_ORDERS)
