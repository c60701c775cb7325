"""Daily census and charge reports for inpatients not covered by national insurance."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.numbers import parse_decimal
from wardhouse.functions.times import DayRange
from wardhouse.functions.values import fill_null, null_to_zero
from wardhouse.hospital import is_insured, has_active_status, is_self_pay
from wardhouse.incremental.jobs import incremental
from wardhouse.operators.joins import having_key, lacking_key, lookup
from wardhouse.operators.nested import days_within, explode_entries, inline_fields
from wardhouse.operators.ranking import fill_within_group
from wardhouse.operators.sets import union_all
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import (
    ADMISSIONS,
    BILLING_TRANSACTIONS,
    CATALOG_OBJECTS,
    ENCOUNTER_KEY,
    PRESCRIPTIONS,
    SERVICE_ORDERS,
)
from wardhouse.storage.folders import spooled

CENSUS = Table(
    "inpatient_census",
    """report_date date, patient_id bigint, admission_id bigint, medical_no string, org_id bigint,
    admitted_at timestamp_ntz""",
    key=("report_date", *ENCOUNTER_KEY),
    partition_by=("report_date",),
    restated=True,
)
CHARGES = Table(
    "inpatient_charges",
    """report_date date, patient_id bigint, admission_id bigint, order_id string, claim_group string,
    amount decimal(30,2), bill_total decimal(15,2), guarantor string, copy_no int""",
    key=("report_date", *ENCOUNTER_KEY, "order_id", "copy_no"),
    partition_by=("report_date",),
    null_in_key=True,
    restated=True,
)

# Catalog id prefix for rooms.
ROOM_PREFIX = "MSRV"

# Claim groups for rooms, drugs, and services with no group in the catalog.
ROOM_GROUP = "akomodasi"
DRUG_GROUP = "obat"
DEFAULT_GROUP = "prosedur_non_bedah"


def _census_dates(days: DayRange) -> Column:
    """Return an uninsured inpatient admission's census dates within `days`, or null if there are none.

    A patient is counted on each day they are still admitted at end of day. A same-day admission and
    discharge is counted on that day.
    """
    admission_date = F.to_date("admitted_at")
    discharge_date = F.to_date("discharged_at")
    last_day = F.when(discharge_date == admission_date, discharge_date).otherwise(
        F.date_sub(discharge_date, 1)
    )
    return F.when(
        (F.col("admission_type") == "inpatient") & ~is_insured(),
        days_within(admission_date, last_day, days),
    )


def get_census_encounters(admissions: DataFrame, days: DayRange) -> DataFrame:
    """Return uninsured inpatient encounters in the census during `days`, with their dates in `report_dates`."""
    census_admissions = admissions.withColumn(
        "report_dates", _census_dates(days)
    ).filter(F.isnotnull("report_dates"))
    return census_admissions.select(
        *ENCOUNTER_KEY, "medical_no", "org_id", "admitted_at", "report_dates"
    )


def build_service_charges(
    orders: DataFrame, catalog: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build one charge per active order, with its claim group, guarantor and bill total."""
    claim_group = F.when(F.col("obj_id").startswith(ROOM_PREFIX), ROOM_GROUP).otherwise(
        F.col("claim_group")
    )
    bills = transactions.groupBy("billing_id").agg(
        F.max("bill_total").alias("bill_total")
    )
    enriched_orders = lookup(
        orders.filter(has_active_status()),
        catalog.select("obj_id", claim_group.alias("claim_group")),
        ["obj_id"],
    )
    return lookup(enriched_orders, bills, ["billing_id"]).select(
        *ENCOUNTER_KEY,
        "order_id",
        fill_null("claim_group", DEFAULT_GROUP).alias("claim_group"),
        F.col("tariff").alias("amount"),
        "bill_total",
        F.when(is_self_pay(), "pribadi").otherwise("perusahaan").alias("guarantor"),
    )


def build_drug_charges(prescriptions: DataFrame) -> DataFrame:
    """Build one charge per dispense, using the payer's share if nonzero and the patient's share otherwise."""
    payer_share, patient_share = (
        parse_decimal(F.trim(name), 30, 2) for name in ("payor_pay", "patient_pay")
    )
    has_payer_share = payer_share.isNotNull() & F.col("payor_pay").rlike("[1-9]")
    return prescriptions.select(
        *ENCOUNTER_KEY,
        inline_fields("dispenses", "order_id", "payor_pay", "patient_pay"),
    ).select(
        *ENCOUNTER_KEY,
        "order_id",
        F.lit(DRUG_GROUP).alias("claim_group"),
        F.when(has_payer_share, payer_share)
        .otherwise(null_to_zero(patient_share))
        .alias("amount"),
    )


def build_daily_charges(encounters: DataFrame, charges: DataFrame) -> DataFrame:
    """Build one row per charge and report date, or one placeholder row per date for encounters with no charges.

    Charges without a bill total or guarantor, such as drugs, inherit them from the encounter's first
    order. Report dates are exploded last to keep the join inputs small. `copy_no` distinguishes
    charges that share an order id.
    """
    filled = fill_within_group(
        charges, ENCOUNTER_KEY, ["bill_total", "guarantor"], order="order_id"
    )
    copy_no = F.row_number().over(
        Window.partitionBy(*ENCOUNTER_KEY, "order_id").orderBy(*filled.columns)
    )
    with_charges = lookup(
        filled.withColumn("copy_no", copy_no), encounters, ENCOUNTER_KEY, required=True
    )
    without_charges = lacking_key(encounters, charges, ENCOUNTER_KEY)
    return explode_entries(
        union_all([with_charges, without_charges]), "report_dates", "report_date"
    )


def _get_restatement_scope(
    source: Extracts,
    existing: DataFrame,
    settings: Settings,
    days: DayRange | None,
    changed_keys: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the census encounters to recompute and the existing rows they supersede.

    Covers all encounters on `days`, which defaults to the run's report days. A windowed run also includes
    earlier days for encounters in `changed_keys`, since admissions and discharges are often entered late.
    """
    restated_days = days or settings.report_days(settings.yesterday)
    if days is None and restated_days.first == settings.first_report_day:
        admissions = source.current(ADMISSIONS)
    else:
        admissions = source.current_where(
            ADMISSIONS, _census_dates(restated_days).isNotNull()
        )
    encounters = get_census_encounters(admissions, restated_days)
    superseded = existing.filter(restated_days.covers("report_date"))
    if days is None and restated_days.first > settings.first_report_day:
        earlier_days = DayRange(
            settings.first_report_day, restated_days.first - timedelta(days=1)
        )
        admissions = source.linked_to(ADMISSIONS, changed_keys)
        encounters = encounters.union(get_census_encounters(admissions, earlier_days))
        superseded = superseded.union(
            having_key(
                existing.filter(earlier_days.covers("report_date")),
                admissions,
                ENCOUNTER_KEY,
            )
        )
    return encounters, superseded


@incremental(CENSUS)
def inpatient_census(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: DayRange | None = None,
) -> DataFrame:
    """Load the end-of-day census of uninsured inpatients, restating earlier days for late-arriving data.

    If `days` is given, only those days are restated.
    """
    source, warehouse = settings.open(spark, source_dir)
    encounters, superseded = _get_restatement_scope(
        source, warehouse.read(CENSUS), settings, days, source.recent_rows(ADMISSIONS)
    )
    warehouse.restate(
        CENSUS, explode_entries(encounters, "report_dates", "report_date"), superseded
    )
    return warehouse.rows(CENSUS)


@incremental(CHARGES)
def inpatient_charges(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: DayRange | None = None,
) -> DataFrame:
    """Report the service and drug charges of each day's uninsured inpatients by claim group.

    Adds new days and restates earlier ones, as in `inpatient_census`.
    """
    source, warehouse = settings.open(spark, source_dir)
    changed_keys = [
        source.recent_rows(ADMISSIONS).select(*ENCOUNTER_KEY),
        source.touched(
            SERVICE_ORDERS,
            ENCOUNTER_KEY,
            following=[source.touched(BILLING_TRANSACTIONS, ["billing_id"])],
        ),
        source.touched(PRESCRIPTIONS, ENCOUNTER_KEY),
    ]
    census_encounters, superseded = _get_restatement_scope(
        source, warehouse.read(CHARGES), settings, days, union_all(changed_keys)
    )
    with spooled(census_encounters) as encounters:
        orders = having_key(
            source.current(SERVICE_ORDERS, near=encounters, by=ENCOUNTER_KEY),
            encounters,
            ENCOUNTER_KEY,
        )
        transactions = source.current(
            BILLING_TRANSACTIONS, near=orders, by=["billing_id"]
        )
        service_charges = build_service_charges(
            orders, source.current(CATALOG_OBJECTS), transactions
        )
        prescriptions = source.current(PRESCRIPTIONS, near=encounters, by=ENCOUNTER_KEY)
        drug_charges = build_drug_charges(
            having_key(prescriptions, encounters, ENCOUNTER_KEY)
        )
        with spooled(union_all([service_charges, drug_charges])) as charges:
            warehouse.restate(
                CHARGES, build_daily_charges(encounters, charges), superseded
            )
    return warehouse.rows(CHARGES).drop("copy_no")
