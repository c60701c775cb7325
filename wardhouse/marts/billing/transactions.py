"""Billing transaction facts: revenue segmentation and corporate invoice status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import case_when
from wardhouse.hospital import has_site_code, is_corporate, is_insured, is_self_pay
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.patients.screening import screen_patients
from wardhouse.operators.joins import lookup
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import (
    ADMISSIONS,
    BILLING_TRANSACTIONS,
    ENCOUNTER_KEY,
    PATIENT_RECORDS,
)

REVENUE_SEGMENTS = Table(
    "fact_revenue_segments",
    """transaction_id string, billing_id string, patient_type string, payer_group string, service_class string,
    revenue_type string, amount decimal(15,2), final_at timestamp_ntz""",
    key=BILLING_TRANSACTIONS.key,
)
INVOICE_STATUS = Table(
    "fact_invoice_status",
    """transaction_id string, company_id bigint, patient_name string, medical_no string, admitted_at timestamp_ntz,
    final_at timestamp_ntz, invoice_status string""",
    key=BILLING_TRANSACTIONS.key,
)

# Payer kinds for the portions of a HIS bill paid by a third-party guarantor.
GUARANTOR_SHARES = ("payor1_pay", "payor2_pay", "payor3_pay")

# Invoice statuses.
PAID = "Sudah Dibayarkan"
INVOICED = "Sudah Ditagihkan"
NOT_INVOICED = "Belum ada invoice"


def is_revenue() -> Column:
    """Return whether a transaction has normal status and belongs to a finalized bill."""
    return (F.col("status") == "normal") & (F.col("bill_status") == "final")


def _segment_struct(
    payer_group: str, service_class: str, revenue_type: str = "pelayanan"
) -> Column:
    return F.struct(
        F.lit(payer_group).alias("payer_group"),
        F.lit(service_class).alias("service_class"),
        F.lit(revenue_type).alias("revenue_type"),
    )


def _classify_segment() -> Column:
    """Return the revenue segment: one of seven payer segments per patient type, or corporate ancillary services."""
    ledger = F.col("ledger")
    company_id = F.col("company_id")
    is_insured_ledger = ledger == "ehr_insured"
    is_his_ledger = ledger == "his"
    is_his_corporate = is_his_ledger & is_corporate()
    has_guarantor = (
        is_his_corporate
        & F.col("payer_kind").isin(*GUARANTOR_SHARES)
        & (company_id != 0)
    )
    is_insurer = F.col("company_type").rlike(r"(?i)\Aasuransi\z")
    care_rules = [
        ((ledger == "ehr_self") & is_self_pay(), _segment_struct("umum", "reguler")),
        (is_insured_ledger & is_insured(), _segment_struct("jkn", "reguler")),
        (
            is_insured_ledger & has_site_code("payplan_id", "privateInsurancePlans"),
            _segment_struct("asuransi", "reguler"),
        ),
        (is_insured_ledger & ~is_self_pay(), _segment_struct("perusahaan", "reguler")),
        (has_guarantor & is_insurer, _segment_struct("asuransi", "eksekutif")),
        (has_guarantor & ~is_insurer, _segment_struct("perusahaan", "eksekutif")),
        (
            is_his_ledger & is_self_pay() & (F.col("payer_kind") == "patient_pay"),
            _segment_struct("umum", "eksekutif"),
        ),
    ]
    care_segment = F.when(
        F.col("patient_type").isin("outpatient", "inpatient"), case_when(care_rules)
    )
    return F.coalesce(
        care_segment,
        F.when(
            is_his_corporate & (company_id == 0),
            _segment_struct("perusahaan", "reguler", "penunjang"),
        ),
    )


def build_revenue_segments(transactions: DataFrame, admissions: DataFrame) -> DataFrame:
    """Classify revenue transactions in a single pass over the ledgers, dropping those that match no segment."""
    patient_types = admissions.select(
        *ENCOUNTER_KEY, F.col("admission_type").alias("patient_type")
    )
    return (
        lookup(transactions.filter(is_revenue()), patient_types, ENCOUNTER_KEY)
        .withColumn("segment", _classify_segment())
        .filter(F.isnotnull("segment"))
        .select(
            "transaction_id",
            "billing_id",
            "patient_type",
            "segment.*",
            "amount",
            "final_at",
        )
    )


def build_invoice_statuses(transactions: DataFrame, admissions: DataFrame) -> DataFrame:
    """Derive the invoice status of corporate HIS transactions. A payment means paid, even without an invoice."""
    corporate_transactions = transactions.filter(
        (F.col("ledger") == "his") & is_corporate()
    )
    status_rules = [
        (F.isnotnull("payment_id"), PAID),
        (F.isnotnull("invoice_id"), INVOICED),
    ]
    with_status = corporate_transactions.withColumn(
        "invoice_status", case_when(status_rules, default=NOT_INVOICED)
    )
    return lookup(
        with_status, admissions.select(*ENCOUNTER_KEY, "admitted_at"), ENCOUNTER_KEY
    )


@incremental(REVENUE_SEGMENTS)
def fact_revenue_segments(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load transactions on finalized bills, classified into fifteen revenue segments."""
    source, warehouse = settings.open(spark, source_dir)
    transactions = source.recent(
        BILLING_TRANSACTIONS, following=[ADMISSIONS.changes("admission_type")]
    )
    warehouse.merge(
        REVENUE_SEGMENTS,
        build_revenue_segments(
            transactions, source.current(ADMISSIONS, near=transactions)
        ),
    )
    return warehouse.rows(REVENUE_SEGMENTS)


@incremental(INVOICE_STATUS)
def fact_invoice_status(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track whether each corporate HIS transaction is not yet invoiced, invoiced or paid."""
    source, warehouse = settings.open(spark, source_dir)
    dependencies = [
        ADMISSIONS.changes("admitted_at"),
        PATIENT_RECORDS.changes("is_test", "medical_no", "patient_name"),
    ]
    transactions = source.recent(BILLING_TRANSACTIONS, following=dependencies)
    patients = source.current(PATIENT_RECORDS, near=transactions)
    statuses = build_invoice_statuses(
        transactions, source.current(ADMISSIONS, near=transactions)
    )
    screened = screen_patients(
        statuses, patients, "patient_name", "medical_no", numbered=True
    )
    warehouse.stage_and_publish(INVOICE_STATUS, screened)
    return warehouse.rows(INVOICE_STATUS)
