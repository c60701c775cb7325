"""Filters that exclude test patients, used for staff training and testing, from the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.values import case_when
from wardhouse.operators.joins import lacking_key, lookup
from wardhouse.plans.tables import EXCLUSION_REASON
from wardhouse.sources.schemas import PATIENT_RECORDS

# Reasons for excluding a staged row from publishing.
TEST_PATIENT = "test_patient"
UNKNOWN_PATIENT = "unknown_patient"
NO_RECORD_NUMBER = "no_record_number"

# Change dependencies for screened facts. Use SCREENING_CHANGES if the fact also uses the medical record number.
TEST_LIST_CHANGES = PATIENT_RECORDS.changes("is_test")
SCREENING_CHANGES = PATIENT_RECORDS.changes("is_test", "medical_no")

_IS_KNOWN = "_is_known"


def screen_patients(
    df: DataFrame,
    patients: DataFrame,
    *patient_columns: str,
    known: bool = False,
    numbered: bool = False
) -> DataFrame:
    """Join `patient_columns` onto each row and record any exclusion reason in `held_back`.

    Test patients are always excluded. `known` also excludes patients missing from the patient index, and
    `numbered` excludes both those and patients without a medical record number. The reason is staged with
    the row, so clearing it updates the row's load timestamp and causes the row to be published.
    """
    exclusion_rules = [(F.col("is_test"), TEST_PATIENT)]
    if numbered:
        exclusion_rules.append((F.isnull("medical_no"), NO_RECORD_NUMBER))
    patient_lookup = patients.select(
        "patient_id",
        *patient_columns,
        case_when(exclusion_rules).alias(EXCLUSION_REASON),
        F.lit(True).alias(_IS_KNOWN)
    )
    screened = lookup(df, patient_lookup, ["patient_id"])
    if known or numbered:
        screened = screened.withColumn(
            EXCLUSION_REASON,
            F.when(F.col(_IS_KNOWN), F.col(EXCLUSION_REASON)).otherwise(
                UNKNOWN_PATIENT
            ),
        )
    return screened.drop(_IS_KNOWN)


def exclude_test_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Filter out rows for test patients. Rows with a null or unmatched `patient_id` are kept."""
    return lacking_key(df, patients.filter("is_test"), ["patient_id"])
