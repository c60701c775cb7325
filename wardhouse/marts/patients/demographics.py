"""Cleansing of manually entered patient demographics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.cleansing import (
    EMPTY,
    HAS_DIGIT,
    HAS_LETTER,
    NO_AT_SIGN,
    NO_LETTER,
    FieldRule,
)
from wardhouse.incremental.jobs import incremental
from wardhouse.operators.joins import lookup
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import ADMISSIONS, PATIENT_RECORDS

CLEAN_PATIENTS = Table(
    "dim_patient_clean",
    """patient_id bigint, patient_name string, birthplace string, nationality string, national_id string,
    phone string, email string, postcode string, passport_no string, father_name string, mother_name string,
    spouse_name string, card_no string""",
    key=("patient_id",),
)

# TIDAK and its abbreviation TDK mean "no". Clerks enter them as placeholders when a patient gives no answer.
_RELATIVE_NAME_RULE = FieldRule(junk=(HAS_DIGIT, "TDK", NO_LETTER), upper=True)
_NUMBER_RULE = FieldRule(junk=(EMPTY, HAS_LETTER))
CLEANSING_RULES = {
    "birthplace": FieldRule(junk=(HAS_DIGIT, "TDK"), upper=True),
    "nationality": FieldRule(
        junk=(HAS_DIGIT, "TDK", "TIDAK", NO_LETTER),
        synonyms={"INDONESIA": ("WNI", "INDO", "ESIA")},
        upper=True,
    ),
    "national_id": _NUMBER_RULE,
    "phone": _NUMBER_RULE,
    "email": FieldRule(junk=(NO_AT_SIGN, "TDK", "TIDAK")),
    "postcode": FieldRule(junk=(EMPTY, HAS_LETTER), trim=True),
    "passport_no": _NUMBER_RULE,
    "father_name": _RELATIVE_NAME_RULE,
    "mother_name": _RELATIVE_NAME_RULE,
    "spouse_name": _RELATIVE_NAME_RULE,
    "card_no": FieldRule(junk=(EMPTY,)),
}


def clean_patients(
    patients: DataFrame,
    admissions: DataFrame,
    rules: Mapping[str, FieldRule] = CLEANSING_RULES,
) -> DataFrame:
    """Add each patient's latest non-null card number from admissions and apply the cleansing rules."""
    latest_cards = (
        admissions.filter(F.isnotnull("card_no"))
        .groupBy("patient_id")
        .agg(F.max_by("card_no", "admission_id").alias("card_no"))
    )
    cleansed_cols = {name: rule.cleanse(name) for name, rule in rules.items()}
    return lookup(patients, latest_cards, ["patient_id"]).withColumns(
        {"patient_name": F.upper("patient_name"), **cleansed_cols}
    )


@incremental(CLEAN_PATIENTS)
def dim_patient_clean(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert one cleansed row per patient, with their latest insurance card number.

    Placeholders, names containing digits and numbers containing letters are replaced with a dash.
    Spelling variants of the Indonesian nationality are normalized to a single value.
    """
    source, warehouse = settings.open(spark, source_dir)
    card_change_keys = source.changed(ADMISSIONS.changes("card_no")).select(
        "patient_id"
    )
    patients = source.recent(PATIENT_RECORDS, following=[card_change_keys])
    admissions = source.current(ADMISSIONS, near=patients, by=["patient_id"])
    warehouse.merge(CLEAN_PATIENTS, clean_patients(patients, admissions))
    return warehouse.rows(CLEAN_PATIENTS)
