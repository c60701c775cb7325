"""Pathology report forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.coded_answers import decode_counted_choices, label_at_position
from wardhouse.functions.documents import get_json_field, parse_json_document
from wardhouse.functions.text import (
    regexp_first_match,
    scrub_text,
    replace_literal,
    suffix_after,
)
from wardhouse.functions.values import case_when, null_to_dash
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.forms.answers import ANSWER_KEY, is_answer_to, get_changed_answers
from wardhouse.marts.forms.options import with_options
from wardhouse.marts.patients.screening import screen_patients
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import CATALOG_OBJECTS, PATIENT_RECORDS

PATHOLOGY_RESULTS = Table(
    "fact_pathology_result",
    "order_ref string, obj_id string, patient_id bigint, admission_id bigint, answer string",
    key=ANSWER_KEY,
)
TUMOUR_CODES = Table(
    "pathology_tumour_codes",
    """order_ref string, obj_id string, patient_id bigint, medical_no string, diagnosis string, topography string,
    behaviour string""",
    key=ANSWER_KEY,
)

# The form's panel ID and its question IDs, grouped by answer type.
PATHOLOGY_PANEL = 905
SINGLE_CHOICE = (
    "55600",
    "55607",
    "55608",
    "55609",
    "55610",
    "55613",
    "56308",
    "56309",
    "56310",
    "56349",
)
CHOICE_WITH_REMARK = "55614"
COUNTED_CHOICES = "55606"
TOPOGRAPHY = "68724"
MORPHOLOGY = "68725"

# An uncoded diagnosis has a sentinel code with this prefix, and its name may contain the placeholder.
UNCODED_PREFIX = "NONE"
UNCODED_PLACEHOLDER = "NONE_0"

# Matches an ICD-O site code such as C50.9.
TOPOGRAPHY_CODE = r"C\d+\.?\d*"


def decode_findings(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decode answers into readable text in `answer`, excluding the topography and morphology diagnoses."""
    is_short = ~F.col("is_long")
    choice_label = label_at_position("value", "labels")
    rules = [
        (is_answer_to(*SINGLE_CHOICE) & is_short, choice_label),
        (
            is_answer_to(CHOICE_WITH_REMARK) & is_short,
            F.concat(choice_label, F.lit(": "), F.substring_index("value", "^", -1)),
        ),
        (is_answer_to(COUNTED_CHOICES), decode_counted_choices("value", "by_code")),
    ]
    findings = answers.filter(~is_answer_to(TOPOGRAPHY, MORPHOLOGY))
    findings_with_options = with_options(
        findings, catalog, [*SINGLE_CHOICE, CHOICE_WITH_REMARK, COUNTED_CHOICES]
    )
    return findings_with_options.withColumn(
        "answer", scrub_text(case_when(rules, default=F.col("value")))
    )


def extract_tumour_codes(answers: DataFrame) -> DataFrame:
    """Extract diagnosis text, plus site codes from topography answers and behaviour codes from morphology answers.

    A diagnosis selected from the code list is stored as a JSON object. The behaviour code is the suffix after
    the slash in an ICD-O morphology code such as M8500/3.
    """
    code, name, narrative = (
        get_json_field("picked", f"$.{field}")
        for field in ("diag_code", "diag_name", "diag_naratif")
    )
    rules = [
        (~F.col("is_long"), F.col("value")),
        (code.startswith(UNCODED_PREFIX), narrative),
    ]
    diagnosis = case_when(
        rules,
        default=replace_literal(
            F.concat(name, F.lit(" "), code), UNCODED_PLACEHOLDER, ""
        ),
    )
    return (
        answers.filter(is_answer_to(TOPOGRAPHY, MORPHOLOGY))
        .withColumn("picked", parse_json_document("value"))
        .withColumn("diagnosis", diagnosis)
        .withColumn(
            "topography",
            null_to_dash(
                F.when(
                    is_answer_to(TOPOGRAPHY),
                    regexp_first_match("diagnosis", TOPOGRAPHY_CODE),
                )
            ),
        )
        .withColumn(
            "behaviour",
            null_to_dash(
                F.when(is_answer_to(MORPHOLOGY), suffix_after("diagnosis", "/"))
            ),
        )
        .drop("picked")
    )


@incremental(PATHOLOGY_RESULTS)
def fact_pathology_result(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decode the findings on real patients' pathology reports into readable text."""
    source, warehouse = settings.open(spark, source_dir)
    answers = get_changed_answers(source, PATHOLOGY_PANEL, "option_script")
    patients = source.current(PATIENT_RECORDS, near=answers)
    findings = decode_findings(answers, source.current(CATALOG_OBJECTS))
    warehouse.stage_and_publish(PATHOLOGY_RESULTS, screen_patients(findings, patients))
    return warehouse.rows(PATHOLOGY_RESULTS)


@incremental(TUMOUR_CODES)
def pathology_tumour_codes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract tumour site and behaviour codes from real patients' pathology diagnoses."""
    source, warehouse = settings.open(spark, source_dir)
    answers = get_changed_answers(source, PATHOLOGY_PANEL)
    patients = source.current(PATIENT_RECORDS, near=answers)
    warehouse.stage_and_publish(
        TUMOUR_CODES,
        screen_patients(extract_tumour_codes(answers), patients, "medical_no"),
    )
    return warehouse.rows(TUMOUR_CODES)
