"""Urology forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.coded_answers import (
    LABEL_SEPARATOR,
    decode_choices,
    decode_choices_with_note,
    label_at_position,
)
from wardhouse.functions.text import tokens
from wardhouse.functions.values import case_when, null_to_dash
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.forms.answers import ANSWER_KEY, is_answer_to, get_changed_answers
from wardhouse.marts.forms.options import with_options
from wardhouse.marts.patients.screening import screen_patients
from wardhouse.operators.joins import lookup
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import CATALOG_OBJECTS, PATIENT_RECORDS

UROLOGY_FORMS = Table(
    "fact_urology_form",
    "order_ref string, obj_id string, seq_no int, answer string, concept_code string",
    key=(*ANSWER_KEY, "seq_no"),
)

# The form's panel ID and its question IDs, grouped by answer type.
UROLOGY_PANEL = 1653
SINGLE_CHOICE = "162830"
MULTIPLE_CHOICE = ("53835", "163039", "163040")
CHOICES_WITH_NOTE = "163038"

# The multiple-choice questions that are reported with one row per choice.
EXPLODED_QUESTIONS = ("53835", "163040")


def decode_answers(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decode answers to text, explode `EXPLODED_QUESTIONS` by choice and add terminology codes (a dash if missing)."""
    decode_rules = [
        (
            is_answer_to(SINGLE_CHOICE) & ~F.col("is_long"),
            label_at_position("value", "labels"),
        ),
        (is_answer_to(*MULTIPLE_CHOICE), decode_choices("value", "by_code")),
        (is_answer_to(CHOICES_WITH_NOTE), decode_choices_with_note("value", "by_code")),
    ]
    should_split = is_answer_to(*EXPLODED_QUESTIONS) & F.isnotnull("decoded")
    answer_parts = F.when(should_split, tokens("decoded", LABEL_SEPARATOR)).otherwise(
        F.array("decoded")
    )
    exploded = (
        with_options(
            answers, catalog, [SINGLE_CHOICE, *MULTIPLE_CHOICE, CHOICES_WITH_NOTE]
        )
        .withColumn("decoded", case_when(decode_rules, default=F.col("value")))
        .select(
            *ANSWER_KEY,
            "patient_id",
            F.posexplode(answer_parts).alias("index", "answer")
        )
    )
    concepts = catalog.select("obj_id", F.inline("concepts"))
    enriched = lookup(
        exploded, concepts, {"obj_id": "obj_id", "option_label": "answer"}
    )
    return enriched.withColumns(
        {"seq_no": F.col("index") + 1, "concept_code": null_to_dash("concept_code")}
    )


@incremental(UROLOGY_FORMS)
def fact_urology_form(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load decoded urology forms for non-test patients, exploding multiple choices into rows with terminology codes."""
    source, warehouse = settings.open(spark, source_dir)
    answers = get_changed_answers(source, UROLOGY_PANEL, "option_script", "concepts")
    decoded = decode_answers(answers, source.current(CATALOG_OBJECTS))
    warehouse.stage_and_publish(
        UROLOGY_FORMS,
        screen_patients(decoded, source.current(PATIENT_RECORDS, near=answers)),
    )
    return warehouse.rows(UROLOGY_FORMS)
