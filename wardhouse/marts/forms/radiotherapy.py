"""Radiotherapy follow-up forms."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.coded_answers import (
    decode_choices,
    max_choice_code,
    label_at_position,
)
from wardhouse.functions.documents import get_json_field, parse_json_document
from wardhouse.functions.text import scrub_text
from wardhouse.functions.values import DASH, case_when, null_to_zero
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.forms.answers import ANSWER_KEY, is_answer_to, get_changed_answers
from wardhouse.marts.forms.options import with_options
from wardhouse.marts.patients.screening import screen_patients
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import QUARANTINE, Table
from wardhouse.sources.schemas import CATALOG_OBJECTS, PATIENT_RECORDS
from wardhouse.storage.folders import spooled

log = logging.getLogger(__name__)

RADIOTHERAPY_FORMS = Table(
    "fact_radiotherapy_form",
    """order_ref string, obj_id string, seq_no int, checkup string, checkup_date string, answer string,
    max_code bigint""",
    key=(*ANSWER_KEY, "seq_no"),
)
INVALID_GRIDS = Table(
    "radiotherapy_grids",
    "order_ref string, obj_id string, value string",
    layer=QUARANTINE,
)

# The form's panel ID and its question IDs, grouped by answer type.
RADIOTHERAPY_PANEL = 2172
CHECKUP_GRID = "54774"
SINGLE_CHOICE = ("69766", "69767", "69773")

# Maps each graded multiple-choice question to the code, if any, that does not represent a grade.
GRADED_CHOICES = {"69763": 9, "69764": None}


def explode_checkup_grids(answers: DataFrame) -> DataFrame:
    """Explode each check-up grid, a JSON object whose `body` lists (check-up, date, result), into one row per entry."""
    body = get_json_field(parse_json_document("value"), "$.body", "array<variant>")
    grids = answers.filter(is_answer_to(CHECKUP_GRID))
    grid_rows = grids.select(
        *ANSWER_KEY, "patient_id", F.posexplode(body).alias("index", "cells")
    )
    return grid_rows.select(
        *ANSWER_KEY,
        "patient_id",
        (F.col("index") + 1).alias("seq_no"),
        get_json_field("cells", "$[0]").alias("checkup"),
        F.trim(get_json_field("cells", "$[1]")).alias("checkup_date"),
        scrub_text(get_json_field("cells", "$[2]")).alias("answer"),
        F.lit(0).alias("max_code"),
    )


def find_invalid_grids(answers: DataFrame) -> DataFrame:
    """Return the check-up grids that produce no rows because they are not valid JSON."""
    return answers.filter(
        is_answer_to(CHECKUP_GRID)
        & F.isnotnull("value")
        & parse_json_document("value").isNull()
    )


def decode_answers(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per non-grid answer, with its codes decoded to labels and its highest grade in `max_code`."""
    decode_rules = [
        (
            is_answer_to(*SINGLE_CHOICE) & ~F.col("is_long"),
            label_at_position("value", "labels"),
        ),
        (is_answer_to(*GRADED_CHOICES), decode_choices("value", "by_code")),
    ]
    grade_rules = [
        (is_answer_to(question), max_choice_code("value", ignored_code))
        for question, ignored_code in GRADED_CHOICES.items()
    ]
    return with_options(
        answers.filter(~is_answer_to(CHECKUP_GRID)),
        catalog,
        [*SINGLE_CHOICE, *GRADED_CHOICES],
    ).select(
        *ANSWER_KEY,
        "patient_id",
        F.lit(1).alias("seq_no"),
        F.lit(DASH).alias("checkup"),
        F.lit(DASH).alias("checkup_date"),
        scrub_text(case_when(decode_rules, default=F.col("value"))).alias("answer"),
        null_to_zero(case_when(grade_rules)).alias("max_code"),
    )


@incremental(RADIOTHERAPY_FORMS)
def fact_radiotherapy_form(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load decoded radiotherapy forms for non-test patients, with one row per check-up grid entry.

    Grids that are not valid JSON are quarantined.
    """
    source, warehouse = settings.open(spark, source_dir)
    with spooled(
        get_changed_answers(source, RADIOTHERAPY_PANEL, "option_script")
    ) as answers:
        if dropped_count := warehouse.append(
            INVALID_GRIDS,
            find_invalid_grids(answers),
            once_per=INVALID_GRIDS.schema.names,
        ):
            log.warning(
                "dropped %d check-up grids of invalid JSON, listed in %s",
                dropped_count,
                INVALID_GRIDS.location,
            )
        decoded = decode_answers(answers, source.current(CATALOG_OBJECTS)).unionByName(
            explode_checkup_grids(answers)
        )
        patients = source.current(PATIENT_RECORDS, near=answers)
        warehouse.stage_and_publish(
            RADIOTHERAPY_FORMS, screen_patients(decoded, patients)
        )
    return warehouse.rows(RADIOTHERAPY_FORMS)
