"""Data quality report of answer codes that are missing from their question's options."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.coded_answers import (
    parse_choice_index,
    extract_counted_codes,
    label_at_position,
)
from wardhouse.functions.text import tokens
from wardhouse.functions.values import case_when
from wardhouse.marts.forms import pathology, radiotherapy, urology
from wardhouse.marts.forms.answers import is_answer_to, get_latest_answers
from wardhouse.marts.forms.options import with_options
from wardhouse.operators.nested import explode_entries
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.sources.schemas import CATALOG_OBJECTS, OBSERVATIONS

DECODED_PANELS = (
    pathology.PATHOLOGY_PANEL,
    radiotherapy.RADIOTHERAPY_PANEL,
    urology.UROLOGY_PANEL,
)

# Decoded questions by answer format: an option position, or a code list with an optional trailing note.
POSITION_QUESTIONS = (
    *pathology.SINGLE_CHOICE,
    pathology.CHOICE_WITH_REMARK,
    *radiotherapy.SINGLE_CHOICE,
    urology.SINGLE_CHOICE,
)
CODE_LIST_QUESTIONS = (
    *radiotherapy.GRADED_CHOICES,
    *urology.MULTIPLE_CHOICE,
    urology.CHOICES_WITH_NOTE,
)
DECODED_QUESTIONS = (
    *POSITION_QUESTIONS,
    *CODE_LIST_QUESTIONS,
    pathology.COUNTED_CHOICES,
)


def count_unknown_codes(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the `forms` on which each unlabelled code or position was selected, per question."""
    answers = get_latest_answers(
        observations.filter(is_answer_to(*DECODED_QUESTIONS)), *DECODED_PANELS
    )
    listed_codes = F.array_remove(tokens(F.substring_index("value", "^", 1), "|"), "")
    codes = F.when(
        is_answer_to(pathology.COUNTED_CHOICES), extract_counted_codes("value")
    ).otherwise(listed_codes)
    is_unknown_position = (
        ~F.col("is_long")
        & F.isnotnull("value")
        & label_at_position("value", "labels").isNull()
    )
    unknown_codes = case_when(
        [
            (
                is_answer_to(*POSITION_QUESTIONS),
                F.when(is_unknown_position, F.array(parse_choice_index("value"))),
            )
        ],
        default=F.filter(
            F.array_distinct(codes),
            lambda code: F.try_element_at("by_code", code).isNull(),
        ),
    )
    exploded = explode_entries(
        with_options(answers, catalog, DECODED_QUESTIONS), unknown_codes, "option_code"
    )
    return exploded.groupBy("obj_id", "option_code").agg(F.count("*").alias("forms"))


def form_unknown_codes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report selected codes that have no label, to identify option scripts that are out of sync with their form."""
    source = settings.source(spark, source_dir)
    return count_unknown_codes(
        source.rows(OBSERVATIONS), source.current(CATALOG_OBJECTS)
    )
