"""Form answers, stored as one observation per form submission (`order_ref`) and question (`obj_id`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.values import holds
from wardhouse.marts.patients.screening import SCREENING_CHANGES
from wardhouse.operators.ranking import get_first_per_key
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import CATALOG_OBJECTS, ENCOUNTER_KEY, OBSERVATIONS

ANSWER_KEY = ("order_ref", "obj_id")


def is_answer_to(*question_ids: str) -> Column:
    """Check whether the row answers one of the given questions."""
    return F.col("obj_id").isin(*question_ids)


def get_form_answers(observations: DataFrame) -> DataFrame:
    """Return form observations with a `value` column, read from the overflow column when `is_long` is set."""
    is_long = holds(F.col("is_long") == "1")
    value = F.when(is_long, F.col("long_value")).otherwise(F.col("obs_value"))
    return observations.filter(F.col("feed") == "form").withColumns(
        {"is_long": is_long, "value": value}
    )


def get_latest_answers(observations: DataFrame, *panel_ids: int) -> DataFrame:
    """Return the latest version of each answer for the given form panels."""
    answers = get_form_answers(observations.filter(F.col("panel_id").isin(*panel_ids)))
    return get_first_per_key(answers, ANSWER_KEY, [F.desc("obs_id")]).select(
        *ANSWER_KEY, *ENCOUNTER_KEY, "is_long", "value"
    )


def get_changed_answers(
    source: Extracts, panel_id: int, *catalog_columns: str
) -> DataFrame:
    """Return the latest version of answers added or corrected in the look-back window, or whose patient changed.

    Also includes answers whose question was corrected in any of the `catalog_columns` used to decode them.
    """
    question_ids_expr = f"CASE WHEN panel_id = {panel_id} THEN array(obj_id) END"
    question_corrections = (
        [CATALOG_OBJECTS.corrections(*catalog_columns, named_in=question_ids_expr)]
        if catalog_columns
        else []
    )
    observations = source.recent_rows(
        OBSERVATIONS,
        whole_groups=ANSWER_KEY,
        following=[SCREENING_CHANGES, *question_corrections],
    )
    return get_latest_answers(observations, panel_id)
