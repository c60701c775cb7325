"""Answer options for form questions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.coded_answers import labels_by_code, parse_options
from wardhouse.marts.forms.answers import is_answer_to
from wardhouse.operators.joins import lookup
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.sources.schemas import CATALOG_OBJECTS


def with_options(
    answers: DataFrame, catalog: DataFrame, coded_question_ids: Sequence[str]
) -> DataFrame:
    """Add the question's options to each answer whose question is in `coded_question_ids`.

    `labels` lists the option labels in script order and `by_code` maps codes to labels. Each script is parsed once,
    on the catalog side of the join.
    """
    parsed_questions = catalog.filter(is_answer_to(*coded_question_ids)).withColumn(
        "options", parse_options("option_script")
    )
    options = parsed_questions.select(
        "obj_id",
        F.col("options.label").alias("labels"),
        labels_by_code("options").alias("by_code"),
    )
    return lookup(answers, options, ["obj_id"])


def build_option_dictionary(catalog: DataFrame) -> DataFrame:
    """Return one row per question and option code, with the label and position of the code's last occurrence."""
    entries = catalog.select(
        "obj_id", F.posexplode(parse_options("option_script")).alias("index", "option")
    )
    return entries.groupBy("obj_id", F.col("option.code").alias("option_code")).agg(
        F.max_by("option.label", "index").alias("option_label"),
        (F.max("index") + 1).alias("option_no"),
    )


def form_option_dictionary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract every question's codes and labels from its option script, skipping malformed entries."""
    return build_option_dictionary(
        settings.source(spark, source_dir).current(CATALOG_OBJECTS)
    )
