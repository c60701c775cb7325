"""Radiology reports from the imaging system, deduplicated across resends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.text import regexp_first_match, format_record_no
from wardhouse.functions.times import parse_timestamp_strict
from wardhouse.functions.values import yes_no_flag
from wardhouse.incremental.jobs import incremental
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import OBSERVATIONS

RADIOLOGY_REPORTS = Table(
    "fact_radiology_report",
    """report_id bigint, medical_no string, modality string, order_id string, obj_id string,
    ordered_at timestamp_ntz, reported_at timestamp_ntz, report_text string, observer_id string,
    is_addendum string, report_digest string""",
    key=("report_digest",),
)


def build_radiology_reports(observations: DataFrame) -> DataFrame:
    """Deduplicate radiology reports, using the latest observation id as the `report_id`.

    The letters of an accession number give the modality and its digits the order id. `report_digest`
    is a content hash, so it stays the same when a report is resent under a new id.
    """
    grouped_reports = observations.filter(F.col("feed") == "radiology").groupBy(
        format_record_no("report.mrn").alias("medical_no"),
        regexp_first_match("order_ref", "[A-Z]+").alias("modality"),
        regexp_first_match("order_ref", "[0-9]+").alias("order_id"),
        "obj_id",
        parse_timestamp_strict("report.ordered_text").alias("ordered_at"),
        parse_timestamp_strict("report.observed_text").alias("reported_at"),
        F.coalesce("report.report_text", "report.addendum").alias("report_text"),
        "report.observer_id",
        "report.addendum_observer_id",
    )
    reports = grouped_reports.agg(F.max("obs_id").alias("report_id"))
    return reports.withColumns(
        {
            "report_digest": F.sha2(
                F.to_json(F.struct(*reports.drop("report_id").columns)), 256
            ),
            "observer_id": F.coalesce("observer_id", "addendum_observer_id"),
            "is_addendum": yes_no_flag(F.isnotnull("addendum_observer_id")),
        }
    )


@incremental(RADIOLOGY_REPORTS)
def fact_radiology_report(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load deduplicated radiology reports, falling back to the addendum when the report text is null."""
    source, warehouse = settings.open(spark, source_dir)
    reports = build_radiology_reports(source.recent_rows(OBSERVATIONS))
    warehouse.stage_and_publish(RADIOLOGY_REPORTS, reports, newer_by="report_id")
    return warehouse.rows(RADIOLOGY_REPORTS).drop("report_digest")
