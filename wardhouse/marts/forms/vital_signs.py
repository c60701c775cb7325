"""Body mass index (BMI), as recorded on the vital signs form."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.incremental.jobs import incremental
from wardhouse.marts.forms.answers import is_answer_to, get_form_answers
from wardhouse.marts.patients.screening import SCREENING_CHANGES, screen_patients
from wardhouse.operators.ranking import max_at_latest_time
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import ENCOUNTER_KEY, OBSERVATIONS, PATIENT_RECORDS

BMI_MEASUREMENTS = Table(
    "fact_bmi",
    """patient_id bigint, admission_id bigint, observed_at timestamp_ntz, order_ref string, bmi string,
    bmi_status string, bmi_detail string, detail_status string""",
    key=ENCOUNTER_KEY,
)

# Question IDs for the BMI value and its text description.
BMI = "41923"
BMI_DETAIL = "42022"


def get_latest_bmi(observations: DataFrame) -> DataFrame:
    """Return the latest BMI measurement per encounter, without filling nulls from earlier measurements.

    A single aggregation selects the measurement and pivots its answers into columns.
    """

    def get_latest_value(question: str, column: str) -> Column:
        return max_at_latest_time(
            F.when(is_answer_to(question), F.col(column)), "observed_at"
        )

    answers = get_form_answers(
        observations.filter(is_answer_to(BMI, BMI_DETAIL))
    ).dropna(subset=[*ENCOUNTER_KEY, "observed_at"])
    return answers.groupBy(*ENCOUNTER_KEY).agg(
        F.max("observed_at").alias("observed_at"),
        max_at_latest_time(F.col("order_ref"), "observed_at").alias("order_ref"),
        get_latest_value(BMI, "value").alias("bmi"),
        get_latest_value(BMI, "status").alias("bmi_status"),
        get_latest_value(BMI_DETAIL, "value").alias("bmi_detail"),
        get_latest_value(BMI_DETAIL, "status").alias("detail_status"),
    )


@incremental(BMI_MEASUREMENTS)
def fact_bmi(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the latest BMI per encounter for non-test patients. Values are taken as recorded, never calculated."""
    source, warehouse = settings.open(spark, source_dir)
    observations = source.recent_rows(
        OBSERVATIONS, whole_groups=ENCOUNTER_KEY, following=[SCREENING_CHANGES]
    )
    patients = source.current(PATIENT_RECORDS, near=observations)
    warehouse.stage_and_publish(
        BMI_MEASUREMENTS,
        screen_patients(get_latest_bmi(observations), patients, numbered=True),
    )
    return warehouse.rows(BMI_MEASUREMENTS)
