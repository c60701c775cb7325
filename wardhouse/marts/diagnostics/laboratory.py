"""Laboratory requests and their results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.values import null_if
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.patients.screening import SCREENING_CHANGES, screen_patients
from wardhouse.operators.joins import lookup, lookup_roles
from wardhouse.operators.ranking import get_first_per_key
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import (
    ADMISSIONS,
    CATALOG_OBJECTS,
    ENCOUNTER_KEY,
    LAB_REQUESTS,
    OBSERVATIONS,
    ORG_UNITS,
    PATIENT_RECORDS,
)

LAB_ORDERS = Table(
    "fact_lab_order",
    """form_number bigint, obj_id string, order_no int, patient_id bigint, admission_id bigint, medical_no string,
    admitted_at timestamp_ntz, status string, order_id string, obj_name string, standard_code string,
    diagnosis string, org_name string, dest_org_name string, approval_org_name string""",
    key=LAB_REQUESTS.key,
)
LAB_RESULTS = Table(
    "fact_lab_result",
    """patient_id bigint, admission_id bigint, lab_no string, test_code string, test_name string, obj_id string,
    obs_id bigint, medical_no string, requested_at timestamp_ntz, obs_value string, obs_unit string,
    abnormal_flag string, observed_at timestamp_ntz""",
    key=(*ENCOUNTER_KEY, "lab_no", "test_code", "test_name", "obj_id"),
)

# Output name column -> join key for the requesting, performing and approving units.
UNIT_ROLES = {
    "org_name": "org_id",
    "dest_org_name": "dest_org_id",
    "approval_org_name": "approval_org_id",
}


def build_lab_orders(
    requests: DataFrame, catalog: DataFrame, admissions: DataFrame, units: DataFrame
) -> DataFrame:
    """Return lab request lines that have a catalog entry and an admission time, with their three unit names."""
    lines = requests.filter((F.col("form_kind") == "lab") & (F.trim("obj_id") != ""))
    admission_times = admissions.select(*ENCOUNTER_KEY, "admitted_at").dropna()
    tests = catalog.select(
        "obj_id", "obj_name", null_if("standard_code", "").alias("standard_code")
    )
    with_admission = lookup(
        lines.withColumn("diagnosis", F.trim("diagnosis")),
        admission_times,
        ENCOUNTER_KEY,
        required=True,
    )
    return lookup_roles(
        lookup(with_admission, tests, ["obj_id"], required=True),
        units,
        "org_id",
        "org_name",
        UNIT_ROLES,
    )


def build_lab_results(observations: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest version of each result with a matching request, parsing its `number^test^name` id."""
    lab_ref = F.substring_index("order_ref", "^", 2)
    results = observations.filter(F.col("feed") == "lab").withColumns(
        {
            "lab_ref": lab_ref,
            "lab_no": F.substring_index("order_ref", "^", 1),
            "test_code": F.substring_index(lab_ref, "^", -1),
            "test_name": F.substring_index("order_ref", "^", -1),
        }
    )
    request_times = requests.groupBy(*ENCOUNTER_KEY, "lab_ref").agg(
        F.min("created_at").alias("requested_at")
    )
    latest_results = get_first_per_key(results, LAB_RESULTS.key, [F.desc("obs_id")])
    return lookup(
        latest_results, request_times, [*ENCOUNTER_KEY, "lab_ref"], required=True
    )


@incremental(LAB_ORDERS)
def fact_lab_order(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load lab request lines with test name, terminology code and the units involved."""
    source, warehouse = settings.open(spark, source_dir)
    catalog_corrections = CATALOG_OBJECTS.corrections("obj_name", "standard_code")
    unit_corrections = ORG_UNITS.corrections(
        "org_name", named_in=f"array({', '.join(UNIT_ROLES.values())})"
    )
    dependencies = [
        ADMISSIONS.changes("admitted_at"),
        SCREENING_CHANGES,
        catalog_corrections,
        unit_corrections,
    ]
    requests = source.recent(LAB_REQUESTS, following=dependencies)
    admissions = source.current(ADMISSIONS, near=requests)
    patients = source.current(PATIENT_RECORDS, near=requests)
    orders = build_lab_orders(
        requests, source.current(CATALOG_OBJECTS), admissions, source.current(ORG_UNITS)
    )
    warehouse.stage_and_publish(
        LAB_ORDERS, screen_patients(orders, patients, "medical_no", numbered=True)
    )
    return warehouse.rows(LAB_ORDERS)


@incremental(LAB_RESULTS)
def fact_lab_result(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the latest version of each lab result, joined to its request and patient."""
    source, warehouse = settings.open(spark, source_dir)
    dependencies = [
        source.touched(
            LAB_REQUESTS.changes(*ENCOUNTER_KEY, "lab_ref", "created_at"), ENCOUNTER_KEY
        ),
        SCREENING_CHANGES,
    ]
    observations = source.recent_rows(
        OBSERVATIONS, whole_groups=[*ENCOUNTER_KEY, "obj_id"], following=dependencies
    )
    patients = source.current(PATIENT_RECORDS, near=observations)
    results = build_lab_results(
        observations, source.current(LAB_REQUESTS, near=observations, by=ENCOUNTER_KEY)
    )
    warehouse.stage_and_publish(
        LAB_RESULTS, screen_patients(results, patients, "medical_no")
    )
    return warehouse.rows(LAB_RESULTS)
