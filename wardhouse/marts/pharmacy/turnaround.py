"""Pharmacy turnaround time per prescription."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.numbers import parse_decimal
from wardhouse.functions.times import elapsed_seconds
from wardhouse.functions.values import null_to_dash, null_to_zero
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.appointments.bookings import (
    VISIT_KEY,
    with_visit_day,
    get_recent_booking_keys,
    get_active_bookings,
)
from wardhouse.operators.joins import flag_key_exists, having_key, join_records, lookup
from wardhouse.operators.nested import sum_array
from wardhouse.operators.ranking import get_first_per_key
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import (
    ADMISSIONS,
    APPOINTMENTS,
    ENCOUNTER_KEY,
    PRESCRIPTIONS,
    STAFF,
)

TURNAROUND = Table(
    "fact_pharmacy_turnaround",
    """prescription_id string, plain_items bigint, compounded_qty decimal(30,4), turnaround_seconds bigint,
    checked_at timestamp_ntz, dispensed_name string, prepared_name string, checked_name string,
    finished_name string, given_name string, registration string""",
    key=("prescription_id",),
)

HANDLING_STEPS = ("dispensed", "prepared", "checked", "finished", "given")

# The drug ID shared by all compounded medications.
COMPOUNDED_DRUG = "RACIKAN"

# The pharmacy system uses this year in `checked_at` when no check was performed.
SENTINEL_YEAR = 1000


def _workload_columns() -> list[Column]:
    """Build columns for a prescription's non-compounded item count and total compounded quantity."""
    active_items = F.filter("prescribed", lambda line: line["status"] == "normal")
    non_compounded_items = F.filter(
        active_items, lambda line: F.trim(line["drug_id"]) != COMPOUNDED_DRUG
    )
    compounded_items = F.filter(
        active_items, lambda line: F.trim(line["drug_id"]) == COMPOUNDED_DRUG
    )
    # Sum at a higher decimal scale than the target column so that only the total is rounded.
    quantities = F.transform(
        compounded_items, lambda line: parse_decimal(F.trim(line["quantity"]), 37, 11)
    )
    return [
        null_to_zero(F.array_size(non_compounded_items)).alias("plain_items"),
        null_to_zero(sum_array(quantities, "decimal(37,11)")).alias("compounded_qty"),
    ]


def _lookup_handler_names(prescriptions: DataFrame, staff: DataFrame) -> DataFrame:
    """Look up the employee for each step of a prescription. Steps are unpivoted so `staff` is joined only once."""
    user_ids = F.array(*(f"timing.{step}_by" for step in HANDLING_STEPS))
    steps = prescriptions.select(
        "prescription_id", F.posexplode(user_ids).alias("step_no", "user_id")
    )
    staff_lookup = get_first_per_key(staff, ["user_id"], ["employee_id"]).select(
        "user_id", "employee_name"
    )
    name_cols = [
        F.max(F.when(F.col("step_no") == step_no, F.col("employee_name"))).alias(
            f"{step}_name"
        )
        for step_no, step in enumerate(HANDLING_STEPS)
    ]
    return (
        lookup(steps.dropna(), staff_lookup, ["user_id"], required=True)
        .groupBy("prescription_id")
        .agg(*name_cols)
    )


def compute_turnaround(
    prescriptions: DataFrame,
    staff: DataFrame,
    admissions: DataFrame,
    appointments: DataFrame,
) -> DataFrame:
    """Compute workload, turnaround time, handlers and registration type for each prescription with timing data."""
    checked_at = F.col("timing.checked_at")
    metrics = prescriptions.filter(F.isnotnull("timing")).select(
        "prescription_id",
        *ENCOUNTER_KEY,
        *_workload_columns(),
        elapsed_seconds("timing.dispensed_at", "timing.finished_at").alias(
            "turnaround_seconds"
        ),
        F.when(F.year(checked_at) != SENTINEL_YEAR, checked_at).alias("checked_at"),
    )
    booked_visits = having_key(
        with_visit_day(admissions, "admitted_at"),
        get_active_bookings(appointments),
        VISIT_KEY,
    )
    flagged_metrics = flag_key_exists(
        metrics, booked_visits, ENCOUNTER_KEY, "was_booked"
    )
    return join_records(
        flagged_metrics,
        _lookup_handler_names(prescriptions, staff),
        TURNAROUND.key,
        "left",
    ).withColumns(
        {
            **{f"{step}_name": null_to_dash(f"{step}_name") for step in HANDLING_STEPS},
            "registration": F.when(F.col("was_booked"), "ONLINE").otherwise("OFFLINE"),
        }
    )


@incremental(TURNAROUND)
def fact_pharmacy_turnaround(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load each prescription's turnaround time from dispensing to completion, with its workload and handlers."""
    source, warehouse = settings.open(spark, source_dir)
    changed_visits = source.touched(
        ADMISSIONS, ENCOUNTER_KEY, following=[get_recent_booking_keys(source)]
    )
    prescriptions = source.recent(PRESCRIPTIONS, following=[changed_visits])
    admissions = source.current(ADMISSIONS, near=prescriptions)
    appointments = source.current(
        APPOINTMENTS, near=admissions, by=["medical_no", "org_id"]
    )
    warehouse.stage_and_publish(
        TURNAROUND,
        compute_turnaround(
            prescriptions, source.current(STAFF), admissions, appointments
        ),
    )
    return warehouse.rows(TURNAROUND)
