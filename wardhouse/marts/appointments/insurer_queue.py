"""Outpatient queue feed required by the national insurer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import hour_slot, time_of_day
from wardhouse.functions.values import case_when, null_to_dash, null_to_zero
from wardhouse.hospital import (
    EHR,
    HIS,
    is_insured,
    has_active_status,
    scheme_payer_class,
)
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.appointments.bookings import (
    VISIT_KEY,
    with_visit_day,
    is_walk_in,
    get_recent_booking_keys,
    get_active_bookings,
    with_booking,
    with_first_booking,
)
from wardhouse.marts.facilities.units import filter_by_system
from wardhouse.marts.patients.screening import TEST_LIST_CHANGES, screen_patients
from wardhouse.operators.ranking import Ranking, get_first_per_key, filter_top_ranked
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import (
    ADMISSIONS,
    APPOINTMENTS,
    ENCOUNTER_KEY,
    ORG_UNITS,
    PATIENT_RECORDS,
)

EHR_QUEUE = Table(
    "fact_appointment_queue_ehr",
    """patient_id bigint, admission_id bigint, appointment_id bigint, booking_code string, patient_type string,
    poli_code string, queue_no int, sep_no string""",
    key=(*ENCOUNTER_KEY, "appointment_id"),
    outbound=True,
)
HIS_QUEUE = Table(
    "fact_appointment_queue_his",
    """patient_id bigint, admission_id bigint, appointment_id bigint, appointment_at timestamp_ntz,
    doctor_id bigint, queue_no int, booking_method string, patient_type string""",
    key=ENCOUNTER_KEY,
    outbound=True,
)

# Offsets from a base time used to estimate practice hours when there is no slot.
DEFAULT_START_MINUTES = 30
DEFAULT_END_MINUTES = 120

# Total and remaining quota reported for insured walk-in patients.
WALK_IN_QUOTA = 50
WALK_IN_QUOTA_LEFT = 5

# Bookings made by staff, either at the front desk or from a ward.
STAFF_BOOKING_METHODS = ("langsung", "rawat_inap")


def _lowest_ticket_no() -> Column:
    """Return the lowest queue number (nulls first) among the tickets for the visit's unit."""
    unit_tickets = F.filter(
        "tickets", lambda ticket: ticket["org_id"] == F.col("org_id")
    )
    return F.get(F.sort_array(unit_tickets["queue_no"]), 0)


def _first_ticket_no() -> Column:
    """Return the queue number of the visit's earliest ticket if it was completed in the visit's unit, else null."""
    sortable_tickets = F.transform(
        "tickets",
        lambda ticket: F.struct(
            ticket["queued_at"].isNull(),
            ticket["queued_at"],
            ticket["queue_id"],
            ticket.alias("ticket"),
        ),
    )
    earliest = F.array_min(sortable_tickets)["ticket"]
    return F.when(
        (earliest["org_id"] == F.col("org_id")) & (earliest["status"] == "finish"),
        earliest["queue_no"],
    )


def _last_letter_no() -> Column:
    """Return the `sep_no` of the latest eligibility letter sent on the visit date."""
    same_day = F.filter(
        "letters",
        lambda letter: F.to_date(letter["sent_at"]) == F.to_date("admitted_at"),
    )
    sortable_letters = F.transform(
        same_day,
        lambda letter: F.struct(letter["sent_at"], letter["sep_no"].alias("sep_no")),
    )
    return F.array_max(sortable_letters)["sep_no"]


def build_ehr_queue(
    admissions: DataFrame, appointments: DataFrame, units: DataFrame
) -> DataFrame:
    """Return one row per active EHR visit and earliest booking, deduplicating visits by patient and admission time."""
    active = filter_by_system(
        admissions.filter(has_active_status() & F.isnotnull("admitted_at")),
        units,
        EHR,
        "poli_code",
    )
    enriched = active.withColumns(
        {"ticket_no": _lowest_ticket_no(), "sep_no": null_to_dash(_last_letter_no())}
    )
    visits = get_first_per_key(
        enriched, ["patient_id", "admitted_at"], [F.desc("admission_id")]
    )
    earliest_bookings = filter_top_ranked(
        get_active_bookings(appointments), Ranking(VISIT_KEY, by="created_at")
    )
    booked_no = F.col("booking.queue_no")
    return with_booking(visits, earliest_bookings).select(
        *ENCOUNTER_KEY,
        null_to_zero("booking.appointment_id").alias("appointment_id"),
        F.concat_ws("-", *ENCOUNTER_KEY).alias("booking_code"),
        scheme_payer_class().alias("patient_type"),
        null_to_dash("poli_code").alias("poli_code"),
        null_to_zero(
            F.when(is_walk_in() | (booked_no == 0), F.col("ticket_no")).otherwise(
                booked_no
            )
        ).alias("queue_no"),
        "sep_no",
    )


def build_his_queue(
    admissions: DataFrame, appointments: DataFrame, units: DataFrame
) -> DataFrame:
    """Return one row per active HIS visit, using its first booking of any status or, for walk-ins, its own values."""
    visits = filter_by_system(
        admissions.filter(has_active_status() & (F.col("medical_no") != "")), units, HIS
    )
    bookings = with_visit_day(appointments, "appointment_at")
    joined = with_first_booking(
        visits.withColumn("ticket_no", _first_ticket_no()),
        bookings,
        [F.asc_nulls_last("created_at"), "appointment_id"],
    )

    def get_booking_field(name: str, walk_in_col: str) -> Column:
        return (
            F.when(is_walk_in(), F.col(walk_in_col))
            .otherwise(F.col(f"booking.{name}"))
            .alias(name)
        )

    return joined.select(
        *ENCOUNTER_KEY,
        null_to_zero("booking.appointment_id").alias("appointment_id"),
        get_booking_field("appointment_at", "admitted_at"),
        get_booking_field("doctor_id", "doctor_id"),
        get_booking_field("queue_no", "ticket_no"),
        null_to_dash("booking.booking_method").alias("booking_method"),
        scheme_payer_class().alias("patient_type"),
    )


def _practice_hours_bound(
    slot_time_col: str, offset_minutes: int, fallback_time_col: str
) -> Column:
    """Return the practice start or end time from the booked slot when reliable, otherwise an estimate."""
    method = F.col("booking.booking_method")
    booked_by_staff = method.isin(*STAFF_BOOKING_METHODS)
    use_slot_time = (method == "online") | (
        booked_by_staff & F.isnotnull("booking.slot.start_at")
    )
    rules = [
        (is_walk_in(), hour_slot("admitted_at", offset_minutes)),
        (use_slot_time, time_of_day(slot_time_col)),
        (booked_by_staff, hour_slot("booking.appointment_at", offset_minutes)),
    ]
    return case_when(rules, default=hour_slot(fallback_time_col, offset_minutes))


def _quota(slot_quota: Column, insured_walk_in_quota: int) -> Column:
    rules = [
        (is_walk_in() & is_insured(), insured_walk_in_quota),
        (F.isnull("booking.slot.quota") | F.isnull("payplan_id"), 0),
    ]
    return case_when(rules, default=slot_quota)


def build_practice_hours(admissions: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return one row per outpatient visit with the practice hours and quota from its first active booking."""
    visits = admissions.filter(F.col("admission_type") == "outpatient")
    quota = F.col("booking.slot.quota")
    return with_first_booking(
        visits, get_active_bookings(appointments), ["created_at", "appointment_id"]
    ).select(
        *ENCOUNTER_KEY,
        null_to_zero("booking.appointment_id").alias("appointment_id"),
        _practice_hours_bound(
            "booking.slot.start_at", DEFAULT_START_MINUTES, "admitted_at"
        ).alias("practice_start"),
        _practice_hours_bound(
            "booking.slot.end_at", DEFAULT_END_MINUTES, "booking.appointment_at"
        ).alias("practice_end"),
        _quota(quota, WALK_IN_QUOTA).alias("quota"),
        _quota(quota - F.col("booking.slot.used"), WALK_IN_QUOTA_LEFT).alias(
            "quota_left"
        ),
    )


@incremental(EHR_QUEUE)
def fact_appointment_queue_ehr(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish EHR visits to the insurer feed with their same-day bookings, queue numbers and eligibility letters."""
    source, warehouse = settings.open(spark, source_dir)
    admissions = source.recent(
        ADMISSIONS,
        whole_groups=["patient_id"],
        following=[get_recent_booking_keys(source)],
    )
    queue = build_ehr_queue(
        admissions, source.current(APPOINTMENTS), source.current(ORG_UNITS)
    )
    warehouse.stage_and_publish(EHR_QUEUE, queue)
    return warehouse.rows(EHR_QUEUE)


@incremental(HIS_QUEUE)
def fact_appointment_queue_his(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish HIS visits to the insurer feed with at most one same-day booking each, excluding test patients."""
    source, warehouse = settings.open(spark, source_dir)
    admissions = source.recent(
        ADMISSIONS, following=[get_recent_booking_keys(source), TEST_LIST_CHANGES]
    )
    queue = build_his_queue(
        admissions, source.current(APPOINTMENTS), source.current(ORG_UNITS)
    )
    warehouse.stage_and_publish(
        HIS_QUEUE,
        screen_patients(queue, source.current(PATIENT_RECORDS, near=admissions)),
    )
    return warehouse.rows(HIS_QUEUE)


def appointment_hours_and_quota(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive the practice hours and remaining quota that the queue feed reports for each outpatient visit."""
    source = settings.source(spark, source_dir)
    return build_practice_hours(source.recent(ADMISSIONS), source.current(APPOINTMENTS))
