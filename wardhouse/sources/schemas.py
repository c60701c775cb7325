"""Schemas of the operational systems' extracts, each stored as a Parquet file or folder `<name>.parquet`."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

from wardhouse.operators.polls import POLLED_AT


@dataclass(frozen=True)
class SourceTable:
    """Schema and metadata of a source extract.

    `key` identifies a record. `active_at` is a SQL expression for the row timestamp used by look-back
    windows; master data has none and is always read in full. `events` marks a table of immutable rows.

    The other fields configure the extract's stored state. `watched` lists a polled record's change-tracked
    columns, `found_by` lists secondary lookup keys, and `filed_under` lists the columns that events are stored by.
    """

    name: str
    record_columns: str
    key: tuple[str, ...]
    active_at: str | None = None
    events: bool = False
    watched: tuple[str, ...] = ()
    found_by: tuple[tuple[str, ...], ...] = ()
    filed_under: tuple[str, ...] = ()

    @property
    def is_polled(self) -> bool:
        """Whether the extract retains all rows from overlapping polls, so a record can appear more than once."""
        return self.active_at == POLLED_AT

    @property
    def has_arrival_time(self) -> bool:
        """Whether `active_at` is the row's arrival time, which allows point-in-time reads."""
        return self.is_polled or self.events

    @property
    def is_stored(self) -> bool:
        """Whether windowed runs read records from stored state rather than from the extract."""
        return self.is_polled or bool(self.found_by)

    @property
    def columns(self) -> str:
        """The extract's schema as a DDL string: the record columns, plus the poll timestamp for polled tables."""
        return (
            f"{self.record_columns}, {POLLED_AT} timestamp_ntz"
            if self.is_polled
            else self.record_columns
        )

    @cached_property
    def schema(self) -> StructType:
        """The declared schema as a `StructType`."""
        return StructType.fromDDL(self.columns)

    def type_of(self, column: str) -> str:
        """Return a column's data type as a DDL string."""
        return self.schema[column].dataType.simpleString()

    def changes(self, *columns: str) -> "Changes":
        """Declare a dependency on the table's inserts and on updates to the given watched columns."""
        if unwatched := set(columns) - set(self.watched):
            raise ValueError(
                f"{self.name} does not watch {', '.join(sorted(unwatched))}"
            )
        return Changes(self, columns)

    def corrections(
        self, *columns: str, named_in: str = "", via: "Corrections | None" = None
    ) -> "Corrections":
        """Declare a dependency on master data inserts, deletes and updates to the given columns.

        `named_in` is a SQL expression for the array of master keys that one of the job's records references. It
        defaults to a single foreign key with the same name as the master's key. `via` adds a transitive dependency:
        a master record also counts as corrected when master data it references is, such as an employee's unit.
        """
        return Corrections(self, columns, named_in or f"array({self.key[0]})", via)


@dataclass(frozen=True)
class Changes:
    """A job's dependency on a polled table: the existence of each record and its values in `columns`."""

    table: SourceTable
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Corrections:
    """A job's dependency on master data: the existence and `columns` values of the records referenced by `named_in`."""

    table: SourceTable
    columns: tuple[str, ...]
    named_in: str
    via: "Corrections | None" = None


# An encounter is one visit or inpatient episode; admission ids are only unique within a patient.
ENCOUNTER_KEY = ("patient_id", "admission_id")

ORG_UNITS = SourceTable(
    "org_units",
    """org_id bigint, parent_id bigint, org_name string, kind string, poli_code string,
    locations array<struct<location_id: string, census: string, ward_class: string>>,
    beds array<struct<bed_id: string, polled_at: timestamp_ntz, source_system: int, bed_name: string,
        location_id: string, condition_cd: string, status: string>>,
    workbooks array<struct<file_name: string, content: binary>>""",
    key=("org_id",),
)

CATALOG_OBJECTS = SourceTable(
    "catalog_objects",
    """obj_id string, kind string, obj_name string, claim_group string, ministry_category string,
    standard_code string, ehr_obj_id string, formulary_name string, option_script string,
    concepts array<struct<option_label: string, concept_code: string>>,
    national_codes array<struct<map_id: bigint, national_code: string, national_name: string, status: string>>,
    prices array<struct<payplan_id: int, tariff: decimal(15,2)>>,
    purchases array<struct<purchase_id: string, delivered_at: timestamp_ntz, unit_cost: decimal(15,4)>>""",
    key=("obj_id",),
)

STAFF = SourceTable(
    "staff",
    """employee_id bigint, employee_no string, employee_name string, user_id bigint, org_id bigint,
    job_group string, profession string, status string""",
    key=("employee_id",),
)

PATIENT_RECORDS = SourceTable(
    "patient_records",
    """patient_id bigint, medical_no string, patient_name string, birth_date string,
    gender string, birthplace string, nationality string, national_id string, passport_no string, phone string,
    telecom string, email string, address string, postcode string, father_name string, mother_name string,
    spouse_name string, occupation string, employee_id bigint, status string, is_test boolean,
    created_at timestamp_ntz""",
    key=("patient_id",),
    active_at=POLLED_AT,
    watched=("is_test", "medical_no", "patient_name"),
    found_by=(("medical_no",),),
)

ADMISSIONS = SourceTable(
    "admissions",
    """patient_id bigint, admission_id bigint, medical_no string,
    admitted_at timestamp_ntz, discharged_at timestamp_ntz, org_id bigint, admission_type string, payplan_id int,
    card_no string, doctor_id bigint, status string,
    stays array<struct<org_id: bigint, location_id: string, start_at: timestamp_ntz, stop_at: timestamp_ntz,
        status: string>>,
    tickets array<struct<queue_id: bigint, org_id: bigint, queue_no: int, queued_at: timestamp_ntz,
        called_at: timestamp_ntz, nurse_start_at: timestamp_ntz, nurse_stop_at: timestamp_ntz,
        analyst_start_at: timestamp_ntz, analyst_stop_at: timestamp_ntz, status: string>>,
    letters array<struct<sep_no: string, sent_at: timestamp_ntz>>""",
    key=ENCOUNTER_KEY,
    active_at=POLLED_AT,
    watched=("admitted_at", "admission_type", "card_no"),
    found_by=(("medical_no", "org_id"),),
)

APPOINTMENTS = SourceTable(
    "appointments",
    """appointment_id bigint, medical_no string, org_id bigint, doctor_id bigint, payplan_id int, card_no string,
    national_id string, booking_method string, appointment_at timestamp_ntz, queue_no int,
    slot struct<start_at: timestamp_ntz, end_at: timestamp_ntz, quota: int, used: int>,
    status string, created_at timestamp_ntz""",
    key=("appointment_id",),
    active_at="appointment_at",
)

SERVICE_ORDERS = SourceTable(
    "service_orders",
    """order_id string, patient_id bigint, admission_id bigint, obj_id string,
    org_id bigint, payplan_id int, tariff decimal(15,2), ordered_at timestamp_ntz, created_at timestamp_ntz,
    updated_at timestamp_ntz, nullified_at timestamp_ntz, status string, paid string, billing_id string,
    order_roles array<struct<role_no: int, role_obj_id: string, employee_id: bigint, performer: string,
        tariff: decimal(15,2), discount: decimal(15,2)>>,
    accounts array<struct<account_id: string, amount: decimal(15,2)>>,
    mart_lines array<struct<role_no: int, employee_id: bigint, verified_at: timestamp_ntz, fee: decimal(15,2),
        remuneration: decimal(15,2), scheme: string, status: string>>""",
    key=("order_id",),
    active_at=POLLED_AT,
    watched=(*ENCOUNTER_KEY, "billing_id"),
    found_by=(ENCOUNTER_KEY, ("billing_id",)),
)

PRESCRIPTIONS = SourceTable(
    "prescriptions",
    """prescription_id string, patient_id bigint, admission_id bigint, org_id bigint, doctor_id bigint,
    payplan_id int, created_at timestamp_ntz, status string, dispense_method string,
    prescribed array<struct<seq_no: int, drug_id: string, quantity: string, freq_cd: string, status: string>>,
    dispenses array<struct<order_id: string, dispensed_at: timestamp_ntz, status: string, return_ind: string,
        billing_id: string, patient_pay: string, payor_pay: string,
        drug_lines: array<struct<seq_no: int, drug_id: string, quantity: string, unit_price: decimal(30,4),
            total_price: decimal(30,4)>>>>,
    timing struct<dispensed_at: timestamp_ntz, dispensed_by: bigint, prepared_at: timestamp_ntz,
        prepared_by: bigint, checked_at: timestamp_ntz, checked_by: bigint, finished_at: timestamp_ntz,
        finished_by: bigint, given_at: timestamp_ntz, given_by: bigint>""",
    key=("prescription_id",),
    active_at="greatest(created_at, array_max(dispenses.dispensed_at), timing.finished_at, timing.given_at)",
    found_by=(ENCOUNTER_KEY,),
)

LAB_REQUESTS = SourceTable(
    "lab_requests",
    """form_number bigint, obj_id string, order_no int, form_kind string,
    patient_id bigint, admission_id bigint, status string, order_id string, lab_ref string, org_id bigint,
    dest_org_id bigint, approval_org_id bigint, created_at timestamp_ntz, diagnosis string""",
    key=("form_number", "obj_id", "order_no"),
    active_at=POLLED_AT,
    watched=(*ENCOUNTER_KEY, "status", "lab_ref", "created_at"),
    found_by=(ENCOUNTER_KEY, ("order_id",)),
)

BILLING_TRANSACTIONS = SourceTable(
    "billing_transactions",
    """transaction_id string, billing_id string, ledger string, patient_id bigint,
    admission_id bigint, payplan_id int, amount decimal(15,2), final_at timestamp_ntz, payer_kind string,
    company_id bigint, company_type string, status string, bill_status string, bill_total decimal(15,2),
    invoice_id bigint, payment_id bigint""",
    key=("transaction_id",),
    active_at=POLLED_AT,
    watched=(*ENCOUNTER_KEY, "billing_id"),
    found_by=(("billing_id",), ENCOUNTER_KEY),
)

OBSERVATIONS = SourceTable(
    "observations",
    """obs_id bigint, feed string, patient_id bigint, admission_id bigint, order_ref string, obj_id string,
    observed_at timestamp_ntz, status string, obs_value string, panel_id int, is_long string, long_value string,
    obs_unit string, abnormal_flag string,
    report struct<mrn: string, ordered_text: string, observed_text: string, report_text: string, addendum: string,
        observer_id: string, addendum_observer_id: string>""",
    key=("obs_id",),
    active_at="observed_at",
    events=True,
    found_by=(("order_ref",),),
    filed_under=ENCOUNTER_KEY,
)

ATTENDANCE_PUNCHES = SourceTable(
    "attendance_punches",
    """work_date date, feed string, employee_id bigint, employee_no string, start_at timestamp_ntz,
    stop_at timestamp_ntz""",
    key=(),
    active_at="work_date",
    events=True,
)

UNIT_RECORDS = SourceTable(
    "unit_records",
    """org_id bigint, parent_id bigint, org_name string, kind string, poli_code string, status string,
    created_at timestamp_ntz""",
    key=("org_id",),
    active_at=POLLED_AT,
)

# Polled tables that reference a patient. Patients come first because the other loads are checked against them.
POLLED_TABLES = (
    PATIENT_RECORDS,
    ADMISSIONS,
    SERVICE_ORDERS,
    LAB_REQUESTS,
    BILLING_TRANSACTIONS,
)
SOURCE_TABLES = (
    *POLLED_TABLES,
    UNIT_RECORDS,
    ORG_UNITS,
    CATALOG_OBJECTS,
    STAFF,
    APPOINTMENTS,
    PRESCRIPTIONS,
    OBSERVATIONS,
    ATTENDANCE_PUNCHES,
)
