"""Two load strategies that protect EHR stay flags from false downgrades.

An extract can omit an encounter's early placements, which would downgrade `stay_ind` from 'y' to 'n'. The guarded
load rejects such downgrades, while the recheck load validates them against the encounter's full history.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import timestamp_ntz_lit
from wardhouse.functions.values import yes_no_flag
from wardhouse.hospital import EHR
from wardhouse.incremental.jobs import incremental
from wardhouse.marts.facilities.units import filter_by_system
from wardhouse.marts.stays.entries import is_ward_stay, explode_stay_entries
from wardhouse.operators.joins import flag_key_exists, having_key
from wardhouse.operators.polls import (
    LAST_POLLED_AT,
    POLLED_AT,
    REFUSED_POLLS,
    upsert_guarded_polls,
)
from wardhouse.operators.sets import union_by_priority
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.plans.tables import POLL_OUTCOME_COLUMNS, STAGING, Table
from wardhouse.plans.warehouse import LoadCounts, Warehouse
from wardhouse.sources.extracts import Extracts, get_latest_polls
from wardhouse.sources.schemas import ADMISSIONS, ENCOUNTER_KEY, ORG_UNITS
from wardhouse.storage.folders import checkpoint, spooled

_FLAG_COLUMNS = "patient_id bigint, admission_id bigint, medical_no string, admitted_at timestamp_ntz, stay_ind string"

GUARDED_STAYS = Table(
    "stay_flags_guarded",
    f"{_FLAG_COLUMNS}, {POLL_OUTCOME_COLUMNS}",
    key=ENCOUNTER_KEY,
    layer=STAGING,
    stamped=False,
)
STAY_FLAGS = Table("stay_flags", _FLAG_COLUMNS, key=ENCOUNTER_KEY, layer=STAGING)

# A change to either column means the encounter was re-registered, which invalidates its previous flag.
_REGISTRATION_COLUMNS = ("medical_no", "admitted_at")


def _is_stay() -> Column:
    return F.col("stay_ind") == "y"


def flag_polls(polls: DataFrame, units: DataFrame, stay_condition: Column) -> DataFrame:
    """Return one row per encounter and poll, with `stay_ind` 'y' if any placement matches `stay_condition`."""
    return (
        explode_stay_entries(polls, units, keep_empty=True)
        .groupBy(*ENCOUNTER_KEY, POLLED_AT, *_REGISTRATION_COLUMNS)
        .agg(yes_no_flag(F.bool_or(stay_condition)).alias("stay_ind"))
    )


def load_guarded_stays(source: Extracts, warehouse: Warehouse) -> LoadCounts:
    """Upsert recent EHR polls in order, rejecting any that would downgrade a stay flag."""
    units = source.current(ORG_UNITS)
    recent_admissions = source.recent_rows(ADMISSIONS)
    polls = flag_polls(
        filter_by_system(recent_admissions, units, EHR), units, is_ward_stay()
    )
    existing = warehouse.read_for_polls(
        GUARDED_STAYS, recent_admissions, F.col(LAST_POLLED_AT)
    )
    changes = upsert_guarded_polls(
        existing, polls, ENCOUNTER_KEY, _is_stay(), _REGISTRATION_COLUMNS
    )
    return warehouse.apply(GUARDED_STAYS, changes)


def load_rechecked_stays(source: Extracts, warehouse: Warehouse) -> DataFrame:
    """Upsert flags computed from placements in the lookback window and return the rechecked encounters.

    Only encounters that would be downgraded are rechecked against their full placement history.
    """
    units = source.current(ORG_UNITS)
    admissions = get_latest_polls(
        filter_by_system(source.recent_rows(ADMISSIONS), units, EHR), ADMISSIONS
    )
    if source.since is None:
        warehouse.merge(STAY_FLAGS, flag_polls(admissions, units, is_ward_stay()))
        return admissions.limit(0)
    in_window = F.col("stay.start_at") >= timestamp_ntz_lit(source.since)
    with spooled(flag_polls(admissions, units, is_ward_stay() & in_window)) as batch:
        existing_stays = warehouse.read_for(STAY_FLAGS, batch).filter(_is_stay())
        downgrades = having_key(
            batch.filter(~_is_stay()),
            existing_stays,
            [*ENCOUNTER_KEY, *_REGISTRATION_COLUMNS],
            null_safe=True,
        )
        rechecked = checkpoint(
            flag_polls(
                having_key(admissions, downgrades, ENCOUNTER_KEY), units, is_ward_stay()
            )
        )
        warehouse.merge(
            STAY_FLAGS, union_by_priority([rechecked, batch], ENCOUNTER_KEY)
        )
    return rechecked


@incremental(GUARDED_STAYS)
def fact_stay_guarded_load(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load EHR stay flags in poll order, ignoring polls that would downgrade an existing stay.

    Returns each encounter with the timestamp of the poll in effect and the number of ignored polls.
    """
    source, warehouse = settings.open(spark, source_dir)
    for extracts, target in settings.instalments(source, warehouse, GUARDED_STAYS):
        load_guarded_stays(extracts, target)
    return (
        warehouse.rows(GUARDED_STAYS)
        .withColumnRenamed(REFUSED_POLLS, "ignored_polls")
        .drop(LAST_POLLED_AT)
    )


@incremental(STAY_FLAGS)
def fact_stay_recheck_load(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reload EHR stay flags from the lookback window, validating downgrades against the full history.

    Returns every encounter with its `rechecked` flag and its change type for this run.
    """
    source, warehouse = settings.open(spark, source_dir)
    for extracts, target in settings.instalments(
        source.starting(settings.recent_from), warehouse, STAY_FLAGS
    ):
        rechecked = load_rechecked_stays(extracts, target)
    stays = flag_key_exists(
        warehouse.read(STAY_FLAGS), rechecked, ENCOUNTER_KEY, "rechecked"
    )
    return stays.select(*STAY_FLAGS.schema.names, "rechecked", warehouse.change_type())
