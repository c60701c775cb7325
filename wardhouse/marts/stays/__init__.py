"""Inpatient stays mart: stay classification, census and charges."""

from wardhouse.marts.stays.census import inpatient_census, inpatient_charges
from wardhouse.marts.stays.downgrades import (
    fact_stay_guarded_load,
    fact_stay_recheck_load,
)
from wardhouse.marts.stays.episodes import inpatient_episodes
from wardhouse.marts.stays.flags import fact_stay, fact_stay_by_duration
from wardhouse.marts.stays.occupancy import ward_occupancy_daily
from wardhouse.marts.stays.orphans import repair_orphan_stays
from wardhouse.marts.stays.records import encounter_record_fetch

__all__ = [
    "encounter_record_fetch",
    "fact_stay",
    "fact_stay_by_duration",
    "fact_stay_guarded_load",
    "fact_stay_recheck_load",
    "inpatient_census",
    "inpatient_charges",
    "inpatient_episodes",
    "repair_orphan_stays",
    "ward_occupancy_daily",
]
