"""Report the results of the checks that every batch job must pass."""

import pytest

from wardhouse import streaming
from wardhouse.jobs import JOBS, get_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

# Jobs that do not use a load window, plus the one whose results depend on its window by definition.
NON_WINDOWED_JOBS = {
    *streaming.__all__,
    "audit_replica_table_counts",
    "fact_unit_revenue",
    "lookup_drug_list_replace",
    "fact_stay_recheck_load",
}

MASTER_DEPENDENT_JOBS = [
    "fact_clinic_queue",
    "fact_dispense",
    "fact_dispense_returns",
    "fact_fee_components",
    "fact_fee_residual",
    "fact_lab_order",
    "fact_order_detail",
    "fact_pathology_order",
    "fact_pathology_result",
    "fact_prescription",
    "fact_radiotherapy_form",
    "fact_stay",
    "fact_stay_by_duration",
    "fact_urology_form",
]


@pytest.mark.parametrize(
    "check", [("first", name) for name in JOBS_WITH_REFERENCE_SQL], ids="-".join
)
def test_initial_load_matches_reference_sql(job_checks, check):
    if failure := job_checks.result()[check]:
        pytest.fail(failure, pytrace=False)


@pytest.mark.parametrize(
    "check",
    [("later", name) for name in JOBS if name not in NON_WINDOWED_JOBS],
    ids="-".join,
)
def test_full_load_changes_no_rows_after_incremental_loads(job_checks, check):
    if failure := job_checks.result()[check]:
        pytest.fail(failure, pytrace=False)


@pytest.mark.parametrize(
    "check", [("corrected", name) for name in MASTER_DEPENDENT_JOBS], ids="-".join
)
def test_incremental_load_matches_full_load_after_master_data_correction(
    job_checks, check
):
    if failure := job_checks.result()[check]:
        pytest.fail(failure, pytrace=False)
