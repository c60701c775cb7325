"""Invariant checks for every batch job, run against a corrupted copy of the sample extracts.

These checks take as long as all other tests combined, but each uses few resources. They therefore run a few
at a time in a separate process, in parallel with the rest of the suite.
"""

import traceback
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

from tests.duck import assert_matches_sql
from tests.made_up import to_multiset, day
from tests.rough import (
    FIRST_LOAD_CUTOFF,
    write_split_extracts,
    write_corrupted_copy,
    write_uncorrected,
)
from tests.session import start_session
from wardhouse.jobs import JOBS, get_reference_sql
from wardhouse.marts.patients.corrections import PATIENT_ENRICHED_FACTS
from wardhouse.plans.nightly import RUN_LOG
from wardhouse.plans.settings import Settings
from wardhouse.storage.table import FULL

# Jobs that return a report on their latest run instead of their target table.
RUN_REPORT_JOBS = {
    "changeset_export",
    "nightly_warehouse_run",
    "procedure_tariff_bridge",
    "repair_orphan_stays",
}

UNCORRECTED = "uncorrected"


def incremental_loads(warehouse_dir: Path) -> set[Path]:
    """Return the directories of loads that inserted or updated rows, excluding run log tables."""
    loads = warehouse_dir.rglob("load=*")
    logs = {RUN_LOG.name, *(fact.run_log.name for fact in PATIENT_ENRICHED_FACTS)}
    return {
        folder
        for folder in loads
        if f"-{FULL}-" not in folder.name and folder.parent.name not in logs
    }


def check_first_load(
    spark, name: str, early_dir: Path, complete_dir: Path, warehouse_dir: Path
) -> None:
    result_df = JOBS[name](spark, str(complete_dir), Settings(str(warehouse_dir)))
    assert (
        assert_matches_sql(result_df, get_reference_sql(JOBS[name]), complete_dir) > 0
    )


def check_later_loads(
    spark, name: str, early_dir: Path, complete_dir: Path, warehouse_dir: Path
) -> None:
    """Check that an incremental run matches a full run after a one-day initial load and many missed nightly runs."""
    job = JOBS[name]
    settings = Settings(str(warehouse_dir))
    job(
        spark,
        str(early_dir),
        replace(settings, run_time=FIRST_LOAD_CUTOFF, since=day("03-19")),
    )
    if not any(warehouse_dir.iterdir()):
        return
    incremental_df = job(spark, str(complete_dir), replace(settings, only_new=True))
    loads = incremental_loads(warehouse_dir)
    full_df = job(
        spark,
        str(complete_dir),
        replace(settings, run_time=settings.run_time + timedelta(hours=1)),
    )
    if name not in RUN_REPORT_JOBS:
        assert to_multiset(incremental_df.drop("change_type")) == to_multiset(
            full_df.drop("change_type")
        ), "the full run returned other rows"
    # An empty load creates no directory, so this also covers tables that the job does not return.
    assert (
        incremental_loads(warehouse_dir) == loads
    ), f"the full run wrote {incremental_loads(warehouse_dir) - loads}"


def check_corrections(
    spark, name: str, early_dir: Path, complete_dir: Path, warehouse_dir: Path
) -> None:
    """Check that an incremental run matches a full run when the only changes are master data corrections."""
    job = JOBS[name]
    settings = Settings(str(warehouse_dir))
    before = to_multiset(
        job(
            spark,
            str(complete_dir.with_name(UNCORRECTED)),
            replace(settings, run_time=FIRST_LOAD_CUTOFF),
        )
    )
    incremental = to_multiset(
        job(spark, str(complete_dir), replace(settings, only_new=True))
    )
    full = to_multiset(job(spark, str(complete_dir), settings))
    assert incremental != before, "the corrections changed nothing"
    assert (
        incremental == full
    ), f"the windowed run missed {list(full - incremental)[:2]}, and has {list(incremental - full)[:2]}"


CHECKS = {
    "first": check_first_load,
    "later": check_later_loads,
    "corrected": check_corrections,
}


def run_checks(
    selected: list[tuple[str, str]], data_dir: Path, folder: Path
) -> dict[tuple[str, str], str]:
    """Run each selected (check type, job name) pair and map it to its traceback, or an empty string if it passed."""
    spark = start_session()
    extract_dirs = (folder / "early", folder / "complete")
    write_corrupted_copy(data_dir / "sf0.01", folder)
    write_split_extracts(folder, *extract_dirs)
    write_uncorrected(extract_dirs[1], folder / UNCORRECTED)

    def run_check(check_type: str, name: str) -> str:
        (warehouse_dir := folder / f"{check_type}_{name}").mkdir()
        try:
            CHECKS[check_type](spark, name, *extract_dirs, warehouse_dir)
        except Exception:
            return traceback.format_exc()
        return ""

    with spark, ThreadPoolExecutor(5) as pool:
        return dict(zip(selected, pool.map(run_check, *zip(*selected))))
