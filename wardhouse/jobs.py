"""Registry of all jobs, keyed by name."""

import inspect
from pathlib import Path

from wardhouse import streaming
from wardhouse.incremental.jobs import Job
from wardhouse.marts import (
    appointments,
    audits,
    billing,
    diagnostics,
    facilities,
    fees,
    forms,
    indicators,
    orders,
    patients,
    pharmacy,
    stays,
    workforce,
)
from wardhouse.plans.intake import update_source_state
from wardhouse.plans.nightly import nightly_warehouse_run

_JOB_MODULES = (
    patients,
    facilities,
    workforce,
    stays,
    appointments,
    orders,
    pharmacy,
    diagnostics,
    forms,
    fees,
    billing,
    indicators,
    audits,
    streaming,
)

JOBS: dict[str, Job] = {
    update_source_state.__name__: update_source_state,
    nightly_warehouse_run.__name__: nightly_warehouse_run,
    **{
        name: getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    },
}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query stored next to the job's code, if any. It defines the result under default settings."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
