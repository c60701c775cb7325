"""Giving a job marks, so that it can go on from wherever it last finished."""

import inspect
import logging
from collections.abc import Callable
from dataclasses import replace
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame

from wardhouse.incremental.progress import Progress
from wardhouse.plans.tables import Table
from wardhouse.storage.folders import scratch_scope

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


def incremental(*targets: Table) -> Callable[[Job], Job]:
    """Decorate a job that loads some tables and returns stored rows.

    Each finished run notes the files that it took. A later run with `only_new` or `since` then gets every row
    that came in between, however many nights were skipped. Until the job has marks and all its `targets` exist,
    a run takes everything, whatever window it is given. A run for some `days` is a repair, and moves no mark.
    """

    def decorate(job: Job) -> Job:
        signature = inspect.signature(job)

        @wraps(job)
        def run(*args: Any, **kwargs: Any) -> DataFrame:
            call = signature.bind(*args, **kwargs)
            call.apply_defaults()
            settings = call.arguments.pop("settings")
            if settings.warehouse_dir is None:
                return job(**call.arguments, settings=settings.unwindowed())
            if call.arguments.get("days"):
                return job(**call.arguments, settings=settings)
            warehouse = settings.warehouse(call.arguments["spark"])
            progress = Progress(warehouse, job.__name__, settings.until)
            if settings.is_windowed and not (
                progress.last_run_day and all(map(warehouse.has, targets))
            ):
                log.info("%s: a first load takes all records", job.__name__)
                settings = settings.unwindowed()
            progress = replace(progress, afresh=not settings.is_windowed)
            with scratch_scope():
                result = job(
                    **call.arguments, settings=replace(settings, progress=progress)
                )
                progress.commit()
            return result

        return run

    return decorate
