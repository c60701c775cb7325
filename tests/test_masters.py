"""Tests that master data corrections reprocess only the affected records. All test data is synthetic."""

import pytest

from tests.made_up import at, records
from wardhouse.incremental.jobs import incremental
from wardhouse.plans.settings import DEFAULT_SETTINGS
from wardhouse.plans.tables import Table
from wardhouse.sources.schemas import CATALOG_OBJECTS, ORG_UNITS, SERVICE_ORDERS, STAFF

DERIVED = Table("derived", "order_id string", stamped=False)
TRACKED_CORRECTIONS = [
    CATALOG_OBJECTS.corrections("obj_name"),
    STAFF.corrections(
        "org_id",
        named_in="order_roles.employee_id",
        via=ORG_UNITS.corrections("org_name"),
    ),
]


@incremental(DERIVED)
def following_job(spark, source_dir, settings=DEFAULT_SETTINGS, stop=False):
    """Overwrite the derived table with the IDs of the orders processed in this run."""
    source, warehouse = settings.open(spark, source_dir)
    warehouse.replace(
        DERIVED, source.recent(SERVICE_ORDERS, following=TRACKED_CORRECTIONS)
    )
    if stop:
        raise InterruptedError
    return warehouse.rows(DERIVED)


def run_derived_job(hospital, **options):
    return sorted(
        row.order_id
        for row in hospital.run(following_job, only_new=True, **options).collect()
    )


def replace_master_export(hospital, master_table, column_names, *rows):
    """Replace the master table's latest export with the given rows."""
    hospital.take_back_last(master_table)
    hospital.deliver(master_table, *records(column_names, *rows))


def test_only_master_inserts_deletes_and_tracked_column_updates_trigger_reprocessing(
    hospital,
):
    orders = records(
        "order_id obj_id",
        ("1", "same"),
        ("2", "blanked"),
        ("3", "gone"),
        ("4", "late"),
        ("5", None),
    )
    hospital.deliver(SERVICE_ORDERS, *orders)
    replace_master_export(
        hospital,
        CATALOG_OBJECTS,
        "obj_id obj_name",
        ("same", None),
        ("blanked", "b"),
        ("gone", "g"),
    )
    assert run_derived_job(hospital) == ["1", "2", "3", "4", "5"]
    replace_master_export(
        hospital,
        CATALOG_OBJECTS,
        "obj_id obj_name kind",
        *[("same", None, "drug")] * 2,
        ("blanked",),
        ("late",)
    )
    hospital.deliver(
        SERVICE_ORDERS,
        {"order_id": "2", "obj_id": "blanked"},
        {"order_id": "6"},
        polled_at=at("03-30"),
    )
    assert run_derived_job(hospital) == ["2", "3", "4", "6"]
    assert run_derived_job(hospital) == []


def test_unit_rename_reprocesses_employee_orders_even_if_reverted_after_interrupted_run(
    hospital,
):
    hospital.deliver(
        SERVICE_ORDERS,
        *(
            {"order_id": str(key), "order_roles": [{"employee_id": key}]}
            for key in (1, 2)
        )
    )
    replace_master_export(hospital, STAFF, "employee_id org_id", (1, 10), (2, 20))
    replace_master_export(
        hospital, ORG_UNITS, "org_id org_name", (10, "Eye"), (20, "Ear")
    )
    hospital.run(following_job)
    replace_master_export(
        hospital, ORG_UNITS, "org_id org_name", (10, "Typo"), (20, "Ear")
    )
    with pytest.raises(InterruptedError):
        run_derived_job(hospital, stop=True)
    replace_master_export(
        hospital, ORG_UNITS, "org_id org_name", (10, "Eye"), (20, "Ear")
    )
    assert run_derived_job(hospital) == ["1"]
    assert run_derived_job(hospital) == []
