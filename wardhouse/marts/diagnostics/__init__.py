"""Laboratory, pathology and radiology: requests, results and reports."""

from wardhouse.marts.diagnostics.lab_star import lab_order_star_load
from wardhouse.marts.diagnostics.laboratory import fact_lab_order, fact_lab_result
from wardhouse.marts.diagnostics.milestones import fact_lab_milestones
from wardhouse.marts.diagnostics.pathology import fact_pathology_order
from wardhouse.marts.diagnostics.radiology import fact_radiology_report
from wardhouse.marts.diagnostics.request_changes import (
    changeset_export,
    extract_row_difference,
    lab_order_lifecycle_load,
)

__all__ = [
    "changeset_export",
    "extract_row_difference",
    "fact_lab_milestones",
    "fact_lab_order",
    "fact_lab_result",
    "fact_pathology_order",
    "fact_radiology_report",
    "lab_order_lifecycle_load",
    "lab_order_star_load",
]
