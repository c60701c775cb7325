"""Audits of warehouse completeness, source data quality and load volumes."""

from wardhouse.marts.audits.completeness import (
    audit_missing_incentives,
    audit_patient_counts,
    audit_replica_table_counts,
)
from wardhouse.marts.audits.source_quality import (
    audit_broken_links,
    audit_delivery_delays,
    audit_patient_fields,
    audit_shared_record_numbers,
)
from wardhouse.marts.audits.unit_counts import audit_unit_counts
from wardhouse.marts.audits.volumes import (
    audit_load_metrics,
    audit_order_volume,
    audit_stay_volume,
)

__all__ = [
    "audit_broken_links",
    "audit_delivery_delays",
    "audit_load_metrics",
    "audit_missing_incentives",
    "audit_order_volume",
    "audit_patient_counts",
    "audit_patient_fields",
    "audit_replica_table_counts",
    "audit_shared_record_numbers",
    "audit_stay_volume",
    "audit_unit_counts",
]
