"""Daily activity counts, published as outbound feeds."""

from wardhouse.marts.indicators.patients import (
    kpi_emergency_patients,
    kpi_inpatients_by_class,
    kpi_outpatient_visits,
    kpi_patients_by_payer,
)
from wardhouse.marts.indicators.services import (
    indicator_outbox_refresh,
    kpi_first_ward_rounds,
    kpi_lab_services,
    kpi_pharmacy_services,
    kpi_procedure_services,
    kpi_radiology_services,
    kpi_ward_rounds_by_time,
)

__all__ = [
    "indicator_outbox_refresh",
    "kpi_emergency_patients",
    "kpi_first_ward_rounds",
    "kpi_inpatients_by_class",
    "kpi_lab_services",
    "kpi_outpatient_visits",
    "kpi_patients_by_payer",
    "kpi_pharmacy_services",
    "kpi_procedure_services",
    "kpi_radiology_services",
    "kpi_ward_rounds_by_time",
]
