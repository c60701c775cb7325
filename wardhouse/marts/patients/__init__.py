"""Jobs that maintain the history, published and cleansed tables of the patient dimension."""

from wardhouse.marts.patients.corrections import nightly_patient_corrections
from wardhouse.marts.patients.demographics import dim_patient_clean
from wardhouse.marts.patients.history import dim_patient_history, dim_patient_publish
from wardhouse.marts.patients.repair import repair_patient_history

__all__ = [
    "dim_patient_clean",
    "dim_patient_history",
    "dim_patient_publish",
    "nightly_patient_corrections",
    "repair_patient_history",
]
