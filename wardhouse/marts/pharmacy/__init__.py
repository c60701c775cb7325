"""Pharmacy mart: prescriptions, dispenses, drug costs and turnaround times."""

from wardhouse.marts.pharmacy.costs import drug_margin_monthly, fact_drug_cost
from wardhouse.marts.pharmacy.dispenses import (
    fact_dispense,
    fact_dispense_header,
    fact_dispense_returns,
)
from wardhouse.marts.pharmacy.drugs import dim_drug, lookup_drug_list_replace
from wardhouse.marts.pharmacy.fulfilment import prescription_fulfilment
from wardhouse.marts.pharmacy.prescriptions import (
    fact_prescription,
    prescription_fanout_load,
    prescription_line_validation,
)
from wardhouse.marts.pharmacy.turnaround import fact_pharmacy_turnaround

__all__ = [
    "dim_drug",
    "drug_margin_monthly",
    "fact_dispense",
    "fact_dispense_header",
    "fact_dispense_returns",
    "fact_drug_cost",
    "fact_pharmacy_turnaround",
    "fact_prescription",
    "lookup_drug_list_replace",
    "prescription_fanout_load",
    "prescription_fulfilment",
    "prescription_line_validation",
]
