"""Bills, invoices and revenue."""

from wardhouse.marts.billing.receivables import receivables_ageing
from wardhouse.marts.billing.reconciliation import (
    billing_change_detection,
    encounter_billing_reconcile,
)
from wardhouse.marts.billing.transactions import (
    fact_invoice_status,
    fact_revenue_segments,
)
from wardhouse.marts.billing.unit_revenue import fact_unit_revenue

__all__ = [
    "billing_change_detection",
    "encounter_billing_reconcile",
    "fact_invoice_status",
    "fact_revenue_segments",
    "fact_unit_revenue",
    "receivables_ageing",
]
