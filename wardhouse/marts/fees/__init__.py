"""Clinician and facility fees from service orders."""

from wardhouse.marts.fees.incentives import fact_procedure, fact_remuneration
from wardhouse.marts.fees.journal import payroll_adjustment_journal
from wardhouse.marts.fees.month_close import payroll_month_close
from wardhouse.marts.fees.monthly import clinician_fees_monthly
from wardhouse.marts.fees.roles import fact_order_detail, fact_order_role
from wardhouse.marts.fees.services import order_service_category
from wardhouse.marts.fees.splits import fact_fee_components, fact_fee_residual
from wardhouse.marts.fees.tariff_bridge import procedure_tariff_bridge

__all__ = [
    "clinician_fees_monthly",
    "fact_fee_components",
    "fact_fee_residual",
    "fact_order_detail",
    "fact_order_role",
    "fact_procedure",
    "fact_remuneration",
    "order_service_category",
    "payroll_adjustment_journal",
    "payroll_month_close",
    "procedure_tariff_bridge",
]
