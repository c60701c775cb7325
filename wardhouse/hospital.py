"""Codes used by the hospital's two source systems, EHR and HIS, and the predicates built on them."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Values of `source_system`.
EHR = 1
HIS = 2

# Order IDs are numeric strings in both systems; EHR IDs start with this prefix.
EHR_ORDER_PREFIX = "00"

# Default site-specific codes. Override an entry by setting `spark.wardhouse.<name>` to a comma-separated list.
# The HIS root units and their direct children run on HIS, all other units on EHR.
SITE_CODES = {
    "hisRootUnits": (687, 1872, 2418),
    "emergencyObservationUnits": (104,),
    "forensicUnits": (429,),
    "sharedPatients": (1,),
    "selfPayPlans": (8,),
    "corporatePlans": (17,),
    "nationalInsurancePlans": (71,),
    "privateInsurancePlans": (10, 11, 35),
}


def has_site_code(
    col_name: str, config_name: str, codes: Sequence[int] | None = None
) -> Column:
    """Check whether a column's value is in `codes`, which defaults to the session's site codes for `config_name`."""
    if codes is None:
        config_value = SparkSession.active().conf.get(
            f"spark.wardhouse.{config_name}", None
        )
        codes = (
            [int(code) for code in config_value.split(",")]
            if config_value
            else SITE_CODES[config_name]
        )
    return F.col(col_name).isin(*codes)


def unit_system(his_root_ids: Sequence[int] | None = None) -> Column:
    """Derive a unit's source system from `org_id` and `parent_id`. Grandchildren of a HIS root unit run on EHR."""
    is_root, is_child = (
        has_site_code(col_name, "hisRootUnits", his_root_ids)
        for col_name in ("org_id", "parent_id")
    )
    return F.when(is_root | is_child, HIS).otherwise(EHR)


def is_ehr_order() -> Column:
    """Check whether `order_id` was issued by EHR."""
    return F.col("order_id").startswith(EHR_ORDER_PREFIX)


def order_system() -> Column:
    """Return the source system that issued `order_id`."""
    return F.when(is_ehr_order(), EHR).otherwise(HIS)


def is_insured(plan_ids: Sequence[int] | None = None) -> Column:
    """Check whether `payplan_id` is a national insurance plan."""
    return has_site_code("payplan_id", "nationalInsurancePlans", plan_ids)


def is_self_pay() -> Column:
    """Check whether `payplan_id` is a self-pay plan."""
    return has_site_code("payplan_id", "selfPayPlans")


def is_corporate(plan_ids: Sequence[int] | None = None) -> Column:
    """Check whether `payplan_id` is a corporate plan."""
    return has_site_code("payplan_id", "corporatePlans", plan_ids)


def insurer_payer_class() -> Column:
    """Return the payer class used in ministry reports, named after the national insurer (BPJS)."""
    return F.when(is_insured(), "BPJS").otherwise("Non BPJS")


def scheme_payer_class(insured_plan_ids: Sequence[int] | None = None) -> Column:
    """Return the payer class used by the insurer, named after the national insurance scheme (JKN)."""
    return F.when(is_insured(insured_plan_ids), "JKN").otherwise("Non JKN")


def executive_payer_class() -> Column:
    """Return the payer class (self-pay or guaranteed) for the executive wings, which run on HIS."""
    return F.when(is_self_pay(), "Eksekutif").otherwise("Eksekutif Jaminan")


def has_active_status() -> Column:
    """Check whether `status` is set and is neither cancelled nor nullified."""
    return ~F.col("status").isin("cancelled", "nullified")


def is_active_order() -> Column:
    """Check whether a service order is fulfilled or pending."""
    return F.col("status").isin("new", "normal")
