"""Clinical form marts that decode coded answers into readable text."""

from wardhouse.marts.forms.options import form_option_dictionary
from wardhouse.marts.forms.pathology import (
    fact_pathology_result,
    pathology_tumour_codes,
)
from wardhouse.marts.forms.radiotherapy import fact_radiotherapy_form
from wardhouse.marts.forms.unknown_codes import form_unknown_codes
from wardhouse.marts.forms.urology import fact_urology_form
from wardhouse.marts.forms.vital_signs import fact_bmi

__all__ = [
    "fact_bmi",
    "fact_pathology_result",
    "fact_radiotherapy_form",
    "fact_urology_form",
    "form_option_dictionary",
    "form_unknown_codes",
    "pathology_tumour_codes",
]
