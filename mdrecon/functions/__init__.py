"""Column expressions: lenient number reading, blank and length rules, rates and bands, dates."""

from mdrecon.functions.dates import is_valid_iso_date
from mdrecon.functions.numbers import as_number, nan_to_null, pass_rate, quality_band
from mdrecon.functions.text import (
    is_blank,
    key_normal_form,
    name_key,
    rtrim_spaces,
    trimmed_length,
)

__all__ = [
    "as_number",
    "is_blank",
    "is_valid_iso_date",
    "key_normal_form",
    "name_key",
    "nan_to_null",
    "pass_rate",
    "quality_band",
    "rtrim_spaces",
    "trimmed_length",
]
