"""Column expressions shared by the operators."""

from cobuy.functions.dates import age_days, decay_weight, leading_date, day_text_kind
from cobuy.functions.dayparts import daypart_five, daypart_four, daypart
from cobuy.functions.numbers import integer_value, single_precision_ratio
from cobuy.functions.text import double_text, strip_trailing_cr, split_literal

__all__ = [
    "age_days",
    "decay_weight",
    "leading_date",
    "day_text_kind",
    "daypart_five",
    "daypart_four",
    "daypart",
    "integer_value",
    "single_precision_ratio",
    "double_text",
    "strip_trailing_cr",
    "split_literal",
]
