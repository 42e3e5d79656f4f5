"""Numeric readings of identifiers and single-precision ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cobuy.functions._cols import as_column

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def integer_value(text) -> Column:
    """The 64-bit integer a text spells, or null.

    Leading zeros are ignored, so ``007`` reads as 7. Empty text, spaces,
    letters, hyphens inside the number, decimal points and values beyond the
    64-bit range read as null and therefore never match in a join.
    """
    t = as_column(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def single_precision_ratio(numerator, denominator) -> Column:
    """numerator / denominator rounded to single precision, widened to double.

    Dividing in double and rounding once to float gives the correctly rounded
    single-precision quotient for integer operands below 2**24, so 1/3 becomes
    0.3333333432674408.
    """
    q = F.try_divide(as_column(numerator).cast("double"), as_column(denominator).cast("double"))
    return q.cast("float").cast("double")
