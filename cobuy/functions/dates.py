"""Lenient day parsing and time-decay weights.

Day texts in interaction files are mostly ``yyyy-MM-dd`` but also appear as
``2026-3-4``, with a trailing time, empty, or as junk. The similarity job reads
a leading ``yyyy-M-d`` and ignores the rest; anything it cannot read as a real
calendar day (including impossible dates such as ``2026-02-30``) has age 0 and
therefore weight 1.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cobuy.functions._cols import as_column

LEADING_DAY = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
EXACT_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def leading_date(text) -> Column:
    """The calendar day a text starts with, or null when it has none."""
    t = as_column(text)
    y = F.regexp_extract(t, LEADING_DAY, 1)
    m = F.regexp_extract(t, LEADING_DAY, 2)
    d = F.regexp_extract(t, LEADING_DAY, 3)
    normal = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    # try_cast rejects impossible days instead of rolling them over.
    return F.when(t.rlike(LEADING_DAY), normal.try_cast("date"))


def age_days(text, end_day) -> Column:
    """Whole calendar days from the text's day to ``end_day``; 0 when unreadable.

    Days after the end day give negative ages.
    """
    end = F.lit(end_day).cast("date") if not isinstance(end_day, Column) else end_day
    return F.coalesce(F.datediff(end, leading_date(text)), F.lit(0)).cast("int")


def decay_weight(age, alpha: float) -> Column:
    """exp(-alpha * age); ages below zero weigh more than 1 when alpha > 0."""
    return F.exp(F.lit(float(-alpha)) * as_column(age).cast("double"))


def day_text_kind(text) -> Column:
    """Classify a day text: clean, null, empty, impossible, lenient or unparseable."""
    t = as_column(text)
    parsed = leading_date(t)
    return (
        F.when(t.isNull(), "null")
        .when(t == "", "empty")
        .when(t.rlike(LEADING_DAY) & parsed.isNull(), "impossible")
        .when(parsed.isNotNull() & t.rlike(EXACT_DAY), "clean")
        .when(parsed.isNotNull(), "lenient")
        .otherwise("unparseable")
    )
