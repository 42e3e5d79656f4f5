"""Part-of-day labels for HHMMSS integer times.

Two schemes exist. The five-part scheme is the one the preparation query uses;
the four-part scheme is the one the interaction file layout documents. Bounds
are half-open, lower bound included.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cobuy.functions._cols import as_column

# Five-part scheme: morning [04:00, 11:00), lunch [11:00, 14:00),
# afternoon [14:00, 17:00), evening [17:00, 23:00), otherwise night.
FIVE_PARTS = (
    ("morning", 40000, 110000),
    ("lunch", 110000, 140000),
    ("afternoon", 140000, 170000),
    ("evening", 170000, 230000),
)
FIVE_OTHERWISE = "night"

# Four-part scheme: morning before 11:00, midday [11:00, 14:30),
# evening [14:30, 18:00), night from 18:00.
FOUR_PARTS = (
    ("morning", None, 110000),
    ("midday", 110000, 143000),
    ("evening", 143000, 180000),
)
FOUR_OTHERWISE = "night"


def _label(t: Column, parts, otherwise: str) -> Column:
    expr = None
    for name, lo, hi in parts:
        cond = t < hi if lo is None else (t >= lo) & (t < hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    # A null time fails every comparison and falls through to the last label.
    return expr.otherwise(otherwise)


def daypart_five(hhmmss) -> Column:
    """Five-part daypart; null and out-of-range times are night."""
    return _label(as_column(hhmmss), FIVE_PARTS, FIVE_OTHERWISE)


def daypart_four(hhmmss) -> Column:
    """Four-part daypart; the small hours are morning, null is night."""
    return _label(as_column(hhmmss), FOUR_PARTS, FOUR_OTHERWISE)


def daypart(hhmmss, scheme: str = "five") -> Column:
    if scheme == "five":
        return daypart_five(hhmmss)
    if scheme == "four":
        return daypart_four(hhmmss)
    raise ValueError(f"unknown daypart scheme {scheme!r}; use 'five' or 'four'")
