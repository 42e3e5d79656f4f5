"""Text helpers for delimited files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cobuy.functions._cols import as_column


def strip_trailing_cr(line) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(as_column(line), "\r\\z", "")


def split_literal(line, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    return F.split(as_column(line), "\\Q" + sep + "\\E", -1)


def double_text(value) -> Column:
    """Shortest decimal text that reads back to the same double.

    Whole numbers keep '.0' and magnitudes below 1e-3 or from 1e7 on use
    E notation (``1.0E-4``), as Java prints doubles.
    """
    return as_column(value).cast("double").cast("string")


# What an escaped field writes for the characters that delimited lines cannot hold (writers quote lines that begin with #).
ESCAPES = {"\n": "\\n", "\r": "\\r", "\0": "\\0", "\x01": "\\1", "#": "\\h"}
SEPARATOR_ESCAPE = "\\s"
EMPTY, NULL = "\\e", "NULL"


def check_separator(sep: str) -> None:
    """Only characters that no escape needs may separate fields."""
    if len(sep) != 1 or sep in ESCAPES or sep in "\\NULLnr01hse":
        raise ValueError(f"{sep!r} cannot separate escaped fields")


def escaped_field(value, sep: str) -> Column:
    """The text of a value in one line and without the separator; null is NULL."""
    text = as_column(value).cast("string")
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for character, written in {**ESCAPES, sep: SEPARATOR_ESCAPE}.items():
        out = F.replace(out, F.lit(character), F.lit(written))
    return F.when(text.isNull(), NULL).when(text == "", EMPTY).when(text == NULL, "\\" + NULL).otherwise(out)


def unescaped_field(field, sep: str) -> Column:
    """The value's text again, from what ``escaped_field`` made of it."""
    def plain(piece: Column) -> Column:
        for character, written in {**ESCAPES, sep: SEPARATOR_ESCAPE, NULL: "\\" + NULL, "": EMPTY}.items():
            piece = F.replace(piece, F.lit(written), F.lit(character))
        return piece

    field = as_column(field)
    # Between doubled backslashes, a backslash always begins an escape.
    return F.when(field != NULL, F.array_join(F.transform(split_literal(field, "\\\\"), plain), "\\"))
