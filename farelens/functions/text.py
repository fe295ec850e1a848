"""String expressions shared by extraction and cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that stand for "no value" in stored text columns (exact, case-sensitive).
MISSING_TOKENS = ["", "NaN", "null"]


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def clean(c: Column) -> Column:
    """Remove every double quote and comma, then trim white space."""
    return strip_ws(F.translate(c, '",', ""))


def is_missing(c: Column) -> Column:
    """True when a text field is null, empty, 'NaN' or 'null'."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def plain_decimal(c: Column) -> Column:
    """Parse text that is an optional minus, digits and at most one decimal point with digits after it."""
    return F.when(c.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), c.try_cast("double"))
