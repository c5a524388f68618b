"""Column expressions for activity values: parsing, classes, cap and pIC50."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end: ASCII white space plus Unicode separators and next line.
UNICODE_BLANKS = ("\t\n\x0b\f\r\x85 \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                  "\u2028\u2029\u202f\u205f\u3000")
# A plain decimal number: sign, ASCII digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Class thresholds (nM) and the value cap used by potency curation.
ACTIVE_AT_MOST = 1000.0
INACTIVE_AT_LEAST = 10000.0
VALUE_CAP = 100000000.0

STATUS_OK = "ok"
STATUS_NULL = "null"
STATUS_UNPARSEABLE = "unparseable"


def unicode_trim(col: Column) -> Column:
    """Trim white space, Unicode separators included, from both ends."""
    return F.btrim(col, F.lit(UNICODE_BLANKS))


def is_ic50(standard_type: Column, wanted: str = "IC50") -> Column:
    """Measurement-type test: trimmed and compared case-insensitively."""
    return F.lower(unicode_trim(standard_type)) == F.lit(wanted.strip().lower())


def parsed_value(text: Column) -> Column:
    """The text as a double when it is a plain number, else null."""
    trimmed = unicode_trim(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))


def value_status(text: Column) -> Column:
    """Why a value did or did not parse: ok, null or unparseable."""
    trimmed = unicode_trim(text)
    return (F.when(text.isNull(), F.lit(STATUS_NULL))
            .when(trimmed.rlike(PLAIN_NUMBER), F.lit(STATUS_OK))
            .otherwise(F.lit(STATUS_UNPARSEABLE)))


def activity_class(value: Column, active_at_most: float = ACTIVE_AT_MOST,
                   inactive_at_least: float = INACTIVE_AT_LEAST) -> Column:
    """inactive when value >= upper bound, else active when <= lower bound, else intermediate."""
    return (F.when(value >= F.lit(inactive_at_least), F.lit("inactive"))
            .when(value <= F.lit(active_at_most), F.lit("active"))
            .when(value.isNotNull(), F.lit("intermediate")))


def capped_value(value: Column, cap: float = VALUE_CAP) -> Column:
    """min(value, cap); null stays null (``least`` alone would skip it)."""
    return F.when(value.isNotNull(), F.least(value, F.lit(cap)))


def pic50(capped: Column) -> Column:
    """-log10(capped * 1e-9): +Infinity at 0, NaN below 0."""
    return (F.when(capped == 0, F.lit(float("inf")))
            .when(capped < 0, F.lit(float("nan")))
            .otherwise(-F.log10(capped * F.lit(1e-9))))
