"""Parsing of the registry's text encodings into typed values."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, at most one point.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_COMPACT_DATE = r"^[0-9]{8}\z"
# First day of the Gregorian calendar; earlier days count as ancient.
GREGORIAN_START = _dt.date(1582, 10, 15)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_surrounding_space(c) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def decimal_comma_double(c) -> Column:
    """Share capital text to double.

    Every ``,`` becomes ``.``; the result, ignoring surrounding white space,
    is a number only when it is an optional sign, digits and at most one
    point.  ``50,00`` gives 50.0, ``0000150,00`` 150.0; ``1.234,56``, ``abc``
    and the empty string give null.  Malformed input never raises, whatever
    the ANSI setting.
    """
    text = strip_surrounding_space(F.translate(_col(c), ",", "."))
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def compact_date(c) -> Column:
    """``yyyyMMdd`` text to date: exactly eight digits naming a real
    proleptic Gregorian day, otherwise null (``0``, ``20200230``, seven
    digits, white space).  Days before 1582 are kept as written."""
    text = _col(c)
    return F.when(text.rlike(_COMPACT_DATE), F.try_to_date(text, "yyyyMMdd"))


def compact_date_from_year(c, year: int) -> Column:
    """Text-level condition implied by "the compact date parses to a year >=
    ``year``" (a four-digit year): the text compares at or above the year's
    digits.  It is a plain string comparison, so Parquet scans can use it
    against row-group statistics; the exact test on the parsed date still
    follows."""
    return _col(c) >= F.lit(f"{year:04d}")


def compact_date_class(c) -> Column:
    """Quality class of a compact date: nulo, zero, invalido, antigo or valido."""
    text = _col(c)
    parsed = compact_date(text)
    return (
        F.when(text.isNull(), F.lit("nulo"))
        .when(text.rlike("^0+\\z"), F.lit("zero"))
        .when(parsed.isNull(), F.lit("invalido"))
        .when(parsed < F.lit(GREGORIAN_START), F.lit("antigo"))
        .otherwise(F.lit("valido"))
    )


def format_thousands(c) -> Column:
    """Integer to decimal text with ``.`` between groups of three digits."""
    return F.translate(F.format_number(_col(c).cast("long"), 0), ",", ".")
