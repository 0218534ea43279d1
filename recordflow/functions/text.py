"""Scalar column functions: normalisation, strict parsing and code lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country codes of the postcode lookup and the names they stand for.
COUNTRY_NAMES = {
    "E92000001": "England",
    "W92000004": "Wales",
    "S92000003": "Scotland",
    "N92000002": "Northern Ireland",
    "L93000001": "Channel Islands",
    "M83000003": "Isle of Man",
}

_ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_SHAPE = r"\A[+-]?[0-9]+\z"


def strip_spaces(value: Column) -> Column:
    """Remove every space (U+0020); tabs, other white space and case stay."""
    return F.replace(value, F.lit(" "), F.lit(""))


def strict_date(value: Column) -> Column:
    """The text as a date when the whole of it is a real yyyy-MM-dd date, else NULL.

    Leading or trailing characters, other layouts and impossible days such as
    02-30 all give NULL; nothing raises, whatever the session's ANSI setting.
    """
    return F.when(value.rlike(_ISO_DATE_SHAPE), F.try_to_date(value, "yyyy-MM-dd"))


def strict_int(value: Column) -> Column:
    """The text as a 32-bit integer after trimming surrounding spaces.

    Accepts an optional sign and decimal digits within range; anything else,
    such as 'n/a', '199606.0' or a tab, gives NULL.
    """
    trimmed = F.trim(value)
    return F.when(trimmed.rlike(_INTEGER_SHAPE), trimmed.try_cast("int"))


def country_name(code: Column) -> Column:
    """Country name of an exact, case-sensitive code; NULL for any other value."""
    return F.coalesce(*[F.when(code == known, F.lit(name)) for known, name in COUNTRY_NAMES.items()])


def is_known_country(code: Column) -> Column:
    return code.isNotNull() & code.isin(*COUNTRY_NAMES)


def ascii_lower(value: Column) -> Column:
    """Lower-case ASCII letters only; other characters are left as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(value, upper, upper.lower())


def ascii_upper(value: Column) -> Column:
    """Upper-case ASCII letters only; other characters are left as they are."""
    lower = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(value, lower, lower.upper())
