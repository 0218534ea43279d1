"""Quality rules, given as data: a column path, a kind of check and perhaps a pattern.

Every rule evaluates to true or false, never NULL, so that each row is
either valid or rejected. NULL fails a mandatory rule and passes every
format rule; the empty string passes the mandatory rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.text import strict_date

# Formats the feed must follow (Java regular expressions, matched anywhere in
# the value unless anchored with \A and \z):
#   date      year 1000-9999, '-', month 01-12, '-', day 01-31; month length unchecked
#   postcode  1-2 letters, 1-2 digits, optional letter, at most one white-space
#             character (space, tab, LF, VT, FF, CR), a digit, two letters; upper case only
#   email     the whole value: atoms of ASCII letters, digits and !#$%&'*+/=?^_`{|}~-
#             joined by single dots, '@', then two or more dot-separated labels of
#             ASCII letters, digits, '_' and '-', none starting or ending with '-'
DATE_PATTERN = r"[1-9][0-9]{3}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
POSTCODE_PATTERN = r"[A-Z]{1,2}[0-9]{1,2}[A-Z]?[ \t\n\x0B\f\r]?[0-9][A-Z]{2}"
_ATOM = r"[A-Za-z0-9_!#$%&'*+/=?^`{|}~-]+"
_LABEL = r"[A-Za-z0-9_]([A-Za-z0-9_-]*[A-Za-z0-9_])?"
# Possessive repeats: a part once matched is never given back, so that no length
# of address exhausts the matcher's stack.
EMAIL_PATTERN = rf"\A{_ATOM}(\.{_ATOM})*+@({_LABEL}\.)++{_LABEL}\z"



class UnknownColumn(ValueError):
    """A rule names a column that the rows do not have."""


@dataclass(frozen=True)
class Rule:
    """A check of one column, which may be nested (``address.postcode``).

    ``present``: the value is not NULL. ``contains``: the pattern occurs in it.
    ``whole``: the pattern is all of it. ``date``: it is a yyyy-MM-dd date that exists. All but the
    first let NULL pass.
    """

    name: str
    column: str
    check: str
    pattern: str | None = None

    def broken(self) -> Column:
        value = F.col(self.column)
        if self.check == "present":
            return value.isNull()
        passes = {
            "contains": lambda: value.rlike(self.pattern),
            "whole": lambda: value.rlike(rf"\A(?:{self.pattern})\z"),
            "date": lambda: strict_date(value).isNotNull(),
        }[self.check]
        return value.isNotNull() & ~passes()


def require_columns(schema: T.StructType, rules: list[Rule]) -> None:
    """Raise ``UnknownColumn`` unless every rule's column exists."""
    for rule in rules:
        kind = schema
        for part in rule.column.split("."):
            if not isinstance(kind, T.StructType) or part not in kind.names:
                raise UnknownColumn(f"rule {rule.name}: no column {rule.column}")
            kind = kind[part].dataType


# The rules of the feed in reporting order: four mandatory ones, then three formats.
FEED_RULES = [
    Rule("given_missing", "givenName", "present"),
    Rule("family_missing", "familyName", "present"),
    Rule("sex_missing", "sex", "present"),
    Rule("dob_missing", "dateOfBirth", "present"),
    Rule("dob_format", "dateOfBirth", "contains", DATE_PATTERN),
    Rule("postcode_format", "address.postcode", "contains", POSTCODE_PATTERN),
    Rule("email_format", "email", "contains", EMAIL_PATTERN),
]
MANDATORY_RULES = [r.name for r in FEED_RULES if r.check == "present"]
FORMAT_RULES = [r.name for r in FEED_RULES if r.check != "present"]
RULES = [r.name for r in FEED_RULES]

# Stricter rules under consideration: a postcode is needed, and dates and postcodes hold nothing else.
STRICTER_RULES = [
    Rule("postcode_missing", "address.postcode", "present"),
    Rule("dob_strict", "dateOfBirth", "date"),
    Rule("postcode_strict", "address.postcode", "whole", POSTCODE_PATTERN),
]


def rule_columns(rules: list[Rule] = FEED_RULES) -> dict[str, Column]:
    """One boolean Column per rule."""
    return {rule.name: rule.broken() for rule in rules}


def any_of(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, columns)


def failed_rules(rules: list[Rule] = FEED_RULES) -> Column:
    """Names of the rules a row breaks, in rule order; empty for a valid row."""
    return F.array_compact(F.array(*[F.when(rule.broken(), F.lit(rule.name)) for rule in rules]))


def breaks_mandatory() -> Column:
    rules = rule_columns()
    return any_of([rules[name] for name in MANDATORY_RULES])


def breaks_format() -> Column:
    rules = rule_columns()
    return any_of([rules[name] for name in FORMAT_RULES])
