"""Changes to pseudonymised users that people or leaked keys call for: erasure and new keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.pseudonyms import (
    DATE_ORIGIN,
    date_permutation,
    pseudonym_email,
    pseudonym_name,
    pseudonym_street,
    pseudonymize_dates,
)
from recordflow.functions.text import strict_date
from recordflow.operators.matching import norm_date
from recordflow.schemas import MATCH_KEY, USER_COLUMNS

REQUEST_FIELDS = ["givenName", "familyName", "dateOfBirth"]
CONVERTED = ["first_name", "last_name", "email", "dob", "address_street"]


def requested_people(requests: DataFrame, secret: str) -> DataFrame:
    """Distinct erasure requests, each with the pseudonymised key its stored rows have.

    A request without a name or a valid birth date has no whole key and finds nobody.
    """
    keyed = requests.select(*REQUEST_FIELDS).distinct().select(
        "*",
        pseudonym_name(secret, F.col("givenName")).alias("first_name"),
        pseudonym_name(secret, F.col("familyName")).alias("last_name"),
        strict_date(F.col("dateOfBirth")).alias("dob"),
    )
    return pseudonymize_dates(keyed, "dob", secret)


def without_people(users: DataFrame, people: DataFrame) -> DataFrame:
    """Users that no request names, unchanged."""
    return users.join(people.select(*MATCH_KEY), MATCH_KEY, "left_anti").select(*users.columns)


def rows_per_key(users: DataFrame, people: DataFrame) -> DataFrame:
    """How many users rows each requested key has; keys without any are left out."""
    found = users.join(people.select(*MATCH_KEY), MATCH_KEY, "left_semi")
    return found.groupBy(*MATCH_KEY).agg(F.count("*").alias("erased_rows"))


def names_request(rows: DataFrame, requests: DataFrame, how: str) -> DataFrame:
    """Raw rows that a request names (``left_semi``) or that none does (``left_anti``).

    Names are compared exactly. Rejected rows often have a birth date in another
    layout, so dates are compared as days.
    """
    whole = requests.where(strict_date(F.col("dateOfBirth")).isNotNull())
    wanted = whole.select(
        F.col("givenName").alias("given"), F.col("familyName").alias("family"), norm_date(F.col("dateOfBirth")).alias("born")
    ).distinct()
    same = (F.col("givenName") == F.col("given")) & (F.col("familyName") == F.col("family"))
    return rows.join(wanted, same & (norm_date(F.col("dateOfBirth")) == F.col("born")), how)


def _conversions(values: DataFrame, pseudonym: Callable[[str, Column], Column], old: str, new: str) -> DataFrame:
    """Old pseudonyms of known values with the new ones; those that two values share are left out."""
    value = F.col("value")
    both = values.where(value.isNotNull()).distinct().select(pseudonym(old, value).alias("old"), pseudonym(new, value).alias("new"))
    return both.groupBy("old").agg(F.min("new").alias("new"), F.count("*").alias("n")).where("n = 1").drop("n")


def rekey(users: DataFrame, feed: DataFrame, old: str, new: str) -> DataFrame:
    """Users under a new pseudonym key, with ``lost``: the columns whose value could not be converted.

    Pseudonyms cannot be undone, so names, emails and streets are converted through
    the clear values of ``feed``; values that it does not hold become NULL. Birth
    dates need none: their pseudonyms are a permutation, which can be inverted.
    """
    names = feed.select(F.explode(F.array("givenName", "familyName")).alias("value"))
    known = {
        "first_name": _conversions(names, pseudonym_name, old, new),
        "last_name": _conversions(names, pseudonym_name, old, new),
        "email": _conversions(feed.select(F.col("email").alias("value")), pseudonym_email, old, new),
        "address_street": _conversions(feed.select(F.col("address.street").alias("value")), pseudonym_street, old, new),
    }
    rows = users.select(*USER_COLUMNS)
    for column, pairs in known.items():
        pairs = pairs.select(F.col("old").alias(f"old_{column}"), F.col("new").alias(f"new_{column}"))
        # An id equals no pseudonym; it spreads the rows without a value over all tasks.
        rows = rows.join(pairs, F.coalesce(column, "id") == F.col(f"old_{column}"), "left").drop(f"old_{column}")

    spark, origin = users.sparkSession, F.to_date(F.lit(DATE_ORIGIN))
    moved = (
        date_permutation(spark, old)
        .withColumnRenamed("rank", "old_rank")
        .join(date_permutation(spark, new), "offset")
        .select(F.date_add(origin, F.col("old_rank")).alias("old_dob"), F.date_add(origin, F.col("rank")).alias("new_dob"))
    )
    # One row for each day of the permutation, whatever the data size.
    rows = rows.join(F.broadcast(moved), F.col("dob") == F.col("old_dob"), "left")

    lost = [F.when(F.col(c).isNotNull() & F.col(f"new_{c}").isNull(), F.lit(c)) for c in CONVERTED]
    return rows.select(
        *[F.col(f"new_{c}").alias(c) if c in CONVERTED else F.col(c) for c in USER_COLUMNS],
        F.array_compact(F.array(*lost)).alias("lost"),
    )
