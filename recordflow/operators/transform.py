"""Reshape raw rows into the stored tables' shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.pseudonyms import (
    pseudonym_email,
    pseudonym_name,
    pseudonym_street,
    pseudonymize_dates,
)
from recordflow.functions.text import country_name, strict_date, strict_int, strip_spaces


def flatten_people(valid: DataFrame) -> DataFrame:
    """Raw person rows to the users shape, in the clear.

    Renames the name fields, types the birth date strictly (see
    ``strict_date``), flattens the address and removes the spaces of the
    postcode. A NULL address gives NULL street and postcode. Any other column
    of the input, such as batch_id, is kept in front.
    """
    extra = [c for c in valid.columns if c not in {"email", "givenName", "familyName", "sex", "dateOfBirth", "address"}]
    return valid.select(
        *extra,
        F.col("givenName").alias("first_name"),
        F.col("familyName").alias("last_name"),
        F.col("sex"),
        F.col("email"),
        strict_date(F.col("dateOfBirth")).alias("dob"),
        F.col("address.street").alias("address_street"),
        strip_spaces(F.col("address.postcode")).alias("address_postcode"),
    )


def pseudonymize(people: DataFrame, secret: str) -> DataFrame:
    """Replace names, email, street and birth date by keyed pseudonyms.

    ``sex``, ``address_postcode`` and any other column pass through clear.
    """
    named = people.withColumns(
        {
            "first_name": pseudonym_name(secret, F.col("first_name")),
            "last_name": pseudonym_name(secret, F.col("last_name")),
            "email": pseudonym_email(secret, F.col("email")),
            "address_street": pseudonym_street(secret, F.col("address_street")),
        }
    )
    return pseudonymize_dates(named, "dob", secret)


def pseudonymize_people(valid: DataFrame, secret: str) -> DataFrame:
    """Distinct valid raw rows to the stored users shape, pseudonymised."""
    return pseudonymize(flatten_people(valid), secret)


def transform_postcodes(lookup: DataFrame) -> DataFrame:
    """Raw postcode lookup rows to the postcode table shape; no filter, repeats kept."""
    return lookup.select(
        strip_spaces(F.col("pcd")).alias("postcode"),
        F.col("laua").alias("lacode"),
        country_name(F.col("ctry")).alias("country"),
        strict_int(F.col("doterm")).alias("date_of_termination"),
    )


# The same results restated in plain SQL (DuckDB dialect), to test against.
POSTCODE_ROWS_SQL = r"""
SELECT replace(pcd, ' ', '') AS postcode, laua AS lacode,
  CASE ctry WHEN 'E92000001' THEN 'England' WHEN 'W92000004' THEN 'Wales'
            WHEN 'S92000003' THEN 'Scotland' WHEN 'N92000002' THEN 'Northern Ireland'
            WHEN 'L93000001' THEN 'Channel Islands' WHEN 'M83000003' THEN 'Isle of Man' END AS country,
  CASE WHEN regexp_matches(trim(doterm), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(doterm) AS INTEGER) END AS date_of_termination
FROM postcode_lookup
"""


def clean_people_sql(valid_rows_sql: str) -> str:
    """Flattened clear people over a query of distinct valid raw rows."""
    return r"""
SELECT batch_id, givenName AS first_name, familyName AS last_name, sex, email,
  CASE WHEN regexp_matches(dateOfBirth, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(dateOfBirth, '%Y-%m-%d')::DATE END AS dob,
  address.street AS address_street, replace(address.postcode, ' ', '') AS address_postcode
FROM (""" + valid_rows_sql + ")"
