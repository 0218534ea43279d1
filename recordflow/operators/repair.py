"""Repair of rejected feed rows whose only fault is layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import ascii_upper

SPACE = r"[ \t\n\x0B\f\r]"


def trimmed(value: Column) -> Column:
    """Without white space at either end."""
    return F.regexp_replace(value, rf"\A{SPACE}+|{SPACE}+\z", "")


def repaired_date(value: Column) -> Column:
    """Trimmed, and day/month/year written as yyyy-MM-dd."""
    return F.regexp_replace(trimmed(value), r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")


def repair_layout(rows: DataFrame) -> DataFrame:
    """Raw person rows with the layout of email, birth date and postcode repaired; nothing missing is filled."""
    postcode = ascii_upper(F.regexp_replace(F.col("address.postcode"), SPACE, ""))
    address = F.struct(F.col("address.street").alias("street"), postcode.alias("postcode"))
    return rows.withColumns(
        {
            "email": trimmed(F.col("email")),
            "dateOfBirth": repaired_date(F.col("dateOfBirth")),
            "address": F.when(F.col("address").isNotNull(), address),
        }
    )


def recovered_sql(rejects_sql: str, flagged_sql: str) -> str:
    """Recovered rows in plain SQL (DuckDB dialect): ``flagged_sql`` judges the repaired rows as ``person_feed``."""
    return (
        r"""
WITH person_feed AS (
  SELECT batch_id, regexp_replace(email, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS email, givenName, familyName, sex,
    regexp_replace(regexp_replace(dateOfBirth, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
      '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', '\3-\2-\1') AS dateOfBirth,
    CASE WHEN address IS NOT NULL THEN {'street': address.street, 'postcode':
      translate(regexp_replace(address.postcode, '[ \t\n\x0B\f\r]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')} END AS address
  FROM ("""
        + rejects_sql
        + ")), "
        + flagged_sql.strip().removeprefix("WITH")
        + "SELECT batch_id, email, givenName, familyName, sex, dateOfBirth, address FROM flagged WHERE NOT rejected"
    )
