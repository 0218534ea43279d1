"""Schemas and column lists shared by every job.

The person feed arrives with six raw fields. The stored users table and the
postcode table have fixed shapes; loads never alter an existing table.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS_TYPE = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("postcode", T.StringType()),
    ]
)

# The six raw person fields, in feed order.
RAW_FIELDS = ["email", "givenName", "familyName", "sex", "dateOfBirth", "address"]

RAW_PERSON_SCHEMA = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("givenName", T.StringType()),
        T.StructField("familyName", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("dateOfBirth", T.StringType()),
        T.StructField("address", ADDRESS_TYPE),
    ]
)

USER_COLUMNS = [
    "id",
    "first_name",
    "last_name",
    "sex",
    "email",
    "dob",
    "address_street",
    "address_postcode",
]

USERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("address_street", T.StringType()),
        T.StructField("address_postcode", T.StringType()),
    ]
)

POSTCODE_SCHEMA = T.StructType(
    [
        T.StructField("postcode", T.StringType()),
        T.StructField("lacode", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("date_of_termination", T.IntegerType()),
    ]
)

# The users merge matches on the pseudonymised name and birth date and
# overwrites the contact fields of matched rows.
MATCH_KEY = ["first_name", "last_name", "dob"]
UPDATE_COLUMNS = ["sex", "email", "address_street", "address_postcode"]


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
