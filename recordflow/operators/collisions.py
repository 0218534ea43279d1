"""Check that the pseudonyms of the merge key are one-to-one on the feed's values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.pseudonyms import (
    pseudonym_email,
    pseudonym_name,
    pseudonym_street,
    pseudonymize_dates,
)
from recordflow.functions.text import strict_date


def pseudonym_collisions(feed: DataFrame, secret: str) -> DataFrame:
    """(kind, pseudonym) pairs reached by two or more distinct clear values.

    Kinds: 'name' for given and family names together, 'email', 'street', and
    'date' for birth dates that parse strictly. Values are made distinct per
    kind before hashing, so each distinct value is hashed once.
    """
    texts = (
        feed.select(F.lit("name").alias("kind"), F.col("givenName").alias("value"))
        .unionByName(feed.select(F.lit("name").alias("kind"), F.col("familyName").alias("value")))
        .unionByName(feed.select(F.lit("email").alias("kind"), F.col("email").alias("value")))
        .unionByName(feed.select(F.lit("street").alias("kind"), F.col("address.street").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    value = F.col("value")
    hashed = texts.select(
        "kind",
        F.when(F.col("kind") == "email", pseudonym_email(secret, value))
        .when(F.col("kind") == "street", pseudonym_street(secret, value))
        .otherwise(pseudonym_name(secret, value))
        .alias("pseudonym"),
    )
    dates = feed.select(strict_date(F.col("dateOfBirth")).alias("d")).where(F.col("d").isNotNull()).distinct()
    dated = pseudonymize_dates(dates.withColumn("p", F.col("d")), "p", secret).select(
        F.lit("date").alias("kind"), F.date_format("p", "yyyy-MM-dd").alias("pseudonym")
    )
    return (
        hashed.unionByName(dated)
        .groupBy("kind", "pseudonym")
        .agg(F.count("*").alias("value_count"))
        .where(F.col("value_count") >= 2)
    )
