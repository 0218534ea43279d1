"""Cheap approximate profiles of the feed and the stored users.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): a sketch of a
few kilobytes per group, built map-side and merged, never a set of values.
Below a few hundred distinct values the sketch keeps exact coupons, so small
groups are counted exactly; above, the relative standard error at
``lg_k = 14`` is about 0.8%. Quantiles use ``percentile_approx`` (a
Greenwald-Khanna summary per group); its rank error is at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordflow.functions.text import strict_date, strip_spaces

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def approx_distinct_emails_by_country(users: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL emails per country over (user, postcode row) pairs.

    One sketch per postcode is built from the users first, so a postcode
    holding many users is folded map-side; the join then carries sketches,
    and the sketches of a country are unioned. A postcode listed twice adds
    its sketch twice, which a distinct count ignores.
    """
    per_postcode = (
        users.where(F.col("address_postcode").isNotNull())
        .groupBy(F.col("address_postcode").alias("postcode"))
        .agg(F.hll_sketch_agg("email", HLL_LG_K).alias("sketch"))
    )
    return (
        per_postcode.join(postcodes.select("postcode", "country"), "postcode")
        .groupBy("country")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("country", F.hll_sketch_estimate("sketch").alias("approx_emails"))
    )


def approx_distinct_people_per_batch(valid: DataFrame) -> DataFrame:
    """Estimated distinct (givenName, familyName, dateOfBirth) per batch, NULL a value.

    The triple is encoded as a JSON array, which keeps NULL apart from the
    text 'null' and from a missing part.
    """
    person = F.to_json(F.array("givenName", "familyName", "dateOfBirth"))
    return valid.groupBy("batch_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(person, HLL_LG_K)).alias("approx_people")
    )


def approx_birth_date_quartiles_by_country(valid: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Estimated dob quartiles per country over (distinct person, postcode row) pairs."""
    people = valid.select("email", "givenName", "familyName", "sex", "dateOfBirth", "address").dropDuplicates()
    dated = people.select(
        strip_spaces(F.col("address.postcode")).alias("postcode"),
        strict_date(F.col("dateOfBirth")).alias("dob"),
    ).where(F.col("postcode").isNotNull() & F.col("dob").isNotNull())
    quartiles = F.percentile_approx("dob", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        dated.join(postcodes.select("postcode", "country"), "postcode")
        .groupBy("country")
        .agg(F.count("*").alias("n_pairs"), quartiles.alias("q"))
        .select(
            "country",
            "n_pairs",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
        )
    )


def top_surnames(feed: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent non-NULL surnames with their row counts and rank.

    The counts are exact: a grouped count folds each surname map-side, so the
    shuffle carries one row per surname per task whatever its share, and the
    top k are taken with a distributed ordered limit. Ties rank in any order.
    """
    counts = (
        feed.where(F.col("familyName").isNotNull())
        .groupBy("familyName")
        .agg(F.count("*").alias("approx_rows"))
    )
    top = counts.orderBy(F.col("approx_rows").desc(), F.col("familyName")).limit(k)
    # At most k rows remain: ranking them needs no partitioning.
    order = Window.orderBy(F.col("approx_rows").desc(), F.col("familyName"))
    return top.withColumn("rank", F.row_number().over(order).cast("int"))
