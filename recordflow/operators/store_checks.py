"""Checks of the stored users table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.merge import complete
from recordflow.schemas import MATCH_KEY

# A lower-case UUID version 4: 8-4-4-4-12 hex digits, version digit 4,
# variant digit 8, 9, a or b.
UUID4_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"


def _complete_key():
    return complete(MATCH_KEY)


def store_integrity_check(users: DataFrame) -> DataFrame:
    """One row: total rows, NULL, repeated and malformed ids, rows with NULL dob.

    Ids are counted per value first (partial aggregation), then one global
    aggregate sums the per-id counts.
    """
    per_id = users.groupBy("id").agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col("dob").isNull(), F.lit(1))).alias("null_dob"),
    )
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.coalesce(
            F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("duplicate_ids"),
        F.coalesce(
            F.sum(F.when(F.col("id").isNotNull() & ~F.col("id").rlike(UUID4_PATTERN), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("malformed_ids"),
        F.coalesce(F.sum("null_dob"), F.lit(0)).cast("bigint").alias("null_dob_rows"),
    )


def store_key_duplicates(users: DataFrame) -> DataFrame:
    """Complete merge keys held by two or more rows, plus one row counting incomplete keys."""
    shared = (
        users.where(_complete_key())
        .groupBy(*MATCH_KEY)
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") >= 2)
        .select(F.lit("shared_key").alias("kind"), *MATCH_KEY, "row_count")
    )
    incomplete = (
        users.where(~_complete_key())
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 0)
        .select(
            F.lit("null_key").alias("kind"),
            F.lit(None).cast("string").alias("first_name"),
            F.lit(None).cast("string").alias("last_name"),
            F.lit(None).cast("date").alias("dob"),
            "row_count",
        )
    )
    return shared.unionByName(incomplete)


# The same results restated in plain SQL (DuckDB dialect) over person_store.
STORE_INTEGRITY_CHECK_SQL = r"""
WITH ids AS (SELECT id, count(*) AS n FROM person_store GROUP BY id)
SELECT
  (SELECT count(*) FROM person_store) AS total_rows,
  (SELECT count(*) FROM person_store WHERE id IS NULL) AS null_ids,
  (SELECT coalesce(sum(n), 0) FROM ids WHERE id IS NOT NULL AND n > 1)::BIGINT AS duplicate_ids,
  (SELECT count(*) FROM person_store WHERE id IS NOT NULL
     AND NOT regexp_matches(id, '^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$')) AS malformed_ids,
  (SELECT count(*) FROM person_store WHERE dob IS NULL) AS null_dob_rows
"""

STORE_KEY_DUPLICATES_SQL = r"""
SELECT 'shared_key' AS kind, first_name, last_name, dob, count(*) AS row_count
FROM person_store WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND dob IS NOT NULL
GROUP BY first_name, last_name, dob HAVING count(*) >= 2
UNION ALL
SELECT 'null_key', NULL, NULL, NULL, count(*) FROM person_store
WHERE first_name IS NULL OR last_name IS NULL OR dob IS NULL HAVING count(*) > 0
"""
