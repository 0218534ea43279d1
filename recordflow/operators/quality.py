"""Quality gate of the person feed: flag, split, deduplicate and count.

All operators are single projections, filters and aggregations; no row ids,
driver-side sets or collects. A row is judged only by its own raw fields, so
the same operators serve batch and streaming reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions import rules
from recordflow.functions.text import strip_spaces
from recordflow.schemas import RAW_FIELDS

FAILED = "failed_rules"


def flag_rules(feed: DataFrame) -> DataFrame:
    """Add ``failed_rules`` (rule names in rule order) and three flags.

    ``breaks_mandatory`` and ``breaks_format`` say whether any rule of that
    family fails; ``rejected`` whether any rule fails at all.
    """
    flagged = feed.withColumn(FAILED, rules.failed_rules())
    mandatory = F.array(*[F.lit(r) for r in rules.MANDATORY_RULES])
    return flagged.select(
        "*",
        F.arrays_overlap(F.col(FAILED), mandatory).alias("breaks_mandatory"),
        (F.size(F.array_except(F.col(FAILED), mandatory)) > 0).alias("breaks_format"),
        (F.size(F.col(FAILED)) > 0).alias("rejected"),
    )


def rule_failures(feed: DataFrame) -> DataFrame:
    """Every feed row breaking at least one rule, with the rules it breaks."""
    return (
        flag_rules(feed)
        .where("rejected")
        .select("batch_id", "source_file", "record_no", FAILED)
    )


def rule_failure_counts(feed: DataFrame) -> DataFrame:
    """Rows breaking each rule, per batch; a row counts once under each rule it breaks."""
    return (
        flag_rules(feed)
        .where("rejected")
        .select("batch_id", F.explode(FAILED).alias("rule"))
        .groupBy("batch_id", "rule")
        .agg(F.count("*").alias("failing_rows"))
    )


def rejected_rows(flagged: DataFrame) -> DataFrame:
    """The quarantine content: rejected rows in raw form, repeats kept."""
    return flagged.where("rejected").select("batch_id", *RAW_FIELDS)


def valid_rows(flagged: DataFrame) -> DataFrame:
    """Distinct valid raw rows per batch; NULL equals NULL, text compared exactly."""
    return flagged.where(~F.col("rejected")).select("batch_id", *RAW_FIELDS).dropDuplicates()


def feed_rejects(feed: DataFrame) -> DataFrame:
    return rejected_rows(flag_rules(feed))


def valid_feed_rows(feed: DataFrame) -> DataFrame:
    return valid_rows(flag_rules(feed))


def flag_distinct_rows(feed: DataFrame) -> DataFrame:
    """Each distinct raw row of a batch once, flagged, with its number of ``copies``.

    The flags depend only on the raw fields, so they hold for every copy.
    """
    return flag_rules(feed.groupBy("batch_id", *RAW_FIELDS).agg(F.count("*").alias("copies")))


def quality_metrics(distinct: DataFrame) -> DataFrame:
    """Per batch: input, mandatory and format failures, rejects, duplicates, clean rows.

    Takes the rows of ``flag_distinct_rows``: a valid row with n copies is one
    clean row and n - 1 duplicates.
    """

    def rows_where(flag):
        return F.sum(F.when(flag, F.col("copies")).otherwise(F.lit(0))).cast("bigint")

    return distinct.groupBy("batch_id").agg(
        F.sum("copies").cast("bigint").alias("input_rows"),
        rows_where(F.col("breaks_mandatory")).alias("mandatory_failures"),
        rows_where(F.col("breaks_format")).alias("format_failures"),
        rows_where(F.col("rejected")).alias("rejected_rows"),
        F.sum(F.when(~F.col("rejected"), F.col("copies") - 1).otherwise(F.lit(0))).cast("bigint").alias(
            "duplicates_removed"
        ),
        F.count(F.when(~F.col("rejected"), F.lit(1))).cast("bigint").alias("clean_rows"),
    )


def feed_quality_metrics(feed: DataFrame) -> DataFrame:
    return quality_metrics(flag_distinct_rows(feed))


def reject_rate_by_file(feed: DataFrame) -> DataFrame:
    """Share of rejected rows per delivered file."""
    return (
        flag_rules(feed)
        .groupBy("source_file", "batch_id")
        .agg(
            F.count("*").alias("rows"),
            F.count(F.when(F.col("rejected"), F.lit(1))).alias("rejected_rows"),
        )
        .withColumn("reject_rate", F.col("rejected_rows") / F.col("rows"))
    )


def near_duplicate_people(valid: DataFrame) -> DataFrame:
    """Valid rows of one batch that differ only in the spacing of their postcode."""
    postcode = strip_spaces(F.col("address.postcode"))
    return (
        valid.groupBy(
            "batch_id",
            "email",
            "givenName",
            "familyName",
            "sex",
            "dateOfBirth",
            F.col("address.street").alias("street"),
            postcode.alias("postcode"),
        )
        .agg(F.count("*").alias("variants"))
        .where(F.col("variants") >= 2)
        .select("batch_id", "givenName", "familyName", "dateOfBirth", "postcode", "variants")
    )


def valid_people_without_postcode(valid: DataFrame) -> DataFrame:
    """Distinct valid rows per batch, and how many carry no or an empty postcode."""
    postcode = F.col("address.postcode")
    return valid.groupBy("batch_id").agg(
        F.count("*").alias("valid_rows"),
        F.count(F.when(postcode.isNull(), F.lit(1))).alias("no_postcode"),
        F.count(F.when(postcode == "", F.lit(1))).alias("empty_postcode"),
    )


# The same results restated in plain SQL (DuckDB dialect) over the table
# person_feed, to test the operators above against.
FLAGGED_FEED_SQL = r"""
WITH rules AS (
  SELECT *,
    givenName IS NULL AS given_missing,
    familyName IS NULL AS family_missing,
    sex IS NULL AS sex_missing,
    dateOfBirth IS NULL AS dob_missing,
    coalesce(NOT regexp_matches(dateOfBirth, '[1-9][0-9]{3}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])'), false) AS dob_format,
    coalesce(NOT regexp_matches(address.postcode, '[A-Z]{1,2}[0-9]{1,2}[A-Z]?[ \t\n\x0B\f\r]?[0-9][A-Z]{2}'), false) AS postcode_format,
    coalesce(NOT regexp_matches(email, '^[A-Za-z0-9_!#$%&''*+/=?^`{|}~-]+(\.[A-Za-z0-9_!#$%&''*+/=?^`{|}~-]+)*@([A-Za-z0-9_]([A-Za-z0-9_-]*[A-Za-z0-9_])?\.)+[A-Za-z0-9_]([A-Za-z0-9_-]*[A-Za-z0-9_])?$'), false) AS email_format
  FROM person_feed
), flagged AS (
  SELECT *,
    given_missing OR family_missing OR sex_missing OR dob_missing AS breaks_mandatory,
    dob_format OR postcode_format OR email_format AS breaks_format,
    given_missing OR family_missing OR sex_missing OR dob_missing OR dob_format OR postcode_format OR email_format AS rejected
  FROM rules
)
"""

RULE_FAILURES_SQL = FLAGGED_FEED_SQL + r"""
SELECT batch_id, source_file, record_no,
  list_filter([
    CASE WHEN given_missing THEN 'given_missing' END,
    CASE WHEN family_missing THEN 'family_missing' END,
    CASE WHEN sex_missing THEN 'sex_missing' END,
    CASE WHEN dob_missing THEN 'dob_missing' END,
    CASE WHEN dob_format THEN 'dob_format' END,
    CASE WHEN postcode_format THEN 'postcode_format' END,
    CASE WHEN email_format THEN 'email_format' END], lambda x: x IS NOT NULL) AS failed_rules
FROM flagged WHERE rejected
"""

RULE_FAILURE_COUNTS_SQL = r"""
SELECT batch_id, rule, count(*) AS failing_rows
FROM (SELECT batch_id, unnest(failed_rules) AS rule FROM (""" + RULE_FAILURES_SQL + r"""))
GROUP BY batch_id, rule
"""

FEED_REJECTS_SQL = FLAGGED_FEED_SQL + r"""
SELECT batch_id, email, givenName, familyName, sex, dateOfBirth, address FROM flagged WHERE rejected
"""

VALID_FEED_ROWS_SQL = FLAGGED_FEED_SQL + r"""
SELECT DISTINCT batch_id, email, givenName, familyName, sex, dateOfBirth, address FROM flagged WHERE NOT rejected
"""

QUALITY_METRICS_SQL = FLAGGED_FEED_SQL + r"""
, valid AS (SELECT batch_id, count(*) AS v, count(DISTINCT (email, givenName, familyName, sex, dateOfBirth, address)) AS d
            FROM (SELECT batch_id, email, givenName, familyName, sex, dateOfBirth, address FROM flagged WHERE NOT rejected) GROUP BY batch_id)
SELECT f.batch_id,
  count(*) AS input_rows,
  count(*) FILTER (WHERE breaks_mandatory) AS mandatory_failures,
  count(*) FILTER (WHERE breaks_format) AS format_failures,
  count(*) FILTER (WHERE rejected) AS rejected_rows,
  coalesce(any_value(v.v) - any_value(v.d), 0) AS duplicates_removed,
  coalesce(any_value(v.d), 0) AS clean_rows
FROM flagged f LEFT JOIN valid v ON f.batch_id = v.batch_id
GROUP BY f.batch_id
"""

REJECT_RATE_BY_FILE_SQL = FLAGGED_FEED_SQL + r"""
SELECT source_file, batch_id, count(*) AS rows, count(*) FILTER (WHERE rejected) AS rejected_rows,
  (count(*) FILTER (WHERE rejected))::DOUBLE / count(*) AS reject_rate
FROM flagged GROUP BY source_file, batch_id
"""

NEAR_DUPLICATE_PEOPLE_SQL = r"""
SELECT batch_id, givenName, familyName, dateOfBirth, replace(address.postcode, ' ', '') AS postcode, count(*) AS variants
FROM (""" + VALID_FEED_ROWS_SQL + r""")
GROUP BY batch_id, email, givenName, familyName, sex, dateOfBirth, address.street, replace(address.postcode, ' ', '')
HAVING count(*) >= 2
"""

VALID_PEOPLE_WITHOUT_POSTCODE_SQL = r"""
SELECT batch_id, count(*) AS valid_rows,
  count(*) FILTER (WHERE address.postcode IS NULL) AS no_postcode,
  count(*) FILTER (WHERE address.postcode = '') AS empty_postcode
FROM (""" + VALID_FEED_ROWS_SQL + r""") GROUP BY batch_id
"""


def rows_breaking(feed: DataFrame, names: list[str]) -> DataFrame:
    """Feed rows breaking any of the named rules, with those of the named rules they break; no other rule is evaluated."""
    picked = [rule for rule in rules.FEED_RULES if rule.name in names]
    rules.require_columns(feed.schema, picked)
    broken = feed.select("batch_id", "source_file", "record_no", rules.failed_rules(picked).alias(FAILED))
    return broken.where(F.size(FAILED) > 0)


def rule_change_impact(feed: DataFrame, current: list[rules.Rule], proposed: list[rules.Rule]) -> DataFrame:
    """Rows per batch that pass the current rules and that each proposed rule would reject.

    ``only_this_rule`` counts those that no other proposed rule rejects. A rule on a
    column that the feed lacks raises ``UnknownColumn``.
    """
    rules.require_columns(feed.schema, current + proposed)
    accepted = feed.where(~rules.any_of([rule.broken() for rule in current]))
    broken = accepted.select("batch_id", rules.failed_rules(proposed).alias(FAILED))
    return (
        broken.select("batch_id", F.explode(FAILED).alias("rule"), (F.size(FAILED) == 1).alias("alone"))
        .groupBy("batch_id", "rule")
        .agg(F.count("*").alias("newly_rejected"), F.count(F.when(F.col("alone"), 1)).alias("only_this_rule"))
    )


RULE_CHANGE_IMPACT_SQL = FLAGGED_FEED_SQL + r"""
, judged AS (
  SELECT batch_id, list_filter([
    CASE WHEN address.postcode IS NULL THEN 'postcode_missing' END,
    CASE WHEN NOT regexp_full_match(dateOfBirth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(dateOfBirth, '%Y-%m-%d') IS NULL
      THEN 'dob_strict' END,
    CASE WHEN NOT regexp_full_match(address.postcode, '[A-Z]{1,2}[0-9]{1,2}[A-Z]?[ \t\n\x0B\f\r]?[0-9][A-Z]{2}') THEN 'postcode_strict' END
  ], lambda x: x IS NOT NULL) AS broken
  FROM flagged WHERE NOT rejected
)
SELECT batch_id, rule, count(*) AS newly_rejected, count(*) FILTER (WHERE len(broken) = 1) AS only_this_rule
FROM (SELECT batch_id, broken, unnest(broken) AS rule FROM judged) GROUP BY batch_id, rule
"""


def distinct_raw_rows(feed: DataFrame) -> DataFrame:
    """Exact duplicates removed over batch and all raw fields, the address struct included."""
    return feed.select("batch_id", *RAW_FIELDS).dropDuplicates()
