"""Reports that join people to the postcode table.

People are joined to postcode rows on exact equality of the space-free
postcode; NULL matches nothing, a postcode listed n times counts a person n
times, and terminated postcodes count. Where only counts are wanted, people
are first counted per postcode: the map-side partial aggregate folds even a
postcode holding a large share of all people into one row per task, so the
join that follows is between two tables no larger than the postcode lookup,
and no task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import is_known_country, strip_spaces
from recordflow.operators.quality import FLAGGED_FEED_SQL
from recordflow.operators.transform import POSTCODE_ROWS_SQL


def people_per_postcode(people: DataFrame, postcode_col: str, counted: str | None = None) -> DataFrame:
    """Count people per postcode value; ``counted`` names a column whose NULLs do not count."""
    counter = F.count(counted) if counted else F.count("*")
    return (
        people.where(F.col(postcode_col).isNotNull())
        .groupBy(F.col(postcode_col).alias("postcode"))
        .agg(counter.alias("people"))
    )


def count_by(per_postcode: DataFrame, postcodes: DataFrame, group: str, out: str) -> DataFrame:
    """Join postcode counts to postcode rows and total them per ``group``."""
    return (
        per_postcode.join(postcodes.select("postcode", group), "postcode")
        .groupBy(group)
        .agg(F.sum("people").cast("bigint").alias(out))
    )


def users_by(users: DataFrame, postcodes: DataFrame, group: str) -> DataFrame:
    """Stored people per ``group`` (lacode or country) through the postcode table."""
    counts = people_per_postcode(users, "address_postcode", counted="id")
    return count_by(counts, postcodes, group, "user_count")


def feed_people_by(valid_people: DataFrame, postcodes: DataFrame, group: str) -> DataFrame:
    """Distinct valid feed people per ``group``, deduplicated over the whole feed."""
    people = valid_people.select("email", "givenName", "familyName", "sex", "dateOfBirth", "address").dropDuplicates()
    keyed = people.select(strip_spaces(F.col("address.postcode")).alias("pc"))
    return count_by(people_per_postcode(keyed, "pc"), postcodes, group, "people_count")


def users_with_postcode(users: DataFrame, postcodes: DataFrame) -> DataFrame:
    """One row per (user, postcode row) pair with equal postcodes.

    A row-level join: Catalyst and adaptive execution pick broadcast or
    sort-merge from the runtime sizes, and adaptive skew handling splits a
    postcode that holds a large share of the users.
    """
    u = users.where(F.col("address_postcode").isNotNull()).select("id", "address_postcode")
    p = postcodes.where(F.col("postcode").isNotNull())
    return u.join(p, u["address_postcode"] == p["postcode"]).select(
        "id", "address_postcode", "lacode", "country", "date_of_termination"
    )


def unmatched_user_postcodes(users: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Stored postcode values, NULL included, that equal no postcode, with their users."""
    counts = users.groupBy("address_postcode").agg(F.count("*").alias("user_count"))
    known = postcodes.where(F.col("postcode").isNotNull()).select("postcode").distinct()
    return counts.join(known, counts["address_postcode"] == known["postcode"], "left_anti")


def terminated_postcode_users(users: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Stored people per country whose matching postcode row is terminated."""
    terminated = postcodes.where(F.col("date_of_termination").isNotNull())
    return count_by(people_per_postcode(users, "address_postcode"), terminated, "country", "user_count")


def postcode_duplicates(postcodes: DataFrame) -> DataFrame:
    """Postcodes listed more than once, with their distinct authorities and countries."""
    return (
        postcodes.where(F.col("postcode").isNotNull())
        .groupBy("postcode")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("lacode").alias("lacodes"),
            F.count_distinct("country").alias("countries"),
        )
        .where(F.col("listings") >= 2)
    )


def unknown_country_codes(lookup: DataFrame) -> DataFrame:
    """Raw country codes, NULL included, that the country mapping does not know."""
    return (
        lookup.where(~is_known_country(F.col("ctry")))
        .groupBy("ctry")
        .agg(F.count("*").alias("lookup_rows"))
    )


def surname_overlap_count(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Pairs of stored and incoming rows with equal non-NULL last_name.

    Each side is counted per surname first, so a surname holding a large share
    of both sides costs one row per task, not the product of its rows.
    """
    s = stored.where(F.col("last_name").isNotNull()).groupBy("last_name").agg(F.count("*").alias("s"))
    i = incoming.where(F.col("last_name").isNotNull()).groupBy("last_name").agg(F.count("*").alias("i"))
    return s.join(i, "last_name").agg(
        F.coalesce(F.sum(F.col("s") * F.col("i")), F.lit(0)).cast("bigint").alias("pair_count")
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, repeats and all-NULL rows included."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# The same results restated in plain SQL (DuckDB dialect) over person_store,
# person_feed and postcode_lookup, to test the operators above against.
_POSTCODES = "WITH p AS (" + POSTCODE_ROWS_SQL + ")\n"

USERS_BY_AUTHORITY_SQL = _POSTCODES + """
SELECT p.lacode, count(u.id) AS user_count
FROM person_store u JOIN p ON u.address_postcode = p.postcode GROUP BY p.lacode
"""

USERS_BY_COUNTRY_SQL = _POSTCODES + """
SELECT p.country, count(u.id) AS user_count
FROM person_store u JOIN p ON u.address_postcode = p.postcode GROUP BY p.country
"""

USERS_WITH_POSTCODE_SQL = _POSTCODES + """
SELECT u.id, u.address_postcode, p.lacode, p.country, p.date_of_termination
FROM person_store u JOIN p ON u.address_postcode = p.postcode
"""

UNMATCHED_USER_POSTCODES_SQL = _POSTCODES + """
SELECT address_postcode, count(*) AS user_count FROM person_store u
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.postcode = u.address_postcode)
GROUP BY address_postcode
"""

TERMINATED_POSTCODE_USERS_SQL = _POSTCODES + """
SELECT p.country, count(*) AS user_count
FROM person_store u JOIN p ON u.address_postcode = p.postcode
WHERE p.date_of_termination IS NOT NULL GROUP BY p.country
"""

POSTCODE_DUPLICATES_SQL = _POSTCODES + """
SELECT postcode, count(*) AS listings, count(DISTINCT lacode) AS lacodes, count(DISTINCT country) AS countries
FROM p WHERE postcode IS NOT NULL GROUP BY postcode HAVING count(*) >= 2
"""

UNKNOWN_COUNTRY_CODES_SQL = """
SELECT ctry, count(*) AS lookup_rows FROM postcode_lookup
WHERE ctry IS NULL OR ctry NOT IN ('E92000001', 'W92000004', 'S92000003', 'N92000002', 'L93000001', 'M83000003')
GROUP BY ctry
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'person_feed' AS table_name, count(*) AS row_count FROM person_feed
UNION ALL SELECT 'person_store', count(*) FROM person_store
UNION ALL SELECT 'postcode_lookup', count(*) FROM postcode_lookup
UNION ALL SELECT 'feed_files', count(*) FROM feed_files
"""


def _feed_people_by_sql(group: str) -> str:
    return (
        FLAGGED_FEED_SQL
        + ", p AS ("
        + POSTCODE_ROWS_SQL
        + f"""), people AS (
  SELECT DISTINCT email, givenName, familyName, sex, dateOfBirth, address FROM flagged WHERE NOT rejected)
SELECT p.{group}, count(*) AS people_count
FROM people JOIN p ON replace(people.address.postcode, ' ', '') = p.postcode GROUP BY p.{group}
"""
    )


FEED_PEOPLE_BY_AUTHORITY_SQL = _feed_people_by_sql("lacode")
FEED_PEOPLE_BY_COUNTRY_SQL = _feed_people_by_sql("country")


def authority_moves(history: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Changes of postcode between successive versions of a person, by local authority before and after.

    A postcode's authority is the one that all its listings with an authority name;
    otherwise, and for a missing or unknown postcode, it is NULL.
    """
    known = (
        postcodes.where("postcode is not null and lacode is not null")
        .groupBy("postcode")
        .agg(F.min("lacode").alias("lacode"), F.max("lacode").alias("other"))
        .where("lacode = other")
    )
    before = history.where("valid_to is not null").select("id", F.col("valid_to").alias("moved_in"), F.col("address_postcode").alias("from_postcode"))
    after = history.select("id", F.col("valid_from").alias("moved_in"), F.col("address_postcode").alias("to_postcode"))
    moves = (
        before.join(after, ["id", "moved_in"])
        .where(~F.col("from_postcode").eqNullSafe(F.col("to_postcode")))
        .groupBy("from_postcode", "to_postcode")
        .agg(F.count("*").alias("moves"))
    )
    for side in ("from", "to"):
        named = known.select(F.col("postcode").alias(f"{side}_postcode"), F.col("lacode").alias(f"{side}_lacode"))
        moves = moves.join(named, f"{side}_postcode", "left")
    return moves.groupBy("from_lacode", "to_lacode").agg(F.sum("moves").alias("moves"))
