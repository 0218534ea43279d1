"""Release of stored users for outside analysis, coarsened until nobody stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SMALLEST_GROUP = 10


def shareable_users(users: DataFrame, k: int = SMALLEST_GROUP) -> DataFrame:
    """Users with their sex and an area, each such pair held by at least ``k`` rows of one level.

    Levels: 1 the whole postcode, 2 and 3 without its last two and three characters,
    4 sex only, 5 neither. Each row is released at the first level where it has ``k``
    companions among the rows still left; rows left after the last are withheld.
    Users are first counted by sex and postcode, so the levels work on those counts.
    """
    postcode = F.col("address_postcode")
    shortened = lambda n: F.when(F.length(postcode) > n, F.substring(postcode, F.lit(1), F.length(postcode) - n))
    anyone = F.lit("")
    levels = [
        (F.col("sex"), shortened(0)),
        (F.col("sex"), shortened(2)),
        (F.col("sex"), shortened(3)),
        (F.col("sex"), anyone),
        (F.lit(None).cast("string"), anyone),
    ]
    groups = users.groupBy("sex", "address_postcode").agg(F.count("*").alias("n")).withColumn("level", F.lit(None).cast("int"))
    for level, (sex, area) in enumerate(levels, 1):
        left = F.col("level").isNull() & area.isNotNull()
        keyed = groups.withColumns({"_sex": sex, "_area": area, "_left": left})
        size = F.sum("n").over(Window.partitionBy("_sex", "_area", "_left"))
        groups = keyed.withColumn("level", F.when(F.col("_left") & (size >= k), level).otherwise(F.col("level")))
    released = groups.where("level is not null").select(
        F.col("sex").alias("_sex"), F.col("address_postcode").alias("_postcode"), "level"
    )
    same_group = F.col("sex").eqNullSafe(F.col("_sex")) & postcode.eqNullSafe(F.col("_postcode"))
    area = F.when(F.col("level") == 1, postcode).when(F.col("level") == 2, shortened(2)).when(F.col("level") == 3, shortened(3))
    return users.join(released, same_group).select(
        "id", F.when(F.col("level") < 5, F.col("sex")).alias("sex"), area.alias("area"), "level"
    )


# The same result restated in plain SQL (DuckDB dialect), to test against.
SHAREABLE_USERS_SQL = r"""
WITH l1 AS (SELECT id, sex, address_postcode AS p, count(*) OVER (PARTITION BY sex, address_postcode) AS n FROM person_store),
r1 AS (SELECT id, sex, p AS area, 1 AS level FROM l1 WHERE n >= 10 AND length(p) > 0),
l2 AS (SELECT id, sex, p, CASE WHEN length(p) > 2 THEN left(p, length(p) - 2) END AS a FROM l1 WHERE id NOT IN (SELECT id FROM r1)),
c2 AS (SELECT *, count(*) OVER (PARTITION BY sex, a) AS n FROM l2),
r2 AS (SELECT id, sex, a AS area, 2 AS level FROM c2 WHERE n >= 10 AND a IS NOT NULL),
l3 AS (SELECT id, sex, CASE WHEN length(p) > 3 THEN left(p, length(p) - 3) END AS a FROM l2 WHERE id NOT IN (SELECT id FROM r2)),
c3 AS (SELECT *, count(*) OVER (PARTITION BY sex, a) AS n FROM l3),
r3 AS (SELECT id, sex, a AS area, 3 AS level FROM c3 WHERE n >= 10 AND a IS NOT NULL),
c4 AS (SELECT id, sex, count(*) OVER (PARTITION BY sex) AS n FROM l3 WHERE id NOT IN (SELECT id FROM r3)),
r4 AS (SELECT id, sex, NULL AS area, 4 AS level FROM c4 WHERE n >= 10),
c5 AS (SELECT id, count(*) OVER () AS n FROM c4 WHERE n < 10),
r5 AS (SELECT id, NULL AS sex, NULL AS area, 5 AS level FROM c5 WHERE n >= 10)
SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3 UNION ALL SELECT * FROM r4 UNION ALL SELECT * FROM r5
"""
