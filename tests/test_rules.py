"""Quality rules on hand-built values, including odd ones."""

import pytest
from pyspark.sql import functions as F

from recordflow.functions import rules
from recordflow.functions.text import country_name, strict_date, strict_int, strip_spaces
from recordflow.operators import quality

# Made-up values for the test, each an edge of one format rule.
CASES = {
    "dob_format": (
        "dateOfBirth",
        ["1990-01-15", "1990-02-30", "x1990-01-15", "1990-01-15T10:00", None],
        ["0990-01-15", "1990-13-01", "1990-01-32", "1990-1-5", "", "15/01/1990"],
    ),
    "postcode_format": (
        "postcode",
        ["AB1 2CD", "AB12CD", "W1A 0AX", "xAB1 2CD", "AB1\t2CD", None],
        ["ab1 2cd", "AB1", "12345", "AB1  2CD", ""],
    ),
    "email_format": (
        "email",
        ["a@b.c", "o'neil+tag@mail.example.org", "a@x_y.org", "A.B@EXAMPLE.ORG", None],
        ["a@b", "a..b@example.org", "a@-x.org", "é@example.org", "", "a@b.c\n", " a@b.c", "a@b.c "],
    ),
}


def breaks(spark, rule, column, values):
    rows = [(v,) for v in values]
    df = spark.createDataFrame(rows, f"{column} string")
    if column == "postcode":
        df = df.select(F.struct(F.lit(None).cast("string").alias("street"), F.col("postcode")).alias("address"))
    df = df.select("*", *[F.lit("x").alias(c) for c in ["givenName", "familyName", "sex"] if c not in df.columns])
    for c in ["email", "dateOfBirth"]:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    if "address" not in df.columns:
        df = df.withColumn("address", F.lit(None).cast("struct<street:string,postcode:string>"))
    return [r[0] for r in df.select(rules.rule_columns()[rule]).collect()]


@pytest.mark.parametrize("rule", sorted(CASES))
def test_formats(spark, rule):
    column, good, bad = CASES[rule]
    assert breaks(spark, rule, column, good) == [False] * len(good)
    assert breaks(spark, rule, column, bad) == [True] * len(bad)


def test_mandatory_rules_and_order(spark):
    df = spark.createDataFrame(
        [(None, None, "F", "1990-13-01", None, ("s", "ab1 2cd")), ("", "B", "", "", "", None)],
        "givenName string, familyName string, sex string, dateOfBirth string, email string, address struct<street:string,postcode:string>",
    )
    got = [r[0] for r in df.select(rules.failed_rules()).collect()]
    assert got[0] == ["given_missing", "family_missing", "dob_format", "postcode_format"]
    assert got[1] == ["dob_format", "email_format"]


def test_column_functions(spark):
    df = spark.createDataFrame(
        [(" AB1  2CD\t", "1990-02-30", " 12 ", "E92000001"), ("AB1 2CD", "1990-02-28", "199606.0", "e92000001"),
         (None, "1990-02-28 ", "+7", None)],
        "pc string, d string, t string, c string",
    )
    rows = df.select(strip_spaces(F.col("pc")), strict_date(F.col("d")), strict_int(F.col("t")), country_name(F.col("c"))).collect()
    assert rows[0][0] == "AB12CD\t" and rows[0][1] is None and rows[0][2] == 12 and rows[0][3] == "England"
    assert str(rows[1][1]) == "1990-02-28" and rows[1][2] is None and rows[1][3] is None
    assert rows[2][0] is None and rows[2][1] is None and rows[2][2] == 7


def test_rules_on_unknown_columns_are_refused(spark):
    feed = spark.createDataFrame([], "batch_id string, givenName string, address struct<street:string>")
    for column in ("surname", "address.postcode", "givenName.first"):
        with pytest.raises(rules.UnknownColumn):
            quality.rule_change_impact(feed, [rules.Rule("given", "givenName", "present")], [rules.Rule("new", column, "present")])


def test_a_single_check_evaluates_its_own_rule_only(spark):
    """The feed has no other column, so any further rule would fail."""
    feed = spark.createDataFrame([("b", "f", 1, "x@y"), ("b", "f", 2, "x@y.org")], "batch_id string, source_file string, record_no int, email string")
    assert [tuple(r) for r in quality.rows_breaking(feed, ["email_format"]).collect()] == [("b", "f", 1, ["email_format"])]
