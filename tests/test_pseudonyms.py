"""Keyed pseudonyms: known vectors and agreement with Python's hmac module."""

import datetime
import hashlib
import hmac

from pyspark.sql import functions as F

from recordflow.functions import pseudonyms as P
from recordflow.operators.transform import pseudonymize_people

KEY = "fixture-key"


def py_h(kind, value):
    return hmac.new(KEY.encode(), f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()


def py_name(value):
    word = py_h("name", value)[:16].translate(str.maketrans("0123456789abcdef", "abcdefghijklmnop"))
    return word[0].upper() + word[1:]


def test_vectors(spark):
    df = spark.createDataFrame([("Ada", "ada@example.org", "1 High Street")], "n string, e string, s string")
    row = df.select(
        P.hmac_hex(KEY, "name", F.col("n")).alias("h"),
        P.pseudonym_name(KEY, F.col("n")).alias("name"),
        P.pseudonym_email(KEY, F.col("e")).alias("email"),
        P.pseudonym_street(KEY, F.col("s")).alias("street"),
    ).first()
    assert row.h == "ef7d608f4c00a0bc84032dc5e298f568eba43ed6ca89202a31eef1f1a778d370"
    assert row.name == "Ophngaipemaakalm"
    assert row.email == "966aa430ef9837b0@d05add51.example"
    assert row.street == "Diajhooinoeldogh Street"


def test_date_vectors_and_nulls(spark):
    df = spark.createDataFrame(
        [(datetime.date(1990, 1, 15),), (datetime.date(2079, 6, 6),), (None,)], "dob date"
    )
    got = [r.dob for r in P.pseudonymize_dates(df, "dob", KEY).collect()]
    assert sorted(got, key=str) == sorted([datetime.date(2021, 5, 13), datetime.date(2007, 4, 24), None], key=str)


def test_each_column_gets_its_own_kind_of_pseudonym(spark):
    # Made-up people for the test.
    rows = [
        ("b1", "ada@example.org", "Ada", "Quill", "F", "1990-01-15", ("1 High Street", "AB1 2CD")),
        ("b1", None, "Quill", "Ada", "M", "1990-02-30", None),
    ]
    schema = (
        "batch_id string, email string, givenName string, familyName string, sex string, "
        "dateOfBirth string, address struct<street: string, postcode: string>"
    )
    people = {r.sex: r.asDict() for r in pseudonymize_people(spark.createDataFrame(rows, schema), KEY).collect()}
    assert people["F"] == {
        "batch_id": "b1",
        "first_name": py_name("Ada"),
        "last_name": py_name("Quill"),
        "sex": "F",
        "email": "966aa430ef9837b0@d05add51.example",
        "dob": datetime.date(2021, 5, 13),
        "address_street": "Diajhooinoeldogh Street",
        "address_postcode": "AB12CD",
    }
    other = people["M"]
    assert (other["first_name"], other["last_name"]) == (py_name("Quill"), py_name("Ada"))
    assert [other[c] for c in ("email", "dob", "address_street", "address_postcode")] == [None] * 4


def test_permutation_is_one_to_one_and_matches_python(spark):
    perm = P.date_permutation(spark, KEY).toPandas().sort_values("offset")
    assert sorted(perm["rank"]) == list(range(P.DATE_DOMAIN))
    expected = {o: r for r, o in enumerate(sorted(range(P.DATE_DOMAIN), key=lambda o: py_h("date", o)))}
    sample = perm.iloc[::997]
    assert all(expected[o] == r for o, r in zip(sample["offset"], sample["rank"]))


def test_non_ascii_and_null_names(spark):
    # Made-up names for the test, including accents and an apostrophe.
    values = ["Quenøra", "O'Neil", "  Ada ", ""]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "n string")
    got = dict(df.select("n", P.pseudonym_name(KEY, F.col("n")).alias("p")).collect())
    assert got[None] is None
    for v in values:
        assert got[v] == py_name(v)


def test_collisions_match_python(spark):
    """Every pseudonym shared by distinct values, recomputed in plain Python."""
    from collections import defaultdict

    from conftest import data_dir

    from recordflow import jobs
    from recordflow.sources.tables import LandedTables

    folder = data_dir("sf0.01")
    feed = LandedTables(spark, folder).person_feed.collect()
    ranks = {o: r for r, o in enumerate(sorted(range(P.DATE_DOMAIN), key=lambda o: py_h("date", o)))}
    origin = datetime.date(1900, 1, 1)

    def py_date(text):
        if text is None or len(text) != 10 or text[4] != "-" or text[7] != "-" or not (text[:4] + text[5:7] + text[8:]).isdigit():
            return None
        year, month, day = int(text[:4]), int(text[5:7]), int(text[8:])
        try:
            d = datetime.date(year, month, day)
        except ValueError:
            return None
        return (origin + datetime.timedelta(days=ranks[(d - origin).days % P.DATE_DOMAIN])).isoformat()

    values = defaultdict(set)
    for r in feed:
        for v in (r.givenName, r.familyName):
            if v is not None:
                values[("name", py_name(v))].add(v)
        if r.email is not None:
            h = py_h("email", r.email)
            values[("email", f"{h[:16]}@{h[16:24]}.example")].add(r.email)
        street = r.address.street if r.address is not None else None
        if street is not None:
            values[("street", py_name_kind("street", street) + " Street")].add(street)
        # Python dates have no year 0; Spark reads 0000 as 1 BC. None of this
        # folder's collisions involve such a date.
        if r.dateOfBirth is not None and r.dateOfBirth[:4] != "0000":
            p = py_date(r.dateOfBirth)
            if p is not None:
                values[("date", p)].add(r.dateOfBirth)
    want = {k: len(v) for k, v in values.items() if len(v) >= 2}
    got = {(r.kind, r.pseudonym): r.value_count for r in jobs.pseudonym_collisions(spark, folder).collect()}
    assert got == want


def py_name_kind(kind, value):
    word = py_h(kind, value)[:16].translate(str.maketrans("0123456789abcdef", "abcdefghijklmnop"))
    return word[0].upper() + word[1:]
