"""Erasure of people and new pseudonym keys, on hand rows and against plain Python over the landed tables."""

import datetime
import hashlib
import hmac
import os

from conftest import data_dir
from pyspark.sql import functions as F

from recordflow import jobs
from recordflow.functions.text import strict_date
from recordflow.operators import privacy
from recordflow.operators.transform import pseudonymize
from recordflow.plans import loads
from recordflow.plans.warehouse import Warehouse
from recordflow.schemas import RAW_PERSON_SCHEMA, USER_COLUMNS, USERS_SCHEMA
from recordflow.sources.tables import LandedTables

D = datetime.date(1990, 1, 15)
REQUESTS = "givenName string, familyName string, dateOfBirth string"


def clear_users(spark, rows):
    return spark.createDataFrame(rows, USERS_SCHEMA)


def python_name(key, value):
    digits = hmac.new(key.encode(), f"name:{value}".encode(), hashlib.sha256).hexdigest()[:16]
    return digits.translate(str.maketrans("0123456789abcdef", "abcdefghijklmnop")).capitalize()


def quarantined(spark, folder):
    return {r.givenName for r in spark.read.schema(RAW_PERSON_SCHEMA).json(folder).collect()}


def seeded(spark, scratch, users):
    users.write.parquet(f"{scratch}/seed")
    return Warehouse(spark, f"{scratch}/wh", database=f"t_{os.path.basename(scratch).replace('-', '_')}").create_tables(f"{scratch}/seed")


def test_erase_people_from_table_and_quarantine(spark, scratch):
    # Made-up people for the test.
    stored = [
        ("1", "Ada", "Quill", "F", "a@x.org", D, None, "AB12CD"),
        ("2", "Ada", "Quill", "F", None, D, "1 High Street", None),
        ("3", "ada", "Quill", "F", None, D, None, None),
        ("4", "Ben", "Stone", "M", None, None, None, None),
        ("5", "Cy", "Reed", None, None, D, None, None),
    ]
    wh = seeded(spark, scratch, pseudonymize(clear_users(spark, stored), "k"))
    rejects = [
        ("b1", "bad", "Ada", "Quill", "F", "15/01/1990", None),
        ("b1", "bad", "Dee", "Marsh", "F", "1990-01-15", ("2 Low Road", "x")),
        ("b2", None, "Ada", "Quill", None, "1990-01-15", None),
        ("b3", None, "Ada", "Quill", None, "1991-01-15", None),
    ]
    raw = spark.createDataFrame(rejects, "batch_id string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_PERSON_SCHEMA))
    loads.write_quarantine(wh, raw, ["b1", "b2", "b3"])
    asked = [("Ada", "Quill", "1990-01-15")] * 2 + [("Ben", "Stone", "1990-02-30"), ("Ben", "Stone", None), (None, "Reed", "1990-01-15")]
    requests = spark.createDataFrame(asked, REQUESTS)

    before = {r.id: r for r in wh.users().collect()}
    done = loads.erase_people(wh, requests, "k")
    after = {r.id: r for r in wh.users().collect()}
    assert after == {i: before[i] for i in ("3", "4", "5")}
    assert {tuple(r) for r in done.requests.collect()} == {(*a, 2 if a[0] == "Ada" else 0) for a in asked}
    root = wh.quarantine_root()
    assert quarantined(spark, f"{root}/Fail_Record_b1") == {"Dee"}
    assert quarantined(spark, f"{root}/Fail_Record_b2") == set()
    assert quarantined(spark, f"{root}/Fail_Record_b3") == {"Ada"}
    assert done.superseded == []

    again = loads.erase_people(wh, requests, "k")
    assert {r.erased_rows for r in again.requests.collect()} == {0}
    assert {r.id for r in wh.users().collect()} == {"3", "4", "5"}


def test_quarantine_of_earlier_runs_is_set_aside(spark, scratch):
    wh = seeded(spark, scratch, clear_users(spark, []))
    raw = spark.createDataFrame([("b1", "Ada", "Quill", "1990-01-15")], "batch_id string, " + REQUESTS)
    whole = raw.withColumns({f.name: F.lit(None).cast(f.dataType) for f in RAW_PERSON_SCHEMA if f.name not in raw.columns})
    loads.write_quarantine(wh, whole, ["b1"])
    later = Warehouse(spark, wh.root, database=wh.database).create_tables()
    done = loads.erase_people(later, raw, "k")
    assert quarantined(spark, f"{wh.quarantine_root()}/Fail_Record_b1") == set()
    assert [quarantined(spark, folder) for folder in done.superseded] == [{"Ada"}]


def test_erasure_over_landed_tables_equals_python(spark):
    t = LandedTables(spark, data_dir("sf0.01"))
    clear = t.person_feed.select("givenName", "familyName", "dateOfBirth").distinct()
    people = privacy.requested_people(clear, "fixture-key")
    left = {r.id for r in privacy.without_people(t.person_store, people).select("id").collect()}
    # Dates are inverted through the clear dates; names are hashed by Python's own hmac.
    days = clear.select(strict_date(F.col("dateOfBirth")).alias("day")).where("day is not null").distinct().withColumn("dob", F.col("day"))
    dob = {r.day: r.dob for r in privacy.pseudonymize_dates(days, "dob", "fixture-key").collect()}
    names = {}
    wanted = set()
    for r in clear.withColumn("day", strict_date(F.col("dateOfBirth"))).collect():
        if None not in (r.givenName, r.familyName, r.day):
            for n in (r.givenName, r.familyName):
                names.setdefault(n, python_name("fixture-key", n))
            wanted.add((names[r.givenName], names[r.familyName], dob[r.day]))
    stored = t.person_store.collect()
    assert left == {r.id for r in stored if (r.first_name, r.last_name, r.dob) not in wanted}
    assert 0 < len(left) < len(stored)


def test_rekeyed_rows_equal_rows_made_under_the_new_key(spark, scratch):
    # Made-up people for the test.
    rows = [
        ("1", "Ada", "Quill", "F", "a@x.org", D, "1 High Street", "AB12CD"),
        ("2", "Quill", "Unknown", "F", "nobody@x.org", datetime.date(2079, 6, 6), "9 Lost Lane", None),
        ("3", None, "Ada", None, None, None, None, None),
    ]
    feed = spark.createDataFrame(
        [("Ada", "Quill", "a@x.org", ("1 High Street", "x")), ("Ada", None, None, None)],
        "givenName string, familyName string, email string, address struct<street: string, postcode: string>",
    )
    wh = seeded(spark, scratch, pseudonymize(clear_users(spark, rows), "old"))
    converted = {r.id: r for r in loads.rekey_users(wh, feed, "old", "new").collect()}
    fresh = {r.id: r.asDict() for r in pseudonymize(clear_users(spark, rows), "new").collect()}
    fresh["2"] |= {"last_name": None, "email": None, "address_street": None}
    assert {i: {c: r[c] for c in USER_COLUMNS} for i, r in converted.items()} == fresh
    assert {i: r.lost for i, r in converted.items()} == {"1": [], "2": ["last_name", "email", "address_street"], "3": []}
    assert {r.id: r.asDict() for r in wh.users().collect()} == fresh


def test_dates_outside_the_permutation_are_lost(spark):
    outside = clear_users(spark, [("1", None, None, None, None, datetime.date(1899, 12, 31), None, None)])
    feed = LandedTables(spark, data_dir("odd")).person_feed
    row = privacy.rekey(outside, feed, "old", "new").first()
    assert (row.dob, row.lost) == (None, ["dob"])


def test_a_load_after_a_new_key_matches_the_converted_rows(spark, scratch):
    t = LandedTables(spark, data_dir("sf0.001"))
    batch = jobs.first_batch(t.person_feed)
    inserted = []
    for name, key in (("kept", "fixture-key"), ("moved", "next-key")):
        wh = Warehouse(spark, f"{scratch}/{name}", database=f"t_{os.path.basename(scratch).replace('-', '_')}_{name}")
        wh.create_tables(t.path("person_store"))
        if name == "moved":
            loads.rekey_users(wh, t.person_feed, "fixture-key", "next-key")
        loads.load_batch(wh, t.person_feed, batch, key)
        inserted.append(wh.users().count())
    assert inserted[0] == inserted[1]
