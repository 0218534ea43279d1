"""Upsert semantics: hand cases, and the one-pass backfill against a sequential brute force."""

import datetime
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from recordflow.functions.pseudonyms import session_secret
from recordflow.operators.merge import MergeConflict, plan_upsert
from recordflow.operators.quality import flag_rules, valid_rows
from recordflow.operators.transform import pseudonymize_people
from recordflow.plans import loads
from recordflow.plans.warehouse import Warehouse
from recordflow.schemas import MATCH_KEY, UPDATE_COLUMNS, USER_COLUMNS, USERS_SCHEMA
from recordflow.sources.tables import LandedTables

D = datetime.date(1990, 1, 15)
SOURCE_DDL = "batch_id string, first_name string, last_name string, sex string, email string, dob date, address_street string, address_postcode string"


def users(spark, rows):
    return spark.createDataFrame(rows, USERS_SCHEMA)


def source(spark, rows):
    return spark.createDataFrame(rows, SOURCE_DDL)


def apply(spark, target_rows, source_rows):
    plan = plan_upsert(users(spark, target_rows), source(spark, source_rows))
    try:
        return plan.failed_batch, sorted((tuple(r) for r in plan.rows.collect()), key=str)
    finally:
        plan.release()


def test_update_keeps_id_and_takes_nulls(spark):
    failed, rows = apply(
        spark,
        [("id-1", "A", "B", "F", "old@x", D, "s", "P1")],
        [("b1", "A", "B", "M", None, D, None, "P2")],
    )
    assert failed is None
    assert rows == [("id-1", "A", "B", "M", None, D, None, "P2")]


def test_insert_unmatched_and_keep_unmatched_target(spark):
    failed, rows = apply(
        spark,
        [("id-1", "A", "B", "F", "a@x", D, None, "P1")],
        [("b1", "C", "D", "F", "c@x", D, None, "P3")],
    )
    assert failed is None
    assert len(rows) == 2
    inserted = [r for r in rows if r[0] != "id-1"][0]
    assert inserted[1:] == ("C", "D", "F", "c@x", D, None, "P3")


def test_null_key_inserted_each_load(spark):
    failed, rows = apply(
        spark,
        [("id-1", "A", "B", "F", "a@x", None, None, "P1")],
        [("b1", "A", "B", "F", "a@x", None, None, "P1"), ("b2", "A", "B", "F", "a@x", None, None, "P1")],
    )
    assert failed is None and len(rows) == 3


def test_repeated_new_key_inserted_then_conflicts(spark):
    two = [("b1", "A", "B", "F", "1@x", D, None, "P"), ("b1", "A", "B", "M", "2@x", D, None, "P")]
    failed, rows = apply(spark, [], two)
    assert failed is None and len(rows) == 2
    failed, rows = apply(spark, [], two + [("b2", "A", "B", "F", "3@x", D, None, "P"), ("b2", "A", "B", "F", "4@x", D, None, "Q")])
    assert failed == "b2" and len(rows) == 2


def test_stored_key_matched_twice_fails(spark):
    target = [("id-1", "A", "B", "F", "a@x", D, None, "P1")]
    src = [("b1", "A", "B", "F", "1@x", D, None, "P"), ("b1", "A", "B", "M", "2@x", D, None, "P")]
    failed, rows = apply(spark, target, src)
    assert failed == "b1"
    assert rows == [("id-1", "A", "B", "F", "a@x", D, None, "P1")]


def test_later_batch_updates_rows_inserted_earlier(spark):
    src = [
        ("b1", "A", "B", "F", "1@x", D, None, "P"),
        ("b1", "A", "B", "M", "2@x", D, None, "P"),
        ("b2", "A", "B", "F", "3@x", D, "st", "Q"),
    ]
    failed, rows = apply(spark, [], src)
    assert failed is None
    assert [r[1:] for r in rows] == [("A", "B", "F", "3@x", D, "st", "Q")] * 2


def sequential_merge(store, batches):
    """Plain-Python model: apply each batch in order against the table before it."""
    table = [dict(r) for r in store]
    stats = []
    for batch_id, src in batches:
        index = {}
        for i, row in enumerate(table):
            k = tuple(row[c] for c in MATCH_KEY)
            if None not in k:
                index.setdefault(k, []).append(i)
        counts = Counter(tuple(s[c] for c in MATCH_KEY) for s in src)
        if any(n >= 2 and None not in k and k in index for k, n in counts.items()):
            return table, stats, batch_id
        updated = inserted = 0
        for s in src:
            k = tuple(s[c] for c in MATCH_KEY)
            if None not in k and k in index:
                for i in index[k]:
                    table[i].update({c: s[c] for c in UPDATE_COLUMNS})
                    updated += 1
            else:
                table.append({**{c: s[c] for c in USER_COLUMNS if c != "id"}, "id": None})
                inserted += 1
        stats.append((batch_id, updated, inserted))
    return table, stats, None


def content(rows):
    return Counter(tuple(str(r[c]) for c in USER_COLUMNS if c != "id") for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_equals_sequential_loads(spark, scratch, folder):
    t = LandedTables(spark, data_dir(folder))
    secret = session_secret(spark)
    src = pseudonymize_people(valid_rows(flag_rules(t.person_feed)), secret).collect()
    by_batch = {}
    for r in src:
        by_batch.setdefault(r["batch_id"], []).append(r.asDict())
    store = [r.asDict() for r in t.person_store.collect()]
    want_rows, want_stats, want_failed = sequential_merge(store, sorted(by_batch.items()))

    wh = Warehouse(spark, f"{scratch}/one_pass", database=f"t_{folder.replace('.', '_')}_a").create_tables(t.path("person_store"))
    report = loads.backfill(wh, t.person_feed, secret)
    got = [r.asDict() for r in wh.users().collect()]
    assert report.failed_batch == want_failed
    assert content(got) == content(want_rows)
    stored_ids = {r["id"] for r in store}
    assert stored_ids <= {r["id"] for r in got}
    assert len({r["id"] for r in got}) == len(got)
    logged = {r["batch_id"]: (r["updated_rows"], r["inserted_rows"]) for r in loads.backfill_stats(wh).collect()}
    assert logged == {b: (u, i) for b, u, i in want_stats}


def test_backfill_in_steps_resumes_to_same_rows(spark, scratch):
    t = LandedTables(spark, data_dir("sf0.001"))
    secret = session_secret(spark)
    one = Warehouse(spark, f"{scratch}/one", database="t_resume_one").create_tables(t.path("person_store"))
    loads.backfill(one, t.person_feed, secret)
    # A run that stops after 20 batches, then a new run on the same warehouse.
    steps = Warehouse(spark, f"{scratch}/steps", database="t_resume_steps").create_tables(t.path("person_store"))
    first_batches = sorted(r[0] for r in t.person_feed.select("batch_id").distinct().collect())[:20]
    loads.backfill(steps, t.person_feed.where(F.col("batch_id").isin(first_batches)), secret, batches_per_commit=7)
    reopened = Warehouse(spark, f"{scratch}/steps", database="t_resume_steps").create_tables(t.path("person_store"))
    report = loads.backfill(reopened, t.person_feed, secret, batches_per_commit=25)
    assert not set(report.committed) & set(first_batches)
    assert content(r.asDict() for r in one.users().collect()) == content(r.asDict() for r in reopened.users().collect())
    assert reopened.log().where("batch_id IS NOT NULL").count() == t.person_feed.select("batch_id").distinct().count()


def test_single_batch_conflict_writes_nothing(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/w", database="t_conflict").create_tables()
    existing = users(spark, [("id-1", "A", "B", "F", "a@x", D, None, "P1")])
    wh.commit_users(existing, None)
    before = wh.latest_commit()["seq"]
    # Two made-up feed rows of one person with different emails.
    feed = spark.createDataFrame(
        [("b1", "x1@example.org", "Ann", "Lee", "F", "1990-01-15", ("1 Road", "AB1 2CD")),
         ("b1", "x2@example.org", "Ann", "Lee", "F", "1990-01-15", ("1 Road", "AB1 2CD"))],
        "batch_id string, email string, givenName string, familyName string, sex string, dateOfBirth string, address struct<street:string,postcode:string>",
    )
    src = pseudonymize_people(valid_rows(flag_rules(feed)), "fixture-key").first()
    wh.commit_users(users(spark, [("id-2", src["first_name"], src["last_name"], "F", "e", src["dob"], None, "P")]), None)
    with pytest.raises(MergeConflict):
        loads.load_batch(wh, feed, "b1", "fixture-key")
    assert wh.latest_commit()["seq"] == before + 1
    assert wh.users().count() == 1
