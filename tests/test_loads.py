"""Load steps: quarantine output, empty batches, reruns, appends and surname merges."""

import os
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from recordflow import jobs
from recordflow.operators.quality import feed_rejects
from recordflow.plans import loads
from recordflow.plans.warehouse import Warehouse
from recordflow.schemas import RAW_PERSON_SCHEMA, USER_COLUMNS
from recordflow.sources.tables import LandedTables

KEY = "fixture-key"


def warehouse(spark, scratch, name):
    t = LandedTables(spark, data_dir("sf0.001"))
    return t, Warehouse(spark, f"{scratch}/{name}", database=f"t_{name}").create_tables(t.path("person_store"))


def first(feed):
    return feed.agg(F.min("batch_id")).first()[0]


def test_quarantine_written_once_and_refused_again(spark, scratch):
    # An empty users table: a single batch cannot conflict with it.
    t = LandedTables(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, f"{scratch}/quarantine", database="t_quarantine").create_tables()
    feed = t.person_feed
    batch = first(feed.join(feed_rejects(feed).select("batch_id").distinct(), "batch_id"))
    loads.load_batch(wh, feed, batch, KEY)
    path = f"{wh.quarantine_root()}/Fail_Record_{batch}"
    written = spark.read.schema(RAW_PERSON_SCHEMA).json(path)
    want = feed_rejects(feed).where(F.col("batch_id") == batch).drop("batch_id")
    assert written.count() == want.count() > 0
    assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0
    seq = wh.latest_commit()["seq"]
    with pytest.raises(loads.QuarantineExists):
        loads.write_quarantine(wh, feed_rejects(feed), [batch])
    # Loading the batch again is refused before any write, by the merge
    # cardinality check or by the existing quarantine output.
    with pytest.raises((loads.QuarantineExists, loads.MergeConflict)):
        loads.load_batch(wh, feed, batch, KEY)
    assert wh.latest_commit()["seq"] == seq


def test_empty_batch_writes_nothing(spark, scratch):
    t, wh = warehouse(spark, scratch, "empty")
    report = loads.load_batch(wh, t.person_feed, "no-such-batch", KEY)
    assert report.committed == []
    assert wh.latest_commit() is None
    assert not os.path.exists(wh.quarantine_root().replace("file:", ""))
    assert wh.users().count() == t.person_store.count()


def test_rerun_inserts_incomplete_keys_twice(spark, scratch):
    t, wh = warehouse(spark, scratch, "rerun")
    feed = t.person_feed
    batch = first(feed)
    once = loads.load_batch(wh, feed, batch, KEY, stamp=loads.run_stamp())
    after_once = wh.users().count()
    source = loads.transformed_batch(feed, batch, KEY)
    incomplete = source.where("first_name IS NULL OR last_name IS NULL OR dob IS NULL").count()
    try:
        loads.load_batch(wh, feed, batch, KEY, stamp=loads.run_stamp())
        assert wh.users().count() == after_once + incomplete
    except loads.MergeConflict:
        assert wh.users().count() == after_once
    assert once.committed == [batch]


def test_append_and_surname_merge(spark, scratch):
    folder = data_dir("sf0.001")
    t = LandedTables(spark, folder)
    source = loads.transformed_batch(t.person_feed, first(t.person_feed), KEY)
    appended = jobs.append_users_batch(spark, folder)
    assert appended.count() == t.person_store.count() + source.count()
    assert appended.select("id").distinct().count() == appended.count()
    merged = jobs.merge_by_surname(spark, folder)
    stored_names = t.person_store.select("last_name").distinct()
    new_names = source.join(stored_names, "last_name", "left_anti").count()
    assert merged.count() == t.person_store.count() + new_names


def test_append_writes_only_the_new_rows(spark, scratch):
    t, wh = warehouse(spark, scratch, "append")
    source = loads.transformed_batch(t.person_feed, first(t.person_feed), KEY)
    seed_files = set(t.person_store.inputFiles())
    files = lambda: {f for f in wh.users().inputFiles() if "/load_log/" not in f}
    loads.append_batch(wh, source)
    before, rows = files(), wh.users().count()
    loads.append_batch(wh, source)
    after = files()
    assert before < after and seed_files == set(t.person_store.inputFiles()) and seed_files <= before
    assert spark.read.parquet(*(after - before)).count() == source.count() > 0
    assert wh.users().count() == rows + source.count()
    reopened = Warehouse(spark, wh.root, database="t_append_reopened").create_tables()
    assert reopened.users().count() == rows + source.count()


def test_merge_preview_actions(spark):
    preview = jobs.merge_preview(spark, data_dir("sf0.001"))
    rows = preview.collect()
    assert {r.action for r in rows} <= {"insert", "update", "conflict"}
    assert all((r.action == "insert") == (r.matched_rows == 0) for r in rows)


def test_a_load_writes_only_inserted_and_changed_rows(spark, scratch):
    t, wh = warehouse(spark, scratch, "changes")
    batches = sorted(r[0] for r in t.person_feed.select("batch_id").distinct().collect())[:3]
    snapshot = set(spark.table(wh.snapshot_table).inputFiles())
    for batch in batches:
        before, written = {r["id"]: r for r in wh.users().collect()}, spark.table(wh.changes_table).count()
        loads.load_batch(wh, t.person_feed, batch, KEY)
        after = {r["id"]: r for r in wh.users().collect()}
        changed = [i for i, r in after.items() if before.get(i) != r]
        source = loads.transformed_batch(t.person_feed, batch, KEY).count()
        assert spark.table(wh.changes_table).count() - written == len(changed) > 0
        assert len(changed) < 2 * source and source < len(after) / 4
    assert snapshot == set(spark.table(wh.snapshot_table).inputFiles())


def test_history_compaction_and_unlogged_changes(spark, scratch):
    t, wh = warehouse(spark, scratch, "history")
    batches = sorted(r[0] for r in t.person_feed.select("batch_id").distinct().collect())[:9]
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    stood = {}
    for step in (batches[:4], batches[4:5], batches[5:]):
        loads.backfill(wh, t.person_feed.where(F.col("batch_id").isin(step)), KEY)
        stood[step[-1]] = rows(wh.users())
        if step == batches[4:5]:
            wh.compact()
            assert rows(wh.users()) == stood[step[-1]]
        # A load that stops before its log entry leaves rows that nobody may see.
        lost = wh.users().limit(5).select(*USER_COLUMNS, F.lit(step[-1]), F.lit("stopped"))
        lost.write.insertInto(wh.changes_table)
    reopened = Warehouse(spark, wh.root, database="t_history_reopened").create_tables(t.path("person_store"))
    assert rows(reopened.users()) == stood[batches[-1]]
    for batch, want in stood.items():
        assert rows(reopened.users_as_of(batch)) == want
    versions = {}
    for r in reopened.history().collect():
        versions.setdefault(r["id"], []).append(r)
    values = lambda r: tuple(r)[1:8]
    for found in versions.values():
        found.sort(key=lambda r: r["valid_from"] or "")
        assert [r["valid_to"] for r in found] == [*[r["valid_from"] for r in found[1:]], None]
        assert all(values(a) != values(b) for a, b in zip(found, found[1:], strict=False))


def test_moves_are_the_postcode_changes_of_the_history(spark):
    folder = data_dir("sf0.001")
    versions = {}
    for r in jobs.users_history(spark, folder).collect():
        versions.setdefault(r["id"], {})[r["valid_from"] or ""] = r["address_postcode"]
    lacodes = {}
    for r in jobs.load_postcodes(spark, folder).collect():
        if r["postcode"] and r["lacode"]:
            lacodes.setdefault(r["postcode"], set()).add(r["lacode"])
    authority = {p: min(found) for p, found in lacodes.items() if len(found) == 1}
    want = Counter()
    for held in versions.values():
        postcodes = [held[batch] for batch in sorted(held)]
        want.update((authority.get(a), authority.get(b)) for a, b in zip(postcodes, postcodes[1:], strict=False) if a != b)
    got = {(r["from_lacode"], r["to_lacode"]): r["moves"] for r in jobs.authority_moves(spark, folder).collect()}
    assert got == want and len(got) > 1


def test_recovered_and_still_rejected_rows_are_all_rejects(spark, scratch):
    t, wh = warehouse(spark, scratch, "recover")
    rejects = feed_rejects(t.person_feed)
    recovered = loads.recover_rejects(wh, rejects)
    still = spark.read.schema(RAW_PERSON_SCHEMA).json(f"{wh.quarantine_root()}/Fail_Record_*")
    assert recovered.count() + still.count() == rejects.count() and recovered.count() > 0
    assert still.exceptAll(rejects.drop("batch_id")).count() == 0
