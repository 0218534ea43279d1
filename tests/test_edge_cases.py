"""Cases that once lost data or gave wrong results; all values are made up for the tests."""

from pyspark.sql import functions as F

from recordflow.functions.rules import EMAIL_PATTERN
from recordflow.operators.store_checks import store_integrity_check
from recordflow.plans import loads
from recordflow.plans.warehouse import Warehouse
from recordflow.schemas import USERS_SCHEMA
from recordflow.sources.concat_json import parse_feed_files
from recordflow.sources.tables import LandedTables

from conftest import data_dir


def test_very_long_address_is_judged(spark):
    long = ".".join(["a"] * 20_000) + "@b.co"
    rows = spark.createDataFrame([(long,), (long + ".",), ("a@b." * 5000,)], "email string")
    assert [r[0] for r in rows.select(F.col("email").rlike(EMAIL_PATTERN)).collect()] == [True, False, False]


def test_json_validity(spark):
    texts = {
        '{"email":"a"}': (True, "a"),
        '{"email":"a"}}': (False, None),
        '{"email":"a"},{"email":"b"}': (False, None),
        '{"email":"a"},"more":{"x":1}': (False, None),
        '{"email":"a","address":"1 High St"}': (True, "a"),
        '{"email":"a",}': (False, None),
        '{"email":7,"x":[{"y":"}"}]} \t': (True, "7"),
        "{}": (True, None),
    }
    files = spark.createDataFrame([(i, "b", t) for i, t in enumerate(texts)], "file_id long, batch_id string, content string")
    got = [(r["parsed"], r["email"]) for r in parse_feed_files(files).orderBy("file_id").collect()]
    assert dict(zip(texts, got, strict=True)) == texts


def test_empty_store_has_no_rows(spark):
    assert store_integrity_check(spark.createDataFrame([], USERS_SCHEMA)).first()["total_rows"] == 0


def test_unfinished_quarantine_is_written_anew_and_counts_hold(spark, scratch):
    feed = LandedTables(spark, data_dir("sf0.001")).person_feed
    batches = sorted(r[0] for r in feed.select("batch_id").distinct().collect())[:4]
    feed = feed.where(F.col("batch_id").isin(batches))
    wh = Warehouse(spark, f"{scratch}/wh", database="edge_cases").create_tables()
    whole = Warehouse(spark, f"{scratch}/whole", database="edge_cases_whole").create_tables()
    rejects = loads.rejected_rows(loads.flag_rules(feed)).groupBy("batch_id").count().collect()
    for r in rejects:  # folders as a stopped writer leaves them
        spark._jvm.java.io.File(f"{wh.quarantine_root()}/Fail_Record_{r['batch_id']}/_temporary").mkdirs()
    loads.backfill(wh, feed, "key", batches_per_commit=2)
    loads.backfill(whole, feed, "key")
    for r in rejects:
        assert spark.read.text(f"{wh.quarantine_root()}/Fail_Record_{r['batch_id']}").count() == r["count"]
    assert loads.backfill_stats(wh).collect() == loads.backfill_stats(whole).collect()

    before = {tuple(r) for r in wh.users().select("first_name").collect()}
    report = loads.rebuild(wh, feed, "another key")
    assert report.committed == batches
    assert not before & {tuple(r) for r in wh.users().where("first_name is not null").select("first_name").collect()}
