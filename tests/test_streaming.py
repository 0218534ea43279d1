"""Streams give the batch results whatever the arrival order, and resume after a stop."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from helpers import spark_rows
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from recordflow import jobs
from recordflow.operators import quality, reports
from recordflow.operators.transform import transform_postcodes
from recordflow.plans import loads
from recordflow.plans.warehouse import Warehouse
from recordflow.sources.tables import LandedTables
from recordflow.streaming import feed_streams as S

FOLDER = "sf0.001"


def land(folder, table, pieces, rows_order, start=0, stop=None):
    """Write the table's rows into ``pieces`` Parquet files in the landing folder."""
    data = pq.read_table(os.path.join(data_dir(FOLDER), f"{table}.parquet"))
    chunks = [rows_order[i::pieces] for i in range(pieces)]
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(chunks[start:stop], start):
        pq.write_table(data.take(idx), os.path.join(folder, f"{table}-{i:03d}.parquet"))


@pytest.fixture()
def shuffled_feed(scratch):
    n = pq.read_metadata(os.path.join(data_dir(FOLDER), "person_feed.parquet")).num_rows
    order = list(range(n))
    random.Random(7).shuffle(order)
    return f"{scratch}/landing", order


def stream(spark, landing):
    return S.read_landed(spark, landing, "person_feed-*.parquet", max_files_per_trigger=1)


def same(a, b):
    assert Counter(spark_rows(a)) == Counter(spark_rows(b))


def test_streams_match_batch_with_restart(spark, scratch, shuffled_feed):
    landing, order = shuffled_feed
    folders = S.StreamFolders(f"{scratch}/streams")
    t = LandedTables(spark, data_dir(FOLDER))
    postcodes = transform_postcodes(t.postcode_lookup)
    for first, last in ((0, 3), (3, 6)):
        land(landing, "person_feed", 6, order, first, last)
        rejects = S.quarantine_rejects(stream(spark, landing), folders)
        first_rows = S.drop_redeliveries(stream(spark, landing), folders)
        hours = S.quality_by_hour(stream(spark, landing), folders)
        people = S.people_by_country(stream(spark, landing), postcodes, folders)
        metrics = S.batch_quality_metrics(stream(spark, landing), folders)
    feed = t.person_feed
    same(rejects, quality.feed_rejects(feed))
    same(metrics, quality.feed_quality_metrics(feed))
    valid = quality.flag_rules(feed).where(~F.col("rejected"))
    same(people, reports.feed_people_by(valid, postcodes, "country"))
    assert first_rows.count() == feed.select("source_file", "record_no").distinct().count()
    assert first_rows.select("source_file", "record_no").distinct().count() == first_rows.count()
    flagged = quality.flag_rules(feed).where("created_at IS NOT NULL")
    want_hours = flagged.groupBy(F.window("created_at", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("rows"), F.count(F.when(F.col("rejected"), 1)).alias("rejected_rows")
    )
    same(hours, want_hours)


def test_stream_parse_feed_files_once(spark, scratch):
    landing = f"{scratch}/files"
    n = pq.read_metadata(os.path.join(data_dir(FOLDER), "feed_files.parquet")).num_rows
    folders = S.StreamFolders(f"{scratch}/streams")
    for first, last in ((0, 1), (1, n)):
        land(landing, "feed_files", n, list(range(n)), first, last)
        parsed = S.parse_landed_files(S.read_landed(spark, landing, "feed_files-*.parquet", 1), folders)
    same(parsed, jobs.parse_feed_files(spark, data_dir(FOLDER)))


def test_stream_load_equals_backfill_across_restart(spark, scratch):
    t = LandedTables(spark, data_dir(FOLDER))
    data = pq.read_table(os.path.join(data_dir(FOLDER), "person_feed.parquet"))
    batches = sorted(set(data.column("batch_id").to_pylist()))
    landing = f"{scratch}/ordered"
    os.makedirs(landing)
    by_batch = {}
    for i, b in enumerate(data.column("batch_id").to_pylist()):
        by_batch.setdefault(b, []).append(i)
    wh = Warehouse(spark, f"{scratch}/stream_wh", database="t_stream_load").create_tables(t.path("person_store"))
    folders = S.StreamFolders(f"{scratch}/streams")
    for lo, hi in ((0, 40), (40, len(batches))):
        for j in range(lo, hi):
            pq.write_table(data.take(by_batch[batches[j]]), os.path.join(landing, f"person_feed-{j:03d}.parquet"))
        # A new Warehouse object stands for a restarted process on the same folders.
        wh = Warehouse(spark, f"{scratch}/stream_wh", database="t_stream_load").create_tables(t.path("person_store"))
        S.load_users(S.read_landed(spark, landing, "person_feed-*.parquet", 5), wh, "fixture-key", folders)
    one = Warehouse(spark, f"{scratch}/batch_wh", database="t_batch_load").create_tables(t.path("person_store"))
    loads.backfill(one, t.person_feed, "fixture-key")
    cols = [c for c in one.users().columns if c != "id"]
    same(wh.users().select(cols), one.users().select(cols))
    assert wh.log().where("batch_id IS NOT NULL").count() == len(batches)


def test_batch_over_two_triggers_is_refused(spark, scratch):
    t = LandedTables(spark, data_dir(FOLDER))
    data = pq.read_table(os.path.join(data_dir(FOLDER), "person_feed.parquet"))
    batches = data.column("batch_id").to_pylist()
    rows = [i for i, b in enumerate(batches) if b == min(batches)]
    assert len(rows) > 1
    landing = f"{scratch}/split"
    os.makedirs(landing)
    for part in (0, 1):
        pq.write_table(data.take(rows[part::2]), os.path.join(landing, f"person_feed-{part}.parquet"))
    wh = Warehouse(spark, f"{scratch}/split_wh", database="t_split_batch").create_tables(t.path("person_store"))
    with pytest.raises(StreamingQueryException, match="several triggers"):
        S.load_users(stream(spark, landing), wh, "fixture-key", S.StreamFolders(f"{scratch}/streams"))


def test_jobs_resume_in_a_named_folder(spark, scratch):
    first = jobs.load_users_backfill(spark, data_dir(FOLDER), folder=f"{scratch}/named").collect()
    again = jobs.load_users_backfill(spark, data_dir(FOLDER), folder=f"{scratch}/named").collect()
    assert Counter(first) == Counter(again)  # the same generated ids: nothing was loaded twice
    for _ in range(2):
        hours = jobs.stream_quality_by_hour(spark, data_dir(FOLDER), folder=f"{scratch}/hours")
        assert hours.agg(F.sum("rows")).first()[0] == LandedTables(spark, data_dir(FOLDER)).person_feed.where("created_at is not null").count()


def test_bounded_hours_match_batch_with_restart(spark, scratch, shuffled_feed):
    landing, order = shuffled_feed
    folders = S.StreamFolders(f"{scratch}/streams")
    for first, last in ((0, 2), (2, 5)):
        land(landing, "person_feed", 5, order, first, last)
        hours = S.quality_by_hour_bounded(stream(spark, landing), folders)
    late = "created_at < to_timestamp(batch_id, 'yyyyMMdd_HHmmss') - interval 72 hours"
    want = (
        quality.flag_rules(LandedTables(spark, data_dir(FOLDER)).person_feed)
        .groupBy(F.date_trunc("hour", "created_at").alias("window_start"))
        .agg(F.count("*"), F.count_if("rejected"), F.expr(f"count_if({late})"))
    )
    same(hours, want)
    assert hours.agg(F.sum("late_rows")).first()[0] > 0
    carried = spark.read.parquet(f"{folders.output('quality_by_hour_bounded')}/open/epoch=4")
    assert 0 < carried.count() <= 73 < hours.count()


@pytest.fixture(scope="module")
def tables_in_parts(tmp_path_factory):
    """The landed tables, each a folder of part files instead of one file."""
    root = tmp_path_factory.mktemp("parts")
    for table in ("person_feed", "feed_files", "postcode_lookup", "person_store"):
        data = pq.read_table(os.path.join(data_dir(FOLDER), f"{table}.parquet"))
        os.makedirs(root / f"{table}.parquet")
        half = len(data) // 2
        for part, rows in enumerate((data.slice(0, half), data.slice(half))):
            pq.write_table(rows, root / f"{table}.parquet" / f"part-{part}.parquet")
    return str(root)


def rows_by_hour(spark, folder):
    flagged = quality.flag_rules(LandedTables(spark, folder).person_feed).where("created_at is not null")
    hour = F.date_trunc("hour", "created_at").alias("window_start")
    return flagged.groupBy(hour).agg(F.count("*").alias("rows"), F.count_if("rejected").alias("rejected_rows"))


def record_positions(spark, folder):
    return LandedTables(spark, folder).person_feed.select("source_file", "record_no").distinct()


# Each streaming job with the batch result that it must give, in the columns that are not generated.
STREAMED = {
    "stream_batch_quality_metrics": jobs.feed_quality_metrics,
    "stream_feed_rejects": jobs.feed_rejects,
    "stream_load_users": jobs.load_users_backfill,
    "stream_drop_redeliveries": record_positions,
    "stream_parse_feed_files": jobs.parse_feed_files,
    "stream_people_by_country": jobs.feed_people_by_country,
    "stream_quality_by_hour": rows_by_hour,
    "stream_quality_by_hour_watermarked": rows_by_hour,
}


@pytest.mark.parametrize("job", STREAMED)
def test_streams_read_tables_in_parts(spark, tables_in_parts, job):
    want = STREAMED[job](spark, tables_in_parts)
    columns = [c for c in want.columns if c != "id"]
    same(getattr(jobs, job)(spark, tables_in_parts).select(columns), want.select(columns))
