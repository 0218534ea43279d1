"""Rows of single-step jobs against values worked out in plain Python from the landed tables."""

import json
import pathlib
import re
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from helpers import canon, spark_rows

from recordflow import jobs

RAW = ["email", "givenName", "familyName", "sex", "dateOfBirth", "address"]
MANDATORY = ["givenName", "familyName", "sex", "dateOfBirth"]


@pytest.fixture(scope="module")
def feed():
    return pq.read_table(f"{data_dir('sf0.001')}/person_feed.parquet").to_pylist()


def raw(row):
    return canon((row["batch_id"], *[row[c] for c in RAW]))


def place(row):
    return row["batch_id"], row["source_file"], row["record_no"]


def broken(feed, column, pattern):
    """Rows whose value holds no match; NULL passes."""
    value = (lambda r: (r["address"] or {}).get("postcode")) if column == "postcode" else (lambda r: r[column])
    return Counter(place(r) for r in feed if value(r) is not None and not re.search(pattern, value(r)))


def test_single_checks(spark, feed):
    folder = data_dir("sf0.001")
    found = lambda df: Counter(place(r.asDict()) for r in df.collect())
    assert found(jobs.check_not_null(spark, folder)) == Counter(place(r) for r in feed if any(r[c] is None for c in MANDATORY))
    day = r"[1-9]\d{3}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])"
    assert found(jobs.check_date_format(spark, folder)) == broken(feed, "dateOfBirth", day)
    code = r"[A-Z]{1,2}[0-9]{1,2}[A-Z]?[ \t\n\x0B\f\r]?[0-9][A-Z]{2}"
    assert found(jobs.check_postcode_format(spark, folder)) == broken(feed, "postcode", code)


def test_distinct_rows_and_ids(spark, feed):
    folder = data_dir("sf0.001")
    distinct = jobs.dedup_rows(spark, folder)
    assert Counter(spark_rows(distinct.select("batch_id", *RAW))) == Counter({raw(r) for r in feed})
    tagged = [r.asDict(recursive=True) for r in jobs.row_id(spark, folder).collect()]
    assert Counter(map(place, tagged)) == Counter(map(place, feed))
    assert len({r["_id"] for r in tagged}) == len(feed)


def test_gate_and_new_ids(spark):
    folder = data_dir("sf0.001")
    valid = Counter(spark_rows(jobs.valid_feed_rows(spark, folder)))
    assert Counter(spark_rows(jobs.quality_gate(spark, folder))) == valid
    with_ids = jobs.surrogate_id(spark, folder).collect()
    assert Counter(canon(tuple(r)[:-1]) for r in with_ids) == valid
    assert len({r["id"] for r in with_ids}) == len(with_ids)
    assert all(uuid.UUID(r["id"]).version == 4 and str(uuid.UUID(r["id"])) == r["id"] for r in with_ids)
    users, people = jobs.transform_users(spark, folder), jobs.pseudonymize_people(spark, folder)
    assert Counter(spark_rows(users.select(*people.columns))) == Counter(spark_rows(people))


def test_surname_pairs(spark):
    folder = data_dir("sf0.01")
    stored = Counter(pq.read_table(f"{folder}/person_store.parquet")["last_name"].to_pylist())
    people = jobs.pseudonymize_people(spark, folder).select("batch_id", "last_name").collect()
    first = min(pq.read_table(f"{folder}/person_feed.parquet")["batch_id"].to_pylist())
    pairs = sum(stored[r["last_name"]] for r in people if r["batch_id"] == first and r["last_name"] is not None)
    assert pairs > 0 and [tuple(r) for r in jobs.surname_overlap_count(spark, folder).collect()] == [(pairs,)]


def test_rejected_objects_of_files(spark):
    """Objects without a row are the valid ones; each batch's quarantine holds the same objects."""
    folder = data_dir("sf0.01")
    rejects = {(r["file_id"], r["object_no"]): r for r in jobs.feed_file_rejects(spark, folder).collect()}
    records = {(r["file_id"], r["object_no"]): r for r in jobs.parse_feed_files(spark, folder).collect()}
    contents = {r["file_id"]: r["content"] for r in pq.read_table(f"{folder}/feed_files.parquet").to_pylist()}
    for key, record in records.items():
        missing = any(record[c] is None for c in MANDATORY)
        if not record["parsed"]:
            assert rejects[key]["failed_rules"] == ["not_json"]
        elif missing:
            assert key in rejects
    for (file_id, _), r in rejects.items():
        assert r["raw_text"] in contents[file_id] and r["raw_text"] == r["raw_text"].rstrip()
        assert r["failed_rules"]
    root = pathlib.Path(spark.conf.get("spark.checkpoint.dir"))
    written = [
        json.loads(line)
        for path in root.glob("recordflow/feed_file_rejects-*/output/validation/Fail_Record_*/*.json")
        for line in path.read_text().splitlines()
    ]
    assert Counter((w["file_id"], w["object_no"], w["raw_text"], *w["failed_rules"]) for w in written) == Counter(
        (*key, r["raw_text"], *r["failed_rules"]) for key, r in rejects.items()
    )
