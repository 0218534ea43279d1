"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the landed tables under ``data_dir`` (``person_feed``,
``feed_files``, ``postcode_lookup``, ``person_store``, ``match_labels``, one
Parquet dataset each) and returns a DataFrame. Jobs that write (loads,
quarantine, streams) work in a fresh folder under the session's
``spark.checkpoint.dir``, a folder the whole cluster shares, with a database
of their own, so runs never interfere. Backfills and streams take a ``folder``
instead, where a stopped run goes on when it is called again.

Loads that take "one batch" load the earliest batch of the feed, the one a
backfill starts with. The pseudonym key is read from the session setting
``spark.recordflow.pseudonymKey``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.errors import StreamingQueryException

from recordflow.operators import clusters, collisions, matching, quality, release, reports, sketches, store_checks
from recordflow.operators.merge import merge_preview as preview_merge
from recordflow.operators.transform import flatten_people, pseudonymize_people as pseudonymize_valid
from recordflow.operators.transform import transform_postcodes
from recordflow.plans import loads
from recordflow.plans.files import is_folder, shared_folder, staged
from recordflow.plans.warehouse import Warehouse
from recordflow.sources import concat_json
from recordflow.sources.tables import LandedTables
from recordflow.streaming import feed_streams
from recordflow.functions import pseudonyms, rules, text
from recordflow.functions.pseudonyms import next_secret, session_secret
from recordflow.operators.merge import new_id
from recordflow.schemas import USER_COLUMNS


def new_warehouse(spark: SparkSession, job: str, folder: str | None = None) -> Warehouse:
    """The warehouse in ``folder``, or a new one of the job's own."""
    if folder:
        name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
        return Warehouse(spark, f"{folder.rstrip('/')}/warehouse", database=f"rf_{name}")
    token = uuid.uuid4().hex[:12]
    return Warehouse(spark, f"{shared_folder(spark)}/recordflow/{job}-{token}", database=f"rf_{token}")


def first_batch(feed: DataFrame) -> str:
    return feed.agg(F.min("batch_id")).first()[0]


def _postcodes(t: LandedTables) -> DataFrame:
    return transform_postcodes(t.postcode_lookup)


# Quality of the feed -------------------------------------------------------


def feed_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_failures(LandedTables(spark, data_dir).person_feed)


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_failure_counts(LandedTables(spark, data_dir).person_feed)


def feed_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_quality_metrics(LandedTables(spark, data_dir).person_feed)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows by batch; each batch's rows are also written to the quarantine."""
    flagged = quality.flag_rules(LandedTables(spark, data_dir).person_feed)
    rejects = quality.rejected_rows(flagged)
    wh = new_warehouse(spark, "feed_rejects")
    # One id per load batch with rejects: a bounded list of work units.
    with_rejects = sorted(r["batch_id"] for r in rejects.select("batch_id").distinct().collect())
    loads.write_quarantine(wh, rejects, with_rejects)
    return rejects


def recover_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows that pass once their layout is repaired; the others go to a new quarantine."""
    rejects = quality.feed_rejects(LandedTables(spark, data_dir).person_feed)
    return loads.recover_rejects(new_warehouse(spark, "recover_rejects"), rejects)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch that each stricter rule under consideration would newly reject."""
    return quality.rule_change_impact(LandedTables(spark, data_dir).person_feed, rules.FEED_RULES, rules.STRICTER_RULES)


def valid_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.valid_feed_rows(LandedTables(spark, data_dir).person_feed)


def reject_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reject_rate_by_file(LandedTables(spark, data_dir).person_feed)


def near_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.near_duplicate_people(valid_feed_rows(spark, data_dir))


def valid_people_without_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.valid_people_without_postcode(valid_feed_rows(spark, data_dir))


def clean_people_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_people(valid_feed_rows(spark, data_dir))


def pseudonymize_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return pseudonymize_valid(valid_feed_rows(spark, data_dir), session_secret(spark))


# Postcodes and reports -----------------------------------------------------


def load_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, replace the postcode table, return its rows."""
    t = LandedTables(spark, data_dir)
    wh = new_warehouse(spark, "load_postcodes").create_tables()
    loads.load_postcodes(wh, t.postcode_lookup)
    return wh.postcodes()


def users_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    return reports.users_by(t.person_store, _postcodes(t), "lacode")


def users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    return reports.users_by(t.person_store, _postcodes(t), "country")


def feed_people_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    valid = quality.flag_rules(t.person_feed).where(~F.col("rejected"))
    return reports.feed_people_by(valid, _postcodes(t), "lacode")


def feed_people_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    valid = quality.flag_rules(t.person_feed).where(~F.col("rejected"))
    return reports.feed_people_by(valid, _postcodes(t), "country")


def users_with_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    return reports.users_with_postcode(t.person_store, _postcodes(t))


def unmatched_user_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    return reports.unmatched_user_postcodes(t.person_store, _postcodes(t))


def terminated_postcode_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    return reports.terminated_postcode_users(t.person_store, _postcodes(t))


def postcode_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.postcode_duplicates(_postcodes(LandedTables(spark, data_dir)))


def unknown_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unknown_country_codes(LandedTables(spark, data_dir).postcode_lookup)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    names = ["person_feed", "person_store", "postcode_lookup", "feed_files"]
    return reports.table_row_counts({n: t.read(n) for n in names})


# Stored users ----------------------------------------------------------------


def store_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_checks.store_integrity_check(LandedTables(spark, data_dir).person_store)


def store_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_checks.store_key_duplicates(LandedTables(spark, data_dir).person_store)


def shareable_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored users for outside analysis, with areas coarse enough that nobody stands out."""
    return release.shareable_users(LandedTables(spark, data_dir).person_store)


def _batch_source(spark: SparkSession, t: LandedTables) -> DataFrame:
    feed = t.person_feed
    return loads.transformed_batch(feed, first_batch(feed), session_secret(spark))


def surname_overlap_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    return reports.surname_overlap_count(t.person_store, _batch_source(spark, t))


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    return preview_merge(t.person_store, _batch_source(spark, t))


# Loads -----------------------------------------------------------------------


def _seeded(spark: SparkSession, t: LandedTables, job: str, folder: str | None = None) -> Warehouse:
    return new_warehouse(spark, job, folder).create_tables(users_seed=t.path("person_store"))


def load_users_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest feed batch into the stored users; return the table after."""
    t = LandedTables(spark, data_dir)
    wh = _seeded(spark, t, "load_users_batch")
    feed = t.person_feed
    loads.load_batch(wh, feed, first_batch(feed), session_secret(spark))
    return wh.users()


def load_users_batch_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest batch twice, each run quarantining under its own stamp."""
    t = LandedTables(spark, data_dir)
    wh = _seeded(spark, t, "load_users_batch_rerun")
    feed = t.person_feed
    batch_id = first_batch(feed)
    secret = session_secret(spark)
    loads.load_batch(wh, feed, batch_id, secret, stamp=loads.run_stamp())
    try:
        loads.load_batch(wh, feed, batch_id, secret, stamp=loads.run_stamp())
    except loads.MergeConflict:
        pass
    return wh.users()


def load_users_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest batch of raw feed files into the stored users."""
    t = LandedTables(spark, data_dir)
    wh = _seeded(spark, t, "load_users_from_files")
    files = t.feed_files
    batch_id = first_batch(files)
    records = concat_json.parse_feed_files(files.where(F.col("batch_id") == batch_id))
    loads.load_feed(wh, records, session_secret(spark))
    return wh.users()


def _backfilled(
    spark: SparkSession, t: LandedTables, job: str, folder: str | None = None, batches_per_commit: int | None = None
) -> Warehouse:
    wh = _seeded(spark, t, job, folder)
    loads.load_postcodes(wh, t.postcode_lookup)
    loads.backfill(wh, t.person_feed, session_secret(spark), batches_per_commit)
    return wh


def load_users_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None, batches_per_commit: int | None = None
) -> DataFrame:
    """Load every feed batch into the stored users; with ``folder``, go on after the batches it holds."""
    t = LandedTables(spark, data_dir)
    return _backfilled(spark, t, "load_users_backfill", folder, batches_per_commit).users()


def backfill_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    return loads.backfill_stats(_backfilled(spark, t, "backfill_batch_stats"))


def users_by_country_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _backfilled(spark, LandedTables(spark, data_dir), "users_by_country_after_backfill")
    return reports.users_by(wh.users(), wh.postcodes(), "country")


def users_by_authority_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _backfilled(spark, LandedTables(spark, data_dir), "users_by_authority_after_backfill")
    return reports.users_by(wh.users(), wh.postcodes(), "lacode")


def users_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every version of each stored user while the whole feed is loaded."""
    return _backfilled(spark, LandedTables(spark, data_dir), "users_history", folder).history()


def authority_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored people changed postcode between and within local authorities during the loads."""
    wh = _backfilled(spark, LandedTables(spark, data_dir), "authority_moves")
    return reports.authority_moves(wh.history(), wh.postcodes())


def rebuild_users_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    wh = new_warehouse(spark, "rebuild_users_from_feed").create_tables()
    loads.rebuild(wh, t.person_feed, session_secret(spark))
    return wh.users()


def rekey_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored users moved from the session's pseudonym key to the next one, ids kept."""
    t = LandedTables(spark, data_dir)
    wh = _seeded(spark, t, "rekey_users")
    return loads.rekey_users(wh, t.person_feed, session_secret(spark), next_secret(spark))


def merge_by_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    wh = _seeded(spark, t, "merge_by_surname")
    loads.merge_by_surname(wh, _batch_source(spark, t))
    return wh.users()


def append_users_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    wh = _seeded(spark, t, "append_users_batch")
    loads.append_batch(wh, _batch_source(spark, t).drop("batch_id"))
    return wh.users()


# Raw feed files --------------------------------------------------------------


def parse_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return concat_json.parse_feed_files(LandedTables(spark, data_dir).feed_files)


def feed_file_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return concat_json.feed_file_bad_records(LandedTables(spark, data_dir).feed_files)


def feed_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected objects of the raw feed files with text and reasons, also written to each batch's quarantine."""
    rejects = staged(concat_json.feed_file_rejects(LandedTables(spark, data_dir).feed_files), "file-rejects")
    # One id per load batch with rejects: a bounded list of work units.
    with_rejects = sorted(r["batch_id"] for r in rejects.select("batch_id").distinct().collect())
    columns = ["file_id", "object_no", "raw_text", "failed_rules"]
    loads.write_quarantine(new_warehouse(spark, "feed_file_rejects"), rejects, with_rejects, columns=columns)
    return rejects


def feed_file_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return concat_json.feed_file_unknown_fields(LandedTables(spark, data_dir).feed_files)


# Approximate profiles ----------------------------------------------------------


def approx_distinct_emails_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    return sketches.approx_distinct_emails_by_country(t.person_store, _postcodes(t))


def approx_distinct_people_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = quality.flag_rules(LandedTables(spark, data_dir).person_feed).where(~F.col("rejected"))
    return sketches.approx_distinct_people_per_batch(valid)


def approx_birth_date_quartiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    valid = quality.flag_rules(t.person_feed).where(~F.col("rejected"))
    return sketches.approx_birth_date_quartiles_by_country(valid, _postcodes(t))


def approx_top_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.top_surnames(LandedTables(spark, data_dir).person_feed)


def pseudonym_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return collisions.pseudonym_collisions(LandedTables(spark, data_dir).person_feed, session_secret(spark))


# Linking people ----------------------------------------------------------------


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_folder(spark)
    valid = quality.flag_rules(LandedTables(spark, data_dir).person_feed).where(~F.col("rejected"))
    return clusters.person_clusters(valid)


def learn_person_match(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_folder(spark)
    t = LandedTables(spark, data_dir)
    return matching.learn_person_match(t.person_feed, t.match_labels)


def resolve_people_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_folder(spark)
    t = LandedTables(spark, data_dir)
    valid = quality.flag_rules(t.person_feed).where(~F.col("rejected"))
    return matching.resolve_people(t.person_feed, t.match_labels, valid)


def resolve_people_learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the learned resolution, apart for the labelled pairs it never learned from."""
    shared_folder(spark)
    t = LandedTables(spark, data_dir)
    valid = quality.flag_rules(t.person_feed).where(~F.col("rejected"))
    linked = clusters.link_records(valid)  # both results start from the exact links
    resolved = matching.resolve_people(t.person_feed, t.match_labels, valid, linked=linked)
    return matching.resolution_quality(resolved, clusters.person_clusters(valid, linked), t.match_labels)


# Streams -----------------------------------------------------------------------


def _stream_of(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A landed table as a stream, be it one file or a folder of part files."""
    path = LandedTables(spark, data_dir).path(table)
    if is_folder(spark, path):
        return feed_streams.read_landed(spark, path, "*")
    return feed_streams.read_landed(spark, data_dir, f"{table}.parquet")


def _stream_folders(spark: SparkSession, job: str, folder: str | None = None) -> feed_streams.StreamFolders:
    return feed_streams.StreamFolders(folder.rstrip("/") if folder else f"{shared_folder(spark)}/recordflow/{job}-{uuid.uuid4().hex[:12]}")


def stream_drop_redeliveries(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    stream = _stream_of(spark, data_dir, "person_feed")
    return feed_streams.drop_redeliveries(stream, _stream_folders(spark, "stream_drop_redeliveries", folder))


def stream_feed_rejects(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    stream = _stream_of(spark, data_dir, "person_feed")
    return feed_streams.quarantine_rejects(stream, _stream_folders(spark, "stream_feed_rejects", folder))


def stream_quality_by_hour(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    stream = _stream_of(spark, data_dir, "person_feed")
    return feed_streams.quality_by_hour(stream, _stream_folders(spark, "stream_quality_by_hour", folder))


def stream_quality_by_hour_watermarked(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly quality counts of a stream that keeps running counts for recent hours only."""
    stream = _stream_of(spark, data_dir, "person_feed")
    return feed_streams.quality_by_hour_bounded(stream, _stream_folders(spark, "stream_quality_by_hour_watermarked", folder))


def stream_people_by_country(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    stream = _stream_of(spark, data_dir, "person_feed")
    postcodes = _postcodes(LandedTables(spark, data_dir))
    return feed_streams.people_by_country(stream, postcodes, _stream_folders(spark, "stream_people_by_country", folder))


def stream_batch_quality_metrics(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    stream = _stream_of(spark, data_dir, "person_feed")
    return feed_streams.batch_quality_metrics(stream, _stream_folders(spark, "stream_batch_quality_metrics", folder))


def stream_parse_feed_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    stream = _stream_of(spark, data_dir, "feed_files")
    return feed_streams.parse_landed_files(stream, _stream_folders(spark, "stream_parse_feed_files", folder))


def stream_load_users(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the feed into the stored users; a merge conflict stops the stream."""
    t = LandedTables(spark, data_dir)
    wh = _seeded(spark, t, "stream_load_users", folder)
    folders = _stream_folders(spark, "stream_load_users", folder)
    try:
        feed_streams.load_users(_stream_of(spark, data_dir, "person_feed"), wh, session_secret(spark), folders)
    except StreamingQueryException as failure:
        if "MergeConflict" not in str(failure) and "cardinality" not in str(failure):
            raise
    return wh.users()


# Single operators over the landed tables ------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with a NULL given name, family name, sex or birth date."""
    return quality.rows_breaking(LandedTables(spark, data_dir).person_feed, rules.MANDATORY_RULES)


def check_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rows_breaking(LandedTables(spark, data_dir).person_feed, ["dob_format"])


def check_postcode_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rows_breaking(LandedTables(spark, data_dir).person_feed, ["postcode_format"])


def check_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rows_breaking(LandedTables(spark, data_dir).person_feed, ["email_format"])


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_raw_rows(LandedTables(spark, data_dir).person_feed)


def transform_postcode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postcode table rows made from the lookup, without writing them."""
    return _postcodes(LandedTables(spark, data_dir))


def normalize_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row's raw postcode beside its space-free form."""
    feed = LandedTables(spark, data_dir).person_feed
    raw = F.col("address.postcode")
    return feed.select("source_file", "record_no", raw.alias("raw_postcode"), text.strip_spaces(raw).alias("postcode"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row's raw birth date beside its strictly parsed date."""
    feed = LandedTables(spark, data_dir).person_feed
    return feed.select("source_file", "record_no", "dateOfBirth", text.strict_date(F.col("dateOfBirth")).alias("dob"))


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup row's raw termination text beside its integer."""
    lookup = LandedTables(spark, data_dir).postcode_lookup
    return lookup.select("pcd", "doterm", text.strict_int(F.col("doterm")).alias("date_of_termination"))


def map_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup row's raw country code beside its country name."""
    lookup = LandedTables(spark, data_dir).postcode_lookup
    return lookup.select("pcd", "ctry", text.country_name(F.col("ctry")).alias("country"))


def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows tagged with a unique, non-consecutive 64-bit id."""
    return LandedTables(spark, data_dir).person_feed.withColumn("_id", F.monotonically_increasing_id())


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid feed rows, each with a new random UUID version 4 id."""
    return valid_feed_rows(spark, data_dir).withColumn("id", new_id())


def _pseudonyms_of(values: DataFrame, kind: str, secret: str) -> DataFrame:
    value = F.col("value")
    made = {
        "name": pseudonyms.pseudonym_name,
        "email": pseudonyms.pseudonym_email,
        "street": pseudonyms.pseudonym_street,
    }[kind](secret, value)
    return values.where(value.isNotNull()).distinct().select("value", made.alias("pseudonym"))


def pseudonymize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct given or family name of the feed with its keyed pseudonym."""
    feed = LandedTables(spark, data_dir).person_feed
    names = feed.select(F.col("givenName").alias("value")).unionByName(feed.select(F.col("familyName").alias("value")))
    return _pseudonyms_of(names, "name", session_secret(spark))


def pseudonymize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = LandedTables(spark, data_dir).person_feed
    return _pseudonyms_of(feed.select(F.col("email").alias("value")), "email", session_secret(spark))


def pseudonymize_street(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = LandedTables(spark, data_dir).person_feed
    return _pseudonyms_of(feed.select(F.col("address.street").alias("value")), "street", session_secret(spark))


def pseudonymize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct strictly parsed birth date of the feed with its keyed pseudonym date."""
    feed = LandedTables(spark, data_dir).person_feed
    dates = feed.select(text.strict_date(F.col("dateOfBirth")).alias("dob")).where("dob IS NOT NULL").distinct()
    return pseudonyms.pseudonymize_dates(dates.withColumn("pseudonym", F.col("dob")), "pseudonym", session_secret(spark))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every batch's rejects, return the distinct valid rows."""
    feed_rejects(spark, data_dir)
    return valid_feed_rows(spark, data_dir)


def transform_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid feed rows in the stored users shape, pseudonymised, with new ids."""
    people = pseudonymize_people(spark, data_dir).withColumn("id", new_id())
    return people.select("batch_id", *USER_COLUMNS)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored users table, registered over the stored rows and read from the catalog."""
    return _seeded(spark, LandedTables(spark, data_dir), "scan_table").users()


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the database and its tables; list them."""
    wh = _seeded(spark, LandedTables(spark, data_dir), "create_tables")
    return spark.sql(f"SHOW TABLES IN `{wh.database}`").select("tableName")
