"""Load pipelines: feed batches into the users table, the lookup into postcode.

A users load validates the feed rows, quarantines the rejects in raw form,
deduplicates the valid rows per batch, pseudonymises them and upserts them on
the pseudonymised name and birth date. Several batches are applied in one
distributed pass (see ``recordflow.operators.merge``); the result is the same
as loading them one after another.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.merge import MergeConflict, new_id, plan_surname_merge, plan_upsert
from recordflow.operators.privacy import names_request, rekey, requested_people, rows_per_key, without_people
from recordflow.operators.quality import flag_distinct_rows, flag_rules, quality_metrics, rejected_rows, valid_rows
from recordflow.operators.repair import repair_layout
from recordflow.operators.transform import pseudonymize_people, transform_postcodes
from recordflow.plans import files
from recordflow.plans.warehouse import Warehouse
from recordflow.schemas import MATCH_KEY, RAW_FIELDS, RAW_PERSON_SCHEMA, USER_COLUMNS
from recordflow.sources.concat_json import parse_json_files, read_json_files
from recordflow.sources.delimited import read_lookup_csv


log = logging.getLogger(__name__)


def run_stamp() -> str:
    """A load stamp ``YYYYmmdd_HHMMSS`` (UTC), with microseconds so two runs never share one."""
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S_%f")


class QuarantineExists(FileExistsError):
    """The quarantine output of a batch already exists."""


@dataclass
class Erasure:
    """What an erasure did.

    ``requests`` has each distinct request with ``erased_rows``, 0 included.
    ``superseded`` lists quarantine folders of earlier runs that still name erased
    people: they were set aside for their owner to delete.
    """

    requests: DataFrame
    superseded: list[str]


@dataclass
class LoadReport:
    """What a load committed: batch ids in order, per-batch counts, first failed batch."""

    committed: list[str] = field(default_factory=list)
    stats: list = field(default_factory=list)
    failed_batch: str | None = None


def write_quarantine(
    wh: Warehouse,
    rejects: DataFrame,
    batch_ids: list[str],
    stamp: str | None = None,
    resume: bool = False,
    columns: Sequence[str] = RAW_FIELDS,
) -> None:
    """Write ``columns`` of each batch's rejected rows as JSON Lines under ``Fail_Record_<stamp or batch>``.

    Nothing is written for a batch without rejects. An existing output makes
    the load fail before anything is written, unless ``resume`` is set: then a
    complete output of the same batch is kept, and one that lacks its completion
    marker is set aside under another name and written anew. All batches are
    written in one job partitioned by batch, then each partition folder is
    marked complete and renamed into place.
    """
    if not batch_ids:
        return
    spark, root = wh.spark, wh.quarantine_root()
    target = {b: f"{root}/Fail_Record_{stamp or b}" for b in batch_ids}
    present = {b for b, path in target.items() if files.exists(spark, path)}
    if present and not resume:
        raise QuarantineExists(f"quarantine output exists: {sorted(target[b] for b in present)}")
    complete = {b for b in present if files.is_complete(spark, target[b])}
    todo = [b for b in batch_ids if b not in complete]
    if not todo:
        return
    token = uuid.uuid4().hex
    staging = f"{root}/_staging/{token}"
    # Rows of a batch are gathered so each batch gets few files; adaptive
    # execution still splits a batch holding many rejects over several tasks.
    rows = rejects.where(F.col("batch_id").isin(todo))
    by_batch = rows.select("batch_id", *columns).hint("rebalance", "batch_id")
    by_batch.write.partitionBy("batch_id").json(staging)
    for batch_id, path in files.partition_dirs(spark, staging, "batch_id").items():
        if batch_id in present:
            files.rename(spark, target[batch_id], f"{root}/_unfinished/{token}/{batch_id}")
        files.mark_complete(spark, path)
        files.rename(spark, path, target[batch_id])
        wh.own_quarantine.add(target[batch_id])
    files.remove_own(spark, staging)


def load_feed(
    wh: Warehouse,
    feed: DataFrame,
    secret: str,
    stamp: str | None = None,
    resume: bool = False,
    origin: str | None = None,
) -> LoadReport:
    """Load feed rows (one or more batches) into the users table, in batch order.

    Batches before the first one with a merge cardinality conflict are
    committed together; the failing batch and later ones write nothing, and
    ``MergeConflict`` is raised after the commit. ``stamp`` names the
    quarantine output instead of the batch id (a single-batch run stamp);
    ``origin`` is logged with each batch and says what loaded it.
    """
    flagged = flag_distinct_rows(feed).persist(StorageLevel.MEMORY_AND_DISK)
    cached = [flagged]
    plan = None
    try:
        valid = flagged.where("not rejected").select("batch_id", *RAW_FIELDS)
        source = pseudonymize_people(valid, secret).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(source)
        plan = plan_upsert(wh.users(), source)
        failed = plan.failed_batch

        def applied(c):
            return (c < F.lit(failed)) if failed is not None else F.lit(True)

        # One row per batch of this load, with its merge counts: a bounded list of work units.
        metrics = (
            quality_metrics(flagged)
            .where(applied(F.col("batch_id")))
            .join(plan.batch_stats, "batch_id", "left")
            .orderBy("batch_id")
            .collect()
        )
        report = LoadReport(failed_batch=failed)
        if metrics:
            latest = wh.latest_commit()
            rows_before = (
                latest["rows_after"]
                if latest is not None and latest["rows_after"] is not None
                else wh.users().count()
            )
            with_rejects = [m["batch_id"] for m in metrics if m["rejected_rows"] > 0]
            every_copy = rejected_rows(flagged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))
            write_quarantine(wh, every_copy, with_rejects, stamp=stamp, resume=resume)
            entries, changed, total = [], False, rows_before
            for m in metrics:
                updated = m["updated_rows"] or 0
                inserted = m["inserted_rows"] or 0
                changed = changed or updated > 0 or inserted > 0
                total += inserted
                entries.append(
                    (m["batch_id"], stamp, m["input_rows"], m["rejected_rows"], m["duplicates_removed"], updated, inserted, total)
                )
            entry_df = wh.spark.createDataFrame(
                entries,
                "batch_id string, stamp string, input_rows bigint, rejected_rows bigint, "
                "duplicates_removed bigint, updated_rows bigint, inserted_rows bigint, rows_after bigint",
            )
            entry_df = entry_df.withColumn("origin", F.lit(origin).cast("string"))
            if changed:
                wh.commit_changes(plan.changes, entry_df)
            else:
                wh.commit_users(None, entry_df)
            report.committed = [m["batch_id"] for m in metrics]
            report.stats = entries
    finally:
        for df in cached:
            df.unpersist()
        if plan is not None:
            plan.release()
    if report.failed_batch is not None:
        raise MergeConflict(report.failed_batch)
    return report


def load_batch(wh: Warehouse, feed: DataFrame, batch_id: str, secret: str, stamp: str | None = None) -> LoadReport:
    """Load one feed batch; the feed is filtered to it at the scan."""
    return load_feed(wh, feed.where(F.col("batch_id") == batch_id), secret, stamp=stamp)


def backfill(wh: Warehouse, feed: DataFrame, secret: str, batches_per_commit: int | None = None) -> LoadReport:
    """Load every batch of the feed in ascending order, resuming after committed ones.

    Committed batch ids come from the load log, so a run stopped at any point
    and started again applies each batch exactly once. By default all pending
    batches are applied in one pass and committed together; ``batches_per_commit``
    commits in smaller steps. A merge conflict stops the backfill: earlier
    batches stay committed and the report names the failing batch.
    """
    pending = feed.join(wh.committed_batches(), "batch_id", "left_anti")
    # The distinct batch ids: one per load day, a bounded list of work units.
    batch_ids = sorted(r["batch_id"] for r in pending.select("batch_id").distinct().collect())
    step = batches_per_commit or max(len(batch_ids), 1)
    report = LoadReport()
    for i in range(0, len(batch_ids), step):
        chunk = batch_ids[i : i + step]
        rows = pending if step >= len(batch_ids) else pending.where(F.col("batch_id").isin(chunk))
        try:
            part = load_feed(wh, rows, secret, resume=True)
        except MergeConflict as conflict:
            report.failed_batch = conflict.batch_id
            log.warning("backfill stopped at batch %s on a merge cardinality conflict", conflict.batch_id)
            break
        report.committed += part.committed
        report.stats += part.stats
    return report


def backfill_stats(wh: Warehouse) -> DataFrame:
    """Per committed batch, what its load did, from the load log."""
    return (
        wh.current_log()
        .where(F.col("batch_id").isNotNull())
        .select(
            "batch_id",
            "input_rows",
            "rejected_rows",
            "duplicates_removed",
            "updated_rows",
            "inserted_rows",
            "rows_after",
        )
        .orderBy("batch_id")
    )


def rebuild(
    wh: Warehouse, feed: DataFrame, secret: str, batches_per_commit: int | None = None, resume: bool = False
) -> LoadReport:
    """Load every feed batch into an emptied users table.

    Each call empties the table and loads all batches again, whatever was loaded
    before. ``resume`` goes on with a rebuild that was stopped instead.
    """
    if not (resume and wh.is_rebuilding()):
        wh.empty_users()
    return backfill(wh, feed, secret, batches_per_commit)


def recover_rejects(wh: Warehouse, rejects: DataFrame) -> DataFrame:
    """Repair quarantined rows and return those that now pass, repeats kept.

    Rows that still fail are written, as they came, to a quarantine output per batch.
    """
    original = rejects.select("batch_id", F.struct(*RAW_FIELDS).alias("raw"), *RAW_FIELDS)
    judged = flag_rules(repair_layout(original)).persist(StorageLevel.MEMORY_AND_DISK)
    failing = judged.where("rejected").select("batch_id", "raw.*")
    # The batches with rejects: a bounded list of work units.
    write_quarantine(wh, failing, sorted(r["batch_id"] for r in failing.select("batch_id").distinct().collect()))
    return judged.where("not rejected").select("batch_id", *RAW_FIELDS)


def erase_from_quarantine(wh: Warehouse, requests: DataFrame) -> list[str]:
    """Write the quarantine outputs that name a requested person anew, without them.

    The outputs replaced are removed if ``wh`` wrote them itself, and otherwise set
    aside; the folders set aside are returned.
    """
    spark, root = wh.spark, wh.quarantine_root()
    outputs = files.subfolders(spark, root, "Fail_Record_")
    if not outputs:
        return []
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    output = F.element_at(F.split(path, "/"), -2).alias("output")
    rows = spark.read.schema(RAW_PERSON_SCHEMA).json(list(outputs.values())).select(output, *RAW_FIELDS)
    # One output for each load: a bounded list of work units.
    named = sorted(r["output"] for r in names_request(rows, requests, "left_semi").select("output").distinct().collect())
    if not named:
        return []
    token = uuid.uuid4().hex
    staging = f"{root}/_staging/{token}"
    kept = names_request(rows.where(F.col("output").isin(named)), requests, "left_anti")
    kept.hint("rebalance", "output").write.partitionBy("output").json(staging)
    written, superseded = files.partition_dirs(spark, staging, "output"), []
    for name in named:
        target, aside = f"{root}/{name}", f"{root}/_superseded/{token}/{name}"
        files.rename(spark, target, aside)
        if name in written:
            files.rename(spark, written[name], target)
        files.mark_complete(spark, target)
        if target in wh.own_quarantine:
            files.remove_own(spark, aside)
        else:
            superseded.append(aside)
        wh.own_quarantine.add(target)
    files.remove_own(spark, staging)
    return superseded


def erase_people(wh: Warehouse, requests: DataFrame, secret: str) -> Erasure:
    """Erase people, given their clear names and birth dates, from the users table and the quarantine.

    Every users row with the pseudonyms of a request goes. Asking again, or for the
    same person twice, erases nothing more. Earlier snapshots and changes are no
    longer read, but their files stay until the warehouse's owner deletes them.
    """
    people = requested_people(requests, secret)
    superseded = erase_from_quarantine(wh, requests)
    counts = files.staged(rows_per_key(wh.users(), people), "erased-rows")
    if not counts.isEmpty():
        wh.commit_users(without_people(wh.users(), people), None)
    report = people.join(counts, MATCH_KEY, "left").withColumn("erased_rows", F.coalesce("erased_rows", F.lit(0)))
    return Erasure(report.drop(*MATCH_KEY), superseded)


def rekey_users(wh: Warehouse, feed: DataFrame, old: str, new: str) -> DataFrame:
    """Move the users table to a new pseudonym key; later loads must use that key.

    The table is switched only once every row is converted and written. Returns the
    converted rows with the columns each one ``lost`` (see ``rekey``).
    """
    converted = files.staged(rekey(wh.users(), feed, old, new), "rekeyed-users")
    wh.commit_users(converted.drop("lost"), None)
    return converted


def load_postcodes(wh: Warehouse, lookup: DataFrame) -> None:
    """Replace every row of the postcode table with the transformed lookup."""
    wh.replace_postcodes(transform_postcodes(lookup))


def transformed_batch(feed: DataFrame, batch_id: str, secret: str) -> DataFrame:
    """The rows a users load would merge for one batch: valid, distinct, pseudonymised."""
    flagged = flag_rules(feed.where(F.col("batch_id") == batch_id).select("batch_id", *RAW_FIELDS))
    return pseudonymize_people(valid_rows(flagged), secret)


def merge_by_surname(wh: Warehouse, source: DataFrame) -> None:
    """Insert source rows whose surname is not stored; fail on a full-key conflict."""
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inserts, conflicts = plan_surname_merge(wh.users(), source)
        if conflicts.limit(1).count() > 0:
            raise MergeConflict(None)
        wh.append_users(inserts)
    finally:
        source.unpersist()


def append_batch(wh: Warehouse, source: DataFrame) -> None:
    """Append source rows with new ids, no matching; nothing is written for an empty source."""
    if source.isEmpty():
        return
    wh.append_users(source.withColumn("id", new_id()).select(*USER_COLUMNS))


def load_json_folder(wh: Warehouse, folder: str, batch_id: str, secret: str) -> LoadReport:
    """Load one batch of landed concatenated-JSON files from a folder into the users table."""
    records = parse_json_files(read_json_files(wh.spark, folder), batch_id)
    return load_feed(wh, records, secret)


def load_postcodes_csv(wh: Warehouse, path: str) -> None:
    """Replace the postcode table from a lookup CSV with a header row."""
    load_postcodes(wh, read_lookup_csv(wh.spark, path))
