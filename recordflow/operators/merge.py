"""Upserts and merges of person batches into the stored users table, as joins.

Plain Parquet tables have no MERGE statement, so a merge is planned here as
DataFrame joins. Its outcome is the rows that each batch inserts or changes; the
caller stores those, and ``apply_changes`` merges them with the table when it is read.

``plan_upsert`` applies one or many ordered batches in a single distributed
pass and gives exactly the changes that loading them one after another would
make. For a complete merge key k (no NULL part) the sequential semantics are:

* k is *present* before batch b if a stored row has it, or an earlier batch
  had a source row with it (that batch inserted it);
* batch b conflicts on k if k is present and b has two or more source rows
  with k (a stored row would match several source rows); the first batch with
  a conflict on any key fails, and it and every later batch are not applied;
* otherwise the first batch with k inserts all its rows with k when k was not
  stored, and each later applied batch with k (one row, else it conflicts)
  overwrites the update columns of every row with k.

So each stored row of k, or each row its first batch inserted, passes through the
update columns of every later applied batch with k; a batch that changes no value
leaves no new version. Rows whose key has a NULL part never match: they are
inserted by every load. Everything is computed with grouped aggregates and
windows over the rows of one key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordflow.schemas import MATCH_KEY, UPDATE_COLUMNS, USER_COLUMNS


class MergeConflict(Exception):
    """A stored row would be matched by two or more source rows of one batch."""

    def __init__(self, batch_id):
        super().__init__(f"merge cardinality conflict in batch {batch_id!r}; nothing written for it")
        self.batch_id = batch_id


def complete(key: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])


def new_id() -> Column:
    """A random lower-case UUID version 4 text."""
    return F.expr("uuid()")


@dataclass
class UpsertPlan:
    """The outcome of applying ordered batches: inserted and changed rows, per-batch counts, first failure."""

    target: DataFrame
    changes: DataFrame  # whole rows as each batch leaves them, with its batch_id
    batch_stats: DataFrame
    failed_batch: str | None
    _cached: list

    @property
    def rows(self) -> DataFrame:
        """The whole table afterwards."""
        return apply_changes(self.target, self.changes, ["batch_id"])

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()


def apply_changes(rows: DataFrame, changes: DataFrame, order: list[str]) -> DataFrame:
    """Rows with each changed one replaced by its last version in ``order``, and the new ones added."""
    others = [c for c in USER_COLUMNS if c != "id"]
    latest = changes.groupBy("id").agg(F.max(F.struct(*order, *others)).alias("row"))
    unchanged = rows.select(*USER_COLUMNS).join(changes.select("id"), "id", "left_anti")
    return unchanged.unionByName(latest.select("id", *[F.col("row")[c].alias(c) for c in others]))


def _versions(rows: DataFrame, update: list[str], batch: str) -> DataFrame:
    """The versions that rows pass through: as inserted by ``_from`` (NULL: stored before), then as updated."""
    first = F.struct(F.col("_from").alias(batch), *update)
    passed = F.concat(F.array(first), F.coalesce("_updates", F.array().cast(rows.schema["_updates"].dataType)))
    values = lambda v: F.struct(*[v[c] for c in update])
    changed = lambda v, i: (i == 0) | ~values(v).eqNullSafe(values(F.get("_passed", i - 1)))
    kept = F.filter(F.filter("_passed", changed), lambda v: v[batch].isNotNull())
    others = [c for c in USER_COLUMNS if c not in update]
    return rows.withColumn("_passed", passed).select(*others, F.inline(kept)).select(*USER_COLUMNS, batch)


def plan_upsert(
    target: DataFrame,
    source: DataFrame,
    key: list[str] = MATCH_KEY,
    update: list[str] = UPDATE_COLUMNS,
    batch: str = "batch_id",
) -> UpsertPlan:
    """Plan the upsert of ``source`` (users shape plus ``batch``) into ``target``.

    Batches apply in ascending order of ``batch``. The key match is SQL
    equality, so NULL never matches. Matched rows keep id and key and take the
    update columns from the source, NULLs included; unmatched source rows are
    inserted with new ids; nothing is deleted.
    """
    has_key = complete(key)
    stored = target.where(has_key).groupBy(*key).agg(F.count("*").alias("_t"))
    by_key = Window.partitionBy(*key)
    # The source is shuffled once, for the join: every later step works on rows that already lie together by key.
    keyed = (
        source.where(has_key)
        .join(stored, key, "left")
        .withColumn("_t", F.coalesce(F.col("_t"), F.lit(0)))
        .withColumn("_s", F.count("*").over(Window.partitionBy(*key, batch)))
        .withColumn("_b0", F.min(batch).over(by_key))
        .withColumn("_s0", F.max(F.when(F.col(batch) == F.col("_b0"), F.col("_s"))).over(by_key))
        .withColumn("_present", (F.col("_t") > 0) | (F.col(batch) > F.col("_b0")))
        .withColumn("_conflict", (F.col("_s") >= 2) & F.col("_present"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    failed = keyed.where("_conflict").agg(F.min(batch)).first()[0]
    applied = (F.col(batch) < F.lit(failed)) if failed is not None else F.lit(True)

    # One source row for each key and batch: more would be a conflict.
    updates = (
        keyed.where(applied & F.col("_present"))
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(F.struct(batch, *update))).alias("_updates"))
    )
    stored_rows = target.where(has_key).join(updates, key).withColumn("_from", F.lit(None).cast("string"))
    first_rows = (
        keyed.where(applied & (F.col("_t") == 0) & (F.col(batch) == F.col("_b0")))
        .join(updates, key, "left")
        .withColumn("id", new_id())
        .withColumnRenamed(batch, "_from")
    )
    keyless = source.where(~has_key & applied).withColumn("id", new_id()).select(*USER_COLUMNS, batch)
    changes = _versions(stored_rows, update, batch).unionByName(_versions(first_rows, update, batch)).unionByName(keyless)

    rows_per_key = F.when(F.col("_t") > 0, F.col("_t")).otherwise(F.col("_s0"))
    keyed_stats = keyed.where(applied).groupBy(batch).agg(
        F.sum(F.when(F.col("_present"), rows_per_key).otherwise(F.lit(0))).alias("_upd"),
        F.count_if(~F.col("_present")).alias("_ins"),
    )
    keyless_stats = source.where(~has_key & applied).groupBy(batch).agg(F.count("*").alias("_ins_null"))
    batches = source.where(applied).select(batch).distinct()
    stats = (
        batches.join(keyed_stats, batch, "left")
        .join(keyless_stats, batch, "left")
        .select(
            batch,
            F.coalesce(F.col("_upd"), F.lit(0)).cast("bigint").alias("updated_rows"),
            (F.coalesce(F.col("_ins"), F.lit(0)) + F.coalesce(F.col("_ins_null"), F.lit(0)))
            .cast("bigint")
            .alias("inserted_rows"),
        )
    )
    return UpsertPlan(target, changes.withColumnRenamed(batch, "batch_id"), stats, failed, [keyed])


def merge_preview(target: DataFrame, source: DataFrame, key: list[str] = MATCH_KEY) -> DataFrame:
    """Per source row: stored rows matching its key and the action the upsert would take.

    Rows whose key has a NULL part match nothing and are inserted; they are
    kept out of the joins, so they do not gather under one NULL key.
    """
    has_key = complete(key)
    stored = target.where(has_key).groupBy(*key).agg(F.count("*").alias("matched_rows"))
    keyed = source.where(has_key)
    shared = keyed.groupBy(*key).agg(F.count("*").alias("_n"))
    matched = F.coalesce(F.col("matched_rows"), F.lit(0)).cast("bigint")
    action = (
        F.when(matched == 0, F.lit("insert"))
        .when(F.col("_n") >= 2, F.lit("conflict"))
        .otherwise(F.lit("update"))
    )
    previewed = keyed.join(stored, key, "left").join(shared, key, "left").select(
        "first_name", "last_name", "dob", "email", matched.alias("matched_rows"), action.alias("action")
    )
    keyless = source.where(~has_key).select(
        "first_name",
        "last_name",
        "dob",
        "email",
        F.lit(0).cast("bigint").alias("matched_rows"),
        F.lit("insert").alias("action"),
    )
    return previewed.unionByName(keyless)


def plan_surname_merge(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge matching on surname only: update nothing, insert unseen surnames.

    Returns (rows to insert, conflicting keys). The update of the matched rows
    assigns values they already hold, so it changes nothing; what remains is
    the cardinality check on the full key and the insert of source rows whose
    surname is not stored. Stored surnames are reduced to distinct values
    before the anti join, so a surname held by many stored rows is one row.
    """
    stored_names = target.where(F.col("last_name").isNotNull()).select("last_name").distinct()
    inserts = source.join(stored_names, "last_name", "left_anti").withColumn("id", new_id()).select(*USER_COLUMNS)
    stored_keys = target.where(complete(MATCH_KEY)).select(*MATCH_KEY).distinct()
    repeated = (
        source.where(complete(MATCH_KEY))
        .groupBy(*MATCH_KEY)
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") >= 2)
    )
    conflicts = repeated.join(stored_keys, MATCH_KEY, "left_semi")
    return inserts, conflicts
