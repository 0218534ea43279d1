"""The stored tables: a catalog database holding users, postcode and a load log.

Every table is an external Parquet table under the warehouse root. The users
table is kept as a snapshot and the changes made since: a load appends only the
rows that it inserted or changed, then logs its batches, and the view ``users``
merges both when it is read. ``compact`` writes the merged rows as the next
snapshot. Changes count only once their commit is logged, so a failed or stopped
load leaves the table as it was, and the log is the durable record of what was
committed: reopening a warehouse in a new session registers the tables again, and
interrupted backfills and streams resume at the next uncommitted batch.

Changes stay after a compaction, so every version of a row can be read, and the
table as any batch left it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.plans import files
from recordflow.schemas import POSTCODE_SCHEMA, USER_COLUMNS, USERS_SCHEMA, ddl

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("stamp", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("duplicates_removed", T.LongType()),
        T.StructField("updated_rows", T.LongType()),
        T.StructField("inserted_rows", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("change_set", T.StringType()),
    ]
)
CHANGES_SCHEMA = T.StructType(
    [*USERS_SCHEMA.fields, T.StructField("batch_id", T.StringType()), T.StructField("change_set", T.StringType())]
)

REBUILD = "rebuild"  # stamp of the log row that empties the users table
COMPACTION = "compaction"  # stamp of the log row that only writes the current rows anew
_LOG_OWN = ("seq", "snapshot", "committed_at", "change_set")
_LOG_COUNTS = ["input_rows", "rejected_rows", "duplicates_removed", "updated_rows", "inserted_rows", "rows_after"]


class Warehouse:
    """View ``users`` and tables ``postcode`` and ``load_log`` of one database under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "recordflow"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._latest = None
        self._latest_known = False
        self.own_quarantine: set[str] = set()  # outputs that this object wrote

    @property
    def users_table(self) -> str:
        return f"`{self.database}`.users"

    @property
    def snapshot_table(self) -> str:
        return f"`{self.database}`.users_snapshot"

    @property
    def changes_table(self) -> str:
        return f"`{self.database}`.user_changes"

    @property
    def postcode_table(self) -> str:
        return f"`{self.database}`.postcode"

    @property
    def log_table(self) -> str:
        return f"`{self.database}`.load_log"

    def quarantine_root(self) -> str:
        return f"{self.root}/output/validation"

    def _exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def create_tables(self, users_seed: str | None = None) -> "Warehouse":
        """Create the database and the tables if absent; existing data is kept.

        ``users_seed`` is a Parquet path holding the users rows to start from
        when the users table does not exist yet; it is only ever read.
        """
        sql = self.spark.sql
        sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/catalog'")
        self._latest_known = False
        if not self._exists("users_snapshot"):
            location = users_seed or f"{self.root}/users/empty"
            sql(f"CREATE TABLE {self.snapshot_table} ({ddl(USERS_SCHEMA)}) USING parquet LOCATION '{location}'")
        if not self._exists("user_changes"):
            location = f"{self.root}/user_changes"
            sql(f"CREATE TABLE {self.changes_table} ({ddl(CHANGES_SCHEMA)}) USING parquet LOCATION '{location}'")
        if not self._exists("postcode"):
            sql(
                f"CREATE TABLE {self.postcode_table} ({ddl(POSTCODE_SCHEMA)}) "
                f"USING parquet LOCATION '{self.root}/postcode'"
            )
        if not self._exists("load_log"):
            sql(f"CREATE TABLE {self.log_table} ({ddl(LOG_SCHEMA)}) USING parquet LOCATION '{self.root}/load_log'")
            if not files.exists(self.spark, f"{self.root}/load_log"):
                self._latest, self._latest_known = None, True
        latest = self.latest_commit()
        self._point_users_at(latest["snapshot"] if latest is not None else self.current_users_location())
        return self

    def users(self) -> DataFrame:
        return self.spark.table(self.users_table)

    def postcodes(self) -> DataFrame:
        return self.spark.table(self.postcode_table)

    def log(self) -> DataFrame:
        return self.spark.table(self.log_table)

    def latest_commit(self):
        """The newest load log row, read once and then kept up to date by commits.

        A warehouse has one writer at a time, so the row read at open stays
        current until this object commits again.
        """
        if not self._latest_known:
            rows = self.log().orderBy(F.col("seq").desc(), F.col("batch_id").desc_nulls_last()).limit(1).collect()
            self._latest = rows[0] if rows else None
            self._latest_known = True
        return self._latest

    def _rebuild_start(self) -> int | None:
        return self.log().where(F.col("stamp") == REBUILD).agg(F.max("seq")).first()[0]

    def is_rebuilding(self) -> bool:
        """Whether the users table was emptied for a rebuild at some time."""
        return self._rebuild_start() is not None

    def current_log(self) -> DataFrame:
        """Log rows since the users table was last emptied."""
        return self.log().where(F.col("seq") >= F.lit(self._rebuild_start() or 0))

    def committed_batches(self) -> DataFrame:
        """Batches that the users table holds now."""
        return self.current_log().where(F.col("batch_id").isNotNull()).select("batch_id").distinct()

    def replace_postcodes(self, rows: DataFrame) -> None:
        """Replace every row of the postcode table."""
        rows.select(*[f.name for f in POSTCODE_SCHEMA.fields]).write.insertInto(self.postcode_table, overwrite=True)

    def empty_users(self) -> None:
        """Point users at an empty snapshot (start of a rebuild); logged like a load."""
        empty = self.spark.createDataFrame([], USERS_SCHEMA)
        self.commit_users(empty, self.spark.createDataFrame([(REBUILD, 0)], "stamp string, rows_after bigint"))

    def append_users(self, rows: DataFrame) -> None:
        """Append rows with new ids to users; only these rows are written."""
        self.commit_changes(rows.select(*USER_COLUMNS, F.lit(None).cast("string").alias("batch_id")), None)

    def commit_changes(self, changes: DataFrame, entries: DataFrame | None) -> None:
        """Store inserted and changed rows, each with the batch that made it so, and log ``entries``."""
        change_set = uuid.uuid4().hex
        changes.select(*USER_COLUMNS, "batch_id", F.lit(change_set).alias("change_set")).write.insertInto(self.changes_table)
        self.commit_users(None, entries, change_set)

    def compact(self) -> None:
        """Write the current rows as the next snapshot, so that reading them needs no merge."""
        latest = self.latest_commit()
        rows_after = latest["rows_after"] if latest is not None else None
        entry = self.spark.createDataFrame([(COMPACTION, rows_after)], "stamp string, rows_after bigint")
        self.commit_users(self.users(), entry)

    def _committed_sets(self) -> DataFrame:
        return self.log().where("change_set is not null").select("seq", "change_set").distinct()

    def history(self) -> DataFrame:
        """Every version of each users row since the table was last emptied or replaced.

        ``valid_from`` is the batch that made the version, NULL for rows that no batch
        brought; ``valid_to`` the batch that replaced it, NULL for the current one.
        """
        commits = self.log().select("seq", "stamp", "snapshot").distinct().orderBy("seq").collect()  # one row for each load
        start, snapshot, current = 0, None, None
        for c in commits:
            if c["snapshot"] != current and (snapshot is None or c["stamp"] != COMPACTION):
                start, snapshot = c["seq"], c["snapshot"]
            current = c["snapshot"]
        first = self.spark.table(self.snapshot_table)
        if snapshot is not None and snapshot != current:
            first = self.spark.read.schema(USERS_SCHEMA).parquet(snapshot)
        changes = self.spark.table(self.changes_table).join(self._committed_sets().where(F.col("seq") >= start), "change_set")
        versions = first.withColumns({"batch_id": F.lit(None).cast("string"), "seq": F.lit(-1)}).unionByName(changes.drop("change_set"))
        by_age = Window.partitionBy("id").orderBy("seq", "batch_id")
        return versions.withColumn("valid_to", F.lead("batch_id").over(by_age)).select(
            *USER_COLUMNS, F.col("batch_id").alias("valid_from"), "valid_to"
        )

    def users_as_of(self, batch_id: str) -> DataFrame:
        """The users table as it stood once a batch was loaded, for batches loaded in ascending order."""
        begun = F.col("valid_from").isNull() | (F.col("valid_from") <= batch_id)
        return self.history().where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > batch_id))).select(*USER_COLUMNS)

    def commit_users(self, rows: DataFrame | None, entries: DataFrame | None, change_set: str | None = None) -> str:
        """Write ``rows`` as the next users snapshot, log ``entries``, switch the table.

        ``rows`` None keeps the current snapshot (nothing to change) but still
        logs the entries. Entries carry the per-batch columns of the load log
        without seq, snapshot and committed_at; None logs one row without a
        batch, recording a snapshot written outside a batch load.
        """
        latest = self.latest_commit()
        seq = (latest["seq"] + 1) if latest is not None else 1
        if rows is not None:
            snapshot = files.qualified(self.spark, f"{self.root}/users/snapshot-{seq:06d}-{uuid.uuid4().hex[:8]}")
            rows.select(*USER_COLUMNS).write.parquet(snapshot)
        else:
            snapshot = self.current_users_location()
        if entries is None:
            entry_schema = T.StructType([f for f in LOG_SCHEMA.fields if f.name not in _LOG_OWN])
            entries = self.spark.createDataFrame([tuple([None] * len(entry_schema.fields))], entry_schema)
        for name in [f.name for f in LOG_SCHEMA.fields if f.name not in _LOG_OWN and f.name not in entries.columns]:
            entries = entries.withColumn(name, F.lit(None).cast(LOG_SCHEMA[name].dataType))
        logged = entries.select(
            F.lit(seq).alias("seq"),
            "batch_id",
            "stamp",
            "origin",
            F.lit(snapshot).alias("snapshot"),
            *[F.col(c).cast("bigint") for c in _LOG_COUNTS],
            F.current_timestamp().alias("committed_at"),
            F.lit(change_set).cast("string").alias("change_set"),
        )
        logged.write.insertInto(self.log_table)
        if rows is not None:
            self._point_users_at(snapshot)
        self._latest_known = False
        return snapshot

    def current_users_location(self) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.snapshot_table}").where("col_name = 'Location'").collect()
        return files.qualified(self.spark, rows[0]["data_type"])

    def _point_users_at(self, snapshot: str) -> None:
        """Let the view ``users`` read a snapshot with the changes committed on top of it."""
        sql = self.spark.sql
        sql(f"ALTER TABLE {self.snapshot_table} SET LOCATION '{snapshot}'")
        sql(f"REFRESH TABLE {self.snapshot_table}")
        others = [c for c in USER_COLUMNS if c != "id"]
        sql(
            f"""
            CREATE OR REPLACE VIEW {self.users_table} AS
            WITH committed AS (
              SELECT DISTINCT seq, change_set FROM {self.log_table} WHERE snapshot = '{snapshot}' AND change_set IS NOT NULL
            ), changed AS (
              SELECT id, max(struct(seq, batch_id, {", ".join(others)})) AS row
              FROM {self.changes_table} JOIN committed USING (change_set) GROUP BY id
            )
            SELECT {", ".join(USER_COLUMNS)} FROM {self.snapshot_table} LEFT ANTI JOIN changed USING (id)
            UNION ALL
            SELECT id, {", ".join(f"row.{c}" for c in others)} FROM changed
            """
        )
