"""Structured Streaming jobs over the landed person feed and raw feed files.

Each job builds a streaming query, runs it, and returns a batch DataFrame of
its output. Every query keeps its progress in a checkpoint folder: a stopped
query restarted on the same folders resumes where it stopped, and its sinks
receive each row once. File sinks are exactly-once through their metadata
log; ``foreachBatch`` sinks are written so that replaying an epoch rewrites
the same result (complete-mode results overwrite, loads skip logged batches).

By default a query drains what has landed and stops (``availableNow``); pass
a processing-time trigger to keep it running. Stateful steps without an event
time bound (deduplication of redeliveries, distinct people) keep their keys
in the state store for good; on large feeds run them with the RocksDB state
store provider.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.quality import flag_rules
from recordflow.operators.reports import count_by
from recordflow.plans import files, loads
from recordflow.plans.warehouse import Warehouse
from recordflow.schemas import RAW_FIELDS
from recordflow.sources.concat_json import parse_feed_files
from recordflow.functions.text import strip_spaces


@dataclass
class StreamFolders:
    """Checkpoint and output folders of one streaming job under a shared root."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/output/{name}"


def read_landed(
    spark: SparkSession, folder: str, file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` whose names match ``file_pattern``."""
    schema = spark.read.option("pathGlobFilter", file_pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, trigger: dict | None) -> StreamingQuery:
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
    return query


def drop_redeliveries(stream: DataFrame, folders: StreamFolders, trigger: dict | None = None) -> DataFrame:
    """First arrival of each (source_file, record_no); later arrivals are dropped."""
    name = "first_arrivals"
    writer = (
        stream.dropDuplicates(["source_file", "record_no"])
        .writeStream.format("parquet")
        .option("checkpointLocation", folders.checkpoint(name))
        .option("path", folders.output(name))
        .outputMode("append")
    )
    _run(writer, trigger)
    return stream.sparkSession.read.schema(stream.schema).parquet(folders.output(name))


def quarantine_rejects(stream: DataFrame, folders: StreamFolders, trigger: dict | None = None) -> DataFrame:
    """Rejected rows in raw form as JSON Lines, one folder per batch, as they arrive."""
    name = "validation"
    rejects = flag_rules(stream).where("rejected").select("batch_id", *RAW_FIELDS)
    writer = (
        rejects.writeStream.format("json")
        .partitionBy("batch_id")
        .option("checkpointLocation", folders.checkpoint(name))
        .option("path", folders.output(name))
        .outputMode("append")
    )
    _run(writer, trigger)
    return stream.sparkSession.read.schema(rejects.schema).json(folders.output(name)).select("batch_id", *RAW_FIELDS)


def _complete_to(path: str):
    def write(result: DataFrame, epoch_id: int) -> None:
        result.write.mode("overwrite").parquet(path)

    return write


def quality_by_hour(stream: DataFrame, folders: StreamFolders, trigger: dict | None = None) -> DataFrame:
    """Rows and rejected rows per one-hour window of created_at; late rows update old windows.

    No watermark is set, so no row is ever dropped as late; the state is one
    row per hour seen.
    """
    name = "quality_by_hour"
    counts = (
        flag_rules(stream)
        .where(F.col("created_at").isNotNull())
        .groupBy(F.window("created_at", "1 hour").alias("w"))
        .agg(F.count("*").alias("rows"), F.count(F.when(F.col("rejected"), F.lit(1))).alias("rejected_rows"))
        .select(F.col("w.start").alias("window_start"), "rows", "rejected_rows")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_complete_to(folders.output(name)))
        .option("checkpointLocation", folders.checkpoint(name))
    )
    _run(writer, trigger)
    return stream.sparkSession.read.parquet(folders.output(name))


LATENESS = "72 hours"


def quality_by_hour_bounded(stream: DataFrame, folders: StreamFolders, trigger: dict | None = None) -> DataFrame:
    """Counts of ``quality_by_hour`` with running counts only for recent hours; later rows still count.

    Hours within ``LATENESS`` of the newest row are open: their running counts are
    carried from one trigger to the next. An hour that falls out of the bound is
    added to the stored results, and so are rows that come for it afterwards. Both
    are written under the trigger's number, so a trigger that is repeated after a
    stop replaces what it wrote. ``late_rows`` were created longer than ``LATENESS`` before
    the time that their batch is named after.
    """
    spark, root = stream.sparkSession, folders.output("quality_by_hour_bounded")
    counts = ["rows", "rejected_rows", "late_rows"]
    schema = "window_start timestamp, rows bigint, rejected_rows bigint, late_rows bigint"
    total = lambda df: df.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in counts])
    batch_time = F.try_to_timestamp(F.concat("batch_id", F.lit(" +0000")), F.lit("yyyyMMdd_HHmmss XX"))
    late = F.coalesce(F.col("created_at") < batch_time - F.expr(f"INTERVAL {LATENESS}"), F.lit(False))

    def add(rows: DataFrame, epoch: int) -> None:
        arrived = (
            flag_rules(rows)
            .where(F.col("created_at").isNotNull())
            .groupBy(F.window("created_at", "1 hour")["start"].alias("window_start"))
            .agg(F.count("*").alias("rows"), F.count(F.when(F.col("rejected"), 1)).alias("rejected_rows"), F.count(F.when(late, 1)).alias("late_rows"))
        )
        if epoch:
            arrived = arrived.unionByName(spark.read.schema(schema).parquet(f"{root}/open/epoch={epoch - 1}"))
        hours = total(arrived).persist()
        newest = hours.agg(F.max("window_start")).first()[0]
        is_open = F.col("window_start") >= F.lit(newest) - F.expr(f"INTERVAL {LATENESS}")
        hours.where(~is_open).write.mode("overwrite").parquet(f"{root}/closed/epoch={epoch}")
        hours.where(is_open).write.mode("overwrite").parquet(f"{root}/open/epoch={epoch}")
        hours.unpersist()

    _run(stream.writeStream.foreachBatch(add).option("checkpointLocation", folders.checkpoint("quality_by_hour_bounded")), trigger)
    last = max(map(int, files.partition_dirs(spark, f"{root}/open", "epoch")), default=None)
    if last is None:
        return spark.createDataFrame([], schema)
    closed = [f"{root}/closed/epoch={epoch}" for epoch in range(last + 1)]
    return total(spark.read.schema(schema).parquet(*closed, f"{root}/open/epoch={last}"))


def people_by_country(
    stream: DataFrame, postcodes: DataFrame, folders: StreamFolders, trigger: dict | None = None
) -> DataFrame:
    """Distinct valid people per country, kept current as the feed streams in.

    People are deduplicated on their raw fields in the state store and
    counted per space-free postcode; each trigger joins those counts to the
    static postcode rows and rewrites the country totals.
    """
    name = "people_by_country"
    per_postcode = (
        flag_rules(stream)
        .where(~F.col("rejected"))
        .dropDuplicates(["email", "givenName", "familyName", "sex", "dateOfBirth", "address"])
        .select(strip_spaces(F.col("address.postcode")).alias("postcode"))
        .where(F.col("postcode").isNotNull())
        .groupBy("postcode")
        .agg(F.count("*").alias("people"))
    )
    out = folders.output(name)

    def write(counts: DataFrame, epoch_id: int) -> None:
        count_by(counts, postcodes, "country", "people_count").write.mode("overwrite").parquet(out)

    writer = per_postcode.writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", folders.checkpoint(name)
    )
    _run(writer, trigger)
    return stream.sparkSession.read.parquet(out)


def batch_quality_metrics(stream: DataFrame, folders: StreamFolders, trigger: dict | None = None) -> DataFrame:
    """Per-batch quality counts of feed_quality_metrics, maintained while the feed streams in.

    Two queries share the source: additive counts per batch, and the count
    of distinct valid rows per batch after deduplication in the state store,
    so duplicates are found whatever the arrival order.
    """
    flagged = flag_rules(stream)
    additive = flagged.groupBy("batch_id").agg(
        F.count("*").alias("input_rows"),
        F.count(F.when(F.col("breaks_mandatory"), F.lit(1))).alias("mandatory_failures"),
        F.count(F.when(F.col("breaks_format"), F.lit(1))).alias("format_failures"),
        F.count(F.when(F.col("rejected"), F.lit(1))).alias("rejected_rows"),
    )
    distinct_valid = (
        flagged.where(~F.col("rejected"))
        .dropDuplicates(["batch_id", *RAW_FIELDS])
        .groupBy("batch_id")
        .agg(F.count("*").alias("clean_rows"))
    )
    for name, result in (("batch_counts", additive), ("batch_clean_rows", distinct_valid)):
        writer = result.writeStream.outputMode("complete").foreachBatch(_complete_to(folders.output(name))).option(
            "checkpointLocation", folders.checkpoint(name)
        )
        _run(writer, trigger)
    spark = stream.sparkSession
    counts = spark.read.parquet(folders.output("batch_counts"))
    clean = spark.read.parquet(folders.output("batch_clean_rows"))
    return counts.join(clean, "batch_id", "left").select(
        "batch_id",
        "input_rows",
        "mandatory_failures",
        "format_failures",
        "rejected_rows",
        (F.col("input_rows") - F.col("rejected_rows") - F.coalesce(F.col("clean_rows"), F.lit(0))).alias(
            "duplicates_removed"
        ),
        F.coalesce(F.col("clean_rows"), F.lit(0)).alias("clean_rows"),
    )


def parse_landed_files(stream: DataFrame, folders: StreamFolders, trigger: dict | None = None) -> DataFrame:
    """Parse raw feed files as they land and append their records to a raw records table."""
    name = "raw_records"
    records = parse_feed_files(stream, rebalance=False)
    writer = (
        records.writeStream.format("parquet")
        .option("checkpointLocation", folders.checkpoint(name))
        .option("path", folders.output(name))
        .outputMode("append")
    )
    _run(writer, trigger)
    return stream.sparkSession.read.schema(records.schema).parquet(folders.output(name))


class SplitBatch(ValueError):
    """More rows arrived of a batch that the stream has already loaded."""


def load_users(
    stream: DataFrame, wh: Warehouse, secret: str, folders: StreamFolders, trigger: dict | None = None
) -> StreamingQuery:
    """Load each arriving feed batch into the users table, once, in arrival order.

    The load log names the stream and epoch that loaded a batch. An epoch
    replayed after a restart therefore loads nothing twice, and batches loaded by
    other means are skipped. The rows of a batch must arrive in one trigger:
    when an earlier epoch has loaded a part of it, the query fails with
    ``SplitBatch`` rather than lose the rest. A merge cardinality conflict fails
    the query too; batches before it stay committed.
    """
    checkpoint = folders.checkpoint("load_users")

    def apply(rows: DataFrame, epoch_id: int) -> None:
        origin = f"{checkpoint}#{epoch_id}"
        earlier = wh.current_log().where(F.col("origin").startswith(f"{checkpoint}#") & (F.col("origin") != origin))
        split = rows.join(earlier.select("batch_id"), "batch_id", "left_semi").select("batch_id").first()
        if split:
            raise SplitBatch(f"batch {split['batch_id']} arrived in several triggers; its first part is loaded already")
        pending = rows.join(wh.committed_batches(), "batch_id", "left_anti")
        loads.load_feed(wh, pending, secret, resume=True, origin=origin)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _run(writer, trigger)
