"""Connected components of records linked through shared keys.

Records and keys form a bipartite graph: a record links to each of its keys
(a normalised email, an exact name-and-birth-date triple, a learned match).
Components are found by minimum-label propagation with pointer jumping:
every key takes the smallest label of its records, every record the smallest
label of its keys and then the label of its label, until no label changes.
Each round is two grouped minimums and three equi-joins, so a key shared by
a huge number of records is folded by the map-side partial aggregate rather
than collected, and adaptive skew handling splits a label held by a huge
component; no pairs of records are ever formed. The edges are written once
and the label table each round into the session's checkpoint folder and read
back, so no round recomputes the input, the plan stays the same size however
many rounds run, and a lost executor costs one round at most.
"""

from __future__ import annotations

import itertools
import logging
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.text import ascii_lower
from recordflow.plans import files

log = logging.getLogger(__name__)

PERSON_FIELDS = ["email", "givenName", "familyName", "sex", "dateOfBirth", "address"]


class _RoundTables:
    """Tables written between rounds under the session's checkpoint folder.

    Each round reads the previous round's table afresh, so the query plan
    does not grow with the number of rounds; a folder is removed once the
    next round has been written from it.
    """

    def __init__(self, spark):
        self.spark = spark
        self.root = f"{files.shared_folder(spark)}/components-{uuid.uuid4().hex}"
        self.count = 0
        self.previous = None

    def put(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/t{self.count:04d}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def advance(self, df: DataFrame) -> DataFrame:
        """Write the next label table and drop the one before the current."""
        out = self.put(df)
        if self.previous is not None:
            files.remove_own(self.spark, self.previous)
        self.previous = f"{self.root}/t{self.count - 1:04d}"
        return out


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, label) for every node sharing a key with another; label = smallest node in its component.

    Nodes whose keys all come in one edge only are not listed: each is a
    component of its own.

    Each round propagates the smallest label through the keys, then jumps
    pointers: a node also takes the label of the node its label names, which
    halves chains each round, so rounds grow with the logarithm of the
    longest chain rather than its length. Nodes must be orderable (a struct
    orders by its fields in turn). Labels only ever fall, so the rounds end.
    """
    tables = _RoundTables(edges.sparkSession)
    # A key that comes once links nothing: dropping it first leaves only the nodes
    # that share something, usually a small part of all nodes. Nodes left out
    # are their own component; callers give them their own label.
    edges = edges.select(node, key)
    repeated = edges.groupBy(key).agg(F.count("*").alias("_edges")).where(F.col("_edges") >= 2)
    edges = tables.put(edges.join(repeated.select(key), key, "left_semi").select(node, key).distinct())
    labels = tables.put(edges.select(node).distinct().withColumn("label", F.col(node)))
    for round_no in itertools.count(1):
        key_min = edges.join(labels, node).groupBy(key).agg(F.min("label").alias("key_label"))
        offered = edges.join(key_min, key).groupBy(node).agg(F.min("key_label").alias("offered"))
        stepped = labels.join(offered, node, "left").select(
            node,
            F.col("label").alias("before"),
            F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label"),
        )
        parents = stepped.select(F.col(node).alias("_parent"), F.col("label").alias("_parent_label"))
        jumped = stepped.join(parents, stepped["label"] == parents["_parent"], "left").select(
            node,
            "before",
            F.least(F.col("label"), F.coalesce(F.col("_parent_label"), F.col("label"))).alias("label"),
        )
        updated = tables.advance(jumped.withColumn("moved", F.col("label") < F.col("before")).drop("before"))
        moved = updated.where("moved").limit(1).count()
        labels = updated.drop("moved")
        log.info("components round %d: labels moved=%d", round_no, moved)
        if moved == 0:
            return labels


def numbered_rows(valid: DataFrame) -> DataFrame:
    """The person fields of valid feed rows with a number for each record, written once.

    Rows that share (source_file, record_no) are one record and have one ``node``;
    ``row`` equals it in the row with the smallest fields, which stands for the record.
    Numbers are much cheaper to join and to take minimums of than names of files.
    """
    order = Window.partitionBy("source_file", "record_no").orderBy(F.struct(*PERSON_FIELDS))
    rows = valid.select("source_file", "record_no", *PERSON_FIELDS, F.monotonically_increasing_id().alias("row"))
    return files.staged(rows.withColumn("node", F.first("row").over(order)), "numbered-rows")


def record_links(rows: DataFrame) -> DataFrame:
    """Edges (node, key) of numbered rows: shared email, or shared name and birth date.

    Emails compare after lower-casing ASCII letters; the triple compares
    exactly and only when all three parts are present. The lengths in its key
    tell where each part ends.
    """
    email = F.concat(F.lit("e:"), ascii_lower(F.col("email")))
    triple = F.concat(
        F.lit("t:"), F.length("givenName"), F.lit(":"), F.length("familyName"), F.lit(":"), "givenName", "familyName", "dateOfBirth"
    )
    return rows.select("node", F.explode(F.array_compact(F.array(email, triple))).alias("key"))


def link_records(valid: DataFrame) -> DataFrame:
    """One row per valid record: its person fields, and the number of its ``cluster`` of exact links."""
    rows = numbered_rows(valid)
    labels = connected_components(record_links(rows))
    records = rows.where(F.col("row") == F.col("node")).drop("row")
    return records.join(labels, "node", "left").select(
        "source_file", "record_no", *PERSON_FIELDS, F.coalesce("label", "node").alias("cluster")
    )


def named_groups(records: DataFrame, group: str, name: str) -> DataFrame:
    """Each record with the smallest record of its group and the group's size, in columns that begin with ``name``."""
    groups = records.groupBy(group).agg(
        F.min(F.struct("source_file", "record_no")).alias("_first"), F.count("*").alias(f"{name}_size")
    )
    return records.join(groups, group).select(
        "source_file",
        "record_no",
        F.col("_first.source_file").alias(f"{name}_file"),
        F.col("_first.record_no").alias(f"{name}_record_no"),
        f"{name}_size",
    )


def person_clusters(valid: DataFrame, linked: DataFrame | None = None) -> DataFrame:
    """One row per valid record with its cluster's smallest record and the cluster size.

    ``linked`` is what ``link_records`` made of the same rows, if that is at hand.
    """
    linked = link_records(valid) if linked is None else linked
    return named_groups(linked.select("source_file", "record_no", "cluster"), "cluster", "cluster")
