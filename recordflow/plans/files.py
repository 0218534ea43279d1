"""Small file-system operations on the cluster's file system (HDFS, object stores, local).

They go through the Hadoop FileSystem of the session, so paths work with any
scheme Spark itself can write to.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by the cluster.

    When it is unset and Spark runs in local mode, a private folder is made
    and set; on a cluster an unset folder is an error, since a machine-local
    folder would not be seen by the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recordflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared folder and read it back.

    Later steps then start from the written rows: the work behind them runs
    once, plans stay short, and a lost executor costs no recomputation.
    """
    path = f"{shared_folder(df.sparkSession)}/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``staged``, for a large table that only the steps of a ``with`` block read; then it is removed."""
    spark, path = df.sparkSession, f"{shared_folder(df.sparkSession)}/held/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_own(spark, path)


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, so that two spellings of one place compare equal."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Put the marker of a finished output into a folder."""
    fs, p = _fs(spark, f"{folder}/_SUCCESS")
    fs.create(p).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_SUCCESS")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def subfolders(spark: SparkSession, path: str, prefix: str) -> dict[str, str]:
    """The folders directly under a path whose names start with a prefix, by name."""
    fs, p = _fs(spark, path)
    found = fs.listStatus(p) if fs.exists(p) else []
    named = {s.getPath().getName(): s.getPath().toString() for s in found if s.isDirectory()}
    return {name: folder for name, folder in named.items() if name.startswith(prefix)}


def partition_dirs(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Map each value of a Hive-style partition folder ``column=value`` to its path."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return {}
    out = {}
    prefix = column + "="
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out[unquote(name[len(prefix):])] = status.getPath().toString()
    return out
