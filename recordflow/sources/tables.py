"""Readers of the landed tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class LandedTables:
    """The input tables of a deployment, each read lazily from ``{folder}/{name}.parquet``.

    Reads go through the Parquet source, so filters and column selections of
    later steps reach the scan (pushed filters, pruned read schema).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def person_feed(self) -> DataFrame:
        return self.read("person_feed")

    @property
    def feed_files(self) -> DataFrame:
        return self.read("feed_files")

    @property
    def postcode_lookup(self) -> DataFrame:
        return self.read("postcode_lookup")

    @property
    def person_store(self) -> DataFrame:
        return self.read("person_store")

    @property
    def match_labels(self) -> DataFrame:
        return self.read("match_labels")
