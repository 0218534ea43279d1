"""Text sources: the postcode lookup CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header row; every column is text, bound by name.

    No schema is inferred, so codes such as ``doterm`` keep their raw text and
    are typed later by the transformation.
    """
    return spark.read.option("header", True).option("inferSchema", False).csv(path)
