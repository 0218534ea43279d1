"""Prepare a corpus for language-model training, from raw documents to tokens.

Each stage takes the documents that the one before it kept. Rows that share a
``doc_id`` are one document: they stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import bpe, credentials, decontamination, jaccard_join, language_mixture
from recordflow.llm.queries import vocabulary
from recordflow.plans.files import staged


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language; label those that had no language.

    Null texts and texts without a letter have none.
    """
    found = language_mixture.identify(docs, language_mixture.learn(docs)).where("lang_pred != 'und'")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once.

    Near copies share 80% of their runs of five words, directly or through others.
    Texts without words are no copies. Documents without an id all stay.
    """
    copies = jaccard_join.near_duplicates(docs, width=5, numerator=80).where("doc_id != component_id")
    kept = _without(docs, copies)
    repeated = kept.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat too much of the benchmark; texts without words repeat nothing."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    found = decontamination.benchmark_overlap(docs, benchmark)
    return _without(docs, found.where(decontamination.is_contaminated()))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the values of credentials that look live; every document stays."""
    return credentials.mask_live_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to; null and empty texts have none.

    The ids are stored before they are decoded: otherwise each task would need two Python
    workers at once, and all of them would keep their memory during later work.
    """
    words = vocabulary()
    encoded = bpe.encode(docs, words).select("doc_id", "lang", "source", "token_ids")
    return bpe.decode(staged(encoded, "token-ids"), words)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
