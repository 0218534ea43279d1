"""Corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds ``documents``, ``benchmark``, ``conversations`` and
``embeddings``, one Parquet dataset each. Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import (
    bpe,
    chat_format,
    credentials,
    decontamination,
    filter_audit,
    fingerprints,
    jaccard_join,
    language_mixture,
    licenses,
    personal_data,
    vector_tree,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, parted by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer's vocabulary file, by default the word-end BPE one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, and whether that is too much."""
    found = decontamination.benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count, and digests of its token ids and of their decoded text."""
    words = vocabulary()
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), words).drop("text")
    return bpe.decode(encoded, words).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_mixture.learn(docs.where(~held_out))
    found = language_mixture.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "lang_shares")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document, and how many of them look live."""
    found = credentials.find_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(credentials.BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind) for kind in credentials.BASE_KINDS],
        F.sha2(_span_list(base), 256).alias("base_sha256"),
        _span_list(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and learned text, read back from its formatted text."""
    chats = chat_format.read_chats(chat_format.format_chats(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id."""
    return vector_tree.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in each document."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.BASE_KINDS],
        F.sha2(_span_list(base), 256).alias("base_sha256"),
        _span_list(F.col("spans")).alias("spans"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove, alone and at each step of every order."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of each vector, a row for each."""
    rows = _table(spark, data_dir, "embeddings")
    model = whitening.fit(rows, "embedding", components=32)
    if model is None:
        return spark.createDataFrame(
            [],
            "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double",
        )
    error = whitening.identity_error(rows, "embedding", model)
    found = whitening.whiten(rows, "vec_id", "embedding", model)
    explained = F.array(*[F.lit(e) for e in model.explained]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def compare_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of each text and its edited form, and how alike it is to that and to the next text.

    ``texts`` holds ``doc_id``, ``text``, ``edited``, and the fingerprints ``own`` and ``next``.
    """
    compared = texts.withColumn("changed", fingerprints.fingerprint(F.col("edited")))
    return compared.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
