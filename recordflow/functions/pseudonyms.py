"""Keyed pseudonyms built from native Spark expressions.

h(kind, v) is the lower-case hex HMAC-SHA-256 (RFC 2104) under the secret of
the UTF-8 text ``kind + ':' + v``. The two padded keys are derived on the
driver from the secret; the hashing itself runs inside whole-stage codegen as
two nested ``sha2`` calls, with no Python on the executors.

* name:   first 16 hex digits of h('name', v), 0-9a-f mapped to a-p, first
          letter upper-cased (64 bits, so the merge key almost never collides)
* email:  hex digits 1-16 of h('email', v), '@', digits 17-24, '.example'
* street: the name scheme on h('street', v), followed by ' Street'
* date:   a keyed permutation of 65,536 day offsets from 1900-01-01, one-to-one
          over any 179-year span (the prefix cipher of Black and Rogaway,
          "Ciphers with Arbitrary Finite Domains", 2002)

NULL in gives NULL out. The output is pseudonymous, not anonymous: sex and
postcode stay clear, and the padded keys can be read from query plans.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

log = logging.getLogger(__name__)

SECRET_CONF = "spark.recordflow.pseudonymKey"
# Development key the sample tables were pseudonymised under; production runs
# set spark.recordflow.pseudonymKey instead.
DEVELOPMENT_SECRET = "fixture-key"

# The key that a re-keyed table moves to, and its development value.
NEXT_SECRET_CONF = "spark.recordflow.nextPseudonymKey"
NEXT_DEVELOPMENT_SECRET = "next-key"

DATE_DOMAIN = 65536
DATE_ORIGIN = "1900-01-01"
_HEX = "0123456789abcdef"
_LETTERS = "abcdefghijklmnop"


def _secret(spark: SparkSession, setting: str, development: str) -> str:
    secret = spark.conf.get(setting, None)
    if secret:
        return secret
    log.warning("%s is unset; using the development key", setting)
    return development


def session_secret(spark: SparkSession) -> str:
    return _secret(spark, SECRET_CONF, DEVELOPMENT_SECRET)


def next_secret(spark: SparkSession) -> str:
    return _secret(spark, NEXT_SECRET_CONF, NEXT_DEVELOPMENT_SECRET)


def _pads(secret: str) -> tuple[bytes, bytes]:
    key = secret.encode("utf-8")
    if len(key) > 64:
        key = hashlib.sha256(key).digest()
    key = key.ljust(64, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_hex(secret: str, kind: str, value: Column) -> Column:
    """Hex HMAC-SHA-256 of ``kind:value`` under the secret; NULL for NULL."""
    inner_pad, outer_pad = _pads(secret)
    message = F.encode(F.concat(F.lit(kind + ":"), value), "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), message), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)


def _letters(hex_digits: Column) -> Column:
    word = F.translate(hex_digits, _HEX, _LETTERS)
    return F.concat(F.upper(F.substring(word, 1, 1)), F.substring(word, 2, 15))


def pseudonym_name(secret: str, value: Column) -> Column:
    return _letters(F.substring(hmac_hex(secret, "name", value), 1, 16))


def pseudonym_email(secret: str, value: Column) -> Column:
    h = hmac_hex(secret, "email", value)
    return F.concat(F.substring(h, 1, 16), F.lit("@"), F.substring(h, 17, 8), F.lit(".example"))


def pseudonym_street(secret: str, value: Column) -> Column:
    word = _letters(F.substring(hmac_hex(secret, "street", value), 1, 16))
    return F.concat(word, F.lit(" Street"))


_PERMUTATIONS: dict[tuple[str, str], DataFrame] = {}


def date_permutation(spark: SparkSession, secret: str) -> DataFrame:
    """The keyed permutation of day offsets, built once per application and key.

    The table depends only on the key, so it is computed on first use and
    kept in executor memory (about 0.5 MB); a lost block is recomputed from
    its lineage like any cached data.
    """
    memo = (spark.sparkContext.applicationId, hashlib.sha256(secret.encode("utf-8")).hexdigest())
    cached = _PERMUTATIONS.get(memo)
    if cached is None:
        cached = _build_date_permutation(spark, secret).persist()
        _PERMUTATIONS[memo] = cached
    return cached


def _build_date_permutation(spark: SparkSession, secret: str) -> DataFrame:
    """The keyed permutation of day offsets: (offset, rank) for offsets 0-65535.

    Offsets are ranked by h('date', offset in decimal), first rank 0. The
    ranking is exact and distributed: the first two hex digits split the
    table into 256 buckets; a bucket's base is the number of offsets in lower
    buckets and the rank adds the position inside the bucket. The table has a
    fixed 65,536 rows whatever the data size, so it is safe to broadcast.
    """
    hashed = spark.range(DATE_DOMAIN).select(
        F.col("id").cast("int").alias("offset"),
        hmac_hex(secret, "date", F.col("id").cast("string")).alias("h"),
    ).withColumn("bucket", F.substring("h", 1, 2))
    sizes = hashed.groupBy("bucket").agg(F.count("*").alias("n"))
    # 256 rows at most, whatever the data: one small task.
    bases = sizes.select(
        "bucket",
        (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("base"),
    )
    within = Window.partitionBy("bucket").orderBy("h")
    return (
        hashed.join(F.broadcast(bases), "bucket")
        .select(
            "offset",
            (F.col("base") + F.row_number().over(within) - 1).cast("int").alias("rank"),
        )
    )


def pseudonymize_dates(
    df: DataFrame, column: str, secret: str, spark: SparkSession | None = None
) -> DataFrame:
    """Replace a DATE column by its keyed pseudonym, still a DATE; NULL stays NULL.

    The date d maps to 1900-01-01 plus the rank of pmod(d - 1900-01-01, 65536).
    The lookup is a broadcast left join to the fixed-size permutation table.
    """
    spark = spark or df.sparkSession
    perm = date_permutation(spark, secret).withColumnRenamed("offset", "_offset")
    origin = F.to_date(F.lit(DATE_ORIGIN))
    cols = df.columns
    keyed = df.withColumn("_offset", F.pmod(F.datediff(F.col(column), origin), F.lit(DATE_DOMAIN)))
    joined = keyed.join(F.broadcast(perm), "_offset", "left")
    return joined.select(
        *[
            F.date_add(origin, F.col("rank")).alias(c) if c == column else F.col(c)
            for c in cols
        ]
    )
