"""Secrets in texts, judged by who else holds them.

Patterns find candidates in every text. A credential that was pasted into one
project looks just like the sample key that half the web has copied, so each
candidate value is counted over the whole corpus, by its hash: in how many
repositories and with how many owners it stands. Values that few repositories of
few owners hold look live; widely copied ones are examples. Bare random-looking
strings, which no keyword vouches for, are reported only where they look live.

Everything runs as DataFrame expressions. Positions come from marking the matches
in the text with control characters, splitting at the marks and summing the
lengths of the parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.plans.files import staged

#: A value with more owners than this is a copied example.
FEW_OWNERS = 3
#: So is a value that stands in more repositories than this, whoever owns them.
FEW_REPOSITORIES = 10
#: A value with fewer different characters than this is a placeholder.
VARIED = 6

#: Kind, shortest value, and a pattern of two groups: what leads to the value, and the value.
PATTERNS = [
    (
        "assign",
        6,
        r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
    ),
    ("access", 20, r"()(AKIA[A-Z0-9]{16,})"),
    ("hex", 24, r"()([0-9a-f]{24,})"),
    ("opaque", 32, r"()((?<![A-Za-z0-9+/_.=-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{32,})"),
]
BASE_KINDS = ["assign", "access", "hex"]
_EDGE, _VALUE, _OTHER = "\x01", "\x02", "\x03"


def _pieces(text: str, kind: str, pattern: str) -> Column:
    """The text cut at its matches: matches stand at the odd places, with their values."""
    clear = F.translate(text, _EDGE + _VALUE, _OTHER + _OTHER)  # no pattern tells these apart
    cut = F.split(F.regexp_replace(clear, pattern, f"{_EDGE}$1{_VALUE}$2{_EDGE}"), _EDGE, -1)
    piece = lambda p, i: F.struct(
        F.lit(kind).alias("kind"),
        i.alias("place"),
        (F.length(p) - i % 2).cast("bigint").alias("length"),
        F.when(i % 2 == 1, F.substring_index(p, _VALUE, -1)).alias("value"),
    )
    return F.transform(cut, piece)


def find_secrets(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source"
) -> DataFrame:
    """Every secret of every text, with the spread of its value over the corpus.

    Returns a row per input row: ``doc_id``, ``row_key`` (a hash of the row) and
    ``secrets``, an array in the order of ``start``, then kind as in ``PATTERNS``.
    Each entry has ``start``, ``value_start`` and ``end`` (characters, end exclusive),
    ``kind``, ``repositories`` and ``owners`` (how many hold the value) and ``live``
    (few of either, and no placeholder). Null and empty texts hold none. Repeated rows give
    repeated results and count once; a missing repository or owner counts as none.
    Other columns are ignored.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(repository).alias("repository"),
        F.col(owner).alias("owner"),
        F.xxhash64(doc_id, repository, owner, text).alias("row_key"),
        F.col(text).alias("text"),
    )
    any_kind = "|".join(pattern for _, _, pattern in PATTERNS)
    suspects = rows.where(F.col("text").rlike(any_kind))
    pieces = suspects.select(
        "row_key", "repository", "owner", F.explode(F.concat(*[_pieces("text", k, p) for k, _, p in PATTERNS])).alias("p")
    ).select("row_key", "repository", "owner", "p.*")
    so_far = Window.partitionBy("row_key", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shortest = F.create_map(*[F.lit(x) for kind, least, _ in PATTERNS for x in (kind, least)])
    varied = F.size(F.array_distinct(F.split("value", ""))) >= VARIED
    found = staged(
        pieces.dropDuplicates(["row_key", "kind", "place"])
        .withColumn("end", F.sum("length").over(so_far))
        .where(F.col("value").isNotNull() & (F.length("value") >= shortest[F.col("kind")]))
        .select(
            "row_key",
            "repository",
            "owner",
            "kind",
            (F.col("end") - F.col("length")).alias("start"),
            (F.col("end") - F.length("value")).alias("value_start"),
            "end",
            F.sha2("value", 256).alias("value_hash"),
            varied.alias("varied"),
        ),
        "secret-candidates",
    )
    spread = found.groupBy("value_hash").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )
    rank = F.array_position(F.array(*[F.lit(k) for k, _, _ in PATTERNS]), F.col("kind"))
    few = (F.col("owners") <= FEW_OWNERS) & (F.col("repositories") <= FEW_REPOSITORIES)
    judged = (
        found.join(spread, "value_hash")
        .withColumn("live", few & F.col("varied"))
        .where(F.col("kind").isin(BASE_KINDS) | F.col("live"))
        .groupBy(F.col("row_key").alias("_key"))
        .agg(
            F.array_sort(
                F.collect_list(F.struct("start", rank.alias("rank"), "value_start", "end", "kind", "repositories", "owners", "live"))
            ).alias("secrets")
        )
    )
    out = rows.select("doc_id", "row_key").join(judged, F.col("row_key") == F.col("_key"), "left")
    entry = lambda s: F.struct(*[s[c].alias(c) for c in ("start", "value_start", "end", "kind", "repositories", "owners", "live")])
    none = F.array().cast("array<struct<start: bigint, value_start: bigint, end: bigint, kind: string, repositories: bigint, owners: bigint, live: boolean>>")
    return out.select(F.col("doc_id").alias(doc_id), "row_key", F.coalesce(F.transform("secrets", entry), none).alias("secrets"))


def _masked(text: Column, live: Column) -> Column:
    """The text with the values of the given findings replaced; findings that overlap leave one mask."""

    def mask(done: Column, s: Column) -> Column:
        between = F.substring(text, done["upto"] + 1, F.greatest(s["value_start"] - done["upto"], F.lit(0)).cast("int"))
        masked = F.when(s["value_start"] >= done["upto"], F.concat(done["text"], between, F.lit("[secret]"))).otherwise(done["text"])
        return F.struct(F.greatest(done["upto"], s["end"].cast("int")).alias("upto"), masked.alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(text, done["upto"] + 1, F.length(text)))
    by_value = F.array_sort(F.transform(live, lambda s: F.struct(s["value_start"].alias("value_start"), s["end"].alias("end"))))
    return F.aggregate(by_value, F.struct(F.lit(0).alias("upto"), F.lit("").alias("text")), mask, rest)


def mask_live_secrets(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source"
) -> DataFrame:
    """The same rows with the value of every live-looking secret replaced by ``[secret]``.

    Copied examples, placeholders and all other text stay as they are, as do null
    and empty texts.
    """
    found = find_secrets(docs, doc_id=doc_id, text=text, repository=repository, owner=owner)
    live = found.select("row_key", F.filter("secrets", lambda s: s["live"]).alias("live")).where(F.size("live") > 0)
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(doc_id, repository, owner, text).alias("row_key"))
    joined = keyed.join(live.dropDuplicates(["row_key"]), "row_key", "left")
    body = F.col("row")[text]
    masked = F.when(F.col("live").isNotNull(), _masked(body, F.col("live"))).otherwise(body)
    return joined.select(*[masked.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
