"""Concatenated-JSON person files: split into objects, parse with the fixed schema.

A landed file holds top-level JSON objects one after another with no commas or
enclosing array: pretty-printed with LF or CRLF line ends and space or tab
indents, one object per line, or mixed. An object starts at a '{' that begins a
line and runs up to the next line that begins with '{', or the end of the file.
A JSON string cannot hold a raw line break, so braces inside values never start
an object.

Files on disk are read in splits that break between objects. Contents held in a
table are split by one regular expression and ``posexplode``, and the objects are
then rebalanced across tasks, so one very large file does not leave its parsing to
a single task. Parsing is ``from_json`` with strict JSON
options; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.rules import failed_rules
from recordflow.schemas import RAW_FIELDS, RAW_PERSON_SCHEMA

OBJECT_BREAK = r"\n(?=\{)"
CORRUPT = "_corrupt_record"
KNOWN_FIELDS = ["email", "givenName", "familyName", "sex", "dateOfBirth", "address"]

# Standard JSON only: Spark's defaults would also accept single quotes and NaN.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_STRICT = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}

_PARSE_SCHEMA = T.StructType(RAW_PERSON_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])


def split_objects(files: DataFrame, keep: list[str], rebalance: bool = True) -> DataFrame:
    """One row per object: the ``keep`` columns, ``object_no`` from 1 and ``text``.

    ``text`` runs from the object's opening '{' up to, not including, the line
    break before the next object. Text before the first object start and
    empty files yield nothing.
    """
    pieces = F.filter(F.split(F.col("content"), OBJECT_BREAK), lambda p: p.startswith("{"))
    objects = files.select(*keep, F.posexplode(pieces).alias("pos", "text")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("object_no"), "text"
    )
    return objects.hint("rebalance") if rebalance else objects


def is_valid_object(text: Column) -> Column:
    """True when the text is one JSON object with nothing after it, whatever its fields hold.

    The text is put into an object of two fields. Text that closes the outer object
    early, or adds to it, changes its fields.
    """
    outer = F.from_json(F.concat(F.lit('{"object":'), text, F.lit(',"end":0}')), "map<string, string>", _STRICT)
    return F.coalesce(F.map_keys(outer) == F.array(F.lit("object"), F.lit("end")), F.lit(False))


def parse_objects(objects: DataFrame) -> DataFrame:
    """Apply the raw person schema to each object's text, permissively.

    A missing field or JSON null gives NULL, an unknown field is dropped, a
    number in a text field becomes its JSON text, an ``address`` that is no object
    gives NULL and leaves the other fields. An object that is not valid
    JSON gives ``parsed`` false and every field NULL.
    """
    record = F.from_json(F.col("text"), _PARSE_SCHEMA, JSON_OPTIONS)
    keep = [c for c in objects.columns if c != "text"]
    with_record = objects.select(*keep, "text", record.alias("_r"))
    ok = is_valid_object(F.col("text"))
    return with_record.select(
        *keep,
        ok.alias("parsed"),
        *[F.when(ok, F.col("_r")[name]).alias(name) for name in RAW_FIELDS],
    )


def parse_feed_files(files: DataFrame, rebalance: bool = True) -> DataFrame:
    """Raw feed files to one record per object with the fixed raw person schema."""
    objects = split_objects(files, ["file_id", "batch_id"], rebalance=rebalance)
    return parse_objects(objects).select(
        "file_id", "batch_id", "object_no", "parsed", *RAW_FIELDS
    )


def _raw_text() -> Column:
    """An object's text without trailing white space."""
    return F.regexp_replace(F.col("text"), r"\s+\z", "")


def feed_file_rejects(files: DataFrame) -> DataFrame:
    """Objects that a load would reject, with their own text and every reason.

    An object that is not valid JSON has the single reason ``not_json``; the others
    name the quality rules that they break. Repeated objects each have a row.
    """
    objects = split_objects(files, ["file_id", "batch_id"]).withColumn("raw_text", _raw_text())
    reasons = F.when(F.col("parsed"), failed_rules()).otherwise(F.array(F.lit("not_json")))
    judged = parse_objects(objects).withColumn("failed_rules", reasons)
    return judged.where(F.size("failed_rules") > 0).select("file_id", "batch_id", "object_no", "raw_text", "failed_rules")


def feed_file_bad_records(files: DataFrame) -> DataFrame:
    """Objects that are not valid JSON, with their text minus trailing white space."""
    objects = split_objects(files, ["file_id", "path"])
    return objects.where(~is_valid_object(F.col("text"))).select(
        "file_id",
        "path",
        "object_no",
        _raw_text().alias("raw_text"),
    )


def feed_file_unknown_fields(files: DataFrame) -> DataFrame:
    """Top-level field names of valid objects that the raw person schema drops."""
    objects = split_objects(files, ["file_id"])
    fields = (
        objects.where(is_valid_object(F.col("text")))
        .select("file_id", F.explode(F.array_distinct(F.json_object_keys("text"))).alias("field_name"))
        .where(~F.col("field_name").isin(*KNOWN_FIELDS))
    )
    return fields.groupBy("field_name").agg(
        F.count("*").alias("objects"),
        F.count_distinct("file_id").alias("files"),
    )


def read_json_files(spark, folder: str) -> DataFrame:
    """Objects of the concatenated-JSON files under ``folder`` (searched recursively): (path, object_no, text).

    Records end where a line begins with '{', so a large file is read in as many
    splits as Spark cuts it into, each by a task of its own. An object's number is
    its place in its split plus the objects of the splits before, as
    ``split_objects`` would number it in the whole file.
    """
    pieces = spark.read.text(folder, lineSep="\n{", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("piece"),
    )
    opens = F.col("piece").startswith("{")
    blocks = pieces.groupBy("path", "block").agg(F.count("*").alias("n"), F.min_by(opens, "read_order").alias("opens"))
    # What comes before the first '{' of a file is no object.
    preamble = (F.col("block") == 0) & ~F.col("opens")
    earlier = Window.partitionBy("path").orderBy("block")
    starts = blocks.withColumn("objects", F.col("n") - preamble.cast("int")).select(
        "path", "block", preamble.alias("preamble"), (F.sum("objects").over(earlier) - F.col("objects") - preamble.cast("int")).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("path", "block").orderBy("read_order"))
    first = (F.col("block") == 0) & (F.col("place") == 1)
    return (
        pieces.withColumn("place", place)
        .join(starts, ["path", "block"])
        .where(~(first & F.col("preamble")))
        .select(
            "path",
            (F.col("before") + F.col("place")).cast("int").alias("object_no"),
            F.when(first, F.col("piece")).otherwise(F.concat(F.lit("{"), F.col("piece"))).alias("text"),
        )
    )


def parse_json_files(objects: DataFrame, batch_id: str) -> DataFrame:
    """Records of the objects read by ``read_json_files``, stamped with their load batch."""
    return parse_objects(objects).select("path", "object_no", "parsed", *RAW_FIELDS).withColumn("batch_id", F.lit(batch_id))
