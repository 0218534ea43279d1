"""Concatenated-JSON files: layouts, odd values, and agreement with Python's json on the landed files."""

import json
import pathlib
import re

import pytest
from conftest import data_dir

from recordflow.sources import concat_json
from recordflow.sources.tables import LandedTables

FIELDS = ["email", "givenName", "familyName", "sex", "dateOfBirth"]


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _no_constants(name):
    raise ValueError(name)


def python_parse(file_id, batch_id, content):
    """Expected reading: split at lines starting with '{', parse each piece with json."""
    pieces = [p for p in re.split(r"\n(?=\{)", content) if p.startswith("{")]
    out = []
    for no, piece in enumerate(pieces, 1):
        try:
            obj = json.loads(piece, parse_constant=_no_constants)
            assert isinstance(obj, dict)
        except (ValueError, AssertionError):
            out.append((file_id, batch_id, no, False, None, None, None, None, None, None))
            continue
        addr = obj.get("address")
        address = None if addr is None else (as_text(addr.get("street")), as_text(addr.get("postcode")))
        out.append((file_id, batch_id, no, True, *[as_text(obj.get(f)) for f in FIELDS], address))
    return out


def parse_rows(spark, contents):
    files = spark.createDataFrame(
        [(i, "b1", f"f{i}.json", c) for i, c in enumerate(contents)], "file_id long, batch_id string, path string, content string"
    )
    return sorted(tuple(r) for r in concat_json.parse_feed_files(files).collect())


# Made-up person records, in the layouts landed files use.
PRETTY = '{\n    "email": "a@example.org",\n    "givenName": "Ann",\n    "address": {\n        "street": "1 {Odd} #!# Road",\n        "postcode": null\n    }\n}'
ONE_LINE = '{"email": "b@example.org", "givenName": "Bo", "sex": 1, "phone": "0"}'
TABS_CRLF = '{\r\n\t"familyName": "L\\u00e9e",\r\n\t"address": {}\r\n}'
BROKEN = '{\n    "email": "c@example.org,\n    "givenName": "Cy"\n}'


@pytest.mark.parametrize(
    "contents",
    [
        [PRETTY + "\n" + ONE_LINE + "\n" + TABS_CRLF],
        [PRETTY + "\n" + ONE_LINE + "\n" + TABS_CRLF + "\r\n"],
        [ONE_LINE + "\n" + BROKEN + "\n" + PRETTY + "\n"],
        ["", ONE_LINE, "\n\n" + ONE_LINE + "\n"],
        ['{"a": 1} trailing', "{'email': 'x'}", '{"email": NaN}'],
    ],
)
def test_layouts_match_python(spark, contents):
    want = sorted(r for i, c in enumerate(contents) for r in python_parse(i, "b1", c))
    assert parse_rows(spark, contents) == want


def test_values(spark):
    rows = {r[2]: r for r in parse_rows(spark, [PRETTY + "\n" + ONE_LINE + "\n" + TABS_CRLF + "\n" + BROKEN])}
    assert rows[1][3] is True and rows[1][9] == ("1 {Odd} #!# Road", None)
    assert rows[2][7] == "1"
    assert rows[3][6] == "Lée" and rows[3][9] == (None, None)
    assert rows[4][3] is False and rows[4][4:] == (None,) * 6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_files_match_python(spark, folder):
    files = LandedTables(spark, data_dir(folder)).feed_files
    want = sorted(r for f in files.collect() for r in python_parse(f.file_id, f.batch_id, f.content))
    got = sorted(tuple(r) for r in concat_json.parse_feed_files(files).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bad_records_and_unknown_fields(spark, folder):
    files = LandedTables(spark, data_dir(folder)).feed_files
    bad, fields = set(), {}
    for f in files.collect():
        pieces = [p for p in re.split(r"\n(?=\{)", f.content) if p.startswith("{")]
        for no, piece in enumerate(pieces, 1):
            try:
                obj = json.loads(piece, parse_constant=_no_constants)
                assert isinstance(obj, dict)
            except (ValueError, AssertionError):
                bad.add((f.file_id, f.path, no, piece.rstrip()))
                continue
            for k in set(obj) - {"email", "givenName", "familyName", "sex", "dateOfBirth", "address"}:
                objs, fs = fields.get(k, (0, set()))
                fields[k] = (objs + 1, fs | {f.file_id})
    got_bad = {tuple(r) for r in concat_json.feed_file_bad_records(files).collect()}
    assert got_bad == bad
    got_fields = {r.field_name: (r.objects, r.files) for r in concat_json.feed_file_unknown_fields(files).collect()}
    assert got_fields == {k: (n, len(fs)) for k, (n, fs) in fields.items()}


def test_large_files_are_read_in_splits(spark, scratch):
    """Any split of a file gives the objects and numbers of the whole file."""
    objects = [f'{{"email": "e{i}", "sex": "\\u00e9{{"}}' if i % 3 else f'{{\n  "email": "e{i}",\r\n  "address": {{\n  }}\n}}' for i in range(60)]
    contents = ["\n".join(objects), "\r\n".join(objects) + "\n", "stray\n" + "\n".join(objects[:9]), "\n" + objects[0], "stray {", ""]
    for i, content in enumerate(contents):
        (pathlib.Path(scratch) / f"f{i}.json").write_bytes(content.encode())
    whole = spark.createDataFrame([(f"f{i}.json", c) for i, c in enumerate(contents)], "path string, content string")
    want = sorted(tuple(r) for r in concat_json.split_objects(whole, ["path"]).collect())
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        for size in (37, 64, 301, 1 << 20):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            read = concat_json.read_json_files(spark, scratch)
            assert sorted((r["path"].split("/")[-1], r["object_no"], r["text"]) for r in read.collect()) == want
        spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
        assert spark.read.text(scratch, lineSep="\n{").rdd.getNumPartitions() > 10
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
