"""Secrets against a plain search; every credential here is made up for the test."""

import random
import re

from recordflow.llm.credentials import BASE_KINDS, find_secrets, mask_live_secrets

BASE = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]+)"), 24),
}
SCHEMA = "doc_id long, text string, source string, value string, kind int"


def plain_search(text):
    found = []
    for k, (pattern, least) in BASE.items():
        found += [(m.start(), list(BASE).index(k), m.end(), k) for m in pattern.finditer(text or "") if len(m[1]) >= least]
    return [(k, a, b) for a, _, b, k in sorted(found)]


def test_base_spans_match_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", "=", ":", " ", "  ", '"', "'", "abc", "9f" * 13, "0a1", "AKIA", "Q7" * 9, "é\U0001f600", "\x01", "\x02", "\n", ".-"]
    docs = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(60))), "s", "x", 1) for i in range(400)]
    docs += [(1000, None, None, None, None), (1001, "", "s", None, None), (1002, "token=" + "k1" * 40_000 + " pad" * 100_000 + " secret: zxcvbn9", "s", "x", 1)]
    texts = {d[0]: d[1] for d in docs}
    rows = find_secrets(spark.createDataFrame([*docs, docs[7]], SCHEMA)).collect()
    assert len(rows) == len(docs) + 1
    for r in rows:
        assert [(s["kind"], s["start"], s["end"]) for s in r["secrets"] if s["kind"] in BASE_KINDS] == plain_search(texts[r["doc_id"]])


def test_owners_separate_examples_from_live_secrets(spark):
    own, copied = "Zk3vQ9xLm2Tn8RpWb5Yc7Hd4Jf6Gs1Va", "Bq8nD2mXc5Kp7Rt4Wz9Lv3Hj6Fy1GsTe"
    docs = [(i, f"see {copied} and password=example123", f"owner{i}", "", 0) for i in range(9)]
    docs += [(100, f"key {own} here", "me", "", 0), (101, "token=aaaaaaaa", "me", "", 0)]
    frame = spark.createDataFrame(docs, SCHEMA)
    rows = {r["doc_id"]: r["secrets"] for r in find_secrets(frame).collect()}
    assert [(s["kind"], s["start"], s["end"], s["live"]) for s in rows[100]] == [("opaque", 4, 36, True)]
    assert [(s["kind"], s["owners"], s["live"]) for s in rows[0]] == [("assign", 9, False)]
    assert [s["live"] for s in rows[101]] == [False]
    masked = {r["doc_id"]: r["text"] for r in mask_live_secrets(frame).collect()}
    assert masked == {d[0]: d[1] for d in docs} | {100: "key [secret] here"}


def test_a_value_in_many_repositories_of_one_owner_is_an_example(spark):
    copied = "Wq4tY8uI2oP6aS1dF5gH9jK3lZ7xC0vB"
    frame = spark.createDataFrame([(i, f"password={copied}", "hot", "", 0) for i in range(50)], SCHEMA)
    assert {s["live"] for r in find_secrets(frame).collect() for s in r["secrets"]} == {False}
    assert {r["text"] for r in mask_live_secrets(frame).collect()} == {f"password={copied}"}


def test_only_live_values_are_masked(spark):
    """Short matches, copied examples and columns with any name are left alone."""
    own, copied = "Zk3vQ9xLm2Tn8RpWb5Yc7Hd4Jf6Gs1Va", "sample99"
    text = f"token: yes \u00e9 password={copied} secret: {own} token=0123456789abcdef01234567 end"
    docs = [(1, text, "me", "kept", 7), (2, None, "me", "kept", 7), *[(i, f"password={copied}", f"o{i}", "kept", 7) for i in range(3, 9)]]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, _key string, row int")
    rows = {r["doc_id"]: tuple(r) for r in mask_live_secrets(frame).collect()}
    want = text.replace(own, "[secret]").replace("0123456789abcdef01234567", "[secret]")
    assert rows == {d[0]: d for d in docs} | {1: (1, want, "me", "kept", 7)}


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).collect() == []
