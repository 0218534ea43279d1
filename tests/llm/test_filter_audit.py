"""The filter audit against applying the filters one after another in every order."""

import re
from itertools import permutations

from recordflow.llm.filter_audit import audit_filters


def failures(rows):
    """The filters that each document fails, judged in plain Python."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = set()
        if len(words) < 200:
            failed.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            failed.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text):
            failed.add("C")
        if re.search(r"[#$%&*|]", text):
            failed.add("D")
        if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows):
            failed.add("E")
        out.append(failed)
    return out


def apply_in_every_order(rows, labels):
    failed, quality = failures(rows), {i: (q == 1, t == 1) for i, q, t in labels}
    marks = [quality.get(i, (False, False)) if i is not None else (False, False) for i, _, _ in rows]
    out, removed_in_all = {}, {}
    for part in {lang or "" for _, _, lang in rows}:
        docs = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(docs)
            for step, name in enumerate(order, 1):
                fails = {i for i in docs if name in failed[i]}
                gone = fails & left
                left -= gone
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(gone)
                alone = sum(failed[i] == {name} for i in docs)
                lost = [sum(marks[i][k] for i in gone) for k in (0, 1)]
                out[part, "".join(order), step] = (len(left), len(gone), len(fails - gone), alone, *lost)
    return sorted((*k, *v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in out.items())


def test_matches_applying_the_filters(spark):
    long = " ".join(f"word{i}" for i in range(250))
    rows = [
        (1, long, "en"), (2, long, "en"), (3, long, "de"), (4, long + " #", "en"), (5, "word " * 300, "en"),
        (6, "SHOUT " * 300, None), (7, "SHOUT & " * 10, "en"), (8, None, "en"), (9, "", None), (10, "\t\x0b ", ""),
        (11, "SHORT", "de"), (0, "SHORT", "en"), (12, long + " É\x00", "de"), (12, long + " É\x00", "de"), (13, long + " É\x00", "de"),
        (None, long, "en"), (None, None, "en"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, None, 1), (8, 1, None), (12, 1, 0), (13, 1, 1), (99, 1, 1), (None, 1, 1), (1, 0, 0)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n long, part string")
    got = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert [f.dataType.simpleString() for f in got.schema] == ["string", "string", "int"] + ["bigint"] * 7
    once = [row for row in labels if row != (1, 0, 0)]  # one good label makes a document good
    assert sorted(tuple(r) for r in got.collect()) == apply_in_every_order(rows, once)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
