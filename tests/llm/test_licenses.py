"""License notices with small and with telling differences."""

from recordflow.llm.licenses import NOTICES, find_licenses


def test_notices(spark):
    texts = [f"Some text.\n{notice}\nMore text, not licensed." for _, notice in NOTICES]
    odd = [
        ("released under  the\nMIT license", ["MIT"]),
        ("x\nThis book is licensed under the GNU General Public License, version 3!", ["GPL-3.0"]),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("Licensed under CC BY-NC-SA 4.0.", []),
        ("My driving licence is lost.", []),
        ("", []),
        (None, []),
        ("licensed " * 50_000, []),
    ]
    rows = [(i, t, "x") for i, t in enumerate(texts + [t for t, _ in odd])]
    out = {r["doc_id"]: r["licenses"] for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses string")).collect()}
    for i, (name, notice) in enumerate(NOTICES):
        assert out[i][0]["license"] == name
        assert texts[i][out[i][0]["start"] : out[i][0]["end"]] == notice.rstrip(".")
    assert [[x["license"] for x in out[len(texts) + i]] for i in range(len(odd))] == [names for _, names in odd]
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


GPL = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""


def test_notices_anywhere_in_a_text(spark):
    # Made-up texts for the test.
    filler = "some words that speak of nothing in particular " * 20
    texts = {
        "Copyright 2020 X. Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "Released under the MIT License. The pictures are licensed under CC BY 4.0.": ["MIT", "CC-BY-4.0"],
        filler + "Released under the MIT License. " + filler: ["MIT"],
        GPL: ["GPL-3.0"],
        GPL.replace("version 3", "version 2"): ["GPL-2.0"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This file is not licensed under the Apache License, Version 2.0.": [],
        "A driving license is no license of this kind.": [],
        "license": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert {t: [x.license for x in found[i]] for i, t in enumerate(texts)} == texts
    apache = found[0][0]
    assert list(texts)[0][apache.start : apache.end] == "Licensed under the Apache License, Version 2.0"
