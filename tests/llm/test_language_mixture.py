"""Languages of held-out texts, built from made-up syllables."""

import random

from recordflow.llm.language_mixture import identify, learn

SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "üb", "ter", "ein"], "xc": ["que", "ión", "ado", "la"]}
RNG = random.Random(12)


def text(lang, n):
    return " ".join("".join(RNG.choice(SYLLABLES[lang]) for _ in range(RNG.randrange(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_mixtures(spark):
    schema = "doc_id long, text string, lang string, score string"
    train = [(i, text(lang, 60), lang, "") for i, lang in enumerate([*SYLLABLES] * 30)] + [(900, None, "xa", ""), (901, "ka", None, "")]
    model = learn(spark.createDataFrame(train, schema))
    assert sorted(model) == sorted(SYLLABLES)
    rows = [(i, text(lang, 5 + i), lang, "") for i, lang in enumerate([*SYLLABLES] * 20)]
    rows += [(100, text("xa", 300) + " " + text("xb", 100), "xa", ""), (101, None, None, ""), (102, "12 -- ?", None, ""), (103, "", None, "")]
    out = {r["doc_id"]: r for r in identify(spark.createDataFrame(rows, schema), model).collect()}
    assert sum(out[i]["lang_pred"] == rows[i][2] for i in range(60)) >= 58
    assert set(out[100]["lang_shares"]) == {"xa", "xb"} and 0.5 < out[100]["score"] < 0.9
    assert [(out[i]["lang_pred"], out[i]["score"]) for i in (101, 102, 103)] == [("und", 0.0)] * 3


def test_numerals_are_no_letters_and_other_columns_stay(spark):
    model = learn(spark.createDataFrame([(text("xa", 60), "xa")], "text string, lang string"))
    rows = [("12 \u00bd \u00b2 \u2460", "a", 1), ("12 \u00bd ka", "b", 2)]
    out = identify(spark.createDataFrame(rows, "text string, _text string, lang_pred int"), model).collect()
    assert [(r["_text"], r["lang_pred"]) for r in out] == [("a", "und"), ("b", "xa")]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = learn(empty)
    assert model == {}
    assert identify(empty, model).collect() == []
    assert identify(spark.createDataFrame([("abc",)], "text string"), model).first()["lang_pred"] == "und"
