"""The corpus pipeline on the small tables with nulls and repeats, and on planted documents."""

import random

from conftest import data_dir

import corpus_pipeline


def test_stages_keep_clean_documents(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    ids = {r["doc_id"] for r in out.select("doc_id").collect()}
    assert ids <= {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert len(ids) > 0.8 * docs.count()
    assert out.where("token_ids is null or length(token_ids) = 0").count() == 0


def test_empty_documents(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir("odd"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data_dir("odd")).count() == 0


def test_planted_documents_go(spark, scratch):
    """All texts, and the credential among them, are made up for the test."""
    rng = random.Random(8)
    syllables = ["ka", "lo", "mi", "tu", "ren", "sol"]
    prose = lambda n: ["".join(rng.choice(syllables) for _ in range(rng.randrange(2, 5))) for _ in range(n)]
    clean = {i: " ".join(prose(100)) for i in range(40)}
    edited = clean[3].split()
    edited[20], edited[60] = "changed", "words"
    question = " ".join(prose(30))
    key = "Zk3vQ9xLm2Tn8RpWb5Yc7Hd4Jf6Gs1Va"
    planted = {
        100: " ".join(edited),
        101: clean[5],
        102: " ".join([*prose(60), question, *prose(60)]),
        103: " ".join([*prose(80), "token: yes", f"secret: {key}"]),
        104: "12 34 56",
        105: None,
    }
    rows = [(i, t, "xa", f"s{i}", len(t or "")) for i, t in [*clean.items(), *planted.items(), (7, clean[7])]]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = {}
    for r in corpus_pipeline.run(spark, scratch).collect():
        out.setdefault(r["doc_id"], []).append(r["decoded"])
    assert sorted(out) == [*range(40), 103]
    assert [len(v) for v in out.values()] == [1] * 41
    assert key.lower() not in out[103][0].lower().replace(" ", "") and "yes" in out[103][0]


def test_no_task_needs_two_python_workers_for_tokens(spark):
    docs = spark.createDataFrame([(1, "some words", "xa", "s", 10)], "doc_id long, text string, lang string, source string, n_chars long")
    tokens = corpus_pipeline.tokenize(spark, docs, data_dir("odd"))
    assert tokens._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert [r["decoded"] for r in tokens.collect()] == ["some</w> words</w>"]
