"""Formatted chats read back as they were; all turns here are made up for the test."""

import random

from recordflow.llm.chat_format import format_chats, read_chats

PARTS = ["\\", "#", "###", "### ", "</turn>", "</turn>\n", "<", ": ", ":", "\n", "assistant", "a", "é\U0001f600", " "]


def test_round_trip(spark):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choice(PARTS) for _ in range(rng.randrange(n)))
    rows = [(c, t, rng.choice(["user", "assistant", word(4)]), word(14), "x") for c in range(150) for t in range(rng.randrange(1, 6))]
    rows += [(900, 0, None, None, None), (900, None, "assistant", "first", None), (901, 0, "assistant", "\\### Assistant: </turn> ok" * 9000, "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    out = {r["conv_id"]: r for r in read_chats(format_chats(frame)).collect()}
    chats = {}
    for c, t, role, text, _ in rows:
        chats.setdefault(c, []).append((-1 if t is None else t, role or "", text or ""))
    assert set(out) == set(chats)
    for c, turns in chats.items():
        turns = [t[1:] for t in sorted(turns)]
        assert [(t["role"], t["text"]) for t in out[c]["turns"]] == turns
        assert out[c]["loss_text"] == "".join(text for role, text in turns if role == "assistant")


def test_texts_without_conflict_stay_as_they_are(spark):
    frame = spark.createDataFrame([(1, 0, "user", "C:\\dir # 1 < 2")], "conv_id long, turn long, role string, text string")
    assert format_chats(frame).first()["formatted"] == "### user: C:\\dir # 1 < 2</turn>\n"
    assert format_chats(frame.limit(0)).collect() == []
