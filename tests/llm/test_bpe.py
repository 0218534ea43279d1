"""Encoding and decoding against the tokenizers library."""

import os
import random
import unicodedata

import numpy as np
from tokenizers import Tokenizer

from recordflow.llm.bpe import WordBpe, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = open(PATH, encoding="utf-8").read()
PARTS = ["a", "The", " ", "\t\n", "'s", "'LL", "12", "½", "²", "É", "é", "Σ", "ΑΣ ", "İ", "日本", "\U0001f600", "<", "|>", "<|endoftext|>", "--", "_", "\x1c", "\x85", "tion"]


def test_matches_the_tokenizers_library():
    own, theirs, rng = WordBpe(WORDS), Tokenizer.from_file(PATH), random.Random(2)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(14))) for _ in range(20_000)]
    texts += [f"a{chr(c)}b" for c in range(0x30000) if unicodedata.category(chr(c)) not in ("Cn", "Cs")]
    texts += ["".join(rng.choice("abcdeinorst") for _ in range(n)) for n in (199, 200, 201, 202, 5000)] + ["a" * 999]
    for text in texts:
        want = theirs.encode(text, add_special_tokens=False).ids
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert own.decode(ids) == theirs.decode(want, skip_special_tokens=False), text


def test_columns(spark):
    docs = spark.createDataFrame([(1, "Hello World", 5), (2, None, 5), (3, "", 5), (3, "x" * 200_000, 5)], "doc_id long, text string, token_ids int")
    out = decode(encode(docs, WORDS), WORDS)
    assert out.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert [r["decoded"] for r in out.collect()][:3] == ["hello</w> world</w>", "", ""]
    assert encode(docs.limit(0), WORDS).collect() == []
