"""Byte-pair encoding and decoding with a published vocabulary file.

A text is normalised, cut into words, and each word is encoded on its own. A
word is held as one flat array of parts with the merge rank of every two
neighbours beside it. The smallest rank is merged, the boundary between its two
parts is deleted, and the ranks on both sides are looked up anew, until no rank
is left. Most words are short, so scanning the array beats keeping a queue, which
only words of more than LONG_WORD bytes get. Encoded words are remembered up to a
fixed number.

The vocabulary files are JSON as the ``tokenizers`` library writes it: byte-level
symbols, a suffix that marks a word's last symbol, canonical composition, lower
case, and a pattern that keeps words and drops white space.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.textwords import unused_name

REMEMBERED = 250_000  # encoded words that a worker keeps
LONG_WORD = 200
ROWS = 500  # texts converted at a time, so that few results are held beside a whole batch of texts
NO_RANK = 1 << 60
BEYOND_LATIN = re.compile(r"[^\x00-\xff]")
ID_BITS = 24  # a merge is one integer: its rank above these bits, the merged token below


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def latin_pattern(pattern: str) -> re.Pattern:
    """A word pattern for texts within Latin-1, where the classes are short and matching is fast."""
    kinds = {r"\p{L}": "L", r"\p{N}": "N"}
    for name, kind in kinds.items():
        own = "".join(chr(c) for c in range(256) if unicodedata.category(chr(c))[0] == kind)
        pattern = pattern.replace(name, re.escape(own))
    return re.compile(pattern.replace(r"\s", r"\t-\r \x85\xa0"))


class _Remembered(dict):
    """Packed token ids of words, encoded when first asked for."""

    def __init__(self, merge):
        self.merge = merge

    def __missing__(self, word: str) -> bytes:
        parts = self.merge(word)
        ids = struct.pack(f"<{len(parts)}I", *parts)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids


class WordBpe:
    """Encoder and decoder of one vocabulary file, given as its text."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self.inner = [vocab.get(s) for s in symbols]
        self.final = [vocab.get(s + suffix) for s in symbols]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[a] << ID_BITS | vocab[b]] = rank << ID_BITS | vocab[a + b]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        everything = vocab | self.special
        self.texts = np.full(max(everything.values()) + 1, None, object)
        self.texts[list(everything.values())] = list(everything)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern)
        self.latin_words = latin_pattern(pattern)
        names = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.known = _Remembered(self.merge)

    @staticmethod
    def normalise(text: str) -> str:
        if not text.isascii():
            # The capital sigma has one lower case here, wherever it stands in a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def merge(self, word: str) -> list[int]:
        """Token ids of one word."""
        data = word.encode("utf-8", "replace")
        parts = [self.inner[b] for b in data[:-1]] + [self.final[data[-1]]]
        parts = [p for p in parts if p is not None]
        if len(parts) > LONG_WORD:
            return self._merge_long(parts)
        rank = self.merges.get
        ranks = [rank(a << ID_BITS | b, NO_RANK) for a, b in zip(parts, parts[1:])]
        ranks.append(NO_RANK)  # the last part has no neighbour
        least = min(ranks)
        while least != NO_RANK:
            i = ranks.index(least)
            merged = parts[i] = least & (1 << ID_BITS) - 1
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << ID_BITS | merged, NO_RANK)
            if i + 1 < len(parts):
                ranks[i] = rank(merged << ID_BITS | parts[i + 1], NO_RANK)
            least = min(ranks)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges from a queue, since scanning a long array for each would take too long."""
        rank, end = self.merges.get, len(parts)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        queue = []

        def offer(i: int) -> None:
            j = after[i]
            merge = rank(parts[i] << ID_BITS | parts[j]) if j < end else None
            if merge is not None:
                heapq.heappush(queue, (merge, i, parts[i], parts[j]))

        for i in range(end - 1):
            offer(i)
        while queue:
            merge, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j == end or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = merge & (1 << ID_BITS) - 1, -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        pieces = self.specials.split(text) if self.specials and "<" in text else [text]
        out = []
        for k, piece in enumerate(pieces):
            if k % 2:
                out.append(np.array([self.special[piece]], "<u4").tobytes())
            else:
                piece = self.normalise(piece)
                words = self.words if BEYOND_LATIN.search(piece) else self.latin_words
                out += map(self.known.__getitem__, words.findall(piece))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens' text, parted by spaces; an id that no token has is left out."""
        ids = np.frombuffer(ids, "<u4")
        return " ".join(filter(None, self.texts[ids[ids < len(self.texts)]].tolist()))


def _mapped(docs: DataFrame, source: str, target: str, kind: str, vocabulary: str, convert) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file
    arrow = pa.large_binary() if kind == "binary" else pa.large_string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            made = pa.array([convert(tokenizer, v.as_py()) for v in batch.column(batch.num_columns - 1)], arrow)
            made = made.cast(pa.binary() if kind == "binary" else pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], [*batch.schema.names[:-1], target])

    kept = docs.select("*", F.col(source).alias(unused_name(docs.columns))).drop(target)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])
    return kept.mapInArrow(run, f"{fields}, `{target}` {kind}")


_made: dict[int, WordBpe] = {}


def _tokenizer(file_text: str) -> WordBpe:
    """The worker's tokenizer for a vocabulary, kept from task to task."""
    key = hash(file_text)
    if key not in _made:
        _made.clear()
        _made[key] = WordBpe(file_text)
    return _made[key]


def encode(docs: DataFrame, vocabulary: str, *, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every text, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of the vocabulary file. A null or empty text has
    no tokens (an empty value). A column named like the new one is replaced; all
    others stay.
    """
    return _mapped(docs, text, ids, "binary", vocabulary, lambda t, v: t.encode(v or ""))


def decode(docs: DataFrame, vocabulary: str, *, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of packed token ids; null ids give an empty text."""
    return _mapped(docs, ids, text, "string", vocabulary, lambda t, v: t.decode(v or b""))
