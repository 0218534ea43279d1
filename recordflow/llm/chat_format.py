r"""Chat transcripts as training text that can always be read back.

A turn is written as ``### role: text</turn>`` and a line end. A backslash before
``\``, ``#``, ``<`` or ``:`` takes that character's meaning away. A text is first
written as it is; the result is parsed again, and only if the parser does not
return the same turn are its backslashes and control strings escaped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
_ROLE_END = re.compile(r"\\[\\#<:]|: ")
_TEXT_END = re.compile(r"\\[\\#<:]|</turn>\n")
_ESCAPED = re.compile(r"\\([\\#<:])")
_CONTROL = re.compile(r"\\|###|</turn>")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _until(end: re.Pattern, text: str, at: int) -> tuple[int, int]:
    """Where the first unescaped end mark begins and ends."""
    for m in end.finditer(text, at):
        if m[0][0] != "\\":
            return m.start(), m.end()
    raise ValueError(f"no end of the part that begins at {at}")


def parse(text: str) -> Iterator[tuple[str, int, int]]:
    """Role, and first and last character of the text, of each turn of a formatted chat."""
    at = 0
    while at < len(text):
        if not text.startswith(OPEN, at):
            raise ValueError(f"no turn begins at {at}")
        role_end, begin = _until(_ROLE_END, text, at + len(OPEN))
        end, after = _until(_TEXT_END, text, begin)
        yield unescape(text[at + len(OPEN) : role_end]), begin, end
        at = after


def render(role: str, text: str) -> tuple[str, int, int]:
    """One formatted turn, and where its text stands in it."""
    name = re.sub(r"([\\#<:])", r"\\\1", role)
    for body in (text, _CONTROL.sub(lambda m: "\\" + m[0], text)):
        turn = f"{OPEN}{name}: {body}{CLOSE}\n"
        try:
            turns = [(r, unescape(turn[a:b])) for r, a, b in parse(turn)]
        except ValueError:
            continue
        if turns == [(role, text)]:
            begin = len(OPEN) + len(name) + 2
            return turn, begin, begin + len(body)
    raise AssertionError("an escaped turn reads back as it was")


def format_chats(
    rows: DataFrame, *, chat: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learned: str = "assistant"
) -> DataFrame:
    """One formatted text per conversation, from a row per turn.

    Returns ``chat``, ``formatted`` and ``loss_spans``: where the texts of the
    ``learned`` role stand (characters, end exclusive). Turns follow ``turn``, then
    role and text where it ties; a null turn comes first. Null roles and texts are
    empty, repeated rows are turns of their own, and rows without a conversation
    form one. Other columns are ignored.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, spans = [], []
            for turns in frame["turns"]:
                parts, own, at = [], [], 0
                for t in turns:
                    body, begin, end = render(t["role"], t["text"])
                    if t["role"] == learned:
                        own.append({"start": at + begin, "end": at + end})
                    parts.append(body)
                    at += len(body)
                texts.append("".join(parts))
                spans.append(own)
            yield pd.DataFrame({"chat": frame["chat"], "formatted": texts, "loss_spans": spans})

    entry = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    chats = rows.groupBy(F.col(chat).alias("chat")).agg(F.array_sort(F.collect_list(entry)).alias("turns"))
    kind = rows.schema[chat].dataType.simpleString()
    out = chats.mapInPandas(write, f"chat {kind}, formatted string, loss_spans array<struct<start: int, end: int>>")
    return out.withColumnRenamed("chat", chat)


def read_chats(chats: DataFrame) -> DataFrame:
    """Add the turns of formatted chats, and the text under the loss mask.

    ``turns`` holds role and text of each turn; ``loss_text`` is the unescaped text
    of all ``loss_spans`` in order.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["turns"] = [[{"role": r, "text": unescape(t[a:b])} for r, a, b in parse(t)] for t in frame["formatted"]]
            frame["loss_text"] = [
                "".join(unescape(t[s["start"] : s["end"]]) for s in spans)
                for t, spans in zip(frame["formatted"], frame["loss_spans"], strict=True)
            ]
            yield frame

    kept = chats.drop("turns", "loss_text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInPandas(read, f"{fields}, turns array<struct<role: string, text: string>>, loss_text string")
