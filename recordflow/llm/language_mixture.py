"""Language identification as the inference of a mixture of languages.

For each language the share of every letter n-gram is counted over all labelled
texts. A document is then a mixture: expectation maximisation finds the shares
of languages under which its n-grams are likeliest. More languages always fit
better, so sets of languages of growing size are compared by their likelihood
less a penalty for each language, and the best set gives the shares.

N-grams are byte triples of the lower-cased text with everything but letters
read as one space, so they see word beginnings and ends; they are counted in a
fixed number of hashed slots. The model is languages times slots in size,
however large the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.textwords import small_batches, unused_name

SLOTS = 1 << 15
#: Log-likelihood that another language has to gain, for each doubling of the text.
PENALTY = 3.0
#: Bytes of a text whose n-grams are hashed at a time.
PIECE = 1 << 20

_LETTER_OR_NUMERAL = re.compile(r"[^\W\d_]")
_SPACE = np.arange(256, dtype=np.uint32)
_SPACE[:97] = _SPACE[123:128] = 32


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; fractions, raised and circled digits are none."""
    return any(m[0].isalpha() for m in _LETTER_OR_NUMERAL.finditer(text))


def ngram_counts(text: str) -> np.ndarray:
    """How often each slot's n-grams occur in a text."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(SLOTS, np.int64)
    for at in range(0, len(data) - 2, PIECE):
        x = _SPACE[data[at : at + PIECE + 2]]
        slot = (x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(17)
        blank = (x[:-2] == 32) & (x[1:-1] == 32)
        counts += np.bincount(slot[~blank], minlength=SLOTS)
    return counts


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Log-shares of the n-gram slots of each language, from all labelled texts.

    Rows without a text or a language teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals.setdefault(name, np.zeros(SLOTS, np.int64))
                totals[name] += ngram_counts(body.as_py())
        for name, counts in totals.items():
            slot = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(slot), pa.string()), pa.array(slot), pa.array(counts[slot])], ["lang", "slot", "n"])

    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counted = rows.mapInArrow(count, "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    table = counted.toPandas()  # languages times SLOTS rows at most
    model = {}
    for name, part in sorted(table.groupby("lang")):
        share = np.full(SLOTS, 0.5)
        share[part["slot"]] += part["n"]
        model[name] = np.log(share / share.sum())
    return model


def infer(counts: np.ndarray, logs: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Shares of the languages (rows of ``logs``) in a text with these n-gram counts."""
    slot = np.flatnonzero(counts)
    n, total = counts[slot].astype(float), float(counts.sum())
    own = logs[:, slot]
    highest = own.max(axis=0)
    like = np.exp(own - highest)  # scaled for each n-gram, so that nothing underflows

    def fit(chosen: np.ndarray) -> tuple[np.ndarray, float]:
        part, share, before = like[chosen], np.full(len(chosen), 1 / len(chosen)), -np.inf
        while True:
            mixed = share @ part
            reached = float(n @ np.log(mixed))
            if len(chosen) == 1 or reached - before < 0.01:
                return share, reached
            before, share = reached, share * (part @ (n / mixed)) / total

    everything, _ = fit(np.arange(len(logs)))
    # The likeliest single language starts the sets; the others join by their share.
    order = np.argsort(-everything, kind="stable")
    single = int(np.argmax(own @ n))
    order = np.concatenate([[single], order[order != single]])
    best, best_value = None, -np.inf
    for size in range(1, len(order) + 1):
        share, reached = fit(order[:size])
        value = reached - penalty * size * np.log2(total + 1)
        if value <= best_value:
            break
        best, best_value = (order[:size], share), value
    out = np.zeros(len(logs))
    out[best[0]] = best[1]
    return out


def identify(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` to every row.

    ``lang_shares`` maps the languages found to their shares; ``lang_pred`` is the
    largest of them (the first by name if several are) and ``score`` its share. A
    null text or one without a letter gets ``und``, 0 and no shares, and so does
    every text if the model knows no language. Columns of these names are
    replaced; all others stay.
    """
    names = sorted(model)
    known = docs.sparkSession.sparkContext.broadcast(np.array([model[n] for n in names]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for body in batch.column(batch.num_columns - 1):
                body = body.as_py()
                if not names or not body or not has_letter(body):
                    found.append(("und", 0.0, []))
                    continue
                share = infer(ngram_counts(body), known.value)
                top = int(np.argmax(share))
                found.append((names[top], min(1.0, float(share[top])), [(names[i], float(share[i])) for i in np.flatnonzero(share)]))
            langs, scores, shares = zip(*found, strict=True) if found else ((), (), ())
            columns = [
                *batch.columns[:-1],
                pa.array(langs, pa.string()),
                pa.array(scores, pa.float64()),
                pa.array(shares, pa.map_(pa.string(), pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "lang_pred", "score", "lang_shares"])

    kept = docs.drop("lang_pred", "score", "lang_shares")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.select("*", F.col(text).alias(unused_name(kept.columns))).mapInArrow(
        predict, f"{fields}, lang_pred string, score double, lang_shares map<string, double>"
    )
