"""Personal data found by weak supervision.

Exact patterns find e-mail and IP addresses, card and phone numbers. Looser ones
propose more: names, postal addresses, and numbers in forms that may be something else. Several
labelers vote on every candidate: its form, a gazetteer, the words before it and
its surroundings. None is reliable, and nobody has labelled the truth, so
expectation maximisation over the counts of all vote patterns in the corpus
estimates how reliable each is. The estimated truth then trains the final
classifier, a logistic model over votes and form, which decides on the looser
candidates. Spans of the exact patterns always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.plans.files import staged

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "phone_local", "email_spelt", "id_number", "name", "postal_address"]

# Runs are taken whole before it is known whether a match follows, so that no text
# takes more than one pass; a match has the optional second part.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_AT, _DOT = (rf"(?: {word} | ?[(\[]{word}[)\]] ?)" for word in ("at", "dot"))
_CAPITAL = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ'’-]++"
_TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra)\b\.? "
_OF = r"(?:(?:de|del|della|der|den|des|du|la|las|le|les|los|van|von|zu) )*+"
#: Frequent given names in English, German, French and Spanish.
GIVEN_NAMES = set(
    "Alice Amy Andrew Anna Anthony Barbara Brian Charles Daniel David Deborah Donald Edward Elizabeth Emily Emma George Helen "
    "James Jane Jennifer Jessica John Joseph Karen Kevin Laura Linda Lisa Margaret Mary Matthew Michael Nancy Patricia Paul "
    "Peter Rachel Richard Robert Ruth Sandra Sarah Steven Susan Thomas William "
    "Andreas Birgit Christian Claudia Dieter Franz Hans Heike Jürgen Karl Katrin Klaus Markus Monika Sabine Stefan Ursula Wolfgang "
    "Antoine Camille Claire François Françoise Isabelle Jacques Jean Julien Louis Luc Marie Michel Nathalie Nicolas Philippe Pierre Sophie "
    "Alejandro Ana Antonio Carlos Carmen Diego Francisco Isabel Javier Jorge José Juan Lucía Luis Manuel María Miguel Pablo Pedro Rosa".split()
)
_LOOSE = {
    "phone_local": re.compile(r"(?<![\w+.-])(?<!\+[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "email_spelt": re.compile(rf"(?<![\w.-])[A-Za-z0-9._-]++{_AT}(?:[A-Za-z0-9-]++{_DOT})+[a-z]{{2,}}+(?!\w)"),
    "id_number": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    # Any two capitalised words may look like a name; a title or a known given name makes it a candidate.
    "name": re.compile(
        rf"(?<![\w-])(?=[A-Z])(?:{_TITLE}(?:{_CAPITAL} |[A-Z]\. ?)?|(?:{'|'.join(sorted(GIVEN_NAMES))}) (?:[A-Z]\. ?)?){_OF}{_CAPITAL}(?!\w)"
    ),
    # A house number before or after the street, as English and French or as German and Spanish have it.
    "postal_address": re.compile(
        rf"(?<![\w.,-])[0-9]{{1,5}}[A-Za-z]? (?:{_CAPITAL} ){{1,4}}?(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Court|Boulevard|Blvd|Square|Terrace|Close)\b"
        rf"|(?<![\w.,-])[0-9]{{1,5}}(?: bis| ter)?,? (?:rue|avenue|boulevard|place|chemin|impasse|quai|allée) {_OF}(?:l'|d')?{_CAPITAL}"
        r"|(?<![\w-])[A-ZÄÖÜ][\w-]*+(?:(?<=straße)|(?<=strasse)|(?<=str)|(?<=weg)|(?<=platz)|(?<=gasse)|(?<=allee))\.? [0-9]{1,4}[a-z]?(?!\w)"
        rf"|(?<!\w)(?:Calle|Avenida|Avda\.|Plaza|Paseo|Camino) {_OF}{_CAPITAL}(?: {_CAPITAL})?,? (?:n[ºo°]\.? ?)?[0-9]{{1,4}}(?!\w)"
    ),
}
#: Words that announce personal data, in English, German, French and Spanish.
_NUMBER_CUES = (
    "phone|tel|telephone|call|mobile|fax|telefon|anruf|téléphone|teléfono|mail|e-mail|contact|kontakt|correo|write|reach"
    "|ssn|social security|ip|address|adresse|dirección|card|visa|karte|carte|tarjeta"
)
_NAME_CUES = (
    "name|named|dear|regards|sincerely|signed|contact|ask for|i am|heiße|liebe|lieber|grüße|kontakt|appelle|nom|cher|chère"
    "|cordialement|llamo|nombre|estimado|estimada|querido|querida|saludos"
)
_ADDRESS_CUES = (
    "address|live at|lives at|living at|ship to|deliver to|resident at|adresse|anschrift|wohne|wohnt|wohnhaft|habite|domicile"
    "|demeurant|dirección|domicilio|vivo en|vive en"
)


def _announced(cues: str) -> re.Pattern:
    return re.compile(rf"\b(?:{cues})\b[^\n]{{0,12}}$", re.I)


CUES = {kind: _announced(_NUMBER_CUES) for kind in KINDS} | {"name": _announced(_NAME_CUES), "postal_address": _announced(_ADDRESS_CUES)}
#: Top-level domains in wide use, besides those of countries, which have two letters.
DOMAINS = {"com", "org", "net", "edu", "gov", "info"}
#: A postal code and the beginning of a town, or a British postcode.
_POSTCODE = re.compile(r"\b(?:[0-9]{4,5} [A-ZÀ-Þ]|[A-Z]{1,2}[0-9][0-9A-Z]? ?[0-9][A-Z]{2}\b|[A-Z]{2} [0-9]{5}\b)")
LABELERS = ["form", "gazetteer", "context", "surroundings"]


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0") or "0"
    return len(digits) < 4 and int(digits) <= 255


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the exact patterns, by kind and start."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if m[1] and all(_at_most_255(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0]) if len(m[0]) < 40 else ""
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _votes(kind: str, text: str, start: int, end: int) -> list[int]:
    """One vote of each labeler: 1 personal, -1 not, 0 no opinion."""
    span = text[start:end]
    digits = re.sub(r"[^0-9]", "", span)
    if kind.startswith("email"):
        form = 1 if re.search(r"[._0-9-]", re.split(r"@| ?[(\[]?at", span)[0]) or kind == "email" or re.search(r"[(\[]", span) else -1
        domain = re.split(r"[^A-Za-z0-9]", span)[-1].lower()
        known = 1 if len(domain) == 2 or domain in DOMAINS else -1
    elif kind in ("phone", "phone_local"):
        form = 1 if len(set(digits)) > 3 else -1
        known = -1 if kind == "phone_local" and (digits[0] in "01" or digits[3] in "01") else 1
    elif kind == "id_number":
        form = 1 if len(set(digits)) > 3 else -1
        known = -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000" else 1
    elif kind == "name":
        form = 1 if re.match(_TITLE, span) else 0
        known = 0 if GIVEN_NAMES.isdisjoint(span.split()) else 1
    elif kind == "postal_address":
        form, known = (1 if len(digits) < 5 else -1), (1 if _POSTCODE.search(text[end : end + 40]) else 0)
    else:
        form, known = (1 if len(set(digits)) > 3 else -1), 0
    around = text[max(0, start - 1) : start] + text[end : end + 1]
    return [form, known, 1 if CUES[kind].search(text[max(0, start - 40) : start]) else 0, -1 if re.search(r"[\w/=_#]", around) else 1]


def candidates(text: str) -> list[dict]:
    """Exact and looser candidates of one text with their votes; looser ones never overlap exact ones."""
    exact = base_spans(text)
    found = [(k, a, b, True) for k, a, b in exact]
    taken, last = sorted((a, b) for _, a, b in exact), 0
    starts, reach = [a for a, _ in taken], []
    for _, b in taken:
        last = max(last, b)
        reach.append(last)
    for kind, pattern in _LOOSE.items():
        for m in pattern.finditer(text):
            before = int(np.searchsorted(starts, m.end())) - 1
            if before < 0 or reach[before] <= m.start():
                found.append((kind, *m.span(), False))
    return [{"kind": KINDS.index(k), "start": a, "end": b, "base": base, "votes": _votes(k, text, a, b)} for k, a, b, base in found]


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern is personal data, by expectation maximisation."""
    believed = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(rounds):
        share = (counts @ believed + 1) / (counts.sum() + 2)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for labeler in votes.T:
            for vote in (-1, 0, 1):
                cast = labeler == vote
                yes = (counts[cast] @ believed[cast] + 1) / (counts @ believed + 3)
                no = (counts[cast] @ (1 - believed[cast]) + 1) / (counts @ (1 - believed) + 3)
                odds[cast] += np.log(yes / no)
        believed = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return believed


def train(features: np.ndarray, truth: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic model, fitted to the estimated truth; the last is the constant."""
    x, weights = np.column_stack([features, np.ones(len(features))]), np.zeros(features.shape[1] + 1)
    for _ in range(steps):
        error = truth - 1 / (1 + np.exp(-x @ weights))
        weights += (x.T @ (counts * error)) / max(1.0, counts.sum()) - 0.001 * weights
    return weights


_SPAN = "struct<kind: int, start: int, end: int, base: boolean, votes: array<int>>"
_SPAN_ARROW = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("votes", pa.list_(pa.int32()))])


def find_personal_data(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The personal data in every text.

    Returns a row per input row: ``doc_id`` and ``spans``, ordered by kind as in
    ``KINDS``, then start, each with ``kind``, ``start`` and ``end`` (characters,
    end exclusive). Null and empty texts hold none, repeated rows give repeated
    results, and other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [candidates(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(_SPAN_ARROW))], ["doc_id", "found"])

    kind = docs.schema[doc_id].dataType.simpleString()
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = staged(source.mapInArrow(scan, f"doc_id {kind}, found array<{_SPAN}>"), "personal-data")

    # At most a row for each kind and combination of votes.
    patterns = found.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes").count().orderBy("kind", "votes").toPandas()
    votes = np.array(patterns["votes"].tolist(), int).reshape(len(patterns), len(LABELERS))
    counts = patterns["count"].to_numpy(float)
    kinds = np.eye(len(KINDS))[patterns["kind"].to_numpy(int)]
    weights = train(np.column_stack([votes, kinds]), reliabilities(votes, counts), counts) if len(patterns) else np.zeros(len(LABELERS) + len(KINDS) + 1)

    by_kind = F.array(*[F.lit(float(w + weights[-1])) for w in weights[len(LABELERS) : -1]])
    evidence = lambda s: sum((float(weights[i]) * s["votes"][i] for i in range(len(LABELERS))), by_kind[s["kind"]])
    accepted = F.filter("found", lambda s: s["base"] | (evidence(s) > 0))
    ordered = F.array_sort(F.transform(accepted, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    names = F.array(*[F.lit(k) for k in KINDS])
    named = F.transform(ordered, lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select(F.col("doc_id").alias(doc_id), named.alias("spans"))
