"""Document fingerprints that compare texts of very unequal length.

A fingerprint keeps every shingle hash below one threshold, a fixed fraction of
all hashes, so its size grows with the text. Two fingerprints hold the same
part of both texts, and the shares of it that they have in common estimate how
alike the texts are and how much of one lies in the other. Fingerprints merge:
the union of two is the fingerprint of both texts together.

A short text may have no hash below the threshold, so the smallest ``AT_LEAST``
hashes are kept in any case. Such a fingerprint is complete up to its largest
hash, and a comparison looks only at hashes up to which both sides are complete.

All functions are column expressions; nothing runs in Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.llm.filter_audit import SPACE

WIDTH = 5  # words of a shingle
ONE_IN = 16  # the fixed fraction
AT_LEAST = 32

#: Hashes are spread evenly over all signed 64-bit numbers.
THRESHOLD = -(1 << 63) + (1 << 64) // ONE_IN
EVERYTHING = (1 << 63) - 1


def _shingles(text: Column) -> Column:
    """A hash of every run of WIDTH words; a shorter text is one run."""
    words = F.transform(F.filter(F.split(F.lower(text), SPACE), lambda w: w != ""), lambda w: F.xxhash64(w))
    last = lambda words: F.greatest(F.size(words) - WIDTH, F.least(F.size(words), F.lit(1)) - 1)
    runs = lambda words: F.transform(
        F.when(last(words) >= 0, F.sequence(F.lit(0), last(words))).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WIDTH)]),
    )
    return F.get(F.transform(F.array(words), runs), F.lit(0))  # the words are found once


def _keep(hashes: Column) -> Column:
    """The fingerprint of a text with these hashes, which must be distinct and rising."""
    return F.get(
        F.transform(
            F.array(hashes),
            lambda h: F.slice(h, F.lit(1), F.greatest(F.size(F.filter(h, lambda x: x < THRESHOLD)), F.lit(AT_LEAST))),
        ),
        F.lit(0),
    )


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text: rising 64-bit hashes. Null and word-free texts give an empty one."""
    return _keep(F.sort_array(F.array_distinct(_shingles(F.coalesce(text, F.lit(""))))))


def _complete_up_to(found: Column) -> Column:
    """The largest hash below which nothing of the text is missing."""
    last = F.get(found, F.size(found) - 1)
    return F.when(F.size(found) < AT_LEAST, F.lit(EVERYTHING)).otherwise(F.greatest(last, F.lit(THRESHOLD - 1)))


def merge(left: Column, right: Column) -> Column:
    """The fingerprint of two texts' shingles together."""
    upto = F.least(_complete_up_to(left), _complete_up_to(right))
    return _keep(F.filter(F.sort_array(F.array_union(left, right)), lambda h: h <= upto))


def _shares(left: Column, right: Column, compare) -> Column:
    upto = F.least(_complete_up_to(left), _complete_up_to(right))
    part = lambda side: F.filter(side, lambda h: h <= upto)
    both = F.size(F.array_intersect(part(left), part(right)))
    return compare(both.cast("double"), F.size(part(left)), F.size(part(right)))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of the shingles of either text that both have, 0 to 1; two texts without words are alike."""

    def jaccard(both: Column, n_left: Column, n_right: Column) -> Column:
        return F.when(n_left + n_right == 0, F.lit(1.0)).otherwise(both / F.greatest(n_left + n_right - both, F.lit(1)))

    return _shares(left, right, jaccard)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1; an empty text lies in any."""

    def contained(both: Column, n_part: Column, n_whole: Column) -> Column:
        return F.when(n_part == 0, F.lit(1.0)).otherwise(both / F.greatest(n_part, F.lit(1)))

    return _shares(part, whole, contained)


def as_text(found: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h), 16, "0")), "")
