"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A shingle hash is kept if it lies below a fixed threshold, whatever the document.
So fingerprints of different documents are samples of the same hashes: their
union is the fingerprint of the documents together, and their overlap estimates
how much of the shorter text the longer one contains. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Share of all hashes that is kept.
FRACTION = 0.25
_LARGEST = (1 << 62) - 1


def _once(value: Column, use) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def shingle_hashes(text: Column) -> Column:
    """A hash of every run of five words, in order; a shorter text is one shingle, one without words has none.

    Words are runs of letters and digits in lower case. Null counts as empty.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def hashes(w: Column) -> Column:
        last = F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))
        shingle = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]).bitwiseAND(F.lit(_LARGEST))
        return F.when(F.size(w) > 0, F.transform(F.sequence(F.lit(0), last), shingle)).otherwise(F.array().cast("array<bigint>"))

    return _once(F.transform(words, lambda w: F.xxhash64(w)), hashes)


def fingerprint(text: Column, fraction: float = FRACTION) -> Column:
    """The text's shingle hashes below the threshold, sorted, each once. A short text may have none."""
    return F.array_sort(F.array_distinct(F.filter(shingle_hashes(text), lambda h: h <= F.lit(int(_LARGEST * fraction)))))


def _contained(a: Column, b: Column) -> Column:
    smaller = F.least(F.size(a), F.size(b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).when(smaller == 0, 0.0).otherwise(F.size(F.array_intersect(a, b)) / smaller)


def containment(text: str, marks: str, other_text: str, other_marks: str) -> Column:
    """Share of the smaller of two texts' shingles that the other has: estimated from their fingerprints.

    If either fingerprint is empty, all shingles are compared, so the share is
    exact. It is 1 for two texts without words, and 0 for one against another.
    """
    exact = _once(
        F.struct(F.array_distinct(shingle_hashes(F.col(text))).alias("a"), F.array_distinct(shingle_hashes(F.col(other_text))).alias("b")),
        lambda both: _contained(both["a"], both["b"]),
    )
    return F.when((F.size(marks) == 0) | (F.size(other_marks) == 0), exact).otherwise(_contained(F.col(marks), F.col(other_marks)))


def with_fingerprint(docs: DataFrame, text: str, name: str, fraction: float = FRACTION) -> DataFrame:
    """``docs`` with the fingerprint of column ``text``. Equal texts have equal fingerprints."""
    return docs.withColumn(name, fingerprint(F.col(text), fraction))


def as_text(marks: str) -> Column:
    return F.array_join(F.transform(marks, lambda h: F.hex(h)), ",")
