"""How the wording of each source differs from that of the others in its language.

Terms are counted in numpy, in buckets by length. A term of up to 8 bytes is
packed into one 64-bit word, one of up to 16 bytes into two; they are radix
sorted, and equal ones then stand together and are counted as runs. Longer
terms are sorted as bytes, in buckets of similar length. Spark adds up the
counts of all tasks and turns them into term probabilities in units of
1 / 1,000,000,000. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeline.llm.tables import stored

#: A term counts if so many documents of its language hold it.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Texts are counted together up to about so many bytes.
SLICE_BYTES = 1 << 23
#: Probabilities that one task compares at a time: terms times sources.
BLOCK_CELLS = 1 << 20
COUNTS = "lang string, source string, term string, n long, docs long"
_LETTER = np.zeros(256, np.uint8)
_LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTER[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTER[0x80:] = np.arange(0x80, 0x100)


def _packed(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The first 8 of ``size`` bytes from each position as one number, the first byte highest; ``data`` has 8 bytes to spare."""
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[at].astype(np.uint64)
    unused = (8 * (8 - np.clip(size, 1, 8))).astype(np.uint64)
    return np.where(size > 0, words >> unused << unused, np.uint64(0))


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order by several 64-bit keys, the last one deciding first; 16 bits are sorted at a time."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 64, 16):
            digit = (key >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _long_terms(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Terms as byte strings of one width."""
    width = int(size.max())
    cells = np.zeros((len(at), width), np.uint8)
    inside = np.arange(width) < size[:, None]
    cells[inside] = data[(at[:, None] + np.arange(width))[inside]]
    return cells.view(f"S{width}").ravel()


def _buckets(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length bucket: its terms in sorted order, and where another term begins."""
    for low, high in ((0, 8), (8, 16)):
        own = np.flatnonzero((size > low) & (size <= high))
        if len(own):
            keys = [_packed(data, at[own] + k, size[own] - k) for k in range(low, -1, -8)]
            order = radix_order(keys)
            yield own[order], np.any([np.diff(k[order]) != 0 for k in keys], axis=0)
    # Bucket b holds lengths from 2**b to 2**(b + 1), so padding at most doubles the bytes.
    long = np.flatnonzero(size > 16)
    bucket = np.frexp(size[long])[1]
    for b in np.unique(bucket):
        own = long[bucket == b]
        terms = _long_terms(data, at[own], size[own])
        order = np.argsort(terms, kind="stable")
        yield own[order], terms[order][1:] != terms[order][:-1]


def count_terms(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """(group, term, occurrences, documents) of the terms in successive texts.

    Text i is ``data[offsets[i]:offsets[i + 1]]``, in UTF-8; ``group`` numbers
    the group of each text and never falls.
    """
    letters = np.concatenate([_LETTER[data], np.zeros(8, np.uint8)])
    inside = letters != 0
    cut = np.zeros(len(letters) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    at = np.flatnonzero(inside & (~before | cut[:-1]))
    size = np.flatnonzero(inside[:-1] & (~inside[1:] | cut[1:-1])) + 1 - at
    text = np.searchsorted(offsets, at, side="right") - 1
    for order, other_term in _buckets(letters, at, size):
        texts = text[order]
        groups = group[texts]
        first = np.flatnonzero(np.concatenate([[True], other_term | (np.diff(groups) != 0)]))
        other_text = np.concatenate([[True], other_term | (np.diff(texts) != 0)])
        lengths = size[order[first]]
        ends = np.cumsum(lengths)
        chars = letters[np.repeat(at[order[first]] - ends + lengths, lengths) + np.arange(ends[-1])]
        places = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32))
        terms = pa.StringArray.from_buffers(len(first), places, pa.py_buffer(chars))
        yield groups[first], terms, np.diff(np.append(first, len(order))), np.add.reduceat(other_text.astype(np.int64), first)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        order = np.argsort(group, kind="stable")
        group = group[order]
        texts = batch.column("text").cast(pa.large_string()).take(pa.array(order))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
            own = offsets[first : end + 1]
            for groups, terms, n, docs in count_terms(data[own[0] : own[-1]], own - own[0], group[first:end]):
                langs, sources = lang.dictionary.take(pa.array(groups // len(source.dictionary))), source.dictionary.take(pa.array(groups % len(source.dictionary)))
                yield pa.RecordBatch.from_arrays([langs, sources, terms, pa.array(n), pa.array(docs)], names=["lang", "source", "term", "n", "docs"])
            first = end


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and the documents that hold it.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z in lower
    case. Null text, lang and source count as empty.
    """
    columns = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return columns.mapInArrow(_counted, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _probability(n: str, total: str) -> Column:
    """Smoothed share of a term, in units of 1 / 1,000,000,000; exact for any count."""
    return F.expr(f"1 + (1000000000BD * CAST({n} + 2 AS DECIMAL(20, 0))) div CAST({total} + 2 * vocabulary AS DECIMAL(20, 0))")


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every two sources over one block of terms; rows without a term hold the probability of missing terms."""
    missing = rows[rows["term"].isna()].sort_values("source")
    sources, present = missing["source"].to_numpy(), rows[rows["term"].notna()]
    term, terms = pd.factorize(present["term"])
    p = np.repeat(missing["p"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    p[np.searchsorted(sources, present["source"].to_numpy()), term] = present["p"]
    found = []
    for i in range(len(sources) - 1):
        apart, both = p[i + 1 :] - p[i], p[i + 1 :] + p[i]
        found.append(pd.DataFrame({"lang": rows["lang"].iloc[0], "source": sources[i], "item": sources[i + 1 :], "value": (apart * apart // both).sum(axis=1)}))
    return pd.concat(found) if found else pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """How far each source of a language is from the others, and the terms it prefers.

    With p and q the probabilities of a term, its divergence is
    (p - q)**2 / (p + q), rounded down. Part ``pair`` gives for every other
    source of the language the sum over all terms; part ``term`` the ten terms
    with the largest divergence from the whole language, of those more frequent
    in the source. Only terms in at least ten documents of the language count. A
    language without such terms has pairs of value 0. An empty table gives no rows.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCUMENTS)
    terms = stored(counts.drop("docs").join(kept.drop("docs"), ["lang", "term"]), "kept-terms")
    sources = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    of_lang = terms.groupBy("lang").agg(F.countDistinct("term").alias("vocabulary"), F.sum("n").alias("lang_total"))
    of_lang = sources.groupBy("lang").agg(F.count("*").alias("sources")).join(of_lang, "lang", "left").na.fill(0)
    # Blocks of terms small enough for one task, however many sources a language has.
    blocks = F.ceil(F.col("vocabulary") * F.col("sources") / BLOCK_CELLS)
    of_source = sources.join(terms.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").na.fill(0, ["total"])
    of_source = stored(of_source.join(of_lang, "lang").withColumn("blocks", blocks), "source-totals")

    shares = terms.join(of_source, ["lang", "source"]).withColumn("p", _probability("n", "total")).withColumn("q", _probability("lang_n", "lang_total"))
    present = shares.select("lang", "source", "term", "p", F.expr("pmod(xxhash64(term), blocks)").alias("block"))
    missing = of_source.where("blocks > 0").select(
        "lang", "source", F.lit(None).cast("string").alias("term"), _probability("0", "total").alias("p"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block")
    )
    apart = present.unionByName(missing).groupBy("lang", "block").applyInPandas(_compared, "lang string, source string, item string, value long")
    both_ways = apart.unionByName(apart.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    sums = both_ways.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = of_source.select("lang", "source").join(of_source.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"])

    preferred = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    return _ranked(pairs, "pair").unionByName(_ranked(preferred, "term").where(F.col("rank") <= TOP_TERMS))
