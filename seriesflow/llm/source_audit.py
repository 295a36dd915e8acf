"""How far the words of sources diverge, language by language.

Terms are counted by 64-bit digests, so only numbers are shuffled for them. The smallest and the largest
text behind each digest that matters show whether two terms share it; such digests are counted
again by text. Texts are joined back only for the terms that are reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.tables import stored
from seriesflow.llm.terms import LETTERS, find_terms
from seriesflow.session import ship_package

SCALE, ADDED = 1_000_000_000, 5
TERM = ["digest", "split"]  # split: the text of a term that shares its digest, else empty
CELLS = 1 << 16


def _runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts."""
    if not len(sorted_columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], np.any([c[1:] != c[:-1] for c in sorted_columns], axis=0))))


def _texts_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places])])


def _counts(bits: int) -> Callable:
    """Occurrences and documents of each digest by language and source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
            values, codes = np.unique([f"{x['lang']}\0{x['source']}" for x in groups.to_pylist()], return_inverse=True)
            firsts = np.unique(codes, return_index=True)[1]
            parts = []
            for first, _, _, _, _, rows, digests in find_terms(batch.column("text"), LETTERS):
                order = np.argsort(digests >> (64 - bits), kind="stable")  # rows stay in order within a digest
                found, rows = digests[order] >> (64 - bits), rows[order]
                runs = _runs(found, rows)
                parts.append((codes[first + rows[runs]], found[runs], np.diff(runs, append=len(found))))
            code, found, n = (np.concatenate(x) if parts else np.zeros(0, np.int64) for x in (zip(*parts) if parts else [()] * 3))
            order = np.lexsort((found, code))
            code, found, n = code[order], found[order], n[order]
            runs = _runs(code, found)
            source = groups.take(pa.array(firsts[code[runs]] if len(values) else [], pa.int64()))
            sums = np.add.reduceat(n, runs) if len(runs) else n
            columns = [source.field("lang"), source.field("source"), *map(pa.array, (found[runs], sums, np.diff(runs, append=len(found))))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "digest", "n", "docs"])

    return count


def _spellings(bits: int) -> Callable:
    """Every different text behind each digest of a batch."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, starts, ends, _, digests in find_terms(batch.column("text"), LETTERS, 1 << 22):
                order = np.argsort(digests, kind="stable")
                runs = order[_runs(digests[order])]
                yield pa.RecordBatch.from_arrays([pa.array(digests[runs] >> (64 - bits)), _texts_at(data, starts[runs], ends[runs])], ["digest", "text"])

    return spell


def _by_text(bits: int) -> Callable:
    """Occurrences of each term in each document, by its text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, starts, ends, rows, digests in find_terms(batch.column("text"), LETTERS):
                texts = _texts_at(data, starts, ends)
                codes = texts.dictionary_encode().indices.to_numpy()
                order = np.argsort(codes, kind="stable")
                runs = _runs(codes[order], rows[order])
                at, n = order[runs], np.diff(runs, append=len(order))
                own = [batch.column(c).take(pa.array(first + rows[at])) for c in ("lang", "source")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(digests[at] >> (64 - bits)), texts.take(pa.array(at)), pa.array(n)], ["lang", "source", "digest", "split", "n"])

    return count


def count_terms(docs: DataFrame, min_docs: int, digest_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Counts ``n`` and ``docs`` by language, source and term, and the ``text`` of each term.

    Texts are complete for terms in at least ``min_docs`` documents of a language.
    """
    by_digest = stored(
        docs.mapInArrow(_counts(digest_bits), "lang string, source string, digest long, n long, docs long")
        .groupBy("lang", "source", "digest").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
        "term_counts",
    )
    common = by_digest.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs).select("digest").distinct()
    spelled = docs.mapInArrow(_spellings(digest_bits), "digest long, text string").join(common, "digest", "left_semi")
    texts = stored(spelled.groupBy("digest").agg(F.min("text").alias("text"), F.max("text").alias("last")), "term_texts")
    shared = texts.filter("text <> last").select("digest")
    single = texts.filter("text = last").select("digest", F.lit("").alias("split"), "text")
    counts = by_digest.withColumn("split", F.lit(""))
    if shared.isEmpty():
        return counts, single
    in_docs = docs.mapInArrow(_by_text(digest_bits), "lang string, source string, digest long, split string, n long").join(shared, "digest", "left_semi")
    split = stored(in_docs.groupBy("lang", "source", *TERM).agg(F.sum("n").alias("n"), F.count("*").alias("docs")), "split_terms")
    counts = counts.join(shared, "digest", "left_anti").unionByName(split)
    return counts, single.unionByName(split.select("digest", "split", F.col("split").alias("text")).distinct())


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (count + ADDED) / (total + ADDED * terms))``, exact."""
    above = F.lit(SCALE).cast("decimal(10,0)") * (count + ADDED).cast("decimal(20,0)")
    return F.when(terms > 0, F.call_function("div", above, (total + ADDED * terms).cast("decimal(20,0)")) + 1).cast("long")


def _distances(key, shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Sums of absolute differences between all sources of a language over one block of terms."""
    names = sources["source"].to_numpy()
    places = pd.Series(np.arange(len(names)), index=names)
    terms = shares.groupby(TERM, sort=False).ngroup().to_numpy()
    table = np.tile(sources["absent"].fillna(0).to_numpy(np.int64), (terms.max() + 1 if len(terms) else 0, 1))
    table[terms, places[shares["source"]].to_numpy()] = shares["share"]
    sums = [np.abs(table - table[:, [i]]).sum(axis=0) for i in range(len(names))]
    found = pd.DataFrame({"lang": key[0], "source": np.repeat(names, len(names)), "item": np.tile(names, len(names)), "value": np.concatenate(sums)})
    return found[found["source"] != found["item"]]


def audit(docs: DataFrame, min_docs: int = 30, top: int = 50, digest_bits: int = 64) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source uses more than its language does.

    Returns ``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item`` (the other source or the term), ``value`` and
    ``rank``. Shares are smoothed counts in billionths over the terms in at least ``min_docs`` documents
    of the language. A pair's value sums the differences of all shares; a term's value is by how much the source's
    share is larger, for the ``top`` terms. Null texts, languages and sources count as empty; each row is a document.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts, texts = count_terms(docs, min_docs, digest_bits)
    kept = counts.groupBy("lang", *TERM).agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).filter(F.col("docs") >= min_docs)
    counts = stored(counts.drop("docs").join(kept.drop("docs"), ["lang", *TERM]), "kept_terms")

    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    groups = stored(groups.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms"))), "term_groups")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))

    most = groups.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    n_blocks = most // CELLS + 1
    dealt = shares.select("lang", "source", *TERM, "share", F.pmod(F.xxhash64(*TERM), F.lit(n_blocks)).cast("int").alias("block"))
    every = groups.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    pairs = dealt.groupBy("lang", "block").cogroup(every.groupBy("lang", "block")).applyInPandas(_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    of_source = Window.partitionBy("lang", "source")
    more = shares.withColumn("value", F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).filter("value > 0")
    best = more.withColumn("place", F.rank().over(of_source.orderBy(F.desc("value")))).filter(F.col("place") <= top)
    terms = best.join(texts, TERM).select("lang", "source", F.col("text").alias("item"), "value")

    order = of_source.orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").filter(F.col("rank") <= top))
