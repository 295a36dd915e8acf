"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles. Under each permutation of the
shingles both the smallest and the largest one are kept, so half as many
permutations fill a signature. Documents that agree in a band of it are
candidates. Documents with equal sets count once from the start. Chains of candidates form
neighbourhoods, in which links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.components import connected_components
from seriesflow.llm.hashing import Pieces, mix, words
from seriesflow.llm.tables import row_groups, stored, text_bytes
from seriesflow.session import ship_package

SHINGLE, PERCENT = 5, 75
BANDS, PERMUTATIONS_PER_BAND = 28, 2  # a pair at the limit is missed with probability (1 - 0.75^4)^28 = 0.00002
VALUE_BITS = 50
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FACTORS = mix(np.arange(1, BANDS * PERMUTATIONS_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, and where each row's start.

    With fewer than five words, the whole sequence is the only shingle.
    """
    starts, ends, first = words(data, offsets)
    hashes = mix(Pieces(FOLD[data]).of(starts, ends))
    n_words = np.diff(first)
    padded = np.concatenate((hashes, np.zeros(SHINGLE, np.uint64)))
    row = np.repeat(np.arange(len(n_words)), n_words)
    left = first[1:][row] - np.arange(len(hashes))  # words from here to the row's end
    values = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE):
        values = values * np.uint64(0xC2B2AE3D27D4EB4F) + np.where(left > k, padded[k : k + len(hashes)], np.uint64(k))
    whole = (left >= SHINGLE) | (np.arange(len(hashes)) == first[row])
    values = mix(values[whole]) >> np.uint64(64 - VALUE_BITS)
    values |= row[whole].astype(np.uint64) << np.uint64(VALUE_BITS)
    values.sort()
    values = values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
    places = np.searchsorted(values, np.arange(len(offsets), dtype=np.uint64) << np.uint64(VALUE_BITS))
    return values & np.uint64((1 << VALUE_BITS) - 1), places


def band_keys(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A key per row and band from the smallest and largest shingles under the band's permutations; rows must not be empty."""
    keys = np.zeros((len(places) - 1, BANDS), np.uint64)
    for i, factor in enumerate(FACTORS):
        order = values * factor
        band = keys[:, i // PERMUTATIONS_PER_BAND]
        for ends in (np.minimum, np.maximum):
            band[:] = mix(band + ends.reduceat(order, places[:-1]) + np.uint64(i))
    return keys


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, end in row_groups(offsets, 400_000):
            values, places = shingle_sets(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
            size = np.diff(places)
            full = np.flatnonzero(size)
            keys = np.zeros((len(size), BANDS), np.int64)
            sums = np.zeros((2, len(size)), np.uint64)
            if len(full):
                own = np.concatenate((places[full], places[-1:]))
                keys[full] = band_keys(values, own).view(np.int64)
                for k in range(2):
                    sums[k, full] = np.add.reduceat(mix(values + np.uint64(k + 1)), own[:-1])
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, np.int32)), pa.array(keys.ravel()))
            columns = [batch.column(0).slice(first, end - first), pa.array(size), *map(pa.array, sums.view(np.int64)), bands]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def spanning_links(values: np.ndarray, places: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all that are connected.

    Each set is compared once with those not reached yet, by counting its shingles in their common index.
    """
    sizes = np.diff(places)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    index, holders = values[order], owners[order]
    waiting, links = np.ones(len(sizes), bool), []
    n_indexed = n_waiting = len(sizes)
    for seed in range(len(sizes)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        n_waiting -= 1
        queue = [seed]
        while queue and n_waiting:
            if n_waiting < n_indexed // 2:
                keep = waiting[holders]
                index, holders, n_indexed = index[keep], holders[keep], n_waiting
            at = queue.pop()
            own = values[places[at] : places[at + 1]]
            left = np.searchsorted(index, own, "left")
            found = np.searchsorted(index, own, "right") - left
            take = np.repeat(left - np.cumsum(found) + found, found) + np.arange(found.sum())
            common = np.bincount(holders[take], minlength=len(sizes))
            near = np.flatnonzero(waiting & (common > 0) & (100 * common >= PERCENT * (sizes + len(own) - common)))
            waiting[near] = False
            n_waiting -= len(near)
            links += [(at, int(k)) for k in near]
            queue += near.tolist()
    return links


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with the same group; rows are group, doc_id and text."""

    def linked(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        groups, ids = (rows.column(i).to_numpy() for i in range(2))
        column = rows.column(2).combine_chunks()
        data, offsets = text_bytes(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)
        parts = [shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in row_groups(offsets, 400_000)]
        values = np.concatenate([v for v, _ in parts])
        places = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(p) for _, p in parts]))))
        borders = np.concatenate(([0], np.flatnonzero(groups[1:] != groups[:-1]) + 1, [len(ids)]))
        links = []
        for a, b in zip(borders[:-1], borders[1:]):
            found = spanning_links(values[places[a] : places[b]], places[a : b + 1] - places[a])
            links += [(ids[a + x], ids[a + y]) for x, y in found]
        a, b = zip(*links) if links else ((), ())
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    held = []
    for batch in batches:
        groups = batch.column(0).to_numpy()
        if held and len(groups) and groups[0] != held[-1].column(0)[-1].as_py():
            yield linked(pa.Table.from_batches(held))
            held = []
        last = int(np.searchsorted(groups, groups[-1])) if len(groups) and (groups[1:] >= groups[:-1]).all() else 0
        if last:  # all groups but the last are complete
            yield linked(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        if len(groups):
            held.append(batch.slice(last))
    if held:
        yield linked(pa.Table.from_batches(held))


def near_copies(docs: DataFrame, block: int = 4_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row; linked rows share the smallest ``doc_id``.

    Links join documents whose shingle sets have at least 75% of their union in common. An
    empty or null text links with nothing, nor does a row without ``doc_id``. Rows that
    repeat a ``doc_id`` share its links. Neighbourhoods of over ``block`` texts are compared in
    pairs of blocks, so that no task holds more than two.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    signed = stored(texts.mapInArrow(_signatures, schema), "near_copies")
    same = ["set_a", "set_b", "n_shingles"]
    usable = signed.filter("doc_id IS NOT NULL AND n_shingles > 0")
    sets = stored(usable.groupBy(*same).agg(F.min("doc_id").alias("first"), F.any_value("bands").alias("bands")), "near_copies")

    buckets = sets.select("first", F.explode("bands").alias("key"))
    smallest = F.first("first").over(Window.partitionBy("key").orderBy("first"))
    candidates = buckets.select(F.col("first").alias("a"), smallest.alias("b")).filter("a <> b")
    hoods = connected_components(candidates).distinct()

    blocks = hoods.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("n_blocks"))
    hoods = hoods.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int"))
    partner = F.explode(F.sequence(F.lit(0), F.greatest(F.col("n_blocks") - 1, F.lit(0))))
    pairs = hoods.select("id", "component", "own", "n_blocks", partner.alias("other")).filter("own <> other OR n_blocks = 1")
    pairs = pairs.select(F.col("id").alias("doc_id"), F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("group"))
    pairs = pairs.hint("merge")  # they grow with the corpus, so they are never broadcast
    grouped = texts.join(pairs, "doc_id").select("group", "doc_id", "text").repartition("group").sortWithinPartitions("group")
    found = connected_components(grouped.mapInArrow(_confirm, "a long, b long"))

    roots = sets.drop("bands").join(found.withColumnRenamed("id", "first"), "first", "left")
    roots = roots.select(*same, F.coalesce("component", "first").alias("root"))
    owned = usable.select("doc_id", *same).join(roots, same).groupBy("doc_id").agg(F.min("root").alias("root"))
    return signed.select("doc_id", "n_shingles").join(owned, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )
