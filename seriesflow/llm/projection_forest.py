"""Near-duplicate vectors through a forest of random-projection trees.

Each tree splits the vectors of a label again and again along random directions.
Vectors close to a split go to both sides, so close pairs stay together in most
trees. A group too dense to split stays one leaf. Vectors in a leaf are compared
with each other, those of large leaves in pairs of blocks. Every comparison
returns the number of links of each vector and only as many links as connect
its groups, so a dense group costs no table of all its pairs. Equal vectors
count once from the start.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.components import connected_components
from seriesflow.llm.tables import stored
from seriesflow.session import ship_package

LEAF, SPILL, TREES = 200, 0.02, 6
SAMPLE, GROUP = 20_000, 4_000  # vectors that place the splits; vectors in a block of a large leaf
LEAST_SAMPLE, MOST_COPIED = 20, 0.25  # sampled vectors in a node to split; share of a node that may go to both sides


def grow(sample: np.ndarray, scale: float, seed: int):
    """A tree over ``sample``, each row standing for ``scale`` vectors, and the expected sizes of its leaves.

    Each level has a direction and, for every node, its threshold and the number of the
    node for the upper side. The lower side keeps the node's number, as do nodes not split.
    """
    random, levels, nodes, idle = np.random.default_rng(seed), [], [np.arange(len(sample))], 0
    while idle < 4 and max(map(len, nodes)) * scale > LEAF:
        direction = random.normal(size=sample.shape[1])
        direction /= np.linalg.norm(direction)
        at, known = sample @ direction, len(nodes)
        middles, upper = np.full(known, np.inf), np.zeros(known, np.int64)
        for k in range(known):
            members, x = nodes[k], at[nodes[k]]
            if len(members) * scale <= LEAF or len(members) < LEAST_SAMPLE:
                continue
            for middle in np.quantile(x, [0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8]):
                if np.mean(np.abs(x - middle) <= SPILL) <= MOST_COPIED:
                    middles[k], upper[k] = middle, len(nodes)
                    nodes[k] = members[x <= middle + SPILL]
                    nodes.append(members[x >= middle - SPILL])
                    break
        idle = idle + 1 if len(nodes) == known else 0
        levels.append((direction, middles, upper))
    return levels, np.array([len(m) * scale for m in nodes])


def leaves(unit: np.ndarray, levels: list) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``unit`` and the leaves that hold them, one pair for each leaf of a vector."""
    row, node = np.arange(len(unit)), np.zeros(len(unit), np.int64)
    for direction, middles, upper in levels:
        x = (unit @ direction)[row] - middles[node]
        low, high = x <= SPILL, x >= -SPILL
        row, node = np.concatenate((row[low], row[high])), np.concatenate((node[low], upper[node[high]]))
    return row, node


def links_between(unit: np.ndarray, ids: np.ndarray, n: np.ndarray, seen: np.ndarray, left: np.ndarray, right: np.ndarray, least: float):
    """Links that connect all rows of ``left`` and ``right`` with a cosine of ``least`` or more, and link counts of all rows.

    Rows that share a column of ``seen`` are counted elsewhere. ``n`` is how often each row counts.
    """
    group, links, others = np.arange(len(ids)), [], np.zeros(len(ids))
    apart = left[0] != right[0]
    for first in range(0, len(left), 512):
        some = left[first : first + 512]
        near = (unit[some] @ unit[right].T >= least) & (some[:, None] != right)
        for i, row in zip(some, near):
            ends = right[row]
            if (group[ends] != group[i]).any():
                joined, at = np.unique(group[ends], return_index=True)
                links += [(ids[i], ids[ends[k]]) for g, k in zip(joined, at) if g != group[i]]
                group[np.isin(group, joined)] = group[i]
        if near.any():
            near = (near & (seen[some] @ seen[right].T == 0)).astype(float)
            others[some] += near @ n[right]
            if apart:
                others[right] += n[some] @ near
    return links, others


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row.

    Only vectors of the same non-null ``label`` are linked, from a cosine of ``least`` on. Vectors that
    are null, zero, or hold null or non-finite components link with nothing. ``n_links`` counts all
    other vectors linked directly, equal ones included.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    number = "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"
    wide = F.transform("embedding", lambda x: x.cast("double"))
    rows = vectors.select("vec_id", "label", wide.alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = rows.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable)
    equal = stored(usable.groupBy("label", "v").agg(F.min("vec_id").alias("first"), F.count("*").alias("n")), "near_vectors")

    width = F.size("v").alias("width")
    large = equal.groupBy("label", width).count().filter(F.col("count") > LEAF)
    sizes = {(r["label"], r["width"]): r["count"] for r in large.collect()}
    sample = equal.select("label", width, "v", "first").join(large.select("label", "width"), ["label", "width"], "left_semi")
    sample = sample.orderBy(F.xxhash64("first")).limit(SAMPLE).toPandas()
    forests = {key: [([], np.array([size]))] for key, size in sizes.items()}
    for key, part in sample.groupby(["label", "width"]):
        unit = _unit(np.array(part["v"].tolist()))
        grown = [grow(unit, sizes[key] / len(unit), seed) for seed in range(TREES)]
        whole = [tree for tree in grown if len(tree[1]) == 1]
        forests[key] = whole[:1] or grown  # a tree of one leaf compares all pairs
    shared = spark.sparkContext.broadcast(forests)

    def place(frames):
        for frame in frames:
            for key, part in frame.groupby(["label", frame["v"].map(len).rename("width")]):
                rows = np.array(part["v"].tolist(), float)
                unit, found = _unit(rows), []
                for tree, (levels, expected) in enumerate(shared.value.get(key, [([], np.ones(1))])):
                    row, node = leaves(unit, levels)
                    found.append((row, tree << 32 | node, np.ceil(expected[node] / GROUP).astype(int)))
                row, leaf, blocks = map(np.concatenate, zip(*found))
                order = np.argsort(row, kind="stable")
                own = np.split(leaf[order], np.cumsum(np.bincount(row, minlength=len(rows)))[:-1])
                held = pd.DataFrame({"first": part["first"], "n": part["n"], "v": [v.tobytes() for v in rows.astype(number)], "leaves": [k.tobytes() for k in own]})
                yield held.iloc[row].assign(label=key[0], width=key[1], leaf=leaf, blocks=np.maximum(blocks, 1))

    def compare(key, frame: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(np.frombuffer(b"".join(frame["v"]), number).reshape(len(frame), -1).astype(float))
        ids, n, own = (frame[c].to_numpy() for c in ("first", "n", "own"))
        held = np.frombuffer(b"".join(frame["leaves"]), np.int64)
        row = np.repeat(np.arange(len(frame)), frame["leaves"].map(len) // 8)
        _, column, times = np.unique(held, return_inverse=True, return_counts=True)
        before = (held < key[2]) & (times[column] > 1)
        _, column = np.unique(column[before], return_inverse=True)
        seen = np.zeros((len(frame), column.max(initial=0) + 1), np.float32)
        seen[row[before], column] = 1
        left, right = np.flatnonzero(own == key[3]), np.flatnonzero(own == key[4])
        links, others = links_between(unit, ids, n, seen, left, right, least) if len(left) and len(right) else ([], np.zeros(len(ids)))
        some = others > 0
        counted = pd.DataFrame({"a": ids[some], "b": ids[some], "n": others[some].astype(np.int64)})
        return pd.concat([counted, pd.DataFrame(links, columns=["a", "b"], dtype="int64").assign(n=0)])

    placed = equal.mapInPandas(place, "first long, n long, v binary, leaves binary, label int, width int, leaf long, blocks int")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = placed.groupBy("label", "width", "leaf", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    links = stored(pairs.applyInPandas(compare, "a long, b long, n long"), "near_vectors")
    others = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    roots = connected_components(links.select("a", "b")).withColumnRenamed("id", "first")
    known = equal.join(others, "first", "left").join(roots, "first", "left").select(
        "label", "v", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("root")
    )
    owned = usable.join(known, ["label", "v"]).select("vec_id", "n_links", "root")
    return vectors.select("vec_id").join(owned, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")
    )
