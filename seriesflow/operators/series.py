"""Ordered series operators: regular grids, interpolation, positions and windows.

``keys`` name the series, ``time`` orders it and ``tiebreak`` settles equal
times.  Frames always count rows.  Windows partition by the series key; for
series tables that key is bounded in length, for event tables with a hot key
use :func:`block_positions` and :func:`sequences` which work in bounded blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions.time import micros

# ---------------------------------------------------------------- grids


def regular_grid(
    df: DataFrame, keys: Sequence[str], time: str, step: str, out: str | None = None
) -> DataFrame:
    """Every period from each series' first to last ``time``, both included.

    ``step`` is an interval literal such as ``'1 hour'`` or ``'1 month'``; monthly
    grids must start on month starts (a sequence from the 29th drifts).
    """
    out = out or time
    bounds = df.groupBy(*keys).agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    return bounds.select(
        *keys, F.explode(F.expr(f"sequence(_lo, _hi, interval {step})")).alias(out)
    )


def on_grid(
    df: DataFrame, keys: Sequence[str], time: str, step: str
) -> DataFrame:
    """Left-join series rows onto their regular grid; absent periods get NULLs."""
    grid = regular_grid(df, keys, time, step)
    return grid.join(df, [*keys, time], "left")


def interpolate_linear(
    df: DataFrame, keys: Sequence[str], time: str, value: str, out: str
) -> DataFrame:
    """Fill NULL ``value`` by linear interpolation in time between present neighbours.

    Leading or trailing NULLs (no neighbour on one side) stay NULL.
    """
    t = micros(F.col(time)).cast("double")
    before = Window.partitionBy(*keys).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    # a running frame over the reversed order keeps the cost linear in the series length
    after = Window.partitionBy(*keys).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    present_t = F.when(F.col(value).isNotNull(), t)
    df = (
        df.withColumn("_t", t)
        .withColumn("_t0", F.last(present_t, ignorenulls=True).over(before))
        .withColumn("_v0", F.last(value, ignorenulls=True).over(before))
        .withColumn("_t1", F.last(present_t, ignorenulls=True).over(after))
        .withColumn("_v1", F.last(value, ignorenulls=True).over(after))
    )
    frac = F.when(F.col("_t1") > F.col("_t0"), (F.col("_t") - F.col("_t0")) / (F.col("_t1") - F.col("_t0"))).otherwise(F.lit(0.0))
    filled = F.coalesce(
        F.col(value).cast("double"),
        F.col("_v0") + (F.col("_v1") - F.col("_v0")) * frac,
    )
    return df.withColumn(out, filled).drop("_t", "_t0", "_v0", "_t1", "_v1")


# ---------------------------------------------------------------- positions


def ordered(keys: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*order)


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "pos"
) -> DataFrame:
    """0-based row position within each series (for series of bounded length)."""
    return df.withColumn(out, F.row_number().over(ordered(keys, order)) - 1)


def with_count(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    return df.withColumn(out, F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def block_positions(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: str,
    block_seconds: int = 3600,
    out: str = "pos",
    copies_share: str | None = None,
    total: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """0-based position per series, computed in time blocks so no task holds a whole key.

    Rows are hash-partitioned once by (key, time block).  Rows are counted per
    block; a running sum over that small count table gives each block's
    offset, and a row number inside the block finishes the position.  A hot key
    is spread over all of its blocks instead of landing in one task.

    ``copies_share`` names an id whose rows are exact copies: they fall in the
    same block, so they are dropped inside the block partitioning at no extra
    shuffle.  ``total`` adds the series' row count.  ``tasks`` fixes the number of
    partitions, which bounds the rows that one task sorts.
    """
    blk = F.floor(micros(F.col(time)) / F.lit(block_seconds * 1_000_000))
    df = df.withColumn("_blk", blk).repartition(*([tasks] if tasks else []), *keys, "_blk")
    if copies_share:
        df = df.dropDuplicates([*keys, "_blk", copies_share])
    counts = df.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off",
        F.sum("_cnt").over(
            Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    cols = [*keys, "_blk", F.coalesce("_off", F.lit(0)).alias("_off")]
    if total:
        cols.append(F.sum("_cnt").over(Window.partitionBy(*keys)).alias(total))
    offsets = offsets.select(*cols)
    local = F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(time, tiebreak))
    return (
        df.join(offsets, [*keys, "_blk"])
        .withColumn(out, F.col("_off") + local - 1)
        .drop("_blk", "_off")
    )


def time_split(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fraction: float = 0.8,
    out: str = "split",
    pos: str = "pos",
) -> DataFrame:
    """First ``floor(fraction * n)`` rows of each series are 'train', the rest 'test'."""
    w = Window.partitionBy(*keys)
    df = with_position(df, keys, order, pos)
    n = F.count(F.lit(1)).over(w)
    return df.withColumn(
        out, F.when(F.col(pos) < F.floor(n * F.lit(fraction)), "train").otherwise("test")
    )


def head_tail(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 5
) -> DataFrame:
    """First and last ``n`` rows of each series, with side and 1-based pos."""
    asc = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    desc = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    )
    df = df.withColumn("_a", asc).withColumn("_d", desc)
    head = df.filter(F.col("_a") <= n).withColumn("side", F.lit("head")).withColumn("pos", F.col("_a"))
    tail = df.filter(F.col("_d") <= n).withColumn("side", F.lit("tail")).withColumn("pos", F.col("_d"))
    return head.unionByName(tail).drop("_a", "_d").withColumn("pos", F.col("pos").cast("int"))


# ---------------------------------------------------------------- windows


def rolling_mean_std(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, n: int = 12
) -> DataFrame:
    """Trailing mean and sample std over ``n`` rows, NULL unless all ``n`` are present."""
    w = ordered(keys, order).rowsBetween(1 - n, 0)
    full = F.count(value).over(w) == n
    return df.withColumn("rolling_mean", F.when(full, F.avg(value).over(w))).withColumn(
        "rolling_std", F.when(full, F.stddev_samp(value).over(w))
    )


def ewma_frame(alpha: float, tolerance: float = 1e-16) -> int:
    """Rows needed before weights fall below ``tolerance`` of the newest."""
    r = 1.0 - alpha
    if r <= 0:
        return 1
    return int(math.ceil(math.log(tolerance) / math.log(r))) + 1


def ewma(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    alpha: float = 0.15,
    out: str = "ewma",
) -> DataFrame:
    """Exponentially weighted mean with normalised weights over non-NULL values.

    A NULL adds to neither sum but still ages older values.  The frame is cut
    where weights drop below 1e-16 of the newest, so the cost per row is fixed.
    """
    r = 1.0 - alpha
    span = ewma_frame(alpha)
    w = ordered(keys, order).rowsBetween(1 - span, 0)
    df = df.withColumn("_i", F.row_number().over(ordered(keys, order)))
    cells = F.collect_list(F.struct(F.col("_i").alias("i"), F.col(value).cast("double").alias("v"))).over(w)
    df = df.withColumn("_cells", cells)
    num = F.aggregate(
        "_cells",
        F.lit(0.0),
        lambda acc, c: acc
        + F.when(c["v"].isNotNull(), F.pow(F.lit(r), F.col("_i") - c["i"]) * c["v"]).otherwise(0.0),
    )
    den = F.aggregate(
        "_cells",
        F.lit(0.0),
        lambda acc, c: acc + F.when(c["v"].isNotNull(), F.pow(F.lit(r), F.col("_i") - c["i"])).otherwise(0.0),
    )
    return df.withColumn(out, F.when(den > 0, num / den)).drop("_i", "_cells")


def difference(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, k: int = 1, out: str | None = None
) -> DataFrame:
    """``y[t] - y[t-k]`` counting rows; every row is kept."""
    return df.withColumn(out or f"diff{k}", F.col(value) - F.lag(value, k).over(ordered(keys, order)))


def lead_difference(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, k: int = 1, out: str | None = None
) -> DataFrame:
    """Forward difference ``y[t] - y[t+k]``; NULL on the last ``k`` rows."""
    return df.withColumn(out or f"lead_diff{k}", F.col(value) - F.lead(value, k).over(ordered(keys, order)))


def lag_feature(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, k: int = 1, out: str = "lag"
) -> DataFrame:
    return df.withColumn(out, F.lag(value, k).over(ordered(keys, order)))


def sequences(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    step_values: Column,
    length: int = 5,
    block_rows: int = 100_000,
    extra: Sequence[tuple[str, Column]] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Stride-one windows of ``length`` consecutive rows per series.

    Needs the 0-based position ``pos``.  Positions are cut into blocks of
    ``block_rows``; each block also receives the first ``length - 1`` rows of the
    next one, so every window is built inside one bounded block.  Windows are
    emitted at their start row, and only when all ``length`` rows exist (the
    last reading ends the last window).  ``extra`` columns are taken per step
    as arrays (for example timestamps).  ``tasks`` fixes the number of partitions.
    """
    home = F.floor(F.col(pos) / block_rows)
    carry = (F.col(pos) % block_rows < length - 1) & (home > 0)
    # each row goes to its own block and, near a block start, also to the block before
    blocks = F.when(carry, F.array(home, home - 1)).otherwise(F.array(home))
    d = df.withColumn("_step", step_values).withColumn("_blk", F.explode(blocks))
    if tasks:
        d = d.repartition(tasks, *keys, "_blk")
    w = Window.partitionBy(*keys, "_blk").orderBy(pos).rowsBetween(0, length - 1)
    cols = [F.collect_list("_step").over(w).alias("readings"), F.count(F.lit(1)).over(w).alias("_len")]
    cols += [F.collect_list(c).over(w).alias(name) for name, c in extra]
    out = d.select(*keys, pos, "_blk", *cols)
    return out.filter(
        (F.col("_len") == length) & (F.floor(F.col(pos) / block_rows) == F.col("_blk"))
    ).drop("_len", "_blk")


def with_previous_time(
    df: DataFrame, keys: Sequence[str], time: str, block_seconds: int = 3600, out: str = "prev_time"
) -> DataFrame:
    """Distinct ``(keys, time)`` rows with the previous distinct time of the same series.

    Works in time blocks: the previous time inside a block comes from ``lag``;
    the first row of a block takes the last time of the series' previous
    non-empty block, found on a small per-block table.  No task holds a whole key.
    """
    d = df.select(*keys, time).distinct()
    d = d.withColumn("_blk", F.floor(micros(F.col(time)) / F.lit(block_seconds * 1_000_000)))
    last = d.groupBy(*keys, "_blk").agg(F.max(time).alias("_last"))
    last = last.withColumn("_prev_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_blk"))).drop("_last")
    inner = F.lag(time).over(Window.partitionBy(*keys, "_blk").orderBy(time))
    return d.join(last, [*keys, "_blk"]).withColumn(out, F.coalesce(inner, F.col("_prev_last"))).drop(
        "_blk", "_prev_last"
    )
