"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a seeded random order, again and again up
to a number of repeats. A document's virtual finish time is the number of words
its source has queued up to it, divided by the source's target. All queues are
merged by finish time and cut where the budget is spent. Running totals are
summed in bins first, so no source and no range of times has to fit into a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.tables import stored

WORD = "[^\\x20\\x09-\\x0D]+"
BINS = 1 << 13


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, value: str, order: list[str], within: list[str], name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` up to each row by ``order``, separately for each ``within``.

    ``bin`` must rise with ``order``. Only the totals of bins are summed along a whole group.
    """
    before = Window.partitionBy(*within).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*within, "bin").agg(F.sum(value).alias("bin_total"))
    totals = totals.withColumn("before_bin", F.coalesce(F.sum("bin_total").over(before), F.lit(0))).drop("bin_total")
    in_bin = Window.partitionBy(*within, "bin").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = df.withColumn("in_bin", F.sum(value).over(in_bin)).join(totals, [*within, "bin"])
    return summed.withColumn(name, F.col("before_bin") + F.col("in_bin")).drop("before_bin", "in_bin", "bin")


def source_targets(sized: DataFrame, weights: list[float], repeats: int) -> DataFrame:
    """Per source its words, its number and its target.

    Sources take the weights in turn, in code point order with null last. Targets
    share the words of all sources by weight. No target exceeds ``repeats`` times its
    source; the excess goes to the others by weight. Filling the sources
    with the least room per weight first finds the common level in one pass.
    """
    one = Window.partitionBy()  # one row per source
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(one.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("source_no", number)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight.cast("double")).withColumn("room", F.col("source_size") * F.lit(float(repeats)))
    fullest = one.orderBy(F.col("room") / F.col("weight"), "source_no")
    earlier, every = fullest.rowsBetween(Window.unboundedPreceding, -1), one
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    sources = sources.withColumn("rank", F.row_number().over(fullest)).withColumn("level", level)
    is_open = F.col("room") > F.col("weight") * F.col("level")
    common = F.min_by("level", F.when(is_open, F.col("rank"))).over(every)
    target = F.least("room", F.coalesce(F.col("weight") * common, F.col("room")))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: list[float], repeats: int = 3, seed: int = 0) -> DataFrame:
    """A row per document with ``copies``, the number of times the mix takes it, and its first ``finish`` time.

    The budget is the number of words of all documents. A null or empty text has
    size 0 and is never taken. Repeated rows are documents of their own. The
    result depends on the rows and ``seed`` only.
    """
    sized = docs.select(F.col("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
    sized = stored(sized.withColumn("row", F.monotonically_increasing_id()), "mixing")
    turn = F.xxhash64("doc_id", F.lit(seed))
    targets = source_targets(sized, weights, repeats)
    queued = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"]).withColumn("turn", turn)
    queued = queued.withColumn("bin", F.shiftright("turn", 64 - (BINS.bit_length() - 1)))
    queued = running_total(queued, "size", ["turn", "doc_id", "size", "row"], ["source_no"], "queued")

    laps = F.when(F.col("size") > 0, F.sequence(F.lit(0), F.lit(repeats - 1)))
    copies = queued.withColumn("lap", F.explode_outer(laps))
    finish = (F.col("lap") * F.col("source_size") + F.col("queued")) / F.col("target")
    copies = copies.withColumn("finish", F.coalesce(finish, F.lit(0.0))).withColumn("bin", F.floor(F.col("finish") * BINS))
    order = ["finish", "source_no", "lap", "turn", "doc_id", "size", "row"]
    merged = running_total(copies, "size", order, [], "spent")
    budget = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("budget"))
    taken = (F.col("spent") <= F.col("budget")) & (F.col("size") > 0)
    return merged.join(F.broadcast(budget)).groupBy("row", "doc_id", "source", "size", "source_size", "target").agg(
        F.sum(taken.cast("long")).alias("copies"), F.min(F.when(taken, F.col("finish"))).alias("finish")
    ).drop("row")
