"""Distribution statistics per group: describe, quantiles, box plots, letter values,
histograms, kernel densities, the Box-Cox exponent and error metrics.

Exact quantiles use Spark's ``percentile`` aggregate, which keeps a count per
distinct value and merges partial maps, so its memory follows the number of
distinct values per group, not the row count; for unbounded data the
``approx_*`` variants use ``percentile_approx`` sketches with a stated rank error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.session import cut_lineage, run_dir

QUARTILES = [0.25, 0.5, 0.75]


def unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Long form: one row per id and column, with the column name in ``name``."""
    return df.unpivot(list(ids), list(cols), name, value)


def describe(df: DataFrame, keys: Sequence[str], value: str = "value", prefix: str = "") -> DataFrame:
    """Count, mean, sample std, min, linear quartiles and max of non-NULL values per group."""
    q = F.percentile(F.col(value), F.array(*[F.lit(p) for p in QUARTILES]))
    p = prefix
    return (
        df.groupBy(*keys)
        .agg(
            F.count(value).alias("n"),
            F.avg(value).alias(f"mean{p}"),
            F.stddev_samp(value).alias(f"std{p}"),
            F.min(value).alias(f"min{p}"),
            q.alias("_q"),
            F.max(value).alias(f"max{p}"),
        )
        .select(
            *keys,
            "n",
            f"mean{p}",
            f"std{p}",
            F.col(f"min{p}").cast("double").alias(f"min{p}"),
            F.col("_q")[0].alias(f"q25{p}"),
            F.col("_q")[1].alias(f"q50{p}"),
            F.col("_q")[2].alias(f"q75{p}"),
            F.col(f"max{p}").cast("double").alias(f"max{p}"),
        )
    )


def _range(value: Column) -> Column:
    """A whole number that grows with ``value``: ranges are narrow near 0 and about 2% wide further out."""
    return (F.signum(value) * F.floor(64 * F.log1p(F.abs(value)))).cast("long")


def running_counts(per_value: DataFrame, keys: Sequence[str], value: str, counts: Sequence[str]) -> DataFrame:
    """Add ``upto_<name>`` to one row per value: the sum of ``name`` over all values up to this one.

    Sums run over ranges of values first and then inside each range, so no task sorts a whole group.
    """
    rows = per_value.withColumn("range", _range(F.col(value)))
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranges = rows.groupBy(*keys, "range").agg(*(F.sum(c).alias(c) for c in counts))
    ranges = ranges.select(*keys, "range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in counts))
    rows = rows.join(ranges, [*keys, "range"])
    for c in counts:
        rows = rows.withColumn(f"upto_{c}", F.col(f"before_{c}") + F.sum(c).over(inside))
    return rows.drop("range", *(f"before_{c}" for c in counts))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Quantiles with linear interpolation at ``p * (n - 1)``, without a buffer that grows with the data.

    A first pass counts values per range; a second one ranks only the values of the ranges that hold a quantile.
    """
    per_value = cut_lineage(df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n")))
    ranges = per_value.groupBy(*keys, _range(F.col(value)).alias("range")).agg(F.sum("n").alias("held"))
    total = F.sum("held").over(Window.partitionBy(*keys))
    upto = F.sum("held").over(Window.partitionBy(*keys).orderBy("range"))
    ranges = ranges.select(*keys, "range", total.alias("total"), (upto - F.col("held")).alias("before"), upto.alias("upto"))
    place = lambda p: F.lit(p) * (F.col("total") - 1)
    ends = [f(place(p)) for p in probs for f in (F.floor, F.ceil)]
    needed = ranges.filter(reduce(lambda a, b: a | b, ((F.col("before") <= r) & (r < F.col("upto")) for r in ends)))
    inside = Window.partitionBy(*keys, "range").orderBy(value)
    rows = per_value.withColumn("range", _range(F.col(value))).join(needed.drop("upto"), [*keys, "range"])
    rows = rows.withColumn("last", F.col("before") + F.sum("n").over(inside))
    at = lambda r: F.max(F.when((F.col("last") - F.col("n") <= r) & (r < F.col("last")), F.col(value)))
    found = rows.groupBy(*keys, "total").agg(*(at(r).alias(f"r{i}") for i, r in enumerate(ends)))
    between = lambda i, p: F.col(f"r{2 * i}") + (F.col(f"r{2 * i + 1}") - F.col(f"r{2 * i}")) * (place(p) - F.floor(place(p)))
    return found.select(*keys, *(between(i, p).alias(name) for i, (p, name) in enumerate(zip(probs, names))))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Sketch quantiles: each result is a data value with rank error at most ``n / accuracy``."""
    q = F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probs]), accuracy)
    out = df.groupBy(*keys).agg(F.count(value).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].cast("double").alias(nm) for i, nm in enumerate(names)])


def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles, Tukey whiskers (1.5 IQR) and outlier count per group."""
    wk = Window.partitionBy(*keys)
    df = df.withColumn("_q", F.percentile(F.col(value), F.array(*[F.lit(p) for p in QUARTILES])).over(wk))
    df = df.withColumn("_lo", F.col("_q")[0] - 1.5 * (F.col("_q")[2] - F.col("_q")[0])).withColumn(
        "_hi", F.col("_q")[2] + 1.5 * (F.col("_q")[2] - F.col("_q")[0])
    )
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.first(F.col("_q")[0]).alias("q1"),
        F.first(F.col("_q")[1]).alias("median"),
        F.first(F.col("_q")[2]).alias("q3"),
        (F.first(F.col("_q")[2]) - F.first(F.col("_q")[0])).alias("iqr"),
        F.min(F.when(inside, v)).cast("double").alias("whisker_low"),
        F.max(F.when(inside, v)).cast("double").alias("whisker_high"),
        F.count(F.when(~inside, v)).alias("n_outliers"),
    ).drop("iqr")


# Letter-value depths: quantiles 2^-(k+1) and their complements for k = 1..MAX_DEPTH.
MAX_DEPTH = 60


def _depth_probs() -> list[float]:
    lows = [2.0 ** -(k + 1) for k in range(1, MAX_DEPTH + 1)]
    return lows + [1.0 - q for q in lows]


def _letter_rows(agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    depth = F.greatest(F.lit(1), F.floor(F.log2(F.col("n"))) - 3)
    return (
        agg.select(*keys, "n", F.posexplode(F.slice("_q", 1, MAX_DEPTH)).alias("_k", "lower"), "_q")
        .withColumn("depth", (F.col("_k") + 1).cast("int"))
        .filter(F.col("depth") <= depth)
        .withColumn("upper", F.element_at("_q", F.col("_k") + 1 + MAX_DEPTH))
        .select(*keys, "depth", "n", F.col("lower").cast("double"), F.col("upper").cast("double"))
    )


def letter_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Letter values: linear quantiles at ``2^-(k+1)`` and ``1 - 2^-(k+1)``, depths
    ``1..max(1, floor(log2 n) - 3)``."""
    q = F.percentile(F.col(value), F.array(*[F.lit(p) for p in _depth_probs()]))
    agg = df.groupBy(*keys).agg(F.count(value).alias("n"), q.alias("_q")).filter("n > 0")
    return _letter_rows(agg, keys)


def approx_letter_values(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Letter values from a quantile sketch; rank error at most ``n / accuracy``."""
    q = F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in _depth_probs()]), accuracy)
    agg = df.groupBy(*keys).agg(F.count(value).alias("n"), q.alias("_q")).filter("n > 0")
    return _letter_rows(agg, keys)


def auto_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Equal-width histogram with the narrower of the Sturges and Freedman-Diaconis widths.

    Empty bins are kept; the last bin also holds the maximum. The groups' shapes are written first: the
    planner then knows their size and sends them to the rows if they are few, instead of moving all rows by group.
    """
    v = F.col(value).cast("double")
    shape = df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
    ).filter("n > 0")
    rng = F.col("hi") - F.col("lo")
    sturges = rng / (F.log2(F.col("n")) + 1)
    fd = 2 * (F.col("_q")[1] - F.col("_q")[0]) * F.pow(F.col("n"), F.lit(-1.0 / 3))
    chosen = F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(rng > 0, F.greatest(F.lit(1), F.ceil(rng / chosen))).otherwise(F.lit(1)).cast("int")
    shape = shape.withColumn("bins", bins).withColumn("width", rng / F.col("bins"))
    shapes = run_dir(df.sparkSession, "histogram")
    shape.select(*keys, "lo", "width", "bins").write.parquet(shapes)
    shape = df.sparkSession.read.parquet(shapes)
    edges = shape.select(*keys, "lo", "width", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    b0 = F.floor((v - F.col("lo")) / F.col("width"))
    # settle floating-point edge cases against the bin's own bounds
    b1 = (
        F.when(F.col("width") <= 0, F.lit(0))
        .when(v < F.col("lo") + b0 * F.col("width"), b0 - 1)
        .when(v >= F.col("lo") + (b0 + 1) * F.col("width"), b0 + 1)
        .otherwise(b0)
    )
    counted = (
        df.join(shape.select(*keys, "lo", "width", "bins"), list(keys))
        .filter(v.isNotNull())
        .withColumn("bin", F.least(F.greatest(b1, F.lit(0)), F.col("bins") - 1).cast("int"))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return edges.join(counted, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
        F.coalesce("n", F.lit(0)).alias("n"),
    )


def kernel_density(df: DataFrame, keys: Sequence[str], value: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density with bandwidth ``s * n^-0.2`` on a grid spanning half the
    range beyond each end.  Groups need ``n >= 2`` and ``s > 0``."""
    g = df.groupBy(*keys).agg(
        F.collect_list(F.col(value).cast("double")).alias("_ys"),
        F.count(value).alias("n"),
        F.stddev_samp(value).alias("s"),
        F.min(value).cast("double").alias("lo"),
        F.max(value).cast("double").alias("hi"),
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    g = g.withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2))).withColumn("r", F.col("hi") - F.col("lo"))
    grid = g.select(*keys, "_ys", "n", "h", "lo", "r", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x = F.col("lo") - F.col("r") / 2 + F.col("i") * (2 * F.col("r")) / (points - 1)
    grid = grid.withColumn("x", x)
    k = F.aggregate("_ys", F.lit(0.0), lambda acc, y: acc + F.exp(-0.5 * F.pow((F.col("x") - y) / F.col("h"), 2)))
    dens = k / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return grid.select(*keys, F.col("i").cast("int"), "x", dens.alias("density"))


def _boxcox_profile(y, lams):
    """Box-Cox profile log-likelihood of each exponent in ``lams`` for positive ``y``.

    ``var(b) = var(y^lam) / lam^2`` is evaluated around the mean log, so no
    cancellation or overflow occurs for large ``|lam|``.
    """
    import numpy as np

    ly = np.log(y)
    c = ly.mean()
    lam = lams[:, None]
    scaled = np.exp(lam * (ly[None, :] - c)).var(axis=1)
    nz = lams != 0
    safe = np.where(nz, lams, 1.0)
    log_var = np.where(nz, 2 * lams * c + np.log(scaled) - 2 * np.log(np.abs(safe)), np.log(ly.var()))
    return (lams - 1) * ly.sum() - len(y) / 2 * log_var


def likeliest_exponent(y, centre: float, width: float, points: int) -> float:
    """The most likely of ``points`` Box-Cox exponents within ``width`` of ``centre``."""
    import numpy as np

    lams = np.linspace(centre - width, centre + width, points)
    return float(lams[int(np.nanargmax(_boxcox_profile(y, lams)))])


def boxcox_lambda(
    df: DataFrame, keys: Sequence[str], value: str, lo: float = -10.0, hi: float = 10.0, points: int = 201, rounds: int = 4
) -> DataFrame:
    """Maximum-likelihood Box-Cox exponent per group by refining grids.

    Each series is fitted in its own task: every round evaluates ``points``
    exponents around the best so far and narrows the span fifty-fold, which
    resolves the exponent far below 0.001.  Groups need ``n >= 2`` positive
    values that are not all equal; others get NULL.
    """
    import numpy as np
    import pandas as pd

    keys = list(keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf[value].dropna().to_numpy(dtype="float64")
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out["n"] = [len(y)]
        lam_best = ll_best = None
        if len(y) >= 2 and y.min() > 0 and y.max() > y.min():
            c, w = (lo + hi) / 2, (hi - lo) / 2
            while abs(abs(likeliest_exponent(y, c, w, points) - c) - w) < 1e-9 and w < 1e6:  # the best lies at an end
                w *= 2
            for _ in range(rounds):
                lams = np.linspace(c - w, c + w, points)
                ll = _boxcox_profile(y, lams)
                i = int(np.nanargmax(ll))
                c, ll_best, w = float(lams[i]), float(ll[i]), w / 50
            lam_best = c
        out["lambda"], out["loglik"] = [lam_best], [ll_best]
        return pd.DataFrame(out)

    from seriesflow.session import ship_package, spread_for_fits

    ship_package(df.sparkSession)
    schema = df.select(*keys).schema.simpleString()[len("struct<"):-1]
    return spread_for_fits(df.select(*keys, value), keys).groupBy(*keys).applyInPandas(
        fit, f"{schema},n bigint,lambda double,loglik double"
    )


def error_metrics(df: DataFrame, keys: Sequence[str], actual: str, predicted: str) -> DataFrame:
    """MSE, RMSE and MAE per group over rows with both values."""
    e = F.col(actual) - F.col(predicted)
    return df.groupBy(*keys).agg(
        F.count(e).alias("n"),
        F.avg(e * e).alias("mse"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    )
