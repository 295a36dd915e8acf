"""Deciding by its URL whether to keep a page.

Rules for hosts and paths go first. Where none fits, a logistic regression on
hashed character n-grams of host and path decides, trained from a small table
of labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (3, 4, 5)


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with its subdomains and a beginning of the path, written like ``net/en/``."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, start = self.pattern.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower-case ASCII and path of a URL; both empty for a null or one without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3)).otherwise("")
    rest = F.substring_index(F.substring_index(rest, "#", 1), "?", 1)
    host = F.substring_index(rest, "/", 1)
    path = F.substr(rest, F.length(host) + 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _ngrams(text: Column, mark: str) -> Column:
    """Character n-grams of a text between ``^`` and ``$``, marked by where they come from.

    Each size is made from the one before by one more character, in time that is linear in the text's length.
    """
    letters = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
    grams, sized = F.transform(letters, lambda c: F.concat(F.lit(mark), c)), []
    for n in range(2, max(SIZES) + 1):
        count = F.greatest(F.size(letters) - (n - 1), F.lit(0))
        grams = F.zip_with(F.slice(grams, F.lit(1), count), F.slice(letters, F.lit(n), count), lambda a, b: F.concat(a, b))
        if n in SIZES:
            sized.append(grams)
    return F.concat(*sized)


def with_parts(urls: DataFrame) -> DataFrame:
    host, path = host_and_path(F.col("url").cast("string"))
    parts = urls.withColumn("host", host).withColumn("path", path)
    return parts.withColumn("ngrams", F.concat(_ngrams(F.col("host"), "h"), _ngrams(F.col("path"), "p")))


def train(labelled: DataFrame, features: int = 1 << 15, penalty: float = 0.01) -> PipelineModel:
    """Fit on ``url`` and ``blocked`` (0 or 1); rows with a null label are left out."""
    rows = with_parts(labelled.select("url", F.col("blocked").cast("double").alias("blocked")).filter("blocked IS NOT NULL")).coalesce(1)
    hashed = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=features, binary=True)
    return Pipeline(stages=[hashed, LogisticRegression(labelCol="blocked", regParam=penalty, standardization=False)]).fit(rows)


def judge(pages: DataFrame, model: PipelineModel, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits (the longest, or null) and the ``verdict``.

    Each row of ``pages`` gives one row, repeated ones too.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.pattern), r.pattern))
    parts = with_parts(pages.select("page_id", "url"))

    def chosen(value: str) -> Column:
        cases = [(r.fits(F.col("host"), F.col("path")), F.lit(getattr(r, value))) for r in ranked]
        return reduce(lambda rest, case: F.when(*case).otherwise(rest), reversed(cases), F.lit(None).cast("string"))

    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    scored = model.transform(parts).withColumn("rule", chosen("pattern"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce(chosen("verdict"), learned).alias("verdict"))
