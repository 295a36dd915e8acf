"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before it kept. Its result is written as
Parquet below the shared folder and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import jobs, mixing, near_copies, packing, quality, repeats, wavelet
from seriesflow.llm.tables import read, stored, whole_characters

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = jobs.quality_model(spark, data_dir, docs)
    return quality.with_score(docs.select(COLUMNS), model).filter(F.col("score") >= quality.KEEP).select(COLUMNS)


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row where a document is repeated."""
    copies = near_copies.near_copies(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.select(COLUMNS).join(copies.hint("merge"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove repeated passages; characters that a removal splits go too. Other texts stay as they are."""
    cut = repeats.remove_repeats(docs.select(COLUMNS))
    is_cut = F.col("cut.n_removed") > 0
    cut = cut.withColumn("text", F.when(is_cut, whole_characters(F.col("cut.kept"))).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources does; documents need no id for it."""
    rows = docs.select(COLUMNS).withColumn("row", F.xxhash64("doc_id", "source", "text"))
    taken = mixing.mix(rows.withColumn("doc_id", F.col("row")), jobs.SOURCE_WEIGHTS)
    taken = taken.groupBy(F.col("doc_id").alias("row")).agg(F.sum("copies").cast("int").alias("copies")).filter("copies > 0")
    found = rows.dropDuplicates(["row"]).join(taken.hint("merge"), "row")
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, wavelet.tokenizer_path("word_bpe_49k.json"), jobs.PACKED_END)


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_first_copies),
    ("repeats", cut_repeats),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the packed pieces."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
