"""Each operator of this package applied to a whole table, with its production parameters."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import chat_format, lexical_search, mixing, near_copies, packing, page_text, projection_forest, quality, ranked_lists, repeats, source_audit, url_filter, wavelet
from seriesflow.llm.tables import read
from seriesflow.session import run_dir

SUBWORD_END, PACKED_END = 2, 1
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
URL_RULES = [
    url_filter.Rule("block", "net/"),
    url_filter.Rule("allow", "example.net/en/"),
    url_filter.Rule("block", "example.com/de/"),
    url_filter.Rule("allow", "org/fr/"),
]


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids in wavelet matrices and read every document's ids back."""
    path = run_dir(spark, "token_store")
    wavelet.write_tokens(read(spark, data_dir, "documents"), wavelet.tokenizer_path("byte_bpe_50k.json"), SUBWORD_END, path)
    return wavelet.read_tokens(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mixing.mix(read(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 200 bytes and more that occur again from all documents."""
    cut = repeats.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> quality.PairwiseModel:
    """The quality model of ``docs``, without the quarter of the labels kept for testing."""
    return quality.train(docs, read(spark, data_dir, "labels").filter(~_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and say whether to keep it."""
    docs = read(spark, data_dir, "documents")
    scored = quality.with_score(docs.select("doc_id", "text"), quality_model(spark, data_dir, docs))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= quality.KEEP).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens and report where each piece went."""
    return packing.digests(packing.pack(read(spark, data_dir, "documents"), wavelet.tokenizer_path("word_bpe_49k.json"), PACKED_END))


def page_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block every page by its URL."""
    model: PipelineModel = url_filter.train(labelled_urls)
    return url_filter.judge(pages, model, URL_RULES)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Render all conversations and report what their rendered texts parse to."""
    return chat_format.digests(chat_format.format_conversations(turns))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return ranked_lists.top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and keep the first of each group."""
    found = near_copies.near_copies(read(spark, data_dir, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings and keep the first of each group."""
    found = projection_forest.near_vectors(read(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without the template of its site."""
    found = page_text.main_texts(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_template")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of all documents' sources diverge within each language."""
    return source_audit.audit(read(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return lexical_search.search(read(spark, data_dir, "benchmark"), read(spark, data_dir, "documents"))
