"""Corpus jobs of ``(spark, data_dir)`` over whole tables.

``data_dir`` holds ``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``conversations`` as Parquet tables. Each job applies one operator and derives
the columns that it reports from the operator's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillroll.llm.decontamination import find_benchmark_passages
from tillroll.llm.expressions import word_count
from tillroll.llm.license_scan import scan_licenses
from tillroll.llm.line_runs import drop_repeated_lines, lower_ascii
from tillroll.llm.mixing import mix_to_weights
from tillroll.llm.ngram_join import link_similar_texts
from tillroll.llm.page_text import extract_main_text
from tillroll.llm.private_data import find_private_data
from tillroll.llm.quality import judge_documents
from tillroll.llm.sharding import shuffle_into_shards
from tillroll.llm.spelling import group_spellings
from tillroll.llm.url_filters import judge_urls
from tillroll.llm.whitening import fit_whitening, identity_error, is_finite_vector, whiten


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document under five-word shingle similarity of 0.75."""
    return link_similar_texts(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document."""
    sized = _table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_to_weights(sized).select("doc_id", "size", "source_size", "target", "taken")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle to 40 shards."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(sized, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge_documents(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict of every page's URL."""
    return judge_urls(_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and telling words in every document."""
    return find_private_data(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


WHITENED_COLUMNS = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                    "identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every embedding along the 32 main components, in standard deviations.

    Entries are first rounded down to steps of 1/64 and counted from a million, so that
    sums over any number of vectors are exact. ``deviation`` is the squared distance from
    the mean, times the square of the number of vectors.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = _table(spark, data_dir, "embeddings").where(is_finite_vector(F.col("embedding"))).select("vec_id", steps.alias("x"))
    fitted = fit_whitening(vectors, "x")
    if fitted is None:
        return spark.createDataFrame([], WHITENED_COLUMNS)
    placed = whiten(vectors, "x", fitted)
    sums = F.array(*(F.lit(s).cast("long") for s in fitted.sums))
    apart = F.aggregate(F.zip_with("x", sums, lambda x, s: x * fitted.n - s), F.lit(0).cast("long"), lambda a, d: a + d * d)
    explained = F.array(*(F.lit(float(e / fitted.total_variance)) for e in fitted.variances))
    return placed.select("vec_id", apart.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(placed, fitted)).alias("identity_error"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that every document has and loses, since other documents have them too."""
    return drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def words_with_slips(docs: DataFrame, one_in: int = 199) -> DataFrame:
    """``(word, n)``: how often each run of Latin letters stands in the texts, A-Z in lower
    case. About one run in ``one_in`` loses a letter, chosen by hash, as a typist would:
    a corpus without slips gives a search for variants little to find."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit("([A-Za-z\u00C0-\u00FF]+)"))).alias("run"))
    runs = runs.select("doc_id", lower_ascii(F.col("run")).alias("run"))
    drawn = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "run").cast("binary"))
    at = (F.col("h") % F.char_length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
    return (runs.withColumn("h", drawn).select(F.when(F.col("h") % one_in == 0, slipped).otherwise(F.col("run")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common word that each word of the documents is a slip of, if any."""
    words = words_with_slips(_table(spark, data_dir, "documents"))
    return group_spellings(words.where((F.char_length("word") >= 6) & (F.col("n") >= 5)))
