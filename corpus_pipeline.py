"""Text corpus pipeline: from raw documents to shuffled training shards.

Each stage takes ``(spark, docs, data_dir)`` and returns documents with the
columns they came with; the last adds ``shard`` and ``slot``, in place of any columns of
these names. Every stage's result is written and read again, so a stage that fails can
start over from its input. Documents are judged row by row: those without an id or with a
repeated one are filtered like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.expressions import word_count
from tillroll.llm.mixing import mix_to_weights, repeat_documents
from tillroll.llm.ngram_join import link_similar_texts
from tillroll.llm.quality import judge_documents
from tillroll.llm.rows import ROW, number_rows
from tillroll.llm.sharding import shuffle_into_shards
from tillroll.sources.stage import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    numbered = number_rows(docs)
    rejected = judge_documents(numbered.select(F.struct("doc_id", ROW).alias("doc_id"), "text", "source")).where("not kept")
    return numbered.join(rejected.select(f"doc_id.{ROW}"), ROW, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts: the one with the smallest id."""
    numbered = number_rows(docs)
    groups = link_similar_texts(numbered.select(F.col(ROW).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(ROW), "component_id")
    several = groups.where(f"{ROW} <> component_id").select("component_id").distinct()
    members = materialize(groups.join(several, "component_id").join(numbered.select(ROW, "doc_id"), ROW), "groups")
    stays = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW))
    copies = members.join(stays, ROW, "left_anti").select(ROW)
    return numbered.join(copies, ROW, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    packed = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source",
                         word_count(F.col("text")).alias("size"))
    return repeat_documents(mix_to_weights(packed)).select("document.*")


def shuffle_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in uniformly shuffled shards of equal row counts."""
    packed = docs.select(F.struct(*docs.columns).alias("document"), "doc_id",
                         F.xxhash64("text").alias("text_hash"))
    return shuffle_into_shards(packed, ["doc_id", "text_hash"]).select(
        *(F.col("document")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")), "shard", "slot")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shuffle_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "corpus")
    return docs
