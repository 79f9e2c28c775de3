"""The pipeline over the small table with nulls and repeated rows."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_stages_keep_the_columns_and_pass_on_their_decisions(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test")
        counts.append(docs.count())
        assert docs.columns[: len(columns)] == columns
    assert counts[0] > counts[1] > counts[2] > counts[3] < counts[4] == counts[5]
    assert docs.columns == [*columns, "shard", "slot"]
    assert docs.select("shard", "slot").distinct().count() == counts[5]


def test_rows_without_or_with_repeated_ids(spark):
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    a, b, leak = prose(), prose(), prose()
    rows = [(None, a), (5, a), (7, a), (7, a), (7, b), (None, "short"), (None, leak), (7, leak), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'s' source", "1 slot")
    good = corpus_pipeline.drop_low_quality(spark, docs, "")
    assert sorted(r["text"] for r in good.collect()) == sorted([a] * 4 + [b] + [leak] * 2)
    single = corpus_pipeline.drop_near_duplicates(spark, good, "")
    assert {(r["doc_id"], r["text"]) for r in single.collect()} == {(5, a), (7, b), (7, leak)} and single.count() == 3
    shards = corpus_pipeline.shuffle_to_shards(spark, single, "")
    assert shards.columns == ["doc_id", "text", "source", "shard", "slot"] and shards.count() == 3
    assert all(stage(spark, docs.limit(0), "").count() == 0 for _, stage in corpus_pipeline.STAGES if stage.__name__ != "drop_benchmark_leaks")
