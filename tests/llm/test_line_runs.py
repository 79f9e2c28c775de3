"""Shared lines against plain Python, on rows with nulls, ties and repeats."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm import queries
from tillroll.llm.line_runs import LineRuns, drop_repeated_lines

BLANKS = " \t\n\x0b\f\r"


def key_of(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))


def expected(docs: list[tuple], min_length: int = 40, min_docs: int = 5) -> list[tuple]:
    """``(doc_id, lines, dropped lines, kept text)`` of documents with distinct ids."""
    holders: dict = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key_of(line), set()).add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < min_length or len(holders[key_of(x)]) < min_docs or doc_id == max(holders[key_of(x)])]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def result(docs) -> list[tuple]:
    return [tuple(r) for r in docs.select("doc_id", "n_lines", "n_dropped", "text").collect()]


@pytest.mark.parametrize("batches", [1, 4, 10])
def test_shared_lines_stay_in_the_newest_document(spark, batches):
    rng = random.Random(batches)
    lines = ["é" * 3 + chr(97 + i) * rng.randint(2, 7) for i in range(12)] + ["", " ", "İstanbul"]
    docs = [(i, "\n".join(rng.choice([str.upper, str.lower, lambda x: f" {x}\t\r"])(x) for x in rng.choices(lines, k=rng.randint(0, 9))))
            for i in rng.sample(range(1000), 80)]
    docs += [(2000, None), (2001, ""), (2002, "\n\n"), (2003, "\n".join(lines * 300))]
    table = spark.createDataFrame(docs, "doc_id long, text string").select("*", F.lit("x").alias("n_lines"), F.lit(1).alias("places"))
    got = drop_repeated_lines(table, min_length=6, min_docs=4, batches=batches)
    assert got.columns == ["doc_id", "text", "places", "n_lines", "n_dropped"]
    assert sorted(result(got)) == sorted(expected(docs, 6, 4))


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    line = "a line of more than six letters"
    docs = spark.createDataFrame([(None, line), (1, line), (1, line), (2, f"{line}\nown"), (2, line)], "doc_id long, text string")
    got = drop_repeated_lines(docs, 6, 4)  # four documents: the repeated row is one
    assert sorted(result(got), key=str) == sorted(
        [(None, 1, 1, ""), (1, 1, 1, ""), (1, 1, 1, ""), *([(2, 2, 1, "own"), (2, 1, 0, line)] if kept_second(got) else
                                                          [(2, 2, 0, f"{line}\nown"), (2, 1, 1, "")])], key=str)
    assert result(drop_repeated_lines(docs, 6, 5)) and not any(r[2] for r in result(drop_repeated_lines(docs, 6, 5)))
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def kept_second(got) -> bool:
    """Of two texts under one id, either may count as the newer one."""
    return got.where("doc_id = 2 and n_lines = 1 and n_dropped = 0").count() == 1


def test_runs_are_merged_by_levels_and_hold_each_line_once(spark):
    runs = LineRuns(spark, 2)
    for day in range(7):
        runs.add(spark.range(day * 10, day * 10 + 15).select(F.col("id").alias("hash_1"), F.lit(0).alias("hash_2"), F.lit(day).alias("day")))
    assert [len(level) for level in runs.levels] == [1, 2]
    rows = sorted((r["hash_1"], r["day"]) for run in runs.runs() for r in run.collect())
    assert rows == [(i, max(0, (i - 5) // 10)) for i in range(75)]
    names = runs.tables
    runs.forget_names()
    assert names and not any(spark.catalog.tableExists(n) for n in names)


def test_documents_of_a_folder(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = {(i, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, n, dropped, text in expected(docs)}
    got = set(map(tuple, queries.documents_without_shared_lines(spark, folder).collect()))
    assert got == want and any(r[2] for r in got)
