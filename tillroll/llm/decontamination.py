"""Benchmark passages in training texts, found by spaced seeds.

A spaced seed hashes some word positions of a window and ignores the others, so
a passage with substituted words still gives equal hashes. Several masks make a
miss unlikely. Seeds of texts and benchmark items are joined; each hit fixes how text
and item line up. The words along this line are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bit_table import SLOTS, bits_of
from tillroll.llm.rows import ROW, number_rows
from tillroll.llm.shingles import WordHashes, hash_words, window_hashes
from tillroll.sources.stage import materialize

# 1: the word counts. 0: any word may stand there.
MASKS = ("11101011", "11011011", "1100110101", "1010011011", "111111")
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SHIFTS = (0, 32)  # a seed has two bits in the table: its lower and its upper half
SEEDED = "id long, words array<long>, seeds array<struct<seed:long,at:int>>"
Batches = Iterator[pd.DataFrame]


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return [] if text is None else text.encode("utf-8", "replace").lower().translate(None, PUNCTUATION).split()


def _seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes under all masks, with the position of each."""
    found = [window_hashes(words, tuple(i for i, bit in enumerate(mask) if bit == "1")) for mask in MASKS]
    return np.concatenate(found), np.concatenate([np.arange(len(x)) for x in found])


def _seeder(wanted: bytes | None = None) -> Callable[[Batches], Batches]:
    """Word hashes and seeds of texts; with ``wanted``, only seeds whose bit is set there
    and texts that have one."""

    def run(batches: Batches) -> Batches:
        memo = WordHashes()
        bits = None if wanted is None else np.frombuffer(wanted, np.uint8)
        for batch in batches:
            rows = []
            for row_id, text in zip(batch["id"], batch["text"], strict=True):
                words = hash_words(plain_words(text), memo)
                seeds, at = _seeds(words)
                if bits is not None:
                    for shift in SHIFTS:
                        slot = (seeds >> np.uint64(shift)) % np.uint64(SLOTS)
                        hit = (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                        seeds, at = seeds[hit], at[hit]
                if len(seeds):
                    rows.append((row_id, words.view(np.int64), [
                        {"seed": s, "at": a} for s, a in zip(seeds.view(np.int64).tolist(), at.tolist(), strict=True)]))
            out = pd.DataFrame(rows, columns=["id", "words", "seeds"])
            yield out.astype({"id": "Int64"})

    return run


def best_stretch(equal: np.ndarray) -> tuple[int, int, int]:
    """Start, end and equal words of the stretch with most equal words of which at most a
    third is substituted; it begins and ends with an equal word."""
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -2))])
    count = np.concatenate([[0], np.cumsum(equal)])
    # Two thirds are equal where the score does not fall. The longest such stretch up to each
    # end starts where the score first was as low as it is there.
    starts = np.searchsorted(-np.minimum.accumulate(score), -score, side="left")
    end = int((count - count[starts]).argmax())
    start = int(starts[end])
    places = np.flatnonzero(equal[start:end])
    return (start + int(places[0]), start + int(places[-1]) + 1, len(places)) if len(places) else (0, 0, 0)


def _compare(min_words: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                start, end, equal = best_stretch(np.asarray(row.here) == np.asarray(row.there))
                if equal >= min(min_words, row.item_words):
                    rows.append((row.row, row.item, row.first + start, row.first + end, equal))
            yield pd.DataFrame(rows, columns=["row", "item", "start_word", "end_word", "equal_words"])

    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_words: int = 12) -> DataFrame:
    """One row per document and benchmark item that share a passage:
    ``doc_id``, ``item_id``, ``start_word``, ``end_word`` (exclusive) in the
    document, and ``equal_words``.

    A passage has at least ``min_words`` equal words in line, or all words of a
    shorter item; up to a third of its words may be substituted.
    Case and ASCII punctuation do not matter. ``docs`` has ``doc_id`` and
    ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. Null and empty texts share nothing, nor do items under six words.
    Repeated rows are judged each by itself, and a row without id like any other.

    Both sides stay in tasks. A table of bits of fixed size tells which seeds of the texts may
    be in the benchmark, so that only these are joined.
    """
    items = materialize(benchmark.select(F.col("item_id").cast("long").alias("id"), "text").mapInPandas(_seeder(), SEEDED)
                        .select(F.monotonically_increasing_id().alias("item"), "*"), "items")
    seeds = items.select("item", F.inline("seeds")).withColumnRenamed("at", "place")
    wanted = bits_of(seeds, *(F.shiftrightunsigned("seed", shift).bitwiseAND(F.lit(SLOTS - 1)) for shift in SHIFTS))
    texts = materialize(docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInPandas(_seeder(wanted), SEEDED)
                        .select(F.monotonically_increasing_id().alias("row"), "*"), "texts")
    lines = (texts.select("row", F.inline("seeds")).join(seeds, "seed")
             .select("row", "item", (F.col("at") - F.col("place")).alias("begin")).distinct())

    first, skipped = F.greatest("begin", F.lit(0)), F.greatest(-F.col("begin"), F.lit(0))
    length = F.least(F.size("item_hashes") - skipped, F.size("words") - first)
    pairs = (lines.join(items.select("item", F.col("words").alias("item_hashes")), "item")
             .join(texts.select("row", "words"), "row")
             .select("row", "item", first.alias("first"), F.size("item_hashes").alias("item_words"),
                     F.slice("words", first + 1, length).alias("here"), F.slice("item_hashes", skipped + 1, length).alias("there")))
    found = pairs.mapInPandas(_compare(min_words), "row long, item long, start_word long, end_word long, equal_words long")
    best = found.groupBy("row", "item").agg(
        F.max(F.struct("equal_words", (-F.col("start_word")).alias("back"), "end_word")).alias("best"))
    return (best.join(texts.select("row", F.col("id").alias("doc_id")), "row")
            .join(items.select("item", F.col("id").alias("item_id")), "item")
            .select("doc_id", "item_id", (-F.col("best.back")).alias("start_word"), "best.end_word", "best.equal_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` that share no passage with the benchmark, whatever their ``doc_id``."""
    numbered = number_rows(docs)
    hits = find_benchmark_passages(numbered.select(F.col(ROW).alias("doc_id"), "text"), benchmark)
    return numbered.join(hits.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(docs.columns)
