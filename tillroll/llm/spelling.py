"""Groups of spelling variants: rare words one letter away from a far more common word.

Two words that differ by one letter agree in a half of either: the error lies in the
other one. So each word is looked up twice, by its second half and, written backwards,
by its first half. A lookup matches the half exactly and allows one error across the
rest, in an FM-index over the words that can hold that half (see ``fm_index``).

Words are dealt to tasks by half, so each index covers a bounded part of the vocabulary.
A half that very many words share is dealt out in pieces, each searched by all its words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.fm_index import FmIndex
from tillroll.sources.stage import materialize

WORDS_PER_INDEX = 20_000


def _halves(words: DataFrame) -> DataFrame:
    """``words`` in both directions: ``side``, ``written`` and its length ``size``."""
    return words.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side")).select(
        "n", "side", F.when(F.col("side") == 1, F.col("word")).otherwise(F.reverse("word")).alias("written"),
        F.char_length("word").alias("size"))


def _exact_length(size: Column) -> Column:
    """Length of the half that a search for a word of this size matches exactly."""
    return F.floor((size + F.col("side")) / 2).cast("int")


def _search(group: pd.DataFrame) -> pd.DataFrame:
    indexed = group[~group["asks"]].drop_duplicates("written").sort_values("written", ignore_index=True)
    asking = group[group["asks"]].drop_duplicates("written")
    words, queries = indexed["written"].tolist(), asking["written"].tolist()
    query, word = FmIndex(words).one_error(queries, asking["exact"].to_numpy(np.int64))
    step = 1 if group["side"].iloc[0] == 1 else -1
    return pd.DataFrame({"word": [queries[i][::step] for i in query], "near": [words[i][::step] for i in word],
                         "near_n": indexed["n"].to_numpy()[word]}).astype({"word": object, "near": object})


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(word, near, near_n)`` of ``words`` (distinct ``word``, with a number ``n``)
    that differ by exactly one inserted, deleted or replaced code point. Each pair comes
    in both directions."""
    sizes = words.agg(F.count("*").alias("words"), F.min(F.char_length("word")).alias("shortest")).first()
    tasks = max(1, 4 * sizes["words"] // WORDS_PER_INDEX)
    both = _halves(words)
    asking = both.withColumn("exact", _exact_length(F.col("size")))
    # A word can be one letter shorter or longer than the one that asks for it.
    lengths = F.array_distinct(F.array(*(
        _exact_length(F.greatest(F.col("size") + d, F.lit(sizes["shortest"] or 0))) for d in (-1, 0, 1))))
    indexed = both.select("*", F.explode(lengths).alias("exact")).where("exact <= size")
    half = F.expr("right(written, exact)")
    rows = indexed.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True))).withColumn("half", half)
    crowded = (rows.where("not asks").groupBy("side", "half").agg(F.count("*").alias("words"))
               .where(F.col("words") > WORDS_PER_INDEX)  # so it has few rows: one for each full index at most
               .select("side", "half", F.ceil(F.col("words") / WORDS_PER_INDEX).alias("pieces")))
    own = F.pmod(F.xxhash64("written"), F.col("pieces"))
    dealt = (
        rows.join(F.broadcast(crowded), ["side", "half"], "left").fillna(1, ["pieces"])
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"))
        .withColumn("cell", F.when(F.col("asks"), F.struct(F.col("other").alias("a"), F.col("own").alias("b")))
                    .otherwise(F.struct(F.col("own").alias("a"), F.col("other").alias("b"))))
        .withColumn("task", F.pmod(F.xxhash64("half", "cell"), F.lit(tasks))))
    return (dealt.select("side", "task", "written", "n", "exact", "asks").groupBy("side", "task")
            .applyInPandas(_search, "word string, near string, near_n long").distinct())


def _follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of each word lead to. Each pass doubles the number
    of forms followed, and each form is far more common than the last, so they soon end."""
    paths = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if paths.join(ahead, "root", "left_semi").isEmpty():
            return paths
        paths = materialize(paths.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "forms")


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """One row per row of ``words`` (distinct ``word``; ``n``, how often it occurs):

    * ``form``: the most common word that differs by one code point (smallest in
      code-point order if several are), provided it occurs ``ratio`` times as often;
      else null. ``form_n`` is how often it occurs.
    * ``root``: the word that its form, the form of that and so on lead to; the word
      itself if it has no form.
    * ``n_near``: how many words differ from it by one code point.
    """
    words = materialize(words.where("word is not null").select("word", F.col("n").cast("long")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    chosen = F.when(-F.col("best.minus_n") >= ratio * F.col("n"), F.col("best"))
    named = materialize(words.join(near, "word", "left").select(
        "word", chosen["form"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-chosen["minus_n"]).alias("form_n")), "named")
    roots = _follow(named.where("form is not null"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
