"""Word n-gram Jaccard self-join with prefix filters under several orders.

Two texts link when the Jaccard similarity of their sets of word shingles
reaches a threshold. A pair that does must share a shingle within a short
prefix of both sets, whatever order all sets are sorted by. So pairs are looked
up by prefix under one order and kept only if the prefixes under a second,
unrelated order meet as well. What is left is compared exactly.

How the work stays small:

* Equal sets collapse to one class before anything is compared.
* A screen drops texts that cannot have a partner. It compares, per text, only
  the ``SKETCH`` smallest shingle hashes, a uniform sample of the set: a pair at
  0.75 shares at least ``SHARED_IN_SKETCH`` of them but for a chance below
  1e-12, which is of the order of a 64-bit hash collision.
* In a bucket of texts with one prefix shingle, all are first compared with one
  centre only. Pairs inside a component found that way need no comparison.
  Only pairs between different components are compared afterwards, so a large
  group of near copies costs its size, not the square of it, and no link that
  joins two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.shingles import ORDER_FACTOR, WordHashes, hash_words, scramble, shingle_set, split_words
from tillroll.sources.stage import materialize

SKETCH = 64
CHANCE_OF_A_MISS = 1e-12


def shared_in_sketch(sketch: int, percent: int, chance: float = CHANCE_OF_A_MISS) -> int:
    """The number of sketch entries that a pair at the threshold shares, but
    for ``chance``. Sampling without replacement only makes a miss rarer."""
    p, missed, k = percent / 100, 0.0, 0
    while k < sketch:
        missed += comb(sketch, k) * p**k * (1 - p) ** (sketch - k)
        if missed > chance:
            break
        k += 1
    return k


def _profiles(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingle_set(hash_words(split_words(text), memo), width)
                marks = [int(x) for x in (scramble(found).sum(dtype=np.uint64).view(np.int64),
                                          scramble(found * ORDER_FACTOR).sum(dtype=np.uint64).view(np.int64))]
                rows.append((doc_id, len(found), *marks, found[:SKETCH].view(np.int64)))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "mark_1", "mark_2", "sketch"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return run


def _all_shingles(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(),
                    "shingles": [shingle_set(hash_words(split_words(t), memo), width).view(np.int64)
                                 for t in part["text"]]})

    return run


def _possible_overlap(ahead_a: Column, ahead_b: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Length and position filter: can sets of these sizes, with so many
    elements from a shared one on, still reach the threshold?"""
    return (100 + percent) * F.least(ahead_a, ahead_b) >= percent * (size_a + size_b)


def _with_partner(classes: DataFrame, percent: int) -> DataFrame:
    """Classes whose sketch has enough entries that other sketches have too."""
    needed = F.least(F.ceil(F.col("n_shingles") * percent / 100), F.lit(shared_in_sketch(SKETCH, percent)))
    entries = classes.select("id", needed.alias("needed"), F.explode("sketch").alias("entry"))
    common = entries.groupBy("entry").count().where("count > 1").select("entry")
    return (entries.join(common, "entry").groupBy("id").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
            .where("n >= needed").select("id"))


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``(id, n, rest, centrality, prefix, other_prefix)`` of sets that can
    still have a partner; ``rest`` counts elements that others share. Orders: rare shingles first; and by a second hash
    within coarse classes of frequency."""
    rows = sets.select("id", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    common = rows.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    level = F.floor(F.log2("df") / 2)
    ranked = (
        rows.join(common, "shingle").groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("by_df"),
             F.sort_array(F.collect_list(F.struct(level.alias("level"), F.xxhash64("shingle").alias("h"), "shingle")))
             .alias("by_level"),
             (F.sum("df") / F.first("n")).alias("centrality"))
        .withColumn("alone", F.col("n") - F.size("by_df"))
        .withColumn("length", F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.col("alone"))
        .where("length > 0"))
    length = F.col("length").cast("int")
    return ranked.select(
        "id", "n", (F.col("n") - F.col("alone")).alias("rest"), "centrality",
        F.slice("by_df", 1, length)["shingle"].alias("prefix"),
        F.slice("by_level", 1, length)["shingle"].alias("other_prefix"))


def _by_shingle(prefixes: DataFrame) -> DataFrame:
    """One row per prefix shingle; ``ahead``: elements from it on that others share."""
    return (prefixes.select("*", F.posexplode("prefix").alias("at", "shingle")).drop("prefix", "other_prefix")
            .withColumn("ahead", F.col("rest") - F.col("at")))


def _verified(pairs: DataFrame, sets: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose prefixes meet under the second order too and whose full
    sets reach the threshold."""
    side = prefixes.select("id", "other_prefix").join(sets, "id")
    a, b = (side.select(F.col("id").alias(k), F.struct("other_prefix", "shingles").alias(f"s{k}")) for k in "ab")
    both = F.size(F.array_intersect("sa.shingles", "sb.shingles"))
    total = F.size("sa.shingles") + F.size("sb.shingles")
    return (pairs.join(a, "a").join(b, "b")
            .where(F.arrays_overlap("sa.other_prefix", "sb.other_prefix"))
            .where((100 + percent) * both >= percent * total).select("a", "b"))


def _star_pairs(buckets: DataFrame) -> DataFrame:
    """Every member of a bucket with the bucket's most central member."""
    centres = buckets.groupBy("shingle").agg(F.max(F.struct("centrality", "id"))["id"].alias("centre"))
    return (buckets.join(centres, "shingle").where("id <> centre")
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())


def _pairs_between(buckets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs that share prefixes but lie in different components.

    Components that meet in a bucket are paired first, so members of one are
    never paired with each other. Their members are then compared by whole
    prefixes, from the smaller component's side: a pair comes up once, however
    many shingles its prefixes share.
    """
    groups = buckets.groupBy("shingle", "component").agg(F.max("ahead").alias("ahead"), F.min("n").alias("n"))
    several = groups.groupBy("shingle").agg(F.count("*").alias("groups")).where("groups > 1").select("shingle")
    sizes = members.groupBy("component").agg(F.count("*").alias("members"))
    groups = groups.join(several, "shingle").join(sizes, "component").withColumn("rank", F.struct("members", "component"))
    a, b = (groups.select("shingle", *(F.col(c).alias(f"{c}_{k}") for c in ("component", "ahead", "n", "rank"))) for k in "ab")
    met = (a.join(b, "shingle").where("rank_a < rank_b")
           .where(_possible_overlap(F.col("ahead_a"), F.col("ahead_b"), F.col("n_a"), F.col("n_b"), percent))
           .select("component_a", "component_b").distinct())
    x, y = (members.select(*(F.col(c).alias(f"{c}_{k}") for c in ("component", "id", "n", "rest", "prefix", "other_prefix")))
            for k in "ab")
    needed = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))

    def front(prefix: str, side: str) -> Column:
        """The prefix that these two sizes leave."""
        return F.slice(f"{prefix}_{side}", F.lit(1), F.greatest(F.lit(0), F.col(f"rest_{side}") - needed + 1).cast("int"))

    return (met.join(x, "component_a").join(y, "component_b")
            .where(_possible_overlap(F.col("rest_a"), F.col("rest_b"), F.col("n_a"), F.col("n_b"), percent))
            .where(F.arrays_overlap(front("prefix", "a"), front("prefix", "b")))
            .where(F.arrays_overlap(front("other_prefix", "a"), front("other_prefix", "b")))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")))


def link_similar_texts(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are
    ignored): ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to.

    A link needs ``100 * shared >= percent * all`` distinct ``width``-word
    shingles. A text with fewer words is one shingle. A null, empty or blank
    text has no shingle and links with nothing, so its component is itself.
    A row without ``doc_id`` links nothing and its component is null. Rows that
    repeat a ``doc_id`` are judged each by its own text.
    """
    profiles = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _profiles(width), "doc_id long, n_shingles long, mark_1 long, mark_2 long, sketch array<long>"), "profiles")
    marks = ["n_shingles", "mark_1", "mark_2"]
    ids = profiles.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(ids.groupBy(*marks).agg(F.min("doc_id").alias("id")), "classes")
    sketches = ids.join(classes, marks).where("doc_id = id").select("id", "n_shingles", "sketch").distinct()
    screened = _with_partner(sketches, percent)

    members = (docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(screened, "id"))
    sets = materialize(members.mapInPandas(_all_shingles(width), "id long, shingles array<long>")
                       .where("size(shingles) > 0"), "sets")
    prefixes = materialize(_prefixes(sets, percent), "prefixes")
    buckets = _by_shingle(prefixes)
    links = materialize(_verified(_star_pairs(buckets), sets, prefixes, percent), "links")
    found = connected_components(links)
    members = materialize(prefixes.join(found, F.col("id") == F.col("node"), "left")
                          .withColumn("component", F.coalesce("component", "id")).drop("node"), "members")
    more = _verified(_pairs_between(_by_shingle(members), members, percent), sets, prefixes, percent)
    joined = connected_components(links.union(more))

    named = classes.join(joined, F.col("id") == F.col("node"), "left").select(
        *marks, F.coalesce("component", "id").alias("component_id"))
    return profiles.select("doc_id", *marks).join(named, marks, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
