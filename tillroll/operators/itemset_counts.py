"""Counting itemsets in baskets, length by length.

An itemset can only be frequent if all its subsets are. So the frequent sets of one length give
the candidates of the next, and one pass over the baskets counts them all. A task turns some
thousand baskets at a time into one row of bits per item; the baskets that hold a candidate are
the common bits of its items. No basket is copied for a candidate or an item. Pairs are by far
the most candidates; a matrix product counts them all at once.

The frequent itemsets are gathered on the driver: they are the result, and few beside the baskets.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python tasks receive this module's functions by value, so executors need
# NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AT_ONCE = 2_048


def item_grid(sets: pa.Array, items: list[str]) -> np.ndarray:
    """One row per item of ``items``: whether each basket of ``sets`` holds it, filled up to 64-bit words."""
    held = pc.list_flatten(sets)
    item = pc.fill_null(pc.index_in(held, value_set=pa.array(items, held.type)), -1).to_numpy(zero_copy_only=False)
    basket = pc.list_parent_indices(sets).to_numpy(zero_copy_only=False)
    grid = np.zeros((len(items), -(-len(sets) // 64) * 64), bool)
    grid[item[item >= 0], basket[item >= 0]] = True
    return grid


def add_pair_counts(total: np.ndarray, grid: np.ndarray, pairs: np.ndarray) -> None:
    """``add_counts`` for pairs, in order of their first items."""
    for basket in range(0, grid.shape[1], AT_ONCE):
        held = grid[:, basket : basket + AT_ONCE].astype(np.float32)  # exact for so few baskets
        for item in range(0, len(held), AT_ONCE):
            together = held[item : item + AT_ONCE] @ held.T
            part = slice(*np.searchsorted(pairs[:, 0], (item, item + AT_ONCE)))
            total[part] += together[pairs[part, 0] - item, pairs[part, 1]].astype(np.int64)


def add_counts(total: np.ndarray, grid: np.ndarray, candidates: np.ndarray) -> None:
    """Add to ``total`` how many baskets hold each candidate (a row of item positions)."""
    if candidates.shape[1] == 2:
        return add_pair_counts(total, grid, candidates)
    bits = np.packbits(grid, axis=1).view(np.uint64)
    for start in range(0, len(candidates), AT_ONCE):
        part = candidates[start : start + AT_ONCE].T
        common = bits[part[0]]
        for item in part[1:]:
            common &= bits[item]
        total[start : start + AT_ONCE] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)


def count_candidates(baskets: DataFrame, items: list[str], candidates: np.ndarray, min_count: int) -> list[tuple[int, int]]:
    """Position and count of each candidate that at least ``min_count`` baskets hold."""
    shared = baskets.sparkSession.sparkContext.broadcast((items, candidates))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, candidates = shared.value
        total = np.zeros(len(candidates), np.int64)
        for batch in batches:
            add_counts(total, item_grid(batch.column(0), items), candidates)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], ["at", "count"])

    counted = baskets.select("items").mapInArrow(run, "at bigint, count bigint")
    rows = counted.groupBy("at").agg(F.sum("count").alias("count")).filter(F.col("count") >= min_count).collect()
    shared.unpersist()
    return sorted((r["at"], r["count"]) for r in rows)


def next_candidates(frequent: list[tuple[int, ...]]) -> np.ndarray:
    """Sets of one more item, all of whose subsets are in ``frequent`` (sets of one length, in order)."""
    known, found = set(frequent), []
    for start, group in itertools.groupby(frequent, lambda s: s[:-1]):
        for a, b in itertools.combinations([s[-1] for s in group], 2):
            if all((*start[:i], *start[i + 1 :], a, b) in known for i in range(len(start))):
                found.append((*start, a, b))
    return np.array(found, np.int32)


def count_itemsets(baskets: DataFrame, min_count: int) -> list[tuple[list[str], int]]:
    """Every itemset (in order of its items) that at least ``min_count`` rows of ``items`` hold, with its count."""
    single = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("item").alias("count"))
    rows = sorted((r["item"], r["count"]) for r in single.filter(F.col("count") >= min_count).collect())
    items = [item for item, _ in rows]
    out = [([item], count) for item, count in rows]
    frequent = [(i,) for i in range(len(items))]
    while len(candidates := next_candidates(frequent)):
        counts = count_candidates(baskets, items, candidates, min_count)
        frequent = [tuple(candidates[at].tolist()) for at, _ in counts]
        out += [([items[i] for i in s], count) for s, (_, count) in zip(frequent, counts, strict=True)]
    return out
