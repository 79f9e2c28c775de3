"""A uniform shuffle into shards of exact size.

Sorting all rows by a random number would need one global order. Here the
numbers of rows that each block of the input sends to each part of the output
are drawn first, from the distribution that a uniform permutation has
(multivariate hypergeometric). Each block then permutes its rows and cuts them
by these counts, the rows are exchanged once, and each part permutes what it
received. Shard sizes are exact.

The matrix of these counts has a cell for each block and part, so nothing holds it as a
whole. The driver draws it for groups of some hundred blocks. A task halves
its group until its own block is left, with draws seeded by the halves, so that all
tasks see the same matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 64
ROWS_PER_PART = 1_000_000
ROWS_PER_GROUP = 500_000_000
NUMPY_ROWS = 1_000_000_000  # NumPy draws from fewer rows than that


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken without replacement, are good.

    Inverts the distribution within 14 standard deviations of its mean. Unlike
    NumPy's generator, it has no limit on the number of rows.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    share = good / (good + bad)
    reach = 14 * (draws * share * (1 - share)) ** 0.5 + 14
    low, high = max(low, int(draws * share - reach)), min(high, int(draws * share + reach) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    log_p = np.concatenate([[0.0], np.cumsum(steps)])
    below = np.cumsum(np.exp(log_p - log_p.max()))
    return low + int(np.searchsorted(below, rng.random() * below[-1], side="right"))


def take(rng: np.random.Generator, rows: int, left: np.ndarray) -> np.ndarray:
    """How many of ``rows`` rows, drawn from all that are ``left`` to the parts, go to each part."""
    rest = int(left.sum())
    if rest < NUMPY_ROWS:
        return rng.multivariate_hypergeometric(left, rows, method="marginals")
    taken = np.zeros_like(left)
    for p, room in enumerate(left.tolist()):
        rest -= room
        taken[p] = draw_hypergeometric(rng, room, rest, rows)
        rows -= int(taken[p])
    return taken


def communication_matrix(blocks: list[int], parts: list[int], seed: int) -> np.ndarray:
    """Rows that each block sends to each part; margins are the given sizes."""
    rng, left = np.random.default_rng(seed), np.array(parts, np.int64)
    matrix = np.zeros((len(blocks), len(parts)), np.int64)
    for b, rows in enumerate(blocks):
        matrix[b] = take(rng, rows, left)
        left -= matrix[b]
    return matrix


def matrix_row(blocks: np.ndarray, parts: np.ndarray, block: int, seed: int) -> np.ndarray:
    """One row of a communication matrix, drawn without the others. Rows drawn
    with one seed fit together."""
    first, end = 0, len(blocks)
    while end - first > 1:
        middle = (first + end) // 2
        lower = take(np.random.default_rng([seed, first, end]), int(blocks[first:middle].sum()), parts)
        if block < middle:
            end, parts = middle, lower
        else:
            first, parts = middle, parts - lower
    return parts


def shuffle_into_shards(docs: DataFrame, keys: list[str], shards: int = 40, seed: int = 29) -> DataFrame:
    """All rows of ``docs`` with ``shard`` (from 0) and ``slot`` (from 0,
    without gaps in a shard). Row counts of shards differ by one at most.

    ``keys`` are columns that tell rows apart; they seed the order, so reruns
    agree. Rows equal in all keys are numbered first and then drawn like all
    others, so copies meet no more often than by chance. Nulls are values like any other. Columns of ``docs`` named ``shard`` or ``slot``
    are replaced. An empty input gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    total = docs.count()
    n_blocks = max(BLOCKS, total // ROWS_PER_PART)
    block = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(n_blocks)).cast("int")
    counted = dict(docs.groupBy(block.alias("block")).count().collect())
    blocks = [counted.get(b, 0) for b in range(n_blocks)]

    parts, shard_of, start_of = [], [], []
    for shard in range(shards):
        rows = total // shards + (shard < total % shards)
        pieces = max(1, rows // ROWS_PER_PART)
        for piece in range(pieces):
            start, end = rows * piece // pieces, rows * (piece + 1) // pieces
            parts.append(end - start)
            shard_of.append(shard)
            start_of.append(start)
    sizes = np.array(blocks, np.int64)
    group_of = np.cumsum(sizes) // ROWS_PER_GROUP
    groups, first = np.unique(group_of, return_index=True)
    matrix = communication_matrix(np.add.reduceat(sizes, first).tolist(), parts, seed)
    shared = docs.sparkSession.sparkContext.broadcast((sizes, group_of, groups, matrix))

    @F.pandas_udf("int")
    def part_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        sizes, group_of, groups, matrix = shared.value
        current, cuts = None, None
        for block, at in batches:  # the rows of a block follow each other
            part = np.zeros(len(block), "int32")
            for b in block.unique():
                if b != current:
                    inside = np.flatnonzero(group_of == group_of[b])
                    sent = matrix_row(sizes[inside], matrix[np.searchsorted(groups, group_of[b])],
                                      b - inside[0], seed + int(inside[0]))
                    current, cuts = b, np.cumsum(sent)
                own = (block == b).to_numpy()
                part[own] = np.searchsorted(cuts, at[own], side="right")
            yield pd.Series(part)

    listed = Window.partitionBy("_block").orderBy(*keys)
    within = Window.partitionBy("_block").orderBy(F.xxhash64(F.lit(seed + 1), "_block", "_nth"), "_nth")
    received = Window.partitionBy("_part").orderBy(F.xxhash64(F.lit(seed + 2), "_block", "_nth"), "_block", "_nth")
    table = docs.sparkSession.createDataFrame(
        pd.DataFrame({"_part": np.arange(len(parts), dtype="int32"), "shard": np.array(shard_of, "int32"),
                      "_start": np.array(start_of, "int64")}))
    return (docs.withColumn("_block", block)
            .withColumn("_nth", F.row_number().over(listed))
            .withColumn("_at", F.row_number().over(within) - 1)
            .withColumn("_part", part_of("_block", "_at"))
            .withColumn("_slot", F.row_number().over(received) - 1)
            .join(F.broadcast(table), "_part")
            .select(*docs.columns, "shard", (F.col("_start") + F.col("_slot")).alias("slot")))
