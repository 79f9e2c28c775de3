"""Mixing sources to target weights, by capped water-filling.

Each source gets a share of the mix by its weight, but at most a number of
epochs of its own text. What a capped source cannot take is shared among the
others by weight, until no source is above its cap. A source then gives whole
repetitions of all its documents, plus one more of documents in a seeded random
order until its target is met; the last of these gives only a part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 1024


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Weights repeat over the sources in code point order, null last. Sources are
    capped in order of the level at which they overflow, so the water level
    of the rest follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    rows = (sources.withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[turn])
            .withColumn("cap", F.col("source_size") * F.lit(float(epochs)))
            .withColumn("full_at", F.col("cap") / F.col("weight")))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    left = total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    free = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.min(F.when(F.col("own_level") < F.col("full_at"), F.struct("full_at", "own_level"))).over(everything)
    return (rows.withColumn("own_level", left / free).withColumn("level", level["own_level"])
            .withColumn("target", F.when(F.col("level").isNull(), F.col("cap"))
                        .otherwise(F.least("cap", F.col("level") * F.col("weight"))))
            .select("source", "source_size", "target"))


def mix_to_weights(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, epochs: int = 2, seed: int = 17,
) -> DataFrame:
    """All rows of ``docs`` with ``source_size``, ``target`` and ``taken``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words, null counts as 0);
    other columns are kept, but for those named like the added ones. The mix
    holds ``share`` times the size of all documents. ``taken`` is the number
    of words that it takes from the row, repeats counted: never above ``epochs``
    times its size. The taken words of a source sum to its target, rounded.

    A null source is a source of its own. Rows without words give none. Equal
    rows are separate documents. The order is drawn from ``seed`` and the row's
    id, so reruns agree. A source's documents are dealt into bins of that
    order and summed up by bin first: no source has to fit in one task.
    """
    added = ("source_size", "target", "taken")
    docs = docs.drop(*added)
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), "doc_id")
    cell = F.pmod(F.shiftrightunsigned(draw, 40), F.lit(BINS)).cast("int")
    known = [F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_no_source")]
    keys = ["_source", "_no_source"]
    bins = docs.select("source", *known, cell.alias("_bin"), size.alias("_size")).groupBy("source", *keys, "_bin").agg(
        F.sum("_size").alias("bin_size"))
    sources = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, share, epochs)
    sources = sources.select(*known, "source_size", "target")
    earlier = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (bins.withColumn("_before_bin", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
            .select(*keys, "_bin", "_before_bin").join(sources, keys))
    within = Window.partitionBy(*keys, "_bin").orderBy("_draw", "doc_id", "_size").rowsBetween(
        Window.unboundedPreceding, -1)
    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = words - whole * F.col("source_size")
    before = F.col("_before_bin") + F.coalesce(F.sum("_size").over(within), F.lit(0))
    return (docs.select("*", *known, cell.alias("_bin"), draw.alias("_draw"), size.alias("_size"))
            .join(bins, [*keys, "_bin"])
            .withColumn("taken", whole * F.col("_size") + F.greatest(F.lit(0), F.least(F.col("_size"), rest - before)))
            .select(*docs.columns, "source_size", "target", F.col("taken").cast("long").alias("taken")))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Rows of a mix as often as it takes them: ``taken`` over ``size``,
    rounded. The one document of a source that is taken in part counts as
    whole or not at all."""
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return (mixed.withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies", "_copy"))
