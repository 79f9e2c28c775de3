"""Frequent itemsets that follow new sales without mining old baskets again.

The ledger keeps more itemsets than are frequent: all that stand in half the needed share
of baskets. So it knows an upper bound, ``unseen``, for every itemset that it does not keep. New lines change few
baskets. Only those are mined, for itemsets that gained enough to matter, and kept
itemsets gain what these baskets add. ``unseen`` rises a little each time, and the ledger is
mined anew before it could hide a frequent itemset.

An itemset that enters the ledger late has an open part: baskets from before that were never
counted, ``unseen`` at most. It is counted over all baskets only if that part decides
whether the itemset is frequent. So results are exact at all times.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.basket import frequent_itemsets, min_count_for, mine_itemsets, multi_line_baskets
from tillroll.sources.stage import materialize

KEPT_SHARE = 0.5


@dataclass(frozen=True)
class Ledger:
    """``sets`` has ``items``, ``count`` (baskets counted) and ``open`` (baskets that may
    be missing from the count, at most)."""

    sets: DataFrame
    baskets: int
    unseen: int

    def frequent(self, min_support: float) -> DataFrame:
        """Itemsets in at least ``min_support`` of all baskets, as ``frequent_itemsets`` gives them."""
        return self.sets.filter((F.col("open") == 0) & (F.col("count") >= min_count_for(min_support, self.baskets))).select(
            "items", F.size("items").alias("size"), "count", (F.col("count") / F.lit(float(max(1, self.baskets)))).alias("support"))


def new_ledger(baskets: DataFrame, min_support: float) -> Ledger:
    """Mine all baskets for a ledger that serves ``min_support``."""
    kept = min_support * KEPT_SHARE
    sets, n = frequent_itemsets(baskets, kept)
    return Ledger(sets.select("items", "count", F.lit(0).cast("bigint").alias("open")), n, min_count_for(kept, n) - 1)


def changed_baskets(earlier: DataFrame, added: DataFrame) -> DataFrame:
    """``(invoice, before, items)`` of each basket that ``added`` lines change: its items
    before (null if it was none yet) and now. Reads only invoices that the new lines name."""
    span = added.agg(F.min("invoice").alias("low"), F.max("invoice").alias("high")).first()
    old = earlier.filter(F.col("invoice").between(F.lit(span["low"]), F.lit(span["high"])))
    old = old.join(added.select("invoice").distinct(), "invoice", "left_semi").select("invoice", "stock_code")
    before = multi_line_baskets(old).withColumnRenamed("items", "before")
    now = multi_line_baskets(old.unionByName(added.select("invoice", "stock_code")))
    return now.join(before, "invoice", "left").filter(F.col("before").isNull() | (F.col("before") != F.col("items")))


def count_gains(changes: DataFrame, sets: DataFrame) -> DataFrame:
    """``(items, gain)``: changed baskets that hold all items now and did not before.
    Itemsets meet only baskets with their first item."""
    baskets = changes.select("before", F.col("items").alias("now"), F.explode("items").alias("first"))
    found = baskets.join(sets.select("items", F.col("items")[0].alias("first")), "first").filter(
        (F.size(F.array_except("items", "now")) == 0)
        & (F.col("before").isNull() | (F.size(F.array_except("items", "before")) > 0)))
    return found.groupBy("items").agg(F.count(F.lit(1)).alias("gain"))


def update_ledger(ledger: Ledger, changes: DataFrame, all_baskets: Callable[[], DataFrame], min_support: float) -> Ledger:
    """The ledger after baskets changed. ``all_baskets`` is only called for a count that
    the ledger leaves open, or when so much changed that mining all is no more work."""
    changes = materialize(changes, "changed-baskets")
    size = changes.agg(F.count(F.lit(1)).alias("changed"), F.count_if(F.col("before").isNull()).alias("new")).first()
    if not size["changed"]:
        return ledger
    n = ledger.baskets + size["new"]
    least = min_count_for(min_support, n)
    # Half of the room below the support threshold may be used up by this update.
    step = (least - 1 - ledger.unseen) // 2 + 1
    if step < 2 or step < min_support * KEPT_SHARE * size["changed"]:
        return new_ledger(all_baskets(), min_support)
    unseen = ledger.unseen + step - 1
    fresh = mine_itemsets(changes, step, size["changed"]).join(ledger.sets, "items", "left_anti").select(
        "items", F.lit(0).cast("bigint").alias("count"), F.lit(ledger.unseen).cast("bigint").alias("open"))
    known = ledger.sets.unionByName(fresh)
    gained = known.join(count_gains(changes, known), "items", "left").select(
        "items", (F.col("count") + F.coalesce("gain", F.lit(0))).alias("count"), "open")
    sets = materialize(gained.filter(F.col("count") + F.col("open") > unseen), "itemsets")
    undecided = sets.filter((F.col("open") > 0) & (F.col("count") + F.col("open") >= least))
    if not undecided.isEmpty():
        everywhere = all_baskets().select(F.lit(None).cast("array<string>").alias("before"), "items")
        counted = count_gains(everywhere, undecided).select("items", F.col("gain").alias("whole"))
        sets = materialize(sets.join(counted, "items", "left").select(
            "items", F.coalesce("whole", "count").alias("count"),
            F.when(F.col("whole").isNull(), F.col("open")).otherwise(0).alias("open")), "itemsets")
    return Ledger(sets, n, unseen)
