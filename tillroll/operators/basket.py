"""Market-basket analysis: baskets, frequent itemsets and association rules.

Itemsets are counted length by length (see ``operators.itemset_counts``) and kept by
the exact integer rule ``count >= min_support * N``. Every split of every frequent
itemset is a rule, generated with array functions on the executors and scored
by two joins back to the itemset counts.
"""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import round_half_even
from tillroll.functions.constants import NON_PRODUCT_CODES
from tillroll.operators.itemset_counts import count_itemsets
from tillroll.operators.sales import keep_keys
from tillroll.sources.stage import materialize

RULE_ORDER = ("lift", "confidence", "antecedents", "consequents")
# Splits are bit masks in a 64-bit integer.
MAX_ITEMSET_SIZE = 62
# A large itemset's masks are cut into ranges of this many bits, spread over
# tasks before they are expanded: no task expands more than 2^16 splits.
SPLIT_RANGE_BITS = 16
# More baskets mean more tasks, not larger ones.
BASKETS_PER_TASK = 500_000


def multi_line_baskets(valid: DataFrame, min_lines: int = 2) -> DataFrame:
    """Sorted distinct codes of every invoice with at least ``min_lines``
    lines (one code on two lines qualifies)."""
    per_invoice = valid.groupBy("invoice").agg(
        F.count(F.lit(1)).alias("lines"), F.collect_set("stock_code").alias("items")
    )
    return per_invoice.filter(F.col("lines") >= min_lines).select(
        "invoice", F.array_sort("items").alias("items")
    )


def top_item_baskets(lines: DataFrame, top: DataFrame) -> DataFrame:
    """Which top items each invoice bought at least one unit of (summed
    quantity >= 1); invoices with none are absent."""
    kept = keep_keys(lines, top, "stock_code")
    per_item = kept.groupBy("invoice", "stock_code").agg(F.sum("quantity").alias("q"))
    present = per_item.filter(F.col("q") >= 1)
    return present.groupBy("invoice").agg(
        F.array_sort(F.collect_list("stock_code")).alias("items")
    )


def basket_stats(baskets: DataFrame) -> DataFrame:
    """Basket count, distinct items, total memberships and mean size."""
    members = baskets.select(F.posexplode_outer("items").alias("at", "item"))
    per_item = members.groupBy("item").agg(
        F.count("item").alias("n"), F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("first"))
    one_row = per_item.agg(
        F.coalesce(F.sum("first"), F.lit(0)).cast("bigint").alias("baskets"),
        F.count("item").cast("bigint").alias("distinct_items"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("memberships"),
    )
    return one_row.select(
        "baskets", "distinct_items", "memberships",
        F.when(F.col("baskets") > 0, F.col("memberships") / F.col("baskets")).alias("mean_size"),
    )


def min_count_for(min_support: float, n_baskets: int) -> int:
    """Smallest integer count with count >= min_support * N, exactly."""
    return max(1, math.ceil(Fraction(str(min_support)) * n_baskets))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01, n_baskets: int | None = None) -> tuple[DataFrame, int]:
    """All itemsets contained in at least ``min_support`` of the baskets.

    Returns (itemsets, N) with itemsets ``items`` (sorted), ``size``,
    ``count``, ``support``. The result is written to the shared folder:
    rules, reports and counts read it without mining again.
    """
    spark = baskets.sparkSession
    # They are read to count them and to spread them over tasks, but computed once.
    baskets = materialize(baskets.select("items"), "baskets")
    n = baskets.count() if n_baskets is None else n_baskets
    schema = "items array<string>, size int, count bigint, support double"
    if n == 0:
        return spark.createDataFrame([], schema), 0
    sets = mine_itemsets(baskets, min_count_for(min_support, n), n)
    return materialize(sets.withColumn("support", F.col("count") / F.lit(float(n))), "itemsets"), n


def mine_itemsets(baskets: DataFrame, min_count: int, n_baskets: int) -> DataFrame:
    """Itemsets that at least ``min_count`` of the ``n_baskets`` baskets hold: ``items``
    (sorted), ``size`` and ``count``."""
    spark = baskets.sparkSession
    # Over the cluster's parallelism at least, not over the (possibly coalesced)
    # partitions of the basket shuffle. Every length of itemsets reads them again.
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(n_baskets / BASKETS_PER_TASK))
    spread = materialize(baskets.select("items").repartition(parts), "spread-baskets")
    rows = [(items, len(items), count) for items, count in count_itemsets(spread, min_count)]
    return spark.createDataFrame(rows, "items array<string>, size int, count bigint").repartition(parts)


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_lift: float = 1.0, split_range_bits: int = SPLIT_RANGE_BITS
) -> DataFrame:
    """Every rule A -> C from a frequent itemset S = A ∪ C with lift >= min_lift.

    Splits are the bit masks 1 .. 2^|S|-2 over the sorted items. Subset
    counts come from the itemsets themselves (every subset of a frequent set
    is frequent). The lift test is exact: count(S)*N >= min_lift*count(A)*count(C)
    in decimal arithmetic.
    """
    n = float(n_baskets)
    sets = itemsets.filter(F.col("size") >= 2).select(
        F.when(F.col("size") > MAX_ITEMSET_SIZE, F.raise_error(F.lit("itemset too large to split")))
        .otherwise(F.col("items")).alias("items"),
        F.col("count").alias("c_s"),
    )
    last = F.expr("shiftleft(1L, size(items)) - 2L")
    ranges = sets.select(
        "items", "c_s", last.alias("last"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.shiftright(last, split_range_bits))).alias("r"),
    )
    # Round-robin: the ranges of one large itemset land on different tasks.
    ranges = ranges.repartition(ranges.sparkSession.sparkContext.defaultParallelism)
    first_mask = F.greatest(F.lit(1).cast("bigint"), F.shiftleft(F.col("r"), split_range_bits))
    last_mask = F.least(F.col("last"), F.shiftleft(F.col("r") + 1, split_range_bits) - 1)
    splits = ranges.select("items", "c_s", F.explode(F.sequence(first_mask, last_mask)).alias("mask"))
    splits = splits.select(
        "c_s",
        F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1) = 1)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1) = 0)").alias("consequents"),
    )
    counts = itemsets.select("items", "count")
    rules = splits.join(
        counts.select(F.col("items").alias("antecedents"), F.col("count").alias("c_a")), "antecedents"
    ).join(
        counts.select(F.col("items").alias("consequents"), F.col("count").alias("c_c")), "consequents"
    )
    dec = "decimal(38,0)"
    if float(min_lift) == 1.0:
        keep = F.col("c_s").cast(dec) * F.lit(n_baskets).cast(dec) >= F.col("c_a").cast(dec) * F.col("c_c").cast(dec)
    else:
        keep = F.col("c_s").cast("double") * n >= F.lit(float(min_lift)) * F.col("c_a").cast("double") * F.col("c_c").cast("double")
    rules = rules.filter(keep)
    s_a = F.col("c_a") / F.lit(n)
    s_c = F.col("c_c") / F.lit(n)
    support = F.col("c_s") / F.lit(n)
    confidence = F.col("c_s").cast("double") / F.col("c_a").cast("double")
    lift = (F.col("c_s").cast("double") * F.lit(n)) / (F.col("c_a").cast("double") * F.col("c_c").cast("double"))
    scored = rules.select(
        "antecedents", "consequents",
        s_a.alias("antecedent_support"), s_c.alias("consequent_support"),
        support.alias("support"), confidence.alias("confidence"), lift.alias("lift"),
    )
    leverage = F.col("support") - F.col("antecedent_support") * F.col("consequent_support")
    conviction = F.when(F.col("confidence") == 1.0, F.lit(float("inf"))).otherwise(
        (1.0 - F.col("consequent_support")) / (1.0 - F.col("confidence"))
    )
    denom = F.greatest(
        F.col("support") * (1.0 - F.col("antecedent_support")),
        F.col("antecedent_support") * (F.col("consequent_support") - F.col("support")),
    )
    out = scored.withColumn("leverage", leverage)
    zhang = F.when(denom == 0, F.lit(0.0)).otherwise(F.col("leverage") / denom)
    return out.select(
        "antecedents", "consequents", "antecedent_support", "consequent_support", "support",
        "confidence", "lift", "leverage", conviction.alias("conviction"), zhang.alias("zhang"),
    )


def _rule_sort() -> list[Column]:
    return [
        F.col("lift").desc(), F.col("confidence").desc(),
        F.col("antecedents").asc(), F.col("consequents").asc(),
    ]


def ranked_rules(rules: DataFrame, n: int) -> DataFrame:
    """The n best rules (lift, then confidence, then item arrays), with a
    ``rank`` 1..n. A distributed top-k: n rows per partition at most."""
    top = rules.orderBy(*_rule_sort()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_rule_sort())).cast("int"))


def top_rules(rules: DataFrame, n: int = 15) -> DataFrame:
    """The n strongest rules for display, metrics unrounded."""
    return ranked_rules(rules, n).select("rank", "antecedents", "consequents", "support", "confidence", "lift")


def describe_rules(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Add description arrays for both sides; an unknown code stands for itself.

    Items of both sides are exploded once, joined to the product dimension
    once, and gathered back per rule in their original order.
    """
    keys = ["antecedents", "consequents"]
    tagged = rules.select(
        *keys,
        F.explode(
            F.concat(
                F.transform("antecedents", lambda x, i: F.struct(F.lit(0).alias("side"), i.alias("pos"), x.alias("item"))),
                F.transform("consequents", lambda x, i: F.struct(F.lit(1).alias("side"), i.alias("pos"), x.alias("item"))),
            )
        ).alias("e"),
    ).select(*keys, "e.side", "e.pos", "e.item")
    named = tagged.join(
        products.select(F.col("stock_code").alias("item"), F.col("description")), "item", "left"
    ).select(*keys, "side", "pos", F.coalesce("description", "item").alias("d"))
    gathered = named.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("side", "pos", "d"))).alias("all")
    )
    descs = gathered.select(
        *keys,
        F.transform(F.filter("all", lambda x: x["side"] == 0), lambda x: x["d"]).alias("antecedent_descriptions"),
        F.transform(F.filter("all", lambda x: x["side"] == 1), lambda x: x["d"]).alias("consequent_descriptions"),
    )
    return rules.join(descs, keys, "left")


def rule_table(rules: DataFrame, as_of: dt.date | Column, n: int = 100) -> DataFrame:
    """Published rules: the n best with id = rank, comma-joined sides,
    metrics rounded half-even to 4 places after ranking."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    top = ranked_rules(rules, n)
    return top.select(
        F.col("rank").cast("bigint").alias("rule_id"),
        F.array_join("antecedents", ",").alias("antecedents"),
        F.array_join("consequents", ",").alias("consequents"),
        round_half_even(F.col("support"), 4).alias("support"),
        round_half_even(F.col("confidence"), 4).alias("confidence"),
        round_half_even(F.col("lift"), 4).alias("lift"),
        as_of_col.cast("date").alias("generated_on"),
        F.lit(True).alias("active"),
    )


def mine_rules(
    baskets: DataFrame, min_support: float = 0.01, min_lift: float = 1.0, min_baskets: int = 100
) -> tuple[DataFrame, DataFrame]:
    """Itemsets then rules; rules are empty with fewer than ``min_baskets``
    baskets or fewer than two itemsets. Also returns the one-row run summary."""
    spark = baskets.sparkSession
    itemsets, n = frequent_itemsets(baskets, min_support)
    n_sets = itemsets.count()
    rules = association_rules(itemsets, n, min_lift)
    if n < min_baskets or n_sets < 2:
        rules = rules.limit(0)
        n_rules = 0
    else:
        rules = materialize(rules)
        n_rules = rules.count()
    summary = spark.createDataFrame(
        [(float(min_support), float(min_lift), int(n), int(n_sets), int(n_rules))],
        "min_support double, min_lift double, baskets bigint, itemsets bigint, rules bigint",
    )
    return rules, summary


def recommend_products(
    rules: DataFrame, valid: DataFrame, products: DataFrame, excluded: tuple[str, ...] = NON_PRODUCT_CODES
) -> DataFrame:
    """Products that rules suggest to each customer and the customer never bought.

    A rule applies if the customer bought all its antecedents, over all
    invoices. Rules collapse first to the best one per antecedent set and
    product, and lines to one row per customer and product.
    """
    bought = materialize(valid.select("customer_id", "stock_code").distinct(), "bought")
    best = materialize(
        rules.select("antecedents", F.struct("lift", "confidence").alias("best"), F.explode("consequents").alias("stock_code"))
        .filter(~F.col("stock_code").isin(list(excluded)))
        .groupBy("antecedents", "stock_code").agg(F.max("best").alias("best")), "best-rules")
    needed = best.select("antecedents").distinct().select("antecedents", F.explode("antecedents").alias("stock_code"))
    applies = (bought.join(needed, "stock_code").groupBy("customer_id", "antecedents").agg(F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") == F.size("antecedents")))
    offered = (applies.join(best, "antecedents").groupBy("customer_id", "stock_code").agg(F.max("best").alias("best"))
               .join(bought, ["customer_id", "stock_code"], "left_anti"))
    order = Window.partitionBy("customer_id").orderBy(F.col("best").desc(), "stock_code")
    return (offered.withColumn("position", F.row_number().over(order))
            .join(products.select("stock_code", "description"), "stock_code", "left")
            .select("customer_id", "position", "stock_code", "description", "best.lift", "best.confidence"))
