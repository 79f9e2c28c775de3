"""Exact quantiles without holding a group in one task.

Linear interpolation between order statistics at position q*(n-1)
(zero-based), as NumPy's default and DuckDB's ``quantile_cont`` compute it.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not scale to a global quantile over a large
customer base. Instead:

1. one pass builds a Greenwald-Khanna sketch per group
   (``percentile_approx``) and reads a bracket [L, U] around each wanted rank;
2. a second pass counts the values below L and gathers the *distinct* values
   inside [L, U] with their counts (a few per ten thousand of the group);
3. the exact order statistics are read off that short sorted list.

If a bracket misses its rank (the sketch guarantee makes that a rare
event), that group is redone over its whole range. Results hold one row per
group and quantile, so they are collected; use this for few groups (a global
summary, per cluster, per metric).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _bracket_pass(values: DataFrame, group_cols: list[str], probs: list[float], margin: float | None, accuracy: int) -> DataFrame:
    """One pass; ``margin=None`` brackets with the group's min and max."""
    n_probs = len(probs)
    if margin is None:
        lo_expr = F.array(*[F.min("v") for _ in probs])
        hi_expr = F.array(*[F.max("v") for _ in probs])
    else:
        lo_p = [max(0.0, p - margin) for p in probs]
        hi_p = [min(1.0, p + margin) for p in probs]
        lo_expr = F.percentile_approx("v", lo_p, accuracy)
        hi_expr = F.percentile_approx("v", hi_p, accuracy)
    keys = group_cols or ["_all"]
    if not group_cols:
        values = values.withColumn("_all", F.lit(0))
    stats_rows = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), lo_expr.alias("lo"), hi_expr.alias("hi")
    ).collect()
    if not stats_rows:
        return None
    if not group_cols:
        row = stats_rows[0]
        joined = values.select(
            "_all", "v",
            F.lit(row["n"]).cast("bigint").alias("n"),
            F.array(*[F.lit(x) for x in row["lo"]]).alias("lo"),
            F.array(*[F.lit(x) for x in row["hi"]]).alias("hi"),
        )
    else:
        # One row per group, already collected: its size is known, so the
        # broadcast is bounded.
        stats = values.sparkSession.createDataFrame(
            stats_rows,
            T.StructType(
                [values.schema[c] for c in group_cols]
                + [
                    T.StructField("n", T.LongType()),
                    T.StructField("lo", T.ArrayType(T.DoubleType())),
                    T.StructField("hi", T.ArrayType(T.DoubleType())),
                ]
            ),
        )
        joined = values.join(F.broadcast(stats), group_cols)
    group_cols = keys
    # Per value and quantile: below the bracket (a null marker, counted),
    # inside it (kept with its count), or above it (dropped).
    marks = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(n_probs - 1)),
            lambda j: F.struct(
                j.alias("j"),
                F.when(F.col("v") >= F.col("lo")[j], F.col("v")).alias("v"),
                (F.col("v") <= F.col("hi")[j]).alias("keep"),
            ),
        ),
        lambda x: x["keep"],
    )
    counted = (
        joined.select(*group_cols, "n", F.explode(marks).alias("e"))
        .select(*group_cols, "n", "e.j", "e.v")
        .groupBy(*group_cols, "n", "j", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    per_q = counted.groupBy(*group_cols, "n", "j").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("c")).otherwise(0)).alias("start"),
        F.array_sort(F.collect_list(F.when(F.col("v").isNotNull(), F.struct("v", "c")))).alias("pairs"),
    )
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    pos = probs_col[F.col("j")] * (F.col("n") - 1)
    lo_rank = F.floor(pos)
    hi_rank = F.ceil(pos)
    walk = F.aggregate(
        F.col("pairs"),
        F.struct(
            F.col("start").alias("cum"),
            F.lit(None).cast("double").alias("lo"),
            F.lit(None).cast("double").alias("hi"),
        ),
        lambda acc, x: F.struct(
            (acc["cum"] + x["c"]).alias("cum"),
            F.when(acc["lo"].isNull() & (acc["cum"] + x["c"] > lo_rank), x["v"]).otherwise(acc["lo"]).alias("lo"),
            F.when(acc["hi"].isNull() & (acc["cum"] + x["c"] > hi_rank), x["v"]).otherwise(acc["hi"]).alias("hi"),
        ),
    )
    picked = per_q.select(*group_cols, "j", "start", lo_rank.alias("lo_rank"), pos.alias("pos"), walk.alias("w"))
    v_lo = F.col("w")["lo"]
    v_hi = F.col("w")["hi"]
    ok = (F.col("start") <= F.col("lo_rank")) & v_lo.isNotNull() & v_hi.isNotNull()
    value = v_lo + (v_hi - v_lo) * (F.col("pos") - F.col("lo_rank"))
    return picked.select(*group_cols, "j", ok.alias("ok"), F.when(ok, value).alias("value"))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: dict[str, float],
    group_cols: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value_col`` per group.

    Returns one row per group with the group columns and one double column
    per entry of ``probs`` (name -> probability). Null values are ignored; a
    group with no values has no row.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    names = list(probs)
    plist = [float(probs[k]) for k in names]
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    first = _bracket_pass(values, group_cols, plist, 3.0 / accuracy, accuracy)
    rows = first.collect() if first is not None else []
    bad_groups = {tuple(r[c] for c in group_cols) for r in rows if not r["ok"]}
    results = {(tuple(r[c] for c in group_cols), r["j"]): r["value"] for r in rows if r["ok"]}
    if bad_groups:
        redo = values
        if group_cols:
            keys = spark.createDataFrame(
                [list(g) for g in bad_groups], values.select(*group_cols).schema
            )
            redo = values.join(keys, group_cols, "left_semi")
        second = _bracket_pass(redo, group_cols, plist, None, accuracy)
        for r in second.collect() if second is not None else []:
            results[(tuple(r[c] for c in group_cols), r["j"])] = r["value"]
    groups = sorted({g for g, _ in results}, key=lambda g: tuple((x is None, x) for x in g))
    out_rows = [list(g) + [results.get((g, j)) for j in range(len(names))] for g in groups]
    fields = [f for f in values.schema.fields if f.name in group_cols]
    schema = T.StructType(fields + [T.StructField(k, T.DoubleType()) for k in names])
    return spark.createDataFrame(out_rows, schema)
