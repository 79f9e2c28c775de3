"""Customer segmentation by recency, frequency and monetary value (RFM).

Customer-grain tables come from one aggregation of valid sales. The
segmentation model (a scaler and k centroids) has a fixed, small size, so it
is collected once and applied as column expressions: assigning a customer is
a projection, with no join and no shuffle.
"""

from __future__ import annotations

import datetime as dt
import sys
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import round_half_even
from tillroll.functions.constants import (
    RFM_FEATURES,
    SEGMENT_ACTIVE,
    SEGMENT_LOST,
    SEGMENT_LOW_VALUE,
    SEGMENT_REGULAR,
    SEGMENT_VIP,
)
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.sales import enrich
from tillroll.sources.stage import materialize

Z_COLUMNS = tuple(f"{f}_z" for f in RFM_FEATURES)

# Python tasks receive this module's functions by value, so executors need
# NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---------------------------------------------------------------- RFM


def customer_aggregates(valid: DataFrame) -> DataFrame:
    """One row per customer with everything RFM and the profile need: one
    aggregation of the sales, with partial aggregation before the shuffle."""
    return valid.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_purchase"),
        F.max("sale_date").alias("last_purchase"),
        F.countDistinct("invoice").cast("bigint").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_line_amount"),
        F.stddev_samp("amount").alias("std_line_amount"),
    )


def materialized_aggregates(valid: DataFrame) -> DataFrame:
    """``customer_aggregates`` written to the shared folder, so the
    reference date and the derived tables read it instead of the sales."""
    from tillroll.session import shared_dir

    shared_dir(valid.sparkSession)
    return materialize(customer_aggregates(valid))


def reference_date_of(aggregates: DataFrame) -> dt.date | None:
    """The day after the latest sale, read from the customer aggregates."""
    last = aggregates.agg(F.max("last_purchase").alias("d")).first()["d"]
    return None if last is None else last + dt.timedelta(days=1)


def reference_date(valid: DataFrame) -> dt.date | None:
    """The day after the latest valid sale (one scalar)."""
    last = valid.agg(F.max("sale_date").alias("d")).first()["d"]
    return None if last is None else last + dt.timedelta(days=1)


def rfm_of(aggregates: DataFrame, ref_date: dt.date) -> DataFrame:
    recency = F.greatest(F.lit(1), F.datediff(F.lit(ref_date), F.col("last_purchase")))
    return aggregates.select(
        "customer_id",
        recency.cast("int").alias("recency"),
        F.col("total_orders").alias("frequency"),
        F.col("total_amount").alias("monetary"),
    )


def rfm(valid: DataFrame, ref_date: dt.date | None = None) -> DataFrame:
    """Recency (days since last sale, at least 1), frequency (distinct
    invoices) and monetary (total amount) of every customer."""
    aggregates = materialized_aggregates(valid)
    return rfm_of(aggregates, ref_date or reference_date_of(aggregates))


def profile_of(aggregates: DataFrame, customers: DataFrame, ref_date: dt.date) -> DataFrame:
    out = aggregates.withColumn(
        "tenure_days", F.datediff(F.lit(ref_date), F.col("first_purchase")).cast("int")
    )
    out = enrich(out, customers, "customer_id", "country", F.lit("Unknown"))
    return out.select(
        "customer_id", "first_purchase", "last_purchase", "total_orders", "total_units",
        "total_amount", "avg_line_amount", "std_line_amount", "tenure_days", "country",
    )


def customer_profile(valid: DataFrame, customers: DataFrame, ref_date: dt.date | None = None) -> DataFrame:
    """First and last purchase, orders, units, line-amount statistics,
    tenure (days from first purchase to the reference date) and country."""
    aggregates = materialized_aggregates(valid)
    return profile_of(aggregates, customers, ref_date or reference_date_of(aggregates))


def describe_columns(df: DataFrame, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max per column."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.feature", "kv.value")
    moments = long.groupBy("feature").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, ["feature"])
    out = moments.join(F.broadcast(quart), "feature", "left")
    return out.select("feature", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


# ---------------------------------------------------------------- scaling


@dataclass
class Scaler:
    """Per-feature mean and scale (population deviation, 1 when 0)."""

    features: tuple[str, ...]
    means: list[float]
    stds: list[float]

    def scale(self, i: int) -> float:
        s = self.stds[i]
        return 1.0 if s is None or s == 0 or (isinstance(s, float) and math.isnan(s)) else s


def fit_scaler(df: DataFrame, cols: tuple[str, ...] = RFM_FEATURES) -> Scaler:
    """Moments of all rows: one aggregation, six scalars."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return Scaler(tuple(cols), [row[f"m_{c}"] for c in cols], [row[f"s_{c}"] for c in cols])


def z_values(scaler: Scaler) -> list[Column]:
    return [
        (F.col(c).cast("double") - F.lit(scaler.means[i])) / F.lit(scaler.scale(i))
        for i, c in enumerate(scaler.features)
    ]


def z_columns(scaler: Scaler) -> list[Column]:
    return [z.alias(f"{c}_z") for z, c in zip(z_values(scaler), scaler.features)]


def standardize(df: DataFrame, scaler: Scaler, key: str = "customer_id") -> DataFrame:
    """Z-scores with the given moments."""
    return df.select(key, *z_columns(scaler))


# ---------------------------------------------------------------- stored model


@dataclass
class SegmentModel:
    """A stored segmentation model: scaler plus centroids in scaled space."""

    version: str
    scaler: Scaler
    centroids: list[tuple[int, tuple[float, float, float]]]
    metadata: dict = field(default_factory=dict)


def _version_rows(models: DataFrame, version: str | None) -> DataFrame:
    """The row of one stored version, or of the latest (greatest trained_at,
    then version) when none is named."""
    if version is not None:
        return models.filter(F.col("version") == F.lit(version)).limit(1)
    return models.orderBy(F.col("trained_at").desc(), F.col("version").desc()).limit(1)


def stored_versions(models: DataFrame, n: int = 2) -> list[str]:
    """The n latest stored versions, newest first."""
    rows = models.orderBy(F.col("trained_at").desc(), F.col("version").desc()).select("version").limit(n)
    return [r["version"] for r in rows.collect()]


def latest_model_rows(models: DataFrame, centroids: DataFrame, version: str | None = None) -> DataFrame:
    """Centroid rows of one version, the latest unless one is named."""
    chosen = _version_rows(models, version)
    cents = centroids.dropDuplicates(["version", "cluster_id"])
    out = cents.join(
        F.broadcast(chosen.select("version", "feature_means", "feature_stds")), "version"
    )
    return out.select(
        "version", F.col("cluster_id").cast("int").alias("cluster_id"),
        "recency_z", "frequency_z", "monetary_z", "feature_means", "feature_stds",
    )


def load_segment_model(models: DataFrame, centroids: DataFrame, version: str | None = None) -> SegmentModel | None:
    """Collect one stored model (k rows), the latest unless a version is
    named; None when there is no such model."""
    chosen = _version_rows(models, version).collect()
    if not chosen:
        return None
    meta = chosen[0].asDict()
    rows = latest_model_rows(models, centroids, meta["version"]).orderBy("cluster_id").collect()
    scaler = Scaler(RFM_FEATURES, list(meta["feature_means"]), list(meta["feature_stds"]))
    cents = [(r["cluster_id"], (r["recency_z"], r["frequency_z"], r["monetary_z"])) for r in rows]
    return SegmentModel(meta["version"], scaler, cents, meta)


def nearest_centroid(z: list[Column], centroids: list[tuple[int, tuple[float, ...]]]) -> Column:
    """Id of the nearest centroid by Euclidean distance; ties take the smaller id."""
    cands = []
    for cid, center in centroids:
        sq = None
        for zc, cc in zip(z, center):
            term = (zc - F.lit(float(cc))) * (zc - F.lit(float(cc)))
            sq = term if sq is None else sq + term
        cands.append(F.struct(F.sqrt(sq).alias("d"), F.lit(int(cid)).alias("id")))
    return F.array_min(F.array(*cands))["id"]


def assign_clusters(rfm_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Scale current RFM with the stored scaler and pick the nearest centroid."""
    z = [F.col(c) for c in Z_COLUMNS]
    scaled = rfm_df.select("customer_id", "recency", "frequency", "monetary", *z_columns(model.scaler))
    return scaled.select(
        "customer_id", "recency", "frequency", "monetary",
        nearest_centroid(z, model.centroids).cast("int").alias("cluster_id"),
    )


def assign_under_two(rfm_df: DataFrame, before: SegmentModel, after: SegmentModel) -> DataFrame:
    """Each customer's cluster under two stored models, in one projection:
    (customer_id, recency, frequency, monetary, from_cluster, to_cluster)."""

    def cluster_under(model: SegmentModel) -> Column:
        return nearest_centroid(z_values(model.scaler), model.centroids).cast("int")

    return rfm_df.select(
        "customer_id", "recency", "frequency", "monetary",
        cluster_under(before).alias("from_cluster"), cluster_under(after).alias("to_cluster"),
    )


def segment_migration(
    both: DataFrame, from_names: DataFrame, to_names: DataFrame, from_version: str, to_version: str
) -> DataFrame:
    """Customers per pair of segment names between two model versions, with
    their share (1 place) and whether the name changed."""

    def names(labels: DataFrame, side: str) -> DataFrame:
        return labels.select(F.col("cluster_id").alias(f"{side}_cluster"), F.col("cluster_name").alias(f"{side}_segment"))

    def named(side: str) -> Column:
        return F.coalesce(F.col(f"{side}_segment"), F.concat(F.lit("Cluster "), F.col(f"{side}_cluster").cast("string")))

    # Each name table has a row per cluster of its model (k rows): bounded broadcasts.
    pairs = (
        both.join(F.broadcast(names(from_names, "from")), "from_cluster", "left")
        .join(F.broadcast(names(to_names, "to")), "to_cluster", "left")
        .select(named("from").alias("from_segment"), named("to").alias("to_segment"))
    )
    counts = pairs.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    # At most one row per pair of names: a window over all of them is tiny.
    total = F.sum("customers").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        F.lit(from_version).alias("from_version"), F.lit(to_version).alias("to_version"),
        "from_segment", "to_segment", "customers",
        round_half_even(F.col("customers") * 100.0 / total, 1).alias("pct"),
        (F.col("from_segment") != F.col("to_segment")).alias("changed"),
    )


def scaled_points(assigned: DataFrame, scaler: Scaler) -> DataFrame:
    return assigned.select("customer_id", "cluster_id", *z_columns(scaler))


# ---------------------------------------------------------------- profiles


def _rfm_long(assigned: DataFrame) -> DataFrame:
    return assigned.select(
        "customer_id", "cluster_id",
        F.explode(
            F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                for m in RFM_FEATURES
            ])
        ).alias("kv"),
    ).select("customer_id", "cluster_id", "kv.metric", "kv.value")


ALL_CUSTOMERS = -1


def rfm_quantiles(assigned: DataFrame) -> DataFrame:
    """Exact 30th, 50th and 80th percentiles of R, F and M, per cluster and
    over all customers (cluster_id = -1), in one pass. Small: a row per
    cluster (and the whole) and metric."""
    long = _rfm_long(assigned)
    both = long.unionByName(long.withColumn("cluster_id", F.lit(ALL_CUSTOMERS)))
    return exact_quantiles(both, "value", {"q30": 0.3, "q50": 0.5, "q80": 0.8}, ["cluster_id", "metric"])


def cluster_profile(assigned: DataFrame, quantiles: DataFrame | None = None) -> DataFrame:
    """Per cluster: members, mean and exact median of R, F and M (2 places)."""
    means = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        *[round_half_even(F.avg(m), 2).alias(f"mean_{m}") for m in RFM_FEATURES],
    )
    if quantiles is None:
        medians = exact_quantiles(_rfm_long(assigned), "value", {"q50": 0.5}, ["cluster_id", "metric"])
    else:
        medians = quantiles.filter(F.col("cluster_id") != ALL_CUSTOMERS)
    wide = medians.groupBy("cluster_id").pivot("metric", list(RFM_FEATURES)).agg(F.first("q50"))
    wide = wide.select(
        "cluster_id", *[round_half_even(F.col(m), 2).alias(f"median_{m}") for m in RFM_FEATURES]
    )
    out = means.join(F.broadcast(wide), "cluster_id", "left")
    return out.select(
        "cluster_id", "customers",
        "mean_recency", "median_recency", "mean_frequency", "median_frequency",
        "mean_monetary", "median_monetary",
    )


def label_thresholds(assigned: DataFrame, quantiles: DataFrame | None = None) -> dict[str, float]:
    """Quantiles over all customers used to name clusters."""
    if quantiles is None:
        rows = exact_quantiles(_rfm_long(assigned), "value", {"q30": 0.3, "q50": 0.5, "q80": 0.8}, ["metric"]).collect()
    else:
        rows = quantiles.filter(F.col("cluster_id") == ALL_CUSTOMERS).collect()
    q = {f"{m}_{name}": None for m in RFM_FEATURES for name in ("q30", "q50", "q80")}
    for r in rows:
        for name in ("q30", "q50", "q80"):
            q[f"{r['metric']}_{name}"] = r[name]
    return q


def label_clusters(profile: DataFrame, assigned: DataFrame, quantiles: DataFrame | None = None) -> DataFrame:
    """Name each cluster by comparing its rounded means with quantiles over
    all customers; the first matching rule wins, comparisons are strict."""
    q = label_thresholds(assigned, quantiles)

    def lit(name: str) -> Column:
        return F.lit(q[name]).cast("double")

    name = (
        F.when((F.col("mean_monetary") > lit("monetary_q80")) & (F.col("mean_frequency") > lit("frequency_q50")), SEGMENT_VIP)
        .when(F.col("mean_recency") > lit("recency_q80"), SEGMENT_LOST)
        .when((F.col("mean_recency") < lit("recency_q30")) & (F.col("mean_frequency") > lit("frequency_q50")), SEGMENT_ACTIVE)
        .when(F.col("mean_monetary") < lit("monetary_q30"), SEGMENT_LOW_VALUE)
        .otherwise(SEGMENT_REGULAR)
    )
    return profile.select("cluster_id", name.alias("cluster_name"))


SEGMENT_COLUMNS = (
    "customer_id", "cluster_id", "cluster_name", "recency", "frequency", "total_amount",
    "first_purchase", "last_purchase", "total_orders", "total_units", "avg_line_amount",
    "tenure_days", "country", "updated_on", "active",
)


NO_SEGMENTS = (
    "customer_id bigint, cluster_id int, cluster_name string, recency int, frequency bigint, total_amount double, "
    "first_purchase date, last_purchase date, total_orders bigint, total_units bigint, avg_line_amount double, "
    "tenure_days int, country string, updated_on date, active boolean")


def customer_segments(
    assigned: DataFrame, profile: DataFrame, labels: DataFrame, as_of: dt.date | Column
) -> DataFrame:
    """The published segment table: one row per assigned customer."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    prof = profile.select(
        "customer_id", "first_purchase", "last_purchase", "total_orders", "total_units",
        "avg_line_amount", "tenure_days", "country",
    )
    # Labels hold one row per cluster (k rows): a bounded broadcast.
    out = assigned.join(prof, "customer_id", "left").join(F.broadcast(labels), "cluster_id", "left")
    name = F.coalesce(
        F.col("cluster_name"), F.concat(F.lit("Cluster "), F.col("cluster_id").cast("string"))
    )
    return out.select(
        "customer_id", "cluster_id", name.alias("cluster_name"), "recency", "frequency",
        round_half_even(F.col("monetary"), 2).alias("total_amount"),
        "first_purchase", "last_purchase", "total_orders", "total_units",
        round_half_even(F.col("avg_line_amount"), 2).alias("avg_line_amount"),
        "tenure_days", "country", as_of_col.cast("date").alias("updated_on"),
        F.lit(True).alias("active"),
    )


def segment_distribution(segments: DataFrame, by: str = "cluster_name") -> DataFrame:
    """Customers and share (1 place) per segment name or id."""
    counts = segments.groupBy(by).agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    # One row per segment: a window over all of them is tiny.
    total = F.sum("customers").over(Window.partitionBy(F.lit(1)))
    return counts.select(by, "customers", round_half_even(F.col("customers") * 100.0 / total, 1).alias("pct"))


def cluster_summary(segments: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Per cluster: size, averages, total spend and share of customers."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    per = segments.groupBy("cluster_id").agg(
        F.first("cluster_name").alias("cluster_name"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("total_amount").alias("avg_amount"),
        F.sum("total_amount").alias("total_amount"),
        F.avg("total_orders").alias("avg_orders"),
        F.avg("tenure_days").alias("avg_tenure_days"),
    )
    total = F.sum("customers").over(Window.partitionBy(F.lit(1)))

    def r2(c: str) -> Column:
        return round_half_even(F.col(c), 2).alias(c)

    return per.select(
        "cluster_id", "cluster_name", "customers",
        r2("avg_recency"), r2("avg_frequency"), r2("avg_amount"), r2("total_amount"),
        r2("avg_orders"), r2("avg_tenure_days"),
        as_of_col.cast("date").alias("updated_on"),
        round_half_even(F.col("customers") * 100.0 / total, 2).alias("customer_pct"),
    )


def cluster_box_stats(assigned: DataFrame) -> DataFrame:
    """Box-plot figures per cluster and metric: exact quartiles, whiskers at
    the last values within 1.5 IQR, and the count of values outside."""
    long = _rfm_long(assigned)
    quart = exact_quantiles(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["cluster_id", "metric"])
    fences = quart.select(
        "cluster_id", "metric", "q1", "median", "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    ).select(
        "*",
        (F.col("q1") - 1.5 * F.col("iqr")).alias("lo_fence"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("hi_fence"),
    )
    # One row per cluster and metric: bounded, broadcast.
    joined = long.join(F.broadcast(fences), ["cluster_id", "metric"])
    out = joined.groupBy("cluster_id", "metric").agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("upper_whisker"),
        F.sum(
            F.when((F.col("value") < F.col("lo_fence")) | (F.col("value") > F.col("hi_fence")), 1).otherwise(0)
        ).cast("bigint").alias("outliers"),
    )
    return out.select("cluster_id", "metric", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


# ---------------------------------------------------------------- silhouette

_TILE_POINT = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

_PAIR_SUMS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("other_cluster", T.IntegerType()),
    T.StructField("dist_sum", T.DoubleType()),
])


def _tile_pair_sums(batches):
    """For each tile pair, each point's summed distance to the other tile's
    points of every cluster. Vectorized with NumPy; memory is tile x tile."""
    for pdf in batches:
        out = []
        for a, b in zip(pdf["a"], pdf["b"]):
            pa = np.array([[p["x"], p["y"], p["z"]] for p in a], dtype=float)
            pb = np.array([[p["x"], p["y"], p["z"]] for p in b], dtype=float)
            cb = np.array([p["cluster_id"] for p in b])
            d = np.sqrt(((pa[:, None, :] - pb[None, :, :]) ** 2).sum(axis=2))
            ids = np.array([p["customer_id"] for p in a], dtype=np.int64)
            ca = np.array([p["cluster_id"] for p in a], dtype=np.int32)
            for c in np.unique(cb):
                sums = d[:, cb == c].sum(axis=1)
                out.append(pd.DataFrame({
                    "customer_id": ids, "cluster_id": ca,
                    "other_cluster": np.full(len(ids), int(c), dtype=np.int32),
                    "dist_sum": sums,
                }))
        if out:
            yield pd.concat(out, ignore_index=True)


def silhouette(points: DataFrame, tile_size: int = 1024) -> DataFrame:
    """Exact mean Euclidean silhouette of (customer_id, cluster_id, 3 coords).

    The exact score needs every point's distance to every other point, so
    its work is quadratic by definition. Points are cut into tiles of at
    most about ``tile_size`` by hash; each tile is paired with every tile
    (replicated to the pair key, as block matrix products do) and a pair is
    evaluated in one vectorized task. A pair emits per-point, per-cluster
    distance sums, never point pairs. For large bases use ``sampled_silhouette``.
    """
    spark = points.sparkSession
    pts = points.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("cluster_id").cast("int").alias("cluster_id"),
        *[F.col(c).cast("double").alias(a) for c, a in zip(points.columns[2:5], ("x", "y", "z"))],
    )
    n = pts.count()
    tiles_n = max(1, math.ceil(n / tile_size))
    tiled = pts.withColumn("tile", F.pmod(F.xxhash64("customer_id"), F.lit(tiles_n)).cast("int"))
    tiles = tiled.groupBy("tile").agg(
        F.collect_list(F.struct("customer_id", "cluster_id", "x", "y", "z")).alias("pts")
    )
    other_tiles = F.sequence(F.lit(0), F.lit(tiles_n - 1))
    left = tiles.select(F.col("tile").alias("ta"), F.explode(other_tiles).alias("tb"), F.col("pts").alias("a"))
    right = tiles.select(F.col("tile").alias("tb"), F.col("pts").alias("b"))
    pairs = left.join(right, "tb")
    sums = pairs.select("a", "b").mapInPandas(_tile_pair_sums, _PAIR_SUMS)
    per_point = sums.groupBy("customer_id", "cluster_id", "other_cluster").agg(F.sum("dist_sum").alias("dist_sum"))
    sizes = pts.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    sizes_rows = sizes.collect()
    size_map = {r["cluster_id"]: r["size"] for r in sizes_rows}
    clusters = len(size_map)
    if n == 0:
        return spark.createDataFrame([(None, 0, 0)], "silhouette double, points bigint, clusters int")
    size_expr = F.create_map(*[x for cid, s in size_map.items() for x in (F.lit(cid), F.lit(s))])
    mean_d = F.col("dist_sum") / size_expr[F.col("other_cluster")]
    own = F.col("other_cluster") == F.col("cluster_id")
    own_n = size_expr[F.col("cluster_id")]
    per = per_point.groupBy("customer_id", "cluster_id").agg(
        F.max(F.when(own, F.col("dist_sum"))).alias("own_sum"),
        F.min(F.when(~own, mean_d)).alias("b"),
    )
    a = F.when(own_n > 1, F.col("own_sum") / (own_n - 1))
    s = (
        F.when(own_n <= 1, F.lit(0.0))
        .when(F.greatest(a, F.col("b")) == 0, F.lit(0.0))
        .otherwise((F.col("b") - a) / F.greatest(a, F.col("b")))
    )
    mean_s = per.agg(F.avg(s).alias("silhouette"))
    return mean_s.select(
        (F.col("silhouette") if clusters >= 2 else F.lit(None).cast("double")).alias("silhouette"),
        F.lit(n).cast("bigint").alias("points"),
        F.lit(clusters).cast("int").alias("clusters"),
    )


def silhouette_sample(points: DataFrame, max_points: int = 2000) -> tuple[DataFrame, bool]:
    """The ``max_points`` customers with the smallest MD5 of their id in
    decimal (ties by id): a repeatable sample, a distributed top-k."""
    key = F.md5(F.col("customer_id").cast("string"))
    ranked = points.withColumn("_h", key).orderBy("_h", "customer_id").limit(max_points).drop("_h")
    total = points.count()
    return ranked, total > max_points


_SIL_SCHEMA = "silhouette double, points bigint, clusters int"


def silhouette_of_points(pdf: pd.DataFrame) -> pd.DataFrame:
    """Exact mean silhouette of a small set of points, in NumPy."""
    coords = pdf.iloc[:, 2:5].to_numpy(dtype=float)
    labels = pdf["cluster_id"].to_numpy()
    n = len(labels)
    ids, sizes = np.unique(labels, return_counts=True)
    if n == 0 or len(ids) < 2:
        return pd.DataFrame({"silhouette": [None], "points": [n], "clusters": [len(ids)]})
    d = np.sqrt(((coords[:, None, :] - coords[None, :, :]) ** 2).sum(axis=2))
    sums = np.stack([d[:, labels == c].sum(axis=1) for c in ids], axis=1)
    own = np.searchsorted(ids, labels)
    own_size = sizes[own]
    a = np.where(own_size > 1, sums[np.arange(n), own] / np.maximum(own_size - 1, 1), 0.0)
    mean_other = sums / sizes[None, :]
    mean_other[np.arange(n), own] = np.inf
    b = mean_other.min(axis=1)
    top = np.maximum(a, b)
    s = np.where((own_size <= 1) | (top == 0), 0.0, (b - a) / np.where(top == 0, 1.0, top))
    return pd.DataFrame({"silhouette": [float(s.mean())], "points": [n], "clusters": [len(ids)]})


def sampled_silhouette(points: DataFrame, max_points: int = 2000) -> DataFrame:
    """Silhouette over a repeatable sample; every distance uses sample points only.

    The sample holds at most ``max_points`` rows, so it is scored in one task.
    """
    sample, sampled = silhouette_sample(points, max_points)
    one_group = sample.select(
        F.lit(0).alias("_g"), F.col("customer_id").cast("long").alias("customer_id"),
        F.col("cluster_id").cast("int").alias("cluster_id"), *[F.col(c).cast("double") for c in points.columns[2:5]],
    )
    sil = one_group.groupBy("_g").applyInPandas(lambda pdf: silhouette_of_points(pdf.drop(columns=["_g"])), _SIL_SCHEMA)
    return sil.select("silhouette", "points", F.lit(sampled).alias("sampled"))


# ---------------------------------------------------------------- k-means


def _assign_expr(centroids: list[tuple[int, tuple[float, float, float]]]) -> Column:
    return nearest_centroid([F.col(c) for c in Z_COLUMNS], centroids)


def _farthest_point(features: DataFrame, centers: list[tuple[float, ...]]) -> list[tuple[float, ...]]:
    """The point farthest from all centres; none if every point is a centre."""
    apart = F.array_min(F.array(*(sum(((F.col(z) - x) ** 2 for z, x in zip(Z_COLUMNS, c)), F.lit(0.0)) for c in centers)))
    point = features.select(apart.alias("apart"), *Z_COLUMNS).agg(F.max(F.struct("apart", *Z_COLUMNS)).alias("p")).first()["p"]
    return [tuple(point[z] for z in Z_COLUMNS)] if point and point["apart"] > 1e-20 else []


def fit_kmeans(
    features: DataFrame, k: int, seed: int = 42, max_iter: int = 100
) -> tuple[DataFrame, list[tuple[int, tuple[float, float, float]]]]:
    """Euclidean k-means on the three z columns.

    MLlib's k-means|| initialisation and Lloyd iterations run on the
    executors; Lloyd steps with DataFrame aggregates then go on until they reach a
    fixed point: every centroid is the mean of its members and every member
    is nearest to its own centroid. Clusters are numbered by ascending
    centroid (recency, frequency, monetary); ties go to the smaller id. An
    empty cluster starts again at the point farthest from all centroids, so there are
    k clusters unless there are fewer distinct points. Only the k centroids travel to the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(vec)
    centers = sorted(tuple(float(x) for x in c) for c in model.clusterCenters())
    while True:
        cents = list(enumerate(centers))
        assigned = features.withColumn("cluster_id", _assign_expr(cents).cast("int"))
        rows = assigned.groupBy("cluster_id").agg(*[F.avg(c).alias(c) for c in Z_COLUMNS]).collect()
        means = [tuple(r[c] for c in Z_COLUMNS) for r in rows]
        if len(means) < k:
            means += _farthest_point(features, means)
        means.sort()
        settled = len(means) == len(centers) and all(
            max(abs(a - b) for a, b in zip(c0, c1)) <= 1e-12 for c0, c1 in zip(centers, means))
        centers = means
        if settled:
            break
    cents = list(enumerate(centers))
    assigned = features.withColumn("cluster_id", _assign_expr(cents).cast("int"))
    return assigned, cents


def with_centroids(assigned: DataFrame, cents: list[tuple[int, tuple[float, float, float]]]) -> DataFrame:
    """Attach each row's centroid coordinates (k values, as literals)."""
    cols = []
    for j, c in enumerate(Z_COLUMNS):
        expr = None
        for cid, center in cents:
            expr = (F.when(F.col("cluster_id") == cid, F.lit(center[j])) if expr is None
                    else expr.when(F.col("cluster_id") == cid, F.lit(center[j])))
        cols.append(expr.alias(f"centroid_{c}"))
    return assigned.select("customer_id", "cluster_id", *cols)


def select_k(
    features: DataFrame, ks: range = range(2, 10), seed: int = 42
) -> tuple[DataFrame, list[dict]]:
    """Fit k-means for each k and score it over all customers by the silhouette
    of squared distances, whose cost is linear in customers. The best score wins; ties take the
    smaller k. k at or above the number of distinct points is skipped."""
    from tillroll.session import shared_dir

    spark = features.sparkSession
    shared_dir(spark)
    features = materialize(features)
    distinct_points = features.select(*Z_COLUMNS).distinct().count()
    scores = []
    for k in ks:
        if k >= distinct_points:
            continue
        assigned, cents = fit_kmeans(features, k, seed)
        assigned = materialize(assigned)
        points = assigned.select(array_to_vector(F.array(*Z_COLUMNS)).alias("features"), F.col("cluster_id").alias("prediction"))
        sizes = {r["cluster_id"]: r["n"] for r in assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        scores.append({
            "k": k, "silhouette": ClusteringEvaluator().evaluate(points), "points": sum(sizes.values()), "sampled": False,
            "centroids": cents, "cluster_sizes": [sizes.get(i, 0) for i in range(k)],
        })
    schema = "k int, silhouette double, points bigint, sampled boolean, chosen boolean"
    best = None
    for s in scores:
        v = s["silhouette"]
        if v is not None and not math.isnan(v) and (best is None or v > best["silhouette"]):
            best = s
    rows = [(s["k"], s["silhouette"], s["points"], s["sampled"], s is best) for s in scores]
    return spark.createDataFrame(rows, schema), scores
