"""The stored segmentation replayed for every past month end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.segments import SegmentModel, nearest_centroid, z_values
from tillroll.sources.stage import materialize

SCHEMA = "month date, cluster_id int, customers bigint, first_time bigint, moved_in bigint, moved_out bigint"


def _customer_months(valid: DataFrame) -> DataFrame:
    """Spend, last sale and new invoices per customer and month. An invoice
    counts in its first month only, so running sums count it once."""
    spend = valid.groupBy("customer_id", "month").agg(
        F.sum("amount").alias("amount"), F.max("sale_date").alias("last_sale"), F.lit(0).cast("bigint").alias("invoices"))
    invoices = valid.groupBy("customer_id", "invoice").agg(F.min("month").alias("month")).groupBy("customer_id", "month").agg(
        F.lit(0.0).alias("amount"), F.lit(None).cast("date").alias("last_sale"), F.count(F.lit(1)).alias("invoices"))
    return spend.union(invoices).groupBy("customer_id", "month").agg(
        F.sum("amount").alias("amount"), F.max("last_sale").alias("last_sale"), F.sum("invoices").alias("invoices"))


def _calendar(months: DataFrame) -> list[tuple[dt.date, dt.date]]:
    """Every month from the first to the last, with the day after its latest
    sale so far. As long as the calendar."""
    last = dict(months.groupBy("month").agg(F.max("last_sale")).collect())
    out, month, latest = [], min(last, default=None), None
    while month is not None and month <= max(last):
        latest = max(x for x in (latest, last.get(month)) if x)
        out.append((month, latest + dt.timedelta(days=1)))
        month = (month + dt.timedelta(days=31)).replace(day=1)
    return out


def segment_history(valid: DataFrame, model: SegmentModel | None) -> DataFrame:
    """Per month and cluster: customers at the month's end, those who are new,
    and those who moved in from or out to another cluster.

    Each month sees only sales up to its end. Sales collapse to customer and
    month first; running sums then give every month's figures in one pass,
    instead of one pass per month. Without a model there are no rows.
    """
    spark = valid.sparkSession
    months = materialize(_customer_months(valid), "customer-months")
    calendar = _calendar(months)
    if model is None or not calendar:
        return spark.createDataFrame([], SCHEMA)
    days = F.broadcast(spark.createDataFrame(calendar, "month date, reference date"))
    so_far = Window.partitionBy("customer_id").orderBy("month")
    figures = (
        months.groupBy("customer_id").agg(F.min("month").alias("since"))
        .select("customer_id", F.explode(F.sequence("since", F.lit(calendar[-1][0]), F.expr("interval 1 month"))).alias("month"))
        .join(months, ["customer_id", "month"], "left").join(days, "month")
        .select("customer_id", "month", F.sum("amount").over(so_far).alias("monetary"),
                F.sum("invoices").over(so_far).alias("frequency"),
                F.greatest(F.lit(1), F.datediff("reference", F.max("last_sale").over(so_far))).alias("recency")))
    cluster = nearest_centroid(z_values(model.scaler), model.centroids).cast("int")
    placed = figures.select("customer_id", "month", cluster.alias("now")).withColumn("before", F.lag("now").over(so_far))
    moved = F.col("before") != F.col("now")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")

    def entry(cluster_id, customers, first_time, moved_in, moved_out):
        return F.struct(F.col(cluster_id).alias("cluster_id"), customers.alias("customers"), first_time.alias("first_time"),
                        moved_in.alias("moved_in"), moved_out.alias("moved_out"))

    here = entry("now", one, F.when(F.col("before").isNull(), one).otherwise(none), F.when(moved, one).otherwise(none), none)
    left = entry("before", none, none, none, one)
    counts = ("customers", "first_time", "moved_in", "moved_out")
    seen = (placed.select("month", F.inline(F.when(moved, F.array(here, left)).otherwise(F.array(here))))
            .groupBy("month", "cluster_id").agg(*(F.sum(c).alias(c) for c in counts)))
    clusters = F.array(*(F.lit(int(c)) for c, _ in model.centroids))
    return days.select("month", F.explode(clusters).alias("cluster_id")).join(seen, ["month", "cluster_id"], "left").select(
        "month", "cluster_id", *(F.coalesce(c, none).alias(c) for c in counts))
