"""Dashboard views, KPIs and run summaries.

The cluster views read the whole fact (returns and free lines count). The
fact is aggregated to customer grain (per month, or per product) before it
meets the segment table, so the join moves one row per customer and key
instead of one per line, and a very active customer no longer skews it.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import round_half_even
from tillroll.functions.constants import (
    KPI_CLUSTERING,
    KPI_GENERAL,
    KPI_PREDICTIONS,
    KPI_RECOMMENDATIONS,
)
from tillroll.operators.quantiles import exact_quantiles

KPI_SCHEMA = "kpi_name string, value double, category string, updated_on date"


def _tiers(amount: Column, p50: Column, p80: Column) -> Column:
    return F.when(amount >= p80, "high").when(amount >= p50, "medium").otherwise("low")


def customer_metrics(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Active segment rows with activity status and value tier.

    The tier thresholds are exact percentiles of total_amount over all
    segment rows, inactive ones included.
    """
    q = exact_quantiles(segments, "total_amount", {"p80": 0.8, "p50": 0.5}).collect()
    p80 = q[0]["p80"] if q else None
    p50 = q[0]["p50"] if q else None
    active = segments.filter(F.col("active"))
    out = active.join(
        customers.select("customer_id", F.col("country").alias("dimension_country")), "customer_id", "left"
    )
    status = F.when(F.col("recency") <= 30, "active").when(F.col("recency") <= 90, "at risk").otherwise("inactive")
    return out.select(
        "customer_id", "cluster_name", "recency", "frequency", "total_amount", "total_orders",
        "tenure_days", "country", "dimension_country", status.alias("activity_status"),
        _tiers(F.col("total_amount"), F.lit(p50).cast("double"), F.lit(p80).cast("double")).alias("value_segment"),
    )


def approx_value_segments(segments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Value tiers from approximate percentiles (one sketch pass, two scalars)."""
    row = segments.agg(F.percentile_approx("total_amount", [0.5, 0.8], accuracy).alias("q")).first()
    p50, p80 = (row["q"] or [None, None]) if row else (None, None)
    active = segments.filter(F.col("active"))
    return active.select(
        "customer_id", "total_amount",
        F.lit(p50).cast("double").alias("p50_amount"), F.lit(p80).cast("double").alias("p80_amount"),
        _tiers(F.col("total_amount"), F.lit(p50).cast("double"), F.lit(p80).cast("double")).alias("value_segment"),
    )


def _active_clusters(segments: DataFrame) -> DataFrame:
    return segments.filter(F.col("active")).select("customer_id", "cluster_id", "cluster_name")


def cluster_monthly_sales(fact: DataFrame, segments: DataFrame) -> DataFrame:
    """Per month and cluster: buyers, total and mean line amount, lines."""
    per_customer = fact.groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("sales"),
        F.count(F.lit(1)).alias("lines"),
    )
    joined = per_customer.join(_active_clusters(segments), "customer_id")
    out = joined.groupBy("month", "cluster_id").agg(
        F.first("cluster_name").alias("cluster_name"),
        F.count(F.lit(1)).cast("bigint").alias("active_customers"),
        F.sum("sales").alias("total_sales"),
        F.sum("lines").cast("bigint").alias("transactions"),
    )
    return out.select(
        "month", "cluster_id", "cluster_name", "active_customers", "total_sales",
        (F.col("total_sales") / F.col("transactions")).alias("avg_sale"), "transactions",
    )


def approx_cluster_monthly_buyers(fact: DataFrame, segments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month and cluster: buyers estimated by HyperLogLog++, exact lines.

    Lines go straight into the sketches; customers are never made distinct.
    """
    lines = fact.select("customer_id", F.trunc("sale_date", "month").alias("month"))
    return lines.join(_active_clusters(segments), "customer_id").groupBy("month", "cluster_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("active_customers"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
    )


def cluster_product_sales(fact: DataFrame, segments: DataFrame, products: DataFrame) -> DataFrame:
    """Per cluster and product: net units, sales, buyers, mean unit price."""
    per_customer = fact.groupBy("customer_id", "stock_code").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("sales"),
        F.sum("unit_price").alias("price_sum"),
        F.count(F.lit(1)).alias("lines"),
    )
    joined = per_customer.join(_active_clusters(segments), "customer_id")
    out = joined.groupBy("cluster_id", "stock_code").agg(
        F.first("cluster_name").alias("cluster_name"),
        F.sum("units").cast("bigint").alias("total_units"),
        F.sum("sales").alias("total_sales"),
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
        (F.sum("price_sum") / F.sum("lines")).alias("avg_price"),
    ).join(products.select("stock_code", "description"), "stock_code")
    return out.select("cluster_id", "cluster_name", "stock_code", "description", "total_units", "total_sales", "buyers", "avg_price")


def lines_of_months(fact: DataFrame, dated: DataFrame, column: str) -> DataFrame:
    """Fact lines of the calendar months in which ``column`` of ``dated`` has a date.

    The months, few whatever the amount of sales, become ranges of ``sale_date``. A scan of a stored
    fact skips files and row groups outside them, since loads keep the order of the export.
    """
    month = F.trunc(column, "month").alias("month")
    ranges: list[list[dt.date]] = []
    for (first,) in sorted(dated.select(month).where("month is not null").distinct().collect()):
        last = first.replace(day=calendar.monthrange(first.year, first.month)[1])
        if ranges and first - ranges[-1][1] == dt.timedelta(days=1):
            ranges[-1][1] = last
        else:
            ranges.append([first, last])
    wanted = F.lit(False)
    for first, last in ranges:
        wanted |= F.col("sale_date").between(first, last)
    return fact.where(wanted)


def forecast_vs_actual(forecasts: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """Stored forecasts against actual net units of their month.

    Identical forecast rows merge first; actuals are aggregated by product
    and month before the join.
    """
    distinct = forecasts.select("stock_code", "forecast_month", "predicted_quantity").distinct()
    actual = lines_of_months(fact, distinct, "forecast_month").groupBy("stock_code", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("quantity").cast("bigint").alias("actual")
    )
    joined = distinct.withColumn("month", F.trunc("forecast_month", "month")).join(actual, ["stock_code", "month"], "left").join(
        products.select("stock_code", "description"), "stock_code", "left"
    )
    act = F.coalesce(F.col("actual"), F.lit(0).cast("bigint"))
    abs_err = F.abs(F.col("predicted_quantity") - act).cast("bigint")
    pct = F.when(act > 0, abs_err.cast("double") / act.cast("double") * 100.0)
    return joined.select(
        "stock_code", "description", "forecast_month", "predicted_quantity",
        act.alias("actual_quantity"), abs_err.alias("abs_error"), pct.alias("pct_error"),
    )


def _count_rows(df: DataFrame | None, key: str | None = None) -> tuple[int, int]:
    if df is None:
        return 0, 0
    aggs = [F.count(F.lit(1)).alias("rows")]
    if key:
        aggs.append(F.countDistinct(key).alias("keys"))
    row = df.agg(*aggs).first()
    return int(row["rows"]), int(row["keys"]) if key else 0


def dashboard_kpis(
    valid: DataFrame,
    product_forecasts: DataFrame | None,
    customer_forecasts: DataFrame | None,
    segments: DataFrame | None,
    rules: DataFrame | None,
    as_of: dt.date,
) -> DataFrame:
    """KPI rows of a run; an analysis with no rows adds none."""
    spark = valid.sparkSession
    general = valid.agg(
        F.countDistinct("customer_id").alias("c"), F.countDistinct("stock_code").alias("p"),
        round_half_even(F.sum("amount"), 2).alias("s"),
    ).first()
    rows = [
        ("Total Customers", float(general["c"]), KPI_GENERAL),
        ("Total Products", float(general["p"]), KPI_GENERAL),
        ("Total Sales", float(general["s"] or 0.0), KPI_GENERAL),
    ]
    n, k = _count_rows(product_forecasts, "stock_code")
    if n:
        rows += [("Product Forecasts", float(n), KPI_PREDICTIONS), ("Products With Forecast", float(k), KPI_PREDICTIONS)]
    n, k = _count_rows(customer_forecasts, "customer_id")
    if n:
        rows += [("Customer Forecasts", float(n), KPI_PREDICTIONS), ("Customers With Forecast", float(k), KPI_PREDICTIONS)]
    n, k = _count_rows(segments, "cluster_id")
    if n:
        rows += [("Segmented Customers", float(n), KPI_CLUSTERING), ("Clusters", float(k), KPI_CLUSTERING)]
    n, _ = _count_rows(rules)
    if n:
        rows += [("Association Rules", float(n), KPI_RECOMMENDATIONS)]
    return spark.createDataFrame([(a, b, c, as_of) for a, b, c in rows], KPI_SCHEMA)


def run_summary(
    spark,
    product_forecasts: DataFrame | None,
    customer_forecasts: DataFrame | None,
    rules: DataFrame | None,
    segments: DataFrame | None,
    horizon: int = 12,
) -> DataFrame:
    """Row and key counts of the four results; zeros for what did not run."""
    pr, pk = _count_rows(product_forecasts, "stock_code")
    cr, ck = _count_rows(customer_forecasts, "customer_id")
    rr, _ = _count_rows(rules)
    sr, sk = _count_rows(segments, "cluster_id")
    return spark.createDataFrame(
        [(pr, pk, cr, ck, rr, sr, sk, horizon)],
        "product_forecast_rows bigint, products_forecast bigint, customer_forecast_rows bigint, "
        "customers_forecast bigint, rules bigint, segmented_customers bigint, clusters bigint, horizon int",
    )


def customer_forecast_vs_actual(forecasts: DataFrame, fact: DataFrame) -> DataFrame:
    """Stored spend forecasts against actual spend of their month (all fact
    lines, returns subtract). Identical forecast rows merge; actuals are
    aggregated by customer and month before the join."""
    distinct = forecasts.select("customer_id", "forecast_month", "predicted_amount").distinct()
    actual = lines_of_months(fact, distinct, "forecast_month").groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("actual")
    )
    joined = distinct.withColumn("month", F.trunc("forecast_month", "month")).join(actual, ["customer_id", "month"], "left")
    act = F.coalesce(F.col("actual"), F.lit(0.0))
    abs_err = F.abs(F.col("predicted_amount") - act)
    pct = F.when(act > 0, abs_err / act * 100.0)
    return joined.select(
        "customer_id", "forecast_month", "predicted_amount",
        act.alias("actual_amount"), abs_err.alias("abs_error"), pct.alias("pct_error"),
    )


def kpi_trend(snapshots: DataFrame) -> DataFrame:
    """Change of every KPI since the last earlier day that has it.

    Of a day written more than once, only the latest write counts, as a whole.
    """
    latest = snapshots.groupBy("updated_on").agg(F.max("written_at").alias("written_at"))
    days = snapshots.join(latest, ["updated_on", "written_at"]).select("kpi_name", "category", "updated_on", "value").distinct()
    by_day = Window.partitionBy("kpi_name").orderBy("updated_on")
    change = F.col("value") - F.col("previous_value")
    return (days.withColumn("previous_on", F.lag("updated_on").over(by_day))
            .withColumn("previous_value", F.lag("value").over(by_day))
            .select("kpi_name", "category", "updated_on", "value", "previous_on", "previous_value", change.alias("change"),
                    F.when(F.col("previous_value") != 0, 100 * change / F.col("previous_value")).alias("pct_change")))
