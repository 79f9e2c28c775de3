"""The nightly scoring run and the jobs that publish its results.

Every chosen analysis is computed in full, and every result table, the day's KPIs
included, is written as a new version that no reader sees yet. One switch then makes all of them
current. A run that fails or stops before it leaves the stored tables as they were.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import reports as R
from tillroll.operators import segments as G
from tillroll.operators.basket import rule_table
from tillroll.operators.sales import valid_sales
from tillroll.plans import forecast_jobs, inputs as I, star_jobs
from tillroll.plans.forecast_jobs import CUTOFF
from tillroll.plans.rule_store import mine_rules_of, rules_of_star, rules_to_publish
from tillroll.plans.segment_jobs import NAMED_SEGMENTS_SQL, segments_of
from tillroll.plans.sql_fragments import ASSIGNED_POINTS, SALES_FACT
from tillroll.session import new_work_dir, shared_dir
from tillroll.sources import sinks
from tillroll.sources.stage import materialize

PRODUCT_FORECASTS = "product_forecasts"
CUSTOMER_FORECASTS = "customer_forecasts"
RULES = "association_rules"
SEGMENTS = "customer_segments"
CLUSTER_SUMMARY = "cluster_summary"
KPIS = "kpis"

ALL_ANALYSES = ("product_forecasts", "customer_forecasts", "association_rules", "segmentation")

VIEW_NAMES = ("customer_metrics", "cluster_monthly_sales", "cluster_product_sales", "forecast_vs_actual")


@dataclass
class StoredTables:
    """Where results live, and optional seed tables for a first run."""

    results_dir: str
    seeds: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.results_dir.rstrip('/')}/{name}"


@dataclass
class RunResult:
    product_forecasts: DataFrame | None = None
    customer_forecasts: DataFrame | None = None
    rules: DataFrame | None = None
    segments: DataFrame | None = None
    cluster_summary: DataFrame | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)
    views: DataFrame | None = None
    kpis: DataFrame | None = None
    summary: DataFrame | None = None


def _stored(spark: SparkSession, stored: StoredTables, name: str) -> DataFrame | None:
    current = sinks.read_current(spark, stored.path(name))
    return stored.seeds.get(name) if current is None else current


def dashboard_tables(
    s: I.Star, segments: DataFrame | None, stored_segments: DataFrame | None, forecasts: DataFrame | None,
) -> dict[str, DataFrame]:
    """What the dashboard views show, as far as the run can back them.

    The two cluster views need segments of this run. Customer metrics also come
    from stored segments (of their latest day), the accuracy view from the
    product forecast table of this run."""
    made = {}
    if segments is not None:
        made["cluster_monthly_sales"] = R.cluster_monthly_sales(s.fact, segments)
        made["cluster_product_sales"] = R.cluster_product_sales(s.fact, segments, s.products)
    elif stored_segments is not None:
        latest = stored_segments.agg(F.max("updated_on")).first()[0]
        segments = stored_segments.filter(F.col("updated_on") == F.lit(latest))
    if segments is not None:
        made["customer_metrics"] = R.customer_metrics(segments, s.customers)
    if forecasts is not None:
        made["forecast_vs_actual"] = R.forecast_vs_actual(forecasts, s.fact, s.products)
    return made


def publish_views(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Create or replace a catalog view over each written table, which later
    sessions on the same catalog can read, and report their sizes."""
    for name, path in paths.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    rows = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def run_scoring(
    spark: SparkSession,
    s: I.Star,
    stored: StoredTables,
    forecast_models: DataFrame | None,
    segment_model: G.SegmentModel | None,
    analyses: tuple[str, ...] = ALL_ANALYSES,
    as_of: dt.date | None = None,
    cutoff: dt.date = CUTOFF,
    sales: list[str] | None = None,
    mine: Callable[[], DataFrame] | None = None,
) -> RunResult:
    """Run the chosen analyses over a star and publish their results.

    ``sales`` names the batches that the star holds. Published rules of the same sales
    are reused as they are; otherwise ``mine`` gives the rules, by default from all baskets."""
    unknown = set(analyses) - set(ALL_ANALYSES)
    if unknown:
        raise ValueError(f"unknown analyses: {sorted(unknown)}")
    as_of = as_of or dt.date.today()
    shared_dir(spark)
    valid = valid_sales(s.fact)
    if s.figures is None:
        units, spend = forecast_jobs.monthly_units(valid), forecast_jobs.monthly_spend(valid)
    else:
        units, spend = forecast_jobs.stored_monthly_units(s.figures), forecast_jobs.stored_monthly_spend(s.figures)
    out, rule_tables = RunResult(), {}
    # 1. Compute everything; nothing stored changes yet.
    if "product_forecasts" in analyses:
        out.product_forecasts = materialize(forecast_jobs.product_forecasts(units, forecast_models))
    if "customer_forecasts" in analyses:
        out.customer_forecasts = materialize(forecast_jobs.customer_forecasts(spend, forecast_models))
    if "association_rules" in analyses:
        mine = mine or (lambda: mine_rules_of(valid))
        out.rules, rule_tables = rules_to_publish(spark, stored.results_dir.rstrip("/"), sales, as_of, mine)
    if "segmentation" in analyses and segment_model is not None:
        out.segments = materialize(segments_of(valid, s.customers, segment_model, as_of))
        out.cluster_summary = materialize(G.cluster_summary(out.segments, as_of))
    kpis = R.dashboard_kpis(valid, out.product_forecasts, out.customer_forecasts, out.segments, out.rules, as_of)
    # 2. Write new versions beside the stored tables.
    new: dict[str, DataFrame] = dict(rule_tables)

    def merge(name: str, rows: DataFrame, date_col: str, keys: list[str] | None = None) -> None:
        new[name] = sinks.merge_from(rows, _stored(spark, stored, name), date_col, cutoff, keys)

    if out.product_forecasts is not None:
        rows = out.product_forecasts.select("stock_code", "forecast_month", "predicted_quantity")
        merge(PRODUCT_FORECASTS, rows, "forecast_month", ["stock_code"])
    if out.customer_forecasts is not None:
        rows = out.customer_forecasts.select("customer_id", "forecast_month", "predicted_amount")
        merge(CUSTOMER_FORECASTS, rows, "forecast_month", ["customer_id"])
    if out.segments is not None:
        merge(SEGMENTS, out.segments, "updated_on")
        new[CLUSTER_SUMMARY] = out.cluster_summary
    new[KPIS] = sinks.merge_day(kpis, _stored(spark, stored, KPIS), "updated_on", as_of)
    stored_segments = None if SEGMENTS in new else _stored(spark, stored, SEGMENTS)
    staged = {name: sinks.stage_version(rows, stored.path(name)) for name, rows in new.items()}
    out.tables = {name: spark.read.schema(new[name].schema).parquet(path) for name, path in staged.items()}
    out.kpis = out.tables.pop(KPIS)
    out.summary = R.run_summary(spark, out.product_forecasts, out.customer_forecasts, out.rules, out.segments)
    shown = dashboard_tables(s, out.segments, stored_segments, out.tables.get(PRODUCT_FORECASTS))
    views = {name: sinks.stage_version(rows, stored.path(name)) for name, rows in shown.items()}
    # 3. Switch to all of them at once, then point the views to them.
    sinks.switch_versions(spark, stored.results_dir.rstrip("/"), staged | views)
    out.views = publish_views(spark, views)
    return out


# ---------------------------------------------------------------- jobs


def _star_and_models(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> tuple[I.Star, DataFrame, G.SegmentModel | None]:
    s = star_jobs.read_star(spark, star_dir) if star_dir else I.star_of(spark, data_dir)
    models = I.table(spark, data_dir, "forecast_models")
    seg = G.load_segment_model(I.table(spark, data_dir, "segment_models"), I.table(spark, data_dir, "segment_centroids"))
    return s, models, seg


def _seeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        PRODUCT_FORECASTS: I.table(spark, data_dir, "prior_product_forecasts"),
        CUSTOMER_FORECASTS: I.table(spark, data_dir, "prior_customer_forecasts"),
        KPIS: I.table(spark, data_dir, "kpi_history"),
    }


def nightly_scoring_run(
    spark: SparkSession, data_dir: str, analyses: tuple[str, ...] = ALL_ANALYSES,
    as_of: dt.date | None = None, cutoff: dt.date = CUTOFF, results_dir: str | None = None,
    star_dir: str | None = None,
) -> DataFrame:
    """The scoring entry point; returns the run summary. ``star_dir`` names a
    stored star to score from, instead of the raw export."""
    s, models, seg = _star_and_models(spark, data_dir, star_dir)
    stored = StoredTables(results_dir or new_work_dir(spark, "results"), _seeds(spark, data_dir))
    if star_dir is None:
        sales, mine = [star_jobs.batch_id_of(I.clean_lines(spark, data_dir))], None
    else:
        sales, mine = star_jobs.loaded_batches(spark, star_dir), lambda: rules_of_star(spark, star_dir, stored.results_dir)
    return run_scoring(spark, s, stored, models, seg, analyses, as_of, cutoff, sales, mine).summary


def daily_load_and_score(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 4, 4), cutoff: dt.date = CUTOFF,
    star_dir: str | None = None, results_dir: str | None = None,
) -> DataFrame:
    """The whole daily run: load the later export into the stored star, score
    all analyses from it, publish everything and return the day's KPIs.

    The star is first built from the full export if the folder holds none. A
    repeated run finds its batch loaded and its rules mined, and changes nothing.
    """
    star_dir = star_dir or new_work_dir(spark, "star")
    star_jobs.ensure_star(spark, data_dir, star_dir)
    star_jobs.load_batch(I.clean_lines(spark, data_dir, I.LATE_LINES), star_dir)
    s, models, seg = _star_and_models(spark, data_dir, star_dir)
    stored = StoredTables(results_dir or new_work_dir(spark, "results"), _seeds(spark, data_dir))
    result = run_scoring(
        spark, s, stored, models, seg, ALL_ANALYSES, as_of, cutoff, star_jobs.loaded_batches(spark, star_dir),
        lambda: rules_of_star(spark, star_dir, stored.results_dir))
    return result.kpis.filter(F.col("updated_on") == F.lit(as_of)).select("kpi_name", "value", "category", "updated_on")


def publish_dashboard_views(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Run forecasts and segmentation, then create the four views; returns
    their names and sizes."""
    s, models, seg = _star_and_models(spark, data_dir)
    stored = StoredTables(new_work_dir(spark, "results"), _seeds(spark, data_dir))
    result = run_scoring(spark, s, stored, models, seg, ("product_forecasts", "segmentation"), as_of)
    return result.views


def replace_product_forecasts(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF, results_dir: str | None = None,
) -> DataFrame:
    """Stored product forecasts before the cutoff plus the new run's rows."""
    new = forecast_jobs.score_product_forecasts(spark, data_dir).select("stock_code", "forecast_month", "predicted_quantity")
    target = f"{results_dir or new_work_dir(spark, 'results')}/{PRODUCT_FORECASTS}"
    prior = I.table(spark, data_dir, "prior_product_forecasts")
    return sinks.replace_from(materialize(new), target, "forecast_month", cutoff, prior, ["stock_code"])


def replace_customer_forecasts(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF, results_dir: str | None = None,
) -> DataFrame:
    """Stored customer forecasts before the cutoff plus the new run's rows."""
    new = forecast_jobs.score_customer_forecasts(spark, data_dir).select("customer_id", "forecast_month", "predicted_amount")
    target = f"{results_dir or new_work_dir(spark, 'results')}/{CUSTOMER_FORECASTS}"
    prior = I.table(spark, data_dir, "prior_customer_forecasts")
    return sinks.replace_from(materialize(new), target, "forecast_month", cutoff, prior, ["customer_id"])


def _all_results(spark: SparkSession, data_dir: str, as_of: dt.date):
    s, models, seg = _star_and_models(spark, data_dir)
    valid = valid_sales(s.fact)
    shared_dir(spark)
    pf = materialize(forecast_jobs.product_forecasts(forecast_jobs.monthly_units(valid), models))
    cf = materialize(forecast_jobs.customer_forecasts(forecast_jobs.monthly_spend(valid), models))
    rules = materialize(rule_table(mine_rules_of(valid), as_of))
    segs = materialize(segments_of(valid, s.customers, seg, as_of)) if seg is not None else None
    return valid, pf, cf, rules, segs


def dashboard_kpis(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """KPI rows of a full scoring run."""
    as_of = as_of or dt.date.today()
    valid, pf, cf, rules, segs = _all_results(spark, data_dir, as_of)
    return R.dashboard_kpis(valid, pf, cf, segs, rules, as_of)


def refresh_kpis(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, results_dir: str | None = None,
) -> DataFrame:
    """Replace the run day's snapshot in the KPI history (default day: the
    history's latest)."""
    history = I.table(spark, data_dir, "kpi_history")
    if as_of is None:
        as_of = history.agg(F.max("updated_on").alias("d")).first()["d"] or dt.date.today()
    valid, pf, cf, rules, segs = _all_results(spark, data_dir, as_of)
    kpis = R.dashboard_kpis(valid, pf, cf, segs, rules, as_of)
    target = f"{results_dir or new_work_dir(spark, 'results')}/{KPIS}"
    return sinks.replace_day(kpis, target, "updated_on", as_of, history)


def run_summary(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Counts of the four results of a full scoring run."""
    _, pf, cf, rules, segs = _all_results(spark, data_dir, as_of or dt.date.today())
    return R.run_summary(spark, pf, cf, rules, segs)


def _segments(spark: SparkSession, data_dir: str, star_dir: str | None) -> tuple[I.Star, DataFrame]:
    s = star_jobs.read_star(spark, star_dir) if star_dir else I.star_of(spark, data_dir)
    seg = G.load_segment_model(I.table(spark, data_dir, "segment_models"), I.table(spark, data_dir, "segment_centroids"))
    if seg is None:
        raise LookupError("no segmentation model is stored")
    shared_dir(spark)
    segs = materialize(segments_of(valid_sales(s.fact), s.customers, seg, dt.date.today()))
    return s, segs


def customer_metrics(spark: SparkSession, data_dir: str, star_dir: str | None = None) -> DataFrame:
    """Activity status and value tier per segmented customer."""
    s, segs = _segments(spark, data_dir, star_dir)
    return R.customer_metrics(segs, s.customers)


def approx_value_segments(spark: SparkSession, data_dir: str, star_dir: str | None = None) -> DataFrame:
    """Value tiers from approximate percentiles."""
    _, segs = _segments(spark, data_dir, star_dir)
    return R.approx_value_segments(segs)


def cluster_monthly_sales(spark: SparkSession, data_dir: str, star_dir: str | None = None) -> DataFrame:
    """Monthly sales per segment over all fact lines."""
    s, segs = _segments(spark, data_dir, star_dir)
    return R.cluster_monthly_sales(s.fact, segs)


def approx_cluster_monthly_buyers(spark: SparkSession, data_dir: str, star_dir: str | None = None) -> DataFrame:
    """Monthly buyers per segment, estimated."""
    s, segs = _segments(spark, data_dir, star_dir)
    return R.approx_cluster_monthly_buyers(s.fact, segs)


def cluster_product_sales(spark: SparkSession, data_dir: str, star_dir: str | None = None) -> DataFrame:
    """Per segment and product sales over all fact lines."""
    s, segs = _segments(spark, data_dir, star_dir)
    return R.cluster_product_sales(s.fact, segs, s.products)


def forecast_vs_actual(spark: SparkSession, data_dir: str, star_dir: str | None = None) -> DataFrame:
    """Stored product forecasts against actual net units. Of a stored star, only lines near
    the months of the forecasts are read."""
    s = star_jobs.read_star(spark, star_dir) if star_dir else I.star_of(spark, data_dir)
    return R.forecast_vs_actual(I.table(spark, data_dir, "prior_product_forecasts"), s.fact, s.products)


def customer_forecast_vs_actual(spark: SparkSession, data_dir: str, star_dir: str | None = None) -> DataFrame:
    """Stored customer spend forecasts against actual monthly spend."""
    fact = star_jobs.read_star(spark, star_dir).fact if star_dir else I.fact(spark, data_dir)
    return R.customer_forecast_vs_actual(I.table(spark, data_dir, "prior_customer_forecasts"), fact)


def export_segment_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write each customer's RFM and cluster as CSV; return the file read back."""
    from tillroll.plans.segment_jobs import assign_clusters

    path = path or new_work_dir(spark, "segment-csv")
    sinks.export_csv(assign_clusters(spark, data_dir), path)
    schema = "customer_id bigint, recency int, frequency bigint, monetary double, cluster_id int"
    return spark.read.option("header", True).option("escape", '"').schema(schema).csv(path)


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of every dashboard KPI."""
    return R.kpi_trend(I.table(spark, data_dir, "kpi_snapshots"))


# ---------------------------------------------------------------- SQL statements of the jobs

KPI_CHANGES_SQL = """
WITH days AS (
  SELECT DISTINCT kpi_name, category, updated_on, value FROM kpi_snapshots s
  WHERE written_at = (SELECT max(written_at) FROM kpi_snapshots x WHERE x.updated_on = s.updated_on)
),
pairs AS (
  SELECT *, lag(updated_on) OVER w AS previous_on, lag(value) OVER w AS previous_value
  FROM days WINDOW w AS (PARTITION BY kpi_name ORDER BY updated_on)
)
SELECT kpi_name, category, updated_on, value, previous_on, previous_value, value - previous_value AS change,
  CASE WHEN previous_value <> 0 THEN 100 * (value - previous_value) / previous_value END AS pct_change
FROM pairs
"""

EXPORTED_SEGMENT_ROWS_SQL = f"""
SELECT customer_id, recency, frequency, monetary, CAST(cluster_id AS INT) AS cluster_id FROM ({ASSIGNED_POINTS}) a
"""

CLUSTER_MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', f.sale_date) AS DATE) AS month, CAST(s.cluster_id AS INT) AS cluster_id,
  any_value(s.cluster_name) AS cluster_name, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS active_customers,
  sum(f.quantity * f.unit_price) AS total_sales, avg(f.quantity * f.unit_price) AS avg_sale,
  CAST(count(*) AS BIGINT) AS transactions
FROM ({SALES_FACT}) f JOIN ({NAMED_SEGMENTS_SQL}) s ON f.customer_id = s.customer_id
GROUP BY 1, 2
"""

CUSTOMER_FORECAST_ACCURACY_SQL = f"""
WITH fc AS (SELECT DISTINCT customer_id, forecast_month, predicted_amount FROM prior_customer_forecasts),
actual AS (
  SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(quantity * unit_price) AS amount
  FROM ({SALES_FACT}) f GROUP BY ALL
)
SELECT fc.customer_id, fc.forecast_month, fc.predicted_amount,
  coalesce(a.amount, 0.0) AS actual_amount,
  abs(fc.predicted_amount - coalesce(a.amount, 0.0)) AS abs_error,
  CASE WHEN coalesce(a.amount, 0.0) > 0 THEN abs(fc.predicted_amount - a.amount) / a.amount * 100 END AS pct_error
FROM fc LEFT JOIN actual a ON fc.customer_id = a.customer_id AND fc.forecast_month = a.month
"""
