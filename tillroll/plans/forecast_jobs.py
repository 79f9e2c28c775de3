"""Forecast jobs: monthly series, stored-model scoring, fallbacks, checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import forecast as T
from tillroll.operators import sales as S
from tillroll.operators import star
from tillroll.operators.order_search import forecast_selected, search_orders
from tillroll.plans import inputs as I
from tillroll.plans import star_jobs
from tillroll.plans.sql_fragments import MONTHLY_SPEND, MONTHLY_UNITS, SALES_FACT, VALID_SALES
from tillroll.session import new_work_dir, shared_dir
from tillroll.sources import model_store, sinks
from tillroll.sources.stage import materialize

HORIZON = 12
MIN_KEYS = 5
PRODUCT_POOL = 30
CUSTOMER_POOL = 20
SERIES_PER_TASK = 2_000
BACKTEST_CUTOFF = dt.date(2025, 1, 1)
CUTOFF = dt.date(2025, 1, 1)


def monthly_units(valid: DataFrame) -> DataFrame:
    """Units per product and month (observed months only)."""
    return valid.groupBy("stock_code", "month").agg(F.sum("quantity").cast("bigint").alias("units"))


def monthly_spend(valid: DataFrame) -> DataFrame:
    """Spend per customer and month (observed months only)."""
    return valid.groupBy("customer_id", "month").agg(F.sum("amount").alias("amount"))


def stored_monthly_units(figures: DataFrame) -> DataFrame:
    """``monthly_units`` from the monthly figures of a stored star."""
    return figures.filter("target = 'product'").select(F.col("series_key").alias("stock_code"), "month", "units")


def stored_monthly_spend(figures: DataFrame) -> DataFrame:
    """``monthly_spend`` from the monthly figures of a stored star."""
    return figures.filter("target = 'customer'").select(F.col("series_key").cast("bigint").alias("customer_id"), "month", "amount")


def product_models(models: DataFrame) -> DataFrame:
    return T.select_model_rows(models.filter(F.col("target") == "product"))


def customer_models(models: DataFrame) -> DataFrame:
    return by_customer_id(T.select_model_rows(models.filter(F.col("target") == "customer")))


def by_customer_id(chosen: DataFrame) -> DataFrame:
    """Customer models keyed by number; keys that are none are left out."""
    return chosen.withColumn("series_key", F.expr("try_cast(series_key AS BIGINT)")).filter(
        F.col("series_key").isNotNull()
    )


def product_forecasts(monthly: DataFrame, models: DataFrame, horizon: int = HORIZON, min_keys: int = MIN_KEYS) -> DataFrame:
    """Stored-model unit forecasts for every product, topped up with fallbacks,
    from ``monthly_units``."""
    arrays = T.series_arrays(monthly, "stock_code", "units")
    shared_dir(monthly.sparkSession)
    modelled = materialize(T.product_model_forecast(arrays, product_models(models), horizon))
    fallback = T.product_fallback_forecast(monthly, horizon).withColumn("source", F.lit("fallback"))
    totals = monthly.groupBy("stock_code").agg(F.sum("units").alias("units"))
    ranked = S.top_by(totals, "stock_code", "units", PRODUCT_POOL)
    return T.top_up_forecasts(modelled, fallback, ranked, "stock_code", min_keys)


def customer_forecasts(monthly: DataFrame, models: DataFrame, horizon: int = HORIZON, min_keys: int = MIN_KEYS) -> DataFrame:
    """Stored-model spend forecasts for every customer, topped up with fallbacks,
    from ``monthly_spend``."""
    arrays = T.series_arrays(monthly, "customer_id", "amount")
    shared_dir(monthly.sparkSession)
    modelled = materialize(T.customer_model_forecast(arrays, customer_models(models), horizon))
    fallback = T.customer_fallback_forecast(monthly, horizon).withColumn("source", F.lit("fallback"))
    totals = monthly.groupBy("customer_id").agg(F.sum("amount").alias("amount"))
    ranked = S.top_by(totals, "customer_id", "amount", CUSTOMER_POOL)
    return T.top_up_forecasts(modelled, fallback, ranked, "customer_id", min_keys)


# ---------------------------------------------------------------- jobs


def fill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled monthly units per product."""
    return T.fill_months(monthly_units(I.valid(spark, data_dir)), "stock_code", "units")


def trailing_mean(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Mean units over each product's last six observed months."""
    means = T.trailing_mean(monthly_units(I.valid(spark, data_dir)), "stock_code", "units", n)
    return means.select("stock_code", F.col("mean_value").alias("mean_units"), "months_used", "last_month")


def product_fallback_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month fallback unit forecast of every product."""
    return T.product_fallback_forecast(monthly_units(I.valid(spark, data_dir)), HORIZON, 0.15, 42)


def customer_fallback_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month fallback spend forecast of every customer."""
    return T.customer_fallback_forecast(monthly_spend(I.valid(spark, data_dir)), HORIZON, 0.10, 42)


def select_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's stored model of its latest run."""
    return T.select_models(I.table(spark, data_dir, "forecast_models"))


def _published(rows: DataFrame, results_dir: str | None, name: str, columns: list[str], cutoff: dt.date) -> DataFrame:
    """``rows``, after they took the place of stored ones from the cutoff on."""
    if results_dir is None:
        return rows
    rows = materialize(rows, "forecasts")
    target = f"{results_dir.rstrip('/')}/{name}"
    sinks.replace_from(rows.select(*columns), target, "forecast_month", cutoff, keys=columns[:1])
    return rows


def score_product_forecasts(
    spark: SparkSession, data_dir: str, star_dir: str | None = None, results_dir: str | None = None,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Twelve-month unit forecasts from stored models, with top-up.

    With ``star_dir``, from the monthly figures of that stored star. With
    ``results_dir``, they also replace the rows stored there from the cutoff on."""
    figures = star_jobs.read_star(spark, star_dir).figures if star_dir else None
    monthly = monthly_units(I.valid(spark, data_dir)) if figures is None else stored_monthly_units(figures)
    rows = product_forecasts(monthly, I.table(spark, data_dir, "forecast_models"))
    return _published(rows, results_dir, "product_forecasts", ["stock_code", "forecast_month", "predicted_quantity"], cutoff)


def score_customer_forecasts(
    spark: SparkSession, data_dir: str, star_dir: str | None = None, results_dir: str | None = None,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Twelve-month spend forecasts from stored models, with top-up. ``star_dir`` and
    ``results_dir`` as for products."""
    figures = star_jobs.read_star(spark, star_dir).figures if star_dir else None
    monthly = monthly_spend(I.valid(spark, data_dir)) if figures is None else stored_monthly_spend(figures)
    rows = customer_forecasts(monthly, I.table(spark, data_dir, "forecast_models"))
    return _published(rows, results_dir, "customer_forecasts", ["customer_id", "forecast_month", "predicted_amount"], cutoff)


def next_month_product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-month-ahead units for every product, with report label."""
    lines = I.clean_lines(spark, data_dir)
    valid = S.valid_sales(star.fact_sales(lines, with_line_id=False))
    arrays = T.series_arrays(monthly_units(valid), "stock_code", "units")
    models = product_models(I.table(spark, data_dir, "forecast_models"))
    f = T.next_month_forecast(arrays, models, "stock_code", "product")
    out = S.enrich(f, star.dim_product(lines), "stock_code", "description", F.col("stock_code"))
    return out.select("stock_code", "description", "forecast_month", "report_month", "predicted_quantity")


def next_month_customer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-month-ahead spend for every customer, with report label."""
    lines = I.clean_lines(spark, data_dir)
    valid = S.valid_sales(star.fact_sales(lines, with_line_id=False))
    arrays = T.series_arrays(monthly_spend(valid), "customer_id", "amount")
    models = customer_models(I.table(spark, data_dir, "forecast_models"))
    f = T.next_month_forecast(arrays, models, "customer_id", "customer")
    out = S.enrich(f, star.dim_customer(lines), "customer_id", "country", F.lit("Unknown"))
    return out.select("customer_id", "country", "forecast_month", "report_month", "predicted_amount")


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed monthly units and forecast points of every forecast product."""
    lines = I.clean_lines(spark, data_dir)
    valid = S.valid_sales(star.fact_sales(lines, with_line_id=False))
    forecasts = product_forecasts(monthly_units(valid), I.table(spark, data_dir, "forecast_models"))
    keys = forecasts.select("stock_code").distinct()
    actual = monthly_units(valid).join(keys, "stock_code", "left_semi").select(
        "stock_code", "month", F.lit("actual").alias("kind"), F.col("units").cast("double").alias("value")
    )
    points = forecasts.select(
        "stock_code", F.col("forecast_month").alias("month"), F.lit("forecast").alias("kind"),
        F.col("predicted_quantity").cast("double").alias("value"),
    )
    both = actual.unionByName(points)
    out = S.enrich(both, star.dim_product(lines), "stock_code", "description", F.col("stock_code"))
    return out.select("stock_code", "month", "kind", "value", "description")


def fallback_backtest(spark: SparkSession, data_dir: str, cutoff: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    """Fallback forecasts from sales before ``cutoff`` against actual net units."""
    fact = I.fact(spark, data_dir)
    valid = S.valid_sales(fact)
    train = valid.filter(F.col("sale_date") < F.lit(cutoff))
    forecast = T.product_fallback_forecast(monthly_units(train), HORIZON, jitter=0.0, seed=42)
    last_month = fact.agg(F.max(F.trunc("sale_date", "month")).alias("m")).first()["m"]
    forecast = forecast.filter(F.col("forecast_month") <= F.lit(last_month))
    out = T.compare_with_actual(forecast, T.actual_units(fact))
    return out.select("stock_code", "forecast_month", "predicted_quantity", "actual_quantity", "abs_error", "pct_error")


def product_model_backtest(spark: SparkSession, data_dir: str, cutoff: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    """Holdout check of the stored product models, per model kind.

    Each product's model is chosen as in scoring, among runs trained
    through a month before ``cutoff``; it forecasts from its own history
    up to its trained_through. Points from the cutoff month to the last
    month of the fact are compared with actual net units (returns
    subtract), the window of ``fallback_backtest``.
    """
    fact = I.fact(spark, data_dir)
    valid = S.valid_sales(fact)
    models = I.table(spark, data_dir, "forecast_models")
    chosen = product_models(models.filter(F.col("trained_through") < F.lit(cutoff)))
    arrays = T.series_arrays(monthly_units(valid), "stock_code", "units")
    forecast = T.product_model_forecast(arrays, chosen, HORIZON)
    last_month = fact.agg(F.max(F.trunc("sale_date", "month")).alias("m")).first()["m"]
    window = forecast.filter(
        (F.col("forecast_month") >= F.trunc(F.lit(cutoff), "month")) & (F.col("forecast_month") <= F.lit(last_month))
    )
    kinds = chosen.select(F.col("series_key").alias("stock_code"), T.model_kind(F.col("seasonal_order")).alias("model_kind"))
    points = T.compare_with_actual(window, T.actual_units(fact)).join(kinds, "stock_code")
    return T.backtest_by_kind(points)


# ---------------------------------------------------------------- training


def train_models(
    arrays: DataFrame, key: str, target: str, model_dir: str, trained_at: dt.datetime | None = None,
    max_fits: int = 5,
) -> DataFrame:
    """Fit the candidates of every key, append the run to the model store
    and return each key's selected model (with its parameters)."""
    from tillroll.operators.sarima import fit_seasonal_candidates

    candidates = fit_seasonal_candidates(arrays, key, target, trained_at, max_fits)
    model_store.save_forecast_models(candidates, model_dir)
    stored = model_store.read_forecast_models(arrays.sparkSession, model_dir)
    chosen = T.select_model_rows(stored.filter(F.col("target") == target))
    return chosen.select(
        "target", "series_key", "model_id", "candidate", "arima_order", "seasonal_order", "params", "aic",
        "trained_through", "trained_at",
    )


def train_product_forecast_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit seasonal candidates to every product's monthly units and store
    one model per product."""
    arrays = T.series_arrays(monthly_units(I.valid(spark, data_dir)), "stock_code", "units")
    return train_models(arrays, "stock_code", "product", model_dir or new_work_dir(spark, "forecast-models"))


def train_customer_spend_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit seasonal candidates to every customer's monthly spend and store
    one model per customer."""
    arrays = T.series_arrays(monthly_spend(I.valid(spark, data_dir)), "customer_id", "amount")
    return train_models(arrays, "customer_id", "customer", model_dir or new_work_dir(spark, "forecast-models"))


def retrain_and_forecast(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit models for every product and customer, store them, and forecast the
    next twelve months of each key from its stored model.

    ``model_dir`` keeps the models; without one they go to a fresh folder. One
    row per target, key and month, with the order and coefficients of the
    model behind it. A key with a single month has a constant model.
    """
    model_dir = model_dir or new_work_dir(spark, "forecast-models")
    valid = I.valid(spark, data_dir)
    trained_at = dt.datetime.now().replace(microsecond=0)
    jobs = (
        ("product", "stock_code", monthly_units(valid), "units", T.product_model_forecast, "predicted_quantity"),
        ("customer", "customer_id", monthly_spend(valid), "amount", T.customer_model_forecast, "predicted_amount"),
    )
    results = []
    for target, key, monthly, value, forecast, predicted in jobs:
        arrays = materialize(T.series_arrays(monthly, key, value), "series")  # read to fit and to forecast
        # Series are small to store and long to fit: files of a useful size would keep few tasks busy.
        spread = arrays.repartition(1 + arrays.count() // SERIES_PER_TASK)
        chosen = materialize(train_models(spread, key, target, model_dir, trained_at), "models")
        terms = chosen.select(
            "series_key", "arima_order", "seasonal_order", F.col("params.intercept").alias("intercept"),
            F.col("params.seasonal_ar").alias("seasonal_ar"), F.col("params.seasonal_ma").alias("seasonal_ma"))
        points = forecast(arrays, by_customer_id(chosen) if target == "customer" else chosen, HORIZON).select(
            F.lit(target).alias("target"), F.col(key).cast("string").alias("series_key"), "forecast_month",
            F.col(predicted).cast("double").alias("predicted"))
        results.append(points.join(terms, "series_key").select(*points.columns, *terms.columns[1:]))
    return results[0].unionByName(results[1])


def _all_series(spark: SparkSession, data_dir: str, star_dir: str | None) -> DataFrame:
    """``(target, series_key, values, last_month)`` of every product (units) and customer (spend)."""
    figures = star_jobs.read_star(spark, star_dir).figures if star_dir else S.monthly_figures(I.valid(spark, data_dir))
    monthly = figures.select(F.struct("target", "series_key").alias("series"), "month",
                             F.coalesce(F.col("units").cast("double"), "amount").alias("value"))
    series = materialize(T.series_arrays(monthly, "series", "value").select("series.*", "values", "last_month"), "series")
    return series.repartition(1 + series.count() // SERIES_PER_TASK)


def search_model_orders(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, star_dir: str | None = None,
) -> DataFrame:
    """Fit all 64 orders of the seasonal ARIMA grid to the months of every product and
    customer, and store the best of each series in ``model_dir``."""
    fits = materialize(search_orders(_all_series(spark, data_dir, star_dir)), "orders")
    model_store.save_selected_orders(fits.filter("selected"), model_dir or new_work_dir(spark, "forecast-models"))
    return fits


def forecast_selected_orders(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, star_dir: str | None = None,
) -> DataFrame:
    """The next twelve months of every product and customer, from the order stored for
    each. Orders are searched first if ``model_dir`` holds none."""
    model_dir = model_dir or new_work_dir(spark, "forecast-models")
    if model_store.read_selected_orders(spark, model_dir) is None:
        search_model_orders(spark, data_dir, model_dir, star_dir)
    return forecast_selected(_all_series(spark, data_dir, star_dir), model_store.read_selected_orders(spark, model_dir), HORIZON)


# ---------------------------------------------------------------- SQL statements of the jobs

GAP_FILLED_UNITS_SQL = f"""
WITH m AS ({MONTHLY_UNITS}),
span AS (SELECT stock_code, min(month) AS f, max(month) AS l FROM m GROUP BY stock_code),
grid AS (SELECT stock_code, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM span)
SELECT g.stock_code, g.month, CAST(coalesce(m.units, 0) AS BIGINT) AS units
FROM grid g LEFT JOIN m ON g.stock_code = m.stock_code AND g.month = m.month
"""


def _trailing_mean_sql(monthly: str, key: str, value: str) -> str:
    return f"""
WITH m AS ({monthly}),
r AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY month DESC) AS rn FROM m),
a AS (
  SELECT {key},
    avg(CASE WHEN rn <= 6 THEN CAST({value} AS DOUBLE) END) AS m6,
    count(CASE WHEN rn <= 6 THEN 1 END) AS n6,
    avg(CAST({value} AS DOUBLE)) AS mall, count(*) AS nall, max(month) AS last_month
  FROM r GROUP BY {key}
)
SELECT {key},
  CASE WHEN isfinite(m6) AND m6 > 0 THEN m6 WHEN isfinite(mall) AND mall > 0 THEN mall END AS mean_value,
  CAST(CASE WHEN isfinite(m6) AND m6 > 0 THEN n6 ELSE nall END AS INT) AS months_used,
  last_month
FROM a WHERE (isfinite(m6) AND m6 > 0) OR (isfinite(mall) AND mall > 0)
"""


TRAILING_MEAN_UNITS_SQL = f"""
SELECT stock_code, mean_value AS mean_units, months_used, last_month
FROM ({_trailing_mean_sql(MONTHLY_UNITS, "stock_code", "units")}) t
"""


def _md5_uniform(key: str) -> str:
    return (
        f"CAST(CAST('0x' || substr(md5('42:' || CAST({key} AS VARCHAR) || ':' || CAST(h AS VARCHAR)), 1, 8) AS UBIGINT) AS DOUBLE)"
        " / CAST(4294967296 AS DOUBLE)"
    )


PRODUCT_FALLBACK_UNITS_SQL = f"""
SELECT stock_code, CAST(last_month + to_months(CAST(h AS INT)) AS DATE) AS forecast_month,
  CAST(greatest(0, round_even(mean_value * ((CAST(1 AS DOUBLE) - CAST(0.15 AS DOUBLE)) + (CAST(2 AS DOUBLE) * CAST(0.15 AS DOUBLE)) * {_md5_uniform("stock_code")}), 0)) AS BIGINT) AS predicted_quantity
FROM ({_trailing_mean_sql(MONTHLY_UNITS, "stock_code", "units")}) t CROSS JOIN range(1, 13) AS steps(h)
"""

CUSTOMER_FALLBACK_SPEND_SQL = f"""
SELECT customer_id, CAST(last_month + to_months(CAST(h AS INT)) AS DATE) AS forecast_month,
  round_even(mean_value * (CAST(0.9 AS DOUBLE) + CAST(0.2 AS DOUBLE) * {_md5_uniform("customer_id")}), 2) AS predicted_amount
FROM ({_trailing_mean_sql(MONTHLY_SPEND, "customer_id", "amount")}) t CROSS JOIN range(1, 13) AS steps(h)
"""

LATEST_RUN_BEST_MODEL_SQL = """
WITH latest AS (SELECT target, series_key, max(trained_at) AS t FROM forecast_models GROUP BY target, series_key),
usable AS (
  SELECT m.* FROM forecast_models m
  JOIN latest l ON m.target = l.target AND m.series_key = l.series_key AND m.trained_at = l.t
  WHERE m.status = 'ok' AND m.params IS NOT NULL AND isfinite(m.aic)
)
SELECT target, series_key, model_id, candidate, seasonal_order, aic, trained_through
FROM usable QUALIFY row_number() OVER (PARTITION BY target, series_key ORDER BY aic, candidate) = 1
"""

FALLBACK_BACKTEST_SQL = f"""
WITH train AS (SELECT * FROM ({VALID_SALES}) v WHERE sale_date < DATE '2025-01-01'),
monthly AS (SELECT stock_code, month, CAST(sum(quantity) AS BIGINT) AS units FROM train GROUP BY stock_code, month),
tm AS ({_trailing_mean_sql("SELECT * FROM monthly", "stock_code", "units")}),
fc AS (
  SELECT stock_code, CAST(last_month + to_months(CAST(h AS INT)) AS DATE) AS forecast_month,
    CAST(greatest(0, round_even(mean_value * 1.0, 0)) AS BIGINT) AS predicted_quantity
  FROM tm CROSS JOIN range(1, 13) AS steps(h)
),
fact AS ({SALES_FACT}),
actual AS (
  SELECT stock_code, CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS q
  FROM fact GROUP BY ALL
)
SELECT fc.stock_code, fc.forecast_month, fc.predicted_quantity,
  CAST(coalesce(a.q, 0) AS BIGINT) AS actual_quantity,
  CAST(abs(fc.predicted_quantity - coalesce(a.q, 0)) AS BIGINT) AS abs_error,
  CASE WHEN coalesce(a.q, 0) > 0 THEN CAST(abs(fc.predicted_quantity - a.q) AS DOUBLE) / a.q * 100 END AS pct_error
FROM fc LEFT JOIN actual a ON fc.stock_code = a.stock_code AND fc.forecast_month = a.month
WHERE fc.forecast_month <= (SELECT max(CAST(date_trunc('month', sale_date) AS DATE)) FROM fact)
"""
