"""Monthly demand and spend forecasts for every key at once.

A key's monthly series is held as one array: the months between its own
first and last sale, gaps filled with 0. Its length is bounded by the
calendar span, not by sales volume, so gathering it into one row is safe
however hot the key is (the per-month sums are pre-aggregated map-side).

Scoring a stored seasonal model is a recursion with lag 12 over that array.
It runs as SQL higher-order functions (``aggregate``, ``transform``) on the
executors, with no Python worker and no shuffle beyond building the arrays.
The supported models are SARIMA (0,0,0)x(P,D,Q,12) with

  (0,0,0)  f = c
  (0,0,1)  f = c + m*e[t-12],           e[t] = y[t] - c - m*e[t-12]
  (0,1,0)  f = y[t-12]
  (0,1,1)  f = y[t-12] + m*e[t-12],     e[t] = y[t] - y[t-12] - m*e[t-12] (t > 12, else 0)
  (1,0,0)  f = c + a*(y[t-12] - c)

on y = log1p(value); e[t] = 0 for t <= 0, and beyond the history forecasts
stand in for y and 0 for e.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_finite, md5_uniform, round_half_even
from tillroll.functions.constants import SOURCE_FALLBACK, SOURCE_MODEL

SEASON = 12
LAG_KINDS = ("010", "011", "100")
KINDS = ("000", "001", "010", "011", "100")


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


# ---------------------------------------------------------------- series


def series_arrays(monthly: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key: ``first_month``, ``last_month`` and ``values``, the
    gap-filled series (0 for months without sales) from first to last month."""
    per_key = monthly.groupBy(key).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.map_from_entries(F.collect_list(F.struct("month", value))).alias("_by_month"),
    )
    months = F.sequence(F.col("first_month"), F.col("last_month"), F.expr("INTERVAL 1 MONTH"))
    zero = F.lit(0).cast(monthly.schema[value].dataType)
    values = F.transform(months, lambda m: F.coalesce(F.element_at(F.col("_by_month"), m), zero))
    return per_key.select(key, "first_month", "last_month", values.alias("values"))


def fill_months(monthly: DataFrame, key: str = "stock_code", value: str = "units") -> DataFrame:
    """Gap-filled rows: every month from each key's own first to last month."""
    arrays = series_arrays(monthly, key, value)
    exploded = arrays.select(key, "first_month", F.posexplode("values").alias("i", value))
    return exploded.select(
        key, F.add_months("first_month", F.col("i")).alias("month"), value
    )


def truncate_history(arrays: DataFrame, through: Column | None) -> DataFrame:
    """Keep months up to ``through`` (a month column; null keeps all).
    Adds ``n`` (history length) and ``history_end`` (its last month)."""
    full = F.size("values")
    if through is None:
        n = full
    else:
        upto = _month_index(F.trunc(through, "month")) - _month_index(F.col("first_month")) + 1
        n = F.when(through.isNull(), full).otherwise(F.least(full, upto))
    out = arrays.withColumn("n", n.cast("int"))
    out = out.withColumn("values", F.when(F.col("n") >= 1, F.slice("values", 1, F.greatest(F.col("n"), F.lit(1)))).otherwise(F.array().cast(arrays.schema["values"].dataType)))
    return out.withColumn("history_end", F.add_months("first_month", F.col("n") - 1))


# ---------------------------------------------------------------- models


def model_kind(seasonal_order: Column) -> Column:
    """'PDQ' of a seasonal order array (P, D, Q, s)."""
    return F.concat(
        seasonal_order[0].cast("string"), seasonal_order[1].cast("string"), seasonal_order[2].cast("string")
    )


def usable(models: DataFrame) -> Column:
    return (F.col("status") == "ok") & F.col("params").isNotNull() & is_finite("aic")


def select_model_rows(models: DataFrame) -> DataFrame:
    """Each key's model: the usable candidate with the lowest AIC (then the
    smaller candidate number) of its latest training run.

    One aggregation by key with partial aggregation: the maximum of
    (trained_at, usable, -aic, -candidate, row) picks the latest run first,
    then a usable row, then the best score. A key whose latest run has no
    usable candidate gets none (an older run is not used).
    """
    ok = usable(models)
    ranked = F.struct(
        F.col("trained_at").alias("trained_at"),
        ok.alias("ok"),
        F.when(ok, -F.col("aic")).alias("neg_aic"),
        (-F.col("candidate")).alias("neg_candidate"),
        F.struct(*[F.col(c) for c in models.columns]).alias("row"),
    )
    best = models.groupBy("target", "series_key").agg(F.max(ranked).alias("best"))
    return best.filter(F.col("best.ok")).select("best.row.*")


def select_models(models: DataFrame) -> DataFrame:
    """The chosen model of each (target, series_key)."""
    return select_model_rows(models).select(
        "target", "series_key", "model_id", "candidate", "seasonal_order", "aic", "trained_through"
    )


def _forecast_sql(horizon: int) -> str:
    """SQL producing the array of ``horizon`` log-scale forecasts from
    columns y (array<double>), n, kind, c, a, m."""
    idx = f"(n + (pmod(h - 1, {SEASON}) + 1) - {SEASON})"
    safe = f"greatest({idx}, 1)"
    chain = f"sequence(least(pmod({idx} - 1, {SEASON}) + 1, {safe}), {safe}, {SEASON})"
    e001 = (
        f"CASE WHEN {idx} >= 1 THEN aggregate({chain}, CAST(0.0 AS DOUBLE), "
        f"(acc, j) -> element_at(y, j) - c - m * acc) ELSE CAST(0.0 AS DOUBLE) END"
    )
    e011 = (
        f"CASE WHEN {idx} >= 1 THEN aggregate({chain}, CAST(0.0 AS DOUBLE), "
        f"(acc, j) -> CASE WHEN j > {SEASON} THEN element_at(y, j) - element_at(y, greatest(j - {SEASON}, 1)) - m * acc "
        f"ELSE CAST(0.0 AS DOUBLE) END) ELSE CAST(0.0 AS DOUBLE) END"
    )
    yprev = f"CASE WHEN {idx} >= 1 THEN element_at(y, {safe}) END"
    base = (
        "CASE kind "
        "WHEN '000' THEN c "
        f"WHEN '001' THEN c + m * ({e001}) "
        f"WHEN '010' THEN {yprev} "
        f"WHEN '011' THEN {yprev} + m * ({e011}) "
        f"WHEN '100' THEN c + a * ({yprev} - c) END"
    )
    later = (
        "CASE kind "
        "WHEN '000' THEN c "
        "WHEN '001' THEN c + m * CAST(0.0 AS DOUBLE) "
        "WHEN '010' THEN acc "
        "WHEN '011' THEN acc + m * CAST(0.0 AS DOUBLE) "
        "WHEN '100' THEN c + a * (acc - c) END"
    )
    step = f"CASE WHEN h <= {SEASON} THEN {base} ELSE aggregate(sequence(1, CAST((h - 1) DIV {SEASON} AS INT)), {base}, (acc, k) -> {later}) END"
    return f"transform(sequence(1, {horizon}), h -> {step})"


def model_forecasts(arrays: DataFrame, models: DataFrame, key: str, horizon: int = 12) -> DataFrame:
    """Log-scale forecast arrays of every key with a model and enough history.

    ``arrays`` holds the key's series (``values``, ``first_month``);
    ``models`` the selected rows (``series_key``, ``seasonal_order``,
    ``params``, ``trained_through``). History runs up to trained_through
    (new months do not update a stored model). Keys with no history, or
    whose model needs a value 12 months back that does not exist, are
    skipped. Returns key, history_end, ``history_values`` (unlogged, for
    guards) and ``f``, the array of log-scale forecasts of steps 1..horizon.
    """
    joined = arrays.join(
        models.select(
            F.col("series_key").alias(key), "seasonal_order", "params", "trained_through"
        ),
        key,
    )
    hist = truncate_history(joined, F.col("trained_through"))
    hist = hist.withColumn("kind", model_kind(F.col("seasonal_order")))
    ok = (F.col("n") >= 1) & F.col("kind").isin(list(KINDS)) & (
        ~F.col("kind").isin(list(LAG_KINDS)) | (F.col("n") >= SEASON)
    )
    hist = hist.filter(ok)
    prepared = hist.select(
        key, "history_end",
        F.col("values").alias("history_values"),
        "n", "kind",
        F.transform("values", lambda v: F.log1p(v.cast("double"))).alias("y"),
        F.coalesce(F.col("params.intercept"), F.lit(0.0)).alias("c"),
        F.coalesce(F.col("params.seasonal_ar"), F.lit(0.0)).alias("a"),
        F.coalesce(F.col("params.seasonal_ma"), F.lit(0.0)).alias("m"),
    )
    return prepared.select(
        key, "history_end", "history_values", F.expr(_forecast_sql(horizon)).alias("f")
    )


def explode_forecasts(arrays: DataFrame, key: str) -> DataFrame:
    """One row per key and step from the forecast arrays."""
    out = arrays.select(
        key, "history_end", "history_values", F.posexplode("f").alias("i", "log_forecast")
    )
    return out.select(
        key, (F.col("i") + 1).alias("step"),
        F.add_months("history_end", F.col("i") + 1).alias("forecast_month"),
        "log_forecast", "history_values",
    )


def _history_mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v.cast("double"))
    return F.when(F.size(values) > 0, total / F.size(values))


def _history_max(values: Column) -> Column:
    return F.array_max(F.transform(values, lambda v: v.cast("double")))


def product_model_forecast(arrays: DataFrame, models: DataFrame, horizon: int = 12) -> DataFrame:
    """Units per product and month from stored models: max(0, round(expm1(f))).

    A key with any non-finite value is dropped whole, so a fallback can take
    its place. A finite value beyond the integer range raises an error.
    """
    arr = model_forecasts(arrays, models, "stock_code", horizon)
    fine = F.forall("f", lambda x: is_finite(F.expm1(x)))
    kept = explode_forecasts(arr.filter(fine), "stock_code").withColumn("v", F.expm1("log_forecast"))
    return kept.select(
        "stock_code", "forecast_month",
        F.greatest(F.lit(0), round_half_even(F.col("v"), 0).cast("bigint")).alias("predicted_quantity"),
        F.lit(SOURCE_MODEL).alias("source"),
    )


def customer_model_forecast(arrays: DataFrame, models: DataFrame, horizon: int = 12) -> DataFrame:
    """Spend per customer and month from stored models, with the outlier
    guard: NaN or negative gives 0; infinite or above 3x the history's
    maximum gives the history mean (0 if negative or not finite)."""
    f = explode_forecasts(model_forecasts(arrays, models, "customer_id", horizon), "customer_id")
    v = round_half_even(F.expm1("log_forecast"), 2)
    mean = round_half_even(_history_mean(F.col("history_values")), 2)
    mean = F.when(is_finite(mean) & (mean >= 0), mean).otherwise(F.lit(0.0))
    hmax = _history_max(F.col("history_values"))
    guarded = (
        F.when(F.isnan(v) | (v < 0), F.lit(0.0))
        .when((v == F.lit(float("inf"))) | (v > F.lit(3.0) * hmax), mean)
        .otherwise(v)
    )
    return f.select(
        "customer_id", "forecast_month", guarded.alias("predicted_amount"),
        F.lit(SOURCE_MODEL).alias("source"),
    )


def next_month_forecast(
    arrays: DataFrame, models: DataFrame, key: str, target: str
) -> DataFrame:
    """One step ahead for every key, from its model or its history mean.

    Product guards: mean of the filled history (1 if exactly 0) replaces a
    missing, non-finite or > 1e6 value; negatives become 0; integer.
    Customer guards: mean (0 if negative or not finite) replaces a missing,
    non-finite, > 2x max or > 100000 value; negatives become 0; 2 places.
    ``report_month`` is the latest history month over all keys + 1.
    """
    joined = arrays.join(
        models.select(F.col("series_key").alias(key), "seasonal_order", "params", "trained_through"),
        key, "left",
    )
    joined = joined.withColumn("_all", F.col("values")).withColumn("_last", F.col("last_month"))
    hist = truncate_history(joined, F.col("trained_through"))
    # A model trained before the key's first month leaves no history: use all of it.
    hist = hist.withColumn("use_model", F.col("seasonal_order").isNotNull() & (F.col("n") >= 1))
    hist = hist.withColumn("values", F.when(F.col("n") >= 1, F.col("values")).otherwise(F.col("_all")))
    hist = hist.withColumn("history_end", F.when(F.col("n") >= 1, F.col("history_end")).otherwise(F.col("_last")))
    hist = hist.withColumn("n", F.size("values"))
    hist = hist.withColumn("kind", model_kind(F.col("seasonal_order")))
    model_ok = F.col("use_model") & F.col("kind").isin(list(KINDS)) & (
        ~F.col("kind").isin(list(LAG_KINDS)) | (F.col("n") >= SEASON)
    )
    prepared = hist.select(
        key, "history_end", "values", "n",
        F.when(model_ok, F.col("kind")).alias("kind"),
        F.transform("values", lambda v: F.log1p(v.cast("double"))).alias("y"),
        F.coalesce(F.col("params.intercept"), F.lit(0.0)).alias("c"),
        F.coalesce(F.col("params.seasonal_ar"), F.lit(0.0)).alias("a"),
        F.coalesce(F.col("params.seasonal_ma"), F.lit(0.0)).alias("m"),
    )
    step1 = F.expr(_forecast_sql(1))[0]
    v = F.expm1(step1)
    mean = _history_mean(F.col("values"))
    hmax = _history_max(F.col("values"))
    if target == "product":
        mean = F.when(mean == 0, F.lit(1.0)).otherwise(mean)
        use_mean = F.col("kind").isNull() | ~is_finite(v) | (v > F.lit(1e6))
        chosen = F.when(use_mean, mean).otherwise(v)
        chosen = F.when(chosen < 0, F.lit(0.0)).otherwise(chosen)
        value = round_half_even(chosen, 0).cast("bigint").alias("predicted_quantity")
    else:
        mean = F.when(is_finite(mean) & (mean >= 0), mean).otherwise(F.lit(0.0))
        use_mean = (
            F.col("kind").isNull() | ~is_finite(v) | (v > F.lit(2.0) * hmax) | (v > F.lit(100000.0))
        )
        chosen = F.when(use_mean, mean).otherwise(v)
        chosen = F.when(chosen < 0, F.lit(0.0)).otherwise(chosen)
        value = round_half_even(chosen, 2).alias("predicted_amount")
    out = prepared.select(
        key, F.add_months("history_end", 1).alias("forecast_month"), "history_end", value,
    )
    latest_end = prepared.agg(F.max("history_end").alias("m")).first()["m"]
    report = F.add_months(F.lit(latest_end), 1) if latest_end is not None else F.lit(None).cast("date")
    return out.withColumn("report_month", report).drop("history_end")


# ---------------------------------------------------------------- fallback


def trailing_mean(monthly: DataFrame, key: str, value: str, n: int = 6) -> DataFrame:
    """Mean of each key's last ``n`` observed months (no gap filling);
    if not finite and positive, the all-history mean; if that fails too the
    key is absent. Returns key, mean, months_used, last_month."""
    per_key = monthly.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("month", F.col(value).cast("double").alias("v")))).alias("s")
    )
    size = F.size("s")
    recent = F.slice("s", F.greatest(size - (n - 1), F.lit(1)), n)

    def mean_of(arr: Column) -> Column:
        return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x["v"]) / F.size(arr)

    m_recent = mean_of(recent)
    m_all = mean_of(F.col("s"))
    recent_ok = is_finite(m_recent) & (m_recent > 0)
    all_ok = is_finite(m_all) & (m_all > 0)
    out = per_key.select(
        key,
        F.when(recent_ok, m_recent).when(all_ok, m_all).alias("mean_value"),
        F.when(recent_ok, F.size(recent)).when(all_ok, size).cast("int").alias("months_used"),
        F.element_at("s", -1)["month"].alias("last_month"),
    )
    return out.filter(F.col("mean_value").isNotNull())


def fallback_forecast(
    means: DataFrame, key: str, horizon: int = 12, jitter: float = 0.15, seed: int = 42
) -> DataFrame:
    """Trailing mean times a repeatable factor in [1 - jitter, 1 + jitter)
    per key and step. Returns key, forecast_month, raw (unrounded) value."""
    steps = means.select(key, "mean_value", "last_month", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    u = md5_uniform(seed, F.col(key), F.col("h"))
    factor = F.lit(1 - jitter) + F.lit(2 * jitter) * u
    return steps.select(
        key, F.add_months("last_month", F.col("h")).alias("forecast_month"),
        (F.col("mean_value") * factor).alias("raw"),
    )


def product_fallback_forecast(monthly: DataFrame, horizon: int = 12, jitter: float = 0.15, seed: int = 42) -> DataFrame:
    means = trailing_mean(monthly, "stock_code", "units")
    f = fallback_forecast(means, "stock_code", horizon, jitter, seed)
    return f.select(
        "stock_code", "forecast_month",
        F.greatest(F.lit(0), round_half_even(F.col("raw"), 0).cast("bigint")).alias("predicted_quantity"),
    )


def customer_fallback_forecast(monthly: DataFrame, horizon: int = 12, jitter: float = 0.10, seed: int = 42) -> DataFrame:
    means = trailing_mean(monthly, "customer_id", "amount")
    f = fallback_forecast(means, "customer_id", horizon, jitter, seed)
    return f.select("customer_id", "forecast_month", round_half_even(F.col("raw"), 2).alias("predicted_amount"))


def log_series(series: DataFrame, value: str, out: str = "y") -> DataFrame:
    """Add ``log1p(value)``, the scale the models are fitted and scored on."""
    return series.withColumn(out, F.log1p(F.col(value).cast("double")))


def unlog(c: Column | str) -> Column:
    """Back from the model scale: ``expm1``."""
    return F.expm1(c)


def keys_without_model(ranked: DataFrame, modelled: DataFrame, key: str) -> DataFrame:
    """Ranked keys that have no model forecast, in rank order."""
    return ranked.join(modelled.select(key).distinct(), key, "left_anti").orderBy("rank")


def top_up_forecasts(
    modelled: DataFrame, fallback: DataFrame, ranked: DataFrame, key: str, min_keys: int = 5
) -> DataFrame:
    """If fewer than ``min_keys`` keys have model rows, add fallback rows
    for the best-ranked keys without model rows until ``min_keys`` are
    covered. A ranked key with no fallback is not replaced."""
    covered = modelled.select(key).distinct().count()
    missing = min_keys - covered
    result = modelled
    if missing > 0:
        extra = keys_without_model(ranked, modelled, key).limit(missing).select(key)
        # At most ``min_keys`` keys: a bounded broadcast.
        rows = fallback.join(F.broadcast(extra), key, "left_semi").withColumn("source", F.lit(SOURCE_FALLBACK))
        result = modelled.unionByName(rows.select(*modelled.columns))
    return result


def actual_units(fact: DataFrame) -> DataFrame:
    """Net units per product and month over all fact lines (returns
    subtract, any price)."""
    return fact.groupBy(
        "stock_code", F.trunc("sale_date", "month").alias("month")
    ).agg(F.sum("quantity").cast("bigint").alias("actual_quantity"))


def compare_with_actual(forecasts: DataFrame, actual: DataFrame) -> DataFrame:
    """Left-join actual net units of the forecast month; absolute and
    percentage error (null unless actual > 0)."""
    joined = forecasts.join(
        actual.withColumnRenamed("month", "forecast_month"), ["stock_code", "forecast_month"], "left"
    )
    act = F.coalesce(F.col("actual_quantity"), F.lit(0).cast("bigint"))
    out = joined.withColumn("actual_quantity", act)
    abs_err = F.abs(F.col("predicted_quantity") - F.col("actual_quantity")).cast("bigint")
    out = out.withColumn("abs_error", abs_err)
    pct = F.when(F.col("actual_quantity") > 0, F.col("abs_error").cast("double") / F.col("actual_quantity").cast("double") * 100.0)
    return out.withColumn("pct_error", pct)


def backtest_by_kind(points: DataFrame) -> DataFrame:
    """Accuracy per model kind from compared forecast points (model_kind,
    stock_code, predicted_quantity, actual_quantity, abs_error, pct_error):
    products, points, unit totals, mean absolute error, weighted absolute
    percentage error (null when no actual units) and mean percentage error
    over points with actual units."""
    per = points.groupBy("model_kind").agg(
        F.countDistinct("stock_code").cast("bigint").alias("products"),
        F.count(F.lit(1)).cast("bigint").alias("points"),
        F.sum("actual_quantity").cast("bigint").alias("actual_units"),
        F.sum("predicted_quantity").cast("bigint").alias("predicted_units"),
        F.avg("abs_error").alias("mae"),
        F.sum("abs_error").cast("bigint").alias("_abs"),
        F.avg("pct_error").alias("mean_pct_error"),
    )
    wape = F.when(F.col("actual_units") > 0, F.col("_abs").cast("double") / F.col("actual_units").cast("double") * 100.0)
    return per.select(
        "model_kind", "products", "points", "actual_units", "predicted_units", "mae",
        wape.alias("wape"), "mean_pct_error",
    )
