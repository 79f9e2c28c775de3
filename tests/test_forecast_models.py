"""Stored-model scoring against a plain Python recursion, and the guards."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tillroll.operators import forecast as T

KINDS = {"000": [0, 0, 0, 12], "001": [0, 0, 1, 12], "010": [0, 1, 0, 12], "011": [0, 1, 1, 12], "100": [1, 0, 0, 12]}


def recursion(values, kind, c, a, m, horizon):
    """The model equations, step by step; None when history is missing."""
    y = [math.log1p(v) for v in values]
    n = len(y)
    if n == 0:
        return None
    e = [0.0] * (n + 1)
    for t in range(1, n + 1):
        if kind == "001":
            e[t] = y[t - 1] - c - m * (e[t - 12] if t > 12 else 0.0)
        elif kind == "011":
            e[t] = (y[t - 1] - y[t - 13] - m * e[t - 12]) if t > 12 else 0.0
    f = {}
    for t in range(n + 1, n + horizon + 1):
        s = t - 12
        ye = y[s - 1] if 1 <= s <= n else f.get(s)
        ee = e[s] if 1 <= s <= n else 0.0
        if kind in ("010", "011", "100") and ye is None:
            return None
        f[t] = {
            "000": c, "001": c + m * ee, "010": ye, "011": (ye if ye is not None else 0) + m * ee,
            "100": c + a * ((ye if ye is not None else 0) - c),
        }[kind]
    return [f[t] for t in range(n + 1, n + horizon + 1)]


def _cases(seed=7, count=60):
    rng = random.Random(seed)
    out = []
    for i in range(count):
        kind = list(KINDS)[i % 5]
        n = rng.choice([1, 3, 11, 12, 13, 24, 29, 40])
        values = [rng.choice([0, 0, 1, 5, 17, 250]) * rng.random() for _ in range(n)]
        out.append((f"k{i}", kind, values, rng.uniform(0, 5), rng.uniform(-0.9, 0.9), rng.uniform(-0.9, 0.9)))
    return out


@pytest.mark.parametrize("horizon", [12, 30])
def test_model_forecasts_follow_the_recursion(spark, horizon):
    cases = _cases()
    start = dt.date(2020, 1, 1)
    arrays = spark.createDataFrame(
        [(k, start, start, [float(v) for v in vals]) for k, _, vals, *_ in cases],
        "key string, first_month date, last_month date, values array<double>",
    )
    models = spark.createDataFrame(
        [(k, KINDS[kind], (c, a, m, 1.0), dt.date(2100, 1, 1)) for k, kind, _, c, a, m in cases],
        "series_key string, seasonal_order array<int>, params struct<intercept:double,seasonal_ar:double,seasonal_ma:double,sigma2:double>, trained_through date",
    )
    got = {r["key"]: r["f"] for r in T.model_forecasts(arrays, models, "key", horizon).collect()}
    for k, kind, vals, c, a, m in cases:
        want = recursion(vals, kind, c, a, m, horizon)
        if want is None:
            assert k not in got, (k, kind, len(vals))
        else:
            assert got[k] == pytest.approx(want, rel=1e-12, abs=1e-12), (k, kind, len(vals))


def test_trained_through_cuts_history(spark):
    start = dt.date(2020, 1, 1)
    arrays = spark.createDataFrame([("k", start, start, [1.0, 2.0, 3.0, 100.0])], "key string, first_month date, last_month date, values array<double>")
    models = spark.createDataFrame(
        [("k", [0, 0, 0, 12], (0.5, None, None, 1.0), dt.date(2020, 3, 1))],
        "series_key string, seasonal_order array<int>, params struct<intercept:double,seasonal_ar:double,seasonal_ma:double,sigma2:double>, trained_through date",
    )
    row = T.explode_forecasts(T.model_forecasts(arrays, models, "key", 12), "key").orderBy("step").first()
    assert row["forecast_month"] == dt.date(2020, 4, 1)


def test_seasonal_random_walk_repeats_the_year(spark):
    start = dt.date(2020, 1, 1)
    values = [float(v) for v in list(range(1, 13)) * 3]
    arrays = spark.createDataFrame([("k", start, start, values)], "stock_code string, first_month date, last_month date, values array<double>")
    models = spark.createDataFrame(
        [("k", [0, 1, 0, 12], (None, None, None, 1.0), dt.date(2100, 1, 1))],
        "series_key string, seasonal_order array<int>, params struct<intercept:double,seasonal_ar:double,seasonal_ma:double,sigma2:double>, trained_through date",
    )
    rows = T.product_model_forecast(arrays, models).orderBy("forecast_month").collect()
    assert [r["predicted_quantity"] for r in rows] == list(range(1, 13))


def test_constant_model_is_the_geometric_mean(spark):
    start = dt.date(2020, 1, 1)
    arrays = spark.createDataFrame([("k", start, start, [3.0, 15.0])], "stock_code string, first_month date, last_month date, values array<double>")
    c = (math.log1p(3) + math.log1p(15)) / 2
    models = spark.createDataFrame(
        [("k", [0, 0, 0, 12], (c, None, None, 1.0), dt.date(2100, 1, 1))],
        "series_key string, seasonal_order array<int>, params struct<intercept:double,seasonal_ar:double,seasonal_ma:double,sigma2:double>, trained_through date",
    )
    assert {r["predicted_quantity"] for r in T.product_model_forecast(arrays, models).collect()} == {7}


def _one_step(spark, values, log_value, target):
    start = dt.date(2020, 1, 1)
    key = "customer_id" if target == "customer" else "stock_code"
    arrays = spark.createDataFrame([(1 if target == "customer" else "k", start, start, values)], f"{key} {'bigint' if target == 'customer' else 'string'}, first_month date, last_month date, values array<double>")
    models = spark.createDataFrame(
        [(1 if target == "customer" else "k", [0, 0, 0, 12], (log_value, None, None, 1.0), dt.date(2100, 1, 1))],
        f"series_key {'bigint' if target == 'customer' else 'string'}, seasonal_order array<int>, params struct<intercept:double,seasonal_ar:double,seasonal_ma:double,sigma2:double>, trained_through date",
    )
    return T.next_month_forecast(arrays, models, key, target).first()


def test_guards(spark):
    hist = [20.0, 20.0, 50.0, 0.0, 10.0]  # mean 20, max 50
    assert _one_step(spark, hist, math.log1p(101.0), "customer")["predicted_amount"] == 20.0
    # expm1(log1p(100)) lands a hair above 100, so the kept case sits just inside the bound.
    assert _one_step(spark, hist, math.log1p(99.9), "customer")["predicted_amount"] == pytest.approx(99.9)
    assert _one_step(spark, hist, math.log1p(2_000_000.0), "product")["predicted_quantity"] == 20
    assert _one_step(spark, hist, math.log1p(-0.5), "product")["predicted_quantity"] == 0
    start = dt.date(2020, 1, 1)
    arrays = spark.createDataFrame([(1, start, start, hist)], "customer_id bigint, first_month date, last_month date, values array<double>")
    models = spark.createDataFrame(
        [(1, [0, 0, 0, 12], (math.log1p(151.0), None, None, 1.0), dt.date(2100, 1, 1))],
        "series_key bigint, seasonal_order array<int>, params struct<intercept:double,seasonal_ar:double,seasonal_ma:double,sigma2:double>, trained_through date",
    )
    assert {r["predicted_amount"] for r in T.customer_model_forecast(arrays, models).collect()} == {20.0}
    models = spark.createDataFrame(
        [(1, [0, 0, 0, 12], (math.log1p(149.9), None, None, 1.0), dt.date(2100, 1, 1))],
        "series_key bigint, seasonal_order array<int>, params struct<intercept:double,seasonal_ar:double,seasonal_ma:double,sigma2:double>, trained_through date",
    )
    assert {r["predicted_amount"] for r in T.customer_model_forecast(arrays, models).collect()} == {149.9}


def test_top_up_adds_fallbacks_for_best_ranked(spark):
    months = [dt.date(2020, m, 1) for m in range(1, 13)]
    modelled = spark.createDataFrame(
        [(k, m, 1, "model") for k in ("a", "b") for m in months], "stock_code string, forecast_month date, predicted_quantity bigint, source string"
    )
    fallback = spark.createDataFrame(
        [(k, m, 2) for k in "abcdefg" for m in months], "stock_code string, forecast_month date, predicted_quantity bigint"
    )
    ranked = spark.createDataFrame([(i + 1, k) for i, k in enumerate("gabfedc")], "rank int, stock_code string")
    out = T.top_up_forecasts(modelled, fallback, ranked, "stock_code", 5)
    assert out.count() == 60
    assert {r["stock_code"] for r in out.filter("source = 'fallback'").collect()} == {"g", "f", "e"}


def test_select_models_latest_run_only(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    rows = [
        (1, "product", "x", 1, [0, 0, 0], [0, 0, 0, 12], (1.0, None, None, 1.0), 1.0, dt.date(2023, 12, 1), t1, "ok"),
        (2, "product", "x", 1, [0, 0, 0], [0, 0, 0, 12], None, None, dt.date(2024, 5, 1), t2, "failed"),
        (3, "product", "y", 1, [0, 0, 0], [0, 0, 0, 12], (1.0, None, None, 1.0), float("nan"), dt.date(2024, 5, 1), t2, "ok"),
        (4, "product", "y", 2, [0, 0, 0], [0, 0, 1, 12], (1.0, None, 0.1, 1.0), 5.0, dt.date(2024, 5, 1), t2, "ok"),
        (5, "product", "y", 3, [0, 0, 0], [0, 1, 0, 12], (None, None, None, 1.0), 5.0, dt.date(2024, 5, 1), t2, "ok"),
    ]
    schema = ("model_id bigint, target string, series_key string, candidate int, arima_order array<int>, seasonal_order array<int>, "
              "params struct<intercept:double,seasonal_ar:double,seasonal_ma:double,sigma2:double>, aic double, trained_through date, trained_at timestamp_ntz, status string")
    got = {r["series_key"]: r["model_id"] for r in T.select_models(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"y": 4}
