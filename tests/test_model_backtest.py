"""Holdout check of stored product models per model kind: hand-worked
forecasts of constant-level models against actual net units."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillroll.operators import forecast as T
from tillroll.plans import forecast_jobs as FJ

LINES = pa.schema([
    ("invoice", pa.string()), ("stockcode", pa.string()), ("description", pa.string()),
    ("quantity", pa.int32()), ("invoicedate", pa.timestamp("us")), ("price", pa.float64()),
    ("customer_id", pa.int64()), ("country", pa.string()),
])

PARAMS = pa.struct([("intercept", pa.float64()), ("seasonal_ar", pa.float64()), ("seasonal_ma", pa.float64()), ("sigma2", pa.float64())])
MODELS = pa.schema([
    ("model_id", pa.int64()), ("target", pa.string()), ("series_key", pa.string()), ("candidate", pa.int32()),
    ("arima_order", pa.list_(pa.int32())), ("seasonal_order", pa.list_(pa.int32())), ("params", PARAMS),
    ("aic", pa.float64()), ("trained_through", pa.date32()), ("trained_at", pa.timestamp("us")), ("status", pa.string()),
])


def _line(inv, code, qty, day, price=1.0):
    return {"invoice": inv, "stockcode": code, "description": f"item {code}", "quantity": qty,
            "invoicedate": dt.datetime.combine(day, dt.time(10)), "price": price, "customer_id": 1, "country": "France"}


def _model(mid, code, seasonal, intercept, through, status="ok"):
    return {"model_id": mid, "target": "product", "series_key": code, "candidate": 0, "arima_order": [0, 0, 0],
            "seasonal_order": seasonal, "params": {"intercept": intercept, "seasonal_ar": 0.0, "seasonal_ma": 0.0, "sigma2": 1.0},
            "aic": 10.0, "trained_through": through, "trained_at": dt.datetime(2025, 1, 2, 3), "status": status}


def test_backtest_per_kind_by_hand(spark, scratch):
    d = dt.date
    lines = [
        _line("1", "A", 5, d(2024, 10, 3)), _line("2", "A", 8, d(2024, 11, 3)), _line("3", "A", 12, d(2024, 12, 3)),
        _line("4", "A", 7, d(2025, 1, 5)),
        # a return subtracts from the actual units, not from the history
        _line("C5", "A", -2, d(2025, 1, 6)),
        _line("6", "A", 20, d(2025, 2, 7)),
        _line("7", "B", 4, d(2024, 12, 8)), _line("8", "B", 6, d(2025, 2, 9)),
        _line("9", "C", 3, d(2024, 12, 9)), _line("10", "C", 3, d(2025, 1, 9)),
        _line("11", "D", 2, d(2024, 12, 9)), _line("12", "D", 2, d(2025, 2, 9)),
    ]
    models = [
        _model(1, "A", [0, 0, 0, 12], math.log1p(10.0), d(2024, 12, 1)),
        _model(2, "B", [0, 0, 1, 12], math.log1p(3.0), d(2024, 12, 1)),
        # trained through the cutoff month: not a holdout model
        _model(3, "C", [0, 0, 0, 12], math.log1p(3.0), d(2025, 1, 1)),
        _model(4, "D", [0, 0, 0, 12], math.log1p(3.0), d(2024, 12, 1), status="failed"),
    ]
    pq.write_table(pa.Table.from_pylist(lines, LINES), os.path.join(scratch, "invoice_lines.parquet"))
    pq.write_table(pa.Table.from_pylist(models, MODELS), os.path.join(scratch, "forecast_models.parquet"))
    got = {r["model_kind"]: r.asDict() for r in FJ.product_model_backtest(spark, scratch, d(2025, 1, 1)).collect()}
    assert set(got) == {"000", "001"}
    # A: forecasts 10 and 10 against 5 and 20
    a = got["000"]
    assert (a["products"], a["points"], a["actual_units"], a["predicted_units"]) == (1, 2, 25, 20)
    assert a["mae"] == pytest.approx(7.5) and a["wape"] == pytest.approx(60.0) and a["mean_pct_error"] == pytest.approx(75.0)
    # B: forecasts 3 and 3 against 0 (no percentage) and 6
    b = got["001"]
    assert (b["products"], b["points"], b["actual_units"], b["predicted_units"]) == (1, 2, 6, 6)
    assert b["mae"] == pytest.approx(3.0) and b["wape"] == pytest.approx(100.0) and b["mean_pct_error"] == pytest.approx(50.0)


def test_summary_without_actual_units(spark):
    points = spark.createDataFrame(
        [("000", "A", 4, 0, 4, None), ("000", "A", 0, 0, 0, None)],
        "model_kind string, stock_code string, predicted_quantity bigint, actual_quantity bigint, abs_error bigint, pct_error double",
    )
    (r,) = T.backtest_by_kind(points).collect()
    assert r["wape"] is None and r["mean_pct_error"] is None and r["mae"] == pytest.approx(2.0)


def test_stored_models_backtest_runs_over_the_tables(spark, sf001):
    rows = FJ.product_model_backtest(spark, sf001).collect()
    assert rows and all(r["points"] >= r["products"] >= 1 for r in rows)
    assert len({r["model_kind"] for r in rows}) == len(rows)
