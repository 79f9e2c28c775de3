"""Forecast accuracy inside a month, and models that scoring finds again."""

from __future__ import annotations

import datetime as dt
import os

from tillroll.operators import reports, segments


def test_forecasts_dated_inside_a_month_meet_that_months_sales(spark):
    fact = spark.createDataFrame(
        [("A", 1, dt.date(2025, 2, 3), 5, 2.0), ("A", 1, dt.date(2025, 2, 27), 2, 2.0), ("A", 1, dt.date(2025, 3, 1), 9, 2.0)],
        "stock_code string, customer_id bigint, sale_date date, quantity int, unit_price double")
    products = spark.createDataFrame([("A", "MUG")], "stock_code string, description string")
    units = spark.createDataFrame([("A", dt.date(2025, 2, 15), 10)], "stock_code string, forecast_month date, predicted_quantity bigint")
    row = reports.forecast_vs_actual(units, fact, products).first()
    assert (row["forecast_month"], row["actual_quantity"], row["abs_error"]) == (dt.date(2025, 2, 15), 7, 3)
    spend = spark.createDataFrame([(1, dt.date(2025, 2, 15), 10.0)], "customer_id bigint, forecast_month date, predicted_amount double")
    assert reports.customer_forecast_vs_actual(spend, fact).first()["actual_amount"] == 14.0


def test_k_is_scored_over_all_customers(spark):
    rows = [(i, float(i % 3) * 10 + (i % 7) / 100, float(i % 3), 0.0) for i in range(2400)]
    features = spark.createDataFrame(rows, "customer_id bigint, recency_z double, frequency_z double, monetary_z double")
    table, _ = segments.select_k(features, range(2, 5))
    found = {r["k"]: r for r in table.collect()}
    assert {r["points"] for r in found.values()} == {2400}
    assert found[3]["chosen"] and found[3]["silhouette"] > 0.99
