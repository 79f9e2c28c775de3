"""Single jobs that read a stored star and publish into a results folder."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from tillroll.operators import segments as G
from tillroll.operators.reports import lines_of_months
from tillroll.plans import forecast_jobs, scoring_run, star_jobs
from tillroll.sources import sinks


@pytest.fixture(scope="module")
def star(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("star"))
    star_jobs.ensure_star(spark, sf001, folder)
    return folder


def reads(df) -> set[str]:
    """Names of the tables whose files a plan scans."""
    return {part for file in df.inputFiles() for part in file.split("/") if part in ("invoice_lines.parquet", "fact_sales", "monthly_figures")}


@pytest.mark.parametrize("job", [scoring_run.customer_metrics, scoring_run.cluster_monthly_sales, scoring_run.cluster_product_sales,
                                 scoring_run.forecast_vs_actual, scoring_run.customer_forecast_vs_actual])
def test_reports_from_a_stored_star_equal_those_from_the_export(spark, sf001, star, job):
    stored = job(spark, sf001, star)
    assert "invoice_lines.parquet" not in reads(stored)
    assert_same_rows(rows_of_spark(stored), rows_of_spark(job(spark, sf001)))


def test_only_months_with_forecasts_are_read(spark, star, capsys):
    fact = star_jobs.read_star(spark, star).fact
    months = [dt.date(2024, 1, 1), dt.date(2023, 12, 24), None, dt.date(2024, 5, 1), dt.date(2024, 5, 1)]
    found = lines_of_months(fact, spark.createDataFrame([(m,) for m in months], "day date"), "day")
    expected = fact.where("date_format(sale_date, 'yyyy-MM') in ('2023-12', '2024-01', '2024-05')")
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).isEmpty()
    found.explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters"))
    assert all(f"sale_date,{day}" in pushed for day in ("2023-12-01", "2024-01-31", "2024-05-01", "2024-05-31"))
    assert lines_of_months(fact, spark.createDataFrame([], "day date"), "day").isEmpty()


def test_forecasts_read_months_and_replace_stored_rows(spark, sf001, star, scratch):
    for job, name, key in ((forecast_jobs.score_product_forecasts, "product_forecasts", "stock_code"),
                           (forecast_jobs.score_customer_forecasts, "customer_forecasts", "customer_id")):
        rows = job(spark, sf001, star, scratch)
        assert_same_rows(rows_of_spark(rows), rows_of_spark(job(spark, sf001)), tol=1e-4)
        first = sinks.read_current(spark, f"{scratch}/{name}")
        assert first.count() == rows.count()
        job(spark, sf001, star, scratch, dt.date(2025, 6, 1))
        again = sinks.read_current(spark, f"{scratch}/{name}")
        assert again.select(key, "forecast_month").distinct().count() == again.count() == first.count()


def test_k_clusters_although_most_customers_are_equal(spark):
    rows = [(i, 0.0, 0.0, 0.0) for i in range(300)] + [(300, 5.0, 0.0, 0.0), (301, 5.0, 0.1, 0.0), (302, -4.0, 1.0, 9.0)]
    features = spark.createDataFrame(rows, "customer_id long, recency_z double, frequency_z double, monetary_z double")
    assigned, centroids = G.fit_kmeans(features, 4)
    assert sorted(r["count"] for r in assigned.groupBy("cluster_id").count().collect()) == [1, 1, 1, 300]
    assert [i for i, _ in centroids] == [0, 1, 2, 3]
    assert len(G.fit_kmeans(features.where("customer_id < 301"), 4)[1]) == 2  # only two distinct points


def test_audit_shuffles_no_texts(spark):
    from tillroll.operators import star

    row = ("i1", "s1", "blue cup", 2, None, 1.5, 7, "France")
    raw = spark.createDataFrame([row, row], ", ".join(f"{c} {t}" for c, t in star.RAW_TYPES.items()))
    dated = raw.withColumn("invoicedate", F.lit("2024-05-03 10:00:00").cast("timestamp_ntz"))
    audit = star.audit_load(dated.union(dated.withColumn("country", F.lit("france"))).union(raw))
    found = {r["month"] and r["month"].month: (r["loaded_lines"], r["rejected_lines"], r["repeated_lines"], r["repeated_amount"])
             for r in audit.collect()}
    assert found == {5: (4, 0, 2, 6.0), None: (0, 2, 0, 0.0)}
    exchanges = [x for x in audit._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x]
    assert exchanges and not any("description#" in x.split("),")[0] for x in exchanges)


def test_countries_join_a_stored_dimension(spark, tmp_path):
    from tillroll.plans import sales_jobs

    when = dt.datetime(2024, 5, 3, 10)
    rows = [("i1", "s1", "cup", 2, when, 1.5, 7, "France"), ("i2", "s1", "cup", 1, when, 1.5, 7, "Spain"), ("i3", "s1", "cup", 1, when, 1.5, 8, "Spain")]
    spark.createDataFrame(rows, "invoice string, stockcode string, description string, quantity int, invoicedate timestamp_ntz, "
                          "price double, customer_id long, country string").coalesce(1).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    sales = sales_jobs.sales_with_country(spark, str(tmp_path))
    assert sorted((r["invoice"], r["country"]) for r in sales.collect()) == [("i1", "France"), ("i2", "France"), ("i3", "Spain")]
    # Only a join of plain tables can be split where one customer has most lines.
    assert "Aggregate" not in sales._jdf.queryExecution().executedPlan().toString()
