"""Stored monthly figures against a full recount, and line-id proofs with planted repeats."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from tillroll.operators import star
from tillroll.operators.sales import monthly_figures, valid_sales
from tillroll.plans import inputs as I
from tillroll.plans import star_jobs


def test_stored_months_equal_a_recount(spark, sf001, scratch):
    changed = star_jobs.update_monthly_tables(spark, sf001, scratch)
    first = rows_of_spark(changed)
    recount = monthly_figures(star_jobs.valid_sales_of(spark, scratch))
    assert_same_rows(rows_of_spark(star_jobs.monthly_of(spark, scratch)), rows_of_spark(recount))
    keys = ["target", "series_key", "month"]
    now = changed.join(recount, keys).where(
        (F.abs(F.col("new_amount") - F.col("amount")) > 1e-6) | (F.col("new_lines") != F.col("line_count"))
        | ~F.col("new_units").eqNullSafe(F.col("units")) | (F.col("new_lines") <= F.col("old_lines")))
    assert first and changed.join(recount, keys, "left_anti").isEmpty() and now.isEmpty()
    assert changed.where("target = 'customer' and new_units is not null").isEmpty()
    assert changed.where("target = 'product' and old_units is null").isEmpty()
    # Again with the same batch: nothing is counted twice.
    assert_same_rows(rows_of_spark(star_jobs.update_monthly_tables(spark, sf001, scratch)), first)
    assert_same_rows(rows_of_spark(star_jobs.monthly_of(spark, scratch)), rows_of_spark(recount))


def test_monthly_figures_by_hand(spark):
    fact = spark.createDataFrame(
        [("1", "2025-01-03", 7, "A", 2, 1.5), ("1", "2025-01-04", 7, "A", 1, 1.0), ("2", "2025-01-09", 8, "A", 1, 2.0),
         ("3", "2025-02-01", 7, "a", 4, 0.5), ("C4", "2025-02-01", 7, "a", -4, 0.5), ("5", "2025-02-01", 7, "a", 4, 0.0)],
        "invoice string, sale_date string, customer_id long, stock_code string, quantity int, unit_price double",
    ).withColumn("sale_date", F.to_date("sale_date"))
    rows = {(r[0], r[1], str(r[2])[:7]): tuple(r[3:]) for r in monthly_figures(valid_sales(fact)).collect()}
    assert rows == {("product", "A", "2025-01"): (4, 6.0, 3), ("product", "a", "2025-02"): (4, 2.0, 1),
                    ("customer", "7", "2025-01"): (None, 4.0, 2), ("customer", "8", "2025-01"): (None, 2.0, 1),
                    ("customer", "7", "2025-02"): (None, 2.0, 1)}


def test_lines_collapse_to_months_before_the_shuffle(spark, sf001):
    plan = monthly_figures(I.valid(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    shuffled_by = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert sorted(re.sub(r"#\d+L?", "", keys) for keys in shuffled_by) == ["customer_id, month", "stock_code, month"]


@pytest.mark.parametrize(("files", "repeats", "compared"), [
    ([range(0, 50), range(50, 90), range(1000, 1010)], 0, 0),
    ([range(0, 50), range(40, 90), range(1000, 1010)], 10, 100),
    ([[3, 1, 2], range(10, 20)], 0, 0),
    ([[*range(50, 60), *range(10), *range(20, 30)], range(100, 120)], 0, 0),
    ([[1, 1, 3], range(10, 20)], 1, 3),
    ([[1, None], [None]], 2, None),
    ([range(0, 100), range(10, 20), range(30, 40), range(200, 210)], 20, 120),
])
def test_line_ids_are_proven_by_ranges(spark, scratch, files, repeats, compared):
    for i, ids in enumerate(files):
        spark.createDataFrame([(x,) for x in ids], "line_id long").coalesce(1).write.parquet(os.path.join(scratch, f"part={i}"))
    stored = spark.read.parquet(scratch)
    assert star.repeated_line_ids(stored).first()[0] == repeats
    assert compared is None or star.unproven_lines(stored).count() == compared


def test_a_loaded_star_needs_no_comparison_of_ids(spark, sf001, scratch):
    star_jobs.update_monthly_tables(spark, sf001, scratch)
    fact = star_jobs.read_star(spark, scratch).fact
    assert star.unproven_lines(fact).isEmpty() and star.repeated_line_ids(fact).first()[0] == 0
