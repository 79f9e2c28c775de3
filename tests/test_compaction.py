"""Compacting a star after many loads: same rows, fewer files, and later loads go on."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from tillroll.operators import star
from tillroll.plans import compaction, rule_store, star_jobs
from tillroll.plans import inputs as I
from tillroll.sources import sinks


def test_compaction_keeps_every_row(spark, sf001, scratch):
    target, results = f"{scratch}/star", f"{scratch}/results"
    star_jobs.ensure_star(spark, sf001, target)
    late = I.clean_lines(spark, sf001, I.LATE_LINES)
    for part in range(3):
        star_jobs.load_batch(late.where(F.pmod("customer_id", F.lit(4)) == part), target, f"part-{part}")
    rules = rule_store.rules_of_star(spark, target, results)
    before = star_jobs.read_star(spark, target)
    tables = {"dim_date": before.dates, "dim_customer": before.customers, "dim_product": before.products, "fact_sales": before.fact}
    rows, months = {k: sorted(df.collect()) for k, df in tables.items()}, rows_of_spark(before.figures)
    report = {r["table_name"]: r for r in compaction.compact_star(spark, target).collect()}
    assert {k: r["row_count"] for k, r in report.items()} == {k: len(v) for k, v in rows.items()}
    assert all(r["files_after"] <= r["files_before"] for r in report.values())
    assert report["fact_sales"]["files_after"] == 1 < report["fact_sales"]["files_before"]
    now = star_jobs.read_star(spark, target)
    assert sorted(now.fact.collect()) == rows["fact_sales"] and sorted(now.products.collect()) == rows["dim_product"]
    assert_same_rows(rows_of_spark(now.figures), months)
    # A reader that started earlier still finds its files, and the ids need no comparison.
    assert before.fact.count() == len(rows["fact_sales"]) and star.unproven_lines(now.fact).isEmpty()
    # Batches are still known, the rules still stand, and the next load works.
    published = sinks.published(spark, results)
    star_jobs.load_batch(late.where(F.pmod("customer_id", F.lit(4)) == 0), target, "part-0")
    assert rule_store.rules_of_star(spark, target, results).count() == rules.count() and sinks.published(spark, results) == published
    last = star_jobs.load_batch(late.where(F.pmod("customer_id", F.lit(4)) == 3), target, "part-3")
    assert last.fact.count() == len(rows["fact_sales"]) + late.where(F.pmod("customer_id", F.lit(4)) == 3).count()
    assert last.fact.select("line_id").distinct().count() == last.fact.count()
    again = compaction.compact_star(spark, target)
    assert again.where("files_after > files_before").isEmpty()
