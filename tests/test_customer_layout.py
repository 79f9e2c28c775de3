"""Sales by customer: same figures as from the export, without moving lines."""

from __future__ import annotations

import re

import pytest

from helpers import assert_same_rows, duckdb_over, rows_of_spark, rows_of_sql
from tillroll.operators import segments as G
from tillroll.plans import compaction, customer_layout, sales_jobs, segment_jobs, star_jobs
from tillroll.plans import inputs as I
from tillroll.sources import sinks


@pytest.fixture(scope="module")
def star(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("star"))
    star_jobs.ensure_star(spark, sf001, folder)
    return folder


def plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [segment_jobs.rfm, segment_jobs.customer_profile, sales_jobs.sales_with_country])
def test_jobs_equal_those_from_the_export(spark, sf001, star, job):
    assert_same_rows(rows_of_spark(job(spark, sf001, star)), rows_of_spark(job(spark, sf001)))


def test_lines_are_not_shuffled(spark, star, capsys):
    sales = customer_layout.sales_by_customer(spark, star)
    assert 99001 in sales.hot_ids and len(sales.hot_ids) < customer_layout.HOT_SHARE
    assert sales.dealt.where("customer_id = 99001").isEmpty() and not sales.hot.isEmpty()
    assert "Exchange" not in plan(G.customer_aggregates(sales.dealt), capsys)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = plan(customer_layout.sales_with_country(spark, star), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # One exchange and one broadcast, both of customers.
    below = [text.split("FileScan", 1)[1].split("\n")[0] for text in re.split(r"Exchange ", joined)[1:]]
    assert len(below) == 2 and all("country" in scan and "invoice" not in scan for scan in below)


def test_a_load_adds_only_its_lines(spark, sf001, scratch):
    star_jobs.ensure_star(spark, sf001, scratch)
    customer_layout.sales_by_customer(spark, scratch)
    folder = f"{scratch}/{customer_layout.LAYOUT}"
    first = set(sinks.data_files(spark, folder))
    star_jobs.load_batch(I.clean_lines(spark, sf001, I.LATE_LINES), scratch)

    def same_as_fact() -> set:
        sales = customer_layout.sales_by_customer(spark, scratch)
        assert_same_rows(rows_of_spark(sales.dealt.unionByName(sales.hot)), rows_of_spark(star_jobs.valid_sales_of(spark, scratch)))
        return set(sinks.data_files(spark, folder))

    second = same_as_fact()
    assert first < second == same_as_fact()
    # Lines of a refresh that never ended do not count.
    table = customer_layout.sales_by_customer(spark, scratch).dealt
    name = next(t.name for t in spark.catalog.listTables() if t.name.startswith(customer_layout.LAYOUT)
                and set(spark.table(t.name).inputFiles()) == set(table.inputFiles()))
    spark.sql(f"INSERT INTO {name} PARTITION (part = 'stopped') SELECT {', '.join(spark.table(name).columns[:-1])} FROM {name} LIMIT 5")
    same_as_fact()
    compaction.compact_star(spark, scratch)
    same_as_fact()


def test_rfm_after_a_load_counts_both_exports(spark, sf001):
    expected = rows_of_sql(duckdb_over(sf001), segment_jobs.RFM_OF_BOTH_EXPORTS_SQL)
    assert_same_rows(rows_of_spark(segment_jobs.rfm_after_load(spark, sf001)), expected)


def test_a_star_without_lines(spark, scratch):
    sales = customer_layout.sales_by_customer(spark, scratch)
    assert sales.dealt.isEmpty() and sales.hot.isEmpty() and sales.hot_ids == []
    assert customer_layout.customer_aggregates(spark, scratch).isEmpty()
