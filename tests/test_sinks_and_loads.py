"""Result-table sinks, batch loads that survive reruns, and the streams."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from tillroll.operators import star
from tillroll.plans import star_jobs
from tillroll.sources import sinks
from tillroll.sources.tables import read_raw_lines
from tillroll.streaming import loads

RAW = "invoice string, stockcode string, description string, quantity int, invoicedate timestamp_ntz, price double, customer_id bigint, country string"


def _lines_file(spark, folder, rows):
    spark.createDataFrame(rows, RAW).coalesce(1).write.parquet(folder)
    return folder


def _rows(n0, n, customer=1, country="France", desc="MUG"):
    return [(str(1000 + i), f"A{i % 3}", desc, 1 + i % 4, dt.datetime(2024, 1 + i % 12, 1 + i % 27, 10), 1.5, customer + i % 2, country) for i in range(n0, n0 + n)]


def test_replace_from_keeps_older_and_null_dates(spark, scratch):
    schema = "k string, forecast_month date, v bigint"
    stored = spark.createDataFrame(
        [("a", dt.date(2024, 12, 1), 1), ("a", dt.date(2024, 12, 1), 1), ("a", dt.date(2025, 1, 1), 2), ("b", None, 3), ("c", dt.date(2025, 6, 1), 4)], schema
    )
    new = spark.createDataFrame([("a", dt.date(2025, 1, 1), 9)], schema)
    target = os.path.join(scratch, "fc")
    first = sorted(sinks.replace_from(new, target, "forecast_month", dt.date(2025, 1, 1), stored).collect(), key=str)
    assert [tuple(r) for r in first] == sorted(
        [("a", dt.date(2024, 12, 1), 1), ("a", dt.date(2024, 12, 1), 1), ("b", None, 3), ("a", dt.date(2025, 1, 1), 9)], key=str
    )
    second = sorted(sinks.replace_from(new, target, "forecast_month", dt.date(2025, 1, 1)).collect(), key=str)
    assert second == first


def test_replace_day_twice_leaves_one_snapshot(spark, scratch):
    schema = "kpi_name string, value double, category string, updated_on date"
    day, other = dt.date(2025, 3, 1), dt.date(2025, 2, 1)
    history = spark.createDataFrame([("x", 1.0, "General", other), ("x", 1.0, "General", other), ("x", 5.0, "General", day)], schema)
    new = spark.createDataFrame([("x", 7.0, "General", day)], schema)
    target = os.path.join(scratch, "kpis")
    sinks.replace_day(new, target, "updated_on", day, history)
    again = sinks.replace_day(new, target, "updated_on", day).collect()
    assert sorted((r["value"], r["updated_on"]) for r in again) == [(1.0, other), (1.0, other), (7.0, day)]


def test_insert_if_absent_never_changes_stored_rows(spark, scratch):
    target = os.path.join(scratch, "dim")
    first = spark.createDataFrame([(1, "France")], "customer_id bigint, country string")
    sinks.insert_if_absent(first, target, ["customer_id"], "b1")
    second = spark.createDataFrame([(1, "Spain"), (2, "Norway")], "customer_id bigint, country string")
    sinks.insert_if_absent(second, target, ["customer_id"], "b2")
    out = sinks.insert_if_absent(second, target, ["customer_id"], "b2")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "France"), (2, "Norway")]


def test_batch_load_is_safe_to_repeat_and_resume(spark, scratch):
    base = _lines_file(spark, os.path.join(scratch, "base"), _rows(0, 40))
    late = _lines_file(spark, os.path.join(scratch, "late"), _rows(30, 20, customer=7, country="Spain", desc="MUG (NEW)"))
    once = os.path.join(scratch, "star1")
    star_jobs.load_star(star.clean_lines(read_raw_lines(spark, base)), once)
    single = star_jobs.load_batch(star.clean_lines(read_raw_lines(spark, late)), once)
    want = sorted(tuple(r) for r in single.fact.collect())
    again = star_jobs.load_batch(star.clean_lines(read_raw_lines(spark, late)), once)
    assert sorted(tuple(r) for r in again.fact.collect()) == want
    # Resume: a run that stopped after writing the dimensions, then restarted.
    twice = os.path.join(scratch, "star2")
    star_jobs.load_star(star.clean_lines(read_raw_lines(spark, base)), twice)
    batch = star.clean_lines(read_raw_lines(spark, late))
    bid = star_jobs.batch_id_of(batch)
    sinks.insert_if_absent(star.dim_customer(batch), star_jobs.star_path(spark, twice, star_jobs.DIM_CUSTOMER), ["customer_id"], bid)
    resumed = star_jobs.load_batch(batch, twice)
    assert sorted(tuple(r) for r in resumed.fact.collect()) == want
    assert resumed.fact.count() == 60
    assert resumed.fact.select("line_id").distinct().count() == 60
    countries = {r["customer_id"]: r["country"] for r in resumed.customers.collect()}
    assert countries[1] == "France" and countries[7] == "Spain"
    assert {r["description"] for r in resumed.products.collect()} == {"MUG"}
    assert all(r["violations"] == 0 for r in star_jobs.check_keys(resumed).collect())


def test_streams_resume_to_the_batch_result(spark, scratch):
    first = _lines_file(spark, os.path.join(scratch, "f1"), _rows(0, 40))
    second = _lines_file(spark, os.path.join(scratch, "f2"), _rows(30, 25, customer=7) + [(None, "A1", "MUG", 1, dt.datetime(2024, 1, 1), 1.0, 1, "France")])
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def land(folder, name):
        part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        shutil.copyfile(os.path.join(folder, part), os.path.join(landing, name))

    star_dir, ckpt = os.path.join(scratch, "star"), os.path.join(scratch, "ckpt")
    table, ckpt2 = os.path.join(scratch, "monthly"), os.path.join(scratch, "ckpt2")
    land(first, "0001.parquet")
    loads.stream_star_load(spark, landing, star_dir, ckpt)
    loads.stream_monthly_product_sales(spark, landing, table, ckpt2)
    land(second, "0002.parquet")
    fact = loads.stream_star_load(spark, landing, star_dir, ckpt)
    again = loads.stream_star_load(spark, landing, star_dir, ckpt)
    assert fact.count() == again.count() == 40 + 25
    assert fact.select("line_id").distinct().count() == 65
    monthly = loads.stream_monthly_product_sales(spark, landing, table, ckpt2)
    lines = star.clean_lines(read_raw_lines(spark, first).unionByName(read_raw_lines(spark, second)))
    batch = loads.monthly_product_updates(lines)
    assert sorted(tuple(r) for r in monthly.collect()) == sorted(tuple(r) for r in batch.collect())


def test_csv_export_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 3, 2, 0.1 + 0.2, 0), (2, 1, 1, 1e-7, 1)], "customer_id bigint, recency int, frequency bigint, monetary double, cluster_id int")
    path = os.path.join(scratch, "csv")
    sinks.export_csv(df, path)
    sinks.export_csv(df, path)
    back = spark.read.option("header", True).schema(df.schema).csv(path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_a_new_file_under_a_used_path_is_a_new_batch(spark, scratch):
    star_dir, path = os.path.join(scratch, "star"), os.path.join(scratch, "daily")
    for rows in (_rows(0, 7), _rows(20, 9)):
        spark.createDataFrame(rows, RAW).coalesce(1).write.mode("overwrite").parquet(path)
        spark.catalog.refreshByPath(path)
        loaded = star_jobs.load_batch(star.clean_lines(read_raw_lines(spark, path)), star_dir)
    assert loaded.fact.count() == 16
    assert all(r["violations"] == 0 for r in star_jobs.check_keys(loaded).collect())


def test_loads_without_a_complete_line(spark, scratch):
    incomplete = [(None, "A1", "MUG", 1, dt.datetime(2024, 1, 1), 1.0, 1, "France")]
    empty = star.clean_lines(read_raw_lines(spark, _lines_file(spark, os.path.join(scratch, "none"), incomplete)))
    some = star.clean_lines(read_raw_lines(spark, _lines_file(spark, os.path.join(scratch, "some"), _rows(0, 5))))
    star_dir = os.path.join(scratch, "star")
    assert star_jobs.load_batch(empty, star_dir).fact.count() == 0
    assert star_jobs.load_batch(some, star_dir).fact.count() == 5
    assert star_jobs.load_batch(empty, star_dir).fact.count() == 5
    full = star_jobs.load_star(empty, star_dir)
    assert (full.fact.count(), full.dates.count()) == (0, 0)


def test_a_stopped_run_leaves_stored_tables(spark, scratch, monkeypatch):
    star_dir = os.path.join(scratch, "star")
    lines = [star.clean_lines(read_raw_lines(spark, _lines_file(spark, os.path.join(scratch, f"l{n}"), _rows(0, n)))) for n in (6, 9)]
    star_jobs.load_star(lines[0], star_dir)
    written = []
    stage = sinks.stage_version

    def stop_after(limit):
        def staged(df, target, partition_by=None):
            if len(written) == limit:
                raise OSError("the run is stopped here by the test")
            written.append(target)
            return stage(df, target, partition_by)
        return staged

    for limit in range(5):
        written.clear()
        monkeypatch.setattr(sinks, "stage_version", stop_after(limit))
        with pytest.raises(OSError):
            star_jobs.load_star(lines[1], star_dir)
        assert star_jobs.read_star(spark, star_dir).fact.count() == 6
    monkeypatch.setattr(sinks, "stage_version", stage)
    monkeypatch.setattr(star_jobs, "assert_keys", lambda s: (_ for _ in ()).throw(ValueError("keys fail, by the test")))
    with pytest.raises(ValueError):
        star_jobs.load_star(lines[1], star_dir)
    assert star_jobs.read_star(spark, star_dir).fact.count() == 6


def test_a_rerun_over_its_own_result_changes_nothing(spark, scratch):
    schema = "stock_code string, forecast_month date, predicted_quantity bigint"
    new = spark.createDataFrame([("a", dt.date(2024, 11, 1), 5), ("a", dt.date(2025, 1, 1), 6)], schema)
    stored = spark.createDataFrame([("a", dt.date(2024, 11, 1), 1), ("b", None, 2), ("b", None, 2)], schema)
    target = os.path.join(scratch, "results", "forecasts")

    def run():
        out = sinks.replace_from(new, target, "forecast_month", dt.date(2025, 1, 1), stored, ["stock_code"])
        return sorted(map(str, out.collect()))

    first = run()
    assert len(first) == 4 and run() == first
