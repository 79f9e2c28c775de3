"""The scoring run: a rerun on the same day changes nothing, and only the
chosen analyses run."""

from __future__ import annotations

import datetime as dt
import os

from tillroll.operators import segments as G
from tillroll.plans import inputs as I
from tillroll.plans import scoring_run as RUN
from tillroll.sources import sinks


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rerun_same_day_is_idempotent(spark, sf001, scratch):
    s = I.star_of(spark, sf001)
    models = I.table(spark, sf001, "forecast_models")
    seg = G.load_segment_model(I.table(spark, sf001, "segment_models"), I.table(spark, sf001, "segment_centroids"))
    day = dt.date(2025, 3, 20)
    results = os.path.join(scratch, "results")

    def run():
        stored = RUN.StoredTables(results, RUN._seeds(spark, sf001))
        return RUN.run_scoring(spark, s, stored, models, seg, RUN.ALL_ANALYSES, day)

    first = run()
    # Rules, segments and the summary are dated on the run day, after the
    # cutoff, so a second run on the same day replaces them exactly.
    same_day = (RUN.RULES, RUN.SEGMENTS, RUN.CLUSTER_SUMMARY)
    tables = {k: _sorted(first.tables[k]) for k in same_day}
    kpis = _sorted(first.kpis)
    forecasts = _sorted(first.tables[RUN.PRODUCT_FORECASTS])
    second = run()
    assert {k: _sorted(second.tables[k]) for k in same_day} == tables
    assert _sorted(second.kpis) == kpis
    # Forecast rows dated before the cutoff are kept by rule; a run from the
    # same stored table gives the same forecast table.
    fresh = RUN.run_scoring(
        spark, s, RUN.StoredTables(os.path.join(scratch, "fresh"), RUN._seeds(spark, sf001)), models, seg, RUN.ALL_ANALYSES, day
    )
    assert _sorted(fresh.tables[RUN.PRODUCT_FORECASTS]) == forecasts
    assert sorted(r["view_name"] for r in second.views.collect()) == sorted(RUN.VIEW_NAMES)
    summary = second.summary.first()
    assert summary["segmented_customers"] > 0 and summary["horizon"] == 12


def test_only_chosen_analyses_run(spark, sf001, scratch):
    s = I.star_of(spark, sf001)
    models = I.table(spark, sf001, "forecast_models")
    stored = RUN.StoredTables(os.path.join(scratch, "results"), RUN._seeds(spark, sf001))
    out = RUN.run_scoring(spark, s, stored, models, None, ("product_forecasts",), dt.date(2025, 3, 20))
    row = out.summary.first()
    assert row["product_forecast_rows"] > 0
    assert (row["customer_forecast_rows"], row["rules"], row["segmented_customers"]) == (0, 0, 0)
    assert [r["view_name"] for r in out.views.collect()] == ["forecast_vs_actual"]


def test_four_nights_with_a_moving_cutoff_keep_one_set_of_rules(spark, sf001, scratch):
    results = os.path.join(scratch, "results")
    first = dt.date(2025, 3, 20)
    for night in range(4):
        day = first + dt.timedelta(days=night)
        summary = RUN.nightly_scoring_run(spark, sf001, ("association_rules",), day, day, results).first()
        rules = sinks.read_current(spark, f"{results}/{RUN.RULES}")
        assert summary["rules"] == rules.count() == 100
        assert [r[0] for r in rules.select("generated_on").distinct().collect()] == [first]
