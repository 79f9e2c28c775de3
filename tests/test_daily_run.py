"""The daily run: loads once, scores from the stored star, and repeats exactly."""

from __future__ import annotations

import os

from tillroll.plans import scoring_run as RUN
from tillroll.plans import star_jobs
from tillroll.sources import sinks


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeated_day_changes_nothing(spark, sf001, scratch):
    star, results = os.path.join(scratch, "star"), os.path.join(scratch, "results")

    def run():
        kpis = _rows(RUN.daily_load_and_score(spark, sf001, star_dir=star, results_dir=results))
        tables = {name: _rows(sinks.read_current(spark, f"{results}/{name}")) for name in sinks.published(spark, results)}
        return kpis, tables, star_jobs.read_star(spark, star).fact.count()

    first, second = run(), run()
    assert first[0] == second[0] and first[2] == second[2]
    for name, rows in first[1].items():
        assert rows == second[1][name], name
    assert first[2] == star_jobs.incremental_star_load(spark, sf001).count()
    # The views stand in the catalog, so another session finds them.
    other = spark.newSession()
    assert all(other.table(name).count() == len(first[1][name]) for name in RUN.VIEW_NAMES)
