"""The replayed segmentation against scoring each month on its own."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators import segments as G
from tillroll.operators.segment_history import segment_history
from tillroll.plans import inputs as I
from tillroll.plans import segment_jobs


def test_months_equal_separate_runs(spark, sf001):
    valid = I.valid(spark, sf001).cache()
    model = segment_jobs._stored_model(spark, sf001)
    rows = {(r["month"], r["cluster_id"]): r for r in segment_history(valid, model).collect()}
    months = sorted({m for m, _ in rows})
    assert len(rows) == len(months) * len(model.centroids)

    def clusters(month):
        seen = valid.filter(F.col("month") <= F.lit(month))
        return {r["customer_id"]: r["cluster_id"] for r in G.assign_clusters(G.rfm(seen), model).collect()}

    for at in (0, 11, len(months) - 1):
        now, before = clusters(months[at]), clusters(months[at - 1]) if at else {}
        want = {
            "customers": Counter(now.values()),
            "first_time": Counter(c for k, c in now.items() if k not in before),
            "moved_in": Counter(c for k, c in now.items() if k in before and before[k] != c),
            "moved_out": Counter(c for k, c in before.items() if now[k] != c)}
        for cluster, _ in model.centroids:
            got = rows[months[at], cluster]
            assert {k: got[k] for k in want} == {k: v[cluster] for k, v in want.items()}
    valid.unpersist()


def test_no_model_and_no_sales_give_no_rows(spark, sf001):
    valid = I.valid(spark, sf001)
    assert segment_history(valid, None).count() == 0
    assert segment_history(valid.limit(0), segment_jobs._stored_model(spark, sf001)).count() == 0
