"""Scaling, silhouette, k-means fixed points, naming and box statistics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import segments as G


def test_population_deviation_and_silhouette(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, 7.0)], "customer_id bigint, recency double")
    sc = G.fit_scaler(df, ("recency",))
    assert sc.stds[0] == pytest.approx(2.2913, abs=1e-4)
    pts = spark.createDataFrame(
        [(1, 0, 1.0, 0.0, 0.0), (2, 0, 2.0, 0.0, 0.0), (3, 1, 4.0, 0.0, 0.0), (4, 1, 7.0, 0.0, 0.0)],
        "customer_id bigint, cluster_id int, x double, y double, z double",
    )
    assert G.silhouette(pts).first()["silhouette"] == pytest.approx(0.444986, abs=1e-6)
    assert G.silhouette(pts, tile_size=1).first()["silhouette"] == pytest.approx(0.444986, abs=1e-6)
    assert G.sampled_silhouette(pts, 2000).first()["silhouette"] == pytest.approx(0.444986, abs=1e-6)


def test_singleton_cluster_scores_zero(spark):
    pts = spark.createDataFrame(
        [(1, 0, 0.0, 0.0, 0.0), (2, 0, 1.0, 0.0, 0.0), (3, 1, 10.0, 0.0, 0.0)],
        "customer_id bigint, cluster_id int, x double, y double, z double",
    )
    s = G.silhouette(pts).first()
    # a point alone scores 0; the two others score 1 - 1/avg(10, 9)... computed by hand:
    a1, b1 = 1.0, 10.0
    a2, b2 = 1.0, 9.0
    want = ((b1 - a1) / b1 + (b2 - a2) / b2 + 0.0) / 3
    assert s["silhouette"] == pytest.approx(want) and s["clusters"] == 2


def test_kmeans_reaches_a_fixed_point(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[-5.0, 0, 0], [0, 5.0, 0], [5.0, 0, 5.0]])
    rows = []
    for i in range(300):
        c = centres[i % 3] + rng.normal(scale=0.3, size=3)
        rows.append((i, *map(float, c)))
    rows.append((1000, *map(float, centres[0])))
    rows.append((1001, *map(float, centres[0])))
    df = spark.createDataFrame(rows, "customer_id bigint, recency_z double, frequency_z double, monetary_z double")
    assigned, cents = G.fit_kmeans(df, 3, seed=42)
    got = assigned.toPandas()
    assert sorted(got["cluster_id"].unique()) == [0, 1, 2]
    assert [c for _, c in cents] == sorted(c for _, c in cents)
    for cid, c in cents:
        members = got[got.cluster_id == cid][["recency_z", "frequency_z", "monetary_z"]].to_numpy()
        assert np.allclose(members.mean(axis=0), c, atol=1e-6)
    pts = got[["recency_z", "frequency_z", "monetary_z"]].to_numpy()
    dist = np.sqrt(((pts[:, None, :] - np.array([c for _, c in cents])[None]) ** 2).sum(axis=2))
    assert (dist.argmin(axis=1) == got["cluster_id"].to_numpy()).all()
    same = got[got.customer_id.isin([1000, 1001])]["cluster_id"].unique()
    assert len(same) == 1
    # the three planted groups are recovered up to relabelling
    planted = got[got.customer_id < 300]
    for g in range(3):
        assert planted[planted.customer_id % 3 == g]["cluster_id"].nunique() == 1


def test_names_and_box_stats(spark):
    rows = [(i, r, f, m) for i, (r, f, m) in enumerate([(1, 50, 9000.0), (2, 40, 8000.0), (300, 1, 10.0), (250, 2, 20.0), (30, 5, 100.0), (40, 6, 120.0), (35, 5, 110.0)])]
    assigned = spark.createDataFrame(
        [(i, r, f, m, 0 if i < 2 else (1 if i < 4 else 2)) for i, r, f, m in rows],
        "customer_id bigint, recency int, frequency bigint, monetary double, cluster_id int",
    )
    names = {r["cluster_id"]: r["cluster_name"] for r in G.label_clusters(G.cluster_profile(assigned), assigned).collect()}
    assert names == {0: "VIP", 1: "Lost", 2: "Regular"}
    box = {(r["cluster_id"], r["metric"]): r for r in G.cluster_box_stats(assigned).collect()}
    vals = np.array([100.0, 120.0, 110.0])
    b = box[(2, "monetary")]
    assert (b["q1"], b["median"], b["q3"]) == pytest.approx(tuple(np.percentile(vals, [25, 50, 75])))
    assert b["outliers"] == 0 and b["lower_whisker"] == 100.0 and b["upper_whisker"] == 120.0


def test_assignment_ties_go_to_the_smaller_id(spark):
    model = G.SegmentModel("v", G.Scaler(("recency", "frequency", "monetary"), [0.0, 0.0, 0.0], [1.0, 0.0, 1.0]), [(0, (1.0, 0.0, 0.0)), (1, (-1.0, 0.0, 0.0))])
    rfm = spark.createDataFrame([(1, 0, 0, 0.0), (2, 1, 3, 0.0)], "customer_id bigint, recency int, frequency bigint, monetary double")
    got = {r["customer_id"]: r["cluster_id"] for r in G.assign_clusters(rfm, model).collect()}
    assert got == {1: 0, 2: 0}
    assert F is not None
