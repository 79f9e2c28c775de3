"""Movement of customers between segment names from one stored model version
to another: a brute-force check of the two assignments and laws on the
stored models."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tillroll.functions.constants import RFM_FEATURES
from tillroll.operators import segments as G
from tillroll.plans import segment_jobs as GJ


def _model(version, means, stds, cents):
    return G.SegmentModel(version, G.Scaler(RFM_FEATURES, means, stds), list(enumerate(cents)))


def _nearest(point, model):
    z = [(p - m) / (s if s else 1.0) for p, m, s in zip(point, model.scaler.means, model.scaler.stds)]
    d = [np.sqrt(sum((a - b) ** 2 for a, b in zip(z, c))) for _, c in model.centroids]
    return int(np.argmin(d))


def test_both_assignments_match_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = [(i, int(rng.integers(1, 400)), int(rng.integers(1, 30)), float(rng.gamma(2.0, 300.0))) for i in range(300)]
    # repeated points and a zero-deviation feature
    rows += [(300, 5, 2, 100.0), (301, 5, 2, 100.0)]
    rfm = spark.createDataFrame(rows, "customer_id bigint, recency int, frequency bigint, monetary double")
    before = _model("a", [100.0, 5.0, 600.0], [80.0, 4.0, 400.0], [(-1.0, 0.0, 0.0), (1.0, 1.0, 1.0), (0.0, -1.0, 2.0)])
    after = _model("b", [150.0, 6.0, 500.0], [0.0, 5.0, 300.0], [(0.0, 0.0, 0.0), (2.0, 2.0, 2.0)])
    got = {r["customer_id"]: (r["from_cluster"], r["to_cluster"]) for r in G.assign_under_two(rfm, before, after).collect()}
    want = {c: (_nearest((r, f, m), before), _nearest((r, f, m), after)) for c, r, f, m in rows}
    assert got == want

    names_a = spark.createDataFrame([(0, "Lost"), (1, "VIP"), (2, "VIP")], "cluster_id int, cluster_name string")
    names_b = spark.createDataFrame([(0, "Regular")], "cluster_id int, cluster_name string")
    out = G.segment_migration(G.assign_under_two(rfm, before, after), names_a, names_b, "a", "b").collect()
    label_a = {0: "Lost", 1: "VIP", 2: "VIP"}
    # a cluster without a name falls back to its id
    label_b = {0: "Regular", 1: "Cluster 1"}
    counts = Counter((label_a[a], label_b[b]) for a, b in want.values())
    assert {(r["from_segment"], r["to_segment"]): r["customers"] for r in out} == dict(counts)
    assert all(r["changed"] == (r["from_segment"] != r["to_segment"]) for r in out)
    assert {(r["from_version"], r["to_version"]) for r in out} == {("a", "b")}
    assert round(sum(r["pct"] for r in out)) == 100


def test_stored_versions_cover_every_customer(spark, sf001):
    moved = GJ.segment_migration(spark, sf001).collect()
    customers = GJ.rfm(spark, sf001).count()
    assert sum(r["customers"] for r in moved) == customers
    # the latest version's side is the published segment distribution
    published = {r["cluster_name"]: r["customers"] for r in GJ.segment_distribution(spark, sf001).collect()}
    to_side = Counter()
    for r in moved:
        to_side[r["to_segment"]] += r["customers"]
    assert dict(to_side) == published
    # a version against itself moves nobody, and keeps the from side
    versions = {r["from_version"] for r in moved}
    (previous,) = versions
    same = GJ.segment_migration(spark, sf001, previous, previous).collect()
    assert not any(r["changed"] for r in same)
    from_side = Counter()
    for r in moved:
        from_side[r["from_segment"]] += r["customers"]
    assert {r["from_segment"]: r["customers"] for r in same} == dict(from_side)
