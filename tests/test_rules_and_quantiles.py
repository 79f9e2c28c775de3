"""Itemsets and rules against brute force; exact quantiles against NumPy."""

from __future__ import annotations

import collections
import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from tillroll.operators import basket as B
from tillroll.operators import itemset_counts
from tillroll.operators.quantiles import exact_quantiles


def brute_rules(baskets, min_support, min_lift=1.0):
    n = len(baskets)
    items = sorted({i for b in baskets for i in b})
    counts = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            c = sum(1 for b in baskets if set(combo) <= b)
            if c and Fraction(c, n) >= Fraction(str(min_support)):
                counts[combo] = c
                found = True
        if not found:
            break
    rules = {}
    for s, cs in counts.items():
        if len(s) < 2:
            continue
        for r in range(1, len(s)):
            for a in itertools.combinations(s, r):
                c = tuple(x for x in s if x not in a)
                ca, cc = counts[a], counts[c]
                if cs * n >= min_lift * ca * cc:
                    rules[(a, c)] = (cs / n, cs / ca, cs * n / (ca * cc))
    return counts, rules


def _mine(spark, baskets, min_support):
    df = spark.createDataFrame([(str(i), sorted(b)) for i, b in enumerate(baskets)], "invoice string, items array<string>")
    sets, n = B.frequent_itemsets(df, min_support)
    rules = B.association_rules(sets, n)
    got_sets = {tuple(r["items"]): r["count"] for r in sets.collect()}
    got_rules = {(tuple(r["antecedents"]), tuple(r["consequents"])): (r["support"], r["confidence"], r["lift"]) for r in rules.collect()}
    return got_sets, got_rules, rules


def test_three_item_sets_give_all_splits(spark):
    baskets = [{"a", "b", "c"}, {"a", "b", "c"}, {"a", "b"}, {"d"}]
    sets, rules, df = _mine(spark, baskets, 0.5)
    assert len(sets) == 7
    assert len(rules) == 12
    assert all(v[2] == pytest.approx(4 / 3) for v in rules.values())
    assert rules[(("c",), ("a", "b"))][:2] == (0.5, 1.0)
    row = df.filter("array_contains(antecedents, 'c') AND size(antecedents) = 1 AND size(consequents) = 2").first()
    assert row["conviction"] == float("inf")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_baskets_match_brute_force(spark, seed):
    rng = random.Random(seed)
    alphabet = list("abcdefg")
    baskets = [set(rng.sample(alphabet, rng.randint(1, 5))) for _ in range(40)]
    want_sets, want_rules = brute_rules(baskets, 0.15)
    got_sets, got_rules, _ = _mine(spark, baskets, 0.15)
    assert got_sets == want_sets
    assert set(got_rules) == set(want_rules)
    for k, v in want_rules.items():
        assert got_rules[k] == pytest.approx(v, rel=1e-12)


def test_support_threshold_is_exact(spark):
    # 7 of 100 baskets hold x: support 0.07 must keep it although 0.07 * 100 > 7 in floats.
    baskets = [{"x", "y"}] * 7 + [{"z"}] * 93
    got_sets, _, _ = _mine(spark, baskets, 0.07)
    assert got_sets[("x",)] == 7 and got_sets[("x", "y")] == 7


def test_rule_mining_skips_small_runs(spark):
    df = spark.createDataFrame([(str(i), ["a", "b"]) for i in range(99)], "invoice string, items array<string>")
    rules, summary = B.mine_rules(df, 0.01, 1.0, 100)
    assert rules.count() == 0 and summary.first()["rules"] == 0 and summary.first()["baskets"] == 99
    df = spark.createDataFrame([(str(i), ["a", "b"]) for i in range(100)], "invoice string, items array<string>")
    rules, summary = B.mine_rules(df, 0.01, 1.0, 100)
    assert rules.count() == 2 and summary.first()["rules"] == 2


@pytest.mark.parametrize("seed", [0, 1])
def test_exact_quantiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(4):
        size = [1, 2, 57, 3000][g]
        values = rng.integers(0, 40, size).astype(float) if g == 3 else rng.normal(size=size)
        rows += [(g, float(v)) for v in values]
    rows += [(2, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = {"q0": 0.0, "q25": 0.25, "q50": 0.5, "q80": 0.8, "q100": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in range(4):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.percentile(vals, p * 100)), rel=1e-12, abs=1e-12)
    whole = exact_quantiles(df, "v", {"q50": 0.5}).first()["q50"]
    assert whole == pytest.approx(float(np.percentile([v for _, v in rows if v is not None], 50)))



def test_splits_of_one_itemset_spread_over_ranges(spark):
    # Eight items bought together in all ten baskets: every subset is an
    # itemset of count 10 and every split has lift 1. Ranges of 2^4 masks
    # cut the 254 splits into sixteen ranges.
    items = [f"i{k}" for k in range(8)]
    subsets = [list(c) for size in range(1, 9) for c in itertools.combinations(items, size)]
    sets = spark.createDataFrame(
        [(s, len(s), 10, 1.0) for s in subsets], "items array<string>, size int, count bigint, support double"
    )
    got = {(tuple(r["antecedents"]), tuple(r["consequents"])): r["lift"]
           for r in B.association_rules(sets, 10, split_range_bits=4).collect()}
    want = {(a, tuple(x for x in s if x not in a))
            for s in map(tuple, subsets) if len(s) >= 2 for r in range(1, len(s)) for a in itertools.combinations(s, r)}
    assert set(got) == want and set(got.values()) == {1.0}


def test_more_baskets_are_mined_in_more_tasks(spark, monkeypatch):
    rows = spark.createDataFrame([(["a", "b", "c"][: 1 + i % 3],) for i in range(120)], "items array<string>")
    few = B.mine_itemsets(rows, 30, 120)
    monkeypatch.setattr(B, "BASKETS_PER_TASK", 4)
    many = B.mine_itemsets(rows, 30, 120)
    assert many.rdd.getNumPartitions() == 30 > few.rdd.getNumPartitions()
    assert sorted(many.collect()) == sorted(few.collect()) and len(many.collect()) == 7


def test_itemsets_of_many_baskets_equal_a_plain_count(spark):
    rng = random.Random(5)
    baskets = [sorted(rng.sample("abcdefgh", rng.randint(0, 6))) for _ in range(3_000)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>").coalesce(1)
    got = {tuple(r["items"]): r["count"] for r in B.mine_itemsets(df, 200, len(baskets)).collect()}
    plain = collections.Counter(s for b in baskets for k in range(1, len(b) + 1) for s in itertools.combinations(b, k))
    assert got == {s: n for s, n in plain.items() if n >= 200} and max(map(len, got)) >= 3
    assert B.mine_itemsets(df.limit(0), 1, 0).count() == 0


def test_pairs_are_counted_across_blocks_of_items_and_baskets(monkeypatch):
    monkeypatch.setattr(itemset_counts, "AT_ONCE", 3)
    held = np.random.default_rng(4).random((8, 64)) < 0.4
    pairs = np.array([p for p in itertools.combinations(range(8), 2) if p != (2, 5)], np.int32)
    total = np.ones(len(pairs), np.int64)
    itemset_counts.add_counts(total, held, pairs)
    assert total.tolist() == [1 + int((held[a] & held[b]).sum()) for a, b in pairs]
