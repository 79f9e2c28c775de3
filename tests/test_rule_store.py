"""Itemsets that follow new sales against brute force, and stored rules over several loads."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter

from tillroll.operators import basket as B
from tillroll.operators import itemset_ledger as L
from tillroll.plans import basket_jobs, rule_store, star_jobs
from tillroll.plans import inputs as I
from tillroll.sources import sinks

DAY = dt.date(2025, 4, 4)


def brute_force(lines: list[tuple[str, str]], percent: int) -> dict[tuple[str, ...], int]:
    """Itemsets in at least ``percent`` of the invoices with two lines or more."""
    invoices: dict = {}
    for invoice, code in lines:
        invoices.setdefault(invoice, []).append(code)
    baskets = [sorted(set(codes)) for codes in invoices.values() if len(codes) > 1]
    counts = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in itertools.combinations(b, k))
    return {s: n for s, n in counts.items() if n * 100 >= percent * len(baskets)}


def test_itemsets_follow_batches_exactly(spark, monkeypatch):
    rng = random.Random(7)

    def batch(first: int, count: int, codes: str) -> list[tuple[str, str]]:
        return [(f"{rng.randint(first, first + count):05d}", c) for _ in range(count)
                for c in rng.choices(codes, weights=range(len(codes), 0, -1), k=rng.randint(1, 4))]

    mined = []
    monkeypatch.setattr(L, "new_ledger", lambda baskets, s, build=L.new_ledger: mined.append(1) or build(baskets, s))
    lines = batch(0, 500, "abcdefgh")
    frame = spark.createDataFrame(lines, "invoice string, stock_code string")
    ledger = L.new_ledger(B.multi_line_baskets(frame), 0.05)
    # Batches change old invoices, bring a code that was rare before, or one never seen.
    for first, codes in ((480, "abcdefgh"), (500, "hgfedcba"), (560, "xyab"), (0, "a"), (620, "xy")):
        added = batch(first, 25, codes)
        new = spark.createDataFrame(added, frame.schema)
        whole = frame.unionByName(new)
        ledger = L.update_ledger(ledger, L.changed_baskets(frame, new), lambda whole=whole: B.multi_line_baskets(whole), 0.05)
        lines, frame = lines + added, whole
        got = {tuple(r["items"]): r["count"] for r in ledger.frequent(0.05).collect()}
        assert got == brute_force(lines, 5)
    assert len(mined) < 4  # most batches are counted without mining all baskets


def test_rules_follow_the_star(spark, sf001, scratch):
    star, results = os.path.join(scratch, "star"), os.path.join(scratch, "results")
    rows = rule_store.refresh_rules_after_load(spark, sf001, star, results, DAY).collect()
    old = {(tuple(r[0]), tuple(r[1])): r["lift"] for r in basket_jobs.association_rules(spark, sf001).collect()}
    valid = star_jobs.valid_sales_of(spark, star)
    sets, n = B.frequent_itemsets(B.multi_line_baskets(valid), 0.01)
    new = {(tuple(r[0]), tuple(r[1])): r["lift"] for r in B.association_rules(sets, n).collect()}
    assert {(tuple(r["antecedents"]), tuple(r["consequents"])): (r["old_lift"], r["lift"], r["status"]) for r in rows} == {
        k: (old.get(k), new.get(k), "new" if k not in old else "gone" if k not in new else "kept") for k in old | new}
    published = sinks.read_current(spark, f"{results}/association_rules")
    assert published.count() == min(100, len(new))
    # The same batch again: nothing is loaded, mined or written.
    before = sinks.published(spark, results)
    again = rule_store.refresh_rules_after_load(spark, sf001, star, results, DAY + dt.timedelta(days=1))
    assert {r["status"] for r in again.collect()} == {"kept"} and again.where("old_lift <> lift").count() == 0
    assert sinks.published(spark, results) == before


def test_published_rules_are_reused_for_the_same_export(spark, sf001, scratch):
    first = rule_store.mine_association_rules(spark, sf001, DAY, scratch).collect()
    again = rule_store.mine_association_rules(spark, sf001, DAY + dt.timedelta(days=9), scratch).collect()
    assert first and sorted(first) == sorted(again)
    assert star_jobs.batch_id_of(I.clean_lines(spark, sf001)) == sinks.read_current(
        spark, f"{scratch}/association_rules_source").first()["sales"][0]
