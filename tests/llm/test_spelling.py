"""Search with one error and spelling groups against plain Python."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np

from tillroll.llm import queries, spelling
from tillroll.llm.fm_index import FmIndex
from tillroll.llm.spelling import group_spellings, near_words


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def all_near(words) -> set[tuple[str, str]]:
    """Pairs one edit apart, by the strings that remain when one letter is left out."""
    holes: dict = {}
    for w in words:
        for key in [w, *((i, w[:i] + w[i + 1:]) for i in range(len(w))), *(w[:i] + w[i + 1:] for i in range(len(w)))]:
            holes.setdefault(key, set()).add(w)
    return {(a, b) for group in holes.values() for a in group for b in group if a != b and one_apart(a, b)}


def made_up_words(count: int, letters: str = "abé", seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(count)})


def test_index_finds_words_with_one_error_before_the_exact_end():
    words, queries_ = made_up_words(300), made_up_words(80, "abéx", 2)
    exact = np.array([len(q) // 2 for q in queries_])
    found = FmIndex(words).one_error(queries_, exact)
    want = {(q, w) for q, e in zip(queries_, exact) for w in words
            if w.endswith(q[len(q) - e:]) and one_apart(q[: len(q) - e], w[: len(w) - e])}
    assert {(queries_[i], words[j]) for i, j in zip(*found)} == want
    assert [len(x) for x in FmIndex([]).one_error(["a"], np.array([0]))] == [0, 0]
    assert [len(x) for x in FmIndex(["a"]).one_error([], np.array([], int))] == [0, 0]


def test_near_words_equal_brute_force_with_crowded_halves(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_PER_INDEX", 20)  # so that common halves are dealt out in pieces
    words = [*made_up_words(250), "z" * 3000, "z" * 3001, "prefix" * 3 + "a", "prefix" * 3 + "b", "𝒳yz", "𝒳y"]
    rows = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")).collect()
    assert len(rows) == len({(r["word"], r["near"]) for r in rows})
    assert {(r["word"], r["near"]) for r in rows} == all_near(words)
    assert all(words[r["near_n"]] == r["near"] for r in rows)


def expected_groups(counts: dict[str, int]) -> set[tuple]:
    near: dict = {}
    for a, b in all_near(counts):
        near.setdefault(a, []).append(b)
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in near}
    form = {w: b for w, b in best.items() if counts[b] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near.get(w, [])), counts.get(form.get(w))) for w, n in counts.items()}


def test_forms_and_roots_with_ties_and_chains(spark):
    counts = {"house": 5, "houses": 30, "housed": 30, "housesx": 160, "housesxy": 900, "alone": 7, "mouse": 24, "louse": 24, "a": 1}
    rows = group_spellings(spark.createDataFrame([*counts.items(), (None, 9)], "word string, n int"))
    assert set(map(tuple, rows.collect())) == expected_groups(counts)
    assert group_spellings(rows.limit(0)).count() == 0


def test_variants_in_documents_equal_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    counts: Counter = Counter()
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 199 else run[: h % len(run)] + run[h % len(run) + 1:]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    got = set(map(tuple, queries.spelling_variants(spark, folder).collect()))
    assert got == expected_groups(words) and any(r[1] for r in got)
