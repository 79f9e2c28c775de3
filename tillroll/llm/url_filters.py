"""URL rules as one bit-parallel automaton.

All glob patterns are packed into the bits of a few machine words. Reading one
character of a URL is a shift, an AND with the character's mask and an OR that
keeps wildcards alive, for all patterns and a whole batch of URLs at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (host, path prefix, verdict). A rule fits its host and all subdomains.
HOST_RULES = (
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

# Host patterns of unwanted sites, for URLs that no rule fits.
UNWANTED_HOSTS = (
    "*adult*", "*casino*", "*porn*", "*pills*", "*viagra*", "*spam*", "*-bets*", "*bets-*", "ads-*", "*.ads-*", "ads.*",
    "*.ads.*", "*tracker*")

BOUNDARY = 0xFF  # between host and path; no UTF-8 text has this byte
ROWS = 4096


class GlobAutomaton:
    """Globs over ``host``, boundary, ``path``. ``*`` is any run of characters
    and stays within its part, ``?`` is any one byte."""

    def __init__(self, globs: list[tuple[str, str]]):
        states: list[tuple[set[int] | None, int]] = []  # the bytes that lead into a state; its pattern if it ends one
        loops = []
        self.final = []
        for host, path in globs:
            states.append((set(), 0))
            loops.append(False)
            for symbol in [*host.encode(), BOUNDARY, *path.encode()]:
                if symbol == ord("*"):
                    loops[-1] = True
                else:
                    states.append((None if symbol == ord("?") else {symbol}, 0))
                    loops.append(False)
            self.final.append(len(states) - 1)
        starts = [0, *(f + 1 for f in self.final[:-1])]
        self.n_words = (len(states) + 63) // 64
        self.start = self._pack([i in set(starts) for i in range(len(states))])
        self.loop = self._pack(loops)
        self.into = np.stack([
            self._pack([c != BOUNDARY if s is None else c in s for s, _ in states]) for c in range(256)])

    def _pack(self, bits: list[bool]) -> np.ndarray:
        words = np.zeros(self.n_words, np.uint64)
        for i, bit in enumerate(bits):
            if bit:
                words[i // 64] |= np.uint64(1) << np.uint64(i % 64)
        return words

    def matches(self, urls: list[bytes]) -> np.ndarray:
        """One row per URL, one column per glob."""
        order = np.argsort([-len(u) for u in urls], kind="stable")
        lengths = np.array([len(urls[i]) for i in order])
        text = np.frombuffer(b"".join(urls[i] for i in order), np.uint8)
        begins = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
        state = np.tile(self.start, (len(urls), 1))
        for at in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(-lengths, -at, side="left"))
            now, seen = state[:active], text[begins[:active] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            kept = np.where((seen == BOUNDARY)[:, None], np.uint64(0), now & self.loop)
            state[:active] = (moved & self.into[seen]) | kept
        out = np.empty((len(urls), len(self.final)), bool)
        for k, bit in enumerate(self.final):
            out[order, k] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1) == 1
        return out


def judge_urls(pages: DataFrame, rules=HOST_RULES, unwanted=UNWANTED_HOSTS) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``; others are ignored):
    ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the
    end, A-Z lower-cased; the path goes on up to ``?``, ``#`` or the end. Both are
    empty for a null URL or one without ``://``. Of the rules that fit, the longest
    wins and gives ``rule`` and ``verdict``; equally long ones count in the
    given order. If none fits, ``rule`` is null, and the URL is blocked if its host
    fits an unwanted pattern, else allowed. Whole URLs are read.
    """
    order = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    globs = [(g, f"{path}*") for host, path, _ in order for g in (host, f"*.{host}")] + [(g, "*") for g in unwanted]
    names, verdicts = [h + p for h, p, _ in order], [v for *_, v in order]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = GlobAutomaton(globs)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.iloc[start : start + ROWS]
                texts = [h.encode("utf-8", "replace") + bytes([BOUNDARY]) + p.encode("utf-8", "replace")
                         for h, p in zip(part["host"], part["path"], strict=True)]
                hits = automaton.matches(texts)
                fits = hits[:, : 2 * len(order)].reshape(len(part), len(order), 2).any(axis=2)
                bad = hits[:, 2 * len(order) :].any(axis=1)
                first = np.where(fits.any(axis=1), fits.argmax(axis=1), -1)
                yield part.assign(
                    rule=[names[k] if k >= 0 else None for k in first],
                    verdict=[verdicts[k] if k >= 0 else "block" if b else "allow" for k, b in zip(first, bad, strict=True)])

    url = F.coalesce("url", F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = pages.select(
        F.col("page_id").cast("long"), F.translate(host, upper, lower).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))
    return parts.mapInPandas(run, "page_id long, host string, path string, rule string, verdict string")
