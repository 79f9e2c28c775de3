"""FM-index over a set of words, searched backwards with at most one error.

The words are joined into one text, each followed by a delimiter. Its suffixes, sorted,
form ranks, and the suffixes that start with a given string are an interval of ranks.
The interval of ``c + s`` follows from that of ``s`` by counting how often ``c`` stands
before the suffixes above it. All queries take each step together as arrays.
"""

from __future__ import annotations

import numpy as np

END = 0  # code of the delimiter; letters are coded from 1 in code-point order


def _flat(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in one array, and the length of each word."""
    text = "".join(words)
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64), np.array([len(w) for w in words], np.int64)


class FmIndex:
    """Index over distinct words, given in code-point order."""

    def __init__(self, words: list[str]):
        points, lengths = _flat(words)
        self.letters = np.unique(points)
        self.words = len(words)
        codes = np.zeros(len(points) + len(words), np.int64)
        ends = np.cumsum(lengths + 1) - 1
        inside = np.ones(len(codes), bool)
        inside[ends] = False
        codes[inside] = np.searchsorted(self.letters, points) + 1
        before = np.r_[END, codes[:-1]][self._sorted_suffixes(codes, ends)]
        self.width = len(codes) + 1
        self.places = np.sort(before * self.width + np.arange(len(codes)))

    @staticmethod
    def _sorted_suffixes(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Start of each suffix in sorted order. Every delimiter counts as a letter of its
        own, so no comparison goes beyond the end of a word."""
        size = len(codes)
        rank = codes + len(ends)
        rank[ends] = np.arange(len(ends))
        step = 1
        while True:
            follows = np.zeros(size, np.int64)
            follows[: max(0, size - step)] = rank[step:] + 1
            key = rank * (rank.max(initial=0) + 2) + follows
            order = np.argsort(key, kind="stable")
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])[:size]
            if rank.max(initial=0) >= size - 1:
                return order
            step *= 2

    def before(self, code: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Rank to which ``rank`` moves when the letter is put in front."""
        return np.searchsorted(self.places, code * self.width + rank)

    def _coded(self, points: np.ndarray) -> np.ndarray:
        """Codes of letters; one past the last code for letters that no word has."""
        at = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[at] == points, at + 1, len(self.letters) + 1)

    def one_error(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word), as positions, that differ by exactly one inserted, deleted or
        replaced letter outside the last ``exact`` letters of the query."""
        if not queries or not self.words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        points, left = _flat(queries)
        codes, start = self._coded(points), np.cumsum(left) - left
        free = left - exact  # errors may lie in so many letters at the front
        query, low = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        high, alphabet, branches = np.full(len(queries), self.words), np.arange(1, len(self.letters) + 1), []

        while len(query):
            open_ = left <= free[query]
            q, lo, hi, rest = query[open_], low[open_], high[open_], left[open_]
            letter = np.where(rest > 0, codes[np.minimum(start[q] + rest - 1, len(codes) - 1)], END)
            some = rest > 0
            branches.append((q[some], lo[some], hi[some], rest[some] - 1))  # the word lacks this letter
            wide_lo, wide_hi = (self.before(alphabet[None, :], x[:, None]) for x in (lo, hi))
            row, col = np.nonzero(wide_hi > wide_lo)
            lo, hi = wide_lo[row, col], wide_hi[row, col]
            branches.append((q[row], lo, hi, rest[row]))  # the word has one letter more
            other = (rest[row] > 0) & (alphabet[col] != letter[row])
            branches.append((q[row][other], lo[other], hi[other], rest[row][other] - 1))  # another letter
            query, low, high, left = self._match(codes, start, query, low, high, left)

        query, low, high, left = (np.concatenate(x) for x in zip(*branches, strict=True))
        found = []
        while len(query):
            done = left == 0
            whole = self.before(np.int64(END), low[done]), self.before(np.int64(END), high[done])
            hit = whole[1] > whole[0]
            found.append((query[done][hit], whole[0][hit]))
            query, low, high, left = self._match(codes, start, query, low, high, left)
        if not found:
            return query, query
        query, word = (np.concatenate(x) for x in zip(*found, strict=True))
        # A letter left out of a run of equal ones is the same word wherever it was.
        return np.divmod(np.unique(query * self.words + word), self.words)

    def _match(self, codes, start, query, low, high, left):
        """All searches one letter further to the left; those that end or fail drop out."""
        going = left > 0
        query, low, high, left = query[going], low[going], high[going], left[going] - 1
        letter = codes[start[query] + left]
        low, high = self.before(letter, low), self.before(letter, high)
        alive = high > low
        return query[alive], low[alive], high[alive], left[alive]
