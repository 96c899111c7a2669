"""Runs of repeated word sequences, found with a suffix automaton and link-cut paths.

A run is a stretch of words that repeats its first ``period`` words at least once more
and that no neighbouring word extends: menus, stuttering generators, pasted paragraphs.

The suffix automaton of a text grows word by word. Its suffix links form a tree in
which the node of each prefix lies below all repeated endings of that prefix. Every
path piece remembers where its strings ended last. Appending a word recolours the
path from the root to the new node, piece by piece: a piece whose strings ended last
``p`` words ago and are at least ``p`` words long closes a square, two equal halves of
``p`` words. All squares of a run share its start and period, so the last of them
gives its end. A link-cut tree keeps the pieces as splay trees; the recolouring then
takes logarithmic time per word on average, whatever the text.

Only words that can lie in a run pass through the automaton: each of those is part of
a short word sequence that the text holds more than once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH = 12
RUN = "start: bigint, length: bigint, period: bigint"


class _Paths:
    """The suffix links of an automaton as a link-cut tree, one colour per preferred path.

    Node 0 stands for "none", node 1 is the root. The colour of a path is kept at the
    root of its splay tree.
    """

    def __init__(self) -> None:
        self.left, self.right, self.up, self.colour = [0, 0], [0, 0], [0, 0], [-1, -1]

    def add(self, above: int) -> int:
        """A new node below ``above``, alone on its path."""
        self.left.append(0)
        self.right.append(0)
        self.up.append(above)
        self.colour.append(-1)
        return len(self.up) - 1

    def insert_above(self, node: int) -> int:
        """A new node between ``node`` and its parent, on the path of ``node``."""
        self._splay(node)
        new = self.add(node)
        before = self.left[node]
        self.left[new], self.left[node] = before, new
        if before:
            self.up[before] = new
        return new

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Give the path from the root to ``node`` a colour; (old colour, deepest node) of its former pieces."""
        right, up, colours = self.right, self.up, self.colour
        pieces, below = [], 0
        while node:
            self._splay(node)
            pieces.append((colours[node], node))
            if right[node]:
                colours[right[node]] = colours[node]
            right[node] = below
            below, node = node, up[node]
        colours[below] = colour
        return pieces

    def _splay(self, x: int) -> None:
        """Bring ``x`` to the root of its splay tree, two levels at a time."""
        left, right, up = self.left, self.right, self.up
        while (p := up[x]) and (left[p] == x or right[p] == x):
            g = up[p]
            if not g or (left[g] != p and right[g] != p):
                self.colour[x] = self.colour[p]
                self._rotate(x, p)
                return
            top = up[g]
            last = not top or (left[top] != g and right[top] != g)
            if last:
                self.colour[x] = self.colour[g]
            if (left[g] == p) == (left[p] == x):
                self._rotate(p, g)
                self._rotate(x, p)
            else:
                self._rotate(x, p)
                self._rotate(x, g)
            if last:
                return

    def _rotate(self, x: int, p: int) -> None:
        """Swap ``x`` with its parent ``p`` within a splay tree."""
        left, right, up = self.left, self.right, self.up
        g = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, g
        if g:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x


def squares(words: Sequence[int]) -> dict[tuple[int, int], int]:
    """The end of each run of ``words``, by its (start, smallest period)."""
    paths = _Paths()
    depth, link = [0, 0], [0, 0]
    follow: list[dict[int, int]] = [{}, {}]
    ends: dict[tuple[int, int], int] = {}
    last = 1
    for i, word in enumerate(words):
        node = last
        new = last = paths.add(1)
        depth.append(i + 1)
        link.append(1)
        follow.append({})
        while node and word not in follow[node]:
            follow[node][word] = new
            node = link[node]
        if node:
            target = follow[node][word]
            if depth[target] > depth[node] + 1:
                copy = paths.insert_above(target)
                depth.append(depth[node] + 1)
                link.append(link[target])
                follow.append(dict(follow[target]))
                link[target] = copy
                while node and follow[node].get(word) == target:
                    follow[node][word] = copy
                    node = link[node]
                target = copy
            link[new] = paths.up[new] = target
        for ended, deepest in paths.recolour(new, i):
            if 0 <= ended and i - ended <= depth[deepest]:
                ends[ended - depth[deepest] + 1, i - ended] = i + 1
    return ends


def repeated_stretches(codes: np.ndarray, min_length: int) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) that hold all runs of ``min_length`` words or more.

    Every word of such a run lies in a sequence of ``min_length // 2`` words that occurs
    again one period away, so words outside repeated sequences cannot be part of one.
    """
    size = max(1, min_length // 2)
    if len(codes) < max(2, min_length):
        return
    spread = np.random.default_rng(1).integers(1, 2**63, size, dtype=np.uint64) | np.uint64(1)
    keys = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        mixed = (codes[i : i + len(keys)].astype(np.uint64) + np.uint64(1)) * spread[i]
        keys += mixed ^ (mixed >> np.uint64(31))
    _, first, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = (counts[first] > 1).astype(np.int64)
    inside = np.convolve(starts, np.ones(size, np.int64)) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    for start, end in edges.reshape(-1, 2).tolist():
        if end - start >= min_length:
            yield start, end


def find_runs(words: Sequence[bytes], min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_length`` words, in this order."""
    codes = pd.factorize(np.array(words, dtype=object))[0] if len(words) else np.zeros(0, np.int64)
    found = []
    for offset, stop in repeated_stretches(codes, min_length):
        for (start, period), end in squares(codes[offset:stop].tolist()).items():
            if end - start >= min_length:
                found.append((offset + start, end - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that any run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(change[:-1]).tolist()) if not inside]


def periodic_runs(text: str = "text", *, min_length: int = MIN_LENGTH) -> Column:
    """A struct (runs, collapsed) for column ``text``.

    ``runs`` lists start (word number from 0), length and period of every run of at
    least ``min_length`` words, ordered by start and period; the period is the smallest
    one. ``collapsed`` is the text with one period left of each run, its words joined by
    single spaces. Words are set apart by ASCII white space. A NULL, empty or blank text
    has no runs and an empty ``collapsed``.
    """

    @F.pandas_udf(f"runs: array<struct<{RUN}>>, collapsed: string")
    def analysed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = text.encode().split() if text else []
                runs = find_runs(words, min_length)
                named = [dict(zip(("start", "length", "period"), r)) for r in runs]
                rows.append((named, b" ".join(collapse(words, runs)).decode()))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return analysed(F.col(text))


def longest(runs: Column) -> Column:
    """The longest of ``runs``, ties going to the smallest start, then period; NULL if there is none."""
    ranked = F.transform(runs, lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run")))
    return F.array_max(ranked)["run"]
