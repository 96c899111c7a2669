"""Runs of repeated word sequences, against a comparison of every word with the one a period later."""

import random

import pytest

from stockyard.llm import jobs, periodic_runs


def plain_runs(words, min_length):
    """Every run, its smallest period first, by comparing all pairs of words a period apart."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_length, 2 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Random words of a small vocabulary, half of the time with a repeated tail."""
    words = [rng.choice("abcdefgh"[: rng.choice((1, 2, 3, 8))]) for _ in range(rng.randrange(70))]
    if len(words) > 4 and rng.random() < 0.5:
        start, period = rng.randrange(len(words)), rng.randint(1, 12)
        words = words[:start] + [words[min(start + i % period, len(words) - 1)] for i in range(len(words) - start)]
    return [w.encode() for w in words]


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_equal_plain_search(min_length):
    rng = random.Random(min_length)
    for _ in range(1500):
        words = made_up_words(rng)
        assert periodic_runs.find_runs(words, min_length) == plain_runs(words, min_length)


def test_collapse_keeps_one_period():
    words = b"x y a b c a b c a b c a b c z".split()
    runs = periodic_runs.find_runs(words)
    assert runs == [(2, 12, 3)]
    assert periodic_runs.collapse(words, runs) == b"x y a b c z".split()


def test_long_texts_of_one_word_and_of_a_dense_word_pattern():
    assert periodic_runs.find_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    a, b = [b"a"], [b"b"]
    while len(b) < 3000:  # a sequence with as many runs as possible
        a, b = b, b + a
    assert periodic_runs.find_runs(b[:600]) == plain_runs(b[:600], 12)
    assert len(periodic_runs.find_runs(b)) > 500


def test_summary_of_odd_rows(spark):
    again = "one two three " * 4
    rows = [(1, again), (1, again), (2, None), (3, ""), (4, " \n"), (None, "tic tac " * 6), (5, "plain words here")]
    docs = spark.createDataFrame([(*r, "clash", 9) for r in rows], "doc_id long, text string, found string, n_runs int")
    got = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in jobs.run_summary(docs).collect()}
    none = (0, None, None, None, None)
    assert got == {(1, 1, 0, 12, 3, 4000), (None, 1, 0, 12, 2, 6000), *[(i, *none) for i in (2, 3, 4, 5)]}
    assert jobs.run_summary(docs.limit(0)).count() == 0
