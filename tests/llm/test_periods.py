"""Periodic runs against brute force, and what is left of texts that repeat themselves."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import periods


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """For each period, from the smallest on, the stretches in which words so far apart are equal."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=12), st.integers(1, 12), st.lists(st.integers(0, 2), max_size=30),
       st.sampled_from([4, 7, 12]))
def test_runs_equal_brute_force(unit, times, rest, least):
    words = unit * times + rest + unit * (times // 2)
    assert periods.find_runs(np.array(words, np.int64), least) == plain_runs(words, least)


def test_one_word_repeated_very_often_and_a_phrase_that_recurs():
    assert periods.find_runs(np.zeros(50_000, np.int64)) == [(0, 50_000, 1)]
    apart = [w for i in range(3000) for w in [*range(20), 100 + i]]
    assert periods.find_runs(np.array(apart, np.int64)) == []


def test_report_of_odd_rows(spark):
    song = "la  la\tla la la la la la la la la la end"
    rows = [(1, None), (2, ""), (3, " \n "), (4, song), (4, song), (None, "A b c " * 4 + "A d"), (5, "x " * 11), (6, "é y " * 9)]
    table = spark.createDataFrame([(i, t, 1, "c") for i, t in rows], "doc_id long, text string, runs int, longest string")
    found = {repr(r.doc_id) + str(r.n_runs): r for r in periods.run_report(table).collect()}
    assert periods.run_report(table).count() == len(rows) and periods.run_report(table.limit(0)).count() == 0
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(found["41"])[1:] == (1, 0, 12, 1, 12_000, digest("0,12,1\n"), digest("la end"))
    assert tuple(found["None1"])[1:] == (1, 0, 13, 3, 4333, digest("0,13,3\n"), digest("A b c d"))
    assert tuple(found["61"])[1:] == (1, 0, 18, 2, 9000, digest("0,18,2\n"), digest("é y"))
    assert tuple(found["10"])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert found["50"].collapsed_sha256 == digest(" ".join(["x"] * 11))
    kept = periods.collapse_runs(table).where("doc_id = 4").first()
    assert kept.collapsed == "la end" and kept.runs[0].length == 12 and kept.longest == "c"
