"""Find stretches of words that repeat with a period, and collapse them to their first period.

A run is a stretch that repeats its own first words over and over and can't be extended either way.
Every run shows up as a maximal pair: two places whose following words agree as far as possible, whose
preceding words differ, and that lie no further apart than they agree.  The pairs come from the tree of
longest-common-prefix intervals over a text's sorted suffixes, worked off from the leaves up.  Each
interval keeps its places sorted and split by the word before them, so places with equal preceding words
are stepped over in one go, and the work stays near the number of runs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.words import row_slices, text_bytes

#: Words that the shortest run has.
LEAST = 12
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


class Places:
    """Places in a text where the same words follow, sorted, in lists by the word before them.

    ``heads`` are the places whose left neighbour among all places has another word before it.
    """

    __slots__ = ("by_word", "heads", "size")

    def __init__(self, place: int, before: list[int]):
        self.by_word, self.heads, self.size = {before[place]: [place]}, [place], 1

    def add(self, place: int, before: list[int]) -> None:
        word, heads = before[place], self.heads
        k = bisect_left(heads, place)
        self.size += 1
        if not k or before[heads[k - 1]] != word:
            later = self.by_word[before[heads[k - 1]]] if k else []
            cut = bisect_left(later, place)
            if cut < len(later) and (k == len(heads) or later[cut] < heads[k]):
                heads.insert(k, later[cut])
            elif k < len(heads) and before[heads[k]] == word:
                del heads[k]
            heads.insert(k, place)
        insort(self.by_word.setdefault(word, []), place)

    def near(self, place: int, reach: int, before: list[int]) -> Iterator[int]:
        """Places at most ``reach`` away with another word before them."""
        heads = self.heads
        k = max(bisect_right(heads, place - reach) - 1, 0)
        while k < len(heads) and heads[k] <= place + reach:
            if before[heads[k]] != before[place]:
                alike = self.by_word[before[heads[k]]]
                last = min(place + reach, heads[k + 1] - 1 if k + 1 < len(heads) else place + reach)
                yield from alike[bisect_left(alike, max(heads[k], place - reach)):bisect_right(alike, last)]
            k += 1


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a text in order, and how many words each has in common with the next one."""
    ranks, width = [np.append(np.unique(words, return_inverse=True)[1], -1).astype(np.int32)], 1
    while ranks[-1].max() + 1 < len(words):
        last = ranks[-1][:-1].astype(np.int64)
        follow = np.append(last[width:], np.full(min(width, len(last)), -1)) + 1
        ranks.append(np.append(np.unique(last * (len(last) + 1) + follow, return_inverse=True)[1], -1).astype(np.int32))
        width *= 2
    order = np.argsort(ranks[-1][:-1])
    one, two = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        step = (ranks[level][one] == ranks[level][two]) * (1 << level)
        one += step
        two += step
    return order, one - order[:-1]


def find_runs(words: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs of at least ``least`` words, by start, then period.

    ``words`` are numbers, equal for equal words.  A run is at least two periods long.
    """
    shared = (least + 1) // 2  # the two places of a run's pair agree in half of its words at least
    if len(words) < least:
        return []
    count = len(words) - shared + 1
    marks = np.zeros(count, np.uint64)
    for k in range(shared):
        marks += words[k:k + count].astype(np.uint64) * _FACTORS[k % len(_FACTORS)]
    marks.sort()
    if not (marks[1:] == marks[:-1]).any():
        return []

    order, common = _sorted_suffixes(words)
    before = [-1, *words[:-1].tolist()]
    runs: dict[tuple[int, int], int] = {}

    def join(one: Places, two: Places, depth: int) -> Places:
        small, large = (one, two) if one.size < two.size else (two, one)
        for places in small.by_word.values():
            for place in places:
                for other in large.near(place, depth, before):
                    period = abs(place - other)
                    run = min(place, other), depth + period
                    if run[1] >= least and runs.get(run, period) >= period:
                        runs[run] = period
        for places in small.by_word.values():
            for place in places:
                large.add(place, before)
        return large

    deep = np.flatnonzero(common >= shared)
    for part in np.split(deep, np.flatnonzero(np.diff(deep) > 1) + 1):
        open_intervals: list[tuple[int, Places]] = []
        suffixes = order[part[0]:part[-1] + 2].tolist()
        for place, depth in zip(suffixes, [*common[part].tolist(), -1], strict=True):
            found = Places(place, before)
            while open_intervals and open_intervals[-1][0] > depth:
                closed, places = open_intervals.pop()
                found = join(places, found, closed)
            if open_intervals and open_intervals[-1][0] == depth:
                found = join(open_intervals.pop()[1], found, depth)
            open_intervals.append((depth, found))
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))


def collapse_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Every row with its columns but ``text``, and ``runs`` and ``collapsed``.

    ``runs`` lists start, length and period in words, words being separated by ASCII white space.
    ``collapsed`` is the text without the words that any run repeats after its first period, joined by
    single blanks.  Null and empty texts have no runs and an empty ``collapsed``.  Repeated rows each keep
    their row, and columns already named ``runs`` or ``collapsed`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "runs", "collapsed")]
    schema = docs.select(*kept).schema.add("runs", T.ArrayType(RUN)).add("collapsed", "string")
    pairs = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN.fields]))

    def read(text: bytes) -> tuple[list[dict[str, int]], bytes]:
        words = text.split()
        numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
        runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), least)
        if runs:
            ends = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                ends[start + period] += 1
                ends[start + length] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(ends[:-1]) == 0)]
        return [dict(zip(RUN.names, r, strict=True)) for r in runs], b" ".join(words)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in row_slices(batch["text"]):
                data, offsets = text_bytes(batch["text"].slice(begin, end - begin))
                data = data.tobytes()
                found = [read(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(begin, end - begin) for c in kept), pa.array([r for r, _ in found], pairs),
                     pa.array([c for _, c in found], pa.binary()).cast(pa.string())], [*kept, "runs", "collapsed"])

    return docs.select(*kept, "text").mapInArrow(collapse, schema)


def run_report(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Per document the number of its runs, its longest run, and checksums of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"), least)
    # Of runs of one length the first counts, and of those the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in RUN.names]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
