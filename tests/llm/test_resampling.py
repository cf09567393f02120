"""Importance resampling against a plain version, and selection against sorting."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from starmart.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs_of(text: str | None, longest: int) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % resampling.BUCKETS for run in runs]


def plain_draw(docs, target, percent: int, longest: int) -> list[tuple]:
    own = {i: runs_of(text, longest) for i, (_, text) in enumerate(docs)}
    source = collections.Counter(b for _, found in own.values() for b in found)
    wanted = collections.Counter(b for text in target for b in runs_of(text, longest)[1])
    s, t, rows, fit = sum(source.values()), sum(wanted.values()), [], []
    for i, (doc_id, _) in enumerate(docs):
        words, found = own[i]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + resampling.BUCKETS)
                                                / ((source[b] + 1) * (t + resampling.BUCKETS)))) for b in found)
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if words >= 20:
                fit.append((-score, doc_id, i))
        rows.append([doc_id, len(found), weight, score, None])
    for rank, (_, _, i) in enumerate(sorted(fit)[:len(fit) * percent // 100], 1):
        rows[i][4] = rank
    return [tuple(row) for row in rows]


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (60, 2)])
def test_draw_equals_a_plain_version(spark, percent, longest):
    draw = random.Random(percent)
    docs = [(i, " ".join(draw.choice(["Red", "blue", "é1", "x-y", "GREEN", "w" * 99]) for _ in range(draw.randrange(60))))
            for i in range(400)]
    docs += [(400, None), (401, ""), (None, docs[0][1]), (7, docs[7][1]), (402, "long " * 30_000), (403, "9 " * 25)]
    target = ["blue blue é1", None, "Red"]
    table = spark.createDataFrame([(i, t, 1, 2.0, "r") for i, t in docs], "doc_id long, text string, row int, score double, place string")
    found = resampling.resample(table.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"),
                                percent, longest)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, plain_draw(docs, target, percent, longest)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(i, "one two " * 20) for i in range(20)], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert resampling.resample(some, none).where("rank is not null").count() == 2


@pytest.mark.parametrize("wanted", [1, 2, 777, 4999, 5000])
def test_selection_finds_the_key_in_any_place(spark, monkeypatch, wanted):
    monkeypatch.setattr(resampling, "FEW_KEYS", 3)
    keys = spark.range(5000).select((F.col("id") * 7919 % 13).alias("place"), (F.col("id") % 50).alias("doc_id"),
                                    F.col("id").alias("row")).repartition(7).cache()
    expected = sorted(map(tuple, keys.collect()))[wanted - 1]
    assert resampling.select_key(keys, wanted) == expected
