"""Draw the documents that look most like a target collection, by importance resampling.

Words and short word runs are counted in buckets, over all documents and over all target texts.  What a
bucket gains in the target is its log ratio; a document's weight is the sum of its buckets' gains, read
off one array.  Adding seeded Gumbel noise to the weights and taking the highest scores is a draw
without replacement in which each document's chance follows its weight.

The scores are never sorted as a whole.  The last score that is still drawn is found by selection: every
partition names the median of its remaining keys, the median of these medians, weighted by the sizes of
the partitions, splits what remains, and at least a quarter is left out each time.  Only the winners are
sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import written
from starmart.llm.words import row_slices, text_bytes
from starmart.operators.keys import assign_keys

BUCKETS = 10_000
#: A selection ends when so few keys are left; these are compared directly.
FEW_KEYS = 10_000
#: Word runs of more bytes are hashed one by one.
_LONG = 64

#: Bytes as words see them: A-Z as a-z, and one blank for all that ends a word.
_SEEN = np.full(256, ord(" "), np.uint8)
for _first, _last in (b"09", b"az", (0x80, 0xFF)):
    _SEEN[_first:_last + 1] = np.arange(_first, _last + 1)
_SEEN[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)

_CRC_STEPS = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC_STEPS = np.where(_CRC_STEPS & 1, (_CRC_STEPS >> 1) ^ 0xEDB88320, _CRC_STEPS >> 1).astype(np.uint32)


def span_crcs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of many short spans of a byte array, all spans one byte further at a time."""
    order = np.argsort(-np.minimum(sizes, _LONG + 1), kind="stable")
    starts, sizes = starts[order], sizes[order]
    longer = np.searchsorted(-sizes, -np.arange(_LONG), side="left")  # spans with more bytes than 0, 1, ...
    found = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    for k, n in enumerate(longer):
        if not n:
            break
        found[:n] = _CRC_STEPS[(found[:n] ^ data[starts[:n] + k]) & 0xFF] ^ (found[:n] >> 8)
    found ^= np.uint32(0xFFFFFFFF)
    for i in range(int(np.count_nonzero(sizes > _LONG))):
        found[i] = zlib.crc32(data[starts[i]:starts[i] + sizes[i]].tobytes())
    crcs = np.empty_like(found)
    crcs[order] = found
    return crcs


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: the first row, words per row, and the row and bucket of each feature.

    Features are all runs of 1 to ``longest`` consecutive words, joined by one blank.
    """
    for begin, end in row_slices(texts, 1 << 20):
        data, offsets = text_bytes(texts.slice(begin, end - begin))
        rows = np.repeat(np.arange(end - begin), np.diff(offsets))
        seen = np.full(len(data) + end - begin + 1, ord(" "), np.uint8)  # a blank after each text ends its last word
        seen[np.arange(len(data)) + rows] = _SEEN[data]
        inside = seen != ord(" ")
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        edges = np.concatenate([[0], edges]) if inside[0] else edges
        starts, stops = edges[::2], edges[1::2]
        row = np.searchsorted(offsets[1:] + np.arange(end - begin), starts)
        inside[stops] = True
        joined = seen[inside]
        ends = np.cumsum(stops - starts + 1) - 1
        starts = ends - (stops - starts)
        rows_of, hashed = [], []
        for n in range(1, longest + 1):
            whole = np.flatnonzero(row[n - 1:] == row[:len(row) - n + 1]) if len(row) >= n else np.zeros(0, np.int64)
            rows_of.append(row[whole])
            hashed.append(span_crcs(joined, starts[whole], ends[whole + n - 1] - starts[whole]) % np.uint32(buckets))
        yield begin, np.bincount(row, minlength=end - begin), np.concatenate(rows_of), np.concatenate(hashed)


def count_buckets(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts by bucket.  Each task sends one sum a bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, hashed in features(batch["text"], longest, buckets):
                total += np.bincount(hashed, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    sums = (texts.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target: thousandths of the smoothed log ratio, rounded down."""
    buckets = len(source)
    up = (target + 1.0) * float(source.sum() + buckets)
    down = (source + 1.0) * float(target.sum() + buckets)
    return np.floor(1000 * np.log(up / down)).astype(np.int64)


def _key(values: tuple[int, int, int] | None = None) -> Column:
    """What candidates are ordered by: the highest score, then the smallest id, then the row."""
    columns = [F.col(c) if values is None else F.lit(v).cast("long")
               for c, v in zip(("place", "doc_id", "row"), values or (0, 0, 0), strict=True)]
    return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(columns)])


def _medians(keys: DataFrame) -> list:
    """For each partition and side of the pivot, how many keys it has and the median of them."""
    def middle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[batch[c].to_numpy(zero_copy_only=False) for c in ("place", "doc_id", "row", "below")]
                 for batch in batches]
        if not parts:
            return
        *columns, below = map(np.concatenate, zip(*parts, strict=True))
        rows = []
        for side in (True, False):
            chosen = np.flatnonzero(below == side)
            if len(chosen):
                order = np.lexsort([c[chosen] for c in reversed(columns)])
                at = chosen[order[len(order) // 2]]
                rows.append((side, len(chosen), *(int(c[at]) for c in columns)))
        yield pa.RecordBatch.from_pylist([dict(zip(found.names, r, strict=True)) for r in rows], found)

    found = pa.schema([("below", pa.bool_()), ("n", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()),
                       ("row", pa.int64())])
    return keys.mapInArrow(middle, "below boolean, n long, place long, doc_id long, row long").collect()


def _weighted_median(medians: list) -> tuple[int, int, int]:
    ordered = sorted(((m.place, m.doc_id, m.row), m.n) for m in medians)
    half, seen = sum(n for _, n in ordered) / 2, 0
    for key, n in ordered:
        seen += n
        if seen >= half:
            return key
    raise ValueError("no keys")


def select_key(keys: DataFrame, wanted: int) -> tuple[int, int, int]:
    """The key in place ``wanted`` (1 for the first) of ``place``, ``doc_id`` and ``row``, all keys being different.

    Of every partition only a median and two counts reach the driver.
    """
    rest = keys.select("place", "doc_id", "row")
    medians = _medians(rest.withColumn("below", F.lit(True)))
    left = size = sum(m.n for m in medians)
    while left > FEW_KEYS:
        pivot = _weighted_median(medians)
        both = _medians(rest.where(_key() != _key(pivot)).withColumn("below", _key() < _key(pivot)))
        smaller = sum(m.n for m in both if m.below)
        if wanted == smaller + 1:
            return pivot
        below = wanted <= smaller
        wanted -= 0 if below else smaller + 1
        medians = [m for m in both if m.below == below]
        left = sum(m.n for m in medians)
        rest = rest.where(_key() < _key(pivot) if below else _key() > _key(pivot))
        if left < size / 8:  # later rounds then read little
            rest, size = written(rest, "keys"), left
    return tuple(rest.orderBy("place", "doc_id", "row").limit(wanted).toPandas().iloc[-1].astype(int))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Per document ``n_features``, ``weight``, ``score`` and, if it is drawn, its ``rank`` from 1.

    ``percent`` hundredths of the documents with ``least_words`` words are drawn.  Both tables need a
    ``text``; null and empty texts have no features and the weight 0.  Rows without a ``doc_id`` have no
    score and are never drawn; repeated rows each take part.  An empty table gives no rows, and an empty
    target weighs every feature by how rare it is.
    """
    spark: SparkSession = docs.sparkSession
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, number, weight = (np.zeros(len(batch), np.int64) for _ in range(3))
            for first, n_words, rows, hashed in features(batch["text"], longest, buckets):
                run = slice(first, first + len(n_words))
                words[run] = n_words
                number[run] = np.bincount(rows, minlength=len(n_words))
                weight[run] = np.bincount(rows, gains[hashed], len(n_words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words), pa.array(number), pa.array(weight)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise)
        .withColumns({"place": -F.col("score"), "row": F.monotonically_increasing_id(),
                      "fit": (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()}), "scores")
    number = scored.where("fit").count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not number:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = F.col("fit") & (_key() <= _key(select_key(scored.where("fit"), number)))
    winners = assign_keys(scored.where(drawn), "rank", ["place", "doc_id", "row"])
    return (winners.select(*columns, "rank")
            .union(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))))
