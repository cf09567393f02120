"""Score toxicity with a linear classifier over character n-grams scaled by naive Bayes ratios.

Each n-gram's feature is the logarithm of how much more often toxic texts hold it than others do.
Ratios are first pulled towards zero by their standard error, so n-grams that tell nothing drop out,
and a logistic regression over all labelled texts then learns weights for the rest.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.grams import byte_grams, slots
from starmart.llm.storage import written
from starmart.llm.words import distinct, row_slices

GRAMS = (5, 6)
SLOT_BITS = 18
#: Ratios lose so many standard errors; at 1, an n-gram of a single toxic text still counts.
STANDARD_ERRORS = 1.0
SMOOTHING = 0.5
PENALTY = 1e-3
STEPS = 40
#: The steps end when the next one promises to lower the mean loss by less than this.
TOLERANCE = 1e-5
#: Parts of a gradient that are summed apart from each other.
BLOCKS = 32
#: Texts whose slots a task unpacks at a time.
FIT_ROWS = 250
#: Labels are sent to all executors if they are no more than this (some 20 MB); more are joined by a shuffle.
FEW_LABELS = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` has one entry per slot, the naive Bayes ratio included; most are 0."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text to be toxic, were half of all texts so; null and empty texts get the bias alone."""
        sums = np.full(len(texts), self.bias)
        for rows, found in present(texts, self.weights != 0):
            sums += np.bincount(rows, self.weights[found], len(texts))
        return 1 / (1 + np.exp(-np.clip(sums, -50, 50)))


def present(texts: pa.Array, useful: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts the (row, slot) pairs of the n-grams present, once each, if ``useful``."""
    count = np.int64(1 << SLOT_BITS)
    for parts in zip(*[byte_grams(texts, size) for size in GRAMS], strict=True):
        pairs = []
        for size, (first, rows, grams) in zip(GRAMS, parts, strict=True):
            found = slots(grams, SLOT_BITS, size)
            if useful is not None:
                keep = useful[found]
                rows, found = rows[keep], found[keep]
            pairs.append((rows.astype(np.int64) + first) * count + found)
        pairs = distinct(np.concatenate(pairs))
        yield pairs // count, pairs % count


def pack_slots(rows: np.ndarray, places: np.ndarray, count: int) -> pa.Array:
    """Each row's ascending slot numbers as bytes: the step from the last number, with a 255 for each 255 in it."""
    first = np.append(True, rows[1:] != rows[:-1])[:len(rows)]
    steps = places - np.where(first, 0, np.append(0, places[:-1])[:len(places)])
    jumps = steps // 255
    data = np.full(len(steps) + int(jumps.sum()), 255, np.uint8)
    data[np.cumsum(jumps + 1) - 1] = steps % 255
    ends = np.concatenate([[0], np.cumsum(np.bincount(rows, jumps + 1, count))]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def unpack_slots(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The (row, slot) pairs of ``pack_slots``."""
    ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:packed.offset + len(packed) + 1]
    data = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    sums = np.concatenate([[0], np.cumsum(data, dtype=np.int64)])
    last = np.flatnonzero(data != 255)
    rows = np.searchsorted(ends[1:], last, side="right")
    return rows, sums[last + 1] - sums[ends[:-1]][rows]


def _minimum(measure: Callable[[np.ndarray], tuple[float, np.ndarray]], at: np.ndarray) -> np.ndarray:
    """Minimise a smooth convex function, given with its gradient, by limited-memory BFGS steps."""
    value, slope = measure(at)
    past: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    for _ in range(STEPS):
        way, shares = slope.copy(), []
        for moved, turned, scale in reversed(past):
            shares.append(scale * (moved @ way))
            way -= shares[-1] * turned
        way *= 1 / (past[-1][2] * (past[-1][1] @ past[-1][1])) if past else 1 / max(np.linalg.norm(slope), 1.0)
        for (moved, turned, scale), share in zip(past, reversed(shares), strict=True):
            way += moved * (share - scale * (turned @ way))
        length, gain = 1.0, slope @ way
        if gain < TOLERANCE:
            break
        while (found := measure(at - length * way))[0] > value - 1e-4 * length * gain and length > 1e-3:
            length /= 4
        if found[0] >= value:
            break
        moved, turned = -length * way, found[1] - slope
        if moved @ turned > 0:
            past.append((moved, turned, 1 / (moved @ turned)))
        at, (value, slope) = at + moved, found
    return at


def _fit(texts: DataFrame, ratios: np.ndarray, n_toxic: int, n: int) -> tuple[np.ndarray, float]:
    """Logistic regression with a quadratic penalty over ``toxic`` and the numbers of n-grams in ``found``.

    Toxic texts are few, so both classes get the same total weight.  Each task sums the gradient over
    its texts, other tasks add these sums up by block, and one gradient comes back.
    """
    class_weights = 0.5 / np.maximum([n - n_toxic, n_toxic], 1)
    size = -(-(len(ratios) + 2) // BLOCKS)

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray]:
        effects, bias = weights[:-1] * ratios, weights[-1]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size * BLOCKS)  # the slots' gradient, then that of the bias, then the loss
            for batch in (b.slice(i, FIT_ROWS) for b in batches for i in range(0, len(b), FIT_ROWS)):
                labels = batch["toxic"].to_numpy()
                rows, columns = unpack_slots(batch["found"])
                odds = np.bincount(rows, effects[columns], len(labels)) + bias
                error = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - labels) * class_weights[labels]
                sums[:len(ratios)] += np.bincount(columns, error[rows], len(ratios))
                sums[len(ratios)] += error.sum()
                sums[len(ratios) + 1] += float(((np.logaddexp(0, odds) - labels * odds) * class_weights[labels]).sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(BLOCKS), pa.int32()), pa.array([part.tobytes() for part in np.split(sums, BLOCKS)])],
                ["block", "part"])

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, part in zip(batch["block"].to_pylist(), batch["part"].to_pylist(), strict=True):
                    sums[block] = sums.get(block, 0) + np.frombuffer(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums, pa.int32()), pa.array([part.tobytes() for part in sums.values()], pa.binary())],
                ["block", "part"])

        columns = "block int, part binary"
        parts = texts.mapInArrow(add, columns).repartition(BLOCKS, "block").mapInArrow(total, columns).collect()
        sums = np.concatenate([np.frombuffer(part.part) for part in sorted(parts, key=lambda p: p.block)])
        gradient = sums[:len(ratios) + 1]
        gradient[:-1] = gradient[:-1] * ratios + PENALTY * weights[:-1]
        return sums[len(ratios) + 1] + PENALTY / 2 * float(weights[:-1] @ weights[:-1]), gradient

    weights = _minimum(measure, np.zeros(len(ratios) + 1))
    return weights[:-1], float(weights[-1])


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from all rows with a ``text`` and ``toxic`` (0 or 1).

    Rows without a text or label teach nothing.  Without any row the model gives every text 0.5.
    """
    labelled = labelled.where("toxic is not null and text is not null").select("text", F.col("toxic").cast("int"))
    slot_count = 1 << SLOT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, both = np.zeros(slot_count + 1, np.int64), np.zeros(slot_count + 1, np.int64)
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for rows, places in present(batch["text"]):
                toxic += np.bincount(places[labels[rows] == 1], minlength=slot_count + 1)
                both += np.bincount(places, minlength=slot_count + 1)
            toxic[-1] += labels.sum()
            both[-1] += len(labels)
        held = np.flatnonzero(both)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(toxic[held]), pa.array(both[held])],
                                         ["slot", "toxic", "n"])

    # One row a slot at most comes back; the last slot counts the texts.
    counts = (labelled.mapInArrow(count, "slot long, toxic long, n long")
              .groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).orderBy("slot").toPandas())
    if counts.empty:
        return ToxicityModel(np.zeros(slot_count), 0.0)
    n_toxic, n = int(counts["toxic"].iloc[-1]), int(counts["n"].iloc[-1])
    counts = counts.iloc[:-1]
    toxic = counts["toxic"].to_numpy() + SMOOTHING
    other = counts["n"].to_numpy() - counts["toxic"].to_numpy() + SMOOTHING
    ratio = np.log(toxic / (n_toxic + 2 * SMOOTHING)) - np.log(other / (n - n_toxic + 2 * SMOOTHING))
    ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - STANDARD_ERRORS * np.sqrt(1 / toxic + 1 / other), 0)
    telling = counts["slot"].to_numpy()[ratio != 0]
    ratio = ratio[ratio != 0]
    numbers = np.full(slot_count, -1, np.int32)
    numbers[telling] = np.arange(len(telling))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in row_slices(batch["text"], 1 << 20):
                pairs = list(present(batch["text"].slice(begin, end - begin), numbers >= 0))
                rows, places = map(np.concatenate, zip(*pairs, strict=True))
                yield pa.RecordBatch.from_arrays([batch["toxic"].slice(begin, end - begin),
                                                  pack_slots(rows, numbers[places].astype(np.int64), end - begin)],
                                                 ["toxic", "found"])

    texts = written(labelled.mapInArrow(cut, "toxic int, found binary"), "slots")
    weights, bias = _fit(texts, ratio, n_toxic, n)
    learnt = np.zeros(slot_count)
    learnt[telling] = weights * ratio
    return ToxicityModel(learnt, bias)


def is_held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of all ids, never learnt from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text with a model learnt on the labelled rows that are not held out.

    Null and empty texts are scored like texts without telling n-grams; rows with a null id are never
    learnt from and have a null ``held_out``; repeated rows each keep their row.
    """
    marks = labels.where(~is_held_out()).select("doc_id", "toxic").where("toxic is not null")
    marks = F.broadcast(marks) if marks.count() <= FEW_LABELS else marks
    model = learn_toxicity(docs.select("doc_id", "text").join(marks, "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out().alias("held_out"), "text") \
        .mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
