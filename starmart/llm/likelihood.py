"""Score documents by masked pseudo-likelihood with a small bidirectional network.

The network sees the two words before and the two words after a place and predicts the word there.  A
document's score is the sum of the logarithms of these probabilities over all its words.

Vocabulary and network are learnt from all documents.  Every task trains its own copy of the network
on the documents it reads, hiding every fourth word at a time until each has been hidden once; the copies
are averaged, weighted by the words they saw, and the next round goes on from there.

The network knows frequent words by numbers of their own and all others by numbers that they share.  A
shared number's probability is divided among its words by how often each occurs in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import row_slices, word_hashes

#: Places that the network looks at, relative to the word it predicts.
WINDOW = (-2, -1, 1, 2)
#: A word's number has two digits of this base; the second is predicted knowing the first.
BASE = 64
#: The most frequent words have their own numbers; all others share the remaining ones, a power of two, by hash.
OWN_NUMBERS = 3072
SHARED = BASE * BASE - OWN_NUMBERS
#: At most so many words are sent to the tasks with their counts.  Rarer ones divide what is left of their number evenly.
COUNTED = 1 << 18
WIDTH = 16
ROUNDS = 2
HIDE_EVERY = 4
BATCH = 4096
RATE = 0.1
#: Values of the network that travel in one row when copies are averaged.
BLOCK = 4096


class Network:
    """Weights: per place a vector for each word number, a vector for each first digit, two outputs."""

    def __init__(self, values: np.ndarray | None = None):
        words = BASE * BASE
        shapes = [(len(WINDOW) * (words + 1), WIDTH), (BASE, WIDTH), (WIDTH + 1, BASE), (WIDTH + 1, BASE)]
        sizes = [a * b for a, b in shapes]
        if values is None:
            values = np.random.default_rng(5).normal(0, 0.1, sum(sizes))
        self.values = values.astype(np.float32)
        cuts = np.split(self.values, np.cumsum(sizes)[:-1])
        self.near, self.first, self.out_first, self.out_second = (c.reshape(s) for c, s in zip(cuts, shapes, strict=True))

    def _forward(self, near: np.ndarray, words: np.ndarray):
        seen = np.ones((len(words), WIDTH + 1), np.float32)
        seen[:, :WIDTH] = np.tanh(sum(self.near[near[:, k]] for k in range(len(WINDOW))))
        knowing = seen.copy()
        knowing[:, :WIDTH] += self.first[words // BASE]
        return seen, knowing, _softmax(seen @ self.out_first), _softmax(knowing @ self.out_second)

    def log_probabilities(self, near: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Logarithm of each word's probability given the words near it."""
        rows = np.arange(len(words))
        _, _, first, second = self._forward(near, words)
        return np.log(first[rows, words // BASE] + 1e-12) + np.log(second[rows, words % BASE] + 1e-12)

    def train(self, near: np.ndarray, words: np.ndarray, memory: list[np.ndarray]) -> None:
        """One gradient step; ``memory`` holds the squared gradients so far, which shorten later steps."""
        rows = np.arange(len(words))
        seen, knowing, first, second = self._forward(near, words)
        first[rows, words // BASE] -= 1
        second[rows, words % BASE] -= 1
        back_second = (second @ self.out_second.T)[:, :WIDTH]
        back = ((first @ self.out_first.T)[:, :WIDTH] + back_second) * (1 - seen[:, :WIDTH] ** 2)
        steps = ((self.out_first, slice(None), seen.T @ first), (self.out_second, slice(None), knowing.T @ second),
                 (self.first, *_sum_by(words // BASE, back_second)),
                 (self.near, *_sum_by(near.ravel(), back, len(WINDOW))))
        for (weights, places, gradient), squares in zip(steps, memory, strict=True):
            squares[places] += gradient ** 2
            weights[places] -= RATE * gradient / np.sqrt(squares[places] + 1e-6)

    def memory(self) -> list[np.ndarray]:
        return [np.ones_like(w) for w in (self.out_first, self.out_second, self.first, self.near)]


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x @ np.ones((x.shape[1], 1), x.dtype)
    return x


def _sum_by(places: np.ndarray, values: np.ndarray, repeat: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places and the sum of their values, each of which stands for ``repeat`` places in a row."""
    places = places.astype(np.uint16)  # short integers are sorted by their digits, in a fraction of the time
    order = np.argsort(places, kind="stable")
    places = places[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return places[starts], np.add.reduceat(values[order // repeat], starts)


def hidden_places(n: int) -> Iterator[slice]:
    """Parts of ``n`` places to hide together: each place once, never with the ones next to it."""
    step = BATCH * HIDE_EVERY
    for start in range(0, n, step):
        for first in range(start, min(start + HIDE_EVERY, n)):
            yield slice(first, start + step, HIDE_EVERY)


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the words with their own numbers, sorted, and how the others divide the shared numbers.

    ``counted`` are sorted hashes, ``shares`` the logarithms of their parts of their numbers; ``rest`` is
    that of any other word, by shared number.
    """

    own: np.ndarray
    counted: np.ndarray
    shares: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray, rest_words: np.ndarray, rest_counts: np.ndarray) -> Vocabulary:
        """From the counted words, and by shared number how many others there are and how often they occur.

        One more occurrence of one more word is set aside in each number for words never seen.
        """
        order = np.lexsort((words, -counts))
        own, shared = order[:OWN_NUMBERS], order[OWN_NUMBERS:]
        shared = shared[np.argsort(words[shared])]
        numbers = (words[shared] % np.uint64(SHARED)).astype(np.int64)
        totals = np.bincount(numbers, counts[shared], SHARED) + rest_counts + 1
        return cls(np.sort(words[own]), words[shared], np.log(counts[shared] / totals[numbers]),
                   np.log((rest_counts + 1) / (rest_words + 1) / totals))

    def log_shares(self, hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Logarithm of each word's part of its number's probability; 0 for words with their own."""
        result = np.zeros(len(hashes))
        shared = np.flatnonzero(numbers >= OWN_NUMBERS)
        words = hashes[shared]
        result[shared] = self.rest[numbers[shared] - OWN_NUMBERS]
        if len(self.counted):
            place = np.minimum(np.searchsorted(self.counted, words), len(self.counted) - 1)
            found = self.counted[place] == words
            result[shared[found]] = self.shares[place[found]]
        return result

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        shared = OWN_NUMBERS + (hashes % np.uint64(SHARED)).astype(np.int64)
        if not len(self.own):
            return shared
        place = np.minimum(np.searchsorted(self.own, hashes), len(self.own) - 1)
        return np.where(self.own[place] == hashes, place, shared)

    def windows(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of rows: first row, and each word's row, numbers near it, own number and hash."""
        edge = BASE * BASE
        for begin, end in row_slices(texts, 1 << 20):
            hashes, bounds = word_hashes(texts.slice(begin, end - begin))
            words = self.numbers(hashes)
            rows = np.repeat(np.arange(end - begin), np.diff(bounds))
            near = np.full((len(words), len(WINDOW)), edge, np.int64)
            for k, step in enumerate(WINDOW):
                a, b = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
                if len(words) > abs(step):
                    near[a, k] = np.where(rows[a] == rows[b], words[b], edge)
                near[:, k] += k * (edge + 1)
            yield begin, rows, near, words, hashes


def learn_vocabulary(docs: DataFrame) -> Vocabulary:
    """Count the words of all documents and number the most frequent ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = np.unique(word_hashes(batch["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(counts)], ["word", "n"])

    counts = (docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
              .persist(StorageLevel.DISK_ONLY))
    # The least count of which at most COUNTED words are left, found from the number of words by size of count
    size = F.floor(8 * F.log2("n"))
    least, words = 0, 0
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        words += row["count"]
        if words > COUNTED:
            least = row["size"] + 1
            break
    known = counts.where(size >= least).toPandas()
    rest = (counts.where(size < least).groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("number"))
            .agg(F.count("*").alias("words"), F.sum("n").alias("n")).toPandas())
    counts.unpersist()
    rest_words, rest_counts = np.zeros(SHARED), np.zeros(SHARED)
    rest_words[rest["number"].to_numpy(np.int64)] = rest["words"]
    rest_counts[rest["number"].to_numpy(np.int64)] = rest["n"]
    return Vocabulary.of(known["word"].to_numpy(np.int64).astype(np.uint64), known["n"].to_numpy(np.int64),
                         rest_words, rest_counts)


def _averaged(copies: DataFrame) -> np.ndarray | None:
    """Sum the copies' blocks as they stream by, one block's sum in memory each, and divide by their weight."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[float, np.ndarray]] = {}
        for batch in batches:
            for block, weight, values in zip(batch["block"].to_pylist(), batch["weight"].to_pylist(), batch["values"],
                                             strict=True):
                total, summed = sums.get(block, (0.0, 0.0))
                sums[block] = total + weight, summed + weight * values.values.to_numpy().astype(np.float64)
        rows = [(block, total, summed / total) for block, (total, summed) in sums.items()]
        columns = list(zip(*rows, strict=True)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.float64()),
                                          pa.array([v.astype(np.float32) for v in columns[2]], pa.list_(pa.float32()))],
                                         ["block", "weight", "values"])

    schema = "block int, weight double, values array<float>"
    blocks = copies.repartition("block").mapInArrow(add, schema).toPandas().sort_values("block")
    return np.concatenate(blocks["values"].to_list()) if len(blocks) else None


def learn_network(docs: DataFrame, vocabulary: Vocabulary) -> Network:
    """Train on all documents, a part of them in each round."""
    network = Network()
    for turn in range(ROUNDS):
        start = network.values

        def train(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own = Network(start.copy())
            memory, trained = own.memory(), 0
            for batch in batches:
                for _, _, near, words, _ in vocabulary.windows(batch["text"]):
                    for hidden in hidden_places(len(words)):
                        own.train(near[hidden], words[hidden], memory)
                    trained += len(words)
            if trained:
                blocks = [own.values[i:i + BLOCK] for i in range(0, len(own.values), BLOCK)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(blocks)), pa.int32()), pa.array([float(trained)] * len(blocks)),
                     pa.array(blocks, pa.list_(pa.float32()))], ["block", "weight", "values"])

        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        values = _averaged(part.mapInArrow(train, "block int, weight double, values array<float>"))
        network = network if values is None else Network(values)
    return network


def likelihood_report(docs: DataFrame) -> DataFrame:
    """Per document its number of words, their summed log-probability, and the mean per word.

    Null texts and texts without words have 0 words, a sum of 0 and a null mean.  Repeated rows and
    null ids each keep their row; other columns are ignored.
    """
    vocabulary = learn_vocabulary(docs)
    network = learn_network(docs, vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, counts = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
            for first, rows, near, words, hashes in vocabulary.windows(batch["text"]):
                for i in range(0, len(words), BATCH):
                    some = slice(i, i + BATCH)
                    size = int(rows[some][-1]) + 1
                    logs = network.log_probabilities(near[some], words[some]) + vocabulary.log_shares(hashes[some], words[some])
                    sums[first:first + size] += np.bincount(rows[some], logs)
                    counts[first:first + size] += np.bincount(rows[some])
            mean = pa.array(np.divide(sums, counts, out=np.zeros(len(batch)), where=counts > 0), mask=counts == 0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts), pa.array(sums), mean],
                                             ["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double")
