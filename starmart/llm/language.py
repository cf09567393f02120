"""Identify languages with bit-sliced Bloom filters of character n-grams.

There is one Bloom filter per language, but they are stored side by side: a slot holds one bit per
language.  Looking up an n-gram reads a few slots and combines them into the bit mask of all
languages that know it.  A text's hits are counted per language, corrected for the hits that a
filter gives by chance, and the language with the most decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.grams import byte_grams, slots
from starmart.llm.words import row_slices

UNKNOWN = "und"
GRAM = 4
SLOT_BITS = 18
HASHES = 3
#: Labelled texts to learn from, per language; more are thinned out evenly by a hash of their id.
SAMPLE_PER_LANGUAGE = 3000
#: A language knows an n-gram that makes up at least this share of its own n-grams, and at least
#: this part of the largest share that it has in any language.
LEAST_SHARE = 1e-5
LEAST_PART = 0.25


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[slot, i // 64]`` has bit ``i % 64`` set if language ``i`` has an n-gram there."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def chance(self) -> np.ndarray:
        """How often each filter claims to know an n-gram that it doesn't hold."""
        filled = [np.mean((self.masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1))
                  for i in range(len(self.languages))]
        return np.array(filled) ** HASHES

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text its number of n-grams, and per text and language the corrected number known."""
        counts = np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.languages)))
        for first, rows, grams in byte_grams(texts, GRAM):
            places = [slots(grams, SLOT_BITS, draw) for draw in range(HASHES)]
            n = int(rows[-1]) + 1 if len(rows) else 0
            counts[first:first + n] += np.bincount(rows, minlength=n)
            for word in range(self.masks.shape[1]):
                known = np.bitwise_and.reduce([self.masks[p, word] for p in places])
                for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                    bit = (known >> np.uint64(i % 64)) & np.uint64(1)
                    hits[first:first + n, i] += np.bincount(rows, weights=bit, minlength=n)
        chance = self.chance()
        return counts, np.maximum((hits - counts[:, None] * chance) / np.maximum(1 - chance, 1e-9), 0)


def _gram_counts(texts: DataFrame) -> DataFrame:
    """Count n-grams per language, first within each batch of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch["lang"].to_pylist(), object)
            for lang in sorted(set(labels)):
                chosen = batch["text"].filter(pa.array(labels == lang))
                for _, _, grams in byte_grams(chosen, GRAM):
                    keys, counts = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)),
                         pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    return texts.select("lang", "text").mapInArrow(count, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_filters(labelled: DataFrame) -> LanguageFilters | None:
    """Learn from ``text`` and ``lang``; ``doc_id`` serves only to thin out large samples evenly.

    Rows without text or language teach nothing.  None if there is nothing to learn from.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = tuple(sorted(sizes))
    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / sizes[lang]))])
    draw = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 20)) / float(1 << 20)
    counts = _gram_counts(labelled.where(draw < share[F.col("lang")]))

    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = (counts.join(F.broadcast(totals), "lang")  # one row per language
              .groupBy("gram").agg(F.collect_list(F.struct("lang", (F.col("n") / F.col("total")).alias("share")))
                                   .alias("known")))
    top = F.array_max(F.transform("known", lambda x: x["share"]))
    known = (shares.withColumn("top", top)
             .select("gram", F.filter("known", lambda x: (x["share"] >= LEAST_SHARE)
                                      & (x["share"] >= LEAST_PART * F.col("top"))).alias("known"))
             .select("gram", F.explode(F.transform("known", lambda x: x["lang"])).alias("lang")))

    def to_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: i for i, lang in enumerate(languages)}
        for batch in batches:
            grams = batch["gram"].to_numpy(zero_copy_only=False).astype(np.uint64)
            langs = np.array([place[lang] for lang in batch["lang"].to_pylist()], np.int64)
            bits = np.left_shift(np.uint64(1), (langs % 64).astype(np.uint64)).astype(np.int64)
            for draw in range(HASHES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slots(grams, SLOT_BITS, draw)), pa.array(langs // 64), pa.array(bits)],
                    ["slot", "word", "bits"])

    # One row a slot at most comes back, however many texts there are.
    filled = (known.mapInArrow(to_slots, "slot long, word long, bits long")
              .groupBy("slot", "word").agg(F.bit_or("bits").alias("bits")).toPandas())
    masks = np.zeros((1 << SLOT_BITS, (len(languages) + 63) // 64), np.uint64)
    masks[filled["slot"], filled["word"]] = filled["bits"].to_numpy(np.int64).astype(np.uint64)
    return LanguageFilters(languages, masks)


def identify(filters: LanguageFilters | None, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; unknown with score 0 for texts that are null or have no letter."""
    if filters is None:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    _, hits = filters.hits(texts)
    best, total = hits.argmax(axis=1), hits.sum(axis=1)
    scores = np.divide(hits.max(axis=1), total, out=np.zeros(len(texts)), where=total > 0)
    lettered = np.array([t is not None and any(map(str.isalpha, t)) for begin, end in row_slices(texts, 1 << 18)
                         for t in texts.slice(begin, end - begin).to_pylist()], bool)
    names = [filters.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
    return names, np.where(lettered, scores, 0.0)


def is_held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of all ids, never learnt from."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def language_report(docs: DataFrame) -> DataFrame:
    """Predict the language of every text from filters learnt on the rows that are not held out.

    ``score`` is the language's share of all corrected hits.  Rows with a null id are held out of
    learning and reported with a null ``held_out``; repeated rows each keep their row.
    """
    filters = learn_filters(docs.where(~is_held_out()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = identify(filters, batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out().alias("held_out"), "text") \
        .mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def drop_unknown(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, in which some language was recognised."""
    filters = learn_filters(docs.where(~is_held_out()))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = identify(filters, batch["text"])
            yield batch.filter(pa.array([n != UNKNOWN and s > 0 for n, s in zip(names, scores, strict=True)],
                                        pa.bool_()))

    return docs.mapInArrow(known, docs.schema)
