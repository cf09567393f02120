"""Join documents whose word n-gram sets are similar (Jaccard), and group what is linked.

All n-grams have one global order that starts with the rare ones, so passages that many unlike texts
share come last.  Two similar sets must share one of the n-grams that come first in each: they can't
differ in all.  Sets that do so are candidates.  For the overlap of a candidate pair the n-grams are cut
into fragments; each is counted apart from the others, and the counts are summed per pair, which gives the
exact Jaccard similarity.

Copies with equal sets are one node throughout.  Few sets that share an n-gram are all compared with each
other.  In a larger group of near copies, all members are compared with the most typical one first.  What this leaves
apart is described by how it differs from the n-grams that most members hold.  Members that differ little are similar
for certain; any other similar pair shares some of its differences, and only such pairs are compared themselves.  So no
link between groups is lost, and no group is expanded into all its pairs.  Larger groups are parted by the size of
their sets beforehand, as sets of very different sizes can't be similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from starmart.llm.storage import written
from starmart.llm.words import distinct, mix, row_slices, word_hashes

#: An n-gram counts as common once so many sets of one batch hold it; the most common ones are listed (8 MB).
COMMON, MOST_COMMON = 3, 500_000
#: So many sets that share an n-gram are all compared with each other; of more, each meets a typical one first.
FEW = 8
#: Of sets that share a difference from the usual, so many are all compared with each other; more are looked at anew.
MANY = 64
#: The n-grams of every set are counted in 2 to the power of this many buckets, or in more so that a bucket holds
#: about ``BUCKET_LOAD``; this gives a bound on what two sets can share.
BUCKET_BITS, BUCKET_LOAD = 8, 4
#: Ranges of the n-gram order in which overlaps are counted apart.
PARTS = 8
#: Bits of the map of candidate sets that every task gets (2 MB); it only saves work.
MAP_BITS = 24


def ngram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct n-gram hashes; a shorter text is one n-gram, one without words none."""
    for begin, end in row_slices(texts, 1 << 20):
        hashes, bounds = word_hashes(texts.slice(begin, end - begin))
        count = max(len(hashes) - words + 1, 0)
        grams = np.zeros(count, np.uint64)
        for k in range(words):
            grams = mix(grams + hashes[k:k + count])
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= words:
                yield distinct(grams[a:b - words + 1])
            elif b > a:
                short = np.uint64(b - a)
                for h in hashes[a:b]:
                    short = mix(np.array([short]) + h)[0]
                yield np.array([short])
            else:
                yield np.zeros(0, np.uint64)


def set_key(grams: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))]))[0].astype(np.int64))


@dataclass(frozen=True)
class GramOrder:
    """One order of all n-grams: those found in few sets first, then by hash.

    ``common`` are sorted n-grams that many sets hold and ``holders`` says how many; all others count as
    rare.  Any such list gives right results, as the order only has to be the same for all sets.
    """

    common: np.ndarray
    holders: np.ndarray

    def first(self, grams: np.ndarray, percent: int) -> np.ndarray:
        """The n-grams that come first in a set: one more than a similar set can lack."""
        enough = len(grams) - -(-len(grams) * percent // 100) + 1
        if not len(self.common):
            return grams[:enough]
        place = np.minimum(np.searchsorted(self.common, grams), len(self.common) - 1)
        holders = np.where(self.common[place] == grams, self.holders[place], 0)
        return grams[np.argsort(holders, kind="stable")[:enough]]


def _gram_order(docs: DataFrame, words: int) -> GramOrder:
    """Find the n-grams that many different sets hold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_key(g): g for g in ngram_sets(batch["text"], words) if len(g)}
            grams = np.concatenate([np.zeros(0, np.uint64), *sets.values()])
            grams.sort()
            often = distinct(grams[COMMON - 1:][grams[COMMON - 1:] == grams[:len(grams) - COMMON + 1]])
            holders = np.searchsorted(grams, often, "right") - np.searchsorted(grams, often)
            yield pa.RecordBatch.from_arrays([pa.array(often.astype(np.int64)), pa.array(holders)], ["gram", "n"])

    found = (docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "gram").limit(MOST_COMMON).toPandas())
    grams, holders = found["gram"].to_numpy(np.int64).astype(np.uint64), found["n"].to_numpy(np.int64)
    order = np.argsort(grams)
    return GramOrder(grams[order], holders[order])


def bucket_counts(grams: np.ndarray) -> np.ndarray:
    """How many n-grams of a set fall into each of equal ranges of hashes; larger sets have more ranges."""
    bits = max(BUCKET_BITS, (len(grams) // BUCKET_LOAD).bit_length())
    return np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.int32)


def most_shared(a: np.ndarray, b: np.ndarray) -> int:
    """The most n-grams that two sets with these bucket counts can share: the smaller count of each bucket."""
    least = min(len(a), len(b))
    return int(np.minimum(a.reshape(least, -1).sum(1), b.reshape(least, -1).sum(1)).sum())


def _rows(docs: DataFrame, words: int) -> DataFrame:
    """The columns of ``docs`` but ``text``, with the size, the key and the n-grams by bucket of the text's set."""
    kept = [c for c in docs.columns if c != "text"]

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(g), set_key(g) if len(g) else None, bucket_counts(g)) for g in ngram_sets(batch["text"], words)]
            counts = np.concatenate([np.zeros(0, np.int32), *(c for _, _, c in sets)])
            ends = np.cumsum([0, *(len(c) for _, _, c in sets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array([n for n, _, _ in sets], pa.int64()),
                 pa.array([k for _, k, _ in sets], pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(counts))],
                [*kept, "n_ngrams", "set", "buckets"])

    schema = docs.select(*kept).schema.add("n_ngrams", "long").add("set", "long").add("buckets", ArrayType(IntegerType()))
    return docs.mapInArrow(name, schema)


def _candidates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``fragment``, ``set`` and its ``size`` for every n-gram that comes first in several sets, and how many, ``n``."""
    order = _gram_order(docs, words)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, rows = set(), [(np.zeros(0, np.uint64), 0, 0)]
            for grams in ngram_sets(batch["text"], words):
                if len(grams) and (key := set_key(grams)) not in seen:
                    seen.add(key)
                    rows.append((order.first(grams, percent), key, len(grams)))
            counts = [len(first) for first, _, _ in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([first for first, _, _ in rows]).astype(np.int64)),
                 pa.array(np.repeat(np.array([key for _, key, _ in rows], np.int64), counts)),
                 pa.array(np.repeat(np.array([size for _, _, size in rows], np.int64), counts))],
                ["fragment", "set", "size"])

    # One shuffle: n-grams of a single set, by far the most, go no further.
    alike = Window.partitionBy("fragment")
    return (docs.select("text").mapInArrow(sign, "fragment long, set long, size long")
            .withColumns({"low": F.min("set").over(alike), "high": F.max("set").over(alike), "n": F.count("*").over(alike)})
            .where("low < high").select("fragment", "set", "size", "n").distinct())


def _by_size(shared: DataFrame, percent: int) -> DataFrame:
    """Part the sets that share an n-gram by size, as ``_candidates`` returns them.

    Ranges overlap: every set is in two, and two sets whose sizes allow them to be similar meet in at least one.
    """
    # A little wider than the largest ratio of two similar sets, so that rounding can't part them.
    step = F.floor(F.log("size") / F.lit(1.001 * np.log(100 / percent))) if percent < 100 else F.col("size")
    ranges = shared.select("fragment", "set", "size", F.explode(F.array(step, step + 1)).alias("range"))
    several = ranges.groupBy("fragment", "range").agg(F.count("*").alias("n")).where("n > 1")
    return (ranges.join(several, ["fragment", "range"])
            .select(F.xxhash64("fragment", "range").alias("fragment"), "set", "size", "n"))


def _few_pairs(shared: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """All pairs within small groups that can be similar by the sizes of their sets and by the counts of their buckets.

    Two sets share at most the smaller of their counts in each bucket.
    """
    a, b = (shared.select("fragment", F.col("set").alias(side), F.col("size").alias(f"size_{side}")) for side in "ab")
    alike = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    pairs = written(a.join(b, "fragment").where((F.col("a") < F.col("b")) & alike)
                    .select("a", "b", "size_a", "size_b").distinct(), "near")
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    counts = rows.select("set", "buckets").join(wanted, "set", "left_semi").dropDuplicates(["set"])
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("set").alias(side), F.col("buckets").alias(f"buckets_{side}")), side)

    @F.pandas_udf("long")
    def most(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([most_shared(x, y) for x, y in zip(a, b, strict=True)], dtype="int64")

    return (pairs.where(_similar(percent, most("buckets_a", "buckets_b"), F.col("size_a") + F.col("size_b")))
            .select("a", "b"))


def _parts(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The n-grams of the wanted sets by part of the order: ``set``, ``size`` and ``parts``."""
    bit = F.shiftrightunsigned(F.col("set"), 64 - MAP_BITS)
    # The map has a fixed size.  When many sets are wanted it lets more through; the joins stay exact.
    marks = (wanted.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(set, {64 - MAP_BITS}) & 63 as int))").alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    chosen = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    chosen[marks["word"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64).astype(np.uint64)

    edges = np.arange(1, PARTS, dtype=np.uint64) * np.uint64((1 << 64) // PARTS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for begin, end in row_slices(batch["text"]):
                rows = []
                for grams in ngram_sets(batch["text"].slice(begin, end - begin), words):
                    if not len(grams) or (key := set_key(grams)) in seen:
                        continue
                    place = (key % (1 << 64)) >> (64 - MAP_BITS)
                    if int(chosen[place >> 6]) >> (place & 63) & 1:
                        seen.add(key)
                        rows.append((key, grams, np.diff(np.searchsorted(grams, edges), prepend=0, append=len(grams))))
                grams = np.concatenate([np.zeros(0, np.uint64), *(g for _, g, _ in rows)]).astype(np.int64)
                ends = np.cumsum([0, *(n for _, _, lengths in rows for n in lengths)], dtype=np.int32)
                parts = pa.ListArray.from_arrays(pa.array(ends), pa.array(grams))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key for key, _, _ in rows], pa.int64()), pa.array([len(g) for _, g, _ in rows], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * PARTS), parts)],
                    ["set", "size", "parts"])

    return docs.select("text").mapInArrow(cut, "set long, size long, parts array<array<long>>").dropDuplicates(["set"])


def _overlaps(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Add ``size_a``, ``size_b``, ``shared`` and ``differ`` to pairs: overlaps are counted by part, then summed.

    ``differ`` holds the n-grams that only one of the two has.  Those of ``b`` are made negative and so come first in
    order, as they are rarer among near copies: many can lack the same n-gram, but few have the same new one.
    """
    for side in ("a", "b"):
        pairs = pairs.join(parts.select(F.col("set").alias(side), F.col("size").alias(f"size_{side}"),
                                        F.col("parts").alias(f"parts_{side}")), side)
    overlaps = F.zip_with("parts_a", "parts_b", lambda a, b: F.size(F.array_intersect(a, b)).cast("long"))
    new = F.flatten(F.zip_with("parts_a", "parts_b", lambda a, b: F.array_except(b, a)))
    gone = F.flatten(F.zip_with("parts_a", "parts_b", lambda a, b: F.array_except(a, b)))
    return pairs.select("a", "b", "size_a", "size_b",
                        F.aggregate(overlaps, F.lit(0).cast("long"), lambda total, n: total + n).alias("shared"),
                        F.concat(F.transform(new, lambda g: g.bitwiseOR(F.lit(-1 << 63))),
                                 F.transform(gone, lambda g: g.bitwiseAND(F.lit((1 << 63) - 1)))).alias("differ"))


def _similar(percent: int, shared: Column, both: Column) -> Column:
    """Is the overlap large enough for sets of so many n-grams together?"""
    return (100 + percent) * shared >= percent * both


def connect(links: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node that it can reach.

    Every round hooks each node's neighbours onto its smallest neighbour, first the larger ones, then
    the smaller ones, until nothing changes; the number of rounds grows with the logarithm of the
    longest chain.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return edges.join(least, "a")

    edges, before = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                            .where("a > b").distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .where("a > b").distinct()
        small = smallest(large)
        edges = written(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .union(small.select("a", F.col("least").alias("b"))).where("a > b").distinct(), "links")


def _typical_pairs(shared: DataFrame) -> DataFrame:
    """Pair each set with the most typical one of each fragment: the one with the most company."""
    company = shared.groupBy("fragment").agg(F.count("*").alias("n"))
    weights = shared.join(company, "fragment").groupBy("set").agg(F.sum("n").alias("weight"))
    weighted = shared.join(weights, "set")
    hubs = weighted.groupBy("fragment").agg(F.max(F.struct("weight", "set")).alias("hub"))
    return (weighted.join(hubs, "fragment").select(F.col("hub.set").alias("a"), F.col("set").alias("b"))
            .where("a <> b").distinct())


def _recentred(groups: DataFrame, percent: int) -> DataFrame:
    """Let ``differ`` of each set in a ``group`` tell how it differs from what most sets there hold.

    It told so for some other set before; n-grams in which more than half of the group differ from that one change
    sides.  Added are ``room``, ``lead`` (the set with the most room, and how much) and ``first``, see ``_left_apart``.
    """
    members = groups.groupBy("group").agg(F.count("*").alias("members"))
    usual = (groups.select("group", F.explode("differ").alias("gram")).groupBy("group", "gram").agg(F.count("*").alias("n"))
             .join(members, "group").where("2 * n > members").groupBy("group").agg(F.collect_list("gram").alias("usual")))
    swapped = F.array_union(F.array_except("differ", "usual"), F.array_except("usual", "differ"))
    centred = (groups.join(usual, "group", "left").withColumn("differ", F.array_sort(F.coalesce(swapped, "differ")))
               .drop("usual").withColumn("room", (100 - percent) * F.col("size") - (100 + percent) * F.size("differ")))
    lead = centred.groupBy("group").agg(F.max(F.struct("room", "set")).alias("lead"))
    # The least number of differences that a similar set shares, if one of the two has no room beside the lead.
    lacking = F.when(F.col("room") + F.col("lead.room") < 0, -F.col("room") - F.col("lead.room")).otherwise(
        F.col("lead.room") + 1 - F.col("room"))
    keep = F.size("differ") - F.ceil(lacking / (2 * (100 + percent))) + 1
    return centred.join(lead, "group").withColumn("first", F.slice("differ", F.lit(1), F.greatest(keep, F.lit(0)).cast("int")))


def _left_apart(compared: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """The pairs still to compare, after all sets of a fragment were compared with a typical set ``a``.

    The sets around ``a`` form a group.  Each is described by how it differs from what most of them hold.  Two sets
    differ from each other in what only one of them has among these differences.  So a set has ``room``: what it may
    differ from a similar one on its part, less what it differs from the usual.  Two sets with room for both together
    are similar.  The one with the most room thus links all that fit it.  Any other similar pair shares differences,
    at least one of those that come ``first`` in each.  Sets that do so are paired if they are few; if they are many,
    they form a group of their own, at most half as large, with its own usual n-grams.
    """
    apart = compared.where(~_similar(percent, F.col("shared"), F.col("size_a") + F.col("size_b"))).select("a").distinct()
    groups = (compared.join(apart, "a", "left_semi").join(roots, F.col("b") == F.col("node"), "left")
              .select(F.col("a").alias("group"), F.col("b").alias("set"), F.col("size_b").alias("size"),
                      F.coalesce("root", "b").alias("root"), "differ"))
    found = []
    while not groups.isEmpty():
        centred = written(_recentred(groups, percent), "centred")
        outside = F.col("room") + F.col("lead.room") < 0
        found.append(centred.where(~outside & (F.col("set") != F.col("lead.set")))
                     .select(F.col("lead.set").alias("a"), F.col("set").alias("b")))
        keys = written(centred.select(F.explode("first").alias("gram"), "group", "set", "root", outside.alias("outside"))
                       .select(F.xxhash64("group", "gram").alias("key"), "group", "set", "root", "outside"), "keys")
        open_keys = (keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set")).alias("names"),
                                             F.max("outside").alias("any"), (F.min("root") < F.max("root")).alias("several"))
                     .where("any and several").dropDuplicates(["n", "names"]).select("key", "n"))
        shared = written(keys.join(open_keys, "key"), "open")
        some = shared.where(F.col("n") <= MANY)
        x = some.where("outside").select("key", F.col("set").alias("x"), F.col("root").alias("root_x"))
        found.append(some.join(x, "key").where("root <> root_x and (not outside or set < x)")
                     .select(F.col("x").alias("a"), F.col("set").alias("b")))
        groups = (shared.where(F.col("n") > MANY).select("key", "group", "set")
                  .join(centred.select("group", "set", "size", "root", "differ"), ["group", "set"])
                  .select(F.col("key").alias("group"), "set", "size", "root", "differ"))
    if not found:
        return compared.select("a", "b").limit(0)
    return reduce(DataFrame.union, found).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: its columns but ``text``, with ``n_ngrams`` and ``group``.

    Rows linked by a Jaccard similarity of ``percent`` hundredths or more, directly or through others,
    share ``group``.  It is null for null texts and texts without words, which link with nothing.
    Repeated rows each keep their row and share a group; columns named ``n_ngrams`` or ``group`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "n_ngrams", "group")]
    held = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), "text")  # so that no name can clash
    rows = written(_rows(held, words), "sets")
    shared = written(_candidates(docs, words, percent), "fragments")
    ranges = written(_by_size(shared.where(F.col("n") > FEW), percent), "ranges")
    small = shared.where(F.col("n") <= FEW).union(ranges.where(F.col("n") <= FEW))
    few = written(_few_pairs(small, rows, percent), "few")
    typical = written(_typical_pairs(ranges.where(F.col("n") > FEW).select("fragment", "set")), "typical")
    both = few.union(typical)
    parts = written(_parts(docs, both.select(F.col("a").alias("set")).union(both.select("b")).distinct(), words), "parts")
    compared = written(_overlaps(typical, parts), "compared")
    enough = _similar(percent, F.col("shared"), F.col("size_a") + F.col("size_b"))
    links = written(compared.where(enough).select("a", "b")
                    .union(_overlaps(few, parts).where(enough).select("a", "b")), "similar")
    roots = connect(links)
    more = written(_left_apart(compared, roots, percent), "apart")
    if not more.isEmpty():
        roots = connect(links.union(_overlaps(more, parts).where(enough).select("a", "b")))
    return (rows.join(roots, F.col("set") == F.col("node"), "left")
            .select(*[F.col("row")[c].alias(c) for c in kept], "n_ngrams", F.coalesce("root", "set").alias("group")))


def component_report(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Per document the size of its n-gram set and the smallest id among all documents it is linked to."""
    grouped = written(similar_groups(docs.select("doc_id", "text"), words, percent), "groups")
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id", F.col("n_ngrams").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def _bit(name: str) -> dict[str, Column]:
    """The word of a bit map in which a name has its bit, and the bit's place there."""
    place = F.shiftrightunsigned(F.xxhash64(name), 64 - MAP_BITS)
    return {"_word": F.shiftright(place, 6), "_place": place.bitwiseAND(F.lit(63)).cast("int")}


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group, the one with the smallest id; texts without words all stay.

    Most rows are alone in their group.  A bit map of fixed size tells them from the others, so that only the
    others are shuffled with their texts.  When many rows have company it lets more through; the join stays exact.
    """
    # Rows with equal ids and texts have one name; a null id adds nothing to it.
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    named = docs.withColumn("_name", F.concat_ws(":", digest, F.col("doc_id").cast("string")))
    rows = written(similar_groups(named.select("doc_id", "_name", "text"), words, percent)
                   .withColumn("company", F.coalesce("group", F.xxhash64("_name"))), "groups")
    several = rows.groupBy("company").agg(F.count("*").alias("n")).where("n > 1")
    crowd = written(rows.join(several, "company", "left_semi").select("doc_id", "_name", "group"), "crowd")
    first = (crowd.where("group is not null").groupBy("group")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_name")).getField("_name").alias("first")))
    gone = crowd.join(first, "group").where("_name <> first").select("_name")
    bits = crowd.select(*[c.alias(n) for n, c in _bit("_name").items()]).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _place)")).alias("_bits"))
    marked = (named.withColumns(_bit("_name")).join(F.broadcast(written(bits, "bits")), "_word", "left")
              .withColumn("_held", F.coalesce(F.expr("shiftrightunsigned(_bits, _place) & 1"), F.lit(0)) == 1))
    held = marked.where("_held").join(gone, "_name", "left_anti").dropDuplicates(["_name"])
    return marked.where(~F.col("_held")).select(*docs.columns).union(held.select(*docs.columns))
