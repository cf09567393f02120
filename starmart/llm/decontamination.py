"""Find benchmark passages in training documents by winnowing.

A passage counts as shared if ``WINDOW`` consecutive words of a benchmark item, or a whole shorter
item, stand in a document.  Each such window holds several shorter word runs; the run with the
smallest hash is the window's fingerprint.  Equal windows have equal fingerprints, so joining
documents and benchmark on fingerprints misses no shared window, while neighbouring windows mostly
share one fingerprint and few rows are joined.  Each fingerprint that both sides hold is then
extended: the windows around it are compared themselves, and the words that they cover counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import PLAIN_WORD, lower_ascii, rolling_hashes, words_of

WINDOW = 13
#: Benchmark sides of at most so many rows (16 bytes or little more each) are broadcast.
BROADCAST_ROWS = 1_000_000


def _gram(window: int) -> int:
    """Words in a run: two runs, the first and the last, cover a window."""
    return window // 2 + 1


def _with_prints(texts: DataFrame, windows: list[int]) -> DataFrame:
    """Add ``prints``: for each run of windows with one fingerprint its hash, place and window hashes.

    Columns are added step by step: Spark then works each array out once a text, not once an element.
    """
    n = F.size("words")
    texts = texts.withColumns({f"grams{w}": rolling_hashes(F.col("words"), _gram(w)) for w in windows})
    texts = texts.withColumns({f"least{w}": _least(F.col(f"grams{w}"), n - w + 1, w - _gram(w) + 1)
                               for w in windows})
    texts = texts.withColumns({f"turns{w}": _turns(F.col(f"least{w}")) for w in windows})
    return texts.withColumn("prints", F.concat(*[_prints(w) for w in windows]))


def _least(grams: Column, count: Column, width: int) -> Column:
    """The smallest of ``width`` neighbouring hashes, for ``count`` places."""
    near = lambda i: F.least(*[F.get(grams, i + k) for k in range(width)]) if width > 1 else F.get(grams, i)
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), near)) \
        .otherwise(F.array().cast("array<bigint>"))


def _turns(least: Column) -> Column:
    """The places where the fingerprint is another one than a place before."""
    places = F.when(F.size(least) > 0, F.sequence(F.lit(0), F.greatest(F.size(least) - 1, F.lit(0))))
    return F.coalesce(F.filter(places, lambda i: (i == 0) | (F.get(least, i) != F.get(least, i - 1))),
                      F.array().cast("array<int>"))


def _prints(window: int) -> Column:
    grams, least, turns = (F.col(f"{name}{window}") for name in ("grams", "least", "turns"))
    step = window - _gram(window)

    def print_at(start: Column, i: Column) -> Column:
        last = F.coalesce(F.get(turns, i + 1), F.size(least)) - 1
        return F.struct(
            F.xxhash64(F.lit(window), F.get(least, start)).alias("print"), start.alias("start"),
            F.lit(window).alias("length"),
            F.transform(F.sequence(start, last), lambda at: F.xxhash64(
                F.lit(window), F.get(grams, at), F.get(grams, at + step))).alias("windows"))

    return F.transform(turns, print_at)


def _sized(side: DataFrame) -> DataFrame:
    """Mark a benchmark side for broadcast if it is small; else Spark shuffles both sides."""
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any shared window, ``items`` lists the benchmark's ``item_id``
    values, as sorted strings, whose windows occur.  ``benchmark`` has ``item_id`` and ``text``.
    Null and empty texts have no words and share nothing, an empty benchmark neither; repeated rows
    and null ids each keep their row; items without an id count for ``n_hit`` only.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             words_of(lower_ascii(F.col("text")), PLAIN_WORD).alias("words")) \
        .withColumn("window", F.least(F.size("words"), F.lit(window))).where("window > 0")
    # Distinct lengths of windows: at most ``window`` numbers, mostly one.
    windows = sorted(r[0] for r in items.select("window").distinct().collect()) or [window]
    known = _with_prints(items, windows).select("item", "window", F.explode(F.concat("prints")).alias("p")) \
        .where("p.length = window")
    prints = _sized(known.select("p.print").distinct().withColumn("shared", F.lit(True)))
    passages = _sized(known.select("item", F.explode("p.windows").alias("passage")).distinct()
                      .withColumn("found", F.lit(True)))

    texts = _with_prints(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
        words_of(lower_ascii(F.col(text_column)), PLAIN_WORD).alias("words")), windows)
    # A first entry without windows carries the row of a text that shares nothing.
    no_print = F.struct(F.xxhash64("row").alias("print"), F.lit(-1).alias("start"), F.lit(0).alias("length"),
                        F.array().cast("array<bigint>").alias("windows"))
    candidates = (texts.select("row", "doc_id", F.size("words").alias("n_words"),
                               F.explode(F.concat(F.array(no_print), "prints")).alias("p"))
                  .select("row", "doc_id", "n_words", "p.*")
                  .join(prints, "print", "left").where("shared or start < 0"))
    hits = (candidates.select("row", "doc_id", "n_words", "start", "length",
                              F.posexplode_outer("windows").alias("step", "passage"))
            .withColumn("passage", F.coalesce("passage", F.xxhash64("row")))
            .join(passages, "passage", "left").where("found or start < 0"))
    covered = F.when(F.col("found"), F.struct((F.col("start") + F.col("step")).alias("first"),
                                              (F.col("start") + F.col("step") + F.col("length")).alias("end")))
    return (hits.groupBy("row").agg(
                F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                F.sort_array(F.collect_set(covered)).alias("spans"),
                F.sort_array(F.collect_set("item")).alias("items"))
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                    _union_length("spans").cast("long").alias("n_hit"), "items"))


def _union_length(spans: str) -> Column:
    """Number of places inside any of the sorted spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))
    return F.aggregate(spans, start, lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["covered"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["first"])))
        .alias("covered")), lambda done: done["covered"])


def is_contaminated() -> Column:
    """True for a row of ``benchmark_overlap`` with at least a twentieth of its words shared."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the shared ones, the number and digest of the items, the verdict."""
    return benchmark_overlap(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is not contaminated.

    Whether a text is contaminated depends on nothing but the text, so rows are matched by its digest.
    """
    digest = F.md5(F.col("text").cast("binary"))
    bad = (benchmark_overlap(docs.select(digest.alias("digest"), "text"), benchmark, id_column="digest")
           .where(is_contaminated()).select(F.col("doc_id").alias("_digest")).distinct())
    return docs.join(bad, digest == F.col("_digest"), "left_anti")
