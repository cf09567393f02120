"""Keep or reject documents by a table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import SPACED_WORD, bind, rolling_hashes, words_of

SYMBOL = r"[#*$%&|<>]"
#: Very common words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "der", "die", "das", "und", "von", "zu",
              "ist", "le", "la", "les", "de", "des", "et", "un", "est", "el", "los", "que", "y", "en", "del")


@dataclass(frozen=True)
class Rule:
    """A document fails if ``measure`` lies outside [``least``, ``most``]."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=50),
    Rule("repeat_word_share", most=0.5),
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbols_per_word", most=0.2),
    Rule("duplicate_line_share", most=0.5),
    Rule("stop_word_share", least=0.01),
)


def _repeat_words(runs: Column) -> Column:
    """Words covered by three-word runs that stand in the text twice or more.

    ``runs`` are the (hash, place) pairs of all runs, sorted, so equal runs are neighbours.
    """
    places = F.sort_array(F.filter(F.transform(runs, lambda run, i: F.when(
        ((i > 0) & (F.get(runs, i - 1)["run"] == run["run"])) | (F.get(runs, i + 1)["run"] == run["run"]),
        run["at"])), lambda at: at.isNotNull()))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))
    return F.aggregate(places, start, lambda done, at: F.struct(
        (at + 3).alias("end"), (done["covered"] + F.least(F.lit(3), at + 3 - done["end"])).alias("covered")),
        lambda done: done["covered"])


def measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and the measures that rules use.

    A null text counts as empty: its counts are 0 and its shares null, and a null share fails no
    rule.  Repeated rows and null ids each keep their row; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    cut = docs.select(F.col(id_column).alias("doc_id"), words_of(text, SPACED_WORD).alias("words"),
                      F.filter(F.split(text, "\n"), lambda x: x.rlike(SPACED_WORD)).alias("lines"),
                      F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"))
    hashed = cut.select("*", F.sort_array(F.transform(
        rolling_hashes(F.col("words"), 3),
        lambda run, at: F.struct(run.alias("run"), at.alias("at")))).alias("runs"))
    counted = hashed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        bind(F.col("runs"), _repeat_words).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"))
    words = F.nullif(F.col("n_words"), F.lit(0))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("n_repeat_words") / words).alias("repeat_word_share"),
        (F.col("word_chars") / words).alias("mean_word_chars"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0))).alias("duplicate_line_share"),
        (F.col("n_stop_words") / words).alias("stop_word_share"))


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a row of ``measures`` breaks, as one array expression."""
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        low = F.lit(False) if rule.least is None else value < rule.least
        high = F.lit(False) if rule.most is None else value > rule.most
        broken.append(F.when(low | high, F.lit(rule.measure)))
    return F.filter(F.array(*broken), lambda name: name.isNotNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: its counts, whether it is too short or repetitive, the rules it breaks, the verdict."""
    measured = measures(docs).withColumn("failed", failed_rules())
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           base_failed.alias("base_failed"),
                           (~base_failed & (F.size("failed") == 0)).alias("kept"), "failed")
