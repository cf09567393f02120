"""Find licence statements by diagonal voting.

Every run of ``GRAM`` consecutive words of every text is hashed and joined to the places where the
same run stands in a licence template.  Hits of one copied statement share the difference between
their place in the text and their place in the template (their diagonal), so counting hits per
diagonal finds the statement.  An inserted or missing word moves the rest of a statement to a
neighbouring diagonal; neighbouring diagonals that follow each other in the text are therefore merged.
Each span is then verified by the template's words that its hits confirm: nearly all must stand there in
order, and those that tell this licence from others must be among them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.columns import PLAIN_WORD, lower_ascii, rolling_hashes, words_of

GRAM = 2


@dataclass(frozen=True)
class Template:
    """A licence statement of at most 63 words in which no two consecutive words occur twice.

    A ``whole`` one counts only where all its words stand in order.  Of others a few words may be missing,
    replaced or added, but each of ``needs`` must stand next to a word that is its neighbour in the template:
    "version 3" tells a version, "version of 3" doesn't.
    """

    label: str
    text: str
    whole: bool = False
    needs: str = ""


TEMPLATES = (
    Template("cc-by", "cc by", whole=True),
    Template("gpl", "general public license", whole=True),
    Template("reserved", "all rights reserved", whole=True),
    Template("apache", "under the apache license", needs="apache license"),
    Template("apache-2.0", "the apache license version 2 0", needs="apache 2"),
    Template("mit", "released under the mit license", needs="mit"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", needs="nc 4"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", needs="sa 4"),
    Template("gpl-3.0", "the gnu general public license version 3", needs="general 3"),
    Template("gpl-2.0", "the gnu general public license version 2", needs="general 2"),
    Template("lgpl", "gnu lesser general public license", needs="lesser"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", needs="mozilla 2"),
    Template("unlicense", "free and unencumbered software released into the public domain", needs="unencumbered"),
)


def template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row for each word run of each template: its hash and its place."""
    rows = [(i, t.label, t.text, t.whole, sum(1 << k for k, w in enumerate(t.text.split()) if w in t.needs.split()))
            for i, t in enumerate(templates)]
    words = words_of(lower_ascii(F.col("text")), PLAIN_WORD)
    return (spark.createDataFrame(rows, "template int, label string, text string, whole boolean, needs long")
            .withColumn("words", words)
            .withColumn("n_grams", F.size("words") - GRAM + 1)
            .select("template", "label", "whole", "needs", "n_grams",
                    F.posexplode(rolling_hashes(F.col("words"), GRAM)).alias("place", "gram")))


def license_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  templates: tuple[Template, ...] = TEMPLATES, max_shift: int = 2,
                  min_coverage: float = 0.85) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words`` and ``spans``, the licence statements found.

    A span is a struct of ``first_word`` (from 0), ``last_word``, ``label``, ``coverage`` (share of
    the template's words confirmed) and ``whole``.  ``max_shift`` is the largest step between
    diagonals that are merged.  Two words may always be unconfirmed, more if ``min_coverage`` allows.  Null and empty texts have no words and no spans; repeated rows and
    null ids are kept apart, each with its own result; other columns are ignored.
    """
    # The templates are a fixed list, so their word runs always fit a broadcast.
    known = F.broadcast(template_grams(docs.sparkSession, templates))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
                        words_of(lower_ascii(F.col(text_column)), PLAIN_WORD).alias("words"))
    hashed = texts.select("row", "doc_id", F.size("words").alias("n_words"),
                          rolling_hashes(F.col("words"), GRAM).alias("grams"))
    # Place -1 holds no hash: that row carries the summary of texts without hits.
    runs = F.concat(F.array(F.lit(None).cast("bigint")), F.col("grams"))
    hits = (hashed.select("row", "doc_id", "n_words", F.posexplode(runs).alias("next", "gram"))
            .withColumn("at", F.col("next") - 1)
            .join(known, "gram", "left")
            .where(F.col("template").isNotNull() | (F.col("at") == -1))
            .repartition("row"))

    template = ["row", "doc_id", "n_words", "template", "label", "whole", "needs", "n_grams"]
    # Both words of a hit are confirmed: a bit for each place in the template.
    confirmed = F.bit_or(F.expr("shiftleft(3L, place)"))
    diagonals = (hits.groupBy(*template, (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(confirmed.alias("confirmed"), F.min("at").alias("first"), F.max("at").alias("last")))
    in_text = Window.partitionBy("row", "template").orderBy("first", "diagonal")
    gap = F.col("first") - F.lag("last").over(in_text)
    near = ((F.abs(F.col("diagonal") - F.lag("diagonal").over(in_text)) <= max_shift)
            & gap.between(1, max_shift + GRAM) & ~F.col("whole"))
    merged = (diagonals.withColumn("opens", F.when(near, 0).otherwise(1))
              .withColumn("span", F.sum("opens").over(in_text))
              .groupBy(*template, "span")
              .agg(F.bit_or("confirmed").alias("confirmed"), F.min("first").alias("first"),
                   (F.max("last") + GRAM - 1).alias("last")))
    size, n_confirmed = F.col("n_grams") + GRAM - 1, F.bit_count("confirmed")
    coverage = n_confirmed / size
    missing = F.when(F.col("whole"), 0).otherwise(F.greatest(F.lit(2), F.floor(size * (1 - min_coverage))))
    enough = (size - n_confirmed <= missing) & (F.col("confirmed").bitwiseAND(F.col("needs")) == F.col("needs"))
    found = F.when(F.col("template").isNotNull() & enough, F.struct(
        F.col("first").alias("first_word"), F.col("last").alias("last_word"), "label",
        coverage.alias("coverage"), "whole"))
    return (merged.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                      F.sort_array(F.collect_list(found)).alias("spans"))
            .drop("row"))


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: number and place of the whole phrases, their labels, all labels, and a score.

    ``score`` is the best coverage of any template.
    """
    whole = F.filter("spans", lambda s: s["whole"])
    starts = F.transform(whole, lambda s: s["first_word"].cast("long"))

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return license_spans(docs).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(whole).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(whole).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"))
