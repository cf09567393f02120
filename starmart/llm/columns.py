"""Column expressions that cut whole texts into words inside Spark, without Python on executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words as runs of anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Words of a lower-cased text as runs of letters a-z, digits 0-9 and everything beyond ASCII.
#: Java matches such a listing of ranges many times faster than the ranges that it leaves out.
PLAIN_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; letters beyond ASCII stay as they are.

    ``lower`` does just that for pure ASCII texts and is much faster than ``translate``.
    """
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _UPPER.lower())))


def words_of(text: Column, pattern: str) -> Column:
    """All words of a text as an array; empty for a null or empty text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where ``use`` reads it for every element.

    A plain column reference does not promise that: pushing a filter down can replace it by its formula.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def rolling_hashes(words: Column, width: int) -> Column:
    """One 64-bit hash for each run of ``width`` consecutive words, in order; empty for fewer words."""
    def hashes(words: Column) -> Column:
        last = F.size(words) - width + 1
        return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                            lambda i: F.xxhash64(F.slice(words, i, width)))) \
            .otherwise(F.array().cast("array<bigint>"))

    return bind(words, hashes)
