"""Column expressions and small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: One word, as a Java or Python pattern.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str) -> Column:
    """Words in the text, as ``bigint``; a null text has none."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("bigint")


def carried(docs: DataFrame, added: Iterable[str]) -> list[str]:
    """The input columns an operator hands on: all but those that share a name with a column it adds."""
    names = {c.lower() for c in added}
    return [c for c in docs.columns if c.lower() not in names]


def packed(docs: DataFrame, added: Iterable[str]) -> Column:
    """One struct column ``row`` with everything that is handed on.

    Inside the struct, input columns cannot clash with an operator's own names.
    """
    keep = carried(docs, added)
    return (F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.struct(F.lit(None).alias("none"))).alias("row")
