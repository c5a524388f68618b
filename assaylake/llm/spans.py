"""Finding and replacing pattern matches inside texts with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str | Column, group: int = 0) -> Column:
    """All matches of a pattern in a text, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def located(text: Column, pattern: str, found: Column, values: Column) -> Column:
    """Place of each match in code points: an array of (start, end, value), end exclusive.

    ``found`` holds the whole matches of the same pattern; ``values`` what to
    keep of each. The lengths of matches and of the text between them add up
    to the places.
    """
    gaps = F.split(text, pattern, -1)
    pieces = F.arrays_zip(gaps.alias("gap"), found.alias("match"), values.alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(state, piece):
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["match"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), piece["value"].alias("value")))).alias("spans"))

    # The piece after the last match has a gap only.
    return F.aggregate(F.slice(pieces, 1, F.size(found)), empty, add, lambda state: state["spans"])


def replaced(text: Column, pattern: str | Column, new: Column) -> Column:
    """The text with its matches replaced by the strings of ``new``, in order."""
    gaps = F.split(text, pattern, -1)
    return F.array_join(F.flatten(F.zip_with(gaps, new, lambda gap, value: F.array(gap, F.coalesce(value, F.lit(""))))), "")
