"""Text expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One word for size counts: a run of anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"

_BREAKS = "".join(
    chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits
)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_words(text: Column) -> Column:
    """Array of lower-cased words: runs of ASCII letters, digits and all non-ASCII
    characters. NULL text has no words."""
    spaced = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + _BREAKS,
        string.ascii_lowercase + " " * len(_BREAKS),
    )
    return F.array_remove(F.split(spaced, " "), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, even where ``use`` refers to it
    inside another array function's lambda, which would compute it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def stretch(text: Column, key: Column, chars: int) -> Column:
    """``chars`` characters of the text in a row, from a place that depends on ``key`` only;
    shorter texts whole."""
    free = F.greatest(F.char_length(text) - chars, F.lit(0)) + 1
    return F.substring(text, (F.pmod(F.xxhash64(F.lit("stretch"), key), free) + 1).cast("int"), F.lit(chars))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def in_slices(sizes: list[int], limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to at most ``limit`` (or hold one item)."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))
