"""Compare the word use of sources within each language.

The distance of two sources sums, over all terms of the language, how far their smoothed
term shares lie apart. Most terms occur in few sources, so nearly all summands are the same:
the distance starts from the value for terms that neither source has, and is corrected for
those that one or both have.

Corrections for pairs come from a frequent-pattern tree. A term is a path of (source,
count) nodes in source order, as many times as there are terms with the same counts. Terms
that begin alike share nodes, and each node is paired with each of its ancestors once, with
the number of terms that pass through it. Paths reach the tasks in sorted order, which is
the tree's depth-first order, so a task holds one branch at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from podium.session import written


MIN_DOCS = 10
TOP_TERMS = 10
SHARE_SCALE = 1_000_000_000
#: Distinct terms (and pairs) that a task counts before it hands them on.
TERMS_AT_ONCE = 500_000

_letters = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_TERM_BYTES = bytes(b if b in _letters else 32 for b in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters (lower-cased) and characters outside ASCII, in UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term`` (UTF-8 bytes), ``n`` (occurrences) and ``docs``
    (documents that hold it), counted batch by batch: a term can have several rows. Each
    lang and source also has a row with a NULL term. NULL values count as ''."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        occurrences: dict[tuple[str, str], Counter] = {}
        holders: dict[tuple[str, str], Counter] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for group, counts in occurrences.items():
                held = holders[group]
                yield pd.DataFrame({
                    "lang": group[0], "source": group[1], "term": pd.Series([None, *counts], dtype=object),
                    "n": [0, *counts.values()], "docs": [0, *map(held.__getitem__, counts)],
                })

        for batch in batches:
            for body, *group in batch.itertuples(index=False, name=None):
                found = Counter(terms_of(body))
                occurrences.setdefault(tuple(group), Counter()).update(found)
                holders.setdefault(tuple(group), Counter()).update(found.keys())
            if sum(map(len, occurrences.values())) > TERMS_AT_ONCE:
                yield from rows()
                occurrences.clear()
                holders.clear()
        yield from rows()

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text, lang, source)])
    return texts.mapInPandas(count, "lang string, source string, term binary, n long, docs long")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def smoothed_share(count: Column, total: Column, terms: Column) -> Column:
    """Share of a term in billionths, never zero: ``count`` of ``total`` occurrences in a
    vocabulary of ``terms`` terms."""
    above = (count + 2).cast("decimal(20, 0)") * F.lit(SHARE_SCALE).cast("decimal(10, 0)")
    return _div(above, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20, 0)")) + 1


def gap(p, q):
    """How far two shares lie apart, rounded down; for columns and for arrays."""
    square, both = (p - q) * (p - q), p + q
    return _div(square, both) if isinstance(p, Column) else square // both


class _Branch:
    """The open branch of a pattern tree whose paths arrive in sorted order.

    A node is closed when a path leaves it. Only then is the number of terms below it
    known, and it is paired with each of its ancestors.
    """

    def __init__(self):
        self.path: list[tuple] = []  # (source, share, share without occurrences)
        self.nodes: list[tuple] = []  # the same for every node since the last call of pairs
        self.open: list[int] = []  # numbers of the path's nodes
        self.terms: list[int] = []  # terms that pass through them
        self.closed: list[tuple[int, int, list[int]]] = []
        self.size = 0

    def insert(self, path: list[tuple], terms: int) -> None:
        shared = 0
        while shared < min(len(path), len(self.path)) and path[shared] == self.path[shared]:
            shared += 1
        self.close(shared)
        for node in path[shared:]:
            self.open.append(len(self.nodes))
            self.terms.append(0)
            self.nodes.append(node)
        for depth in range(len(path)):
            self.terms[depth] += terms
        self.path = path

    def close(self, depth: int) -> None:
        while len(self.open) > depth:
            node, terms = self.open.pop(), self.terms.pop()
            if self.open:
                self.closed.append((node, terms, self.open.copy()))
                self.size += len(self.open)

    def pairs(self) -> pd.DataFrame:
        """Corrections of the closed nodes, summed per pair of sources."""
        source = pd.Series([n[0] for n in self.nodes], dtype=object)
        share, none = (np.array([n[i] for n in self.nodes], np.int64) for i in (1, 2))
        depth = [len(above) for *_, above in self.closed]
        b, terms = (np.repeat(np.array([c[i] for c in self.closed], np.int64), depth) for i in (0, 1))
        a = np.array([x for *_, above in self.closed for x in above], np.int64)
        both = gap(share[a], share[b]) - gap(share[a], none[b]) - gap(none[a], share[b]) + gap(none[a], none[b])
        out = pd.DataFrame({"a": source[a].to_numpy(), "b": source[b].to_numpy(), "amount": terms * both})
        self.nodes = [self.nodes[i] for i in self.open]
        self.open = list(range(len(self.open)))
        self.closed, self.size = [], 0
        return out.groupby(["a", "b"], as_index=False).sum()


def shared_term_corrections(terms: DataFrame) -> DataFrame:
    """``lang``, ``a``, ``b`` (sources, ``a`` before ``b``) and ``amount``: what terms that
    both sources hold add to the distance that counts each source's terms alone.

    ``terms`` has a ``lang`` and a ``path`` per term: structs of ``source``, ``share`` and
    ``none`` (the source's share of a term that it lacks), sorted by source.
    """
    paths = written(terms.where(F.size("path") > 1).groupBy("lang", "path").agg(F.count("*").alias("terms")), "term-paths")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch, lang = _Branch(), None

        def out() -> pa.RecordBatch:
            found = branch.pairs()
            found.insert(0, "lang", lang)
            return pa.RecordBatch.from_pandas(found.astype({"lang": object}), preserve_index=False)

        for batch in batches:
            nodes = list(zip(*(c.to_pylist() for c in batch.column(1).flatten().flatten())))
            ends = np.cumsum([0, *batch.column(1).value_lengths().to_pylist()])
            rows = zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), ends, ends[1:])
            for name, part in groupby(rows, key=lambda r: r[0]):
                if name != lang:
                    branch.close(0)
                    if branch.closed:
                        yield out()
                    branch, lang = _Branch(), name
                for _, n, start, end in part:
                    branch.insert(nodes[start:end], n)
                    if branch.size > TERMS_AT_ONCE:
                        yield out()
        branch.close(0)
        if branch.closed:
            yield out()

    ordered = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    return ordered.mapInArrow(walk, "lang string, a string, b string, amount long")


def audit_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                     min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How the sources of each language differ in their use of words.

    A language's terms are those that at least ``min_docs`` of its documents hold. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by falling value, then
    item). Part ``pair`` has a row for every other source of the language with the distance
    to it, part ``term`` the ``top`` terms by which the source stands out: those it uses more
    than the language as a whole.

    NULL text, lang and source count as ''. Sources without such terms take part in the
    distances; a language without any has distance 0 throughout. Repeated rows count as
    often as they occur, other columns are not looked at, and an empty table gives no rows.
    """
    # Counts arrive summed up by task, so even the commonest term has few rows. Both
    # aggregations use the one shuffle by term.
    counts = count_terms(docs, text, lang, source).repartition("lang", "term")
    summed = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = written(
        summed.groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where((F.col("docs") >= min_docs) | F.col("term").isNull()).drop("docs"),
        "kept-terms",
    )
    langs = kept.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("lang_n").alias("lang_total"))
    used = kept.select("lang", F.col("term").cast("string").alias("term"), "lang_n", F.inline("sources"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
    none = smoothed_share(F.lit(0), F.col("total"), F.col("terms"))
    groups = written(totals.withColumn("none", none), "source-totals")
    shares = written(
        used.where("n > 0").join(groups, ["lang", "source"]).select(
            "lang", "source", "term", smoothed_share(F.col("n"), F.col("total"), F.col("terms")).alias("share"), "none",
            smoothed_share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
        ),
        "term-shares",
    )
    own = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        gap(F.col("share"), F.col("lang_share")).alias("value"),
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    outstanding = own.withColumn("rank", rank).where(F.col("rank") <= top)

    other = groups.select("lang", F.col("source").alias("b"), F.col("none").alias("b_none"))
    # Sources use few different counts, so their terms are compared with others by share.
    alone = shares.groupBy("lang", "source", "share", "none").agg(F.count("*").alias("n")).join(other, "lang").select(
        "lang", F.col("source").alias("a"), "b",
        (F.col("n") * (gap(F.col("share"), F.col("b_none")) - gap(F.col("none"), F.col("b_none")))).alias("amount"),
    )
    absent = groups.join(other, "lang").select(
        "lang", F.col("source").alias("a"), "b", (F.col("terms") * gap(F.col("none"), F.col("b_none"))).alias("amount"),
    )
    paths = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "share", "none"))).alias("path"))
    parts = alone.unionByName(shared_term_corrections(paths))
    both = written(parts.groupBy("lang", "a", "b").agg(F.sum("amount").alias("amount")), "distance-parts")
    turned = both.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "amount")
    distances = absent.unionByName(both).unionByName(turned).where("a != b").groupBy("lang", "a", "b").agg(F.sum("amount").alias("value"))
    pairs = distances.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value")
    return pairs.withColumn("rank", rank).unionByName(outstanding)
