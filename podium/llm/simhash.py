"""Near-duplicate documents by SimHash.

A text's 64-bit fingerprint has a bit set where over half of its shingle hashes have it.
Two fingerprints that differ in at most four bits are linked, and linked documents form
groups.

Fingerprints within the bit budget agree on at least one of five blocks of bits (or on
two of six, three of seven, four of eight: more fingerprints get longer keys). Rows are
dealt out by these agreeing blocks, and each task joins the binary trie of its
fingerprints with itself: pairs of nodes are traversed together, differing bits add up,
and a pair ends once it exceeds the budget or once all its members are known to be
connected. Each task returns at most one link per fingerprint and key, never all pairs.
A key that very many fingerprints share is cut into blocks, and every two blocks meet in a
task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.session import written

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints that share a key on average before keys get longer.
ROWS_PER_KEY = 256
#: Rows joined at once, and node pairs traversed at once.
ROWS_AT_ONCE = 500_000
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: A-Z lower-cased, words split at ASCII white space. Texts with
    fewer words than a shingle are one shingle; without words the result is 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else iter([words])
    ones, total = np.zeros(64, np.int64), 0
    while part := [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in islice(runs, 50_000)]:
        hashes = np.array(part, np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def key_masks(rows: int, max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree on one of them.

    Of ``m`` blocks at least ``m - max_bits`` agree; ``m`` grows until keys are long
    enough for ``rows`` fingerprints.
    """
    blocks = max_bits + 1
    while blocks < 2 * max_bits and rows > ROWS_PER_KEY * 2.0 ** (64 * (blocks - max_bits) // blocks):
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - max_bits)]


class _Groups:
    """Sets of connected places, each named by its smallest one."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.refresh()

    def refresh(self) -> None:
        self.changes = np.cumsum(np.diff(self.root, prepend=self.root[:1]) != 0)

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return self.refresh()
            np.minimum.at(self.root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]

    def one(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether all places from ``low`` up to ``high`` are connected."""
        return self.changes[high - 1] == self.changes[low]


def trie_links(codes: np.ndarray, starts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Connect codes within ``max_bits`` of each other inside each group.

    ``codes`` (uint64) are distinct and ascending within groups that begin at ``starts``.
    Returns, for each code, the place of its connected set's first code.
    """
    n = len(codes)
    groups = _Groups(n)
    if n < 2:
        return groups.root
    near = np.bitwise_count(codes[1:] ^ codes[:-1]) <= max_bits
    near[starts[1:] - 1] = False
    groups.connect(np.flatnonzero(near), np.flatnonzero(near) + 1)
    ends = np.append(starts[1:], n)
    # A frontier holds pairs of trie nodes: two ranges of codes and their differing bits.
    stack = [(63, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    while stack:
        bit, al, ah, bl, bh, far = stack.pop()
        joined = groups.one(al, ah) & groups.one(bl, bh) & (groups.root[al] == groups.root[bl])
        single = (ah - al == 1) & (bh - bl == 1)
        leaf = single & ~joined
        close = leaf & (np.bitwise_count(codes[al] ^ codes[bl]) <= max_bits)
        groups.connect(al[close], bl[close])
        al, ah, bl, bh, far = (x[~joined & ~single] for x in (al, ah, bl, bh, far))
        if not len(al) or bit < 0:
            continue
        if len(al) > PAIRS_AT_ONCE:
            half = len(al) // 2
            stack += [(bit, *(x[half:] for x in (al, ah, bl, bh, far))), (bit, *(x[:half] for x in (al, ah, bl, bh, far)))]
            continue
        ones = np.concatenate([[0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        am, bm = ah - (ones[ah] - ones[al]), bh - (ones[bh] - ones[bl])
        same = al == bl
        children = [
            (al, am, bl, bm, far), (am, ah, bm, bh, far), (al, am, bm, bh, far + 1),
            tuple(x[~same] for x in (am, ah, bl, bm, far + 1)),
        ]
        al, ah, bl, bh, far = (np.concatenate(x) for x in zip(*children))
        alive = (ah > al) & (bh > bl) & (far <= max_bits)
        stack.append((bit - 1, *(x[alive] for x in (al, ah, bl, bh, far))))
    return groups.root


def _in_blocks(keyed: DataFrame, rows_at_once: int) -> DataFrame:
    """Add ``blocks``, the number of a pair of blocks of the row's key. Pairs hold about half
    of ``rows_at_once`` rows at most, and any two rows of a key share one; keys without more
    rows than that are a single pair."""
    rows = keyed.groupBy("mask", "key").agg(F.count("*").alias("rows")).where(F.col("rows") > rows_at_once // 2)
    large = written(rows.select("mask", "key", F.ceil(4 * F.col("rows") / rows_at_once).alias("n")), "large-keys")
    slot = F.pmod(F.xxhash64("code"), F.col("n"))
    others = F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("n") - 1), slot)
    pairs = F.transform(others, lambda other: F.least(slot, other) * F.col("n") + F.greatest(slot, other))
    return keyed.join(large, ["mask", "key"], "left").select(
        *keyed.columns, F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))).alias("blocks")
    )


def _key_links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links inside each group of rows sorted by (mask, key, blocks, code); whole groups are
    held together, many at a time."""
    group = ["mask", "key", "blocks"]

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        names = rows[group].to_numpy()
        new = np.append(True, (names[1:] != names[:-1]).any(axis=1))
        codes = rows["code"].to_numpy(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
        root = trie_links(codes, np.flatnonzero(new), max_bits)
        ids = rows["id"].to_numpy()
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS_AT_ONCE:
            rows = pd.concat(held, ignore_index=True)
            names = rows[group].to_numpy()
            last = (names == names[-1]).all(axis=1)
            held = [rows[last]]
            yield links(rows[~last].reset_index(drop=True))
    if held:
        yield links(pd.concat(held, ignore_index=True))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``fingerprint`` (long) and ``component_id``,
    the smallest key that links of at most ``max_bits`` bits reach.

    Texts without words (NULL included) have fingerprint 0 and are linked like others.
    Rows with a NULL key are grouped by their fingerprint but are no group's name, so
    their ``component_id`` is NULL only where no row with a key is linked.
    """
    return _grouped(docs, text, key, shingle, max_bits).select(
        F.col("key").alias(key), F.col("code").alias("fingerprint"), "component_id"
    )


def _grouped(docs: DataFrame, text: str, key: str, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``near_duplicates`` with two more columns: ``version``, a hash of the text, and
    ``component``, which names groups without keys as well."""
    code_of = F.pandas_udf(
        lambda texts: pd.Series(
            np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
        ),
        "long",
    )
    prints = written(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), code_of(F.col(text)).alias("code")), "prints")
    firsts = written(prints.groupBy("code").agg(F.min("key").alias("first")), "distinct-prints")
    codes = firsts.count()
    masks = key_masks(codes, max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = firsts.select(
        F.col("code"), F.col("code").alias("id"),
        F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "key"),
    )
    # Without more fingerprints than that in all, no key can have more.
    keyed = _in_blocks(keyed, ROWS_AT_ONCE) if codes > ROWS_AT_ONCE // 2 else keyed.withColumn("blocks", F.lit(0).cast("long"))
    links = (
        keyed.repartition("mask", "key", "blocks")
        .sortWithinPartitions("mask", "key", "blocks", "code")
        .mapInPandas(lambda rows: _key_links(rows, max_bits), "a long, b long")
    )
    groups = connected_components(links, "a", "b")
    member = firsts.join(groups, firsts["code"] == groups["node"], "left").select(
        "code", "first", F.coalesce("component", "code").alias("component")
    )
    names = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = written(member.join(names, "component").select(F.col("code").alias("_code"), "component", "component_id"), "groups")
    return prints.join(named, F.col("code") == F.col("_code")).drop("_code")


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, all columns kept: the one with
    the smallest key. A NULL key counts as the largest; of different texts under one key only
    those that are duplicates go, and of rows equal in key and text one stays."""
    rows = _grouped(docs, text, key).select("component", F.struct(F.col("key").isNull(), "key", "version").alias("row"))
    rows = written(rows.groupBy("component", "row").agg(F.count("*").alias("n")), "group-rows")
    kept = rows.groupBy("component").agg(F.min_by(F.struct("row", "n"), "row").alias("kept")).select("component", "kept.*")
    gone = rows.join(kept.select("row"), "row", "left_anti")  # by row, so a large group is spread

    def listed(found: DataFrame, purpose: str) -> DataFrame:
        return written(found.select(F.col("row.key").alias("_key"), F.col("row.version").alias("_version")), purpose)

    def same(left: DataFrame, right: DataFrame) -> Column:
        return left[key].eqNullSafe(right["_key"]) & (F.xxhash64(left[text]) == right["_version"])

    gone, repeated = listed(gone, "duplicates"), listed(kept.where("n > 1"), "repeated-rows")
    left = docs.join(gone, same(docs, gone), "left_anti")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, same(left, repeated), "left_semi").dropDuplicates([key, text])
    return left.join(repeated, same(left, repeated), "left_anti").unionByName(once)
