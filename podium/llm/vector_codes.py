"""Compress vectors to short codes with a codebook per part of the vector.

Vectors are scaled to integers and cut into equal parts. For each position of a part,
Lloyd's algorithm fits a codebook; a part's code is the number of its nearest entry.

Fitting keeps members where they are. Parts travel in blocks to the owner of their
(position, entry, salt), and owners sum up their resident members to update the entries.
When the entries have moved, owners judge their members again: those that keep their entry
stay in the files they are in, and only the others go through the next shuffle. All sums
are exact, so the codebooks don't depend on how the rows are split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from podium.session import written


SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Owners that share the members of one entry, so that a popular entry is no bottleneck.
SALTS = 16
#: Bytes of parts that a task gathers before it sends them on.
BLOCK_BYTES = 8_000_000
_BLOCKS = "position long, entry long, salt long, moved boolean, width long, parts binary"
_OWNER = ["position", "entry", "salt"]


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components and nothing else."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == size) & ~broken, F.lit(False))


def scaled(vectors: np.ndarray, parts: int) -> np.ndarray:
    """``floor(SCALE * x)`` of each component, cut into ``[row, part, place]``.

    Components are limited such that a vector's squared error always fits in 64 bits.
    """
    most = float(int((2**62 / max(1, vectors.shape[1])) ** 0.5) // 2)
    whole = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -most, most)
    return whole.astype(np.int64).reshape(len(vectors), parts, -1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Number of the nearest entry for each row of ``parts``; ties go to the lower one."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0), 1)
    # Floats hold these sums exactly, and multiply faster, as long as they stay below 2^53.
    kind = np.float64 if 4 * int(largest) ** 2 * entries.shape[1] < 2**53 else np.int64
    a, b = parts.astype(kind), entries.astype(kind)
    return ((b * b).sum(1) - 2 * (a @ b.T)).argmin(1)


class _Blocks:
    """Gathers parts by position and entry and turns them into few, large rows."""

    def __init__(self, moved: bool):
        self.moved, self.held, self.size, self.salt = moved, {}, 0, TaskContext.get().partitionId()

    def add(self, position: int, entry: np.ndarray, parts: np.ndarray) -> None:
        order = np.argsort(entry, kind="stable")
        found, first = np.unique(entry[order], return_index=True)
        for e, members in zip(found, np.split(parts[order], first[1:])):
            self.held.setdefault((position, int(e)), []).append(members)
        self.size += parts.nbytes

    def rows(self, least: int = 0) -> Iterator[pd.DataFrame]:
        if self.held and self.size >= least:
            self.salt += 1
            out = []
            for (position, entry), members in self.held.items():
                block = np.concatenate(members)
                width = next(w for w in (1, 2, 4, 8) if np.abs(block).max() < 1 << (8 * w - 1))
                out.append((position, entry, self.salt % SALTS, self.moved, width, block.astype(f"<i{width}").tobytes()))
            self.held, self.size = {}, 0
            yield pd.DataFrame(out, columns=["position", "entry", "salt", "moved", "width", "parts"])


def _members(row, length: int) -> np.ndarray:
    return np.frombuffer(row.parts, f"<i{row.width}").reshape(-1, length).astype(np.int64)


def fit_codebooks(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks ``[position, entry, place]`` of the usable ``vectors``, as integers.

    They start as the parts of the ``entries`` vectors with the smallest keys (all vectors
    when fewer; equal keys in order of their vectors, NULL keys last). Each round assigns
    every part to its nearest entry and replaces the entry by the rounded-down mean of its
    parts; an entry without parts stays. Vectors count if they have as many components as
    the one with the smallest key, all of them finite. Without any, the result is empty.
    """
    sized = vectors.select(F.col(key).alias("key"), F.col(vector).alias("v"))
    first = sized.where(usable(F.col("v"), F.size("v")) & (F.size("v") > 0) & (F.size("v") % parts == 0))
    order = [F.col("key").asc_nulls_last(), F.col("v")]
    start = first.orderBy(*order).limit(1).collect()
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    size = len(start[0].v)
    good = sized.where(usable(F.col("v"), size))
    start = np.array([r.v for r in good.orderBy(*order).limit(entries).collect()], np.float64)
    books = np.ascontiguousarray(scaled(start, parts).transpose(1, 0, 2))
    length = size // parts

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _Blocks(moved=True)
        for batch in batches:
            rows = scaled(batch.column(0).flatten().to_numpy().reshape(-1, size), parts)
            for p in range(parts):
                blocks.add(p, nearest(rows[:, p], books[p]), rows[:, p])
            for out in blocks.rows(BLOCK_BYTES):
                yield pa.RecordBatch.from_pandas(out, preserve_index=False)
        for out in blocks.rows():
            yield pa.RecordBatch.from_pandas(out, preserve_index=False)

    members = written(good.select("v").mapInArrow(settle, _BLOCKS).repartition(*_OWNER), "members")
    for turn in range(rounds):
        if turn:
            members = _migrated(members, books, length)
        books = _updated(members, books, length)
    return books


def _updated(members: DataFrame, books: np.ndarray, length: int) -> np.ndarray:
    """Codebooks whose entries are the means of their members. Owners send one sum per
    entry, so what reaches the driver has the size of the codebooks."""
    places = [f"s{i}" for i in range(length)]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = _members(row, length)
                total[row.position, row.entry] = total.get((row.position, row.entry), 0) + np.append(block.sum(0), len(block))
        yield pd.DataFrame([(*k, *v) for k, v in total.items()], columns=["position", "entry", *places, "n"])

    schema = ", ".join(["position long, entry long", *(f"{c} long" for c in places), "n long"])
    exact = [F.sum(F.col(c).cast("decimal(20, 0)")).alias(c) for c in (*places, "n")]
    books = books.copy()
    for position, entry, *values, n in members.mapInPandas(sums, schema).groupBy("position", "entry").agg(*exact).collect():
        books[position, entry] = [int(v) // int(n) for v in values]
    return books


def _migrated(members: DataFrame, books: np.ndarray, length: int) -> DataFrame:
    """The members after a new assignment: only parts that change entry are shuffled."""

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        staying, going = _Blocks(moved=False), _Blocks(moved=True)
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = _members(row, length)
                entry = nearest(block, books[row.position])
                stays = entry == row.entry
                staying.add(row.position, entry[stays], block[stays])
                going.add(row.position, entry[~stays], block[~stays])
            yield from staying.rows(BLOCK_BYTES)
            yield from going.rows(BLOCK_BYTES)
        yield from staying.rows()
        yield from going.rows()

    judged = written(members.mapInPandas(judge, _BLOCKS), "judged-members")
    arrived = written(judged.where("moved").repartition(*_OWNER), "moved-members")
    return judged.where("NOT moved").unionByName(arrived)


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector: str = "embedding", out: str = "vector_code") -> DataFrame:
    """Rows of ``vectors`` that the codebooks can encode, with a struct ``out`` (a column of
    that name is replaced): ``code``, two hex digits for each part's entry, and ``error``,
    the squared distance to the entries in scaled integers. Vectors that are NULL, hold NULL
    or non-finite components or have another length are left out."""
    parts, entries, length = books.shape
    if not entries:
        return vectors.where(F.lit(False)).withColumn(out, F.lit(None).cast("struct<code: string, error: long>"))

    @F.pandas_udf("code string, error long")
    def encoded(values: pd.Series) -> pd.DataFrame:
        if not len(values):
            return pd.DataFrame({"code": [], "error": []})
        rows = scaled(np.stack(values.to_list()), parts)
        code, error = np.empty(rows.shape[:2], np.uint8), np.zeros(len(rows), np.int64)
        for p in range(parts):
            code[:, p] = nearest(rows[:, p], books[p])
            error += ((rows[:, p] - books[p, code[:, p]]) ** 2).sum(1)
        return pd.DataFrame({"code": [c.tobytes().hex() for c in code], "error": error})

    return vectors.where(usable(F.col(vector), parts * length)).withColumn(out, encoded(F.col(vector)))


def with_group_error(encoded: DataFrame, group: str = "label", code: str = "vector_code", out: str = "group_error") -> DataFrame:
    """Add ``out``, the error summed over all rows with the same ``group``; NULLs are one
    group. It shows which kinds of vectors the codebooks serve badly."""
    rows = written(encoded, "encoded-vectors")
    sums = written(rows.groupBy(F.col(group).alias("_group")).agg(F.sum(F.col(code)["error"]).alias("_sum")), "group-errors")
    joined = rows.join(sums, rows[group].eqNullSafe(sums["_group"]))
    return joined.select(*[rows[c] for c in rows.columns if c != out], sums["_sum"].alias(out))
