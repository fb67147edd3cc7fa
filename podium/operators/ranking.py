"""Strengths behind finishing orders (Plackett-Luce model).

Whoever finishes is chosen from those who had not finished before, with a chance in
proportion to strength. The logarithms of the strengths have a standard normal prior, so
strengths are unique even for those who always win or never meet anyone.

Neither entries nor strengths pass through the driver. Entries are laid out once, in blocks
of whole events, and competitors in parts. In each step of the optimiser (L-BFGS) a part
sends every block the strengths of those who compete there, and gets back what the gradient
needs. The step itself is a weighted sum of vectors that the parts keep, and the weights
follow from the scalar products of these vectors alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.operators.totals import vector_total
from podium.session import written

#: Earlier steps that the optimiser remembers.
MEMORY = 8
MAX_STEPS = 300
#: Length of the scaled gradient at which strengths count as found.
TOLERANCE = 1e-8
#: Entries in a block, about. There are as many parts as blocks.
BLOCK_ENTRIES = 500_000

# Blocks and parts exchange messages with a number for each competitor they share. A row
# with source -1 is what the receiver keeps itself. Arrays travel as bytes.
MESSAGE_DDL = "to int, source int, data binary"
BLOCK = ("others", "shares", "seats", "sizes", "events", "tied", "firsts", "lasts")
PART = ("others", "shares", "places", "n", "log_strength", "slope", "past", "products")


def _schema(arrays: Sequence[str], *more: T.StructField) -> T.StructType:
    keys = [T.StructField(name, T.IntegerType()) for name in ("to", "source")]
    return T.StructType([*keys, *(T.StructField(name, T.BinaryType()) for name in arrays), *more])


def _ints(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int32)


def _own_row(names: Sequence[str], to: int, **arrays: np.ndarray) -> pa.Table:
    keys = [pa.array([to], pa.int32()), pa.array([-1], pa.int32())]
    return pa.table([*keys, *(pa.array([arrays[name].tobytes()], pa.binary()) for name in names)], ["to", "source", *names])


def _messages(source: int, to: np.ndarray, shares: np.ndarray, values: np.ndarray) -> pa.Table:
    """A message for each of ``to``, which get their shares of the values in turn."""
    ends = np.append(0, np.cumsum(shares) * values.itemsize).astype(np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(to), [None, pa.py_buffer(ends), pa.py_buffer(values)])
    return pa.table([pa.array(to), pa.array(np.full(len(to), source, np.int32)), data], ["to", "source", "data"])


def _received(table: pa.Table) -> tuple[dict, np.ndarray]:
    """The receiver's own row, and the values of all messages in the order of their sources."""
    table = table.sort_by("source")
    return table.slice(0, 1).to_pylist()[0], np.frombuffer(b"".join(table.column("data").slice(1).to_pylist()))


def _lay_out(entries: pa.Table, block: int) -> tuple[pa.Table, pa.Table]:
    """A block's own row and, for each part, who of it competes in the block and how often.

    Entries come ordered by event and place. Events of equal size are put side by side: sums
    within events are then sums along the rows of a matrix."""
    event, place, who = (entries.column(c).combine_chunks().dictionary_encode("encode") for c in ("event", "place", "who"))
    members, event, place, seat = who.dictionary, *(c.indices.to_numpy() for c in (event, place, who))
    home = np.empty(len(members), np.int32)
    home[seat] = entries.column("part").to_numpy()
    by_part = np.argsort(home, kind="stable")
    parts, shares = np.unique(home, return_counts=True)

    lengths = np.diff(np.flatnonzero(np.diff(event, append=-1)), prepend=-1)
    order = np.argsort(np.repeat(lengths, lengths), kind="stable")
    event, place, seat = event[order], place[order], np.argsort(by_part)[seat[order]]
    sizes, events = np.unique(lengths, return_counts=True)
    first = np.flatnonzero((np.diff(event, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
    equal = np.diff(first, append=len(event))  # entries that share a place
    first, equal = np.repeat(first, equal), np.repeat(equal, equal)
    tied = np.flatnonzero(equal > 1)

    own = _own_row(
        BLOCK, block, others=parts, shares=shares.astype(np.int32),
        seats=seat.astype(np.uint16 if len(members) <= 1 << 16 else np.uint32),
        sizes=sizes.astype(np.int32), events=events.astype(np.int32), tied=tied.astype(np.int32),
        firsts=first[tied].astype(np.int32), lasts=(first + equal - 1)[tied].astype(np.int32),
    )
    ends = pa.array(np.append(0, np.cumsum(shares)).astype(np.int32))
    lists = pa.ListArray.from_arrays(ends, members.take(pa.array(by_part)))
    return own, _messages(block, parts, shares, np.bincount(seat).astype(float)).append_column("who", lists)


def _pulls(key: tuple, table: pa.Table) -> pa.Table:
    """For each competitor of a block the summed chances, over all places given away while
    they were in the field, per unit of strength."""
    block, strength = _received(table)
    sizes, events, tied = (_ints(block[c]) for c in ("sizes", "events", "tied"))
    ends = np.cumsum(sizes.astype(np.int64) * events)
    seats = np.frombuffer(block["seats"], f"u{len(block['seats']) // ends[-1]}")
    values = strength[seats]
    equal_sizes = [part.reshape(-1, size) for part, size in zip(np.split(values, ends[:-1]), sizes)]
    for rows in equal_sizes:
        rows[:] = rows[:, ::-1].cumsum(axis=1)[:, ::-1]
    values[tied] = values[_ints(block["firsts"])]  # equal places are in each other's field
    np.divide(1, values, out=values)
    for rows in equal_sizes:
        rows[:] = rows.cumsum(axis=1)
    values[tied] = values[_ints(block["lasts"])]
    return _messages(block["to"], _ints(block["others"]), _ints(block["shares"]), np.bincount(seats, values, len(strength)))


def _start(key: tuple, table: pa.Table) -> pa.Table:
    """A part before the first step, and who is in it."""
    table = table.sort_by("source")
    lists = table.column("who").combine_chunks()
    who = lists.flatten().dictionary_encode()
    places, size = who.indices.to_numpy(), len(who.dictionary)
    n = np.bincount(places, np.frombuffer(b"".join(table.column("data").to_pylist())))
    own = _own_row(
        PART, key[0].as_py(), others=table.column("source").to_numpy(), shares=lists.value_lengths().to_numpy(),
        places=places, n=n, log_strength=np.zeros(size), slope=np.zeros(size),
        past=np.zeros((2 * MEMORY, size), np.float32), products=np.zeros(0),
    )
    return own.append_column("who", pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), who.dictionary))


def _moved(part: dict, weights: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """The logarithms of a part's strengths after a step, and the step. Vectors are scaled by
    the root of each competitor's entries, which evens out the curvature."""
    n, log_strength, slope = (np.frombuffer(part[c]) for c in ("n", "log_strength", "slope"))
    past = np.frombuffer(part["past"], np.float32).reshape(2 * MEMORY, -1)
    step = rate * (weights[:-1] @ past + weights[-1] * slope)
    return log_strength + step / np.sqrt(n + 1), step


def _after_step(blocks: DataFrame, parts: DataFrame, weights: np.ndarray, rate: float) -> DataFrame:
    """All parts after a step, with the new gradient: the newest step and change of gradient
    replace the oldest."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                strength = np.exp(_moved(part, weights, rate)[0])[_ints(part["places"])]
                yield from _messages(part["to"], _ints(part["others"]), _ints(part["shares"]), strength).to_batches()

    def move(key: tuple, table: pa.Table) -> pa.Table:
        part, pulls = _received(table)
        n, slope = np.frombuffer(part["n"]), np.frombuffer(part["slope"])
        past = np.frombuffer(part["past"], np.float32).reshape(2 * MEMORY, -1)
        log_strength, step = _moved(part, weights, rate)
        pull = np.bincount(_ints(part["places"]), pulls, len(n))
        new_slope = (log_strength + np.exp(log_strength) * pull - n) / np.sqrt(n + 1)
        past = np.vstack([past[1:MEMORY], step, past[MEMORY + 1 :], new_slope - slope]).astype(np.float32)
        vectors = np.vstack([past, new_slope])
        kept = {c: np.frombuffer(part[c], np.uint8) for c in ("others", "shares", "places", "n")}
        return _own_row(
            PART, part["to"], **kept, log_strength=log_strength, slope=new_slope, past=past, products=vectors @ vectors.T
        )

    sent = parts.drop("products").mapInArrow(send, MESSAGE_DDL)
    pulls = blocks.unionByName(sent, allowMissingColumns=True).groupBy("to").applyInArrow(_pulls, MESSAGE_DDL)
    both = parts.drop("products").unionByName(pulls, allowMissingColumns=True)
    return written(both.groupBy("to").applyInArrow(move, _schema(PART)), "strengths")


def _products(parts: DataFrame) -> np.ndarray:
    """Scalar products of the vectors that the parts keep: steps, changes of gradient, gradient."""
    size = 2 * MEMORY + 1

    def of_batch(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(-1, size * size).sum(axis=0)

    return vector_total(parts.select("products"), of_batch, size * size).reshape(size, size)


def _direction(products: np.ndarray) -> np.ndarray:
    """Weights of the stored vectors (steps, changes of gradient, gradient) in the next
    step: the two loops of L-BFGS, written in terms of scalar products."""
    m = len(products) // 2
    weights = np.zeros(2 * m + 1)
    weights[-1] = -1.0
    shares = np.zeros(m)
    used = [i for i in range(m) if products[i, m + i] > 0]
    for i in reversed(used):
        shares[i] = weights @ products[:, i] / products[i, m + i]
        weights[m + i] -= shares[i]
    if used:
        last = used[-1]
        weights *= products[last, m + last] / products[m + last, m + last]
    for i in used:
        weights[i] += shares[i] - weights @ products[:, m + i] / products[i, m + i]
    return weights


def fit_strengths(entries: DataFrame, event: str, who: str, place: str, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """``who``, ``entries`` (how many) and ``strength`` for all who took part.

    ``entries`` has a row for each participant of an event; lower ``place`` values are
    better, and only their order counts. An event's participants are ordered in one task.
    Blocks of about ``block_entries`` entries are handled at once; fewer messages are needed
    where events next to each other have participants in common.
    """
    kind = entries.schema[who].dataType
    columns = [F.col(event).alias("event"), F.col(who).alias("who"), F.col(place).alias("place")]
    rows = written(entries.select(*columns).where(F.col("who").isNotNull()), "entries")
    count = max(1, math.ceil(rows.count() / block_entries))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            laid = pa.concat_tables(_lay_out(pa.Table.from_batches(held), TaskContext.get().partitionId()), promote_options="default")
            yield from laid.select(layout.names).combine_chunks().to_batches()

    lists = T.StructField("who", T.ArrayType(kind))
    layout = _schema([*BLOCK, "data"], lists)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("who"), F.lit(count)).cast("int")).repartitionByRange(count, "event")
    laid = written(dealt.sortWithinPartitions("event", "place").mapInArrow(lay_out, layout), "events")
    blocks = laid.where("source = -1").drop("data", "who")
    asked = laid.where("source >= 0").select("to", "source", "data", "who")
    members = written(asked.groupBy("to").applyInArrow(_start, _schema(PART, lists)), "competitors")

    parts = _after_step(blocks, members.drop("who"), np.zeros(2 * MEMORY + 1), 1.0)
    products = _products(parts)
    for _ in range(MAX_STEPS):
        if products[-1, -1] <= TOLERANCE**2:
            break
        weights = _direction(products)
        slope = weights @ products[:, -1]
        rate = 1.0
        while True:
            moved = _after_step(blocks, parts, weights, rate)
            found = _products(moved)
            after = found[MEMORY - 1, -1] / rate  # slope along the step at its end
            if after <= 0.9 * abs(slope) or rate < 1e-6:
                break
            rate *= slope / (slope - after)  # it went too far: aim at where the slope is zero
        parts, products = moved, found

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, n, log_strength = batch.columns
            for i in range(batch.num_rows):
                values = [np.frombuffer(c[i].as_buffer()) for c in (n, log_strength)]
                yield pa.RecordBatch.from_arrays(
                    [names[i].values, pa.array(values[0].astype(np.int64)), pa.array(np.exp(values[1]))], [who, "entries", "strength"]
                )

    out = T.StructType([T.StructField(who, kind), T.StructField("entries", T.LongType()), T.StructField("strength", T.DoubleType())])
    return members.select("to", "who").join(parts, "to").select("who", "n", "log_strength").mapInArrow(listed, out)
