"""Pack documents into training sequences of one length with next to no padding.

Documents are packed where they are read, some thousands at a time, so no row is
shuffled. What a document has beyond whole sequences is a piece of at most one sequence.
Karmarkar-Karp differencing spreads the pieces over as few windows as hold them: partial
partitions are merged two by two, those with the largest imbalance first, the fullest
windows of one with the emptiest of the other. If a window exceeds the capacity, the
number of windows rises and the pieces are spread anew.

The windows come out nearly equal, so their gaps are small. The emptiest windows are taken
apart to fill the gaps of the others; only their documents are cut. What is left when a task
ends goes into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import heapq
import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 4096
#: Token that ends every document.
END_TOKEN = 2
#: Tokens packed together; a task holds about this many ids of four bytes.
TOKENS_AT_ONCE = 512 * SEQUENCE_TOKENS
#: Words whose ids a Python worker remembers.
WORDS_REMEMBERED = 1_000_000
_ID_BYTES = 4


@dataclass
class Piece:
    """A run of a document's token ids (little-endian, four bytes each) from ``start``."""

    document: object
    start: int
    ids: bytes
    document_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // _ID_BYTES

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        at = tokens * _ID_BYTES
        return (
            Piece(self.document, self.start, self.ids[:at], self.document_tokens),
            Piece(self.document, self.start + tokens, self.ids[at:], self.document_tokens),
        )


@lru_cache(maxsize=1)
def token_encoder(definition: str) -> Callable[[str], bytes]:
    """Function from a text to its token ids, for the JSON definition of a tokenizer.

    Strings that look like special tokens are ordinary text. If the tokenizer treats words
    between blanks independently, each distinct word is encoded once and remembered.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(f)}I", *f.ids) for f in found]

    whole, *words = encode(["one two\nthree", "one", "two", "three"])
    if whole != b"".join(words):
        return lambda text: encode([text])[0]
    known: dict[str, bytes] = {}

    def encode_words(text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = list(set(words).difference(known))
        if len(known) + len(new) > WORDS_REMEMBERED:
            known.clear()
            new = list(set(words))
        known.update(zip(new, encode(new)))
        return b"".join(map(known.__getitem__, words))

    return encode_words


def spread(sizes: list[int], windows: int) -> np.ndarray:
    """Window number of each size, such that the windows' sums are nearly equal.

    Multiway Karmarkar-Karp differencing. A partial partition holds its windows' sums in
    falling order and, for each, one member's place; merged windows point to each other.
    """
    joined = np.arange(len(sizes))
    turn = count()
    heap = [(-size, next(turn), np.array([size]), np.array([i])) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        *_, sums, member = heapq.heappop(heap)
        *_, others, other = heapq.heappop(heap)
        shared = max(0, len(sums) + len(others) - windows)
        alone, free = len(sums) - shared, len(others) - shared
        joined[other[free:][::-1]] = member[alone:]
        sums = np.concatenate([sums[:alone], sums[alone:] + others[free:][::-1], others[:free]])
        order = np.argsort(-sums, kind="stable")
        sums, member = sums[order], np.concatenate([member, other[:free]])[order]
        imbalance = sums[0] - (sums[-1] if len(sums) == windows else 0)
        heapq.heappush(heap, (-int(imbalance), next(turn), sums, member))
    while (joined[joined] != joined).any():
        joined = joined[joined]
    return np.unique(joined, return_inverse=True)[1]


def balanced_windows(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """The pieces in nearly equal windows of at most ``capacity`` tokens, fullest first."""
    sizes = [len(p) for p in pieces]
    number = max(1, -(-sum(sizes) // capacity))
    while True:
        window = spread(sizes, number)
        filled = np.bincount(window, sizes).astype(int)
        if filled.max(initial=0) <= capacity:
            break
        number = max(number + 1, int(number * filled.max() / capacity))
    out: list[list[Piece]] = [[] for _ in filled]
    for piece, place in zip(pieces, window):
        out[place].append(piece)
    return [out[i] for i in np.argsort(-filled, kind="stable")]


def _take(spare: list[Piece], tokens: int) -> list[Piece]:
    """Take ``tokens`` tokens off the end of the list, cutting the last piece taken."""
    taken = []
    while tokens:
        piece = spare.pop()
        if len(piece) > tokens:
            piece, rest = piece.cut(tokens)
            spare.append(rest)
        taken.append(piece)
        tokens -= len(piece)
    return taken


def full_sequences(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of the pieces, and the pieces left over (less than a sequence)."""
    full = sum(map(len, pieces)) // capacity
    if not full:
        return [], pieces
    windows = balanced_windows(pieces, capacity)
    spare = [p for window in windows[full:] for p in window]
    return [w + _take(spare, capacity - sum(map(len, w))) for w in windows[:full]], spare


def short_sequences(spare: list[Piece]) -> Iterator[list[Piece]]:
    """Sequences whose lengths are falling powers of two."""
    while left := sum(map(len, spare)):
        yield _take(spare, 1 << (left.bit_length() - 1))


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id",
                   capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                   at_once: int = TOKENS_AT_ONCE) -> DataFrame:
    """Token sequences of at most ``capacity`` tokens, one row per piece of a document.

    ``tokenizer`` is the path of a tokenizer's JSON file, read here and sent to the tasks.
    ``capacity`` must be a power of two. Columns: ``key``, ``start`` (the document's ids
    before the piece), ``length``, ``ids`` (binary, four little-endian bytes an id),
    ``doc_tokens`` (the document's ids with its end token), ``sequence_id`` and ``offset``,
    the piece's place in the sequence. Every id is in exactly one piece.

    NULL and empty texts consist of their end token. Every row is a document of its own,
    whether its key is NULL or repeated; other columns are not looked at. An empty table
    gives no rows. ``sequence_id`` depends on how the input is split into partitions.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    numbers = ("start", "length", "doc_tokens", "sequence_id", "offset")
    schema = StructType([
        StructField("_key", docs.schema[key].dataType),
        *[StructField(n, LongType()) for n in numbers], StructField("ids", BinaryType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(definition)
        end = end_token.to_bytes(_ID_BYTES, "little")
        numbered = count(TaskContext.get().partitionId() << 33)
        keys = None

        def rows(sequences: Iterator[list[Piece]] | list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            documents, values, ids = [], [], []
            for sequence in sequences:
                number, offset = next(numbered), 0
                for piece in sequence:
                    documents.append(piece.document)
                    values.append((piece.start, len(piece), piece.document_tokens, number, offset))
                    ids.append(piece.ids)
                    offset += len(piece)
            if ids:
                columns = [pa.array(c, pa.int64()) for c in zip(*values)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(documents, keys), *columns, pa.array(ids, pa.binary())], ["_key", *numbers, "ids"]
                )

        whole: list[list[Piece]] = []
        held: list[Piece] = []
        size = 0
        for batch in batches:
            keys = batch.column(0).type
            for document, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(body.as_py() or "") + end
                rest = Piece(document, 0, ids, len(ids) // _ID_BYTES)
                size += len(rest)
                while len(rest) >= capacity:
                    part, rest = rest.cut(capacity)
                    whole.append([part])
                if len(rest):
                    held.append(rest)
                if size >= at_once:
                    full, held = full_sequences(held, capacity)
                    yield from rows(whole + full)
                    whole, size = [], sum(map(len, held))
        full, held = full_sequences(held, capacity)
        yield from rows(whole + full)
        yield from rows(short_sequences(held))

    packed = docs.select(key, text).mapInArrow(pack, schema)
    return packed.select(packed["_key"].alias(key), "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
