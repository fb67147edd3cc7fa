"""Quality rules: word counts, repetition, and compression bands.

Text that says the same thing again and again compresses far better than prose, and
random or encoded text hardly compresses at all. Each text is compressed with zstandard
as a whole and in fixed chunks; the ratio of raw to compressed bytes must stay inside a
band that depends on the length, because longer prose compresses better.

UTF-8 spends two or three bytes on a letter of most scripts, which compress away again and
would make any text in them look repetitive. The upper limits are therefore held against a
form of the text with one byte for each frequent character, whatever its script.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
LEVEL = 3
CHUNK_BYTES = 4096
#: Share of a text's chunks that may lie outside the band of their length.
MAX_BAD_CHUNKS = 0.25
#: (texts up to so many bytes, lowest ratio, lowest ratio of ASCII texts, highest ratio).
#: Lower limits lie between encoded text (base64 reaches 1.28 at 1 KB and 1.36 at any
#: length) and the densest prose. From 2 KB on that is prose in any script (Chinese: about
#: 1.5 at 4 KB). Shorter Chinese compresses no better than base64, so only texts in ASCII,
#: as encoded ones are, get the close limit there. Very short texts carry the compressor's
#: fixed overhead and have no lower limit. Upper limits lie above technical manuals, which
#: repeat themselves more than other prose.
BANDS = (
    (256, 0.0, 0.0, 2.5),
    (512, 1.05, 1.15, 2.6),
    (768, 1.05, 1.26, 2.7),
    (1024, 1.05, 1.29, 2.8),
    (2048, 1.15, 1.34, 3.2),
    (4096, 1.36, 1.36, 3.6),
    (16384, 1.42, 1.42, 4.0),
    (float("inf"), 1.42, 1.42, 4.5),
)
#: Bytes a character up to which a text counts as ASCII; French and German stay below it.
ASCII_BYTES = 1.1

MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "ratio": "double",
    "bad_chunks": "double",
    "base_failed": "boolean",
    "kept": "boolean",
}


#: Characters that get a byte of their own when a text has more than 256 different ones.
FREQUENT = 192


def limits(size: int, is_ascii: bool = False) -> tuple[float, float]:
    """Lowest and highest ratio for texts of ``size`` bytes."""
    low, ascii_low, high = next(limits for most, *limits in BANDS if size <= most)
    return (ascii_low if is_ascii else low), high


def narrow_form(text: str) -> bytes:
    """The text with one byte per character, or two for rare ones of a large script."""
    try:
        return text.encode("latin-1")
    except UnicodeEncodeError:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found, place, counts = np.unique(points, return_inverse=True, return_counts=True)
    rank = np.empty(len(found), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(found))
    rank = rank[place]
    if len(found) <= 256:
        return rank.astype(np.uint8).tobytes()
    rare = rank >= FREQUENT
    pairs = np.stack([np.where(rare, FREQUENT + np.minimum((rank - FREQUENT) >> 8, 63), rank), (rank - FREQUENT) & 255], 1)
    return pairs[np.stack([np.ones_like(rare), rare], 1)].astype(np.uint8).tobytes()


def ratios(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, list[float]]:
    """Compression ratio of ``data`` and of its chunks. The last chunk ends with the text;
    there are none if one would hold the whole text."""
    if not data:
        return 0.0, []
    starts = list(range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)) if len(data) > CHUNK_BYTES else []
    if starts and len(data) % CHUNK_BYTES:
        starts.append(len(data) - CHUNK_BYTES)
    chunks = [CHUNK_BYTES / len(compressor.compress(data[i : i + CHUNK_BYTES])) for i in starts]
    return len(data) / len(compressor.compress(data)), chunks


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, covered = 0, 0  # covered: words before this index are already counted
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``MEASURES`` for one text; NULL counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at ASCII white space only
    n = len(words)
    blanks = sum(text.count(c) for c in " \t\n\x0b\x0c\r")
    seen: set[bytes] = set()
    doubles = 0
    for line in raw.split(b"\n"):
        if line.strip():
            doubles += line in seen
            seen.add(line)
    repeats = repeated_words(words)
    base_failed = n < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n
    ratio, chunks = ratios(raw, compressor)
    narrow = raw if len(raw) == len(text) else narrow_form(text)
    narrow_ratio, narrow_chunks = (ratio, chunks) if narrow is raw else ratios(narrow, compressor)
    low, _ = limits(len(raw), len(raw) <= ASCII_BYTES * len(text))
    _, high = limits(len(narrow))
    chunk_low, chunk_high = limits(CHUNK_BYTES)
    dense, repetitive = sum(c < chunk_low for c in chunks), sum(c > chunk_high for c in narrow_chunks)
    bad = dense / max(1, len(chunks)) + repetitive / max(1, len(narrow_chunks))
    kept = not base_failed and ratio >= low and narrow_ratio <= high and bad <= MAX_BAD_CHUNKS
    symbols = sum(text.count(c) for c in SYMBOLS)
    return n, len(text) - blanks, symbols, doubles, repeats, ratio, bad, base_failed, kept


def measures_of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in texts:
        yield pd.DataFrame([measure(t, compressor) for t in batch], columns=list(MEASURES))


def judge_quality(docs: DataFrame, text: str = "text", out: str = "quality_rules") -> DataFrame:
    """Add struct ``out`` with the ``MEASURES`` of column ``text``; no row is dropped.

    ``ratio`` is that of the text's UTF-8 bytes and ``bad_chunks`` the share of chunks outside
    their limits. ``kept`` is false for texts with fewer than ``MIN_WORDS`` words (NULL and empty ones
    included), with more than ``MAX_REPEATED_PERCENT`` percent of words in repeated
    three-word windows, or with compression ratios outside their band. Other columns are
    kept; one named ``out`` is replaced.
    """
    fields = ", ".join(f"{name} {kind}" for name, kind in MEASURES.items())
    return docs.withColumn(out, F.pandas_udf(measures_of, fields)(F.col(text)))
