"""Web archives with a two-level capture index.

``write_archives`` writes one WARC record per page into gzip files, a member per record.
A page whose payload equals a later page's is a revisit record that refers to it.
``CaptureIndex`` finds records again: lines with reversed-host URL keys are sorted over
all tasks and packed into compressed blocks, a shard file per task. Each shard ends with
a sparse directory of its blocks' first keys, and one short list names the shards. A
lookup searches the list, then a directory, then one block by bisection, and only then
reads ranges of the archives.

Archives and shards lie below a folder that all executors share. Files that a lost or
repeated task left are never named in the tables that follow, so they are never read.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import scratch_dir, written

#: An archive file is closed beyond this size.
ARCHIVE_BYTES = 1_000_000_000
LINES_PER_BLOCK = 3000
#: Ranges of one file that lie closer than this are read together, up to the size below.
GAP_BYTES = 64_000
READ_BYTES = 8_000_000
#: Bytes of records that a task reads back at most, about.
TASK_BYTES = 128_000_000
DATE = "1970-01-01T00:00:00Z"  # pages carry no capture time
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def capture_key(url: str | None) -> str:
    """Sortable key of a URL: host parts reversed, then path and query.

    ``http://a.example.com/x?y=1`` becomes ``com,example,a)/x?y=1``. NULL gives an empty
    key, and what cannot be split is kept as quoted text.
    """
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return quote(url)
    return quote(f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe=",:)/?&=%+~")


def record_id(page: int | None) -> str:
    """A record's URN; ``page_of`` reads the page back from it."""
    return f"<urn:uuid:{uuid.UUID(int=0 if page is None else (1 << 64) | (page & (1 << 64) - 1))}>"


def page_of(record: str | None) -> int | None:
    if not record:
        return None
    number = uuid.UUID(record[10:-1]).int
    value = number & ((1 << 64) - 1)
    return None if not number else value - (1 << 64) if value >> 63 else value


def warc_record(page: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool) -> bytes:
    """One WARC record with an HTTP response. A revisit keeps the response's headers, and
    so the payload's length, but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page)}",
        f"WARC-Date: {DATE}", f"WARC-Target-URI: {quote(url or '', safe=';/?:@&=+$,%#~!*()')}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {record_id(original)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(member: bytes) -> dict:
    """Headers and payload facts of one gzip member. The payload of a response is hashed
    again and must match its header."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": page_of(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
        "record_type": kind, "refers_to": page_of(fields.get("WARC-Refers-To")),
        "payload": payload.decode("utf-8", "surrogatepass") if kind == "response" else None,
    }


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    """Rows as a frame whose page ids stay exact next to NULLs."""
    columns = zip(*rows) if rows else ([] for _ in names)
    exact = ("page_id", "refers_to")
    return pd.DataFrame({n: pd.array(list(c), "Int64") if n in exact else list(c) for n, c in zip(names, columns)})


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every page as a record below ``folder`` and return the written captures:
    ``key`` (sortable URL key), ``page_id``, ``file``, ``offset`` and ``length``.

    NULL payloads are empty. Of pages with equal payloads the one with the largest id is
    the response and the others revisit it; rows that repeat that id are responses too.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), body.alias("html"), F.sha1(body.cast("binary")).alias("sha"))
    groups = rows.groupBy("sha").agg(F.max("page").alias("original"), F.count("*").alias("n"))
    shared = written(groups.where("n > 1").select(F.col("sha").alias("_sha"), "original"), "equal-payloads")
    planned = rows.join(shared, F.col("sha") == F.col("_sha"), "left").select("page", "url", "html", "original")

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            done = []
            for page, address, text, original in batch.itertuples(index=False):
                if out is None or at > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                page, original = (None if pd.isna(x) else int(x) for x in (page, original))
                record = warc_record(page, address, text.encode("utf-8", "surrogatepass"), original,
                                     original is not None and page != original)
                member = gzip.compress(record, 2, mtime=0)
                out.write(member)
                done.append((capture_key(address), page, name, at, len(member)))
                at += len(member)
            yield _frame(done, ["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    # Ids go through as text, since pandas would round large ones next to NULLs.
    texts = planned.withColumns({c: F.col(c).cast("string") for c in ("page", "original")})
    return written(texts.mapInPandas(archive, "key string, page_id long, file string, offset long, length long"), "captures")


class CaptureIndex:
    """Sorted, compressed blocks of capture lines with a sparse directory per shard."""

    def __init__(self, folder: str, shards: list[tuple[str, str, str]]):
        self.folder, self.shards = folder, shards  # (first key, last key, file), sorted

    @classmethod
    def build(cls, captures: DataFrame, folder: str) -> CaptureIndex:
        """Sort ``captures`` (from ``write_archives``) into shards below ``folder``. Only the
        list of shards, one short row per task, comes back to the driver."""

        def shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            store, root = _store(folder)
            lines: list[tuple] = []
            directory: list[tuple[str, str, int, int]] = []
            name, at, out = f"index-{uuid.uuid4().hex}.idx", 0, None

            def block(part: list[tuple]) -> None:
                nonlocal at
                packed = zlib.compress("\n".join(json.dumps(x) for x in part).encode(), 3)
                out.write(packed)
                directory.append((part[0][0], part[-1][0], at, len(packed)))
                at += len(packed)

            for batch in batches:
                if out is None and len(batch):
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                lines += batch[["key", "file", "offset", "length"]].itertuples(index=False, name=None)
                while len(lines) >= LINES_PER_BLOCK:
                    block(lines[:LINES_PER_BLOCK])
                    del lines[:LINES_PER_BLOCK]
            if out is None:
                return
            if lines:
                block(lines)
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed + struct.pack("<Q", len(packed)))
            out.close()
            yield pd.DataFrame([(directory[0][0], directory[-1][1], name)], columns=["first", "last", "file"])

        ordered = captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
        shards = written(ordered.mapInPandas(shard, "first string, last string, file string"), "shards")
        return cls(folder, sorted(map(tuple, shards.collect())))

    def _directory(self, store: fs.FileSystem, path: str) -> list[tuple[str, str, int, int]]:
        with store.open_input_file(path) as file:
            end = file.size() - 8
            (size,) = struct.unpack("<Q", file.read_at(8, end))
            return [tuple(x) for x in json.loads(zlib.decompress(file.read_at(size, end - size)))]

    def blocks(self, keys: Iterable[str]) -> Iterator[tuple[str, str, int, int]]:
        """(key, shard file, offset, length) of each block that may hold a key; ``keys``
        should be ascending, so that each directory is read once."""
        store, root = _store(self.folder)
        lasts = [s[1] for s in self.shards]
        loaded: dict[str, tuple[list[str], list[tuple]]] = {}
        for key in keys:
            i = bisect.bisect_left(lasts, key)
            while i < len(self.shards) and self.shards[i][0] <= key:
                file = self.shards[i][2]
                if file not in loaded:
                    if len(loaded) > 8:
                        loaded.clear()
                    found = self._directory(store, f"{root}/{file}")
                    loaded[file] = ([b[1] for b in found], found)
                ends, found = loaded[file]
                j = bisect.bisect_left(ends, key)
                while j < len(found) and found[j][0] <= key:
                    yield key, file, found[j][2], found[j][3]
                    j += 1
                i += 1

    def lookup(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """``file``, ``offset`` and ``length`` of every capture of the distinct ``urls``."""

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                keys = sorted({capture_key(u) for u in batch["url"]})
                yield pd.DataFrame(list(self.blocks(keys)), columns=["key", "shard", "at", "size"])

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            store, root = _store(self.folder)
            for batch in batches:
                for shard, at, size, keys in batch.itertuples(index=False):
                    with store.open_input_file(f"{root}/{shard}") as file:
                        lines = zlib.decompress(file.read_at(size, at)).decode().split("\n")
                    found = [json.loads(x) for x in lines]
                    firsts = [x[0] for x in found]
                    rows = []
                    for key in keys:
                        rows += found[bisect.bisect_left(firsts, key) : bisect.bisect_right(firsts, key)]
                    yield pd.DataFrame([x[1:] for x in rows], columns=["file", "offset", "length"])

        wanted = urls.select(F.col(url).alias("url")).distinct().repartitionByRange("url").sortWithinPartitions("url")
        blocks = wanted.mapInPandas(search, "key string, shard string, at long, size long")
        # A block holds few distinct keys, so the keys wanted from it fit in one row.
        asked = blocks.groupBy("shard", "at", "size").agg(F.collect_set("key").alias("keys"))
        return asked.mapInPandas(read, "file string, offset long, length long")


RECORD = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
)


def read_archives(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records at ``captures`` (``file``, ``offset``, ``length``) below
    ``folder``: one row per record as in ``RECORD``; revisits have no payload."""
    names = [x.split()[0] for x in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        name, file = None, None
        for batch in batches:
            places = list(batch[["file", "offset", "length"]].itertuples(index=False, name=None))
            i = 0
            while i < len(places):
                where, start, length = places[i]
                j, end = i + 1, start + length
                while j < len(places) and places[j][0] == where and places[j][1] - end < GAP_BYTES and end - start < READ_BYTES:
                    end = max(end, places[j][1] + places[j][2])
                    j += 1
                if where != name:
                    name, file = where, store.open_input_file(f"{root}/{where}")
                data = memoryview(file.read_at(end - start, start))
                records = [read_record(data[at - start : at - start + size]) for _, at, size in places[i:j]]
                if not payloads:
                    records = [r | {"payload": None} for r in records]
                yield _frame([tuple(r.values()) for r in records], names)
                i = j

    # The rows are tiny next to the records behind them, so these decide the number of tasks.
    size = captures.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    stretch = F.floor(F.col("offset") / READ_BYTES)  # a file's parts can be read by several tasks
    near = captures.repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset")
    return near.mapInPandas(read, RECORD)


def archive_and_read(pages: DataFrame, folder: str | None = None, payloads: bool = False) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives, index them, look every
    URL up and read the records back: one row per page as in ``RECORD``.

    NULL and empty pages have an empty payload, NULL and odd URLs an index key all the same.
    Pages with equal ids or texts each have their record; other columns are not looked at.
    """
    folder = folder or scratch_dir(pages.sparkSession, "archives")
    captures = write_archives(pages, f"{folder}/warc")
    index = CaptureIndex.build(captures, f"{folder}/index")
    found = written(index.lookup(pages.select("url")), "found-captures")
    return read_archives(found, f"{folder}/warc", payloads)
