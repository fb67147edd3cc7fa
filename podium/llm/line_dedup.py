"""Drop lines that many documents share.

Lines are known by a 128-bit hash of their trimmed, lower-cased text. ``LineRuns`` keeps
how many documents hold each line in levelled, sorted runs: every batch of documents is
anti-joined with the lines that are already known to be frequent and adds a run of its
own, and two runs of one level are merged into one of the next. Runs are bucketed and
sorted by the hash, one file per bucket, so merge joins read them in their stored order
and neither shuffle nor sort them.

Runs in a folder of the caller's outlast the session: the next delivery of documents is
counted on top of all earlier ones without reading those again.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.text import ascii_lower, bound
from podium.session import scratch_dir, written

MIN_DOCS = 10
MIN_CHARS = 1
BATCHES = 4
RUNS_PER_LEVEL = 2
_BLANKS = " \t\n\x0b\x0c\r"
_KEY = ["high", "low"]
#: Every delivery adds one row: its name and the runs there are since then.
_STATE_DDL = "at LONG, delivery STRING, min_docs INT, buckets INT, levels ARRAY<ARRAY<STRING>>"
_SCAN_ORDER_LOCK = threading.RLock()


def text_lines(text: Column) -> Column:
    """Lines of a text; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What equal lines share: the line without white space at its ends, A-Z lower-cased."""
    return F.btrim(ascii_lower(line), F.lit(_BLANKS))


@contextmanager
def stored_order(spark: SparkSession) -> Iterator[None]:
    """Let the block's jobs rely on the order in which bucketed tables are stored."""
    setting = "spark.sql.legacy.bucketedTableScan.outputOrdering"
    with _SCAN_ORDER_LOCK:
        before = spark.conf.get(setting)
        spark.conf.set(setting, "true")
        try:
            yield
        finally:
            spark.conf.set(setting, before)


class LineRuns:
    """Counts of documents per line, in levelled runs.

    A line is frequent once ``min_docs`` documents hold it; later batches need not count
    it again. Runs lie in ``folder``, where ``save`` keeps them for later sessions, or in a
    new folder below the shared one. One session at a time may write to a folder. The runs'
    table names live in a database of their own until ``close``.
    """

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, runs_per_level: int = RUNS_PER_LEVEL,
                 folder: str | None = None):
        self.spark, self.min_docs, self.runs_per_level = spark, min_docs, runs_per_level
        self.folder = (folder or scratch_dir(spark, "line-runs")).rstrip("/")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.deliveries = 0
        saved = self._states()
        last = saved.orderBy(F.desc("at")).first() if saved is not None else None
        if last:
            if last.min_docs != min_docs:
                raise ValueError(f"{self.folder} counts lines up to {last.min_docs} documents, not {min_docs}")
            self.buckets, self.levels, self.deliveries = last.buckets, [list(level) for level in last.levels], last["at"]
        self.database = f"line_runs_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{scratch_dir(spark, 'line-run-names')}'")
        for run in self._live():
            spark.sql(
                f"CREATE TABLE {self.database}.{run} (high LONG, low LONG, docs LONG) USING parquet "
                f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self.buckets} BUCKETS LOCATION '{self.folder}/{run}'"
            )

    def _states(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_STATE_DDL).parquet(f"{self.folder}/deliveries")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing saved yet

    def _live(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _table(self, run: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{run}")

    def _write(self, counts: DataFrame) -> str:
        run = f"run_{uuid.uuid4().hex}"
        with stored_order(self.spark):
            (
                counts.repartition(self.buckets, *_KEY)
                .write.bucketBy(self.buckets, *_KEY).sortBy(*_KEY)
                .option("path", f"{self.folder}/{run}").saveAsTable(f"{self.database}.{run}")
            )
        return run

    def merged(self, runs: list[str]) -> DataFrame:
        """The runs' lines with their summed counts, by merge joins of two runs at a time."""

        def merge(one: DataFrame, other: DataFrame) -> DataFrame:
            return one.join(other.withColumnRenamed("docs", "more").hint("merge"), _KEY, "full").select(
                *_KEY, (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs")
            )

        return reduce(merge, map(self._table, runs))

    def add(self, batch: DataFrame) -> None:
        """Add a batch's lines: ``high``, ``low`` (the hash) and ``docs``, one row per line."""
        for run in self._live():
            frequent = self._table(run).where(F.col("docs") >= self.min_docs)
            batch = batch.join(frequent.hint("merge"), _KEY, "left_anti")
        self.levels[0].append(self._write(batch))
        self.compact()

    def compact(self) -> None:
        """Merge the runs of each full level into one run of the next."""
        for i, runs in enumerate(self.levels):
            if len(runs) >= self.runs_per_level:
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(self._write(self.merged(runs)))
                self.levels[i] = []

    def frequent(self) -> DataFrame:
        """Hashes of the lines that at least ``min_docs`` documents hold."""
        with stored_order(self.spark):  # small runs come first, so the largest one stays in place
            return written(self.merged(self._live()).where(F.col("docs") >= self.min_docs).select(*_KEY), "frequent-lines")

    def has(self, delivery: str) -> bool:
        """Whether a delivery of that name has been saved."""
        saved = self._states()
        return saved is not None and not saved.where(F.col("delivery") == delivery).isEmpty()

    def save(self, delivery: str) -> None:
        """Keep the present runs for later sessions. Until then those find the runs of the
        last saved delivery, so one that stops half-way can be added again."""
        self.deliveries += 1
        row = [(self.deliveries, delivery, self.min_docs, self.buckets, self.levels)]
        self.spark.createDataFrame(row, _STATE_DDL).coalesce(1).write.mode("append").parquet(f"{self.folder}/deliveries")

    def close(self) -> None:
        """Forget the runs' table names. Their files stay in the folder."""
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")


def drop_shared_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_docs: int = MIN_DOCS,
                      min_chars: int = MIN_CHARS, batches: int = BATCHES, out: str = "line_dedup",
                      folder: str | None = None, delivery: str | None = None) -> DataFrame:
    """Take the lines that at least ``min_docs`` documents hold out of column ``text``.

    Returns ``docs`` with the remaining lines in ``text`` and a struct ``out``:
    ``n_lines`` before and ``n_dropped``. Lines whose key is shorter than ``min_chars``
    stay. A text without such lines stays as it is, NULL included; NULL and empty texts
    count as one empty line. Rows equal in ``key`` and ``text`` are one document.

    With a ``folder``, documents of earlier calls count as well, and these are counted for
    later ones under the name ``delivery``. A delivery repeated under its name is not
    counted again. Documents of different deliveries count as different ones, and
    ``min_docs`` and ``min_chars`` must stay the same.
    """
    if (folder is None) != (delivery is None):
        raise ValueError("a folder of line counts and the delivery's name go together")
    spark = docs.sparkSession
    trimmed = line_key(F.col("line"))
    lines = written(
        docs.select(
            F.col(key).alias("doc"), F.xxhash64(text).alias("version"), F.posexplode(text_lines(F.col(text))).alias("at", "line")
        )
        .select("doc", "version", "at", trimmed.alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select(
            F.pmod(F.xxhash64("doc", "version"), F.lit(batches)).alias("batch"), "doc", "version", "at",
            F.xxhash64("line").alias("high"), F.xxhash64(F.lit("low"), "line").alias("low"),
        ),
        "lines",
    )
    runs = LineRuns(spark, min_docs, folder=folder)
    try:
        if delivery is None or not runs.has(delivery):
            counts = written(
                lines.select("batch", "doc", "version", *_KEY).distinct().groupBy("batch", *_KEY).agg(F.count("*").alias("docs")),
                "line-counts",
            )
            for batch in range(batches):
                runs.add(counts.where(F.col("batch") == batch).drop("batch"))
            if delivery is not None:
                runs.save(delivery)
        frequent = runs.frequent()
    finally:
        runs.close()
    hits = written(
        lines.join(frequent, _KEY).groupBy("doc", "version").agg(F.collect_set("at").alias("dropped")), "dropped-lines"
    )
    same = docs[key].eqNullSafe(hits["doc"]) & (F.xxhash64(docs[text]) == hits["version"])
    every = text_lines(docs[text])
    kept = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), hits["dropped"])
    shorter = bound(every, lambda e: F.array_join(F.transform(kept, lambda i: F.get(e, i)), "\n"))
    return docs.join(hits, same, "left").select(
        *[
            F.when(hits["dropped"].isNull(), docs[c]).otherwise(shorter).alias(c) if c == text else docs[c]
            for c in docs.columns if c != out
        ],
        F.struct(
            F.size(every).cast("long").alias("n_lines"),
            F.coalesce(F.size(hits["dropped"]), F.lit(0)).cast("long").alias("n_dropped"),
        ).alias(out),
    )
