"""From raw documents to a training mix, in five stages.

Quality rules drop bad documents; line dedup takes out lines that many documents share;
of near-duplicates one document stays; documents with benchmark passages go; and the
sources that are left are mixed to their target weights. Each stage takes
``(spark, docs, source_dir)``; its result is written to the shared folder and read again
as the next stage's ``docs``.

Every stage returns the columns it got, whatever their names. NULL and empty texts are too
short for the quality rules, so they go in the first stage; given to a later one, they stay
but for near-duplicates, which they are of each other. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import decontaminate, line_dedup, mixing, quality, simhash
from podium.session import written


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    while name in docs.columns:
        name += "_"
    return name


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    report = _new_name(docs, "quality_rules")
    return quality.judge_quality(docs, out=report).where(F.col(report)["kept"]).drop(report)


def line_deduplication(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    report = _new_name(docs, "line_dedup")
    return line_dedup.drop_shared_lines(docs, out=report).drop(report)


def near_deduplication(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near dedup", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
