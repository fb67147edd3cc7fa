"""The corpus pipeline and the digests of the whole-table jobs, on made-up documents."""

import hashlib
import random
import zlib

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from podium.llm import jobs

COLUMNS = "doc_id LONG, text STRING, lang STRING, source STRING, quality_rules STRING, line_dedup STRING"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(2000)]
    texts = {i: "\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(12)) for i in range(60)}
    for i in range(12):
        texts[i] += "\nA line that many documents share"
    texts[20] = texts[21]
    texts |= {70: None, 71: "", 72: "too short", 73: "again and again " * 90}
    passage = " ".join(rng.choices(vocabulary, k=15))
    texts[30] += f"\n{passage}"
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "x", f"s{i % 2}", "own", "own") for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id LONG, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_stages_take_effect_in_order(spark, corpus):
    folder, texts = corpus
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema) == COLUMNS.replace("LONG", "bigint").replace("STRING", "string")
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(texts) - set(left["quality rules"]) == {70, 71, 72, 73}
    assert not any("many documents" in t for t in left["line dedup"].values())
    assert set(left["line dedup"]) - set(left["near dedup"]) == {21}
    assert set(left["near dedup"]) - set(left["benchmark decontamination"]) == {30}
    assert set(left["source mixing"]) <= set(left["benchmark decontamination"])
    assert docs.select("quality_rules", "line_dedup").distinct().collect() == [("own", "own")]


def test_whole_run_and_empty_table(spark, corpus, tmp_path):
    folder, _ = corpus
    assert corpus_pipeline.run(spark, folder).count() > 0
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_jobs_digest_what_operators_return(spark, corpus):
    folder, texts = corpus
    lines = {r.doc_id: r for r in jobs.shared_lines(spark, folder).collect()}
    assert lines[0].n_dropped == 1
    assert lines[0].kept_sha256 == hashlib.sha256("\n".join(texts[0].split("\n")[:-1]).encode()).hexdigest()
    leaks = {r.doc_id: r for r in jobs.benchmark_leaks(spark, folder).collect()}
    assert leaks[30].contaminated and leaks[30].items_sha256 == hashlib.sha256(b"1").hexdigest()
    assert {r.fold for r in spark.range(50).select((jobs._fold("id", 4) == F.crc32(F.col("id").cast("string")) % 4).alias("fold")).collect()} == {True}
    assert spark.range(1).select(jobs._fold("id", 4)).first()[0] == zlib.crc32(b"0") % 4
    groups = {r.doc_id: r for r in jobs.document_groups(spark, folder).collect()}
    assert groups[21].component_id == 20 and len(groups[21].fingerprint) == 16
    packed = jobs.packed_documents(spark, folder)
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert packed.where("doc_id = 70").first().ids_crc32 == zlib.crc32((2).to_bytes(4, "little"))
