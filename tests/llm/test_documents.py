"""Document operators against plain single-machine versions, on rows made up for the test."""

import random

import brute_force as brute
import pytest
from pyspark.sql import functions as F

from podium.llm import components, decontaminate, language, licenses, line_dedup, mixing, quality, simhash, toxicity

SCHEMA = "doc_id LONG, text STRING, source STRING, lang STRING, doc STRING, hits STRING"


def _words(rng, n, pool=400):
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = {i: " ".join(_words(rng, rng.randrange(1, 120))) for i in range(60)}
    base = _words(rng, 300)
    for i in range(60, 75):  # near copies of one text
        copy = list(base)
        copy[rng.randrange(300)] = "changed"
        out[i] = " ".join(copy) + "\nShared LINE \n" + ("x " * i)
    out |= {i: "Same text\n shared line\n\nend" for i in range(75, 80)}
    out |= {80: None, 81: "", 82: " \t\n\n ", 83: "Ünïcode ÉCOLE\nÜnïcode ÉCOLE", 84: "a b a b " * 30_000, 85: "one"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_passages_equal_brute_force(spark, docs, texts):
    rng = random.Random(6)
    long = [" ".join(texts[i].upper().split()[:n]) for i, n in ((60, 25), (61, 10), (62, 11))]
    items = [(i, t) for i, t in enumerate([*long, "one", "a b a", None, "", " ".join(_words(rng, 30)), long[0]])] + [(None, long[1])]
    bench = spark.createDataFrame(items, "item_id LONG, text STRING")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_passages(docs, bench).collect()}
    want = brute.passages(texts, items)
    assert got == {d: (n, h, [i for i in found if i != "None"]) for d, (n, h, found) in want.items()}
    kept = decontaminate.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, (_, h, _) in want.items() if not h}
    assert decontaminate.find_passages(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.find_passages(docs.limit(0), bench).count() == 0


def test_fingerprints_and_groups_equal_brute_force(docs, texts):
    codes = {i: brute.simhash(t) for i, t in texts.items()}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    names = brute.groups(codes)
    assert got == {i: (codes[i], names[i]) for i in texts}
    assert {r.doc_id for r in simhash.keep_one_of_each(docs).collect()} == set(names.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_trie_join_equals_all_pairs():
    import numpy as np

    rng = random.Random(1)
    seeds = [rng.getrandbits(64) for _ in range(20)]
    codes = {s ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(6))) for s in seeds for _ in range(30)}
    codes = sorted(c % 2**64 for c in codes)
    root = simhash.trie_links(np.array(codes, np.uint64), np.array([0]))
    want = brute.groups(dict(enumerate(codes)))
    assert root.tolist() == [want[i] for i in range(len(codes))]
    for rows in (1, 10**7, 10**10, 10**13):  # any two codes within four bits share a key
        masks = simhash.key_masks(rows)
        for _ in range(200):
            flipped = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(not flipped & m for m in masks)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 201)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a LONG, b LONG"), "a", "b").collect()))
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


def test_shared_lines_equal_brute_force(docs, texts):
    rows = line_dedup.drop_shared_lines(docs, min_docs=10).collect()
    want = brute.shared_lines(texts)
    assert {r.doc_id: (r.line_dedup.n_lines, r.line_dedup.n_dropped, r.text or "") for r in rows} == want
    assert any(dropped for _, dropped, _ in want.values())
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_runs_count_lines_over_many_batches(spark):
    runs = line_dedup.LineRuns(spark, min_docs=5, runs_per_level=2)
    for _ in range(5):
        runs.add(spark.sql("SELECT * FROM VALUES (1L, 1L, 1L), (2L, 2L, 3L), (3L, 3L, 5L) AS t(high, low, docs)"))
    runs.add(spark.sql("SELECT 4L AS high, 4L AS low, 4L AS docs"))
    assert sorted(r.high for r in runs.frequent().collect()) == [1, 2, 3]
    runs.close()


def test_merging_runs_neither_sorts_nor_shuffles_them(spark):
    runs = line_dedup.LineRuns(spark, min_docs=3, runs_per_level=9)
    for step in (1, 7, 11):
        runs.add(spark.range(0, 10_000, step).selectExpr("xxhash64(id) AS high", "id AS low", "1L AS docs"))
    with line_dedup.stored_order(spark):
        merged = runs.merged(runs.levels[0][:2])
        plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Sort [" not in plan and "Exchange" not in plan
    assert merged.count() == 10_000 and merged.where("docs = 2").count() == 1429
    assert sorted(r.low for r in runs.frequent().collect()) == list(range(0, 10_000, 77))
    runs.close()


def test_later_deliveries_count_on_top_of_stored_runs(spark, docs, scratch):
    def kept(some, **stored):
        rows = line_dedup.drop_shared_lines(some, min_docs=10, **stored).collect()
        return {r.doc_id: (r.line_dedup.n_dropped, r.text) for r in rows}

    first, second = docs.where("doc_id % 3 != 0"), docs.where("doc_id % 3 = 0")
    whole = kept(docs)
    kept(first, folder=scratch, delivery="monday")
    later = kept(second, folder=scratch, delivery="tuesday")
    assert later == {i: whole[i] for i in later} != kept(second)
    assert later == kept(second, folder=scratch, delivery="tuesday")  # a rerun counts nothing twice
    assert kept(first, folder=scratch, delivery="monday") == {i: whole[i] for i in whole if i not in later}
    with pytest.raises(ValueError):
        line_dedup.drop_shared_lines(docs, min_docs=3, folder=scratch, delivery="wednesday")
    assert not [d.name for d in spark.catalog.listDatabases() if d.name.startswith("line_runs_") and spark.catalog.listTables(d.name)]


def test_quality_measures_equal_brute_force(docs, texts):
    rows = quality.judge_quality(docs).select("doc_id", "quality_rules.*").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r[n] for n in names) for r in rows} == {i: brute.quality(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in rows)


def test_compression_bands_reject_repeats_and_noise(spark):
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(900)]
    prose = " ".join(rng.choices(vocabulary, k=900))
    noise = " ".join("".join(rng.choices([chr(c) for c in range(0x100, 0x2000)], k=40)) for _ in range(60))
    listed = " ".join(f"item number {i} of the list" for i in range(900))
    # Lines of random letters as base64 has them, made up for the test.
    encoded = ["\n".join("".join(rng.choices(letters, k=width)) for _ in range(n)) for n, width in ((53, 19), (54, 76), (800, 76))]
    rows = list(enumerate([prose, noise, listed, *encoded], 1))
    got = quality.judge_quality(spark.createDataFrame(rows, "id INT, text STRING"))
    assert len(letters) == 64
    verdicts = {r.id: (r.quality_rules.base_failed, r.quality_rules.kept) for r in got.collect()}
    assert verdicts[1] == (False, True) and verdicts[3][1] is False
    assert all(verdicts[i] == (False, False) for i in (2, 4, 5, 6))


def test_mix_reaches_its_targets(docs, texts):
    plan = mixing.plan_mix(docs).collect()
    sizes = {i: len(brute.SPACED.findall(t or "")) for i, t in texts.items()}
    totals = {}
    for i, n in sizes.items():
        s = None if i % 7 == 0 else f"s{i % 3}"
        totals[s] = totals.get(s, 0) + n
    want = brute.targets(totals)
    assert {r.doc_id: (r.size, r.source_size) for r in plan} == {r.doc_id: (sizes[r.doc_id], totals[r.source]) for r in plan}
    for s, target in want.items():
        own = [r for r in plan if r.source == s]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own) + 1
        assert all(0 <= r.copies <= 3 for r in own)
    assert sorted(plan) == sorted(mixing.plan_mix(docs.repartition(5)).collect())
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in plan)
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_license_phrases_and_misspelt_notices(spark):
    texts = {
        1: "Released UNDER the MIT-license. under the mit license", 2: "licensed under the Apache License, version 2.0",
        3: "under the gnu genral public licence v3", 4: "nothing to see", 5: None, 6: "é CC BY-NC 4.0 " + "word " * 50_000,
    }
    df = spark.createDataFrame(list(texts.items()), "id INT, text STRING")
    rows = {r.id: r.licenses for r in licenses.scan_licenses(df).collect()}
    for i, t in texts.items():
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute.phrases(t, licenses.PHRASES)
    assert "gpl" in rows[3].labels and 0.8 < rows[3].score < 1 and rows[3].spans[0].start == 2
    assert rows[4].labels == [] and rows[4].score == 0


def test_license_names_must_be_exact():
    finder = licenses.NoticeFinder()
    labels = {t: finder.report(t)["labels"] for t in (
        "under the mpl license", "under the isc license", "under the mitre license", "apache license version 1",
        "undr the mit licence", "under thebsd license", "apache licence version 2.0",
    )}
    assert list(labels.values()) == [[], [], [], [], ["mit"], ["bsd"], ["apache-2"]]


def test_misspelt_notice_before_a_correct_one_is_found():
    spans = licenses.NoticeFinder().report("gnu generl public license gnu general public license")["spans"]
    assert [(s["start"], s["end"], s["edits"]) for s in spans if s["label"] == "gpl"] == [(0, 4, 1), (4, 8, 0)]


def _speech(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_are_learned(spark):
    rng = random.Random(3)
    tongues = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "üb", "ter"]}
    rows = [(i, _speech(rng, tongues[x], 40), x) for i in range(60) for x in [("aa", "bb")[i % 2]]]
    model = language.fit_languages(spark.createDataFrame([*rows, (99, "x", None)], "doc_id LONG, text STRING, lang STRING"))
    new = [(i, _speech(rng, tongues[x], 30), x) for i in range(20) for x in [("aa", "bb")[i % 2]]]
    odd = [(50, None, "und"), (51, "123 — !", "und"), (52, _speech(rng, tongues["aa"], 9) + " " + _speech(rng, tongues["bb"], 90), "bb")]
    found = language.detect_language(spark.createDataFrame(new + odd, "doc_id LONG, text STRING, want STRING"), model)
    assert all(r.language.lang == r.want and 0 <= r.language.score <= 1 for r in found.collect())


def test_rare_languages_are_learned_from_a_sample(spark):
    rng = random.Random(7)
    tongues = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "üb", "ter"], "cc": ["qua", "xi", "zy", "vo"]}
    rows = [(i, _speech(rng, tongues[x], 20), x) for i in range(4000) for x in ["cc" if i % 1000 == 7 else ("aa", "bb")[i % 2]]]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING"), texts=100)
    new = spark.createDataFrame([(x, _speech(rng, tongues[x], 30)) for x in tongues for _ in range(5)], "want STRING, text STRING")
    assert all(r.language.lang == r.want for r in language.detect_language(new, model).collect())


def test_rare_toxic_labels_are_learned_from_a_sample(spark):
    rng = random.Random(8)
    # "zork" stands for an insult; it is made up for the test.
    rows = [(i, _speech(rng, ["la", "le", "lo", "mi"], 20) + (" zork" if i % 400 == 7 else ""), int(i % 400 == 7)) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, toxic INT")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), texts=200)
    scores = [(r.toxic, r.toxicity.score) for r in toxicity.score_toxicity(docs, model).collect()]
    assert all((score > 0.5) == bool(toxic) for toxic, score in scores)
    assert sum(score for _, score in scores) == pytest.approx(20, rel=0.3)  # as many as are toxic


def test_toxic_words_are_learned_and_located(spark):
    rng = random.Random(4)
    calm = ["la", "le", "lo", "mi"]
    # "zork" stands for an insult; it is made up for the test.
    rows = [(i, _speech(rng, calm, 30) + (" Zork! " if i % 4 == 0 else " ") + _speech(rng, calm, 9), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, toxic INT")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "élan zork mi"), (2, "la le"), (3, None), (4, "mi " * 700_000 + "é zork")], "id INT, text STRING")
    got = {r.id: r.toxicity for r in toxicity.score_toxicity(new, model).collect()}
    assert got[1].score > 0.5 > 0.3 > got[2].score and got[3].score == pytest.approx(got[2].score, abs=0.05)
    assert [tuple(s) for s in got[1].spans] == [(5, 9)] and tuple(got[4].spans[-1]) == (2_100_002, 2_100_006)
    assert toxicity.fit_toxicity(docs, docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))).score(0.0) < 0.01
