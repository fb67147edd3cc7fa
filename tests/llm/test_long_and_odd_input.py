"""Other scripts, very long texts, popular phrases, clashing names and repeated rows. All
texts but the manual's are made up for the test."""

import base64
import random
import re
import tracemalloc
from itertools import product
from pydoc_data import topics

import brute_force as brute
import numpy as np
import pandas as pd
import pytest
import zstandard
from pyspark.sql import functions as F

from podium.llm import crf, decontaminate, language, line_dedup, mixing, quality, simhash, toxicity
from podium.llm.html_text import main_text

LETTERS = "abcdefghijklmnopqrstuvwxyz"


@pytest.fixture(scope="module")
def manual():
    """Prose from Python's manual, without rulers."""
    text = "\n\n".join(topics.topics[k] for k in sorted(topics.topics))
    return re.sub(r"[*=~^-]{4,}", "", re.sub(r"[ \t]+", " ", text))


def _in_script(script):
    """A function that writes English text in another script, letter by letter or, for
    Chinese, word by word."""
    if script != "chinese":
        first = {"latin": 97, "cyrillic": 0x430, "greek": 0x3B1, "arabic": 0x621, "devanagari": 0x905}[script]
        letters = {ord(a): first + i for i, a in enumerate(LETTERS)} | {ord(a.upper()): first + i for i, a in enumerate(LETTERS)}
        return lambda text: text.translate(letters)
    rng, known = random.Random(1), {}

    def sign(word):
        size = 1 if len(word[0]) < 5 else 2
        return known.setdefault(word[0].lower(), "".join(chr(0x4E00 + int(3000 * rng.random() ** 2)) for _ in range(size)))

    return lambda text: re.sub("[A-Za-z]+", sign, text)


@pytest.mark.parametrize("script", ["latin", "cyrillic", "greek", "arabic", "devanagari", "chinese"])
def test_prose_of_every_script_is_kept(manual, script):
    write, compressor = _in_script(script), zstandard.ZstdCompressor(level=quality.LEVEL)

    def verdict(text):
        found = dict(zip(quality.MEASURES, quality.measure(text, compressor)))
        return found["base_failed"], found["kept"]

    for size in (1500, 6000, 20_000):
        for start in range(0, len(manual) - size, len(manual) // 12):
            failed, kept = verdict(write(manual[start : start + size]))
            assert kept or failed
        assert verdict(write(" ".join(f"Item {i} of the list has the colour number {i * 7}." for i in range(size // 40))))[1] is False


def test_encoded_text_is_rejected_wherever_it_stands(manual):
    compressor = zstandard.ZstdCompressor(level=quality.LEVEL)
    rng = random.Random(3)
    encoded = base64.encodebytes(rng.randbytes(7000)).decode()
    assert quality.measure(encoded, compressor)[-1] is False
    # One full chunk of prose, then almost a chunk that is in no full one.
    text = manual[: quality.CHUNK_BYTES] + encoded[: quality.CHUNK_BYTES - 1]
    assert quality.measure(text, compressor)[-1] is False


def test_stray_words_do_not_make_a_long_text_toxic(spark):
    rng = random.Random(4)

    def speech(n):
        return " ".join("".join(rng.choices(["la", "le", "lo", "mi"], k=3)) for _ in range(n))

    # "zork" stands for an insult; two in a text make it toxic, one alone seldom does.
    rows = [(i, speech(60) + " zork" * (2 * (i % 4 == 0) + (i % 12 == 1)), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, toxic INT")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))

    def score(*texts):
        return model.score(toxicity._amounts(model.field, pd.Series(texts), spans=False)[0])

    clean = speech(100_000)
    stray = " ".join(speech(2000) + " zork" for _ in range(30))
    passage = speech(50_000) + " zork zork " + speech(50_000)
    short, alone = score("la mi", speech(60) + " zork")
    assert score(clean)[0] < 0.3 and abs(score(clean)[0] - short) < 0.1
    assert score(stray)[0] == pytest.approx(alone, abs=0.1) and score(passage)[0] > 0.5


def test_marginals_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    model = crf.ChainModel(["a", "b", "c"], np.zeros((1, 3)), moves)
    found, expected = model.marginals(scores, crf.Chains.of(np.array([0, 0, 0, 1, 1])))
    want, moved = np.zeros((5, 3)), np.zeros((3, 3))
    for chain in ([0, 1, 2], [3, 4]):
        paths = list(product(range(3), repeat=len(chain)))
        weight = np.exp([sum(scores[w, x] for w, x in zip(chain, p)) + sum(moves[x, y] for x, y in zip(p, p[1:])) for p in paths])
        for path, chance in zip(paths, weight / weight.sum()):
            for word, label in zip(chain, path):
                want[word, label] += chance
            for x, y in zip(path, path[1:]):
                moved[x, y] += chance
    assert np.allclose(found, want) and np.allclose(expected, moved)


def test_fitting_many_languages_takes_bounded_memory():
    rng = random.Random(8)
    labels = [f"l{i:03}" for i in range(150)]
    texts, numbers = [], []
    for i in range(600):
        own = [f"{chr(97 + i % 150 // 26)}{chr(97 + i % 150 % 26)}{chr(97 + rng.randrange(26))}o" for _ in range(300)]
        texts.append(" ".join(own).encode())
        numbers += [i % 150] * 300
    tracemalloc.start()
    model = crf.fit(texts, np.array(numbers), labels, rounds=3)
    shares = language.language_shares(model, pd.Series([t.decode() for t in texts]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6
    assert (shares.argmax(1) == np.arange(600) % 150).mean() > 0.95


def test_languages_found_only_in_long_texts_are_learned(spark):
    rng = random.Random(9)
    speech = lambda syllables, n: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))
    rows = [(i, speech(["ka", "to", "mi"], 40), "short") for i in range(20)]
    rows += [(i, speech(["brez", "ulf", "ond"], 5000), "long") for i in range(20, 24)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING"))
    shares = language.language_shares(model, pd.Series([speech(["brez", "ulf", "ond"], 9), speech(["ka", "to", "mi"], 9)]))
    assert [model.labels[i] for i in shares.argmax(1)] == ["long", "short"]


def test_keys_of_very_many_fingerprints_are_cut_into_blocks(spark, monkeypatch):
    rng = random.Random(10)
    base = [f"w{rng.randrange(300)}" for _ in range(400)]
    texts = {}
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(400)] = f"x{rng.randrange(300)}"
        texts[i] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING")
    want = brute.groups({i: brute.simhash(t) for i, t in texts.items()})
    assert 1 < len(set(want.values())) < 100
    for rows_at_once in (20, simhash.ROWS_AT_ONCE):
        monkeypatch.setattr(simhash, "ROWS_AT_ONCE", rows_at_once)
        assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == want


def test_a_popular_phrase_multiplies_no_rows(spark):
    rng = random.Random(6)
    words = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    stem = words(14)
    bench = spark.createDataFrame([(i, f"{stem} {words(12)}") for i in range(500)], "item_id LONG, text STRING")
    known = decontaminate.passages(bench)
    docs = [(1, f"{words(30)} {stem} {words(30)}"), (2, words(200))]
    table = spark.createDataFrame(docs, "doc LONG, text STRING").select("doc", F.split("text", " ").alias("w"))
    coded = decontaminate.with_window_minima(decontaminate.with_gram_codes(table, "w", "codes"), "codes")
    windows = decontaminate.candidate_windows(coded.select("doc", F.size("w").alias("n"), "codes"), known)
    assert 5 <= windows.where("doc = 1").count() <= 60 and windows.where("doc = 2").count() == 0
    (hit,) = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id LONG, text STRING"), bench).where("n_hit > 0").collect()
    assert (hit.doc_id, hit.n_hit, len(hit["items"])) == (1, 14, 500)


def test_columns_named_like_helpers_stay(spark):
    names = ["dropped", "doc", "version", "copies", "_copies", "_copy", "copy", "_key", "key", "code", "component", "line_dedup", "n"]
    rows = [(i, f"shared\nown line {i} of text {i * i}", "s", *("x" * len(names))) for i in range(12)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id LONG, text STRING, source STRING", *(f"{n} STRING" for n in names)]))
    assert line_dedup.drop_shared_lines(docs, out="lines").select("dropped", "lines.n_dropped").distinct().collect() == [("x", 1)]
    for result in (mixing.mix_sources(docs), simhash.keep_one_of_each(docs)):
        assert result.columns == docs.columns and {r[3:] for r in result.collect()} == {("x",) * len(names)}


def test_one_row_stays_of_equal_rows(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long), (1, long), (1, long), (2, long), (None, long), (1, "another text altogether, under the same id"), (3, None), (3, None), (None, "alone " * 9)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert sorted(kept, key=str) == sorted([rows[0], rows[5], rows[6], rows[8]], key=str)


def test_lists_of_links_end_a_stretch_of_text():
    links = "".join(f"<li><a href='/{i}'>Another story, number {i}</a></li>" for i in range(5))
    page = f"<article><h1><a href='/'>Title</a></h1><p>First.</p><ul>{links}</ul><p>Second.</p><p><a href='/s'>Source</a></p></article>"
    assert main_text(page) == "Title\n\nFirst.\n\nSecond.\n\nSource"


def test_unclosed_tags_cost_no_more_than_closed_ones():
    assert main_text("<article>" + "<b>x " * 50_000) == " ".join("x" * 50_000)
