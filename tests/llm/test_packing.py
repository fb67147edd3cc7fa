"""Packing against its tokenizer and its promises, on texts made up for the test."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from podium.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id LONG, text STRING, start STRING, sequence_id STRING"


def _texts():
    rng = random.Random(3)
    words = ["the", "Über", "don't", "x1y2", "<|endoftext|>", "naïve", "a,b.c", "日本語", " ", "ét", "'s"]
    rows = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(150)]
    rows += ["\n".join(rng.choices(words, k=3000)), None, "", " \n\t ", "same text", "same text"]
    return rows


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def _check(pieces, texts, reference, capacity):
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
    assert set(documents) == set(range(len(texts)))
    for doc, parts in documents.items():
        joined = [x for _, ids, _ in sorted(parts) for x in ids]
        assert joined == reference(texts[doc]) and {t for *_, t in parts} == {len(joined)}
        assert [s for s, *_ in sorted(parts)] == np.cumsum([0, *(len(i) for _, i, _ in sorted(parts))])[:-1].tolist()
    short = 0
    for parts in sequences.values():
        parts.sort()
        size = sum(n for _, n in parts)
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        assert size <= capacity and size & (size - 1) == 0  # nothing to pad
        short += size < capacity
    return short


@pytest.mark.parametrize("at_once", [packing.TOKENS_AT_ONCE, 700])
def test_every_token_is_in_one_full_sequence(spark, reference, at_once):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(2)
    pieces = packing.pack_documents(docs, TOKENIZER, capacity=64, at_once=at_once).collect()
    assert _check(pieces, texts, reference, 64) <= 2 * 6  # fewer than 64 tokens are left in each partition


def test_odd_tables(spark):
    rows = [(None, "a b", "", ""), (None, "a b", "", ""), (1, None, "", "")]
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), TOKENIZER).collect()
    assert sum(p.length for p in pieces) == 3 + 3 + 1 and {p.doc_id for p in pieces} == {None, 1}
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0


def test_differencing_balances_windows():
    # The textbook case: 8, 7, 6, 5, 4 leave a difference of 2 between two sets.
    assert sorted(np.bincount(packing.spread([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4])) == [14, 16]
    rng = random.Random(1)
    sizes = [rng.randrange(1, 4096) for _ in range(2000)]
    sums = np.bincount(packing.spread(sizes, 300), sizes)
    assert len(sums) == 300 and sums.sum() == sum(sizes) and sums.max() - sums.min() < 0.05 * sums.mean()


def test_windows_rise_when_capacity_is_exceeded():
    pieces = [packing.Piece(i, 0, bytes(4 * 60), 60) for i in range(10)]  # no two fit in a window
    windows = packing.balanced_windows(pieces, 100)
    assert len(windows) == 10 and all(len(w) == 1 for w in windows)


def test_tokenizers_that_keep_blanks_see_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    text = "Two  words,\n\nand more <|endoftext|>"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    want = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.token_encoder(definition)(text), "<u4").tolist() == want
