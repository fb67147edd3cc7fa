"""Vector codes against a plain version with exact integers, on made-up vectors."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from podium.llm import vector_codes

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT, vector_code STRING, group_error STRING, _sum INT"


def brute_force(rows, parts, entries, rounds):
    """({id: (code, error)}, codebooks) for [(id, vector)] in order of their ids."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    size = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    books = [[cut(whole[i], p) for i, _ in rows[:entries]] for p in range(parts)]

    def far(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def find(v, p):
        return min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in whole.values():
                members[find(v, p)].append(cut(v, p))
            for e, found in members.items():
                books[p][e] = [sum(c) // len(found) for c in zip(*found)]
    out = {}
    for i, v in whole.items():
        code = [find(v, p) for p in range(parts)]
        out[i] = "".join(f"{c:02x}" for c in code), sum(far(cut(v, p), books[p][c]) for p, c in enumerate(code))
    return out, books


def _vectors():
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(5)]
    rows = [[float(np.float32(x + rng.gauss(0, 0.1))) for x in rng.choice(centres)] for _ in range(300)]
    return rows + [rows[0]] * 40 + [[0.0] * 8, [1000.0] * 8, [-1e-9] * 8]


@pytest.mark.parametrize("rounds", [1, 2, 4])
def test_codes_equal_brute_force(spark, rounds):
    good = list(enumerate(_vectors(), 10))
    odd = [(1, None), (2, [float("nan")] * 8), (3, [0.0] * 7 + [None]), (4, [float("-inf")] + [0.0] * 7), (500, [1.0]), (501, [])]
    rows = [(i, v, None if i % 4 == 0 else i % 3, "x", "x", 0) for i, v in good + odd]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    books = vector_codes.fit_codebooks(table, parts=4, entries=6, rounds=rounds)
    want, entries = brute_force(good, 4, 6, rounds)
    assert books.tolist() == entries
    got = vector_codes.with_group_error(vector_codes.encode_vectors(table, books)).collect()
    assert {r.vec_id: (r.vector_code.code, r.vector_code.error) for r in got} == want
    errors = defaultdict(int)
    for r in got:
        errors[r.label] += r.vector_code.error
    assert all(r.group_error == errors[r.label] for r in got) and None in errors


def test_only_parts_that_change_entry_migrate(spark, monkeypatch):
    judged = []
    migrate = vector_codes._migrated
    monkeypatch.setattr(vector_codes, "_migrated", lambda *a: judged.append(migrate(*a)) or judged[-1])
    vectors = _vectors()
    rows = [(i, v, None, "", "", 0) for i, v in enumerate(vectors)]
    vector_codes.fit_codebooks(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=6, rounds=3)
    for members in judged:
        parts = {True: 0, False: 0}
        for r in members.collect():
            parts[r.moved] += len(r.parts) // (2 * r.width)
        assert sum(parts.values()) == 4 * len(vectors) and 0 < parts[True] < parts[False]


def test_small_and_odd_tables(spark):
    few = spark.createDataFrame([(7, [0.5] * 4, 1, "", "", 0), (7, [0.25] * 4, 1, "", "", 0)], SCHEMA)
    books = vector_codes.fit_codebooks(few, parts=2)
    assert books.tolist() == [[[64, 64], [128, 128]]] * 2
    huge = spark.createDataFrame([(1, [3e38, -3e38, 0.0, 0.0], 1, "", "", 0), (2, [0.0] * 4, 1, "", "", 0)], SCHEMA)
    books = vector_codes.fit_codebooks(huge, parts=2)
    assert [r.vector_code.error for r in vector_codes.encode_vectors(huge, books).collect()] == [0, 0]
    for table in (few.limit(0), few.select("vec_id", "label", few["embedding"].alias("e")).selectExpr("vec_id", "label", "cast(null as array<float>) embedding")):
        books = vector_codes.fit_codebooks(table)
        assert vector_codes.with_group_error(vector_codes.encode_vectors(table, books)).count() == 0
