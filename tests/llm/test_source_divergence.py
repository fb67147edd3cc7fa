"""Source divergence against a plain version that compares every term of every pair."""

import random
import re
from collections import Counter, defaultdict

import pytest

from podium.llm import source_divergence

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, term STRING, n STRING"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows, least, top):
    """{(lang, source, part, item): (value, rank)} for [(text, lang, source)]."""
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in TERM.findall(text)]
        counts[lang, source].update(words)
        holders[lang].update(set(words))
        groups[lang].add(source)
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    out = {}
    for lang, sources in groups.items():
        kept = sorted(t for t, n in holders[lang].items() if n >= least)
        total = sum((counts[lang, s] for s in sources), Counter())

        def shares(own):
            size = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 2) // (size + 2 * len(kept)) for t in kept}

        common = shares(total)
        mine = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum(gap(mine[s][t], mine[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(gap(mine[s][t], common[t]), t) for t in kept if counts[lang, s][t] and mine[s][t] > common[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item): (value, i) for i, (value, item) in enumerate(ranked, 1)}
    return out


def _rows():
    rng = random.Random(8)
    words = ["The", "of", "Éa", "éa", "x", "zebra", "naïve1two", "日本", "rare", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = []
    for i in range(400):
        source = rng.choice(["web", "web", "web", "books", "Forum", "näh", None])
        weights = [1 + (hash_ * 7 + len(source or "")) % 9 for hash_ in range(len(words))]
        rows.append((" ".join(rng.choices(words, weights, k=rng.randrange(0, 30))), rng.choice(["en", "de", None]), source))
    rows += [(None, "en", "silent"), ("", "xx", "only"), ("solo", "yy", "a"), ("other", "yy", "b"), ("the " * 5000, "en", "web")]
    return rows + rows[:20]


@pytest.mark.parametrize("at_once", [source_divergence.TERMS_AT_ONCE, 5])
def test_distances_and_terms_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(source_divergence, "TERMS_AT_ONCE", at_once)
    rows = _rows()
    docs = spark.createDataFrame([(i, *r, "clash", "clash") for i, r in enumerate(rows)], SCHEMA).repartition(3)
    got = source_divergence.audit_divergence(docs, min_docs=10, top=3).collect()
    found = {(r.lang, r.source, r.part, r["item"]): (r.value, r["rank"]) for r in got}
    assert len(found) == len(got) and found == brute_force(rows, 10, 3)
    assert source_divergence.audit_divergence(docs.limit(0)).count() == 0


def test_shared_paths_are_paired_once():
    branch = source_divergence._Branch()
    for path, terms in (([("a", 9, 1), ("b", 5, 1)], 3), ([("a", 9, 1), ("b", 5, 1), ("c", 4, 1)], 2)):
        branch.insert(path, terms)
    branch.close(0)
    assert sorted((node, terms, len(above)) for node, terms, above in branch.closed) == [(1, 5, 1), (2, 2, 2)]
