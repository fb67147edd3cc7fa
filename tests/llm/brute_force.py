"""Plain single-machine versions of the corpus operators, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def passages(docs, items, window=10):
    """{doc: (n_words, n_hit, sorted items)} for {doc: text} and [(item, text)]."""
    known = defaultdict(set)
    for item, text in items:
        words = WORD.findall(lower(text))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            known[tuple(words[i : i + window])].add(str(item))
    out = {}
    for doc, text in docs.items():
        words = WORD.findall(lower(text))
        hit, found = set(), set()
        for size in {len(k) for k in known}:
            for i in range(len(words) - size + 1):
                if (run := tuple(words[i : i + size])) in known:
                    hit.update(range(i, i + size))
                    found |= known[run]
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def simhash(text, shingle=4):
    words = SPACED.findall(lower(text))
    if not words:
        return 0
    runs = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes, bits=4):
    """{id: smallest id reachable} for {id: code}."""
    names = {i: i for i in codes}

    def root(i):
        while names[i] != i:
            i = names[i]
        return i

    ids = sorted(codes)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if (codes[a] ^ codes[b]).bit_count() <= bits:
                x, y = sorted((root(a), root(b)))
                names[y] = x
    return {i: root(i) for i in ids}


def shared_lines(docs, least=10):
    """{doc: (n_lines, n_dropped, kept text)} for {doc: text}."""
    key = lambda line: lower(line.strip(BLANKS))
    counts = Counter(k for t in docs.values() for k in {key(x) for x in (t or "").split("\n")})
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or counts[key(x)] < least]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def quality(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    words = SPACED.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = text.split("\n")
    doubles = sum(bool(SPACED.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, doubles, len(repeated), failed


def phrases(text, known):
    """(n_words, n places, first, last, labels) of the phrases {phrase: label}."""
    words = WORD.findall(lower(text))
    places = [
        (i, label) for p, label in known.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
    ]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), sorted({x for _, x in places})


def targets(sizes, weights=(5, 2, 1), most=3):
    """{source: target} for {source: size}, sharing the excess until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        out = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in order}
        above = {s for s in order if s not in full and out[s] > most * sizes[s] * (1 + 1e-12)}
        if not above:
            return out
        full |= above


def digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()
