"""License notices in texts, exact and with typing errors.

Exact phrases are looked up word by word. Short notices are also found with errors: a
notice that may hold ``e`` edits is cut into ``e + 1`` pieces, at least one of which must
stand unharmed in any match (pigeonhole). All pieces of all notices are searched in one
pass; around each piece found, the regex library's bounded-error matching decides whether
the whole notice is there, with how many edits, and where.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand next to each other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Short notices that are also found with errors, in lower-cased words.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: One edit (a letter added, dropped or changed) is allowed for so many letters.
LETTERS_PER_EDIT = 10
#: Short words that tell one license from another; edits may only lie in the rest of a notice.
EXACT_WORDS = {"mit", "bsd", "2"}

_TO_WORDS = bytes(
    c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def normal_words(text: str | None) -> bytes:
    """Lower-cased words (ASCII letters and digits, and all non-ASCII), one blank between."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return b" ".join(raw.lower().translate(_TO_WORDS).split())


def exact_forms(notice: str) -> list[set[str]]:
    """For each of a notice's ``EXACT_WORDS``, the words that show it unharmed: itself, or
    itself written together with its neighbours."""
    words = ["", *notice.split(), ""]
    return [
        {w, before + w, w + after, before + w + after}
        for before, w, after in zip(words, words[1:], words[2:]) if w in EXACT_WORDS
    ]


def all_matches(pattern: regex.Pattern, text: str, low: int, high: int) -> Iterator[regex.Match]:
    """The best match between two places, then those in front of it and behind it."""
    parts = [(low, high)]
    while parts:
        low, high = parts.pop()
        if hit := pattern.search(text, low, high):
            yield hit
            parts += [(low, hit.start()), (hit.end(), high)]


class NoticeFinder:
    """Finds phrases and notices in texts."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES):
        self.phrases = [(f" {p} ".encode(), label) for p, label in phrases.items()]
        self.patterns = []
        self.forms = []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for number, (notice, label) in enumerate(notices.items()):
            edits = len(notice) // LETTERS_PER_EDIT
            pattern = regex.compile(rf"(?b)(?<=\ )(?:{regex.escape(notice)}){{e<={edits}}}(?=\ )")
            self.patterns.append((notice, label, edits, pattern))
            self.forms.append(exact_forms(notice))
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            for low, high in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[low:high], []).append((number, low))
        self.seeds = ahocorasick.Automaton()
        for piece, places in seeds.items():
            self.seeds.add_word(piece, (len(piece), places))
        if seeds:
            self.seeds.make_automaton()

    def exact(self, words: bytes) -> list[tuple[int, str]]:
        """(word number, label) of each place where a phrase stands."""
        padded, found = b" " + words + b" ", []
        for phrase, label in self.phrases:
            at = padded.find(phrase)
            while at >= 0:
                found.append((padded.count(b" ", 0, at), label))
                at = padded.find(phrase, at + 1)
        return sorted(found)

    def fuzzy(self, words: bytes) -> list[dict]:
        """Notices with at most their number of edits: label, word span and edits."""
        text = f" {words.decode('utf-8', 'replace')} "
        windows: dict[int, list[list[int]]] = {}
        if len(self.seeds):
            for last, (size, places) in self.seeds.iter(text):
                for number, offset in places:
                    notice, _, edits, _ = self.patterns[number]
                    start = last - size + 1 - offset
                    low, high = max(0, start - edits - 1), start + len(notice) + edits + 1
                    known = windows.setdefault(number, [])
                    if known and low <= known[-1][1] and low >= known[-1][0]:
                        known[-1][1] = max(high, known[-1][1])
                    else:
                        known.append([low, high])
        found = []
        for number, spans in windows.items():
            _, label, _, pattern = self.patterns[number]
            for low, high in spans:
                for hit in all_matches(pattern, text, low, min(high + 1, len(text))):
                    if not all(forms & set(hit.group().split()) for forms in self.forms[number]):
                        continue
                    found.append((text.count(" ", 0, hit.start()) - 1, text.count(" ", 0, hit.end()), label, sum(hit.fuzzy_counts)))
        return [dict(zip(("start", "end", "label", "edits"), x)) for x in sorted(set(found))]

    def report(self, text: str | None) -> dict:
        words = normal_words(text)
        exact, fuzzy = self.exact(words), self.fuzzy(words)
        base = {label for _, label in exact}
        longest = {label: max(len(n) for n, x, _, _ in self.patterns if x == label) for label in {h["label"] for h in fuzzy}}
        sure = [1 - h["edits"] / longest[h["label"]] for h in fuzzy]
        return {
            "n_words": words.count(b" ") + 1 if words else 0,
            "n_base": len(exact),
            "first_word": exact[0][0] if exact else None,
            "last_word": exact[-1][0] if exact else None,
            "base_labels": sorted(base),
            "labels": sorted(base | set(longest)),
            "score": 1.0 if exact else max(sure, default=0.0),
            "spans": fuzzy,
        }


REPORT = {
    "n_words": "long",
    "n_base": "long",
    "first_word": "long",
    "last_word": "long",
    "base_labels": "array<string>",
    "labels": "array<string>",
    "score": "double",
    "spans": "array<struct<start: long, end: long, label: string, edits: long>>",
}


def scan_licenses(docs: DataFrame, text: str = "text", out: str = "licenses",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Add struct ``out`` (``REPORT``) for the whole text in column ``text``.

    ``score`` is 1 where a phrase stands, else the share of letters that the best notice
    has right, else 0. NULL and empty texts have no words and no labels.
    """

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in REPORT.items()))
    def notices_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(phrases, notices)
        for texts in batches:
            rows = pd.DataFrame([finder.report(t) for t in texts], columns=list(REPORT))
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(out, notices_of(F.col(text)))
