"""Toxic spans and document scores.

Labels mark whole documents, so the words to learn from are labelled first: in a toxic
document, those words are toxic that toxic documents hold far more often than clean ones
(a likelihood-ratio test over documents). A conditional random field (``crf``) learns
these word labels from affixes, n-grams, lexicon entries and neighbours. Its marginals
give the offending spans. Their sum over the worst passage of ``PASSAGE_WORDS`` words gives
the document's score through a logistic curve fitted on the documents' labels, so stray
words don't add up over a long text, and a toxic passage counts the same in any surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm import crf
from podium.llm.language import labelled_sample
from podium.llm.text import stretch

#: Words of the passage that a text is judged by.
PASSAGE_WORDS = 192
#: Most labelled texts that a model is fitted on, and how much is read of each: of a longer
#: one, a stretch at a place that depends on its key.
SAMPLE_TEXTS = 5000
SAMPLE_CHARS = 20_000
#: Toxic (and clean) texts that the sample holds at least, where there are so many.
LABEL_TEXTS = 500
#: Evidence (G statistic) from which a word counts as toxic in toxic documents.
MIN_EVIDENCE = 20.0
SPAN_PROBABILITY = 0.5


@dataclass
class ToxicityModel:
    """The word model and the curve from the worst passage's summed word probabilities to a
    score."""

    field: crf.ChainModel
    intercept: float
    slope: float

    def score(self, amount: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * np.minimum(amount, 3.0))))


def toxic_kinds(words: crf.Words, toxic: np.ndarray) -> np.ndarray:
    """For each distinct word, whether toxic texts hold it far more often than clean ones."""
    pairs = np.unique(words.kind.astype(np.int64) * len(toxic) + words.text)
    kind, text = pairs // len(toxic), pairs % len(toxic)
    n = len(words.first)
    bad = np.bincount(kind, toxic[text], n)
    good = np.bincount(kind, ~toxic[text], n)
    share = toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        seen = bad + good
        evidence = 2 * (
            np.nan_to_num(bad * np.log(bad / (seen * share)))
            + np.nan_to_num(good * np.log(good / (seen * (1 - share))))
        )
    return (evidence >= MIN_EVIDENCE) & (bad > seen * (1 + share) / 2)


def _curve(amount: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one never-decreasing input, by Newton's method."""
    x = np.stack([np.ones(len(amount)), np.minimum(amount, 3.0)], 1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta += np.linalg.solve(hessian, x.T @ (weight * (toxic - p)) - 1e-3 * beta)
    return float(beta[0]), max(0.0, float(beta[1]))


def worst_passage(toxic: np.ndarray, words: int = PASSAGE_WORDS) -> float:
    """Largest sum of ``words`` neighbouring values."""
    sums = np.concatenate([[0.0], np.cumsum(toxic)])
    return float((sums[words:] - sums[:-words]).max()) if len(toxic) > words else float(sums[-1])


def _amounts(field: crf.ChainModel, texts: pd.Series, spans: bool) -> tuple[np.ndarray, list[list[dict]]]:
    """Expected number of toxic words in the worst passage of each text, and all offending
    spans."""
    marks: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    shift = np.zeros(len(texts), np.int64)  # characters of a text's earlier pieces
    for numbers, pieces in crf.cut_texts(texts):
        words = crf.split_words(pieces)
        toxic = field.label(words)[:, 1]
        owner = numbers[words.text]
        new = np.flatnonzero(np.diff(words.text, prepend=-1))
        for i, part in zip(owner[new], np.split(toxic, new[1:]) if len(new) else ()):
            marks[i].append(part)
        if spans:
            chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            begin = np.cumsum([0, *(len(p) + 1 for p in pieces)])
            for w in np.flatnonzero(toxic >= SPAN_PROBABILITY):
                base = shift[owner[w]] - chars[begin[words.text[w]]]
                found[owner[w]].append(
                    {"start": int(base + chars[words.starts[w]]), "end": int(base + chars[words.ends[w]])}
                )
            for i, piece in enumerate(numbers):
                shift[piece] += chars[begin[i + 1]] - chars[begin[i]] - 1
    return np.array([worst_passage(np.concatenate(m)) if m else 0.0 for m in marks]), found


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                 toxic: str = "toxic", texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn from ``labels`` (``key``, ``toxic`` 0 or 1) joined to ``docs``.

    At most about ``texts`` labelled rows are used, and ``SAMPLE_CHARS`` characters of each;
    rows with a NULL label or text are left out. A rare class is drawn
    more densely, and weights give the curve the shares of all labels again. Without both
    classes every score is the share of toxic labels (0 without labels).
    """
    known = labels.where(F.col(toxic).isNotNull()).select(F.col(key).alias("_key"), F.col(toxic).alias("_toxic"))
    sample = F.broadcast(labelled_sample(known, F.col("_key"), F.col("_toxic") > 0, texts, LABEL_TEXTS))  # few small rows
    rows = (
        docs.where(F.col(text).isNotNull())
        .join(sample, F.col(key) == F.col("_key"))
        .select(stretch(F.col(text), F.col(key), SAMPLE_CHARS).alias("text"), (F.col("_toxic") > 0).alias("toxic"), "_weight")
        .toPandas()
        .sort_values(["text", "toxic"])
    )
    marked, weight = rows["toxic"].to_numpy(bool), rows["_weight"].to_numpy(float)
    empty = crf.ChainModel(["clean", "toxic"], np.zeros((1 << crf.FEATURE_BITS, 2)), np.zeros((2, 2)))
    if len(set(marked)) < 2:
        return ToxicityModel(empty, 20.0 if marked.any() else -20.0, 0.0)
    raw = [t.encode("utf-8", "surrogatepass") for t in rows["text"]]
    words = crf.split_words(raw)
    word_labels = toxic_kinds(words, marked)[words.kind] & marked[words.text]
    field = crf.fit(raw, word_labels, ["clean", "toxic"], words)
    amount, _ = _amounts(field, rows["text"], spans=False)
    return ToxicityModel(field, *_curve(amount, marked, weight / weight.min()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add struct ``out``: ``score`` (0 to 1) and ``spans``, the character offsets of
    toxic words. NULL and empty texts are scored like any text without toxic words."""

    @F.pandas_udf("score double, spans array<struct<start: long, end: long>>")
    def toxicity_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            amount, spans = _amounts(model.field, texts, spans=True)
            yield pd.DataFrame({"score": model.score(amount), "spans": spans})

    return docs.withColumn(out, toxicity_of(F.col(text)))
