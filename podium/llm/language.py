"""Language of words and documents, also where a text switches between languages.

A conditional random field (``crf``) labels every word with a language from its affixes,
n-grams and lexicon entry and from the labels of its neighbours. A document's language
is the one with the highest summed probability; its score is the share of that sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm import crf
from podium.llm.text import stretch

#: Most labelled texts that a model is fitted on, and how much is read of each: of a longer
#: one, a stretch at a place that depends on its key.
SAMPLE_TEXTS = 1000
SAMPLE_CHARS = 20_000
#: Texts of each label that a sample holds at least, where there are so many.
LABEL_TEXTS = 50
UNKNOWN = "und"


def labelled_sample(docs: DataFrame, key: Column, label: Column, texts: int = SAMPLE_TEXTS,
                    least: int = LABEL_TEXTS) -> DataFrame:
    """About ``texts`` rows of ``docs``, chosen by a hash of ``key``; all when fewer.

    Rare values of ``label`` are drawn more densely, to about ``least`` rows each (all when
    fewer; with many values an equal part of ``texts``), so that none goes missing. Column
    ``_weight`` holds how many rows of ``docs`` each row stands for.
    """
    part = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(10**12)) / 10**12
    sizes = docs.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("rows"), F.min(part).alias("first")).collect()
    rows = sum(r.rows for r in sizes)
    if rows <= texts:
        return docs.withColumn("_weight", F.lit(1.0))
    least = min(least, texts // len(sizes))
    shares = [(r.label, min(1.0, max(texts / rows, least / r.rows, r.first))) for r in sizes]
    share = F.create_map(*[F.lit(x) for pair in shares for x in pair])[label]
    # Distinct keys give at most about 2 x texts rows; only repeated ones reach the limit.
    return docs.where(part <= share).withColumn("_weight", 1 / share).limit(3 * texts)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  texts: int = SAMPLE_TEXTS) -> crf.ChainModel:
    """Learn from labelled texts: a sample of at most about ``texts`` rows, with rare
    languages drawn more densely, and ``SAMPLE_CHARS`` characters of each. Rows with a NULL
    language or text are not used."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sample = labelled_sample(known.select(key, text, lang), F.col(key), F.col(lang), texts)
    rows = (
        sample.select(stretch(F.col(text), F.col(key), SAMPLE_CHARS).alias("text"), F.col(lang).alias("lang"))
        .toPandas()
        .sort_values(["lang", "text"])
    )
    labels = sorted(set(rows["lang"]))
    if not labels:
        return crf.ChainModel([], np.zeros((1 << crf.FEATURE_BITS, 0)), np.zeros((0, 0)))
    texts_ = [t.encode("utf-8", "surrogatepass") for t in rows["text"]]
    words = crf.split_words(texts_)
    number = rows["lang"].map({x: i for i, x in enumerate(labels)}).to_numpy()
    return crf.fit(texts_, number[words.text], labels, words)


def language_shares(model: crf.ChainModel, texts: pd.Series) -> np.ndarray:
    """Summed label probabilities of the words of each text."""
    sums = np.zeros((len(texts), len(model.labels)))
    for numbers, pieces in crf.cut_texts(texts):
        words = crf.split_words(pieces)
        sums += model.shares(words, numbers[words.text], len(texts))
    return sums


def detect_language(docs: DataFrame, model: crf.ChainModel, text: str = "text", out: str = "language") -> DataFrame:
    """Add struct ``out`` (``lang``, ``score``): the language of the whole text.

    NULL texts and texts without a letter get ``und`` and score 0, as does every text
    when the model knows no language.
    """

    @F.pandas_udf("lang string, score double")
    def languages_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sums = language_shares(model, texts)
            total = sums.sum(1)
            lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], bool) & (total > 0)
            if not model.labels:
                yield pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)})
                continue
            best = np.array(model.labels, object)[sums.argmax(1)]
            share = sums.max(1) / np.where(total > 0, total, 1)
            yield pd.DataFrame({"lang": np.where(lettered, best, UNKNOWN), "score": np.where(lettered, share, 0.0)})

    return docs.withColumn(out, languages_of(F.col(text)))
