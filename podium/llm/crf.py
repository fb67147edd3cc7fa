"""A linear-chain conditional random field over the words of texts.

Words are runs of letters. A word's features are its lexicon entry (the whole word), its
affixes and its inner n-grams, all hashed into one weight table; with the learned
transitions between neighbouring words they give, by forward-backward, the probability
of every label for every word. Texts are decoded whole, as chains of at most
``CHAIN_WORDS`` words.

Everything works on the UTF-8 bytes of many texts at once: a batch costs a few array
passes, and features are computed once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from podium.llm.text import in_slices

CHAIN_WORDS = 128
FEATURE_BITS = 17
NGRAMS = (2, 3, 4, 5)
#: Bytes of text handled at once; longer texts are cut between words.
SLICE_BYTES = 2_000_000
#: Distinct words whose features are found at once, and (word, feature) pairs summed at once.
WORDS_AT_ONCE = 100_000
PAIRS_AT_ONCE = 4_000_000
#: Values (steps x chains x labels) that forward-backward holds at once in each array.
CELLS_AT_ONCE = 1_000_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_letters = np.zeros(256, bool)
_letters[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Words:
    """Words of some texts: byte spans in ``data`` (lower-cased, same length as the
    texts), the text each belongs to, and its number among the distinct words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    kind: np.ndarray
    first: np.ndarray  # for each distinct word, one place where it stands


def split_words(texts: Sequence[bytes]) -> Words:
    """Find the words of ``texts`` (UTF-8). ASCII and Latin-1 letters are lower-cased;
    bytes outside ASCII count as letters."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8).copy()
    data[(data >= 65) & (data <= 90)] += 32
    after = np.flatnonzero(data[:-1] == 0xC3) + 1  # the lead byte of Latin-1's letters
    upper = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    data[upper] += 0x20
    inside = np.diff(_letters[data].astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
    bounds = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(bounds, starts, "right")
    # A span's hash is a difference of prefix sums, shifted back to the span's start. It does
    # not depend on where the sums begin, so a stretch of words is hashed at a time.
    codes = np.empty(len(starts), np.uint64)
    for part in in_slices((np.diff(starts, append=len(data))).tolist(), SLICE_BYTES // 4):
        low, high = starts[part.start], ends[part.stop - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, high - low), out=sums[1:])
        begin = starts[part] - low
        codes[part] = (sums[ends[part] - low] - sums[begin]) * _powers(_INVERSE, high - low)[begin]
    kind, distinct = pd.factorize(codes)
    first = np.empty(len(distinct), np.int64)
    first[kind[::-1]] = np.arange(len(kind) - 1, -1, -1)
    return Words(data, starts, ends, text, kind, first)


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(distinct word, feature) pairs, as two arrays."""
    parts = [_features(words, i) for i in range(0, len(words.first), WORDS_AT_ONCE)]
    if not parts:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    return tuple(np.concatenate(x) for x in zip(*parts))


def _features(words: Words, begin: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ``WORDS_AT_ONCE`` distinct words from number ``begin``."""
    first = words.first[begin : begin + WORDS_AT_ONCE]
    starts, ends = words.starts[first], words.ends[first]
    sizes = ends - starts + 2  # one blank on either side marks the affixes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.cumsum(sizes) - sizes
    place = np.arange(len(owner)) - offset[owner] - 1
    blank = (place < 0) | (place == (ends - starts)[owner])
    source = np.minimum(np.maximum(starts[owner] + place, 0), len(words.data) - 1)
    chars = np.where(blank, 32, words.data[source]).astype(np.uint64)
    shift = np.uint64(64 - FEATURE_BITS)
    owners, codes = [], []
    for n in NGRAMS:
        count = max(0, len(chars) - n + 1)
        whole = owner[:count] == owner[n - 1 :][:count]
        code = np.full(count, n, np.uint64)
        for k in range(n):
            code = (code << np.uint64(8)) | chars[k : k + count]
        owners.append(owner[:count][whole])
        codes.append(((code * _PRIME) >> shift)[whole])
    terms = (chars + np.uint64(7)) * _powers(_BASE, int(sizes.max(initial=1)))[place + 1]
    lexicon = np.add.reduceat(terms, offset) if len(sizes) else np.zeros(0, np.uint64)
    owners.append(np.arange(len(sizes)))
    codes.append((lexicon * _PRIME) >> shift)
    return (np.concatenate(owners) + begin).astype(np.int32), np.concatenate(codes).astype(np.int32)


def _sums(groups: np.ndarray, table: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """For each group the sum of ``table[places]``, a stretch of pairs at a time."""
    total = np.zeros(size)
    for i in range(0, len(groups), PAIRS_AT_ONCE):
        part = slice(i, i + PAIRS_AT_ONCE)
        total += np.bincount(groups[part], table[places[part]], size)
    return total


@dataclass
class Chains:
    """Words laid out as rows of at most ``CHAIN_WORDS``; ``at`` is -1 past a row's end."""

    at: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> Chains:
        if not len(text):
            return cls(np.zeros((0, 1), np.int64))
        new = np.flatnonzero(np.diff(text, prepend=-1))
        sizes = np.diff(np.append(new, len(text)))
        place = np.arange(len(text)) - np.repeat(new, sizes)
        row = np.cumsum(place % CHAIN_WORDS == 0) - 1
        at = np.full((row[-1] + 1, min(CHAIN_WORDS, sizes.max())), -1, np.int64)
        at[row, place % CHAIN_WORDS] = np.arange(len(text))
        return cls(at)


class ChainModel:
    """Weights of the field: ``weights[feature, label]`` and ``moves[label, label]``."""

    def __init__(self, labels: Sequence[str], weights: np.ndarray, moves: np.ndarray):
        self.labels, self.weights, self.moves = list(labels), weights, moves

    def scores(self, owner: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
        """Summed feature weights of ``n`` distinct words, one column per label."""
        out = np.empty((n, len(self.labels)), np.float32)
        for j, w in enumerate(self.weights.T):
            out[:, j] = _sums(owner, w, codes, n)
        return out

    def marginals(self, scores: np.ndarray, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over ``scores[word, label]``: the probability of each label
        for each word, and the expected number of moves between labels."""
        k = len(self.labels)
        out, expected = np.empty((len(scores), k)), np.zeros((k, k))
        for at, both, moved in self._slices(scores, np.arange(len(scores)), chains):
            out[at] = both
            expected += moved
        return out, expected

    def summed(self, scores: np.ndarray, kind: np.ndarray, chains: Chains, group: np.ndarray,
               groups: int) -> tuple[np.ndarray, np.ndarray]:
        """Marginals summed over the words of each group, and the expected moves; no array
        holds all words times all labels. ``scores`` has one row for each kind of word."""
        k = len(self.labels)
        out, expected = np.zeros((groups, k), np.float32), np.zeros((k, k))
        for at, both, moved in self._slices(scores, kind, chains):
            present, place = np.unique(group[at], return_inverse=True)
            out[present] += np.stack([np.bincount(place, p, len(present)) for p in both.T], 1)
            expected += moved
        return out, expected

    def _slices(self, scores: np.ndarray, kind: np.ndarray,
                chains: Chains) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Some chains at a time: their words, those words' marginals and the expected moves."""
        rows = max(1, CELLS_AT_ONCE // (chains.at.shape[1] * len(self.labels)))
        for i in range(0, len(chains.at), rows):
            at = chains.at[i : i + rows].T
            given = scores[kind[at]].astype(float)
            both, moved = self._forward_backward(np.exp(given - given.max(2, keepdims=True)), at)
            yield at[at >= 0], both[at >= 0], moved

    def _forward_backward(self, given: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for some chains: ``given[step, chain, label]``, where ``at`` is not -1."""
        steps, rows = at.shape
        k = len(self.labels)
        real = (at >= 0)[:, :, None]
        given = np.where(real, given, 1.0)
        moves = np.exp(self.moves)
        forward, backward = np.empty((steps, rows, k)), np.ones((steps, rows, k))
        state = np.full((rows, k), 1.0 / k)
        for t in range(steps):
            state = (state @ moves if t else state) * given[t]
            state /= state.sum(1, keepdims=True)
            forward[t] = state
        expected = np.zeros((k, k))
        for t in range(steps - 1, 0, -1):
            ahead = given[t] * backward[t]
            joint = ahead @ moves.T
            total = (forward[t - 1] * joint).sum(1, keepdims=True)
            part = np.where(real[t], forward[t - 1] / total, 0.0)
            expected += (part.T @ ahead) * moves
            backward[t - 1] = np.where(real[t], joint / joint.sum(1, keepdims=True), 1.0)
        both = forward * backward
        return both / both.sum(2, keepdims=True), expected

    def label(self, words: Words) -> np.ndarray:
        """Marginal probability of each label for each word."""
        owner, codes = features(words)
        scores = self.scores(owner, codes, len(words.first))
        return self.marginals(scores[words.kind], Chains.of(words.text))[0]

    def shares(self, words: Words, group: np.ndarray, groups: int) -> np.ndarray:
        """Marginal probabilities of each label, summed over the words of each group."""
        owner, codes = features(words)
        scores = self.scores(owner, codes, len(words.first))
        return self.summed(scores, words.kind, Chains.of(words.text), group, groups)[0]


def fit(
    texts: Sequence[bytes],
    word_labels: Sequence[np.ndarray] | np.ndarray,
    labels: Sequence[str],
    words: Words | None = None,
    rounds: int = 25,
    step: float = 0.1,
    penalty: float = 1e-6,
) -> ChainModel:
    """Fit the field by gradient ascent on the likelihood of labelled words.

    ``word_labels`` holds each word's label number in text order. Updates are Adam's;
    the penalty keeps weights of rare features small.
    """
    words = words or split_words(texts)
    target = np.asarray(word_labels, np.int64)
    owner, codes = features(words)
    k, kinds = len(labels), len(words.first)
    model = ChainModel(labels, np.zeros((1 << FEATURE_BITS, k), np.float32), np.zeros((k, k)))
    chains = Chains.of(words.text)
    if not len(target):
        return model
    seen = np.zeros((kinds, k), np.float32)
    for j in range(k):
        seen[:, j] = np.bincount(words.kind[target == j], minlength=kinds)
    pairs = (chains.at[:, :-1] >= 0) & (chains.at[:, 1:] >= 0)
    moved = np.zeros((k, k))
    np.add.at(moved, (target[chains.at[:, :-1][pairs]], target[chains.at[:, 1:][pairs]]), 1)
    memory = [(np.zeros_like(p), np.zeros_like(p)) for p in (model.weights, model.moves)]

    def rise(param: np.ndarray, slope: np.ndarray, mean: np.ndarray, square: np.ndarray, turn: int) -> None:
        gain = slope - penalty * param
        mean += 0.1 * (gain - mean)
        square += 0.01 * (gain**2 - square)
        param += step * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)

    for turn in range(1, rounds + 1):
        scores = model.scores(owner, codes, kinds)
        missing, expected = model.summed(scores, words.kind, chains, words.kind, kinds)
        np.subtract(seen, missing, out=missing)
        rise(model.moves, (moved - expected) / len(target), *memory[1], turn)
        for j in range(k):  # one label's weights at a time
            slope = _sums(codes, missing[:, j], owner, 1 << FEATURE_BITS) / len(target)
            rise(model.weights[:, j], slope, *(m[:, j] for m in memory[0]), turn)
    return model


def cut_texts(texts: Sequence[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Batches of (text numbers, UTF-8 pieces) of at most about ``limit`` bytes. A longer
    text comes in several pieces, cut after a blank where there is one."""
    numbers, pieces = [], []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        while len(raw) > limit:
            cut = max(raw.rfind(b" ", 0, limit), raw.rfind(b"\n", 0, limit)) + 1 or limit
            numbers.append(i)
            pieces.append(raw[:cut])
            raw = raw[cut:]
        numbers.append(i)
        pieces.append(raw)
    for part in in_slices([len(p) for p in pieces], limit):
        yield np.array(numbers[part]), pieces[part]
