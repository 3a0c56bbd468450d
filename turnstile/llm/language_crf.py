"""Language of each word in code-switched text by a linear-chain random field.

A word speaks for a language through its beginning, its end, the letter
triples in it and whether it is among the language's frequent words; learned
transitions say how readily one language follows another. Forward-backward
gives each word's probabilities over chains of up to 64 words of one text, and
their sum gives the text's language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.samples import sample, words

BUCKETS = 1 << 16
CHAIN = 64
UNDETERMINED = "und"


def _features(word: bytes, lexicon: dict[bytes, int]) -> list[int]:
    """Buckets of a word's affixes, letter triples and lexicon entry."""
    keys = [b"<" + word[:1], b"<" + word[:2], b"<" + word[:4], word[-1:] + b">", word[-2:] + b">", word[-4:] + b">"]
    keys += [word[k:k + 3] for k in range(len(word) - 2)]
    found = [crc32(key) % BUCKETS for key in keys]
    if word in lexicon:
        found.append(BUCKETS + lexicon[word])
    return found


@dataclass
class ChainModel:
    """Languages, lexicon, weights per feature and language, and transition weights."""

    languages: list[str]
    lexicon: dict[bytes, int]
    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, found: list[bytes]) -> np.ndarray:
        """Score of each language for each of some words."""
        features = [_features(w, self.lexicon) for w in found]
        starts = np.cumsum([0, *map(len, features)])[:-1]
        flat = np.fromiter(chain.from_iterable(features), np.int64)
        return np.add.reduceat(self.weights[flat], starts) if len(flat) else np.zeros((0, len(self.languages)))


def posteriors(scores: np.ndarray, present: np.ndarray, moves: np.ndarray, count: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains side by side.

    ``scores`` is (chain, place, language) and ``present`` tells the places that
    hold a word; they come first in a chain. Returns each place's probabilities
    and, if they are to be counted, the expected number of each transition.
    """
    n, length, k = scores.shape
    local = np.exp(scores - scores.max(2, keepdims=True))
    local[~present] = 1
    step = np.exp(moves - moves.max())
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        ahead[:, t] = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
    expected = np.zeros((k, k))
    for t in range(length - 2, -1, -1):
        coming = local[:, t + 1] * back[:, t + 1]
        both = present[:, t + 1]
        if count:
            joint = ahead[both, t, :, None] * step * coming[both, None, :]
            expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        back[:, t] = np.where(both[:, None], coming @ step.T, 1)
        back[:, t] /= back[:, t].sum(1, keepdims=True)
    out = ahead * back
    return out / out.sum(2, keepdims=True), expected


def _chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Chain and place of each word of texts with so many words, and the number of chains."""
    per_text = -(-counts // CHAIN)
    first = np.cumsum(per_text) - per_text
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(first, counts) + within // CHAIN, within % CHAIN, int(per_text.sum())


def train(texts: list[str | None], languages: list[str], lexicon_size: int = 200, epochs: int = 6, batch: int = 100,
          per_text: int = 4, rate: float = 0.3, seed: int = 5) -> ChainModel:
    """Learn weights and transitions from texts of known language.

    Chains are taken evenly from whole texts. Every third is joined with the
    words of another one halfway, so that the model sees languages change.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    number = {x: k for k, x in enumerate(names)}
    found = [words(t) for t in texts]
    counts = {x: Counter() for x in names}
    for language, ws in zip(languages, found):
        counts[language].update(ws)
    frequent = [w for x in names for w, _ in sorted(counts[x].items(), key=lambda c: (-c[1], c[0]))[:lexicon_size]]
    lexicon = {w: k for k, w in enumerate(dict.fromkeys(frequent))}
    model = ChainModel(names, lexicon, np.zeros((BUCKETS + len(lexicon), len(names))), np.zeros((len(names), len(names))))
    chains = []
    for language, ws in zip(languages, found):
        starts = np.unique(np.linspace(0, max(len(ws) - CHAIN // 2, 0), per_text).astype(int))
        chains += [[(w, number[language]) for w in ws[at:at + CHAIN // 2]] for at in starts if ws]
    seen = [np.full_like(model.weights, 1e-2), np.full_like(model.moves, 1e-2)]
    features = lru_cache(maxsize=None)(lambda w: _features(w, lexicon))
    for _ in range(epochs):
        order = rng.permutation(len(chains))
        for at in range(0, len(order), batch):
            some = [chains[k] + (chains[rng.integers(len(chains))] if k % 3 == 0 else []) for k in order[at:at + batch]]
            label = np.zeros((len(some), CHAIN), int)
            present = np.zeros((len(some), CHAIN), bool)
            rows, places = np.array([(r, p) for r, c in enumerate(some) for p in range(len(c))]).T
            label[rows, places] = [x for c in some for _, x in c]
            present[rows, places] = True
            lists = [features(w) for c in some for w, _ in c]
            flat, sizes = np.fromiter((x for f in lists for x in f), np.int64), np.array([*map(len, lists)])
            scores = np.zeros((len(some), CHAIN, len(names)))
            scores[rows, places] = np.add.reduceat(model.weights[flat], np.cumsum(sizes) - sizes)
            likely, expected = posteriors(scores, present, model.moves, count=True)
            wrong = likely[rows, places]
            wrong[np.arange(len(rows)), label[rows, places]] -= 1
            slope, moved = np.zeros_like(model.weights), expected
            np.add.at(slope, flat, np.repeat(wrong, sizes, axis=0) / len(some))
            follows = present[:, 1:]
            np.subtract.at(moved, (label[:, :-1][follows], label[:, 1:][follows]), 1)
            for value, s, past in zip((model.weights, model.moves), (slope, moved / len(some)), seen):
                past += s * s
                value -= rate * s / np.sqrt(past)
    return model


class Labeller:
    """Language shares of whole texts, with a bounded table of words scored before."""

    def __init__(self, model: ChainModel, most: int = 300_000):
        self.model, self.most = model, most
        self._start()

    def _start(self) -> None:
        self.number: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)))

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Per text and language the expected share of words, zeros if there is none."""
        found = [words(t) for t in texts]
        if len(self.number) > self.most:
            self._start()
        new = list(set().union(*found).difference(self.number))
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.scores = np.concatenate([self.scores, self.model.emissions(new)])
        counts = np.array([*map(len, found)])
        out = np.zeros((len(texts), len(self.model.languages)))
        if not counts.sum():
            return out
        ids = np.fromiter(map(self.number.__getitem__, chain.from_iterable(found)), np.int64, counts.sum())
        line, place, n = _chains(counts)
        scores, present = np.zeros((n, CHAIN, out.shape[1])), np.zeros((n, CHAIN), bool)
        scores[line, place], present[line, place] = self.scores[ids], True
        likely, _ = posteriors(scores, present, self.model.moves)
        np.add.at(out, np.repeat(np.arange(len(texts)), counts), likely[line, place])
        return out / np.maximum(counts, 1)[:, None]


def learn(docs: DataFrame, most: int = 3000, longest: int = 20_000, id_col: str = "doc_id", text: str = "text",
          lang: str = "lang") -> ChainModel | None:
    """Train on at most ``most`` texts of known language, chosen by a hash of the id.

    Of these, texts of more than ``longest`` characters are left out, so that the sample has a size
    limit too. Without any such text with a word in it the result is None.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("doc is not null and text is not null and lang is not null")
    chosen = sample(rows.select("doc"), "doc", most).distinct()
    found = rows.where(F.length("text") <= longest).join(F.broadcast(chosen), "doc").toPandas().sort_values(["doc", "lang", "text"])
    if not any(map(words, found["text"])):
        return None
    return train(found["text"].to_list(), found["lang"].to_list())


def with_language(docs: DataFrame, model: ChainModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's expected share of words) for each whole text.

    A null text and one without any letter are ``und`` with score 0; so are all
    texts without a model. Columns of these names are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(shared.value)
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for texts in batches:
            values = texts.to_list()
            parts = [labeller.shares(values[at:at + 256]) for at in range(0, len(values), 256)]
            shares = np.concatenate([*parts, np.empty((0, len(names) - 1))])
            known = np.array([any(map(str.isalpha, x or "")) for x in values], bool) & (shares.sum(1) > 0)
            best = shares.argmax(1)
            yield pd.DataFrame({"lang_pred": names[np.where(known, best, -1)],
                                "score": np.where(known, shares[np.arange(len(best)), best], 0.0).clip(0, 1)})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, of(F.col(text)).alias("found_language")).select(*kept, "found_language.*")
