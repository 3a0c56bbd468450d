"""Toxicity by a small convolutional network over hashed words.

A word's vector is the sum of two hashed embeddings, of the word and of how it
begins. Filters of one to three words slide over the whole text, the highest
response of each is kept, and a logistic layer weighs them. The network is
trained in numpy on a bounded sample; after that a filter's response to a word
is a table look-up. Thresholds are set for each language, told from the text's
function words, and scores are scaled so that each threshold becomes 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.samples import sample, words

BUCKETS = 1 << 15
BEGINNING = 6
WIDTHS = (1, 2, 3)
FUNCTION_WORDS = ["the of and to in is that it with for was", "der die und den mit ist das nicht ein von für",
                  "le la les et des est que une dans pour qui", "el los las y que del una por con se para"]


def _hashed(text: str | None) -> np.ndarray:
    """Two buckets for each word, one for the whole and one for its beginning."""
    found = words(text)
    flat = chain(map(crc32, found), (crc32(w[:BEGINNING], 1) for w in found))
    return (np.fromiter(flat, np.uint32, 2 * len(found)) % BUCKETS).astype(np.int32).reshape(2, -1)


def _languages() -> np.ndarray:
    """Per bucket the number of the language whose function word it holds, 0 for none."""
    out = np.zeros(BUCKETS, np.int8)
    for k, listed in enumerate(FUNCTION_WORDS):
        for word in listed.split():
            out[crc32(word.encode()) % BUCKETS] = k + 1
    return out


@dataclass
class Network:
    """Embeddings, filters per width and place, biases, output weights and thresholds."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    thresholds: np.ndarray

    def tables(self) -> list[np.ndarray]:
        """Response of the filters at each place to the word in each bucket."""
        return [self.embedding @ f for width in self.filters for f in width]

    def pooled(self, hashed: np.ndarray, starts: np.ndarray, tables: list[np.ndarray], where: bool = False):
        """Highest response of each filter in each text, and the word at which it begins.

        ``hashed`` holds the words of all texts, each followed by empty places
        so that filters don't reach into the next text.
        """
        best, places, at = [], [], 0
        for width in WIDTHS:
            response = np.zeros((hashed.shape[1], tables[at].shape[1]), np.float32)
            for k in range(width):
                word = hashed[:, k:]
                response[:word.shape[1]] += tables[at + k][word[0]] + tables[at + k][word[1]]
            at += width
            best.append(np.maximum.reduceat(response, starts))
            if where:
                same = response == np.repeat(best[-1], np.diff(np.append(starts, len(response))), axis=0)
                places.append(len(response) - 1 - np.maximum.reduceat(np.where(same, np.arange(len(response))[::-1, None], -1), starts))
        return (np.concatenate(best, 1), places) if where else np.concatenate(best, 1)

    def score(self, texts: list[str | None], tables: list[np.ndarray], languages: np.ndarray) -> np.ndarray:
        hashed, starts = laid_out([_hashed(t) for t in texts])
        raw = 1 / (1 + np.exp(-(np.maximum(self.pooled(hashed, starts, tables) + self.bias, 0) @ self.out[:-1] + self.out[-1])))
        votes = np.stack([np.add.reduceat(languages[hashed[0]] == k + 1, starts, dtype=np.int64) for k in range(len(FUNCTION_WORDS))])
        limit = self.thresholds[votes.argmax(0)]
        return np.where(raw < limit, raw / limit / 2, 1 - (1 - raw) / (1 - limit) / 2)


def laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after the other with empty places between them, and where each starts."""
    gap = np.full((2, max(WIDTHS)), BUCKETS, np.int32)
    starts = np.cumsum([0, *(t.shape[1] + gap.shape[1] for t in texts)])[:-1]
    return np.concatenate(list(chain.from_iterable((t, gap) for t in texts)), 1), starts


def train(texts: list[str | None], toxic: np.ndarray, weight: np.ndarray, size: int = 12, filters: int = 8,
          epochs: int = 12, batch: int = 64, rate: float = 0.02, seed: int = 11) -> Network:
    """Fit the network to labelled texts; ``weight`` counts for the thresholds only."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (BUCKETS + 1, size)).astype(np.float32),
                  [rng.normal(0, 0.3, (w, size, filters)).astype(np.float32) for w in WIDTHS],
                  np.zeros(filters * len(WIDTHS), np.float32), np.append(rng.normal(0, 0.3, filters * len(WIDTHS)), 0).astype(np.float32),
                  np.full(len(FUNCTION_WORDS), 0.5))
    net.embedding[BUCKETS] = 0
    hashed = [_hashed(t) for t in texts]
    seen = [np.full_like(x, 1e-3) for x in (net.embedding, *net.filters, net.bias, net.out)]
    fitted = rng.random(len(texts)) < 0.8  # the rest sets the thresholds
    for _ in range(epochs):
        order = rng.permutation(np.flatnonzero(fitted))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            line, starts = laid_out([hashed[r] for r in rows])
            best, places = net.pooled(line, starts, net.tables(), where=True)
            hidden = np.maximum(best + net.bias, 0)
            error = (1 / (1 + np.exp(-(hidden @ net.out[:-1] + net.out[-1]))) - toxic[rows]).astype(np.float32) / len(rows)
            back = error[:, None] * net.out[:-1] * (hidden > 0)
            slopes = [np.zeros_like(net.embedding), *(np.zeros_like(f) for f in net.filters), back.sum(0), np.append(error @ hidden, error.sum())]
            for w, width in enumerate(WIDTHS):
                mine = back[:, w * filters:(w + 1) * filters]
                for k in range(width):
                    word = line[:, np.minimum(places[w] + k, line.shape[1] - 1)]
                    vector = net.embedding[word[0]] + net.embedding[word[1]]
                    slopes[1 + w][k] = np.einsum("nf,nfd->df", mine, vector)
                    push = mine[:, :, None] * net.filters[w][k].T
                    np.add.at(slopes[0], word, push)
            slopes[0][BUCKETS] = 0
            for value, slope, past in zip((net.embedding, *net.filters, net.bias, net.out), slopes, seen):
                past += slope * slope
                value -= (rate * slope / np.sqrt(past)).astype(np.float32)
    kept = np.flatnonzero(~fitted)
    if len(kept):
        _calibrate(net, [hashed[k] for k in kept], toxic[kept], weight[kept])
    return net


def _calibrate(net: Network, hashed: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray) -> None:
    """Per language the threshold of the best F1, drawn towards that of all languages where rows are few."""
    line, starts = laid_out(hashed)
    raw = 1 / (1 + np.exp(-(np.maximum(net.pooled(line, starts, net.tables()) + net.bias, 0) @ net.out[:-1] + net.out[-1])))
    languages = _languages()
    languages = np.append(languages, 0)
    votes = np.stack([np.add.reduceat(languages[line[0]] == k + 1, starts, dtype=np.int64) for k in range(len(FUNCTION_WORDS))]).argmax(0)
    grid = np.linspace(0.02, 0.98, 97)

    def quality(rows: np.ndarray) -> np.ndarray:
        above = raw[rows] >= grid[:, None]
        hit = (above * toxic[rows] * weight[rows]).sum(1)
        return 2 * hit / np.maximum((above * weight[rows]).sum(1) + (toxic[rows] * weight[rows]).sum(), 1e-9)

    everywhere = quality(np.ones(len(raw), bool))
    for k in range(len(FUNCTION_WORDS)):
        trust = toxic[votes == k].sum() / (toxic[votes == k].sum() + 10)
        q = trust * quality(votes == k) + (1 - trust) * everywhere
        net.thresholds[k] = grid[q >= q.max() - 1e-3].mean()


def learn(docs: DataFrame, labels: DataFrame, most: int = 3000, longest: int = 20_000, id_col: str = "doc_id", text: str = "text",
          toxic: str = "toxic") -> Network | None:
    """Train on at most ``most`` labelled texts of each class, chosen by a hash of the id.

    Of these, texts of more than ``longest`` characters are left out, so that the sample has a size
    limit too. Without texts of both classes there is nothing to learn, and the result is None.
    """
    labels = labels.select(F.col(id_col).alias("doc"), F.col(toxic).alias("toxic")).where("toxic in (0, 1) and doc is not null")
    counts = dict(map(tuple, labels.groupBy("toxic").count().collect()))
    chosen = sample(labels.where("toxic = 1"), "doc", most).unionByName(sample(labels.where("toxic = 0"), "doc", most))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text).alias("text"))
    texts = texts.where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
    rows = texts.join(F.broadcast(chosen), "doc").toPandas().sort_values(["doc", "toxic"], kind="stable")
    label = rows["toxic"].to_numpy(np.float32)
    if len(set(label)) < 2:
        return None
    weight = np.array([counts.get(int(x), 0) / max((label == x).sum(), 1) for x in label])
    return train(rows["text"].to_list(), label, weight)


def with_toxicity(docs: DataFrame, network: Network | None, text: str = "text", score: str = "score") -> DataFrame:
    """Add the toxicity score (0 to 1, toxic from 0.5 on) of each whole text.

    Null and empty texts are scored as texts without a word. Without a network
    every score is 0. A column named like ``score`` is replaced.
    """
    if network is None:
        return docs.withColumn(score, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables, languages = shared.value.tables(), np.append(_languages(), 0)
        for texts in batches:
            values = texts.to_list()
            parts = [shared.value.score(values[at:at + 64], tables, languages) for at in range(0, len(values), 64)]
            yield pd.Series(np.concatenate([*parts, np.empty(0)]))

    return docs.withColumn(score, of(F.col(text)))
