"""Quality classifier: logistic regression on hashed word n-grams.

Features are single tokens and pairs of neighbours, hashed into a fixed number of buckets. A
token equal to the one before it counts as a repeat mark, so that repetition itself is a
feature. Training follows the regularised leader (FTRL-proximal) on a bounded labelled sample,
in independent shards whose weights are averaged; scoring is one sparse dot product per text.
An empty or NULL text gets the score of the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.text_arrays import chunks, mixed, tokens

BUCKET_BITS = 18
_REPEAT = np.uint64(0x5bd1e995)


def hashed_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of every n-gram. Bucket 0 is kept for the bias, once per text."""
    t = tokens(texts)
    h = t.hash.copy()
    follows = t.text[1:] == t.text[:-1]
    h[1:][follows & (t.hash[1:] == t.hash[:-1])] = _REPEAT
    pairs = mixed(h[:-1] * np.uint64(3) + h[1:])[follows]
    both = np.concatenate((mixed(h), pairs)) >> np.uint64(64 - BUCKET_BITS)
    owner = np.concatenate((t.text, t.text[:-1][follows], np.arange(len(texts))))
    return owner, np.concatenate((np.maximum(both, 1).astype(np.int64), np.zeros(len(texts), np.int64)))


@dataclass
class Ftrl:
    """Follow-the-regularised-leader state for logistic loss."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def __post_init__(self) -> None:
        self.z = np.zeros(1 << BUCKET_BITS)
        self.n = np.zeros(1 << BUCKET_BITS)

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += g * g


def _train_shard(epochs: int):
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = []
        for pdf in batches:
            labels = pdf["label"].to_numpy()
            for first, texts in chunks(pdf["text"].tolist()):
                owner, bucket = hashed_ngrams(texts)
                key, count = np.unique(owner * (1 << BUCKET_BITS) + bucket, return_counts=True)
                cut = np.searchsorted(key, np.arange(len(texts) + 1) << BUCKET_BITS)
                for i in range(len(texts)):
                    c = count[cut[i]:cut[i + 1]]
                    examples.append(((key[cut[i]:cut[i + 1]] & ((1 << BUCKET_BITS) - 1)).astype(np.int32), (c / np.sqrt(c.sum())).astype(np.float32), labels[first + i]))
        if not examples:
            return
        model = Ftrl()
        for epoch in range(epochs):
            for i in np.random.default_rng(epoch).permutation(len(examples)):
                model.learn(*examples[i])
        w = model.weights(slice(None))
        at = np.flatnonzero(w)
        yield pd.DataFrame({"bucket": np.append(at, -1), "weight": np.append(w[at], 1.0)})

    return train


def train(sample: DataFrame, shards: int = 8, epochs: int = 3) -> np.ndarray:
    """The weight of each bucket, learned from ``sample`` (doc_id, text, label 0 or 1), which must
    be bounded. With no rows every weight is 0 and every score 0.5."""
    learned = (
        sample.repartition(shards, F.xxhash64("doc_id")).sortWithinPartitions(F.xxhash64("doc_id"))
        .select("text", "label").mapInPandas(_train_shard(epochs), "bucket long, weight double")
        .groupBy("bucket").agg(F.sum("weight").alias("weight")).toPandas()
    )
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    trained = learned.loc[learned["bucket"] == -1, "weight"].sum()
    learned = learned[learned["bucket"] >= 0]
    weights[learned["bucket"]] = learned["weight"] / max(trained, 1)
    return weights


def quality_score(weights: np.ndarray, text: Column) -> Column:
    """The probability of label 1 for each text, over the whole text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = np.empty(len(texts))
        for first, part in chunks(texts.tolist()):
            owner, bucket = hashed_ngrams(part)
            dot = np.bincount(owner, weights=weights[bucket], minlength=len(part))
            out[first:first + len(part)] = dot / np.sqrt(np.bincount(owner, minlength=len(part)))
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -35, 35))))

    return score(text)
