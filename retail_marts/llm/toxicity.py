"""Toxicity: maximum-scoring segments over token log-odds.

Each token's weight is the log-odds ratio of its document frequency in toxic and in clean
training texts under an informative Dirichlet prior, less two standard errors. A word too rare
to have a weight of its own takes that of its longest known stem. A linear-time scan then finds
every maximal segment whose weights add up, and a logistic extreme-value calibration turns the
segments' total, given the length of the text, into a probability: the longer a text, the
higher the total that chance alone would reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.text_arrays import Tokens, chunks, mixed, tokens

BUCKET_BITS = 20
STEMS = (6, 5, 4)
DRIFT = 0.5
SEGMENTS = "array<struct<start:int,end:int,weight:double>>"


@dataclass
class ToxicityModel:
    """``weights``: per bucket of hashed words and stems, NaN where too few texts hold it;
    ``slope``, ``length_slope``, ``bias``: the calibration."""

    weights: np.ndarray
    slope: float = 1.0
    length_slope: float = 0.0
    bias: float = 0.0

    def probability(self, total: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        x = self.slope * total + self.length_slope * np.log1p(n_tokens) + self.bias
        return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _lower(text: str) -> str:
    """Lower case without a change of length, so that offsets hold for the text as it came."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _read(texts: list[str]) -> Tokens:
    return tokens([_lower(t) for t in texts], symbols=False, prefix_lengths=STEMS)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _families(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text with the smallest hash of its word pairs, which near copies share."""
    for pdf in batches:
        for first, texts in chunks(pdf["text"].tolist()):
            t = tokens(texts, symbols=False)
            pair = np.append(mixed(t.hash[:-1] * np.uint64(3) + t.hash[1:]), np.uint64(0)) if len(t.hash) else t.hash
            pair[np.append(t.text[1:] != t.text[:-1], True)[:len(pair)]] = np.uint64(2**64 - 1)
            least = np.full(len(texts), np.uint64(2**64 - 1))
            np.minimum.at(least, t.text, pair)
            yield pd.DataFrame({"family": least.view(np.int64), "text": texts, "label": pdf["label"].to_numpy()[first:first + len(texts)]})


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per bucket the number of toxic and of clean texts that hold it; one result a partition."""
    n = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for pdf in batches:
        labels = pdf["label"].to_numpy()
        for first, texts in chunks(pdf["text"].tolist()):
            t = _read(texts)
            feature = np.concatenate([_buckets(t.hash)] + [_buckets(h[h > 0]) for h in t.prefixes.values()])
            owner = np.concatenate([t.text] + [t.text[h > 0] for h in t.prefixes.values()])
            once = np.unique((owner << BUCKET_BITS) + feature)
            toxic = labels[first + (once >> BUCKET_BITS)] == 1
            at = once & ((1 << BUCKET_BITS) - 1)
            n[1] += np.bincount(at[toxic], minlength=1 << BUCKET_BITS).astype(np.int32)
            n[0] += np.bincount(at[~toxic], minlength=1 << BUCKET_BITS).astype(np.int32)
    at = np.flatnonzero(n.any(axis=0))
    yield pd.DataFrame({"bucket": at, "toxic": n[1][at], "clean": n[0][at]})


def log_odds(toxic: np.ndarray, clean: np.ndarray, prior: float = 0.01) -> np.ndarray:
    """Log-odds ratio under a Dirichlet prior that is ``prior`` times the pooled counts, moved two
    standard errors towards 0."""
    share = prior * (toxic + clean)
    a, b = toxic + share, clean + share
    odds = np.log(a / max(a.sum(), 1)) - np.log(b / max(b.sum(), 1))
    return np.sign(odds) * np.maximum(np.abs(odds) - 2 * np.sqrt(1 / a + 1 / b), 0)


def segments(weights: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, total) of one text's token weights, in linear
    time. ``starts``: where the weights are positive; only those positions are visited."""
    before = np.concatenate(([0.0], np.cumsum(weights)))
    stack: list[tuple[int, int, float, float]] = []  # first, last, total before it, total up to its end
    for i in starts.tolist():
        first, last, left, right = i, i, before[i], before[i + 1]
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= left:
                j -= 1
            if j < 0 or stack[j][3] >= right:
                stack.append((first, last, left, right))
                break
            first, left = stack[j][0], stack[j][2]
            del stack[j:]
    return ((first, last, right - left) for first, last, left, right in stack)


def _passages(weights: np.ndarray, texts: list[str]) -> tuple[list[list[dict]], np.ndarray, np.ndarray]:
    """Per text its toxic passages (code point offsets), their total and the number of words."""
    t = _read(texts)
    w = weights[_buckets(t.hash)]
    for k in STEMS:
        w = np.where(np.isnan(w) & (t.prefixes[k] > 0), weights[_buckets(t.prefixes[k])], w)
    w = np.nan_to_num(w) - DRIFT
    cut = np.searchsorted(t.text, np.arange(len(texts) + 1))
    found: list[list[dict]] = [[] for _ in texts]
    total = np.zeros(len(texts))
    positive = np.flatnonzero(w > 0)
    bounds = np.searchsorted(positive, cut)
    for i in np.flatnonzero(np.diff(bounds)).tolist():
        a = cut[i]
        for first, last, weight in segments(w[a:cut[i + 1]], positive[bounds[i]:bounds[i + 1]] - a):
            found[i].append({"start": int(t.start[a + first]), "end": int(t.start[a + last] + t.length[a + last]), "weight": float(weight)})
            total[i] += weight
    return found, total, np.diff(cut)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """A struct per text: ``score`` (0 to 1) and ``passages``, every toxic segment with its
    offsets. A NULL or empty text has no passages."""

    @F.pandas_udf(f"score double, passages {SEGMENTS}")
    def score(texts: pd.Series) -> pd.DataFrame:
        scores, passages = [], []
        for _, part in chunks(texts.tolist()):
            found, total, n = _passages(model.weights, part)
            scores.append(model.probability(total, n))
            passages += found
        return pd.DataFrame({"score": np.concatenate(scores) if scores else np.empty(0), "passages": pd.Series(passages, dtype=object)})

    return score(text)


def _evidence(weights: np.ndarray):
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for first, part in chunks(pdf["text"].tolist()):
                _, total, n = _passages(weights, part)
                yield pd.DataFrame({"total": total, "n": n, "label": pdf["label"].to_numpy()[first:first + len(part)]})

    return measure


def calibrated(weights: np.ndarray, evidence: pd.DataFrame, ridge: float = 0.01, steps: int = 30) -> ToxicityModel:
    """Fit the calibration by Newton steps on (total, n, label)."""
    x = np.column_stack((evidence["total"], np.log1p(evidence["n"]), np.ones(len(evidence))))
    y, beta = evidence["label"].to_numpy(float), np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -35, 35)))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(3), x.T @ (y - p) - ridge * beta)
    return ToxicityModel(weights, *map(float, beta))


def train(sample: DataFrame, min_texts: int = 5) -> ToxicityModel:
    """Learn from ``sample`` (text, label 0 or 1), which must be bounded. With no rows, no text has
    a passage and every score is 0.5. Near copies count once, or the harmless words of a toxic
    text that was copied often would look toxic."""
    single = sample.select("text", "label").mapInPandas(_families, "family long, text string, label int").dropDuplicates(["family", "label"])
    counts = (
        single.select("text", "label").mapInPandas(_count_features, "bucket long, toxic long, clean long")
        .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= min_texts).toPandas()
    )
    weights = np.full(1 << BUCKET_BITS, np.nan, np.float32)
    weights[counts["bucket"]] = log_odds(counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float))
    evidence = sample.select("text", "label").mapInPandas(_evidence(weights), "total double, n long, label int").toPandas()
    return calibrated(weights, evidence)
