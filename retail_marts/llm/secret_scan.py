"""Secret scans: known formats of credentials, and strings that look random.

Two character Markov models, one of random strings and one of ordinary identifiers, are trained from
labelled strings. A long run of identifier characters that no known format covers is reported
where its log-likelihood ratio favours the random model. Both models are tables of character pairs, so
their size does not depend on the number of strings they were trained from.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_TO = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

ALPHABET = string.ascii_letters + string.digits + "+/_=.-"
_CODES = np.zeros(128, np.int64)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(1, len(ALPHABET) + 1)
SIZE = len(ALPHABET) + 1  # 0 stands before a string's first character
MIN_CANDIDATE, MIN_TRAINING = 16, 8
_CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_CANDIDATE},}}")
_IDENTIFIER = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_TRAINING},}}")
SPANS = "array<struct<kind:string,start:int,end:int>>"


def known_formats(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the value) of every credential in a known format, in order."""
    found = []
    low = text.lower()
    if any(word in low for word in ASSIGNED_TO):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def _outside(pattern: re.Pattern, text: str, known: list[tuple[int, int, int, int]]) -> Iterator[re.Match]:
    """Matches that share no character with a known credential. Spans of one kind don't overlap, so the
    furthest end so far decides."""
    i, reach = 0, 0
    for m in pattern.finditer(text):
        while i < len(known) and known[i][0] < m.end():
            reach = max(reach, known[i][2])
            i += 1
        if reach <= m.start():
            yield m


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        random, ordinary = set(), set()
        for text in batch["text"].to_pylist():
            if text:
                known = known_formats(text)
                random.update(text[value:end] for _, _, end, value in known)
                ordinary.update(m[0] for m in _outside(_IDENTIFIER, text, known))
        labels = pa.array([1] * len(random) + [0] * len(ordinary), pa.int32())
        yield pa.record_batch({"value": pa.array([*random, *ordinary], pa.string()), "random": labels})


def labelled_strings(docs: DataFrame) -> DataFrame:
    """(value, random): training strings of the column ``text``, each once. Values in a known format of
    credentials count as random, every other identifier of eight characters or more as ordinary."""
    return docs.select("text").mapInArrow(_labelled, "value string, random int").distinct()


def _pairs(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The character pairs of all strings end to end, as cells of a square table, and where each string starts."""
    sizes = np.fromiter(map(len, values), np.int64, len(values))
    codes = _CODES[np.frombuffer("".join(values).encode("ascii"), np.uint8)]
    starts = np.cumsum(sizes) - sizes
    before = np.roll(codes, 1)
    before[starts] = 0
    return before * SIZE + codes, starts


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    n = np.zeros((2, SIZE * SIZE), np.int64)
    for pdf in batches:
        for label in (0, 1):
            values = [v for v in pdf["value"][pdf["random"] == label].tolist() if v]
            if values:
                n[label] += np.bincount(_pairs(values)[0], minlength=SIZE * SIZE)
    label, cell = np.nonzero(n)
    yield pd.DataFrame({"random": label, "cell": cell, "n": n[label, cell]})


def train(strings: DataFrame, prior: float = 5.0) -> np.ndarray:
    """Per pair of characters the log-likelihood ratio of the random model to the ordinary one, from
    labelled strings (value, random: 1 or 0) over ``ALPHABET``. What follows a character is smoothed by how
    often each character occurs anywhere, which counts as ``prior`` more observations; without strings no
    pair speaks for either model."""
    counts = strings.select("value", "random").mapInPandas(_count_pairs, "random int, cell int, n long") \
        .groupBy("random", "cell").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros((2, SIZE * SIZE))
    n[counts["random"], counts["cell"]] = counts["n"]
    n = n.reshape(2, SIZE, SIZE)
    anywhere = n.sum(axis=1, keepdims=True) + 1
    n += prior * anywhere / anywhere.sum(axis=2, keepdims=True)
    log = np.log(n / n.sum(axis=2, keepdims=True))
    return (log[1] - log[0]).reshape(-1)


def log_ratios(model: np.ndarray, values: list[str]) -> np.ndarray:
    """How much likelier each non-empty string is as a random string than as an ordinary identifier."""
    if not values:
        return np.empty(0)
    pairs, starts = _pairs(values)
    return np.add.reduceat(model[pairs], starts)


def secrets(model: np.ndarray, text: Column, min_ratio: float = 12.0) -> Column:
    """Every secret of each whole text as (kind, start, end) in code points, by start, then kind: known
    formats, and of all other runs of 16 or more identifier characters those whose log-likelihood
    ratio is at least ``min_ratio``. None in a NULL or empty text."""

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts.tolist():
            known = known_formats(text) if text else []
            found = [(start, kind, end) for start, kind, end, _ in known]
            candidates = list(_outside(_CANDIDATE, text, known)) if text else []
            ratios = log_ratios(model, [m[0] for m in candidates])
            found += [(m.start(), 3, m.end()) for m, ratio in zip(candidates, ratios) if ratio >= min_ratio]
            out.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)])
        return pd.Series(out, dtype=object)

    return scan(text)
