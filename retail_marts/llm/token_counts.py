"""Token counts of texts under a SentencePiece byte-pair vocabulary.

A text is cut where no piece of the vocabulary can span: before spaces and, if the pieces allow it,
between letters or digits and symbols. Every distinct word is merged once
by ``pair_merging`` and its count is kept, so a text's count is a sum of lookups.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.pair_merging import MergeTable
from retail_marts.llm.text_arrays import chunks, code_points
from retail_marts.llm.word_cache import WordCache

SPACE = "▁"


def _word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Matches the longest parts of a text that no piece reaches across: a run of letters or digits,
    or of symbols, with the spaces before it. Letters or digits that some piece joins to a symbol
    count as symbols; should many do so, only spaces cut."""
    joined = set()
    for piece in pieces:
        for m in re.finditer(rf"(?=([^\W_])(?:[^\w]|_)|(?:[^\w{SPACE}]|_)([^\W_]))", piece):
            joined.add(m[1] or m[2])
    if len(joined) > 20:
        return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
    also = re.escape("".join(sorted(joined)) + "_")
    return re.compile(rf"{SPACE}*[^\W{also}]+|{SPACE}*(?:[^\w{SPACE}]|[{also}])+|{SPACE}+")


class PieceCounter:
    """Counts tokens as the SentencePiece library does for a byte-pair model with byte fallback,
    identity normalisation and a dummy prefix."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or model.normalizer_spec.precompiled_charsmap
                or model.normalizer_spec.remove_extra_whitespaces or not model.normalizer_spec.add_dummy_prefix):
            raise ValueError("expected a byte-pair model with byte fallback, a dummy prefix and no normalisation")
        normal = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == 1}
        rank = {s: r for r, s in enumerate(sorted({score for _, score in normal.values()}, reverse=True))}
        first_free = len(model.pieces)
        atoms = {c: first_free + k for k, c in enumerate(sorted(set("".join(normal))))}
        self.table = MergeTable({p: (i, rank[s]) for p, (i, s) in normal.items()}, atoms | {n: first_free + len(atoms) + n for n in range(4)})
        # A character outside the vocabulary never merges and costs one token a byte.
        self.cost = np.ones(self.table.base, np.int64)
        self.cost[-4:] = [1, 2, 3, 4]
        self.atom_of = self.table.base - 4 + np.searchsorted([0x80, 0x800, 0x10000], np.arange(0x110000), side="right")
        for c, i in atoms.items():
            self.atom_of[ord(c)] = normal[c][0] if c in normal else i
            self.cost[i] = len(c.encode())
        self.words = _word_pattern(normal)
        self.counts = WordCache()

    def _learn(self, words: list[str]) -> None:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols, sizes = self.table.merge(self.atom_of[code_points("".join(words))], sizes)
        total = np.bincount(np.repeat(np.arange(len(words)), sizes), weights=self.cost[symbols], minlength=len(words))
        self.counts.update(zip(words, total.astype(np.int64).tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        out = []
        for _, part in chunks(texts):
            words = [self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in part]
            distinct = set().union(*words)
            new = self.counts.missing(distinct)
            if new:
                self._learn(list(new))
            out += [sum(map(self.counts.__getitem__, w)) for w in words]
        return out


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def shared_file(spark: SparkSession, path: str) -> str:
    """Ship a small vocabulary file to every executor; the result names it there."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def token_count(spark: SparkSession, model_file: str, text: Column) -> Column:
    """Tokens of each whole text; none for NULL and the empty text."""
    name = shared_file(spark, model_file)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(SparkFiles.get(name)).count(texts.tolist()), dtype="int64")

    return count(text)
