"""Collocations: phrases whose words occur together more often than apart.

The counts of all frequent phrases are kept as one stream in two layouts. In prefix order a phrase follows its
own first words; in suffix order, with its words reversed, its own last ones. A walk along each layout meets
every phrase together with the counts of its parts, and a merge of the two walks brings both ends together:
left, right and extension counts take no table of phrases in memory. A part of a frequent phrase is at least as
frequent, so rare phrases leave the stream before it is sorted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.storage import stored

HELD_PHRASES = 150_000
WORDS_AT_ONCE = 20_000
END = b"."  # stands between two pieces; no word or phrase holds it
PIECE_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", END * 9)
ALL_WORDS = ""  # the phrase whose count is that of all words of a language


def _runs(text: bytes) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text, A-Z in lower case, with ``END`` between its pieces, and how many phrases begin among them. Long
    texts come in parts that repeat the next two words."""
    words = text.lower().translate(PIECE_ENDS).replace(END, b" " + END + b" ").split()
    for at in range(0, len(words), WORDS_AT_ONCE):
        yield words[at:at + WORDS_AT_ONCE + 2], min(WORDS_AT_ONCE, len(words) - at)


def _counting(phrases_of: Callable[[str, bytes], Iterator[tuple[list[bytes], int]]]):
    """Counts of the phrases that ``phrases_of`` finds in a language's text, added up in bounded memory. It gives lists of
    phrases, each with the number of words to add to those of the language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            parts = [pa.record_batch({
                "lang": pa.repeat(lang, len(phrases)), "phrase": pa.array(list(phrases), pa.binary()),
                "n": pa.array(list(phrases.values()), pa.int64())}) for lang, phrases in held.items()]
            held.clear()
            for part in parts:
                part = part.filter(pc.invert(pc.match_substring(part["phrase"], END)))
                yield part.set_column(1, "phrase", part["phrase"].cast(pa.string()))

        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for i, lang in enumerate(batch["lang"].to_pylist()):
                for found, words in phrases_of(lang, texts[i].as_py() or b""):
                    phrases = held.setdefault(lang, Counter())
                    phrases.update(found)
                    if words:
                        phrases[ALL_WORDS.encode()] += words
                    if len(phrases) > HELD_PHRASES:
                        yield from counted()
            if sum(map(len, held.values())) > HELD_PHRASES:
                yield from counted()
        yield from counted()

    return count


def _pairs(words: list[bytes]) -> list[bytes]:
    return [a + b" " + b for a, b in zip(words, words[1:])]


def _short_phrases(lang: str, text: bytes) -> Iterator[tuple[list[bytes], int]]:
    for words, begin in _runs(text):
        yield words[:begin], begin - words[:begin].count(END)
        yield _pairs(words)[:begin], 0


def _long_phrases(bits: bytes):
    """Phrases of three words whose pairs both have their bit set."""
    bits = np.frombuffer(bits, np.uint8)

    def find(lang: str, text: bytes) -> Iterator[tuple[list[bytes], int]]:
        seed = crc32(lang.encode() + b" ")
        for words, _ in _runs(text):
            pairs = _pairs(words)
            place = np.fromiter(map(crc32, pairs, repeat(seed)), np.int64, len(pairs)) % (8 * len(bits))
            may = bits[place >> 3] >> (place & 7) & 1
            yield [pairs[i] + b" " + words[i + 2] for i in np.flatnonzero(may[:-1] & may[1:]).tolist()], 0

    return find


def _pair_bits(pairs: DataFrame) -> bytes:
    """A bitmap with a bit set for each of ``pairs`` (lang, phrase), sixteen bits for each of them but at most 32 MB."""
    size = 1 << min(max((16 * pairs.count()).bit_length(), 18), 28)
    place = F.crc32(F.concat("lang", F.lit(" "), "phrase")) % size + 1
    maps = pairs.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = bytearray(size // 8)
    for at, part in maps.collect():
        bits[(at - 1) * len(part):at * len(part)] = part
    return bytes(bits)


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, n): every phrase of one to three words that occurs at least ``min_count`` times in ``docs`` (lang,
    text), overlaps included, and all words under the phrase ``ALL_WORDS``. Punctuation and line ends part a text into
    pieces that no phrase crosses, spaces and tabs part words. A NULL language counts as "und".

    A phrase of three words is no more frequent than its pairs. So the second pass counts only those whose pairs a
    bitmap lets through, which is every frequent one and few others; were the bitmap full, it would count all.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def frequent(phrases_of, name: str) -> DataFrame:
        # Tasks have added up their own phrases, so Spark does not try to once more before it shuffles them.
        counts = rows.mapInArrow(_counting(phrases_of), "lang string, phrase string, n long").repartition("lang", "phrase")
        counts = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        return stored(counts.where((F.col("n") >= min_count) | (F.col("phrase") == ALL_WORDS)), name)

    short = frequent(_short_phrases, "short-phrases")
    return short.union(frequent(_long_phrases(_pair_bits(short.where(F.instr("phrase", " ") > 0))), "long-phrases"))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in the order of their words, each with the counts of the part of one word and of the part of two words
    that it begins with; 0 where that part stands in an earlier partition."""
    one = two = 0
    for batch in batches:
        if not len(batch):
            continue
        size, n, at = batch["size"].to_numpy(), batch["n"].to_numpy(), np.arange(len(batch))
        last_one = np.maximum.accumulate(np.where(size == 1, at, -1))
        last_two = np.maximum.accumulate(np.where(size == 2, at, -1))
        ones, twos = np.where(last_one < 0, one, n[last_one]), np.where(last_two < 0, two, n[last_two])
        yield pa.record_batch({**{name: batch[name] for name in ("lang", "phrase", "size", "n")},
                               "one": pa.array(ones, pa.int64()), "two": pa.array(twos, pa.int64())})
        one, two = ones[-1], twos[-1]


def with_parts(counts: DataFrame, reverse: bool) -> DataFrame:
    """``counts`` (lang, phrase, n) with ``one`` and ``two``: the counts of the phrase's first word and of its first
    two words or, in ``reverse``, of its last ones. Every part of a phrase must be among ``counts``.

    Rows are sorted over all partitions at once, so a word that begins very many phrases is spread. A part may then
    stand before the partition of its phrases; there is at most one such part of each size in a partition, and its
    count is looked up.
    """
    words = F.split("phrase", " ")
    order = F.reverse(words) if reverse else words
    keys = [F.get(order, F.lit(i)).alias(f"w{i}") for i in range(3)]
    rows = counts.select("lang", "phrase", "n", F.size(words).alias("size"), *keys)
    ordered = rows.repartitionByRange("lang", "w0", "w1", "w2").sortWithinPartitions("lang", "w0", "w1", "w2")
    walked = stored(ordered.mapInArrow(_walk, "lang string, phrase string, size int, n long, one long, two long"), "phrases")
    for size, name in ((1, "one"), (2, "two")):
        part = F.substring_index("phrase", " ", -size if reverse else size)
        apart = (F.col(name) == 0) & (F.col("size") > size)
        missing = walked.where(apart).select("lang", part.alias("phrase")).distinct()
        found = counts.join(F.broadcast(missing), ["lang", "phrase"]).select("lang", F.col("phrase").alias("part"), F.col("n").alias("found"))
        walked = walked.withColumn("part", F.when(apart, part)).join(F.broadcast(found), ["lang", "part"], "left") \
            .withColumn(name, F.coalesce("found", name)).drop("part", "found")
    return walked


def _cut(first_words: int, left: str, right: str) -> Column:
    """The score, place and part counts of one way to cut a phrase in two. Products may pass 64 bits."""
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("n", left, right))
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)
    return F.struct(score.alias("score"), F.lit(first_words).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, min_count: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The best ``top`` phrases of two or three words in each language of ``docs`` (lang, text): (lang, rank, phrase,
    a, l, r, n, score).

    ``a`` is the phrase's count, at least ``min_count``. Of the ways to cut it in two, with ``l`` and ``r`` the counts of
    the halves, the one with the smallest score 1,000,000 * a * a / (l * r) counts. A phrase is left out where one longer
    phrase makes up ``covered_percent`` of its occurrences. Equal scores go by count, then by phrase.
    """
    counts = phrase_counts(docs, min_count)
    phrases = counts.where(F.col("phrase") != ALL_WORDS)
    ahead = with_parts(phrases, reverse=False).where("size > 1")
    behind = with_parts(phrases, reverse=True).where("size > 1").select("lang", "phrase", F.col("one").alias("last"), F.col("two").alias("last_two"))
    both = stored(ahead.hint("merge").join(behind, ["lang", "phrase"]), "cuts")
    longer = both.where("size = 3").select("lang", F.explode(F.array(
        F.struct(F.substring_index("phrase", " ", 2).alias("phrase"), F.col("two").alias("whole"), "n"),
        F.struct(F.substring_index("phrase", " ", -2).alias("phrase"), F.col("last_two").alias("whole"), "n"))).alias("within"))
    covered = longer.where(F.col("within.n") * 100 >= F.col("within.whole") * covered_percent).select("lang", "within.phrase").distinct()
    cut = F.when(F.col("size") == 2, _cut(1, "one", "last")).otherwise(F.least(_cut(1, "one", "last_two"), _cut(2, "two", "last")))
    scored = both.join(covered, ["lang", "phrase"], "left_anti").withColumn("cut", cut).select(
        "lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))  # a language may hold most phrases, so its best are first found in shares
    for within in (["lang", share], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    words = counts.where(F.col("phrase") == ALL_WORDS).select("lang", "n")
    return scored.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
