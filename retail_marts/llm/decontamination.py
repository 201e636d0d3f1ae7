r"""Benchmark decontamination: a positional inverted index of the corpus, in DataFrame operations only.

``postings`` stores where each benchmark word occurs in the corpus. ``phrase_matches`` slides a
window over every benchmark item, looks up the rarest words of each window and intersects their
postings after shifting each by the word's place in the item: an occurrence of the window puts
them all on the same shift. The few survivors are compared with the text word by word.

Words are runs of ASCII letters and digits and of all characters from U+0080, with A-Z lower-cased.
NULL and empty texts have no words. An item shorter than a window is a window of its own.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.id_filter import join_listed, with_key
from retail_marts.llm.storage import stored

WINDOW = 10
RARE_WORDS = 3
END = ""  # the posting that marks where a document ends; its position is the number of words


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(_key, position, term) for every occurrence of ``terms`` (term) in the corpus, and for each document
    one END posting, which alone holds its doc_id."""
    every = with_key(docs).select("_key", "doc_id", F.posexplode(F.concat(F.coalesce(words(F.col("text")), F.array().cast("array<string>")), F.array(F.lit(END)))).alias("position", "term"))
    return every.join(terms, "term", "left_semi").select("_key", "position", "term", F.when(F.col("term") == END, F.col("doc_id")).alias("doc_id"))


def _windows(items: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """Per item (item, item_id, words) the windows that the corpus could hold: where each starts and the
    places of its rarest words. A window with a word that the corpus lacks cannot occur."""
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    places = items.select("item", F.posexplode("words").alias("place", "term")).join(counts, "term", "left")
    seen = places.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("place", "n"))).alias("seen"))
    length = F.least(F.size("words"), F.lit(window))
    # Of windows with equal words, one says all: an item that repeats itself is looked up once, not once per repeat.
    each = F.transform(F.sequence(F.lit(0), F.size("words") - length), lambda s: F.slice("words", s + 1, length))
    distinct = items.select("item", F.posexplode(each).alias("start", "content")).groupBy("item", "content").agg(F.min("start").alias("start"))
    items = items.join(distinct.groupBy("item").agg(F.sort_array(F.collect_list("start")).alias("distinct")), "item")
    starts = F.transform("distinct", lambda s: F.struct(s.alias("start"), F.slice("seen", s + 1, length).alias("part")))
    possible = F.filter(starts, lambda w: F.forall(w["part"], lambda p: p["n"].isNotNull()))
    rarest = F.transform(possible, lambda w: F.struct(w["start"].alias("start"), F.slice(F.transform(F.array_sort(
        F.transform(w["part"], lambda p: F.struct(p["n"], p["place"]))), lambda p: p["place"]), 1, RARE_WORDS).alias("places")))
    return items.join(seen, "item").select("item", "item_id", "words", length.alias("length"), rarest.alias("windows")).where("size(windows) > 0")


def _aligned(index: DataFrame, items: DataFrame, slack: int) -> DataFrame:
    """(_key, item, shift, starts): the windows whose rare words occur in place, give or take ``slack``."""
    probes = stored(items.select("item", "words", F.explode(F.array_distinct(F.flatten("windows.places"))).alias("place"))
                    .select("item", "place", F.element_at("words", F.col("place") + 1).alias("term")), "probes")
    found = index.join(probes, "term").select("_key", "item", "place", (F.col("position") - F.col("place")).alias("shift"))
    if slack:  # a range of shifts twice the slack wide, each half covered twice, holds any match whole
        half = F.floor(F.col("shift") / (slack + 1)).cast("int")
        found = found.withColumn("shift", F.explode(F.array(half * (slack + 1), (half - 1) * (slack + 1))))
    shifts = found.groupBy("_key", "item", "shift").agg(F.collect_set("place").alias("found"))
    windows = F.transform(F.filter("windows", lambda w: F.forall(w["places"], lambda p: F.array_contains("found", p))), lambda w: w["start"])
    return shifts.join(items.select("item", "windows"), "item").select("_key", "item", "shift", windows.alias("starts")).where("size(starts) > 0")


def _indexed(docs: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    items = stored(benchmark.select("item_id", "text").distinct().select(F.xxhash64("item_id", "text").alias("item"), "item_id", words(F.col("text")).alias("words"))
                   .where("size(words) > 0"), "items")
    terms = stored(items.select(F.explode("words").alias("term")).union(items.sparkSession.createDataFrame([(END,)], "term string")).distinct().coalesce(1), "terms")
    index = stored(postings(docs, terms), "postings")
    return index, stored(_windows(items, index, window), "windows")


def proximity_matches(docs: DataFrame, benchmark: DataFrame, slack: int, window: int = WINDOW) -> DataFrame:
    """(doc_id, item_id) where the rarest words of some window of the item all occur within ``slack`` to
    twice ``slack`` words of their places: edited or reordered passages."""
    index, items = _indexed(docs, benchmark, window)
    found = _aligned(index, items, slack).join(items.select("item", "item_id"), "item").select("_key", "item_id").distinct()
    return found.join(index.where(F.col("term") == END).select("_key", "doc_id"), "_key").select("doc_id", "item_id").distinct()


def phrase_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_words``; ``n_hit``, the words inside any occurrence of a window
    of ``benchmark`` (item_id, text); ``items``, the item_ids with such a window. Other columns are
    ignored. Rows that share a doc_id, or have none, are each judged by their own text."""
    index, items = _indexed(docs, benchmark, window)
    candidates = stored(
        _aligned(index, items, 0).groupBy("_key", "item").agg(F.collect_list(F.struct("shift", "starts")).alias("places"))
        .join(items.select("item", "item_id", "words", "length"), "item")
        .groupBy("_key").agg(F.collect_list(F.struct("item_id", "places", "words", "length")).alias("candidates")), "candidates")
    text = stored(join_listed(with_key(docs).select("_key", "text"), candidates, "_key").select("_key", words(F.col("text")).alias("own"), "candidates"), "suspects")

    def occurrences(c: Column) -> Column:
        """Where the words of a candidate's windows stand in the text, one after the other."""
        return F.flatten(F.transform(c["places"], lambda p: F.transform(F.filter(p["starts"], lambda s: (s + p["shift"] >= 0) & (
            F.slice("own", F.greatest(s + p["shift"], F.lit(0)) + 1, c["length"]) == F.slice(c["words"], s + 1, c["length"]))), lambda s: s + p["shift"])))

    exact = text.select("_key", F.filter(F.transform("candidates", lambda c: F.struct(
        c["item_id"].alias("item_id"), c["length"].alias("length"), occurrences(c).alias("starts"))), lambda c: F.size(c["starts"]) > 0).alias("hits")).where("size(hits) > 0")
    spans = F.array_sort(F.flatten(F.transform("hits", lambda h: F.transform(h["starts"], lambda s: F.struct(s.alias("a"), (s + h["length"]).alias("b"))))))
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda acc, s: F.struct(
        F.greatest(acc["end"], s["b"]).alias("end"), (acc["n"] + F.greatest(s["b"] - F.greatest(acc["end"], s["a"]), F.lit(0))).alias("n")))["n"]
    hits = exact.select("_key", covered.cast("long").alias("n_hit"), F.array_distinct(F.transform("hits", lambda h: h["item_id"])).alias("items")).dropDuplicates(["_key"])
    sizes = index.where(F.col("term") == END).select("_key", "doc_id", F.col("position").cast("long").alias("n_words"))
    return sizes.join(hits, "_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast(benchmark.select(F.array("item_id")).schema[0].dataType)).alias("items"))
