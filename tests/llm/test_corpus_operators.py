"""Operators over whole tables against brute force, on small tables with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retail_marts.llm.decontamination import phrase_matches, proximity_matches
from retail_marts.llm import embedding_dedup
from retail_marts.llm.embedding_dedup import MultiIndex, near_duplicate_vectors
from retail_marts.llm.jaccard_join import near_duplicates
from retail_marts.llm.sharding import balanced_shards


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with exact and near copies; NULL, empty and short ones; columns that operators use too."""
    rng = random.Random(5)
    base = [" ".join(rng.choice("the of And tree river stone Blue cold wind é9".split()) + str(rng.randrange(30)) for _ in range(60)) for _ in range(30)]
    texts = base + [base[0]] * 12 + [re.sub(r"^\S+", f"edit{i}", base[1]) for i in range(12)] + [None, None, "", "", "two words", "two words", "!!", "x " * 4000]
    rows = [(i, t, "a", 0, 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, n int, member double")


def _groups(ids, linked):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for r in docs.collect():
        w = re.findall(r"[^\W_]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a != b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    group = _groups(sets, linked)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert got == {i: (group[i], sum(a == i for a, _ in linked)) for i in sets}


def test_phrases_equal_brute_force(spark, docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    items = [(1, " ".join(texts[0].split()[5:25])), (2, " ".join(texts[2].split()[:10]) + " unseen"), (10, "two, words"), (4, ""), (5, None), (6, "nowhere")]
    got = {r.doc_id: r for r in phrase_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in texts.items():
        w, hit, found = words(text), set(), set()
        for item, said in items:
            v = words(said or "")
            n = min(10, len(v))
            for s in range(len(v) - n + 1 if v else 0):
                for k in range(len(w) - n + 1):
                    if w[k:k + n] == v[s:s + n]:
                        hit.update(range(k, k + n)), found.add(item)
        assert (got[i].n_words, got[i].n_hit, set(got[i]["items"])) == (len(w), len(hit), found), i


def test_repeated_rows_and_shared_ids_are_judged_by_text(spark, tmp_path):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(40)) for w in ("tree", "river", "stone", "wind"))
    rows = [(1, one), (1, one), (2, two), (3, two + " more"), (3, three), (None, three), (None, four), (5, None), (5, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(kept.collect(), key=str) == sorted([(1, one), (2, two), (3, three), (None, four), (5, None), (6, None)], key=str)
    spark.createDataFrame([(1, three[:90]), (2, four[:90])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(clean.collect(), key=str) == sorted([r for r in rows if r[1] not in (three, four)], key=str)


def test_passages_in_rows_without_an_id_or_with_a_shared_one(spark):
    docs = spark.createDataFrame([(None, "x a b c y"), (None, "other"), (4, "a b c"), (4, "else here"), (5, None)], "doc_id long, text string")
    item = spark.createDataFrame([(7, "a b c")], "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit) for r in phrase_matches(docs, item).collect()]
    assert sorted(got, key=str) == sorted([(None, 5, 3), (None, 1, 0), (4, 3, 3), (4, 2, 0), (5, 0, 0)], key=str)
    assert {r.doc_id for r in proximity_matches(docs, item, 0).collect()} == {None, 4}


def test_an_edited_passage_is_a_proximity_match(spark):
    docs = spark.createDataFrame([(1, "a b c extra d e f g h i j k"), (2, "k j i h g f e d c b a"), (3, "other")], "doc_id long, text string")
    item = spark.createDataFrame([(7, "a b c d e f g h i j")], "item_id long, text string")
    assert {r.doc_id for r in proximity_matches(docs, item, 2).collect()} >= {1}
    assert phrase_matches(docs, item).where("n_hit > 0").count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 8))
    x = np.concatenate((x, x[:15] + rng.normal(scale=0.1, size=(15, 8)), x[:3], x[3:5] * 1e-200, x[5:7] * 1e200))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(100, None, 0), (101, [0.0] * 8, 0), (102, [float("nan")] * 8, 1), (103, [None] * 8, 1), (104, x[0].tolist(), None)]
    unit = x / np.abs(x).max(axis=1)[:, None]
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = [(a, b) for a in range(len(x)) for b in range(len(x)) if a != b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    group = _groups([r[0] for r in rows], linked)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {i: (sum(a == i for a, _ in linked), group[i], group[i] == i) for i in group}


def test_cells_are_visited_nearest_first():
    rng = np.random.default_rng(1)
    sample = rng.normal(size=(300, 6))
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    index = MultiIndex.fit(sample, embedding_dedup.ROWS_PER_CELL * 49, 0.93, 0.98)
    assert len(index.left) == 7 and 1 <= index.visits <= 49
    a, b = index._distances(sample)
    total = (a[:, :, None] + b[:, None, :]).reshape(len(sample), -1)
    for visits in (1, 5, 49):
        visited = np.take_along_axis(total, index.cells(sample, visits).astype(int), 1)
        assert np.allclose(visited, np.sort(total, axis=1)[:, :visits])
    assert len(set(index.cells(sample[:1], 49)[0])) == 49
    assert embedding_dedup.codewords(1_600_000_000) == 632


def test_every_length_of_vectors_has_an_index_and_recall_is_kept(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "ROWS_PER_CELL", 40)
    rng, rows = np.random.default_rng(2), []
    for length, n in ((16, 1200), (5, 3), (8, 300)):
        x = rng.normal(size=(n // 3, length))
        x = np.concatenate((x, x + rng.normal(scale=0.25, size=x.shape) * np.abs(x).mean(), x[: n // 3]))
        rows += [(len(rows) + i, v.tolist(), 0) for i, v in enumerate(x)]
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    for length in (16, 5, 8):
        ids = [r[0] for r in rows if len(r[1]) == length]
        unit = np.array([rows[i][1] for i in ids])
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
        found = np.array([got[i] for i in ids])
        assert (found <= links).all() and found.sum() >= 0.95 * links.sum() > 0


def test_near_copies_of_two_texts_with_one_id(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(60)) for w in ("tree", "river"))
    rows = [(7, one), (7, two), (3, one + " more"), (5, two + " more"), (None, two), (9, "something else")]
    got = sorted((tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted([(7, 3, 1), (7, 5, 2), (3, 3, 1), (5, 5, 2), (None, 5, 2), (9, 9, 0)], key=str)


def test_one_word_repeated_thousands_of_times(spark):
    docs = spark.createDataFrame([(1, "x " * 20_000), (2, "y x x")], "doc_id long, text string")
    item = spark.createDataFrame([(7, "x " * 400)], "item_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_hit) for r in phrase_matches(docs, item).collect()} == {1: (20_000, 20_000), 2: (3, 0)}


def test_shards_are_even_and_keep_copies_together(docs):
    rows = balanced_shards(docs, shards=4).collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert sorted(r.doc_id for r in rows) == list(range(docs.count()))
    assert len({r.shard for r in rows if r.doc_id in {0, *range(30, 42)}}) == 1


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == phrase_matches(none, items).count() == balanced_shards(none).count() == 0
    assert phrase_matches(docs, items).agg(F.sum("n_hit")).first()[0] == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
