"""Secret scans, collocations and Merkle manifests against plain recomputations on small rows."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from retail_marts.llm import collocations, merkle, secret_scan

DOCS = "doc_id long, lang string, text string"


def _random_string(rng: random.Random, size: int = 24) -> str:
    return "".join(rng.choices(string.ascii_letters + string.digits, k=size))


def _identifier(rng: random.Random) -> str:
    words = ["customer", "order", "total", "price", "update", "handler", "index", "value", "stream", "reader", "column", "payment"]
    return "_".join(rng.sample(words, 3))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)  # made-up strings, no real credentials
    rows = [(_random_string(rng), 1) for _ in range(400)] + [(_identifier(rng), 0) for _ in range(400)]
    return secret_scan.train(spark.createDataFrame(rows, "value string, random int"))


def _scan(spark, model, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = docs.select("doc_id", secret_scan.secrets(model, F.col("text")).alias("s")).orderBy("doc_id").collect()
    return [[tuple(s) for s in r.s] for r in rows]


def test_random_strings_are_told_from_identifiers(model):
    rng = random.Random(2)
    unseen = secret_scan.log_ratios(model, [_random_string(rng) for _ in range(300)])
    ordinary = secret_scan.log_ratios(model, [_identifier(rng) for _ in range(300)])
    assert (unseen >= 12).mean() > 0.98 and (ordinary < 12).all()


def test_known_formats_are_reported_where_they_stand(spark, model):
    # Made-up credentials.
    assert _scan(spark, model, ['é API_KEY = "abcdefgh1234"', "token: short, token=secret=abcdefghijkl", "AKIAABCDEFGHIJKLMN AKIA1"]) == [
        [("assign", 2, 25)], [("assign", 14, 39)], [("access", 0, 18)]]
    assert _scan(spark, model, ["x0123456789abcdef0g", "token=0123456789abcdef", "ſecret=abcdef.ghijklm"]) == [
        [("hex", 1, 18)], [("assign", 0, 22), ("hex", 6, 22)], []]


def test_random_strings_are_reported_outside_known_formats(spark, model):
    value = _random_string(random.Random(3))
    found = _scan(spark, model, [f"see {value} or customer_order_total", f"password={value}", None, "", " " * 5000])
    assert found == [[("random", 4, 28)], [("assign", 0, 33)], [], [], []]


def test_without_training_strings_only_known_formats_count(spark):
    model = secret_scan.train(spark.createDataFrame([], "value string, random int"))
    assert _scan(spark, model, ["q8Zr4TnX0pLw7VbY2kHs", "token=abcdefghijkl"]) == [[], [("assign", 0, 18)]]


def test_training_strings_come_from_known_formats_and_other_identifiers(spark):
    docs = spark.createDataFrame([("token=abcdefghijkl customer_id short",), ("token=abcdefghijkl",), (None,)], "text string")
    assert sorted(map(tuple, secret_scan.labelled_strings(docs).collect())) == [("abcdefghijkl", 1), ("customer_id", 0)]


def _plain_collocations(rows, min_count, top):
    f, n, out = defaultdict(Counter), Counter(), []
    for _, lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        covered = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * counts[q]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(4)
    words = ["New", "york", "the", "The", "city", "of", "a", "É", "日本", "x\x0b", "b.", "c!", "\t"]
    rows = [(i, rng.choice(["en", None, "und", "fr"]), " ".join(rng.choices(words, weights=range(13, 0, -1), k=rng.randrange(60)))) for i in range(300)]
    rows += [(900, "en", None), (901, None, ""), (902, "en", "... \n"), *[(903 + i, "de", "so la la") for i in range(12)]]
    docs = spark.createDataFrame(rows, DOCS)
    got = collocations.collocations(docs, min_count=10, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == _plain_collocations(rows, 10, 40)


def test_long_pieces_count_every_phrase_once(monkeypatch):
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 4)
    words = [f"w{i}".encode() for i in range(11)]
    seen = [tuple(run[i:i + k]) for run, begin in collocations._runs(b" ".join(words)) for k in (1, 2, 3) for i in range(min(begin, len(run) - k + 1))]
    assert sorted(seen) == sorted(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(12 - k))


def test_counts_beyond_64_bits_divide_exactly(spark):
    a, l, r = 3_000_000_007, 4_000_000_009, 5_000_000_029
    row = spark.createDataFrame([(a, l, r)], "n long, x long, y long").select(collocations._cut(1, "x", "y").alias("c")).first()
    assert row.c.score == 1_000_000 * a * a // (l * r)


def test_no_documents_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).collect() == []


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def test_every_leaf_proves_the_root_whatever_the_block_size(spark):
    rows = [(i, lang, f"text {i}") for lang, n in (("en", 19), (None, 8), ("fr", 1), ("é", 5)) for i in range(n)]
    rows += [(3, "en", "text 3"), (None, "en", None)]  # a repeated row, and one without an id
    leaves = spark.createDataFrame(rows, DOCS).select("*", merkle.row_digest("doc_id", "lang", "text").alias("leaf"))
    plain = defaultdict(list)
    for doc_id, lang, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        plain[lang].append(_hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text))))
    subroots = {lang: _root(plain[lang]) for lang in (None, "en", "fr", "é")}
    root = _root(list(subroots.values()))
    for height in (1, 2, 12):
        got = merkle.manifest(leaves, "lang", ["doc_id"], height).withColumn("folded", merkle.folded(F.col("leaf"), F.col("witness"))).collect()
        assert len(got) == len(rows)
        assert all(r.root == root and r.folded == root and r.subroot == subroots[r.lang] for r in got)


def test_a_changed_row_no_longer_verifies(spark):
    docs = spark.createDataFrame([(i, "en", "t") for i in range(6)], DOCS)
    leaves = docs.select("*", merkle.row_digest("doc_id", "text").alias("leaf"), merkle.row_digest("doc_id", F.lit("u")).alias("claimed"))
    assert not merkle.manifest(leaves, "lang", ["doc_id"]).where(merkle.folded(F.col("claimed"), F.col("witness")) == F.col("root")).count()


def test_an_empty_dataset_has_no_manifest(spark):
    leaves = spark.createDataFrame([], DOCS).withColumn("leaf", F.lit("x"))
    assert merkle.manifest(leaves, "lang", ["doc_id"]).collect() == []
