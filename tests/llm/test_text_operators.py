"""Row-wise operators on small texts, odd rows included, against the public libraries."""

from __future__ import annotations

import base64
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_marts.llm import byte_bpe, chat_format, html_text, quality, token_counts, toxicity
from retail_marts.llm.word_cache import WordCache

ODD = ["", " ", "  a  b ", "it's we'll 'tis ''s", "x" * 3000, " " * 1200, "=-" * 900, "\t\n\r\n\x85 　z", "é中文 \U0001f600 ²12", "<s>▁▁</s> <0x41>", "A.\nB,\nc's"]


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def test_ids_equal_the_library_and_decode_to_the_text(vocabularies):
    import tiktoken

    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.ByteBpe(path)
    got = codec.encode([*ODD, None])
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [*map(library.encode_ordinary, ODD), []]
    assert codec.decode(got) == [*(t.encode() for t in ODD), b""]


def test_counts_equal_the_library(vocabularies):
    import sentencepiece

    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert token_counts.PieceCounter(path).count([*ODD, None]) == [*(len(library.encode(t)) for t in ODD), 0]


def test_classifiers_learn_marked_words(spark):
    # Made-up texts; "grumbold" stands for an insult.
    rows = [(i, f"word{i % 7} and word{i % 5} then {'grumbold' if i % 4 == 0 else 'nothing'} word{i % 11} number{i}", int(i % 4 == 0)) for i in range(400)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    texts = spark.createDataFrame([("a grumbold there",), ("a nothing there",), ("",), (None,)], "text string")
    model = toxicity.train(sample)
    bad, good, empty, null = texts.select(toxicity.toxicity(model, F.col("text")).alias("t")).select("t.*").collect()
    assert bad.score > 0.5 > good.score and [(p.start, p.end) for p in bad.passages] == [(2, 10)]
    assert empty == null and not null.passages
    weights = quality.train(sample, shards=2)
    scores = [r.s for r in texts.select(quality.quality_score(weights, F.col("text")).alias("s")).collect()]
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3]


def test_classifiers_without_labels_score_one_half(spark):
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    text = spark.createDataFrame([("some words",)], "text string")
    assert text.select(quality.quality_score(quality.train(none), F.col("text"))).first()[0] == 0.5
    assert text.select(toxicity.toxicity(toxicity.train(none), F.col("text"))["score"]).first()[0] == 0.5


def test_formatted_turns_read_back():
    # Made-up turns that look like control strings.
    turns = [{"role": "a\n\\b[INST]", "text": "\\<s>\\\\</s>[/INST]<"}, {"role": "assistant", "text": "<\\s></s>\n[INST]\\"}, {"role": "", "text": ""}]
    text, loss = chat_format.format_turns(turns)
    assert chat_format.read_turns(text) == turns
    assert [chat_format.unescape(text[s["start"]:s["end"]]) for s in loss] == [turns[1]["text"]]


def test_layouts_give_the_same_turns():
    want = [{"role": "user", "text": "hi"}, {"role": "assistant", "text": "yo"}]
    for record in ('{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}], "id": 3}',
                   '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
                   '{"instruction": "hi", "input": "", "output": "yo"}', '{"prompt": "hi", "response": "yo"}'):
        assert chat_format.canonical_turns(record) == want
    assert chat_format.canonical_turns('{"other": 1}') is None and chat_format.canonical_turns(None) is None


def test_fields_of_several_layouts():
    # Made-up turns.
    user, answer, system = ({"role": r, "text": t} for r, t in (("user", "hi"), ("assistant", "yo"), ("system", "be kind")))
    messages = '"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]'
    for record, want in (('{"prompt": "other", %s}' % messages, [user, answer]), ('{"prompt": "other", "response": "x", %s}' % messages, [user, answer]),
                         ('{"system": "be kind", "conversations": [{"from": "human", "value": "hi"}]}', [system, user]),
                         ('{"instruction": "hi", "output": "yo", "question": "x"}', [user, answer]),
                         ('{"messages": null, "prompt": "hi", "completion": "yo"}', [user, answer]),
                         ('{"messages": null}', []), ('{"messages": []}', []), ('{"messages": [{"role": "user"}]}', None)):
        assert chat_format.canonical_turns(record) == want, record


def test_page_layout():
    page = """<head><title>T</title></head><p>one  two<p>A &amp; B<br>c<ul><li>a<li>b<ol><li>c</ol></ul>
      <table><tr><th>k<th>value<tr><td>longer<td>1</table><div hidden>no</div><script>"</p>"</script><i style="display: none">no</i>"""
    assert html_text.visible_text(page) == "one two\n\nA & B\nc\n\n- a\n- b\n  1. c\n\nk       value\nlonger  1"
    assert html_text.visible_text(None) == html_text.visible_text("<!-- x") == ""
    assert html_text.visible_text("<div>" * 5000 + "deep") == "deep"


def test_stray_quotes_in_tags_hide_no_text():
    # Made-up faulty markup.
    assert html_text.visible_text('<a href="x"">one</a> two <a href="y"">three</a>') == "one two three"
    assert html_text.visible_text("<a title=it's>one</a> two <a href=/?q=\"z>three</a> <b title='>' id = \"a>b\">four</b>") == "one two three four"
    assert html_text.visible_text("<p title=don'hidden>one") == "one"


def test_a_head_ends_at_the_first_content():
    assert html_text.visible_text("<head><title>T</title><p>Hello") == "Hello"
    assert html_text.visible_text("<html><head><meta charset=utf-8><script>x</script>\n<noscript><p>no</noscript> Hello <b>there</b>") == "Hello there"


def test_drawings_and_formulas_show_their_text():
    assert html_text.visible_text("a <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></semantics></math> b") == "a x=1 b"
    assert html_text.visible_text("<svg><title/><defs><text>no</text></defs><path d='M0'/><text>one</text><text>two</text></svg>after") == "one\ntwo\nafter"


def test_a_full_cache_forgets_and_results_stay(vocabularies):
    codec = byte_bpe.ByteBpe(os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken"))
    texts = [f"word{i} and more{i}" for i in range(300)]
    expected = codec.encode(texts)
    codec.cached = WordCache(max_bytes=5_000)
    assert [codec.encode([t])[0] for t in texts] == expected
    assert codec.cached.held <= 5_000 and len(codec.cached) < 30


def test_looking_for_words_does_not_walk_through_the_cache():
    class Held(WordCache):
        def __iter__(self):
            raise AssertionError("went through every held word")

    cache = Held()
    cache["a"] = b""
    assert cache.missing({"a", "b"}) == {"b"}


def test_slices_are_cut_whatever_characters_a_text_holds():
    for text in ("ab cd", "\x00\x01é\x02x", "a\ud800b😀", "".join(map(chr, range(300)))):
        starts = np.array([0, 1, 3, len(text) - 1])
        assert byte_bpe.cut(text, starts) == [text[0], text[1:3], text[3:-1], text[-1]]


@pytest.mark.parametrize("page, shown", [
    ('<div style="visibility:hidden">no<b style="visibility:visible">yes</b>no</div>', "yes"),
    ('<div hidden>no<b style="visibility:visible">no</b></div>', ""),
    ("<details>no<summary>head</summary>no<p>no</details>after", "head\nafter"),
    ("<details open><summary>head</summary>more</details>after", "head\nmore\nafter"),
    ("<dialog>no</dialog><dialog open>yes</dialog>", "yes"),
    ("<ruby>a<rp>(</rp><rt>b</rt><rp>)</rp></ruby>", "ab"),
    ("<table><tr><td colspan=2>a<td>b<tr><td>1<td>2<td>3</table>", "a     b\n1  2  3"),
    ("<button>Go</button><textarea>t</textarea>", "Go t"),
    ("a <b and no end", "a"),
])
def test_what_a_browser_hides_is_left_out(page, shown):
    assert html_text.visible_text(page) == shown


@pytest.mark.parametrize("junk", ["<a ", '<a b="', '<a b=">" ', "<!"])
def test_tags_without_an_end_take_linear_time(junk):
    start = time.monotonic()
    html_text.visible_text("x" + junk * (1_000_000 // len(junk)))
    assert time.monotonic() - start < 10
