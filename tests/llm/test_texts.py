"""Languages, toxicity, personal data, page texts and nearest vectors on rows made up for the test."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cobuy.llm.languages import fit_languages, predict_languages
from cobuy.llm.personal_data import KINDS, personal_data
from cobuy.llm.toxicity import ToxicityGrammar, fit_toxicity, score_toxicity
from cobuy.llm.vectors import nearest_vectors
from cobuy.llm.web_pages import page_texts, visible_text

WORDS = {
    "en": "the of and that with from which this there would should house water",
    "de": "der und die nicht eine auch werden durch haben zwischen haus wasser",
    "fr": "les des est dans pour une avec mais leurs toujours maison eau",
    "es": "los que una con para por pero como siempre entre casa agua",
}


def test_languages_by_family(spark):
    draw = random.Random(1)
    rows = [(k, " ".join(draw.choices(WORDS[lang].split(), k=30)), lang)
            for k, lang in enumerate(draw.choices(list(WORDS), k=400))]
    rows += [(1000, None, "en"), (1001, "", None), (1002, "12 -- 3!", "de"), (1003, "WATER from the house", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("own"))
    found = predict_languages(docs, fit_languages(docs, F.col("doc_id") % 2 == 0)).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    told = {r.doc.doc_id: r.lang_pred for r in found}
    assert all(told[k] == lang for k, _, lang in rows[:400])
    assert [told[k] for k in range(1000, 1004)] == ["und", "und", "und", "en"]
    nothing = fit_languages(docs, F.lit(False))
    assert {r.lang_pred for r in predict_languages(docs, nothing).collect()} == {"und"}


def test_grammar_weighs_clauses():
    # Made-up sentences.
    grammar = ToxicityGrammar(["idiot"])
    threat, harmless = (grammar.score(grammar.evidence(t)) for t in ("I will kill you", "kill the process"))
    assert threat > 0.7 > 0.3 > harmless
    aimed, plain, denied, said = map(grammar.evidence, (
        "You are an idiot.", "What an idiot", "you are not an idiot", "he wrote: fine. She called you idiot"))
    assert aimed > plain > 0 and denied < aimed and said < aimed
    assert grammar.evidence("You are kind. Nice idiom") == grammar.evidence(None) == 0
    assert grammar.evidence("I will hurt you") == grammar.evidence("you, I will hurt") > 5 * grammar.evidence("it may hurt the process")
    assert grammar.evidence("He said that you are an idiot") < aimed
    assert grammar.evidence("you idiot. " * 100) == grammar.evidence("you idiot. " * 3)  # length alone adds nothing


def test_toxicity_learns_stems(make_docs, spark):
    draw = random.Random(2)
    text = lambda bad: " ".join(draw.choices("lorem ipsum dolor sit amet tempor".split(), k=20) + ["grobnak" + draw.choice("aeiou")] * bad)
    docs = make_docs([(k, text(k % 5 == 0)) for k in range(600)] + [(1000, None), (1001, "")])
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(0, 600, 2)] + [(7, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((scores[k] >= 0.7) == (k % 5 == 0) for k in range(600))
    assert scores[1000] == scores[1001] < 0.5
    score_toxicity(docs, fit_toxicity(docs, labels.where("doc_id < 0"))).collect()


def _base_spans(text):
    digits = lambda t: re.sub("[^0-9]", "", t)
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    formats = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+){3}", lambda t: all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and luhn(digits(t))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    )
    return sorted((m.start(), kind, m.end()) for kind, (pattern, good) in enumerate(formats)
                  for m in re.finditer(pattern, text) if good(m[0]))


def test_personal_data_formats(make_docs):
    # Made-up addresses and numbers, and random strings of the characters that matter.
    draw = random.Random(3)
    texts = ["é😀 a.b@c.de_x@y.z 1.2.3.4.5.6.7.8 and 4111 1111-1111 1111", "+1 (555) 123-4567, 0001.2.3.256 1.2.3.4444",
             "@a.b a@b a@b.c@d.e", "7" * 60_000 + ".1.2.3", "a" * 60_000, "+1" + " " * 20_000, None, ""]
    texts += ["".join(draw.choices("0011224 .-+()@ab_é", k=80)) for _ in range(400)]
    found = {r.doc_id: r for r in personal_data(make_docs(list(enumerate(texts)))).collect()}
    for k, text in enumerate(texts):
        base = [(s.start, s.kind, s.end) for s in found[k].base]
        assert base == _base_spans(text or ""), text[:100]
        spans = [(s.start, s.kind, s.end) for s in found[k].spans]
        assert [s for s in spans if KINDS[s[1]] != "number"] == base
    assert personal_data(make_docs([(1, "x")]).where("doc_id > 1")).count() == 0


@pytest.mark.parametrize("word", ["so", "call"])
def test_personal_data_in_other_written_forms(make_docs, word):
    # Made-up numbers and addresses; most phones have no '+'.
    draw = random.Random(5)
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    forms = [lambda: f"({digits(3)}) 555-{digits(4)}", lambda: f"{digits(3)}.555.{digits(4)}", lambda: f"{digits(3)} 555 {digits(4)}",
             lambda: f"ann{digits(1)} [at] mail [dot] org"]
    wanted = {k: forms[k % 4]() for k in range(600)}
    rows = [(k, f"lorem {word} {text} ipsum") for k, text in wanted.items()]
    rows += [(1000 + k, f"lorem +1 ({digits(3)}) 555-{digits(4)} ipsum ann@mail.org") for k in range(100)]
    rows += [(2000 + k, f"on 20{digits(2)}-0{digits(1)}-1{digits(1)} key a{digits(9)}f or {digits(8)} apples") for k in range(300)]
    rows += [(3000, "lorem (212) 555-0101 (212) 555-0102 ipsum")]
    found = {r.doc_id: [s.text for s in r.spans] for r in personal_data(make_docs(rows)).collect()}
    assert all(found[k] == [text] for k, text in wanted.items())
    assert not any(found[k] for k in range(2000, 2300))
    assert found[3000] == ["(212) 555-0101", "(212) 555-0102"]


def test_visible_text(spark):
    html = """<!doctype html><head><title>no</title><style>p{}</style></head><body><h1>Big &amp; bold</h1>
      <p>One <b>two</b>\n three<p hidden>no<p>Four<br>five<script>"</p>no"</script>
      <ul><li>a<li>b<ol><li>c<li>d</ol></ul><div style="display: none">no<div>no</div></div><!-- no -->
      <table><tr><th>Name<th>No<tr><td>Ann Lee<td>7<tr><td>Bo<td>12</table><pre>x\n  y</pre>end"""
    assert visible_text(html) == (
        "Big & bold\n\nOne two three\n\nFour\nfive\n\n- a\n- b\n  1. c\n  2. d\n\n"
        "Name     No\nAnn Lee  7\nBo       12\n\nx\n  y\n\nend")
    odd = [None, "", "<", "a < b > c", "<p", "</div></p>x", "<td>cell", "<a href='x>y", "<div>" * 5000 + "deep", "&#0;&nope;"]
    pages = spark.createDataFrame(list(enumerate(odd)), "page_id long, html string").withColumn("text", F.lit(1))
    found = {r.page_id: r.text for r in page_texts(pages).collect()}
    assert (found[0], found[1], found[3], found[5], found[6], found[8]) == ("", "", "a < b > c", "x", "cell", "deep")


def test_head_without_end_tag():
    assert visible_text("<html><head><title>T</title><p>Hello") == "Hello"
    assert visible_text("<head>\n<meta charset=utf-8><style>p{}</style>\nHello <b>you</b>") == "Hello you"
    assert visible_text("<head><link rel=x><script>no</script><noscript>no</noscript></head>yes") == "yes"


def test_only_attributes_hide():
    shown = ["title='a hidden gem'", 'class="card hidden wide"', "data-x='style=display:none'", "style='backface-visibility: hidden'"]
    assert [visible_text(f"<a {a}>text</a>") for a in shown] == ["text"] * 4
    unseen = ["hidden", "HIDDEN", "id=x hidden=''", "class=a style='color:red; Display : none'", "style=visibility:hidden"]
    assert [visible_text(f"<a {a}>text</a>") for a in unseen] == [""] * 5


def test_text_in_fields_and_drawings():
    assert visible_text("Note: <textarea name=a>one <b>\n two</textarea> end") == "Note: one <b>\n two end"
    drawing = """<p>a<svg viewBox="0 0 9 9"><title/><defs><text>no</text></defs><style>no</style><path d="M0"/>no
      <g><text x=1>Jan</text><text x=2>Feb <tspan>7</tspan></text></g><text hidden>no</text></svg>b"""
    assert visible_text(drawing) == "a Jan Feb 7 b"
    assert visible_text("<div hidden><svg><text>no</text></svg></div><svg/>yes") == "yes"


@pytest.mark.parametrize("shard_rows", [10_000, 700])
def test_nearest_vectors(spark, monkeypatch, shard_rows):
    monkeypatch.setattr("cobuy.llm.vectors.SHARD_ROWS", shard_rows)
    monkeypatch.setattr("cobuy.llm.vectors.QUERY_ROWS", shard_rows // 100)  # 7: several blocks of queries
    x = np.random.default_rng(4).normal(size=(2000, 16)).round(3)
    x[500:900] = x[500]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    bad = [(3000, None), (3100, [0.0] * 16), (3200, [float("nan")] * 16), (3300, [None] + [1.0] * 15), (3400, [])]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 2000, 100))
    hits = 0
    for query, found in got.items():
        far = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(2000), far)) if k != query][:10]
        assert [r for r, _, _ in sorted(found)] == list(range(1, 11))
        assert all(abs(score - far[k]) < 1e-12 for _, k, score in found)
        hits += len({k for _, k, _ in found} & set(best))
        if query in (500, 600, 700, 800):
            assert [k for _, k, _ in sorted(found)] == best
    assert hits >= 0.95 * 200
    three = vectors.where("vec_id < 3 or vec_id = 3000")
    assert nearest_vectors(three, three.where("vec_id = 0")).count() == 2


@pytest.mark.parametrize("size", [1e20, 1e200])
def test_nearest_vectors_of_any_size_and_length(spark, size):
    x = np.random.default_rng(6).normal(size=(60, 4))
    x[::3] *= size
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(100 + k, [float(k + 1)] * 3) for k in range(5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(vectors, vectors).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    for k in range(60):
        far = np.array([np.hypot.reduce(v - x[k]) for v in x])
        best = [i for i in np.lexsort((np.arange(60), far)) if i != k][:10]
        found = [i for _, i in sorted(got[k])]
        assert len(found) == 10 and sorted(far[found].tolist()) == pytest.approx(far[best].tolist(), rel=1e-9)
    assert {i for _, i in got[102]} == {100, 101, 103, 104}


def test_merged_cells_keep_columns_aligned():
    table = "<table><tr><th colspan=2>Name<th>No<tr><td rowspan=2>Ann<td>Lee<td>7<tr><td>Bo<td>12<tr><td>x<td>y<td>z</table>"
    assert visible_text(table).split("\n") == ["Name       No", "Ann   Lee  7", "      Bo   12", "x     y    z"]


@pytest.mark.parametrize("piece", ["<div>a", "<a ", "<ul><li>a", "<tr><td>a", "<!-- ", "<font>", '<a title="x>'])
def test_long_pages_take_time_in_proportion(piece):
    start = time.process_time()
    visible_text(piece * 60_000 + "</b>" * 1000)
    assert time.process_time() - start < 30


def test_texts_with_many_addresses(make_docs):
    text = "a@b.cd 10.0.0.1 " * 4000
    start = time.monotonic()
    (found,) = personal_data(make_docs([(1, text)])).collect()
    assert [(s.start, s.end) for s in found.base[:3]] == [(0, 6), (7, 15), (16, 22)] and len(found.base) == 8000
    assert time.monotonic() - start < 60
