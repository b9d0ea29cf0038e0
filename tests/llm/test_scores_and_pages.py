"""Pages, insults and labels here are made up for the tests."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorelens.llm import html_text, quality, toxicity
from scorelens.llm.labels import fold
from tests.llm.rows import ODD_TEXTS, documents, words

PAGE = (
    "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/x'>Menu</a></ul></nav>"
    "<div class=\"ad\">Buy this</div><article><h1>A  title</h1><p><b>First &amp; best<br><p>Second\n line</p></article>"
    "<footer>&copy; all</footer></body>"
)


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "plain &lt;text&gt;"), (5, "x", "<nav>only a menu</nav>")]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts == {1: "A title\nFirst & best\nSecond line", 2: "", 3: "", 4: "plain <text>", 5: ""}
    assert all(r.n_chars == len(r.text) for r in found)


def test_main_text_of_pages_without_one_plain_article():
    a, b, c = (" ".join(words(i, 60)) for i in range(3))
    ad, menu = '<div class="ad">x</div>', "<div><ul>" + "".join(f"<li>Menu {i}</li>" for i in range(9)) + "</ul></div>"
    assert html_text.main_text('<div><p>A</p><div class="ad">x</div><p>B</p></div>') == "A\nB"
    for tag in ("div", "main", "section", "ARTICLE"):
        text = f"<{tag}><h1>Title</h1><p>{a}</p>{ad}<p>{b}</p>{ad * 3}<form>y</form><p>{c}</p><p>End.</p></{tag}>"
        page = f"<html><body>{menu}{text}{menu}</body></html>"
        assert html_text.main_text(page) == "\n".join(["Title", a, b, c, "End."])
    parts = f"<main><section><p>{a}</p></section><aside>z</aside><section><p>{b}</p></section></main>"
    assert html_text.main_text(menu + parts) == f"{a}\n{b}"
    comment = f'<article class="comment"><p>{c}</p></article>'
    assert html_text.main_text(f'<article class="post comments-open"><p>{a}</p>{comment}</article>{comment}') == a


def test_toxic_clauses_and_their_context():
    grammar = toxicity.ToxicGrammar({"blorb": 0.9})
    score = lambda text: grammar.score(text, grammar.finder())
    assert score("") == score("a kind sentence, nothing else.") == score("unblorb") == 0
    assert score("you blorbhead") > score("some blorbs") > score("not blorbs") > 0
    assert score("they said blorbs") < score("they see blorbs")
    assert score("I will kill you") > 0.3 and score("kill the process") == 0


def test_matches_of_shared_stems_add_up():
    grammar = toxicity.ToxicGrammar({}, {"blor": toxicity.SharedStem(0.0, 2.5, 0.003)})
    score = lambda text: grammar.score(text, grammar.finder())
    filler = "some harmless words. " * 60
    assert score(filler) == 0 and score(filler + "a blorish day") < 0.3 < score(filler + "blorish blorhead. Blorb")
    assert score(filler + "not blorish. They said blorhead") < score(filler + "so blorish. They see blorhead")


def test_held_out_toxic_texts_are_found_in_every_language(spark):
    docs, labels = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where(~held_out)))
    rows = scored.join(labels.where(held_out), "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    shares = {(r.lang, r.toxic): r.found for r in rows.where("lang is not null").groupBy("lang", "toxic").agg(F.avg("predicted").alias("found")).collect()}
    assert len(shares) == 8
    assert all(found >= 0.9 if toxic else found <= 0.05 for (_, toxic), found in shares.items()), shares


def test_classifiers_score_every_row(spark):
    good = [" ".join(words(i, 80)) for i in range(40)]
    bad = [" ".join(f"{w.upper()}!!" for w in words(i, 80)) + " zorgling fool" for i in range(40)]
    docs = documents(spark, [*good, *bad, *ODD_TEXTS])
    labels = spark.createDataFrame([(i, int(i < 40), int(i >= 40)) for i in range(80)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(rows) == 80 + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows.values())
    assert sum(rows[i].predicted == int(i < 40) for i in range(80)) >= 76
    assert rows[80].score == rows[81].score
    none = quality.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).count() == len(rows)


def test_long_texts_are_judged_by_all_of_their_text():
    good, bad = (" ".join(words(i, 40_000)) for i in (1, 2))
    model = quality.CompressionModel(good.encode()[:200_000], bad.upper().encode()[:200_000])
    short, long = (" ".join(words(3, n)) for n in (1_000, 400_000))
    # The beginning says little about what follows.
    texts = pa.array([short, long, long.upper(), short + long.upper()])
    features = model.features(texts)
    assert (features[1] > 0.8 * features[0]).all() and (features[0] > 0).all()
    assert (features[2] < -0.8 * features[0]).all() and (features[3] < -0.8 * features[0]).all()


def test_names_of_text_blocks_drop_no_text():
    page = (
        '<article><div class="entry-header"><h1>Title</h1></div><h2 id="related-work">Related work</h2>'
        '<p class="social-policy">On social policy, <span class="comment">as noted</span>, more.</p>'
        '<div class="site-header">Shop</div><div class="related-posts"><p>Other</p></div></article>'
    )
    assert html_text.main_text(page) == "Title\nRelated work\nOn social policy, as noted, more."


@pytest.mark.parametrize("part", ['<p title="x>word ', "<p title='", '<p a="b" c=\'', "<!", "<p ", "<", "<div><p>a b</p>", "<!--"])
def test_time_for_broken_pages_grows_with_their_length(part):
    began = time.perf_counter()
    html_text.main_text("<p>start</p>" + part * (1_000_000 // len(part)))
    assert time.perf_counter() - began < 5


def test_unclosed_quotes_end_with_their_tag():
    assert html_text.main_text("<p title='it\"s'>one</p><p class=\"x>two</p><p>three</p>") == "one\ntwo\nthree"
