"""Main text of pages: parsing, fresh invented pages, and a page written for the test."""

from __future__ import annotations

import time

import numpy as np
import pytest

from orderlake.llm import page_text
from orderlake.llm.page_blocks import page_blocks, training_page
from orderlake.llm.page_text import BlockLabeller, extract_main_text, padded, trained_labeller

PAGE = """<!DOCTYPE html><html><head><title>Title of the page</title><style>p{margin:0}</style>
<script>var t="</p><article>no</article>";</script></head><body>
<div class="cookie-notice">We use cookies to improve this site. <button>Accept</button></div>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- <p>hidden</p> -->
<article><h1>Heading &amp; more</h1><p>First <b>para</b>graph\n  of&nbsp;the text<br>goes on.<p>Second &#233;&#x4e00; one.</p>
<div class="ad">Buy now, sponsored offer of the day.</div><ul><li>An item</li></ul></article>
<aside class="sidebar"><h3>Related</h3><a href="/c">Another story</a></aside>
<section id="comments"><p>Nice article, said a reader.</p></section>
<footer>&copy; example.com all rights reserved</footer></body></html>"""
MAIN = "Heading & more First paragraph of the text goes on. Second é一 one. An item"


def test_blocks():
    texts = [b.text for b in page_blocks(PAGE)]
    assert [t for t in texts if t in MAIN] == ["Heading & more", "First paragraph of the text", "goes on.", "Second é一 one.", "An item"]
    assert not any("hidden" in t or "margin" in t or "var" in t for t in texts)
    assert [b.text for b in page_blocks("<p>cut off <b>here")] == ["cut off here"]
    assert [b.text for b in page_blocks("a < b <script>x")] == ["a < b"]
    assert page_blocks("") == []


def test_images_stand_within_a_line():
    found = page_blocks('<p>word<img src="a.png">. un<picture><source srcset="b"><img></picture>til <video></video>end</p>')
    assert [b.text for b in found] == ["word. until", "end"]


STORY = [
    "The council met on Tuesday to discuss the new bridge across the river, which has been planned for many years.",
    "Work will begin in spring, said the mayor, and should be finished within two years if the weather allows.",
    "Residents had asked for a footpath as well; the plan now includes one on each side.",
]


@pytest.mark.parametrize(
    "names",
    [None, ("x12", "c-body9", "q7", "z"), ("kopfzeile", "inhalt", "seitenleiste", "fusszeile"), ("css-1x2y", "css-9k", "css-77q", "css-0z"), ("menu", "content", "related", "footer")],
)
def test_pages_are_read_by_structure(names):
    """A page made up for the test: its article is found whatever its parts are called."""
    menu, main, more, foot = (f'<div class="{n}">' for n in names) if names else ["<div>"] * 4
    page = f"""<html><head><title>Bridge</title></head><body>{menu}<a href="/">Start</a> <a href="/n">News</a> <a href="/s">Sport</a></div>
    {main}<h1>New bridge</h1><p>{STORY[0]}</p><p>{STORY[1]}</p><img src="x.png"><p>{STORY[2]}</p></div>
    {more}<h3>More</h3><ul><li><a href="/1">Another story</a></li><li><a href="/2">A third story</a></li></ul></div>
    {foot}Imprint and contact</div></body></html>"""
    blocks = page_blocks(page)
    (found,) = trained_labeller().label([blocks])
    assert [b.text for b, kept in zip(blocks, found) if kept] == ["New bridge", *STORY]


@pytest.mark.parametrize("page", ["<a " * 350_000, '<x "' * 250_000, "<!" * 500_000, "<div>" * 100_000 + "text", "<div>" * 50_000 + "</span></p>" * 50_000 + "text"])
def test_broken_markup_takes_linear_time(page):
    started = time.process_time()
    assert len(page_blocks(page)) == 1
    assert time.process_time() - started < 10


def test_long_pages_are_read_in_parts(monkeypatch):
    """The labels do not depend on where a page is cut for reading."""
    blocks = training_page(np.random.default_rng(5))[0] * 9
    model = trained_labeller()
    x, mask = padded([blocks])
    whole = model.chances(x, mask)[:, 0]
    monkeypatch.setattr(page_text, "PART", 7)
    assert model.long_page(blocks) == pytest.approx(whole, abs=1e-4)


def test_every_word_counts():
    """A word in the middle of a long block changes what the labeller sees."""
    filler = "word " * 200
    x, _ = padded([page_blocks(f"<p>{filler}{middle} {filler}</p>") for middle in ("word", "sponsored")])
    assert (x[:, 0] != x[:, 1]).sum() >= 2


def test_gradients():
    """Back-propagation through time against differences."""
    rng = np.random.default_rng(0)
    x, mask = padded([training_page(rng)[0][:6], training_page(rng)[0][:3]])
    target = (rng.random(mask.shape[:2]) > 0.5).astype(np.float32)
    model = BlockLabeller()

    def loss():
        p = model.chances(x, mask)
        return -np.sum((target * np.log(p) + (1 - target) * np.log(1 - p)) * mask[..., 0]) / mask.sum()

    gradients = model.gradients(x, mask, target)
    for w, g in zip(model.weights(), gradients):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        kept = w[at]
        w[at] = kept + 0.01
        above = loss()
        w[at] = kept - 0.01
        below = loss()
        w[at] = kept
        assert (above - below) / 0.02 == pytest.approx(g[at], rel=0.03, abs=1e-4)


def test_fresh_pages():
    rng = np.random.default_rng(77)
    pages = [training_page(rng) for _ in range(200)]
    found = trained_labeller().label([blocks for blocks, _ in pages])
    right = np.concatenate([f == np.array(main, bool) for f, (_, main) in zip(found, pages)])
    assert right.mean() > 0.985


def test_table(spark):
    rows = [(1, PAGE), (1, PAGE), (2, None), (3, ""), (4, "<article>" + "<p>A paragraph of text.</p>" * 30_000 + "</article>")]
    out = extract_main_text(spark.createDataFrame([(i, h, "x") for i, h in rows], "page_id long, html string, text string")).collect()
    assert [r.text for r in out[:4]] == [MAIN, MAIN, "", ""]
    assert len(out[4].text) > 0.99 * 30_000 * len("A paragraph of text. ")
    assert extract_main_text(spark.createDataFrame([], "html string")).count() == 0
