"""Short and linked parts of an article stay, menus go, and badly nested pages take linear time."""

from __future__ import annotations

import time

import pytest

from ledgerline.llm.html_text import main_text

# Pages made up for these tests.
LONG = "It was a long day and the river rose over the old stone bridge while people watched from the hill. " * 3
LONG = LONG.strip()


@pytest.mark.parametrize(("html", "text"), [
    ("<article><h1>Short title</h1><p><a href=x>See the whole report on the river and its bridge</a></p></article>",
     "Short title See the whole report on the river and its bridge"),
    (f"<article><p>{LONG}</p><h2>Sources</h2><ul><li><a href=a>First one</a></li><li><a href=b>Second one</a></li></ul></article>",
     f"{LONG} Sources First one Second one"),
    (f"<h1>A day</h1><p>{LONG}</p><p>The end.</p>", f"A day {LONG} The end."),
    ("<p>Where are you going?</p><p>To the river.</p><p>Wait for me, then!</p>",
     "Where are you going? To the river. Wait for me, then!"),
    (f"<div><a href=1>Home</a></div><div><a href=2>News</a></div><p>{LONG}</p><div><a href=3>Terms</a></div><div><a href=4>Imprint</a></div>", LONG),
])
def test_article_blocks_stay(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("tag", ['<div class="widget">', '<div class="sidebar">a ', "<b><li>x</li>", "<a><div>y "])
def test_unclosed_tags_take_linear_time(tag):
    def seconds(size: int) -> float:
        start = time.process_time()
        main_text(tag * (size // len(tag)))
        return time.process_time() - start

    assert seconds(800_000) < 16 * seconds(100_000) + 0.5
