"""Main text of made-up pages whose layouts the training pages don't have."""

import itertools
import random

import pytest

from shelfwise.llm.labelled_pages import labelled_page
from shelfwise.llm.main_text import BlockModel, extract, train


@pytest.fixture(scope="module")
def model():
    return train([labelled_page(seed) for seed in range(600)])


RAIN = "Heavy rain fell on Monday and the river rose by two metres within hours."
ROADS = "Many roads were closed, and people left their homes early in the evening."

PAGES = {
    "plain containers": (
        f"<div><a href=/>Home</a> <a href=/x>News</a></div><div><h1>Flood in the valley</h1><p>{RAIN}</p><p>{ROADS}</p></div><div>© 2020 The Paper</div>",
        f"Flood in the valley {RAIN} {ROADS}",
    ),
    "a name never seen": (
        f"<nav><a href=/>Home</a></nav><div class='story'><h1>Flood</h1><p>{RAIN}</p><p>It stopped.</p></div><footer>Contact us</footer>",
        f"Flood {RAIN} It stopped.",
    ),
    "links beside the text, inside it": (
        f"<header><a href=/>Site</a></header><main><h1>Flood</h1><p>{RAIN}</p><aside><h3>More stories</h3><ul><li><a href=/>Storm</a></li>"
        f"<li><a href=/>Snow</a></li></ul></aside><p>{ROADS}</p></main>",
        f"Flood {RAIN} {ROADS}",
    ),
    "an advert in the article": (
        f"<article><h1>Flood</h1><p>{RAIN}</p><aside class='ad'>Buy our boats now at half the price.</aside><p>{ROADS}</p></article>"
        "<aside><p>Our readers also liked these stories about wind and snow.</p></aside>",
        f"Flood {RAIN} {ROADS}",
    ),
    "a menu without a name, and comments": (
        "<div id='x1'><ul><li><a href=/>One</a></li><li><a href=/>Two</a></li><li><a href=/>Three</a></li></ul></div>"
        f"<section><h2>Flood</h2><p>{RAIN}</p><blockquote>It was cold.</blockquote><p>{ROADS}</p></section>"
        "<div class='comments'><p>Nice story, thank you for sharing this with us.</p></div>",
        f"Flood {RAIN} It was cold. {ROADS}",
    ),
    "a layout table": (f"<table><tr><td><a href=/>Start</a><td><p>{RAIN}</p><p>{ROADS}</p></table>", f"{RAIN} {ROADS}"),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_found(model, name):
    page, want = PAGES[name]
    assert extract(f"<html><head><title>t</title></head><body>{page}</body></html>", model) == want


def test_best_labels_equal_trying_all():
    rng = random.Random(1)
    for _ in range(50):
        steps = [[rng.gauss(0, 2) for _ in "01"] for _ in "01"]
        scores = [(rng.gauss(0, 2), rng.gauss(0, 2)) for _ in range(7)]
        total = lambda labels: sum(s[x] for s, x in zip(scores, labels)) + sum(steps[a][b] for a, b in zip(labels, labels[1:]))
        found = BlockModel({}, steps).best_labels(scores)
        assert total(found) == pytest.approx(max(map(total, itertools.product((0, 1), repeat=7))))
