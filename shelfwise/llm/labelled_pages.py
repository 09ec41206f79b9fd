"""Labelled web pages for training: made-up layouts that mark their main text.

They are composed from common page parts filled with invented words; elements carry
``data-label``. Many parts have names that say nothing, or none, so that a model
also learns to go by tags, links and the length of texts.
"""

from __future__ import annotations

import random

SYLLABLES = "an ber con de ent fi gra ho in ka lor men no per qui ra sen ti un ver".split()
MENUS = ["nav", "ul class='menu'", "div class='navbar'", "div id='navigation'", "div class='breadcrumbs'", "div role='navigation'"]
TOPS = ["header", "div class='site-header'", "div id='masthead'", "div class='topbar'"]
BOTTOMS = ["footer", "div id='footer'", "div class='site-footer'", "div class='copyright'"]
SIDES = ["aside", "div class='sidebar'", "div class='widget'", "div class='related-posts'", "div id='popular'", "section class='recommended'"]
NOTICES = ["div class='cookie-notice'", "div id='consent'", "div class='alert'", "div class='newsletter'", "div role='alert'", "div class='banner'", "div class='notice'"]
ADS = ["div class='ad'", "div class='ads'", "div class='advert'", "div class='sponsored'", "div id='promo'", "aside class='advertisement'"]
COMMENTS = ["div id='comments'", "section class='comments'", "ol class='comment-list'", "div class='reader-comments'", "div class='responses'"]
MAINS = ["article", "article", "article", "main", "div class='content'", "div class='post'", "div class='article-body'", "div id='content'", "div class='entry-content'", "div role='main'"]


#: Containers that tell nothing.
PLAIN = ["div", "div", "section", "div class='{}'", "div id='{}'", "div class='{} {}'"]


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def _sentences(rng: random.Random, most: int) -> str:
    return " ".join(_words(rng, rng.randint(1, 14)).capitalize() + "." for _ in range(rng.randint(1, most)))


def _in(opening: str, inner: str, label: str = "") -> str:
    return f"<{opening}{f' data-label={label!r}' if label else ''}>{inner}</{opening.split()[0]}>"


def _plain(rng: random.Random) -> str:
    return rng.choice(PLAIN).format(_words(rng, 1).replace(" ", ""), _words(rng, 1))


def _part(rng: random.Random, kind: list[str]) -> str:
    """A part of a page that is not main text."""
    if kind is MENUS:
        inner = "".join(f"<li><a href='/'>{_words(rng, rng.randint(1, 2))}</a></li>" for _ in range(rng.randint(2, 8)))
        opening = rng.choice(kind) if rng.random() < 0.7 else _plain(rng)
        return _in(opening, inner if opening.startswith("ul") else f"<ul>{inner}</ul>", "other")
    if kind is COMMENTS:
        inner = "".join(_in(rng.choice(["p", "li", "div class='comment'"]), _sentences(rng, 4)) for _ in range(rng.randint(1, 5)))
        return _in(rng.choice(kind), rng.choice(["", "<h3>Comments</h3>"]) + inner, "other")
    if kind is BOTTOMS:
        return _in(rng.choice(kind), rng.choice(["&copy; ", ""]) + _sentences(rng, 2), "other")
    text = _sentences(rng, 4)
    links = "".join(f"<li><a href='/'>{_words(rng, rng.randint(2, 6))}</a></li>" for _ in range(rng.randint(2, 5)))
    inner = [text, f"<p>{text}</p>", f"<h3>{_words(rng, 2)}</h3><p>{text}</p>", f"<h3>{_words(rng, 2)}</h3><ul>{links}</ul>"]
    return _in(rng.choice(kind), rng.choice(inner if kind is SIDES else inner[:3]), "other")


def _form(rng: random.Random) -> str:
    return _in("form", f"<label>{_words(rng, 2)}</label><input><button>{_words(rng, 1)}</button><p>{_sentences(rng, 1)}</p>", "other")


def _main(rng: random.Random) -> str:
    title = _sentences(rng, 1)
    parts = [f"<h1>{title}</h1>"] * (rng.random() < 0.9)
    for _ in range(rng.randint(1, 12)):
        text = _sentences(rng, rng.choice([1, 3, 12]))
        parts.append(rng.choice([
            f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text}</p>", f"<p><b>{text}<br>", f"<h2>{_words(rng, 3)}</h2>", f"<ul><li>{text}</li><li>{text}</li></ul>",
            f"<blockquote>{text}</blockquote>", f"<p>{_words(rng, 3)} <a href='/'>{_words(rng, 2)}</a> {text}</p>",
        ]))
        if rng.random() < 0.12:
            parts.append(rng.choice([_form(rng), _part(rng, rng.choice([ADS, SIDES, NOTICES]))]))
    if rng.random() < 0.15:
        parts.append(_part(rng, COMMENTS))
    if rng.random() < 0.15:
        parts[0] = f"<header>{parts[0]}</header>"
    opening = rng.choice(MAINS) if rng.random() < 0.5 else _plain(rng)
    return _in(opening, "".join(parts), "main")


def labelled_page(seed: int) -> str:
    rng = random.Random(seed)
    some = lambda kinds, share: "".join(_part(rng, k) for k in kinds if rng.random() < share)
    before = some([TOPS], 0.5) + some([MENUS], 0.9) + some([NOTICES, ADS, SIDES], 0.35) + (_form(rng) if rng.random() < 0.2 else "")
    after = some([COMMENTS, SIDES, ADS, NOTICES], 0.35) + (_form(rng) if rng.random() < 0.2 else "") + some([BOTTOMS], 0.9)
    body = before + _main(rng) + after
    for _ in range(rng.choice([0, 0, 1, 2])):
        body = _in(rng.choice(["main", _plain(rng), _plain(rng), "div id='content'", "div class='page'"]), body)
    return f"<!DOCTYPE html><html><head><title>x</title></head><body>{body}</body></html>"
