"""Labelled web pages to train text extraction on.

Pages are composed by rule from the ways in which sites mark up their parts. Words are
random, so that a model learns from structure and the shape of texts, not from a topic.
"""

from __future__ import annotations

import random

#: Elements around an article, outermost first.
ARTICLES = ("article", "main", "main|article", "div.content", "div#content", "div.post", "div.entry-content", "div.article-body", "section.story", "div#main|div.text", "main|div.post-content", "div.page|article", "td.content", "div.wrapper|article.post")
#: Elements around everything else.
OTHERS = (
    "nav", "nav.menu", "div.menu", "ul.navigation", "div#navbar", "div.breadcrumb", "header", "header.site-header", "div#header", "footer", "div.footer", "footer#colophon",
    "aside", "aside.sidebar", "div.sidebar", "div#sidebar", "div.widget", "div.related", "div.share", "div.social", "div.ad", "div.ads", "div.advert", "div.advertisement", "div.banner",
    "div.promo", "div.sponsored", "div.notice", "div.cookie-notice", "div.cookie-bar", "div.top-bar", "header|div.logo", "div#cookie-banner", "div.alert", "div.consent", "div.newsletter", "form", "form.search", "form.login", "div.comments",
    "section#comments", "div.comment-list|div.comment", "ol.comments", "div.disqus", "div.replies",
)
#: Parts that also stand inside an article's element.
INSIDE = ("div.ad", "aside", "nav.toc", "div.share", "div.related", "section.comments", "div.newsletter|form", "div.comments|div.comment", "footer", "div.notice")
#: Word joiner, an invisible character.
MARK = "\u2060"
_SYLLABLES = "ba ke lo mi nu ra se ti vo za er in on an el".split()


def _words(rng: random.Random, most: int) -> str:
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(1, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!", "?"])


def _inside(path: str, body: str) -> str:
    for part in reversed(path.split("|")):
        for mark, name in ((".", "class"), ("#", "id")):
            if mark in part:
                tag, value = part.split(mark)
                body = f'<{tag} {name}="{value}">{body}</{tag}>'
                break
        else:
            body = f"<{part}>{body}</{part}>"
    return body


def _other(rng: random.Random, path: str) -> str:
    if rng.random() < 0.5:
        body = "".join(f'<li><a href="/x">{_words(rng, 3)}</a></li>' for _ in range(rng.randint(2, 7)))
        return _inside(path, f"<ul>{body}</ul>")
    body = "".join(f"<{tag}>{_words(rng, 40)}</{tag}>" for tag in rng.choices(["p", "h1", "h2", "span"], [6, 1, 1, 1], k=rng.randint(1, 3)))
    return _inside(path, body if rng.random() < 0.5 else _words(rng, 30))


def labelled_page(rng: random.Random) -> str:
    """A page in which the texts of the article's blocks begin with :data:`MARK`."""
    blocks = []
    for k in range(rng.randint(2, 14)):
        text = MARK + _words(rng, rng.choice([2, 8, 60]))
        tag = "h1" if k == 0 else rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"])
        blocks.append({"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(tag, f"<{tag}>{text}</{tag}>"))
        if rng.random() < 0.08:
            blocks.append(_other(rng, rng.choice(INSIDE)))
    parts = [_other(rng, rng.choice(OTHERS)) for _ in range(rng.randint(1, 5))]
    parts.insert(rng.randint(0, len(parts)), _inside(rng.choice(ARTICLES), "".join(blocks)))
    return f"<html><body>{''.join(parts)}</body></html>"
