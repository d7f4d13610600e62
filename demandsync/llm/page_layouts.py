"""Render article text in random page layouts to generate labelled pages without manual annotation.

Labels derived from a crawl come from pages with semantic markup, so a model trained only on those
would overfit to the markup. These layouts vary it: the same components are rendered with semantic
tags, with descriptive class names, or with opaque markup.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random
from typing import NamedTuple

from demandsync.llm.page_nodes import TOKEN_KINDS

_SEMANTIC, _NAMED, _OPAQUE = range(3)
# Class names that real pages use for article wrappers. Some are misleading.
_WRAPPER_NAMES = (
    "wrap page container row col content main-content sidebar-left ads-on".split()
)

_TITLE_BOXES = [("header", ""), ("header", "entry-header"), ("div", "article-header")]


class LabelledPage(NamedTuple):
    """An HTML page and its ground-truth main text blocks."""

    html: str
    blocks: Sequence[str]


class RandomLayout:
    """Generates one page from an article's blocks, sampling their words for boilerplate text."""

    def __init__(self, blocks: Sequence[str], rng: Random) -> None:
        self._blocks, self._random = blocks, rng
        self._words = " ".join(blocks).split()
        self._style = rng.choice([_SEMANTIC, _SEMANTIC, _NAMED, _NAMED, _OPAQUE])
        self._main: list[str] = []

    def page(self) -> LabelledPage:
        """Generate the page. A small fraction contain only an article, or no article at all."""
        if self._chance(0.08):
            content = self._body() if self._chance(0.6) else self._article()
            page_html = (
                f"<html><body>{content}</body></html>" if self._chance(0.5) else content
            )
            return LabelledPage(page_html, self._main)
        has_article = self._style == _OPAQUE or self._chance(0.93)
        column = self._article() if has_article else ""
        column += self._some(
            0.35, self._comments, self._related, self._advert, self._form
        )
        column += self._some(0.15, self._teasers)
        if self._chance(0.5):
            column = self._box("main", "content", column)
        columns = [column, self._some(0.55, self._sidebar)]
        self._random.shuffle(columns)
        if self._chance(0.1):
            middle = (
                f"<table><tr><td>{columns[0]}</td><td>{columns[1]}</td></tr></table>"
            )
        else:
            middle = self._wrapped("".join(columns))
        top = self._some(0.55, self._header, self._menu, self._notice, self._advert)
        bottom = self._some(
            0.15, self._comments, self._notice, self._form, self._hidden
        )
        bottom += self._some(0.1, self._teasers)
        body = self._wrapped(top + middle + bottom + self._some(0.9, self._footer))
        return LabelledPage(f"<html><body>{body}</body></html>", self._main)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *renderers) -> str:
        fragments = [render() for render in renderers if self._chance(probability)]
        self._random.shuffle(fragments)
        return "".join(fragments)

    def _repeat(self, render, min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join(self._random.choices(self._words, k=n_words))

    def _text(self, min_words: int, max_words: int) -> str:
        return escape(self._phrase(min_words, max_words))

    def _line(self, min_words: int, max_words: int) -> str:
        tag = self._random.choice(["p", "p", "div", "span"])
        return f"<{tag}>{self._text(min_words, max_words)}</{tag}>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a> '

    def _links(self, max_words: int = 3) -> str:
        if self._chance(0.35):
            return self._repeat(lambda: self._link(max_words), 2, 6)
        return f"<ul>{self._repeat(lambda: f'<li>{self._link(max_words)}</li>', 2, 6)}</ul>"

    def _box(self, tag: str, kind: str, inner: str, telling: bool = False) -> str:
        """Wrap `inner` in a container in the page's style. `telling` prevents opaque markup."""
        style = self._style if self._chance(0.85) else self._random.randrange(3)
        prefix = (
            self._random.choice(["post-", "main-", "entry-"])
            if self._chance(0.12)
            else ""
        )
        class_attr = (
            f' class="{prefix}{self._random.choice(TOKEN_KINDS[kind].split())}"'
        )
        if style == _SEMANTIC and tag != "div":
            return f"<{tag}{class_attr if self._chance(0.25) else ''}>{inner}</{tag}>"
        if style == _OPAQUE and not telling:
            return f"<div>{inner}</div>"
        tag = "section" if self._chance(0.2) else "div"
        return f"<{tag}{class_attr}>{inner}</{tag}>"

    def _wrapped(self, inner: str) -> str:
        while self._chance(0.4):
            tag = "form" if self._chance(0.04) else "div"
            class_name = (
                "" if self._style == _OPAQUE else self._random.choice(_WRAPPER_NAMES)
            )
            inner = f'<{tag} class="{class_name}">{inner}</{tag}>'
        return inner

    def _menu(self) -> str:
        return self._box("nav", "menu", self._links())

    def _header(self) -> str:
        site_name = self._link() if self._chance(0.6) else self._text(1, 4)
        is_heading = self._chance(0.25)
        inner = f"<h1>{site_name}</h1>" if is_heading else f"<div>{site_name}</div>"
        inner += self._some(0.4, self._menu, lambda: self._line(3, 25))
        return self._box("header", "edge", inner, telling=is_heading)

    def _footer(self) -> str:
        inner = self._repeat(lambda: self._line(3, 60), 1, 2) + self._some(
            0.5, self._links
        )
        return self._box("footer", "edge", inner)

    def _related(self, telling: bool = False) -> str:
        heading = f"<h3>{self._text(1, 3)}</h3>" if self._chance(0.6) else ""
        return self._box("aside", "side", heading + self._links(10), telling)

    def _teasers(self) -> str:
        """Render previews of other articles, each with a linked title and an excerpt."""
        tag = "article" if self._style == _SEMANTIC else "div"

        def render_teaser() -> str:
            return f"<{tag}><h3>{self._link(10)}</h3><p>{self._text(8, 50)}</p></{tag}>"

        outer_tag = self._random.choice(["div", "section"])
        return f"<{outer_tag}>{self._repeat(render_teaser, 2, 4)}</{outer_tag}>"

    def _sidebar(self) -> str:
        inner = self._some(0.6, self._related, self._advert, lambda: self._line(8, 90))
        return self._box("aside", "side", inner + self._some(0.7, self._links))

    def _advert(self, telling: bool = False) -> str:
        if self._chance(0.2):
            return f'<span class="sponsored">{self._text(1, 40)}</span>'
        return self._box(
            "div", "advert", self._line(2, 50) + self._some(0.4, self._link), telling
        )

    def _notice(self, telling: bool = False) -> str:
        actions = self._some(
            0.5, self._link, lambda: f"<button>{self._text(1, 2)}</button>"
        )
        return self._box("div", "notice", self._line(6, 70) + actions, telling)

    def _form(self) -> str:
        controls = [f"<{tag}>{self._text(1, 4)}</{tag}>" for tag in ("label", "button")]
        controls_html = "".join(control for control in controls if self._chance(0.7))
        return f"<form>{self._some(0.6, lambda: self._line(3, 40))}<input>{controls_html}</form>"

    def _hidden(self) -> str:
        return f"<div hidden>{self._line(3, 80)}</div>"

    def _comments(self, telling: bool = False) -> str:
        tag = self._random.choice(["div", "div", "li", "p", "article"])
        has_class = self._style != _OPAQUE and self._chance(0.7)
        class_name = (
            self._random.choice(["comment", "comment comment-body"])
            if has_class
            else ""
        )
        has_author = self._chance(0.7)

        def render_comment() -> str:
            author = self._link(2) if self._chance(0.5) else self._line(1, 4)
            text = (
                self._text(4, 150)
                if tag == "p"
                else author * has_author + self._line(4, 150)
            )
            return f'<{tag} class="{class_name}">{text}</{tag}>'

        inner = self._some(0.6, lambda: f"<h3>{self._text(1, 3)}</h3>")
        inner += self._repeat(render_comment, 1, 5) + self._some(0.3, self._form)
        return self._box("div", "comment", inner, telling or tag == "article")

    def _kept(self, tag: str, text: str) -> str:
        self._main.append(text)
        words = escape(text).split(" ")
        if len(words) > 3 and self._chance(0.25):
            start = self._random.randrange(len(words))
            size = self._random.randint(1, len(words) // 2)
            words[start : start + size] = [
                f'<a href="/">{" ".join(words[start : start + size])}</a>'
            ]
        noise_attr = (
            self._random.choice(["hidden", 'class="ad"']) if self._chance(0.03) else ""
        )
        noise_html = (
            f"<small {noise_attr}>{self._text(1, 30)}</small>" if noise_attr else ""
        )
        return f"<{tag}>{' '.join(words)}{noise_html}</{tag}>"

    def _block(self, tag: str) -> str:
        """Render one article block, or occasionally a boilerplate element in its place."""
        draw = self._random.random()
        if draw < 0.07:
            return self._kept("h2", self._phrase(1, 10))
        if draw < 0.12:
            return f"<ul>{self._repeat(lambda: self._kept('li', self._phrase(1, 40)), 1, 4)}</ul>"
        if draw < 0.14:
            cells = self._repeat(lambda: self._kept("td", self._phrase(1, 10)), 2, 4)
            return f"<table><tr>{cells}</tr></table>"
        if draw < 0.18:
            inner = self._kept(self._random.choice(["p", "span"]), self._phrase(3, 80))
            return f"<blockquote>{inner}</blockquote>"
        if draw < 0.27:
            return self._random.choice([self._advert, self._notice, self._related])(
                telling=True
            )
        if draw < 0.30 and self._style != _OPAQUE:
            return f'<p><a href="/">{self._kept("span", self._phrase(2, 14))}</a></p>'
        if draw < 0.35:
            return self._random.choice(
                [self._form, self._hidden, self._menu, self._aside]
            )()
        return self._paragraph(tag)

    def _aside(self) -> str:
        tag, kind = self._random.choice([("aside", "side"), ("footer", "edge")])
        return self._box(tag, kind, self._line(2, 60), telling=True)

    def _paragraph(self, tag: str) -> str:
        use_source = self._chance(0.6)
        return self._kept(
            tag,
            self._random.choice(self._blocks) if use_source else self._phrase(1, 200),
        )

    def _body(self) -> str:
        if self._chance(0.1):
            return self._paragraph("span")
        tag = "p" if self._chance(0.8) else "div"
        blocks = [self._block(tag) for _ in range(int(14 ** self._random.random()) - 1)]
        blocks.insert(
            self._random.randint(0, min(1, len(blocks))), self._paragraph(tag)
        )
        if self._chance(0.12):
            sections = ("".join(blocks[i : i + 3]) for i in range(0, len(blocks), 3))
            return "".join(f"<section>{section}</section>" for section in sections)
        return "".join(blocks)

    def _title(self, in_article: bool) -> str:
        """Render an optional title. Inside the article, it may share a header with a byline."""
        if self._chance(0.2):
            return ""
        title = self._kept("h1", self._phrase(1, 16))
        if not in_article or self._style == _OPAQUE or self._chance(0.65):
            return title
        inner = title + self._some(
            0.5, lambda: f'<div class="byline">{self._text(2, 8)}</div>'
        )
        tag, class_name = self._random.choice(_TITLE_BOXES)
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def _article(self) -> str:
        title_inside = self._chance(0.92)
        title = self._title(title_inside)
        body = (
            self._box("div", "content", self._body())
            if self._chance(0.3)
            else self._body()
        )
        if title_inside:
            title, body = "", title + body
        if self._style != _OPAQUE and self._chance(0.15):
            advert = self._some(0.5, lambda: self._advert(telling=True))
            body = f"<section>{body}</section>{advert}<section>{self._body()}</section>"
        comments = self._comments(telling=True) if self._chance(0.12) else ""
        tag = "article" if self._chance(0.8) else "main"
        return title + self._box(tag, "content", body + comments)
