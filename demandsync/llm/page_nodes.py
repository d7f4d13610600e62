"""Parse HTML pages into arrays of DOM nodes and compute numeric features for each node.

Nodes are block elements, with the text runs between them as leaves. Inline elements are merged
into the surrounding run unless their markup identifies them as separate components. Parsing takes
linear time and accepts any input, including malformed HTML.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import permutations

import numpy as np

from demandsync.llm.words import SPACE

# Tags grouped by semantic kind. Each kind is one feature.
TAG_KINDS = {
    "article": "article",
    "main": "main",
    "section": "section",
    "frame": "nav header footer aside menu dialog",
    "control": "button select option label legend fieldset datalist svg video audio object canvas",
    "form": "form",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quotation": "blockquote pre figure figcaption",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "page": "html body",
}
# Tokens in id, class and role attributes, grouped by semantic kind. Each kind is one feature.
TOKEN_KINDS = {
    "content": "article content main post entry story text body prose",
    "menu": "nav navbar navigation menu topnav breadcrumb breadcrumbs crumbs pagination pager "
    "toolbar tabs skip links",
    "edge": "header masthead topbar banner logo footer foot contentinfo copyright colophon legal",
    "side": "sidebar side aside widget rail complementary related recommended popular trending "
    "teaser tags share sharing social byline meta",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "notice": "cookie cookies consent gdpr notice notification alert popup modal overlay dialog "
    "paywall disclaimer newsletter subscribe signup login search",
    "comment": "comment comments commentlist reply replies respond responses discussion thread "
    "feedback",
}
KINDS = {
    kind: 1 << bit
    for bit, kind in enumerate([*TAG_KINDS, *TOKEN_KINDS, "hidden", "run"])
}
# Kinds that contain no main text, assuming the markup is accurate.
BOILERPLATE_KINDS = {"frame", "control", "form", "hidden", *TOKEN_KINDS} - {"content"}
_TAG_BITS, _TOKEN_BITS = (
    {name: KINDS[kind] for kind, names in kinds.items() for name in names.split()}
    for kinds in (TAG_KINDS, TOKEN_KINDS)
)
_BOILERPLATE_BITS = sum(KINDS[kind] for kind in BOILERPLATE_KINDS)
_HEADING_BITS = KINDS["title"] | KINDS["heading"]
_TEXT_BLOCK_BITS = _HEADING_BITS | KINDS["paragraph"] | KINDS["quotation"]
# Tokens that carry no signal alone but form compounds with those that do, such as "adbox".
_GENERIC_NAME_PARTS = "area bar block bottom box container left list page right site slot top unit user wrap"
_PART_BITS = dict.fromkeys(_GENERIC_NAME_PARTS.split(), 0) | _TOKEN_BITS
_WORD_BITS = {
    first + second: _PART_BITS[first] | _PART_BITS[second]
    for first, second in permutations(_PART_BITS, 2)
} | _TOKEN_BITS
# Names with these prefixes describe an element's contents or topic rather than its role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

# HTML inline elements, plus elements with no text or layout box of their own.
_INLINE_TAGS = frozenset(
    "a abbr acronym area b base bdi bdo big cite code col data del dfn em embed font head i img "
    "input ins kbd link mark meta nobr param picture q rp rt ruby s samp small source span strike "
    "strong sub sup time track tt u var wbr".split()
)
# Inline elements that pages also use as containers.
_INLINE_CONTAINER_TAGS = frozenset("a b em font i ins small span strong".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a comment, a declaration, an element whose content is never rendered as text, or a tag.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe|template)(?=[\s>])"
    rf"""{_ATTRIBUTES}(?<![\s"']/)>.*?(?:</\1\s*+>|\Z)"""
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAMING_ATTRIBUTES = ("id", "class", "role", "itemprop", "aria-label")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_SPACES = re.compile(f"[{SPACE}]+")
# References far too long to be a code point, which can exceed Python's int conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")


def _name_bits(names: str) -> int:
    bits = 0
    for name in names.split():
        if not name.startswith(_MODIFIER_PREFIXES):
            for word in _NAME_WORD.findall(name):
                bits |= _WORD_BITS.get(word.lower(), 0)
    return bits


def _element_bits(tag: str, attributes: str) -> int:
    """Return the `KINDS` bitmask inferred from an element's tag and attributes."""
    tag_bits = bits = _name_bits(tag) if "-" in tag else _TAG_BITS.get(tag, 0)
    # Ignore attributes on <html> and <body> because they describe the whole page.
    if tag_bits == KINDS["page"]:
        return bits
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in _NAMING_ATTRIBUTES:
            # Skip heading ids, which are anchors generated from the heading text.
            if name != "id" or not tag_bits & _HEADING_BITS:
                bits |= _name_bits(value)
        elif _is_hiding_attribute(name, value):
            bits |= KINDS["hidden"]
    return bits


def _is_hiding_attribute(attribute: str, value: str) -> bool:
    if attribute == "style":
        return bool(_HIDDEN_STYLE.search(value))
    return attribute == "hidden" or (attribute, value) == ("aria-hidden", "true")


def _is_self_closing(attributes: str) -> bool:
    """Check for a trailing slash that is not part of an unquoted value such as href=/news/."""
    if not attributes.endswith("/"):
        return False
    last_token = attributes.rsplit(maxsplit=1)[-1]
    return "=" not in last_token or last_token[-2] in "\"'"


class _TreeBuilder:
    """Accumulates the nodes of successive pages in preorder (parents before children)."""

    def __init__(self) -> None:
        self.rows: list[list[int]] = []
        self.texts: list[str] = []

    def add_page(self, page: str) -> None:
        self._open: list[tuple[str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._dissolved: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_size, self._in_link, self._in_text = 0, False, False
        self._start("", KINDS["page"])
        position = 0
        for markup in _MARKUP.finditer(page):
            if markup.start() > position:
                self._add_text(page[position : markup.start()])
            position = markup.end()
            _, closing_slash, tag, attributes = markup.groups()
            if tag:
                self._add_tag(tag.lower(), bool(closing_slash), attributes)
        self._add_text(page[position:])
        self._end_run()
        while self._open:
            self._end()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._run.append(text)
        self._in_text = self._in_text or not text.isspace()
        if self._in_link:
            self._link_size += len(text)

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in _INLINE_CONTAINER_TAGS or "-" in tag:
            self._add_inline_tag(tag, is_end_tag, attributes)
        elif tag in _INLINE_TAGS:
            return
        elif tag == "br":
            self._run.append(" ")
        elif is_end_tag or tag == "hr":
            self._close(tag)
        else:
            self._end_run()
            if _TAG_BITS.get(tag) != KINDS["control"]:
                while (
                    open_tag := self._open[-1][0]
                ) == "p" or open_tag in _IMPLIED_ENDS.get(tag, ()):
                    self._end()
            self._start(tag, _element_bits(tag, attributes))
            if _is_self_closing(attributes):
                self._end()

    def _add_inline_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        """Add a node for a standalone inline or custom element, flattening same-tag descendants."""
        if _is_self_closing(attributes):
            return
        if self._open_tags[tag]:
            self._dissolved[tag] += -1 if is_end_tag else 1
            if self._dissolved[tag] < 0:
                self._close(tag)
        elif not is_end_tag and self._stands_apart(
            tag, bits := _element_bits(tag, attributes)
        ):
            self._end_run()
            self._start(tag, bits)
            self._dissolved[tag] = 0
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()

    def _stands_apart(self, tag: str, bits: int) -> bool:
        """Return whether an inline or custom element needs its own node.

        Most names are unreliable mid-sentence or in code blocks (e.g. "comment" spans).
        """
        if bits & (KINDS["hidden"] | KINDS["advert"]):
            return True
        if self._in_text or _TAG_BITS.get(self._open[-1][0], 0) & _TEXT_BLOCK_BITS:
            return False
        return "-" in tag or bool(bits & _BOILERPLATE_BITS)

    def _close(self, tag: str) -> None:
        self._end_run()
        self._in_link = False
        while self._open_tags[tag] and self._end() != tag:
            continue

    def _end_run(self) -> None:
        if self._run:
            text = "".join(self._run)
            if "  " in text or not text.isprintable():
                text = _SPACES.sub(" ", text)
            if text and not text.isspace():
                self._add_node(KINDS["run"], text.strip(" "))
            self._run, self._link_size, self._in_text = [], 0, False

    def _add_node(self, bits: int, text: str = "") -> None:
        parent = self._open[-1][1] if self._open else len(self.rows)
        inherited = self.rows[parent][3] | self.rows[parent][4] if self._open else 0
        text_stats = (
            len(text),
            min(self._link_size, len(text)),
            text.count(".") + text.count(","),
        )
        self.rows.append(
            [len(self.rows) + 1, parent, len(self._open), bits, inherited, *text_stats]
        )
        self.texts.append(text)

    def _start(self, tag: str, bits: int) -> None:
        self._add_node(bits)
        self._open.append((tag, len(self.rows) - 1))
        self._open_tags[tag] += 1

    def _end(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self.rows[node][0] = len(self.rows)
        return tag


@dataclass(frozen=True)
class Nodes:
    """DOM nodes for a batch of pages, in document order. Node `i`'s subtree is `[i, end[i])`.

    Each page has one root, which is its own parent. `bits` is the node's `KINDS` bitmask, and
    `inherited` is the union of its ancestors' bitmasks. Text, size, link size and punctuation
    count are populated only for text runs.
    """

    texts: list[str]
    end: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    bits: np.ndarray
    inherited: np.ndarray
    size: np.ndarray
    link_size: np.ndarray
    punctuation: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str]) -> Nodes:
        """Parse whole pages, skipping unmatched end tags and closing open elements at page end."""
        builder = _TreeBuilder()
        for page in pages:
            builder.add_page(page)
        return cls(builder.texts, *np.array(builder.rows, np.int64).reshape(-1, 8).T)

    @property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.depth == 0) - 1

    @property
    def in_headline(self) -> np.ndarray:
        """Whether each node is a title, or a descendant of one, in an element marked as content."""
        path_bits = self.bits | self.inherited
        content = KINDS["article"] | KINDS["main"] | KINDS["content"]
        excluded = _BOILERPLATE_BITS & ~(KINDS["frame"] | KINDS["edge"])
        return (
            (path_bits & KINDS["title"] != 0)
            & (path_bits & content != 0)
            & (path_bits & excluded == 0)
        )

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape `(n_features, n_nodes)`."""
        node = np.arange(len(self.texts))
        root = np.flatnonzero(self.depth == 0)[self.page]
        parent = self.parent

        def has_kind(bits: np.ndarray, *kinds: str) -> np.ndarray:
            return bits & sum(KINDS[kind] for kind in kinds) != 0

        def page_prefix_sum(values: np.ndarray) -> np.ndarray:
            prefix_sums = np.cumsum(values) - values
            return prefix_sums - prefix_sums[root]

        def sibling_max(values: np.ndarray) -> np.ndarray:
            max_by_parent = np.zeros_like(values)
            np.maximum.at(max_by_parent, parent[self.depth > 0], values[self.depth > 0])
            return max_by_parent[parent]

        path_bits = self.bits | self.inherited
        is_run = has_kind(self.bits, "run")
        in_headline = self.in_headline
        has_headline = self.subtree_sum(in_headline) > 0
        in_boilerplate = has_kind(path_bits, *BOILERPLATE_KINDS) & ~has_headline
        size = self.subtree_sum(self.size)
        n_runs = self.subtree_sum(is_run)
        non_link_size = size - self.subtree_sum(self.link_size)
        link_density = 1 - (non_link_size + 1) / (size + 1)
        density_features = [
            size,
            n_runs,
            link_density,
            size / (self.end - node),
            non_link_size / np.maximum(n_runs, 1),
            self.subtree_sum(self.punctuation) / (size + 1),
            self.subtree_sum(self.size * has_kind(path_bits, "paragraph")) / (size + 1),
            self.subtree_sum(self.size * in_boilerplate) / (size + 1),
            (non_link_size + 1) / (non_link_size[root] + 1),
        ]

        is_title = has_kind(self.bits, "title") & (
            in_headline | ~has_kind(path_bits, "frame", "edge")
        )
        is_landmark = has_kind(self.bits, "article", "main", "content")
        n_titles = self.subtree_sum(is_title)
        n_landmarks = self.subtree_sum(is_landmark)
        last_title = np.maximum(np.maximum.accumulate(node * is_title), root)
        position_features = [
            self.depth,
            page_prefix_sum(self.size) / (size[root] + 1),
            (size[root] - page_prefix_sum(self.size) - size) / (size[root] + 1),
            page_prefix_sum(is_title),
            page_prefix_sum(is_landmark),
            (last_title > root) & (node < self.end[parent[last_title]]),
            self.depth - self.depth[last_title],
            *(
                count[idx]
                for count in (n_titles, n_landmarks)
                for idx in (node, parent, root)
            ),
            n_runs[root],
            has_headline,
        ]

        next_sibling = np.where((self.end < self.end[parent]), self.end, node)
        prev_sibling = node.copy()
        prev_sibling[next_sibling[next_sibling > node]] = node[next_sibling > node]
        n_children = np.bincount(parent[self.depth > 0], minlength=len(node))
        context_features = [
            n_children,
            n_children[parent],
            (non_link_size + 1) / (sibling_max(non_link_size) + 1),
            *(
                np.where(idx == node, -1, size[idx])
                for idx in (prev_sibling, next_sibling)
            ),
            *(
                np.where(idx == node, -1, link_density[idx])
                for idx in (prev_sibling, next_sibling)
            ),
            (self.bits[prev_sibling] == self.bits) & (prev_sibling != node),
            *(
                row[idx]
                for row in density_features[1:]
                for idx in (parent, parent[parent])
            ),
        ]

        kind_flags = [
            has_kind(bits, kind) for bits in (self.bits, path_bits) for kind in KINDS
        ]
        boilerplate_flags = [
            has_kind(self.bits[idx], *BOILERPLATE_KINDS)
            for idx in (node, parent, parent[parent])
        ]
        return np.array(
            [
                *density_features,
                *position_features,
                *context_features,
                *kind_flags,
                *boilerplate_flags,
                in_boilerplate,
            ],
            np.float32,
        )
