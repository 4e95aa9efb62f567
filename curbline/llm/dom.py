"""Parse HTML into a tree of visible blocks, with role hints from tags and attributes."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tags and attribute tokens that suggest an element's role.
HINTS = {
    "content": "article main content post entry story prose articlebody",
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc skip",
    "header": "header masthead topbar banner logo branding",
    "footer": "footer colophon contentinfo copyright legal",
    "sidebar": "aside sidebar complementary widget related recommended popular trending rail",
    "advert": "ad ads advert advertisement advertising adsbygoogle sponsor sponsored promo",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup paywall disclaimer",
    "form": "form button select label search login signup newsletter subscribe",
    "comments": "comment comments discussion reply replies respond responses",
    "sharing": "share sharing social tags",
    "hidden": "hidden",
}

# Tags that end a text run, grouped by node kind. Kind 0 is reserved for text nodes.
KINDS = {
    "text": "",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary caption legend",
    "paragraph": "p pre blockquote address figcaption",
    "list": "ul ol dl menu table thead tbody tfoot tr",
    "item": "li dt dd td th option",
    "article": "article",
    "main": "main",
    "box": "div section center figure details fieldset hgroup nav header footer aside dialog",
    "control": "form button select label",
}

HINT_BITS = {
    token: 1 << bit
    for bit, names in enumerate(HINTS.values())
    for token in names.split()
}
CONTENT_BIT = HINT_BITS["content"]

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(KINDS.values()) for tag in tags.split()
}
_SKIPPED_TAGS = frozenset(
    "script style title template noscript textarea iframe svg".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")
_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "tag-legal" or "has-sidebar" give an element's topic or state, not its role.
_IGNORED_HINT_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag|topic|has|with|without|no)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WHITESPACE_PATTERN = re.compile("[\t-\r][ \t-\r]*| [ \t-\r]+")


@dataclass
class Forest:
    """DOM nodes of multiple pages in document order. Node ``i``'s subtree is ``[i, ends[i])``."""

    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    hints: list[int] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)

    def add_page(self, html: str) -> None:
        """Parse any string as HTML and append its tree. The root is its own parent."""
        builder = _TreeBuilder(self)
        # Some HTMLParser versions fail on marked sections, which HTML treats as comments.
        builder.feed(html.replace("<![", "<!_["))
        builder.close()


class _TreeBuilder(HTMLParser):
    """Builds a page's tree. Inline elements without a non-content hint merge into their block."""

    def __init__(self, forest: Forest):
        super().__init__()
        self._forest = forest
        self._open: list[tuple[str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._run_link_chars = 0
        self._link_depth = 0
        self._unseen = ""
        self._push("", _KIND_BY_TAG["div"], 0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen or tag in _SKIPPED_TAGS:
            self._unseen = self._unseen or tag
        elif tag in _VOID_TAGS:
            self._run.append(" " if tag in ("br", "hr") else "")
        elif tag in _KIND_BY_TAG:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(
                tag, _KIND_BY_TAG[tag], HINT_BITS.get(tag, 0) | _attribute_hints(attrs)
            )
        elif tag not in ("html", "body"):
            if (hints := _attribute_hints(attrs)) & ~CONTENT_BIT:
                self._push(tag, _KIND_BY_TAG["div"], hints)
            if tag == "a":
                self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            self._unseen = "" if tag == self._unseen else self._unseen
        elif self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in _KIND_BY_TAG:
            self._end_run()
        elif tag == "a":
            self._link_depth = 0

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._run.append(data)
            self._run_link_chars += len(data) if self._link_depth else 0

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()

    def _push(self, tag: str, kind: int, hints: int) -> None:
        self._end_run()
        self._open.append((tag, self._add(kind, hints)))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        self._end_run()
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self._forest.ends[node] = len(self._forest.ends)
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_run(self) -> None:
        if self._run:
            text = _WHITESPACE_PATTERN.sub(" ", "".join(self._run)).strip(" ")
            if text and not text.isspace():
                self._add(0, 0, text, min(self._run_link_chars, len(text)))
            self._run, self._run_link_chars = [], 0

    def _add(self, kind: int, hints: int, text: str = "", link_chars: int = 0) -> int:
        forest = self._forest
        node = len(forest.ends)
        forest.parents.append(self._open[-1][1] if self._open else node)
        forest.ends.append(node + 1)
        forest.depths.append(len(self._open))
        forest.kinds.append(kind)
        forest.hints.append(hints)
        forest.link_chars.append(link_chars)
        forest.texts.append(text)
        return node


def _attribute_hints(attrs: list[tuple[str, str | None]]) -> int:
    hints = 0
    for name, value in attrs:
        if name in _HINT_ATTRIBUTES:
            for token in _TOKEN_PATTERN.findall(
                _IGNORED_HINT_PATTERN.sub("", value or "")
            ):
                hints |= HINT_BITS.get(token.lower(), 0)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            hints |= HINT_BITS["hidden"]
    return hints
