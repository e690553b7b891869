"""The block elements of an HTML page as a tree, with the text that stands directly in each."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*"|'[^']*')*+"""
_UNSEEN = "script|style|noscript|template|title|textarea|iframe|svg|select|object|annotation"
#: Of these, the ones that may close themselves; a slash at the end of the others has no meaning.
_EMPTY = "svg|annotation"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_EMPTY})\b{_ATTRIBUTES}(?<=/)>|<({_UNSEEN})\b{_ATTRIBUTES}>.*?(?:</\1\b[^>]*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements that stand in blocks of their own; all others are part of the text around them.
KINDS = {
    "text": "p blockquote pre figcaption dd dt address summary caption",
    "heading": "h1 h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl li menu",
    "table": "table tbody thead tfoot tr td th",
    "article": "article main",
    "box": "html body div section center figure details fieldset hr",
    "beside": "nav aside footer form dialog button label legend",
    "header": "header",
}
KIND_OF = {tag: kind for kind, tags in KINDS.items() for tag in tags.split()}

#: Words in class names, ids and roles that tell what a box is for.
ARTICLE_WORDS = frozenset("article content post entry story main body text prose".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement banner sponsor sponsored promo cookie consent notice alert popup modal menu nav navbar navigation "
    "breadcrumb breadcrumbs sidebar aside widget footer header masthead topbar comment comments reply replies discussion share social "
    "related recommended newsletter subscribe signup login search form tags pagination copyright legal toolbar".split()
)

_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@lru_cache(10_000)
def traits(tag: str, attributes: str) -> tuple[str, ...]:
    """What the tag and its names say about an element."""
    words = {w for names in _NAMES.findall(attributes) for w in re.findall("[a-z]+", names.lower())}
    found = [f"kind {KIND_OF[tag]}", f"tag {tag}"]
    return (*found, *(["article word"] if words & ARTICLE_WORDS else []), *(["other word"] if words & OTHER_WORDS else []))


class Page:
    """Element i has the parent `parents[i]`, an earlier one; `blocks` are (element, text) in page order."""

    def __init__(self, html: str | None):
        self.parents, self.traits, self.marked = [-1], [("kind box", "tag html")], [False]
        self.chars, self.linked, self.blocks = [0], [0], []
        html, at, text, links, in_link = html or "", 0, [], 0, False
        open_ = [("", 0)]

        def close_block() -> None:
            nonlocal links
            if text:
                whole = " ".join(unescape("".join(text)).split())
                if whole:
                    element = open_[-1][1]
                    self.blocks.append((element, whole))
                    self.chars[element] += len(whole)
                    self.linked[element] += min(links, len(whole))
                text.clear()
            links = 0

        for found in _MARKUP.finditer(html):
            if found.start() > at:
                text.append(html[at : found.start()])
                links += in_link * (found.start() - at)
            at = found.end()
            _, closing, tag, attributes = found.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                text.append(" ")
            if tag not in KIND_OF:
                continue
            close_block()
            if closing:
                depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), 0)
                if depth:
                    del open_[depth:]
                continue
            while len(open_) > 1 and (open_[-1][0] == "p" or open_[-1][0] in _CLOSES.get(tag, ())):
                open_.pop()
            self.parents.append(open_[-1][1])
            self.traits.append(traits(tag, attributes))
            self.marked.append("data-main" in attributes)
            self.chars.append(0)
            self.linked.append(0)
            if tag != "hr":
                open_.append((tag, len(self.parents) - 1))
        text.append(html[at:])
        close_block()
