"""Extract the title, visible text and links from an HTML page in linear time."""

import html
import re
from typing import NamedTuple

# Elements whose content is not rendered as text, and elements that start a new line.
_HIDDEN_TAGS = "script|style|template|noscript|title"
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main nav ol option p pre section table tr ul".split()
)
_CELL_TAGS = frozenset(("td", "th"))
_LINK_TAGS = frozenset(("a", "area", "iframe", "img", "link"))

# Unclosed markup extends to the end of the page, as in a browser, so nothing is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_MARKUP = re.compile(
    rf"<(?:({_HIDDEN_TAGS})(?![\w-]){_ATTRIBUTES}>?((?:[^<]++|<(?!/\1))*+)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_LINK_TARGET = re.compile(
    r"""\s(?:href|src)\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S+))""", re.IGNORECASE
)


class Page(NamedTuple):
    title: str | None
    text: str
    links: list[tuple[str, str]]


def parse_html(markup: str) -> Page:
    """Parse HTML into a title, text with one line per block element, and (tag, target) links."""
    title = None
    text_parts = []
    links = []
    position = 0
    markup = markup.replace("\n", " ")
    for match in _MARKUP.finditer(markup):
        text_parts.append(markup[position : match.start()])
        position = match.end()
        hidden_tag, content, closing_slash, tag, attributes = match.groups()
        if tag:
            tag = tag.lower()
            if tag in _BLOCK_TAGS or tag in _CELL_TAGS:
                text_parts.append("\n" if tag in _BLOCK_TAGS else " ")
            elif (
                tag in _LINK_TAGS
                and not closing_slash
                and (target := _LINK_TARGET.search(attributes))
            ):
                links.append((tag, html.unescape(target[target.lastindex])))
        elif hidden_tag and title is None and hidden_tag.lower() == "title":
            title = _normalize_text(content)
    lines = map(_normalize_text, "".join([*text_parts, markup[position:]]).split("\n"))
    return Page(title, "\n".join(filter(None, lines)), links)


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())
