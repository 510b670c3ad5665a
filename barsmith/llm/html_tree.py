"""HTML as a tree of block elements, each with the texts that stand directly in it."""

from __future__ import annotations

import re
from html import unescape

#: Elements whose content is text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes", "noscript"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand within a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "meter", "nobr", "output", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open one of the same kind: what they end, and what keeps them from doing so.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"})}

#: Elements nested more deeply add their texts to the last one, as in browsers.
DEEPEST = 200

_VALUE = r"""=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))"""
_TOKEN = re.compile(rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:{_VALUE}|[^>])*+)(?:>|\Z))", re.S)
_NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)


class Element:
    """``parts`` holds its elements and texts in page order; ``links`` says of each text whether all of it is in links."""

    __slots__ = ("linked", "names", "parts", "role", "tag")

    def __init__(self, tag: str, attributes: str = "") -> None:
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMED.finditer(attributes)} if attributes.strip() else {}
        self.tag = tag
        self.names = f"{found.get('class', '')} {found.get('id', '')}".split()
        self.role = "none" if "hidden" in found or found.get("aria-hidden", "").lower() == "true" else found.get("role", "").lower()
        self.parts: list[Element | str] = []
        self.linked: list[bool] = []


def parse(html: str) -> Element:
    """The tree of a page, however broken; an element left open ends with the one around it."""
    root = Element("html")
    open_elements, line, plain, links = [root], [], 0, 0

    def end_block() -> None:
        nonlocal plain
        text = " ".join(unescape("".join(line)).split())
        if text:
            open_elements[-1].parts.append(text)
            open_elements[-1].linked.append(not plain)
        line.clear()
        plain = 0

    def close(tags: set[str], within: set[str]) -> None:
        for i in range(len(open_elements) - 1, 0, -1):
            if open_elements[i].tag in tags:
                del open_elements[i:]
                return
            if open_elements[i].tag in within:
                return

    at = 0
    while at < len(html):
        token = _TOKEN.search(html, at)
        text = html[at:token.start() if token else len(html)]
        line.append(text)
        plain += not links and not text.isspace() and text != ""
        if not token:
            break
        at, tag, closing = token.end(), (token[2] or "").lower(), bool(token[1])
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                line.append(" ")
        elif tag:
            end_block()
            links = 0
            if closing:
                close({tag}, set())
            elif tag not in ("html", "body", "head"):
                close({"p"}, {"table", "button", "td", "th"})
                if tag in _ENDS:
                    ended, within = _ENDS[tag]
                    for _ in ended:
                        close(ended, within)
                if tag not in VOID and len(open_elements) < DEEPEST:
                    open_elements.append(Element(tag, token[3]))
                    open_elements[-2].parts.append(open_elements[-1])
    end_block()
    return root
