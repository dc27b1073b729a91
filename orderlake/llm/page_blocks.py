"""Text blocks of a web page, and pages with known main text to learn from."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np

# Quantifiers that never give back keep the search linear on broken markup.
MARKUP = re.compile(
    r"""(?isx)<!--.*?(?:-->|\Z)
    | <(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][a-z0-9:-]*+)((?:[^"'<>]++|"[^"]*+"|'[^']*+')*+)>
    | <[!?][^<>]*+>"""
)
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

# Elements that stand within a line of text; any other one begins a new block.
INLINE = frozenset(
    "a abbr acronym area b bdi bdo big cite code data del dfn em font i img ins kbd label map mark nobr picture q rb rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd option tr td th".split())
# Elements that hold parts of a page rather than text.
CONTAINERS = frozenset("html body main article section div table tbody tr td center form aside nav header footer".split())

# Elements and telling names on the way from the root to a block are hashed into so many bits.
PATH_BITS = 512
# A part of the page leads on to the main text if it holds this share of the text around it.
LEADING_SHARE = 0.6


@dataclass(slots=True)
class Block:
    """A leaf's text, its innermost element, the hashed names on its path, and the share of its text in links.

    ``away`` counts the levels between the block and the part of the page that
    holds most of its text, 0 inside of it.
    """

    text: str
    tag: str
    path: int
    linked: float
    away: int = 0


@lru_cache(maxsize=1 << 16)
def path_bit(name: str) -> int:
    return 1 << crc32(name.encode()) % PATH_BITS


class Elements:
    """The elements of a page in the order of their start tags; the first stands for the page."""

    def __init__(self):
        self.parents, self.paths, self.tags, self.sizes = [0], [0], [""], [0]
        self.open, self.counts = [0], Counter()

    def start(self, tag: str, attributes: str) -> None:
        if tag in SELF_CLOSING and self.tags[self.open[-1]] == tag:
            self.end(tag)
        path = self.paths[self.open[-1]] | path_bit(f"<{tag}>")
        for given in NAMES.findall(attributes) if attributes else ():
            for part in NAME_PART.findall("".join(given)):
                if part.lower() in TELLING_NAMES:
                    path |= path_bit(part.lower())
        self.parents.append(self.open[-1])
        self.paths.append(path)
        self.tags.append(tag)
        self.sizes.append(0)
        self.open.append(len(self.tags) - 1)
        self.counts[tag] += 1

    def end(self, tag: str) -> None:
        while self.counts[tag]:
            ended = self.tags[self.open.pop()]
            self.counts[ended] -= 1
            if ended == tag:
                break

    def levels_away(self) -> list[int]:
        """For every element, how far it stands from the part of the page that holds most of its text."""
        sizes = self.sizes.copy()
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
        # An element starts after its parent, so one pass follows the leading parts down.
        leading, level = 0, {0: 0}
        for i in range(1, len(sizes)):
            if self.parents[i] == leading and self.tags[i] in CONTAINERS and sizes[i] and sizes[i] >= LEADING_SHARE * sizes[leading]:
                leading = i
                level[i] = len(level)
        reached = [0] * len(sizes)
        for i in range(1, len(sizes)):
            reached[i] = level.get(i, reached[self.parents[i]])
        return [len(level) - 1 - r for r in reached]


def page_blocks(page: str) -> list[Block]:
    """All visible text of a page, block by block, in page order."""
    elements, blocks, places = Elements(), [], []
    parts: list[str] = []
    linked = links = place = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            element = elements.open[-1]
            share = min(1.0, linked / len(text))
            blocks.append(Block(text, elements.tags[element], elements.paths[element], share))
            places.append(element)
            elements.sizes[element] += int(len(text) * (1 - share))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * (links > 0)

    for m in MARKUP.finditer(page):
        add(page[place : m.start()])
        place = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
            if m[2]:
                elements.end(tag)
            elif tag not in VOID:
                elements.start(tag, m[4])
        elif tag == "a":
            links = max(0, links + (-1 if m[2] else 1))
    add(page[place:])
    close_block()
    away = elements.levels_away()
    for block, element in zip(blocks, places):
        block.away = away[element]
    return blocks


# Names that sites give to the parts of a page, by part.
PART_NAMES = {
    "menu": "nav navigation menu navbar topbar breadcrumbs tabs links",
    "header": "header masthead banner branding logo site-header",
    "footer": "footer site-footer bottom copyright colophon legal",
    "sidebar": "sidebar aside widget rail related recommended trending popular tags",
    "notice": "cookie consent notice gdpr alert popup modal message privacy banner",
    "advert": "ad ads advert advertisement sponsored promo sponsor banner-ad adsense",
    "form": "form search newsletter subscribe signup login contact",
    "comments": "comments comment discussion replies reply responses disqus",
}
PART_TAGS = {
    "menu": "nav ul div", "header": "header div", "footer": "footer div", "sidebar": "aside div section",
    "notice": "div section", "advert": "div aside", "form": "form", "comments": "section div ol",
}
PART_WORDS = {
    "menu": "home about contact news products next previous", "header": "home welcome search menu",
    "footer": "copyright all rights reserved terms privacy imprint ©", "sidebar": "related more popular read also latest",
    "notice": "we use cookies accept privacy settings continue", "advert": "sponsored buy now offer sale advertisement",
    "form": "subscribe email your name send search submit", "comments": "reply said comments posted ago likes",
}
# Words of invented pages are made of three of these; some are empty.
SYLLABLES = np.array([*"an be co de er fi go ha in jo ka le mo na or pe qu ra so ti um ve wi xa yo zu th ch é ü ß ñ".split(), *[""] * 10])
ARTICLE_NAMES = "content article post entry story main body text entry-content article-body post-content".split()


# What tells a part or an article; other names say nothing to a reader of the page and are passed over.
TELLING_NAMES = frozenset(p.lower() for names in (*PART_NAMES.values(), " ".join(ARTICLE_NAMES)) for p in NAME_PART.findall(names))
# Share of the invented pages whose parts have telling names.
NAMED_PAGES = 0.5


def training_page(rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """The blocks of an invented page, and which of them are main text."""
    main: set[str] = set()
    named = rng.random() < NAMED_PAGES

    def pick(options):
        return options[int(rng.integers(len(options)))]

    def words(n: int) -> str:
        text = " ".join("".join(s) for s in SYLLABLES[rng.integers(len(SYLLABLES), size=(n, 3))])
        return " ".join(text.split() or ["wo"]).capitalize() + pick(["", ".", "."])

    def wrap(tag: str, inner: str, names: str = "") -> str:
        names = names if named else ""
        return f"<{tag}{pick([' class', ' id']) + '=' + chr(34) + names + chr(34) if names else ''}>{inner}</{tag}>"

    def other(part: str, within: bool = False) -> str:
        tag, plain = pick(PART_TAGS[part].split()), rng.random() < 0.3
        # A plain element names its part by its tag alone.
        names = "" if plain and tag not in ("div", "ul", "section", "ol", "ins") else pick(PART_NAMES[part].split())
        known = PART_WORDS[part].split()
        # Within an article only its element or its words can tell a part without a telling name.
        told = named or not within
        texts = [
            " ".join([words(int(rng.integers(1, 25 if part in ("comments", "advert", "footer", "notice", "sidebar") else 4)))] + [pick(known) for _ in range(int(rng.integers(0, 2)) if told else 3)])
            for _ in range(int(rng.integers(1, 7)))
        ]
        if part == "menu" or rng.random() < 0.25:
            inner = "".join(wrap("li", wrap("a", t)) for t in texts)
            return wrap(tag, inner if tag in ("ul", "ol") else wrap("ul", inner), names)
        return wrap(tag, "".join(wrap(pick(["p", "div", "span", "h3", "label"]), t) if rng.random() < 0.7 else t for t in texts[:3]), names)

    def paragraph() -> str:
        text = words(int(rng.integers(1, pick([4, 90, 90]))))
        main.add(text)
        tag = pick(["p", "p", "p", "p", "li", "h2", "h3", "blockquote", "td", "pre"])
        shown = wrap("b", text) if rng.random() < 0.1 else wrap("a", text) if rng.random() < 0.05 else text
        return wrap({"li": "ul", "td": "table"}.get(tag, "div"), wrap(tag, shown)) if tag in ("li", "td") else f"<{tag}>{shown}" + f"</{tag}>" * int(rng.random() < 0.95)

    title = words(int(rng.integers(2, 12)))
    body = [paragraph() for _ in range(int(rng.integers(1, 16)))]
    for _ in range(int(rng.integers(0, 3))):
        body.insert(int(rng.integers(len(body) + 1)), other(pick(["advert", "form", "sidebar", "notice"]), within=True))
    if rng.random() < 0.3:
        body.append(other("comments", within=True))
    heading = words(int(rng.integers(1, 12)))
    main.add(heading)
    article = f"<h1>{heading}</h1>" + "".join(body)
    article = wrap("article", article, pick(["", "", *ARTICLE_NAMES])) if rng.random() < 0.6 else wrap(pick(["div", "main", "section"]), article, pick(ARTICLE_NAMES))
    before = [other(p) for p in ("notice", "header", "menu", "advert", "form") if rng.random() < 0.5]
    after = [other(p) for p in ("sidebar", "comments", "advert", "form", "footer") if rng.random() < 0.5]
    page = f"<html><head><title>{title}</title></head><body>{''.join(before)}{article}{''.join(after)}</body></html>"
    blocks = page_blocks(page)
    return blocks, [b.text in main and b.tag != "title" for b in blocks]
