"""Cuts HTML into leaf blocks: the stretches of text between block-level tags, with their ancestors."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

BLOCK_TAGS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section select summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements whose content is no text of the page, with the tag that ends each.
SILENT = {t: re.compile(rf"(?i)</{t}\b[^>]*>?") for t in "script style template noscript title svg iframe object canvas textarea".split()}
#: An opening tag ends an open element of the second set, unless one of the third set lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
PARAGRAPH = ({"p"}, BLOCK_TAGS - {"p"})
#: Comments, declarations, and tags. A value after "=" may be quoted and then hold a ">"; any other quote is plain text.
TOKEN = re.compile(
    r"""(?xs) <!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)*+) (?:>|\Z)"""
)
WORD = re.compile(r"[a-z]+")
MARKS = re.compile(r"""(?i)(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")


@dataclass
class Block:
    """Text of a leaf block, the tags and the words of classes, ids and roles around it, and how much of it is linked."""

    text: str
    tags: tuple[str, ...]
    marks: tuple[str, ...]
    linked: int


class _Cutter:
    """Follows the open block elements and gathers the text between them.

    The open tags and their words are counted, so that a page with very many
    unclosed elements takes no longer than any other.
    """

    def __init__(self):
        self.blocks: list[Block] = []
        self.path: list[tuple[str, list[str]]] = []
        self.tags: Counter[str] = Counter()
        self.marks: Counter[str] = Counter()
        self.text: list[str] = []
        self.links = self.linked = 0

    def enter(self, tag: str, marks: list[str]) -> None:
        self.path.append((tag, marks))
        self.tags[tag] += 1
        self.marks.update(marks)

    def leave(self, depth: int) -> None:
        """Ends all elements from a depth on."""
        for tag, marks in self.path[depth:]:
            for counts, names in ((self.tags, [tag]), (self.marks, marks)):
                for name in names:
                    counts[name] -= 1
                    if not counts[name]:
                        del counts[name]
        del self.path[depth:]

    def add(self, text: str) -> None:
        self.text.append(text)
        self.linked += len(text) * self.links

    def end_block(self) -> None:
        if self.text:
            text = " ".join(unescape("".join(self.text)).split())
            if text:
                self.blocks.append(Block(text, tuple(self.tags), tuple(self.marks), self.linked))
            self.text, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.text.append(" ")
        elif tag in BLOCK_TAGS:
            self.end_block()
            ended, walls = CLOSES.get(tag, PARAGRAPH)
            if any(t in self.tags for t in ended):
                for i in range(len(self.path) - 1, -1, -1):
                    if self.path[i][0] in walls:
                        break
                    if self.path[i][0] in ended:
                        self.leave(i)
            if tag != "hr":
                marks = " ".join(map("".join, MARKS.findall(attributes))) if "=" in attributes else ""
                self.enter(tag, WORD.findall(marks.lower()))

    def close(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        elif tag in BLOCK_TAGS:
            self.end_block()
            if tag in self.tags:
                self.leave(next(i for i in range(len(self.path) - 1, -1, -1) if self.path[i][0] == tag))


def blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order, with references decoded and white space joined; scripts and styles have none."""
    html, at, cutter = html or "", 0, _Cutter()
    while found := TOKEN.search(html, at):
        if found.start() > at:
            cutter.add(html[at : found.start()])
        at = found.end()
        if tag := found[2]:
            tag = tag.lower()
            if found[1]:
                cutter.close(tag)
            elif tag in SILENT:
                end = SILENT[tag].search(html, at)
                at = end.end() if end else len(html)
            else:
                cutter.open(tag, found[3])
    cutter.add(html[at:])
    cutter.end_block()
    return cutter.blocks
