"""Splitting a web page into its text blocks, each with the elements around it."""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements of formulas.  Their texts are set apart by spaces, so that 1 over 2 is not 12.
FORMULA = frozenset("math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
                    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
INLINE = FORMULA | frozenset("a abbr annotation annotation-xml b bdi bdo br cite code data dfn em font i img kbd label mark "
                              "q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("head script style template noscript svg object iframe textarea select annotation "
                   "annotation-xml".split())

#: What may stand in a head.  Anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())

#: Opening tags that end an open element whose own end tag may be left out: what they
#: end, and the elements beyond which they end nothing, such as the list around an item.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
ENDS |= dict.fromkeys(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split(), ({"p"}, {"td", "th", "caption", "button"}))


@dataclass(slots=True)
class Block:
    path: tuple[str, ...]
    text: str
    linked: int


class Blocks(HTMLParser):
    """Collects ``blocks``: text between two borders of block elements, with references
    decoded and white space turned into single spaces.  The path names the open
    elements, each followed by its classes, id and role with a leading dot."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.linked = self.unread = self.links = 0

    def finish(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(tuple(name for _, names in self.open for name in names), text, self.linked))
        self.parts, self.linked = [], 0

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def end_before(self, tag: str) -> None:
        ended, borders = ENDS.get(tag, ((), ()))
        if ended:
            for name, _ in reversed(self.open):
                if name in ended:
                    return self.handle_endtag(name)
                if name in borders:
                    return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and self.in_head():
            self.handle_endtag("head")
        if tag not in INLINE:
            self.finish()
            self.end_before(tag)
        elif tag == "br" or tag in FORMULA:
            self.parts.append(" ")
        if tag not in EMPTY:
            marks = " ".join(value for name, value in attributes if name in ("class", "id", "role") and value)
            self.open.append((tag, (tag, *("." + mark for mark in marks.lower().split()))))
            self.unread += tag in UNREAD
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish()
        if any(name == tag for name, _ in self.open):
            while True:
                name, _ = self.open.pop()
                self.unread -= name in UNREAD
                self.links -= name == "a"
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self.in_head() and data.strip():
            self.handle_endtag("head")
        if not self.unread:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish()
    return parser.blocks
