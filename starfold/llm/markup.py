"""HTML split into blocks of running text, with the elements around each block."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Attributes of a tag. Each part ends at a bounded place or at the next tag, so that pages full of unclosed
# tags and quotes are read in linear time.
ATTRIBUTES = (r"(?:(?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+'|\"[^\"]{0,5000}+\"|'[^']{0,5000}+'){0,400}+|[^<>]*+)")
# Comments, drawings closed by their own tag, elements whose content is never shown as text,
# declarations, then tags.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?=[\s/]){ATTRIBUTES}(?<=/)>"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object|select)(?=[\s/>]){ATTRIBUTES}>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^<>]*>"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*+)(?P<attributes>{ATTRIBUTES})>",
    re.IGNORECASE | re.DOTALL)
HINT = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""",
                  re.IGNORECASE)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q ruby rp "
                   "rt s samp small span strike strong sub sup time tt u var wbr input br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Opening one of these ends an open element of the listed kinds, up to the nearest container.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}
# Elements nested deeper are siblings, as in browsers.
DEEPEST = 200
CONTAINERS = frozenset("ul ol dl table div section article aside nav main header footer body form blockquote".split())


@dataclass(eq=False)
class Element:
    """An open element: its name, the words of its class, id and role, its parent, and whether its
    text belongs to a link."""

    name: str
    hints: str = ""
    parent: Element | None = None
    depth: int = 0
    linked: bool = False


@dataclass
class Block:
    """Text between two block-level boundaries, white space runs turned into single spaces."""

    element: Element
    text: str
    link_chars: int = 0


@dataclass
class _Run:
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0


def text_blocks(page: str | None) -> list[Block]:
    """Blocks of a page in page order, without scripts, styles, comments and the title element.

    Character references are decoded. Unclosed and stray tags are tolerated as browsers do.
    """
    page = page or ""
    here, run, blocks, at = Element("#page"), _Run(), [], 0

    def close_run() -> None:
        text = " ".join("".join(run.parts).split())
        if text:
            container = here
            while container.name in INLINE and container.parent:
                container = container.parent
            blocks.append(Block(container, text, run.link_chars))
        run.parts.clear()
        run.link_chars = 0

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            run.parts.append(text)
            if here.linked:
                run.link_chars += len(text.strip())

    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        name = token["name"]
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            run.parts.append(" ")
            continue
        if name not in INLINE:
            close_run()
        if token["end"]:
            here = _closed(here, name)
        elif name not in VOID:
            if name not in INLINE:
                here = _ended_before(here, name)
            attributes = token["attributes"]
            hints = " ".join(filter(None, sum(HINT.findall(attributes), ()))) if "=" in attributes else ""
            above = here if here.depth < DEEPEST else here.parent
            here = Element(name, hints, above, above.depth + 1, name == "a" or name in INLINE and above.linked)
    add(page[at:])
    close_run()
    return blocks


def _closed(here: Element, name: str) -> Element:
    """Where an end tag leads: to the parent of the nearest open element of that name."""
    element = here
    while element.parent:
        if element.name == name:
            return element.parent
        if name in INLINE and element.name not in INLINE:
            break
        element = element.parent
    return here


def _ended_before(here: Element, name: str) -> Element:
    """Where a block-level start tag belongs: it ends an open paragraph, and items their like."""
    ended = ENDS_BEFORE.get(name, set()) | {"p"} | (HEADINGS if name in HEADINGS else set())
    element, place = here, here
    while element.parent and element.name not in CONTAINERS:
        if element.name in ended:
            place = element.parent
        element = element.parent
    while place.name in INLINE and place.parent:
        place = place.parent
    return place
