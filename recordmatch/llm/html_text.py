"""The main text of web pages, by rules on blocks in two passes.

A page is cut into blocks at block-level tags. What the markup itself sets
apart (menus, footers, forms, scripts and the like) goes first. The first pass
then decides blocks by length, stop-word density and link density; the second
lets the undecided, short ones or such with few stop words, take the label of
the nearest decided neighbours in their part of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordmatch.llm.common import small_batches

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """
    the of and to in a is that it was for on are as with his they at be this from have or by one had not but what
    all were when we there can an your which their if will he she you do has would so no about than them her
    le la les de des du un une et est en que qui dans ce il elle pas ne sur se au aux avec pour par plus son sa ses
    mais ou nous vous sont ont cette comme
    der die das und ist von den dem des ein eine einer nicht mit auf für sich als auch es an werden aus er hat dass
    sie nach wird bei um am sind noch wie einem über so zum war haben nur oder aber vor zur bis
    el los las una y que del se por con no para su al lo como más pero sus le ha me si sin sobre este ya entre
    cuando todo esta ser son dos también fue había era muy
    """.split()
)
#: Elements without text of the page.
UNREAD = frozenset("script style noscript template title textarea iframe svg object select".split())
#: Elements that hold something else than the page's article.
ASIDE = frozenset("nav aside footer form button dialog menu".split())
#: Words in the class, id or role of elements beside the article; page layouts are named by them too.
LAYOUT_WORDS = frozenset(
    """
    banner nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary footer contentinfo header masthead
    login search share sharing social widget toolbar pagination pager skip
    """.split()
)
#: Words in the class, id or role of elements with running text of another kind.
OTHER_WORDS = frozenset(
    """
    ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr
    notice notices alert popup modal newsletter subscribe subscription signup related recommended comment comments
    commentlist discussion disqus reply replies respond copyright disclaimer
    """.split()
)
#: Words that only say what kind of box a class name is for, as in comment-list.
BOX_WORDS = frozenset(
    """
    area articles bar block body bottom box buttons container entry inner item items left link links list main posts
    right section slot thread top unit wrap wrapper
    """.split()
)
#: What a heading may be about, so that an id made from it says nothing of the element.
TOPICS = frozenset(
    """
    advertising alert alerts consent copyright discussion notice notices promotion related replies reply respond
    search sharing social subscription navigation
    """.split()
)
#: Elements that end a block of text.
BLOCK = frozenset(
    """
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section
    summary table tbody td tfoot th thead tr ul
    """.split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Block elements that the next block element ends.
LINES = HEADINGS | {"p"}
_LISTS, _CELLS, _ROWS = frozenset("ul ol menu dir table".split()), frozenset("td th".split()), frozenset("tr td th".split())
_TABLE = frozenset(["table"])
#: Other elements that may lack an end tag: the open ones that each ends, and those it doesn't reach beyond.
ENDS = {
    "li": (frozenset(["li"]), _LISTS),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), _LISTS | {"dl"})),
    **dict.fromkeys(_CELLS, (_CELLS, _TABLE)),
    "tr": (_ROWS, _TABLE),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_ROWS | {"thead", "tbody", "tfoot", "caption"}, _TABLE)),
}

_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-z][^\s/>]*))", re.IGNORECASE)
_ATTRIBUTES = re.compile(r"""((?:[^"'>]|"[^"]*"|'[^']*')*+)>""")
_END_OF = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in UNREAD}
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_ID = re.compile(r"""\bid\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
#: What a class says of the page around it, as in has-sidebar.
_SAID_OF_PAGE = re.compile(r"(?<![^\s_-])(?:has|with|without|no)[_-]\S*")
_NOT_LETTERS = re.compile(r"[^a-z]+")
_EDGES = re.compile(r"^\W+|\W+$")


def tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """``(start, end, closes, name, attributes)`` of each tag in turn.

    Comments and elements without text of the page are one tag with no name. A
    tag that nothing ends is text. The scan only moves forward.
    """
    at, quotes = 0, True
    while found := _MARKUP.search(page, at):
        start, inside = found.span()
        name = (found[3] or "").lower()
        if found[1]:
            end = page.find("-->", inside)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, False, "", ""
            continue
        whole = _ATTRIBUTES.match(page, inside) if quotes and name else None
        if whole is None:
            # An open quote in an earlier tag; from there on, the next bracket ends a tag.
            quotes = quotes and not name
            end = page.find(">", inside)
            if end < 0:
                return
            attributes, at = page[inside:end], end + 1
        else:
            attributes, at = whole[1], whole.end()
        if name in UNREAD and not found[2] and not (name == "svg" and attributes.endswith("/")):
            closing = _END_OF[name].search(page, at)
            end = page.find(">", closing.end()) if closing else -1
            at, name = end + 1 if end >= 0 else len(page), ""
        yield start, at, bool(found[2]), name, attributes


@dataclass
class Block:
    """A block's text, the characters of it in links, the article it lies in (0: none), and whether it is a heading."""

    text: str
    linked: int
    article: int
    heading: bool = False


@dataclass
class _Element:
    """An element, what sets it apart from the article, and what it holds.

    ``aside`` is for sure; ``words``, the set of words that name it, depends on
    what it holds: characters outside links, those of its longest article, and a
    main element or headline.
    """

    tag: str
    parent: _Element | None
    article: int
    aside: bool = False
    words: frozenset[str] | None = None
    running: int = 0
    longest: int = 0
    main: bool = False
    headline: bool = False


def _words_within(attributes: str) -> set[str]:
    """The words that name an element inside an article.

    There, names also tell what a section is about (related-work, notice-period).
    A word counts if the rest of its name only speaks of boxes.
    """
    of_ids = " ".join(a or b or c for own in _ID.findall(attributes) for a, b, c in _NAMED.findall(own)).lower().split()
    others = " ".join(a or b or c for a, b, c in _NAMED.findall(_ID.sub(" ", attributes))).lower()
    words = set()
    for name in [name for name in of_ids if name not in TOPICS] + _SAID_OF_PAGE.sub("", others).split():
        parts = {part for part in _NOT_LETTERS.split(name) if part} - BOX_WORDS
        if parts <= OTHER_WORDS | LAYOUT_WORDS:
            words |= parts
    return words


def _named(tag: str, attributes: str, article: int) -> frozenset[str] | None:
    """The word set that an element's class, id or role takes a word from."""
    if tag in ("html", "body", "article", "main") or (tag == "header" and article):
        return None
    if tag in LINES or tag == "dt":
        # Ids of headings and terms are made from their text.
        attributes = _ID.sub(" ", attributes)
    named = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower()
    words = _words_within(attributes) if article else set(_NOT_LETTERS.split(_SAID_OF_PAGE.sub("", named)))
    if article or (tag in LINES or tag in ENDS) and tag != "td":
        words.discard("header")
    return next((known for known in (OTHER_WORDS, LAYOUT_WORDS) if not known.isdisjoint(words)), None)


def _settle(elements: list[_Element], short: int) -> None:
    """Set named elements apart, but for those around the page's article."""
    for element in reversed(elements[1:]):
        if element.tag in ("article", "main"):
            element.longest = max(element.longest, element.running)
            element.main |= element.tag == "main"
        if element.main or element.headline and element.words is OTHER_WORDS:
            element.words = None
        if not element.aside and element.words is not OTHER_WORDS:
            around = element.parent
            around.running += element.running
            around.longest = max(around.longest, element.longest)
            around.main |= element.main
            around.headline |= element.headline
    page = elements[0]
    for element in elements[1:]:
        if element.words is OTHER_WORDS:
            if element.longest and not page.longest and page.running < short:
                # Hardly any text but in here: the word speaks of the page, as in comments-open.
                page.running, page.longest = element.running, element.longest
            else:
                element.aside = True
        elif element.words is LAYOUT_WORDS:
            # Teasers in a sidebar are articles as well, but short ones.
            held, most = (element.longest, page.longest) if page.longest else (element.running, page.running)
            element.aside |= 2 * held <= most
        element.aside |= element.parent.aside


def _end(opened: list[_Element], ended: frozenset[str], within: frozenset[str]) -> None:
    """Close the outermost open element of ``ended`` that lies inside the nearest of ``within``."""
    last = len(opened)
    for at in range(len(opened) - 1, 0, -1):
        if opened[at].tag in within:
            break
        if opened[at].tag in ended:
            last = at
    del opened[last:]


def blocks(page: str, *, short: int = 70) -> list[Block]:
    """The page's blocks in order, without what its markup sets apart.

    Below ``short`` characters, what lies around an article doesn't count as text.
    """
    found: list[tuple[Block, _Element]] = []
    parts: list[str] = []
    opened = [_Element("", None, 0)]
    elements = opened[:]
    linked = links = articles = end = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            heading = opened[-1].tag in HEADINGS
            found.append((Block(text, linked, opened[-1].article, heading), opened[-1]))
            opened[-1].running += max(0, len(text) - linked)
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text and not opened[-1].aside:
            parts.append(text)
            linked += len(text.strip()) if links else 0

    for start, after, closes, tag, attributes in tags(page):
        read(page[end:start])
        end = after
        if tag == "a":
            links = 0 if closes else 1
        elif tag == "br":
            read(" ")
        elif tag in BLOCK:
            close()
            if opened[-1].tag in LINES:
                opened.pop()
            if tag in ENDS:
                ended, within = ENDS[tag]
                _end(opened, frozenset([tag]) if closes else ended, within)
            if tag in ("hr", "option") or (closes and (tag in LINES or tag in ENDS)):
                continue
            if not closes:
                opened[-1].headline |= tag == "h1"
                articles += tag in ("article", "main")
                inside = opened[-1]
                element = _Element(tag, inside, articles if tag in ("article", "main") else inside.article)
                element.aside = inside.aside or tag in ASIDE or (tag == "header" and not inside.article)
                if attributes and not element.aside:
                    element.aside = tag not in ("html", "body", "article", "main") and bool(_HIDDEN.search(attributes))
                    element.words = _named(tag, attributes, inside.article)
                opened.append(element)
                elements.append(element)
            elif any(element.tag == tag for element in opened):
                while opened.pop().tag != tag:
                    pass
    read(page[end:])
    close()
    _settle(elements, short)
    return [block for block, element in found if not element.aside]


def decide(block: Block, *, short: int, stop_share: float, link_share: float) -> bool | None:
    """Whether a block is main text, or None if its own words don't tell.

    Links mark menus only outside an article, and never a headline.
    """
    if block.linked > link_share * len(block.text) and not block.article:
        return None if block.heading else False
    if len(block.text) < short:
        return None
    words = [_EDGES.sub("", word) for word in block.text.lower().split()]
    return True if sum(word in STOP_WORDS for word in words) >= stop_share * len(words) else None


def main_text(page: str, *, short: int = 70, stop_share: float = 0.15, link_share: float = 0.5) -> str:
    """The main text of a page, its blocks joined by line feeds."""
    every = blocks(page, short=short)
    first = [decide(b, short=short, stop_share=stop_share, link_share=link_share) for b in every]
    long = [own is None and len(b.text) >= short for b, own in zip(every, first, strict=True)]
    if sum(len(b.text) for b, is_long in zip(every, long, strict=True) if is_long) > sum(
        len(b.text) for b, own in zip(every, first, strict=True) if own
    ):
        # Most of the page is in another language, or of names and figures: its stop words tell nothing.
        first = [True if is_long else own for own, is_long in zip(first, long, strict=True)]
    spread = True in first
    marked = any(b.article for b in every)
    before: list[bool | None] = []
    after: list[bool | None] = []
    for order, labels in ((range(len(every)), before), (range(len(every) - 1, -1, -1), after)):
        last, part = None, -1
        for at in order:
            if every[at].article != part:
                last, part = None, every[at].article
            # Within an article, or where nothing else is decided, a linked block says nothing about its neighbours.
            last = first[at] if first[at] or (first[at] is False and spread and not part) else last
            labels.append(last)
    after.reverse()
    kept = []
    for block, own, is_long, left, right in zip(every, first, long, before, after, strict=True):
        if own is None:
            near = [label for label in (left, right) if label is not None]
            own = (any if is_long else all)(near) if near else bool(block.article) or not marked
        if own:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row with ``html``.

    ``text`` holds the article's blocks in page order, one a line, with
    character references decoded and white space made single spaces. NULL,
    empty and text-free pages give the empty string; ``n_chars`` counts code
    points. Repeated rows each give a row; other columns are left out.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [main_text(page or "") for page in batch.column("text").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            sizes = pa.array([len(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, sizes], ["page_id", "url", "text", "n_chars"])

    read = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string").alias("text"))
    return read.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
