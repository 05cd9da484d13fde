"""The main text of web pages by block rules in two passes.

A page is cut into blocks at its block elements. The first pass judges a block by
itself: elements made for menus, adverts, forms or comments are no article, nor are
blocks that are mostly links; long blocks with enough stop words are. The rest, short
blocks above all, take the label of the nearest decided neighbour in the second pass.

An ``article`` element, or else ``main``, says where the article is. Then nothing else on
the page counts, and unclear blocks in it are taken for text more readily.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pricetide.llm.texts import map_texts, read_table

#: Frequent small words of English, French, German, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
    a about all and are as at be but by for from had has have he her his i in is it not of on or she that the their
    they this to was we were which will with you
    au aux avec ce dans de des du elle en est et il la le les mais ne nous par pas plus pour que qui sa se son sur un une
    als am auch auf aus bei das dem den der die ein eine einer er es für im ist mit nicht sich sie sind über um und
    von war wie wird zu zum
    al como con del el ella las lo los más no para pero por si sin su sus una y
    che della di gli ha non più sono
    ao com da do dos em mas na não o os uma
    dat een het met niet van voor wij zijn
""".split())
#: Elements whose content is no markup, up to their end tag; none of it is shown as text of the page.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold text of the article.
OUTSIDE = frozenset("""nav footer aside form noscript button select dialog template svg math canvas audio video
    object menu""".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img""".split())
#: Parts of class names, ids and roles that mark what isn't the article.
MARKS = frozenset("""ad ads adsense advert advertisement advertisements advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr
    menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion related replies
    respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: First parts of names that tell a state of the page, such as "has-sidebar".
STATES = frozenset("has have is no not with without".split())
#: Least words of a block that is judged by its stop words, and their least share.
LONG, STOP_SHARE = 12, 0.2
#: Share of a block's letters in links from which it is no text.
LINK_SHARE = 0.5

TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)((?:[^=>]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>")
NAMES = re.compile(r"(?:^|[\s\"'/])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in RAW}
WORD = re.compile(r"[^\W\d_]+")
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """Text between two block tags: its pieces, the letters among them in links, the
    element that holds it, whether that is no article, and the article it lies in."""

    tag: str
    outside: bool
    article: int
    main: bool
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def marked(attributes: str) -> bool:
    """Whether a class name, id or role says that an element isn't the article."""
    for names in NAMES.findall(attributes):
        for name in "".join(names).split():
            parts = [part.lower() for part in PART.findall(name)]
            if parts and parts[0] not in STATES and (parts[0] in MARKS or parts[-1] in MARKS):
                return True
    return False


class Page:
    """Reads a page once from start to end and collects its blocks.

    Open elements lie on a stack, so that a tag that was never closed ends with
    the element around it.
    """

    def __init__(self, page: str) -> None:
        self.blocks: list[Block] = []
        self.stack: list[tuple[str, bool]] = []
        self.open: dict[str, int] = {}
        self.outside = self.articles = self.breaks = 0
        self.new_block("body")
        at, size = 0, len(page)
        while at < size:
            start = page.find("<", at)
            self.add(page[at:start if start >= 0 else size])
            if start < 0:
                break
            at = self.markup(page, start)

    def markup(self, page: str, start: int) -> int:
        """Handles what begins with the ``<`` at ``start``; returns where it ends."""
        if page.startswith("<!--", start):
            end = page.find("-->", start + 2)
            return end + 3 if end >= 0 else len(page)
        following = page[start + 1:start + 2]
        if following in ("!", "?") or (following == "/" and not page[start + 2:start + 3].isalpha()):
            end = page.find(">", start)
            return end + 1 if end >= 0 else len(page)
        if following != "/" and not (following.isascii() and following.isalpha()):
            self.add("<")
            return start + 1
        tag = TAG.match(page, start + 1)
        if not tag:  # The page was cut off within a tag.
            return len(page)
        name = tag[2].lower()
        if tag[1]:
            self.close(name)
        elif name in RAW:
            end = RAW_END[name].search(page, tag.end())
            return end.start() if end else len(page)
        else:
            self.start(name, tag[3])
        return tag.end()

    def add(self, text: str) -> None:
        if not text:
            return
        text = html.unescape(text)
        if not text.isspace():
            self.breaks = 0
            if self.open.get("a"):
                self.blocks[-1].linked += sum(map(len, WORD.findall(text)))
        self.blocks[-1].pieces.append(text)

    def new_block(self, tag: str) -> None:
        if self.blocks and not any(piece.strip() for piece in self.blocks[-1].pieces):
            self.blocks.pop()
        article = self.articles if self.open.get("article") else 0
        self.blocks.append(Block(tag, self.outside > 0, article, bool(self.open.get("main"))))

    def start(self, name: str, attributes: str) -> None:
        if name == "br":
            self.breaks += 1
            self.blocks[-1].pieces.append(" ")
            if self.breaks > 1:
                self.new_block(self.blocks[-1].tag)
        elif name in VOID:
            if name == "hr":
                self.new_block("hr")
        else:
            if name in ("p", "a") and self.stack and self.open.get(name):
                if name == "a" or self.stack[-1][0] == "p":
                    self.close(name)
            if name in ("article", "main") and self.open.get("form"):  # A form around the whole page.
                self.outside -= sum(outside for tag, outside in self.stack if tag == "form")
                self.stack = [(tag, outside and tag != "form") for tag, outside in self.stack]
            comment = name == "article" and self.open.get("article", 0) > 0
            outside = (name in OUTSIDE or comment or name == "header" and not self.open.get("article")
                       or name not in ("html", "body", "main") and bool(attributes) and marked(attributes))
            self.stack.append((name, outside))
            self.open[name] = self.open.get(name, 0) + 1
            self.outside += outside
            self.articles += name == "article" and not comment
            if name not in INLINE or outside:
                self.new_block(name)

    def close(self, name: str) -> None:
        if not self.open.get(name):
            return
        left, ended = False, False
        while not ended:
            tag, outside = self.stack.pop()
            self.open[tag] -= 1
            self.outside -= outside
            left |= outside or tag not in INLINE
            ended = tag == name
        if left:
            self.new_block(self.stack[-1][0] if self.stack else "body")


def first_label(block: Block) -> bool | None:
    """Whether a block is text of the article as far as it tells by itself; None: unclear."""
    if block.outside:
        return False
    words = WORD.findall(block.text)
    letters = sum(map(len, words))
    if block.linked > LINK_SHARE * letters:
        return None if block.tag in ("p", "h1", "h2", "h3") else False
    if len(words) < LONG:
        return None
    stops = sum(word.lower() in STOP_WORDS for word in words)
    return True if stops >= STOP_SHARE * len(words) else None


def nearest(labels: list[bool | None]) -> list[tuple[int, bool]]:
    """For each place the distance and label of the last decided one before it; the
    first place, which is decided, counts as its own."""
    found, last = [], 0
    for i, label in enumerate(labels):
        found.append((i - last, labels[last]))
        last = i if label is not None else last
    return found


def article_labels(blocks: list[Block]) -> list[bool]:
    """Second pass: unclear blocks take the label of the nearest decided neighbour.

    On a page without an article element the ends of the page count as decided: no
    text. Where two are equally near and differ, headings go with what follows and
    other blocks with the text. In an article element, only its own blocks are
    neighbours and its ends count as text; an unclear block stays unless the decided
    ones on both sides go.
    """
    inside = next((test for test in (lambda b: b.article > 0, lambda b: b.main)
                   if any(test(b) and not b.outside for b in blocks)), None)
    near = [i for i, block in enumerate(blocks) if not inside or inside(block) and not block.outside]
    labels = [bool(inside), *(first_label(blocks[i]) for i in near), bool(inside)]
    result = [False] * len(blocks)
    for i, label, (back, earlier), (ahead, later) in zip(
            near, labels[1:], nearest(labels)[1:], nearest(labels[::-1])[-2::-1]):
        if label is not None:
            result[i] = label
        elif inside or back == ahead and not re.fullmatch("h[1-6]", blocks[i].tag):
            result[i] = earlier or later
        else:
            result[i] = earlier if back < ahead else later
    return result


def main_text(page: str) -> str:
    """The text of the article in an HTML page, its blocks joined by one space."""
    blocks = Page(page).blocks
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    blocks = [block for block in blocks if block.text]
    return " ".join(block.text for block, kept in zip(blocks, article_labels(blocks)) if kept)


def extract_texts(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with the HTML in ``column`` replaced by ``text``, the main text, and
    ``n_chars``, its length. A null or empty page has an empty text; every row stays."""
    def make():
        def extract(found: list[str]) -> list[tuple]:
            texts = [main_text(page) for page in found]
            return [(text, len(text)) for text in texts]
        return extract

    kept = [name for name in pages.columns if name not in ("text", "n_chars")]
    return map_texts(pages.select(*kept), make, "text string, n_chars long", column)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its address, main text and the text's length."""
    return extract_texts(read_table(spark, folder, "pages").select("page_id", "url", "html"))
