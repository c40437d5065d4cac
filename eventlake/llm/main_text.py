"""Main text of web pages by two passes of block rules.

A page is cut into text blocks at its block-level tags. The first pass judges each block by
itself: many links or boilerplate markup make it bad, enough length and stop words make it good,
and what is too short or too unusual to tell stays open. The second pass gives each open block
the label of its nearest decided neighbours, so that a one-word paragraph inside an article stays
and one between menus goes.

Class names, ids and forms only hint at boilerplate, since a wrapper around the whole page can have
them too. Such a mark is dropped if the page would have hardly any running text without its element.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a about all an and are as at be but by can for from had has have he her his i if in is it its more not of on or
    our she so that the their there they this to was we were what when which who will with you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist man mit
    nach nicht noch sich sie sind so über um und von vor war wie wir zu zum zur
    au aux avec ce ces dans de du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qu que
    qui sa se ses son sont sur un une vous
    al como con del el ella ellos era esta este ha hay las lo los más me mi muy no para pero por porque se si sin su
    sus también una y ya
    """.split()
)

#: A block of at least so many characters is long enough to be judged, and so many make it surely text.
SHORT, LONG = 70, 200
#: Least part of a block's words that are stop words in running text, and most part of its
#: characters in links; from LINKS_ONLY on, a block is nothing but links.
STOP_DENSITY, LINK_DENSITY, LINKS_ONLY = 0.3, 0.2, 0.9
#: Least part of a page's words that are stop words, all its longer blocks taken together by length. Below it the page
#: is in another language, or is a table or code, and stop words tell nothing.
PAGE_DENSITY = 0.2

BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul
    """.split()
)
#: Elements whose content is never text of the page.
SILENT_TAGS = frozenset("button canvas datalist head iframe math noscript object script select style svg template textarea title video audio".split())
#: Silent elements in which markup isn't parsed.
RAW_TAGS = frozenset("iframe noscript script style textarea title".split())
#: What a head element can hold; anything else ends it, as its closing tag can be left out.
HEAD_TAGS = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in class names and ids of elements that hold no main text.
BOILERPLATE_NAMES = frozenset(
    """
    ads adsense advert advertisement adverts breadcrumb breadcrumbs cookie cookies disqus footer gdpr login nav navbar
    newsletter pagination popup sidebar signup sponsored toolbar widget
    """.split()
)
#: Words that say so only by themselves or beside words for parts of a page: share-buttons, but not market-share.
AMBIGUOUS_NAMES = frozenset(
    """
    ad banner comment comments consent menu modal navigation notice notification promo promotion recommended related
    replies reply share sharing skip social sponsor subscribe teaser
    """.split()
)
PART_NAMES = frozenset(
    """
    area article articles bar block body bottom box btn button buttons column container content form group header icons inner
    item items left link links list main media module new news outer page panel placeholder post posts reader right row section side
    site slot stories thread top unit user wrap wrapper
    """.split()
)
#: Names that start with these tell what an element has or lacks, as in has-sidebar, not what it is.
DESCRIBING_WORDS = frozenset("has no with without".split())
CONTENT_TAGS = frozenset(("article", "main"))

#: Comments and tags. What is still open at the end of the page reaches to there, so no character is looked at again.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z) | <[!?/][^>]*+(?:>|\Z)""", re.S | re.X
)
#: Marked elements around a block that are told apart; those further inside count as part of the last one.
MARKS = 30
_ATTRIBUTE = re.compile(r"""([^\s=/"'<>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORDS = re.compile(r"[^\W\d_]+")
#: Chinese, Japanese and Korean characters, each of which says about as much as three letters.
_WIDE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")
_SENTENCE_END = re.compile(r"[.!?\u2026\u3002\uff01\uff1f\u061f\u06d4\u0964][\"'\u201d\u2019\u00bb\u300d)]*\Z")

GOOD, BAD, OPEN = "good", "bad", "open"


@dataclass
class Block:
    text: str
    linked: int  #: characters inside links
    region: int  #: number of the content element it lies in, 0 outside of any
    boilerplate: bool  #: lies in markup that never holds main text
    #: Elements around it whose name or form hints at boilerplate, outermost first: a number and the region each lies in.
    marks: tuple[tuple[int, int], ...] = ()

    @cached_property
    def size(self) -> int:
        """Its length in characters, or in about as many letters."""
        return len(self.text) + (0 if self.text.isascii() else 2 * len(_WIDE.findall(self.text)))

    @cached_property
    def stop_density(self) -> float:
        words = _WORDS.findall(self.text.lower())
        return sum(word in STOP_WORDS for word in words) / max(1, len(words))


@dataclass
class _Element:
    tag: str
    boilerplate: bool
    silent: bool
    region: int
    marks: tuple[tuple[int, int], ...] = ()


def _boilerplate(tag: str, attributes: str, in_content: bool) -> tuple[bool, bool]:
    """Whether an element surely holds boilerplate, and whether its name or form hints at it."""
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_content):
        return True, False
    hinted = tag == "form"
    if not attributes or tag in ("html", "body", *CONTENT_TAGS):
        return False, hinted
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id"):
            for part in value.split():
                words = [word.lower() for word in _NAME_WORDS.findall(part)]
                if words and words[0] not in DESCRIBING_WORDS:
                    alone = not AMBIGUOUS_NAMES.isdisjoint(words) and (AMBIGUOUS_NAMES | PART_NAMES).issuperset(words)
                    hinted = hinted or alone or not BOILERPLATE_NAMES.isdisjoint(words) or ("header" in words and not in_content)
        elif name == "role" and value.lower() in BOILERPLATE_ROLES:
            return True, False
        elif name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return True, False
    return False, hinted


def blocks_of(page: str) -> Iterator[Block]:
    """The text blocks of a page in order, white space collapsed and character references decoded."""
    stack: list[_Element] = []
    opened: Counter[str] = Counter()  # tags on the stack
    top = _Element("", False, False, 0)
    pieces: list[str] = []
    linked: list[str] = []
    regions = hints = links = breaks = at = 0

    def collapsed(parts: list[str]) -> str:
        return " ".join(html.unescape("".join(parts)).split())

    def finish() -> Iterator[Block]:
        nonlocal breaks
        breaks = 0
        if pieces:
            if text := collapsed(pieces):
                yield Block(text, len(collapsed(linked)), top.region, top.boilerplate, top.marks)
            pieces.clear()
            linked.clear()

    def end_head() -> None:
        nonlocal top
        while opened["head"]:
            opened[stack.pop().tag] -= 1
        top = stack[-1] if stack else _Element("", False, False, 0)

    while True:
        markup = _MARKUP.search(page, at)
        text = page[at : markup.start() if markup else len(page)]
        if top.tag == "head" and text and not text.isspace():
            end_head()
        if text and not top.silent:
            pieces.append(text)
            if links:
                linked.append(text)
            if breaks and not text.isspace():
                breaks = 0
        if not markup:
            break
        at = markup.end()
        if not markup[2]:
            continue
        closing, tag = markup[1], markup[2].lower()
        if top.silent and not closing and (tag == "body" or (top.tag == "head" and tag not in HEAD_TAGS)):
            end_head()
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            breaks += 1
            pieces.append(" ")
            if breaks > 1:
                yield from finish()
        if tag in BLOCK_TAGS:
            yield from finish()
            links = 0
        if tag in VOID_TAGS or tag == "p" or not (tag in BLOCK_TAGS or tag in SILENT_TAGS or markup[3].strip() or closing):
            continue  # holds nothing, ends anywhere, or doesn't matter
        if closing:
            if opened[tag]:
                yield from finish() if tag in BLOCK_TAGS else ()
                left = opened[tag] - 1
                while opened[tag] > left:
                    opened[stack.pop().tag] -= 1
                top = stack[-1] if stack else _Element("", False, False, 0)
        elif not markup[3].endswith("/"):
            boilerplate, hinted = (True, False) if top.boilerplate else _boilerplate(tag, markup[3], top.region > 0)
            marks = top.marks
            if hinted:
                hints += 1
                marks = (*marks, (hints, top.region)) if len(marks) < MARKS else marks
            elif tag == "main":
                marks = ()
            if hinted or boilerplate != top.boilerplate:
                yield from finish()
            region = top.region
            if tag in CONTENT_TAGS and not boilerplate:
                regions += 1
                region = regions
            if tag in BLOCK_TAGS or tag in SILENT_TAGS or hinted or boilerplate != top.boilerplate:
                top = _Element(tag, boilerplate, top.silent or tag in SILENT_TAGS, region, marks)
                stack.append(top)
                opened[tag] += 1
            if tag in RAW_TAGS:  # up to the closing tag everything is raw text
                end = re.compile(rf"</{tag}\b", re.I).search(page, at)
                at = end.start() if end else len(page)
    yield from finish()


def has_stop_words(blocks: list[Block]) -> bool:
    """Whether the page as a whole is in a language whose stop words are known; marked blocks count if there are no others."""
    longer = [block for block in blocks if not block.boilerplate and block.size >= SHORT and block.linked <= LINK_DENSITY * len(block.text)]
    longer = [block for block in longer if not block.marks] or longer
    return sum(block.stop_density * block.size for block in longer) >= PAGE_DENSITY * sum(block.size for block in longer) > 0


def judge(block: Block, stop_words: bool = True) -> str:
    """First pass: the label of a block by itself.

    Inside an article or main element no unmarked block is bad, and blocks of links alone, such as a linked headline, stay open.
    Without ``stop_words`` long blocks are good, and shorter ones if they end as a sentence does.
    """
    if block.boilerplate or (not block.region and block.linked > LINK_DENSITY * len(block.text)):
        return BAD
    if block.size < SHORT or block.linked > LINKS_ONLY * len(block.text):
        return OPEN
    if block.stop_density >= STOP_DENSITY or (block.size >= LONG and (block.region or not stop_words)):
        return GOOD
    if not stop_words and _SENTENCE_END.search(block.text):
        return GOOD
    return OPEN if block.region or not stop_words or block.size >= LONG or block.stop_density >= STOP_DENSITY / 2 else BAD


def drop_wrapper_marks(blocks: list[Block], stop_words: bool) -> None:
    """Decides which hints at boilerplate hold, and marks the blocks inside those elements as boilerplate.

    While the rest of the page has hardly any running text, the outermost marked element with the most of
    it counts as a wrapper if it holds an article or most of the page. Marks inside a wrapper are looked at next.
    """
    marked = [block for block in blocks if block.marks and not block.boilerplate]
    if marked:
        free = sum(block.size for block in blocks if not block.marks and judge(block, stop_words) == GOOD)
        half = sum(block.size for block in blocks) / 2
        running = {id(block) for block in marked if judge(block, stop_words) == GOOD} if free < LONG else set()
        while free < LONG:
            inside: dict[tuple[int, int], list[Block]] = {}
            for block in marked:
                if block.marks and id(block) in running:
                    inside.setdefault(block.marks[0], []).append(block)
            sizes = {mark: sum(block.size for block in held) for mark, held in inside.items()}
            wrappers = [mark for mark, size in sizes.items() if size > free and (size >= max(half, LONG) or any(block.region != mark[1] for block in inside[mark]))]
            if not wrappers:
                break
            wrapper = max(wrappers, key=sizes.__getitem__)
            for block in marked:
                if block.marks[:1] == (wrapper,):
                    block.marks = block.marks[1:]
                    free += block.size if not block.marks and id(block) in running else 0
    for block in marked:
        block.boilerplate = bool(block.marks)


def settle(blocks: list[Block], labels: list[str]) -> list[bool]:
    """Second pass: whether each block is kept, open ones by their nearest decided neighbours.

    Outside of articles the nearer neighbour decides, a bad one if both are as near. Inside an article
    or main element only neighbours in the same element count, and an open block goes if both are bad.
    """
    neighbours: list[list[int]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        nearest: dict[int, int] = {}
        for i in order:
            place = blocks[i].region
            if place in nearest:
                neighbours[i].append(nearest[place])
            if labels[i] != OPEN:
                nearest[0] = i
                if not blocks[i].boilerplate:
                    nearest[place] = i
    kept = []
    for i, label in enumerate(labels):
        if label != OPEN:
            kept.append(label == GOOD)
        elif blocks[i].region:
            kept.append(len(neighbours[i]) < 2 or any(labels[j] == GOOD for j in neighbours[i]))
        else:
            near = sorted((abs(i - j), labels[j] == GOOD) for j in neighbours[i])
            kept.append(bool(near) and near[0][1])
    return kept


def join_short(blocks: list[Block], labels: list[str], stop_words: bool) -> list[str]:
    """Labels of a page on which no block is good by itself: open neighbours are judged together.

    They are good if together they read like text, or if each of them ends as a sentence does.
    """
    joined = []
    for label, run in groupby(zip(blocks, labels, strict=True), key=lambda pair: pair[1]):
        held = [block for block, _ in run]
        if label == OPEN:
            whole = Block(" ".join(block.text for block in held), sum(block.linked for block in held), held[0].region, False)
            if judge(whole, stop_words) == GOOD or all(_SENTENCE_END.search(block.text) for block in held):
                label = GOOD
        joined += [label] * len(held)
    return joined


def main_text(page: str | None) -> str:
    """The page's main text, one line for each block; empty if there is none."""
    blocks = list(blocks_of(page or ""))
    stop_words = has_stop_words(blocks)
    drop_wrapper_marks(blocks, stop_words)
    labels = [judge(block, stop_words) for block in blocks]
    kept = settle(blocks, labels if GOOD in labels else join_short(blocks, labels, stop_words))
    return "\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (its code points).

    A page without main text, and one whose html is null or empty, has an empty text. Repeated rows
    stay, an empty table gives no rows, and other columns are ignored. No row is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [main_text(page.as_py()) for page in part.column(2)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return (
        pages.select("page_id", "url", "html")
        .mapInArrow(run, "page_id bigint, url string, text string")
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )
