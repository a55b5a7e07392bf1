"""Main text of web pages by two passes over their blocks.

The first pass decides menus by the number and length of their links, and longer blocks by
their share of stop words, if the page's language has a list of them.  The second gives every
undecided block, most of them short, the label of its nearest decided neighbour.  That a
block stands in an article element is strong evidence for it: it is then left out only as a
menu or between menus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Frequent function words of these languages: English, German, French and Spanish.
STOP_LANGUAGES = frozenset(("en", "de", "fr", "es"))
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i if in is it its not of on or she so that the their
they this to was we were what which who will with you
aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nach nicht sich
sie sind und von war werden wie wird zu zum zur
au aux avec ce ces dans de elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que qui sa se ses
son sont sur un une vous
al como con del el ella ellos entre esta este la las lo los más no o para pero por que se sin sobre su sus una y
""".split())
PUNCTUATION = str.maketrans(dict.fromkeys(".,;:!?\"'()", " "))
MOST_LINKED = 0.5       # share of characters in links from which a block is navigation
LABEL_CHARS = 30        # links of fewer characters on average are labels, as menus have, not sentences or titles
SHORT_CHARS = 70        # shorter blocks are not judged by their words
STOP_SHARE_TEXT = 0.15  # share of stop words from which a longer block shows that its language has a list
STOP_SHARE_OTHER = 0.05  # share below which a longer block in such a language is not running text

BLOCK_TAGS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot
thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset("""audio button canvas datalist head iframe math noscript object script select style svg
template textarea title video""".split())
PART_TAGS = frozenset("aside dialog footer form menu nav".split())
ARTICLE_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Whole names in an element's class, id or role, without a number at their end, of parts other than the article.
PART_NAMES = frozenset("""
ad ads adbox adsbygoogle advert adverts advertisement advertisements advertising ad-banner ad-container ad-slot ad-unit
ad-wrapper banner-ad google-ad sponsor sponsors sponsored sponsored-content promo promos promotion
nav navbar navigation main-nav main-navigation nav-bar nav-links nav-menu post-navigation site-nav site-navigation
top-nav menu menubar main-menu mobile-menu breadcrumb breadcrumbs pagination pager toolbar
sidebar left-sidebar right-sidebar sidebar-left sidebar-right aside complementary widget widgets widget-area
footer footnav page-footer site-footer contentinfo colophon
cookie cookies cookie-banner cookie-bar cookie-consent cookie-message cookie-notice cookie-popup consent consent-banner
gdpr notice notification notifications popup pop-up modal overlay dialog alertdialog
newsletter newsletter-signup subscribe subscription signup sign-up login login-form search search-box search-form searchform
social social-links social-media social-share share share-buttons share-links sharing sharedaddy
related related-articles related-content related-links related-posts related-stories recommended recommendations
""".split())
HEADER_NAMES = frozenset("banner header page-header site-header masthead topbar top-bar".split())
COMMENT_NAMES = frozenset("""comment comments comment-body comment-form comment-list commentlist comments-area
comments-section div-comment disqus disqus-thread respond replies""".split())
NUMBER = re.compile(r"-?[0-9]+$")
# How far an element is set apart: a part may still hold the page's article, comments only its main element.
TEXT, PART, COMMENTS, HIDDEN = range(4)


def _part(tag: str, attrs: list[tuple[str, str | None]], article: int) -> int:
    """How far an element's tag and attributes set it apart from the article."""
    if tag in HIDDEN_TAGS:
        return HIDDEN
    part = PART if tag in PART_TAGS or tag == "header" and not article else TEXT
    if not attrs or tag in ("html", "body"):
        return part
    names = {NUMBER.sub("", name) for key, value in attrs if value and key in ("class", "id", "role")
             for name in value.lower().replace("_", "-").split()}
    if tag != "main" and not names.isdisjoint(COMMENT_NAMES):
        return COMMENTS
    if any(key == "hidden" or key == "aria-hidden" and value == "true" for key, value in attrs):
        return PART
    if tag not in ARTICLE_TAGS and not (names.isdisjoint(PART_NAMES) and (article or names.isdisjoint(HEADER_NAMES))):
        return PART
    return part


@dataclass
class Block:
    """Text between two block boundaries."""
    article: int
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    anchors: set[int] = field(default_factory=set)
    text: str = ""


class _Blocks(HTMLParser):
    """Splits a page into blocks.  Open elements are kept in a stack, so missing end tags close with their parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, int, bool]] = [("", TEXT, 0, False)]
        self.count: Counter[str] = Counter()
        self.articles = 0
        self.within_parts: set[int] = set()   # articles inside other parts of the page
        self.has_article = False              # whether an article element stands outside of them
        self.links = 0
        self.anchor = 0
        self.language = ""
        self.block: Block | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.block = None
            if self.open[-1][0] == "p" or tag == "li" and self.open[-1][0] == "li":
                self._close(self.open[-1][0])
        elif tag in ("br", "td", "th"):
            self._add(" ")
        if tag in VOID_TAGS:
            return
        if tag == "html":
            self.language = re.split("[-_]", (dict(attrs).get("lang") or "").strip().lower())[0]
        _, part, article, heading = self.open[-1]
        level = HIDDEN if part == HIDDEN else _part(tag, attrs, article)
        if tag != "main" or part == HIDDEN:
            level = max(part, level)
        if tag in ARTICLE_TAGS and level <= PART:
            if part or level or not article:
                self.articles += 1
                article = self.articles
                if level:
                    self.within_parts.add(article)
            self.has_article |= tag == "article" and article not in self.within_parts
            level = TEXT
        self.open.append((tag, level, article, heading or tag in HEADINGS))
        self.count[tag] += 1
        self.links += tag == "a"
        self.anchor += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.block = None
        if self.count[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        while True:
            name = self.open.pop()[0]
            self.count[name] -= 1
            self.links -= name == "a"
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        self._add(data)

    def _add(self, data: str) -> None:
        _, part, article, heading = self.open[-1]
        if part:
            return
        if self.block is None:
            self.block = Block(article, heading)
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.links and not data.isspace():
            self.block.linked += len("".join(data.split()))
            self.block.anchors.add(self.anchor)


def _linked(block: Block) -> bool:
    return block.linked > MOST_LINKED * len(block.text.replace(" ", ""))


def _stop_share(block: Block) -> float:
    words = block.text.lower().translate(PUNCTUATION).split()
    return sum(map(STOP_WORDS.__contains__, words)) / max(len(words), 1)


def _menus(blocks: list[Block]) -> set[int]:
    """Runs of link blocks that are no text.

    A single link between other blocks may be a paragraph, and so may a linked heading.  In
    an article lists of long links, such as references, are text too.
    """
    out: set[int] = set()
    start = 0
    while start < len(blocks):
        end = start
        while end < len(blocks) and _linked(blocks[end]) and not blocks[end].heading:
            end += 1
        run = blocks[start:end]
        if run:
            links = sum(len(b.anchors) for b in run)
            labels = sum(b.linked for b in run) < LABEL_CHARS * links
            if (links > 1 or start == 0 or end == len(blocks)) and (labels or not run[0].article):
                out.update(range(start, end))
        start = end + 1
    return out


def _decided(blocks: list[Block], language: str) -> list[bool | None]:
    """First pass: whether each block is running text, as far as it tells by itself."""
    menus = _menus(blocks)
    shares = {n: _stop_share(b) for n, b in enumerate(blocks)
              if len(b.text) >= SHORT_CHARS and not b.heading and not _linked(b)}
    # Declared languages are often wrong: most of the text has to read like one with stop words.
    with_words = sum(len(blocks[n].text) for n, share in shares.items() if share >= STOP_SHARE_TEXT)
    without = sum(len(blocks[n].text) for n, share in shares.items() if share < STOP_SHARE_OTHER)
    listed = (not language or language in STOP_LANGUAGES) and with_words >= without
    out: list[bool | None] = [False if n in menus else None for n in range(len(blocks))]
    for n, share in shares.items():
        text = not listed or share >= STOP_SHARE_OTHER
        out[n] = text or (None if blocks[n].article else False)
    return out


def _settle(blocks: list[Block], language: str) -> list[bool]:
    """Second pass: undecided blocks follow the nearest decided one, headings at equal distance the next one."""
    labels = _decided(blocks, language)
    before: list[tuple[int, bool] | None] = []
    last = None
    for n, label in enumerate(labels):
        last = (n, label) if label is not None else last
        before.append(last)
    out, after = [True] * len(blocks), None
    for n in range(len(blocks) - 1, -1, -1):
        if labels[n] is not None:
            after = (n, labels[n])
        near = [x for x in (after, before[n]) if x]
        if blocks[n].article and labels[n] is None:
            # Out only between two menus, and only if the article has other text.
            out[n] = len(near) < 2 or after[1] or before[n][1] or True not in labels
        elif near:
            out[n] = min(near, key=lambda x: (abs(x[0] - n), (x[0] < n) == blocks[n].heading))[1]
    return out


def _kept(blocks: list[Block], language: str) -> str:
    blocks = sorted(blocks, key=lambda b: b.article)
    return "\n".join(b.text for b, keep in zip(blocks, _settle(blocks, language)) if keep)


def page_blocks(html: str | None) -> tuple[_Blocks, list[Block]]:
    """The parsed page and its blocks that hold text, white space within them made even."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
    return parser, [b for b in parser.blocks if b.text]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none.

    Articles inside parts such as a sidebar or an overlay count if the page has no other
    article element and one of them is longer than the text outside those parts.
    """
    parser, blocks = page_blocks(html)
    outside = [b for b in blocks if b.article not in parser.within_parts]
    text = _kept([b for b in outside if b.article] or outside, parser.language)
    if text and parser.has_article:
        return text
    within = [_kept([b for b in blocks if b.article == article], parser.language) for article in sorted(parser.within_parts)]
    return "\n".join(filter(None, within)) if max(map(len, within), default=0) > len(text) else text


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        names = [n for n in batch.schema.names if n != "html"]
        yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], names=[*names, "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The pages' columns with ``text`` and ``n_chars`` in place of ``html``; columns of these names are replaced.

    A null page counts as empty and gives an empty text; repeated rows are each extracted.
    """
    pages = pages.drop("text", "n_chars")
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema if f.name != "html")
    return pages.mapInArrow(_extract, f"{kept}text string, n_chars bigint")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html"))
