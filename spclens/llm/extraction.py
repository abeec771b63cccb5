"""Main text of web pages: site templates, menus, adverts and the like are removed.

Elements that several different pages of a host have in common, markup and all, belong to
the site's template. Spark counts, per host, the different texts that each element subtree
stands in; subtrees that recur are deleted, and so are elements whose tag, role or class
says that they are no article text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spclens.llm.rows import unpacked, with_fields

# Bits of a long: the pages that hold one subtree are dealt over as many groups.
PARTS = 64

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
# The start of a quoted value, and what may follow its end.
_MARKED_QUOTE = re.compile(r"=\s*([\"'])")
_AFTER_VALUE = ("", " ", "\t", "\n", "\f", "\r", "/", ">")
# Read one after the other, so neither `data-id` nor text within quotes counts as `id`.
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe xmp".split())
_SKIPPED = frozenset(
    "head nav footer aside form button select dialog menu template svg canvas object audio"
    " video script style textarea title noscript iframe xmp".split()
)
# Elements with text of their own start a new block; the others run on in a line.
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split())
_CONTAINERS = frozenset(
    "html body main article section div header footer nav aside form ul ol dl table thead tbody"
    " tfoot tr figure fieldset details summary address hgroup search center".split()
)
_BLOCKS = _TEXT_BLOCKS | _CONTAINERS | {"hr"}
# Parts of a table are no boxes of their own: articles share header rows.
_BOXES = _CONTAINERS - set("html body main article hgroup thead tbody tfoot tr".split())
_SECTION_HEADINGS = frozenset("h2 h3 h4 h5 h6".split())
# A start tag on the left ends an open element on the right.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}}
_ENDS |= {"td": {"td", "th"}, "th": {"td", "th"}}
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_FURNITURE = frozenset(
    "ad ads advert advertisement adverts advertising banner sponsor sponsored promo promotion"
    " cookie cookies consent gdpr popup modal overlay sidebar menu nav navbar navigation"
    " breadcrumb breadcrumbs comments replies disqus share sharing social related newsletter"
    " commentlist subscribe signup login footer complementary contentinfo dialog toolbar widget skip"
    " pagination".split()
)
# These name a box of the page, but not a piece of text in an article.
_BOX_FURNITURE = _FURNITURE | set("notice notices alert search comment reply respond".split())
# In an article, this is the box around its title.
_OUTSIDE_FURNITURE = _BOX_FURNITURE | {"header"}
_READERS = frozenset("comments disqus respond".split())
# Words that a name of page furniture may have besides: "related-posts", but not "related-work".
_COMPANIONS = frozenset(
    "area article articles bar block bottom box boxes button buttons container form group icon"
    " icons inner item items left link links list main media notice outer page panel post posts"
    " primary reader readers right secondary section site slot stories thread top unit user users"
    " wrap wrapper".split()
)


@lru_cache(10_000)
def _is_furniture(name: str, furniture: frozenset[str]) -> bool:
    """Whether a class, role or id as a whole names page furniture."""
    words = {word.lower() for word in _WORDS.findall(name)}
    return bool(words & furniture) and words <= furniture | _COMPANIONS


def _named(attributes: str) -> dict[str, list[str]]:
    """The values of class, role and id, split at white space."""
    found = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "role", "id"):
            found.setdefault(name.lower(), value.strip("\"'").split())
    return found


def _is_boilerplate(tag: str, named: dict[str, list[str]], in_article: bool) -> bool:
    if tag in _SKIPPED:
        return True
    if tag == "header" and not in_article:
        return True
    if not named or tag in ("html", "body", "article", "main"):
        return False
    names = named.get("class", []) + named.get("role", [])
    ids = named.get("id", [])
    box = tag in _CONTAINERS
    # Ids of headings, text and sections are often made from a heading's words.
    if box and tag not in ("section", "hgroup") and "section" not in names:
        names = names + ids
    elif box and any(_is_furniture(name, _READERS) for name in ids):
        return True
    furniture = _FURNITURE
    if box:
        furniture = _BOX_FURNITURE if in_article else _OUTSIDE_FURNITURE
    elif tag == "li" and not in_article:
        furniture = _OUTSIDE_FURNITURE
    return any(_is_furniture(name, furniture) for name in names)


def _digest(start: bytes = b"") -> blake2b:
    return blake2b(start, digest_size=8)


def _number(digest: blake2b) -> int:
    return int.from_bytes(digest.digest(), "little", signed=True)


def _plain(markup: str) -> bytes:
    return " ".join(markup.split()).encode("utf-8", "replace")


@dataclass
class _Element:
    """An open element. `box` is the innermost box that it is or stands in, -1 without one."""

    tag: str
    box: int = -1
    skipped: bool = False
    article: bool = False
    heading: bool = False
    digest: blake2b | None = None


@dataclass(frozen=True)
class Block:
    """Text of one block, the innermost box around it, and whether it stands in an element
    marked as the article and in the heading of a section."""

    text: str
    box: int
    article: bool
    heading: bool


class _Finder:
    """The next place of each of a few characters; every stretch of text is searched once."""

    def __init__(self, text: str):
        self.text = text
        self.next = dict.fromkeys("<>\"'", -1)

    def find(self, char: str, start: int) -> int:
        if self.next[char] < start:
            place = self.text.find(char, start)
            self.next[char] = place if place >= 0 else len(self.text)
        return self.next[char]


class Page:
    """One page as text blocks, read in one pass.

    A box is known by a hash of its markup, into which the boxes in it enter by their own
    hashes. `parents` has the box around each box.
    """

    def __init__(self, html: str):
        self.subtrees: list[int] = []
        self.parents: list[int] = []
        self.blocks: list[Block] = []
        self._html = html
        self._hashed = 0
        self._text: list[str] = []
        self._open = [_Element("")]
        self._open_digests = [_digest()]
        self._names: Counter[str] = Counter()
        self._finder = _Finder(html)
        at, end = 0, len(html)
        while at < end:
            start = self._finder.find("<", at)
            self._add(html[at:start])
            if start == end:
                break
            at = self._token(start, end)
        self._flush()
        while len(self._open) > 1:
            self._pop(end)

    def _token(self, start: int, end: int) -> int:
        """Handle the markup at `start`; return where it ends."""
        html = self._html
        tag = _TAG.match(html, start)
        if not tag:
            if html.startswith("<!--", start):
                stop = html.find("-->", start + 4)
                return stop + 3 if stop >= 0 else end
            if html.startswith(("<!", "<?"), start):
                return min(end, self._finder.find(">", start) + 1)
            self._add("<")
            return start + 1
        stop = tag.end() + 1
        if html[stop - 1 : stop] != ">":
            stop = self._tag_end(tag.end(), end)
        name = tag[2].lower()
        if stop == end and html[-1] != ">":
            # The markup breaks off; the next tag may still be whole.
            return self._finder.find("<", start + 1)
        if tag[1]:
            self._close(name, start, stop)
            return stop
        self._start(name, html[tag.end() : stop - 1], start)
        if name in _RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, stop)
            stop = close.end() if close else end
            self._close(name, stop, stop)
        return stop

    def _tag_end(self, at: int, end: int) -> int:
        """The place after a tag's `>`, which doesn't count within quotes.

        A quote that closes before anything but a space, `/` or `>` isn't the one that
        closes the value: the value's own is missing, and the tag ends at the first `>`.
        """
        first = self._finder.find(">", at)
        while first < end:
            if first < at:
                first = self._html.find(">", at)
                first = first if first >= 0 else end
            quote = _MARKED_QUOTE.search(self._html, at, first)
            if not quote:
                break
            close = self._finder.find(quote[1], quote.end())
            if close >= end or self._html[close + 1 : close + 2] not in _AFTER_VALUE:
                break
            at = close + 1
        return min(end, first + 1)

    def _add(self, text: str) -> None:
        if text and not self._open[-1].skipped:
            self._text.append(text)

    def _flush(self) -> None:
        if self._text:
            text = " ".join(unescape("".join(self._text)).split())
            if text:
                last = self._open[-1]
                self.blocks.append(Block(text, last.box, last.article, last.heading))
            self._text = []

    def _hash_until(self, place: int) -> None:
        """Add the markup up to `place` to the innermost open box."""
        self._open_digests[-1].update(_plain(self._html[self._hashed : place]))
        self._hashed = max(self._hashed, place)

    def _pop(self, end: int) -> None:
        element = self._open.pop()
        self._names[element.tag] -= 1
        if element.digest:
            self._hash_until(end)
            self._open_digests.pop()
            self.subtrees[element.box] = _number(element.digest)
            self._open_digests[-1].update(element.digest.digest())

    def _start(self, tag: str, attributes: str, start: int) -> None:
        if tag == "br":
            self._add(" ")
        if tag in _BLOCKS:
            self._flush()
            self._end_before(tag, start)
        if tag in _VOID or attributes.endswith("/") and tag not in _BLOCKS:
            return
        last = self._open[-1]
        named = _named(attributes) if attributes else {}
        element = _Element(
            tag,
            last.box,
            last.skipped or _is_boilerplate(tag, named, last.article),
            last.article or tag in ("article", "main") or "main" in named.get("role", ()),
            last.heading or tag in _SECTION_HEADINGS,
        )
        if tag in _BOXES:
            self._hash_until(start)
            element.box, element.digest = len(self.subtrees), _digest()
            self._open_digests.append(element.digest)
            self.subtrees.append(0)
            self.parents.append(last.box)
        self._open.append(element)
        self._names[tag] += 1

    def _end_before(self, tag: str, start: int) -> None:
        """Close the paragraph, list item or cell that a new block ends."""
        ended = _ENDS.get(tag, frozenset()) | {"p"}
        if not any(self._names[name] for name in ended):
            return
        for k in range(len(self._open) - 1, 0, -1):
            name = self._open[k].tag
            if name in ended:
                while len(self._open) > k:
                    self._pop(start)
                if name != "p":
                    break
            elif name in _CONTAINERS:
                break

    def _close(self, tag: str, start: int, end: int) -> None:
        if tag in _BLOCKS:
            self._flush()
        if not self._names[tag]:
            return
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k].tag == tag:
                while len(self._open) > k + 1:
                    self._pop(start)
                self._pop(end)
                return
            if self._open[k].tag in _CONTAINERS and tag not in _CONTAINERS:
                return

    @staticmethod
    def _article(blocks: list[Block]) -> list[Block]:
        """The blocks in elements marked as the article, if they hold most of the text.

        Else the marked elements are teasers or the like, and all blocks count.
        """
        marked = [block for block in blocks if block.article]
        size = sum(len(block.text) for block in blocks)
        return marked if 2 * sum(len(block.text) for block in marked) >= size else blocks

    def boxes(self) -> set[int]:
        """Hashes of the boxes in the article that hold more than headings of sections."""
        seen: set[int] = set()
        for block in self._article(self.blocks):
            box = -1 if block.heading else block.box
            while box >= 0 and box not in seen:
                seen.add(box)
                box = self.parents[box]
        return {self.subtrees[box] for box in seen}

    def text(self, template: Collection[int] = ()) -> str:
        """The article's text without the boxes in `template`."""
        dropped: list[bool] = []
        for own, parent in zip(self.subtrees, self.parents, strict=True):
            dropped.append(own in template or parent >= 0 and dropped[parent])
        kept = [block for block in self.blocks if block.box < 0 or not dropped[block.box]]
        return "\n".join(block.text for block in self._article(kept))


def _boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [Page(html.as_py() or "") for html in batch.column("text")]
        found = pa.array([sorted(page.boxes()) for page in pages], pa.list_(pa.int64()))
        contents = pa.array([_number(_digest(_plain(page.text()))) for page in pages], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("host", "page", "part")), contents, found],
            ["host", "page", "part", "content", "subtrees"],
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("text"), batch.column("template"), strict=True)
        found = [Page(html.as_py() or "").text(template.as_py() or ()) for html, template in pairs]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("text"), pa.array(found, pa.string())],
            ["row", "text", "main_text"],
        )


def host_of(url: Column) -> Column:
    """The host of an address, lower-case, without port; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#:]*)", 1)
    return F.lower(host)


def page_templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """`page` and `template`: hashes of the page's boxes that belong to its site's template.

    Those stand in at least `min_pages` different texts of the host, however many pages it
    has. Pages with the same text count once, so copies of an article don't make its boxes
    a template. Takes `host`, `page` (a key) and `text` (the markup).
    """
    found = pages.withColumn("part", F.pmod("page", F.lit(PARTS)).cast("int")).mapInArrow(
        _boxes, "host string, page long, part int, content long, subtrees array<long>"
    )
    found = found.select("host", "page", "part", "content", F.explode("subtrees").alias("subtree"))
    # Counting and matching read the same shuffled rows, so pages are parsed once for both.
    for column in ("host", "page", "part", "subtree"):
        found = found.where(F.col(column).isNotNull())
    found = found.repartition("page")
    texts = found.groupBy("host", "subtree", "content").agg(
        F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts")
    )
    counts = texts.groupBy("host", "subtree").agg(
        F.count("*").alias("n"), F.bit_or("parts").alias("parts")
    )
    # A subtree on most pages of a large host is matched in several groups.
    parts = F.expr(f"filter(sequence(0, {PARTS - 1}), k -> getbit(parts, k) = 1)")
    common = counts.where(F.col("n") >= min_pages)
    common = common.select("host", "subtree", F.explode(parts).alias("part"))
    matched = found.join(common, ["host", "subtree", "part"])
    rows = matched.groupBy("page", "content").agg(F.collect_set("subtree").alias("template"))
    return rows.select("page", "template")


def extract_main_text(
    pages: DataFrame, html_col: str = "html", url_col: str = "url", min_pages: int = 5
) -> DataFrame:
    """Add `main_text`: the article's text, one line per block.

    Character references are decoded, white space within a block becomes one space, and
    blocks are trimmed. If the elements marked as article or main hold most of a page's text,
    only text in them counts.
    Boxes that stand in `min_pages` different texts of a host are template. Paragraphs and
    other elements with text of their own never are, nor are rows of tables and headings of
    sections, so a sentence that many articles share stays.

    Null and empty pages have empty text. Pages without a host share the host "". An input
    column `main_text` is replaced.
    """
    others = [F.col(f"`{c}`") for c in pages.columns if c != html_col]
    rows = pages.select(
        F.struct(*others).alias("row"),
        F.col(html_col).alias("text"),
        host_of(F.col(url_col)).alias("host"),
        F.xxhash64(url_col, html_col).alias("page"),
    )
    templates = page_templates(rows.select("host", "page", "text"), min_pages)
    rows = rows.join(templates, "page", "left").select("row", "text", "template")
    schema = with_fields(rows.drop("template").schema, "main_text string")
    return unpacked(rows.mapInArrow(_texts, schema), pages.columns, html_col, main_text=F.col("main_text"))
