"""Extract the main text of web pages by comparing each page with its nearest neighbour.

Pages of a host that lie next to each other by URL path mostly share a template. Their text lines
are aligned by longest common subsequence, and shared lines outside the article are dropped, as are
elements that hold menus, notices, adverts, forms, comments and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import shuffle_partitions
from shopflow.llm.url_filter import url_host, url_path

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
#: Elements that flow with the text around them; all others begin and end a line.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text. A header does when it stands in the article.
_DROPPED = frozenset("aside button dialog footer form head menu nav object select".split())
_MAIN = frozenset(("article", "main"))
#: Elements whose start ends an open paragraph.
_END_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section "
    "summary table ul".split())
#: Elements that their own kind ends: what a start tag closes, and what it does not reach beyond.
_ROWS = frozenset(("tbody", "tfoot", "thead"))
_END_ALIKE = {
    **dict.fromkeys(("dd", "dt"), (frozenset(("dd", "dt")), frozenset(("dl", "table")))),
    **dict.fromkeys(("td", "th"), (frozenset(("td", "th")), frozenset(("tr", "table")))),
    **dict.fromkeys(_ROWS, (_ROWS | {"tr"}, frozenset(("table",)))),
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu", "table"))),
    "tr": (frozenset(("tr",)), frozenset(("table",))),
}
#: What lies in these is closed by no tag from inside that belongs to an element around them.
_CLOSED = frozenset("button caption object table td th".split())
_IN_TABLE = frozenset("caption table td th tr".split()) | _ROWS
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Words that name an element as something other than main text.
_MARKS = frozenset(
    "ad ads advert advertisement advertisements advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary contentinfo cookie cookies disqus footer menu modal nav navbar navigation "
    "newsletter notice notices popup promo promoted promotion promotions related replies search share "
    "sidebar social sponsor sponsored sponsors subscribe toolbar widget".split())
#: Words that only say where such an element stands or what shape it has.
_PLACES = frozenset(
    "area bar block bottom box container desktop global header inner item left links list main mobile "
    "outer primary right secondary section site top wrap wrapper".split())
_COMMENTS = frozenset(("comments", "disqus", "replies"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Ranges hold so many pages at least, so that few pages lie at their ends.
PAGES_PER_RANGE = 200
#: Neighbours without an article that share more of their text than this are copies of one page,
#: apart from a date or a number, and say nothing of a template.
_COPY = 0.95


def _is_beside(attributes: str, name: str, in_main: bool) -> bool:
    """Whether a class, id or role names an element as something beside the main text.

    A name counts if each of its words does, as in `cookie-notice` or `site-footer`. A longer one, such as
    `elementor-widget` or `with-sidebar`, says something else. An id in an article or on a heading is
    the target of a link, unless it names the readers' comments.
    """
    for kind, value in _NAMES.findall(attributes):
        if kind.lower() == "id" and (in_main or name in _HEADINGS) and value.strip("\"'").lower() not in _COMMENTS:
            continue
        for token in value.strip("\"'").lower().split():
            words = {w for w in re.split("[-_]+", token) if w}
            if words & _MARKS and words <= _MARKS | _PLACES:
                return True
    return False


class _Open:
    """The elements open at a place in a page, and from which of them on text is dropped.

    End tags that HTML lets a page leave out are supplied: by the next element of the same kind,
    by a block after a paragraph, and by the end of the parent.
    """

    def __init__(self):
        self.names: list[str] = []
        self.count: Counter[str] = Counter()
        self.dropped: int | None = None

    def in_main(self) -> bool:
        return self.count["article"] + self.count["main"] > 0

    def start(self, name: str) -> None:
        self.names.append(name)
        self.count[name] += 1

    def end(self, name: str) -> None:
        if name in _INLINE:
            # Blocks that began inside go on.
            at = self._last((name,), _CLOSED)
            if at is not None:
                del self.names[at]
                self.count[name] -= 1
                if self.dropped is not None and at <= self.dropped:
                    self.dropped = None if at == self.dropped else self.dropped - 1
        else:
            self._cut(self._last((name,), ("table",) if name in _IN_TABLE else _CLOSED))

    def make_room(self, name: str) -> None:
        """End what the start of an element ends."""
        if name in _END_ALIKE:
            kinds, stops = _END_ALIKE[name]
            while (at := self._last(kinds, stops)) is not None:
                self._cut(at)
        if name in _END_PARAGRAPH:
            self._cut(self._last(("p",), _CLOSED))

    def _last(self, kinds: Collection[str], stops: Collection[str]) -> int | None:
        if any(self.count[k] for k in kinds):
            for at in range(len(self.names) - 1, -1, -1):
                if self.names[at] in kinds:
                    return at
                if self.names[at] in stops:
                    break
        return None

    def _cut(self, at: int | None) -> None:
        if at is not None:
            self.count.subtract(self.names[at:])
            del self.names[at:]
            if self.dropped is not None and at <= self.dropped:
                self.dropped = None


def page_lines(page: str | None) -> list[tuple[str, bool]]:
    """Text lines of a page outside dropped elements, each with whether it is in the article."""
    lines: list[tuple[str, bool]] = []
    held: list[str] = []
    at, opened = 0, _Open()
    page = page or ""

    def end_line() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            lines.append((text, opened.in_main()))
        held.clear()

    for tag in _MARKUP.finditer(page):
        if opened.dropped is None:
            held.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in _EMPTY and name not in ("br", "hr"):
            continue
        if name not in _INLINE:
            end_line()
        if tag[2]:
            opened.end(name)
            continue
        opened.make_room(name)
        if name == "main":
            opened.dropped = None  # menus, notices and the like never hold it
        elif opened.dropped is None and name not in _MAIN and (
                name in _DROPPED or name == "header" and not opened.in_main() or (
                    "=" in tag[4] and name not in ("html", "body")
                    and _is_beside(tag[4], name, opened.in_main()))):
            end_line()
            opened.dropped = len(opened.names)
        if name not in _EMPTY:
            opened.start(name)
        elif opened.dropped == len(opened.names):
            opened.dropped = None
    if opened.dropped is None:
        held.append(page[at:])
    end_line()
    return lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in `a` of a longest common subsequence of the two lists, row by row in bits."""
    places: dict[str, int] = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | 1 << i
    every = (1 << len(a)) - 1
    row, rows = every, []
    for line in b:
        match = row & places.get(line, 0)
        row = ((row + match) | (row - match)) & every
        rows.append(row)
    shared, i, j = set(), len(a), len(b)
    while i and j:
        if rows[j - 1] >> (i - 1) & 1:
            i -= 1
        else:
            j -= 1
            if not j or rows[j - 1] >> (i - 1) & 1:
                i -= 1
                shared.add(i)
    return shared


def _text(page: tuple, others: list[tuple]) -> str:
    """Lines of a page without those outside the article that its nearest neighbour has too."""
    _, _, host, path, lines = page
    near = [o for o in others if o and o[2] == host]
    outside = [i for i, (_, main) in enumerate(lines) if not main]
    if near and outside:
        other = max(near, key=lambda o: len(commonprefix([path, o[3]])))
        own = [line for line, _ in lines]
        shared = shared_lines(own, [line for line, _ in other[4]])
        if len(outside) < len(own) or (
                sum(len(own[i]) for i in shared) <= _COPY * sum(map(len, own))):
            gone = shared.intersection(outside)
            return " ".join(line for i, line in enumerate(own) if i not in gone)
    return " ".join(line for line, _ in lines)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of pages that arrive in order of host and path."""

    def pages() -> Iterator[tuple | None]:
        for batch in batches:
            for page_id, url, host, path, page in zip(*batch.columns):
                yield (page_id.as_py(), url.as_py(), host.as_py(), path.as_py(),
                       page_lines(page.as_py()))
        yield None

    before = now = None
    done: list[tuple] = []
    size = 0
    for after in pages():
        if now:
            done.append((now[0], now[1], _text(now, [before, after])))
            size += len(done[-1][2])
        before, now = now, after
        if done and (size > 1 << 22 or after is None):
            ids, urls, texts = zip(*done)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(urls, pa.string()),
                 pa.array(texts, pa.string())], ["page_id", "url", "text"])
            done, size = [], 0


def extract_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of `pages` (page_id, url, html).

    White space within a block becomes one space, and blocks are joined by one. A null or empty
    page has an empty text. Pages are dealt out in ranges of host and path, so a host of any size
    spreads over tasks; the pages at either end of a range have one neighbour to compare with.
    """
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                         "html")
    order = ["host", "path", "page_id"]
    ranges = min(shuffle_partitions(pages.sparkSession), pages.count() // PAGES_PER_RANGE + 1)
    dealt = keyed.repartitionByRange(ranges, *order)
    return dealt.sortWithinPartitions(*order).mapInArrow(
        _compare, "page_id long, url string, text string")
