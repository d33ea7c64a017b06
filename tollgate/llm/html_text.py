"""Main text of web pages, by differencing against the nearest page and by markup.

What a page repeats from its site is found by comparison: pages of a host are
sorted by path, each is paired with the neighbour whose path is most like its
own, the lines of the two are aligned by longest common subsequence and the
shared ones deleted. A near copy of the page says nothing about its site, so
the other neighbour takes its place.

Markup then corrects this where a page marks its article: other lines go even if
no page shares them, and a shared line of the article stays unless the neighbour
has it outside its own article, as sites place notices. Menus, forms and other
parts that markup or class names give away are never compared, unless they hold the article.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import computed
from tollgate.llm.ordered import with_neighbours
from tollgate.llm.url_filter import host_and_path

ARTICLE = {"article", "main"}
#: Elements whose content is never main text.
LEFT_OUT = set(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split()
)
#: Whole class names, roles and ids that name such parts.
NAMED_OUT = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe "
    "ad-banner ad-container ad-slot ad-wrapper comment-list comments-area comments-section cookie-banner cookie-consent "
    "cookie-notice main-navigation nav-links nav-menu newsletter-signup page-footer page-header post-navigation "
    "related-articles related-posts share-buttons sharedaddy site-footer site-header site-navigation social-links "
    "social-share widget-area complementary contentinfo dialog search".split()
)
#: Names of reader comments, also as ids of sections and names of ``article`` elements.
COMMENTS = {n for n in NAMED_OUT if n.startswith("comment")} | {"comment-body", "comment-content", "commentlist"}
#: Left-out elements that can be wrapped around a whole page.
WRAPPERS = {"form", "header"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: A page that has more than this share of another's text is a near copy of it. At the
#: same path copies are likelier; elsewhere a short text may have a long frame.
COPIED_SAME_PATH, COPIED = 0.5, 0.75
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Text in these says nothing about where the article is.
NO_PROSE = {"a", "script", "select", "style", "template"}


def part_names(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """Class names and roles of an element, and the id of a ``div``. Ids of other
    elements, and of a ``div`` that is a section, are often made from a heading;
    those of sections and lists count if they name comments."""
    values = {k: (v or "").lower().split() for k, v in attrs if k in ("class", "id", "role")}
    names = {*values.get("class", ()), *values.get("role", ())}
    ids = set(values.get("id", ()))
    if tag in {"div", "section", "ol", "ul"}:
        names |= ids if tag == "div" and "section" not in names else ids & COMMENTS
    return names


@dataclass
class LeftOut:
    """What is known of an element that is left out and could hold the article, or
    the headline if it is in the article (``inside``)."""

    number: int
    inside: bool = False
    prose: int = 0
    articles: int = 0
    main: bool = False
    title: bool = False


class PageReader(HTMLParser):
    """Collects a page's blocks of text as ``lines``; ``inside`` says of each whether it is in the page's article.

    Start tags whose numbers are in ``kept`` are not left out."""

    def __init__(self, kept: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.kept = kept
        self.wrappers: list[LeftOut] = []
        self._tags = 0
        self._prose = 0
        self._wrapper: LeftOut | None = None
        self.lines: list[str] = []
        self.inside: list[bool] = []
        self.marked = False
        self._open: list[str] = []
        self._out = 0  # depth of the outermost left-out element, 0 if none is open
        self._articles = 0
        self._text: list[str] = []

    def _end_block(self) -> None:
        line = " ".join("".join(self._text).split())
        self._text = []
        if line:
            self.lines.append(line)
            self.inside.append(self._articles > 0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        self._open.append(tag)
        self._tags += 1
        if self._out:
            if self._wrapper:
                self._wrapper.articles += tag == "article"
                self._wrapper.main |= tag == "main"
                self._wrapper.title |= tag == "h1"
            return
        names = part_names(tag, attrs)
        comments = tag not in {"html", "body", "main"} and names & COMMENTS
        named = comments or tag not in ARTICLE | {"html", "body"} and names & NAMED_OUT
        if self._tags not in self.kept and (tag in LEFT_OUT or (tag == "header" and not self._articles) or named):
            self._out = len(self._open)
            if tag in WRAPPERS or tag not in LEFT_OUT:
                self._wrapper = LeftOut(self._tags, inside=self._articles > 0 and not comments)
                self.wrappers.append(self._wrapper)
        elif tag in ARTICLE:
            self._articles += 1
            self.marked = True

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag not in self._open:
            return
        # Elements left open inside end with it.
        while True:
            last = self._open.pop()
            if self._out:
                if len(self._open) < self._out:
                    self._out, self._wrapper = 0, None
            elif last in ARTICLE:
                self._articles -= 1
            if last == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._out:
            self._text.append(data)
        if (self._wrapper or not self._out) and NO_PROSE.isdisjoint(self._open):
            size = len(data.strip())
            if self._wrapper:
                self._wrapper.prose += size
            else:
                self._prose += size

    def around_article(self) -> set[int]:
        """Numbers of left-out elements that hold the article: those with a ``main``
        or else the one with the most prose, if that is more than all that is kept
        and comes with the page's title or its only ``article``. In the article, those with its headline."""
        found = {w.number for w in self.wrappers if w.main or w.inside and w.title}
        most = max(self.wrappers, key=lambda w: w.prose, default=None)
        if not found and most and most.prose > self._prose and (most.title or most.articles == 1 and not self.marked):
            found = {most.number}
        return found


@lru_cache(maxsize=4)
def read_page(html: str | None) -> PageReader:
    """The page's text, remembered while its neighbours are compared with it."""
    kept: frozenset[int] = frozenset()
    while True:
        page = PageReader(kept)
        page.feed(html or "")
        page.close()
        page._end_block()
        around = page.around_article()
        if not around:
            return page
        kept |= around


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Each row of the usual table is one integer, a bit per line of ``b``."""
    at: dict[str, int] = {}
    for j, line in enumerate(b):
        at[line] = at.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows, v = [], full
    for line in a:
        u = v & at.get(line, 0)
        v = ((v + u) | (v - u)) & full
        rows.append(v)
    found, i, j = set(), len(a), len(b)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
            if not (i and not rows[i - 1] >> (j - 1) & 1):
                found.add(i)
                j -= 1
    return found


def frame_lines(page: PageReader) -> set[str]:
    """Lines that a page with an article has only outside it. Without one, none are known to be."""
    places = list(zip(page.lines, page.inside, strict=True))
    return {line for line, inside in places if page.marked and not inside} - {line for line, inside in places if inside}


def main_text(html: str | None, *near: tuple[str, bool]) -> str:
    """The main text of a page, blocks joined by line feeds. ``near`` are pages to
    compare it with, nearest first, each with whether it has the same path.

    Only lines shared with the first one that isn't a near copy are deleted; if
    all are, nothing is."""
    page = read_page(html)
    repeated: set[int] = set()
    for other_html, same_path in near:
        other = read_page(other_html)
        shared = common_lines(page.lines, other.lines)
        if sum(len(page.lines[i]) for i in shared) <= sum(map(len, page.lines)) * (COPIED_SAME_PATH if same_path else COPIED):
            repeated = {i for i in shared if not page.inside[i] or page.lines[i] in frame_lines(other)}
            break
    return "\n".join(
        line for i, line in enumerate(page.lines) if i not in repeated and (page.inside[i] or not page.marked)
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    Null html counts as empty and gives an empty text. Pages without a host, or
    alone on it, are compared with none. Repeated rows each give their text."""
    pages = pages.select("page_id", "url", "html")
    host, path = host_and_path(F.col("url"))
    key = F.concat(F.coalesce(host, F.lit("")), F.lit("\n"), F.coalesce(path, F.lit("")))
    near = {"url": F.col("url"), "html": F.col("html")}
    pages = with_neighbours(
        pages, key, F.xxhash64("page_id"),
        {f"next_{k}": v for k, v in near.items()}, {f"last_{k}": v for k, v in near.items()},
    )
    for side in ("next", "last"):
        near_host, near_path = host_and_path(F.col(f"{side}_url"))
        same = (near_host == host) & (host != "")
        pages = pages.withColumns({f"{side}_html": F.when(same, F.col(f"{side}_html")), f"{side}_path": near_path})
    pages = pages.withColumn("path", path).drop("next_url", "last_url")

    def extract(batch: pa.RecordBatch) -> list:
        texts = []
        for r in batch.to_pandas().itertuples(index=False):
            near = [(p, h) for p, h in ((r.next_path, r.next_html), (r.last_path, r.last_html)) if isinstance(h, str)]
            near.sort(key=lambda n: -len(os.path.commonprefix([n[0], r.path])))
            texts.append(main_text(r.html, *((h, p == r.path) for p, h in near)))
        return [texts, list(map(len, texts))]

    return computed(pages, ["page_id", "url"], "text string, n_chars long", lambda: extract)
