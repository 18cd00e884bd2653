"""Extract the main text of web pages by composite text density.

Each element's density is its characters per tag, scaled down the more of its
text stands in links.  The element whose children's densities have the largest
sum holds the article.  The least density on the way from it up to the body, or to
the nearest ``article`` or ``main`` element, is the threshold: what hangs off that way
and is at least as dense belongs to the article too.

Inside an ``article`` or ``main`` element, and inside the densest one, short headings,
paragraphs and lists belong to the article as well.  Only groups of links go: blocks
below the threshold with several links that are nearly all of their text, or with
several linked headings, as teasers have them, that are a third of it.

What is never article text is left out first: scripts, forms, menus and the
like by their tags and roles, adverts, notices, comments and the like by the
words in their classes and ids.  Such words also name wrappers around the whole
page (``content-sidebar-wrap``), so they never drop the main article or what is
around it, nor what holds most of the page's unlinked text (nearly all of it, for
comments and beside an article).  Headings and sections get ids from what they are
about (``related-work``).  So in an article, a name that has other words too, or is an
id, drops an element only if most of its text is linked, and never a heading.

* The result has no markup, and every run of white space is one space.
* A null or empty page, or one without text, gives an empty text.
* Broken markup is read as far as it goes: a start tag that can't stand inside
  an open element closes it, and an end tag without a start is ignored.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.words import map_arrow, pieces
from lodestone.session import load_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that don't end a word.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s samp script small source span strike strong "
    "style sub sup template time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NEVER = frozenset("script style noscript template head title nav footer aside form button select textarea dialog menu iframe object svg canvas audio video".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: Words in a class or id that mark what is no part of an article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer masthead cookie cookies consent gdpr notice notices notification popup modal overlay newsletter subscribe subscription signup login share sharing "
    "social related recommended recommendations trending comment comments reply replies disqus respond widget pagination pager skip".split()
)
#: Those for readers' comments, which can be longer than the article itself.
COMMENTS = frozenset("comment comments reply replies disqus respond".split())
#: Start tags that close an open element of the same group, as HTML lets writers leave out the end tag.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that may be a list of links or teasers.
GROUPS = frozenset("ul ol dl table div section article".split())
HOLDERS = frozenset("ul ol dl table select article main section div body".split())

_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _words(name: str) -> set[str]:
    return {w.lower() for w in _PART.findall(name)}


class _Page(HTMLParser):
    """The page's elements in order, each with its parent and text; element 0 is the page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.dropped = ["body"], [0], [False]
        self.marked: dict[int, bool] = {}  # elements with marks, and whether all of them are for comments
        self.plainly: set[int] = set()  # marked elements whose names say nothing else
        self.text: list[tuple[int, str]] = []
        self.open = [0]
        self.places = defaultdict(list, body=[0])  # in ``open``, by tag

    def _boilerplate(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in NEVER or (attrs.get("role") or "").lower() in ROLES or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return True
        return tag == "header" and not self._last(("article", "main"))

    def _mark(self, tag: str, attrs: dict[str, str | None]) -> None:
        classes, name = (attrs.get("class") or "").split(), attrs.get("id") or ""
        marks = _words(" ".join([*classes, name])) & MARKS
        if marks and tag not in ("main", "header"):
            i = len(self.tag) - 1
            self.marked[i] = marks <= COMMENTS
            if any(_words(c) and _words(c) <= MARKS for c in classes) or name and _words(name) <= COMMENTS:
                self.plainly.add(i)

    def _last(self, tags: Iterable[str]) -> int:
        """The innermost place of any of ``tags`` among the open elements, or 0."""
        return max(self.places[tag][-1] if self.places.get(tag) else 0 for tag in tags)

    def _cut(self, place: int) -> None:
        """Close all open elements from ``place`` on."""
        while len(self.open) > place:
            self.places[self.tag[self.open.pop()]].pop()

    def _close(self, tags: Iterable[str]) -> None:
        place = self._last(tags)
        if place > self._last(HOLDERS):
            self._cut(place)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in CLOSES:
            self._close(CLOSES[tag])
        elif tag not in INLINE and tag not in VOID:
            self._close(("p",))
        above = self.open[-1]
        self.tag.append(tag)
        self.parent.append(above)
        self.dropped.append(self.dropped[above] or bool(attrs or tag in NEVER or tag == "header") and self._boilerplate(tag, dict(attrs)))
        if attrs and not self.dropped[-1]:
            self._mark(tag, dict(attrs))
        if tag not in INLINE:
            self.text.append((above, " "))
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(len(self.tag) - 1)

    def handle_endtag(self, tag: str) -> None:
        place = self._last((tag,))
        if place:
            self._cut(place)
        if tag not in INLINE:
            self.text.append((self.open[-1], " "))

    def handle_data(self, data: str) -> None:
        if not self.dropped[self.open[-1]]:
            self.text.append((self.open[-1], data))

    def drop_marked(self) -> None:
        """Drop the marked elements, but for those that hold the article."""
        n = len(self.tag)
        linked, plain, links = [False] * n, [0] * n, [0] * n
        for i in range(1, n):
            linked[i] = self.tag[i] == "a" or linked[self.parent[i]]
        for i, text in self.text:
            (links if linked[i] else plain)[i] += len(text.strip())
        free = plain.copy()  # without what marked elements inside hold
        for i in range(n - 1, 0, -1):
            plain[self.parent[i]] += plain[i]
            links[self.parent[i]] += links[i]
            if i not in self.marked:
                free[self.parent[i]] += free[i]
        articles = [i for i in range(n) if self.tag[i] in ("article", "main") and not self.dropped[i]]
        largest = max((free[i] for i in articles), default=0)
        i = next((i for i in articles if free[i] >= largest / 4), 0)  # comments, which may be articles too, come after it
        article, around, within = i, {i}, [False] * n
        while i:
            i = self.parent[i]
            around.add(i)
        for i in range(1, n):
            within[i] = i == article or within[self.parent[i]]
            # Comments, and adverts beside a short article, may well be the longer text, but hardly nearly all of it.
            most = 0.9 if self.marked.get(i) or free[article] and article and not within[i] else 0.5
            named = i in self.marked and i not in around and plain[i] <= most * plain[0] and self.tag[i] not in HEADINGS
            if within[i] or not article:
                named = named and (i in self.plainly or links[i] > plain[i])
            self.dropped[i] = self.dropped[i] or self.dropped[self.parent[i]] or named


def main_text(html: str) -> str:
    """The article of a page as plain text."""
    page = _Page()
    page.feed(html)
    page.close()
    if page.marked:
        page.drop_marked()
    tag, parent, n = page.tag, page.parent, len(page.tag)
    chars, tags, link_chars, link_tags, teasers = [0] * n, [0] * n, [0] * n, [0] * n, [0] * n
    for i, text in page.text:
        if not page.dropped[i]:
            chars[i] += len(text.strip())
    for i in range(n - 1, 0, -1):  # children come after their parents
        if page.dropped[i]:
            continue
        if tag[i] == "a":
            link_chars[i], link_tags[i] = chars[i], tags[i] + 1
        if tag[i] in HEADINGS and (link_tags[i] or tag[parent[i]] == "a"):
            teasers[i] = 1
        up = parent[i]
        teasers[up] += teasers[i]
        chars[up] += chars[i]
        tags[up] += tags[i] + 1
        link_chars[up] += link_chars[i]
        link_tags[up] += link_tags[i]
    share = link_chars[0] / max(1, chars[0])

    def density(i: int) -> float:
        if not chars[i]:
            return 0.0
        linked, plain = link_chars[i], max(1, chars[i] - link_chars[i])
        base = math.log(chars[i] * linked / plain + share * chars[i] + math.e)
        return chars[i] / max(1, tags[i]) * math.log(chars[i] / max(1, linked) * max(1, tags[i]) / max(1, link_tags[i]) + 1) / math.log(base + 1)

    dense = [0.0 if page.dropped[i] else density(i) for i in range(n)]
    total = [0.0] * n
    for i in range(1, n):
        total[parent[i]] += dense[i]
    best = max((i for i in range(n) if tag[i] not in INLINE), key=total.__getitem__)
    way = [best]
    while way[-1]:
        way.append(parent[way[-1]])
    article = next((i for i in way if tag[i] in ("article", "main")), None)
    if article is not None:
        way = way[: way.index(article) + 1]
    threshold = min(dense[i] for i in way)
    if article is None:
        above = set(way[1:])
        roots = {best} | {i for i in range(1, n) if parent[i] in above and i not in above and dense[i] >= threshold}
    else:
        roots = {article}
    links = {
        i for i in range(1, n)
        if tag[i] in GROUPS and link_tags[i] > 2 and dense[i] < threshold and link_chars[i] >= chars[i] * (0.33 if teasers[i] > 2 else 0.8)
    } - set(way)
    inside = [0 in roots] + [False] * (n - 1)
    for i in range(1, n):
        inside[i] = not page.dropped[i] and i not in links and (i in roots or inside[parent[i]])
    return " ".join("".join(t for i, t in page.text if t == " " or inside[i]).split())


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, with its length in characters."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, html in pieces(batches, "html"):
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array([main_text(h) for h in html.to_pylist()], pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    found = map_arrow(pages.select("page_id", "url", "html"), extract, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every stored web page."""
    return extract_pages(load_table(spark, data_dir, "pages"))
