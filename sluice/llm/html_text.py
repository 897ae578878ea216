"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams a page's events; no tree is built. Every
block (heading, paragraph, list item, ...) is a line with a text-to-tag ratio.
The ratios are smoothed with a Gaussian window, and lines above a threshold form
the clusters of dense text that mark the content. The page region around these
clusters is the article: all of its lines are kept, short ones too, except what
page structure marks as menu, advert, notice, form, comment and the like. Layout
wrappers can have such names as well ("has-sidebar"), so a name counts only where
the clusters do not place the main content inside the elements that bear it. Names of
elements within a sentence never count.

Where no ``article`` or ``main`` element bounds the article, the clusters alone do: rows
of links, copyright lines and parts without dense text around them are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import short_batches

# Width of the smoothing window in lines.
SIGMA = 1.0

# Elements whose text never belongs to the article.
DROPPED_TAGS = frozenset("""
    annotation annotation-xml aside button canvas datalist dialog footer head header
    iframe label menu nav noscript object script search select style svg template
    textarea title""".split())

# Words in class and id names, and ARIA roles, of parts outside the article. A form
# counts as a name too, as it can hold the whole page.
DROPPED_NAMES = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice notices
    notification pager pagination popup promo promotion recommended related
    replies respond share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar widget""".split())
DROPPED_ROLES = frozenset("""
    alert alertdialog banner complementary contentinfo dialog menu menubar
    navigation search toolbar""".split())
FORM = "<form>"

# Names of texts that can be longer than the article they stand beside.
BESIDE_NAMES = frozenset("""
    ad ads advert advertisement adverts comment comments disqus promo recommended
    related replies respond sponsored""".split())

# Share of the dense text that is enough for an article, and the least share that
# lets a name be that of a wrapper around it.
ENOUGH_SHARE = 0.25
WRAPPER_SHARE = 0.05

BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div
    dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup
    hr html legend li main menu nav ol p pre search section summary table tbody
    tfoot thead tr ul""".split())
# Elements that hold several blocks and so can be the region of an article.
REGION_TAGS = frozenset("article body center div html main section table td".split())
HEADINGS = frozenset("h1 h2 h3".split())
VOID_TAGS = frozenset("""
    area base br col embed hr img input link meta param source track wbr""".split())

# Elements that end where a sibling of the same list begins, and the elements
# that such an implied end does not reach beyond.
ENDED_BY_SIBLING = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",),
                    "tr": ("table",), "option": ("select",)}

NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TAG_START = re.compile(r"<[A-Za-z/!?]")
DIGITS = re.compile(r"[0-9]+")
COPYRIGHT = re.compile(r"\s*(©|\(c\)|copyright\b)|.*\ball rights reserved\b", re.IGNORECASE)

# So many links in a row, with so large a share of the text, are a menu.
MENU_LINKS = 3
LINK_SHARE = 0.7

# Marks of the elements around a text, one set for each marked element.
Marks = tuple[frozenset[str], ...]
# A text, its marks, and the number of the link it stands in (0 without one).
Part = tuple[str, Marks, int]


class Line(NamedTuple):
    """A block of text and where it stands."""

    text: str
    tags: int       # tags since the line before
    place: int      # place among all lines of the page
    region: int     # innermost region around it
    article: int    # outermost article around it, 0 without one
    heading: bool
    links: int      # number of links, 0 if much of the text is outside of them


def _names(value: str) -> set[str]:
    return {w.lower() for w in NAME_WORD.findall(value)}


def outside_article(tag: str, attrs: dict[str, str | None]) -> bool:
    """Whether an element's kind, role or style puts it outside the article."""
    if tag in DROPPED_TAGS:
        return True
    if not attrs or tag in ("html", "body"):
        return False
    return ("hidden" in attrs or attrs.get("aria-hidden") == "true"
            or (attrs.get("role") or "").lower() in DROPPED_ROLES
            or "display:none" in (attrs.get("style") or "").replace(" ", "").lower())


def marks_of(tag: str, attrs: dict[str, str | None]) -> frozenset[str]:
    """A block's names that speak against its text, without their digits."""
    if tag in ("html", "body") or tag not in BLOCK_TAGS and tag != "td":
        return frozenset()
    form = {FORM} if tag == "form" or (attrs.get("role") or "").lower() == "form" else set()
    if tag in ("article", "main"):
        # Theme names on the article itself say little; only a whole name counts.
        return frozenset(form | DROPPED_NAMES & set((attrs.get("class") or "").lower().split()))
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
    return frozenset(form | {DIGITS.sub("", n) for n in names if DROPPED_NAMES & _names(n)})


def _inside(marks: Marks, wrappers: set[str]) -> bool:
    return all(names & wrappers for names in marks)


class PageLines(HTMLParser):
    """Collects a page's lines: marked texts, tags seen, and the regions around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, innermost region, outermost article, and the marks of the elements so far;
        # None for these outside the article.
        self.open: list[tuple[str, int, int, Marks | None]] = []
        # How many elements of each kind are open.
        self.depth: Counter[str] = Counter()
        # For each region, the one around it and its first place; for closed ones, the place after the last.
        self.regions: list[tuple[int, int]] = [(0, 0)]
        self.ends: dict[int, int] = {}
        # Regions that are whole pages.
        self.pages = {0}
        self.parts: list[Part] = []
        self.tags = 0
        # The link that is open (0 without one), and how many there were.
        self.link = self.links = 0
        self.found: list[tuple[list[Part], int, int, int, str]] = []

    def read(self, html: str) -> None:
        """Take in a whole page. After its last ``>`` no tag is complete, so there the text
        ends where a tag begins."""
        end = html.rfind(">") + 1
        rest = TAG_START.search(html, end)
        self.feed(html[:rest.start() if rest else len(html)])
        self.close()

    def end_line(self) -> None:
        if any(not text.isspace() for text, *_ in self.parts):
            tag, region, article, _ = self.open[-1] if self.open else ("", 0, 0, ())
            self.found.append((self.parts, self.tags, region, article, tag))
            self.tags = 0
        self.parts = []
        self.link = 0

    def lines(self, wrappers: set[str] | None) -> list[Line]:
        """The lines of all texts whose marked elements each have a name among
        ``wrappers``, or of all texts for None. Tags of other texts count for the
        line after them."""
        lines, before = [], 0
        for place, (parts, tags, region, article, tag) in enumerate(self.found):
            before += tags
            kept = [part for part in parts if wrappers is None or _inside(part[1], wrappers)]
            text = " ".join("".join(t for t, *_ in kept).split())
            if text:
                linked = sum(len(t.strip()) for t, _, link in kept if link)
                links = len({link for *_, link in kept if link}) if linked >= LINK_SHARE * len(text) else 0
                lines.append(Line(text, max(1, before), place, region, article, tag in HEADINGS, links))
                before = 0
        return lines

    def close_to(self, depth: int) -> None:
        for tag, region, _, _ in self.open[depth:]:
            self.depth[tag] -= 1
            if tag in REGION_TAGS:
                self.ends[region] = len(self.found)
        del self.open[depth:]

    def span(self, region: int) -> tuple[int, int]:
        """A region's first place and the one after its last."""
        return self.regions[region][1], self.ends.get(region, len(self.found))

    def region_around(self, places: list[int], first: int) -> int:
        """The innermost region, from ``first`` outwards, with all of the ascending
        ``places`` and more than one line; else the whole page."""
        region = first
        while region:
            start, stop = self.span(region)
            if start <= places[0] and places[-1] < stop and stop - start > 1:
                return region
            region = self.regions[region][0]
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCK_TAGS:
            self.end_line()
            if tag == "body" and self.depth["head"]:
                self.close_to(next(i for i, o in enumerate(self.open) if o[0] == "head"))
            if self.open and self.open[-1][0] == "p":
                self.close_to(len(self.open) - 1)
        elif tag in ("br", "td", "th"):
            self.parts.append((" ", (), 0))
        elif tag == "a":
            target = dict(attrs).get("href") or "#"
            self.links += 1
            self.link = 0 if target.startswith("#") else self.links
        if tag in ENDED_BY_SIBLING and (self.depth[tag] or tag in ("dt", "dd")):
            stop = ENDED_BY_SIBLING[tag]
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in stop:
                    break
                if self.open[i][0] == tag or {self.open[i][0], tag} == {"dt", "dd"}:
                    self.close_to(i)
                    break
        if tag in VOID_TAGS:
            return
        _, region, article, around = self.open[-1] if self.open else ("", 0, 0, ())
        named = dict(attrs)
        outside, marks = outside_article(tag, named), marks_of(tag, named)
        if tag == "header" and self.depth["article"]:
            # An article's own header holds its title.
            outside = False
        if tag in BLOCK_TAGS or tag == "td" or outside or marks:
            if tag in REGION_TAGS:
                self.regions.append((region, len(self.found)))
                region = len(self.regions) - 1
                if tag in ("html", "body"):
                    self.pages.add(region)
                if tag in ("article", "main"):
                    article = article or region
            if outside or around is None:
                around = None
            elif marks and marks not in around:
                around = (*around, marks)
            self.open.append((tag, region, article, around))
            self.depth[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCK_TAGS:
            self.end_line()
        elif tag == "a":
            self.link = 0
        if self.depth[tag]:
            self.close_to(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        marks = self.open[-1][3] if self.open else ()
        if marks is not None:
            self.parts.append((data, marks, self.link))

    def close(self) -> None:
        super().close()
        self.end_line()


def smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing; beyond the ends the window is cut and rescaled."""
    reach = max(1, int(3 * sigma))
    window = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    mass = np.convolve(np.ones(len(ratios)), window)[reach:reach + len(ratios)]
    return np.convolve(ratios, window)[reach:reach + len(ratios)] / mass


def dense_lines(lines: list[Line], sigma: float) -> np.ndarray:
    """Places of the lines that form the clusters of dense text."""
    ratio = smoothed(np.array([len(line.text) / line.tags for line in lines]), sigma)
    return np.flatnonzero(ratio >= min(ratio.std(), ratio.max()))


def menu_places(lines: list[Line]) -> set[int]:
    """Places of the lines in rows of links."""
    menus: set[int] = set()
    for linked, row in groupby(lines, key=lambda line: line.links > 0):
        members = list(row)
        if linked and sum(line.links for line in members) >= MENU_LINKS:
            menus.update(line.place for line in members)
    return menus


def wrapper_names(page: PageLines, sigma: float) -> set[str]:
    """Marks that do not count on a page, as its main content lies inside them.

    While the texts without marks hold too little of the dense text, the mark
    around most of it is taken for a wrapper's. Texts that usually stand beside an
    article are its content only where there is no other dense text.
    """
    if not any(marks for parts, *_ in page.found for _, marks, _ in parts):
        return set()
    everything = page.lines(None)
    sizes: Counter[Marks] = Counter()
    for i in dense_lines(everything, sigma) if everything else ():
        for text, marks, _ in page.found[everything[i].place][0]:
            sizes[marks] += len(text.strip())
    total = sum(sizes.values())
    wrappers: set[str] = set()
    while True:
        kept = sum(n for marks, n in sizes.items() if _inside(marks, wrappers))
        if kept >= ENOUGH_SHARE * total:
            return wrappers
        around: Counter[str] = Counter()
        for marks, n in sizes.items():
            for name in frozenset().union(*marks) - wrappers:
                around[name] += n
        large = [name for name, n in around.items() if n >= WRAPPER_SHARE * total]
        likely = [name for name in large if not BESIDE_NAMES & _names(name)]
        if not likely and kept:
            return wrappers
        if not large:
            return wrappers | set(around)
        wrappers.add(max(likely or large, key=lambda name: (around[name], name)))


def bounded_by_text(page: PageLines, lines: list[Line], sigma: float) -> list[Line]:
    """The article of a page that has no element for it.

    It is the innermost region around the lines that are dense themselves, and not only
    beside dense ones. The region grows by those around it that hold text of their own,
    and back to the last heading if it has none.
    """
    menus = menu_places(lines)
    texts = [line for line in lines if line.place not in menus] or lines
    near = [texts[i] for i in dense_lines(texts, sigma)]
    least = np.mean([len(line.text) / line.tags for line in texts])
    dense = [line for line in near if len(line.text) / line.tags >= least] or near
    first, last = dense[0].place, dense[-1].place
    # A table row's text stands in cells, not in the table itself.
    own_text = {line.region for line in texts
                if not COPYRIGHT.match(line.text) and page.found[line.place][-1] != "tr"}

    region = page.region_around([line.place for line in dense], dense[0].region)
    while region and page.regions[region][0] in own_text:
        region = page.regions[region][0]
    start, stop = page.span(region)
    if not any(line.heading for line in texts if start <= line.place < stop):
        start = max((line.place for line in texts if line.heading and line.place < start), default=start)

    with_dense = {line.region for line in dense}
    whole_page = region in page.pages

    def belongs(line: Line) -> bool:
        if first <= line.place <= last:
            return line.place not in menus or line.region in with_dense
        if line.place > last and COPYRIGHT.match(line.text):
            return False
        if line.place in menus:
            return line.place > last and line.region in with_dense and not whole_page
        # Beside text that lies in the page itself, other parts are headers, footers and the like.
        return line.heading or line.region in with_dense or not (whole_page and region in with_dense)

    return [line for line in lines if start <= line.place < stop and belongs(line)]


def main_text(html: str, sigma: float = SIGMA) -> str:
    """The article's blocks in page order, joined by an empty line."""
    page = PageLines()
    page.read(html)
    lines = page.lines(wrapper_names(page, sigma))
    if not lines:
        return ""
    articles = sorted({lines[i].article for i in dense_lines(lines, sigma)} - {0})
    if articles:
        inside = np.zeros(len(page.found), bool)
        for start, stop in map(page.span, articles):
            inside[start:stop] = True
        kept = [line for line in lines if inside[line.place]]
    else:
        kept = bounded_by_text(page, lines, sigma)
    return "\n\n".join(line.text for line in kept)


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the article of each page in ``out_col``.

    Null and empty pages, and pages without an article, give the empty text. Deeply
    nested and unclosed elements are read in linear time, and repeated pages alike. An
    existing column of that name is replaced; all others stay.
    """
    short_batches(pages.sparkSession)

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(lambda page: main_text(page) if page else "")

    return pages.withColumn(out_col, texts(html_col))
