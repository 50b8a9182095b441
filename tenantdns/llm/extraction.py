"""Extract the main text of web pages by text-to-tag ratio.

The standard library's parser streams a page as events. Text gathers in lines, one per
block element, with the number of tags met on the way. The text-to-tag ratios of all visible lines,
smoothed with a Gaussian, are split into two clusters by a threshold, and the innermost region of the
page that holds the lines of the upper cluster is its content. It is kept whole, short lines too,
but for what its tags and names mark as no part of an article: menus, adverts, comments and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text stands on lines of its own.
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary
    table tbody td tfoot th thead tr ul""".split())
#: Elements that group lines into regions.
REGION = frozenset("article body div main section td".split())
#: Elements whose text isn't shown as text.
HIDDEN = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
#: Elements that hold no article text.
ASIDE = frozenset("aside dialog footer header menu nav".split())
#: Words in class, id or role that mark such elements.
ASIDE_NAMES = frozenset("""ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice
    notification pagination popup promo promotion recommended related share sharing sidebar signup social sponsor
    sponsored subscribe subscription toolbar widget""".split())
#: Words that may stand beside those in a name. Any other word makes it the name of something else, as in ``related-work``.
PLACES = frozenset("""area article bar block body bottom box buttons card center col column container content desktop feed form
    global google group header icons image inline inner item items js large left line links list main mobile module outer
    page panel post posts primary right row secondary section site slot small sticky story text top unit wrap wrapper""".split())
#: Those of readers' comments, which may be longer than the article.
COMMENT_NAMES = frozenset("comment comments disqus".split())
#: Characters a tag from which a line reads as prose rather than as a menu.
PROSE = 20
_ALWAYS = "always"
#: Elements that an unclosed paragraph or item ends before.
SIBLINGS = {"p": BLOCK, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}


class Lines(HTMLParser):
    """The lines of a page and the tree of its regions.

    A region is an element of ``REGION``, an article or one whose name marks it as an
    aside; it comes after the region ``above`` it. Region 0 is the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Each line: its pieces with the region of each, and the number of tags before its end.
        self.lines: list[tuple[list[tuple[int, str]], int]] = []
        self.above, self.kinds = [0], [""]
        #: The outermost article or main element around each region, or 0.
        self.article = [0]
        #: The names that mark a region as an aside.
        self.named: dict[int, set[str]] = {}
        #: Each open element: its name, whether it is left out, its region.
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]
        self.n_open: Counter = Counter()
        self.seen, self.held = 0, []
        #: The lines that are main headings.
        self.headings: set[int] = set()

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers, which the base class counts here, are of no use."""
        return j

    def end_line(self) -> None:
        if self.held:
            if self.n_open["h1"]:
                self.headings.add(len(self.lines))
            self.lines.append((self.held, self.seen))
            self.held, self.seen = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.seen += 1
        if tag in BLOCK:
            self.end_line()
        elif tag == "br":
            self.held.append((self.open[-1][2], " "))
        if tag in VOID:
            return
        if tag in SIBLINGS.get(self.open[-1][0], ()):
            self.n_open[self.open.pop()[0]] -= 1
        _, out, region = self.open[-1]
        if not out:
            article = self.article[region]
            out = tag in HIDDEN
            # A form may be wrapped around a whole page, so what it holds decides, as with names.
            names = {tag} if tag == "form" else _aside_names(tag, attrs) if attrs else set()
            if tag in ASIDE and not (tag == "header" and article):
                names = {_ALWAYS}
            if names or tag in ("article", "main") or (tag in REGION and not article):
                self.above.append(region)
                self.kinds.append(tag)
                region = len(self.kinds) - 1
                self.article.append(article or (region if tag in ("article", "main") else 0))
                if names:
                    self.named[region] = names
        self.open.append((tag, out, region))
        self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # As browsers do: the slash closes nothing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.seen += 1
        if tag in BLOCK:
            self.end_line()
        while self.n_open[tag]:
            closed = self.open.pop()[0]
            self.n_open[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.held.append((self.open[-1][2], data))

    def asides(self) -> set[int]:
        """The regions that their names mark as asides, and all inside them.

        Such names also stand on wrappers of the whole page. A region that holds the main
        element, an article as long as others or, on a page without any, most of the text
        is no aside.
        """
        if not self.named:
            return set()
        out: set[int] = set()
        for region in range(1, len(self.above)):
            if self.above[region] in out or _ALWAYS in self.named.get(region, ()):
                out.add(region)
        size, longest = [0] * len(self.above), [0] * len(self.above)
        for pieces, _ in self.lines:
            for region, piece in pieces:
                size[region] += 0 if region in out else len(piece.strip())
        for region in range(len(size) - 1, 0, -1):
            if self.kinds[region] in ("article", "main") and region not in self.named:
                longest[region] = max(longest[region], size[region])
            above = self.above[region]
            size[above] += size[region]
            longest[above] = max(longest[above], longest[region])
        for region in range(1, len(size)):
            if self.above[region] in out:
                out.add(region)
            elif region in self.named and region not in out:
                most = 0.9 if self.named[region] <= COMMENT_NAMES else 0.5
                if not (2 * longest[region] >= longest[0] if longest[0] else size[region] > most * size[0]):
                    out.add(region)
        return out

    def common(self, regions: set[int]) -> int:
        """The innermost region around all of these."""
        first, *others = regions
        for other in others:
            while first != other:
                first, other = (self.above[first], other) if first > other else (first, self.above[other])
        return first

    def within(self, region: int) -> list[bool]:
        """For every region, whether it is this one or inside it."""
        inside = [region == 0]
        for at in range(1, len(self.above)):
            inside.append(at == region or inside[self.above[at]])
        return inside


def _aside_names(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """The names in class, id or role that mark an element as no part of an article."""
    if tag in ("html", "body", "main"):
        return set()
    allowed = {"comment"} if tag == "article" else ASIDE_NAMES
    return {word for k, v in attrs if v and k in ("class", "id", "role") for name in v.split() for word in _marks(name) & allowed}


def _marks(name: str) -> set[str]:
    """The words of a class name that mark an aside; none if it says what the page has or lacks, as ``has-sidebar`` does."""
    words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1-\2", name).lower()))
    if words & {"has", "no", "with"} or any(len(w) > 1 and w not in ASIDE_NAMES and w not in PLACES for w in words):
        return set()
    return words & ASIDE_NAMES


def smooth(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing that weighs only what lies inside the page."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * sigma**2))
    pad = np.pad(values, 3), np.pad(np.ones(len(values)), 3)
    return np.convolve(pad[0], kernel, "valid") / np.convolve(pad[1], kernel, "valid")


def threshold(ratios: np.ndarray) -> float:
    """Where two clusters of the ratios meet: their means' midpoint, moved until it stays."""
    at = (ratios.min() + ratios.max()) / 2
    while True:
        upper = ratios >= at
        if upper.all():
            return at
        new = (ratios[upper].mean() + ratios[~upper].mean()) / 2
        if abs(new - at) < 1e-9:
            return at
        at = new


def main_text(html: str | None) -> str:
    """The article of one page, a line for each block; empty for a null page or one without text."""
    if not html:
        return ""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    out, texts, kept, tags, places, headings, seen = page.asides(), [], [], [], [], [], 0
    for i, (pieces, n) in enumerate(page.lines):
        seen += n
        text = " ".join("".join(piece for _, piece in pieces).split())
        if text:
            inside = [(region, piece) for region, piece in pieces if region not in out]
            texts.append(text)
            kept.append(" ".join("".join(piece for _, piece in inside).split()))
            tags.append(seen)
            places.append(next((region for region, piece in inside if piece.strip()), None))
            headings.append(i in page.headings)
            seen = 0
    own = [i for i, text in enumerate(kept) if text]
    if not own:
        return ""
    inside = page.within(_content(page, texts, np.array(tags), places, own))
    chosen = [i for i in own if inside[places[i]]]
    # The main heading often stands right before the element that holds the text.
    before = own.index(chosen[0]) - 1
    if before >= 0 and headings[own[before]]:
        chosen.insert(0, own[before])
    return "\n".join(kept[i] for i in chosen)


def _content(page: Lines, texts: list[str], tags: np.ndarray, places: list[int | None], own: list[int]) -> int:
    """The region that holds the article; ``own`` are the lines that may be part of one, with a place each."""
    plain = np.array([len(t) for t in texts]) / np.maximum(1, tags)
    ratios = smooth(plain)
    high = ratios >= threshold(ratios)
    # Smoothing lifts short lines next to long ones too; a region needs a line that is high by itself.
    alone = high & (plain >= ratios[high].min())
    lines = [i for i in own if alone[i]] or [i for i in own if high[i]] or own
    marked = [i for i in lines if page.article[places[i]]]
    if 2 * sum(len(texts[i]) for i in marked) >= sum(len(texts[i]) for i in lines):
        lines = marked
    region = page.common({places[i] for i in lines})
    if page.article[region]:
        return page.article[region]
    # A region of one paragraph, or a section, may be one part of an article among others.
    prose = [0] * len(page.above)
    for i in own:
        prose[places[i]] += plain[i] >= PROSE
    for at in range(len(prose) - 1, 0, -1):
        prose[page.above[at]] += prose[at]
    if prose[region] <= 1 or page.kinds[region] == "section":
        around = region
        while around:
            around = page.above[around]
            if prose[around] > prose[region]:
                return around
    return region


def extract_text(html: Column) -> Column:
    """The main text of each page; see ``main_text``."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(html)
