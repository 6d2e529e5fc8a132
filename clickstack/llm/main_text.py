"""The main text of web pages by the distribution of text over lines.

Markup is stripped first: every block element gives a line, and an element that
never belongs to an article (menus, forms, scripts, adverts and so on) gives empty
lines.  Text lengths are then summed over a sliding window of lines.  The text
starts where the sums first surge and ends where they last dive; every line between
is kept.  Article elements are only a hint, as some pages use them for teasers or
comments: an article is never cut in two, but text outside it counts as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?][^>]*>|<[a-zA-Z][^>]*>", re.DOTALL
)
#: Elements that hold no article text.
DROPPED = frozenset(
    "head title script style noscript template nav footer aside form button select textarea menu dialog svg iframe "
    "object canvas audio video".split()
)
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title".split())
#: Elements that stand within a line.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELLS = frozenset("td th caption table".split())
LISTS = frozenset("ul ol menu".split()) | CELLS
#: Opening tags that end an open paragraph.
BLOCKS = HEADINGS | ARTICLE | frozenset(
    "address aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form header hgroup hr "
    "li menu nav ol p pre search section summary table ul".split()
)
#: By opening tag, the open elements that it ends and those it does not reach beyond.
ENDED = {
    "li": (("li",), LISTS),
    "dt": (("dt", "dd"), CELLS | {"dl"}),
    "dd": (("dt", "dd"), CELLS | {"dl"}),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr", "td", "th", "caption"), ("table",)),
} | dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "tr", "td", "th", "caption"), ("table",)))
#: Words in class, id or role that mark an element as no part of the article.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent disqus footer header login menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promoted related reply replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Those of them that name a discussion, which often is longer than the article.
DISCUSSION = frozenset("comment comments disqus replies reply respond".split())
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Lines in a window, and the empty lines that a dropped element leaves.
WINDOW = 3
#: Characters of a full line. A window of longer lines does not raise what other text must reach.
FULL_LINE = 100


def marks_of(name: str, attributes: str) -> tuple[set[str], set[str]]:
    """Names in class, id or role that are marks as a whole, and marks that are only a part of a longer name."""
    if not attributes or name in HEADINGS or name in ("html", "body"):
        return set(), set()
    names = {x for found in NAMED.findall(attributes) for x in "".join(found).lower().split()}
    whole = names & MARKS
    return whole, {word for x in names - whole for word in re.split(r"[^a-z]+", x)} & MARKS


class Tags:
    """The tags of a page, and where each element ends.

    Elements end as in HTML: by their end tag, by that of an element around them, or, for
    paragraphs, list items and parts of tables, by the next tag that cannot stand in them.
    """

    def __init__(self, page: str):
        #: (name, attributes, whether it is an end tag, start, end) of every tag; comments have an empty name.
        self.tags: list[tuple[str, str, bool, int, int]] = []
        #: By opening tag, the tag to go on with after the element, and the place in the page.
        self.after: dict[int, tuple[int, int]] = {}
        #: Length of the text before each tag, without elements that never hold any of the article.
        self.lengths: list[int] = []
        #: The first article and the first main heading.
        self.first: dict[str, int] = {}
        self._open: list[tuple[str, int]] = []
        self._places: dict[str, list[int]] = {}
        self._blocks: list[int] = []
        self._hidden = 0
        self._read(page)

    def _read(self, page: str) -> None:
        at = length = 0
        while match := MARKUP.search(page, at):
            if not self._hidden:
                length += len(page[at : match.start()].strip())
            at, number = match.end(), len(self.tags)
            name, closing = (match[2] or "").lower(), bool(match[1])
            self.tags.append((name, match[3] or "", closing, match.start(), at))
            self.lengths.append(length)
            if not name or name in VOID and name != "hr":
                continue
            if closing:
                fences = LISTS if name == "li" else () if name in CELLS or name in ENDED else CELLS
                self._end((name,), fences, number, match.start(), at)
                continue
            if name in BLOCKS:
                self._end(("p",), CELLS, number, match.start())
            if name in ENDED:
                self._end(*ENDED[name], number, match.start())
            if name in RAW:
                closed = re.compile(rf"</{name}[^>]*>", re.IGNORECASE).search(page, at)
                at = closed.end() if closed else len(page)
                self.after[number] = number + 1, at
            elif name not in VOID:
                self._begin(name, number)
        if not self._hidden:
            length += len(page[at:].strip())
        self.lengths.append(length)
        self._cut(0, len(self.tags), len(page))

    def _begin(self, name: str, number: int) -> None:
        self._places.setdefault(name, []).append(len(self._open))
        if name not in INLINE:
            self._blocks.append(len(self._open))
        self._open.append((name, number))
        self._hidden += name in DROPPED
        kind = "article" if name in ARTICLE else name
        if kind in ("article", "h1") and not self._hidden and kind not in self.first:
            if not any(marks_of(name, self.tags[number][1])):
                self.first[kind] = number

    def _end(self, names, fences, number: int, start: int, end: int | None = None) -> None:
        """Ends the innermost open element of these names, unless one of ``fences`` (or, for inline elements, a block) stands in it."""
        found = max((self._places[x][-1] for x in names if self._places.get(x)), default=-1)
        fence = max((self._places[x][-1] for x in fences if self._places.get(x)), default=-1)
        if names[0] in INLINE and self._blocks:
            fence = max(fence, self._blocks[-1])
        if found < 0 or found < fence:
            return
        opened = self._open[found][1]
        self._cut(found, number, start)
        if end is not None:
            self.after[opened] = number + 1, end

    def _cut(self, depth: int, number: int, place: int) -> None:
        while len(self._open) > depth:
            name, opened = self._open.pop()
            self._places[name].pop()
            if name not in INLINE:
                self._blocks.pop()
            self._hidden -= name in DROPPED
            self.after[opened] = number, place

    def is_dropped(self, number: int, in_article: bool) -> bool:
        """Whether an element and all it holds lie outside the article; an article's own header holds its title.

        A mark does not count if the element holds the page's first article or most of its text.
        A discussion may be longer than the article, so its length says nothing, and an advert may be
        longer than a very short article, so beside one only long text counts.  A mark within a
        longer name, such as ``post-header``, does not count for the element with the main heading either.
        """
        name, attributes = self.tags[number][:2]
        if name in DROPPED or (name == "header" and not in_article):
            return True
        if name in ARTICLE:
            return False
        whole, parts = marks_of(name, attributes)
        if not whole and not parts:
            return False
        stop = self.after[number][0]
        if number < self.first.get("article", -1) < stop or (not whole and number < self.first.get("h1", -1) < stop):
            return False
        held = self.lengths[stop] - self.lengths[number]
        is_short = bool(whole) and "article" in self.first and held <= WINDOW * FULL_LINE
        return bool(whole & DISCUSSION) or is_short or 2 * held <= self.lengths[-1]


def lines_of(page: str) -> list[tuple[str, int]]:
    """The page's lines without markup, each with the number of the outermost article element that holds it, or 0."""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    articles = article = at = number = 0
    page_tags = Tags(page)
    tags = page_tags.tags

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((text, article if articles else 0))

    while number < len(tags):
        name, _, closing, start, end = tags[number]
        parts.append(page[at:start])
        if name and not closing and name not in VOID and page_tags.is_dropped(number, articles > 0):
            if name not in INLINE:
                end_line()
                lines.extend([("", article if articles else 0)] * WINDOW)
            number, at = page_tags.after[number]
            continue
        number, at = number + 1, end
        if name == "br":
            parts.append(" ")
        if not name or name in INLINE:
            continue
        end_line()
        if name in ARTICLE:
            article += not articles
            articles = max(0, articles + (-1 if closing else 1))
    parts.append(page[at:])
    end_line()
    return lines


def main_text(page: str | None, surge: float = 0.2) -> str:
    """The main text of a page, its blocks joined by an empty line; empty if there is none.

    The windowed sum of lengths surges where it rises above ``surge`` times its peak, or
    times a window of full lines if the peak is higher.  The text reaches from the rise
    from nothing before the first surge to the dive to nothing after the last one, and to
    the ends of the articles in which these lie.
    """
    lines = lines_of(page or "")
    lengths = [0] * (WINDOW - 1) + [len(text) for text, _ in lines] + [0] * (WINDOW - 1)
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lengths) - WINDOW + 1)]
    least = surge * min(max(sums, default=0), WINDOW * FULL_LINE)
    surges = [i for i, length in enumerate(sums) if length > least]
    if not surges:
        return ""
    start, dive = surges[0], surges[-1] + 1
    while start and sums[start - 1]:
        start -= 1
    while dive < len(sums) and sums[dive]:
        dive += 1
    end = dive - WINDOW + 1
    while start and lines[start][1] and lines[start - 1][1] == lines[start][1]:
        start -= 1
    while end < len(lines) and lines[end - 1][1] and lines[end][1] == lines[end - 1][1]:
        end += 1
    return "\n\n".join(text for text, _ in lines[start:end] if text)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page, from its whole html; null html gives an empty text."""

    def read(batches: Iterator) -> Iterator:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(page) for page in batch["html"]])

    return pages.select("page_id", "url", "html").mapInPandas(read, "page_id long, url string, text string")
