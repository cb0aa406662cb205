"""The main text of web pages, found by how much text there is for each tag."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose start or end ends a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold article text, and those that have no end tag.
OUTSIDE = frozenset("aside button canvas datalist dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark page furniture and reader comments.
FURNITURE = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related replies search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Of these, the words that mark an article element as a comment; its other words may name the article's topics.
COMMENTS = frozenset("comment comments replies".split())
#: Words that always tell what an element holds. Others may also be part of a layout's or a topic's name.
CERTAIN = COMMENTS | frozenset("ad ads advert advertisement advertising adverts consent cookie cookies disqus promoted sponsored".split())
#: Names that only tell how a part of a page was built; the text in them counts in full against the rest.
BUILT = frozenset(["<form>", "widget"])
#: Elements that may hold any part of a page. Text in others, such as paragraphs and lists, belongs to what they stand in.
BOXES = frozenset("center div fieldset form section".split())
ROOTS = frozenset(["html", "body"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Characters of a line that is a paragraph, not a label or a menu entry.
PARAGRAPH = 80
#: A word of a class, id or role. Names such as ``has-sidebar`` or ``no-comments`` tell of a page's layout, not of what is in the element.
_WORD = re.compile(r"(?<![\w-])(?:has|no|with|without)[-_][\w-]*|([A-Za-z]+)")


class Line(NamedTuple):
    text: str
    tags: int
    path: tuple[int, ...]  # the numbers of the elements around it, from the outside
    linked: bool  # whether all its text is in links
    names: frozenset[str]  # names around it that may mark furniture


class PageLines(HTMLParser):
    """Collects the lines of a page from parser events; what is outside an article by its markup is left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, int, bool]] = []  # tag, number, whether text in it is left out
        self.names: dict[int, frozenset[str]] = {}  # names that may mark furniture, by number of element
        self.kinds: dict[int, str] = {}  # tags, by number of element
        self.link = self.plain = False  # whether a link is open, and whether the line has text outside links
        self.pieces: list[str] = []
        self.tags = self.seen = 0
        self.article = False  # whether the page's first article has begun

    def around(self) -> frozenset[str]:
        return self.names[self.open[-1][1]] if self.open else frozenset()

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append(Line(text, self.tags, tuple(number for _, number, _ in self.open), not self.plain, self.around()))
            self.tags = 0
        self.pieces, self.plain = [], False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.pieces.append(" ")
            return
        self.link = self.link or tag == "a"
        label = tag in ("label", "legend") and "<form>" in self.around()
        if tag not in BLOCKS and tag not in OUTSIDE and not label:
            return
        if tag == "p":
            self.close_element("p", within=BLOCKS - {"p"})
        inside = any(t in ("article", "main") for t, _, _ in self.open)
        marks = {w.lower() for name, value in attrs if value and name in ("class", "id", "role") for w in _WORD.findall(value) if w}
        names: frozenset[str] = frozenset()
        if tag in ("article", "main"):
            out = not marks.isdisjoint(COMMENTS)
            if not out and not self.article:
                self.article = True
                while self.open and (self.open[-1][2] or self.around()):  # furniture that was never closed
                    self.open.pop()
        else:
            names = frozenset(marks & FURNITURE if tag not in ("html", "body") else ()) | ({"<form>"} if tag == "form" else set())
            out = label or tag in OUTSIDE or tag == "header" and not inside or not names.isdisjoint(CERTAIN)
        self.seen += 1
        self.kinds[self.seen] = tag
        self.names[self.seen] = self.around() | names
        self.open.append((tag, self.seen, out or bool(self.open) and self.open[-1][2]))

    def close_element(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of this name, unless one of ``within`` is open inside it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        self.link = self.link and tag != "a"
        if tag in BLOCKS:
            self.end_line()
        if tag in BLOCKS or tag in OUTSIDE or tag == "label":
            self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.pieces.append(data)
            self.plain = self.plain or not self.link and not data.isspace()


def without_furniture(lines: list[Line]) -> list[Line]:
    """The lines less those in elements named as furniture, unless a name stands on much of the page's paragraphs.

    Text under a name counts a quarter against the paragraphs outside it, as it is likely to be furniture. Forms
    and widgets may hold any part of a page, so a tenth of the other paragraphs is enough for them.
    """
    sizes = [len(line.text) if len(line.text) >= PARAGRAPH and not line.linked else 0 for line in lines]
    furniture = set()
    for name in frozenset().union(*(line.names for line in lines)):
        own = sum(size for line, size in zip(lines, sizes) if name in line.names)
        if not own or own * (10 if name in BUILT else 0.25) < sum(sizes) - own:
            furniture.add(name)
    kept, tags = [], 0
    for line in lines:
        tags += line.tags
        if line.names.isdisjoint(furniture):
            kept.append(line._replace(tags=tags))
            tags = 0
    return kept


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Each value's mean with its neighbours, weighted by a Gaussian kernel."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def densest_element(lines: list[Line], sizes: np.ndarray, kinds: dict[int, str], share: float) -> tuple[int, ...]:
    """The path of the innermost element that holds ``share`` of all ``sizes``; articles are not narrowed further."""
    region: tuple[int, ...] = ()
    while not region or kinds[region[-1]] not in ("article", "main"):
        depth, inside = len(region), {}
        for line, size in zip(lines, sizes.tolist()):
            if size and len(line.path) > depth and line.path[:depth] == region:
                inside[line.path[depth]] = inside.get(line.path[depth], 0) + size
        best = max(inside, key=inside.__getitem__, default=None)
        if best is None or inside[best] < share * sizes.sum() or not any(line.path[: depth + 1] == (*region, best) and len(line.path) > depth + 1 for line in lines):
            break
        region = (*region, best)
    return region


def content_lines(lines: list[Line], kinds: dict[int, str], sigma: float = 1.0, share: float = 0.9) -> list[str]:
    """The lines of the region with most of the text that stands out, and those that belong to it.

    The number of characters for each tag is smoothed over neighbouring lines with a
    Gaussian kernel, so that a short paragraph between long ones counts with them. Lines above
    the threshold, half the mean, form clusters. The innermost element that holds ``share`` of the
    clusters' text is the region. If that is an article element, all its lines are content.

    Otherwise the region's text runs from its first to its last dense line. The story is the innermost element that
    holds both the region and its headline. Short lines of the story are content too, such as an introduction or a last
    section, unless they are only links or stand in a box of their own like a notice. Outside the story, only dense lines are.
    """
    if not lines:
        return []
    lengths = np.array([len(line.text) for line in lines], dtype=float)
    ratio = lengths / np.array([max(1, line.tags) for line in lines])
    smooth = smoothed(ratio, sigma)
    threshold = smooth.mean() / 2
    region = densest_element(lines, np.where(smooth >= threshold, lengths, 0), kinds, share)
    within = lambda line, path: line.path[: len(path)] == path
    if region and kinds[region[-1]] in ("article", "main"):
        return [line.text for line in lines if within(line, region)]

    tag = lambda line: kinds[line.path[-1]] if line.path else ""
    dense = [i for i, line in enumerate(lines) if min(smooth[i], ratio[i]) >= threshold and not line.linked]
    own = [i for i in dense if within(lines[i], region)]
    if not own:
        return [line.text for line in lines if within(line, region)]
    before = [i for i in range(own[0] + 1) if tag(lines[i]) in HEADINGS and not lines[i].linked]
    headline = max([i for i in before if tag(lines[i]) == "h1"] or before, default=own[0])
    story = region
    while not within(lines[headline], story):
        story = story[:-1]
    whole_page = not story or kinds[story[-1]] in ROOTS
    filled = {lines[i].path[: len(story) + 1] for i in dense}  # the parts of the story with dense lines
    paragraphs, standing_out = {tag(lines[i]) for i in dense}, set(dense)

    def belongs(i: int, line: Line) -> bool:
        if i == headline or own[0] <= i <= own[-1] and within(line, region):
            return True
        if not within(line, story) or line.linked or tag(line) in BOXES | ROOTS | {""} and tag(line) not in paragraphs:
            return False
        part = line.path[: len(story) + 1]
        return not whole_page or part in filled or len(part) == len(story) or kinds[part[-1]] not in BOXES

    return [line.text for i, line in enumerate(lines) if i in standing_out or belongs(i, line)]


def main_text(html: str) -> str:
    """The article of a page, one line for each block."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    return "\n".join(content_lines(without_furniture(page.lines), page.kinds))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments. Character references are decoded, white space inside a block becomes one space, and
    blocks are joined in page order by a line break. Of a form that holds the page's paragraphs, only controls and labels go. Nothing is cut short. Null or empty html, and pages without
    text outside their furniture, give an empty text. Rows are independent, so repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = [main_text(html or "") for html in part.column("html").to_pylist()]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), "url", F.col(html_column).alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
