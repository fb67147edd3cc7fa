"""Main text of web pages by line-block distribution.

A page is reduced to lines, one per block element, with markup, scripts, styles and
marked boilerplate (menus, headers, footers, sidebars, notices, adverts, forms, reader
comments) removed. Each line weighs the characters of its text outside links. The sums
of these weights over a sliding window of lines surge where an article begins and dive
to zero where it ends; the text between the two points is kept whole. Boilerplate removed
from the middle of a container does not end the text around it.

Inside an ``article`` or ``main`` element any text outside links is a surge, so short
paragraphs and titles stay, while lists of links between or behind them are left out. On
pages without one, a surge needs ``SURGE_CHARS`` characters; if no place
of the page reaches them, its heaviest run of lines is kept.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW_LINES = 3
SURGE_CHARS = 80

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<mark>[/!?]?)(?P<name>[a-zA-Z][\w:-]*)
        (?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""",
    re.S | re.X,
)
_ATTR = re.compile(r"""([\w:-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_RAW = set("script style title textarea noscript template iframe xmp noembed noframes".split())
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre "
    "section summary table tbody tfoot thead tr ul".split()
)
_CONTAINERS = set("article blockquote body center div main section td th".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_SPACES = {"br", "td", "th"}
_HEAD_ONLY = set("html head meta link base title script style noscript template".split())
#: Elements that never hold the article's own text.
_BOILERPLATE_TAGS = set(
    "head nav footer aside form button select datalist dialog menu svg math canvas audio video "
    "object map".split()
)
#: Words that mark boilerplate as the first or last part of a class name or an id; inside
#: an article only as the whole label or in a compound of the words below.
_BOILERPLATE_NAMES = set(
    "ad ads adbox advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs "
    "byline comment comments consent cookie cookies disqus disclaimer footer form gdpr header login "
    "masthead menu menubar modal nav navbar navigation newsletter notice notification overlay pager "
    "pagination popup promo promotion recommended related replies reply respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription tags teaser "
    "toolbar widget widgets".split()
)
#: Words that may surround those in a label such as "comment-list" or "post-tags". With any
#: other word, as in "search-algorithms", a label inside an article is a title, not a mark.
_OWNER_WORDS = set("article bottom entry in inline left page post right site sticky top".split())
_PART_WORDS = set(
    "area articles banner bar block body box button buttons consent container content footer form "
    "header icons inner item items label links list menu nav notice panel popup post posts section "
    "sidebar signup slot stories thread toolbar unit widget wrap wrapper x".split()
)
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search dialog alert alertdialog menu menubar "
    "toolbar form".split()
)
_NEGATIONS = {"no", "has", "with", "without", "non"}


@dataclass
class Line:
    """Text of one block; ``weight`` counts its characters outside links (in headings, all). The container
    around it ends before line ``reach``. A ``gap`` stands for removed boilerplate."""

    text: str = ""
    weight: int = 0
    inside: bool = False
    reach: int = 0
    gap: bool = False


def _is_plain_mark(parts: list[str]) -> bool:
    """Whether a label is a boilerplate word alone or with words for its owner and parts."""
    first = next((i for i, p in enumerate(parts) if p not in _OWNER_WORDS), len(parts))
    marks = parts[first:]
    if first and marks == ["header"]:  # "entry-header" holds the article's title
        return False
    return bool(marks) and marks[0] in _BOILERPLATE_NAMES and _PART_WORDS.issuperset(marks[1:])


def _is_boilerplate(name: str, attrs: str, inside: bool) -> bool:
    if name in _BOILERPLATE_TAGS or (name == "header" and not inside):
        return True
    if not attrs or name in ("html", "body"):
        return False
    values = {k.lower(): a or b or c for k, a, b, c in _ATTR.findall(attrs)}
    if values.get("role", "").lower() in _BOILERPLATE_ROLES:
        return True
    if values.get("aria-hidden", "").lower() == "true" or re.search(r"(?:^|\s)hidden(?:\s|=|/|$)", attrs):
        return True
    if re.search(r"display\s*:\s*none", values.get("style", ""), re.I):
        return True
    labels = [(label, False) for label in values.get("class", "").split()]
    if name not in _HEADINGS:  # a heading's id repeats its title
        labels += [(label, True) for label in values.get("id", "").split()]
    for label, is_id in labels:
        parts = [p for p in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", label).lower()) if p]
        if not parts or _NEGATIONS & set(parts):
            continue
        # Articles carry labels such as "tag-search", and sections ids made from their titles.
        if inside or name in ("article", "main") or (is_id and name == "section"):
            if _is_plain_mark(parts):
                return True
        elif {parts[0], parts[-1]} & _BOILERPLATE_NAMES:
            return True
    return False


def page_lines(page: str) -> list[Line]:
    """Lines of a page in order. Marked boilerplate outside an article leaves a gap of
    ``WINDOW_LINES`` empty lines; they count as a ``gap`` unless it was a footer."""
    lines: list[Line] = []
    open_tags: list[str] = []
    opened: Counter[str] = Counter()  # how many of each are open
    skip_from = None  # depth of the outermost boilerplate element that is open
    mains = links = 0
    homes = [(-1, 0)]  # depth and number of each open container; 0 is the page
    ends: list[int | None] = [None]  # line at which each container ended
    pieces: list[str] = []
    weight = 0

    def flush() -> None:
        nonlocal weight
        text = " ".join("".join(pieces).split())
        if text:
            lines.append(Line(text, min(weight, len(text)), mains > 0, reach=homes[-1][1]))
        pieces.clear()
        weight = 0

    def close(depth: int) -> None:
        nonlocal skip_from, mains, links
        opened.subtract(open_tags[depth:])
        for gone in open_tags[depth:]:
            mains -= gone in ("article", "main")
            links -= gone == "a"
        del open_tags[depth:]
        while homes[-1][0] >= depth:
            ends[homes.pop()[1]] = len(lines)
        if skip_from is not None and depth <= skip_from:
            skip_from = None

    def add(text: str) -> None:
        nonlocal weight
        heading = any(opened[h] for h in _HEADINGS)
        if text and skip_from is None and (heading or not opened["header"]):
            text = entities.unescape(text)
            pieces.append(text)
            if not links or (mains and heading):
                weight += len(text.strip())

    at = 0
    while tag := _TAG.search(page, at):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name or tag["mark"] in ("!", "?"):
            continue
        if opened["head"] and name not in _HEAD_ONLY:
            close(open_tags.index("head"))  # its end tag may be missing
        if name in _BLOCKS:
            flush()
        elif name in _SPACES and skip_from is None:
            pieces.append(" ")
        if tag["mark"] == "/":
            if opened[name]:
                close(len(open_tags) - 1 - open_tags[::-1].index(name))
            continue
        if name in _RAW:
            end = re.compile(rf"</{name}[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in _VOID or tag["attrs"].endswith("/"):
            continue
        if name in ("p", "li", "tr", "dt", "dd") and opened[name]:
            # These end where the next one begins, unless a list or table lies between.
            last = len(open_tags) - 1 - open_tags[::-1].index(name)
            if not {"ul", "ol", "table", "div", "section", "article", "blockquote"} & set(open_tags[last:]):
                close(last)
        if skip_from is None and _is_boilerplate(name, tag["attrs"], mains > 0):
            skip_from = len(open_tags)
            if not mains:
                gap = "footer" not in f"{name} {tag['attrs']}".lower()
                lines.extend(Line(gap=gap) for _ in range(WINDOW_LINES))
        if name in _CONTAINERS:
            homes.append((len(open_tags), len(ends)))
            ends.append(None)
        open_tags.append(name)
        opened[name] += 1
        mains += name in ("article", "main")
        links += name == "a"
    add(page[at:])
    flush()
    for line in lines:
        end = ends[line.reach]
        line.reach = len(lines) if end is None else end
    return lines


def text_runs(weights: list[int], surge: int, window: int = WINDOW_LINES,
              lines: list[Line] | None = None) -> list[tuple[int, int]]:
    """(start, end) of each run of lines between a surge and a dive.

    A run starts at a weighted line whose window sums to ``surge`` or more and ends
    before the first window that sums to zero. With ``lines``, gaps do not count as lines
    of that window as long as a container of the run's text goes on behind them.
    """
    sums, total = [0] * len(weights), 0
    for i in range(len(weights) - 1, -1, -1):
        total += weights[i] - (weights[i + window] if i + window < len(weights) else 0)
        sums[i] = total
    solid = [len(weights)] * (len(weights) + 1)  # first line from here on that is no gap
    for i in range(len(weights) - 1, -1, -1):
        solid[i] = solid[i + 1] if lines and lines[i].gap else i

    def goes_on(at: int) -> bool:
        for _ in range(window):
            at = solid[at]
            if at >= reach:
                return False
            if weights[at]:
                return True
            at += 1
        return False

    runs, start, reach = [], None, 0
    for i, total in enumerate(sums):
        if start is None and weights[i] and total >= surge:
            start, reach = i, 0
        elif start is not None and total == 0 and not goes_on(i):
            runs.append((start, i))
            start = None
        if start is not None and weights[i] and lines:
            reach = max(reach, lines[i].reach)
    return runs if start is None else [*runs, (start, len(weights))]


def main_text(page: str | None) -> str:
    """The article of a page: one paragraph per block, joined by empty lines.

    NULL, empty and text-free pages give an empty string. Truncated pages are read as
    far as they go; character references without a meaning stay as they are.
    """
    if not page:
        return ""
    lines = page_lines(page)
    if any(line.inside for line in lines):
        lines = [line for line in lines if line.inside]
        # A dive needs a whole window: one or two links that end an article belong to it.
        weights = [line.weight for line in lines] + [1] * (WINDOW_LINES - 1)
        runs = text_runs(weights, surge=1)
    else:
        weights = [line.weight for line in lines]
        runs = text_runs(weights, SURGE_CHARS, lines=lines)
        if not runs:
            runs = sorted(text_runs(weights, 1, lines=lines), key=lambda r: -sum(weights[slice(*r)]))[:1]
    return "\n\n".join(line.text for run in runs for line in lines[slice(*run)] if line.text)


@F.pandas_udf(StringType())
def main_text_of(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of the page in column ``html`` (a column of that name
    is replaced). Every page keeps its row; see ``main_text`` for odd pages."""
    return pages.withColumn(out, main_text_of(F.col(html)))
