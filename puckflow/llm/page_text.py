"""Main text of web pages: the part of a page with the greatest total score.

A page is read as a sequence of words and tags. Tags score 0 or less; words
score by the part of the page they stand in. The scores come from pages whose
markup names the main content, by how often each tag and each part's words lie
inside it. One scan finds the contiguous stretch with the greatest sum. Parts
that never are main text, such as adverts, forms and comments, are left out and
score nothing, so an advert does not cut off the end of an article. A class or id
that sounds like such a part may also name what the page consists of. So parts
that hold most of the page's words, and articles, are never left out by name;
their words only score less than others.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_PAGES = 2000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that are parts of a page, that start a new block of text, and that never hold the main text.
PARTS = set("body main article section div nav header footer aside form dialog".split())
BLOCKS = PARTS | set(
    "address blockquote dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tr ul".split()
)
OUTSIDE = set("nav header footer aside form dialog button select".split())
# The score of a word in a part with a doubtful name, if the page has little other text and if it has more.
DOUBTFUL = 0.5, -0.5
# Words in class, id and role attributes that mark such parts.
OUTSIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb comment comments complementary consent contentinfo cookie cookies "
    "footer form header login menu nav navbar navigation newsletter notice popup promo related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Those that mark any other element as well, such as a paragraph or a list.
OUTSIDE_ANYWHERE = set(
    "ad ads advert advertisement banner breadcrumb comments cookie cookies menu nav newsletter popup promo related "
    "replies share sharing signup social sponsor sponsored subscribe".split()
)
# Parts that hold texts of their own, so that an article in them is not the page's.
OTHER_TEXTS = set("comment comments related replies reply".split())
EMPTY = set("area br col embed hr img input link meta source wbr".split())


class Block:
    """A block of text, the part of the page that it is in, and the tags before it."""

    __slots__ = ("outside", "part", "pieces", "tags", "main", "named", "doubtful")

    def __init__(self, part: str, outside: bool, main: bool, named: tuple[int, ...] = (), doubtful: bool = False):
        self.part, self.outside, self.main = part, outside, main
        self.named, self.doubtful = named, doubtful
        self.pieces: list[str] = []
        self.tags: list[str] = []


def blocks(page: str) -> list[Block]:
    """Cut a page into blocks of text, in order."""
    open_parts: list[tuple] = [("body", "body", False, False, (), False)]
    found, at = [Block("body", False, False)], 0
    within: list[tuple[str, Block]] = []  # named elements inside a line, and the block that goes on after each

    def start() -> None:
        found.append(Block(*open_parts[-1][1:]))

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            found[-1].pieces.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        marks = _marks(token[4]) if token[4] and not token[2] else set()
        part = name in PARTS or name in OUTSIDE
        named = not part and name not in EMPTY and bool(marks & OUTSIDE_ANYWHERE)
        if name in BLOCKS or part:
            within.clear()
            if open_parts[-1][0] == "p" and name != "p":
                open_parts.pop()  # a paragraph ends where another block starts
                start()
            if found[-1].pieces:
                start()
            if part or named or name in [x[0] for x in open_parts if x[0] not in PARTS]:
                _move(open_parts, name, bool(token[2]) or name == "p" and not named, marks, at)
                last = found.pop()
                start()
                found[-1].tags = last.tags
        elif named:
            _, kind, outside, main, others, doubtful = open_parts[-1]
            within.append((name, found[-1]))
            found.append(Block(kind, outside, main, (*others, at), doubtful))
        elif token[2] and within and within[-1][0] == name:
            found.append(found.pop(found.index(within.pop()[1])))
        elif name in ("br", "td", "th", "option"):
            found[-1].pieces.append(" ")
        found[-1].tags.append(token[2] + name)
    found[-1].pieces.append(page[at:])
    _leave_out(found)
    return found


def _marks(attributes: str) -> set[str]:
    """The words in an element's class, id and role."""
    return {x for found in _NAMES.findall(attributes) for x in re.split(r"[^a-z]+", "".join(found).lower()) if x}


def _leave_out(found: list[Block]) -> None:
    """Leave out the parts with telling names, except those that hold most words."""
    if not any(x.named for x in found):
        return
    held, total = Counter(), 0
    for x in found:
        if not x.outside:
            n = len("".join(x.pieces).split())
            total += n
            held.update(dict.fromkeys(x.named, n))
    for x in found:
        if x.named:
            x.outside = x.outside or any(2 * held[part] <= total for part in x.named)
            x.main, x.doubtful = x.main and not x.outside, True


def _move(open_parts: list, name: str, closes: bool, marks: set[str], at: int) -> None:
    """Enter or leave a part of the page; `at` tells parts with telling names apart."""
    if closes:
        names = [x[0] for x in open_parts]
        if name in names[1:]:
            del open_parts[len(names) - 1 - names[::-1].index(name) :]
        return
    _, _, outside, main, named, doubtful = open_parts[-1]
    if name in ("article", "main") or "main" in marks and not (outside or named):
        main = True
        # An unclosed advert or menu does not swallow the main text.
        if name == "main" or any(x[0] == "div" for x in open_parts) and not any(x[1].partition(".")[2] in OTHER_TEXTS for x in open_parts):
            outside, named, doubtful = False, (), False
    mark = min(marks & OUTSIDE_NAMES, default="") if name not in ("body", "main") else ""
    if name in OUTSIDE and name != "form" and not (name == "header" and main):
        outside, main = True, False
    elif name == "article":
        doubtful = doubtful or bool(mark)
    elif name == "form" or mark:
        named += (at,)
    open_parts.append((name, f"{name}.{mark}" if mark else name, outside, main, named, doubtful))


def count_tokens(page: str) -> Counter:
    """How often each tag and each part's words lie in marked main text (True) or
    not (False); nothing for pages that do not mark it. Words of parts that are left
    out anyway do not count. Tags of all parts count under names with a star."""
    parts = blocks(page)
    if not any(x.main and x.pieces for x in parts):
        return Counter()
    seen: Counter = Counter()
    for x in parts:
        seen.update((f"*<{tag}>", x.main) for tag in x.tags)
        if not x.outside:
            seen.update((f"<{tag}>", x.main) for tag in x.tags)
            seen[x.part, x.main] += len("".join(x.pieces).split())
    return +seen


def fit_scores(pages: DataFrame, most_pages: int = MOST_PAGES) -> dict[str, float]:
    """Scores of tags and of the words in each kind of part: the logarithm of how
    much oftener they lie inside the main text than outside, from at most
    `most_pages` pages, drawn by a hash of the page."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for page in batch.column(0):
                seen.update(count_tokens(page.as_py()))
            rows = [(name, inside, n) for (name, inside), n in seen.items()]
            if rows:
                kinds = [pa.string(), pa.bool_(), pa.int64()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["name", "inside", "n"])

    n = pages.count()
    draw = F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, most_pages / max(n, 1)))
    drawn = pages.where("html is not null").where(draw).select("html")
    counts = drawn.mapInArrow(count, "name string, inside boolean, n bigint")
    n_in, n_out = F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n")))
    rows = counts.groupBy("name").agg(n_in.alias("inner"), n_out.alias("outer"))
    scores = {}
    for r in rows.collect():  # as many as there are kinds of tags and parts
        score = max(-3.0, min(1.0, math.log((r["inner"] + 0.5) / (r["outer"] + 0.5))))
        scores[r["name"]] = min(0.0, score) if "<" in r["name"] else score
    return scores


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """The text of the best-scoring stretch of a page, its blocks two line breaks
    apart; empty for a null or empty page and for one without such text."""
    parts = blocks(page or "")
    texts = ["" if x.outside else " ".join(html.unescape("".join(x.pieces)).split()) for x in parts]
    if not any(x.main for x in parts):
        # Without marks all words score alike, and tags as in menus, footers and main text together.
        scores = {name[1:]: score for name, score in scores.items() if name[0] == "*"}
    sizes = [len(text.split()) for text in texts]
    marked = any(x.main for x in parts)
    doubtful = sum(n for x, n in zip(parts, sizes) if x.doubtful)
    sure = sum(n for x, n in zip(parts, sizes) if not x.doubtful and x.main == marked)
    doubt = DOUBTFUL[4 * sure >= doubtful]
    best, span, total, first = 0.0, (0, 0), 0.0, 0
    for i, (x, n) in enumerate(zip(parts, sizes)):
        if x.outside:
            continue
        total += sum(scores.get(f"<{tag}>", -0.1) for tag in x.tags)
        if total <= 0:
            total, first = 0.0, i
        total += (doubt if x.doubtful else scores.get(x.part, 1.0)) * n
        if total > best:
            best, span = total, (first, i + 1)
    return "\n\n".join(filter(None, texts[slice(*span)]))


def extract_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The main text of every page: `id_col`, `url` and `text`.

    Character references are decoded and white space within a block becomes one
    space. Pages without main text, null ones included, have an empty text.
    Scores are learned from the same pages. Repeated rows are returned as often as
    they occur.
    """
    rows = pages.select(F.col(id_col).cast("bigint"), "url", F.col(html_col).alias("html"))
    shared = pages.sparkSession.sparkContext.broadcast(fit_scores(rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                texts = pa.array([main_text(x.as_py(), shared.value) for x in part.column(2)], pa.string())
                yield pa.record_batch([part.column(0), part.column(1), texts], names=[id_col, "url", "text"])

    return rows.mapInArrow(extract, f"{id_col} bigint, url string, text string")
