"""Main text of web pages by wrappers inferred from the pages of each host."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.batches import slices
from loanlens.llm.page_parts import TEXT, Part, dumped, fits, loaded, main_texts, merge, page_parts
from loanlens.session import stored

# Elements that never hold article text.
FURNITURE_TAGS = frozenset(("head", "nav", "aside", "footer", "form", "button", "select", "menu", "dialog", "noscript", "template", "svg", "search", "object", "video", "audio", "canvas"))
# Names that mark such parts, as whole words of a class, id or role; longer words may begin with those of the second line.
FURNITURE = re.compile(
    r"(?:^|[\s-])(?:ads?|banner|menu|nav|navbar|sidebar|foot|footer|masthead|notice|alert|popup|modal|overlay|signup|login|share|sharing|social|related|toolbar|pager|search|hidden|widget|promo|complementary|contentinfo|replies"
    r"|(?:advert|comment|cookie|consent|breadcrumb|navigation|newsletter|subscri|sponsor|recommend|paginat|disqus|copyright)[a-z]*)(?=$|[\s-])"
)
PAGE_HEADER = re.compile(r"(?:^|[\s-])(?:header|topbar)(?=$|[\s-])")
CONTENT = re.compile(r"(?:^|[\s-])(?:article|articlebody|post|entry|story|content|main)(?=$|[\s-])")
CONTAINERS = frozenset(("page", "html", "body", "div", "section", "center", "table", "tbody", "tr", "td"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# A text that this many pages of a host share, between texts that differ, belongs to the template.
TEMPLATE_PAGES = 10
# Outside an element that is named as the article, a part with more of its words in links is a menu.
LINKED_SHARE = 0.6
# Parts of a wrapper above which those seen least, on fewer than TEMPLATE_PAGES pages, are forgotten. A page that has
# such parts is judged by the wrapper widened by that page.
MOST_PARTS = 5_000
# Characters of wrappers up to which all of them are sent to every executor.
BROADCAST_CHARS = 20_000_000
PILES = 256


@lru_cache(maxsize=20_000)
def _is_furniture(key: str, in_article: bool) -> bool:
    tag, _, names = key.partition(" ")
    if tag in ("html", "body", "main", "page"):
        return False
    if tag in FURNITURE_TAGS or FURNITURE.search(names):
        return True
    return not in_article and (tag == "header" or bool(PAGE_HEADER.search(names)) and not CONTENT.search(names))


def _add_up(part: Part, in_article: bool = False) -> tuple[int, int]:
    """Set the totals of a part and all within; furniture holds nothing."""
    in_article |= part.tag == "article"
    inside = [(part.words, part.linked), *(_add_up(p, in_article) for p in part.parts)]
    furniture = part.key != TEXT and _is_furniture(part.key, in_article)
    part.total = (0, 0) if furniture else (sum(t[0] for t in inside), sum(t[1] for t in inside))
    return part.total


def _named(part: Part, wanted: Callable[[Part], bool]) -> list[Part]:
    """The outermost parts with text that ``wanted`` accepts."""
    if part.key == TEXT or not part.total[0]:
        return []
    return [part] if wanted(part) else [found for p in part.parts for found in _named(p, wanted)]


def _main_parts(wrapper: Part) -> tuple[list[Part], bool]:
    """The parts that hold the article, and whether they are named as such."""
    for wanted in (lambda p: p.tag == "article" or "articlebody" in p.key, lambda p: p.tag == "main" or p.key.endswith(" main")):
        if found := _named(wrapper, wanted):
            return found, True
    part = wrapper
    while True:
        inside = [(p, p.total[0]) for p in part.parts if p.tag in CONTAINERS]
        fullest, words = max(inside, key=lambda pair: pair[1], default=(None, 0))
        if 2 * words <= part.total[0]:
            return [part], False
        part = fullest
        if part.tag not in ("html", "body") and CONTENT.search(part.key):
            return [part], False


def mark_main(wrapper: Part) -> Part:
    """Mark the slots of the main text and the parts that lead to them."""
    _add_up(wrapper)
    mains, named = _main_parts(wrapper)
    chosen = set(map(id, mains))

    def varying(part: Part) -> int:
        return part.words if part.key == TEXT and part.text is None else sum(map(varying, part.parts))

    changes = any(2 * varying(part) > part.total[0] for part in mains)

    def mark(part: Part, inside: bool, repeated: bool, heading: bool) -> bool:
        inside |= id(part) in chosen
        part.main = False
        if part.key == TEXT:
            fixed = changes and part.text is not None and part.pages >= TEMPLATE_PAGES and not repeated and not heading
            part.main = inside and not fixed
            return part.main
        if id(part) not in chosen and _is_furniture(part.key, inside):
            return False
        if inside and not named and part.tag not in ("p", *HEADINGS):
            words, linked = part.total
            if linked > LINKED_SHARE * words:
                return False
        marks = [mark(p, inside, repeated or p.repeated, heading or part.tag in HEADINGS) for p in part.parts]
        part.main = any(marks)
        return part.main

    mark(wrapper, False, False, False)
    return wrapper


def _pruned(wrapper: Part) -> Part:
    """Forget the parts seen on the fewest pages while there are more than ``MOST_PARTS``; their words stay counted."""
    counts: list[int] = []

    def count(part: Part) -> None:
        counts.append(part.pages)
        for p in part.parts:
            count(p)

    def cut(part: Part, least: int) -> None:
        for p in part.parts:
            if p.pages <= least:
                part.words += p.total[0]
                part.linked += p.total[1]
        part.parts = [p for p in part.parts if p.pages > least]
        for p in part.parts:
            cut(p, least)

    count(wrapper)
    if len(counts) > MOST_PARTS:
        _add_up(wrapper)
        cut(wrapper, min(sorted(counts, reverse=True)[MOST_PARTS], TEMPLATE_PAGES - 1))
    return wrapper


def page_host(url: Column) -> Column:
    """The host in small letters; empty without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def _joined(texts: Iterable[str]) -> str:
    wrapper, *others = map(loaded, sorted(texts))
    for other in others:
        wrapper = _pruned(merge(wrapper, other))
    return dumped(wrapper)


def site_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(host, wrapper)``: one wrapper for each host, with the slots of the main text marked.

    Every task aligns its own pages host by host; only wrappers are shuffled, in two steps, so a host with most
    of all pages is as quick as any.
    """

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Part] = {}
        for part in slices(batches):
            for host, page in zip(part["host"].to_pylist(), part["html"].to_pylist(), strict=True):
                parts = page_parts(page)
                wrappers[host] = _pruned(merge(wrappers[host], parts)) if host in wrappers else parts
        yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(map(dumped, wrappers.values()), pa.string())], ["host", "wrapper"])

    def joined(key: tuple, group: pa.Table) -> pa.Table:
        return pa.table({"host": [key[0].as_py()], "wrapper": [_joined(group["wrapper"].to_pylist())]})

    def finished(key: tuple, group: pa.Table) -> pa.Table:
        return pa.table({"host": [key[0].as_py()], "wrapper": [dumped(mark_main(loaded(_joined(group["wrapper"].to_pylist()))))]})

    rows = pages.where(F.col(html_col).isNotNull()).select(page_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    partial = rows.mapInArrow(aligned, "host string, wrapper string")
    piles = partial.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(PILES)).alias("pile")).applyInArrow(joined, "host string, wrapper string")
    return piles.groupBy("host").applyInArrow(finished, "host string, wrapper string")


@lru_cache(maxsize=256)
def _wrapper(text: str) -> tuple[Part, bool]:
    """A wrapper, and whether it forgot parts with text."""

    def forgot(part: Part) -> bool:
        return part.key != TEXT and (part.words > 0 or any(map(forgot, part.parts)))

    wrapper = loaded(text)
    return wrapper, forgot(wrapper)


def _widened(wrapper: Part, page: Part) -> Part:
    """The wrapper with the parts of one of its pages that it forgot; the page was counted before."""

    def uncount(part: Part) -> None:
        part.pages = 0
        for p in part.parts:
            uncount(p)

    uncount(page)
    return mark_main(merge(wrapper, page))


def main_text(page: str | None, wrapper: str | None) -> str:
    """The main text of a page; where the wrapper finds none in it, the page is its own wrapper."""
    if not page:
        return ""
    parts = page_parts(page)
    texts: list[str] = []
    if wrapper:
        known, forgot = _wrapper(wrapper)
        if forgot and not fits(parts, known):
            known = _widened(loaded(wrapper), page_parts(page))
        texts = main_texts(parts, known)
    return " ".join(texts or main_texts(parts, mark_main(parts)))


def extracted_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms and comments.
    White space within a block becomes one space, and so does the end of a block. Null and empty pages have an
    empty text. Pages without a host share a wrapper. Other columns play no part.
    """
    wrappers = stored(site_wrappers(pages, url_col, html_col), "site-wrappers")
    small = (wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0) <= BROADCAST_CHARS
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), page_host(F.col(url_col)).alias("host")
    ).join(F.broadcast(wrappers) if small else wrappers, "host", "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [main_text(page, wrapper) for page, wrapper in zip(part["html"].to_pylist(), part["wrapper"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = dict(rows.dtypes)
    return rows.select("page_id", "url", "html", "wrapper").mapInArrow(run, f"page_id {kinds['page_id']}, url string, text string, n_chars long")
