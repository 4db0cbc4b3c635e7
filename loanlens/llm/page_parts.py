"""HTML pages as nested parts, and wrappers: what the pages of one site have in common.

A wrapper is a regular expression without alternatives. It is a list of parts, each with a list of its own; a part
may be optional or repeated, and the text in it is fixed or a slot that differs from page to page.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

TEXT = "#text"
# Elements whose content is no markup.
RAW = "script|style|title|textarea|iframe|noembed|noframes|xmp"
# Whatever is left open ends with the page, so every text is read once from start to end.
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?:{RAW})\b.*?(?:</(?:{RAW})\b[^>]*(?:>|\Z)|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>=]|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)
    |(?P<text>[^<]+|<)""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none""", re.I)
# Elements that structure a page; all others only mark up the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav noscript object ol option p pre search section select"
    " summary svg table tbody td template tfoot th thead tr ul video audio canvas".split()
)
BREAKS = frozenset(("br", "hr", "img", "input", "wbr"))
# Elements that end where one of these begins, each within its own list or table.
ENDED_BY = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr",), "td": ("td", "th", "tr"), "th": ("td", "th", "tr"),
    "head": ("body",),
}
# Parts nested deeper than this are taken as lying side by side.
DEEPEST = 150


class Part:
    """An element or a text of a page, or what corresponds to it in a wrapper.

    Elements of a wrapper have words of their own only for parts within them that it forgot.
    """

    __slots__ = ("key", "linked", "main", "optional", "pages", "parts", "places", "repeated", "text", "total", "words")

    def __init__(self, key: str, text: str | None = None, words: int = 0, linked: int = 0):
        self.key, self.text, self.words, self.linked = key, text, words, linked
        self.pages, self.optional, self.repeated, self.main = 1, False, False, False
        self.parts: list[Part] = []
        self.places: dict[str, list[int]] | None = None
        # Words, and words in links, of all that may be main text in it.
        self.total = (words, linked)

    @property
    def tag(self) -> str:
        return self.key.partition(" ")[0]


@lru_cache(maxsize=20_000)
def _key(tag: str, more: str) -> str:
    """The tag and its class, id and role in small letters without digits, which often number pages."""
    names = " ".join(name.strip("\"'") for name in NAMES.findall(more))
    names = re.sub(r"([a-z])([A-Z])", r"\1-\2", names)
    names = " ".join([*re.sub(r"[\d_]+", "-", names).lower().split(), *(["hidden"] if HIDDEN.search(more) else [])])
    return f"{tag} {names}".strip()


def page_parts(page: str) -> Part:
    """The parts of one page. Tags that are not closed end where the next block or their parent ends."""
    root = Part("page")
    open_ = [root]
    pieces: list[str] = []
    links: list[str] = []
    in_link = False

    def end_text() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            open_[-1].parts.append(Part(TEXT, text, text.count(" ") + 1, len(" ".join(links).split())))
        pieces.clear()
        links.clear()

    for token in TOKEN.finditer(page):
        text, tag = token["text"], token["tag"]
        if text:
            text = html.unescape(text)
            pieces.append(text)
            if in_link:
                links.append(text)
        if not tag:
            continue
        tag = tag.lower()
        if tag in BREAKS:
            pieces.append(" ")
        elif tag == "a":
            in_link = not token["end"]
        elif tag in BLOCKS:
            end_text()
            in_link = False
            if token["end"]:
                for depth in range(len(open_) - 1, 0, -1):
                    if open_[depth].tag == tag:
                        del open_[depth:]
                        break
                continue
            while len(open_) > 1 and (open_[-1].tag == "p" or tag in ENDED_BY.get(open_[-1].tag, ())):
                open_.pop()
            part = Part(_key(tag, token["more"]))
            open_[-1].parts.append(part)
            if len(open_) < DEEPEST:
                open_.append(part)
    end_text()
    return root


def merge(wrapper: Part, other: Part) -> Part:
    """Widen a wrapper until it fits another one, or a page, too."""
    wrapper.pages += other.pages
    wrapper.words += other.words
    wrapper.linked += other.linked
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    if wrapper.text != other.text:
        wrapper.text = None
    if wrapper.parts or other.parts:
        wrapper.parts = _aligned(wrapper.parts, other.parts)
    return wrapper


def _runs(parts: list[Part]) -> list[list[Part]]:
    return [list(run) for _, run in groupby(parts, key=lambda part: part.key)]


def _places(runs: list[list[Part]]) -> dict[str, list[int]]:
    places: dict[str, list[int]] = {}
    for place, run in enumerate(runs):
        places.setdefault(run[0].key, []).append(place)
    return places


def _next(places: dict[str, list[int]], key: str, at: int) -> int | None:
    found = places.get(key, ())
    nearest = bisect_left(found, at)
    return found[nearest] if nearest < len(found) else None


def _aligned(ours: list[Part], theirs: list[Part]) -> list[Part]:
    """Go through both lists and settle each mismatch.

    Neighbours of one kind in different numbers become one repeated part, and so does a kind that comes again
    after others. What only one side has becomes optional.
    """
    runs = _runs(ours)
    places = _places(runs)
    out: list[Part] = []
    last: dict[str, Part] = {}
    at = 0

    def keep(run: list[Part], optional: bool) -> None:
        for part in run:
            part.optional |= optional
        out.extend(run)
        last[run[0].key] = run[-1]

    for run in _runs(theirs):
        key = run[0].key
        place = _next(places, key, at)
        if place is None and key in last:
            for part in run:
                merge(last[key], part)
            last[key].repeated = True
        elif place is None:
            keep(run, True)
        else:
            for skipped in runs[at:place]:
                keep(skipped, True)
            own = runs[place]
            if len(own) == len(run) and not own[0].repeated and not run[0].repeated:
                keep([merge(a, b) for a, b in zip(own, run, strict=True)], False)
            else:
                for part in [*own[1:], *run]:
                    merge(own[0], part)
                own[0].repeated = True
                keep(own[:1], False)
            at = place + 1
    for skipped in runs[at:]:
        keep(skipped, True)
    return out


def dumped(part: Part) -> str:
    """A wrapper with all its counts as text."""

    def plain(p: Part) -> list:
        return [p.key, p.text, p.words, p.linked, p.pages, int(p.optional), int(p.repeated), int(p.main), [plain(q) for q in p.parts]]

    return json.dumps(plain(part), ensure_ascii=False, separators=(",", ":"))


def loaded(text: str) -> Part:
    def built(values: list) -> Part:
        part = Part(*values[:4])
        part.pages, part.optional, part.repeated, part.main = values[4], bool(values[5]), bool(values[6]), bool(values[7])
        part.parts = [built(v) for v in values[8]]
        return part

    return built(json.loads(text))


def _slots(page: Part, wrapper: Part) -> Iterator[tuple[Part, Part | None]]:
    """The parts of a page, in order, each with its slot in the wrapper, if there is one."""
    runs = _runs(wrapper.parts)
    if wrapper.places is None:
        wrapper.places = _places(runs)
    at = 0
    for run in _runs(page.parts):
        key = run[0].key
        place = _next(wrapper.places, key, at)
        if place is None:
            place = wrapper.places.get(key, [None])[-1]
        else:
            at = place + 1
        own = [None] if place is None else runs[place]
        for i, part in enumerate(run):
            yield part, own[min(i, len(own) - 1)]


def main_texts(page: Part, wrapper: Part) -> list[str]:
    """The texts of a page, in order, that lie in slots which the wrapper marks as main text."""
    out: list[str] = []
    for part, slot in _slots(page, wrapper):
        if slot is None or not slot.main:
            continue
        if part.text is not None:
            out.append(part.text)
        else:
            out += main_texts(part, slot)
    return out


def fits(page: Part, wrapper: Part) -> bool:
    """Whether the wrapper has a slot for every part of a page."""
    return all(slot is not None and fits(part, slot) for part, slot in _slots(page, wrapper))
