"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block tags. The first pass decides blocks by
length, link density and the share of stop words. Ambiguous blocks, mostly short
ones, then take the label of the nearest decided block of the same region. On pages
with few known stop words, sentences stand in for them.

Class names and forms only make an element doubtful. Where a page has no article
and no main text outside doubtful elements, the one that holds most of it is a
wrapper, and its text counts.

Defined results: NULL or empty HTML gives an empty text; broken or unclosed
markup is read as browsers do; pages with equal ids each get a row; other columns
are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """
    the of and to in a is that it for on was with as be by this are from or an at not have he you his they
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er hat aus bei
    de la le et les un une en du que est pour qui dans sur pas au plus par avec ce il sont
    el los las y del se con una su para no al lo como más pero sus
    il di che è per non sono i gli della nel alla si ma
    o os as do da em um uma não dos ao mais
    het een van op te dat niet zijn voor met
    """.split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
#: Elements that never hold main text.
SKIPPED = frozenset("head script style noscript template nav footer aside button select textarea iframe svg canvas object audio video menu dialog".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
#: Words in a class or id that mark menus, adverts, notices, forms and comments.
SKIPPED_NAMES = frozenset(
    """
    ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar menu nav navbar navigation
    breadcrumb breadcrumbs footer comment comments disqus replies cookie cookies consent notice popup modal overlay
    newsletter subscribe subscription signup login social share sharing related recommended widget toolbar pagination
    """.split()
)
#: First parts of class names that tell what an element has beside it, such as "has-sidebar".
LAYOUT = frozenset("has with no without".split())
MAIN = frozenset({"article", "main"})
SENTENCE_END = re.compile(r"[.!?…؟।]+(?=\s|$)|[。！？]")
#: Letters of scripts that write a word with one or two of them.
DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
LETTERS = re.compile(r"[^\W\d_]+")
SHORT, LONG = 70, 200
FEW_STOPS, MANY_STOPS = 0.15, 0.3
MAX_LINKS = 0.33


def _holds_other(name: str, value: str) -> bool:
    """Whether an attribute says that its element holds no main text."""
    if name == "role":
        return value.lower() in SKIPPED_ROLES
    return name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and bool(HIDDEN.search(value)))


def _doubtful(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element looks like one without main text, by its class names or as a form."""
    if tag in ("html", "body", *MAIN):
        return False
    names = [re.split(r"[_-]+", name) for key, value in attrs if key in ("class", "id") for name in (value or "").lower().split()]
    return tag == "form" or any(parts[0] not in LAYOUT and not SKIPPED_NAMES.isdisjoint(parts) for parts in names)


class _State(NamedTuple):
    """What holds for text at a place: surely no main text, the region, and the innermost doubtful element (0: none)."""

    skipped: bool = False
    region: int = 0
    doubt: int = 0


class _Block(NamedTuple):
    text: str
    linked: int  # characters in links
    state: _State


class _Blocks(HTMLParser):
    """Collects the blocks of a page, and which doubtful element stands in which."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.open: list[tuple[str, _State]] = []
        self.around = [0]  # for each doubtful element, the one around it
        self.has_article = False
        self.parts: list[str] = []
        self.links = self.linked = self.regions = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def _state(self) -> _State:
        return self.open[-1][1] if self.open else _State()

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(_Block(text, self.linked, self._state()))
        self.parts, self.linked = [], 0

    def _close(self, tag: str, within: frozenset[str] | None = None) -> None:
        """Closes the last open ``tag`` and what stands in it, unless an element of ``within`` lies between."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                if self._state() != (self.open[k - 1][1] if k else _State()):
                    self.flush()
                del self.open[k:]
                return
            if within and self.open[k][0] not in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links += 1
        if tag not in INLINE:
            self.flush()
            self._close("p", INLINE)
            if tag in ("li", "dd", "dt", "option", "tr", "td", "th"):
                self._close(tag, INLINE)
        if tag in VOID:
            return
        skipped, region, doubt = outer = self._state()
        skipped = skipped or tag in SKIPPED or (tag == "header" and region == 0) or any(_holds_other(k, v or "") for k, v in attrs)
        if not skipped and _doubtful(tag, attrs):
            self.around.append(doubt)
            doubt = len(self.around) - 1
        if tag in MAIN and not skipped and region == 0:
            self.regions += 1
            region = self.regions
            self.has_article |= doubt == 0
        state = _State(skipped, region, doubt)
        if tag in INLINE and state != outer:
            self.flush()
        self.open.append((tag, state))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in INLINE:
            self.flush()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links:
            self.linked += len(data.strip())


def _stop_words(text: str) -> tuple[int, int]:
    """The number of stop words and of all words."""
    found = LETTERS.findall(text.lower())
    return sum(map(STOP_WORDS.__contains__, found)), len(found)


def _first_pass(block: _Block, stops: float, known: bool) -> bool | None:
    """True for main text, False for other text, None where these figures don't tell.

    ``stops`` is the block's share of stop words, and ``known`` whether they fit the page's language.
    """
    text, linked, state = block
    if state.skipped or linked > MAX_LINKS * len(text):
        return False
    size = len(text) if known else len(text) + len(DENSE.findall(text))
    if size < SHORT:
        return None
    if not known and len(SENTENCE_END.findall(text)) >= (1 if size >= LONG else 2):
        return True
    if stops >= MANY_STOPS or (stops >= FEW_STOPS and size >= LONG):
        return True
    return None if state.region or stops >= FEW_STOPS else False


def _wrappers(page: _Blocks, labels: list[bool | None]) -> set[int]:
    """0 and the doubtful elements that hold the page's main text after all, from the outermost inwards."""
    found, at = {0}, 0
    if page.has_article:
        return found
    own = [0] * len(page.around)
    for block, label in zip(page.blocks, labels, strict=True):
        if label or (label is None and block.state.region):
            own[block.state.doubt] += len(block.text)
    total, heaviest = own.copy(), [0] * len(own)
    for k in range(len(own) - 1, 0, -1):  # inner elements have higher numbers
        outer = page.around[k]
        total[outer] += total[k]
        if total[k] and (not heaviest[outer] or total[k] >= total[heaviest[outer]]):
            heaviest[outer] = k
    while not own[at] and heaviest[at]:
        at = heaviest[at]
        found.add(at)
    return found


def main_text(html: str | None) -> str:
    """The blocks of main text in page order, one per line.

    A region is an ``article`` or ``main`` element, or the rest of the page. Where
    a region has no decided block, its ambiguous blocks count as main text if it is
    such an element.
    """
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.flush()
    counts = [(0, 0) if b.state.skipped else _stop_words(b.text) for b in page.blocks]
    known = sum(c[0] for c in counts) >= FEW_STOPS * sum(c[1] for c in counts)
    labels = [_first_pass(b, stops / max(1, n), known) for b, (stops, n) in zip(page.blocks, counts, strict=True)]
    wrappers = _wrappers(page, labels)
    candidates = [k for k, b in enumerate(page.blocks) if not b.state.skipped and b.state.doubt in wrappers]
    back: dict[int, tuple[int, bool]] = {}
    ahead: dict[int, tuple[int, bool]] = {}
    for order, into in ((candidates, back), (candidates[::-1], ahead)):
        near: dict[int, tuple[int, bool]] = {}
        for k in order:
            region = page.blocks[k].state.region
            if labels[k] is not None:
                near[region] = (k, labels[k])
            if region in near:
                into[k] = near[region]
    kept = []
    for k in candidates:
        label = labels[k]
        if label is None:
            sides = [(abs(k - side[k][0]), not side[k][1]) for side in (back, ahead) if k in side]
            label = not min(sides)[1] if sides else bool(page.blocks[k].state.region)
        if label:
            kept.append(page.blocks[k].text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, the main text and its length in code points, for every page."""

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype("object")

    extract = F.pandas_udf(texts, "string")
    return pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
