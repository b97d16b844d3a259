"""Main text of web pages."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article blockquote body caption center dd details dialog div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr"
    " li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that don't hold the article's text, and words that mark such parts in an element's
# class, id or role. A name marks a part if such a word ends it ("user-comments"), or if its other
# words just say where or what it is ("sponsored-content"). Names that describe a page or file it
# under a subject mark nothing: "has-sidebar", "category-social".
SKIPPED = set(
    "aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split()
)
MARKED = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies copyright"
    " disclaimer footer header menu nav navbar navigation newsletter notice pagination popup promo related respond search share"
    " sidebar signup social sponsor sponsored subscribe widget".split()
)
PLACES = set(
    "area articles author bar block body bottom box button buttons consent container content desktop form global icons inner item items left"
    " link links list mobile page post posts primary right secondary section site slot stories text title top trail unit widgets wrap"
    " wrapper x".split()
)
DESCRIBES = set("category has is no not tag with without".split())
# All that may stand in the head; anything else ends one that was left open.
IN_HEAD = set("base head html link meta noscript script style template title".split())
COMMENTS = {"comment", "comments", "respond"}
WORDS = re.compile("[a-z]+")
# How an element is skipped: forms and marked parts may also be wrappers of the whole page.
SHOWN, FORM, PART, NEVER = range(4)
# What holds a block of text: nothing special, a form, an article in a marked part, or an article.
PLAIN, IN_FORM, IN_PART, IN_ARTICLE = range(4)
# A page that was cut off may end inside a tag.
CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")
# An open paragraph ends where another block starts.
CLOSES_P = BLOCKS - {"body", "td", "th", "tr", "tbody", "thead", "tfoot", "caption"}


def _skipped(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """How the element itself is skipped."""
    if tag in ("html", "body"):
        return SHOWN
    if tag in SKIPPED and tag != "form":
        return NEVER
    names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split()
    words = [x for name in names if (x := WORDS.findall(name)) and DESCRIBES.isdisjoint(x)]
    marks = set().union(*(MARKED.intersection(x) for x in words if x[-1] in MARKED or MARKED | PLACES >= set(x)))
    if marks:
        return PART if marks.isdisjoint(COMMENTS) else NEVER
    return FORM if tag == "form" else SHOWN


class _Blocks(HTMLParser):
    """Blocks of text outside skipped parts, each with what holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []  # tag, how it is skipped, what holds its text
        self.blocks: list[tuple[int, str]] = []
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][2] if self.open else PLAIN, text))
        self.parts.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS or tag in SKIPPED:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in CLOSES_P:
            self._close("p", until=BLOCKS - {"p"})
        if tag in VOID:
            return
        _, skipped, holder = self.open[-1] if self.open else ("", SHOWN, PLAIN)
        own = _skipped(tag, attrs)
        if tag in ("article", "main") and own == SHOWN and skipped != NEVER:
            holder = IN_PART if skipped == PART or holder == IN_PART else IN_ARTICLE
            skipped = SHOWN
        elif own == FORM and skipped == SHOWN and holder == PLAIN:
            holder, own = IN_FORM, SHOWN
        self.open.append((tag, max(skipped, own), holder))

    def _close(self, tag: str, until: set[str] = frozenset()) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in until:
                return

    def _end_head(self) -> None:
        """End the head if it is the innermost open element: authors may leave out its end tag."""
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in SKIPPED:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.open or self.open[-1][1] == SHOWN:
            self.parts.append(data)


def main_text(html: str | None) -> str:
    """The article's blocks, one a line.

    If the page marks no article, or only inside parts such as a sidebar, these are the blocks
    of the page, its form or those articles, whichever have the longest text.
    """
    parser = _Blocks()
    parser.feed(CUT_TAG.sub("", html or ""))
    parser.close()
    parser.end_block()
    texts = ["\n".join(text for holder, text in parser.blocks if holder == kind) for kind in (PLAIN, IN_FORM, IN_PART, IN_ARTICLE)]
    return texts[IN_ARTICLE] or max(texts, key=len)


@F.pandas_udf(T.StringType())
def _extract(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` taken from the whole ``html``; null or empty pages have an empty text.

    An existing column named text is replaced.
    """
    return pages.withColumn("text", _extract("html"))
