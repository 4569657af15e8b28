"""Main text of web pages: a conditional random field over the page's blocks.

A page is read as a chain of leaf blocks (paragraphs, headings, list entries
and the like).  Each block is described by the containers around it and by
its text.  A linear-chain conditional random field with two states, trained
on labelled pages, marks the blocks of the article; the best chain of states
is found by Viterbi's algorithm.

Labelled pages are those whose markup names their article (``article`` or
``main``).  In half of the training pages the containers are hidden, so the
model also learns to judge pages that don't name it.

Pages are never shuffled.  A bounded sample of pages goes to the driver for training.

Results in odd cases: a null or empty page has an empty text; unclosed and
misplaced tags are tolerated; without labelled pages the weights are zero and
every block counts as article; repeated pages each get their own result; an
empty table gives an empty one; other columns pass through and ``main_text``
replaces a column of that name.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.sources.tables import read_table

#: Elements whose text is never shown as part of the page.
UNSEEN = {"script", "style", "title", "noscript", "template", "svg", "iframe", "object", "head"}
#: Elements within a line of text; all others end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end when another one of them begins.
SIBLINGS = [{"p"}, {"li"}, {"td", "th"}, {"tr"}, {"dt", "dd"}, {"option"}]
#: Containers beside the article, by element and by words in class, id and role.
ASIDE = {"nav", "footer", "aside", "form", "menu", "button", "select", "textarea", "dialog"}
ASIDE_WORDS = re.compile(r"(?<![a-z])(nav\w*|menu\w*|masthead|header|footer|side\w*|widget\w*|ads?|advert\w*|banner\w*|promo\w*|sponsor\w*|"
                         r"cookie\w*|consent|notice\w*|alert\w*|popup|modal|newsletter|subscri\w*|share|sharing|social|related|recommend\w*|"
                         r"comment\w*|respon[ds]\w*|disqus\w*|breadcrumb\w*|pagination|login|signup|search|copyright|toolbar|form)(?![a-z])")
MAIN = {"article", "main"}


@dataclass
class Block:
    """A leaf block: its words, its element, and what surrounds it."""

    text: str
    tag: str
    aside: bool
    main: bool
    linked: int  # characters within links


@dataclass
class _Open:
    tag: str
    aside: bool
    main: bool


class _Reader(HTMLParser):
    """Collects the leaf blocks of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = [_Open("", False, False)]
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.unseen = self.links = self.linked = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            around = next(x for x in reversed(self.open) if x.tag not in INLINE)
            self.blocks.append(Block(text, around.tag, around.aside, around.main, self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            for group in SIBLINGS:
                if tag in group and any(x.tag in group for x in self.open[-4:]):
                    self.handle_endtag(next(x.tag for x in reversed(self.open) if x.tag in group))
        elif tag == "br":
            self.parts.append(" ")
        if tag in EMPTY:
            return
        above = self.open[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower() if tag not in ("html", "body") else ""
        main = above.main or tag in MAIN
        aside = above.aside or tag in ASIDE or tag == "header" and not main or bool(names and ASIDE_WORDS.search(names))
        self.open.append(_Open(tag, aside, main))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.unseen -= sum(x.tag in UNSEEN for x in self.open[i:])
                self.links -= sum(x.tag == "a" for x in self.open[i:])
                del self.open[i:]
                return
            if tag in INLINE and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


TAGS = ("p", "h", "li", "td", "div", "other")


def features(blocks: list[Block], hidden: bool = False) -> np.ndarray:
    """A row of numbers for each block; ``hidden`` leaves the containers out."""
    out = np.zeros((len(blocks), 13 + len(TAGS)))
    for row, b in zip(out, blocks):
        words = b.text.count(" ") + 1
        row[0] = 1
        row[1:4] = (0, 0, 0) if hidden else (b.aside, b.main and not b.aside, not b.main and not b.aside)
        row[4:8] = words <= 3, 3 < words <= 10, 10 < words <= 30, words > 30
        row[8] = b.text[-1] in ".!?:;…\"'”»)"
        row[9] = b.linked > len(b.text) / 2
        row[10] = "©" in b.text or "copyright" in b.text.lower()
        tag = "h" if re.fullmatch("h[1-6]", b.tag) else b.tag
        row[11 + (TAGS.index(tag) if tag in TAGS else len(TAGS) - 1)] = 1
    if len(out):
        out[0, -2] = out[-1, -1] = 1  # first and last block of the page
    return out


@dataclass(frozen=True)
class ChainModel:
    """Weights of the features for the state "article", and of changes from state to state."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(13 + len(TAGS)))
    change: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The most probable states (Viterbi); ties go to the article."""
        scores = (x @ self.weights).tolist()
        (a, b), (c, d) = self.change.tolist()
        out, article, back = 0.0, 0.0, []
        for i, s in enumerate(scores):
            if i:
                stay_out, stay_in = out + a > article + c, out + b > article + d
                back.append((0 if stay_out else 1, 0 if stay_in else 1))
                out, article = (out + a if stay_out else article + c), (out + b if stay_in else article + d)
            article += s
        states = [int(article >= out)]
        for step in reversed(back):
            states.append(step[states[-1]])
        return np.array(states[::-1][:len(scores)], dtype=bool)


def train_chain(pages: list[tuple[np.ndarray, np.ndarray]], steps: int = 200, ridge: float = 1e-3) -> ChainModel:
    """Maximise the likelihood of the labelled states, all pages side by side (forward-backward)."""
    pages = [(x, y) for x, y in pages if len(x)]
    if not pages:
        return ChainModel()
    longest = max(len(x) for x, _ in pages)
    x = np.zeros((len(pages), longest, pages[0][0].shape[1]))
    y, on = np.zeros((len(pages), longest), dtype=int), np.zeros((len(pages), longest), dtype=bool)
    for i, (a, b) in enumerate(pages):
        x[i, :len(a)], y[i, :len(a)], on[i, :len(a)] = a, b, True
    follows = on[:, 1:]
    seen = np.array([[((y[:, :-1] == i) & (y[:, 1:] == j) & follows).sum() for j in (0, 1)] for i in (0, 1)])
    w, change = np.zeros(x.shape[2]), np.zeros((2, 2))
    memory = [np.full_like(w, 1e-6), np.full_like(change, 1e-6)]
    for _ in range(steps):
        score = np.stack([np.zeros(on.shape), x @ w], axis=2)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, longest):
            new = score[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + change, axis=1)
            forward[:, t] = np.where(on[:, t, None], new, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            new = np.logaddexp.reduce(change + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(on[:, t + 1, None], new, 0)
        whole = np.logaddexp.reduce(forward[:, -1], axis=1)
        article = np.exp(forward[:, :, 1] + backward[:, :, 1] - whole[:, None]) * on
        pair = np.exp(forward[:, :-1, :, None] + change + (score + backward)[:, 1:, None, :] - whole[:, None, None, None])
        slopes = [np.einsum("pt,ptf->f", y * on - article, x) / len(pages) - ridge * w,
                  (seen - (pair * follows[:, :, None, None]).sum(axis=(0, 1))) / len(pages) - ridge * change]
        for value, slope, past in zip((w, change), slopes, memory):
            past += slope ** 2
            value += 0.5 * slope / np.sqrt(past)
    return ChainModel(w, change)


def train_on_pages(pages: DataFrame, html_col: str = "html", sample: int = 600) -> ChainModel:
    """Learn from pages that name their article; at most ``sample`` of them
    are used, those whose text has the least hash."""
    html = F.col(html_col)
    named = pages.where(F.lower(html).rlike("<(article|main)[ >]")).select(html.alias("html"), F.xxhash64(html).alias("h"))
    pages = [page_blocks(r.html) for r in named.orderBy("h").limit(sample).collect()]
    return train_chain([(features(b, hidden=i % 2 == 1), np.array([x.main and not x.aside for x in b], dtype=int)) for i, b in enumerate(pages)])


def main_text(html: Column, model: ChainModel) -> Column:
    """The article's blocks, one per line."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        out = []
        for page in pages:
            blocks = page_blocks(page)
            out.append("\n".join(b.text for b, good in zip(blocks, model.decode(features(blocks))) if good))
        return pd.Series(out, dtype=object)

    return extract(html)


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", main_text(F.col("html"), train_on_pages(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
