"""Main text of web pages by message passing over the tree of page elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 20_000
#: Least chance that a child differs from its parent, however rare that was in training.
LEAST_SWITCH = 0.02
#: Chance that an element named like surroundings is content; several long texts outweigh it.
LEAST_SURROUNDED = 1e-6
LONG_TEXT = 100

# Elements that begin and end a block of text, and those that never have an end tag.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog
    div dl dt fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hr html
    iframe label legend li main menu nav noscript ol optgroup option p pre section select summary
    table tbody td template textarea tfoot th thead title tr ul video audio canvas svg""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(script|style|template|noscript|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)
  | <(/?)([a-z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>
  | <[!?/][^<>]*>""", re.DOTALL | re.IGNORECASE | re.VERBOSE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

# Words in element names, classes, ids and roles that tell what an element is for.
SURROUNDING = frozenset("""ad ads advert adverts advertisement alert aside banner breadcrumb
    breadcrumbs button byline comment comments complementary consent contentinfo cookie cookies
    copyright dialog disqus fieldset footer form head header masthead menu modal nav navbar
    navigation newsletter notice notification option pager pagination popup promo promoted
    reactions related replies reply respond search select share sharing sidebar signup social
    sponsor sponsored subscribe subscription tags textarea toolbar widget""".split())
# Of these, the words for what readers write: it can be longer than the article.
READERS = frozenset("comment comments disqus reactions replies reply respond".split())
CENTRAL = frozenset("article content entry main post prose story".split())
LINK = re.compile(r"\bhref\b", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# The names of a heading tell what its section is about, not what it is for.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@lru_cache(maxsize=10_000)
def purpose_of(tag: str, attributes: str) -> str:
    if tag in HEADINGS:
        return ""
    names = " ".join([tag, *NAMES.findall(attributes)])
    parts = {part.lower() for part in NAME_PARTS.findall(names)}
    if parts & SURROUNDING:
        return "comments" if parts & READERS else "surrounding"
    return "central" if parts & CENTRAL and tag in BLOCKS else ""


class PageTree:
    """Elements of a page, their parents, and the text pieces in page order.

    Only blocks and elements whose name says that they surround the content are elements of their
    own; other inline mark-up belongs to its block.  Missing end tags close where their parent
    does, a paragraph also at the next block.

    Where no element outside of all surroundings has a long text, the largest of them holds the
    content: the name of an element with more than half of the page's text outside links, such as a
    form around the whole page, does not count then, unless the page has an article outside of it.
    """

    def __init__(self, html: str):
        self.parent, self.purpose, self.letters, self.linked = [-1], [""], [0], [0]
        self.pieces: list[tuple[int, int, str]] = []
        self.open: list[tuple[str, int]] = [("", 0)]
        self.tags: Counter = Counter()          # how many of each are open; links count as "link"
        self.block = at = 0
        for markup in MARKUP.finditer(html):
            if markup.start() > at:
                self._text(html[at:markup.start()])
            at = markup.end()
            _, end, tag, attributes = markup.groups()
            if end:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(html[at:])
        self._weigh_names()

    def _weigh_names(self) -> None:
        own = [letters - linked for letters, linked in zip(self.letters, self.linked)]
        comments = [purpose == "comments" for purpose in self.purpose]
        self.purpose = ["surrounding" if c else p for c, p in zip(comments, self.purpose)]
        around, free = [False] * len(own), own[0] >= LONG_TEXT
        for node in range(1, len(own)):
            around[node] = around[self.parent[node]] or self.purpose[node] == "surrounding"
            free |= own[node] >= LONG_TEXT and not around[node]
        articles = [int(purpose == "central") for purpose in self.purpose]
        for node in range(len(own) - 1, 0, -1):
            own[self.parent[node]] += own[node]
            articles[self.parent[node]] += articles[node]
        for node in range(1, len(own)):
            if self.purpose[node] == "surrounding":
                if free or 2 * own[node] <= own[0] or articles[node] < articles[0]:
                    continue
                self.purpose[node], comments[node] = "", False
            if self.purpose[self.parent[node]] in ("surrounding", "surrounded"):
                self.purpose[node] = "surrounded"
                comments[node] |= comments[self.parent[node]]
        self.comments = comments

    def _text(self, data: str) -> None:
        node = self.open[-1][1]
        self.pieces.append((node, self.block, unescape(data) if "&" in data else data))
        self.letters[node] += len(data)
        if self.tags["link"]:
            self.linked[node] += len(data)

    def _close(self, tag: str) -> None:
        """Close the last open element of that name, and all that are open inside of it."""
        while self.tags[tag]:
            name, _ = self.open.pop()
            self.tags[name] -= 1
            if name == tag:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.block += 1
            self._close("p")
        if tag in VOID:
            if tag == "br":
                self._text(" ")
            return
        if tag == "a":
            self._close("link")
            tag = "link" if LINK.search(attributes) else tag
        node = self.open[-1][1]
        purpose = purpose_of(tag, attributes)
        if purpose or tag in BLOCKS:
            self.parent.append(node)
            self.purpose.append(purpose)
            self.letters.append(0)
            self.linked.append(0)
            node = len(self.parent) - 1
        self.open.append((tag, node))
        self.tags[tag] += 1

    def _end(self, tag: str) -> None:
        self.block += tag in BLOCKS
        self._close("link" if tag == "a" and self.tags["link"] else tag)

    def features(self) -> list[list[str]]:
        """Marks of each element; the lack of a mark, such as a short text, says nothing.

        Nor does a long text among readers' comments.
        """
        return [[mark for mark, found in (
            ("long text", letters >= LONG_TEXT and not comment), ("links", 2 * linked > letters)) if found]
                for letters, linked, comment in zip(self.letters, self.linked, self.comments)]

    def labels(self) -> list[bool | None] | None:
        """The page's own mark-up of its content: inside an article or outside of it.

        Names alone do not tell whether surroundings inside an article belong to it: None.
        """
        if "central" not in self.purpose:
            return None
        inside: list[bool | None] = []
        for parent, purpose in zip(self.parent, self.purpose):
            above = inside[parent] if parent >= 0 else False
            inside.append(True if purpose == "central"
                          else None if above and purpose == "surrounding" else above)
        return inside


class ContentModel:
    """Potentials of a tree of yes-or-no variables: is this element part of the main text?

    ``mark[m]`` weighs a mark for both answers; ``child[purpose, y]`` is the chance that an element
    of that purpose is content below a parent with answer ``y``.  It is learned but for surroundings,
    whose names weigh ``LEAST_SURROUNDED`` and no more.
    """

    def __init__(self, counts: Counter):
        size = [counts["label", y, ""] + 2 for y in (0, 1)]
        self.mark = {m: tuple((counts["mark", y, m] + 1) / size[y] for y in (0, 1))
                     for m in ("long text", "links")}
        self.child = {}
        for purpose in ("", "central"):
            for y in (0, 1):
                no, yes = counts["no", y, purpose], counts["yes", y, purpose]
                chance = (yes + (purpose == "central") + 1e-3) / (no + yes + 1 + 2e-3)
                if not purpose:
                    chance = min(max(chance, LEAST_SWITCH), 1 - LEAST_SWITCH)
                self.child[purpose, y] = chance
        for given in (("surrounding", 0), ("surrounding", 1), ("surrounded", 0)):
            self.child[given] = LEAST_SURROUNDED
        self.child["surrounded", 1] = self.child["", 1]

    def marginals(self, tree: PageTree) -> list[float]:
        """Chance of each element being content, given the whole page.

        Messages go up from the leaves, then down from the root; a parent always stands before its
        children.
        """
        below = []
        for marks in tree.features():
            no = yes = 1.0
            for mark in marks:
                no, yes = no * self.mark[mark][0], yes * self.mark[mark][1]
            below.append((no / (no + yes), yes / (no + yes)))
        nodes = range(1, len(below))
        chances = [(self.child[p, 0], self.child[p, 1]) for p in tree.purpose]
        up = [(1.0, 1.0)] * len(below)
        for node in reversed(nodes):
            (no, yes), (under_no, under_yes) = below[node], chances[node]
            up[node] = a, b = (no + (yes - no) * under_no, no + (yes - no) * under_yes)
            above = below[tree.parent[node]]
            total = above[0] * a + above[1] * b
            below[tree.parent[node]] = above[0] * a / total, above[1] * b / total
        whole = [below[0]]
        for node in nodes:
            (no, yes), (under_no, under_yes) = below[node], chances[node]
            above, (a, b) = whole[tree.parent[node]], up[node]
            whole.append((no * (above[0] / a * (1 - under_no) + above[1] / b * (1 - under_yes)),
                          yes * (above[0] / a * under_no + above[1] / b * under_yes)))
        return [yes / (no + yes) for no, yes in whole]

    def main_text(self, html: str | None) -> str:
        tree = PageTree(html or "")
        content = self.marginals(tree)
        blocks: dict[int, list[str]] = {}
        for node, block, data in tree.pieces:
            if content[node] > 0.5:
                blocks.setdefault(block, []).append(data)
        texts = (" ".join("".join(pieces).split()) for pieces in blocks.values())
        return "\n\n".join(text for text in texts if text)


def train(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> ContentModel:
    """Count potentials on at most about ``training_pages`` pages that mark up their content."""
    share = min(1.0, training_pages / max(1, pages.count()))
    chosen = pages.select("html").where(
        F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for html in batch["html"]:
                tree = PageTree(html or "")
                labels = tree.labels()
                for node, marks in enumerate(tree.features() if labels else ()):
                    if labels[node] is None:
                        continue
                    counts["label", int(labels[node]), ""] += 1
                    counts.update(("mark", int(labels[node]), mark) for mark in marks)
                    if node and labels[tree.parent[node]] is not None:
                        counts["yes" if labels[node] else "no", int(labels[tree.parent[node]]),
                               tree.purpose[node]] += 1
        yield pd.DataFrame([(*key, n) for key, n in counts.items()],
                           columns=["kind", "y", "what", "n"])

    rows = (chosen.mapInPandas(each, "kind string, y int, what string, n long")
            .groupBy("kind", "y", "what").agg(F.sum("n").alias("n")).collect())
    return ContentModel(Counter({(r.kind, r.y, r.what): r.n for r in rows}))


def extract_main_text(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """Main text of every page: the article without what surrounds it.

    Returns ``page_id``, ``url`` and ``text``: the content blocks in page order, joined by an empty
    line, with character references decoded and white space inside a block turned into single
    spaces.  Pages that are NULL, empty or have no content give an empty text.  The model is
    learned from those of the given pages that mark up their article.
    """
    model = train(pages, training_pages)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[model.main_text(h) for h in batch["html"]])

    return pages.select("page_id", "url", "html").mapInPandas(
        each, "page_id long, url string, text string")
