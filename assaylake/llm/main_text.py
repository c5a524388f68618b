"""Main text of web pages by composite text density.

Every element of a page gets the characters per tag below it, adjusted for
links: running text is dense, menus and link lists are not. The element whose
children's densities add up to the most holds the article. Denser than the
thinnest element on the way from there to the body, other parts of the page
belong to it as well and are searched in the same way.

Elements that are furniture by their tag or class (menus, headers, footers,
sidebars, notices, adverts, forms, reader comments) are left out beforehand.
Names do not count for elements around the article, nor for the headings,
paragraphs and sections in it: those are often named after their subject.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from math import e, log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.tables import read_table

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>(?:[^>"']|"[^"]*"|'[^']*'|["'])*))>""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=\s|=|/|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)

#: Elements without content, and elements whose content is no markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that do not begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s samp "
    "small span strike strong sub sup time tt u var wbr".split())
#: Inline elements that carry no content or link of their own.
FORMATTING = INLINE - {"a", "img", "span"}
FURNITURE = frozenset(
    "nav header footer aside form button select option dialog menu noscript svg template script style object "
    "canvas audio video iframe textarea title head".split())
#: Names of parts that never hold the article, and names that elements around it may carry as well.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed|s)?|promo(?:tion)?s?|cookies?|consent|notices?|"
    r"alerts?|popup|modal|newsletter|subscribe|sidebar|comments?|disqus|repl(?:y|ies)|related|recommend(?:ed|ations)?|"
    r"share|sharing|social|copyright|login|complementary)(?:[\s_-]|$)", re.I)
LAYOUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:banner|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|widget|toolbar|pagination|"
    r"pager|search|contentinfo)(?:[\s_-]|$)", re.I)
#: Names that say what a page has, such as has-sidebar.
_STATES = re.compile(r"(?<!\S)(?:(?:has|with|no|without|layout)[_-]\S+|\S+[_-](?:layout|enabled))(?!\S)", re.I)
#: Elements that are part of the text wherever the article holds them.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p section blockquote pre figure figcaption table tbody tr td th dl dt dd".split())
#: Kinds of furniture: by tag or hidden, by a name of either sort.
BY_TAG, ASIDE, LAYOUT = 1, 2, 3
#: A new one of these ends an open one of the same group.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table article section div body html main td th blockquote".split())


class _Page:
    """Elements of a page in page order, as parallel lists, and its runs of text."""

    def __init__(self, source: str):
        self.tag, self.parent, self.furniture = ["html"], [-1], [0]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self._read(source)
        self._count()

    def _read(self, source: str) -> None:
        tags, parents, furniture, texts = self.tag, self.parent, self.furniture, self.texts
        open_elements, block, at = [0], 0, 0
        search = _TOKEN.search
        while True:
            token = search(source, at)
            if token is None:
                if at < len(source):
                    texts.append((open_elements[-1], block, source[at:]))
                return
            if token.start() > at:
                texts.append((open_elements[-1], block, source[at:token.start()]))
            at = token.end()
            name = token[2]
            if name is None:
                continue
            name = name.lower()
            if name in FORMATTING:
                if name in ("br", "wbr"):
                    texts.append((open_elements[-1], block, " " if name == "br" else ""))
                continue  # its text counts as the surrounding element's
            if name not in INLINE:
                block += 1
            if token[1]:
                for depth in range(len(open_elements) - 1, 0, -1):
                    opened = tags[open_elements[depth]]
                    if opened == name:
                        del open_elements[depth:]
                        break
                    if opened in _SCOPES and name not in _SCOPES:
                        break  # a stray end tag closes nothing outside its container
                continue
            if name in RAW:
                end = re.compile(f"</{name}", re.I).search(source, at)
                at = end.start() if end else len(source)
                continue
            if name in ("html", "body") and name in tags:
                continue
            ends = _ENDS.get(name, {"p"} if name not in INLINE else ())
            for depth in range(len(open_elements) - 1, 0, -1):
                opened = tags[open_elements[depth]]
                if opened in ends:
                    del open_elements[depth:]
                    break
                if opened in _SCOPES:
                    break
            tags.append(name)
            parents.append(open_elements[-1])
            kind = _furniture(name, token[3]) if token[3] else 0
            if name == "header" and any(tags[i] == "article" for i in open_elements):
                kind = 0 if kind == LAYOUT else kind  # the headline of the article, not the page's header
            elif name in FURNITURE:
                kind = BY_TAG
            furniture.append(kind)
            if name not in VOID and not token[3].endswith("/"):
                open_elements.append(len(tags) - 1)
            elif name not in INLINE:
                block += 1

    def _count(self) -> None:
        """Leave furniture out and count what remains."""
        size = [0] * len(self.tag)
        for element, _, text in self.texts:
            size[element] += len(text) - text.count(" ")
        kinds = self.furniture
        if not any(kind > BY_TAG for kind in kinds):
            self._leave_out(size, [kind > 0 for kind in kinds])
            return
        total = size[:]
        for i in range(len(total) - 1, 0, -1):
            total[self.parent[i]] += total[i]
        articles, around = self._articles()
        large = [2 * t > total[0] for t in total]
        out = [kind == BY_TAG or kind > BY_TAG and i not in around and not (kind == LAYOUT and large[i] and not articles)
               for i, kind in enumerate(kinds)]
        self._leave_out(size, out)
        if not self.chars[0]:  # all text lies in named elements: the large ones are the page itself
            out = [left_out and not (kind > BY_TAG and large[i]) for i, (left_out, kind) in enumerate(zip(out, kinds))]
            self._leave_out(size, out)
        prose = [i for i, kind in enumerate(kinds) if kind > BY_TAG and out[i] and self.tag[i] in PROSE]
        if not prose:
            return
        if not articles:
            article = self._densest(self.densities())[0]
            while self.tag[article] in PROSE:
                article = self.parent[article]
            articles = {article}
        inside = [False] * len(kinds)
        for i in range(len(kinds)):
            inside[i] = i in articles or (i > 0 and inside[self.parent[i]])
        for i in prose:
            out[i] = not inside[i]
        self._leave_out(size, out)

    def _articles(self) -> tuple[set[int], set[int]]:
        """Elements marked as the article, and all elements around them."""
        aside = [False] * len(self.tag)
        articles, mains = set(), set()
        for i in range(1, len(self.tag)):
            up = self.parent[i]
            aside[i] = self.tag[i] != "main" and (aside[up] or self.furniture[i] in (BY_TAG, ASIDE))
            if self.tag[i] == "main":
                mains.add(i)
            elif self.tag[i] == "article" and not aside[i]:
                articles.add(i)
        around = set()
        for i in articles | mains:
            while i > 0 and i not in around:
                around.add(i)
                i = self.parent[i]
        return articles or mains, around

    def _leave_out(self, size: list[int], out: list[bool]) -> None:
        """Characters, tags and their linked parts below every element that is not left out."""
        n = len(self.tag)
        self.left_out = [False] * n
        self.linked = [False] * n
        for i in range(1, n):
            up = self.parent[i]
            self.left_out[i] = self.left_out[up] or out[i]
            self.linked[i] = self.linked[up] or self.tag[i] == "a"
        self.chars = [0 if gone else s for s, gone in zip(size, self.left_out)]
        self.tags = [0 if gone else 1 for gone in self.left_out]
        self.link_chars = [c if linked else 0 for c, linked in zip(self.chars, self.linked)]
        self.link_tags = [t if linked else 0 for t, linked in zip(self.tags, self.linked)]
        for counts in (self.chars, self.tags, self.link_chars, self.link_tags):
            for i in range(n - 1, 0, -1):
                counts[self.parent[i]] += counts[i]

    def densities(self) -> list[float]:
        """Composite text density of every element."""
        share = self.link_chars[0] / max(1, self.chars[0])
        out = []
        for chars, tags, link_chars, link_tags in zip(self.chars, self.tags, self.link_chars, self.link_tags):
            if not chars:
                out.append(0.0)
                continue
            plain = max(1, chars - link_chars)
            base = log(chars / plain * link_chars + share * chars + e)
            ratio = chars / max(1, link_chars) * (tags / max(1, link_tags))
            out.append(max(0.0, chars / max(1, tags) * log(max(1.0, ratio)) / max(1.0, log(base) + 1)))
        return out

    def _densest(self, density: list[float]) -> list[int]:
        """Best element below each element, itself included."""
        n = len(self.tag)
        sums = [0.0] * n
        for i in range(1, n):
            if not self.left_out[i]:
                sums[self.parent[i]] += density[i]
        best = list(range(n))
        for i in range(n - 1, 0, -1):
            up = self.parent[i]
            if not self.left_out[i] and sums[best[i]] > sums[best[up]]:
                best[up] = best[i]
        return best

    def content(self) -> list[bool]:
        """Whether each element belongs to the main text.

        Where the densest part lies in an element marked as the article, all of
        that element belongs to it, short sections and lists of links included.
        """
        n = len(self.tag)
        marked, _ = self._articles()
        article = [0] * n  # the outermost one around each element
        for i in range(1, n):
            article[i] = article[self.parent[i]] or (i if i in marked and not self.left_out[i] else 0)
        density = self.densities()
        best = self._densest(density)
        children: list[list[int]] = [[] for _ in range(n)]
        for i in range(1, n):
            if not self.left_out[i]:
                children[self.parent[i]].append(i)
        chosen = [False] * n
        threshold, search = None, [0]
        while search:
            top = search.pop()
            node = article[best[top]] or best[top]
            path = [node]
            while path[-1] != top:
                path.append(self.parent[path[-1]])
            if threshold is None:
                threshold = min(density[i] for i in path)
            chosen[node] = True
            for below, above in zip(path, path[1:]):
                search += [i for i in children[above] if i != below and density[i] >= threshold]
        for i in range(1, n):
            chosen[i] = (chosen[i] or chosen[self.parent[i]]) and not self.left_out[i]
        return chosen


def _furniture(name: str, attributes: str) -> int:
    """Kind of furniture that the attributes of an element make it, or 0."""
    if _HIDDEN.search(attributes):
        return BY_TAG
    if name in ("article", "main", "body", "html") or "=" not in attributes:
        return 0
    names = [_STATES.sub(" ", value.strip("\"'")) for value in _NAMED.findall(attributes)]
    if any(map(ASIDE_NAMES.search, names)):
        return ASIDE
    return LAYOUT if any(map(LAYOUT_NAMES.search, names)) else 0


def main_text(source: str | None) -> str:
    """Main text of a page: one line per block, white space inside a block as one blank."""
    if not source:
        return ""
    page = _Page(source)
    chosen = page.content()
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if chosen[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def main_text_column(source: Column) -> Column:
    """Main text of a column of pages."""

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return extract(source)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` (main text of ``html``) and ``n_chars`` to the pages.

    Null and empty pages, and pages without any text of their own, have an
    empty text. Other columns stay; the two new ones replace columns of the
    same name.
    """
    return pages.withColumn("text", main_text_column(F.col("html"))).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the corpus."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
