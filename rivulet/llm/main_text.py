"""Main text of web pages by composite text density.

Articles are long runs of text with few tags and few links; menus, teasers and notices
are the opposite.  Every element of a page gets a density, its characters per tag,
scaled down the more of them are links.  The element whose children's densities add up
to most is the core of the article.  The lowest density on the way from there up to the
body is the threshold.  The core grows to its parent as long as what else is in there
reaches the threshold, and other elements beside the way belong to the article if they do.

Elements that say by tag or role that they are no content (menus, forms and the like) are
left out first, as are those whose class or id speaks of adverts, comments, sharing and so
on.  Wrappers say such things too ("has-sidebar", a form around the whole page), so an
element stays if it holds an article or most of the text, and its density decides.  Inside
the core, names say little (a section on related work may be called "related-work"), and
only whole classes that stand for adverts or readers' comments count.

Character references are decoded, white space inside a block becomes one space, and blocks
are joined by an empty line.  Null and empty pages, and pages without text, give an empty
text.  Broken markup is read as browsers do, once from front to end: a new paragraph ends
the one before, an unfinished tag or comment takes the rest of the page, and references to
characters that don't exist become U+FFFD.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements whose text is never part of the page's prose.
NO_PROSE = frozenset("button canvas iframe noscript object script select style svg template textarea title".split())

#: Elements that seldom hold an article's text.
BESIDE_ARTICLES = frozenset("aside dialog footer header menu nav".split())
ARTICLES = frozenset(["article", "main"])
NO_CONTENT_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)

#: Words of a class or id that mark an element as no content.
NO_CONTENT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|signup|social|"
    r"sponsor(?:ed)?|subscribe|teasers?|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)

#: Classes that mark an element as no content inside an article too.
NO_CONTENT_CLASSES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments comment-list cookie-notice footer menu nav navbar "
    "newsletter popup promo related share share-buttons sharing sidebar social sponsored widget".split()
)

#: Classes of an article element that is a reader's comment.
COMMENT = re.compile(r"(?:^|\s)comment(?:$|[\s_-])", re.IGNORECASE)

#: Comments and declarations, end tags, and start tags with their attributes.  A quote counts after an equals sign only.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+(?:>|\Z)|/(?P<end>[a-z][^\s/>]*+)?+[^>]*+(?:>|\Z)"""
    r"""|(?P<start>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?P<whole>>?+))""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s]*+)))?+""")

#: Elements whose content is no markup, with what ends it.
RAW_TEXT = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe", "noframes", "xmp")
}

LONG_REFERENCE = re.compile(r"&#([xX]?)0*+([0-9a-fA-F]{8,});?")

#: Elements that an element of the same kind ends, and the element that limits this.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}


class PageTree:
    """The elements of a page in page order, as lists of tags and parents, and its pieces of text."""

    def __init__(self, html: str):
        self.tags = ["#page"]
        self.parents = [0]
        self.dropped = [False]  # no content, with all that is inside
        self.removed = [False]  # no content by itself, wherever it stands
        self.doubtful = [False]  # says that it is no content, but may hold the article
        self.named = [False]  # says so by a name that may mean something else
        self.article = [False]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self._open = [0]
        self._count: Counter[str] = Counter()
        self._block = 0
        self._read(html)
        self._drop_no_content()

    def _read(self, html: str) -> None:
        at = text = 0
        while (at := html.find("<", at)) >= 0:
            m = MARKUP.match(html, at)
            if not m:
                at += 1
                continue
            if text < at:
                self._add_text(html[text:at])
            text = at = m.end()
            if m["end"]:
                self._end(m["end"].lower())
            elif m["whole"]:
                tag = m["start"].lower()
                self._start(tag, m["attributes"])
                if tag in RAW_TEXT:
                    end = RAW_TEXT[tag].search(html, at)
                    text = at = end.start() if end else len(html)
        self._add_text(html[text:])

    def _pop(self, names: set[str]) -> None:
        """End open elements up to and including the innermost of these names."""
        while True:
            tag = self.tags[self._open.pop()]
            self._count[tag] -= 1
            self._block += tag in BLOCKS
            if tag in names:
                return

    def _is_no_content(self, tag: str, attributes: dict[str, str]) -> tuple[bool, bool]:
        """Whether an element says that it is no content, and whether only a name does."""
        if tag == "header":
            if not (self._count["article"] or self._count["main"]):
                return True, False
        elif tag in BESIDE_ARTICLES or tag in ("form", "head"):
            return True, False
        named = False
        for name, value in attributes.items():
            if name == "class" and tag not in ("html", "body", "main"):
                if tag != "article" and not NO_CONTENT_CLASSES.isdisjoint(value.lower().split()):
                    return True, False
                named |= bool(NO_CONTENT_NAMES.search(value))
            elif tag in ("html", "body", "article", "main"):
                continue
            elif name == "id":
                named |= bool(NO_CONTENT_NAMES.search(value))
            elif name == "role" and value in NO_CONTENT_ROLES or name == "hidden" or (name, value) == ("aria-hidden", "true"):
                return True, False
        named &= tag not in HEADINGS
        return named, named

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._block += 1
            if self._count["p"]:
                self._pop({"p"})
        if tag in VOID:
            self.texts.append((self._open[-1], self._block, " "))
            return
        if tag in ENDS:
            ended, limit = ENDS[tag]
            for element in reversed(self._open) if any(self._count[t] for t in ended) else ():
                if self.tags[element] in limit:
                    break
                if self.tags[element] in ended:
                    self._pop(ended)
                    break
        parent = self._open[-1]
        self.dropped.append(self.dropped[parent] or tag in NO_PROSE)
        self.removed.append(tag in NO_PROSE)
        found = {name.lower(): unescape("".join(values)) for name, *values in ATTRIBUTE.findall(attributes)}
        doubtful, named = self._is_no_content(tag, found)
        self.doubtful.append(doubtful)
        self.named.append(named)
        self.article.append(tag in ARTICLES and not COMMENT.search(found.get("class", "")))
        self._open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        self._count[tag] += 1

    def _end(self, tag: str) -> None:
        if self._count[tag] > 0:
            self._pop({tag})

    def _add_text(self, data: str) -> None:
        if "&" in data:
            data = unescape(LONG_REFERENCE.sub("\ufffd", data))
        self.texts.append((self._open[-1], self._block, data))

    def _drop_no_content(self) -> None:
        """Drop doubtful elements, but none with an article or most of the text outside links.

        Where a page has one article, only its text counts, as a long footer or form beside it is no wrapper.
        An article that is short for its page may be a teaser, and then this holds only for footers and the like.
        """
        n = len(self.tags)
        in_link, in_article = [False] * n, [False] * n
        for i in range(1, n):
            in_link[i] = in_link[self.parents[i]] or self.tags[i] == "a"
            in_article[i] = in_article[self.parents[i]] or self.article[i]
        prose, article_prose = [0] * n, [0] * n
        for element, _, text in self.texts:
            if not self.dropped[element] and not in_link[element]:
                size = len(text.strip())
                prose[element] += size
                article_prose[element] += size * in_article[element]
        holds, articles = [False] * n, 0
        for i in range(n - 1, 0, -1):
            parent = self.parents[i]
            prose[parent] += prose[i]
            article_prose[parent] += article_prose[i]
            articles += self.article[i] and not holds[i]
            holds[i] |= self.article[i]
            holds[parent] |= holds[i]
        one, short = articles == 1 and article_prose[0] > 0, 4 * article_prose[0] < prose[0]
        for i in range(1, n):
            counted = article_prose if one and (not short or self.tags[i] in BESIDE_ARTICLES) else prose
            stays = not self.doubtful[i] or holds[i] or 2 * counted[i] > counted[0]
            self.removed[i] |= not (stays or self.named[i])
            self.dropped[i] |= self.dropped[self.parents[i]] or not stays


def density(chars: int, tags: int, link_chars: int, link_tags: int, page_links: float) -> float:
    """Characters per tag, scaled down the more of them are links, compared with the whole page."""
    if not chars:
        return 0.0
    tags = max(1, tags)
    base = log(chars / max(1, chars - link_chars) * link_chars + page_links * chars + e)
    return chars / tags * log(max(e, chars / max(1, link_chars) * tags / max(1, link_tags))) / max(1.0, log(base + e - 1))


def _sizes(page: PageTree) -> list[list[int]]:
    """Characters, tags, characters in links and links of every element."""
    sizes = [[0, 0, 0, 0] for _ in page.tags]
    for element, _, text in page.texts:
        if not page.dropped[element]:
            sizes[element][0] += len(text.strip())
    for i in range(len(sizes) - 1, 0, -1):
        if not page.dropped[i]:
            chars, tags, *_ = own = sizes[i]
            if page.tags[i] == "a":
                own[2:] = chars, tags + 1
            above = sizes[page.parents[i]]
            for k, more in enumerate((chars, tags + 1, *own[2:])):
                above[k] += more
    return sizes


def _chosen(page: PageTree) -> list[bool]:
    """For every element whether text directly in it belongs to the article."""
    sizes = _sizes(page)
    page_links = sizes[0][2] / max(1, sizes[0][0])
    densities = [density(*size, page_links) for size in sizes]
    sums = [0.0] * len(sizes)
    for i in range(len(sizes) - 1, 0, -1):
        sums[page.parents[i]] += densities[i]
    core = max(range(len(sums)), key=lambda i: (sums[i], i))
    way = [core]
    while way[-1]:
        way.append(page.parents[way[-1]])
    threshold = min(densities[i] for i in way)
    for child, parent in zip(way, way[1:]):
        rest = [a - b for a, b in zip(sizes[parent], sizes[child])]
        if rest[0] and density(rest[0], rest[1] - 1, *rest[2:], page_links) < threshold:
            break
        if rest[0]:
            core = parent
    above = set(way[way.index(core) + 1 :])
    chosen, inside = [False] * len(sums), [False] * len(sums)
    for i in range(len(sums)):
        parent = page.parents[i]
        inside[i] = i == core or i > 0 and inside[parent]
        if inside[i]:
            chosen[i] = i == core or chosen[parent] and not page.removed[i]
        elif i and not page.dropped[i]:
            chosen[i] = chosen[parent] or i not in above and parent in above and (densities[i] >= threshold or page.tags[i] in HEADINGS)
    return chosen


def main_text(html: str | None) -> str:
    """The article of one page."""
    if not html:
        return ""
    page = PageTree(html)
    chosen = _chosen(page)
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if chosen[element]:
            blocks.setdefault(block, []).append(text)
    texts = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(filter(None, texts))


def extracted(html: Column) -> Column:
    """Main text of a column of pages."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return texts(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
