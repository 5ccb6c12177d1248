"""Main text of web pages by two passes over their blocks.

The first pass judges each block by stop-word density, length and link density. Short blocks
that this leaves open take, in the second pass, the label of the nearest decided neighbours.
Blocks in menus, footers, adverts and the like are boilerplate from the start. An element whose
class or id speaks of such parts is no boilerplate if it holds the article itself. Where stop
words decide for no block, as in other languages, length and link density do, and a page of
short blocks keeps all that are neither links nor boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.common import table

#: Elements whose text is never shown or never part of an article.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "textarea", "select", "button", "svg", "iframe", "object"}
ASIDE = {"nav", "footer", "aside", "menu", "dialog"}
#: Elements that may stand in a head; any other ends it, as its end tag may be left out.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class or id that mark what surrounds an article.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|cookies?|consent|notice|popup"
    r"|modal|comments?|disqus|replies|share|social|related|newsletter|subscribe|widget)(?:$|[\s_-])", re.I
)
#: Within an article such a word marks a part only where it stands alone or with words for a
#: container: `share-buttons`, but neither `related-work` nor `article-header`.
INNER = re.compile(
    r"(?:^|\s)(?:(?:box|list|section|block|inline|post|article|social|user)[_-])*(?:ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|cookies?|consent|popup"
    r"|modal|comments?|disqus|replies|share|social|related|newsletter|subscribe|widget)"
    r"(?:[_-](?:box|list|section|block|area|bar|links?|buttons?|icons?|posts?|articles?|stories|thread|form|signup|slot|unit|wrapper|container|inner|\d+))*(?:$|\s)", re.I
)
#: Class names that tell what an element has, not what it is.
HAS = re.compile(r"(?:^|(?<=\s))(?:with|without|has|no)[_-]\S*", re.I)
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from he in is it of on or that the this to was which with "
    "auf das dem den der des die ein eine er es für im in ist mit nicht sich sie und von zu "
    "au avec ce dans de des du elle en est et la le les par pas pour que qui sur un une "
    "al como con de del el en es la las lo los no para por que se su un una y".split()
)
LONG, DENSE, LINKED = 80, 0.2, 0.4


class _Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    aside: bool
    marks: tuple[int, ...]  # elements around it that a class, an id or a form sets aside
    articles: tuple[int, ...]  # article and main elements around it

    @property
    def plain(self) -> bool:
        """Long and with few links. An East Asian character says as much as three others."""
        size = len(self.text)
        return self.linked <= LINKED * size and (size >= LONG or size + 2 * sum(c >= "\u2e80" for c in self.text) >= LONG)


class _Open(NamedTuple):
    tag: str
    hidden: bool
    aside: bool
    mark: int | None
    article: int | None


class _Blocks(HTMLParser):
    """Blocks of a page in order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[_Block] = []
        self.open: list[_Open] = []
        self.text: list[str] = []
        self.linked = 0
        self.elements = 0
        self.around: dict[int, tuple[int, ...]] = {}  # marks around each article or main element
        self.titled: set[int] = set()  # marks around a first-level heading

    def _marks(self) -> tuple[int, ...]:
        return tuple(x.mark for x in self.open if x.mark is not None)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            articles = tuple(x.article for x in self.open if x.article is not None)
            self.found.append(_Block(text, self.linked, any(x.aside for x in self.open), self._marks(), articles))
        self.text, self.linked = [], 0

    def _end_head(self) -> None:
        for k, x in enumerate(self.open):
            if x.tag == "head":
                del self.open[k:]
                break

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open and self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        if tag == "p" or tag == "li":  # these end an open one of their kind
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k].tag == tag:
                    del self.open[k:]
                    break
                if self.open[k].tag not in INLINE and self.open[k].tag != "p":
                    break
        self.elements += 1
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        article = self.elements if tag in ("article", "main") else None
        inside = any(x.article is not None for x in self.open)
        marked = tag == "form" or tag not in ("html", "body", "article", "main") and bool(names) and bool((INNER if inside else MARKS).search(HAS.sub("", names)))
        if article:
            self.around[article] = self._marks()
        elif tag == "h1":
            self.titled.update(self._marks())
        self.open.append(_Open(tag, tag in HIDDEN, tag in ASIDE or tag == "header" and not inside, self.elements if marked else None, article))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                break

    def handle_data(self, data):
        if self.open and self.open[-1].tag == "head" and data.strip():
            self._end_head()
        if not any(x.hidden for x in self.open):
            self.text.append(data)
            if any(x.tag == "a" for x in self.open):
                self.linked += len(data.strip())

    def close(self):
        super().close()
        self._end_block()


def _wrappers(page: _Blocks) -> set[int]:
    """Marked elements that hold the article, and so are not set aside."""
    blocks = [b for b in page.found if not b.aside]
    if not any(b.marks for b in blocks):
        return set()
    sizes: Counter[int] = Counter()
    for b in blocks:
        for k in b.articles:
            sizes[k] += len(b.text)
    if not sizes:
        # The page's heading stands with its article, and what holds every block is no part beside it.
        titled = page.titled.intersection(k for b in blocks if b.plain for k in b.marks)
        return titled.union(set.intersection(*(set(b.marks) for b in blocks)))
    # The innermost element with most of the largest one's text: not a comment within the article.
    largest = max(sizes, key=sizes.__getitem__)
    article = max(k for b in blocks if largest in b.articles for k in b.articles if 2 * sizes[k] > sizes[largest])
    # A teaser in a sidebar is smaller than the text beside it.
    beside = sum(len(b.text) for b in blocks if b.plain and not b.marks and article not in b.articles)
    return set(page.around[article]) if sizes[article] > beside else set()


def main_text(html: str) -> str:
    """The article's blocks, each with single spaces, joined by a space."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    wrappers = _wrappers(parser)
    labels: list[bool | None] = []
    marked_up = False
    for b in parser.found:
        words = b.text.lower().split()
        dense = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= DENSE * len(words)
        aside = b.aside or not wrappers.issuperset(b.marks)
        marked_up |= bool(b.articles) and not aside
        # A linked paragraph belongs to its article; elsewhere it is a menu's.
        labels.append(False if aside or not b.articles and b.linked > LINKED * len(b.text) else True if len(b.text) >= LONG and dense else None)
    if not marked_up and True not in labels:
        labels = [True if label is None and b.plain else label for label, b in zip(labels, parser.found)]
        if True not in labels:  # a page of short blocks only
            labels = [label is None for label in labels]
    decided = [k for k, label in enumerate(labels) if label is not None]
    kept, after = [], 0
    for k, b in enumerate(parser.found):
        while after < len(decided) and decided[after] < k:
            after += 1
        if labels[k] is None:
            near = [decided[j] for j in (after - 1, after) if 0 <= j < len(decided)]
            closest = [labels[j] for j in near if abs(j - k) == min(abs(i - k) for i in near)]
            # Where an article is marked up, what stands outside it decides nothing within.
            keep = bool(b.articles) or any(closest) and not marked_up
        else:
            keep = labels[k]
        if keep:
            kept.append(b.text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: page_id, url, text (empty if none) and n_chars.

    A null page is empty; repeated rows give repeated results; extra columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.record_batch(
                {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of `pages`."""
    return extract_main_text(table(spark, data_dir, "pages"))
