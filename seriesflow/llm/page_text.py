"""The main text of web pages, without what their site repeats around it.

Every element of a page is hashed with all it holds. Spark counts on how many different
pages of a host each hash occurs; an element that many of them share is part of the
site's template and goes. Menus, adverts and the like that differ from page to page, or
whose site has only a few pages, are known by their markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.tables import stored
from seriesflow.llm.url_filter import host_and_path
from seriesflow.session import ship_package

#: Elements whose content is text or code that no reader sees as part of the page.
HIDDEN = "script style title textarea iframe noembed noframes xmp"
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that hold the text of an article. Inside one they stay, even if other pages repeat them.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr td th".split())
#: Elements around the article, and how class names, ids and roles of others begin that are the same.
AROUND = frozenset("head nav header footer aside form menu dialog button select noscript template svg object".split())
AROUND_NAMES = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|sidebar|complementary|menu|nav|navbar|navigation|breadcrumbs?"
    r"|header|masthead|footer|contentinfo|comments?|disqus|newsletter|subscribe|share|social|popup|modal)(?:[-_]|\s|$)"
)
#: A start tag of the second kind ends an open element of the first kind.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"td", "th", "tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN.replace(' ', '|')})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)([^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+>|[^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)


@dataclass(slots=True)
class _Element:
    tag: str
    names: str
    around: bool
    article: bool
    first: int
    inline: bool = False
    hashed: bool = True
    content: list[str] = field(default_factory=list)
    shape: dict[str, None] = field(default_factory=dict)


@dataclass(slots=True)
class Page:
    """Texts of a page in order, which of them are its main text, and hashes of elements with the range of texts in each."""

    texts: list[str]
    main: list[bool]
    elements: list[tuple[int, int, int]]


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def parse(source: str) -> Page:
    """Split a page into texts and hash its elements.

    Next to an article, elements are alike if their tags and names are, so that a menu is known whatever
    it links to; elsewhere their texts must be equal too. An element with half of the main text has no hash.
    """
    texts, flags, closed, line = [], [], [], []
    stack = [_Element("", "", False, False, 0)]
    holders = [stack[0]]  # the open elements that are hashed
    counts: Counter[str] = Counter()

    def end_text():
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            texts.append(text)
            flags.append((stack[-1].around, stack[-1].article))
            holders[-1].content.append(text)

    def close():
        element = stack[-1]
        if element.hashed:
            end_text()
            holders.pop()
            shape = f"{element.tag} {element.names}({','.join(element.shape)})"
            shape = shape if len(shape) < 200 else str(_hash(shape))
            exact = _hash("\n".join([element.tag, element.names, *element.content]))
            holders[-1].shape[shape] = None
            holders[-1].content.append(str(exact))
            if element.first < len(texts):
                closed.append((shape, exact, element.article, element.first, len(texts)))
        stack.pop()
        counts[element.tag] -= 1

    def end(tag: str):
        if counts[tag] <= 0:
            return
        for element in reversed(stack):
            if element.tag == tag:
                break
            if (tag in INLINE and not element.inline) or element.tag in ("td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                return
        while stack[-1] is not element:
            close()
        close()

    at = 0
    for token in _TAG.finditer(source):
        if at < token.start():
            run = source[at : token.start()]
            line.append(html.unescape(run) if "&" in run else run)
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag not in INLINE:
            line.append(" ")
        if token[2]:
            end(tag)
            continue
        if tag in VOID:
            continue
        inline, outer = tag in INLINE, stack[-1]
        if not inline:
            block = next(e for e in reversed(stack) if not e.inline)
            while block.tag == "p" or block.tag in ENDED_BY.get(tag, ()):
                end(block.tag)
                block = next(e for e in reversed(stack) if not e.inline)
            outer = stack[-1]
        names = " ".join("".join(found) for found in _NAMES.findall(token[4])).lower() if "=" in token[4] else ""
        around = outer.around or tag in AROUND or bool(names and tag not in ("html", "body") and AROUND_NAMES.search(names))
        article = not around and (outer.article or tag in ("article", "main") or "main" in names.split())
        element = _Element(tag, re.sub(r"\d+", "0", names), around, article, len(texts), inline)
        element.hashed = around != outer.around or not inline and not (article and tag in TEXT)
        if element.hashed:
            end_text()
            element.first = len(texts)
            holders.append(element)
        stack.append(element)
        counts[tag] += 1
    line.append(html.unescape(source[at:]))
    while len(stack) > 1:
        close()
    end_text()

    has_article = any(article for _, article in flags)
    main = [article if has_article else not around for around, article in flags]
    held = [0]
    for text, kept in zip(texts, main):
        held.append(held[-1] + kept * len(text))
    elements = [
        (_hash(shape) if has_article and not article else exact, first, last)
        for shape, exact, article, first, last in closed
        if 2 * (held[last] - held[first]) < held[-1]
    ]
    return Page(texts, main, elements)


def _page_id(site: str, source: str) -> bytes:
    return blake2b(f"{site}\n{source}".encode("utf-8", "replace"), digest_size=16).digest()


def _sources(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
    return zip(batch.column("host").to_pylist(), (x or "" for x in batch.column("html").to_pylist()))


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for site, source in _sources(batch):
            page = parse(source)
            page_id, text = _page_id(site, source), _hash(" ".join(t for t, kept in zip(page.texts, page.main) if kept))
            rows += [(page_id, _hash(site), element, text, first, last) for element, first, last in page.elements]
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["page", "site", "element", "text", "first", "last"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(_page_id(site, source), parse(source)) for site, source in _sources(batch)]
        columns = [
            batch.column("page_id"), batch.column("url"), pa.array([page_id for page_id, _ in found], pa.binary()),
            pa.array([page.texts for _, page in found], pa.list_(pa.string())), pa.array([page.main for _, page in found], pa.list_(pa.bool_())),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "page", "texts", "main"])


def main_texts(pages: DataFrame, min_pages: int = 5, by_markup: bool = True) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and ``n_template``, the number of texts that went as part of the site's template.

    An element is part of the template if at least ``min_pages`` pages of its host have it around different
    main texts, so copies of a page count once. ``by_markup=False`` leaves removal to these counts alone.
    White space, also around blocks, becomes one space. A null or empty page has an empty text; pages
    without a host form one site; repeated rows give repeated results. Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    pages = pages.select("page_id", "url", host_and_path(F.col("url").cast("string"))[0].alias("host"), "html")
    elements = stored(pages.mapInArrow(_elements, "page binary, site long, element long, text long, first int, last int"), "page_elements")
    key, copies = ["site", "element"], 16
    shared = elements.select(*key, "text").distinct().groupBy(*key).count().filter(F.col("count") >= min_pages).select(*key)
    # A menu can be on a third of all pages: its rows are dealt over several tasks.
    shared = shared.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    dealt = elements.withColumn("part", F.pmod(F.xxhash64("page"), F.lit(copies)).cast("int")).join(shared, [*key, "part"], "left_semi")
    ranges = dealt.distinct().groupBy("page").agg(F.collect_set(F.struct("first", "last")).alias("template"))

    kinds = dict(pages.dtypes)
    parsed = pages.mapInArrow(_texts, f"page_id {kinds['page_id']}, url {kinds['url']}, page binary, texts array<string>, main array<boolean>")
    covered = F.transform("texts", lambda _, i: F.coalesce(F.exists("template", lambda r: (r["first"] <= i) & (i < r["last"])), F.lit(False)))
    found = parsed.join(ranges, "page", "left").withColumn("covered", covered)
    stays = lambda _, i: ~F.get("covered", i) & (F.get("main", i) if by_markup else F.lit(True))
    return found.select("page_id", "url", F.array_join(F.filter("texts", stays), " ").alias("text"), F.size(F.filter("covered", lambda x: x)).alias("n_template"))
