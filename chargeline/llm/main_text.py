"""Main text of web pages by site style trees.

Every page becomes a list of text blocks with the style path of the element that
holds them. Elements that say what they are (navigation, footers, forms,
adverts, comments, scripts) are left out, unless they hold the page's article. The pages of a host are then
merged: entropy over the pages tells how much the presentation and the content
of each style node vary, and branches that look and read the same everywhere
are removed from every page. What a page declares as its article stays whole.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.llm.tables import filled_id, stored, with_null_ids

#: A style node or text is only judged on hosts with so many different pages.
LEAST_PAGES = 5
#: Nodes outside the declared article of less importance (0 to 1) go, if they occur on this share of a host's pages.
LEAST_IMPORTANCE = 0.2
LEAST_SHARE = 0.25
#: Weight of content against presentation in a node's importance.
CONTENT_WEIGHT = 0.9
#: Texts outside the declared article go above this entropy.
MOST_TEXT_ENTROPY = 0.95

BLOCKS = "array<struct<path: string, text: string, main: boolean>>"

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_BESIDE = re.compile(r"(?:has|no|with|without)[-_]", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr td th".split()
)
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("html body ul ol dl table div article main section aside nav header footer form blockquote".split())
BOILERPLATE_TAGS = frozenset("head nav footer aside form menu button select svg canvas object audio video dialog map fieldset".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice notices notification alert newsletter subscribe "
    "subscription signup login popup modal overlay share sharing social related recommended recommendations comment comments "
    "disqus respond replies widget toolbar pagination pager copyright disclaimer search hidden".split()
)
#: Names of parts that hold readers' comments or teasers; an <article> in them is hardly the page's own.
OTHERS_NAMES = frozenset("comment comments disqus respond replies related recommended recommendations".split())
#: Words that add nothing to such a name. Any other word may be what the element is about, as in "search-methods".
PART_WORDS = frozenset(
    "area article articles bar block blog body bottom box button buttons col column container content desktop entry fixed float form "
    "global group icon icons inline inner item items js large left links list main md media mobile outer page panel post posts primary "
    "right row secondary section site slot small sticky stories sub thread title top unit wp wrap wrapper".split()
)
#: Names of page parts that themes also give to what stands around or beside these parts.
LAYOUT_NAMES = frozenset("sidebar menu nav navbar navigation header footer masthead banner toolbar widget modal overlay popup".split())
#: An element left out for such a name alone stays if it holds this share of the page's text.
MOST_OF_PAGE = 0.75
#: A form around one of these is the page itself.
PAGE_PART_IDS = frozenset("header footer nav navigation menu sidebar content main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog form menu menubar toolbar".split())


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(text)}


def _words(name: str) -> set[str]:
    return {n.lower() for n in _NAME.findall(name)}


def _only(name: str, known: frozenset[str]) -> bool:
    """Whether a class or id says nothing but one of the ``known`` names."""
    words = {w for w in _words(name) if not w.isdigit()}
    return not known.isdisjoint(words) and words <= known | PART_WORDS


def _declared(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element is boilerplate by its kind, role or visibility."""
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_article or "hidden" in attributes:
        return True
    if attributes.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    return attributes.get("role") in BOILERPLATE_ROLES


def _named(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether a class or the id says that an element is boilerplate, and says nothing else."""
    known = BOILERPLATE_NAMES if in_article else BOILERPLATE_NAMES | {"header"}
    # "has-sidebar" tells what else is on the page, not what the element is.
    if any(_only(c, known) for c in attributes.get("class", "").split() if not _BESIDE.match(c)):
        return True
    # Ids of headings, and most ids within an article, are link targets made from a title.
    return tag not in HEADINGS and _only(attributes.get("id", ""), OTHERS_NAMES if in_article and tag != "div" else known)


def _for_others(tag: str, attributes: dict[str, str]) -> bool:
    """Whether articles in this element are comments or teasers, as far as its name tells."""
    names = [*attributes.get("class", "").split(), attributes.get("id", "")]
    return tag in ("nav", "aside", "footer") or any(_only(n, OTHERS_NAMES) for n in names)


def _misnamed(found: list, by_name: set[int], taken_back: set[int]) -> set[int]:
    """Elements left out for a layout name that hold most of the page's text, or all of them if nothing else is left."""
    if not by_name - taken_back:
        return set()
    total, sizes = 0, Counter()
    for _, parts in found:
        for text, out in parts:
            named = [n for n in out if n not in taken_back]
            if by_name.issuperset(named) and (size := len(text.strip())):
                total += size
                sizes.update(dict.fromkeys(named or [0], size))
    return {n for n in by_name if sizes[n] >= MOST_OF_PAGE * total} if sizes[0] else by_name


def text_blocks(page: str) -> list[tuple[str, str, bool]]:
    """(style path, text, inside the article) of the page's text blocks in order, without declared boilerplate.

    No element around the page's article counts as boilerplate, whatever it is
    called. An <article> among comments or teasers is only taken for the page's
    own if there is no other. White space inside a block, line breaks included,
    becomes one space.
    """
    # An element left out has a number; texts keep the numbers of all such elements around them until the page is read.
    found: list[tuple[tuple, list[tuple[str, tuple[int, ...]]]]] = []
    stack: list[tuple[str, str, tuple[int, ...], bool]] = [("", "", (), False)]  # tag, path, left out by, in article
    pieces: list[tuple[str, tuple[int, ...]]] = []
    holder, at, count = stack[0], 0, 0
    taken_back: set[int] = set()
    for_others: set[int] = set()
    forms: set[int] = set()
    by_name: set[int] = set()
    articles: list[tuple[int, ...]] = []

    def flush() -> None:
        nonlocal pieces
        if pieces:
            found.append((holder, pieces))
            pieces = []

    def add(text: str) -> None:
        nonlocal holder
        if text:
            if not pieces:
                holder = next((e for e in reversed(stack) if e[0] not in INLINE), stack[0])
            pieces.append((text, stack[-1][2]))

    def close(tags: set[str]) -> None:
        """End the innermost open element of these, unless a container lies between."""
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in tags:
                if not all(e[0] in INLINE for e in stack[k:]):
                    flush()
                del stack[k:]
                return
            if stack[k][0] in SCOPES and tags.isdisjoint(SCOPES):
                return

    while m := _TAG.search(page, at):
        add(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            close({tag})
            if tag in ("td", "th"):
                add(" ")
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            close({"p"})
            close(CLOSES.get(tag, set()))
            flush()
        elif tag in CLOSES:
            close(CLOSES[tag])
        if tag in VOID or m[3].endswith("/") and tag in ("svg", "path"):
            continue
        _, path, out, article = stack[-1]
        attributes = _attributes(m[3]) if m[3] else {}
        body = tag == "main" or attributes.get("itemprop") == "articleBody" or attributes.get("role") == "main"
        article = article or body or tag == "article"
        if body:
            taken_back.update(out)
        if body or tag == "article":
            taken_back.update(n for n in out if n not in for_others)
            articles.append(out)
        else:
            if out and (tag in ("nav", "aside") or attributes.get("id", "").lower() in PAGE_PART_IDS):
                taken_back.update(forms.intersection(out))
            declared = _declared(tag, attributes, article)
            if tag not in ("html", "body") and (declared or _named(tag, attributes, article)):
                if tag in INLINE:
                    add(" ")
                count += 1
                out = (*out, count)
                if tag == "form":
                    forms.add(count)
                elif _for_others(tag, attributes):
                    for_others.add(count)
                elif not declared and not LAYOUT_NAMES.isdisjoint(_words(f"{attributes.get('class', '')} {attributes.get('id', '')}")):
                    by_name.add(count)
        if tag not in INLINE:
            path = f"{path}>{tag}" + "".join(f".{c}" for c in sorted(attributes.get("class", "").split()))
        stack.append((tag, path, out, article))
    add(page[at:])
    flush()

    around = [set(out) - taken_back for out in articles]
    if around and all(around):
        taken_back.update(*(a for a in around if len(a) == min(map(len, around))))
    taken_back |= _misnamed(found, by_name, taken_back)
    blocks = []
    for (_, path, _, article), parts in found:
        text = "".join(t for t, out in parts if taken_back.issuperset(out))
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            blocks.append((path, text, article))
    return blocks


def page_blocks(pages: DataFrame) -> DataFrame:
    """page_id, url, host and text blocks of each page; null html has none."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                found = [[{"path": p, "text": t, "main": m} for p, t, m in text_blocks(h or "")] for h in part["html"]]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "host": part["host"], "blocks": found})

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    found = pages.select(filled_id("page_id"), "url", host.alias("host"), "html").mapInPandas(
        parse, f"page_id long, url string, host string, blocks {BLOCKS}"
    )
    return with_null_ids(found, "page_id")


def site_boilerplate(blocks: DataFrame) -> DataFrame:
    """Per host the hashes of the style paths and of the texts that make up its template.

    Pages that read the same count once. The entropy of a text over the n pages
    that have its node is log(pages with the text) / log(n): 0 for a text of one
    page, 1 for one that all pages have. A node's importance falls with the mean
    entropy of its texts and rises with the variety of its block counts.
    """
    each = (
        blocks.select("host", F.xxhash64("blocks").alias("page"), F.posexplode("blocks").alias("at", "b"))
        .select("host", "page", "at", F.xxhash64("b.path").alias("path"), F.xxhash64("b.text").alias("text"), "b.main")
        .distinct()
        .groupBy("host", "page", "path", "text").agg(F.count("*").alias("times"), F.min("main").alias("main"))
    )
    pages = each.groupBy("host").agg(F.countDistinct("page").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    texts = each.groupBy("host", "path", "text").agg(F.count("*").alias("n"), F.min("main").alias("main"))
    shapes = each.groupBy("host", "path", "page").agg(F.sum("times").alias("times")).groupBy("host", "path", "times").agg(F.count("*").alias("n"))
    shapes = shapes.groupBy("host", "path").agg(
        F.sum("n").alias("have"), (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("variety")
    )
    presentation = F.least(F.lit(1.0), F.col("variety") / F.log("have"))
    content = 1 - F.col("logs") / F.log("have")
    nodes = (
        texts.groupBy("host", "path").agg(F.avg(F.log("n")).alias("logs"))
        .join(shapes, ["host", "path"]).join(pages, "host")
        .where((F.col("have") >= LEAST_PAGES) & (F.col("have") >= LEAST_SHARE * F.col("pages")))
        .where(CONTENT_WEIGHT * content + (1 - CONTENT_WEIGHT) * presentation < LEAST_IMPORTANCE)
        .groupBy("host").agg(F.collect_set("path").alias("paths"))
    )
    common = (
        texts.where(~F.col("main")).join(pages, "host").where(F.log("n") > MOST_TEXT_ENTROPY * F.log("pages"))
        .groupBy("host").agg(F.collect_set("text").alias("texts"))
    )
    return nodes.join(common, "host", "full")


def main_texts(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (blocks joined by blank lines, empty if none) and n_chars.

    A page that consists of nothing but its host's template keeps its text.
    """
    blocks = stored(page_blocks(pages), "page-blocks")
    # Stored, so that its size is known when the pages are joined to it: while it is small, they need not move.
    template = stored(site_boilerplate(blocks), "site-templates")
    among = lambda value, name: F.array_contains(F.coalesce(name, F.array().cast("array<bigint>")), F.xxhash64(value))
    kept = F.filter("blocks", lambda b: b["main"] | ~among(b["path"], "paths") & ~among(b["text"], "texts"))
    found = blocks.join(template, "host", "left").withColumn("kept", kept)
    rest = F.when(F.size("kept") > 0, F.col("kept")).otherwise(F.col("blocks"))
    return found.select("page_id", "url", F.array_join(F.transform(rest, lambda b: b["text"]), "\n\n").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
