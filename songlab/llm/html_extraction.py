"""Extract the main text of web pages from their markup and from what a host's pages share.

Markup decides where it can: text inside the article is kept, and menus, headers, footers,
sidebars, notices, adverts, forms and comments are dropped. What markup leaves in doubt, such
as all text of a page without an article, is compared with the other pages of the host. Every
token starts a suffix of its block; equal suffix starts meet in one group, as neighbours would
in a suffix array. Runs of tokens that recur on other pages are boilerplate, and all other
tokens are kept.
"""

from __future__ import annotations

import html
import re
from itertools import groupby

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlab.llm.common import packed, quoted, unpacked, written

#: Tokens of a repeated run, and the different pages of a host that make it boilerplate.
RUN = 10
MIN_PAGES = 3

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'=]++|=\s*+"[^"]*"|=\s*+'[^']*'|["'=])*+)>""", re.DOTALL
)
#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "select", "object"}
CONTAINERS = {"article", "main", "div", "section", "nav", "header", "footer", "aside", "form", "dialog", "menu", "fieldset", "button"}
BLOCKS = CONTAINERS | {
    "address", "blockquote", "body", "center", "dd", "details", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5",
    "h6", "head", "hr", "html", "li", "ol", "p", "pre", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul", "caption",
}
SPACES = {"br", "td", "th", "img", "wbr"}
#: Elements that never hold the article, and those that may wrap a whole page.
DROPPED = {"nav", "footer", "aside", "dialog", "menu", "button"}
FORMS = {"form", "fieldset"}
#: Elements whose class, id and role say what they hold. Those of headings and links name their subject.
NAMED = CONTAINERS | {"ul", "ol", "dl", "table", "p", "figure"}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Words in such names that mark a part as something else than the article.
NOT_ARTICLE = re.compile(
    r"""ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|newsletter|subscribe|popup|modal|sidebar|menu|nav
    |navbar|navigation|breadcrumbs?|footer|masthead|comments?|disqus|reply|replies|social|share|sharing|related|widget|toolbar|pagination
    |complementary|contentinfo|search""",
    re.IGNORECASE | re.VERBOSE,
)
#: Names of parts that list other articles, or comments that are marked as articles.
OTHER_ARTICLES = re.compile(
    r"""ads?|advert|advertisement|banner|sponsored|promo|comments?|comment[-_](?:body|list)|reply|replies|related|related[-_](?:posts|articles)
    |widget|side[-_]?bar|newsletter|complementary""",
    re.IGNORECASE | re.VERBOSE,
)
#: Names that say what a page has or lacks, such as no-sidebar; they describe its layout.
LAYOUT = re.compile(r"(?:[\w-]*[-_])?(?:no|has|with|without)[-_][\w-]+", re.IGNORECASE)
#: Where text lies. ARTICLE: in the article. DOUBT: there, in a part whose name hints at something else. OPEN: nothing says.
#: WRAPPER: in a form or a part with such a hint; text of the page if it has no other. MENU: never text, but an article inside counts.
#: OTHER: never text.
ARTICLE, DOUBT, OPEN, WRAPPER, MENU, OTHER = range(6)


def zone_of(tag: str, attributes: str, outer: int) -> int:
    """Where text inside this element belongs, given where the element itself lies."""
    if outer == OTHER or tag in ("html", "body"):
        return outer
    if tag == "main":
        # Its class names describe the layout of the page.
        return ARTICLE
    if tag in DROPPED:
        return OTHER
    inside = outer in (ARTICLE, DOUBT)
    names = [name for m in NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()] if attributes and tag in NAMED else []
    if any(OTHER_ARTICLES.fullmatch(name) for name in names):
        return OTHER
    if tag == "article":
        return outer if inside else ARTICLE
    if tag in FORMS:
        return OTHER if inside else max(outer, WRAPPER)
    hints = [[bool(NOT_ARTICLE.fullmatch(word)) for word in re.split("[-_]", name)] for name in names if not LAYOUT.fullmatch(name)]
    if any(all(words) for words in hints):
        return OTHER if inside else MENU
    if not inside and (tag == "header" or any("header" in re.split("[-_]", name.lower()) for name in names)):
        return MENU
    if any(any(words) for words in hints):
        return DOUBT if inside else max(outer, WRAPPER)
    return outer


def page_blocks(page: str | None) -> list[tuple[int, str]]:
    """(zone, text) of every non-empty block in page order, character references decoded."""
    page, blocks, pieces = page or "", [], []
    stack: list[tuple[str, int]] = []
    zone, at = OPEN, 0

    def end_block() -> None:
        if text := " ".join("".join(pieces).split()):
            blocks.append((zone, text))
        pieces.clear()

    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            pieces.append(html.unescape(text) if "&" in text else text)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        closing, name, closed = tag[1], tag[2].lower(), tag[3].endswith("/")
        if name in RAW and not closing:
            if name != "svg" or not closed:
                close = re.compile(f"</{re.escape(name)}\\b[^>]*>", re.IGNORECASE).search(page, at)
                # Browsers read a script or style without an end up to the end of the page.
                at = close.end() if close else len(page) if name in ("script", "style") else at
            continue
        if name in SPACES:
            pieces.append(" ")
        if name in BLOCKS:
            end_block()
            if not closing and stack and stack[-1][0] == "p":
                stack.pop()
        if closing:
            names = [x for x, _ in stack]
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name) :]
        elif not closed:
            outer = stack[-1][1] if stack else OPEN
            inner = zone_of(name, tag[3], outer)
            if name in CONTAINERS or inner != outer:
                stack.append((name, inner))
        zone = stack[-1][1] if stack else OPEN
    end_block()
    return blocks


def hashed(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\n".join(parts).encode("utf-8", "surrogatepass")) - (1 << 63)


def run_keys(host: str, tokens: list[str]) -> list[int]:
    """The key of the run at every token of a block; a shorter block is one run."""
    return [hashed(host, *tokens[i : i + RUN]) for i in range(max(len(tokens) - RUN, 0) + 1)]


def unique_text(host: str, text: str, repeated: set[int]) -> str:
    """The block's text without the tokens that repeated runs cover."""
    tokens = text.split()
    kept, covered = [], 0
    keys = run_keys(host, tokens)
    for i, token in enumerate(tokens):
        if i < len(keys) and keys[i] in repeated:
            covered = i + RUN
        if i >= covered:
            kept.append(token)
    return " ".join(kept)


def candidate_blocks(blocks: list[tuple[int, str]]) -> list[tuple[bool, str]]:
    """(in doubt, text) of the blocks that may be text of the page.

    Those are its article, or else the larger part of what nothing, or only a form or a hint, marks as something else.
    """
    if any(zone in (ARTICLE, DOUBT) for zone, _ in blocks):
        return [(zone == DOUBT, text) for zone, text in blocks if zone in (ARTICLE, DOUBT)]
    size = {part: sum(len(text) for zone, text in blocks if zone == part) for part in (OPEN, WRAPPER)}
    return [(True, text) for zone, text in blocks if zone == max(size, key=size.get)]


PARSED = T.StructType([
    T.StructField("texts", T.ArrayType(T.StringType())), T.StructField("doubts", T.ArrayType(T.BooleanType())), T.StructField("content", T.LongType()),
    T.StructField("own_runs", T.ArrayType(T.LongType())), T.StructField("other_runs", T.ArrayType(T.LongType())),
])


@F.pandas_udf(PARSED)
def parsed_page(hosts: pd.Series, pages: pd.Series) -> pd.DataFrame:
    """The candidate blocks of each page, a hash of all its text, and the keys of all runs outside its article.

    ``own_runs`` are those of candidates in doubt. Candidates next to each other that are not in doubt come as one.
    """
    rows = []
    for host, page in zip(hosts, pages, strict=True):
        blocks = page_blocks(page)
        candidates: list[tuple[bool, str]] = []
        for doubt, group in groupby(candidate_blocks(blocks), lambda b: b[0]):
            texts = [text for _, text in group]
            candidates += [(doubt, text) for text in (texts if doubt else ["\n".join(texts)])]
        own = {k for doubt, text in candidates if doubt for k in run_keys(host, text.split())}
        others = {k for zone, text in blocks if zone != ARTICLE for k in run_keys(host, text.split())} - own
        rows.append(([t for _, t in candidates], [d for d, _ in candidates], hashed(host, *[text for _, text in blocks]), sorted(own), sorted(others)))
    return pd.DataFrame(rows, columns=PARSED.names)


@F.pandas_udf(T.StringType())
def unique_blocks(hosts: pd.Series, texts: pd.Series, doubts: pd.Series, repeated: pd.Series) -> pd.Series:
    """The blocks of each page as lines, without the repeated runs in those that are in doubt."""
    rows = []
    for host, blocks, doubtful, known in zip(hosts, texts, doubts, repeated, strict=True):
        seen = set(known) if known is not None else set()
        kept = [unique_text(host, text, seen) if doubt else text for text, doubt in zip(blocks, doubtful, strict=True)]
        rows.append("\n".join(text for text in kept if text))
    return pd.Series(rows, dtype=object)


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def extract_main_text(
    pages: DataFrame, url: str = "url", page: str = "html", min_pages: int = MIN_PAGES, carry: list[str] | None = None
) -> DataFrame:
    """The input columns ``carry``, all by default, and ``text``, the main text of every page: one line per block, empty if there is none.

    The whole page is read. White space within a block becomes one space. Null and empty pages
    have an empty text. Pages without a host are compared with each other. Pages of one host with
    the same text count as one. An input column named ``text`` is replaced. An empty table stays empty.
    """
    carried = pages.select(*[quoted(c) for c in (pages.columns if carry is None else carry)])
    host, source = host_of(F.col(url)), F.coalesce(F.col(page), F.lit(""))
    parsed = written(
        pages.select(packed(carried, "row"), host.alias("host"), parsed_page(host, source).alias("page")).select("row", "host", "page.*"), "parsed-pages"
    )
    of_kind = lambda column, doubt: F.transform(column, lambda key: F.struct(key.alias("key"), F.lit(doubt).alias("doubt")))
    keyed = parsed.select("content", F.explode(F.concat(of_kind("own_runs", True), of_kind("other_runs", False))).alias("run")).select("content", "run.*")
    runs = keyed.groupBy("key", "content").agg(F.max("doubt").alias("doubt"))
    common = runs.groupBy("key").agg(F.count(F.lit(1)).alias("pages"), F.max("doubt").alias("doubt"))
    # Only parts in doubt need their repeated runs.
    repeated = written(
        runs.filter("doubt").join(common.filter(F.col("doubt") & (F.col("pages") >= min_pages)).select("key"), "key")
        .groupBy(F.col("content").alias("of")).agg(F.collect_list("key").alias("repeated")),
        "repeated-runs",
    )
    doubtful = F.array_contains("doubts", True)
    columns = unpacked(carried, ["text"], "row")
    sure = parsed.filter(~doubtful).select(*columns, F.array_join("texts", "\n").alias("text"))
    judged = parsed.filter(doubtful).join(repeated, F.col("content") == F.col("of"), "left")
    return sure.unionAll(judged.select(*columns, unique_blocks("host", "texts", "doubts", "repeated").alias("text")))


def extract_pages(spark, folder: str) -> DataFrame:
    """The main text of every stored page and its length in code points."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, carry=["page_id", "url"]).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
