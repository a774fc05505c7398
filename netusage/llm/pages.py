"""Extract the main text of web pages with a style tree of each site.

Pages of one host are built from the same templates.  Laying their element trees
over each other gives one tree whose nodes have all the contents found at that
place.  Contents that recur from page to page (menus, notices, adverts) spread
their probability over many pages, which is a high entropy; an article's text is
new on each page.  The layouts of the elements around a place tell the same: a menu
has as many entries everywhere, an article has paragraphs of its own.  A node's
importance is one less the entropy of its contents, with that of its layouts as a
smaller part.  Branches of low importance are removed from each page, whatever they
are called.

Names add what entropy can't know, above all on hosts with few pages: elements
declared as navigation, footers, forms, adverts or comments never matter.  What a
page declares as its article is kept but for single contents that stand on most
pages of the host, such as a notice under each article.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.llm.words import bounded_batches
from netusage.session import new_work_dir
from netusage.sources.tables import read_table

#: Nodes below this importance are removed.
LEAST_IMPORTANCE = 0.4
#: Part of a node's importance that comes from the layouts around it.
LAYOUT_SHARE = 0.25
#: Single contents below this importance are removed from declared articles, if so many pages have their node.
#: Articles quote each other, so only what stands on most pages is taken for a part of the template.
LEAST_IN_ARTICLES, FEWEST_PAGES = 0.5, 5

# An attribute whose quote is never closed ends with its tag.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|head|select|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|cookies?|consent|comments?|menu|nav|navbar|navigation|sidebar|footer|breadcrumbs?"
    r"|share|social|related|newsletter|subscribe|promo|popup|modal|notice|sponsored|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names with these are numbered by page.
_NUMBERED = re.compile(r"\S*\d\S*")
# Elements that don't start a new block of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base col embed hr img input link meta param source track wbr br".split())
_NEVER = frozenset("nav footer aside form button dialog menu".split())
_ALWAYS = frozenset("article main".split())
# Elements that end where the next of them starts, if they weren't closed.
_CLOSES = {
    **dict.fromkeys("p h1 h2 h3 h4 h5 h6 div ul ol dl table section article blockquote pre hr header footer nav aside form figure main".split(), {"p"}),
    "li": {"li", "p"},
    "dt": {"dt", "dd", "p"},
    "dd": {"dt", "dd", "p"},
    "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"},
    "th": {"td", "th", "p"},
}

#: What the page itself says of a block.
NOISE, NEUTRAL, CONTENT = 0, 1, 2


def blocks(page: str) -> list[tuple[str, int, str]]:
    """The page's blocks of text in order: the style path of its element, what its names say, and the text."""
    found: list[tuple[str, int, str]] = []
    stack: list[tuple[str, str, int]] = [("", "", NEUTRAL)]
    text: list[str] = []

    def end_block() -> None:
        whole = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if whole:
            found.append((stack[-1][1], stack[-1][2], whole))

    at = 0
    for token in _TOKEN.finditer(page):
        text.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in _INLINE:
            continue
        end_block()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        while stack[-1][0] in _CLOSES.get(tag, ()):
            stack.pop()
        if tag in _EMPTY:
            continue
        _, path, says = stack[-1]
        names = " ".join(a or b or c for a, b, c in _NAME.findall(token[4])) if "=" in token[4] else ""
        if tag in _NEVER or (tag == "header" and says != CONTENT) or (names and tag not in ("html", "body") and _NOISE.search(names)):
            says = NOISE
        elif tag in _ALWAYS and says != NOISE:
            says = CONTENT
        shared = "" if tag in ("html", "body") else " ".join(_NUMBERED.sub("", names).split())
        stack.append((tag, f"{path}/{tag}" + (f".{shared}" if shared else ""), says))
    text.append(page[at:])
    end_block()
    return found


def _host() -> Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and node of its tree: a row for every different content, and one for the layout around it."""
    for batch in (part for whole in batches for part in bounded_batches(whole, "html")):
        hosts, paths, layouts, contents = [], [], [], []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            found = blocks(page or "")
            around: dict[str, list[str]] = {}
            for path, _, _ in found:
                parent, _, name = path.rpartition("/")
                around.setdefault(parent, []).append(name)
            digests = {parent: _digest(" ".join(names)) for parent, names in around.items()}
            seen = {(path, False, _digest(text)) for path, _, text in found}
            seen |= {(path, True, digests[path.rpartition("/")[0]]) for path, _, _ in found}
            for path, is_layout, content in seen:
                hosts.append(host)
                paths.append(path)
                layouts.append(is_layout)
                contents.append(content)
        columns = [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(layouts, pa.bool_()), pa.array(contents, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "path", "is_layout", "content"])


def site_style_tree(pages: DataFrame) -> DataFrame:
    """Every node that holds text, and every content that stands there on several pages.

    Rows: ``host``, ``path``, ``content`` (a hash, null in the row of the node itself),
    ``n_pages`` with the node, and ``importance`` (0 to 1).

    If a content stands on c of the m pages with its node, its entropy to the base m is
    log c / log m.  The importance of a node's contents is one less the mean over them on
    all pages, and that of its layouts likewise.  A node of a single page has importance 1.
    The importance of a single content is the share of pages that do without it.
    """
    spark = pages.sparkSession
    at = new_work_dir(spark, "style-contents")
    rows = pages.select(_host().alias("host"), "html").mapInArrow(_nodes, "host string, path string, is_layout boolean, content long")
    rows.groupBy("host", "path", "is_layout", "content").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "host", "path", "is_layout", F.when(F.col("n") >= FEWEST_PAGES, F.col("content")).alias("content")
    ).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.log(F.col("n").cast("double"))).alias("n_log")).write.parquet(at)
    counts = spark.read.schema("host string, path string, is_layout boolean, content long, n long, n_log double").parquet(at)
    mean_log = lambda kind: F.sum(F.when(kind, F.col("n_log"))) / F.sum(F.when(kind, F.col("n")))
    nodes = counts.groupBy("host", "path").agg(
        F.sum(F.when(F.col("is_layout"), F.col("n"))).alias("n_pages"),
        mean_log(~F.col("is_layout")).alias("of_contents"),
        mean_log(F.col("is_layout")).alias("of_layouts"),
    )
    mean = (1 - LAYOUT_SHARE) * F.col("of_contents") + LAYOUT_SHARE * F.col("of_layouts")
    importance = F.when(F.col("n_pages") > 1, 1 - mean / F.log(F.col("n_pages").cast("double"))).otherwise(1.0)
    whole = nodes.select("host", "path", F.lit(None).cast("long").alias("content"), "n_pages", importance.alias("importance"))
    recurring = counts.where("not is_layout and content is not null").join(nodes, ["host", "path"])
    return whole.union(recurring.select("host", "path", "content", "n_pages", (1 - F.col("n") / F.col("n_pages")).alias("importance")))


def main_texts(pages: DataFrame, least: float = LEAST_IMPORTANCE) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars``, one row for every row of ``pages``.

    White space within a block becomes one space, and blocks are joined by line ends
    in page order.  Pages that are null, empty or without main text get an empty text.
    If a page declares an article, only what stands in it counts.  An article all of
    which recurs is kept, as its pages are copies of each other.  Pages without a
    readable host in their ``url`` are treated as one site.
    """
    spark = pages.sparkSession
    at = new_work_dir(spark, "style-tree")
    # A content in this list stands on most pages with its node, so a node has few of them.
    in_article = F.col("content").isNotNull() & (F.col("importance") < LEAST_IN_ARTICLES) & (F.col("n_pages") >= FEWEST_PAGES)
    removed = site_style_tree(pages).where((F.col("content").isNull() & (F.col("importance") < least)) | in_article)
    removed.groupBy("host").agg(F.collect_set(F.struct("path", "content")).alias("low")).write.parquet(at)
    low = spark.read.schema("host string, low array<struct<path string, content long>>").parquet(at)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in bounded_batches(whole, "html")):
            texts = []
            for page, nodes in zip(batch.column("html").to_pylist(), batch.column("low").to_pylist(), strict=True):
                low_nodes = {(x["path"], x["content"]) for x in nodes or ()}
                low_paths = {path for path, content in low_nodes if content is not None}
                found = [x for x in blocks(page or "") if x[1] != NOISE]
                article = [x for x in found if x[1] == CONTENT]
                if article:
                    own = [x for x in article if x[0] not in low_paths or (x[0], _digest(x[2])) not in low_nodes]
                    kept = own or article
                else:
                    kept = [x for x in found if (x[0], None) not in low_nodes]
                texts.append("\n".join(text for _, _, text in kept))
            sizes = np.array([len(x) for x in texts], np.int64)
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(sizes)]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    named = pages.select("page_id", "url", "html", _host().alias("host")).join(low, "host", "left")
    return named.select("page_id", "url", "html", "low").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(read_table(spark, data_dir, "pages"))
