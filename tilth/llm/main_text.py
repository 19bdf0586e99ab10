"""Main text of web pages.

Markup settles most of it: text inside a declared article is content, menus,
footers, forms and the like are not.  Pages without a declared article leave
their other blocks open.  For these, runs of tokens are counted over all pages of
the host; a run that several pages share is boilerplate, and only what is unique
to a page stays.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.session import fresh_dir, read_table, ship_package

#: Tokens that a run shared by several pages has at least.
SHARED_RUN = 8
#: Runs that a task counts before it passes the counts on.
RUNS_AT_A_TIME = 500_000
#: Rows of a batch that are turned into Python strings at a time.
ROWS_AT_A_TIME = 200

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""", re.S)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCK = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "legend", "li", "main",
    "menu", "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
CONTENT = {"article", "main"}
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog", "svg", "object", "canvas", "head"}
#: Class names, ids and roles of menus, adverts, notices and the like, and of readers' comments.
MARKS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion recommendations recommended related search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
COMMENTS = set("comment comments disqus replies reply respond".split())
#: Words that may stand beside those in a name, as in ``site-header`` or ``ad-slot``.
NEUTRAL = set("area bar block bottom box container global left links list main primary right secondary section signup site slot top wrapper".split())
NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _marked(names: str) -> int:
    """2 if a name says that an element holds comments, 1 if other boilerplate, else 0.

    Only whole names count: an element ``with-sidebar`` is not a sidebar.
    """
    found = 0
    for name in names.lower().split():
        words = set(re.split("[-_]+", name)) - NEUTRAL
        if words and words <= MARKS | COMMENTS:
            found = max(found, 2 if words & COMMENTS else 1)
    return found


def blocks(page: str) -> tuple[list[str], list[str]]:
    """The text blocks of a page's declared articles, and the open ones outside.

    An article inside an element whose name marks it as boilerplate counts if the page
    has no other; one inside a boilerplate element proper, or among comments, never.
    """
    found: tuple[list[str], ...] = ([], [], [])
    parts: list[str] = []
    stack: list[tuple[str, int, int]] = []  # element, and the two states outside it
    # Content: 1 in an article, 2 in one that a marked element holds.  Dropped: 1 by name, 2 for good.
    content = dropped = 0
    at, end = 0, len(page)

    def close() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                found[content].append(text)

    while at < end:
        tag = TAG.search(page, at)
        if not dropped:
            parts.append(page[at : tag.start() if tag else end])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name in BLOCK:
            close()
        elif name == "br":
            parts.append(" ")
        if tag[1] or tag[4]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                if any(s[1:] != (content, dropped) for s in stack[depth:]):
                    close()
                content, dropped = stack[depth][1:]
                del stack[depth:]
        elif name in RAW:
            closing = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = closing.end() if closing else end
        elif name not in VOID:
            attributes = tag[3] or tag[6] or ""
            marked = _marked(" ".join(a or b or c for a, b, c in NAMING.findall(attributes))) if "=" in attributes and name not in {"html", "body"} else 0
            before = content, dropped
            if name in CONTENT and marked < 2:
                now = (2, 0) if dropped == 1 and not content else (content or 1, dropped)
            # A heading group inside an article belongs to it.
            elif name in CONTENT or name in BOILERPLATE and not (name == "header" and content):
                now = content, 2
            else:
                now = content, max(dropped, marked)
            if now != before:
                close()
            stack.append((name, *before))
            content, dropped = now
    close()
    outside, inside, held = found
    return inside or held, outside


def runs(host: str, own: list[str]) -> list[int]:
    """A 64-bit hash of the host and each run of ``SHARED_RUN`` tokens in a page's blocks."""
    tokens = " ".join(own).split(" ")
    start = hashlib.blake2b(f"{host} ".encode("utf-8", "surrogatepass"), digest_size=8)
    found = []
    for at in range(len(tokens) - SHARED_RUN + 1):
        run = start.copy()
        run.update(" ".join(tokens[at : at + SHARED_RUN]).encode("utf-8", "surrogatepass"))
        found.append(int.from_bytes(run.digest(), "little", signed=True))
    return found


def without(host: str, own: list[str], shared: set[int]) -> list[str]:
    """A page's blocks without the tokens that lie in a shared run."""
    covered: set[int] = set()
    for at, run in enumerate(runs(host, own)):
        if run in shared:
            covered.update(range(at, at + SHARED_RUN))
    at, left = 0, []
    for block in own:
        tokens = block.split(" ")
        text = " ".join(t for i, t in enumerate(tokens, at) if i not in covered)
        at += len(tokens)
        if text:
            left.append(text)
    return left


def unique_runs(pages: list[list[str]]) -> list[list[str]]:
    """Blocks of each page of one host without the runs it shares with other pages."""
    counts = Counter(run for own in pages for run in set(runs("", own)))
    shared = {run for run, n in counts.items() if n > 1}
    return [without("", own, shared) for own in pages]


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of pages that markup settles, null for others; the open blocks of every
    page; and a key of its host and these blocks."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
            rows = batch.slice(start, ROWS_AT_A_TIME)
            texts, opened, keys = [], [], []
            for host, page in zip(rows["host"].to_pylist(), rows["html"].to_pylist(), strict=True):
                inside, outside = blocks(page)
                settled = bool(inside) or not outside
                texts.append("\n".join(inside) if settled else None)
                opened.append(outside)
                keys.append(hashlib.blake2b("\n".join([host, *outside]).encode("utf-8", "surrogatepass"), digest_size=16).digest())
            columns = [rows["host"], rows["id"], rows["url"], pa.array(texts, pa.string()), pa.array(opened, pa.list_(pa.string())), pa.array(keys, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "id", "url", "text", "blocks", "page"])


def _count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """On how many pages each run occurs."""
    counts: Counter = Counter()

    def release() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["run", "n"])
        counts.clear()
        return found

    for batch in batches:
        for host, own in zip(batch["host"], batch["blocks"], strict=True):
            counts.update(set(runs(host.as_py(), own.as_py())))
            if len(counts) >= RUNS_AT_A_TIME:
                yield release()
    yield release()


def _page_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct runs of each page."""
    for batch in batches:
        for host, own, page in zip(batch["host"], batch["blocks"], batch["page"], strict=True):
            found = list(set(runs(host.as_py(), own.as_py())))
            yield pa.RecordBatch.from_arrays([pa.array([page.as_py()] * len(found), pa.binary()), pa.array(found, pa.int64())], ["page", "run"])


def _strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of pages that markup does not settle."""
    for batch in batches:
        texts = ["\n".join(without(host.as_py(), own.as_py(), set(shared.as_py() or ()))) for host, own, shared in zip(batch["host"], batch["blocks"], batch["shared"], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` of every page.

    Blocks are joined by line feeds.  Null and empty pages give an empty text; repeated
    pages are returned as often as they occur, each with the text it has alone.
    Pages are parsed once, where they lie.  Runs are counted over whole hosts, but
    dealt out by run, so a host with very many pages spreads over all tasks.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    source = pages.select(host.alias("host"), F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    kinds = {f.name: f.dataType.simpleString() for f in source.schema}
    place = fresh_dir(spark, "page-blocks")
    source.mapInArrow(_parse, f"host string, id {kinds['id']}, url {kinds['url']}, text string, blocks array<string>, page binary").write.parquet(place)
    parsed = spark.read.parquet(place)
    texts = parsed.where("text is not null").select("id", "url", "text")
    unsettled = parsed.where("text is null")
    if not unsettled.isEmpty():
        # A page that occurs twice shares nothing with itself.
        distinct = parsed.where(F.size("blocks") > 0).select("host", "blocks", "page").dropDuplicates(["page"]).select("host", "blocks")
        counts = distinct.mapInArrow(_count_runs, "run long, n long")
        shared = counts.groupBy("run").agg(F.sum("n").alias("n")).where("n > 1").select("run")
        # Pages with equal host and blocks share a key, and what is shared on them is equal too.
        found = unsettled.select("host", "blocks", "page").dropDuplicates(["page"]).mapInArrow(_page_runs, "page binary, run long").join(shared, "run").groupBy("page").agg(F.collect_set("run").alias("shared"))
        stripped = unsettled.select("host", "id", "url", "blocks", "page").join(found, "page", "left").select("host", "id", "url", "blocks", "shared")
        texts = texts.unionByName(stripped.mapInArrow(_strip, f"id {kinds['id']}, url {kinds['url']}, text string"))
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(read_table(spark, data_dir, "pages"))
