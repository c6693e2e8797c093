"""Main text of web pages, by the style tree of their site.

The element trees of a host's pages are merged: elements with the same path of
tags, classes and ids are one node.  A node's importance is the mean entropy,
over the pages that have it, of its content and of its presentation (the
elements in it), scaled to 0 for a branch that is the same everywhere and 1 for
one that always differs.  Branches of low importance are the site's frame and
are removed, as are those that say themselves what they are (navigation,
footers, adverts, comments).  Within an article only branches with a class or
id can be removed, so copies of an article on one host keep their text.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.link_trust import host_and_path
from tidelog.llm.saved import saved

#: A branch is removed below this importance, if at least this many different
#: pages of the host have it.
LOW, PAGES = 0.3, 8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br img wbr".split())
_MAIN = {"article", "main"}
#: Never a part of the frame, whatever their class is.
_WHOLE = {"html", "body", *_MAIN}
_FRAME = set("nav footer aside form menu dialog button select head".split())
#: An opening tag ends an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in a class, id or role that name a part of the frame.
_NAMES = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pager"
    " pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split())
#: A name with one of these says what a part has or allows, not what it is: has-sidebar, comments-open.
_STATES = set("has with no not without is open closed allow allowed enabled disabled on off".split())


@dataclass(eq=False)
class Element:
    tag: str
    path: int
    parent: Element | None
    named: bool = False
    frame: bool = False
    holds_main: bool = False
    in_main: bool = False
    inside: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)


def _open(tag: str, attributes: str, parent: Element) -> Element:
    names, label, hidden = set(), tag, False
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        value, name = "".join(values).lower(), name.lower()
        hidden |= name == "hidden" or name == "aria-hidden" and value == "true"
        if name in ("class", "id", "role"):
            for words in map(set, map(re.compile("[a-z]+").findall, value.split())):
                names |= words & _NAMES if not words & _STATES else set()
            label += f" {name}={re.sub(r'[0-9]+', '0', value)}"
    in_main = parent.in_main or tag in _MAIN
    frame = tag in _FRAME or tag == "header" and not in_main or bool(names - ({"header"} if in_main else set()))
    parent.inside.append(label)
    return Element(tag, xxhash.xxh64_intdigest(label, parent.path), parent, label != tag,
                   hidden or frame and tag not in _WHOLE, in_main=in_main)


def parse(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The page's elements, and its blocks of text with the innermost element that
    holds all of each: a marked word does not speak for its paragraph."""
    top = Element("", 0, None)
    elements, blocks, open_, words = [], [], [top], []
    at = 0

    def end_block() -> None:
        nonlocal owner
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            blocks.append((owner, text))
        words.clear()
        owner = None

    def add(text: str) -> None:
        nonlocal owner
        if text and not text.isspace():
            if owner is None:
                owner = open_[-1]
            while owner not in open_:
                owner = owner.parent
        words.append(text)

    owner = None
    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            end_block()
        elif tag == "br":
            words.append(" ")
        if token[2]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k].tag == tag:
                    del open_[k:]
                    break
                if tag in _INLINE and open_[k].tag not in _INLINE:
                    break
            continue
        if tag in _EMPTY:
            continue
        ends = _ENDS.get(tag) or (set() if tag in _INLINE else {"p"})
        for k in range(len(open_) - 1, 0, -1):
            if open_[k].tag in ends:
                del open_[k:]
                break
            if open_[k].tag not in _INLINE and open_[k].tag != "p":
                break
        element = _open(tag, token[4], open_[-1])
        elements.append(element)
        open_.append(element)
        if tag in _MAIN and not any(e.frame for e in open_[1:]):
            for outer in open_:
                outer.holds_main = True
    add(page[at:])
    end_block()
    return elements, blocks


def _above(element: Element | None):
    while element is not None:
        yield element
        element = element.parent


def main_text(page: str, low: frozenset[int] | set[int]) -> str:
    """The blocks outside the frame and outside the ``low`` branches, joined by
    an empty line; only those in an article, if the page has one."""
    elements, blocks = parse(page)
    within = any(e.tag in _MAIN and e.holds_main for e in elements)
    kept = []
    for element, text in blocks:
        line = list(_above(element))
        if within and not any(e.tag in _MAIN for e in line):
            continue
        if not any(not e.holds_main and (e.frame or e.path in low and _can_go(e)) or e.tag == "head" for e in line):
            kept.append(text)
    return "\n\n".join(kept)


def _can_go(e: Element) -> bool:
    return not e.holds_main and e.tag not in ("", "html", "body") and (e.named or not e.in_main and e.tag not in ("p", "h1", "h2", "h3"))


def _branches(batches):
    for batch in batches:
        rows = []
        for host, digest, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            elements, blocks = parse(page.as_py())
            whole = xxhash.xxh64_intdigest("\n".join(t for _, t in blocks)) - (1 << 63)
            for element, text in blocks:
                for e in _above(element):
                    e.text.append(text)
            merged: dict[int, tuple[list[str], list[str]]] = {}
            for e in elements:
                if _can_go(e) and not any(o.frame for o in _above(e)):
                    content, presentation = merged.setdefault(e.path, ([], []))
                    content += e.text
                    presentation += e.inside
            for path, parts in merged.items():
                rows.append((host, digest, path - (1 << 63), *(xxhash.xxh64_intdigest("\n".join(p)) - (1 << 63) for p in parts), whole))
        columns = zip(*rows) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string() if k == 0 else pa.int64()) for k, c in enumerate(columns)],
            ["host", "digest", "node", "content", "presentation", "page"])


def frame_nodes(pages: DataFrame) -> DataFrame:
    """``host, digest, nodes``: which nodes of low importance in its host's style
    tree each of ``pages (host, digest, html)`` has; pages without any are left out."""
    found = saved(pages.mapInArrow(_branches, "host string, digest bigint, node bigint, content bigint, presentation bigint, page bigint"))
    seen = found.drop("digest").distinct()
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in ("content", "presentation"))))
    counted = seen.select("host", "node", kinds.alias("entry")).groupBy("host", "node", "entry").agg(F.count("*").alias("n"))
    entropy = F.try_divide(F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n"), F.log(F.sum("n")))
    spread = counted.groupBy("host", "node", "entry.kind").agg(entropy.alias("entropy"), F.sum("n").alias("n"))
    nodes = spread.groupBy("host", "node").agg(F.avg("entropy").alias("importance"), F.max("n").alias("n"))
    low = nodes.where((F.col("n") >= PAGES) & (F.col("importance") < LOW)).select("host", "node")
    return found.select("host", "digest", "node").join(low, ["host", "node"]).groupBy("host", "digest").agg(F.collect_set("node").alias("nodes"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages (page_id, url,
    html)``.  The text is empty for NULL and empty html and where nothing but a
    frame is left; pages without a host form one site."""
    host = host_and_path(F.col("url"))[0]
    pages = pages.select("page_id", "url", host.alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.xxhash64("html"))
    nodes = frame_nodes(pages.select("host", "digest", "html"))
    schema = pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")

    def run(batches):
        for batch in batches:
            found = [main_text(page.as_py(), {n + (1 << 63) for n in low.as_py() or ()}) for page, low in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.join(nodes, ["host", "digest"], "left").select("page_id", "url", "html", "nodes").mapInArrow(run, schema)


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every one of the ``pages``."""
    return extract(spark.read.parquet(f"{sf_dir}/pages.parquet"))
