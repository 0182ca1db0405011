"""Main text of web pages, found through a wrapper inferred for each host from all of its pages."""

from __future__ import annotations

import html
import json
import re
import sys
import zlib
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldobs.llm.urls import with_host_and_path
from fieldobs.session import ship_package, work_path

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<[/!?a-z](?:[^>"']|"[^"<]*"|'[^'<]*')*+>|<[/!?a-z][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_TAG = re.compile(r"<(/?)([a-z][a-z0-9]*)", re.I)
_NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE_TAGS = frozenset(
    "head title nav header footer aside form button select dialog iframe object svg menu".split()
)
# Whole class, id and role names of page furniture, "_" read as "-".
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs cookie cookies consent footer header menu nav navbar "
    "navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget ad-banner ad-container ad-slot ad-unit adsbygoogle cookie-banner cookie-bar cookie-consent cookie-notice main-menu "
    "main-nav main-navigation nav-bar nav-links nav-menu newsletter-signup page-footer post-navigation related-articles "
    "related-posts share-buttons side-bar site-footer site-header site-nav site-navigation social-icons social-links "
    "social-share widget-area".split()
)
_REPLY_NAMES = frozenset("comment comments comment-list comment-section commentlist comments-area comment-respond".split())
# Text in these does not tell where a page's article is.
_LINK_TAGS = frozenset("a button dialog menu nav select svg title".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
_ROOTS = ("article", "main")
_NEVER_NAMED = frozenset(("html", "body", *_ROOTS, *_HEADINGS))
_NUMBER = re.compile(r"[0-9]+")
# Browsers nest elements no deeper than this and put deeper ones beside each other. So do wrappers.
WRAPPER_DEPTH = 512
# Wrappers are walked by functions that call themselves, a few calls for each level.
sys.setrecursionlimit(max(sys.getrecursionlimit(), 10 * WRAPPER_DEPTH))
_CLOSED_BY_SIBLING = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
_ENDS_PARAGRAPH = frozenset("article section div ul ol dl table pre blockquote figure h1 h2 h3 h4 h5 h6 form footer nav hr".split())


def _events(page: str) -> Iterator[tuple[str, str, str]]:
    """Texts, opened and closed elements in page order, as (kind, value, furniture).

    Furniture is told by its ``tag``, its ``name`` or as a ``reply`` of readers, and is empty for all else. Kinds are ``text``, ``open``, ``close`` and ``break``. An element's value is its tag and first class. Elements left
    open are closed with the element around them, and paragraphs, items and cells by their next sibling.
    """
    stack: list[tuple[str, str]] = []
    at = 0

    def closing(position: int) -> Iterator[tuple[str, str, str]]:
        while len(stack) > position:
            yield "close", stack.pop()[1], ""

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            yield "text", page[at : token.start()], ""
        at = token.end()
        tag = _TAG.match(token[0])
        if not tag or token[1]:
            continue
        name = tag[2].lower()
        if name in _VOID:
            if name != "wbr":
                yield "break", name, ""
            continue
        if tag[1]:
            position = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if position is not None:
                yield from closing(position)
            continue
        siblings = {"p"} if name in _ENDS_PARAGRAPH else _CLOSED_BY_SIBLING.get(name, ())
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in siblings:
                yield from closing(i)
                break
            if stack[i][0] not in _INLINE and stack[i][0] != "p":
                break
        names = [w for m in _NAMES.finditer(token[0]) for w in (m[1] or m[2] or m[3] or "").lower().replace("_", "-").split()]
        furniture = ""
        if name in _FURNITURE_TAGS:  # an article's own header has its title
            furniture = "tag" if name != "header" or not any(tag in _ROOTS for tag, _ in stack) else ""
        elif names and name not in _NEVER_NAMED:
            furniture = "reply" if not _REPLY_NAMES.isdisjoint(names) else "name" if not _FURNITURE_NAMES.isdisjoint(names) else ""
        first = next(filter(None, (_NUMBER.sub("", n).strip("-") for n in names)), "")
        value = f"{name}.{first}" if first else name
        stack.append((name, value))
        yield "open", value, furniture
    if at < len(page):
        yield "text", page[at:], ""
    yield from closing(0)


def _shown(page: str, reply: str = "reply") -> list[tuple[str, str]]:
    """The events of ``page`` as (kind, value), without furniture.

    Some pages stand as a whole in a form or in an element with a furniture name. So whatever holds the main element, or
    most of the text of a page without an article elsewhere, is no furniture. Replies do not count as text of the page, unless
    its only title is among them; then they are read again as any other named element (``reply`` is ``name``).
    """
    shown: list[tuple[str, str]] = []
    spans: list[tuple[int, int, str, int, int, int]] = []
    stack: list[tuple[int, str, bool, int, int, int]] = []
    chars = articles = mains = quiet = replies = titles = reply_titles = 0
    for kind, value, furniture in _events(page):
        if kind == "open":
            tag = value.split(".")[0]
            furniture = reply if furniture == "reply" else furniture
            silent = furniture == "reply" or tag in _LINK_TAGS
            stack.append((len(shown), furniture, silent, chars, articles, mains))
            quiet += silent
            replies += furniture == "reply"
            if tag == "h1":
                titles, reply_titles = titles + (not replies), reply_titles + bool(replies)
            if not quiet and tag in _ROOTS:
                articles += 1
                mains += tag == "main"
        shown.append((kind, value))
        if kind == "text" and not quiet:
            chars += len(value.strip())
        elif kind == "close":
            start, furniture, silent, *before = stack.pop()
            quiet -= silent
            replies -= furniture == "reply"
            if furniture:
                spans.append((start, len(shown), furniture, chars - before[0], articles - before[1], mains - before[2]))
    if reply_titles and not titles:
        return _shown(page, "name")
    for kinds in (("tag", "name", "reply"), ("tag",)):
        left, at = [], 0
        for start, end, furniture, held, inside, main in sorted(spans):
            whole = main or (2 * held > chars and inside == articles)
            if start >= at and furniture in kinds and not whole:
                left += shown[at:start]
                if shown[start][1].split(".")[0] not in _INLINE:
                    left.append(("break", ""))
                at = end
        left += shown[at:]
        if any(kind == "text" and value.strip() for kind, value in left):
            break
    return left


def _node() -> dict:
    """Part of a wrapper.

    It has the number of pages with it, whether it repeats, its constant text, a checksum of all its text (None if pages
    differ), the text's length outside and inside links, and the parts inside.
    """
    return {"pages": 1, "repeats": False, "text": None, "sum": 0, "chars": 0, "links": 0, "parts": {}}


def page_wrapper(page: str) -> dict:
    """The wrapper of a single page: its elements without furniture, repeated siblings folded into one group."""
    return _wrapper_of(_shown(page))


def _wrapper_of(shown: list[tuple[str, str]]) -> dict:
    root = _node()
    stack, links = [root], 0
    for kind, value in shown:
        if kind == "text":
            text = value.strip()
            if text:
                node = stack[-1]
                node["text"] = text if node["text"] is None else ""  # "": a text slot
                node["sum"] = zlib.crc32(text.encode("utf-8", "replace"), node["sum"])
                node["links" if links else "chars"] += len(text)
        elif kind == "break":
            continue
        elif value.split(".")[0] in _INLINE:
            if value.split(".")[0] == "a":
                links += 1 if kind == "open" else -1
        elif kind == "close":
            stack.pop()
        elif len(stack) > WRAPPER_DEPTH:
            stack.append(stack[-1])
        else:
            seen = stack[-1]["parts"].get(value)
            if seen:
                seen["repeats"] = True
            stack.append(stack[-1]["parts"].setdefault(value, _node()))
    return root


def align(a: dict, b: dict) -> dict:
    """Generalise wrapper ``a`` to also fit what ``b`` fits.

    Differing texts become slots, parts that one side lacks become optional (fewer pages than the part around them),
    and groups that repeat on either side repeat.
    """
    parts = dict(a["parts"])
    for name, part in b["parts"].items():
        parts[name] = align(parts[name], part) if name in parts else part
    return {
        "pages": a["pages"] + b["pages"], "repeats": a["repeats"] or b["repeats"],
        "text": a["text"] if a["text"] == b["text"] else "", "sum": a["sum"] if a["sum"] == b["sum"] else None,
        "chars": a["chars"] + b["chars"], "links": a["links"] + b["links"], "parts": parts,
    }


def pattern(wrapper: dict) -> str:
    """The wrapper as a regular expression over elements: ``#`` is a text slot, ``?`` optional, ``+`` repeated."""
    inside = [] if wrapper["text"] is None else [wrapper["text"] or "#"]
    for name, part in wrapper["parts"].items():
        mark = ("+" if part["repeats"] else "") + ("?" if part["pages"] < wrapper["pages"] else "")
        inside.append(f"({name} {pattern(part)}){mark}".replace(" )", ")"))
    return " ".join(inside)


def fixed_parts(wrapper: dict, path: str = "") -> list[str]:
    """Paths of the parts whose text is the same on all of several pages."""
    own = [path] if wrapper["pages"] > 1 and wrapper["sum"] and wrapper["text"] is not None else []
    return own + [x for name, part in wrapper["parts"].items() for x in fixed_parts(part, f"{path}/{name}")]


def content_root(wrapper: dict, fixed: Collection[str] | None = None) -> str:
    """The element with the whole article of a page: the article or main element, else the innermost one with all text.

    Only titles and text outside links that differs between pages count, that is, text outside the ``fixed`` parts. Where that
    is little, as on copies of one page, all text counts. An article element is passed over if the page's title stands outside it,
    or if it has neither the title nor half of the text, as a teaser. Empty if only the whole page will do.
    """
    fixed = frozenset(fixed_parts(wrapper) if fixed is None else fixed)
    sizes: dict[int, tuple[int, int, int]] = {}  # differing text, text outside links, all text
    roots: dict[str, list[dict]] = {}

    def weigh(part: dict, path: str, rooted: bool) -> tuple[int, int, int]:
        differing, plain, full = 0 if path in fixed else part["chars"], part["chars"], part["chars"] + part["links"]
        for name, inner in part["parts"].items():
            is_root = not rooted and name.split(".")[0] in _ROOTS
            a, b, c = weigh(inner, f"{path}/{name}", rooted or is_root)
            differing, plain, full = differing + a, plain + b, full + c
            if is_root and c:
                roots.setdefault(name, []).append(inner)
        sizes[id(part)] = differing, plain, full
        return sizes[id(part)]

    differing, plain, _ = weigh(wrapper, "", False)
    measure = 2 if not plain else 1 if 4 * differing < plain else 0

    def size(part: dict) -> int:
        return sizes[id(part)][measure]

    def titles(part: dict, by: int = max(measure, 1)) -> int:
        return sum(sizes[id(p)][by] if name.split(".")[0] == "h1" else titles(p, by) for name, p in part["parts"].items())

    if len(roots) == 1:
        [(name, parts)] = roots.items()
        own_title = sum(map(titles, parts))
        if own_title:
            whole = sum(titles(p, measure) for p in parts) == titles(wrapper, measure)
        else:
            whole = not titles(wrapper) and 2 * sum(map(size, parts)) >= size(wrapper)
        if whole:
            return name
    found, part = "", wrapper
    while part["parts"]:
        name = max(part["parts"], key=lambda n: (size(part["parts"][n]), n))
        inner = part["parts"][name]
        if name.split(".")[0] not in _CONTAINERS or inner["repeats"]:
            break
        if size(inner) < size(part) or titles(inner) < titles(part):
            break
        found, part = name, inner
    return found


def page_text(page: str | None, root: str) -> str:
    """Text inside the ``root`` elements of ``page``, or of all of it if it has none, without furniture.

    Character references are decoded; white space becomes one space, also between blocks; inline elements do not
    separate words.
    """
    return _text_of(_shown(page or ""), root)


def _text_of(shown: list[tuple[str, str]], root: str, fixed: Collection[str] = ()) -> str:
    """Text of the ``root`` elements. Where the page's text differs from others of its host, ``fixed`` parts before and after all
    differing text are left out: menus and legal lines around an article. An article or main element is taken whole, as are pages
    of which little differs."""
    around = frozenset(() if root.split(".")[0] in _ROOTS else fixed)
    for wanted in (root, ""):
        pieces, depth, inside = [], 0, 0
        paths = [""]
        first = last = None  # pieces with the first and last text outside fixed parts
        differing = full = 0
        for kind, value in shown:
            if kind == "text":
                if inside or not wanted:
                    size = len(value.strip())
                    full += size
                    if size and paths[-1] not in around:
                        differing += size
                        first, last = len(pieces) if first is None else first, len(pieces)
                    pieces.append(html.unescape(value))
                continue
            block = value.split(".")[0] not in _INLINE
            if kind == "open":
                depth += 1
                if not inside and value == wanted:
                    inside = depth
                if block and around:
                    paths.append(f"{paths[-1]}/{value}" if len(paths) <= WRAPPER_DEPTH else paths[-1])
            if kind == "break" or block:
                pieces.append(" ")
            if kind == "close":
                inside = inside if depth != inside else 0
                depth -= 1
                if block and around:
                    paths.pop()
        if 4 * differing >= full > 0:  # with less, the article itself is what does not change
            pieces = pieces[first : last + 1]
        text = " ".join("".join(pieces).split())
        if text or not wanted:
            return text
    return ""


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (JSON) and ``fixed`` parts of every host of ``pages`` (``host``, ``html``).

    Each task first aligns the pages it reads, so a host with most of the pages sends one wrapper per batch on.
    """

    def merged(found: dict[str, dict], host: str, wrapper: dict) -> None:
        found[host] = align(found[host], wrapper) if host in found else wrapper

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, dict] = {}
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                merged(found, host, page_wrapper(page.as_py() or ""))
            columns = [pa.array(list(found), pa.string()), pa.array(map(json.dumps, found.values()), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "wrapper"])

    def join(table: pa.Table) -> pa.Table:
        found: dict[str, dict] = {}
        for host, wrapper in zip(*(c.to_pylist() for c in table.columns), strict=True):
            merged(found, host, json.loads(wrapper))
        rows = [{"host": h, "wrapper": json.dumps(w), "fixed": fixed_parts(w)} for h, w in found.items()]
        return pa.Table.from_pylist(rows, pa.schema([("host", pa.string()), ("wrapper", pa.string()), ("fixed", pa.list_(pa.string()))]))

    ship_package(pages.sparkSession)
    parts = pages.select("host", "html").mapInArrow(read, "host string, wrapper string")
    return parts.groupBy("host").applyInArrow(join, "host string, wrapper string, fixed array<string>")


def extract_main_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the main ``text`` of every row's whole ``html``; empty for NULL or pages without text.

    The host's wrapper, inferred from all its pages, tells which text differs between them; the element with the article is
    chosen for each page, as a host can have several templates. Pages without a host share one wrapper. Repeated rows are
    read alike.
    """
    spark = pages.sparkSession
    df = with_host_and_path(pages.select(F.struct(*keep).alias("kept"), "url", "html"))
    path = work_path(spark, "wrappers")
    infer_wrappers(df).write.parquet(path)
    df = df.join(spark.read.parquet(path).select("host", "fixed"), "host").select("kept", "html", "fixed")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, fixed in zip(batch.column(1), batch.column(2), strict=True):
                shown = _shown(page.as_py() or "")
                texts.append(_text_of(shown, content_root(_wrapper_of(shown), fixed.as_py()), fixed.as_py()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["kept", "text"])

    return df.mapInArrow(read, df.select("kept", F.lit("").alias("text")).schema).select("kept.*", "text")
