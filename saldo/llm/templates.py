"""Main text of web pages by deducing the template that pages of a host share.

Every element of a page is a token: its tag, class and id under those of its
parents.  Tokens of a host that occur equally often on each page have the same
occurrence vector and form an equivalence class.  A class belongs to the host's
template if it is found on at least half of the pages and its tokens stand in
one order on all of them, round by round.  Each template element has a slot:
the text in it that is in no template element further down.  Slots are judged
per host, and those of menus and notices are left out, by how much of their
text is links and by text that never changes.  What elements are called is a
further hint, for adverts above all, whose text changes as an article's does.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_hexdigest, xxh64_intdigest

from saldo.llm.common import short_batches, stored, text_udf

_OPENER = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][a-zA-Z0-9:-]*))")
_END_OR_QUOTE = re.compile("[>\"']")
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

# Elements that begin a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is no text of the page, whatever it looks like.
OPAQUE = {
    tag: re.compile(rf"</{tag}\s*>", re.I)
    for tag in "script style noscript textarea title template svg iframe select".split()
}
# Elements that end when a sibling begins.
CLOSED_BY_SIBLING = frozenset("p li dt dd tr td th".split())
# Elements and names of classes or ids that hold no part of an article.
OTHER_TAGS = frozenset("nav aside footer head button menu dialog".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments comentarios consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related reply "
    "replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# First words of class names that tell how a page is laid out, not what the element is: "has-sidebar".
LAYOUT_WORDS = frozenset("has with no without".split())
MAIN_TAGS = frozenset(("article", "main"))
# Token of what holds a page's outermost elements.
ROOT = "/"
# Levels of elements within each other.  Deeper ones, which only broken pages have, stand beside each other on the last level.
LEVELS = 100
# What was found in attributes lately; pages of a host repeat them.  A plain dictionary travels with the functions that use it.
_SEEN: dict[str, tuple[str, bool, bool]] = {}
SEEN_AT_MOST = 8192


def _tag_end(page: str, at: int, endless: set[int]) -> int:
    """Place of the ``>`` outside quotes that ends the tag, or -1.

    ``endless`` remembers quotes after which none comes, so no part of a page is searched again for each broken tag.
    """
    quotes = []
    while m := _END_OR_QUOTE.search(page, at):
        at = m.start()
        if m[0] == ">":
            return at
        if at in endless:
            break
        quotes.append(at)
        at = page.find(m[0], at + 1) + 1
        if not at:
            break
    endless.update(quotes)
    return -1


def _markup(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, tag and attributes of each piece of markup; comments and opaque elements have no tag.

    Takes time in proportion to the page.  A tag that never ends is text.
    """
    at, last, endless = 0, page.rfind(">"), set()
    while m := _OPENER.search(page, at):
        start, at = m.span()
        if m[0] == "<!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, False, "", ""
            continue
        end = -1 if at > last else page.find(">", at) if m[2] is None else _tag_end(page, at, endless)
        if end < 0:
            continue
        tag, attributes, at = (m[2] or "").lower(), page[at:end], end + 1
        if tag in OPAQUE and not m[1]:
            closed = OPAQUE[tag].search(page, at)
            tag, at = "", closed.end() if closed else len(page)
        yield start, at, bool(m[1]), tag, attributes


def _named(attributes: str) -> tuple[str, bool, bool]:
    """What :func:`_read_names` finds, read once for attributes that repeat."""
    if attributes not in _SEEN:
        if len(_SEEN) >= SEEN_AT_MOST:
            _SEEN.clear()
        _SEEN[attributes] = _read_names(attributes)
    return _SEEN[attributes]


def _read_names(attributes: str) -> tuple[str, bool, bool]:
    """Hash of class and id, whether they or other attributes name something beside an article, and whether the role is ``main``."""
    found: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(attributes):
        found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    classes = found.get("class", "").lower().split()
    names = [re.split(r"[^a-z0-9]+", n) for n in (*classes, *(found.get(k, "").lower() for k in ("id", "role", "aria-label")))]
    other = "hidden" in found or "hidden" in classes or any(n[0] not in LAYOUT_WORDS and not OTHER_NAMES.isdisjoint(n) for n in names)
    called = "".join(f".{found[k]}" for k in ("class", "id") if k in found)
    return called and f".{xxh32_hexdigest(called.encode('utf-8', 'surrogatepass'))}", other, found.get("role", "").lower() == "main"


class _Element:
    __slots__ = ("tag", "token", "parent", "other", "main", "size", "article")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        called, named, role_main = _named(attributes) if attributes else ("", False, False)
        self.tag = tag
        self.parent = parent
        self.main = tag in MAIN_TAGS or role_main or bool(parent and parent.main)
        self.other = named or tag in OTHER_TAGS or tag == "form" or (tag == "header" and not self.main)
        self.article = (tag in MAIN_TAGS or role_main) and not self.other
        self.size = 0
        self.token = f"{parent.token if parent else ''}/{tag}{called}"


def _set_apart(elements: list[_Element], texts: list[tuple[_Element, str, int]]) -> None:
    """Settle which elements are beside the article, with all that they hold.

    An element's name alone does not set it apart if it wraps the article: if
    it holds most of the text that is no link, counted in article elements
    where the page has any, or an article element itself.  Menus, footers and
    the like may hold teasers in article elements, so for them only size counts.
    """
    marked = any(e.main for e, _, _ in texts)
    for e, text, linked in texts:
        if e.main or not marked:
            e.size += len(text) - linked
    for e in reversed(elements[1:]):
        e.parent.size += e.size
        e.parent.article |= e.article
    for e in elements[1:]:
        wraps = e.size * 2 > elements[0].size or (e.article and e.tag not in OTHER_TAGS)
        e.other = e.parent.other or (e.other and not wraps)


def blocks(page: str) -> tuple[list[_Element], list[tuple[_Element, str, int]]]:
    """The page's elements and blocks in order.

    A block is its element, its text with white space as it is, and how many of its characters are links.
    """
    root = _Element("", "", None)
    elements, stack, out, text, linked, in_link = [root], [root], [], [], 0, False
    tokens: dict[str, str] = {}  # equal tokens are kept once

    def end_block():
        nonlocal text, linked
        if text:
            out.append((stack[-1], "".join(text), linked))
            text, linked = [], 0

    def add(raw: str):
        nonlocal linked
        if raw:
            raw = html.unescape(raw) if "&" in raw else raw
            text.append(raw)
            linked += len(raw) * in_link

    at = 0
    for start, end, closing, tag, attributes in _markup(page):
        add(page[at:start])
        at = end
        if tag == "br":
            add("\n")
        elif tag == "a":
            in_link = not closing
        elif tag in BLOCKS or tag == "button":
            end_block()
            if stack[-1].tag == "p" or (not closing and tag in CLOSED_BY_SIBLING and stack[-1].tag == tag):
                if not (closing and tag == "p"):
                    stack.pop()
            if closing:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag == tag:
                        del stack[depth:]
                        break
            elif tag != "hr":
                if len(stack) > LEVELS:
                    stack.pop()
                e = _Element(tag, attributes, stack[-1])
                e.token = tokens.setdefault(e.token, e.token)
                stack.append(e)
                elements.append(e)
    add(page[at:])
    end_block()
    _set_apart(elements, out)
    return elements, out


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without port; empty for NULL or no host."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


SLOTS = "host string, page long, token string, places array<long>, size long, linked long, main boolean, content long"


def _hash(text: str) -> int:
    return xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def page_slots(pages: DataFrame) -> DataFrame:
    """One row per page and element token: its places among the page's elements, its own text's size, links and hash.

    ``page`` is a hash of the page's text by element, so copies of a page share it.  Pages without text give no rows.
    """

    def read(batches):
        for batch in batches:
            rows, out = [], []
            for row, page in enumerate(batch.column(1).to_pylist()):
                elements, texts = blocks(page or "")
                found: dict[str, tuple[bool, list[int], list[str], list[int]]] = {}
                for place, e in enumerate(elements):
                    if not e.other:
                        found.setdefault(e.token, (e.main, [], [], []))[1].append(place)
                for e, text, linked in texts:
                    if not e.other and not text.isspace():
                        found[e.token][2].append(" ".join(text.split()))
                        found[e.token][3].append(linked)
                own = {token: "\n".join(parts) for token, (_, _, parts, _) in found.items()}
                if any(own.values()):
                    key = _hash("\0".join(f"{token}\0{text}" for token, text in own.items() if text))
                    rows += [row] * len(found)
                    out += [(key, t, places, len(own[t]), sum(linked), main, _hash(own[t])) for t, (main, places, _, linked) in found.items()]
            kinds = (pa.int64(), pa.string(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.bool_(), pa.int64())
            columns = [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *columns],
                names=["host", "page", "token", "places", "size", "linked", "main", "content"],
            )

    short_batches()
    return pages.select("host", "html").mapInArrow(read, SLOTS)


def _template(slots: DataFrame, tokens: DataFrame, support: float) -> DataFrame:
    """``host`` and ``template``: the tokens of all classes that are frequent and keep one order.

    Elements lie within each other or apart, so classes nest by the parents in their tokens.
    """
    hosts = tokens.where(F.col("token") == ROOT).select("host", F.col("pages").alias("all_pages"))
    frequent = tokens.join(hosts, "host").where(F.col("pages") >= F.col("all_pages") * support).select("host", "token", "vector")
    member = F.struct(F.element_at("places", 1).alias("first"), "token", "places")
    by_page = slots.join(frequent, ["host", "token"]).groupBy("host", "vector", "page").agg(F.array_sort(F.collect_list(member)).alias("members"))
    rounds = F.sequence(F.lit(0), F.size(F.col("members")[0]["places"]) - 1)
    by_round = F.flatten(F.transform(rounds, lambda i: F.transform("members", lambda m: F.get(m["places"], i))))
    by_page = by_page.select("host", "vector", F.xxhash64("members.token").alias("order"), (by_round == F.array_sort(by_round)).alias("in_rounds"))
    ordered = by_page.groupBy("host", "vector").agg((F.every("in_rounds") & (F.min("order") == F.max("order"))).alias("ordered"))
    kept = frequent.join(ordered.where("ordered"), ["host", "vector"])
    return kept.groupBy("host").agg(F.collect_list("token").alias("template"))


def other_slots(pages: DataFrame, support: float = 0.5, most_links: float = 0.5) -> DataFrame:
    """``host``, its ``template`` and ``dropped``: the template tokens whose slots hold no article text.

    ``pages`` has ``host`` and ``html``; copies of a page count once.  A token's
    occurrence vector over the host's pages is kept as one number, the combined
    hashes of page and count, so no vector is ever gathered.  A class may belong
    to the template if it occurs on at least ``support`` of the host's pages.
    Slots are dropped if their text is mostly links, or the same on all of two
    or more pages; in article elements only if both hold.  Where a host has only
    one page, however many copies of it, no text counts as constant.
    """
    slots = stored(page_slots(pages).dropDuplicates(["host", "page", "token"]), "slots")
    tokens = slots.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", F.size("places"))).alias("vector"), F.count("*").alias("pages"), F.sum("size").alias("size"),
        F.sum("linked").alias("linked"), F.max("main").alias("main"), (F.min("content") == F.max("content")).alias("constant"),
    )
    template = stored(_template(slots, tokens, support), "template")
    around = F.filter("template", lambda t: (F.col("token") == t) | F.startswith(F.col("token"), F.concat(t, F.lit("/"))))
    nearest = F.array_max(F.transform(around, lambda t: F.struct(F.length(t).alias("length"), t.alias("token"))))["token"]
    by_slot = tokens.join(template, "host").withColumn("slot", nearest).where(F.col("slot").isNotNull() & (F.col("size") > 0))
    judged = by_slot.groupBy("host", "slot").agg(
        (F.sum("linked") > F.sum("size") * most_links).alias("links"), F.max("main").alias("main"),
        F.every(F.col("constant") & (F.col("token") == F.col("slot")) & (F.col("pages") > 1)).alias("constant"),
    )
    other = F.when(F.col("main"), F.col("links") & F.col("constant")).otherwise(F.col("links") | F.col("constant"))
    return judged.where(other).groupBy("host").agg(F.collect_list("slot").alias("dropped")).join(template, "host")


def page_text(page: str, template: frozenset[str] = frozenset(), dropped: frozenset[str] = frozenset()) -> str:
    """The page's article blocks, joined by blank lines.

    Of what the template leaves, text outside article elements goes if these hold most of it.
    """

    def in_dropped(e: _Element | None) -> bool:
        while e and e.token not in template:
            e = e.parent
        return bool(e) and e.token in dropped

    kept = [(e, " ".join(t.split())) for e, t, _ in blocks(page)[1] if not e.other and not (dropped and in_dropped(e))]
    kept = [(e, t) for e, t in kept if t]
    if sum(len(t) for e, t in kept if e.main) * 2 > sum(len(t) for _, t in kept):
        kept = [(e, t) for e, t in kept if e.main]
    return "\n\n".join(t for _, t in kept)


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", markup: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text``: the main text of every row's whole page.

    That is the text in all slots that the host's template leaves, without
    parts whose names tell that they belong elsewhere.  If article or main
    elements hold most of it, only their text is given.  Broken and unclosed markup
    is read in time and memory that grow with the page's length; a tag that never
    ends counts as text.
    NULL and empty pages have an empty text.  Pages without a host are judged
    together.  Repeated rows are kept, extra columns ignored, and an empty
    table gives no rows.
    """
    read = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"), F.col(markup).alias("html"))
    other = stored(other_slots(read), "templates")

    @text_udf("string")
    def extract(htmls: pa.Array, template: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = zip(htmls.to_pylist(), template.to_pylist(), dropped.to_pylist())
        return pa.array([page_text(h or "", frozenset(t or ()), frozenset(d or ())) for h, t, d in rows], pa.string())

    return read.join(other, "host", "left").select("page_id", "url", extract("html", "template", "dropped").alias("text"))
