"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their DOM trees are aligned by simple tree
matching and merged into one tree per host. Blocks of text that every page has
at the same place belong to the template; places whose text varies hold the
content. Regions that are named as menus, adverts and the like never do.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.url_filter import url_host
from hirelake.llm.words import text_parts
from hirelake.operators.lineage import staged
from hirelake.sources.tables import read_table

TEMPLATE_PAGES = 10  # so many different pages must agree on a text before it counts as template
FEW_PAGES = 3  # on smaller hosts so many, if they are all of the host's pages
SAMPLE_PAGES = 32  # different pages that a place remembers, the same ones in all places
FLUSH_HOSTS = 2000  # hosts whose trees a task holds before it hands them on
HOST_PARTS = 64  # groups that the trees of one host are merged in first

DEPTH = 100  # levels of a tree; places further down count as children of the last one

# Elements that never hold main text, and class and id names that mark such regions, but never the page or its article.
ASIDE_TAGS = frozenset("head nav header footer aside button select textarea noscript template iframe svg dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header menu nav navbar "
    "navigation newsletter notice popup promo promotion related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
FRAMES = frozenset("html body main article".split())
# Elements that start and end a block of text. All others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
LISTED = frozenset("li td th tr dd dt".split())  # each ends where the next one starts
CONTAINERS = frozenset("ul ol dl table div article section form".split())  # what is open around them stays open
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Quotes only count where an attribute's value starts.
_VALUE = r"=\s*+(?:\"[^\"]*+\"?+|'[^']*+'?+|[^\s>]*+)"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|{_VALUE})*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.I | re.S
)
_ATTRIBUTE = re.compile(rf"([^\s/>=]++)(?:\s*+({_VALUE}))?+")


class Node:
    """A place in a page or template: siblings with equal tag and class are one
    place. ``pages`` has the smallest digests of the pages with this place, so
    copies count once. ``fixed`` has the digests of the texts that all of them
    have here, and ``varies`` tells whether they have others too. ``hints`` are
    the places of a page around this one, or itself, whose names contain the
    word for an aside, as in "side-menu" and "has-sidebar", and ``form`` is the
    outermost form around it."""

    __slots__ = ("key", "aside", "children", "pages", "fixed", "varies", "hints", "form")

    def __init__(self, key: str, aside: bool = False, pages: set | None = None, fixed: set | None = None, varies: bool = False, children: list | None = None):
        self.key, self.aside, self.varies = key, aside, varies
        self.pages, self.fixed, self.children = pages or set(), fixed or set(), children or []
        self.hints: tuple[Node, ...] = ()
        self.form: Node | None = None

    def pack(self) -> list:
        return [self.key, self.aside, sorted(self.pages), sorted(self.fixed), self.varies, [c.pack() for c in self.children]]

    @classmethod
    def unpack(cls, packed: list) -> Node:
        key, aside, pages, fixed, varies, children = packed
        return cls(key, aside, set(pages), set(fixed), varies, [cls.unpack(c) for c in children])

    def walk(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            yield from child.walk()


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


def names_of(attributes: str) -> set[str]:
    """The words of an element's class, id and role."""
    named = (m for m in _ATTRIBUTE.finditer(attributes) if m[2] and m[1].lower() in ("class", "id", "role"))
    return {w for m in named for w in unescape(m[2][1:].strip().strip("\"'")).lower().split()}


def parse(html: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree of a page, and its blocks of text outside of asides with the
    node that each stands in. Unclosed and truncated markup is closed.

    A form is an aside too, unless it holds more than half of the page's text:
    some sites put the whole page into one. The header of an article is part
    of the article.
    """
    root = Node("")
    stack, opened = [("", root)], Counter()
    blocks, pending, home, at = [], [], root, 0

    def end_block() -> None:
        text = " ".join(unescape("".join(pending)).split())
        pending.clear()
        if text:
            blocks.append((home, text))

    def close(depth: int) -> None:
        opened.subtract(name for name, _ in stack[depth:])
        del stack[depth:]

    for tag in _TAG.finditer(html):
        place = stack[-1][1]
        if not place.aside:
            pending.append(html[at : tag.start()])
            home = place
        at = tag.end()
        name = (tag[3] or "").lower()
        if tag[2]:
            if opened[name] > 0:
                if name in BLOCKS:
                    end_block()
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
            continue
        if name == "br":
            pending.append(" ")
        names = names_of(tag[4]) if tag[4] else set()
        aside = name in ASIDE_TAGS or name not in FRAMES and not ASIDE_NAMES.isdisjoint(names)
        if name == "header" and opened["article"] > 0:
            aside = not ASIDE_NAMES.isdisjoint(names - {"header"})
        if name not in BLOCKS:
            # Only text elements that are asides, or within one, need to know where they end.
            if name and name not in EMPTY and (aside or place.aside):
                stack.append((name, Node(name, True)))
                opened[name] += 1
            continue
        end_block()
        # A paragraph ends where the next block starts, an item at the next item.
        ends = {"p", name} if name in LISTED else {"p"}
        if any(opened[n] > 0 for n in ends):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ends:
                    close(i)
                    break
                if stack[i][0] in CONTAINERS:
                    break
        if name in EMPTY:
            continue
        words = sorted({w for n in names for w in re.split("[_-]+", n)})
        key = ".".join([name, *["-"] * aside, *(w for w in words if w.isalpha())])
        place, parent = stack[-1][1], stack[min(len(stack), DEPTH) - 1][1]
        node = next((c for c in parent.children if c.key == key and c.aside == (place.aside or aside)), None)
        if node is None:
            node = Node(key, place.aside or aside)
            node.hints = place.hints if name in FRAMES or ASIDE_NAMES.isdisjoint(words) else (*place.hints, node)
            node.form = place.form or (node if name == "form" else None)
            parent.children.append(node)
        stack.append((name, node))
        opened[name] += 1
    if not stack[-1][1].aside:
        pending.append(html[at:])
        home = stack[-1][1]
    end_block()
    sizes = Counter()
    for node, text in blocks:
        sizes[node.form] += len(text)
    blocks = [(node, text) for node, text in blocks if node.form is None or 2 * sizes[node.form] > sizes.total()]
    for node, text in blocks:
        node.fixed.add(digest(text))
    return root, blocks


def page_tree(html: str) -> Node:
    """The tree of a page, whose places know the page by its text."""
    root, blocks = parse(html)
    page = {digest("\n".join(text for _, text in blocks))}
    for node in root.walk():
        node.pages = page
    return root


def match(a: Node, b: Node) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most nodes that two trees share in order, and
    the pairs of children that are matched to reach it."""
    if a.key != b.key:
        return 0, []
    best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            both = best[i][j] + match(x, y)[0] if x.key == y.key else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], both)
    pairs, i, j = [], len(a.children), len(b.children)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1] + 1, pairs[::-1]


def merge(a: Node, b: Node) -> Node:
    """Merge tree ``b`` into ``a``: matched nodes keep the texts they share,
    others are added in order."""
    a.varies = a.varies or b.varies or a.fixed != b.fixed
    a.pages, a.fixed = a.pages | b.pages, a.fixed & b.fixed
    if len(a.pages) > SAMPLE_PAGES:
        a.pages = set(sorted(a.pages)[:SAMPLE_PAGES])
    children, done = [], [0, 0]
    for i, j in [*match(a, b)[1], (len(a.children), len(b.children))]:
        children += a.children[done[0] : i] + b.children[done[1] : j]
        if i < len(a.children) and j < len(b.children):
            children.append(merge(a.children[i], b.children[j]))
        done = [i + 1, j + 1]
    a.children = children
    return a


def settle(place: Node, parent: Node, needed: int, within: bool = True) -> None:
    """Keep the texts of a merged tree that belong to the template, which
    ``needed`` different pages must have.

    A place that less than half of its parent's pages have, with the same texts
    on all of them, is part of an article with many near copies.
    """
    within = within and (2 * len(place.pages & parent.pages) >= len(parent.pages) or any(n.varies for n in place.walk()))
    for child in place.children:
        settle(child, place, needed, within)
    if not within or len(place.pages) < needed:
        place.fixed = set()


def main_text(html: str, template: Node | None) -> str:
    """The page's blocks that are not part of the template, joined by empty
    lines. A page that the template covers whole is content. So is one that the
    template of a small host covers by half, as its few pages may be versions
    of one article.

    Without a template, regions whose names contain the word for an aside are
    left out, unless they hold half of the page's text or more.
    """
    root, blocks = parse(html)
    fixed: dict[int, set] = {}

    def align(page: Node, known: Node) -> None:
        fixed[id(page)] = known.fixed
        for i, j in match(page, known)[1]:
            align(page.children[i], known.children[j])

    if template is not None:
        align(root, template)
    else:
        sizes = Counter()
        for node, text in blocks:
            sizes.update({id(n): len(text) for n in (root, *node.hints)})
        blocks = [(node, text) for node, text in blocks if all(2 * sizes[id(n)] >= sizes[id(root)] for n in node.hints)]
    varying = [text for node, text in blocks if digest(text) not in fixed.get(id(node), ())]
    if template is not None and template.pages and 2 * sum(map(len, varying)) < sum(len(text) for _, text in blocks):
        varying = []
    return "\n\n".join(varying or [text for _, text in blocks])


def _induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the pages of each host that one task reads."""
    hosts: dict[str, Node] = {}

    def packed() -> pa.RecordBatch:
        trees = [json.dumps(t.pack()) for t in hosts.values()]
        return pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(trees, pa.string())], names=["host", "tree"])

    for part in text_parts(batches, "html"):
        for host, html in zip(part["host"].to_pylist(), part["html"].to_pylist()):
            tree = page_tree(html)
            hosts[host] = merge(hosts[host], tree) if host in hosts else tree
        if len(hosts) > FLUSH_HOSTS:
            yield packed()
            hosts.clear()
    yield packed()


def _merged(table: pa.Table) -> Node:
    tree = None
    for packed in sorted(table["tree"].to_pylist()):
        part = Node.unpack(json.loads(packed))
        tree = part if tree is None else merge(tree, part)
    return tree


def _merge_host(table: pa.Table) -> pa.Table:
    return pa.table({"host": table["host"][:1], "tree": [json.dumps(_merged(table).pack())]})


def _template(table: pa.Table) -> pa.Table:
    """The template of a host, if it has enough different pages for one. Only
    that of a small host still names its pages."""
    tree = _merged(table)
    if len(tree.pages) < FEW_PAGES:
        return pa.table({"host": table["host"][:0], "tree": pa.array([], pa.string())})
    settle(tree, tree, min(len(tree.pages), TEMPLATE_PAGES))
    few = tree.pages if len(tree.pages) < TEMPLATE_PAGES else set()
    for place in tree.walk():
        place.pages = set()
    tree.pages = few
    return pa.table({"host": table["host"][:1], "tree": [json.dumps(tree.pack())]})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Returns these ids with
    ``text``: blocks in page order with an empty line between them, character
    references decoded and white space within a block reduced to one space.
    NULL and empty pages have an empty text. Pages without a host, or of hosts
    with one or two pages, are judged by the names of their regions alone.
    """
    pages = pages.select("page_id", "url", url_host("url").alias("host"), "html")
    found = pages.where("host is not null and html is not null").select("host", "html")
    # Every task that read pages of a large host hands on a tree, so these are merged in two steps.
    trees = found.mapInArrow(_induce, "host string, tree string")
    parts = trees.groupBy("host", F.pmod(F.xxhash64("tree"), F.lit(HOST_PARTS))).applyInArrow(_merge_host, "host string, tree string")
    templates = staged(parts.groupBy("host").applyInArrow(_template, "host string, tree string"), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, Node | None] = {None: None}
        for part in text_parts(batches, "html"):
            texts = []
            for html, tree in zip(part["html"].to_pylist(), part["tree"].to_pylist()):
                if tree not in known:
                    known = {None: None, tree: Node.unpack(json.loads(tree))} if len(known) > FLUSH_HOSTS else known | {tree: Node.unpack(json.loads(tree))}
                texts.append(main_text(html, known[tree]))
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    with_tree = pages.join(templates, "host", "left").select("page_id", "url", "html", "tree")
    return with_tree.mapInArrow(extract, f"page_id {id_type}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
