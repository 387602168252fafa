"""Main text of web pages by the density of text in the page's tree."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Never part of the text, whatever their density.
SKIPPED = set(
    "head title script style noscript template iframe object svg canvas audio video map nav menu aside footer form button select "
    "textarea dialog".split()
)
NOTICE = re.compile(
    r"(^|[-_ ])(ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|side|footer|comments?|respond|disqus|"
    r"cookies?\w*|consent|notice|newsletter|subscribe|popup|modal|share|sharing|social|related|widget|toolbar|pagination)($|[-_ ])",
    re.IGNORECASE,
)
STATE = re.compile(r"^(has|no|with|without|show|hide)[-_]", re.IGNORECASE)  # says what a wrapper has, not what it is
NEVER = set("head title script style noscript template iframe object svg canvas audio video map select textarea button".split())
REST = 0.2  # of a part's text: with less than that outside, the part is the page, whatever its name
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup "
    "html li main ol p pre section summary table tbody td tfoot th thead tr ul hr".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
ENDS_P = BLOCKS - {"caption", "tbody", "td", "tfoot", "th", "thead", "tr", "html", "body", "li", "dd", "dt"}
CLOSED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "html", "article", "section", "div"}


class Node:
    __slots__ = ("tag", "skipped", "children", "parent", "chars", "tags", "linked", "links", "density", "total")

    def __init__(self, tag: str, skipped: bool, parent: Node | None):
        self.tag, self.skipped, self.parent, self.children = tag, skipped, parent, []


class Tree(HTMLParser):
    """Builds the tree, closing elements that the page leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", False, None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in ENDS_P:
            self.leave({"p"})
        elif tag in CLOSED_BY:
            self.leave(CLOSED_BY[tag])
        named = {k: v or "" for k, v in attrs}
        label = f"{named.get('class', '')} {named.get('id', '')}".strip()
        skipped = tag in SKIPPED or named.get("role", "").lower() in ROLES or "hidden" in named
        skipped = skipped or (tag not in ("article", "main") and any(NOTICE.search(x) and not STATE.match(x) for x in label.split()))
        if tag == "header":  # of the page; the header of an article holds its title
            up = self.at
            while up and up.tag not in ("article", "main"):
                up = up.parent
            skipped = skipped or up is None
        node = Node(tag, skipped, self.at)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        up = self.at
        while up and up.tag != tag:
            up = up.parent
        if up and up.parent:
            self.at = up.parent

    def leave(self, tags: set[str]) -> None:
        up = self.at
        while up and up.tag not in tags and up.tag not in SCOPES:
            up = up.parent
        if up and up.tag in tags and up.parent:
            self.at = up.parent

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)


def walk(root: Node) -> list[Node]:
    """The nodes of the tree in page order, without skipped ones."""
    found, left = [], [root]
    while left:
        node = left.pop()
        found.append(node)
        left += [x for x in reversed(node.children) if isinstance(x, Node) and not x.skipped]
    return found


def restore_wrappers(root: Node) -> None:
    """Take back the skipping of elements, such as a form around the page, that hold nearly all of its text outside links."""

    def size(node: Node) -> int:
        total, left = 0, [node]
        while left:
            x = left.pop()
            if isinstance(x, str):
                total += len(" ".join(x.split()))
            elif x is node or not (x.skipped or x.tag == "a"):
                left += x.children
        return total

    while True:
        shown, left, suspects = size(root), [root], []
        while left:
            for x in left.pop().children:
                if isinstance(x, Node) and x.tag not in NEVER:
                    (suspects if x.skipped else left).append(x)
        largest = max(suspects, key=size, default=None)
        if largest is None or shown >= REST * size(largest):
            return
        largest.skipped = False


def measure(nodes: list[Node]) -> None:
    """Characters per tag of every node, less where links hold much of them, and the sum over its children."""
    for node in reversed(nodes):
        inner = [x for x in node.children if isinstance(x, Node) and not x.skipped]
        node.chars = sum(len(" ".join(x.split())) for x in node.children if isinstance(x, str)) + sum(x.chars for x in inner)
        node.tags = sum(x.tags + 1 for x in inner)
        link = node.tag == "a"
        node.linked = node.chars if link else sum(x.linked for x in inner)
        node.links = node.tags if link else sum(x.links + (x.tag == "a") for x in inner)
    body = nodes[0]
    share = body.linked / max(body.chars, 1)
    for node in reversed(nodes):
        c, t, lc, lt = node.chars, max(node.tags, 1), max(node.linked, 1), max(node.links, 1)
        base = math.log(c / max(c - node.linked, 1) * node.linked + share * c + math.e)
        node.density = c / t * math.log(max(c / lc * t / lt, 1) + 1) / math.log(base + 1) if c else 0.0
        node.total = sum(x.density for x in node.children if isinstance(x, Node) and not x.skipped)


def main_node(nodes: list[Node]) -> Node:
    """The subtree with the greatest sum of densities, widened by what belongs to it in the elements around it.

    An article or main element around that subtree is taken whole.  Without one, the
    text is widened up to the body, and each element beside it is judged by itself;
    those that don't belong to it are marked as skipped.  The least density on the way
    from the subtree to the body is the threshold.
    """
    top = max(nodes, key=lambda x: x.total or x.density / 2)
    path = [top]
    while path[-1].parent:
        path.append(path[-1].parent)
    for node in reversed(path[1:]):
        if node.tag in ("article", "main"):
            return node
    threshold = min(x.density for x in path)
    for inner, node in zip(path, path[1:], strict=False):
        leave_out(node, inner, threshold, top.tag if top.tag in ("article", "main") else None)
    return path[-1]


def leave_out(node: Node, inner: Node, threshold: float, only: str | None) -> None:
    """Skip the children of ``node`` that don't belong to the text in its child ``inner``.

    Kept are children that reach the threshold, headings and other short blocks with
    such a child after them in their section, and short paragraphs that follow what is
    kept.  If the text has an element ``only`` of its own, just further ones are kept.
    """
    loose = any(isinstance(x, str) and x.strip() for x in node.children)
    if only:
        node.children = [x for x in node.children if isinstance(x, Node)]
    # Inline elements amid text are parts of its sentences.
    shown = [x for x in node.children if isinstance(x, Node) and not x.skipped and x.chars]
    shown = [x for x in shown if x is inner or only or not loose or x.tag in BLOCKS]
    ahead = dict.fromkeys(HEADINGS, False)  # by rank: whether dense text follows before the next heading of that rank or a higher one
    after = [False] * len(shown)
    dense = [x is inner or (x.density >= threshold and only in (None, x.tag)) for x in shown]
    for i in range(len(shown) - 1, -1, -1):
        tag = shown[i].tag if shown[i].tag in HEADINGS else HEADINGS[-1]
        after[i] = ahead[tag]
        if dense[i]:
            ahead = dict.fromkeys(HEADINGS, True)
        elif shown[i].tag in HEADINGS:
            ahead |= dict.fromkeys(HEADINGS[HEADINGS.index(tag) :], False)
    kept = False
    for x, is_dense, followed in zip(shown, dense, after, strict=True):
        short = not only and 2 * x.linked < x.chars and (followed or (kept and x.tag == "p"))
        kept = is_dense or (short and len(blocks(x)) == 1)
        x.skipped = not kept


def blocks(node: Node) -> list[str]:
    """The text of each block below ``node`` in page order, white space turned into single blanks."""
    found, current, left = [], [], [node]
    while left:
        x = left.pop()
        if isinstance(x, str):
            current.append(x)
        elif x is None:
            found.append(" ".join("".join(current).split()))
            current = []
        elif not x.skipped:
            if x.tag == "br":
                current.append(" ")
            inner = list(reversed(x.children))
            left += [None, *inner, None] if x.tag in BLOCKS else inner
    found.append(" ".join("".join(current).split()))
    return [x for x in found if x]


def main_text(html: str) -> str:
    """The page's article, one line for each block; empty if the page has no text."""
    tree = Tree()
    tree.feed(html)
    tree.close()
    restore_wrappers(tree.root)
    nodes = walk(tree.root)
    measure(nodes)
    return "\n".join(blocks(main_node(nodes)))


def extract_text(pages: DataFrame) -> DataFrame:
    """Columns ``page_id``, ``url``, ``text`` and ``n_chars`` for every page.

    ``text`` is the main text of ``html``, empty for a null or empty page or one
    without text.  Repeated rows stay, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [main_text(x.as_py()) for x in part["html"]]
                sizes = [len(x) for x in texts]
                yield pa.RecordBatch.from_pydict(
                    {"page_id": part["page_id"], "url": part["url"], "text": pa.array(texts, pa.string()), "n_chars": sizes}
                )

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")
