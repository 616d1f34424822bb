"""Main text of web pages by a tree-structured graphical model.

Every element and text block of a page is a node that is content or not. A node
shows features (its tag, what its class and id hint at, how much text and how
many links it holds), and parents and children tend to agree. Sum-product
message passing, up from the leaves and down from the root, gives each node's
exact marginal probability; blocks of text that are more likely content than not
make up the result. The probabilities are counts over pages that mark their
article themselves. In training, half of these pages hide such tags, and each gets
paragraphs, lists and tables of its own text added both inside the article and in
sidebars, forms and comments, so that the other features and the parent's belief
have to carry pages of other makes.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busgrid.llm.common import map_rows, table

#: Pages used for training, drawn evenly by hash of the url.
MAX_TRAINING_PAGES = 2000

# Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements whose text is never shown as running text.
UNSEEN = frozenset(
    "audio button canvas datalist head iframe math noscript object option script select style svg template "
    "textarea title video".split()
)
# Elements that a head can hold; any other one, or text, ends a head that was left open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Unseen elements whose inside is text, whatever tags it shows.
RAW = frozenset("iframe noscript script style template textarea title".split())
# Elements that no button or list of choices can hold, so that one left open ends before them.
SECTIONS = frozenset("article aside footer header main nav section".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)
# Elements that end an open element of these kinds, up to the given container.
ENDS_SIBLING = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
SEMANTIC = frozenset("article main nav header footer aside".split())
GROUPS = {"ul": "list", "ol": "list", "dl": "list", "li": "item", "dt": "item", "dd": "item", "section": "div"} | {
    f"h{i}": "heading" for i in range(1, 7)
}
_BOILERPLATE = re.compile(
    r"\b(ad|ads|advert\w*|banner|breadcrumb\w*|byline|comment\w*|consent|cookie\w*|copyright|disqus|footer|header|login"
    r"|masthead|menu|modal|nav\w*|newsletter|notice|pager|pagination|popup|promo\w*|recommend\w*|related|repl(y|ies)"
    r"|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscri\w*|tags?|toolbar|widget)\b"
)
_CONTENT = re.compile(r"\b(article|body|content|entry|main|post|story|text)\b")

# What is known before any page is seen, as counts of (other, content) nodes.
PRIOR = {
    "nav": (60, 0.2),
    "aside": (60, 0.2),
    "footer": (60, 0.2),
    "form": (60, 0.2),
    "header": (30, 1),
    "hint boilerplate": (200, 0.2),
    "hint content": (5, 20),
    "article": (1, 40),
    "main": (1, 40),
    "p": (5, 20),
    "heading": (5, 10),
    "links none": (50, 100),
    "links many": (50, 5),
} | {f"size {bits} text": (5, 20) for bits in range(9, 13)}
SMOOTHING = 0.5
#: Nodes assumed to agree or not with their parent: (other, other), (other, content), (content, other), (content, content).
PARENT_PRIOR = (50.0, 2.0, 10.0, 50.0)


class Node:
    __slots__ = ("children", "features", "hint", "label", "linked", "parent", "size", "tag", "text")

    def __init__(self, tag: str, parent: int, hint: str = "none", text: str = "", linked: int = 0):
        self.tag, self.parent, self.hint, self.text = tag, parent, hint, text
        self.size, self.linked = len(text), linked


class PageTree(HTMLParser):
    """Block elements and text blocks of a page, parents before children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("page", -1)]
        self.stack = [0]
        self.links, self.hidden = 0, []
        self.run: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Read ``<![...`` as browsers do, as a comment up to the next ``>``, unless it is character data."""
        if self.rawdata[i : i + 9].upper() == "<![CDATA[":
            return super().parse_marked_section(i, report)
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self.nodes.append(Node("text", self.stack[-1], text=text, linked=min(self.linked, len(text))))
        self.run, self.linked = [], 0

    def pop_to(self, tags: set[str], scope: set[str]) -> None:
        """End the innermost open element of ``tags``, unless an element of ``scope`` lies further in."""
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.nodes[self.stack[depth]].tag
            if tag in tags:
                del self.stack[depth:]
                return
            if tag in scope:
                return

    def handle_starttag(self, tag: str, attrs) -> None:
        if self.hidden and self.hidden[-1] == "head" and tag not in IN_HEAD:
            self.hidden.pop()
        if self.hidden and self.hidden[0] in ("button", "datalist", "option", "select") and tag in SECTIONS:
            self.hidden = []
        if self.hidden:
            if tag == "button":
                self.end_hidden(tag)
            if tag in UNSEEN or tag not in VOID | INLINE:
                self.hidden.append(tag)
            return
        if tag in UNSEEN:
            self.hidden.append(tag)
            return
        if tag in INLINE:
            if tag == "a":
                self.links = 1
            elif tag == "br":
                self.run.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH:
            self.pop_to({"p"}, {"td", "th", "table"})
        if tag in ENDS_SIBLING:
            self.pop_to(*ENDS_SIBLING[tag])
        names = re.sub(r"[_\-]+", " ", " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))).lower()
        hint = "none" if not names else "boilerplate" if _BOILERPLATE.search(names) else "content" if _CONTENT.search(names) else "named"
        self.nodes.append(Node(tag, self.stack[-1], hint))
        self.stack.append(len(self.nodes) - 1)

    def handle_startendtag(self, tag: str, attrs) -> None:
        if not self.hidden or self.hidden[-1] == "head":
            self.handle_starttag(tag, attrs)

    def end_hidden(self, tag: str) -> bool:
        """End the innermost open ``tag`` of the unseen part, with all in it."""
        for depth in range(len(self.hidden) - 1, -1, -1):
            if self.hidden[depth] == tag:
                del self.hidden[depth:]
                return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            around = not self.end_hidden(tag) and self.hidden[0] not in RAW and tag not in INLINE
            if not around or all(self.nodes[i].tag != tag for i in self.stack):
                return
            self.hidden = []  # the end of an element around an unseen one that was left open
        if tag == "a":
            self.links = 0
        if tag in INLINE or tag in UNSEEN:
            return
        self.end_block()
        self.pop_to({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden = []
        if not self.hidden:
            self.run.append(data)
            self.linked += self.links * len(data)


def describe(nodes: list[Node], hide_semantics: bool = False) -> list[Node]:
    """Add up texts and links from below and set the features of every node."""
    for node in reversed(nodes[1:]):
        above = nodes[node.parent]
        above.size += node.size
        above.linked += node.linked
    for node in nodes:
        tag = "div" if hide_semantics and node.tag in SEMANTIC else node.tag
        links = "none" if not node.linked else "some" if 3 * node.linked < node.size else "many"
        node.features = (
            GROUPS.get(tag, tag),
            f"hint {node.hint}",
            f"size {min(12, node.size.bit_length())} {'text' if tag == 'text' else 'element'}",
            f"links {links}",
        )
    return nodes


def label_nodes(nodes: list[Node]) -> None:
    """Label nodes by the page's own article markup."""
    for node in nodes:
        above = node.parent >= 0 and nodes[node.parent].label
        inner = node.tag in ("nav", "aside", "footer", "form") or node.hint == "boilerplate"
        node.label = not inner and (above or node.tag == "article")


class ContentModel:
    """Log potentials from counts: features by label, and labels by the parent's label."""

    def __init__(self, counts: dict[str, tuple[float, float]]):
        totals = counts.get("nodes", (0, 0))
        self.unseen = [math.log(SMOOTHING / (totals[y] + 300)) for y in (0, 1)]
        self.feature = {}
        for name in counts.keys() | PRIOR.keys():
            seen, before = counts.get(name, (0, 0)), PRIOR.get(name, (0, 0))
            self.feature[name] = tuple(
                math.log((seen[y] + before[y] + SMOOTHING) / (totals[y] + 300)) for y in (0, 1)
            )
        pairs = [counts.get(f"below {y}", (0, 0)) for y in (0, 1)]
        self.below = []
        for y in (0, 1):
            row = [pairs[y][z] + PARENT_PRIOR[2 * y + z] for z in (0, 1)]
            self.below.append([x / sum(row) for x in row])

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability to be content, by messages up to the root and back down."""
        own = []
        for node in nodes:
            a = b = 0.0
            for name in node.features:
                x, y = self.feature.get(name, self.unseen)
                a, b = a + x, b + y
            top = max(a, b)
            own.append([math.exp(a - top), math.exp(b - top)])
        (p00, p01), (p10, p11) = self.below
        up = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            a, b = own[i]
            total = a + b
            m = ((p00 * a + p01 * b) / total, (p10 * a + p11 * b) / total)
            up[i] = m
            above = own[nodes[i].parent]
            above[0] *= m[0]
            above[1] *= m[1]
            scale = above[0] + above[1]
            above[0] /= scale
            above[1] /= scale
        belief = [0.0] * len(nodes)  # the root of a page is not content itself
        for i in range(1, len(nodes)):
            q = belief[nodes[i].parent]
            # The parent's belief without what this node told it.
            off, on = (1 - q) / up[i][0], q / up[i][1]
            a, b = own[i][0] * (off * p00 + on * p10), own[i][1] * (off * p01 + on * p11)
            belief[i] = b / (a + b) if a + b else 0.0
        return belief

    def main_text(self, html: str | None) -> str:
        nodes = describe(PageTree(html or "").nodes)
        belief = self.marginals(nodes)
        return "\n".join(node.text for node, b in zip(nodes, belief, strict=True) if node.text and b > 0.5)


#: Added to training pages, outside and inside the article: tag and hint of the part, then of what holds its texts.
OUTSIDE = (
    ("aside", "none", "p"),
    ("div", "boilerplate", "p"),
    ("section", "boilerplate", "div"),
    ("form", "none", "p"),
    ("footer", "none", "p"),
    ("header", "none", "div"),
    ("div", "boilerplate", "li"),
)
INSIDE = (
    ("ul", "none", "li"),
    ("div", "named", "p"),
    ("table", "none", "td"),
    ("blockquote", "none", "p"),
    ("div", "boilerplate", "p"),
    ("section", "none", "h2"),
    ("ol", "none", "li"),
)


def add_variety(nodes: list[Node], seed: int) -> None:
    """Add parts that the page lacks, filled with its own texts."""
    texts = [node.text for node in nodes if node.text]
    places = {node.tag: i for i, node in reversed(list(enumerate(nodes)))}
    for parts, place in ((OUTSIDE, places.get("body", 0)), (INSIDE, places.get("article", 0))):
        for k in range(3):
            tag, hint, holder = parts[(seed + 2 * k) % len(parts)]
            nodes.append(Node(tag, place, hint))
            part = len(nodes) - 1
            if (seed + k) % 3 and texts:
                nodes.append(Node("h3", part))
                nodes.append(Node("text", len(nodes) - 1, text=texts[(seed + k) % len(texts)][:30]))
            for i in range(1 + (seed + k) % 3):
                text = texts[(seed + 7 * k + i) % len(texts)] if texts else ""
                text = text[: 20 << ((seed // 3 + i) % 6)]
                nodes.append(Node(holder, part))
                nodes.append(Node("text", len(nodes) - 1, text=text, linked=len(text) * ((seed + i) % 4 == 0)))


def count_page(html: str | None) -> Counter:
    """Feature and parent counts by label of one page; empty if the page doesn't mark its article."""
    nodes, seed = PageTree(html or "").nodes, zlib.crc32((html or "").encode("utf-8", "replace"))
    counts: Counter = Counter()
    if any(node.tag == "article" for node in nodes):
        add_variety(nodes, seed >> 8)
        describe(nodes, hide_semantics=seed % 2 == 0)
        label_nodes(nodes)
        for node in nodes[1:]:
            counts.update((name, node.label) for name in (*node.features, "nodes"))
            counts[f"below {int(nodes[node.parent].label)}", node.label] += 1
    return counts


def fit_content_model(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> ContentModel:
    """Count features over about ``max_pages`` pages that mark their article with its tag.

    Only the sums, one row per feature value, reach the driver. Without such
    pages the built-in prior decides alone.
    """
    marked = pages.where(F.col("html").contains("<article"))
    n = marked.count()
    share = min(1.0, max_pages / max(1, n))
    sample = marked.where(F.pmod(F.xxhash64("url", "html"), F.lit(1_000_000)) < round(1_000_000 * share))

    def make():
        def count(rows):
            total: Counter = Counter()
            for html in rows["html"]:
                total.update(count_page(html))
            return {
                "name": [name for name, _ in total],
                "other": [0 if label else c for (_, label), c in total.items()],
                "content": [c if label else 0 for (_, label), c in total.items()],
            }

        return count

    counted = map_rows(sample.select("html"), "name string, other long, content long", make)
    sums = counted.groupBy("name").agg(F.sum("other").alias("other"), F.sum("content").alias("content"))
    return ContentModel({r["name"]: (r["other"], r["content"]) for r in sums.collect()})


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow each other on lines of their own. Null or empty
    pages, and pages without main text, give an empty text. Broken markup is read
    as browsers do in the common cases: open paragraphs, list items and cells end
    where the next one starts, and a head or button left open ends where what follows
    cannot stand in it. Each row gives one row, and an empty table gives none.
    """

    def make():
        return lambda rows: {
            "page_id": rows["page_id"],
            "url": rows["url"],
            "text": [model.main_text(html) for html in rows["html"]],
        }

    return map_rows(pages.select("page_id", "url", "html"), "page_id long, url string, text string", make)


def extract_pages(spark, folder: str) -> DataFrame:
    """Main text of every page, by a model that is trained on the pages that mark their article."""
    pages = table(spark, folder, "pages")
    text = extract_main_text(pages, fit_content_model(pages))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))
