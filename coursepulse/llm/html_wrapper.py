"""Extract the main text of web pages by wrapper induction.

A page becomes a tree of its blocks. Pages of one host are aligned by simple tree
matching: two nodes match if their tag and class do, and their children are matched in
order. A node whose text is the same on nearly all different pages of the host belongs to
the template; nodes whose text varies are slots. The article is read from the slots;
those in menus, adverts and the like are known by their tag or class and left out.

A host's pages are dealt into groups of about ``GROUP_PAGES``, each with a template of
its own, so a host of any size is spread over many tasks and every page is aligned.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.storage import stored

GROUP_PAGES = 64
# A node is template if this share of at least so many different pages has the same text in it.
CONSTANT_SHARE, CONSTANT_PAGES = 0.9, 5

INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
SPACES = {"br", "td", "th"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BESIDE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "iframe", "object", "dialog", "menu"}
BESIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "cookie", "cookies", "consent", "disclaimer", "footer", "header", "menu", "modal", "nav", "navbar", "navigation",
                "newsletter", "notice", "notices", "popup", "promo", "promotion", "related", "share", "sharing", "sidebar", "social",
                "sponsor", "sponsored", "subscribe", "toolbar", "widget", "widgets", "discussion", "replies", "alert"}
# Last words of a name that only say what holds the part, as in 'comments-area', and first words of names that
# describe the page or the article, as in 'no-sidebar' and 'category-notices'.
HOLDERS = {"area", "bar", "block", "body", "box", "container", "content", "form", "inner", "item", "items", "link", "links", "list",
           "buttons", "outer", "posts", "section", "signup", "slot", "text", "title", "unit", "wrap", "wrapper"}
DESCRIBING = {"has", "have", "no", "not", "with", "without", "is", "hide", "show", "content", "category", "tag", "topic", "format", "type", "status"}
NEVER_BESIDE = {"html", "body", "main", "article"}
BESIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "menu", "dialog", "alert"}

DROPPED = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "svg", "textarea")}
TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/<>]*)")
REST_OF_TAG = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def names_side_part(names: str) -> bool:
    """Whether a class or id, whole or by its last part, names something that stands beside the article."""
    if BESIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names)):
        return False
    for name in names.split():
        parts = re.findall(r"[a-z]+", name)
        while len(parts) > 1 and parts[-1] in HOLDERS:
            parts.pop()
        if parts and parts[-1] in BESIDE_NAMES and (len(parts) == 1 or parts[0] not in DESCRIBING):
            return True
    return False


class Node:
    """A block: its label, its own text in pieces between its children, and what stands beside the article."""

    __slots__ = ("label", "children", "beside", "article")

    def __init__(self, label: str, beside: bool = False, article: bool = False):
        self.label, self.beside, self.article = label, beside, article
        self.children: list[Node | str] = []


def tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Each tag's start and end, whether it closes, its name in lower case and its attributes.

    Comments, scripts and the like count as one line break, with all they contain. The page is
    read once, from left to right, whatever is left open in it.
    """
    at, last, quoted = 0, page.rfind(">"), True
    while 0 <= (at := page.find("<", at)) < last:
        name = TAG_NAME.match(page, at)
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4)
            end = end + 3 if end >= 0 else len(page)
            yield at, end, False, "br", ""
        elif name:
            whole = REST_OF_TAG.match(page, name.end()) if quoted else None
            # Where a quotation mark stays open, the rest of the page is read without regard to them.
            quoted = whole is not None
            end = whole.end() if whole else page.find(">", name.end()) + 1
            kind = name[2].lower()
            if kind in DROPPED and not name[1]:
                closed = DROPPED[kind].search(page, end)
                end = closed.end() if closed else len(page)
                yield at, end, False, "br", ""
            else:
                yield at, end, bool(name[1]), kind, page[name.end():end - 1]
        elif page.startswith(("<!", "<?"), at):
            end = page.find(">", at) + 1
            yield at, end, False, "wbr", ""
        else:
            end = at + 1
        at = end


def parse(page: str | None) -> Node:
    """The page's tree of blocks. Unknown, unclosed and badly nested tags are tolerated.

    A block named like a side part isn't one if it holds the main element, or the page's
    only articles; comments and teasers are often articles too, next to the real one.
    """
    page = page or ""
    root = Node("page")
    stack, names, text, at = [root], [""], [], 0
    opened = Counter()  # how many elements of each name are open
    named: set[Node] = set()  # beside by class or id alone
    outside, held = False, []  # is an article outside of all side parts; those inside named ones, with what holds them

    def flush():
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            if block:
                stack[-1].children.append(block)
            text.clear()

    for start, end, closes, name, attributes in tags(page):
        if start > at:
            text.append(page[at:start])
        at = end
        if name in SPACES:
            text.append(" ")
            continue
        marks = {} if closes else {a[1].lower(): (a[2] or a[3] or a[4] or "").lower() for a in ATTRIBUTE.finditer(attributes)}
        main = name == "main" or marks.get("role") == "main"
        by_name = bool(marks) and names_side_part(f"{marks.get('class', '')} {marks.get('id', '')}")
        by_kind = name in BESIDE_TAGS or marks.get("role") in BESIDE_ROLES
        beside = by_kind or (by_name and not main and name not in NEVER_BESIDE)
        if name in INLINE and not beside and not (closes and opened[name]):
            continue
        flush()
        if closes:
            while opened[name]:
                stack.pop()
                opened[names[-1]] -= 1
                if names.pop() == name:
                    break
        elif name not in EMPTY:
            if name in ("p", "li") and names[-1] == name:
                opened[names.pop()] -= 1
                stack.pop()
            opened[name] += 1
            node = Node(f"{name}.{marks.get('class', '')}", beside, main or name == "article")
            if beside and not by_kind:
                named.add(node)
            if main:
                for holder in named.intersection(stack):
                    holder.beside = False
            if node.article and not beside:
                holders = [n for n in stack if n.beside]
                if not holders:
                    outside = True
                elif not by_name and named.issuperset(holders):
                    held.append((node, holders))
            stack[-1].children.append(node)
            stack.append(node)
            names.append(name)
    text.append(page[at:])
    flush()
    if not outside:
        for article, holders in held:
            article.article = False  # what stands around the holder may be the text as well
            for holder in holders:
                holder.beside = False
    return root


class Slot:
    """A node of the template, with how often each text was seen in it."""

    __slots__ = ("label", "children", "texts")

    def __init__(self, label: str):
        self.label, self.children, self.texts = label, [], Counter()


def _label(child: Node | str) -> str:
    return "" if isinstance(child, str) else child.label


def align(slots: list[Slot], children: list) -> list[tuple[int, int]]:
    """The longest in-order matching of two lists of nodes by label; equal beginnings and ends match first."""
    a, b = [s.label for s in slots], [_label(c) for c in children]
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    pairs = [(i, i) for i in range(start)] + [(len(a) - 1 - i, len(b) - 1 - i) for i in reversed(range(end))]
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not a or not b:
        return pairs
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in reversed(range(len(a))):
        for j in reversed(range(len(b))):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i] == b[j] else max(best[i + 1][j], best[i][j + 1])
    i = j = 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            pairs.append((start + i, start + j))
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return sorted(pairs)


def learn(slot: Slot, node: Node) -> None:
    """Align a page with the template; what finds no match becomes a new slot at the end."""
    open_ = [(slot, node)]
    while open_:
        slot, node = open_.pop()
        matched = dict((j, i) for i, j in align(slot.children, node.children))
        for j, child in enumerate(node.children):
            if j in matched:
                at = slot.children[matched[j]]
            else:
                at = Slot(_label(child))
                slot.children.append(at)
            if isinstance(child, str):
                at.texts[hash(child)] += 1
            else:
                open_.append((at, child))


def _nodes(tree: Node) -> Iterator[Node | str]:
    """A page's blocks and texts in page order, without what stands beside the article."""
    open_ = [tree]
    while open_:
        node = open_.pop()
        if isinstance(node, str) or not node.beside:
            yield node
            open_ += [] if isinstance(node, str) else reversed(node.children)


def blocks(tree: Node, template: Slot, pages: int) -> list[str]:
    """The article's blocks in page order, without what stands beside the article.

    All text inside the page's article elements belongs to it, even if every page of the host has it, such
    as a heading or an author's name. Without such an element, it is the text outside the template.
    """
    found = not any(isinstance(n, Node) and n.article for n in _nodes(tree))
    by_template = found and pages >= CONSTANT_PAGES
    out, open_ = [], [(tree, template if by_template else None, found)]
    while open_:
        node, slot, inside = open_.pop()
        if isinstance(node, str):
            if inside and not (slot and slot.texts[hash(node)] >= CONSTANT_SHARE * pages):
                out.append(node)
        elif not node.beside:
            matched = dict((j, i) for i, j in align(slot.children, node.children)) if slot else {}
            open_ += reversed([(child, slot.children[matched[j]] if j in matched else None, inside or node.article)
                               for j, child in enumerate(node.children)])
        elif inside and node.label.startswith("header."):
            headings = [c for c in node.children if not isinstance(c, str) and c.label[:2] in ("h1", "h2", "h3")]
            open_ += reversed([(child, None, True) for heading in headings for child in heading.children])
    return out


def extract_group(pages: list[str | None]) -> list[str]:
    """The main text of each page of one host, blocks joined by an empty line.

    Pages with the same text, whatever their scripts, comments and adverts, count once in
    the template, so copies of a page don't make its article look constant.
    """
    trees, template = [parse(p) for p in pages], Slot("page")
    different = {"\n".join(n for n in _nodes(tree) if isinstance(n, str)): tree for tree in trees}
    for tree in different.values():
        learn(template, tree)
    return ["\n\n".join(blocks(t, template, len(different))) for t in trees]


def extract_text(spark: SparkSession, pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """Replace each page's html by ``text``, the article alone.

    Returns the other columns of ``pages`` and ``text``; a column of that name is replaced.
    A null or empty page has an empty text. Pages without a url form a host of their own.
    An empty table gives an empty result.
    """
    others = [c for c in pages.columns if c not in (source, "text")]
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    keyed = pages.select(host.alias("host"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"), F.col(f"`{source}`").alias("page"))
    sizes = stored(spark, keyed.groupBy("host").agg(F.ceil(F.count("*") / GROUP_PAGES).alias("groups")).where("groups > 1"), "large-hosts")
    dealt = keyed.join(sizes, "host", "left").withColumn(
        "part", F.when(F.col("groups").isNull(), 0).otherwise(F.pmod(F.xxhash64("others"), F.col("groups"))))

    def extract(rows: pa.Table) -> pa.Table:
        return pa.table({"others": rows["others"], "text": pa.array(extract_group(rows["page"].to_pylist()), pa.string())})

    out = dealt.groupBy("host", "part").applyInArrow(extract, keyed.select("others").schema.add("text", "string"))
    return out.select(*[F.col("others").getField(c).alias(c) for c in others], "text")
