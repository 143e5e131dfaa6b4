"""Main text of web pages by wrappers inferred for each host.

Pages of a host come from the same templates.  A wrapper is a union-free
regular expression over a host's token streams, kept as a tree: elements,
text slots, and marks for parts that repeat.  It is formed by aligning one
page after another; a mismatch adds a part or folds it into a repeated group.
The text measured in its slots shows which elements hold the articles, and
the texts that a slot has on most pages belong to the template.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.common import stored
from lakeworks.llm.urls import host_and_path

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr
ul""".split())
HEADING = re.compile("h[1-6]")
CELLS = {"td", "th", "br"}
VOID = {"hr", "br", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track"}
ARTICLE = {"article", "main"}
# Elements that hold no article text.
LEFT_OUT = set("nav aside footer button menu dialog head".split())
# Parts of class, id and role names of elements that seldom hold article text.
LEFT_OUT_NAMES = set("""ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment
comments consent cookie cookies disqus footer form login masthead menu modal nav navbar navigation newsletter notice
pagination popup promo related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar
widget""".split())
GROUP_WIDTH = 3
# Text of less than this share of another part's counts as minor beside it.
MINOR = 0.2
# A text belongs to the template if so many pages, and this share of those with its slot, have it.
FIXED_PAGES, FIXED_SHARE = 3, 0.5
# Texts counted in a task before it passes them on.
SEEN_TEXTS = 200_000


@dataclass
class Node:
    """An element, a text slot (``#``) or a repeated group (``+``) of a wrapper."""

    tag: str
    kids: list[Node] = field(default_factory=list)
    chars: int = 0
    repeats: bool = False

    def total(self) -> int:
        return self.chars + sum(k.total() for k in self.kids)

    def to_list(self) -> list:
        return [self.tag, self.chars, self.repeats, [k.to_list() for k in self.kids]]

    @classmethod
    def from_list(cls, parts: list) -> Node:
        tag, chars, repeats, kids = parts
        return cls(tag, [cls.from_list(k) for k in kids], chars, repeats)


# ------------------------------------------------------------------- one page


def _label(tag: str, attributes: str) -> str:
    """``tag``, followed by a dot and the telling names if it may hold no article text.

    Digits are taken out of the names, as they often number pages.
    """
    if tag in ARTICLE or tag in ("body", "html"):
        return tag
    names = {re.sub(r"[^a-z_-]+", "", name) for m in NAMES.finditer(attributes or "")
             for name in (m[1] or m[2] or m[3] or "").lower().split()
             if not LEFT_OUT_NAMES.isdisjoint(re.split(r"[^a-z]+", name))}
    return ".".join([tag, *sorted(names)]) if names else "form." if tag == "form" else tag


def read_page(html: str) -> tuple[Node, list[tuple[tuple[str, ...], int, str]]]:
    """The page's tree of block elements, and its text as ``(path, block, text)``.

    Text of LEFT_OUT elements is in neither; elements that may hold no
    article text have a dot in their label.  A block element ends an open
    paragraph, and an end tag closes everything opened after its start.
    """
    root = Node("")
    stack: list[tuple[str, Node, bool]] = [("", root, False)]
    texts, block, end = [], 0, 0

    def add(raw: str) -> None:
        if stack[-1][2] or not raw:
            return
        text = unescape(raw)
        texts.append((tuple(n[1].tag for n in stack[1:]), block, text))
        if text.strip():
            kids = stack[-1][1].kids
            if not kids or kids[-1].tag != "#":
                kids.append(Node("#"))
            kids[-1].chars += len(text)

    for token in TOKEN.finditer(html):
        add(html[end:token.start()])
        end = token.end()
        tag = (token[3] or "").lower()
        if tag in CELLS:
            add(" ")
        if tag not in BLOCKS and tag not in LEFT_OUT:
            continue
        block += 1
        if token[2]:
            at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if at:
                del stack[at:]
            continue
        if stack[-1][0] == "p":
            stack.pop()
        if tag in VOID:
            continue
        inside = any(n[0] in ARTICLE for n in stack)
        skip = stack[-1][2] or tag in LEFT_OUT or tag == "header" and not inside
        node = Node(tag if skip else _label(tag, token[4]))
        if not skip:
            stack[-1][1].kids.append(node)
        stack.append((tag, node, skip))
    add(html[end:])
    return root, texts


def judge_named(root: Node) -> dict[tuple[str, ...], bool]:
    """Path of each named element of a page, and whether it holds the page's article.

    It does if it has an ``article`` or ``main`` of some size, or most of the
    text around it, and no article worth mentioning stands beside it.  The other named
    elements are taken out of the tree.
    """
    sizes: dict[int, tuple[int, int]] = {}
    found: dict[tuple[str, ...], bool] = {}

    def measure(node: Node) -> tuple[int, int]:
        """Text in ``node``, and that of its ``article`` and ``main`` elements."""
        parts = [measure(k) for k in node.kids]
        total = node.chars + sum(p[0] for p in parts)
        sizes[id(node)] = total, total if node.tag in ARTICLE else sum(p[1] for p in parts)
        return sizes[id(node)]

    def visit(node: Node, path: tuple[str, ...], around: int, beside: int) -> None:
        """``around`` is the text of the part judged, ``beside`` that of articles outside ``node``."""
        kept = []
        beside += sum(sizes[id(k)][1] for k in node.kids)
        for kid in node.kids:
            (size, own), place = sizes[id(kid)], (*path, kid.tag)
            if "." in kid.tag:
                holds = size > 0 and beside - own <= MINOR * size and (own > MINOR * around or 2 * size > around)
                found[place] = found.get(place, False) or holds
                if not holds:
                    continue
            if kid.kids:
                visit(kid, place, size if "." in kid.tag or kid.tag in ARTICLE else around, beside - own)
            kept.append(kid)
        node.kids = kept

    visit(root, (), measure(root)[0], 0)
    return found


# ------------------------------------------------------------------- wrappers


def align(ours: list[Node], theirs: list[Node]) -> list[Node]:
    """Two sequences as one: matching parts merge, the others stay."""
    out: list[Node] = []
    matcher = SequenceMatcher(None, [n.tag for n in ours], [n.tag for n in theirs], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            out += [merge(x, y) for x, y in zip(ours[a:b], theirs[c:d])]
        else:
            out += [*ours[a:b], *theirs[c:d]]
    return fold(out)


def merge(a: Node, b: Node) -> Node:
    return Node(a.tag, align(a.kids, b.kids), a.chars + b.chars, a.repeats or b.repeats)


def fold(nodes: list[Node]) -> list[Node]:
    """Neighbouring copies of up to GROUP_WIDTH elements become one repeated part."""
    tags = lambda part: [n.tag for n in part]
    for width in range(1, GROUP_WIDTH + 1):
        out: list[Node] = []
        for node in nodes:
            out.append(node)
            last, before = out[-width:], out[-2 * width:-width]
            group = out[-width - 1] if width > 1 and len(out) > width else None
            if group and group.tag == "+" and tags(group.kids) == tags(last):
                group.kids = [merge(x, y) for x, y in zip(group.kids, last)]
                del out[-width:]
            elif tags(before) == tags(last):
                merged = [merge(x, y) for x, y in zip(before, last)]
                out[-2 * width:] = merged if width == 1 else [Node("+", merged)]
                out[-1].repeats = True
        nodes = out
    return nodes


def folded(node: Node) -> Node:
    node.kids = fold([folded(k) for k in node.kids])
    return node


def article_path(wrapper: Node) -> tuple[str, ...]:
    """Path of the element that holds the articles.

    That is the outermost ``article`` or ``main`` with text; without one, the
    search goes down from the root as long as one child has most of the text.
    """
    waiting = [((), wrapper)]
    while waiting:
        path, node = waiting.pop(0)
        if node.tag in ARTICLE and node.total():
            return path
        waiting += [((*path, k.tag) if k.tag != "+" else path, k) for k in node.kids if k.tag != "#"]
    path, node = (), wrapper
    while True:
        best = max((k for k in node.kids if k.tag != "#"), key=Node.total, default=None)
        if best is None or best.repeats or best.tag == "p" or best.total() < 0.8 * node.total() or not best.total():
            return path
        path, node = (*path, best.tag) if best.tag != "+" else path, best


def article_paths(wrapper: Node) -> list[tuple[str, ...]]:
    """The article path, then that of the template without this element, and so on."""
    def without(node: Node, path: tuple[str, ...]) -> Node:
        kids = []
        for kid in node.kids:
            if kid.tag == "+":
                kids.append(without(kid, path))
            elif kid.tag != path[0]:
                kids.append(kid)
            elif len(path) > 1:
                kids.append(without(kid, path[1:]))
        return replace(node, kids=kids)

    paths = [article_path(wrapper)]
    while paths[-1]:
        wrapper = without(wrapper, paths[-1])
        if not wrapper.total():
            break
        paths.append(article_path(wrapper))
    return paths


Text = tuple[tuple[str, ...], int, str]
Line = tuple[tuple[str, ...], str]


def page_lines(texts: list[Text]) -> list[Line]:
    """Path and text of every block with text, white space made single spaces."""
    blocks: dict[int, tuple[tuple[str, ...], list[str]]] = {}
    for path, block, text in texts:
        blocks.setdefault(block, (path, []))[1].append(text)
    lines = ((path, " ".join("".join(parts).split())) for path, parts in blocks.values())
    return [(path, line) for path, line in lines if line]


def without_left_out(lines: list[Line], holders: Collection[tuple[str, ...]]) -> list[Line]:
    """``lines`` without those in named elements, but for elements whose paths are ``holders``."""
    return [(path, line) for path, line in lines
            if all(path[:k] in holders for k, tag in enumerate(path, 1) if "." in tag)]


def article_text(texts: list[Text], path: tuple[str, ...], holders: Collection[tuple[str, ...]] = ()) -> str:
    """The blocks under ``path``, one to a line, without left-out elements."""
    return "\n".join(line for own, line in without_left_out(page_lines(texts), holders) if own[:len(path)] == path)


def slot_of(path: tuple[str, ...], line: str = "") -> int:
    """Number of a slot, or of a text in it."""
    return xxhash.xxh64_intdigest("\n".join((*path, "", line)).encode("utf-8", "surrogatepass")) >> 1


def without_template_ends(lines: list[Line], changing: Collection[Line]) -> list[Line]:
    """``lines`` without template texts before the first and after the last one that
    changes from page to page.  What stands between them is part of the
    article, such as headings that all articles share, and so are headings
    right before it."""
    places = [at for at, line in enumerate(lines) if line in changing]
    if not places:
        return []
    first = places[0]
    while first and HEADING.fullmatch(lines[first - 1][0][-1].split(".")[0] if lines[first - 1][0] else ""):
        first -= 1
    return lines[first:places[-1] + 1]


def page_text(html: str, paths: list[tuple[str, ...]], holders: set[tuple[str, ...]], fixed: Collection[int]) -> str:
    """The article of a page whose host keeps articles under one of ``paths``.

    Texts in ``fixed`` belong to the template, and are left out at both ends
    of the article.  A page with hardly any other text is a copy of other
    pages, and keeps them.  The first path counts
    that has more than a minor part of what the best one has.
    """
    tree, texts = read_page(html)
    every = page_lines(texts)

    def size(lines: list[Line], path: tuple[str, ...] = ()) -> int:
        return sum(len(line) for own, line in lines if own[:len(path)] == path)

    def choose(paths: list[tuple[str, ...]], holders: set[tuple[str, ...]]) -> tuple[str, bool]:
        lines = without_left_out(every, holders)
        changing = [x for x in lines if slot_of(*x) not in fixed] if fixed else lines
        if size(changing) < MINOR * size(lines):
            changing = lines
        sizes = [size(changing, path) for path in paths]
        best = max(sizes, default=0)
        if not best:
            return "", False
        path = next(p for p, n in zip(paths, sizes) if n >= MINOR * best)
        own = without_template_ends([x for x in lines if x[0][:len(path)] == path], set(changing))
        return "\n".join(line for _, line in own), best >= MINOR * size(changing)

    text, fits = choose(paths, holders)
    return text if fits or not every else choose(*Template.of_page(tree).articles())[0] or text


# ------------------------------------------------------------------ all pages


@dataclass
class Template:
    """A wrapper, and for each path of named elements how many pages have it
    and in how many of them it holds the article."""

    wrapper: Node
    named: dict[tuple[str, ...], tuple[int, int]]

    @classmethod
    def of_page(cls, tree: Node) -> Template:
        named = judge_named(tree)
        return cls(folded(tree), {path: (1, int(holds)) for path, holds in named.items()})

    def add(self, other: Template) -> None:
        self.wrapper = merge(self.wrapper, other.wrapper)
        for path, (pages, holding) in other.named.items():
            own = self.named.get(path, (0, 0))
            self.named[path] = own[0] + pages, own[1] + holding

    def dumps(self) -> str:
        return json.dumps([self.wrapper.to_list(), list(self.named.items())], separators=(",", ":"))

    @classmethod
    def loads(cls, text: str) -> Template:
        wrapper, named = json.loads(text)
        return cls(Node.from_list(wrapper), {tuple(path): tuple(counts) for path, counts in named})

    def holders(self) -> set[tuple[str, ...]]:
        """Named elements that hold the article on at least half of the pages that have them."""
        return {path for path, (pages, holding) in self.named.items() if 2 * holding >= pages}

    def articles(self) -> tuple[list[tuple[str, ...]], set[tuple[str, ...]]]:
        """Paths of elements with articles, the likeliest first, and the named elements to keep."""
        holders = self.holders()
        return article_paths(without_named(self.wrapper, holders)), holders


def without_named(node: Node, holders: Collection[tuple[str, ...]], path: tuple[str, ...] = ()) -> Node:
    """``node`` without the named elements that are not ``holders``."""
    kids = []
    for kid in node.kids:
        place = path if kid.tag in "#+" else (*path, kid.tag)
        if "." not in kid.tag or place in holders:
            kids.append(without_named(kid, holders, place))
    return replace(node, kids=kids)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper, articles, fixed`` from ``host, html``.

    ``articles`` is the outcome of ``Template.articles`` as JSON, and
    ``fixed`` has the numbers of texts that stand in the same slot on at
    least FIXED_PAGES pages and FIXED_SHARE of all that have the slot.  Each task
    first merges its own pages of a host, so what is shuffled and merged
    further does not grow with a host's pages; the tasks' wrappers of a host
    are merged in two steps, the first one split by task.
    """
    names = ["host", "slot", "text", "pages", "wrapper"]

    def counted(seen: Counter[tuple[str, int, int]]) -> pa.RecordBatch:
        hosts, slots, texts = zip(*seen) if seen else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), *(pa.array(x, pa.int64()) for x in (slots, texts, seen.values())),
             pa.nulls(len(seen), pa.string())], names)

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Template] = {}
        seen: Counter[tuple[str, int, int]] = Counter()
        for batch in batches:
            if len(seen) > SEEN_TEXTS:
                yield counted(seen)
                seen.clear()
            for host, html in zip(*(c.to_pylist() for c in batch.columns)):
                tree, texts = read_page(html)
                lines = page_lines(texts)
                slots = {path: slot_of(path) for path, _ in lines}
                seen.update({(host, slot, 0) for slot in slots.values()})
                seen.update({(host, slots[path], slot_of(path, line)) for path, line in lines})
                page = Template.of_page(tree)
                if host in found:
                    found[host].add(page)
                else:
                    found[host] = page
        yield counted(seen)
        none = pa.nulls(len(found), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), none, none, none,
                                          pa.array([t.dumps() for t in found.values()], pa.string())], names)

    def merged(rows: pd.DataFrame) -> Template:
        first, *others = map(Template.loads, rows["wrapper"])
        for other in others:
            first.add(other)
        return first

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": rows["host"][:1], "wrapper": [merged(rows).dumps()]})

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        template = merged(rows)
        paths, holders = template.articles()
        return pd.DataFrame({"host": rows["host"][:1], "wrapper": [template.dumps()],
                             "articles": [json.dumps([paths, sorted(holders)])]})

    partial = stored(pages.select("host", "html").mapInArrow(
        infer, "host string, slot long, text long, pages long, wrapper string"), "page-templates")
    seen = stored(partial.where("wrapper is null").groupBy("host", "slot", "text").agg(F.sum("pages").alias("pages"))
                         .where(F.col("pages") >= FIXED_PAGES), "repeated-texts")
    slots = seen.where("text = 0").select("host", "slot", F.col("pages").alias("all_pages"))
    fixed = (seen.where("text != 0").join(slots, ["host", "slot"])
                 .where(F.col("pages") >= FIXED_SHARE * F.col("all_pages"))
                 .groupBy("host").agg(F.collect_list("text").alias("fixed")))
    return (partial.where("wrapper is not null").select("host", "wrapper")
                   .withColumn("part", F.spark_partition_id() % 64)
                   .groupBy("host", "part").applyInPandas(combine, "host string, wrapper string")
                   .groupBy("host").applyInPandas(finish, "host string, wrapper string, articles string")
                   .join(fixed, "host", "left"))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """``<id>, url, text, n_chars``: the article of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, reader
    comments, scripts and styles are left out; character references are
    decoded.  Elements that only their names mark as such stay if they hold
    the article on the host's pages.  Texts that most pages of a host
    repeat in the same place are left out before and after the article, not
    within it.  Pages without a URL share a wrapper.  A page that lacks the
    element in which its host keeps articles is judged by itself.  Null or
    empty HTML gives an empty text, and an empty table an empty result;
    repeated rows are repeated, and other columns are not read.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        host_and_path(F.col(url_column))[0].alias("host"),
                        F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    wrappers = stored(host_wrappers(rows), "host-wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for html, articles, fixed in zip(*(c.to_pylist() for c in batch.columns[2:])):
                paths, holders = json.loads(articles) if articles else ((), ())
                out.append(page_text(html, [tuple(p) for p in paths], set(map(tuple, holders)), set(fixed or ())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(out, pa.string()), pa.array(map(len, out), pa.int64())],
                ["id", "url", "text", "n_chars"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.join(wrappers.select("host", "articles", "fixed"), "host", "left")
                .select("id", "url", "html", "articles", "fixed")
                .mapInArrow(extract, f"id {kind}, url string, text string, n_chars long")
                .withColumnRenamed("id", id_column))
