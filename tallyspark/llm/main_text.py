"""Main text of web pages, by a graphical model over the tree of their blocks.

Every block is content, a frame around content, or neither. Its tag, names,
length and share of links speak for one of these, and its parent's kind makes
some likelier. Messages passed from the leaves up and from the root down give
each block's exact chance of being content. Rates are counted on labelled pages.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks the content of a labelled page, and what isn't content inside it.
MARK, UNMARK = "data-content", "data-other"

#: A quote opens a string only where a value starts; elsewhere it is a character like others.
_VALUE = r"""\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+)"""
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:{_VALUE})?+)*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page. Without an end tag, those of RAW run
#: on to the page's end, as in a browser, and the others hide nothing.
RAW = frozenset("script style textarea title".split())
HIDDEN = frozenset("audio button canvas iframe noscript object script select style svg template textarea title "
                   "video".split())
#: Ends a formula that isn't closed; all other tags in a formula are inline.
LAYOUT = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul".split())
#: An opening tag ends an open element of its group.
ENDS = {tag: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for tag in group}


class Block:
    """An element that holds text or other blocks."""

    __slots__ = ("features", "labelled", "links", "parent", "size", "tag")

    def __init__(self, tag: str, parent: int, features: list[str], labelled: bool) -> None:
        self.tag, self.parent, self.features, self.labelled = tag, parent, features, labelled
        self.size = self.links = 0


def parse(page: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """The blocks of a page, parents first, and its runs of text in page order,
    each with its block. Unclosed and stray tags are put up with."""
    blocks = [Block("page", -1, [], False)]
    open_, runs, held = [0], [], []
    depths: Counter[str] = Counter()  # open elements by tag
    endless: set[str] = set()
    links = at = 0
    formula = False

    def end_run() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            runs.append((open_[-1], text))
            blocks[open_[-1]].size += len(text)

    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start()] if tag else page[at:]
        if text:
            held.append(text)
            if links:
                blocks[open_[-1]].links += len(text.strip())
        if not tag:
            break
        at = tag.end()
        closing, name, rest = tag.groups()
        if not name:
            continue
        name = name.lower()
        formula = not closing and not rest.endswith("/") if name == "math" else formula and name not in LAYOUT
        if name in HIDDEN:
            if not closing and not rest.endswith("/") and name not in endless:
                # Another start tag before the end tag shows that this element was left open.
                end = re.compile(rf"</{'' if name in RAW else '?'}{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                if end and end[0][1] == "/":
                    at = end.end()
                elif name in RAW:
                    at = len(page)
                elif not end:
                    endless.add(name)
        elif name == "br":
            held.append(" ")
        elif formula or name in INLINE:
            links = max(0, links + (-1 if closing else 1)) if name == "a" else links
        elif name in VOID:
            end_run()
        elif closing:
            end_run()
            while depths[name]:
                last = blocks[open_.pop()].tag
                depths[last] -= 1
                if last == name:
                    break
            links = 0
        else:
            end_run()
            links = 0
            if blocks[open_[-1]].tag == "p" or blocks[open_[-1]].tag in ENDS.get(name, ()):
                depths[blocks[open_.pop()].tag] -= 1
            names = {w for found in _NAMES.findall(rest) for w in _WORD.findall("".join(found).lower())} if rest else ()
            labelled = (blocks[open_[-1]].labelled or MARK in rest) and UNMARK not in rest
            blocks.append(Block(name, open_[-1], [f"<{name}>", *sorted(names)], labelled))
            open_.append(len(blocks) - 1)
            depths[name] += 1
    end_run()
    return blocks, runs


def evidence(block: Block) -> list[str]:
    """What speaks for or against a block: tag, names, and the kind of text."""
    if not block.size:
        return block.features
    return [*block.features, f"length {min(int(math.log2(block.size)), 9) // 2}",
            f"links {min(round(3 * block.links / block.size), 3)}"]


OTHER, CONTENT, FRAME = range(3)


def kinds(blocks: list[Block]) -> list[int]:
    """What each block of a labelled page is: content, a frame around content, or other."""
    out = [CONTENT if block.labelled else OTHER for block in blocks]
    for k in range(len(blocks) - 1, 0, -1):
        if out[k] and not out[blocks[k].parent]:
            out[blocks[k].parent] = FRAME
    return out


class Model:
    """Chances counted on labelled pages: of each kind for a page's root and for
    a child of each kind of parent, and of each feature in each kind."""

    def __init__(self, pages: Iterable[str]) -> None:
        totals, first, pairs = [1.0] * 3, [1.0] * 3, [[0.2] * 3 for _ in range(3)]
        seen = [Counter(), Counter(), Counter()]
        for page in pages:
            blocks, _ = parse(page)
            found = kinds(blocks)
            first[found[0]] += 1
            for block, kind in zip(blocks, found, strict=True):
                totals[kind] += 1
                seen[kind].update(evidence(block))
                if block.parent >= 0:
                    pairs[found[block.parent]][kind] += 1
        self.first = [n / sum(first) for n in first]
        self.step = [[n / sum(row) for n in row] for row in pairs]
        self.chance = {name: [(seen[k][name] + 0.3) / totals[k] for k in range(3)] for name in set().union(*seen)}

    def marginals(self, blocks: list[Block]) -> list[float]:
        """Each block's chance of being content, given the whole tree."""
        up = []  # of the evidence at and below a block, by its kind
        for block in blocks:
            a = b = c = 1.0
            for name in evidence(block):
                if name in self.chance:
                    x, y, z = self.chance[name]
                    a, b, c = a * x, b * y, c * z
            up.append(_scaled(a, b, c))
        sent = [(1.0, 1.0, 1.0)] * len(blocks)  # what a block tells its parent
        for k in range(len(blocks) - 1, 0, -1):
            a, b, c = up[k]
            sent[k] = x, y, z = _scaled(*(row[0] * a + row[1] * b + row[2] * c for row in self.step))
            a, b, c = up[blocks[k].parent]
            up[blocks[k].parent] = _scaled(a * x, b * y, c * z)
        all_ = [_scaled(*(p * q for p, q in zip(self.first, up[0], strict=True)))] * len(blocks)
        for k in range(1, len(blocks)):
            above = [p / q for p, q in zip(all_[blocks[k].parent], sent[k], strict=True)]
            all_[k] = _scaled(*(up[k][j] * sum(above[i] * self.step[i][j] for i in range(3)) for j in range(3)))
        return [chances[CONTENT] for chances in all_]

    def text(self, page: str) -> str:
        blocks, runs = parse(page)
        chances = self.marginals(blocks)
        return " ".join(text for block, text in runs if chances[block] > 0.5)


def _scaled(a: float, b: float, c: float) -> tuple[float, float, float]:
    """To a sum of 1, with no chance quite zero."""
    total = a + b + c
    return max(a / total, 1e-60), max(b / total, 1e-60), max(c / total, 1e-60)


def labelled_pages(n: int = 1500, seed: int = 7) -> Iterator[str]:
    """Made-up pages in common layouts with their content marked, to train on."""
    draw = random.Random(seed)
    holders = ["article", "main", 'div class="content"', 'div class="post-body"', 'section class="story"',
               'div id="article-text"', 'div class="entry"', 'div class="main"', 'div class="text"', 'td', "body"]
    others = ["nav", "header", "footer", "aside", "form", *(f'div class="{x}"' for x in (
        "menu", "navigation", "sidebar", "ad", "ads", "advert", "advertisement", "banner", "cookie notice", "consent",
        "newsletter", "subscribe", "share", "social", "related", "breadcrumb", "comments", "comment", "promo", "popup",
        "login", "search", "widget", "tags", "footer", "header", "sponsored", "notice", "disclaimer", "alert", "modal")),
        'section id="comments"', 'section class="comments"', 'section class="related"', 'section class="newsletter"', 'ul class="menu"', 'div role="navigation"', 'ol class="comments"',
        'div role="banner"', 'aside class="sidebar"']

    def words(low: int, high: int) -> str:
        return " ".join(["word"] * draw.randint(low, high)) + "."

    def element(start: str, inside: str, mark: str = "") -> str:
        return f"<{start}{' ' + mark if mark else ''}>{inside}</{start.split()[0]}>"

    def other(mark: str = "") -> str:
        links = "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(draw.randint(2, 7)))
        inside = draw.choice([f"<ul>{links}</ul>", words(3, 30), f"<p>{words(4, 40)}</p>", f"<div><p>{words(4, 60)}</p></div>",
                              f"<p>{words(5, 40)}</p>" * 2, f'<h3>{words(1, 4)}</h3><ul>{links}</ul>',
                              f"<h2>{words(1, 4)}</h2><p>{words(1, 30)}</p>", f"<h3>{words(1, 4)}</h3><p>{words(1, 20)}</p>"])
        holder = draw.choice(others)
        if "header" in holder and draw.random() < 0.5:
            inside = f"<h1>{words(1, 4)}</h1>"
        return element(holder, inside, mark)

    def piece() -> str:
        return draw.choice([
            *[f"<p>{words(1, 150)}</p>"] * 6, f"<h2>{words(1, 8)}</h2>", f"<h3>{words(1, 8)}</h3>",
            f"<ul><li>{words(1, 20)}</li><li>{words(2, 20)}</li></ul>", f"<blockquote><p>{words(5, 40)}</p></blockquote>",
            f"<pre>{words(3, 30)}</pre>", f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>",
            f'<p>{words(5, 60)} <a href="/">{words(1, 4)}</a></p>', f"<div>{words(5, 80)}</div>",
            f"<figure><figcaption>{words(3, 12)}</figcaption></figure>", f"<ol><li>{words(2, 20)}</li></ol>",
            f"<p>{words(1, 3)}</p>" * draw.randint(2, 40), f"<p>{words(1, 8)}</p>" * draw.randint(2, 20),
            *[f'<ul><li><a href="/">{words(1, 8)}</a></li><li><a href="/">{words(1, 8)}</a></li></ul>'] * 2])

    for k in range(n):
        if k % 50 == 0:
            # The root of a page without tags is content itself.
            yield f"<body {MARK}>{words(1, 200)}</body>"
        pieces = [f"<h1>{words(1, 10)}</h1>"] * draw.choice([0, 1, 1]) + [piece() for _ in range(draw.randint(1, 12))]
        for _ in range(draw.choice([0, 0, 1, 1, 2])):
            pieces.insert(draw.randint(0, len(pieces)), other(UNMARK))
        holder = draw.choice(holders)
        if holder == "body":
            yield f"<html><body {MARK}>{''.join(pieces)}{other(UNMARK)}</body></html>"
            continue
        main = element(holder, "".join(pieces), MARK)
        if draw.random() < 0.4:
            main = element(draw.choice(['div class="wrapper"', 'div id="page"', "main", 'div class="container"']), main)
        before, after = ("".join(other() for _ in range(draw.randint(0, 3))) for _ in range(2))
        yield f"<html><body>{before}{main}{after}</body></html>"


def _extractor(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())],
                                             ["page_id", "url", "text"])

    return extracted


def main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Character references are decoded, white space in a block becomes one space
    and blocks are joined by one. A page that is null, empty or has no content
    gives an empty text; a page without tags is its own content.
    """
    trained = model or Model(labelled_pages())
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).mapInArrow(
        _extractor(trained), "page_id long, url string, text string")
