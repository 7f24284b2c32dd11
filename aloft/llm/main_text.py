"""Main text of web pages by minimum-cut labelling of their text blocks.

A page becomes a graph of its text blocks. What a block's text looks like (length, links, sentences)
gives its cost of being called content or boilerplate; :func:`fit_costs` learns these costs from
pages that mark their article. Edges carry the price of different labels: a high one between a block
and the marked element that holds it (an article, a menu, an advert), a lower one between neighbours
on the page and between blocks of one parent. The cheapest labelling is a minimum cut, found with a
maximum flow. A licence line thus stays with the article around it, and on a page without any marks a
short paragraph stays with the long ones beside it, though each alone looks like a menu entry.

Odd input: null or empty html has no text; unclosed and stray tags are allowed; a page without any
content gives an empty text; the work grows in step with a page's blocks, however many. Columns of the
result replace input columns of the same names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aloft.sources.tables import read_table, table

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
#: Elements whose text is never shown or belongs to controls.
SILENT = frozenset("script style noscript template head title iframe svg object canvas audio video math select "
                   "option textarea button datalist".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold page furniture, and those that hold the text.
FURNITURE, CONTENT = frozenset("nav footer aside form menu dialog".split()), frozenset("article main".split())
#: Words in class, id and role that tell furniture, and those that tell the text.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo(?:tion)?|nav(?:bar|igation)?|menu|"
    r"side-?bar|footer|masthead|breadcrumbs?|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|"
    r"sharing|social|related|recommended|comments?|replies|respond|disqus|login|search|widget|pagination|"
    r"complementary|contentinfo|toolbar|legal|copyright|gdpr|alert)(?:$|[\s_-])", re.I)
#: Names that only tell furniture outside of an article, and names that speak of the page's make-up.
HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|top)(?:$|[\s_-])", re.I)
LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s))(?:has|with|no|without|layout)-\S+", re.I)
CONTENT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:article|story|main|content|post|entry|text|body)(?:$|[\s_-])", re.I)

#: Prices of different labels: for a block and the marked element around it, for neighbours on the page
#: and for blocks of one parent. The first outweighs all others and the text's own cost together.
MARK_PRICE, NEXT_PRICE, SIBLING_PRICE = 160, 16, 16
#: Largest cost that the text of a block can give, in the same unit: sixteenths of a logit.
MOST_TEXT_COST = 64
#: Costs are learned from about so many pages.
COST_PAGES = 4000
#: Weights of :func:`block_traits` where no pages are there to learn from: text is long, menus are links.
PLAIN_COSTS = np.array([-1.0, 1.0, -4.0, 0.0, 0.0])


@dataclass
class Element:
    """An open element: whether it makes its text furniture or content, or hides it."""

    tag: str
    number: int = 0
    furniture: bool = False
    content: bool = False
    silent: bool = False


@dataclass
class Block:
    """A stretch of text between block elements."""

    parent: int
    furniture: bool
    content: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class PageBlocks(HTMLParser):
    """Collects the text blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open, self.blocks, self.links, self.count = [Element("")], [], 0, 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.fresh = True
            if any(e.tag == "p" for e in self.open[-8:]):
                self._close("p", BLOCKS - {"p"})
            if tag in ("li", "td", "tr", "dd", "dt"):
                self._close(tag, {"ul", "ol", "table", "dl"})
        elif tag == "br" and self.blocks:
            self.handle_data(" ")
        if tag in VOID:
            return
        self.links += tag == "a"
        above = self.open[-1]
        names = LAYOUT_NAMES.sub("", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        inside = above.content or tag in CONTENT
        furniture = tag in FURNITURE or bool(names and FURNITURE_NAMES.search(names))
        furniture |= not inside and (tag == "header" or bool(names and HEADER_NAMES.search(names)))
        self.count += 1
        self.open.append(Element(
            tag, self.count, above.furniture or furniture and tag not in ("html", "body", *CONTENT),
            inside or bool(names and CONTENT_NAMES.search(names)), above.silent or tag in SILENT or hidden))

    def _close(self, tag: str, within: set[str] | frozenset[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` and all inside it, unless an element of ``within``
        stands between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.links -= sum(e.tag == "a" for e in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_endtag(self, tag: str) -> None:
        self.fresh |= tag in BLOCKS
        self._close(tag)

    def handle_data(self, data: str) -> None:
        own = self.open[-1]
        if own.silent:
            return
        if self.fresh:
            if not data.strip():
                return
            parent = next(e for e in reversed(self.open) if e.tag in BLOCKS - {"p", "li"} or not e.tag)
            self.blocks.append(Block(parent.number, own.furniture, own.content))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        self.blocks[-1].linked += len(data.strip()) * (self.links > 0)


def page_blocks(html: str | None) -> list[Block]:
    """Text blocks of a page in order, white space inside them folded."""
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in parser.blocks if b.text]


def block_traits(block: Block) -> tuple[float, ...]:
    """What the text of a block looks like: a constant, its length, the share of links, whether it ends
    as a sentence does, and how densely it is punctuated."""
    text, size = block.text, len(block.text)
    return (1.0, min(size, 400) / 100, min(block.linked / size, 1.0), float(text[-1] in ".!?\u2026\u3002"),
            min(100 * (text.count(",") + text.count(".")) / size, 5.0))


def marked_labels(blocks: list[Block]) -> list[bool | None]:
    """For each block whether the element around it is marked as content (True) or as furniture
    (False). Where a page marks its article, the rest of the page counts as furniture."""
    frame = False if any(b.content and not b.furniture for b in blocks) else None
    return [False if b.furniture else True if b.content else frame for b in blocks]


def minimum_cut(costs: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels (True: first label) with the least sum of own costs and of prices of cut edges.

    ``costs`` has for each node the cost of the first and of the second label, in whole numbers like
    the prices. An infinite cost fixes a label; edges to such nodes become costs of their neighbours.
    Every other node that gains by the first label sends its gain to the nearest nodes that lose by
    it. A search that finds none has found nodes that keep the first label, and no later search
    enters them. So long pages are searched near each node only.
    """
    fixed = {i: second == float("inf") for i, (first, second) in enumerate(costs) if float("inf") in (first, second)}
    gain = [0 if i in fixed else second - first for i, (first, second) in enumerate(costs)]
    rest: list[dict[int, float]] = [{} for _ in costs]
    for a, b, price in edges:
        if a in fixed or b in fixed:
            for node, other in ((a, b), (b, a)):
                if node not in fixed:
                    gain[node] += price if fixed[other] else -price
        else:
            rest[a][b] = rest[a].get(b, 0) + price
            rest[b][a] = rest[b].get(a, 0) + price
    kept = [fixed.get(i, False) for i in range(len(costs))]
    for start in range(len(costs)):
        while gain[start] > 0 and not kept[start]:
            came, queue, end = {start: start}, [start], None
            for at in queue:
                for to, room in rest[at].items():
                    if room > 0 and to not in came and not kept[to]:
                        came[to] = at
                        queue.append(to)
                        if gain[to] < 0:
                            end = to
                            break
                if end is not None:
                    break
            if end is None:
                for node in queue:
                    kept[node] = True
                break
            path, at = [], end
            while at != start:
                path.append((came[at], at))
                at = came[at]
            flow = min(gain[start], -gain[end], *(rest[a][b] for a, b in path))
            for a, b in path:
                rest[a][b] -= flow
                rest[b][a] += flow
            gain[start] -= flow
            gain[end] += flow
    return kept


def page_graph(blocks: list[Block], weights: np.ndarray) -> tuple[list[tuple[float, float]], list[tuple[int, int, float]]]:
    """Costs and edges of a page's blocks, followed by one node for marked content and one for marked
    furniture."""
    logits = np.array([block_traits(b) for b in blocks]) @ weights
    gains = np.clip(np.rint(16 * logits), -MOST_TEXT_COST, MOST_TEXT_COST).astype(int).tolist()
    costs: list[tuple[float, float]] = [(max(0, -g), max(0, g)) for g in gains]
    content, furniture = len(blocks), len(blocks) + 1
    costs += [(0, float("inf")), (float("inf"), 0)]
    edges: list[tuple[int, int, float]] = [(i, i + 1, NEXT_PRICE) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, (block, label) in enumerate(zip(blocks, marked_labels(blocks), strict=True)):
        if label is not None:
            edges.append((i, content if label else furniture, MARK_PRICE))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING_PRICE))
        last[block.parent] = i
    return costs, edges


def main_text(html: str | None, weights: np.ndarray = PLAIN_COSTS) -> str:
    """Content blocks of a page, in order, with an empty line between them."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    labels = minimum_cut(*page_graph(blocks, weights))
    return "\n\n".join(b.text for b, content in zip(blocks, labels[: len(blocks)], strict=True) if content)


def label_moments(pages: Iterator[str | None]) -> np.ndarray:
    """Sums of the products of all pairs of traits, for marked furniture and marked content. Each page
    weighs the same, however many blocks it has."""
    size = len(PLAIN_COSTS)
    moments = np.zeros((2, size, size))
    for html in pages:
        blocks = page_blocks(html)
        labels = marked_labels(blocks)
        for label in (False, True):
            rows = np.array([block_traits(b) for b, own in zip(blocks, labels, strict=True) if own is label])
            if len(rows):
                moments[int(label)] += rows.T @ rows / len(rows)
    return moments


def weights_of(moments: np.ndarray) -> np.ndarray:
    """Linear discriminant between content and furniture; :data:`PLAIN_COSTS` if either is missing."""
    n = moments[:, 0, 0]
    if not n.all():
        return PLAIN_COSTS
    means = moments[:, 0, 1:] / n[:, None]
    spread = sum(m[1:, 1:] / k - np.outer(mean, mean) for m, k, mean in zip(moments, n, means, strict=True)) / 2
    slope = np.linalg.solve(spread + 0.01 * np.eye(len(spread)), means[1] - means[0])
    return np.concatenate([[-slope @ means.sum(0) / 2], slope])


def fit_costs(pages: DataFrame, html_col: str = "html", most: int = COST_PAGES) -> np.ndarray:
    """Weights of a block's traits, learned from about ``most`` of the pages, drawn at random. Only sums
    reach the driver."""
    share = most / max(pages.count(), 1)
    drawn = pages.select(F.col(html_col).alias("html"))
    drawn = drawn if share >= 1 else drawn.sample(share, seed=5)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = label_moments(batch["html"]).ravel()
            yield pd.DataFrame({"i": np.arange(len(sums)), "part": sums})

    sums = drawn.mapInPandas(gather, "i long, part double").groupBy("i").agg(F.sum("part").alias("part"))
    parts, size = sums.toPandas().sort_values("i")["part"].to_numpy(), len(PLAIN_COSTS)
    return weights_of(parts.reshape(2, size, size)) if len(parts) else PLAIN_COSTS


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text", weights: np.ndarray = PLAIN_COSTS
) -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``; ``weights`` come from :func:`fit_costs`."""
    @F.pandas_udf(StringType())
    def texts(html: pd.Series) -> pd.Series:
        return html.map(lambda page: main_text(page, weights))

    return pages.withColumn(text_col, texts(F.col(html_col)))


def text_length(text: Column) -> Column:
    """Number of code points."""
    return F.length(text).cast("long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, table(sf_dir, "pages"), ["page_id", "url", "html"])
    return extract_main_text(pages, weights=fit_costs(pages)).select("page_id", "url", "text", text_length(F.col("text")).alias("n_chars"))
