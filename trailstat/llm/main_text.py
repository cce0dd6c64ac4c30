"""Main text of web pages as the maximum-scoring contiguous region.

A page is read as a sequence of words and tags. Words score 1; tags score below zero, and what each
tag costs is learned from labelled pages, whose content element is known: tags that stand outside of
the content cost more than those within it, and the content's own border costs the most. One linear
scan finds the contiguous region with the highest score. Elements that labelled pages show to be no
part of the content (menus, adverts, footers ...) do not count as words and are left out, also within the region.
So are elements with such a name, unless they wrap the page: a part that holds more than half of all words
is left out only if its whole name says so and no content element lies in it.

Character references are decoded, white space inside a block becomes one space, and blocks are joined
in page order by line breaks. A null or empty page, and one without words, gives an empty text. Pages
that break off are read up to there; an unfinished tag is dropped.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 500
INSIDE, OUTSIDE, BORDER = 0.02, 0.3, 60.0  # costs of tags, in words

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][\w:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)|</?\Z",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"[\x20\x09-\x0D]+")

# Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements, and words in class, id and role attributes, that mark text beside the content.
BESIDE = set("aside button dialog footer form header menu nav select".split())
BESIDE_NAMES = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "login menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)


@dataclass
class Weights:
    """Costs of tags by key (element name, with its first class if any), and keys beside the content."""

    costs: dict[str, float] = field(default_factory=dict)
    beside: set[str] = field(default_factory=set)
    borders: set[str] = field(default_factory=lambda: {"article", "main"})

    def is_beside(self, name: str, attributes: str) -> float:
        """Share of a page's words up to which the element counts as beside the content."""
        if tag_key(name, attributes) in self.beside or name in BESIDE:
            return 0.5 if name == "form" else 1
        if name in self.borders or name == "body" or "=" not in attributes:
            return 0
        names = ["".join(m).lower() for m in NAMED.findall(attributes)]
        if any(not BESIDE_NAMES.isdisjoint(value.split()) for value in names):
            return 1
        return 0.5 * any(not BESIDE_NAMES.isdisjoint(re.split(r"[\s_-]+", value)) for value in names)


def tag_key(name: str, attributes: str) -> str:
    named = NAMED.search(attributes) if "=" in attributes else None
    label = "".join(filter(None, named.groups())).split() if named else []
    return f"{name}.{label[0].lower()}" if label else name


def read_page(page: str) -> list[tuple[str, str, str, str]]:
    """Tokens (text before, '' or '/', element name, attributes); comments and scripts have no name."""
    tokens, at = [], 0
    for m in MARKUP.finditer(page):
        tokens.append((page[at:m.start()], m["close"] or "", (m["name"] or "").lower(), m["attributes"] or ""))
        at = m.end()
    tokens.append((page[at:], "", "", ""))
    return tokens


def element_end(tokens: list, start: int, borders: set[str]) -> int:
    """Position of the closing tag; an element left open ends before the next content border."""
    name, depth = tokens[start][2], 0
    for i in range(start, len(tokens)):
        if tokens[i][2] == name:
            depth += -1 if tokens[i][1] else 1
            if not depth:
                return i
    for i in range(start + 1, len(tokens)):
        if tokens[i][2] in borders:
            return i - 1
    return len(tokens) - 1


def learn_weights(pages: Iterable[str], content: str = "article") -> Weights:
    """Weights from pages whose main text is their one element named ``content``.

    Outermost elements next to the content vote for being beside it, all tags for their cost.
    """
    inside, outside, beside = Counter(), Counter(), Counter()
    for page in pages:
        tokens = read_page(page)
        starts = [i for i, t in enumerate(tokens) if t[2] == content and not t[1]]
        if len(starts) != 1:
            continue
        first, last = starts[0], element_end(tokens, starts[0], set())
        i = 0
        while i < len(tokens):
            _, close, name, attributes = tokens[i]
            if first < i < last:
                inside[tag_key(name, attributes)] += 1
            elif name and i not in (first, last) and not close:
                end = element_end(tokens, i, {content})
                if tokens[end][1:3] == ("/", name) and (end < first or i > last):
                    beside[tag_key(name, attributes)] += 1
                    for _, shut, inner, more in tokens[i:end + 1]:
                        if not shut:
                            outside[tag_key(inner, more)] += 1
                    i = end
            i += 1
    costs = {key: INSIDE + OUTSIDE * outside[key] / (inside[key] + outside[key]) for key in outside | inside if key}
    return Weights(costs, {key for key, n in beside.items() if n >= 3 and inside[key] < n / 20}, {content, "main"})


def main_text(page: str | None, weights: Weights) -> str:
    tokens = read_page(page or "")
    words = [0, *accumulate(len(token[0].split()) for token in tokens)]
    borders = [0, *accumulate(token[2] in weights.borders for token in tokens)]
    # Parts of the page: text before a tag, then the tag; an element beside the content is one tag.
    parts, i = [], 0
    while i < len(tokens):
        text, close, name, attributes = tokens[i]
        cost = 0.0
        if name:
            cost = BORDER if name in weights.borders else weights.costs.get(tag_key(name, attributes), INSIDE)
            share = 0 if close else weights.is_beside(name, attributes)
            if share:
                end = element_end(tokens, i, weights.borders)
                held = words[end + 1] - words[i + 1]
                if 2 * held <= words[-1] or share == 1 and borders[end + 1] == borders[i]:
                    i = end
        parts.append((text, cost, name in BLOCKS))
        i += 1

    best = running = 0.0
    start = first = last = 0
    for i, (text, cost, _) in enumerate(parts):
        if running <= 0:
            running, start = 0.0, i
        running += len(text.split())
        if running > best:
            best, first, last = running, start, i + 1
        running -= cost

    blocks, pieces = [], []
    for text, _, ends_block in parts[first:last]:
        pieces.append(text)
        if ends_block:
            blocks.append("".join(pieces))
            pieces = []
    blocks.append("".join(pieces))
    found = (SPACE.sub(" ", html.unescape(block)).strip(" ") for block in blocks)
    return "\n".join(block for block in found if block)


def extract_main_text(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", content: str = "article") -> DataFrame:
    """``pages`` with their main text in column ``text``.

    The weights come from at most LABELLED_PAGES pages that mark their content by the element
    ``content``, the same ones in every run; without any, general costs apply.
    """
    marked = pages.filter(F.lower(F.col(html_col)).contains(f"<{content}"))
    # Only identifiers are ordered; whole pages reach the driver for the chosen ones alone.
    chosen = [row[0] for row in marked.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(LABELLED_PAGES).collect()]
    labelled = marked.filter(F.col(id_col).isin(chosen)).limit(LABELLED_PAGES)
    weights = learn_weights(row[0] for row in labelled.select(html_col).collect())

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), weights) for page in column], pa.string())

    return pages.withColumn("text", text(F.coalesce(F.col(html_col), F.lit(""))))
