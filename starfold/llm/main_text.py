"""Main text of web pages: blocks labelled by a minimum cut between content and boilerplate."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.markup import HEADINGS, Block, Element, text_blocks

# Elements that surround an article. An article within the first kind belongs to it.
ASIDES = frozenset("nav footer aside button menu dialog".split())
CONTENT_ELEMENTS = frozenset("article main".split())

# Words in class, id and role that speak of boilerplate, of articles, and of neither.
BOILERPLATE_WORDS = re.compile(
    "ads?|advert(?:s|isements?|ising)?|alerts?|announcements?|aside|banners?|breadcrumbs?|comments?|commenting|consent|cookies?|"
    "copyright|disclaimer|discussion|disqus|feedback|footer|form|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|"
    "newsletter|notices?|notifications?|pager|pagination|paywall|popup|privacy|promo(?:tion|ted)?s?|recommended|related|repl(?:y|ies)|"
    "respond|responses|search|shar(?:e|ing)|sidebar|signup|social|sponsor(?:s|ed)?|subscri(?:be|ption)|toolbar|warning|widgets?")
CONTENT_WORDS = frozenset("article articlebody body content entry main post story text".split())
WRAPPER_WORDS = frozenset("container inner layout outer page wrap wrapper".split())
PLAIN_WORDS = WRAPPER_WORDS | frozenset(
    "area articles bar big block bottom bottomline box button buttons center col column fixed global group holder icons item items "
    "large left line link links list message messages module news panel policy posts primary region right row secondary section site "
    "slot small stories sub thread top unit us user zone".split())
COMPOUND = re.compile(f"(?:{'|'.join(sorted(PLAIN_WORDS))})?(?:{BOILERPLATE_WORDS.pattern})(?:{'|'.join(sorted(PLAIN_WORDS))})?")
# Texts of their own, which may hold articles and be longer than the page's article.
OWN_TEXTS = re.compile("comment|disqus|discussion|repl(?:y|ies)|respon|related|recommended|cookie|consent|gdpr|privacy")
WORD = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+")

# Costs in thousandths of log odds.
ELEMENTS = {"boilerplate": -6000, "content": 3000, "": 0}
LOOKS_LIMIT = 2.0
NEIGHBOURS = 1200
SIBLINGS = 600

# Starting weights of the classifier. Of the text: intercept, log length, share of link text, sentence ends per
# word, heading. Of the words around it: only boilerplate, boilerplate beside others, content.
TEXT_WEIGHTS = 5
START = np.array([-1.5, 0.6, -4.0, 1.0, 0.5, -6.5, -1.0, 1.5])


@dataclass(frozen=True)
class Place:
    """What the elements around a text say: ``kind`` by their names, the rest by their words.

    ``closed`` is boilerplate that articles within it don't leave.
    """

    kind: str = ""
    article: bool = False
    closed: bool = False
    against: bool = False
    doubtful: bool = False
    content: bool = False


@lru_cache(maxsize=1 << 14)
def words_of(hints: str) -> tuple[bool, bool, bool]:
    """Whether some name in the hints speaks of boilerplate alone, of boilerplate among other things, of content.

    ``related-posts`` is of the first kind, ``related-work`` and ``privacy-law`` of the second. Names such as
    ``has-sidebar`` or ``content-sidebar-wrap`` tell of a page's layout.
    """
    against = doubtful = content = False
    for name in hints.split():
        words = [w.lower() for w in WORD.findall(name)]
        if not words or words[0] in ("has", "with", "no", "without"):
            continue
        bad = [w for w in words if COMPOUND.fullmatch(w)]
        good = CONTENT_WORDS.intersection(words)
        if bad and not (good and (bad == ["header"] or WRAPPER_WORDS.intersection(words))):
            alone = all(w in bad or w in good or w in PLAIN_WORDS or w.isdigit() for w in words)
            against, doubtful = against or alone, doubtful or not alone
        content |= bool(good) and not bad
    return against, doubtful, content


def place_of(element: Element, above: Place, most_text: bool) -> Place:
    """The place of what an element holds, given the place of the element.

    A form or a name in it, such as page-menu, says nothing of an element that holds most of the page's text, unless the
    name is that of texts of their own, such as comments.
    """
    name, (against, doubtful, content) = element.name, words_of(element.hints)
    own = bool(against and OWN_TEXTS.search(element.hints.lower()))
    if name in ("body", "html"):
        return above
    if name in ASIDES:
        return replace(above, kind="boilerplate", closed=True)
    if name in CONTENT_ELEMENTS:
        if above.closed:
            return above
        inner = above.article and against
        return Place("content", above.article or name == "article", inner and own, inner)
    if name == "header" or element.hints.lower() == "header":
        return above if above.kind == "content" or above.content else replace(above, kind="boilerplate")
    if name == "form" and not most_text:
        above = replace(above, kind="boilerplate")
    if against and most_text and not own:
        against = False
    return replace(above, closed=above.closed or own, against=above.against or against, doubtful=above.doubtful or doubtful,
                   content=above.content or content)


def places(blocks: list[Block]) -> list[Place]:
    """The place of each block; every element is looked at once."""
    held: dict[Element, int] = {}
    for block in blocks:
        element = block.element
        while element is not None and element not in held:
            held[element] = 0
            element = element.parent
        held[block.element] += len(block.text)
    outward = sorted(held, key=lambda e: -e.depth)
    for element in outward:
        if element.parent is not None:
            held[element.parent] += held[element]
    most, found = 0.8 * sum(len(b.text) for b in blocks), {None: Place()}
    for element in reversed(outward):
        found[element] = place_of(element, found[element.parent], held[element] > most)
    return [found[block.element] for block in blocks]


def features(block: Block, place: Place) -> tuple[float, ...]:
    """What the text and the words around it tell: see START."""
    words = block.text.count(" ") + 1
    ends = block.text.count(". ") + block.text.endswith((".", "!", "?", "…", "”", '"'))
    return (1.0, min(np.log(len(block.text) + 1), 7.0), min(block.link_chars / len(block.text), 1.0),
            min(6.0 * ends / words, 1.0), float(block.element.name in HEADINGS), float(place.against), float(place.doubtful),
            float(place.content))


def leanings(blocks: list[Block], weights: np.ndarray) -> list[int]:
    """How much each block leans to content: by elements, and by the classifier on its text and words."""
    around = places(blocks)
    told = np.array([features(*pair) for pair in zip(blocks, around)])
    text = np.clip(told[:, :TEXT_WEIGHTS] @ weights[:TEXT_WEIGHTS], -LOOKS_LIMIT, LOOKS_LIMIT)
    words = told[:, TEXT_WEIGHTS:] @ weights[TEXT_WEIGHTS:]
    return [ELEMENTS[place.kind] + int(1000 * x) for place, x in zip(around, text + words)]


def fit_text_classifier(pages: DataFrame, sample_pages: int = 2000, id_col: str = "page_id",
                        html_col: str = "html") -> np.ndarray:
    """Weights of a logistic classifier for content, from texts and the words of the elements around them.

    Learns on blocks of about ``sample_pages`` pages, chosen by a hash of the id, that article,
    navigation and similar elements label; blocks of articles within elements named after boilerplate are left out. The
    weights are held near START, which stands where pages have no such elements.
    """
    share = sample_pages / max(pages.count(), 1)
    draw = F.pmod(F.xxhash64(F.lit("blocks"), id_col), F.lit(1 << 30)) / (1 << 30)

    columns = [*(f"f{i}" for i in range(len(START))), "label"]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            total = {}
            for page in frame["html"]:
                blocks = text_blocks(page)
                for block, place in zip(blocks, places(blocks)):
                    if place.kind == "boilerplate" or place.kind == "content" and not (place.against or place.doubtful):
                        row = tuple(round(x, 1) for x in features(block, place)) + (float(place.kind == "content"),)
                        total[row] = total.get(row, 0) + 1
            yield pd.DataFrame([(*row, n) for row, n in total.items()], columns=[*columns, "n"])

    seen = (pages.where(draw < share).select(F.col(html_col).alias("html"))
            .mapInPandas(count, ", ".join(f"{c} double" for c in columns) + ", n long")
            .groupBy(*columns).agg(F.sum("n").alias("n")).orderBy(*columns).toPandas())
    weights, x, y = START.copy(), seen[columns[:-1]].to_numpy(float), seen["label"].to_numpy(float)
    per_class = seen.groupby("label")["n"].transform("sum").to_numpy(float)
    balance = seen["n"].to_numpy(float) / (2 * per_class)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (balance * (chance - y)) + 0.05 * (weights - START)
        curve = (x * (balance * chance * (1 - chance))[:, None]).T @ x + 0.05 * np.eye(len(START))
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def minimum_cut(leaning: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Label nodes true or false at the least total cost.

    ``leaning[i]`` above 0 is the cost of labelling node i false, below 0 that of labelling it
    true; an edge (i, j, cost) costs if its ends differ. Each node above 0 pushes flow along shortest
    paths to nodes below 0. What it still reaches once it finds no more is true, and no
    later path can lead through there, so searches stay local.
    """
    spare = [dict() for _ in leaning]
    for i, j, cost in edges:
        spare[i][j] = spare[i].get(j, 0) + cost
        spare[j][i] = spare[j].get(i, 0) + cost
    left, true = list(leaning), [False] * len(leaning)
    for start in range(len(left)):
        while left[start] > 0 and not true[start]:
            came_from, queue, goal = {start: start}, deque([start]), None
            while queue and goal is None:
                i = queue.popleft()
                for j, room in spare[i].items():
                    if room > 0 and j not in came_from and not true[j]:
                        came_from[j] = i
                        if left[j] < 0:
                            goal = j
                            break
                        queue.append(j)
            if goal is None:
                for i in came_from:
                    true[i] = True
                break
            path = [goal]
            while path[-1] != start:
                path.append(came_from[path[-1]])
            flow = min(left[start], -left[goal], *(spare[i][j] for j, i in zip(path, path[1:])))
            for j, i in zip(path, path[1:]):
                spare[i][j] -= flow
                spare[j][i] += flow
            left[start] -= flow
            left[goal] += flow
    return true


def main_text(page: str | None, weights: np.ndarray = START) -> str:
    """The article of a page, its blocks joined by single spaces; empty if there is none."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    edges, last_child = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOURS // (1 + _steps(blocks[i - 1].element, block.element))))
        sibling = last_child.get(block.element.parent)
        if sibling is not None:
            edges.append((sibling, i, SIBLINGS))
        last_child[block.element.parent] = i
    return " ".join(b.text for b, content in zip(blocks, minimum_cut(leanings(blocks, weights), edges)) if content)


def _steps(a: Element, b: Element) -> int:
    """Elements to leave and enter on the way from one to the other."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def extract_main_text(pages: DataFrame, weights: np.ndarray = START, id_col: str = "page_id",
                      html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """One row (id, columns in ``keep``, text, n_chars) per page, from its whole HTML.

    Time and memory grow in proportion to a page. Classifier costs tie each block to content or boilerplate, neighbouring blocks and blocks of
    one element are tied to each other, and the minimum cut decides. A null page has an empty
    text. Repeated rows are treated each.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, weights) for page in batch], dtype=object)

    return (pages.select(id_col, *(keep or []), extract(html_col).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
