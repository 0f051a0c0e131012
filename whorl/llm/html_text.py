"""Extract the main text of web pages.

Each page becomes a small tree of its elements. Boosted trees judge every element
by what it is and what surrounds it: tag and attribute words, depth, siblings, and
how much of the text below it is links. Decoding goes from the root down: an
element judged to be surroundings (menu, footer, advert, comments) goes with
everything inside it, so no choice can contradict the one above it.

The trees learn from pages that mark up their parts: text inside ``article`` or
``main`` against text inside ``nav``, ``footer`` and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whorl.llm.boosted_trees import BoostedTrees, fit_trees
from whorl.llm.text import stored

MAX_TRAINING_PAGES = 3_000

# Elements that start a new line of text.
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody
td tfoot th thead tr ul""".split())
# Elements that never hold text of the page. A head needs no entry: what may stand in it is hidden
# by itself, and anything else ends it, with or without an end tag.
HIDDEN = "script style template noscript title svg iframe object select textarea button canvas math audio video".split()
# Those that hold no markup: without an end tag, the rest of the page is theirs.
RAW = {"script", "style"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An open element that ends when one of the same kind, or a block for p, starts.
CLOSED_BY_SAME = {"li": {"ul", "ol", "menu"}, "dd": {"dl"}, "dt": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
# Words in class, id and role that name the surroundings of an article, and those that name the article.
AROUND = set("""ad ads adsbygoogle advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies discussion disqus footer form header login menu modal nav navbar navigation newsletter
notice notification pager pagination popup promo promoted recommended related replies reply respond search share sharing
sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
CORE = set("article body content entry main post story text".split())
AROUND_TAGS = set("nav footer aside header form menu dialog search".split())

_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in HIDDEN}
# A name with its value, or a stray quoted text, so that no word inside quotes passes for a name.
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?|"[^"]*"|'[^']*'""")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)

FEATURES = ["around_tag", "around_words", "core_words", "depth", "siblings", "n_chars", "link_share", "chars_per_node",
            "is_item", "is_heading", "is_paragraph"]


@dataclass
class Element:
    """A block element: its place in the tree and the text directly inside it."""

    tag: str
    parent: int
    depth: int
    words: set[str] = field(default_factory=set)
    hidden: bool = False


@dataclass
class Page:
    """Block elements in page order, and runs of text as (element, text, characters inside links)."""

    elements: list[Element]
    runs: list[tuple[int, str, int]]


def _attributes(tag: str) -> dict[str, str]:
    """Attributes of a start tag by lower-case name, without quotes; the first of equal names counts."""
    found: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(tag):
        if m[1]:
            found.setdefault(m[1].lower(), (m[2] or "").strip("\"'"))
    return found


def parse(html: str) -> Page:
    """Read a page leniently: unclosed, stray and misnested tags never fail."""
    elements = [Element("root", -1, 0)]
    runs: list[tuple[int, str, int]] = []
    parts: list[str] = []
    at, links, linked, position = 0, 0, 0, 0
    unclosed: set[str] = set()  # hidden elements without an end tag in the rest of the page

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            runs.append((at, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def close(names: set[str], stop: set[str]) -> None:
        """End the nearest open element of ``names``, unless one of ``stop`` is nearer."""
        nonlocal at
        k = at
        while k > 0 and elements[k].tag not in names:
            if elements[k].tag in stop:
                return
            k = elements[k].parent
        if k > 0:
            at = elements[k].parent

    while position < len(html):
        match = _TAG.search(html, position)
        text = html[position:match.start() if match else len(html)]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if match is None:
            break
        position = match.end()
        if match[2] is None:
            continue
        name, closing = match[2].lower(), match[1] == "/"
        if name in _ENDS and not closing and not match[3].endswith("/"):
            end = None if name in unclosed else _ENDS[name].search(html, position)
            if end:
                position = end.end()
            elif name in RAW:
                position = len(html)
            else:  # only the text up to the next tag is surely inside
                unclosed.add(name)
                following = html.find("<", position)
                position = following if following >= 0 else len(html)
            parts.append(" ")
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            flush()
            if closing:
                close({name}, set())
                continue
            if name != "p" or elements[at].tag == "p":
                close({"p"}, BLOCKS - {"p"})
            if name in CLOSED_BY_SAME:
                close({"td", "th"} if name in ("td", "th") else {"dd", "dt"} if name in ("dd", "dt") else {name}, CLOSED_BY_SAME[name])
            if name not in VOID:
                attributes = _attributes(match[3])
                named = " ".join(attributes.get(a, "") for a in ("class", "id", "role"))
                words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", named)}
                hidden = "hidden" in attributes or bool(_NOT_DISPLAYED.search(attributes.get("style", "")))
                elements.append(Element(name, at, elements[at].depth + 1, words, hidden))
                at = len(elements) - 1
    flush()
    return Page(elements, runs)


def features(page: Page) -> np.ndarray:
    """One row of ``FEATURES`` per element."""
    n = len(page.elements)
    chars, linked, nodes, children = (np.zeros(n) for _ in range(4))
    for k, text, in_links in page.runs:
        chars[k] += len(text)
        linked[k] += in_links
    for k in range(n - 1, 0, -1):  # children come after their parents
        parent = page.elements[k].parent
        chars[parent] += chars[k]
        linked[parent] += linked[k]
        nodes[parent] += nodes[k] + 1
        children[parent] += 1
    rows = [(e.tag in AROUND_TAGS, len(e.words & AROUND), len(e.words & CORE), min(e.depth, 20),
             children[e.parent] if k else 0, e.tag in ("li", "dd", "dt", "td"), e.tag[0] == "h" and e.tag[1:].isdigit(), e.tag == "p")
            for k, e in enumerate(page.elements)]
    kind = np.array(rows, float)
    return np.column_stack([kind[:, :5], chars, linked / np.maximum(chars, 1), chars / (nodes + 1), kind[:, 5:]])


def wrappers(page: Page, values: np.ndarray) -> np.ndarray:
    """Which elements hold the article among other things, whatever their own names say.

    That is an element with an article, a main part or a top heading in it and over half of the
    page's text outside links, such as a body of class ``has-sidebar`` or a form around the whole page.
    """
    holds = np.array([e.tag in ("article", "main", "h1") and not e.words & AROUND for e in page.elements])
    for k in range(len(holds) - 1, 0, -1):
        holds[page.elements[k].parent] |= holds[k]
    text = values[:, FEATURES.index("n_chars")] * (1 - values[:, FEATURES.index("link_share")])
    return holds & (2 * text > text[0])


def known_parts(page: Page, wraps: np.ndarray) -> np.ndarray:
    """1 for elements that hold article text by the page's own markup, 0 for surroundings, -1 if it doesn't say."""
    state = np.full(len(page.elements), -1)
    for k, e in enumerate(page.elements[1:], start=1):
        if state[e.parent] == 0 or not wraps[k] and (e.tag in AROUND_TAGS or e.words & AROUND):
            state[k] = 0
        elif state[e.parent] == 1 or e.tag in ("article", "main"):
            state[k] = 1
    for k in range(len(state) - 1, 0, -1):  # what holds an article isn't surroundings
        if state[k] == 1 and state[page.elements[k].parent] == -1:
            state[page.elements[k].parent] = 1
    return state


def main_text(page: Page, values: np.ndarray, scores: np.ndarray) -> str:
    """The text of all elements that are kept with everything above them, one line per block.

    An element that wraps the article stays, so that one wrong wrapper can't take the article with it.
    """
    stays = (scores > 0) | wrappers(page, values)
    kept = np.ones(len(page.elements), bool)
    for k, e in enumerate(page.elements[1:], start=1):
        kept[k] = kept[e.parent] and not e.hidden and stays[k]
    return "\n".join(text for k, text, _ in page.runs if kept[k])


def varied(html: str) -> str:
    """The page as another site might build it: short paragraphs, deep in plain boxes, amid wordy surroundings.

    Without such pages the trees could learn one site's text lengths instead of what its elements are.
    """
    html = re.sub(r"(<(?:li|a|div|footer|nav|aside)\b[^>]*>)([^<]+)", lambda m: m[1] + 10 * f"{m[2]} ", html)
    return re.sub(r"<p>([^<]{1,12})[^<]*", r"<div><p>\1", html)


def fit_page_model(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> BoostedTrees | None:
    """Train on the elements of at most about ``max_pages`` pages that mark up an article or main part.

    None when no such page tells article and surroundings apart.
    """
    marked = pages.select("page_id", "html").where(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    share = min(1.0, max_pages / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_003)) < int(share * 1_000_003) + 1)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, rows = [], []
            for html in batch.column("html").to_pylist() + [varied(h) for h in batch.column("html").to_pylist()]:
                page = parse(html)
                values = features(page)
                state = known_parts(page, wrappers(page, values))
                use = (state >= 0) & (values[:, FEATURES.index("n_chars")] > 0)
                labels += state[use].astype(float).tolist()
                rows += values[use].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.float64()), pa.array(rows, pa.list_(pa.float64()))], ["label", "f"])

    rows = stored(chosen.mapInArrow(examples, "label double, f array<double>"), "page-elements")
    return fit_trees(rows) if rows.select("label").distinct().count() == 2 else None


def extract_text(pages: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """One row per page row: page_id, url, text, n_chars (code points).

    Blocks stand in page order, one per line, with character references decoded and
    white space runs made one blank. Null and empty pages give an empty text. Without
    a model only the tags and attribute words that name surroundings decide.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column("html").to_pylist():
                page = parse(html or "")
                values = features(page)
                texts.append(main_text(page, values, model.scores(values) if model else 0.5 - values[:, 0] - values[:, 1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
