"""Main text of web pages: flat text blocks, judged by a decision tree over each block and its neighbours.

A page is cut into blocks of text at block-level tags. Every block is described
by its word count and link density, those of the blocks before and after it, and
the kind of place it stands in: inside an article, inside something that is named
as not part of one (navigation, adverts, comments, ...), or neither. A small
decision tree, trained on the labelled blocks below, picks the blocks that belong
to the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""",
                 re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

# Elements whose content is not text of the page.
RAW = frozenset("script style textarea title noscript template iframe svg math object canvas audio video".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not start a new block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rp rt "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end an open element of the same kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
ARTICLE = frozenset(("article", "main"))
ASIDE = frozenset("nav aside footer button select dialog menu head".split())
# Words in class, id or role that name a part outside the article.
ASIDE_NAMES = frozenset("""ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr login menu
    modal nav navbar navigation newsletter notice notification overlay pagination popup promo promoted promotion
    recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split())
# Those whose parts never hold the page's own article, though they may hold an <article> element or much text.
CLOSED_NAMES = frozenset("comment comments consent cookie cookies disqus gdpr recommended related replies".split())
# Words that make a class tell what an element has, not what it is, as in "has-sidebar" or "comments-open".
STATE_WORDS = frozenset("closed disabled enabled has is no open with without".split())
# How an element stands to the article: a part of it, perhaps a side part (its name may mean only the layout), or never.
PLAIN, SIDE, CLOSED = range(3)

# Labelled blocks, made up for training: words, link density; the same of the
# block before and of the block after; place (1 article, -1 outside it, 0
# unknown); and whether the block belongs to the main text.
LABELLED_BLOCKS = (
    (120, 0.00, 80, 0.00, 95, 0.00, 1, 1), (45, 0.05, 9, 0.00, 60, 0.02, 1, 1), (3, 0.00, 70, 0.00, 50, 0.00, 1, 1),
    (1, 0.00, 2, 0.00, 1, 0.00, 1, 1), (8, 0.00, 4, 1.00, 35, 0.00, 1, 1), (25, 0.30, 60, 0.00, 40, 0.00, 1, 1),
    (12, 1.00, 50, 0.00, 40, 0.00, 1, 1), (2, 0.00, 0, 0.00, 0, 0.00, 1, 1), (300, 0.01, 0, 0.00, 6, 0.50, 1, 1),
    (20, 1.00, 3, 0.00, 0, 0.00, 1, 1), (4, 1.00, 1, 0.00, 5, 1.00, 1, 1), (5, 1.00, 4, 1.00, 6, 1.00, 1, 1),
    (6, 1.00, 5, 1.00, 0, 0.00, 1, 1), (30, 0.90, 12, 0.70, 40, 0.00, 1, 1), (2, 1.00, 90, 0.00, 2, 1.00, 1, 1),
    (6, 0.00, 12, 0.00, 0, 0.00, 1, 1), (15, 0.00, 1, 1.00, 1, 1.00, 1, 1), (1, 1.00, 30, 0.00, 25, 0.00, 1, 1),
    (5, 1.00, 5, 1.00, 5, 1.00, -1, 0), (1, 1.00, 1, 1.00, 1, 1.00, -1, 0), (40, 0.00, 3, 1.00, 90, 0.00, -1, 0),
    (12, 0.00, 1, 1.00, 10, 0.00, -1, 0), (150, 0.00, 60, 0.00, 30, 0.00, -1, 0), (9, 0.20, 80, 0.00, 0, 0.00, -1, 0),
    (3, 0.00, 2, 0.00, 4, 0.00, -1, 0), (70, 0.05, 70, 0.00, 70, 0.00, -1, 0), (20, 0.60, 6, 1.00, 7, 1.00, -1, 0),
    (90, 0.02, 40, 0.00, 75, 0.00, 0, 1), (35, 0.00, 5, 0.00, 60, 0.05, 0, 1), (60, 0.10, 100, 0.00, 8, 0.90, 0, 1),
    (22, 0.00, 2, 1.00, 45, 0.00, 0, 1), (140, 0.00, 0, 0.00, 0, 0.00, 0, 1), (7, 0.00, 55, 0.00, 48, 0.00, 0, 1),
    (4, 0.00, 90, 0.00, 65, 0.00, 0, 1), (9, 0.00, 3, 1.00, 80, 0.00, 0, 1), (30, 0.25, 44, 0.00, 39, 0.10, 0, 1),
    (220, 0.02, 60, 0.00, 4, 1.00, 0, 1), (500, 0.00, 30, 0.00, 0, 0.00, 0, 1), (160, 0.00, 5, 1.00, 3, 0.00, 0, 1),
    (75, 0.00, 2, 1.00, 6, 1.00, 0, 1), (48, 0.00, 90, 0.00, 5, 0.00, 0, 1), (65, 0.20, 80, 0.00, 0, 0.00, 0, 1),
    (260, 0.00, 4, 1.00, 3, 1.00, -1, 0), (80, 0.00, 90, 0.00, 4, 0.00, -1, 0), (45, 0.10, 30, 0.00, 2, 1.00, -1, 0),
    (2, 1.00, 2, 1.00, 3, 1.00, 0, 0), (6, 0.90, 7, 1.00, 60, 0.00, 0, 0), (25, 0.80, 12, 0.70, 9, 1.00, 0, 0),
    (4, 0.00, 2, 1.00, 3, 1.00, 0, 0), (8, 0.00, 60, 0.00, 2, 1.00, 0, 0), (5, 0.20, 3, 0.50, 4, 0.00, 0, 0),
    (2, 0.00, 80, 0.00, 0, 0.00, 0, 1), (5, 0.00, 6, 0.00, 4, 0.00, 0, 1), (4, 0.00, 5, 0.00, 0, 0.00, 0, 1),
    (3, 0.00, 0, 0.00, 6, 0.00, 0, 1), (7, 0.00, 40, 0.00, 5, 0.00, 0, 1), (6, 0.00, 7, 0.00, 50, 0.00, 0, 1),
    (1, 1.00, 2, 0.00, 1, 1.00, 0, 0), (3, 1.00, 60, 0.00, 2, 1.00, 0, 0), (2, 1.00, 5, 0.00, 0, 0.00, 0, 0),
    (50, 0.90, 5, 1.00, 5, 1.00, 0, 0), (10, 0.50, 1, 1.00, 12, 0.60, 0, 0),
)


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    place: int


def _standing(tag: str, attributes: str) -> int:
    """What an element's tag, class, id and role say about its place: ``PLAIN``, ``SIDE`` or ``CLOSED``."""
    if tag in ("html", "body"):
        return PLAIN
    if tag in ASIDE or HIDDEN.search(attributes):
        return CLOSED
    found = SIDE if tag == "form" else PLAIN
    for _, value in NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = [w for w in re.split(r"[^a-z0-9]+", name) if w]
            if name in ASIDE_NAMES:
                named = {name}
            elif tag in ARTICLE or not words or not STATE_WORDS.isdisjoint(words):
                continue
            else:
                # "cookie-notice" and "site-footer" are such parts; "content-sidebar-wrap" only holds one, and page
                # builders call every element some kind of widget.
                named = ({words[0], words[-1]} & ASIDE_NAMES) - {"widget"}
            if named & CLOSED_NAMES:
                return CLOSED
            if named:
                found = SIDE
    return found


def text_blocks(html: str | None) -> list[Block]:
    """The page's blocks in order, with character references decoded and white space turned into single spaces.

    An element that looks like a side part but holds most of the page's text, and
    all of its marked articles, is a wrapper: text is placed as if it were not there.
    """
    blocks, wrappers = _cut_blocks(html or "", frozenset())
    return _cut_blocks(html or "", wrappers)[0] if wrappers else blocks


def _cut_blocks(html: str, wrappers: frozenset[int]) -> tuple[list[Block], frozenset[int]]:
    """The page's blocks, and where the elements start that turn out to be wrappers; ``wrappers`` are known ones."""
    blocks: list[Block] = []
    # Name, place, whether an article can start inside, and the start of the innermost side part around.
    open_tags: list[tuple[str, int, bool, int | None]] = []
    open_names: Counter[str] = Counter()
    page = ("", 0, True, None)
    # The side part around each side part.
    outside: dict[int, int | None] = {}
    # Words outside links and words of articles by innermost side part; summed up over the parts around at the end.
    unlinked: Counter[int | None] = Counter()
    marked: Counter[int | None] = Counter()
    texts: list[str] = []
    links: list[str] = []
    place, in_link, at = 0, 0, 0
    around = page

    def end_block() -> None:
        words = unescape("".join(texts)).split()
        if words:
            linked = len(unescape("".join(links)).split())
            blocks.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)), place))
            if around[2]:
                unlinked[around[3]] += max(0, len(words) - linked)
                marked[around[3]] += len(words) if place == 1 else 0
        texts.clear()
        links.clear()

    while at < len(html):
        found = TAG.search(html, at)
        text = html[at:found.start() if found else len(html)]
        texts.append(text)
        if in_link:
            links.append(text + " ")
        if not found:
            break
        at = found.end()
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not name:
            continue
        if name in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{name}\\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name == "br":
            texts.append(" ")
        if name not in INLINE:
            end_block()
        if open_names[name] and (closing or name in SIBLINGS):
            # Ends the nearest open element of this name; a sibling only within its own parent.
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    open_names.subtract(t[0] for t in open_tags[i:])
                    del open_tags[i:]
                    break
                if not closing and open_tags[i][0] not in INLINE:
                    break
        if not closing and name not in VOID:
            _, outer, free, side = open_tags[-1] if open_tags else page
            standing = PLAIN if found.start() in wrappers else _standing(name, attributes)
            if name == "header" and outer != 1:
                standing = CLOSED
            if standing == SIDE:
                outside[found.start()], side = side, found.start()
            free = free and standing != CLOSED
            starts = name in ARTICLE and free
            open_tags.append((name, -1 if standing else 1 if starts else outer, free, side))
            open_names[name] += 1
        inner = open_tags[-1] if open_tags else page
        if inner[1] != place:
            end_block()
            place = inner[1]
        around = inner
        if name == "a":
            in_link = 0 if closing else 1
        elif name not in INLINE:
            in_link = in_link if open_names["a"] else 0
    end_block()
    for part in reversed(outside):
        unlinked[outside[part]] += unlinked[part]
        marked[outside[part]] += marked[part]
    return blocks, frozenset(part for part, words in unlinked.items() if part is not None
                             and 2 * words > unlinked[None] and marked[part] == marked[None])


def block_features(blocks: list[Block]) -> np.ndarray:
    """Word count and link density of each block and of its two neighbours, and its place."""
    own = np.array([(b.words, b.link_density) for b in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:],
                      np.array([b.place for b in blocks], dtype=float).reshape(-1, 1)])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 5):
    """A decision tree by Gini impurity: a share of positive rows, or ``(feature, threshold, below, above)``."""
    if depth == 0 or y.min() == y.max():
        return float(y.mean())
    best = (np.inf, 0, 0.0)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            parts = y[x[:, f] <= cut], y[x[:, f] > cut]
            impurity = sum(len(p) * p.mean() * (1 - p.mean()) for p in parts)
            best = min(best, (impurity, f, float(cut)))
    if not np.isfinite(best[0]):
        return float(y.mean())
    _, f, cut = best
    low = x[:, f] <= cut
    return f, cut, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def apply_tree(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    f, cut, below, above = tree
    return np.where(x[:, f] <= cut, apply_tree(below, x), apply_tree(above, x))


@lru_cache(maxsize=1)
def block_tree():
    """The tree grown from the labelled blocks."""
    rows = np.array(LABELLED_BLOCKS, dtype=float)
    return grow_tree(rows[:, :-1], rows[:, -1])


def main_text(html: str | None) -> str:
    """The article's blocks joined by one space; empty for a null, empty or article-free page."""
    blocks = text_blocks(html)
    chosen = apply_tree(block_tree(), block_features(blocks)) >= 0.5
    return " ".join(b.text for b, keep in zip(blocks, chosen, strict=True) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    A null or empty page gives an empty text. Repeated rows give equal rows, an
    empty table gives none, and other columns are ignored.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [main_text(h) for h in b["html"]]
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    rows = pages.select("page_id", "url", "html")
    kinds = dict(rows.dtypes)
    return rows.mapInPandas(extract, f"page_id {kinds['page_id']}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return extract_text(read_table(spark, tables_dir, "pages"))
