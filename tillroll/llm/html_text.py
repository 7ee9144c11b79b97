"""Main text of web pages by scoring the element tree.

Each block of text passes points for its length and its commas to the elements
around it.  The container with the most points, less what is link text, leads to
the article: all of the article element around it, and beside that all text of the
main element that is not mostly links.  On a page with neither element this holds
for all of its text.  Other articles stay only if they score well too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = 5
SIBLING_SHARE = 0.2
MAX_LINK_DENSITY = 0.5

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
DROPPED = frozenset("head title script style noscript template nav footer aside form button select textarea iframe "
                    "object svg canvas dialog menu".split())
# Elements that are one block of text in a container.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th figcaption".split())
# Elements inside a line of text; all others start a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Words in class, id or role that name a part around the article, unless what bears the name holds most of the text.
PART_NAMES = frozenset("ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment "
                       "comments complementary contentinfo cookie cookies consent discussion disqus footer masthead "
                       "menu modal nav navbar navigation newsletter notice notification pagination popup promo related "
                       "replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget "
                       "widgets".split())
# Of these, the ones for what readers wrote, which may be longer than the article.
REPLY_NAMES = frozenset("comment comments discussion disqus replies reply".split())
# With one of these words a name tells what a page has or allows, as in has-sidebar or comments-open.
STATES = frozenset("allowed closed disabled enabled has no off on open with without".split())
# A start tag here ends an open element of the same line first.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
_NAME = re.compile(r"[a-z]+")
_NAME_EDGE = re.compile(r"(?<=[a-z])(?=[A-Z])")


def _part_names(named: str) -> list[tuple[str, ...]]:
    """The names in a class, id or role that may stand for a part around the article, each as its words."""
    names = [tuple(_NAME.findall(_NAME_EDGE.sub(" ", name).lower())) for name in named.split()]
    return [words for words in names if not PART_NAMES.isdisjoint(words) and STATES.isdisjoint(words)]


class _Tree(HTMLParser):
    """Reads a page into parallel lists: elements by number, parents before children, and blocks of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.hidden = [-1], [""], [False]
        self.names: dict[int, list[tuple[str, ...]]] = {}
        self.open, self.places = [0], {}
        self.around = [0]  # for each open element the innermost one that is a block: itself or one around it
        self.links = 0
        self.blocks: list[tuple[int, str, int]] = []
        self.text: list[str] = []
        self.link_text = 0

    def end_block(self) -> None:
        joined = " ".join("".join(self.text).split())
        if joined:
            self.blocks.append((self.around[-1], joined, min(self.link_text, len(joined))))
        self.text, self.link_text = [], 0

    def _pop(self, count: int) -> None:
        for number in reversed(self.open[count:]):
            self.places[self.tags[number]].pop()
            self.links -= self.tags[number] == "a"
        del self.open[count:], self.around[count:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            closes = CLOSED_BY.get(tag) or {"p"}
            found = max((self.places[t][-1] for t in closes if self.places.get(t)), default=0)
            around = max((self.places[t][-1] for t in ("ul", "ol", "dl", "table") if self.places.get(t)), default=0)
            if found > around:
                self._pop(found)
        if tag in VOID:
            return
        parent = self.open[-1]
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        names = _part_names(named) if named and tag not in ("html", "body", "main") else []
        if tag == "article":
            names = [words for words in names if not REPLY_NAMES.isdisjoint(words)]
        in_article = self.places.get("article") or self.places.get("main")
        hidden = (self.hidden[parent] or tag in DROPPED or tag == "header" and not in_article
                  or any(k == "hidden" for k, _ in attrs))
        if names:
            self.names[len(self.tags)] = names
        self.parents.append(parent)
        self.tags.append(tag)
        self.hidden.append(hidden)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(len(self.tags) - 1)
        self.around.append(self.around[-1] if tag in INLINE else self.open[-1])
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.places.get(tag):
            self._pop(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.hidden[self.open[-1]]:
            self.text.append(data)
            self.link_text += len(data) * (self.links > 0)


def _points(text: str, linked: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))


def _drop_named_parts(tree: _Tree) -> None:
    """Take the blocks of parts around the article out of `tree`, as told by their names.

    A name means nothing if its elements hold most of the page's text: then it is on
    the article or around it.  If the page has an article or main element, only the
    text there counts for this; replies count only if there is nothing else.
    """
    if not tree.names:
        return
    parents, count = tree.parents, len(tree.parents)
    replies = [False] * count
    for i in range(1, count):
        replies[i] = replies[parents[i]] or any(not REPLY_NAMES.isdisjoint(x) for x in tree.names.get(i, ()))
    articles = {i for i, tag in enumerate(tree.tags) if tag == "article" and i not in tree.names and not replies[i]}
    marked = articles or {i for i, tag in enumerate(tree.tags) if tag in ("article", "main") and i not in tree.names}
    inside = [not marked] * count
    for i in range(1, count):
        inside[i] = inside[parents[i]] or i in marked
    counted = [x for x in tree.blocks if inside[x[0]]]
    held = [0.0] * count
    for block, text, linked in [x for x in counted if not replies[x[0]]] or counted:
        held[block] += _points(text, linked)
    for i in range(count - 1, 0, -1):
        held[parents[i]] += held[i]

    last = list(range(count))  # the last element inside each one
    for i in range(count - 1, 0, -1):
        last[parents[i]] = max(last[parents[i]], last[i])
    shares: dict[tuple[str, ...], float] = {}
    ends: dict[tuple[str, ...], int] = {}  # an element inside another of the same name adds nothing to its share
    for i, names in tree.names.items():
        for words in names:
            if i > ends.get(words, 0):
                shares[words] = shares.get(words, 0) + held[i]
                ends[words] = last[i]
    dropped = [False] * count
    for i in range(1, count):
        dropped[i] = dropped[parents[i]] or any(2 * shares[x] <= held[0] for x in tree.names.get(i, ()))
    tree.blocks = [x for x in tree.blocks if not dropped[x[0]]]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty for a null or empty page.

    Character references are decoded and white space in a block becomes one space.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    tree.end_block()
    _drop_named_parts(tree)
    if not tree.blocks:
        return ""
    parents, count = tree.parents, len(tree.parents)
    points, chars, links = np.zeros(count), np.zeros(count), np.zeros(count)
    for block, text, linked in tree.blocks:
        chars[block] += len(text)
        links[block] += linked
        given = _points(text, linked)
        at = parents[block] if tree.tags[block] in PARAGRAPHS else block
        for level in range(LEVELS):
            if at < 0:
                break
            points[at] += given / 2 ** level
            at = parents[at]
    for i in range(count - 1, 0, -1):
        chars[parents[i]] += chars[i]
        links[parents[i]] += links[i]
    density = links / np.maximum(chars, 1)
    scores = points * (1 - density)
    best = int(scores.argmax())

    path = [best]
    while path[-1] > 0:
        path.append(parents[path[-1]])
    on_path = set(path)
    top = min((i for i in path if tree.tags[i] == "article"), default=best)
    mains = [i for i in path if tree.tags[i] == "main"]
    limit = min(top, *mains) if mains else top if tree.tags[top] == "article" else 0
    around = {i for i in path if limit <= i < top}
    articles = [tag == "article" for tag in tree.tags]  # whether an element is or holds one
    for i in range(count - 1, 0, -1):
        articles[parents[i]] |= articles[i]

    kept = [False] * count
    for i in range(count):
        parent = parents[i]
        beside = i not in on_path and density[i] < MAX_LINK_DENSITY and (
            parent in around and not articles[i]
            or top > 0 and parent == parents[top] and (
                scores[i] >= SIBLING_SHARE * scores[best] or tree.tags[i] in PARAGRAPHS))
        kept[i] = i == top or beside or parent >= 0 and kept[parent]
    return "\n".join(text for block, text, linked in tree.blocks
                     if kept[block] or block in around and linked < MAX_LINK_DENSITY * len(text))


def extract_text(pages: DataFrame) -> DataFrame:
    """`pages` with the column text, taken from the whole of `html`.  A column of that name is replaced."""
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", extract("html"))
