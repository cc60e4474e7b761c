"""The main text of web pages, by a graphical model over the page's tree.

Every block element is a node that is either main text or not. A node's own
evidence is its tag, the words in its class, id and role, how much of its text
is links and how long that text is. Potentials between parent and child say
how often main text contains main text. Sum-product messages, first from the
leaves up and then from the root down, give every node its exact marginal.
All potentials are counted on the labelled pages below.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.llm.common import map_batches

# Elements that run on in a line of text; all others start and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math mfrac mi mn mo mover mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their text is not text of the page.
HIDDEN = frozenset("script style template title head noscript textarea select option button iframe object svg annotation".split())
# What a head may hold; anything else begins the body, also where no tag ends the head.
HEAD = frozenset("base head link meta noscript script style template title".split())
# A new one of these ends the one that is still open.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
WORDS = re.compile("[a-z]+")

# Made-up pages for training. An element with x="1" is main text and one with
# x="0" is not; elements without a mark are as their parent.
LABELLED = (
    '<body x="0"><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav><div class="ad">Buy now, only today.</div>'
    '<article x="1"><h1>A long title of a story</h1><p>The first paragraph has a number of words in it, and goes on for a while.</p>'
    '<p>Short.</p><p>Another one with <a>a link</a> inside of it.</p></article><footer>&copy; 2020 the owners</footer></body>',
    '<body x="0"><header class="site-header"><a>Logo</a></header><main x="1"><h1>Title</h1><h2>Part one</h2><p>Text of the part, with words.</p>'
    '<ul><li>First point of the list</li><li>Second point</li></ul><blockquote>Words of someone else</blockquote><pre>code</pre></main>'
    '<aside class="sidebar"><h3>Popular</h3><ul><li><a>One</a></li><li><a>Two</a></li></ul></aside><footer><p>Terms and privacy</p></footer></body>',
    '<body x="0"><div id="menu" class="menu navigation"><a>Start</a> <a>About us</a></div><div id="content" class="content post entry" x="1">'
    '<h1>Story</h1><p>One more paragraph of the story that is long enough to be read.</p><table><tr><td>Cell</td><td>Other cell</td></tr></table>'
    '<div class="share social" x="0"><a>Share</a></div></div><div class="comments" id="comments"><h3>Comments</h3>'
    '<div class="comment reply"><p>I do not agree with any of this, and here is a long reason why.</p></div></div></body>',
    '<body x="0"><div class="cookie notice banner consent"><p>We use cookies to make this site work better for you.</p></div>'
    '<article class="article body" x="1"><header><h1>Head</h1></header><section><p>Text in a section of the article.</p><p>More text.</p></section>'
    '<figure><figcaption>What the picture shows</figcaption></figure><aside class="related" x="0"><ul><li><a>Read this too</a></li></ul></aside>'
    '<form class="newsletter signup subscribe" x="0"><p>Get our letter every week.</p></form></article>'
    '<section class="comments discussion"><article class="comment"><p>A reader writes that this was a good read, thanks.</p></article>'
    '<article class="comment"><p>Another reader writes a long answer to the first one.</p></article></section></body>',
    '<body x="0"><div class="breadcrumb breadcrumbs"><a>Home</a> <a>Part</a></div><div class="main" role="main" x="1"><h1>Name</h1>'
    '<div class="text"><p>A paragraph in a nested block, as many sites have them, with several words.</p><p>And one more.</p></div></div>'
    '<div class="footer" role="contentinfo"><p>Address and phone</p></div><div class="popup modal"><p>Sign up for more of this.</p></div></body>',
    '<body x="0"><div role="navigation"><ul><li><a>A</a></li></ul></div><div role="banner">Site</div><div class="alert notice warning"><p>This site moves soon.</p></div>'
    '<div class="story" x="1"><p>It was a day like any other, and nobody thought of it again.</p><p>Then it rained.</p>'
    '<div class="ads advert advertisement sponsored promo" x="0"><p>The best umbrellas in town, at half the price.</p></div><p>It rained on.</p></div>'
    '<div role="complementary" class="widget"><p>The weather today</p></div><form role="search" class="search">Find</form></body>',
    '<body x="1"><h1>Plain page</h1><p>A page without any frame, just text from top to end.</p><p>Next.</p><div>A block of it.</div></body>',
    '<body x="0"><nav class="menu"><a>Up</a></nav><article x="1"><h1>Words</h1><p>Here the story begins, and it takes its time.</p><div class="ad" x="0">Cheap flights</div>'
    '<p>It goes on.</p><div class="advert" x="0"><p>New shoes for a good price, this week only.</p></div><p>It ends.</p></article>'
    '<section id="comments" class="comments"><h2>Comments</h2><ul><li class="comment"><p>A reader tells about the time when this happened to them.</p></li></ul></section></body>',
    '<body x="0"><div class="post" x="1"><h2>Post</h2><p>Some thoughts on a quiet day, put down in a hurry.</p><div class="ad ads" x="0"><a>Win</a></div><p>Bye.</p>'
    '<nav class="pagination" x="0"><a>Next</a></nav></div><div id="comments"><h3>Responses</h3><div class="comment"><p>So true, and so well put. I wish I had said it.</p></div>'
    '<form class="comment respond"><p>Leave a reply</p></form></div><div id="sidebar" class="sidebar"><h3>Archive</h3><p>All posts by year, from the first one to the last.</p></div></body>',
    '<p x="1">A piece of a page that has no frame at all, only text.</p><p x="1">And more.</p>',
    '<div x="1">Words without any frame around them, cut from some page.</div>',
    '<body x="1"><p>Only a few words.</p><ol><li>One thing</li><li>Two things</li></ol><nav x="0"><a>Back</a></nav></body>',
)


@dataclass
class Node:
    tag: str
    parent: int
    names: tuple[str, ...] = ()
    mark: int | None = None
    chars: int = 0
    linked: int = 0


@dataclass
class Page(HTMLParser):
    """The block tree of a page and its text, piece by piece."""

    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1)])
    text: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("html", 0)]  # tag and node of the open elements
        self.count = Counter(html=1)
        self.links = self.hidden = 0

    def _close(self, tag: str) -> None:
        """End the innermost open ``tag`` and all that is open in it."""
        while self.count[tag] and len(self.open) > 1:
            name, _ = self.open.pop()
            self.count[name] -= 1
            self.links -= name == "a"
            self.hidden -= name in HIDDEN
            if name not in INLINE:
                self.text.append((-1, " "))
            if name == tag:
                break

    def handle_starttag(self, tag, attrs):
        if tag in ("br", "hr"):
            self.text.append((-1, " "))
        if self.count["head"] and tag not in HEAD and not self.count["noscript"]:
            self._close("head")
        if tag in VOID or tag in ("html",):
            return
        if tag not in INLINE:
            self._close("p") if self.count["p"] else None
            while self.open[-1][0] in SIBLINGS.get(tag, ()):
                self._close(self.open[-1][0])
            self.text.append((-1, " "))
        elif tag == "a" and self.links:
            self._close("a")
        given = dict(attrs)
        names = tuple(WORDS.findall(" ".join(given.get(k) or "" for k in ("class", "id", "role")).lower()))
        node = self.open[-1][1]
        if tag not in INLINE or names:
            mark = given.get("x")
            self.nodes.append(Node(tag, node, names, int(mark) if mark in ("0", "1") else None))
            node = len(self.nodes) - 1
        self.open.append((tag, node))
        self.count[tag] += 1
        self.links += tag == "a"
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        # As browsers do: "/" means nothing, but for drawings and formulas.
        if tag in ("svg", "math") or self.count["svg"] or self.count["math"]:
            self._close(tag)

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self._close(tag)

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self._close("head")
        if self.hidden:
            return
        node = self.open[-1][1]
        self.text.append((node, data))
        size = len(data.strip())
        self.nodes[node].chars += size
        self.nodes[node].linked += size if self.links else 0


def parse(html: str | None) -> Page:
    page = Page()
    page.feed(html or "")
    page.close()
    return page


def evidence(nodes: list[Node]) -> list[list[str]]:
    """What is seen of each node, as feature names; links and length include the blocks inside."""
    chars, linked = [n.chars for n in nodes], [n.linked for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        chars[nodes[i].parent] += chars[i]
        linked[nodes[i].parent] += linked[i]
    return [[f"tag {n.tag}", *{f"name {w}" for w in n.names}, "links" if 2 * l > c else "text", "long" if c > 60 else "short"]
            for n, c, l in zip(nodes, chars, linked)]


@cache
def potentials() -> tuple[dict[str, float], list[list[float]]]:
    """Odds of main text by feature, and the chance of a child's state by its parent's."""
    seen, edges, totals = (Counter(), Counter()), [[1.0, 1.0], [1.0, 1.0]], [0, 0]
    for html in LABELLED:
        nodes = parse(html).nodes
        marks = [nodes[1].mark]  # the root is as the element in it
        for n in nodes[1:]:
            marks.append(marks[n.parent] if n.mark is None else n.mark)
        for n, mark, features in zip(nodes, marks, evidence(nodes)):
            totals[mark] += 1
            seen[mark].update(features)
            if n.parent >= 0:
                edges[marks[n.parent]][mark] += 1
    odds = {f: (seen[1][f] + 0.5) / (totals[1] + 1) / ((seen[0][f] + 0.5) / (totals[0] + 1)) for f in seen[0] | seen[1]}
    return odds, [[e / sum(row) for e in row] for row in edges]


def marginals(nodes: list[Node]) -> list[float]:
    """The probability of every node to be main text, by exact message passing."""
    odds, edge = potentials()
    own = []
    for features in evidence(nodes):
        o = min(1e9, max(1e-9, math.prod([odds.get(f, 1.0) for f in features])))
        own.append((1 / (1 + o), o / (1 + o)))
    below = [list(o) for o in own]  # own evidence and that of all nodes underneath
    up = [(1.0, 1.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        no, yes = below[i]
        a, b = edge[0][0] * no + edge[0][1] * yes, edge[1][0] * no + edge[1][1] * yes
        up[i] = a / (a + b), b / (a + b)
        parent = below[nodes[i].parent]
        no, yes = parent[0] * up[i][0], parent[1] * up[i][1]
        parent[0], parent[1] = max(no / (no + yes), 1e-200), max(yes / (no + yes), 1e-200)
    belief = [below[0]] * len(nodes)
    for i in range(1, len(nodes)):
        no, yes = belief[nodes[i].parent]
        no, yes = no / up[i][0], yes / up[i][1]  # the parent's belief without this child
        down = no * edge[0][0] + yes * edge[1][0], no * edge[0][1] + yes * edge[1][1]
        no, yes = below[i][0] * down[0], below[i][1] * down[1]
        belief[i] = [max(no / (no + yes), 1e-200), max(yes / (no + yes), 1e-200)]
    return [b[1] for b in belief]


def main_text(html: str | None) -> str:
    """The page's main text; white space becomes one space, and blocks are joined by one."""
    page = parse(html)
    chosen = [p > 0.5 for p in marginals(page.nodes)]
    return " ".join("".join([t if node >= 0 and chosen[node] else " " if node < 0 or t.strip() else "" for node, t in page.text]).split())


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out, as is all markup. A page that is
    null, empty or without main text gives an empty text.
    """
    def extract(batches):
        for b in batches:
            texts = [main_text(h) for h in b["html"]]
            yield {"page_id": b["page_id"], "url": b["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    return map_batches(pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html")),
                       extract, "page_id long, url string, text string, n_chars long")
