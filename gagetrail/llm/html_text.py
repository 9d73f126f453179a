"""The main text of web pages, by scoring the containers of their paragraphs.

Each page becomes a small tree. Navigation, adverts, forms and other furniture
are left out by element, or by a whole class, id or role name; what wraps an
article or most of the page's text is kept whatever its name. Every remaining paragraph passes
points for its length and commas to its container, half to the next one up, and
so on; a container's points are discounted by the share of its text that is
links. The best container is kept whole, and so is all other text of the page
but lists of links. Article and main elements have double points. Where one of them is best, they
are kept, with the titles, paragraphs and long blocks around them. Spark spreads the pages; a page is one small, independent piece
of work.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gagetrail.session import ship_package

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea)(?=[\s/>])(?:\"[^\"<]*\"|'[^'<]*'|[^>])*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
#: End tags of the elements whose content is no text of the page.
ENDS = {x: re.compile(rf"</{x}(?=[\s/>])[^>]*>", re.I) for x in "script style noscript template svg iframe textarea".split()}
#: A slash right after an unquoted value belongs to the value.
SELF_CLOSED = re.compile(r"(?:^<\w+|[\s\"'])/>\Z")
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
#: Elements that never close.
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that do not end a block of text.
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
ARTICLES = {"article", "main"}
#: Elements of page furniture.
FURNITURE = set("head title nav footer aside form button select dialog menu object".split())
#: Whole class, id and role names of page furniture.
FURNITURE_NAMES = set(
    "ad ads advert advertisement advertising ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle breadcrumb breadcrumbs "
    "comments comments-area comments-section comment-list comment-section complementary contentinfo cookie cookies cookie-banner "
    "cookie-bar cookie-consent cookie-message cookie-notice cookie-popup disqus disqus_thread footer page-footer site-footer gdpr "
    "gdpr-banner modal nav navbar navigation main-nav main-navigation nav-menu post-navigation site-nav site-navigation newsletter "
    "newsletter-signup pagination popup promo related related-articles related-posts replies share share-buttons sharing sidebar "
    "skip skip-link skip-to-content social social-links social-media social-share sponsor sponsored subscribe toolbar widget-area".split())
#: Names that mean furniture around an article, but within one a title, a remark, a code comment or the like.
OUTER_NAMES = set(
    "alert banner comment consent form header page-header site-header masthead menu menubar main-menu notice notification search "
    "search-form widget".split())


@dataclass
class Node:
    tag: str
    parent: Node | None
    inside: bool = False  # an article or main element
    furniture: bool = False
    skip: bool = False
    parts: list = field(default_factory=list)  # texts and child nodes, in page order
    points: float = 0.0
    length: int = 0
    linked: int = 0
    plain: int = 0  # characters outside links and furniture elements
    articles: int = 0  # article and main elements below, those within another not counted
    holds_blocks: bool = False  # of an inline element


def is_furniture(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not inside_article:
        return True
    if tag in ("html", "body") or tag in ARTICLES or tag in HEADINGS or not attributes:
        return False
    found = {m[0].lower(): "".join(m[1:]).lower().split() for m in ATTRIBUTE.findall(attributes)}
    names = {*found.get("class", ()), *found.get("role", ())}
    # Ids of sections and paragraphs, and all within an article, are link targets named after the text.
    if tag in ("div", "ul", "ol", "table") and not inside_article and "section" not in names:
        names.update(found.get("id", ()))
    return not names.isdisjoint(FURNITURE_NAMES) or not inside_article and not names.isdisjoint(OUTER_NAMES)


def parse(html: str) -> Node:
    """The page's tree. A new paragraph ends an open one; a closing tag without its opening tag is ignored.

    Scripts, drawings and the like are passed over. Without an end tag, code runs
    to the end of the page, and of the others only the tag is passed over.
    """
    root = node = Node("html", None)
    at, endless = 0, set()
    while token := TOKEN.search(html, at):
        if token.start() > at:
            node.parts.append(unescape(html[at: token.start()]))
        at = token.end()
        passed = (token[1] or "").lower()
        if passed and passed not in endless and not SELF_CLOSED.search(token[0]):
            if end := ENDS[passed].search(html, at):
                at = end.end()
            elif passed in ("script", "style"):
                at = len(html)
            else:
                endless.add(passed)
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            up = node
            while up is not root and up.tag != tag:
                up = up.parent
            node = up.parent if up is not root else node
            continue
        if tag in EMPTY:
            node.parts.append(" ")
            continue
        if tag not in INLINE:  # an unclosed paragraph, and what is open inside it, ends here
            up, inline = node, []
            while up.tag in INLINE and up.parent:
                inline.append(up)
                up = up.parent
            if up.tag == "p" or up.tag == tag == "li":
                node = up.parent
            else:
                for x in inline:
                    x.holds_blocks = True
        if tag == "body":  # ends an unclosed head
            up = node
            while up is not None and up.tag != "head":
                up = up.parent
            node = up.parent if up else node
        inside = node.inside or node.tag in ARTICLES
        child = Node(tag, node, inside, is_furniture(tag, token[4], inside))
        node.parts.append(child)
        node = child
    if at < len(html):
        node.parts.append(unescape(html[at:]))
    leave_out_furniture(root)
    return root


def leave_out_furniture(root: Node) -> None:
    """Mark what is furniture, with all in it, to be skipped.

    An element named like furniture, or a form, stays if it is a wrapper: if it
    holds an article, or most of the page's text and no article lies elsewhere.
    Articles within an article are its comments or teasers and do not count.
    Other furniture elements stay only if all articles of the page are in them,
    as after a forgotten end tag.
    """
    order, work = [], [(root, False)]
    while work:
        node, aside = work.pop()
        aside = aside or node.tag == "a" or node.furniture and node.tag in FURNITURE and node.tag != "form"
        order.append(node)
        node.plain = 0 if aside else len("".join(x for x in node.parts if isinstance(x, str)).strip())
        work += [(x, aside) for x in node.parts if isinstance(x, Node)]
    for node in reversed(order):  # children before parents
        if node.parent:
            node.parent.plain += node.plain
            node.parent.articles += 1 if node.tag in ARTICLES else node.articles
    for node in order:
        if node.furniture and (node.tag == "form" or node.tag not in FURNITURE and node.tag != "header"):
            wraps = node.articles and not node.inside or (node.inside or not root.articles) and node.plain * 2 > root.plain
        else:
            wraps = node.articles and not node.inside and node.articles == root.articles
        node.skip = node.parent is not None and node.parent.skip or node.furniture and not wraps


def blocks(nodes: list[Node]) -> list[str]:
    """The texts of the nodes' blocks in page order, white space made single."""
    found: list[str] = []
    open_text: list[str] = []
    work: list = list(reversed(nodes))
    end = object()
    while work:
        item = work.pop()
        if isinstance(item, str):
            open_text.append(item)
        elif item is end or item.tag not in INLINE:
            found.append("".join(open_text))
            open_text.clear()
        if isinstance(item, Node) and not item.skip:
            if item.tag not in INLINE:
                work.append(end)
            work.extend(reversed(item.parts))
    found.append("".join(open_text))
    return [x for x in (" ".join(t.split()) for t in found) if x]


def score(root: Node) -> list[Node]:
    """Add up lengths, links and points over the tree; returns the nodes that are not furniture."""
    order, work = [], [(root, False)]
    while work:
        node, linked = work.pop()
        linked = linked or node.tag == "a"
        order.append(node)
        text = "".join(x for x in node.parts if isinstance(x, str)).strip()
        node.length, node.linked = len(text), len(text) * linked
        work += [(x, linked) for x in node.parts if isinstance(x, Node) and not x.skip]
    for node in reversed(order):  # children before parents
        if node.parent:
            node.parent.length += node.length
            node.parent.linked += node.linked
    for node in order:
        own = "".join(x for x in node.parts if isinstance(x, str))
        if node.length and (node.tag in PARAGRAPHS or own.strip() and node.tag not in INLINE):
            passed = (1 + own.count(",") + min(node.length / 100, 5)) * (1 - node.linked / node.length)
            up = node.parent if node.tag in PARAGRAPHS else node
            while up is not None:
                up.points += passed
                passed /= 2
                up = up.parent
    for node in order:
        if node.length:
            node.points *= (1 - node.linked / node.length) * (2 if node.tag in ("article", "main") else 1)
    return order


def split(node: Node) -> list[Node]:
    """The blocks in a node, bare text and inline elements between them as paragraphs; none if it has no inner blocks."""
    found: list[Node] = []
    run, all_linked = None, node.linked == node.length
    for part in node.parts:
        if isinstance(part, Node) and (part.tag not in INLINE or part.holds_blocks):
            found.append(part)
            run = None
            continue
        if run is None:
            run = Node("p", node)
            found.append(run)
        run.parts.append(part)
        if isinstance(part, str):
            run.length += len(part.strip())
            run.linked += len(part.strip()) * all_linked
        elif not part.skip:
            run.length += part.length
            run.linked += part.linked
    return found if len(found) > 1 or run is None else []


def select(root: Node, centres: list[Node], marked: bool) -> list[Node]:
    """The centres and the other text of the page, in page order, without furniture and lists of links.

    On a page that has its article ``marked``, blocks outside it need a fifth of
    its length, unless they are titles, or paragraphs beside it or its wrappers.
    """
    whole, around = {id(x) for x in centres}, set()
    for node in centres:
        while node.parent is not None:
            node = node.parent
            around.add(id(node))
    least = max(x.length for x in centres) / 5 if marked else 0
    found, work = [], [(root, True)]
    while work:
        node, beside = work.pop()
        if node.skip or not node.length:
            continue
        outside = id(node) not in around
        reads_like_text = node.linked * 2 <= node.length and beside and (node.length >= least or node.tag in PARAGRAPHS)
        if id(node) in whole or outside and (node.tag == "h1" or reads_like_text):
            found.append(node)
        else:
            work += [(x, not outside or not marked) for x in reversed(split(node))]
    return found


def main_text(html: str | None) -> str:
    """The article of one page as plain text; empty if the page has none."""
    root = parse(html or "")
    nodes = [n for n in score(root) if n.length and n.tag not in INLINE and n.tag not in PARAGRAPHS]
    if not nodes:
        return ""
    articles = [n for n in nodes if n.tag in ARTICLES and not n.inside and n.linked * 2 <= n.length]
    points = lambda n: n.points
    # The article elements are the page's article unless a container apart from them has more points.
    around = {id(root)}
    for node in articles:
        while node.parent is not None:
            node = node.parent
            around.add(id(node))
    rivals = [n for n in nodes if not n.inside and n.tag not in ARTICLES and id(n) not in around] if articles else nodes
    best = max(rivals, key=points, default=None)
    if articles and (best is None or max(map(points, articles)) >= best.points):
        return " ".join(blocks(select(root, articles, True)))
    return " ".join(blocks(select(root, [*articles, best], False)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the main text of every page row, from its whole ``html``.

    Blocks follow each other in page order, joined by one space. A null or empty
    page, or one that is all furniture, has an empty text. Rows may repeat, and
    columns other than the three read are ignored.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", F.col("html").cast("string").alias("html")).mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
