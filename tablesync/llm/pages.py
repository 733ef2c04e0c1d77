"""Extract the main text of web pages by the ratios of their tag paths.

A page is cut into blocks of text, each with its path: the elements from the root down to the block,
with their classes. Paths whose blocks hold much text and punctuation outside links carry the article;
menus, teasers and footers don't. A path takes over part of the ratio of the containers around it, so that an
article's headings, lists and captions go with its paragraphs. Elements that are boilerplate by their name, role
or class count nothing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from math import sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tablesync.llm.batches import append_columns

#: A comment, a declaration or a tag; one that isn't closed reaches to the end of the page.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|</?([a-zA-Z][^\s/>]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

#: Elements whose content is not markup; they are passed over with it.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements within a line of text; all others start a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = {"html", "body", "div", "section", "article", "main", "center"}
#: Open elements that a new one ends, unless one of the second set lies between; other blocks end a paragraph.
ENDED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, set()),
}
PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "object"})

#: Elements and roles that never belong to an article.
ASIDE = {
    "aside", "audio", "button", "canvas", "datalist", "dialog", "fieldset", "footer", "head", "map", "menu", "nav", "noscript", "object", "select", "svg",
    "template", "video",
}
ASIDE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search", "toolbar"}
#: Words in a class or id that mark boilerplate, unless an article follows inside.
ASIDE_WORDS = re.compile(
    r"""(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|adsense|sponsor(?:ed)?|promos?|promotions?|banner|cookies?|consent|gdpr|notices?|notifications?|alert|popup
    |modal|overlay|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|sidebar|footer|masthead|(?:site|page|top|global)[-_ ]?header|copyright|comments?|commentlist|respond
    |disqus|replies|related|recommended|recommendations|share|sharing|social|newsletter|subscribe|subscription|signup|login|search|toolbar|skip)(?![a-z])""", re.X)
#: Class names that only say what else is on the page.
ABOUT_PAGE = re.compile(r"(?:has|with|without|no|is)[-_]|content-sidebar")
ARTICLE_ASIDE = {"comment", "comment-body", "reply", "ad", "advert", "promo", "related", "teaser"}

#: Elements nested deeper count as text of the ones around them, as in browsers.
DEPTH = 512
#: Share of a container's ratio that its blocks take over, again for each container further out.
SMOOTHING = 0.5
#: Least share of the page's best ratio that the paths of the article have.
THRESHOLD = 0.1


class Element(NamedTuple):
    name: str
    step: str  # in the path; empty for inline elements
    aside: bool  # boilerplate, with all inside
    doubtful: tuple[int, ...]  # where the elements around it start that look like boilerplate
    in_link: bool
    in_article: bool


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int  # characters within links


def attributes_of(tag: str) -> dict[str, str]:
    return {key.lower(): a or b or c for key, a, b, c in ATTRIBUTE.findall(tag)} if tag else {}


def is_aside(name: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element is boilerplate beyond doubt. A header inside an article belongs to it."""
    return (
        name in ASIDE or (name == "header" and not in_article) or "hidden" in attributes or attributes.get("role", "").lower() in ASIDE_ROLES
        or attributes.get("aria-hidden", "").lower() == "true" or "display:none" in attributes.get("style", "").replace(" ", "").lower())


def looks_aside(name: str, attributes: dict[str, str]) -> bool:
    """Whether an element looks like boilerplate by its class or id. Forms do, but some pages are one large form."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    if name == "article":
        return not ARTICLE_ASIDE.isdisjoint(names)
    if name in ("html", "body", "main"):
        return False
    spaced = (re.sub("(?<=[a-z])(?=[A-Z])", "-", x).lower() for x in names)
    return name == "form" or "header" in names or any(ASIDE_WORDS.search(x) and not ABOUT_PAGE.match(x) for x in spaced)


def blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with single spaces, without boilerplate."""
    found: list[tuple[tuple[int, ...], Block]] = []
    around: list[Element] = []
    parts: list[str] = []
    cleared: set[int] = set()  # elements that looked like boilerplate but hold an article
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append((around[-1].doubtful if around else (), Block(tuple(x.step for x in around if x.step), text, linked)))
            parts.clear()
            linked = 0

    def end_element(names: set[str], within: set[str], inline: bool = False) -> None:
        """End the innermost open element of these names and all in it, unless one of ``within`` lies between."""
        for position in range(len(around) - 1, -1, -1):
            if around[position].name in names:
                if any(x.step for x in around[position:]):
                    end_block()
                del around[position:]
                return
            if around[position].name in within or (inline and around[position].step):
                return

    while at < len(html):
        tag = MARKUP.search(html, at)
        start, end = tag.span() if tag else (len(html), len(html))
        if start > at and not (around and around[-1].aside):
            parts.append(html[at:start])
            if around and around[-1].in_link:
                linked += start - at
        at = end
        if not tag or not tag[1]:
            continue
        name = tag[1].lower()
        if html[start + 1] == "/":
            end_element({name}, set(), inline=name in INLINE)
            continue
        if name in RAW:
            closing = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
            at = closing.start() if closing else len(html)
            continue
        if name in EMPTY:
            if name == "hr":
                end_block()
            elif name == "br":
                parts.append(" ")
            continue
        attributes = attributes_of(tag[2])
        if name not in INLINE:
            end_block()
            end_element(*ENDED.get(name, PARAGRAPH))
        if len(around) == DEPTH:
            continue
        outer = around[-1] if around else Element("", "", False, (), False, False)
        aside = outer.aside or is_aside(name, attributes, outer.in_article)
        doubtful = outer.doubtful
        if not aside and looks_aside(name, attributes):
            doubtful += (start,)
        elif name in ("article", "main", "h1"):  # a heading only clears forms, since site banners have one too
            cleared.update(x for x in doubtful if name != "h1" or html[x + 1 : x + 5].lower() == "form")
        step = "" if name in INLINE else " ".join([name, *attributes.get("class", "").split()])
        around.append(Element(name, step, aside, doubtful, outer.in_link or name == "a", outer.in_article or name in ("article", "main")))
    end_block()
    return [block for doubtful, block in found if cleared.issuperset(doubtful)]


def containers(path: tuple[str, ...]) -> list[tuple[str, ...]]:
    """The containers around a block from the inside out; the page's body counts only for blocks directly in it."""
    ends = [end for end in range(len(path), 0, -1) if path[end - 1].split(" ", 1)[0] in CONTAINERS]
    return [path[:end] for at, end in enumerate(ends) if not at or path[end - 1].split(" ", 1)[0] not in ("html", "body")]


def main_text(html: str) -> str:
    """The text blocks of a page's article, joined by an empty line; empty if it has none."""
    page = blocks(html)
    count, chars, marks = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text, linked in page:
        count[path] += 1
        if 2 * linked < len(text):
            chars[path] += len(text) - linked
            marks[path] += len(PUNCTUATION.findall(text))
    # Text and punctuation per block, fused, and weighted by how much text has the path.
    ratio = {path: sqrt(chars[path] / n * (1 + marks[path] / n) * chars[path]) for path, n in count.items()}
    direct = defaultdict(float)
    for path, value in ratio.items():
        within = containers(path)
        for container in within[: 2 if within[:1] == [path] else 1]:  # a div with text of its own is also a paragraph of the next
            direct[container] = max(direct[container], value)
    smooth = {path: max([value, *(SMOOTHING ** (up + 1) * direct[x] for up, x in enumerate(containers(path)))]) for path, value in ratio.items()}
    least = THRESHOLD * max(smooth.values(), default=0)
    return "\n\n".join(
        text for path, text, linked in page
        if smooth[path] >= least > 0 and (2 * linked < len(text) or ratio[path] >= least or path[-1].split(" ", 1)[0] in HEADINGS))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Put ``text``, the main text of each page, and ``n_chars``, its code points, in place of the column ``html``.

    A null or empty page, and one without an article, has the empty text. Whole pages are read, whatever their length.
    Columns named ``text`` or ``n_chars`` are replaced, others pass through, and repeated rows stay.
    """
    def texts(column: pa.Array) -> list[pa.Array]:
        found = [main_text(page.as_py() or "") for page in column]
        return [pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]

    return append_columns(pages, html, "text string, n_chars long", texts, drop=True)
