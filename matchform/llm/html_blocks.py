"""Parse possibly malformed HTML into text blocks linked to their DOM elements."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

ARTICLE = "article"
MAIN = "main"
BOILERPLATE = "boilerplate"

# Standard HTML elements, grouped by how their content is parsed.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
}

# Tags and class, id or role keywords that commonly identify page regions.
_LAYOUT_TAGS = set("aside footer header nav".split())
_WIDGET_TAGS = set(
    "audio button canvas dialog form label menu object select svg video".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_ARTICLE_WORDS = set("article articlebody entry post story".split())
_MAIN_WORDS = {"content", "main"}
_STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_END_TAGS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in _SKIPPED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False)
class Element:
    """A DOM element. Its page `region` comes from its own markup or is inherited."""

    name: str
    parent: "Element | None"
    depth: int
    region: str | None
    n_chars: int = 0
    holds_headline: bool = False


@dataclass
class Block:
    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed."""
    builder = _PageBuilder()
    for text, is_end_tag, name, attributes in _iter_tags(html):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.close(name)
        elif name:
            builder.open(name, attributes)
    return builder.finish()


def tree_distance(left: Element, right: Element, limit: int) -> int:
    """Return the path length between two elements in the tree, capped at `limit`."""
    for distance in range(limit):
        if left is right:
            return distance
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return limit


def _iter_tags(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments and skipped tags have an empty name."""
    position = 0
    while tag := _MARKUP.search(html, position):
        text = html[position : tag.start()]
        position = tag.end()
        slash, name, attributes = tag.groups("")
        name = name.lower()
        if name in _END_TAGS:
            if not slash and not attributes.endswith("/"):
                position = _END_TAGS[name].search(html, position).end()
            name = slash = ""
        yield text, bool(slash), name, attributes
    yield html[position:], False, "", ""


def _classify_region(name: str, attributes: str) -> str | None:
    if name in _LAYOUT_TAGS or name in _WIDGET_TAGS:
        return BOILERPLATE
    tag_region = name if name in (ARTICLE, MAIN) else None
    if not attributes or name in ("html", "body"):
        return tag_region
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    words = {
        word.lower().rstrip("0123456789")
        for key in values.keys() & {"class", "id", "role", "itemprop"}
        for token in values[key].split()
        if not token.startswith(_STATE_PREFIXES)
        for word in _NAME_WORD.findall(token)
    }
    if re.fullmatch("h[1-6]", name):
        # A heading's id is derived from its text, so it carries no layout information.
        words = set()
    is_hidden = "hidden" in values or _INVISIBLE.search(values.get("style", ""))
    if is_hidden or words & _BOILERPLATE_WORDS:
        return BOILERPLATE
    if words & _ARTICLE_WORDS:
        return tag_region or ARTICLE
    return tag_region or (MAIN if words & _MAIN_WORDS else None)


class _PageBuilder:
    """Incremental DOM tree builder. Inline elements are added only if they are boilerplate."""

    def __init__(self):
        self._current = Element("", None, 0, None)
        self._elements = [self._current]
        self._open: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._texts: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self._texts.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            self._texts.append(" ")
            return
        if name == "a":
            self._in_link = "href" in attributes.lower()
        # Skip classification inside <pre>, where class names come from syntax highlighting.
        region = None if self._open["pre"] else _classify_region(name, attributes)
        if name in _INLINE_TAGS and region != BOILERPLATE and not self._open[name]:
            return
        self._end_block()
        while name in _IMPLICITLY_CLOSED_BY.get(self._current.name, ()) or (
            self._current.name == "p"
            and name not in _INLINE_TAGS
            and name not in _WIDGET_TAGS
        ):
            self._pop()
        if name not in _VOID_TAGS and not (
            attributes.endswith("/") and region == BOILERPLATE
        ):
            self._current = Element(
                name, self._current, self._current.depth + 1, region
            )
            self._current.holds_headline = name in ("h1", "main")
            self._elements.append(self._current)
            self._open[name] += 1

    def close(self, name: str) -> None:
        if name == "a" or name not in _INLINE_TAGS:
            self._in_link = False
        if name not in _INLINE_TAGS or self._open[name]:
            self._end_block()
        target_open_count = self._open[name] - 1
        while self._open[name] > max(target_open_count, 0):
            self._pop()

    def finish(self) -> list[Block]:
        """Propagate regions down the tree and return the blocks.

        Descendants of boilerplate are boilerplate regardless of their own markup. A wrapper that
        contains the headline and most of the text is not treated as boilerplate.
        """
        self._end_block()
        root, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.n_chars += element.n_chars
            element.parent.holds_headline |= element.holds_headline
        for element in descendants:
            parent_region = element.parent.region
            wraps_page = (
                element.name not in _LAYOUT_TAGS and 2 * element.n_chars > root.n_chars
            )
            if element.region == BOILERPLATE:
                if element.holds_headline and (wraps_page or parent_region == ARTICLE):
                    element.region = parent_region
            elif element.region is None or parent_region in (BOILERPLATE, ARTICLE):
                element.region = parent_region
        return self._blocks

    def _pop(self) -> None:
        self._open[self._current.name] -= 1
        self._current = self._current.parent

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            self._blocks.append(
                Block(text, min(self._link_chars / len(text), 1), self._current)
            )
            self._current.n_chars += len(text)
        self._texts, self._link_chars = [], 0
