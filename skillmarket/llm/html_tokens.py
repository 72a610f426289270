"""Tokenize HTML into a flat sequence of tags and text nodes, each annotated with its structural context."""

import re
from collections import Counter
from collections.abc import Container
from html import unescape
from typing import NamedTuple

# HTML element categories: inline, void, and implicitly closed by the next start tag of the same name.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Tags and class, id or role keywords that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Keywords that indicate an article container, and prefixes of classes that only describe layout and are ignored.
_MAIN_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?:svg|iframe|template)\b[^<>]*/>
    | <(script|style|title|textarea|noscript|template|svg|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HINT_ATTRIBUTES = re.compile("class|id|role|hidden|style")

NO_MARK, MAIN, ARTICLE = range(3)


class Context(NamedTuple):
    """A token's enclosing block, and whether it is inside a link, boilerplate (``furniture``) or a marked container."""

    block: str = "body"
    link: bool = False
    furniture: bool = False
    mark: int = NO_MARK


class Token(NamedTuple):
    """A named tag, or a text node with character references decoded. ``depth`` is the number of enclosing elements."""

    offset: int
    depth: int
    tag: str
    text: str
    context: Context


def _parse_attribute_hints(attributes: str) -> tuple[bool, bool]:
    """Return two flags from a start tag's attributes: (is boilerplate or hidden, is main content)."""
    if not _HINT_ATTRIBUTES.search(lowered := attributes.lower()):
        return False, False
    values = {name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(lowered)}
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    parts = [re.split(r"[^a-z]+", label) for label in labels]
    words = {word for label in parts if label[0] not in _LAYOUT_WORDS for word in label}
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return is_hidden or not words.isdisjoint(_BOILERPLATE_WORDS), not words.isdisjoint(
        _MAIN_WORDS
    )


class _OpenElements:
    """The stack of open elements at the current position. Tolerates missing and unmatched end tags."""

    def __init__(self):
        self._stack = [("", Context())]
        self._counts = Counter()

    @property
    def context(self) -> Context:
        return self._stack[-1][1]

    @property
    def depth(self) -> int:
        return len(self._stack) - 1

    def close(self, tag: str) -> Context:
        name, context = "", self.context
        while self._counts[tag] and name != tag:
            name, context = self._stack.pop()
            self._counts[name] -= 1
        return context

    def open(self, tag: str, attributes: str, is_wrapper: bool) -> Context:
        if tag in _VOID:
            return self.context
        if tag not in INLINE and self.context.block == "p":
            self.close("p")
        elif tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1][0] == tag:
            self.close(tag)
        parent = self.context
        if tag == "h1" and parent.furniture and self._stack[-2][1].mark == ARTICLE:
            # The headline belongs to the article even if the rest of the article's header is boilerplate.
            parent = self._stack[-2][1]
        is_boilerplate, is_main = (
            _parse_attribute_hints(attributes)
            if attributes and tag not in ("html", "body", "main")
            else (False, False)
        )
        context = Context(
            parent.block if tag in INLINE else tag,
            parent.link or tag == "a",
            ((is_boilerplate or tag in _BOILERPLATE_TAGS) and not is_wrapper)
            or (parent.furniture and tag != "main"),
            max(
                parent.mark,
                (
                    ARTICLE
                    if tag == "article"
                    else MAIN if is_main or tag == "main" else NO_MARK
                ),
            ),
        )
        self._stack.append((tag, context))
        self._counts[tag] += 1
        return context


def tokenize_html(html: str, wrapper_offsets: Container[int] = ()) -> list[Token]:
    """Return tags and text nodes in document order, skipping comments, scripts, styles and other non-rendered text.

    Elements that start at ``wrapper_offsets`` are not flagged as boilerplate by their own tag or attributes.
    """
    tokens, elements, position = [], _OpenElements(), 0

    def add_text(end: int) -> None:
        if end > position:
            tokens.append(
                Token(
                    position,
                    elements.depth,
                    "",
                    unescape(html[position:end]),
                    elements.context,
                )
            )

    for markup in _MARKUP.finditer(html):
        add_text(markup.start())
        _, closing, name, attributes = markup.groups()
        if name:
            tag, depth = name.lower(), elements.depth
            context = (
                elements.close(tag)
                if closing
                else elements.open(tag, attributes, markup.start() in wrapper_offsets)
            )
            tokens.append(
                Token(markup.start(), min(depth, elements.depth), tag, "", context)
            )
        position = markup.end()
    add_text(len(html))
    return tokens
