"""Assign each token a zone based on the page's element nesting, for use as a scoring feature.

A token is ``OUTSIDE`` the likely article container, ``INSIDE`` a container that is explicitly marked by its tag or
class, or otherwise ``UNMARKED``.
"""

from itertools import zip_longest
from typing import NamedTuple

from skillmarket.llm.html_tokens import ARTICLE, MAIN, NO_MARK, Token, tokenize_html

INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# Fractions of a page's non-link words: the minimum for an article container and the maximum for boilerplate.
_CONTAINER_SHARE = 0.25
_WRAPPER_SHARE = 0.5


class Page(NamedTuple):
    """A parsed page: its tokens, each token's size in words or tags, and each token's zone."""

    tokens: list[Token]
    sizes: list[int]
    zones: list[str]


class _Element(NamedTuple):
    start_tag: Token
    content: range
    words: int


def _is_plain(token: Token) -> bool:
    return not token.context.link and token.context.block != "h1"


def _count_plain_words(tokens: list[Token]) -> list[int]:
    return [len(token.text.split()) if _is_plain(token) else 0 for token in tokens]


def _find_headline(tokens: list[Token]) -> int | None:
    h1_indices = (i for i, token in enumerate(tokens) if token.tag == "h1")
    return max(
        h1_indices,
        key=lambda i: (not tokens[i].context.furniture, tokens[i].context.mark),
        default=None,
    )


def _find_enclosing_elements(
    tokens: list[Token], word_counts: list[int], index: int
) -> list[_Element]:
    """Return the ancestors of the token at ``index``, innermost first, using a single outward scan."""
    ancestors = []
    start = index
    end = index
    word_count = 0
    for depth in range(tokens[index].depth, 0, -1):
        while tokens[start - 1].depth >= depth:
            start -= 1
            word_count += word_counts[start]
        while end < len(tokens) and tokens[end].depth >= depth:
            word_count += word_counts[end]
            end += 1
        ancestors.append(_Element(tokens[start - 1], range(start, end), word_count))
    return ancestors


def _tokenize_ignoring_wrappers(html: str) -> list[Token]:
    """Tokenize ``html``. A form or layout element wrapping the headline and most words is not boilerplate."""
    tokens = tokenize_html(html)
    headline = _find_headline(tokens)
    if headline is None or not tokens[headline].context.furniture:
        return tokens
    word_counts = _count_plain_words(tokens)
    threshold = _WRAPPER_SHARE * sum(word_counts)
    ancestors = _find_enclosing_elements(tokens, word_counts, headline)
    return tokenize_html(
        html,
        {
            element.start_tag.offset
            for element in ancestors
            if element.words > threshold
        },
    )


def _find_content_container(tokens: list[Token], word_counts: list[int]) -> range:
    """Return the token range of the headline's nearest ancestor that is an article or has enough words.

    Ancestors that are only part of an article are skipped. Falls back to the whole page.
    """
    headline = _find_headline(tokens)
    if headline is not None and not tokens[headline].context.furniture:
        ancestors = _find_enclosing_elements(tokens, word_counts, headline)
        threshold = _CONTAINER_SHARE * sum(word_counts)
        for (start_tag, content, word_count), parent in zip_longest(
            ancestors, ancestors[1:]
        ):
            parent_marked = (
                parent
                and parent.start_tag.context.mark
                >= tokens[headline].context.mark
                > NO_MARK
            )
            if (word_count > threshold or start_tag.tag == "article") and not (
                parent_marked or start_tag.tag == "section"
            ):
                return content
    return range(len(tokens))


def _assign_zones(tokens: list[Token], sizes: list[int]) -> list[str]:
    word_counts = [
        size if not t.tag and not t.context.furniture and _is_plain(t) else 0
        for t, size in zip(tokens, sizes)
    ]
    container = _find_content_container(tokens, word_counts)
    words_by_mark = [0] * (ARTICLE + 1)
    for i in container:
        words_by_mark[tokens[i].context.mark] += word_counts[i]
    mark = next(
        (
            kind
            for kind in (ARTICLE, MAIN)
            if sum(words_by_mark[kind:]) > _CONTAINER_SHARE * sum(words_by_mark)
        ),
        NO_MARK,
    )
    content_zone = UNMARKED if mark == NO_MARK else INSIDE
    return [
        (
            content_zone
            if i in container
            and (token.context.mark >= mark or token.context.block == "h1")
            else OUTSIDE
        )
        for i, token in enumerate(tokens)
    ]


def parse_page(html: str) -> Page:
    """Parse ``html`` into tokens with their sizes and zones. Consecutive boilerplate tokens count as one tag."""
    tokens = _tokenize_ignoring_wrappers(html)
    sizes = []
    in_boilerplate = False
    for token in tokens:
        is_collapsed = in_boilerplate and token.context.furniture
        in_boilerplate = token.context.furniture
        sizes.append(0 if is_collapsed else 1 if token.tag else len(token.text.split()))
    return Page(tokens, sizes, _assign_zones(tokens, sizes))
