"""Tokenize a page into tags and text runs, each labelled with the feature used to score it.

word:furniture  in boilerplate, such as a menu, an advert or a comment
word:outside    outside the region that the page marks as its content
word:apart      without `article` or `main`: not in a container like the one with the most words
word:link       in a link, except within an `article` or a heading
word:plain      any other word
tag:furniture   a boilerplate tag; `tag:inset` if it is within marked content
tag:inline      an inline tag
tag:text        a tag that structures body text
tag:<name>      any other tag
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from comarca.llm.html_elements import (
    INLINE_TAGS,
    TEXT_STRUCTURE_TAGS,
    Element,
    ContentSignal,
    OpenElementStack,
)

# Elements whose content is not rendered as text.
_NON_RENDERED_TAGS = set(
    "iframe noembed noframes noscript script style template textarea title".split()
)
# References this long are not valid code points and can exceed Python's int conversion limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>? )""",
    re.DOTALL | re.VERBOSE,
)


class Token(NamedTuple):
    """A tag of `element` or a text run within it.

    `trait` is its scoring feature, and `units` is its word count (1 for a tag). It starts at
    `offset` in the page, and `text` is its contribution to the extracted text.
    """

    trait: str
    units: int
    text: str
    offset: int
    element: Element

    @property
    def is_inline(self) -> bool:
        """Whether the token is inside a block rather than at a block boundary."""
        return self.trait.startswith("word:") or not self.text


def tokenize(page: str) -> list[Token]:
    """Tokenize a page in linear time, tolerating malformed markup.

    Comments, scripts, styles and other non-rendered content produce no tokens.
    """
    stack = OpenElementStack()
    tokens = list(_scan(page, stack))
    words_by_signal = Counter()
    words_by_container = Counter()
    for token in tokens:
        if token.trait == "word:plain":
            words_by_signal[token.element.mark] += token.units
            words_by_container[token.element.mark, token.element.box] += token.units
    content_signal = _select_content_signal(words_by_signal)
    largest_container = next(
        (
            container
            for (signal, container), _ in words_by_container.most_common()
            if signal >= content_signal
        ),
        0,
    )
    in_content_container = stack.within_likes_of(
        largest_container if content_signal < ContentSignal.MAIN else 0
    )

    def reclassify(token: Token) -> Token:
        if token.element.mark < content_signal:
            return token._replace(trait="word:outside")
        is_content = in_content_container[token.element.box] or token.element.heading
        return token if is_content else token._replace(trait="word:apart")

    return [
        reclassify(t) if t.trait in ("word:plain", "word:link") else t for t in tokens
    ]


def find_main_content_span(tokens: list[Token]) -> tuple[int, int] | None:
    """Return the half-open range of start offsets of `article` or `main` text runs, or None."""
    offsets = [
        token.offset
        for token in tokens
        if token.trait == "word:plain"
        and token.units
        and token.element.mark >= ContentSignal.MAIN
    ]
    return (offsets[0], offsets[-1] + 1) if offsets else None


def _scan(page: str, stack: OpenElementStack) -> Iterator[Token]:
    position = 0
    while position < len(page):
        tag = _MARKUP_PATTERN.search(page, position)
        start, end = tag.span() if tag else (len(page), len(page))
        if start > position:
            yield _make_text_token(
                _unescape_html(page[position:start]), position, stack.current
            )
        position = end
        if not tag or not tag[2]:
            continue
        closing = tag[1]
        name = tag[2].lower()
        attributes = tag[3]
        if name not in _NON_RENDERED_TAGS:
            element = stack.close(name) if closing else stack.open(name, attributes)
            yield _make_tag_token(name, start, element)
        elif not closing and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{name}\b", re.IGNORECASE).search(page, position)
            position = end_tag.start() if end_tag else len(page)


def _unescape_html(text: str) -> str:
    return html.unescape(
        _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def _select_content_signal(word_counts: Counter[ContentSignal]) -> ContentSignal:
    """Return the strongest signal that covers too many words to be just a teaser.

    The keyword-based `NAMED` signal applies only if marked content covers most of the page.
    """
    marked_count = word_counts.total() - word_counts[ContentSignal.NONE]
    if 4 * word_counts[ContentSignal.ARTICLE] > marked_count:
        return ContentSignal.ARTICLE
    if (
        4 * (word_counts[ContentSignal.ARTICLE] + word_counts[ContentSignal.MAIN])
        > marked_count
    ):
        return ContentSignal.MAIN
    return (
        ContentSignal.NAMED
        if marked_count > word_counts[ContentSignal.NONE]
        else ContentSignal.NONE
    )


def _make_text_token(text: str, offset: int, parent: Element) -> Token:
    if parent.furniture:
        return Token("word:furniture", len(text.split()), "", offset, parent)
    is_nav_link = (
        parent.link and not parent.heading and parent.mark < ContentSignal.ARTICLE
    )
    kind = "link" if is_nav_link else "plain"
    return Token(f"word:{kind}", len(text.split()), text, offset, parent)


def _make_tag_token(name: str, offset: int, element: Element) -> Token:
    if element.furniture:
        kind = "inset" if element.mark else "furniture"
    elif name in INLINE_TAGS:
        kind = "inline"
    elif name in TEXT_STRUCTURE_TAGS or (
        element.mark >= ContentSignal.MAIN and not element.edge
    ):
        kind = "text"
    else:
        kind = name
    return Token(f"tag:{kind}", 1, "" if name in INLINE_TAGS else " ", offset, element)
