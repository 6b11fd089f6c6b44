"""Track open HTML elements and classify them as main content or boilerplate."""

import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

# HTML tag categories.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
TEXT_STRUCTURE_TAGS = HEADING_TAGS | set(
    "blockquote br caption dd dl dt figcaption figure hr li ol p pre table tbody td th thead tr "
    "ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_WIDGET_TAGS = set("button select svg".split())
_BOILERPLATE_TAGS = _WIDGET_TAGS | set("aside dialog footer menu nav".split())
_SIBLING_CLOSED_TAGS = set("dd dt li option td th tr".split())
_PARAGRAPH_CLOSING_TAGS = (
    (TEXT_STRUCTURE_TAGS | _BOILERPLATE_TAGS) - _WIDGET_TAGS - {"br"}
)
_PARAGRAPH_CLOSING_TAGS |= set("article div form header main section".split())

# Keywords in class, id and role attributes that indicate boilerplate, main content or layout.
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog foot "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_CONTENT_KEYWORDS = set("article body content entry main post story".split())
_LAYOUT_KEYWORDS = set("has layout no with".split())

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")


class ContentSignal(IntEnum):
    """How strongly the markup indicates that an element is the main content."""

    NONE = 0
    NAMED = 1
    MAIN = 2
    ARTICLE = 3


class Element(NamedTuple):
    """An HTML element, including the state inherited from its ancestors.

    `furniture` is the type of boilerplate it belongs to, if any. `mark` is its content signal, and
    `edge` is true if that signal starts at this element. `box` is the id of the nearest container,
    such as a `div`.
    """

    name: str = ""
    furniture: str = ""
    mark: ContentSignal = ContentSignal.NONE
    edge: bool = False
    link: bool = False
    heading: bool = False
    box: int = 0


class OpenElementStack:
    """Stack of the elements open at the current position. Unmatched end tags are ignored."""

    def __init__(self) -> None:
        self._stack = [Element()]
        self._counts: Counter[str] = Counter()
        self._boxes = [(0, "")]

    @property
    def current(self) -> Element:
        """The innermost open element."""
        return self._stack[-1]

    def open(self, name: str, attributes: str) -> Element:
        """Open an element, first closing any elements that its start tag implicitly ends."""
        if name in _PARAGRAPH_CLOSING_TAGS:
            self.close("p")
        if name == "a" or (name in _SIBLING_CLOSED_TAGS and self.current.name == name):
            self.close(name)
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        element = _create_child_element(self.current, name, attrs)
        if (
            name in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith(('"/', "'/", " /"))
        ):
            return element
        if name not in INLINE_TAGS and name not in TEXT_STRUCTURE_TAGS:
            self._boxes.append((element.box, f"{name} {attrs.get('class')}"))
            element = element._replace(box=len(self._boxes) - 1)
        self._stack.append(element)
        self._counts[name] += 1
        return element

    def close(self, name: str) -> Element:
        """Close the innermost element with this name, along with its open descendants."""
        while self._counts[name]:
            element = self._stack.pop()
            self._counts[element.name] -= 1
            if element.name == name:
                return element
        return self.current._replace(edge=False)

    def within_likes_of(self, container_id: int) -> list[bool]:
        """Flag each container that has, or is nested in, the tag/class path of `container_id`."""
        path_index: dict[tuple[int, str], int] = {}
        path_ids = [0]
        for parent, label in self._boxes[1:]:
            path_ids.append(
                path_index.setdefault((path_ids[parent], label), len(path_index) + 1)
            )
        matches = [container_id == 0]
        for (parent, _), path_id in zip(self._boxes[1:], path_ids[1:], strict=True):
            matches.append(matches[parent] or path_id == path_ids[container_id])
        return matches


def _create_child_element(parent: Element, name: str, attrs: dict[str, str]) -> Element:
    """Create an element that inherits its parent's state unless its tag or attributes override it."""
    signal, own_type = _classify_element(name, attrs)
    if own_type == "title block" and not parent.mark:
        own_type = "part"
    # A wrapper may contain the whole page, and an article's title block contains its heading.
    exits_boilerplate = {
        "wrapper": signal,
        "title block": name in HEADING_TAGS,
        "": True,
    }.get(parent.furniture)
    boilerplate_type = (
        parent.furniture
        if exits_boilerplate is None
        else own_type or ("" if exits_boilerplate else parent.furniture)
    )
    signal = parent.mark if boilerplate_type else max(signal, parent.mark)
    in_link = name == "a" or (parent.link and name in INLINE_TAGS)
    in_heading = name in HEADING_TAGS or (parent.heading and name in INLINE_TAGS)
    return Element(
        name,
        boilerplate_type,
        signal,
        signal > parent.mark,
        in_link,
        in_heading,
        parent.box,
    )


def _classify_element(name: str, attrs: dict[str, str]) -> tuple[ContentSignal, str]:
    """Return an element's content signal and its boilerplate type (empty if it has none)."""
    attr_text = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    words = (
        set()
        if name in ("html", "body")
        else set(map(str.lower, _NAME_WORD_PATTERN.findall(attr_text)))
    )
    boilerplate_words = words & _BOILERPLATE_KEYWORDS

    if name == "article" or attrs.get("itemprop") == "articleBody":
        signal = ContentSignal.ARTICLE
    elif "main" in (name, attrs.get("role")):
        signal = ContentSignal.MAIN
    else:
        has_content_name = (
            words & _CONTENT_KEYWORDS
            and not boilerplate_words
            and name in ("div", "section", "td")
        )
        signal = ContentSignal.NAMED if has_content_name else ContentSignal.NONE

    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        return signal, "hidden"
    if name == "header" or boilerplate_words == {"header"}:
        return signal, "title block"
    if name == "form" or (boilerplate_words and words & _LAYOUT_KEYWORDS):
        return signal, "" if signal else "wrapper"
    return signal, "part" if boilerplate_words or name in _BOILERPLATE_TAGS else ""
