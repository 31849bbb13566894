"""Tokenize HTML into a flat list of tags and text runs, with the features used for main text extraction."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# HTML element categories: block-level, void (no content) and boilerplate.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role that indicate menus, notices, ads and user comments.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</(?P=unseen)\s*>|\Z)
           | (?P<slash>/?) (?P<name>[a-z][^\s/>]*+) (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+) >?
           | [!?][^>]*+>?
         )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_CONTENT_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


class Token(NamedTuple):
    """A text run or a tag. ``text`` is ``None`` for tags."""

    features: tuple[str, ...]
    text: str | None = None
    ends_block: bool = False


@dataclass
class _Element:
    """An HTML element and its inherited context.

    ``block`` is the nearest enclosing block tag, ``region`` is the enclosing ``article`` (falling back
    to ``main``), and ``furniture`` flags boilerplate.
    """

    name: str
    parent: _Element | None = None
    block: str = "body"
    region: str | None = None
    in_link: bool = False
    furniture: bool = False
    holds_content: bool = False

    def child(self, name: str, attributes: str) -> _Element:
        region = (
            name
            if name == "article" or (name == "main" and not self.region)
            else self.region
        )
        block = name if name in BLOCK_TAGS else self.block
        in_link = self.in_link or name == "a"
        return _Element(
            name,
            self,
            block,
            region,
            in_link,
            _is_boilerplate(name, attributes, region),
        )


def _is_boilerplate(name: str, attributes: str, region: str | None) -> bool:
    if name in BOILERPLATE_TAGS or (name == "header" and not region):
        return True
    if not attributes or name in ("html", "body"):
        return False
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return True
    # Heading ids are usually generated from the heading text, so they do not indicate the element's purpose.
    keys = (
        ("class", "role") if re.fullmatch("h[1-6]", name) else ("class", "role", "id")
    )
    labels = (label for key in keys for label in values.get(key, "").split())
    relevant_labels = " ".join(
        label for label in labels if not label.startswith(_CONTENT_MODIFIER_PREFIXES)
    )
    words = {word.lower() for word in _NAME_PART.findall(relevant_labels)}
    is_page_header = (
        "header" in words
        and not region
        and words.isdisjoint(("article", "entry", "post"))
    )
    return is_page_header or not words.isdisjoint(BOILERPLATE_WORDS)


def _walk_html(page: str) -> Iterator[tuple[_Element, str | None]]:
    """Yield ``(element, text)`` per text run and ``(element, None)`` per start or end tag, repairing invalid nesting."""
    current, open_counts, position = _Element("document"), Counter(), 0

    def close_element(name: str) -> Iterator[tuple[_Element, None]]:
        nonlocal current
        remaining = open_counts[name] - 1
        while open_counts[name] > remaining:
            yield current, None
            open_counts[current.name] -= 1
            current = current.parent

    for match in _MARKUP.finditer(page):
        if match.start() > position:
            yield current, page[position : match.start()]
        position, name = match.end(), (match["name"] or "").lower()
        if match["slash"] and open_counts[name]:
            yield from close_element(name)
        elif name and not match["slash"]:
            while name in IMPLICITLY_CLOSED_BY.get(current.block, ()):
                yield from close_element(current.block)
            element = current.child(name, match["attributes"])
            yield element, None
            if name not in VOID_TAGS and (
                name in BLOCK_TAGS or not match["attributes"].endswith("/")
            ):
                current = element
                open_counts[name] += 1
    yield current, page[position:]


def tokenize(page: str | None) -> list[Token]:
    """Tokenize a page in linear time.

    Scripts, styles and comments are skipped. A boilerplate element, such as a menu or an ad, is
    collapsed to its outermost tag. A token's features are its type and, if the page has ``<article>``
    or ``<main>`` content, whether the token is inside that region.
    """
    events = list(_walk_html(page or ""))
    # An element that wraps the main content is never boilerplate, regardless of its tag or attributes.
    for element, _ in events:
        if element.name == "main" or (
            element.name == "h1" and element.region and not element.parent.furniture
        ):
            while element and not element.holds_content:
                element.holds_content, element = True, element.parent
    for element, _ in events:
        if element.parent:
            element.furniture = (
                element.furniture or element.parent.furniture
            ) and not element.holds_content
    regions = {
        element.region
        for element, text in events
        if text and not (element.furniture or text.isspace())
    }
    content_region = next(
        (name for name in ("article", "main") if name in regions), None
    )

    tokens = []
    for element, text in events:
        region_features = (
            ("marked" if element.region == content_region else "unmarked",)
            if content_region
            else ()
        )
        if text is not None and not element.furniture:
            tokens.append(
                Token(
                    (
                        f"word in {'a' if element.in_link else element.block}",
                        *region_features,
                    ),
                    html.unescape(text),
                )
            )
        elif text is None and not element.parent.furniture:
            is_block = element.name in BLOCK_TAGS
            kind = (
                "furniture"
                if element.furniture
                else element.name if is_block or element.name == "a" else "inline"
            )
            tokens.append(Token((f"tag {kind}", *region_features), ends_block=is_block))
    return tokens
