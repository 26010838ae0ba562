"""Parse an HTML page into a token sequence of block elements and the text between them.

Each token hashes the full path from the root, so it identifies a structural role rather than just
a tag. The same word or tag gets different tokens in a menu and in an article.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout elements, as opposed to prose elements.
CONTAINER_TAGS = frozenset("root main article section div td form center".split())
# Elements that never contain the main text.
BOILERPLATE_TAGS = frozenset("nav aside footer header menu dialog".split())
_BLOCK_TAGS = (CONTAINER_TAGS | BOILERPLATE_TAGS | HEADING_TAGS) | frozenset(
    "p pre blockquote address ul ol li dl dt dd table caption tr th figure figcaption details"
    " summary fieldset legend hgroup".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

_ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_NON_CONTENT_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|svg|select|button|iframe|video|audio"
)
_MARKUP_RE = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z) | [!?][^<>]*+> |
        ({_NON_CONTENT_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z) |
        (/?[a-z][^\s/<>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Eight digits already exceed the Unicode range, and thousands would hit Python's int parsing limit.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SERIAL_NUMBER_RE = re.compile(r"\d{3}|[-_]\d")
# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_WORDS_RE = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|sidebar"
    r"|breadcrumbs?|masthead|header|footer|contentinfo|complementary|comments?|replies|cookies?"
    r"|consent|notice|alert|popup|modal|newsletter|subscribe|share|social|related|widget"
    r"|pagination)(?![a-z])"
)
_ARTICLE_HEADER_RE = re.compile(r"(?:article|entry|post|story)[-_]*header")


@dataclass(eq=False)
class Element:
    """A block element. `article` is its outermost enclosing article, which may be itself.

    `is_announced` flags likely boilerplate. `is_marked` flags `<article>` and `<main>` elements
    and their descendants.
    """

    tag: str
    token: int
    parent: "Element | None" = None
    is_announced: bool = False
    is_hidden: bool = False
    is_marked: bool = False
    is_nameless: bool = False
    nameless_children: int = 0
    article: "Element | None" = None


@dataclass(eq=False)
class Block:
    """A text block directly inside `parent`. `chars` is its length excluding link text."""

    text: str
    token: int
    parent: Element
    chars: int


def parse_page(html: str) -> list[Element | Block | int]:
    """Return a page's elements, text blocks and end tokens in order. Malformed HTML never raises.

    Every element gets an end token (the bitwise complement of its token), even without an end tag.
    """
    items = [current := Element("root", 0)]
    open_tags = Counter()
    text_buffer = []
    link_chars = 0
    in_link = False

    def close_element() -> Element:
        items.append(~current.token)
        open_tags[current.tag] -= 1
        return current.parent

    parts = _MARKUP_RE.split(html.removeprefix("\ufeff"))
    for text, tag, attributes in zip(
        parts[::4], [*parts[2::4], "hr"], [*parts[3::4], ""]
    ):
        if text:
            text_buffer.append(
                unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text
            )
            link_chars += len(text_buffer[-1].strip()) if in_link else 0
        tag = (tag or "").lower()
        name = tag.lstrip("/")
        if name in _BLOCK_TAGS or name == "hr":
            if text_buffer and (text := " ".join("".join(text_buffer).split())):
                non_link_chars = max(len(text) - link_chars, 0)
                items.append(
                    Block(
                        text, _hash_token(current, f" {text}"), current, non_link_chars
                    )
                )
            text_buffer, link_chars = [], 0
            if tag != name:
                in_link = False
                target_depth = max(open_tags[name] - 1, 0)
                while open_tags[name] > target_depth:
                    current = close_element()
            elif name != "hr":
                while current.tag == "p" or current.tag in _IMPLIED_END_TAGS.get(
                    name, ()
                ):
                    current = close_element()
                items.append(current := _create_child(current, name, attributes))
                open_tags[name] += 1
        elif name == "br":
            text_buffer.append(" ")
        elif name == "a":
            in_link = tag == name and "href" in attributes.lower()
    while current is not None:
        current = close_element()
    return items


def _hash_token(parent: Element, label: str) -> int:
    return xxhash.xxh3_64_intdigest(label.encode(), parent.token) >> 1


def _create_child(parent: Element, tag: str, attributes: str) -> Element:
    """Create a child element identified by its tag and its class, id and role names.

    Names with serial numbers are ignored. An unnamed `div` or `td` falls back to its position.
    """
    element = Element(tag, 0, parent)
    element.article = parent.article or (element if tag == "article" else None)
    element.is_marked = parent.is_marked or tag in ("article", "main")
    element.is_announced = tag == "form" or (
        tag == "article" and parent.article is not None
    )
    name = ""
    if attributes:
        attrs = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_RE.findall(attributes.lower())
        }
        names = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        name = ".".join(
            word for word in names.split() if not _SERIAL_NUMBER_RE.search(word)
        )
        element.is_announced |= bool(
            _BOILERPLATE_WORDS_RE.search(_ARTICLE_HEADER_RE.sub("", names))
        )
        style = attrs.get("style", "").replace(" ", "")
        element.is_hidden = "hidden" in attrs or "display:none" in style
    if not name and tag in ("div", "td"):
        parent.nameless_children += 1
        element.is_nameless, name = True, str(parent.nameless_children)
    element.token = _hash_token(parent, f"{tag}.{name}")
    return element
