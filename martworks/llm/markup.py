"""Split HTML, including malformed HTML, into text blocks in linear time."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Element categories from the HTML standard.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to the open elements it implicitly closes.
_IMPLICIT_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# CSS classes such as `has-sidebar` that describe a state or topic rather than the element's role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no|category|tag)[-_]\S+|\S+[-_](?:open|closed|enabled))(?!\S)"
)
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. `names` holds the tokens from its tag, class, id and role."""

    tag: str
    names: frozenset[str]
    parent: "Element | None"
    depth: int = 0
    is_link: bool = False
    is_hidden: bool = False
    block: "Element | None" = None


@dataclass(eq=False)
class Block:
    """A run of text within a block-level `element`.

    `shared_depth` is the depth of the ancestor it shares with the previous block.
    """

    text: str
    link_density: float
    element: Element
    shared_depth: int


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag, attributes), skipping raw text such as scripts."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield html[pos : match.start()], bool(slash), tag, attributes
        pos = match.end()
        if tag in _RAW_TEXT_END_PATTERNS and not slash and not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    yield html[pos:], True, "html", ""


def _create_element(tag: str, attributes: str, parent: Element) -> Element:
    parsed_attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(
        parsed_attrs[name] for name in ("class", "id", "role") if name in parsed_attrs
    )
    names = frozenset(
        [
            tag,
            *map(
                str.lower,
                _NAME_PART_PATTERN.findall(_QUALIFIER_PATTERN.sub("", identifiers)),
            ),
        ]
    )
    is_link = parent.is_link or (tag == "a" and "href" in parsed_attrs)
    is_hidden = (
        tag in _IGNORED_TAGS
        or "hidden" in parsed_attrs
        or _HIDDEN_STYLE_PATTERN.search(parsed_attrs.get("style", ""))
    )
    is_hidden = parent.is_hidden or bool(is_hidden)
    element = Element(tag, names, parent, parent.depth + 1, is_link, is_hidden)
    element.block = element if tag in _BLOCK_TAGS else parent.block
    return element


def _visible_length(text: str) -> int:
    return len("".join(text.split()))


def segment(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible text blocks and all elements, both in document order.

    The first element is the root. Blocks end at block-level tags and at two consecutive `<br>` tags.
    """
    current = Element("", frozenset(), None)
    current.block = current
    elements, blocks, open_counts = [current], [], Counter()
    parts, link_chars, shared_depth, after_break = [], 0, 0, False

    def close_element(tag: str) -> None:
        nonlocal current
        while open_counts[tag]:
            closed_tag, current = current.tag, current.parent
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    for text, is_end, tag, attributes in _tokenize_html(html):
        if text and not current.is_hidden:
            parts.append(unescape(_OVERLONG_REFERENCE_PATTERN.sub("�", text)))
            link_chars += _visible_length(parts[-1]) if current.is_link else 0
            after_break = after_break and text.isspace()
        is_unmatched_end = is_end and not open_counts[tag] and tag not in ("p", "html")
        if (tag in _BLOCK_TAGS and not is_unmatched_end) or (
            tag == "br" and after_break
        ):
            if words := "".join(parts).split():
                block_text = " ".join(words)
                link_density = link_chars / (len(block_text) - len(words) + 1)
                blocks.append(
                    Block(block_text, link_density, current.block, shared_depth)
                )
                shared_depth = current.block.depth
            parts, link_chars = [], 0
        if tag == "br":
            parts.append(" ")
            after_break = True
        elif is_end:
            close_element(tag)
        elif tag in _BLOCK_TAGS:
            close_element("p")
        while not is_end and current.tag in _IMPLICIT_END_TAGS.get(tag, ()):
            close_element(current.tag)
        shared_depth = min(shared_depth, current.depth)
        is_self_closing = tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a")
        if tag and not is_end and not is_self_closing:
            current = _create_element(tag, attributes, current)
            elements.append(current)
            open_counts[tag] += 1
    return blocks, elements
