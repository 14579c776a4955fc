"""Main text extraction from web pages using two-pass, rule-based block classification.

The first pass classifies each block by length, stop-word density and link density, following Pomikálek,
"Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The second pass resolves blocks
that were too short to classify, using the nearest classified block on each side. Blocks that the
markup identifies as boilerplate or as outside the article are excluded before either pass.
"""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from martworks.llm.columns import apply_row_udf, text_or_empty, with_struct_fields
from martworks.llm.markup import HEADINGS, Block, Element, segment

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he in is it not of on or she that the
    their they this to was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine einen es für im ist mit nach nicht sich
    sie sind und von wird zu
    au aux avec ce dans de du elle en est et il la le les ne par pas pour que qui se sont sur un une
    al como con del el las lo los más no para pero por su una y""".split()
)

# Keywords in a tag, class, id or role that identify boilerplate or article content.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog discussion footer form gdpr
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply respond share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)
ARTICLE_NAMES = frozenset("article entry post story".split())
CONTENT_NAMES = ARTICLE_NAMES | {"content", "main"}
MENU_NAMES = frozenset("menu nav navbar navigation".split())

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
SHORT = "short"

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|kommentare|commentaires|comentarios)[ (\d):]*",
    re.IGNORECASE,
)

_MENU_ENTRIES = 3
_PAGE_TAGS = ("html", "body")
_PROSE_TAGS = HEADINGS | {"blockquote", "p", "pre"}


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters and densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    low_stop_words: float = 0.1
    high_stop_words: float = 0.2
    doubtful_links: float = 0.35
    max_links: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS


class Neighbour(NamedTuple):
    """A classified neighbouring block, `levels` below the common ancestor at `common_depth`."""

    is_good: bool
    common_depth: int
    levels: int


def _sum_over_subtrees(totals: Counter, elements: list[Element]) -> Counter:
    """Add each element's value to all of its ancestors, updating `totals` in place."""
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _measure_unlinked_text(blocks: list[Block], elements: list[Element]) -> Counter:
    """Return the text length of each element's subtree, excluding links and `h1` headings."""
    text_lengths = Counter()
    for block in blocks:
        if block.element.tag != "h1":
            text_lengths[block.element] += len(block.text) * (1 - block.link_density)
    return _sum_over_subtrees(text_lengths, elements)


def _find_headlines(blocks: list[Block], rules: BlockRules) -> list[Element]:
    """Return the `h1` elements followed by prose, skipping site titles followed by a menu."""
    headlines, pending, consecutive_links = [], [], 0
    for block in blocks:
        consecutive_links = (
            consecutive_links + 1 if block.link_density > rules.max_links else 0
        )
        if consecutive_links >= _MENU_ENTRIES:
            pending = []
        elif block.element.tag == "h1":
            pending.append(block.element)
        elif not consecutive_links and len(block.text) >= rules.short_length:
            headlines += pending
            pending = []
    return headlines


def _find_comment_blocks(blocks: list[Block]) -> set[Block]:
    """Return the blocks from each comment section heading to the end of its parent element."""
    comment_blocks, section_depth = set(), None
    for block in blocks:
        if section_depth is not None and block.shared_depth < section_depth:
            section_depth = None
        if (
            section_depth is None
            and block.element.tag in HEADINGS
            and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            section_depth = block.element.depth - 1
        if section_depth is not None:
            comment_blocks.add(block)
    return comment_blocks


def _collect_subtrees(roots: list[Element], elements: list[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _find_boilerplate(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Return the elements that match a boilerplate keyword, along with their descendants.

    Article headers and page wrappers are exempt. A wrapper contains the `main` element, or contains
    the headline and most of the text, or is a form containing a menu and most of the text.
    """

    def count_per_subtree(predicate: Callable[[Element], bool]) -> Counter:
        return _sum_over_subtrees(Counter(filter(predicate, elements)), elements)

    text_lengths = _measure_unlinked_text(blocks, elements)
    headline_counts = count_per_subtree(lambda element: element.tag == "h1")
    heading_counts = count_per_subtree(lambda element: element.tag in HEADINGS)
    main_counts = count_per_subtree(lambda element: element.tag == "main")
    menu_counts = count_per_subtree(
        lambda element: not element.names.isdisjoint(MENU_NAMES)
    )

    def is_article_header(element: Element) -> bool:
        parent = element.parent
        if headline_counts[element] and "article" in (element.tag, parent.tag):
            return True
        if element.names & BOILERPLATE_NAMES != {"header"} or "site" in element.names:
            return False
        names = (
            element.names if parent.tag in _PAGE_TAGS else element.names | parent.names
        )
        in_article = (
            element.tag in HEADINGS
            or parent.tag == "main"
            or bool(names & ARTICLE_NAMES)
        )
        return in_article and heading_counts[element] > 0 and not menu_counts[element]

    def is_page_wrapper(element: Element) -> bool:
        if element.tag in _PAGE_TAGS or main_counts[element]:
            return True
        has_most_text = 2 * text_lengths[element] > text_lengths[elements[0]]
        is_page_form = element.tag == "form" and menu_counts[element] > 0
        return has_most_text and (headline_counts[element] > 0 or is_page_form)

    candidates = [element for element in elements if element.names & BOILERPLATE_NAMES]
    return _collect_subtrees(
        [e for e in candidates if not (is_page_wrapper(e) or is_article_header(e))],
        elements,
    )


def _find_article(
    blocks: list[Block], elements: list[Element], rules: BlockRules
) -> Element | None:
    """Return the article container, or None if the markup does not identify one.

    `blocks` must exclude boilerplate. Selects the innermost ancestor of the headlines that is an
    `article` or, failing that, has enough text, preferably with an article keyword. Without
    headlines, selects the innermost element that has a content keyword and most of the text.
    """
    text_lengths = _measure_unlinked_text(blocks, elements)
    root = elements[0]
    headline_counts = _sum_over_subtrees(
        Counter(_find_headlines(blocks, rules)), elements
    )
    containers = [element for element in elements[1:] if element.tag not in _PAGE_TAGS]
    length_threshold = min(text_lengths[root] / 2, 2 * rules.long_length)
    headline_containers = [
        e
        for e in containers
        if 0 < headline_counts[e] == headline_counts[root] and e.tag != "section"
    ]
    content_containers = [
        e
        for e in containers
        if e.names & CONTENT_NAMES and 2 * text_lengths[e] > text_lengths[root]
    ]
    candidates = (
        [
            element
            for element in headline_containers + content_containers
            if element.tag == "article"
        ]
        or [
            e
            for e in headline_containers
            if text_lengths[e] > length_threshold and e.names & ARTICLE_NAMES
        ]
        or [
            element
            for element in headline_containers
            if text_lengths[element] > length_threshold
        ]
        or [element for element in content_containers if element.tag not in _PROSE_TAGS]
    )
    return max(
        candidates,
        key=lambda element: (headline_counts[element], element.depth),
        default=None,
    )


def classify_block(block: Block, in_article: bool, rules: BlockRules) -> str:
    """Classify a block in isolation, deferring ambiguous article blocks to the second pass."""
    if block.link_density > rules.max_links:
        return BAD
    if block.link_density > rules.doubtful_links or "©" in block.text:
        return SHORT if in_article and block.element.tag in _PROSE_TAGS else BAD
    if len(block.text) < rules.short_length:
        return SHORT
    words = block.text.lower().split()
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_word_density < rules.low_stop_words:
        return SHORT if in_article or block.element.tag in _PROSE_TAGS else BAD
    is_good = (
        stop_word_density >= rules.high_stop_words
        and len(block.text) >= rules.long_length
    )
    return GOOD if is_good else NEAR_GOOD


def _find_classified_neighbours(
    blocks: list[Block], labels: list[str | None], shared_depths: list[int]
) -> list[Neighbour]:
    """Return each block's nearest preceding GOOD or BAD block. The page boundary counts as BAD.

    `shared_depths` holds the depth of each block's common ancestor with the previous block.
    """
    neighbours = []
    last_label = BAD
    last_depth = 0
    common_depth = 0
    for block, label, shared_depth in zip(blocks, labels, shared_depths, strict=True):
        common_depth = min(common_depth, shared_depth)
        neighbours.append(
            Neighbour(last_label == GOOD, common_depth, last_depth - common_depth)
        )
        if label in (GOOD, BAD):
            last_label = label
            last_depth = block.element.depth
            common_depth = block.element.depth
    return neighbours


def _is_content_by_context(
    block: Block, label: str, before: Neighbour, after: Neighbour
) -> bool:
    """Return whether an ambiguous block is content, based on its neighbours (second pass).

    If the neighbours disagree, the good one must be a sibling and at least as close in the element
    tree as the bad one. It may be one level deeper if the block is NEAR_GOOD or is a heading that
    precedes it.
    """
    if before.is_good == after.is_good:
        return before.is_good
    bad, good = sorted((before, after))
    is_content_heading = block.element.tag in HEADINGS and after.is_good
    max_levels = 2 if label == NEAR_GOOD or is_content_heading else 1
    return good.common_depth >= bad.common_depth and good.levels <= max_levels


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of an HTML page, one content block per line."""
    blocks, elements = segment(html)
    boilerplate = _find_boilerplate(blocks, elements)
    excluded_blocks = _find_comment_blocks(blocks).union(
        block for block in blocks if block.element in boilerplate
    )
    remaining_blocks = [block for block in blocks if block not in excluded_blocks]
    article = _find_article(remaining_blocks, elements, rules)
    article_elements = _collect_subtrees([article] if article else [], elements)
    eligible_elements = article_elements.union(_find_headlines(remaining_blocks, rules))

    def get_initial_label(block: Block) -> str | None:
        if block in excluded_blocks or (
            article and block.element not in eligible_elements
        ):
            return None
        return classify_block(block, block.element in article_elements, rules)

    labels = list(map(get_initial_label, blocks))
    ambiguous_indices = [
        i for i, label in enumerate(labels) if label in (NEAR_GOOD, SHORT)
    ]
    if ambiguous_indices and GOOD not in labels:
        longest = max(ambiguous_indices, key=lambda i: len(blocks[i].text))
        if (
            article
            or labels[longest] == NEAR_GOOD
            or blocks[longest].element.tag in _PROSE_TAGS
        ):
            labels[longest] = GOOD

    shared_depths = [block.shared_depth for block in blocks]
    before = _find_classified_neighbours(blocks, labels, shared_depths)
    after = _find_classified_neighbours(
        blocks[::-1], labels[::-1], [*shared_depths, 0][:0:-1]
    )[::-1]

    def is_content(i: int) -> bool:
        if labels[i] not in (NEAR_GOOD, SHORT):
            return labels[i] == GOOD
        neighbours = [before[i], after[i]]
        if blocks[i].element in article_elements:
            # The article boundary is closer than any neighbour outside it and counts as GOOD.
            boundary = Neighbour(True, article.depth, 1)
            neighbours = [
                n if n.common_depth >= article.depth else boundary for n in neighbours
            ]
        return _is_content_by_context(blocks[i], labels[i], *neighbours)

    return "\n".join(block.text for i, block in enumerate(blocks) if is_content(i))


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html: str = "html"
) -> DataFrame:
    """Add the page's main `text` and its length in code points, `n_chars`, to each row.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    If a page has no GOOD block, the longest ambiguous one is used as a fallback (the first on ties).

    Null, empty and boilerplate-only pages produce an empty string. Duplicate rows are preserved.
    """

    def extract(page: str) -> tuple[str, int]:
        text = extract_page_text(page, rules)
        return text, len(text)

    source = make_valid_utf8(text_or_empty(html))
    return with_struct_fields(
        pages, apply_row_udf(extract, "text string, n_chars long", source)
    )
