"""Extract the main article from the variable slots of a host's page template.

Adverts, teasers and comments also vary between pages, so removing template text is not enough.
The article is the region whose slots contain the most non-link text. A slot's average size across
the host is weighted more heavily than its size on this page, so a short article still outranks a
long comment.
"""

import re
from collections import Counter
from dataclasses import dataclass, field

from tickbars.llm.markup import HEADING_TAGS, PROSE_TAGS, Block, Element, Page

# Tags, and keywords in a class, id or ARIA role, that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"(?<![a-z0-9])(?<!has-)(?<!no-)(?<!with-)"
    r"(?:(?:advert|breadcrumb|cookie|footer|newsletter|sidebar)[a-z]*"
    r"|ads?|alert|aside|banner|comments?|complementary|consent|contentinfo|dialog|foot|header"
    r"|hidden(?!-)|masthead|menu|modal|nav(?:bar|igation)?|notices?|pagination|popup|promo|related"
    r"|repl(?:y|ies)|share|side|social|sponsor(?:ed)?|subscribe|widget)\d*(?![a-z0-9])"
)

# An element is the article if its own body text is at least this fraction of its largest region.
_FLOW_SHARE = 0.25

# Weight of the host average, versus this page's size, in a slot's weighted geometric mean size.
_HOST_WEIGHT = 0.7

# A slot whose fraction of non-link text is below this threshold is treated as a link list.
_PROSE_SHARE = 0.3


@dataclass(frozen=True)
class Template:
    """Content shared by a host's pages. With an empty template, only the page itself is used.

    ``constants`` holds the tokens of static text. ``slots`` maps each role to the mean length of
    its variable text per page, as (non-link characters, total characters).
    """

    constants: frozenset[int] = frozenset()
    slots: dict[int, tuple[float, float]] = field(default_factory=dict)


def main_blocks(page: Page, template: Template) -> list[str]:
    """Return the text of the article's blocks in page order, including its headline."""
    boilerplate = _find_boilerplate(page)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    if _is_repeated_article(page, blocks, template):
        template = Template()
    variable_blocks = [
        block for block in blocks if block.token not in template.constants
    ]
    prose_chars, total_chars = _estimate_element_sizes(page, variable_blocks, template)

    article = _find_article(page, prose_chars)
    inline_boilerplate = _find_inline_boilerplate(
        page, article, template, prose_chars, total_chars
    )
    article_blocks = set(page.blocks[article.first : article.end]).intersection(
        variable_blocks
    )
    content_blocks = {
        block for block in article_blocks if block.element not in inline_boilerplate
    }
    if content_blocks and not any(
        block.element.name == "h1" for block in content_blocks
    ):
        content_blocks.update(_find_headline(page, article, template, boilerplate))
    return [block.text for block in page.blocks if block in content_blocks]


def _is_repeated_article(page: Page, blocks: list[Block], template: Template) -> bool:
    """Check whether the article looks like template text because most host URLs serve it."""
    static_blocks = [
        b
        for b in blocks
        if b.token in template.constants and b.element.name in PROSE_TAGS
    ]
    variable_blocks = [
        block for block in blocks if block.token not in template.constants
    ]
    if not static_blocks or any(
        block.element.name in HEADING_TAGS for block in variable_blocks
    ):
        return False
    prose_chars, _ = _estimate_element_sizes(page, variable_blocks, template)
    return sum(block.prose_chars for block in static_blocks) > prose_chars[page.root]


def _find_inline_boilerplate(
    page: Page,
    article: Element,
    template: Template,
    prose_chars: Counter,
    total_chars: Counter,
) -> set[Element]:
    """Find link lists, and widgets that start with template text, inside the article."""
    boilerplate = set()
    for element in page.elements[1:]:
        in_article = article.first <= element.first < element.end <= article.end
        if (
            in_article
            and element is not article
            and 2 * prose_chars[element] <= prose_chars[article]
        ):
            is_link_list = prose_chars[element] < _PROSE_SHARE * total_chars[element]
            has_static_title = page.blocks[element.first].token in template.constants
            is_widget = has_static_title and element.name not in PROSE_TAGS
            if (
                element.parent in boilerplate
                or is_widget
                or (is_link_list and element.name not in HEADING_TAGS)
            ):
                boilerplate.add(element)
    return boilerplate


def _find_boilerplate(page: Page) -> set[Element]:
    """Find elements whose tag or label marks them as boilerplate, plus their descendants.

    Forms and label matches are exempt if they wrap the main element, or wrap both the headline and
    most of the text.
    """
    cumulative_chars = [0]
    for block in page.blocks:
        cumulative_chars.append(cumulative_chars[-1] + block.prose_chars)
    containers_by_tag = {"main": set(), "h1": set()}
    for element in reversed(page.elements):
        for tag, containers in containers_by_tag.items():
            if element.name == tag or element in containers:
                containers.update((element, element.parent))

    boilerplate = set()
    for element in page.elements[1:]:
        if element.parent in boilerplate or element.name in _BOILERPLATE_TAGS:
            boilerplate.add(element)
        elif element.name == "form" or (
            element.label and _BOILERPLATE_LABEL_PATTERN.search(element.label)
        ):
            has_most_text = (
                2 * (cumulative_chars[element.end] - cumulative_chars[element.first])
                > cumulative_chars[-1]
            )
            if not (
                element in containers_by_tag["main"]
                or (has_most_text and element in containers_by_tag["h1"])
            ):
                boilerplate.add(element)
    return boilerplate


def _estimate_element_sizes(
    page: Page, blocks: list[Block], template: Template
) -> tuple[Counter, Counter]:
    """Estimate the expected non-link and total character counts of each element."""
    block_counts = Counter(block.element.role for block in blocks)
    sizes_by_role = {role: [0, 0] for role in block_counts}
    for block in blocks:
        sizes_by_role[block.element.role][0] += block.prose_chars
        sizes_by_role[block.element.role][1] += len(block.text)

    prose_chars, total_chars = Counter(), Counter()
    for element in (block.element for block in blocks):
        page_sizes = sizes_by_role[element.role]
        for sizes, page_size, host_mean in zip(
            (prose_chars, total_chars),
            page_sizes,
            template.slots.get(element.role, page_sizes),
        ):
            expected_size = host_mean**_HOST_WEIGHT * page_size ** (1 - _HOST_WEIGHT)
            sizes[element] += expected_size / block_counts[element.role]
    for element in reversed(page.elements[1:]):
        if element in total_chars:
            prose_chars[element.parent] += prose_chars[element]
            total_chars[element.parent] += total_chars[element]
    return prose_chars, total_chars


def _find_article(page: Page, prose_chars: Counter) -> Element:
    """Descend into the top-scoring region until an element has enough body text of its own."""
    current = page.root
    for tag in ("main", "article"):
        candidates = [
            element
            for element in page.elements
            if element.name == tag and prose_chars[element]
        ]
        largest = max(candidates, key=prose_chars.get, default=None)
        if largest and prose_chars[largest] >= _FLOW_SHARE * prose_chars[current]:
            current = largest

    headline = next(
        (
            element
            for element in page.elements
            if element.name == "h1" and prose_chars[element]
        ),
        None,
    )

    def score_region(region: Element) -> float:
        """Score by text size, boosting the headline's region since comments may be longer."""
        if headline and region.first <= headline.first < region.end:
            return (prose_chars[region] - prose_chars[headline]) / _FLOW_SHARE
        return prose_chars[region]

    while current.name != "article":
        regions = [
            child
            for child in current.children
            if prose_chars[child] and not _is_text_flow_element(child)
        ]
        best_region = max(regions, key=score_region, default=None)
        heading_chars = sum(
            prose_chars[child]
            for child in current.children
            if child.name in HEADING_TAGS
        )
        body_chars = (
            prose_chars[current] - heading_chars - sum(map(prose_chars.get, regions))
        )
        if best_region is None or body_chars >= _FLOW_SHARE * prose_chars[best_region]:
            break
        current = best_region
    return current


def _is_text_flow_element(element: Element) -> bool:
    """Check whether this is a paragraph or section of its parent's text, not a layout region."""
    has_similar_siblings = element.parent.child_kinds[element.kind] > 1
    wraps_prose = element.label and all(
        child.name in PROSE_TAGS for child in element.children
    )
    is_section = (
        element.name in ("section", "tr") or not element.children or wraps_prose
    )
    return element.name in PROSE_TAGS or (has_similar_siblings and is_section)


def _find_headline(
    page: Page, article: Element, template: Template, boilerplate: set[Element]
) -> list[Block]:
    """Find the article's title when it is outside the body text, excluding the site name.

    Uses the last ``h1`` before the article's end, and any heading directly before the article.
    """
    titles = []
    for index, block in enumerate(page.blocks[: article.end]):
        tag = block.element.name
        is_boilerplate = block.element in boilerplate
        is_title = tag == "h1" and (
            index >= article.first or template.slots or not is_boilerplate
        )
        is_leading_heading = (
            tag in HEADING_TAGS and index == article.first - 1 and not is_boilerplate
        )
        if block.token not in template.constants and (is_title or is_leading_heading):
            titles = [block] if is_title else [*titles, block]
    return titles
