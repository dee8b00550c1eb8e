"""Match a page against its host's template and extract the article from the slots (the non-template text blocks)."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from tillworks.llm.kernels.html_outline import BOILERPLATE_TAGS, Block, Element

# Tags that hold the running text of an article, as opposed to the article as a whole.
PASSAGE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())

# Text inside a declared article, or whose class has only passage and table elements, must appear on this many pages
# to count as template text rather than a coincidental repeat.
MIN_PAGES_INSIDE_ARTICLE = 5

_ASIDE_WEIGHT = 0.2


class TokenClass(NamedTuple):
    """An equivalence class of tokens that occur equally often on each page of a host, in their usual order.

    ``pages`` is the number of pages containing the tokens, and ``repeats`` is whether any page contains them more than
    once. For each element token, ``prose`` is the average length of new non-link text per block.
    """

    tokens: list[int]
    prose: list[float | None]
    pages: int
    repeats: bool


def _resolve_template_classes(
    page: Sequence[Element | Block], classes: Sequence[TokenClass]
) -> dict[int, TokenClass]:
    """Map each template token on this page to its class, dropping invalid classes.

    A class is valid if it contains an element and at least one other token, its tokens always appear in the same
    order, and each occurrence nests between two tokens of any class it overlaps. When two classes interleave, the one
    on fewer pages is dropped as coincidental.
    """
    element_tokens = {item.token for item in page if isinstance(item, Element)}
    ranked = sorted(classes, key=lambda cls: (-cls.pages, -len(cls.tokens), cls.tokens))
    ranked = [
        cls
        for cls in ranked
        if len(cls.tokens) > 1 and not element_tokens.isdisjoint(cls.tokens)
    ]
    token_index = {
        token: (rank, pos)
        for rank, cls in enumerate(ranked)
        for pos, token in enumerate(cls.tokens)
    }
    occurrences = [
        token_index[item.token] for item in page if item.token in token_index
    ]

    expected_pos, invalid = [0] * len(ranked), set()
    for rank, pos in occurrences:
        if pos != expected_pos[rank]:
            invalid.add(rank)
        expected_pos[rank] = (pos + 1) % len(ranked[rank].tokens)
    invalid.update(rank for rank, pos in enumerate(expected_pos) if pos)

    open_classes: list[int] = []
    for rank, pos in occurrences:
        while pos and rank not in invalid and open_classes[-1] != rank:
            weaker_rank = max(rank, open_classes[-1])
            invalid.add(weaker_rank)
            open_classes.remove(weaker_rank)
        if rank not in invalid and not pos:
            open_classes.append(rank)
        elif rank not in invalid and pos == len(ranked[rank].tokens) - 1:
            open_classes.pop()
    return {
        token: ranked[rank]
        for token, (rank, _) in token_index.items()
        if rank not in invalid
    }


def prose_digest(page: Sequence[Element | Block]) -> int:
    """Return a content hash for deduplicating pages, ignoring link-only blocks and boilerplate elements."""
    eligible = _find_eligible_elements(_settings(page, {}))
    tokens = (
        item.token
        for item in page
        if isinstance(item, Block) and item.prose and item.parent in eligible
    )
    return xxh3_64_intdigest(b"".join(token.to_bytes(8) for token in tokens)) >> 1


def extract_main_text(
    page: Sequence[Element | Block], classes: Sequence[TokenClass]
) -> str:
    """Extract the page's article text.

    Template text and boilerplate elements are excluded. The container whose slots typically hold the most new prose
    is selected as the body; if it is inside an ``article`` element, that whole element is used. If near-duplicate
    pages cause the body to be classified as template text, the classes on the fewest pages are dropped until the body
    is recovered. Without a template, scoring uses the page's own prose lengths.
    """
    while (text := _extract_slot_text(page, classes)) is None:
        min_pages = min(cls.pages for cls in classes)
        classes = [cls for cls in classes if cls.pages > min_pages]
    return text


def _extract_slot_text(
    page: Sequence[Element | Block], classes: Sequence[TokenClass]
) -> str | None:
    """Return the article without template text, or None if ``classes`` treat the article itself as template."""
    template = _resolve_template_classes(page, classes)
    contexts = _settings(page, template)
    eligible = _find_eligible_elements(contexts)
    blocks = [
        item for item in page if isinstance(item, Block) and item.parent in eligible
    ]
    excluded_tokens = {element.token for element in contexts} - {
        element.token for element in eligible
    }
    avg_prose = {
        token: prose
        for cls in classes
        for token, prose in zip(cls.tokens, cls.prose)
        if prose is not None and token not in excluded_tokens
    }
    layout = (
        element
        for element in contexts
        if element.tag not in PASSAGE_TAGS and element.tag not in TABLE_TAGS
    )
    layout_class_ids = {
        template[element.token].tokens[0]
        for element in layout
        if element.token in template
    }

    def is_template_text(block: Block) -> bool:
        if not (cls := template.get(block.token)):
            return False
        is_in_layout = (
            cls.tokens[0] in layout_class_ids and not contexts[block.parent].article
        )
        return is_in_layout or cls.pages >= MIN_PAGES_INSIDE_ARTICLE

    slots = [block for block in blocks if not is_template_text(block)]
    if (template_blocks := [block for block in blocks if is_template_text(block)]) and (
        _is_mostly_template_text(blocks, slots)
        or _template_text_fills_slots(template_blocks, slots, classes, avg_prose)
        or _template_text_is_article(template_blocks, slots, contexts, avg_prose)
    ):
        return None
    # A container that starts with template text, such as "Comments" or "Read next", is not main content.
    first_blocks = {contexts[block.parent].box: block for block in reversed(blocks)}
    asides = {
        container
        for container, block in first_blocks.items()
        if is_template_text(block)
    }

    scores: defaultdict[Element, float] = defaultdict(float)
    for block in slots:
        context = contexts[block.parent]
        weight = _ASIDE_WEIGHT ** (context.in_record + (context.box in asides))
        scores[context.box] += weight * avg_prose.get(
            block.parent.token, block.prose
        ) + bool(context.article)
    if not any(scores.values()):
        return (
            None
            if classes and not template_blocks and any(block.prose for block in slots)
            else ""
        )
    article_elements = _article_elements(max(scores, key=scores.get), contexts, asides)

    def is_menu(block: Block) -> bool:
        return (
            not block.prose
            and block.parent.tag in ("li", "div")
            and not avg_prose.get(block.parent.token)
        )

    body = [
        block
        for block in slots
        if block.parent in article_elements and not is_menu(block)
    ]
    return " ".join(block.text for block in _headline_before(body, slots) + body)


class _ElementContext(NamedTuple):
    """An element's context: whether it is in boilerplate, its enclosing article and its non-repeating container."""

    in_furniture: bool
    article: Element | None
    box: Element
    in_record: bool
    in_article_header: bool = False


def _settings(
    page: Sequence[Element | Block], template: dict[int, TokenClass]
) -> dict[Element, _ElementContext]:
    root, *elements = (item for item in page if isinstance(item, Element))
    counts = Counter(element.token for element in elements)
    repeating = {
        token
        for token, count in counts.items()
        if count > 1 or token in template and template[token].repeats
    }
    wrappers = _find_content_wrappers(elements)

    contexts = {root: _ElementContext(False, None, root, False)}
    for element in elements:
        parent = element.parent
        outer = contexts[element.parent]
        is_container = (
            element.token not in repeating
            and element.tag not in PASSAGE_TAGS
            and outer.box is parent
        )
        is_boilerplate = element.is_furniture and element not in wrappers
        starts_article = element.is_article and (
            not outer.article or outer.article.tag != "article"
        )
        in_record = (
            outer.in_record
            or parent.token in repeating
            and parent.tag not in PASSAGE_TAGS
        )
        # An article's own header (bylines, dates) is boilerplate, except for the headline.
        in_eligible_article = (
            not outer.in_furniture
            and outer.article is not None
            and outer.article.tag == "article"
        )
        stays_in_header = outer.in_article_header and (
            element.is_header or not is_boilerplate
        )
        in_article_header = stays_in_header or element.is_header and in_eligible_article
        contexts[element] = _ElementContext(
            (outer.in_furniture or is_boilerplate)
            and not (in_article_header and element.tag == "h1"),
            element if starts_article else outer.article,
            element if is_container else outer.box,
            in_record,
            in_article_header,
        )
    return contexts


def _find_eligible_elements(contexts: dict[Element, _ElementContext]) -> set[Element]:
    """Return the non-boilerplate elements, restricted to those in a declared article if there are any."""
    eligible = {
        element for element, context in contexts.items() if not context.in_furniture
    }
    return {element for element in eligible if contexts[element].article} or eligible


def _find_content_wrappers(elements: Sequence[Element]) -> set[Element]:
    """Find elements that may look like boilerplate but wrap the content, such as a form or a "sidebar-left" div."""
    headline_wrappers, article_wrappers = set(), set()
    for element in reversed(elements):
        if element.tag == "h1" or element in headline_wrappers:
            headline_wrappers.add(element.parent)
        if (
            element.tag == "main"
            or element.is_article
            and element in headline_wrappers
            or element in article_wrappers
        ):
            article_wrappers.update((element, element.parent))
    forms = {
        element
        for element in headline_wrappers | article_wrappers
        if element.tag == "form"
    }
    return forms | {
        element for element in article_wrappers if element.tag not in BOILERPLATE_TAGS
    }


def _is_mostly_template_text(blocks: Sequence[Block], slots: Sequence[Block]) -> bool:
    """Return whether most of the prose is template text, even under the element paths that contain slots."""
    paths = {block.parent.token for block in slots if block.prose}
    return 2 * sum(block.prose for block in slots) < sum(
        block.prose for block in blocks if block.parent.token in paths
    )


def _template_text_fills_slots(
    template_blocks: Sequence[Block],
    slots: Sequence[Block],
    classes: Sequence[TokenClass],
    avg_prose: dict[int, float],
) -> bool:
    """Return whether template text fills most of the space where pages without that text have their new prose."""
    page_counts = {token: cls.pages for cls in classes for token in cls.tokens}
    candidates = [
        block
        for block in template_blocks
        if page_counts[block.token] < page_counts.get(block.parent.token, 0)
    ]
    template_prose = sum(
        min(block.prose, avg_prose.get(block.parent.token, 0)) for block in candidates
    )
    return template_prose > sum(
        min(block.prose, avg_prose.get(block.parent.token, block.prose))
        for block in slots
    )


def _template_text_is_article(
    template_blocks: Sequence[Block],
    slots: Sequence[Block],
    contexts: dict[Element, _ElementContext],
    avg_prose: dict[int, float],
) -> bool:
    """Return whether the headline and its passages were classified as template text.

    This requires that the article has very little slot text and that no container outside it has as much prose.
    """
    headlines = [
        contexts[block.parent] for block in template_blocks if block.parent.tag == "h1"
    ]
    first_context = contexts[template_blocks[0].parent]
    if not (headlines or first_context.article) or any(
        block.parent.tag == "h1" for block in slots
    ):
        return False
    article = _article_elements(
        headlines[-1].box if headlines else first_context.article, contexts, set()
    )
    template_prose = sum(
        b.prose
        for b in template_blocks
        if b.parent in article and b.parent.tag in PASSAGE_TAGS
    )
    slot_prose: defaultdict[Element | None, float] = defaultdict(float)
    for block in slots:
        context = contexts[block.parent]
        prose = max(block.prose, avg_prose.get(block.parent.token, 0))
        slot_prose[None if block.parent in article else context.box] += (
            _ASIDE_WEIGHT**context.in_record * prose
        )
    return (
        slot_prose[None] < _ASIDE_WEIGHT * template_prose
        and max(slot_prose.values()) < template_prose
    )


def _article_elements(
    body: Element, contexts: dict[Element, _ElementContext], asides: set[Element]
) -> set[Element]:
    article = contexts[body].article
    root = article if article and article.tag == "article" else body
    included = {body}
    while body is not root:
        included.add(body := body.parent)
    for element in contexts:
        if element.parent in included and element not in asides:
            included.add(element)
    return included


def _headline_before(body: Sequence[Block], slots: list[Block]) -> list[Block]:
    if not body or any(block.parent.tag == "h1" for block in body):
        return []
    return [
        block
        for block in slots[: slots.index(body[0])]
        if block.parent.tag == "h1" and block.prose
    ][-1:]
