"""Match a page against the equivalence classes of its host."""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence

from edgemeter.llm.html_page import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Block,
    Element,
)

# Weights used to select the main slot, for text in repeated records and in <article> or <main>.
_RECORD_WEIGHT, _MARKED_WEIGHT = 0.1, 10
# A non-prose block with at most this fraction of non-link text is treated as a menu entry.
_MENU_SHARE = 0.3
_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote", "td", "th", "dd", "figcaption"}


class Template:
    """A host's valid, nested equivalence classes, parsed from JSON.

    `fixed` holds the tokens generated by the template. `usual` maps each tag token to the mean
    characters per page in the slots directly inside it. `records` holds the tokens of classes that
    repeat a group of elements, such as comments or teasers, and of their nested classes.
    """

    def __init__(self, source: str = "[]") -> None:
        classes = json.loads(source)
        self.fixed = set()
        self.usual = Counter()
        self.records = set()
        for eq_class in classes:
            self.fixed.update(eq_class["tokens"])
            for token, owner, chars in zip(
                eq_class["tokens"], eq_class["owners"], eq_class["chars"]
            ):
                self.usual[token if owner is None else owner] += (
                    chars if owner is None else -chars
                )
        record_classes = [eq_class for eq_class in classes if eq_class["is_record"]]
        while record_classes:
            self.records.update(
                token for eq_class in record_classes for token in eq_class["tokens"]
            )
            classes = [
                eq_class
                for eq_class in classes
                if eq_class["tokens"][0] not in self.records
            ]
            record_classes = [
                eq_class
                for eq_class in classes
                if eq_class.get("parent") in self.records
            ]


def compute_class_nesting(
    tokens: Sequence[int], classes: Sequence[Sequence[int]]
) -> list[tuple[int, int | None, bool]]:
    """Return (first token, parent class's first token, validity) for each class on a page.

    A class is valid on a page if its tokens always appear in the given order and each occurrence
    lies between two consecutive tags of its parent class. Fixed text may appear inside another
    class, such as a standard notice in the last paragraph of an article.
    """
    token_lookup = {
        token: (members, index)
        for members in classes
        for index, token in enumerate(members)
    }
    parents, invalid_classes, stack = {}, set(), []
    for token in filter(token_lookup.__contains__, tokens):
        members, position = token_lookup[token]
        class_id, depth = members[0], len(stack)
        parents.setdefault(class_id, stack[-1][0] if stack else None)
        if position:
            if (class_id, position) not in stack:
                invalid_classes.add(class_id)
                continue
            depth = stack.index((class_id, position))
            while ~token in token_lookup and len(stack) > depth + 1:
                invalid_classes.add(stack.pop()[0])
        stack[depth : depth + 1] = (
            [(class_id, position + 1)] if position + 1 < len(members) else []
        )
    invalid_classes.update(class_id for class_id, _ in stack)
    return [
        (class_id, parent_id, class_id not in invalid_classes)
        for class_id, parent_id in parents.items()
    ]


def extract_main_text(
    items: Sequence[Element | Block | int], template: Template
) -> str:
    """Return the text in a page's main slot, prepending the headline if it is outside that slot."""
    elements = [item for item in items if isinstance(item, Element)]
    blocks = [item for item in items if isinstance(item, Block)]
    boilerplate = _find_boilerplate(elements, blocks)
    slots = [
        block
        for block in blocks
        if block.parent not in boilerplate
        and (
            block.chars > _MENU_SHARE * len(block.text)
            or block.parent.tag in _PROSE_TAGS
        )
        and (
            block.token not in template.fixed
            or block.parent.article
            and block.parent.tag == "h1"
        )
    ]
    if not slots:
        return ""
    main_subtree = {_find_main_container(elements, slots, template)}
    for element in elements:
        if element.parent in main_subtree:
            main_subtree.add(element)
    main_blocks = [block for block in slots if block.parent in main_subtree]
    if main_blocks[0].parent.tag not in HEADING_TAGS and all(
        block.parent.tag != "h1" for block in main_blocks
    ):
        preceding_blocks = slots[: slots.index(main_blocks[0])]
        main_blocks[:0] = [
            block for block in preceding_blocks if block.parent.tag == "h1"
        ][-1:]
    return "\n\n".join(block.text for block in main_blocks)


def _find_boilerplate(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> set[Element]:
    """Return the elements that are hidden or marked up as boilerplate, and their descendants.

    Hints such as class names are ignored for an element with the headline and most of the text.
    """
    char_counts = defaultdict(int)
    headline_counts = defaultdict(int)
    for block in blocks:
        char_counts[block.parent] += block.chars
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]
        headline_counts[element.parent] += headline_counts[element] + (
            element.tag in ("h1", "main")
        )
    boilerplate = set()
    for element in elements:
        if element.parent in boilerplate or element.is_hidden:
            boilerplate.add(element)
        elif element.tag in BOILERPLATE_TAGS:
            if not (element.tag == "header" and element.is_marked):
                boilerplate.add(element)
        elif element.is_announced and not (
            headline_counts[element] and 2 * char_counts[element] > char_counts[None]
        ):
            boilerplate.add(element)
    return boilerplate


def _find_main_container(
    elements: Sequence[Element], slots: Sequence[Block], template: Template
) -> Element:
    """Return the container whose own slots average the most text, or its enclosing article.

    Containers with a repeated role, and unnamed ones that wrap a bare paragraph, are merged into
    their parent container. Roles missing from the template use their text length on this page.
    """
    non_empty = {block.parent for block in slots}
    non_leaf = set()
    for element in reversed(elements):
        if element in non_empty and element.parent is not None:
            non_empty.add(element.parent)
            non_leaf.add(element.parent)
    elements_per_role = Counter(element.token for element in non_empty)
    containers = {}
    for element in filter(non_empty.__contains__, elements):
        is_paragraph = (
            element.tag == "div" and element.is_nameless and element not in non_leaf
        )
        should_merge = (
            element.tag not in CONTAINER_TAGS
            or elements_per_role[element.token] > 1
            or is_paragraph
        )
        containers[element] = (
            containers[element.parent] if should_merge else element.article or element
        )

    blocks_per_role = Counter(block.parent.token for block in slots)
    weights = defaultdict(float)
    for block in slots:
        role = block.parent.token
        weight = (
            template.usual[role] / blocks_per_role[role]
            if role in template.fixed
            else block.chars
        )
        weight *= _RECORD_WEIGHT if role in template.records else 1
        weight *= _MARKED_WEIGHT if block.parent.is_marked else 1
        weights[containers[block.parent]] += weight
    return max(weights, key=weights.get)
