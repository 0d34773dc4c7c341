"""Classifier features for the blocks of a web page, and training labels derived from the page's markup."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

from tillwise.functions.markup import HEADING_TAGS, Element
from tillwise.llm.page_blocks import Block, ElementContext, get_parent

_SATURATION_LENGTH = 400
_SENTENCE_ENDS = tuple(".!?…。！？")
_PARAGRAPH_TAGS = HEADING_TAGS | {"blockquote", "dd", "dt", "li", "p", "pre"}

# Headings that start a boilerplate section rather than article content.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ )?(reader )?(comments?|replies)( \(\d+\))?|leave a (comment|reply)|related( articles| posts| stories)?"
    r"|advertisement|sponsored( content| links)?|you may also like|most (popular|read)",
    re.IGNORECASE,
)


class BlockFeatures(NamedTuple):
    """A block's features, each in [0, 1]: text and position features first, then semantic markup features."""

    bias: float
    length: float
    sentence: float
    heading: float
    link_share: float
    boxed_link_share: float
    headline: float
    in_densest: float

    furniture: float
    in_landmark: float
    outside_landmark: float
    named_content: float


def extract_block_features(blocks: list[Block]) -> Iterator[BlockFeatures]:
    """Yield the features of each block in a page."""
    blocks = list(_mark_boilerplate_sections(blocks))
    landmark_mask = _in_landmark(blocks)
    has_landmark = any(landmark_mask)
    for block, in_landmark, in_densest in zip(
        blocks, landmark_mask, _in_densest_container(blocks), strict=True
    ):
        context, tag = block.setting, block.tag
        # An article's header is boilerplate, except for its headline.
        is_headline = tag == "h1" and (
            in_landmark or context.named_content or not context.in_furniture
        )
        yield BlockFeatures(
            bias=1.0,
            length=math.sqrt(min(len(block.text) / _SATURATION_LENGTH, 1)),
            sentence=block.text.endswith(_SENTENCE_ENDS),
            heading=tag in HEADING_TAGS,
            link_share=block.link_share,
            boxed_link_share=block.link_share * (tag not in _PARAGRAPH_TAGS),
            headline=is_headline,
            in_densest=in_densest or in_landmark and context.in_article,
            furniture=context.in_furniture and not is_headline,
            in_landmark=in_landmark,
            outside_landmark=has_landmark and not in_landmark,
            named_content=context.named_content,
        )


def build_training_examples(blocks: list[Block]) -> list[tuple[BlockFeatures, bool]]:
    """Return ``(features, is_content)`` pairs, with labels taken from semantic markup and features computed without it.

    Pages with no article or main landmark produce no examples. Link-only blocks inside the article are also
    skipped, since they are often adverts or teasers.
    """
    labels = [
        features.in_landmark and not features.furniture
        for features in extract_block_features(blocks)
    ]
    if not any(labels):
        return []
    stripped_blocks = [
        replace(block, setting=ElementContext(block.element)) for block in blocks
    ]
    examples = zip(extract_block_features(stripped_blocks), labels, strict=True)
    return [
        (features, is_content)
        for features, is_content in examples
        if not is_content or features.link_share < 1
    ]


def _mark_boilerplate_sections(blocks: list[Block]) -> Iterator[Block]:
    """Mark the blocks in sections such as "Comments" as boilerplate.

    A section runs to the end of its heading's parent, or to the next heading of equal or higher rank.
    """
    section_tag, section_end = "", 0.0
    for block in blocks:
        tag, parent = block.tag, get_parent(block.element)
        if tag in HEADING_TAGS and (block.start >= section_end or tag <= section_tag):
            is_boilerplate = tag != "h1" and _BOILERPLATE_HEADING.fullmatch(block.text)
            section_tag = tag
            section_end = (parent and parent.end or math.inf) if is_boilerplate else 0
        yield (
            replace(block, setting=block.setting._replace(in_furniture=True))
            if block.start < section_end
            else block
        )


def _in_landmark(blocks: list[Block]) -> list[bool]:
    """Return a mask of the blocks in the article landmark, falling back to the main landmark.

    A landmark only counts if it contains a headline or more than a quarter of the page's content.
    """
    total_length = sum(map(_content_length, blocks))
    for mask in (
        [block.setting.in_article for block in blocks],
        [block.setting.in_main for block in blocks],
    ):
        landmark_blocks = [
            block for block, is_inside in zip(blocks, mask, strict=True) if is_inside
        ]
        if 4 * sum(map(_content_length, landmark_blocks)) > total_length or "h1" in (
            block.tag for block in landmark_blocks
        ):
            return mask
    return [False] * len(blocks)


def _in_densest_container(blocks: list[Block]) -> list[bool]:
    """Return a mask of the blocks in the container with the most direct content. A headline triples its score."""
    scores: Counter[Element | None] = Counter()
    for block in blocks:
        container = (
            get_parent(block.element) if block.tag in _PARAGRAPH_TAGS else block.element
        )
        scores[container] += _content_length(block)
        scores[get_parent(container)] += _content_length(block) * 0.6
    for container in {
        get_parent(block.element) for block in blocks if block.tag == "h1"
    }:
        scores[container] *= 3
    inside_cache = {None: False, max(scores, key=scores.get, default=None): True}

    def is_inside(element: Element | None) -> bool:
        visited = []
        while element not in inside_cache:
            visited.append(element)
            element = element.parent
        inside_cache.update(dict.fromkeys(visited, inside_cache[element]))
        return inside_cache[element]

    return [is_inside(block.element) for block in blocks]


def _content_length(block: Block) -> float:
    return (
        0.0 if block.setting.in_furniture else len(block.text) * (1 - block.link_share)
    )
