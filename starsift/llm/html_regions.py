"""Page region detection: boilerplate, semantic article markup and the main content container."""

import math
import re
from functools import cached_property
from itertools import pairwise

from starsift.llm.html_blocks import HEADING_TAGS, Block, Page

# Headings that start a comments or related-articles section (English, German, French, Spanish).
_TRAILING_SECTION_PATTERN = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|responses|replies|kommentare?|commentaires?|comentarios?)"
    r"( \(\d+\))?:?|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)
_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
# Elements that contain paragraphs rather than being paragraphs themselves.
_CONTAINER_TAGS = frozenset(["article", "div", "main", "section", "td"])
# Score multiplier for text in the headline's container when selecting the main container.
_UNDER_HEADLINE = 8
# An element with at least this many link-heavy blocks is treated as containing a menu.
_MIN_MENU_LINKS = 3


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


class Regions:
    """The regions of a page, each represented as a boolean mask over ``page.elements``."""

    def __init__(self, page: Page):
        self._blocks = page.blocks
        self._elements = page.elements
        self._paragraphs = [
            block
            for block in page.blocks
            if _non_link_length(block) and self._tag(block) not in HEADING_TAGS
        ]
        self._headlines = [
            block.element for block in page.blocks if self._tag(block) == "h1"
        ]

    @cached_property
    def furniture(self) -> list[bool]:
        """Mask of boilerplate elements, such as menus, ads and comments.

        Boilerplate hints are ignored on wrappers that contain the headline or main element and
        most of the body text, because some sites wrap the whole page in a form.
        """
        text_lengths = self._prose_inside
        landmark_counts = self._gathered(
            [element.tag in ("h1", "main") for element in self._elements]
        )
        trailing_starts = self._afterwords()
        mask = []
        for idx, element in enumerate(self._elements):
            is_wrapper = (
                element.tag != "header"
                and landmark_counts[idx]
                and text_lengths[idx] > text_lengths[0] / 2
            )
            is_trailing = idx >= trailing_starts.get(element.parent, math.inf)
            mask.append(is_trailing or (element.hints.furniture and not is_wrapper))
        return self._inherited(mask)

    @cached_property
    def content(self) -> list[bool]:
        """Mask of elements with a keyword such as "post" or "story", and their descendants."""
        return self._inherited([element.hints.content for element in self._elements])

    @cached_property
    def article(self) -> list[bool]:
        """Mask of elements that the page's semantic markup identifies as its article.

        An ``<article>`` containing the headline takes precedence over teasers and replies with the
        same markup, and over the rest of the main element. So do articles that start that element.
        """
        mask = self._inherited([element.hints.article for element in self._elements])
        article_roots = [0] * len(self._elements)
        for idx, element in enumerate(self._elements):
            parent_article = article_roots[element.parent]
            is_article_root = element.tag == "article" and not (
                parent_article and element.hints.content
            )
            article_roots[idx] = idx if is_article_root else parent_article
        paragraph_roots = [
            article_roots[block.element]
            for block in self._paragraphs
            if mask[block.element] and not self.furniture[block.element]
        ]
        headline_roots = {article_roots[idx] for idx in self._headlines if mask[idx]}
        if headline_roots:
            main_roots = headline_roots.intersection(paragraph_roots) - {0}
        else:
            main_roots = (
                set(paragraph_roots) - {0}
                if paragraph_roots and paragraph_roots[0]
                else set()
            )
        return [root in main_roots for root in article_roots] if main_roots else mask

    @cached_property
    def has_article(self) -> bool:
        """Whether the article region contains any non-link text outside boilerplate."""
        return any(
            _non_link_length(block)
            and self.article[block.element]
            and not self.furniture[block.element]
            for block in self._blocks
        )

    @cached_property
    def core(self) -> list[bool]:
        """Mask of the container with the highest text score and the siblings that continue it."""
        parents = (self._elements[idx].parent for idx in self._headlines)
        headline_parents = {parent for parent in parents if self._prose_inside[parent]}
        scores = [0.0] * len(self._elements)
        containers = set()
        for block in self._blocks:
            idx = block.element
            if not self.furniture[idx] and (self.article[idx] or not self.has_article):
                container = (
                    idx
                    if self._tag(block) in _CONTAINER_TAGS
                    else self._elements[idx].parent
                )
                containers.add(container)
                scores[container] += _non_link_length(block) * (
                    _UNDER_HEADLINE if container in headline_parents else 1
                )
                scores[self._elements[container].parent] += _non_link_length(block) / 2
        mask = [False] * len(self._elements)
        if max_score := max(scores):
            best_idx = scores.index(max_score)
            for idx in (
                best_idx,
                *self._other_parts(best_idx, containers, headline_parents),
            ):
                mask[idx] = True
        return self._inherited(mask)

    @cached_property
    def own_headlines(self) -> set[int]:
        """Indices of the headlines that belong to the article rather than the site.

        These are inside the article or its header. If there are none, a headline immediately
        before the article is used instead.
        """
        article_headlines = set()
        for idx in self._headlines:
            grandparent = self._elements[self._elements[idx].parent].parent
            context_idx = grandparent if self.furniture[idx] else idx
            if self.article[context_idx] or (
                self.core[context_idx] and not self._is_whole_page(context_idx)
            ):
                article_headlines.add(idx)
        return article_headlines or {
            block.element
            for block, next_block in pairwise(self._blocks)
            if self._tag(block) == "h1"
            and not self.furniture[block.element]
            and self.article[next_block.element]
            and self._tag(next_block) not in HEADING_TAGS
        }

    @cached_property
    def _prose_inside(self) -> list[float]:
        """The text length of each element's subtree, excluding links and headings."""
        text_lengths = [0.0] * len(self._elements)
        for block in self._paragraphs:
            text_lengths[block.element] += _non_link_length(block)
        return self._gathered(text_lengths)

    def _other_parts(
        self, best_idx: int, containers: set[int], headline_parents: set[int]
    ) -> list[int]:
        """Find siblings styled like ``best_idx``, or sharing its headline in a menu-free parent."""
        best = self._elements[best_idx]
        link_block_counts = [0] * len(self._elements)
        for block in self._blocks:
            link_block_counts[block.element] += block.link_share > 0.5
        is_single_article = (
            best.parent in headline_parents
            and best_idx not in headline_parents
            and not self._is_whole_page(best.parent)
            and self._gathered(link_block_counts)[best.parent] < _MIN_MENU_LINKS
        )
        is_styled = best_idx not in headline_parents and bool(
            best.hints.classes or best.tag == "section"
        )

        def is_continuation(idx: int) -> bool:
            element = self._elements[idx]
            if element.tag not in _CONTAINER_TAGS:
                return is_single_article
            has_same_style = (element.tag, element.hints.classes) == (
                best.tag,
                best.hints.classes,
            )
            return (
                has_same_style
                and idx in containers
                and (is_single_article or is_styled)
            )

        siblings = (
            i
            for i, element in enumerate(self._elements)
            if element.parent == best.parent
        )
        return list(filter(is_continuation, siblings))

    def _afterwords(self) -> dict[int, int]:
        """Map each parent to the index of its first trailing-section heading, e.g. "3 comments"."""
        return {
            self._elements[block.element].parent: block.element
            for block in reversed(self._blocks)
            if self._tag(block) in _SUBHEADING_TAGS
            and _TRAILING_SECTION_PATTERN.fullmatch(block.text)
        }

    def _tag(self, block: Block) -> str:
        return self._elements[block.element].tag

    def _is_whole_page(self, idx: int) -> bool:
        return self._elements[idx].tag in ("", "body")

    def _inherited(self, mask: list[bool]) -> list[bool]:
        """Propagate true values from each element to its descendants, in place."""
        for idx, element in enumerate(self._elements):
            mask[idx] = mask[idx] or mask[element.parent]
        return mask

    def _gathered(self, values: list[float]) -> list[float]:
        """Sum ``values`` over each element's subtree, in place."""
        for idx in range(len(values) - 1, 0, -1):
            values[self._elements[idx].parent] += values[idx]
        return values
