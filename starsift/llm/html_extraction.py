"""Main content extraction and boilerplate removal using a minimum graph cut.

A linear classifier scores each text block with its log-odds of being content, which sets the
capacity of its source or sink edge. Adjacent blocks and blocks with the same parent element are
connected by edges whose capacity decreases with tree distance. The minimum cut therefore keeps a
short line or single link between two paragraphs, and drops a long line in the middle of a menu.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from starsift.llm.block_classifier import BlockModel, block_log_odds
from starsift.llm.html_blocks import Page
from starsift.llm.jobs import apply_text_udf
from starsift.llm.min_cut import minimum_cut

_MAX_TREE_DISTANCE = 8
_CAPACITY_SCALE = 100


def _tree_distance(page: Page, a: int, b: int) -> int:
    distance = 0
    while a != b and distance < _MAX_TREE_DISTANCE:
        if page.elements[a].depth >= page.elements[b].depth:
            a = page.elements[a].parent
        else:
            b = page.elements[b].parent
        distance += 1
    return distance


def _iter_edges(page: Page, model: BlockModel) -> Iterator[tuple[int, int, int]]:
    last_block_by_parent: dict[int, int] = {}
    for idx, block in enumerate(page.blocks):
        if idx:
            distance = _tree_distance(page, page.blocks[idx - 1].element, block.element)
            yield idx - 1, idx, round(
                _CAPACITY_SCALE * model.next_block / max(1, distance - 1)
            )
        parent = page.elements[block.element].parent
        if last_block_by_parent.get(parent, idx) < idx - 1:
            yield last_block_by_parent[parent], idx, round(
                _CAPACITY_SCALE * model.same_parent
            )
        last_block_by_parent[parent] = idx


def main_text(markup: str, model: BlockModel = BlockModel()) -> str:
    """Return the content blocks of a page in document order, one per line."""
    page = Page(markup)
    scores = [
        round(_CAPACITY_SCALE * log_odds) for log_odds in block_log_odds(page, model)
    ]
    labels = minimum_cut(scores, _iter_edges(page, model))
    return "\n".join(
        block.text
        for block, is_content in zip(page.blocks, labels, strict=True)
        if is_content
    )


def extract_main_text(pages: DataFrame, model: BlockModel = BlockModel()) -> DataFrame:
    """Extract main content from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A ``<br>`` ends a block. A block is dropped if both labels have the same cost.

    Null, empty and boilerplate-only pages produce an empty string. Long, deeply nested and
    truncated pages are parsed in full. ``page_id`` and ``url`` pass through unchanged, even if null
    or duplicated. Empty input produces empty output, and other columns are ignored. No shuffle
    is required.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(markup, model) for markup in html_batch.to_pylist()], pa.string()
        )

    text = apply_text_udf(pages.sparkSession, extract_batch, "string", "html")
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))
