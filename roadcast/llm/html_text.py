"""Main content extraction from web pages using tag ratios (Weninger, Hsu and Han, 2010).

Article content has a high text-to-tag ratio. Each line's ratio is smoothed over adjacent lines, and
the results are split into two clusters to find the content threshold. The content region is then
expanded to its enclosing block to retain headings and short paragraphs. Lines that the markup
identifies as boilerplate, such as menus and adverts, get a ratio of zero.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadcast.llm.batches import make_batch_udf, lengths_to_offsets
from roadcast.llm.columns import text_or_empty
from roadcast.llm.html_lines import HEADING_TAGS, Element, PageLines

SMOOTHING_SIGMA, SMOOTHING_RADIUS = 1.0, 3
# Minimum link density at which a line outside a paragraph or heading counts as a menu item.
MENU_LINK_DENSITY = 0.7


def smooth(values: np.ndarray) -> np.ndarray:
    """Convolve with a Gaussian kernel, zero-padding both ends."""
    kernel = np.exp(
        -0.5
        * (np.arange(-SMOOTHING_RADIUS, SMOOTHING_RADIUS + 1) / SMOOTHING_SIGMA) ** 2
    )
    return np.convolve(values, kernel / kernel.sum())[
        SMOOTHING_RADIUS:-SMOOTHING_RADIUS
    ]


def content_threshold(values: np.ndarray) -> float:
    """Return the threshold of the best two-cluster split, with the lower centroid fixed at zero."""
    totals = np.cumsum(np.sort(values)[::-1])
    sizes = np.arange(1, len(values) + 1)
    best_split = np.argmax(totals**2 / sizes)
    return totals[best_split] / sizes[best_split] / 2


def _block_line_mask(blocks: list[Element], n_lines: int) -> np.ndarray:
    depth_change = np.zeros(n_lines + 1, int)
    for block in blocks:
        depth_change[block.first_line] += 1
        depth_change[block.end_line] -= 1
    return np.cumsum(depth_change[:-1]) > 0


def _find_declared_article(
    page: PageLines, blocks_with_h1: set[Element]
) -> Element | None:
    """Return the `<article>` or `<main>` block that marks the content, if it is unambiguous."""
    non_empty = [block for block in page.blocks if block.first_line < block.end_line]
    is_boilerplate = _block_line_mask(
        [block for block in non_empty if block.is_furniture], len(page.lines)
    )
    articles = [block for block in non_empty if block.tag == "article"]
    for candidates in (
        [block for block in articles if block in blocks_with_h1],
        [
            block
            for block in articles
            if not is_boilerplate[block.first_line : block.end_line].all()
        ],
        [block for block in non_empty if block.tag == "main"],
    ):
        if len(candidates) == 1:
            return candidates[0]
    return None


def _find_candidate_lines(
    page: PageLines, char_counts: np.ndarray
) -> tuple[np.ndarray, Element | None]:
    """Return a mask of the lines not excluded by the markup, and the declared article, if any."""
    h1_offsets = lengths_to_offsets(
        np.array([line.block.tag == "h1" for line in page.lines])
    )
    blocks_with_h1 = {
        block
        for block in page.blocks
        if h1_offsets[block.end_line] > h1_offsets[block.first_line]
    }
    article = _find_declared_article(page, blocks_with_h1)
    char_offsets = lengths_to_offsets(char_counts)
    # Exempt wrappers, since a form or a class such as "sidebar-layout" may enclose all the content.
    wrappers = set(article.lineage() if article else ()) | {
        block
        for block in blocks_with_h1
        if 2 * (char_offsets[block.end_line] - char_offsets[block.first_line])
        > char_offsets[-1]
    }
    boilerplate = [
        block for block in page.blocks if block.is_furniture and block not in wrappers
    ]
    is_eligible = _block_line_mask([article or page.page], len(char_counts))
    is_headline = np.diff(h1_offsets).astype(bool) & (article is not None)
    is_menu = [
        line.link_chars >= MENU_LINK_DENSITY * len(line.text)
        and line.block.tag not in {"p", *HEADING_TAGS}
        for line in page.lines
    ]
    return (
        is_eligible
        & (is_headline | ~(_block_line_mask(boilerplate, len(char_counts)) | is_menu)),
        article,
    )


def _select_content_blocks(
    page: PageLines, is_dense: np.ndarray, article: Element | None
) -> list[Element]:
    """Select the container with the most dense text, plus dense ones with the same layout."""
    dense_chars = Counter()
    for line in (page.lines[i] for i in np.flatnonzero(is_dense)):
        dense_chars[line.block.box] += len(line.text)
    best_box = max(dense_chars, key=dense_chars.get)
    articles = [block for block in best_box.lineage() if block.tag == "article"]
    if articles:
        return [article if article in articles else articles[0]]
    matching_boxes = [box for box in dense_chars if box.style == best_box.style]
    if best_box is not page.page and (
        len(matching_boxes) > 1 or best_box.end_line - best_box.first_line == 1
    ):
        return [
            box if box.parent.box is page.page else box.parent.box
            for box in matching_boxes
        ]
    return matching_boxes


def main_text(html: str) -> str:
    """Return the page's main content, one line per block, with whitespace collapsed."""
    page = PageLines(html)
    if not page.lines:
        return ""
    char_counts, link_chars, tag_counts = np.array(
        [(len(x.text), x.link_chars, x.tags) for x in page.lines]
    ).T
    is_candidate, article = _find_candidate_lines(page, char_counts)
    ratios = (
        is_candidate
        * np.maximum(char_counts - link_chars, 0)
        / np.maximum(tag_counts, 1)
    )
    smoothed = smooth(ratios)
    is_dense = (smoothed >= content_threshold(smoothed)) & (ratios > 0)
    if not is_dense.any():
        return ""

    blocks = _select_content_blocks(page, is_dense, article)
    if blocks == [page.page]:
        content_idx = np.flatnonzero(
            [line.block.box is page.page for line in page.lines] & is_candidate
        )
    else:
        content_idx = np.flatnonzero(_block_line_mask(blocks, len(char_counts)))
    headline_idx = [
        i
        for i in np.flatnonzero(is_candidate[: content_idx[0]])[-1:]
        if page.lines[i].block.tag == "h1" != page.lines[content_idx[0]].block.tag
    ]
    body_idx = content_idx[0] + np.flatnonzero(
        is_candidate[content_idx[0] : content_idx[-1] + 1]
    )
    return "\n".join(page.lines[i].text for i in [*headline_idx, *body_idx])


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace `text` with the main content of the full `html`, with entities decoded.

    `text` is empty for null, empty and boilerplate-only pages. Malformed or truncated markup is
    parsed on a best-effort basis. Ties between equally dense blocks go to the first. Rows are
    processed independently and none are dropped.
    """
    return pages.withColumn(
        "text", make_batch_udf(_main_texts, "string")(text_or_empty("html"))
    )
