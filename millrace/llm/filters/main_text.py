"""Main content extraction from web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (2010). Per-line ratios
are smoothed and clustered into content and boilerplate. The elements containing most of the content
are the page's content regions. They are kept in full, because headings and short closing lines have
low ratios but are still part of the article.

Comments, notices and sidebars can be as dense as the article and are not always labelled in the
markup. They are distinguished using the headline and their position in the page template.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import evaluate_once
from millrace.llm.common.arrays import python_values, slices_by_size
from millrace.llm.filters.page_lines import Element, Line, parse_page_lines

_SLICE_BYTES = 4 << 20
# Outside paragraphs and headings, a line with at least this link density is a menu entry.
_MENU_LINK_SHARE = 0.8
_MENU_BLOCKS = {"div", "li", "section", "body", ""}
# Content length multiplier for regions with a headline, applied when selecting the article.
_HEADLINE_WEIGHT = 8
_WHOLE_PAGE = {"body", "html", ""}


def extract_main_text(
    pages: DataFrame,
    *,
    html: str = "html",
    output: str = "text",
    smoothing: float = 1.0,
    region_share: float = 0.25,
) -> DataFrame:
    """Add an `output` column with each full page's article, stripped of boilerplate and markup.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. `smoothing` is the standard deviation of the Gaussian kernel, in lines.

    The region with the most content is selected, favouring those with a headline and taking the
    first on a tie. Regions in the same template slot are included if they have any content. If the
    selected region has no headline, it expands to any ancestor whose own lines contain at least
    `region_share` times as much content.

    Null, empty and menu-only pages produce an empty string. Rows are processed independently with
    no shuffle, and an existing `output` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices_by_size(batch, _SLICE_BYTES):
                html_pages = python_values(batch[row_slice].fill_null(""))
                yield pa.array(
                    [main_text(page, smoothing, region_share) for page in html_pages]
                )

    return pages.withColumn(output, evaluate_once(extract(F.make_valid_utf8(html))))


def main_text(html: str, smoothing: float = 1.0, region_share: float = 0.25) -> str:
    """Extract the article text from a single HTML page."""
    lines = parse_page_lines(html)
    if not any(regions := _candidate_regions(lines)):
        # Some pages wrap everything in a form, or in an element named after their sidebar.
        lines = parse_page_lines(html, main_tag="article")
        regions = _candidate_regions(lines)
    lengths = np.array(
        [
            _non_link_length(line) if region else 0
            for line, region in zip(lines, regions)
        ]
    )
    if not lengths.any():
        return ""

    # Use a log scale so that one very long paragraph does not make the others look like noise.
    ratios = np.log1p(lengths / [max(line.tags, 1) for line in lines])
    density = np.where(lengths > 0, gaussian_smoothing(ratios, smoothing), 0)
    content_lengths = Counter()
    for i in np.flatnonzero(density >= content_threshold(density)):
        content_lengths[regions[i]] += lengths[i]

    article_mask = _select_article_lines(lines, regions, content_lengths, region_share)
    return " ".join(lines[i].text for i in np.flatnonzero(article_mask & (lengths > 0)))


def gaussian_smoothing(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    if radius == 0:
        return values
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def content_threshold(density: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with one centroid fixed at zero.

    If the lower centroid could move, a page with no boilerplate would lose its less dense half.
    """
    threshold = density.max() / 2
    while (next_threshold := density[density >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _select_article_lines(
    lines: list[Line],
    regions: list[Element | None],
    content_lengths: Counter,
    region_share: float,
) -> np.ndarray:
    """Return a boolean mask of the article's lines, given each region's content length."""
    headlines = [
        i for i, line in enumerate(lines) if regions[i] and line.block.tag == "h1"
    ]
    headline_regions = {
        regions[i]
        for i in headlines
        if content_lengths[regions[i]] > len(lines[i].text)
    }
    best = max(
        content_lengths,
        key=lambda r: content_lengths[r]
        * (_HEADLINE_WEIGHT if r in headline_regions else 1),
    )

    # If the best region has no headline, it may be only the body of a larger article.
    ancestors = [] if best in headline_regions else list(_iter_containers(best))
    mask = np.zeros(len(lines), bool)
    article_regions = [region for region in content_lengths if region.slot == best.slot]
    article_regions += [
        r
        for r in ancestors
        if content_lengths[r] >= region_share * content_lengths[best]
    ]
    for region in article_regions:
        mask[region.first_line : region.end_line] = True
    if ancestors and ancestors[0].tag not in _WHOLE_PAGE:
        prior_headlines = [
            i for i in headlines if ancestors[0].first_line <= i < best.first_line
        ]
        mask[max(prior_headlines, default=best.first_line) : best.first_line] = True
    return mask


def _iter_containers(element: Element) -> Iterator[Element]:
    """Yield ancestor containers from the innermost to the root, which is its own container."""
    while element.container is not element:
        yield (element := element.container)


def _non_link_length(line: Line) -> int:
    """Return the number of characters outside links, with a minimum of 1."""
    return max(len(line.text) - line.link_length, 1)


def _candidate_regions(lines: list[Line]) -> list[Element | None]:
    """Return each line's candidate content region, or None for lines treated as markup.

    If the page has article or main elements, lines outside them get None.
    """

    def is_menu(line: Line) -> bool:
        mostly_links = line.link_length >= _MENU_LINK_SHARE * len(line.text)
        return mostly_links and line.block.tag in _MENU_BLOCKS

    blocks = [
        None if line.block.framing or is_menu(line) else line.block for line in lines
    ]
    for kind in ("article", "main"):
        if any(
            semantic_regions := [block and getattr(block, kind) for block in blocks]
        ):
            return semantic_regions
    # Text may be a direct sibling of its headline, with no paragraph tags.
    headline_regions = {
        block.container for block in blocks if block and block.tag == "h1"
    }
    return [
        block and (block if block in headline_regions else block.container)
        for block in blocks
    ]
