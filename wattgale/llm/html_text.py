"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line is scored by the ratio of its non-link text to its tag count. The ratios are smoothed, which suppresses
isolated paragraphs among menus, and clustered into high and low. Every high-ratio region is content, regardless of how
many there are or which elements contain them. Smoothing blurs region boundaries, so they are then refined using the
page structure.
"""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattgale.llm.html_hints import DOUBTFUL, LONG_LINE_CHARS, ContentHints
from wattgale.llm.html_lines import GROUP_TAGS, HEADING_TAGS, Line, Page
from wattgale.llm.tasks import map_texts

SMOOTHING_SIGMA = 1.5

_TEXT_TAGS = (
    HEADING_TAGS
    | GROUP_TAGS
    | frozenset("caption dt figcaption p pre summary td th".split())
)
# Cap on the tag count per line; further wrappers and inline markup add no signal.
_MAX_TAGS = 12
# Length bonus for lines inside an article element, so that even a one-word article forms a region.
_ARTICLE_CHARS = 20
# Absolute cutoffs for a high and a low smoothed ratio, independent of the text density of the rest of the page.
_SURELY_HIGH, _SURELY_LOW = 2.5, 0.3
# Allows for a byline and a date between the title and the body.
_MAX_TITLE_DISTANCE = 3


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return a Gaussian moving average, renormalising the kernel at the array boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the best 2-means split. An added zero guarantees a lower cluster."""
    sorted_values = np.sort(np.append(values, 0.0))
    n_below = np.arange(1, len(sorted_values))
    cumsums = sorted_values.cumsum()
    separation = (
        cumsums[:-1] ** 2 / n_below + (cumsums[-1] - cumsums[:-1]) ** 2 / n_below[::-1]
    )
    return sorted_values[separation.argmax() + 1]


def _find_high_ratio_lines(
    lines: list[Line], hints: ContentHints, sigma: float
) -> np.ndarray:
    """Return a mask of lines in the upper cluster of smoothed ratios, excluding those only raised by neighbours."""
    chars = np.array([line.own_chars for line in lines])
    chars = chars + _ARTICLE_CHARS * (hints.in_article & (chars > 0))
    ratios = hints.weights * np.log1p(
        chars / np.minimum([line.tags for line in lines], _MAX_TAGS)
    )
    # Zero-pad to represent the markup before and after the text. Skip insets so that they do not split a region.
    padding = int(np.ceil(3 * sigma))
    smoothed = np.zeros(len(lines))
    padded = smooth(
        np.concatenate([np.zeros(padding), ratios[~hints.is_inset], np.zeros(padding)]),
        sigma,
    )
    threshold, smoothed[~hints.is_inset] = (
        min(two_means_threshold(padded), _SURELY_HIGH),
        padded[padding:-padding],
    )
    is_dense = (2 * ratios >= smoothed.max()) & (smoothed > _SURELY_LOW)
    return (
        (smoothed >= threshold)
        & (ratios > 0)
        & ((hints.weights >= DOUBTFUL) | is_dense)
    )


def _frame(first: Line, last: Line) -> range:
    """Return the line range of the smallest container that holds both lines."""
    ancestor, last_flow = first.flow, last.flow
    while (
        ancestor.first_line > last_flow.first_line
        or ancestor.end_line < last_flow.end_line
    ):
        ancestor = ancestor.parent
    return ancestor.lines


def _cores(lines: list[Line], hints: ContentHints, is_high: np.ndarray) -> set[int]:
    """Return the core lines: long lines in high-ratio regions, excluding notices or footers raised by smoothing."""
    candidates = [
        idx for idx in np.flatnonzero(is_high).tolist() if not lines[idx].is_links
    ]
    min_chars = min(
        LONG_LINE_CHARS,
        max((lines[idx].own_chars for idx in candidates), default=0) / 2,
    )
    cores = [idx for idx in candidates if lines[idx].own_chars >= min_chars]
    flow_counts = Counter(lines[idx].flow for idx in cores)
    flow_counts.update(
        line.flow
        for pair in pairwise(lines)
        if pair[0].tag in HEADING_TAGS
        for line in pair
    )

    def is_smoothing_artefact(idx: int, neighbour_idx: int) -> bool:
        line = lines[idx]
        gap = lines[min(idx, neighbour_idx) : max(idx, neighbour_idx)]
        if (
            flow_counts[line.flow] > 1
            or hints.in_article[idx]
            or any(other.is_links for other in gap)
        ):
            return False
        has_links = neighbour_idx not in line.flow.lines and any(
            lines[other].is_links for other in line.flow.lines
        )
        return has_links or line.tag not in _TEXT_TAGS

    boundary_pairs = (cores[:2], cores[:-3:-1]) if len(cores) > 2 else ()
    return set(cores) - {
        idx
        for idx, neighbour_idx in boundary_pairs
        if is_smoothing_artefact(idx, neighbour_idx)
    }


def _is_link_list_heading(lines: list[Line], idx: int) -> bool:
    """Check whether a line is the heading of a container that otherwise holds only a list of links."""
    container = lines[idx].flow.lines if lines[idx].tag in HEADING_TAGS else range(0)
    return (
        len(container) > 2
        and container[0] == idx
        and all(lines[other].is_links for other in container[1:])
    )


def _expand_content_lines(
    lines: list[Line], hints: ContentHints, cores: set[int]
) -> list[int]:
    """Return the indices of the core lines and the other lines that belong to the same content.

    A non-core line is included if it is in the same article element, or is text in the same container as a core line.
    If that container is the whole page, or the text is in another element between core lines, no links or boilerplate
    may separate it from them.
    """
    core_flows = {lines[idx].flow for idx in cores}
    core_signatures = {
        (lines[idx].flow, lines[idx].unit_tag, lines[idx].tag) for idx in cores
    }
    is_trusted = hints.weights >= min(DOUBTFUL, hints.weights[list(cores)].min())
    in_article = hints.in_article & hints.in_article[list(cores)].any()

    def is_text(idx: int) -> bool:
        line = lines[idx]
        return is_trusted[idx] and (
            not line.is_links or line.tag in HEADING_TAGS or line.tag == "p"
        )

    def is_content(idx: int, container_span: range, core_span: range) -> bool:
        line = lines[idx]
        if idx in cores or in_article[idx]:
            return True
        if line.is_links and line.tag == "p":
            return idx in core_span and line.flow in core_flows
        matches_core = (line.flow, line.unit_tag, line.tag) in core_signatures
        if matches_core or (line.flow in core_flows and line.unit_tag in _TEXT_TAGS):
            return idx in container_span or len(line.flow.lines) < len(lines)
        is_enclosed = idx in core_span or (
            line.tag in HEADING_TAGS and idx + 1 in cores
        )
        return (
            idx in container_span
            and line.tag in _TEXT_TAGS
            and (is_enclosed or len(container_span) < len(lines))
        )

    content = []
    for run in (
        list(indices)
        for is_text_run, indices in groupby(range(len(lines)), is_text)
        if is_text_run
    ):
        run_cores = [idx for idx in run if idx in cores]
        spans = (
            (
                _frame(lines[run_cores[0]], lines[run_cores[-1]]),
                range(run_cores[0], run_cores[-1]),
            )
            if run_cores
            else (range(0), range(0))
        )
        content += (idx for idx in run if is_content(idx, *spans))
    content[1:] = [
        idx
        for idx in content[1:]
        if idx in cores or not _is_link_list_heading(lines, idx)
    ]
    # Drop trailing headings whose sections were removed entirely, since they belong to boilerplate.
    while (
        lines[last := content[-1]].tag in HEADING_TAGS
        and last not in cores
        and last + 1 in lines[last].flow.lines
    ):
        content.pop()
    return content


def _find_title_lines(
    lines: list[Line], hints: ContentHints, content: list[int]
) -> list[int]:
    """Find the heading just before the content, unless it looks like the site name.

    Untitled content falls back to a more distant page title, provided it follows a menu and so is not the site name.
    """
    tags = [lines[idx].tag for idx in content]
    has_title = tags[0] in HEADING_TAGS and (
        tags.count(tags[0]) == 1 or hints.in_article[content[0]]
    )
    for idx in reversed(range(content[0])[-_MAX_TITLE_DISTANCE:]):
        line, weight = lines[idx], hints.weights[idx]
        if line.tag in HEADING_TAGS and weight:
            is_higher_level = (
                line.tag < tags[0] and weight >= DOUBTFUL and not line.is_links
            )
            return [idx] if is_higher_level or not has_title else []
        if not weight or not 0 < line.own_chars < LONG_LINE_CHARS:
            break
    menu_idx = next(
        (idx for idx, line in enumerate(lines) if line.is_links), len(lines)
    )
    fallback_titles = [
        idx
        for idx in hints.titles
        if menu_idx < idx < content[0] and not lines[idx].is_links
    ]
    return (
        [] if has_title else [idx for idx in fallback_titles[-1:] if hints.weights[idx]]
    )


def main_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    """Return a page's content blocks in document order, with whitespace collapsed and blank lines between blocks."""
    page = Page(html)
    if not (lines := page.lines):
        return ""
    hints = ContentHints(page)
    if not (cores := _cores(lines, hints, _find_high_ratio_lines(lines, hints, sigma))):
        return ""
    content = _expand_content_lines(lines, hints, cores)
    return "\n\n".join(
        lines[idx].text for idx in _find_title_lines(lines, hints, content) + content
    )


def extract_main_text(
    pages: DataFrame, html_col: str = "html", sigma: float = SMOOTHING_SIGMA
) -> DataFrame:
    """Add a `text` column with each page's main content.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are removed. `sigma` is the smoothing width
    in lines. Character references are decoded. A single `<br>` becomes a space, and two in a row end a block.

    Null, empty and boilerplate-only pages produce an empty string. Pages are never truncated, and unclosed or unmatched
    tags are tolerated. Equally dense regions are all kept. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. An existing `text` column is overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, sigma) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_texts(col(html_col), extract_batch, "STRING"))
