"""Extract the main text of web pages by their line-block distribution.

Stripping the markup leaves one line per block, with blank lines at container boundaries. Text
density is the sum of text lengths over a sliding window of lines. The article starts where the
density rises from zero to above a threshold, and ends where it returns to zero.
"""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.llm.frames import columns_except
from vesselflow.llm.markup import HEADING_TAGS, Element, Line, strip_markup
from vesselflow.llm.words import apply_text_udf

WINDOW_LINES = 3

# Characters per window for a region to be a candidate; lowered to the peak density on sparser pages.
DENSITY_THRESHOLD_CHARS = 80

# Multiplier on a region's score for having a headline, and again for being marked as content.
CONTENT_HINT_WEIGHT = 8

# Layout elements, as opposed to lists, quotes and tables in the text flow.
CONTAINER_TAGS = frozenset("#page article body center div main section td".split())


def extract(
    pages: DataFrame,
    window: int = WINDOW_LINES,
    min_density: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Replace the ``html`` column of ``pages`` with the extracted main ``text``, without a shuffle.

    Blocks are joined by line breaks. The text is empty for a null page or one without an article.
    Malformed markup is parsed on a best-effort basis, and duplicate rows are preserved.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(html, window, min_density)
                for html in htmls.to_pylist()
            ],
            pa.string(),
        )

    sources = pages.select(
        *columns_except(pages, "html", "text"), F.col("html").alias("text")
    )
    return sources.withColumn("text", apply_text_udf(extract_batch, "string"))


def extract_main_text(
    html: str, window: int = WINDOW_LINES, min_density: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Return the text from the article's first region through its last.

    A page can have several dense regions. The highest-scoring one identifies the article. Other regions
    in the same container group are included, since an image or a quotation can split an article.
    """
    lines, elements = strip_markup(html)
    group_ids, hints = _classify_containers(elements)
    lines = [
        line for line in lines if line.block in group_ids and not _is_link_list(line)
    ]
    regions = [
        (region, peak, group_ids[lines[region[-1]].block])
        for region, peak in _find_text_regions(
            _pad_container_boundaries(lines, group_ids, window), lines, window
        )
    ]
    if not regions:
        return ""

    def get_weight(region: list[int]) -> int:
        has_headline = any(lines[i].block.tag == "h1" for i in region[:-1])
        return CONTENT_HINT_WEIGHT ** (has_headline + hints[lines[region[-1]].block])

    threshold = min(
        min_density, max(peak * get_weight(region) for region, peak, _ in regions)
    )
    candidates = [
        (region, group_id)
        for region, peak, group_id in regions
        if peak * get_weight(region) >= threshold
    ]
    _, main_group_id = max(
        candidates,
        key=lambda pair: get_weight(pair[0]) * sum(lines[i].n_plain for i in pair[0]),
    )
    main_regions = [
        region for region, _, group_id in regions if group_id == main_group_id
    ]
    return "\n".join(
        line.text for line in lines[main_regions[0][0] : main_regions[-1][-1] + 1]
    )


def _find_text_regions(
    layout: list[int | None], lines: list[Line], window: int
) -> Iterator[tuple[list[int], int]]:
    """Yield the line indices and peak density of each contiguous region of nonzero density."""
    lengths = [0 if i is None else len(lines[i].text) for i in layout]
    density = [sum(lengths[start : start + window]) for start in range(len(layout))]
    for is_nonzero, positions in groupby(
        range(len(layout)), key=lambda pos: density[pos] > 0
    ):
        if is_nonzero:
            positions = list(positions)
            yield [layout[pos] for pos in positions if lengths[pos]], max(
                density[pos] for pos in positions
            )


def _pad_container_boundaries(
    lines: list[Line], group_ids: dict[Element, int], window: int
) -> list[int | None]:
    """Return line indices, padded with ``window`` blank entries wherever the container group changes.

    No padding is added between a heading and the container it introduces.
    """
    layout = []
    for i, line in enumerate(lines):
        prev = lines[i - 1].block
        if i and group_ids[prev] != group_ids[line.block]:
            if (
                prev.tag not in HEADING_TAGS
                or prev.article is not line.block.article
                or line.block.tag == "h1"
            ):
                layout += [None] * window
        layout.append(i)
    return layout


def _classify_containers(
    elements: list[Element],
) -> tuple[dict[Element, int], dict[Element, int]]:
    """Return the container group id and content hint strength of each non-boilerplate element.

    An article forms one group. Elsewhere, sibling containers with the same tag and classes share a group.
    An element that holds the page's main content or its headline is not treated as boilerplate,
    regardless of its name.
    """
    page = elements[0]
    group_ids = {page: 0}
    hints = {page: 0}
    ids_by_key = {page: 0}
    for element in elements[1:]:
        if element.parent not in group_ids:
            continue
        is_main = (
            hints[element.parent]
            if element.tag == "header"
            else 2 * element.n_chars > page.n_chars
        )
        if element.furniture and not (
            element.has_content_mark or (element.has_headline and is_main)
        ):
            continue
        group_ids[element], hints[element] = (
            group_ids[element.parent],
            hints[element.parent],
        )
        if element.article is element:
            group_ids[element] = ids_by_key.setdefault(element, len(ids_by_key))
            hints[element] = 3 if element.has_headline else 1
        elif not element.article and _is_container(element):
            group_ids[element] = ids_by_key.setdefault(
                (group_ids[element], element.tag, element.classes), len(ids_by_key)
            )
            hints[element] |= element.tag == "main"
    return group_ids, hints


def _is_container(element: Element) -> bool:
    """Return whether the element is a layout container, excluding sections below a headline and one-line wrappers."""
    is_top_level = element.parent.tag in ("#page", "body")
    if (
        element.tag == "section"
        and element.parent.has_headline
        and not (element.has_headline or is_top_level)
    ):
        return False
    is_structural = (
        element.n_lines > 1
        or element.tag == "main"
        or (is_top_level and element.classes != "")
    )
    return element.tag in CONTAINER_TAGS and is_structural


def _is_link_list(line: Line) -> bool:
    """Return whether the line is mostly links. Headings and paragraphs within an article are exempt."""
    in_prose = line.block.article and (
        line.block.tag == "p" or line.block.tag in HEADING_TAGS
    )
    return (4 if line.block.tag == "p" else 2) * line.n_plain < len(
        line.text
    ) and not in_prose
