"""Main text extraction from web pages using line-block text density.

After stripping markup, a page is a sequence of lines, with a blank line inserted for each layout
boundary between them. Summing line lengths over a sliding window gives a density curve that rises
sharply where an article starts and drops where it ends. Lines between those points are kept, even
short ones. An article split across several containers produces several peaks.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiedmix.llm.frames import require, text_or_empty, text_udf
from tiedmix.llm.markup import Box, Line, extract_text_lines
from tiedmix.llm.words import to_utf8_bytes

_ROOT_TAGS = ("", "body")


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for segmenting a page by text density, in characters per ``window`` lines.

    The page is split into segments wherever density falls to ``dive`` or below. The main segment
    has the most text, weighted by ``bonus`` if it is under a headline or in a main element. The
    rest of that main element is also kept. Without one, other segments in the enclosing container
    or in similar containers are kept if their density reaches ``surge``.
    """

    window: int = 2
    surge: int = 120
    dive: int = 0
    bonus: float = 5.0

    def __post_init__(self):
        require(self.window >= 1 and self.dive >= 0, "need window >= 1 and dive >= 0")


def extract_main_text(
    pages: DataFrame, blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add a ``text`` column extracted from ``html``, one block per line, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, and whitespace within a block is collapsed to one
    space. A null or empty page, or one without main text, yields an empty string. Every row gets
    its own result, and malformed or truncated markup is parsed on a best-effort basis.
    """
    extract_udf = text_udf(partial(_extract_batch, blocks), "string", "main_text")
    return pages.withColumn("text", extract_udf(text_or_empty("html")))


def main_text(html: str, blocks: LineBlockConfig = LineBlockConfig()) -> str:
    """Return one page's article text, from its first rise in density to its last drop."""
    lines = extract_text_lines(html)
    lengths = np.array([_text_length(line) for line in lines], np.int64)
    if not (lengths > blocks.dive).any():
        return ""
    gaps = [_count_block_boundaries(a, b, blocks.window) for a, b in pairwise(lines)]
    line_numbers = np.arange(len(lines)) + np.cumsum([0, *gaps])
    density = np.convolve(np.bincount(line_numbers, lengths), np.ones(blocks.window))
    segment_by_position = np.cumsum(density <= blocks.dive)
    segment_ids = segment_by_position[line_numbers]
    is_dense = (
        np.bincount(segment_by_position, density >= blocks.surge)[segment_ids] > 0
    )
    # A drop in density within an article element does not split it into segments.
    article_segments = {}
    for i, line in enumerate(lines):
        if line.box.name == "article":
            segment_ids[i] = article_segments.setdefault(line.box, segment_ids[i])

    keep_mask = np.zeros(len(lines), bool)
    for segment_id in _select_main_segments(
        lines, lengths, segment_ids, is_dense, blocks.bonus
    ):
        keep_mask |= _mark_article_lines(
            segment_id, lines, lengths, segment_ids, is_dense, blocks.surge
        )
    keep_mask &= lengths > 0
    # Keep a line of zero effective length, such as a lone link, only if both neighbors are kept.
    keep_mask[1:-1] |= keep_mask[:-2] & keep_mask[2:] & (lengths[1:-1] == 0)
    return "\n".join(line.text for line, keep in zip(lines, keep_mask.tolist()) if keep)


def _text_length(line: Line) -> int:
    """Return a line's effective length, penalizing links so two-thirds link text counts as blank."""
    return max(
        len(line.text) - 3 * line.link_chars // 2, line.is_headline and line.box.in_main
    )


def _count_block_boundaries(prev_line: Line, next_line: Line, limit: int) -> int:
    """Count the container boundaries between two lines, capped at ``limit``.

    The count is zero between similar sibling parts of one text, and one lower after a headline.
    """
    a, b = prev_line.box, next_line.box
    is_similar = (a.parent, a.name, a.attributes) == (b.parent, b.name, b.attributes)
    are_paragraphs = a.name in ("div", "td") and not a.has_blocks and not b.has_blocks
    if (
        a is b
        or is_similar
        and (are_paragraphs or a.name == "section" or a.name == "div" and a.attributes)
    ):
        return 0
    if (
        is_similar
        and a.name == "div"
        and a.has_blocks
        and b.has_blocks
        and not next_line.is_headline
    ):
        return 0
    if "article" in (a.name, b.name):
        return limit - prev_line.is_headline * (a is b.parent and a.in_main)
    path_a = _ancestors(a, limit)
    path_b = _ancestors(b, limit)
    distance = next(
        (i + path_b.index(box) for i, box in enumerate(path_a) if box in path_b),
        limit + 1,
    )
    return min(distance - prev_line.is_headline, limit)


def _ancestors(box: Box, limit: int) -> list[Box]:
    chain = [box]
    while len(chain) <= limit and chain[-1].parent:
        chain.append(chain[-1].parent)
    return chain


def _select_main_segments(
    lines: list[Line],
    lengths: np.ndarray,
    segment_ids: np.ndarray,
    is_dense: np.ndarray,
    bonus: float,
) -> set[int]:
    """Select the segment with the most text, preferring one with a headline in a main element.

    The preferred segment may be only the lead paragraph, so the longest segment is also selected
    if it is much longer or is in a sibling or child container.
    """
    is_headline = np.array([line.is_headline for line in lines])
    total_chars = np.bincount(segment_ids, lengths)
    body_chars = np.bincount(segment_ids, lengths * ~is_headline)
    has_headline = (np.bincount(segment_ids, is_headline) > 0) & (body_chars > 0)
    in_main = np.bincount(segment_ids, [line.box.in_main for line in lines]) > 0
    scores = total_chars * bonus ** (has_headline | in_main)
    best = np.lexsort((scores, has_headline & in_main))[-1]
    longest = scores.argmax()
    if not is_dense[segment_ids == longest].any():
        return {best}
    lead_box, body_box = (
        _longest_line_box(lines, lengths, segment_ids == i) for i in (best, longest)
    )
    is_adjacent = (
        lead_box.name != "article"
        and body_box.in_main
        and body_box.parent in (lead_box, lead_box.parent)
    )
    return (
        {best, longest}
        if is_adjacent or scores[longest] > bonus * scores[best]
        else {best}
    )


def _mark_article_lines(
    segment_id: int,
    lines: list[Line],
    lengths: np.ndarray,
    segment_ids: np.ndarray,
    is_dense: np.ndarray,
    min_chars: int,
) -> np.ndarray:
    """Return a mask of the lines in a segment and in other parts of the same article."""
    selected = segment_ids == segment_id
    box = _longest_line_box(lines, lengths, selected)
    if box.name == "article":
        return selected
    ancestors, levels = _common_ancestor_levels(box, lines)
    # Exclude article elements, which hold standalone text such as a teaser or a user comment.
    eligible = np.array([line.box.name != "article" for line in lines]) & (lengths > 0)
    if box.in_main:
        return selected | eligible & (
            levels < sum(ancestor.in_main for ancestor in ancestors)
        )

    level = (
        0 if box.name in _ROOT_TAGS else min(levels[eligible & (levels > 0)], default=0)
    )
    in_scope = eligible & (levels <= level)
    same_path = np.array([line.box.path == box.path for line in lines])
    is_headline = np.array([line.is_headline for line in lines])
    is_before = np.arange(len(lines)) < selected.argmax()
    mask = in_scope & is_dense
    if not (is_headline & selected).any():
        mask |= in_scope & np.isin(
            segment_ids, segment_ids[in_scope & is_headline & is_before][-1:]
        )
    elif ancestors[level].name in _ROOT_TAGS:
        # The root contains every line, so density alone cannot identify article content here.
        mask &= (levels < level) | ~is_before & _mark_continuation_lines(
            lines, lengths, selected, min_chars
        )
    mask |= selected | eligible & same_path & is_dense
    in_range = (
        np.logical_or.accumulate(mask) & np.logical_or.accumulate(mask[::-1])[::-1]
    )
    return mask | in_range & (in_scope | same_path)


def _mark_continuation_lines(
    lines: list[Line], lengths: np.ndarray, selected: np.ndarray, min_chars: int
) -> np.ndarray:
    """Return a mask of the lines in containers that are likely to continue the article.

    A container qualifies if its first line has at least ``min_chars`` characters, or if it holds
    at least half as much text as the selected lines.
    """
    first_lengths, totals = {}, Counter()
    for line, length in zip(lines, lengths.tolist()):
        first_lengths.setdefault(line.box, length)
        totals[line.box] += length
    min_total = lengths[selected].sum() / 2
    return np.array(
        [
            first_lengths[line.box] >= min_chars or totals[line.box] >= min_total
            for line in lines
        ]
    )


def _longest_line_box(lines: list[Line], lengths: np.ndarray, mask: np.ndarray) -> Box:
    return lines[(lengths * mask).argmax()].box


def _common_ancestor_levels(
    box: Box, lines: list[Line]
) -> tuple[list[Box], np.ndarray]:
    """Return the path from ``box`` to the root and each line's lowest common ancestor index in it."""
    ancestors = [box]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    level_by_box = {ancestor: level for level, ancestor in enumerate(ancestors)}
    for line in lines:
        chain = [line.box]
        while chain[-1] not in level_by_box:
            chain.append(chain[-1].parent)
        level_by_box.update(dict.fromkeys(chain, level_by_box[chain[-1]]))
    return ancestors, np.array([level_by_box[line.box] for line in lines])


def _extract_batch(blocks: LineBlockConfig, pages: pa.Array) -> pa.Array:
    texts = [
        main_text(page.decode("utf-8-sig", "replace"), blocks)
        for page in to_utf8_bytes(pages)
    ]
    return pa.array(texts, pa.string())
