"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

A linear classifier scores each text block with its log-odds of being content, which set the block's
source and sink capacities. Blocks that are adjacent or close in the DOM are connected by smoothness
edges, so a low-confidence block takes the label of its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.cluster import Batches, limit_batch_bytes, map_batches
from orderloom.llm.html_blocks import Block, Element, ElementRole, parse_text_blocks
from orderloom.llm.min_cut import source_side
from orderloom.llm.regression import fit_logistic_regression

_HTML_EXPR = "coalesce(string(html), '') AS html"
_FEATURE_COUNT_COLUMNS = ["is_content", "doublings", "is_prose", "link_share", "blocks"]
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
# Common phrases in legal and consent notices.
_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|privacy policy|terms of (?:use|service)|uses? cookies",
    re.IGNORECASE,
)
# Scale factor for converting log-odds to integer capacities.
_CAPACITY_SCALE = 100
_MAX_TREE_DISTANCE = 12
_HTML_BYTES_PER_BATCH = 8 * 2**20
# A site's template repeats on all its pages, so blocks are highly correlated. This caps their
# effective sample size relative to the prior weights when fitting.
_EFFECTIVE_BLOCKS = 20


@dataclass(frozen=True)
class BlockModel:
    """Classifier weights and penalties for labelling two blocks differently, both in log-odds."""

    # Coefficients for the intercept, log2 text length, prose tag indicator and link density.
    looks: tuple[float, ...] = (-4.0, 0.6, 1.5, -7.0)
    inside_content: float = 6.0
    # Applies when the page has content markup and the block is outside it.
    outside_content: float = -7.0
    inside_boilerplate: float = -20.0
    notice_wording: float = -5.0

    adjacency: float = 0.3
    # Penalty for separating siblings. Halves with each additional step of DOM tree distance.
    proximity: float = 1.5


def fit_block_model(pages: DataFrame, prior: BlockModel = BlockModel()) -> BlockModel:
    """Fit the block classifier on weak labels from semantic markup such as `article` or `nav`.

    The fitted weights then apply to pages without such markup. Only counts of the few hundred possible
    feature combinations are collected to the driver. If no block is labelled, the model is unchanged.
    """
    schema = ", ".join(f"{column} double" for column in _FEATURE_COUNT_COLUMNS)
    feature_counts = (
        map_batches(pages.selectExpr(_HTML_EXPR), _count_block_features, schema)
        .groupBy(*_FEATURE_COUNT_COLUMNS[:-1])
        .sum("blocks")
    )
    labels, *features, block_counts = (
        np.array(sorted(feature_counts.collect()))
        .reshape(-1, len(_FEATURE_COUNT_COLUMNS))
        .T
    )
    sample_weights = (
        block_counts * _EFFECTIVE_BLOCKS / (block_counts.sum() + _EFFECTIVE_BLOCKS)
    )
    _, coefficients = fit_logistic_regression(
        np.column_stack([np.ones(len(labels)), *features]),
        labels,
        sample_weights,
        prior.looks,
    )
    return replace(prior, looks=tuple(coefficients))


def extract_main_text(pages: DataFrame, model: BlockModel = BlockModel()) -> DataFrame:
    """Return one row per input row with `page_id`, `url`, the main `text` extracted from `html`, and `n_chars`.

    Content blocks are joined by blank lines, in document order. Null html and pages without content
    yield empty text. Blocks with equal cost under both labels are dropped. Null ids and urls pass
    through, duplicate rows get identical results, other columns are ignored, and empty input returns
    no rows. No shuffle is required.
    """
    normalised_pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", _HTML_EXPR
    )
    extracted = map_batches(
        normalised_pages,
        partial(_extract_batches, model=model),
        "page_id long, url string, text string",
    )
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def main_text(html: str, model: BlockModel = BlockModel()) -> str:
    blocks, elements = parse_text_blocks(html)
    roles = _resolve_element_roles(blocks, elements)
    has_content_markup = any(
        roles[block.element] is ElementRole.CONTENT for block in blocks
    )
    scaled_log_odds = [
        round(
            _CAPACITY_SCALE
            * _log_odds(block, roles[block.element], has_content_markup, model)
        )
        for block in blocks
    ]
    content_mask = source_side(scaled_log_odds, _smoothness_edges(blocks, model))
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _extract_batches(batches: Batches, model: BlockModel) -> Batches:
    for batch in limit_batch_bytes(batches, "html", _HTML_BYTES_PER_BATCH):
        texts = pa.array(
            [main_text(html, model) for html in batch["html"].to_pylist()], pa.string()
        )
        yield batch.drop_columns("html").append_column("text", texts)


def _count_block_features(batches: Batches) -> Batches:
    counts: Counter[tuple] = Counter()
    for html in (value.as_py() for batch in batches for value in batch["html"]):
        blocks, elements = parse_text_blocks(html)
        roles = _resolve_element_roles(blocks, elements)
        labelled_blocks = (block for block in blocks if roles[block.element])
        counts.update(
            (roles[block.element] is ElementRole.CONTENT, *_block_features(block))
            for block in labelled_blocks
        )
    rows = np.array(
        [(*group_key, count) for group_key, count in counts.items()], dtype=float
    )
    yield pa.record_batch(
        list(rows.reshape(-1, len(_FEATURE_COUNT_COLUMNS)).T),
        names=_FEATURE_COUNT_COLUMNS,
    )


def _block_features(block: Block) -> tuple[int, bool, float]:
    return (
        len(block.text).bit_length(),
        block.element.tag in _PROSE_TAGS,
        round(block.link_share, 1),
    )


def _resolve_element_roles(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> dict[Element | None, ElementRole | None]:
    """Resolve each element's effective role from its own markup and its ancestors.

    Boilerplate propagates to all descendants. A header is boilerplate unless it is a direct child of
    an `article` or wraps the page's content.
    """
    wrappers = _find_content_wrappers(blocks, elements)
    roles: dict[Element | None, ElementRole | None] = {None: None}
    for element in elements:
        parent_role = roles[element.parent]
        if parent_role is ElementRole.BOILERPLATE or element.purpose is None:
            roles[element] = parent_role
        elif element.purpose is ElementRole.CONTENT:
            roles[element] = ElementRole.CONTENT
        elif (
            element in wrappers
            or element.purpose is ElementRole.HEADER
            and element.parent.tag == "article"
        ):
            roles[element] = parent_role
        else:
            roles[element] = ElementRole.BOILERPLATE
    return roles


def _find_content_wrappers(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> set[Element]:
    """Find elements that wrap the page's content regardless of their role, such as a form or an unclosed menu.

    A wrapper contains either `main`, or an `h1`, a `p` and more than 75% of the page's text.
    """
    text_lengths: Counter[Element | None] = Counter()
    for block in blocks:
        text_lengths[block.element] += len(block.text)
    containers_by_tag: dict[str, set[Element]] = {
        "main": set(),
        "h1": set(),
        "p": set(),
    }
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        containers = containers_by_tag.get(element.tag)
        while containers is not None and element and element not in containers:
            containers.add(element)
            element = element.parent
    return containers_by_tag["main"] | {
        candidate
        for candidate in containers_by_tag["h1"] & containers_by_tag["p"]
        if 4 * text_lengths[candidate] > 3 * text_lengths[None]
    }


def _log_odds(
    block: Block, role: ElementRole | None, has_content_markup: bool, model: BlockModel
) -> float:
    base_log_odds = sum(map(mul, model.looks, (1, *_block_features(block))))
    if role is ElementRole.CONTENT:
        return base_log_odds + model.inside_content
    if role is ElementRole.BOILERPLATE:
        return base_log_odds + model.inside_boilerplate
    return (
        base_log_odds
        + model.outside_content * has_content_markup
        + model.notice_wording * bool(_LEGAL_NOTICE_PATTERN.search(block.text))
    )


def _smoothness_edges(
    blocks: Sequence[Block], model: BlockModel
) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges linking each block to the previous block and, if not adjacent, to its previous sibling."""
    last_child_index: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].element, block.element)
            cost = model.adjacency + model.proximity / 2 ** max(distance - 2, 0)
            yield index - 1, index, round(_CAPACITY_SCALE * cost)
        sibling_index = last_child_index.get(block.element.parent, index)
        if sibling_index < index - 1:
            yield sibling_index, index, round(_CAPACITY_SCALE * model.proximity)
        last_child_index[block.element.parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
