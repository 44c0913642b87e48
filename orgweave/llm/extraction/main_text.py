"""Main-text extraction as a minimum cut (Greig, Porteous and Seheult, 1989).

Each block of a page is a node, connected to a content or boilerplate terminal by an edge weighted with a classifier's
log odds. Edges between adjacent blocks and between siblings penalise labelling them differently. The minimum cut,
found by maximum flow, is the lowest-cost labelling of the page. Pages are independent, so no shuffle is needed.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.llm.extraction.blocks import TextBlock, Element, Page
from orgweave.llm.extraction.evidence import (
    BESIDE_ARTICLE,
    FURNITURE,
    IN_ARTICLE,
    FEATURE_PRIORS,
    UNMARKED,
    extract_block_features,
)
from orgweave.llm.flow import FlowNetwork
from orgweave.llm.words import make_text_udf

PRIOR_WEIGHTS = tuple(FEATURE_PRIORS.values())
# Offset added to the classifier's log odds for each markup label.
MARKUP_LOG_ODDS = {
    UNMARKED: 0.0,
    IN_ARTICLE: 6.5,
    BESIDE_ARTICLE: -5.0,
    FURNITURE: -25.0,
}

# Cut costs between adjacent blocks (halved for each extra step of tree distance between their elements)
# and between consecutive blocks with the same parent.
NEIGHBOUR_COST = 1.0
SIBLING_COST = 0.5
_MAX_TREE_DISTANCE = 8

# Per-block L2 regularisation towards the priors. Without it, the weights would overfit crawls of only a few sites.
_PRIOR_STRENGTH = 0.02
_CAPACITY_SCALE = 1000


def fit_block_weights(pages: DataFrame, sample_pages: int = 2_000) -> tuple[float, ...]:
    """Fit logistic regression weights for the block features, using labels derived from page markup.

    The weights generalise to unlabelled pages. About ``sample_pages`` pages are sampled by ``page_id`` hash, and
    only counts per feature combination are collected. Returns the priors if there are no labelled examples.
    """
    stride = pages.count() // sample_pages + 1
    sample = pages.filter(F.pmod(F.xxhash64("page_id"), F.lit(stride)) == 0)
    features_udf = make_text_udf(
        lambda texts: [extract_block_features(Page(html)) for html in texts],
        "array<struct<traits:int,mark:int>>",
    )
    counts = (
        sample.select(F.inline_outer(features_udf("html")))
        .filter(F.col("mark") != UNMARKED)
        .groupBy("traits")
        .agg(F.count("*"), F.count_if(F.col("mark") == IN_ARTICLE))
        .collect()
    )
    if not counts:
        return PRIOR_WEIGHTS
    feature_masks, block_counts, content_counts = np.array(sorted(counts)).T
    features = feature_masks[:, None] >> np.arange(len(PRIOR_WEIGHTS)) & 1
    weights = np.array(PRIOR_WEIGHTS)
    penalty = _PRIOR_STRENGTH * block_counts.sum()
    # An upper bound on the Hessian guarantees that each step decreases the loss.
    hessian_bound = features.T * block_counts @ features / 4 + penalty * np.eye(
        len(weights)
    )
    for _ in range(200):
        residuals = block_counts / (1 + np.exp(-features @ weights)) - content_counts
        weights -= np.linalg.solve(
            hessian_bound, features.T @ residuals + penalty * (weights - PRIOR_WEIGHTS)
        )
    return tuple(weights.tolist())


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Extract the article from ``html`` into ``text``, dropping menus, notices, adverts, forms, comments and markup.

    Character references are decoded, whitespace within a block (including ``<br>``) collapses to one space, and blocks
    are joined with newlines in document order. A null or empty page, or one without content, yields an empty string.
    Blocks whose two labels tie on cost are dropped. There is no limit on page length or depth. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. An existing ``text`` column is
    overwritten, and all other columns pass through.
    """
    log_odds_table = build_log_odds_table(weights)
    extract_udf = make_text_udf(
        lambda texts: [extract_page_text(html, log_odds_table) for html in texts],
        "string",
    )
    return pages.withColumn("text", extract_udf("html"))


def build_log_odds_table(weights: Sequence[float]) -> list[float]:
    """Precompute the classifier's log odds for every feature bitmask."""
    return (
        (np.arange(1 << len(weights))[:, None] >> np.arange(len(weights)) & 1)
        @ np.array(weights)
    ).tolist()


def extract_page_text(html: str, log_odds_table: Sequence[float]) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    log_odds = [
        log_odds_table[mask] + MARKUP_LOG_ODDS[label]
        for mask, label in extract_block_features(page)
    ]
    content_flags = label_by_min_cut(log_odds, _compute_pairwise_costs(page.blocks))
    return "\n".join(
        block.text
        for block, is_content in zip(page.blocks, content_flags)
        if is_content
    )


def label_by_min_cut(
    log_odds: Sequence[float], pairwise_costs: dict[tuple[int, int], float]
) -> list[bool]:
    """Return the labels (True for content) that minimise the contradicted log odds plus the costs of cut edges."""
    content = len(log_odds)
    boilerplate = len(log_odds) + 1
    network = FlowNetwork(len(log_odds) + 2)
    for node, value in enumerate(log_odds):
        endpoints = (content, node) if value > 0 else (node, boilerplate)
        network.connect(*endpoints, round(abs(value) * _CAPACITY_SCALE))
    for (left, right), cost in pairwise_costs.items():
        network.connect(left, right, round(cost * _CAPACITY_SCALE), both_ways=True)
    return network.saturate(content, boilerplate)[:content]


def _compute_pairwise_costs(blocks: list[TextBlock]) -> dict[tuple[int, int], float]:
    costs = {
        (idx, idx + 1): NEIGHBOUR_COST
        / 2 ** max(0, _tree_distance(left.box, right.box) - 2)
        for idx, (left, right) in enumerate(pairwise(blocks))
    }
    last_idx_by_parent = {}
    for idx, block in enumerate(blocks):
        if (sibling_idx := last_idx_by_parent.get(block.box.parent)) is not None:
            costs[sibling_idx, idx] = costs.get((sibling_idx, idx), 0.0) + SIBLING_COST
        last_idx_by_parent[block.box.parent] = idx
    return costs


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
        distance += 1
    return distance
