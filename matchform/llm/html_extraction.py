"""Extract the main text of web pages using a minimum cut over each page's block graph.

A block's log-odds of being content set its source or sink capacity. They are the sum of a markup
score and a classifier score based on shallow text features. Edges connect adjacent and sibling
blocks, with higher weights for blocks that are closer in the DOM tree. The minimum cut therefore
keeps short lines inside an article and drops long lines surrounded by navigation.

The classifier is weakly supervised and needs no manual labels: it trains on blocks with explicit
markup and generalizes to pages without it.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm import arrays
from matchform.llm.html_blocks import (
    ARTICLE,
    BOILERPLATE,
    MAIN,
    Block,
    parse_blocks,
    tree_distance,
)
from matchform.llm.min_cut import solve_min_cut
from matchform.llm.ordinal import sigmoid
from matchform.llm.sampling import bounded_sample

# Classifier features and their prior weights. Training starts from and regularizes toward these.
PRIOR_WEIGHTS = {
    "constant": -2.5,
    "log_length": 0.7,
    "link_share": -2.0,
    "ends_sentence": 0.5,
    "reads_like_notice": -2.5,
    "share_of_siblings": 2.5,
}
PRIOR_STRENGTH = 0.1

# Log-odds of being content. The classifier score is clipped so it never outweighs explicit markup.
MAX_CLASSIFIER_ODDS = 3.0
REGION_ODDS = {ARTICLE: 5.0, MAIN: 2.0, None: 0.0, BOILERPLATE: -15.0}
OUTSIDE_ARTICLE_ODDS = -5.5
ALL_LINKS_ODDS = -4.0
TAG_ODDS = {"h1": 1.5, "p": 1.0, "pre": 1.0, "blockquote": 1.0}

# Cut costs for adjacent blocks (divided by their tree distance) and for non-adjacent siblings with
# the same tag.
ADJACENT_COST = 3.0
SIBLING_COST = 0.75

_MAX_TREE_DISTANCE = 12
_CAPACITY_SCALE = 100
_MAX_NOTICE_LENGTH = 300
_NOTICE = re.compile(
    "©|advertis|all rights reserved|cookies|log in|newsletter|privacy policy|sign in|sign up"
    "|sponsored|subscribe|terms of (?:service|use)"
)


def fit_block_classifier(pages: DataFrame, max_pages: int = 1_000) -> list[float]:
    """Fit logistic regression weights for the `PRIOR_WEIGHTS` features on up to `max_pages` pages.

    Features are rounded and aggregated in Spark, which bounds the data collected to the driver.
    Returns the prior weights if no sampled page has explicit markup.
    """
    sample_df = bounded_sample(pages.select("page_id", "html"), "page_id", max_pages)
    examples = arrays.map_texts(
        F.make_valid_utf8("html"), _extract_training_examples, "array<array<double>>"
    )
    counts_df = (
        sample_df.select(F.explode(examples).alias("example"))
        .groupBy("example")
        .count()
    )
    data = np.array(sorted([*example, n] for example, n in counts_df.collect()))
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    if not len(data):
        return prior.tolist()
    features = data[:, :-2]
    labels = data[:, -2]
    sample_weights = data[:, -1] / data[:, -1].sum()

    # Using an upper bound on the Hessian guarantees that each Newton step decreases the loss.
    hessian_bound = (
        features.T * sample_weights @ features / 4 + PRIOR_STRENGTH * np.eye(len(prior))
    )
    while True:
        errors = sample_weights * (sigmoid(features @ weights) - labels)
        step = np.linalg.solve(
            hessian_bound, errors @ features + PRIOR_STRENGTH * (weights - prior)
        )
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            return weights.tolist()


def extract_main_text(pages: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add `text` (the content blocks of the full `html`, joined by spaces) and its `n_chars`.

    `text` is empty if the page is null, empty or all boilerplate. A block is kept when both labels
    have equal cost. All rows are preserved, including duplicates, and existing `text` and `n_chars`
    columns are overwritten.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html or "", weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    text = arrays.map_texts(F.make_valid_utf8("html"), extract, "string")
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_page_text(html: str, weights: Sequence[float]) -> str:
    blocks = parse_blocks(html)
    if not blocks:
        return ""
    classifier_odds = np.clip(
        np.array(_block_features(blocks)) @ weights,
        -MAX_CLASSIFIER_ODDS,
        MAX_CLASSIFIER_ODDS,
    )
    terminal_caps = np.rint(
        _CAPACITY_SCALE * (classifier_odds + _markup_odds(blocks))
    ).astype(int)
    edges = [
        (u, v, round(_CAPACITY_SCALE * cost)) for u, v, cost in _build_edges(blocks)
    ]
    is_content = solve_min_cut(terminal_caps.tolist(), edges)
    return " ".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _block_features(blocks: list[Block]) -> list[tuple]:
    """Compute the classifier features for each block.

    The last feature is the fraction of the page's non-link text in the block and its siblings.
    """
    chars_by_parent = Counter()
    for block in blocks:
        chars_by_parent[block.element.parent] += len(block.text) * (
            1 - block.link_share
        )
    total_chars = max(chars_by_parent.total(), 1)
    return [
        (
            1.0,
            math.log1p(len(block.text) / 8),
            block.link_share,
            block.text[-1] in '.!?…。"”»',
            len(block.text) <= _MAX_NOTICE_LENGTH
            and bool(_NOTICE.search(block.text.lower())),
            chars_by_parent[block.element.parent] / total_chars,
        )
        for block in blocks
    ]


def _markup_odds(blocks: list[Block]) -> list[float]:
    """Compute each block's log-odds of being content from its markup.

    If a page marks its headline or enough of its text as content, the other blocks are penalized.
    """
    region_chars = Counter()
    for block in blocks:
        region_chars[block.element.region] += len(block.text) * (1 - block.link_share)
    odds = dict(REGION_ODDS)
    h1_regions = {
        block.element.region for block in blocks if block.element.name == "h1"
    }
    if (
        ARTICLE in h1_regions
        or 4 * (region_chars[ARTICLE] + region_chars[MAIN]) > region_chars[None]
    ):
        odds[None] = OUTSIDE_ARTICLE_ODDS
    if 4 * region_chars[ARTICLE] > region_chars[MAIN]:
        odds[MAIN] += OUTSIDE_ARTICLE_ODDS
    return [
        odds[block.element.region]
        + TAG_ODDS.get(block.element.name, 0)
        + ALL_LINKS_ODDS * block.link_share
        for block in blocks
    ]


def _build_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    last_sibling_index: dict[tuple, int] = {}
    for index, block in enumerate(blocks):
        if index:
            distance = tree_distance(
                blocks[index - 1].element, block.element, _MAX_TREE_DISTANCE
            )
            yield index - 1, index, ADJACENT_COST / max(distance, 2)
        sibling_key = (block.element.parent, block.element.name)
        if last_sibling_index.get(sibling_key, index) < index - 1:
            yield last_sibling_index[sibling_key], index, SIBLING_COST
        last_sibling_index[sibling_key] = index


def _extract_training_examples(htmls: pa.Array) -> pa.Array:
    """Return the rounded features and label of each block with explicit markup, per page."""

    def build_page_examples(blocks: list[Block]) -> list[list[float]]:
        return [
            [
                round(float(value), 1)
                for value in (*features, block.element.region == ARTICLE)
            ]
            for block, features in zip(blocks, _block_features(blocks))
            if block.element.region in (ARTICLE, BOILERPLATE)
        ]

    examples = [
        build_page_examples(parse_blocks(html or "")) for html in htmls.to_pylist()
    ]
    return pa.array(examples, pa.list_(pa.list_(pa.float64())))
