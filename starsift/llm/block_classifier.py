"""Train and apply a logistic regression that classifies page blocks as content or boilerplate."""

import math
import re
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from starsift.llm.html_blocks import HEADING_TAGS, Block, Page
from starsift.llm.html_regions import Regions
from starsift.llm.jobs import apply_text_udf, sanitize_text

_SENTENCE_ENDS = tuple('.!?…。！？"”»')
_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|copyright\b|we use cookies|this \w*site uses cookies", re.IGNORECASE
)
# Standalone advert labels in English, German, French and Spanish.
_ADVERT_LABEL_PATTERN = re.compile(
    r"advertisements?|sponsored( content| links)?|anzeige|publicité|publicidad",
    re.IGNORECASE,
)
_FULL_BLOCK_CHARS = 400

# For training, the two continuous features are quantized to this many steps. All others are binary,
# so the number of distinct examples is bounded regardless of the number of pages.
_QUANTIZATION_STEPS = 8
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class BlockModel:
    """Feature and edge weights for block classification, all in log-odds."""

    bias: float = -2.8
    # Log-scaled length, from 0 for one character to 1 for a full paragraph.
    length: float = 2.6
    link_share: float = -5.4
    ends_sentence: float = 0.4
    legal_note: float = -1.5
    heading: float = 1.0
    headline: float = 1.0
    in_furniture: float = -14.0
    in_article: float = 3.0
    # The page has article markup and the block is outside it.
    beside_article: float = -4.0
    in_content: float = 1.0
    # The block is inside the core, the element that holds most of the page's prose.
    in_core: float = 2.8
    # The block is outside a core that contains the headline, on a page without article markup.
    beside_core: float = -2.0
    # Edge weights between adjacent blocks in the DOM tree.
    next_block: float = 1.0
    same_parent: float = 0.5


def _extract_features(block: Block, tag: str, regions: Regions) -> dict[str, float]:
    element_index, text = block.element, block.text
    is_own_headline = element_index in regions.own_headlines
    in_boilerplate = regions.furniture[element_index] or bool(
        _ADVERT_LABEL_PATTERN.fullmatch(text)
    )
    in_article = regions.article[element_index] or (
        is_own_headline and regions.has_article
    )
    has_titled_core = bool(regions.own_headlines) and not regions.has_article
    return {
        "bias": 1,
        "length": min(1.0, math.log(len(text), _FULL_BLOCK_CHARS)),
        "link_share": block.link_share,
        "ends_sentence": text.endswith(_SENTENCE_ENDS),
        "legal_note": bool(_LEGAL_NOTICE_PATTERN.match(text)),
        "heading": tag in HEADING_TAGS,
        "headline": tag == "h1",
        "in_furniture": in_boilerplate and not is_own_headline,
        "in_article": in_article,
        "beside_article": regions.has_article and not in_article,
        "in_content": regions.content[element_index],
        "in_core": regions.core[element_index],
        "beside_core": has_titled_core and not regions.core[element_index],
    }


def block_features(page: Page) -> list[dict[str, float]]:
    """Return each block's features, ranging from 0 to 1 and keyed by model weight name."""
    regions = Regions(page)
    return [
        _extract_features(block, page.elements[block.element].tag, regions)
        for block in page.blocks
    ]


def block_log_odds(page: Page, model: BlockModel) -> list[float]:
    """Return the predicted log-odds that each block is content."""
    weights = vars(model)
    return [
        sum(weights[name] * value for name, value in features.items())
        for features in block_features(page)
    ]


def _build_training_examples(markup: str, wanted: str) -> list[list[int]]:
    """Return each block's quantized features plus a label: 1 if it is a line of ``wanted``."""
    page, examples = Page(markup), []
    line_counts = Counter(" ".join(line.split()) for line in wanted.split("\n"))
    block_counts = Counter(block.text for block in page.blocks)
    for block, features in zip(page.blocks, block_features(page), strict=True):
        if not 0 < line_counts[block.text] < block_counts[block.text]:
            quantized = [
                round(_QUANTIZATION_STEPS * value) for value in features.values()
            ]
            examples.append([*quantized, int(block.text in line_counts)])
    return examples


def _fit_logistic_regression(
    signed_features: np.ndarray, counts: np.ndarray, prior: np.ndarray, prior_std: float
) -> np.ndarray:
    """Fit weights by damped Newton's method. Features must be negated for examples labelled 0."""

    def loss(weights: np.ndarray) -> float:
        penalty = np.square((weights - prior) / prior_std).sum() / 2
        return counts @ np.logaddexp(0, -signed_features @ weights) + penalty

    weights = prior
    while True:
        error_probs = np.exp(-np.logaddexp(0, signed_features @ weights))
        gradient = (weights - prior) / prior_std**2 - (
            counts * error_probs
        ) @ signed_features
        hessian = (
            signed_features.T * counts * error_probs * (1 - error_probs)
        ) @ signed_features
        step = np.linalg.solve(hessian + np.eye(len(prior)) / prior_std**2, gradient)
        previous_loss = loss(weights)
        while loss(weights - step) > previous_loss:
            step /= 2
        weights = weights - step
        if previous_loss - loss(weights) < _TOLERANCE:
            return weights


def train_block_model(
    pages: DataFrame, prior: BlockModel = BlockModel(), prior_std: float = 3.0
) -> BlockModel:
    """Train the classifier on all ``pages``, given their ``html`` and expected main ``text``.

    A block is labelled as content if it matches a line of that text. Each weight has a Gaussian
    prior with mean ``prior`` and standard deviation ``prior_std``, so weights with no evidence in
    the data are unchanged, as are the edge weights. Spark counts identical examples in one pass,
    and only the aggregated counts are collected to the driver.

    A page with null ``text`` is unlabelled, and one with empty text is all boilerplate. Duplicate
    blocks are skipped if only some of them appear in the text. Duplicate rows each count. If there
    are no blocks, the prior is returned. Other columns are ignored.
    """
    if not 0 < prior_std < math.inf:
        raise ValueError("The spread must be finite and above 0")

    def label_batch(markups: pa.Array, texts: pa.Array) -> pa.Array:
        examples = map(_build_training_examples, markups.to_pylist(), texts.to_pylist())
        return pa.array(examples, pa.list_(pa.list_(pa.int8())))

    examples = apply_text_udf(
        pages.sparkSession,
        label_batch,
        "array<array<tinyint>>",
        "html",
        sanitize_text(),
    )
    labelled = pages.filter("text IS NOT NULL").select(
        explode(examples).alias("example")
    )
    counts = labelled.groupBy("example").count().toArrow()
    if not counts.num_rows:
        return prior
    rows = (
        counts["example"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(counts.num_rows, -1)
    )
    signed_features = rows[:, :-1] / _QUANTIZATION_STEPS * (2 * rows[:, -1:] - 1)
    feature_names = list(vars(prior))[: signed_features.shape[1]]
    prior_weights = np.array([getattr(prior, name) for name in feature_names], float)
    weights = _fit_logistic_regression(
        signed_features, counts["count"].to_numpy(), prior_weights, prior_std
    )
    return replace(prior, **dict(zip(feature_names, weights.tolist(), strict=True)))
