"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

A classifier scores each block with the log-odds of being content, based on its markup and text
features. These scores are the source and sink capacities. Adjacent blocks and DOM siblings are
connected by edges whose weight decreases with distance, so a short line is kept with its article
and a long teaser is dropped with its sidebar. Extraction is map-only and needs no shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, struct, to_json, xxhash64

from fleetsentry.llm.frames import make_batched_udf, bounded_sample
from fleetsentry.llm.html_blocks import Block, parse_blocks
from fleetsentry.llm.html_hints import HEADINGS, ContentSignal
from fleetsentry.llm.min_cut import find_source_side

# Default weights for `_block_features`, also used as the prior during training.
PRIOR_WEIGHTS = (-1.0, 0.9, 1.0, 1.5, 1.5, -0.3, -3.0)

# Log-odds inside and outside a page's core content region, by the strength of its markup signal.
_INSIDE_CORE_LOGITS = {
    ContentSignal.NONE: 1.0,
    ContentSignal.CLASS_NAME: 1.5,
    ContentSignal.MAIN: 2.5,
    ContentSignal.ARTICLE: 4.0,
}
_OUTSIDE_CORE_LOGITS = {
    ContentSignal.NONE: -2.0,
    ContentSignal.CLASS_NAME: -2.5,
    ContentSignal.MAIN: -5.0,
    ContentSignal.ARTICLE: -5.0,
}
_BOILERPLATE_LOGIT = -12.0
_ALL_LINKS_LOGIT = -6.0
_MAX_FEATURE_LOGIT = 3.0
_MIN_CORE_PROSE_RATIO = 0.25
# Long enough to exclude bylines and taglines.
_MIN_ARTICLE_CHARS = 100

_ADJACENT_EDGE_WEIGHT = 2.5
_SIBLING_EDGE_WEIGHT = 1.5
_UNITS_PER_LOGIT = 100

_PRIOR_STRENGTH = 0.1
_NEWTON_ITERATIONS = 12
_MAX_BATCH_BYTES = 2**20


def fit_block_classifier(pages: DataFrame, max_pages: int = 512) -> tuple[float, ...]:
    """Fit logistic regression weights for the block features on at most `max_pages` sampled pages.

    Blocks in an `article` or in marked boilerplate provide the training labels, so the model can
    score pages that lack such markup. Returns `PRIOR_WEIGHTS` if there are no training examples.
    """
    keyed = pages.select(xxhash64(to_json(struct("*"))).alias("key"), "html")
    sample = bounded_sample(keyed, "key", max_pages).select(
        make_valid_utf8("html").alias("html")
    )
    example_counts = sample.mapInArrow(
        _count_training_examples, "shape array<long>, label long, n long"
    ).collect()
    weights = prior = np.array(PRIOR_WEIGHTS)
    if not example_counts:
        return PRIOR_WEIGHTS
    features, labels, counts = map(np.array, zip(*sorted(example_counts), strict=True))
    sample_weights = counts / np.bincount(labels, counts)[labels] / 2
    # Use an upper bound on the Hessian of the logistic loss so that no step can overshoot.
    hessian_bound = (
        features.T * sample_weights / 4
    ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
    for _ in range(_NEWTON_ITERATIONS):
        errors = 0.5 + 0.5 * np.tanh(features @ weights / 2) - labels
        gradient = features.T @ (sample_weights * errors) + _PRIOR_STRENGTH * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return tuple(weights.tolist())


def extract_main_text(
    pages: DataFrame, weights: tuple[float, ...] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add or replace `text` with the content blocks of the full `html`, in order, one per line.

    Character references are decoded, and whitespace within a block, including `<br>`, collapses to
    one space. Null, empty and content-free pages produce an empty string. There is no limit on page
    length or nesting depth. Ties between content and boilerplate resolve to content. Rows are
    processed independently, so duplicates get the same text and empty input gives empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in html_batch.to_pylist()],
            pa.string(),
        )

    extract_udf = make_batched_udf(extract_batch, "string", _MAX_BATCH_BYTES)
    return pages.withColumn("text", extract_udf(make_valid_utf8("html")))


def extract_page_text(html: str, weights: tuple[float, ...] = PRIOR_WEIGHTS) -> str:
    """Extract the main text of a single page."""
    blocks = parse_blocks(html)
    position_logits = _position_logits(blocks)
    feature_logits = (_feature_logit(block, weights) for block in blocks)
    gains = [
        round(_UNITS_PER_LOGIT * sum(logits))
        for logits in zip(position_logits, feature_logits, strict=True)
    ]
    content_mask = find_source_side(gains, _build_block_edges(blocks))
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, content_mask, strict=True)
        if is_content
    )


def _block_features(block: Block) -> tuple[int, ...]:
    """Return (bias, log2 length, sentence end, paragraph, heading, link density in tenths, copyright sign)."""
    return (
        1,
        max(int(math.log2(len(block.text))) - 5, -1),
        int(block.text.rstrip("\"'”’»)").endswith(tuple(".!?…。！？"))),
        int(block.tag in ("p", "pre", "blockquote")),
        int(block.tag in HEADINGS),
        round(10 * block.link_share),
        int("©" in block.text),
    )


def _feature_logit(block: Block, weights: tuple[float, ...]) -> float:
    model_logit = sum(
        weight * value
        for weight, value in zip(weights, _block_features(block), strict=True)
    )
    link_logit = 0 if block.tag == "h1" else _ALL_LINKS_LOGIT * block.link_share**2
    return link_logit + max(-_MAX_FEATURE_LOGIT, min(model_logit, _MAX_FEATURE_LOGIT))


def _position_logits(blocks: list[Block]) -> Iterator[float]:
    signal, core = _find_core_blocks(blocks)
    for i, block in enumerate(blocks):
        yield (
            _BOILERPLATE_LOGIT
            if block.in_boilerplate
            else (_INSIDE_CORE_LOGITS if i in core else _OUTSIDE_CORE_LOGITS)[signal]
        )


def _find_core_blocks(blocks: list[Block]) -> tuple[ContentSignal, Container[int]]:
    """Return the strongest signal that covers the title or enough prose, and its block indices.

    If no signal qualifies, fall back to the index ranges of the sibling group with the most prose
    and the first sibling group that has both a title and body text.
    """
    prose_chars = {
        i: len(block.text) * (1 - block.link_share)
        for i, block in enumerate(blocks)
        if not block.in_boilerplate
    }
    for signal in (ContentSignal.ARTICLE, ContentSignal.MAIN, ContentSignal.CLASS_NAME):
        candidates = {i for i in prose_chars if blocks[i].claim >= signal}
        has_title = len(candidates) > 1 and any(
            blocks[i].tag == "h1" for i in candidates
        )
        if has_title or sum(
            map(prose_chars.get, candidates)
        ) > _MIN_CORE_PROSE_RATIO * sum(prose_chars.values()):
            articles = _find_article_groups(
                blocks,
                prose_chars,
                _group_indices(candidates, lambda i: blocks[i].article),
            )
            core = (
                set().union(*articles)
                if articles and signal == ContentSignal.ARTICLE
                else candidates
            )
            return signal, core | _find_preceding_title(blocks, core)
    sibling_groups = _group_indices(prose_chars, lambda i: blocks[i].parent)
    largest_group = max(
        sibling_groups, key=lambda group: sum(map(prose_chars.get, group)), default=[0]
    )
    core_groups = [
        largest_group,
        *_find_article_groups(blocks, prose_chars, sibling_groups)[:1],
    ]
    return ContentSignal.NONE, {
        i for group in core_groups for i in range(group[0], group[-1] + 1)
    }


def _group_indices(
    indices: Iterable[int], key: Callable[[int], int]
) -> list[list[int]]:
    groups = defaultdict(list)
    for i in sorted(indices):
        groups[key(i)].append(i)
    return list(groups.values())


def _find_article_groups(
    blocks: list[Block], prose_chars: dict[int, float], groups: list[list[int]]
) -> list[list[int]]:
    """Return the groups with their own title and body text, which excludes teasers and comments."""
    return [
        group
        for group in groups
        if any(blocks[i].tag == "h1" for i in group)
        and sum(prose_chars[i] for i in group if blocks[i].tag not in HEADINGS)
        >= _MIN_ARTICLE_CHARS
    ]


def _find_preceding_title(blocks: list[Block], core: set[int]) -> set[int]:
    """Return the index of any `h1` just before the core, unless the core starts with a heading."""
    first = min(core)
    has_preceding_title = (
        first and blocks[first - 1].tag == "h1" and blocks[first].tag not in HEADINGS
    )
    return {first - 1} if has_preceding_title else set()


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges from each block to the preceding block and to its previous sibling.

    Boilerplate markup is an explicit boundary set by the page author, so no edge crosses it.
    """
    last_child: dict[tuple[int, bool], int] = {}
    for i, block in enumerate(blocks):
        if i and blocks[i - 1].in_boilerplate == block.in_boilerplate:
            yield i - 1, i, round(
                _UNITS_PER_LOGIT * _ADJACENT_EDGE_WEIGHT / max(block.distance, 2)
            )
        sibling_key = (block.parent, block.in_boilerplate)
        if sibling_key in last_child:
            yield last_child[sibling_key], i, round(
                _UNITS_PER_LOGIT * _SIBLING_EDGE_WEIGHT
            )
        last_child[sibling_key] = i


def _count_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each feature vector in articles (label 1) and in marked boilerplate (label 0)."""
    example_counts = Counter(
        (_block_features(block), int(not block.in_boilerplate))
        for batch in batches
        for html in batch["html"].drop_null()
        for block in parse_blocks(html.as_py())
        if block.in_boilerplate or block.claim == ContentSignal.ARTICLE
    )
    if example_counts:
        features, labels = zip(*example_counts, strict=True)
        yield pa.record_batch(
            {"shape": features, "label": labels, "n": list(example_counts.values())}
        )
