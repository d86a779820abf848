"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each block of a page is a node. A classifier's log odds connect it to the content or the boilerplate terminal,
and smoothness edges connect it to nearby blocks in document order and in the DOM tree. The minimum cut
therefore keeps a short line inside an article and drops a well-formed sentence inside the navigation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillstream.llm.arrays import slice_texts
from tillstream.llm.corpus import load, sample_by_hash, sanitize_utf8
from tillstream.llm.html_blocks import Page
from tillstream.llm.logistic import fit_logistic
from tillstream.llm.min_cut import find_source_side
from tillstream.llm.page_layout import ARTICLE, FEATURES, PageLayout
from tillstream.llm.workers import set_default_batch_size
from tillstream.tasks import register_pickle_by_value

# Prior weight of each feature in log odds, before any training.
PRIOR_WEIGHTS = {
    "bias": -3.5,
    "length": 0.5,
    "link_share": -5.0,
    "ends_sentence": 0.4,
    "notice": -1.2,
    "headline": 5.0,
    "in_body": 2.2,
    "like_body": 3.5,
    "in_landmark": 1.5,
    "furniture": -12.0,
}

# Costs, in log odds, of cutting between adjacent blocks with the same parent and between non-adjacent siblings.
ADJACENCY_COST = 1.6
SIBLING_COST = 0.4
CAPACITY_PER_LOG_ODDS = 100

# Limits on the classifier's training sample.
MAX_TRAINING_PAGES = 500
MAX_BLOCKS_PER_PAGE = 100
# Labels derived from markup are noisy, so the prior's precision grows by this much per training example.
PRIOR_PRECISION_PER_BLOCK = 0.05


def _build_smoothness_edges(page: Page) -> Iterator[tuple[int, int, int]]:
    prev_box, last_sibling_index = None, {}
    for index, block in enumerate(page.blocks):
        box = block.element.box
        if prev_box is not None:
            hops = box.depth + prev_box.depth - 2 * box.common_ancestor(prev_box).depth
            distance = max(hops - 1, 1) * (1 if box.tag == prev_box.tag else 2)
            yield index - 1, index, round(
                CAPACITY_PER_LOG_ODDS * ADJACENCY_COST / distance
            )
        sibling_key = box.parent, box.tag, box.names
        if last_sibling_index.get(sibling_key, index) < index - 1:
            yield last_sibling_index[sibling_key], index, round(
                CAPACITY_PER_LOG_ODDS * SIBLING_COST
            )
        prev_box, last_sibling_index[sibling_key] = box, index


def get_prior_weights() -> np.ndarray:
    return np.array([PRIOR_WEIGHTS[name] for name in FEATURES])


def extract_page_text(html: str, weights: np.ndarray) -> str:
    """Return the text of the blocks that the minimum cut labels as content, one per line."""
    page = Page(html)
    terminal_capacities = (
        np.rint(CAPACITY_PER_LOG_ODDS * (PageLayout(page).features() @ weights))
        .astype(int)
        .tolist()
    )
    content_mask = find_source_side(terminal_capacities, _build_smoothness_edges(page))
    return "\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def _build_training_examples(html: str) -> list[list[float]]:
    """Return `[*features, label]` rows for a sample of blocks, or no rows if the page has no article markup.

    Each block is included with and without author-assigned names, so the weights generalise to pages that lack them.
    """
    page = Page(html)
    layout = PageLayout(page)
    if not layout.body or layout.roles[layout.body[0]] != ARTICLE:
        return []
    features = layout.features()
    labels = features[:, FEATURES.index("in_body")] * (
        1 - features[:, FEATURES.index("furniture")]
    )
    stride = len(labels) // MAX_BLOCKS_PER_PAGE + 1
    feature_variants = features, PageLayout(page, use_names=False).features()
    return np.vstack(
        [np.column_stack([variant, labels])[::stride] for variant in feature_variants]
    ).tolist()


def fit_block_classifier(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> np.ndarray:
    """Fit the block classifier's weights on the sampled pages that have article markup.

    Samples up to `max_pages` pages by a hash of `html`. If none has an `<article>`, returns the prior weights.
    """

    @arrow_udf("array<array<double>>")
    def build_examples(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_build_training_examples(html.as_py()) for html in htmls],
            pa.list_(pa.list_(pa.float64())),
        )

    sample = sample_by_hash(pages.select("html"), max_pages).dropna()
    blocks = (
        sample.select(build_examples(sanitize_utf8("html")).alias("blocks"))
        .toArrow()["blocks"]
        .combine_chunks()
    )
    examples = blocks.flatten().flatten().to_numpy().reshape(-1, len(FEATURES) + 1)
    return fit_logistic(
        examples[:, :-1],
        examples[:, -1],
        get_prior_weights(),
        1 + PRIOR_PRECISION_PER_BLOCK * len(examples),
    )


def extract_main_text(pages: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """Add a `text` column with the article from the full `html`, minus menus, notices, ads, comments and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. If `weights` is omitted, the classifier is first fitted on `pages`. Null or empty pages, and pages
    without main text, yield an empty string. Duplicate rows get the same result, empty input returns no rows,
    and an existing `text` column is replaced. Pages are not shuffled.
    """
    set_default_batch_size(pages.sparkSession)
    weights = fit_block_classifier(pages) if weights is None else weights

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        texts = (
            [extract_page_text(html, weights) for html in chunk.to_pylist()]
            for chunk in slice_texts(htmls)
        )
        return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in texts])

    return pages.withColumn("text", extract(sanitize_utf8("html")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    extracted = extract_main_text(load(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(char_length(text)) AS n_chars"
    )


register_pickle_by_value(__name__)
