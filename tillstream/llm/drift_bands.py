"""Count similarity links in a large near-duplicate cluster (`flood`) from each set's distance to the cluster centre.

Take any set C as the centre. If two sets are missing r1 and r2 of its tokens and have a1 and a2 extra tokens, their
Jaccard index is at least (|C| - r1 - r2) / (|C| + a1 + a2). Defining a set's drift as 100 * r + percent * a, two
sets are guaranteed to be linked if their drifts sum to at most (100 - percent) * |C|. Sets are bucketed into drift
bands, and these links are derived from per-band counts. Only the remaining band pairs need to be compared.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tillstream.llm.arrays import slice_texts
from tillstream.llm.set_relations import Block
from tillstream.llm.shingles import ShingleOrder
from tillstream.plans.joins import join_large, join_lookup
from tillstream.plans.scratch import checkpoint_frame
from tillstream.tasks import register_pickle_by_value

# The maximum combined drift for a guaranteed link is split into this many bands. An overflow band holds the rest.
NUM_BANDS = 32

# SQL predicate: all sets in a `band` are guaranteed to be linked to each other.
IS_CLIQUE = f"2 * band <= {NUM_BANDS}"


def compute_drift_band(
    tokens: np.ndarray, centre: np.ndarray, threshold_percent: int
) -> int:
    """Return the drift band of a non-empty set. Two sets are linked if their bands sum to at most `NUM_BANDS`."""
    overlap = len(np.intersect1d(tokens, centre, assume_unique=True))
    drift = 100 * (len(centre) - overlap) + threshold_percent * (len(tokens) - overlap)
    max_drift = (100 - threshold_percent) * len(centre)
    return (
        min(-(-NUM_BANDS * drift // max_drift), NUM_BANDS + 1)
        if max_drift
        else NUM_BANDS + 1
    )


def compute_centre(block_col: str) -> Column:
    """Return the tokens that occur in most sets of a serialized block."""

    @arrow_udf("binary")
    def centre(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [Block.from_bytes(block.as_py()).consensus().tobytes() for block in blocks],
            pa.binary(),
        )

    return centre(block_col)


def assign_band(
    text_col: str,
    centre_col: str,
    get_order: Callable[[], ShingleOrder],
    threshold_percent: int,
) -> Column:
    """Apply `compute_drift_band` to each text's shingles. Rows without a centre get the overflow band."""

    @arrow_udf("int")
    def band(texts: pa.Array, centres: pa.Array) -> pa.Array:
        batches = (get_order().sets(batch) for batch in slice_texts(texts))
        shingle_sets = (
            tokens[start:end].view(np.int64)
            for tokens, offsets in batches
            for start, end in pairwise(offsets)
        )
        centre_sets = (
            np.frombuffer(serialized.as_py() or b"", np.int64) for serialized in centres
        )
        return pa.array(
            [
                compute_drift_band(*pair, threshold_percent)
                for pair in zip(shingle_sets, centre_sets)
            ],
            pa.int32(),
        )

    return band(text_col, centre_col)


def find_guaranteed_links(banded_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the fully linked (`band`, `partner`) pairs and their links, given each set's `flood` and `band`.

    Links are aggregated per set into the number of linked documents and the minimum reachable document id.
    """
    bands_df = checkpoint_frame(
        banded_df.groupBy("flood", "band").agg(
            expr("sum(copies) AS held"), expr("min(doc_id) AS first")
        )
    )
    candidates_df = bands_df.where(f"band <= {NUM_BANDS}")
    candidates_df = candidates_df.selectExpr(
        "flood", "band", f"explode(sequence(0, {NUM_BANDS} - band)) AS partner"
    )
    pairs_df = checkpoint_frame(
        join_large(
            candidates_df,
            bands_df.withColumnRenamed("band", "partner"),
            ["flood", "partner"],
        )
    )
    totals_df = pairs_df.groupBy("flood", "band").agg(
        expr("sum(held) AS partners"), expr("min(first) AS first")
    )
    # Any band with a partner is also paired with the lowest band, so they all form one connected component.
    totals_df = totals_df.selectExpr(
        "flood", "band", "partners", "min(first) OVER (PARTITION BY flood) AS smaller"
    )
    links_expr = f"partners - if({IS_CLIQUE}, copies, 0) AS links"
    return pairs_df, join_lookup(banded_df, totals_df, ["flood", "band"]).selectExpr(
        "doc_id", "fingerprint", links_expr, "smaller"
    )


register_pickle_by_value(__name__)
