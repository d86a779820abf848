"""Mix sources to target weights by upsampling and downsampling their documents, using only Spark SQL.

A source's sampling rate is its target divided by its size. Each document is emitted floor(rate) times, plus
once more if a uniform draw seeded by its id is below the fractional part of the rate. Texts are not shuffled
as long as one row per source fits in a broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillstream.llm.corpus import load, pack_columns, unpacked
from tillstream.plans.joins import SizedFrame, join_lookup, checkpoint_with_size
from tillstream.plans.ordered import with_index
from tillstream.plans.scratch import checkpoint_frame, checkpoint_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Source weights, word budget and sampling settings for a data mix.

    `weights` maps sources to weights, with 0 for unlisted sources. A sequence is assigned round-robin to the
    sources sorted by name, nulls last. The total target is `budget` times the corpus word count. Each source is
    capped at `most_epochs` times its own word count, and the shortfall is redistributed to the others by weight.

    A few long documents can push a small source far from its target, so each source tries `seeds_tried` seeds
    and uses the one whose sample comes closest.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    most_epochs: float = 2
    seed: int = 0
    seeds_tried: int = 16

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.most_epochs) < 0
            or self.seeds_tried < 1
        ):
            raise ValueError(
                "a recipe needs weights, no negative numbers, and at least one seed"
            )


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("key.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    block_sql = "struct(key.source IS NULL, left(key.source, 6))"
    ranked = with_index(
        sources.withColumn("corpus", lit(0)),
        ["corpus"],
        block_sql,
        ["key.source"],
        "rank",
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked.select(
        "key",
        "source_size",
        get(weight_array, (col("rank") % len(weights)).cast("int")).alias("weight"),
    )


def _compute_words_per_weight(sources: DataFrame, word_budget: float) -> float:
    """Compute the words per unit of weight, after redistributing each source's excess over its cap (`most`)."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= col("most")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("most")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (word_budget - capped_words) / uncapped_weight


def _sample_copy_count(seed: Column) -> Column:
    uniform_draw = shiftrightunsigned(
        xxhash64(seed.cast("bigint"), "doc_id", "key"), 11
    ) / float(2**53)
    return floor("rate") + (uniform_draw < col("rate") % 1).cast("bigint")


def _build_sampling_plan(sizes: DataFrame, config: MixConfig) -> SizedFrame:
    """Compute each source's size, target, rate and seed from the `doc_id`, `key` and `size` of all documents."""
    sources = _with_weights(
        sizes.groupBy("key").agg(F.sum("size").alias("source_size")), config.weights
    )
    sources = sources.withColumn("most", col("source_size") * float(config.most_epochs))
    sources, metrics = checkpoint_with_metrics(
        sources, words="coalesce(sum(source_size), 0)"
    )
    target = least(
        col("weight")
        * _compute_words_per_weight(sources, config.budget * metrics["words"]),
        "most",
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    rates = sources.select(
        "key", "source_size", target.alias("target"), rate.alias("rate")
    )

    seeds = [
        lit(config.seed * config.seeds_tried + trial).cast("bigint")
        for trial in range(config.seeds_tried)
    ]
    abs_errors = [
        F.abs(F.sum(col("size") * _sample_copy_count(seed)) - col("target"))
        for seed in seeds
    ]
    trials = (
        struct(error.alias("miss"), seed.alias("seed"))
        for error, seed in zip(abs_errors, seeds)
    )
    best_trial = array_min(array(*trials))
    return checkpoint_with_size(
        join_lookup(sizes, rates, ["key"])
        .groupBy(*rates.columns)
        .agg(best_trial["seed"].alias("seed"))
    )


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    return checkpoint_frame(
        documents.select(
            "doc_id", struct("source").alias("key"), word_count().alias("size")
        )
    )


def compute_mixing_decisions(
    documents: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` and `copies`, with its source's `source_size`, `target` and `rate`.

    Sizes are in words. Null is treated as a separate source. A null or empty text has size 0, and a source with
    no words has rate 0. Rows of a source that share an id, including null, get the same random draw. Empty input
    returns no rows, and columns other than `doc_id`, `source` and `text` are ignored.
    """
    sizes = _compute_document_sizes(documents)
    return join_lookup(sizes, _build_sampling_plan(sizes, config), ["key"]).select(
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        "rate",
        _sample_copy_count(col("seed")).alias("copies"),
    )


def mix_sources(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Emit each row, with all columns unchanged, the number of times given by `compute_mixing_decisions`."""
    rows = pack_columns(documents, doc_id=col("doc_id"), key=struct("source"))
    rows_with_plan = join_lookup(
        rows, _build_sampling_plan(_compute_document_sizes(documents), config), ["key"]
    )
    return unpacked(
        rows_with_plan.select(
            "row",
            explode(
                array_repeat(lit(True), _sample_copy_count(col("seed")).cast("int"))
            ),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, with source weights cycling 3, 1, 2."""
    return compute_mixing_decisions(load(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
