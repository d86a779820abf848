"""Mine frequent itemsets of any size using the hybrid distribution method of Han, Karypis and Kumar (1997).

For each itemset size, candidates are partitioned into shards (`share`) and baskets into chunks, and each task
counts one shard against one chunk. Task memory is thus independent of both totals, whereas Spark's FP-growth
collects all baskets containing a popular item in a single task. Pairs are counted without candidate generation.

Candidates are grouped into stems: a frequent `prefix` and the items (`endings`) that may each extend it.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstream.operators.cooccurrence import find_frequent_pairs
from tillstream.plans.joins import join_large, join_lookup
from tillstream.plans.scratch import checkpoint_frame, checkpoint_with_metrics
from tillstream.tasks import register_pickle_by_value

# Approximate number of candidates and basket items processed per task.
CANDIDATES_PER_TASK = 250_000
ITEMS_PER_TASK = 4_000_000


def _build_bitmaps(baskets: pa.ListArray, items: pa.Array) -> np.ndarray:
    """Build one bitmap of 64-bit words per item, with a bit set for each basket that contains it."""
    item_indices = pc.index_in(baskets.flatten(), items)
    basket_indices = np.asarray(
        baskets.value_parent_indices().filter(item_indices.is_valid()), np.uint64
    )
    bitmaps = np.zeros((len(items), len(baskets) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (np.asarray(item_indices.drop_null()), basket_indices // 64),
        np.uint64(1) << basket_indices % 64,
    )
    return bitmaps


def _count_candidates(stems: pa.Table, baskets: pa.Table) -> pa.Table:
    prefixes = stems["prefix"].combine_chunks()
    extensions = stems["endings"].combine_chunks()
    items = pc.unique(pa.concat_arrays([prefixes.flatten(), extensions.flatten()]))
    bitmaps = _build_bitmaps(baskets["items"].combine_chunks(), items)
    prefix_rows = (
        np.asarray(pc.index_in(prefixes.flatten(), items)).reshape(len(stems), -1)
        if len(stems)
        else ()
    )
    extension_rows = np.split(
        np.asarray(pc.index_in(extensions.flatten(), items)),
        np.cumsum(extensions.value_lengths())[:-1],
    )
    counts = [np.empty(0, np.int64)]
    for prefix_indices, extension_indices in zip(prefix_rows, extension_rows):
        prefix_bitmap = np.bitwise_and.reduce(bitmaps[prefix_indices])
        nonzero_words = np.flatnonzero(prefix_bitmap)
        counts.append(
            np.bitwise_count(
                bitmaps[np.ix_(extension_indices, nonzero_words)]
                & prefix_bitmap[nonzero_words]
            ).sum(axis=1, dtype=np.int64)
        )
    stem_ids = stems["stem"].take(extensions.value_parent_indices())
    candidate_counts = pa.table(
        {
            "stem": stem_ids,
            "item": extensions.flatten(),
            "baskets": np.concatenate(counts),
        }
    )
    return candidate_counts.filter(pc.greater(candidate_counts["baskets"], 0))


def generate_candidate_prefixes(
    frequent_itemsets: DataFrame, candidates_per_task: int
) -> tuple[DataFrame, int]:
    """Return next-level stems, sharded by `share`, and the shard count, from frequent (`prefix`, `item`) rows.

    A prefix extended by two items can be frequent only if both single-item extensions are (Apriori property).
    """
    prefix_groups = frequent_itemsets.groupBy("prefix").agg(
        expr("sort_array(collect_list(struct(baskets, item)), false) AS found")
    )
    stems = prefix_groups.selectExpr(
        "prefix", "found.item AS items", "posexplode(found.item) AS (place, item)"
    )
    stems = stems.where("place > 0").selectExpr(
        "monotonically_increasing_id() AS stem",
        "array_append(prefix, item) AS prefix",
        "slice(items, 1, place) AS endings",
    )
    stems, metrics = checkpoint_with_metrics(
        stems, candidates="coalesce(sum(size(endings)), 0)"
    )
    num_shards = math.ceil(metrics["candidates"] / candidates_per_task)
    return (
        stems.withColumn("share", expr(f"pmod(xxhash64(stem), {max(num_shards, 1)})")),
        num_shards,
    )


def _extend_itemsets(
    stems: DataFrame,
    num_shards: int,
    baskets: DataFrame,
    num_chunks: int,
    min_baskets: int,
) -> DataFrame:
    """Return the candidates that meet the minimum support, as `prefix`, `item` and `baskets`."""
    num_partitions = int(stems.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked_baskets = baskets.selectExpr(
        "items", f"pmod(xxhash64(basket), {num_chunks}) AS chunk"
    )
    grouped_stems, grouped_baskets = (
        df.selectExpr(
            "*", f"explode(sequence(0L, {num_replicas - 1})) AS {replica_col}"
        )
        .repartition(num_partitions, "share", "chunk")
        .groupBy("share", "chunk")
        for df, replica_col, num_replicas in (
            (stems, "chunk", num_chunks),
            (chunked_baskets, "share", num_shards),
        )
    )
    schema = f"stem bigint, item {stems.schema['endings'].dataType.elementType.simpleString()}, baskets bigint"
    partial_counts = grouped_stems.cogroup(grouped_baskets).applyInArrow(
        _count_candidates, schema
    )
    totals = (
        partial_counts.groupBy("stem", "item")
        .agg(expr("sum(baskets) AS baskets"))
        .where(f"baskets >= {min_baskets}")
    )
    return join_large(totals, stems.select("stem", "prefix"), ["stem"]).select(
        "prefix", "item", "baskets"
    )


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    candidates_per_task: int = CANDIDATES_PER_TASK,
) -> DataFrame:
    """Return frequent sets of two or more `items` and their support (`baskets`), from distinct (`basket`, `item`) rows.

    Items in no frequent pair are pruned before baskets are aggregated. If `min_baskets` is a fixed fraction of all
    baskets, array lengths are bounded by the mean basket size divided by that fraction, regardless of table size.
    """
    # Use the rarer item as the prefix, so a popular item doesn't generate a candidate for every pair of co-occurring items.
    pairs = find_frequent_pairs(basket_items, min_baskets)[0].selectExpr(
        "array(if(baskets_a <= baskets_b, item_a, item_b)) AS prefix",
        "if(baskets_a <= baskets_b, item_b, item_a) AS item",
        "baskets",
    )
    levels = [checkpoint_frame(pairs)]
    paired_items = (
        levels[0].selectExpr("explode(array(prefix[0], item)) AS item").distinct()
    )
    filtered_items = join_lookup(basket_items, paired_items, ["item"], "semi")
    item_lists = filtered_items.groupBy("basket").agg(
        expr("collect_list(item) AS items")
    )
    baskets, metrics = checkpoint_with_metrics(
        item_lists.where("size(items) > 2"), items="coalesce(sum(size(items)), 0)"
    )
    while True:
        stems, num_shards = generate_candidate_prefixes(levels[-1], candidates_per_task)
        if not num_shards:
            break
        levels.append(
            checkpoint_frame(
                _extend_itemsets(
                    stems,
                    num_shards,
                    baskets,
                    metrics["items"] // ITEMS_PER_TASK + 1,
                    min_baskets,
                )
            )
        )
    return reduce(DataFrame.union, levels).selectExpr(
        "sort_array(array_append(prefix, item)) AS items", "baskets"
    )


register_pickle_by_value(__name__)
