"""Exact co-occurrence counts for frequent item pairs, without materialising a row for every pair.

Items are hash-partitioned into blocks, and each pair of blocks forms a tile. A tile receives only the basket items
in its two blocks, counts their pairs in memory, and emits only the pairs that can reach the minimum support.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from tillstream.plans.joins import join_large, join_lookup, checkpoint_with_size
from tillstream.plans.scratch import (
    checkpoint_frame,
    checkpoint_with_metrics,
    checkpoint_partitioned,
)
from tillstream.tasks import register_pickle_by_value

# Approximate number of pair occurrences a task counts at once. Bounds memory use without dropping any pairs.
PAIR_COUNTS_PER_TASK = 4_000_000

# Minimum block size. A tile this small has so few distinct pairs that more blocks would only add replication.
LEAST_BLOCK_ITEMS = 512

# The low bits of an item ID flag which of the largest baskets contain the item.
_BASKET_FLAG_BITS = 4
_BASKET_FLAG_MASK = (1 << _BASKET_FLAG_BITS) - 1


def _make_pair_counter(min_baskets: int):
    def count_tile_pairs(tile: pa.Table) -> pa.Table:
        item_lists = tile["numbers"].combine_chunks()
        item_ids = np.asarray(item_lists.flatten())
        lengths = np.asarray(item_lists.value_lengths(), np.int64)
        row_start = np.repeat(np.cumsum(lengths) - lengths, lengths)
        split = np.repeat(tile["split"], lengths)
        position = np.arange(len(item_ids)) - row_start
        # Within one block, pair each item with those before it. Across two, pair second-block with first-block items.
        pairs_per_item = np.where(
            split == 0, position, np.where(position >= split, split, 0)
        )
        right_indices = np.arange(pairs_per_item.sum()) + np.repeat(
            row_start + pairs_per_item - np.cumsum(pairs_per_item), pairs_per_item
        )
        unique_ids, dense_ids = np.unique(item_ids, return_inverse=True)
        pair_keys, counts = np.unique(
            np.repeat(dense_ids * len(unique_ids), pairs_per_item)
            + dense_ids[right_indices],
            return_counts=True,
        )
        left_ids = unique_ids[pair_keys // len(unique_ids)]
        right_ids = unique_ids[pair_keys % len(unique_ids)]
        # Prune by support only when the task has the whole tile, since counts are partial otherwise.
        min_count = min_baskets if tile["layers"][0].as_py() == 1 else 1
        is_candidate = (
            counts + np.bitwise_count(left_ids & right_ids & _BASKET_FLAG_MASK)
            >= min_count
        )
        return pa.table(
            {
                "one": left_ids[is_candidate],
                "other": right_ids[is_candidate],
                "tally": counts[is_candidate],
            }
        )

    return count_tile_pairs


def choose_block_count(
    items: int, tallies: float, pairs_per_task: int = PAIR_COUNTS_PER_TASK
) -> int:
    """Return the fewest blocks that fit a tile in one task, since each item is shuffled up to once per block."""
    return max(
        min(
            math.ceil(math.sqrt(4 * tallies / pairs_per_task)),
            math.ceil(items / LEAST_BLOCK_ITEMS),
        ),
        1,
    )


def assign_tiles(basket_items: DataFrame, num_blocks: int) -> DataFrame:
    """Group (`basket`, `number`) rows into item ID arrays (`numbers`), one per basket and `tile` with a pair.

    The first `split` IDs belong to the tile's first block. `split` is 0 for single-block tiles.
    """
    block = expr(f"pmod(xxhash64(number), {num_blocks}) AS block")
    # One shuffle by basket serves both the aggregation and the join, however often the tiles are read.
    grouped = basket_items.repartition("basket").groupBy("basket", block)
    basket_blocks = grouped.agg(expr("sort_array(collect_list(number)) AS numbers"))
    basket_blocks = checkpoint_partitioned(basket_blocks.sortWithinPartitions("basket"))
    block_pairs = join_large(
        basket_blocks, basket_blocks.toDF("basket", "other_block", "others"), ["basket"]
    )
    return block_pairs.where(
        "block < other_block OR (block = other_block AND size(numbers) > 1)"
    ).selectExpr(
        "basket",
        f"block * {num_blocks} + other_block AS tile",
        "if(block = other_block, numbers, concat(numbers, others)) AS numbers",
        "if(block = other_block, 0, size(numbers)) AS split",
        "bigint(size(numbers)) * size(others) DIV if(block = other_block, 2, 1) AS tallies",
    )


def _count_pairs(tiles: DataFrame, min_baskets: int, pairs_per_task: int) -> DataFrame:
    """Return the count (`tally`) of each potentially frequent pair. Skewed tiles are salted by basket (`layer`)."""
    salt_counts = checkpoint_with_size(
        tiles.groupBy("tile").agg(
            expr(f"sum(tallies) DIV {pairs_per_task} + 1 AS layers")
        )
    )
    pair_counts = (
        join_lookup(tiles, salt_counts, ["tile"])
        .selectExpr(
            "tile",
            "pmod(xxhash64(basket), layers) AS layer",
            "layers",
            "numbers",
            "split",
        )
        .repartition(
            int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "tile",
            "layer",
        )
        .groupBy("tile", "layer")
        .applyInArrow(
            _make_pair_counter(min_baskets), "one bigint, other bigint, tally bigint"
        )
    )
    # Each pair belongs to one tile, so a final aggregation is needed only if a tile was salted.
    if salt_counts.frame.where("layers > 1").isEmpty():
        return pair_counts
    return pair_counts.groupBy("one", "other").agg(expr("sum(tally) AS tally"))


def _flag_largest_baskets(
    basket_items: DataFrame, basket_sizes: DataFrame, min_baskets: int
) -> DataFrame:
    """Add a `mark` column with a distinct bit flag for each of the largest baskets, and 0 for all others.

    A pair with support n occurs in at least one basket outside the n - 1 largest. Those baskets can be
    skipped when counting pairs, and their contribution recovered from the bit flags on their items.
    """
    largest_baskets = [
        row.basket
        for row in basket_sizes.orderBy(desc("count"), "basket").take(
            min(min_baskets - 1, _BASKET_FLAG_BITS)
        )
    ]
    flags = (
        when(col("basket") == basket, 1 << bit)
        for bit, basket in enumerate(largest_baskets)
    )
    return basket_items.withColumn("mark", coalesce(*flags, lit(0)))


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    pairs_per_task: int = PAIR_COUNTS_PER_TASK,
) -> tuple[DataFrame, int]:
    """Return pairs with support of at least `min_baskets` and the basket count, from distinct (`basket`, `item`) rows.

    Each pair has `item_a` < `item_b`, its support in `baskets`, and item supports in `baskets_a` and `baskets_b`.
    """
    basket_items = checkpoint_frame(basket_items)
    basket_sizes = basket_items.groupBy("basket").count()
    basket_sizes, metrics = checkpoint_with_metrics(
        basket_sizes, baskets="count(*)", tallies="coalesce(sum(pow(count, 2) / 2), 0)"
    )
    flagged = _flag_largest_baskets(basket_items, basket_sizes, min_baskets)
    frequent_items = checkpoint_with_size(
        flagged.groupBy("item")
        .agg(expr("count(*) AS support"), expr("bit_or(mark) AS marks"))
        .where(f"support >= {min_baskets}")
        .selectExpr(
            f"shiftleft(monotonically_increasing_id(), {_BASKET_FLAG_BITS}) | marks AS number",
            "item",
            "support",
        )
    )
    num_blocks = choose_block_count(
        frequent_items.rows, metrics["tallies"], pairs_per_task
    )
    tiles = assign_tiles(
        join_lookup(flagged.where("mark = 0"), frequent_items, ["item"]), num_blocks
    )
    pair_counts = (
        _count_pairs(tiles, min_baskets, pairs_per_task)
        .selectExpr(
            "one",
            "other",
            f"tally + bit_count(one & other & {_BASKET_FLAG_MASK}) AS baskets",
        )
        .where(f"baskets >= {min_baskets}")
    )
    for side in ("one", "other"):
        pair_counts = join_lookup(
            pair_counts,
            frequent_items.renamed(side, f"{side}_item", f"{side}_support"),
            [side],
            costly=True,
        )
    pairs = pair_counts.selectExpr(
        "least(one_item, other_item) AS item_a",
        "greatest(one_item, other_item) AS item_b",
        "baskets",
        "if(one_item < other_item, one_support, other_support) AS baskets_a",
        "if(one_item < other_item, other_support, one_support) AS baskets_b",
    )
    return pairs, metrics["baskets"]


register_pickle_by_value(__name__)
