"""Exact Jaccard similarity self-join on document shingles, using set-relation skipping.

1. Deduplicate identical shingle sets. Sets with the same MinHash are likely near-duplicates, so they are
   grouped into a bucket called a family, which is split into blocks of bounded size.
2. Apply prefix filtering: linked sets must share several of their rarest tokens. Posting lists hold one entry
   per family, however many of its sets contain the token, and are probed with position-based skipping.
3. Compare the blocks of each family with each other and with those of its candidate families. Only leader sets
   are intersected; results for the other sets are derived from theirs. A comparison returns one row per set,
   never one row per pair.
4. Handle skew by first comparing an oversized family with just one of its blocks. This yields a large cluster
   of near-duplicates, whose component is known without comparing all its pairs. To count its links, sets are
   banded by distance from the cluster centre, and only bands too distant to guarantee a link are compared.

Families are only an optimisation. Every link is found regardless of which families its two sets belong to.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)

from tillstream.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    sum_by_group,
    to_list_array,
    concat_ranges,
    splitmix64,
    slice_by_weight,
    to_struct_array,
    slice_texts,
)
from tillstream.llm.corpus import load, pack_columns, unpacked
from tillstream.llm.drift_bands import (
    IS_CLIQUE,
    assign_band,
    compute_centre,
    find_guaranteed_links,
)
from tillstream.llm.set_relations import Block, summarize_links, find_candidate_pairs
from tillstream.llm.shingles import ShingleOrder, SimilarityConfig
from tillstream.llm.workers import broadcast_per_worker, set_default_batch_size
from tillstream.operators.components import find_connected_components
from tillstream.plans.joins import (
    SizedFrame,
    join_large,
    join_lookup,
    checkpoint_with_size,
)
from tillstream.plans.scratch import checkpoint_frame, staged
from tillstream.plans.sieves import join_with_bloom_filter
from tillstream.tasks import register_pickle_by_value

# Approximate limits on the sets and shingles per block, and on the entries per posting list chunk.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000
LIST_ENTRIES = 256

# A family with more blocks than this is treated as oversized.
HUGE_BLOCKS = 8

# For every this many shingles of required overlap, extend the prefix by one token and require one more match.
# This keeps two long texts from becoming candidates because they share a single rare passage.
SHINGLES_PER_EXTRA_MATCH = 50

# Number of posting list entry pairs that a task probes per batch.
PROBE_BATCH_PAIRS = 2_000_000

# Composite key of two hashes that identifies a shingle set.
SET_KEY = ["fingerprint", "family"]

# Comparison output per set: the number of linked documents and the minimum id reachable through them.
SUMMARY_COLUMNS = ["doc_id", "fingerprint", "links", "smaller"]


def _extra_matches(sizes: np.ndarray, percent: int) -> np.ndarray:
    return sizes * percent // (100 * SHINGLES_PER_EXTRA_MATCH)


def _extra_matches_sql(percent: int) -> str:
    return f"(size * {percent} DIV {100 * SHINGLES_PER_EXTRA_MATCH})"


def _compute_set_profiles(
    order: ShingleOrder, texts: pa.Array, percent: int
) -> pa.StructArray:
    tokens, offsets = order.sets(texts)
    starts, sizes = offsets[:-1], np.diff(offsets)
    hashes = splitmix64(tokens).view(np.int64)
    # Exclude the rarest quarter (specific to one copy) and the most common half (boilerplate) from the MinHash.
    minhash_bounds = np.stack(
        [starts + sizes // 4, starts + (sizes + 1) // 2], axis=1
    ).ravel()
    prefix_sizes = np.minimum(
        sizes, sizes * (100 - percent) // 100 + 1 + _extra_matches(sizes, percent)
    )
    return to_struct_array(
        size=sizes,
        fingerprint=sum_by_group(hashes, offsets),
        family=np.where(
            sizes > 0, np.minimum.reduceat(np.append(hashes, 0), minhash_bounds)[::2], 0
        ),
        prefix=to_list_array(
            tokens.view(np.int64)[concat_ranges(starts, prefix_sizes)],
            counts_to_offsets(prefix_sizes),
        ),
    )


def _with_set_profiles(
    rows: DataFrame, get_order: Callable[[], ShingleOrder], percent: int
) -> DataFrame:
    """Replace each row's text with the `size`, `fingerprint`, `family` and `prefix` of its shingle set."""

    @arrow_udf("size bigint, fingerprint bigint, family bigint, prefix array<bigint>")
    def compute_profiles(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_set_profiles(get_order(), chunk, percent)
                for chunk in slice_texts(texts)
            ]
        )

    return rows.select(
        "doc_id", "digest", compute_profiles("text").alias("set")
    ).select("doc_id", "digest", "set.*")


def _build_prefix_index(members: DataFrame, percent: int) -> DataFrame:
    """Index the prefix tokens shared across families, with the min `size` and max `reach` per token and family."""
    postings = members.select(
        "family", "size", posexplode("prefix").alias("position", "token")
    )
    shared_tokens = (
        postings.groupBy("token")
        .agg(expr("min(family) < max(family) AS shared"))
        .where("shared")
    )
    unmatched_sql = f"greatest(position - {_extra_matches_sql(percent)}, 0)"
    reach_sql = (
        f"max((size - {unmatched_sql}) * {100 + percent} DIV {percent} - size) AS reach"
    )
    grouped = join_with_bloom_filter(
        postings, checkpoint_with_size(shared_tokens.select("token")), ["token"], "semi"
    ).groupBy("token", "family")
    return checkpoint_frame(grouped.agg(expr(reach_sql), expr("min(size) AS size")))


def _probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["entries"].value_lengths().to_numpy().astype(np.int64)
        for chunk in slice_by_weight(lengths**2, PROBE_BATCH_PAIRS):
            families, sizes, max_partner_sizes = (
                field.to_numpy()
                for field in batch["entries"][chunk].flatten().flatten()
            )
            pair_indices = np.stack(
                find_candidate_pairs(
                    counts_to_offsets(lengths[chunk]), sizes, max_partner_sizes
                )
            )
            left, right = np.sort(families[pair_indices], axis=0)
            pairs = pa.table(
                {"one": left, "other": right, "size": sizes[pair_indices].min(axis=0)}
            )
            grouped = pairs.group_by(["one", "other"], use_threads=False)
            yield from grouped.aggregate(
                [("size", "min"), ("size", "count")]
            ).to_batches()


def _find_candidate_pairs(prefix_index: DataFrame, percent: int) -> DataFrame:
    """Find candidate family pairs (`one`, `other`). Long posting lists are probed two chunks at a time."""
    hot_tokens = (
        prefix_index.groupBy("token")
        .agg(expr(f"ceil(count(*) / {LIST_ENTRIES}) AS pieces"))
        .where("pieces > 1")
    )
    with_chunk_counts = join_lookup(prefix_index, hot_tokens, ["token"], "left").fillna(
        1, "pieces"
    )
    salted = with_chunk_counts.selectExpr(
        "*",
        "pmod(family, pieces) AS piece",
        "explode(sequence(0, pieces - 1)) AS partner",
    )
    grouped = salted.groupBy(
        "token", least("piece", "partner"), greatest("piece", "partner")
    )
    posting_lists = grouped.agg(
        collect_list(struct("family", "size", "reach")).alias("entries")
    ).select("entries")
    matches = posting_lists.mapInArrow(
        _probe_index, "one bigint, other bigint, size_min bigint, size_count bigint"
    )
    totals = matches.groupBy("one", "other").agg(
        expr("min(size_min) AS size"), expr("sum(size_count) AS matches")
    )
    return checkpoint_frame(
        totals.where(f"matches > {_extra_matches_sql(percent)}").select("one", "other")
    )


def _serialize_blocks(
    rows: DataFrame, sets: DataFrame, get_order: Callable[[], ShingleOrder]
) -> DataFrame:
    """Return each `block` with its `n_sets` and serialized `body`. Only the texts of `sets` are shingled."""

    @arrow_udf("binary")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_binary_array(*get_order().sets(chunk)) for chunk in slice_texts(texts)]
        )

    @arrow_udf("binary")
    def serialize(blocks: pa.Array) -> pa.Array:
        *columns, tokens = blocks.flatten().flatten()
        columns = np.stack([column.to_numpy() for column in columns])
        bodies = []
        for start, end in pairwise(
            counts_to_offsets(blocks.value_lengths().to_numpy()).tolist()
        ):
            members = [
                np.frombuffer(encoded.as_buffer(), np.int64)
                for encoded in tokens[start:end]
            ]
            bodies.append(Block.of(*columns[:, start:end], members).to_bytes())
        return pa.array(bodies, pa.binary())

    member = struct("doc_id", "fingerprint", "copies", "tokens")
    shingled = join_with_bloom_filter(
        rows, checkpoint_with_size(sets), ["doc_id", "digest"]
    ).withColumn("tokens", shingle_texts("text"))
    group_keys = "block", "family", "settled"
    blocks = shingled.groupBy(*group_keys).agg(collect_set(member).alias("members"))
    return blocks.select(
        *group_keys, size("members").alias("n_sets"), serialize("members").alias("body")
    )


def _compare(blocks: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Summarize links within blocks and between candidate pairs, tagged with the families `one` and `other`."""
    output_columns = [*SUMMARY_COLUMNS, "one", "other"]

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [np.empty((len(output_columns), 0), np.int64)]
            for left_body, right_body, families in zip(*batch.columns):
                right_block = (
                    Block.from_bytes(right_body.as_py())
                    if right_body.is_valid
                    else None
                )
                summary = summarize_links(
                    Block.from_bytes(left_body.as_py()), right_block, percent
                )
                summaries.append(
                    np.vstack(
                        [summary, np.full((summary.shape[1], 2), families.as_py()).T]
                    )
                )
            yield pa.record_batch(list(np.hstack(summaries)), names=output_columns)

    for side in ("one", "other"):
        bodies = blocks.select("block", "body", "family").toDF(
            side, f"{side}_body", f"{side}_family"
        )
        pairs = join_large(pairs, bodies, [side])
    inter_block = pairs.repartition("one", "other").selectExpr(
        "one_body", "other_body", "array(one_family, other_family)"
    )
    intra_block = blocks.where("n_sets > 1 AND NOT settled").selectExpr(
        "body", "binary(NULL)", "array(family, family)"
    )
    return checkpoint_frame(
        inter_block.union(intra_block).mapInArrow(
            summarize_batches, ", ".join(f"{name} bigint" for name in output_columns)
        )
    )


def _generate_block_pairs(pairs: DataFrame) -> DataFrame:
    """Expand family pairs into block pairs. For `deferred` pairs, emit only enough to connect most sets."""
    last_left_part = "if(deferred, 0, one_blocks - 1)"
    last_right_part = "if(deferred AND one != other, 0, other_blocks - 1)"
    left_exploded = pairs.selectExpr(
        "*", f"explode(sequence(0L, {last_left_part})) AS part"
    ).repartition("one", "other", "part")
    return (
        left_exploded.selectExpr(
            "*", f"explode(sequence(0L, {last_right_part})) AS other_part"
        )
        .where("one != other OR part < other_part")
        .selectExpr(
            "xxhash64(one, part) AS one", "xxhash64(other, other_part) AS other"
        )
    )


def _find_component_roots(*link_dfs: DataFrame) -> DataFrame:
    """Given (`doc_id`, `smaller`) edges, map each `doc_id` to the minimum id in its component, as `smaller`."""
    edges = reduce(
        DataFrame.union, (df.select("doc_id", "smaller") for df in link_dfs)
    ).where("doc_id > smaller")
    return find_connected_components(edges.toDF("node", "smaller")).toDF(
        "doc_id", "smaller"
    )


def _count_family_blocks(sets: DataFrame) -> DataFrame:
    """Return each `family` with its `settled` flag and the number of blocks to split it into, as `n_blocks`."""
    n_blocks_sql = f"ceil(greatest(count(*) / {BLOCK_SETS}, sum(size) / {BLOCK_SHINGLES})) AS n_blocks"
    return sets.groupBy("family", "settled").agg(expr(n_blocks_sql))


@dataclass(frozen=True)
class _Search:
    """Similarity search over distinct `sets`, with their profiles in `members` and their texts in `rows`.

    Skips links within a `settled` family and between the family pairs in `settled_pairs`.
    """

    rows: DataFrame
    members: DataFrame
    sets: DataFrame
    order: Callable[[], ShingleOrder]
    percent: int
    settled_pairs: DataFrame | None = None

    def links(self, defer_huge: bool) -> tuple[DataFrame, DataFrame]:
        """Return the link summaries and the families whose comparisons were deferred."""
        large_families = checkpoint_with_size(
            _count_family_blocks(self.sets).where("n_blocks > 1")
        )
        pairs = _find_candidate_pairs(
            _build_prefix_index(self.members, self.percent), self.percent
        )
        if self.settled_pairs is not None:
            pairs = join_large(pairs, self.settled_pairs, ["one", "other"], "anti")
        pairs = pairs.union(
            large_families.frame.where("NOT settled").select("family", "family")
        )
        large_families = large_families.bounding(large_families.frame.drop("settled"))
        for side in ("one", "other"):
            pairs = join_lookup(
                pairs, large_families.renamed(side, f"{side}_blocks"), [side], "left"
            ).fillna(1)
        pairs = pairs.withColumn(
            "deferred",
            (greatest("one_blocks", "other_blocks") > HUGE_BLOCKS) & defer_huge,
        )
        block_pairs = checkpoint_frame(_generate_block_pairs(pairs))

        block_sql = (
            "xxhash64(family, pmod(fingerprint, coalesce(n_blocks, 1))) AS block"
        )
        assigned_sets = join_lookup(
            self.sets, large_families, ["family"], "left"
        ).selectExpr(block_sql, *self.sets.drop("size").columns)
        # A block is needed only if it is in a candidate pair or has at least two sets to compare internally.
        block_usage = assigned_sets.where("NOT settled").selectExpr(
            "block", "1 AS uses"
        )
        block_usage = block_usage.union(
            block_pairs.selectExpr("explode(array(one, other))", "2")
        ).groupBy("block")
        required_sets = join_large(
            assigned_sets,
            block_usage.agg(expr("sum(uses) AS uses")).where("uses > 1"),
            ["block"],
            "semi",
        )
        with staged(_serialize_blocks(self.rows, required_sets, self.order)) as blocks:
            summaries = _compare(blocks, block_pairs, self.percent)
        return summaries, pairs.where("deferred").selectExpr(
            "explode(array(one, other)) AS family"
        )

    def _regrouped(self, sets: DataFrame) -> "_Search":
        sets = checkpoint_frame(sets.select(*self.sets.columns))
        join_keys = ["doc_id", "digest"]
        members = join_lookup(
            self.members.drop("family"), sets.select(*join_keys, "family"), join_keys
        )
        return replace(self, members=members, sets=sets)

    def remainder(self, families: SizedFrame, roots: DataFrame) -> "_Search":
        """Restrict the search to `families`, making each large component found so far one `settled` family."""
        sets = join_lookup(self.sets, families, ["family"], "semi")
        sets = checkpoint_frame(
            join_large(sets, roots, ["doc_id"], "left").withColumn(
                "root", coalesce("smaller", "doc_id")
            )
        )
        large_components = sets.groupBy("root").count().where(f"count > {BLOCK_SETS}")
        regrouped = join_lookup(sets, large_components, ["root"], "left").withColumns(
            {
                "family": expr("nvl2(count, xxhash64(root), family)"),
                "settled": expr("count IS NOT NULL"),
            }
        )
        return self._regrouped(regrouped)

    def in_bands(self) -> tuple["_Search", DataFrame]:
        """Split each settled family into distance bands. Return the remaining search and the guaranteed links."""
        settled_sets = self.sets.where("settled")
        samples = join_lookup(
            settled_sets, _count_family_blocks(settled_sets).drop("settled"), ["family"]
        )
        samples = samples.where("pmod(fingerprint, n_blocks) = 0").withColumn(
            "block", col("family")
        )
        centres = _serialize_blocks(self.rows, samples, self.order).select(
            "family", compute_centre("body").alias("centre")
        )
        texts = join_lookup(
            join_with_bloom_filter(
                self.rows, checkpoint_with_size(settled_sets), ["doc_id", "digest"]
            ),
            centres,
            ["family"],
            "left",
        )
        banded = texts.select(
            *settled_sets.columns,
            assign_band("text", "centre", self.order, self.percent).alias("band"),
        )
        banded = checkpoint_frame(
            banded.distinct().withColumnRenamed("family", "flood")
        )

        pairs, guaranteed_links = find_guaranteed_links(banded)
        band_keys_sql = "xxhash64(flood, band), xxhash64(flood, partner)"
        pairs = pairs.selectExpr(
            f"least({band_keys_sql}) AS one", f"greatest({band_keys_sql}) AS other"
        )
        bands = banded.withColumns(
            {"family": xxhash64("flood", "band"), "settled": expr(IS_CLIQUE)}
        )
        search = self._regrouped(
            self.sets.where("NOT settled").union(bands.select(*self.sets.columns))
        )
        return replace(search, settled_pairs=pairs), guaranteed_links


def _exclude_family_comparisons(
    summaries: DataFrame, families: SizedFrame
) -> DataFrame:
    """Drop the summaries of comparisons where both sides are in `families`."""
    flagged_families = families.bounding(families.frame.withColumn("among", lit(True)))
    for side in ("one", "other"):
        summaries = join_lookup(
            summaries, flagged_families.renamed(side, f"{side}_among"), [side], "left"
        )
    return summaries.where("one_among IS NULL OR other_among IS NULL")


def _compute_link_summaries(search: _Search, count_links: bool) -> DataFrame:
    """Compute summaries that connect all linked sets. With `count_links`, count each link once per endpoint."""
    first_pass, deferred = search.links(defer_huge=True)
    if deferred.isEmpty():
        return first_pass
    families = checkpoint_with_size(deferred.distinct())
    remaining_search, summaries = search.remainder(
        families, _find_component_roots(first_pass)
    ), [first_pass]
    if count_links:
        remaining_search, guaranteed_links = remaining_search.in_bands()
        summaries = [
            _exclude_family_comparisons(first_pass, families),
            guaranteed_links,
        ]
    summaries.append(remaining_search.links(defer_huge=False)[0])
    return reduce(DataFrame.union, (df.select(*SUMMARY_COLUMNS) for df in summaries))


def _deduplicate_sets(members: DataFrame) -> DataFrame:
    """Return one row per distinct set, with its minimum (`doc_id`, `digest`) and its row count as `copies`."""
    sets = members.groupBy(*SET_KEY, "size")
    sets = sets.agg(
        expr("min(struct(doc_id, digest)) AS first"), expr("count(*) AS copies")
    )
    return checkpoint_frame(
        sets.selectExpr(*SET_KEY, "size", "first.*", "copies", "false AS settled")
    )


def find_similarity_components(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum connected id) and `n_links` for each row.

    Counting links requires comparing the outliers of each large near-duplicate cluster with the rest of it.
    If `count_links` is false, those comparisons are skipped and `n_links` is omitted.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by hash. A text with
    too few words forms one shingle. A null or blank text has no shingles and no links. Long texts are not
    truncated. Rows that share an id belong to one component, and a row with a null id has no links and a
    null component. Empty input returns no rows, and other columns are ignored.
    """
    set_default_batch_size(documents.sparkSession)
    rows = documents.selectExpr("bigint(doc_id)", "text", "xxhash64(text) AS digest")
    get_order = broadcast_per_worker(
        rows.sparkSession, ShingleOrder.of(rows, config.words)
    )
    with staged(_with_set_profiles(rows, get_order, config.percent)) as profiles:
        members = profiles.where("size > 0 AND doc_id IS NOT NULL")
        search = _Search(
            rows, members, _deduplicate_sets(members), get_order, config.percent
        )
        summaries = _compute_link_summaries(search, count_links)
        link_counts = summaries.groupBy("doc_id", "fingerprint").agg(
            F.sum("links").alias("links")
        )
        set_stats = join_large(
            search.sets, link_counts, ["doc_id", "fingerprint"], "left"
        ).selectExpr(
            *SET_KEY, "doc_id AS smaller", "copies - 1 + coalesce(links, 0) AS n_links"
        )
        doc_stats = join_lookup(
            profiles, set_stats.where("n_links > 0"), SET_KEY, "left"
        )
        n_links_sql = "if(doc_id IS NULL, 0, coalesce(n_links, 0)) AS n_links"
        doc_stats = checkpoint_frame(
            doc_stats.selectExpr("doc_id", "size AS n_shingles", n_links_sql, "smaller")
        )
        roots = _find_component_roots(summaries, doc_stats)
    components = join_lookup(
        doc_stats.drop("smaller"), roots, ["doc_id"], "left"
    ).selectExpr(
        "doc_id", "n_shingles", "coalesce(smaller, doc_id) AS component_id", "n_links"
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each component from `find_similarity_components`, columns unchanged.

    If several rows share that id, keep the one whose text sorts last. All rows with a null id are kept.
    """
    components = find_similarity_components(documents, config, count_links=False)
    id_counts = (
        components.where("doc_id IS NOT NULL").groupBy("doc_id", "component_id").count()
    )
    duplicates = id_counts.where("doc_id != component_id OR count > 1").selectExpr(
        "doc_id", "doc_id = component_id AS first"
    )
    duplicates = checkpoint_with_size(duplicates)
    rows = pack_columns(documents, doc_id=col("doc_id").cast("bigint"))
    deduplicated = join_with_bloom_filter(rows, duplicates, ["doc_id"], "anti")
    if not (tied_ids := duplicates.frame.where("first")).isEmpty():
        tied_rows = join_with_bloom_filter(
            rows, checkpoint_with_size(tied_ids), ["doc_id"], "semi"
        )
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("doc_id").agg(
                expr("max_by(row, (row.text, string(row))) AS row")
            )
        )
    return unpacked(deduplicated)


def shingle_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count, using an 85% Jaccard threshold on 4-word shingles."""
    return find_similarity_components(
        load(spark, data_dir), SimilarityConfig(words=4, percent=85)
    )


register_pickle_by_value(__name__)
