"""Test that the Jaccard join finds exactly the same links as a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    replace_words,
    read_stored_rows,
    table,
    words,
)
from tests.support.compare import assert_same_rows
from tillstream.llm import jaccard_join
from tillstream.llm.arrays import counts_to_offsets
from tillstream.llm.drift_bands import NUM_BANDS, compute_drift_band
from tillstream.llm.jaccard_join import (
    drop_near_duplicates,
    shingle_jaccard_join,
    find_similarity_components,
)
from tillstream.llm.set_relations import (
    Block,
    compute_intersection_sizes,
    find_candidate_pairs,
)
from tillstream.llm.shingles import SimilarityConfig


def shingles(text, width):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def brute_force_similarity_components(rows, config):
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], config.words) for row in rows]
    components = {doc_id: {doc_id} for doc_id in ids}
    link_counts = [0] * len(rows)
    for a, b in combinations(
        [i for i in range(len(rows)) if sets[i] and ids[i] is not None], 2
    ):
        if 100 * min(len(sets[a]), len(sets[b])) >= config.percent * max(
            len(sets[a]), len(sets[b])
        ):
            overlap = len(sets[a] & sets[b])
            if 100 * overlap >= config.percent * (
                len(sets[a]) + len(sets[b]) - overlap
            ):
                link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
                if ids[b] not in components[ids[a]]:
                    merged = components[ids[a]] | components[ids[b]]
                    components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_set), min(components[doc_id]), count)
        for doc_id, shingle_set, count in zip(ids, sets, link_counts)
    ]


def make_overlapping_documents():
    """Build a large near-duplicate cluster, a sliding-window chain, prefixes, and texts sharing only boilerplate."""
    rng = random.Random(1)
    base = generate_text("base", 150)
    boilerplate = generate_text("boilerplate", 60)
    texts = [
        replace_words(base, *rng.sample(range(150), rng.randrange(5)))
        for _ in range(120)
    ]
    texts += [
        " ".join(words(generate_text("chain", 400))[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts += [
        " ".join(words(generate_text("growing", 60))[:size]) for size in range(1, 60)
    ]
    texts += [f"{boilerplate} {generate_text(i, i % 30)}" for i in range(90)]
    texts += [" ".join(rng.choices("aAb", k=rng.randrange(12))) for _ in range(80)]
    return [make_document(*row) for row in enumerate(rng.sample(texts, len(texts)))]


def test_components_match_brute_force(spark, any_corpus):
    expected = brute_force_similarity_components(
        read_stored_rows(any_corpus, "documents"), SimilarityConfig(4, 85)
    )
    assert_same_rows(shingle_jaccard_join(spark, any_corpus), expected)


def test_finds_all_links_with_small_blocks_split_posting_lists_and_no_broadcast(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 6)
    monkeypatch.setattr(jaccard_join, "LIST_ENTRIES", 4)
    rows = make_overlapping_documents()
    actual_df = find_similarity_components(table(spark, "documents", rows))
    assert_same_rows(
        actual_df, brute_force_similarity_components(rows, SimilarityConfig(5, 80))
    )


@pytest.fixture
def compared(monkeypatch):
    """Force small blocks and record the number of block pairs passed to each `_compare` call."""
    original_compare = jaccard_join._compare
    pair_counts = []

    def compare_and_count(blocks, pairs, percent):
        pair_counts.append(pairs.count())
        return original_compare(blocks, pairs, percent)

    monkeypatch.setattr(jaccard_join, "_compare", compare_and_count)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 6)
    monkeypatch.setattr(jaccard_join, "HUGE_BLOCKS", 2)
    return pair_counts


def test_large_cluster_components_are_exact_with_few_comparisons(spark, compared):
    cluster = [
        make_document(1000 + i, f"{generate_text('flood', 100)} copy{i}")
        for i in range(1200)
    ]
    rows = make_overlapping_documents()
    actual_df = find_similarity_components(
        table(spark, "documents", rows + cluster), count_links=False
    )
    expected = [
        row[:3] for row in brute_force_similarity_components(rows, SimilarityConfig())
    ] + [(row[0], 97, 1000) for row in cluster]
    assert_same_rows(actual_df, expected)
    # The large cluster alone spans 200 blocks, or 19,900 possible block pairs.
    assert len(compared) == 2
    assert sum(compared) < 2000


def test_link_counts_for_large_cluster_and_outliers_are_exact_with_few_comparisons(
    spark, compared
):
    rng = random.Random(2)
    base = generate_text("flood", 120)
    texts = [f"{replace_words(base, i % 120)} copy{i}" for i in range(900)]
    texts += (
        [replace_words(base, *rng.sample(range(120), 2 + i % 2)) for i in range(4)]
        + texts[:30]
        + [base]
    )
    rows = [make_document(*row) for row in enumerate(rng.sample(texts, len(texts)))]
    rows += rows[:5]
    assert_same_rows(
        find_similarity_components(table(spark, "documents", rows)),
        brute_force_similarity_components(rows, SimilarityConfig()),
    )
    # The large cluster spans 150 blocks, or 11,175 possible block pairs.
    assert sum(compared) < 1200


@settings(deadline=None, max_examples=500)
@given(
    st.integers(0, 40),
    *[st.sets(st.integers(0, 50), max_size=6)] * 2,
    st.integers(1, 100),
)
def test_band_sum_within_limit_guarantees_similarity(
    size, left_changes, right_changes, percent
):
    centre = set(range(size))
    left = centre ^ left_changes or {99}
    right = centre ^ right_changes or {98}
    bands = [
        compute_drift_band(np.array(list(tokens)), np.arange(size), percent)
        for tokens in (left, right)
    ]
    assert sum(bands) > NUM_BANDS or 100 * len(left & right) >= percent * len(
        left | right
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        make_document(30, replace_words(generate_text("long", 30_000), 5, 20_000)),
        make_document(31, "ONE"),
    ]
    dropped_duplicate_id_row = min(row for row in rows if row[0] == 21)
    expected = {
        row
        for row in rows
        if row[0] not in (10, 30, 31) and row != dropped_duplicate_id_row
    }
    deduplicated_df = drop_near_duplicates(
        table(spark, "documents", rows, clashing=True)
    )
    assert_same_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(1, 9), st.integers(0, 12)), min_size=1, max_size=12
        ),
        max_size=4,
    )
)
def test_posting_list_pruning_keeps_all_pairs_within_size_bounds(posting_lists):
    entries = [
        (list_id, *entry)
        for list_id, postings in enumerate(posting_lists)
        for entry in postings
    ]
    expected = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(entries), 2)
        if left[0] == right[0] and left[1] <= right[2] and right[1] <= left[2]
    ]
    _, sizes, max_match_sizes = np.array(entries, np.int64).reshape(-1, 3).T
    candidates = find_candidate_pairs(
        counts_to_offsets([len(postings) for postings in posting_lists]),
        sizes,
        max_match_sizes,
    )
    assert sorted((min(pair), max(pair)) for pair in zip(*candidates)) == expected


@settings(deadline=None)
@given(*[st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=6)] * 2)
def test_block_intersection_sizes_are_exact(left, right):
    def make_block(sets):
        indices = np.arange(len(sets))
        return Block.from_bytes(
            Block.of(
                indices, indices, indices, [np.array(list(tokens)) for tokens in sets]
            ).to_bytes()
        )

    assert compute_intersection_sizes(make_block(left), make_block(right)).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(percent=0)
