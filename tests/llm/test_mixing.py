"""Test that per-source word targets match a reference implementation and that sampling approximates them."""

import math
from collections import Counter

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    read_stored_rows,
    table,
    words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.samples import plan_of
from tillstream.llm.mixing import (
    MixConfig,
    mix_sources,
    compute_mixing_decisions,
    source_mix,
)


def reference_mix_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)
    }, {}
    while weights:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        targets |= {
            source: 2.0 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        } or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def test_sizes_and_targets_match_reference(spark, any_corpus):
    documents = read_stored_rows(any_corpus, "documents")
    sizes = Counter()
    for _, text, _, source, _ in documents:
        sizes[source] += len(words(text))
    targets = reference_mix_targets(sizes)
    mixed_rows = collect_rows(source_mix(spark, any_corpus))
    expected = [
        (doc_id, len(words(text)), sizes[source], targets[source])
        for doc_id, text, _, source, _ in documents
    ]
    assert_same_rows([row[:4] for row in mixed_rows], expected)
    for _, size, source_size, target, sampled_words, _, copies in mixed_rows:
        rate = target / (source_size or 1)
        assert math.floor(rate) <= copies <= min(math.ceil(rate), 2)
        assert sampled_words == size * copies


def test_mix_approximates_explicit_weights_without_broadcast(spark, no_broadcasts):
    sources = ["large"] * 6 + ["small", "unwanted", None, "blank"]
    rows = [
        make_document(i, "word " * (i % 37) * (i % 10 != 9), sources[i % 10])
        for i in range(2000)
    ]
    config = MixConfig(
        {"large": 2, "small": 1, None: 1, "blank": 5}, budget=1, most_epochs=4
    )
    sampled_words = Counter()
    for row in compute_mixing_decisions(
        table(spark, "documents", rows), config
    ).collect():
        sampled_words[row.source] += row["size"] * row.copies
    quarter = sum(len(words(row[1])) for row in rows) / 4
    expected = {
        "large": 2 * quarter,
        "small": quarter,
        None: quarter,
        "unwanted": 0,
        "blank": 0,
    }
    assert dict(sampled_words) == pytest.approx(expected, rel=0.01)


def test_mix_matches_copy_counts_and_preserves_columns(spark):
    rows = [row for row in EDGE_CASE_DOCUMENTS if (row[4] or 0) < 1000]
    documents = table(spark, "documents", rows, clashing=True)
    copies = {
        (row.doc_id, row.source): row.copies
        for row in compute_mixing_decisions(documents.repartition(5)).collect()
    }
    mixed_df = mix_sources(documents)
    assert_same_rows(
        mixed_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in rows
            for _ in range(copies[row[0], row[3]])
        ],
    )
    assert "Python" not in plan_of(mixed_df)
    assert "hashpartitioning" not in plan_of(mixed_df)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"web": -1})
