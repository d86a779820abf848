"""Test that leak detection meets its recall target, reports exact edit distances and keeps clean documents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    make_document,
    generate_text,
    replace_words,
    read_stored_rows,
    table,
    words,
)
from tests.support.compare import assert_same_rows
from tests.support.samples import plan_of
from tests.support.shop import to_arrow_table
from tillstream.llm import decontamination
from tillstream.llm.cgk import find_best_match, apply_random_edits
from tillstream.llm.corpus import load
from tillstream.llm.decontamination import (
    BenchmarkIndex,
    MatchTolerance,
    benchmark_leaks,
    drop_contaminated,
    find_leaks,
)


def reference_edit_distances(passage, text):
    """Return the minimum edit distance from `passage` to a substring of `text`, for each end position."""
    row = [0] * (len(text) + 1)
    for i, passage_word in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def generate_plain_words(seed, num_words):
    return [word.strip(".,") for word in words(generate_text(seed, num_words))]


def search(items, texts):
    index = BenchmarkIndex(
        to_arrow_table(list(enumerate(items)), SCHEMAS["benchmark"]), MatchTolerance()
    )
    return [
        {leak["item_id"]: leak["edits"] for leak in leaks}
        for leaks in index.search(pa.array(texts)).to_pylist()
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 4), max_size=90),
)
def test_bit_vector_edit_distance_matches_reference(passage, text):
    distances = reference_edit_distances(passage, text)
    assert find_best_match(passage, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_meets_recall_target_at_max_edits_with_exact_distances():
    rng = np.random.default_rng(3)
    items = [generate_plain_words(size, size) for size in range(5, 65)]
    injected = [
        (item_id, apply_random_edits(item, len(item) // 5, rng))
        for item_id, item in [*enumerate(items)] * 8
    ]
    texts = [
        [
            *generate_plain_words(f"a{i}", i % 30),
            *map(str, edited_item),
            *generate_plain_words(i, i % 3),
        ]
        for i, (_, edited_item) in enumerate(injected)
    ]
    detected = search(
        [" ".join(item) for item in items], [" ".join(text) for text in texts]
    )
    outcomes = zip(detected, injected, texts)
    recalled = [
        (leaks[item_id], items[item_id], text)
        for leaks, (item_id, _), text in outcomes
        if item_id in leaks
    ]
    assert len(recalled) >= 0.98 * len(injected)
    assert all(
        edits == min(reference_edit_distances(item, text))
        for edits, item, text in recalled
    )


def test_ignores_case_and_punctuation_but_rejects_excess_edits_and_split_items():
    item = generate_plain_words("item", 20)
    texts = [
        "“" + "”,\xa0\n".join(item).upper(),
        replace_words(" ".join(item), 2, 6, 10, 14),
        replace_words(" ".join(item), 2, 6, 10, 14, 18),
        " ".join(item[:10]),
        " ".join(item[10:]),
        " ".join(reversed(item)),
    ]
    assert search([" ".join(item), " ".join(item[:4]), ""], texts) == [
        {0: 0},
        {0: 4},
        {},
        {},
        {},
        {},
    ]


def test_detects_long_item_excerpt_and_text_without_spaces():
    long_item = generate_plain_words("essay", 1000)
    cjk_item = "".join(map(chr, range(0x4E00, 0x4E20)))
    texts = [" ".join(long_item[300:430]), f"字字{cjk_item[:9]}。{cjk_item[10:]}字"]
    assert search([" ".join(long_item), cjk_item], texts) == [{0: 0}, {1: 1}]


def test_contamination_flags_match_brute_force_search(spark, any_corpus):
    items = read_stored_rows(any_corpus, "benchmark")
    expected = [
        (
            doc_id,
            ",".join(
                str(item_id)
                for item_id, item in sorted(items)
                if item.lower() in (text or "").lower()
            ),
        )
        for doc_id, text, *_ in read_stored_rows(any_corpus, "documents")
    ]
    actual_df = benchmark_leaks(spark, any_corpus).select(
        "doc_id", "items", "contaminated"
    )
    assert_same_rows(actual_df, [(*row, bool(row[1])) for row in expected])


def test_multi_block_benchmark_does_not_materialize_documents(
    spark, monkeypatch, odd_corpus
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    benchmark = table(
        spark,
        "benchmark",
        [(item_id, generate_text(item_id, 40)) for item_id in range(19, 21)],
    )
    for operator in (find_leaks, drop_contaminated):
        assert "Scan parquet" in plan_of(operator(load(spark, odd_corpus), benchmark))


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_searches_all_benchmark_blocks_on_edge_case_rows(
    spark, monkeypatch, request, joins
):
    request.getfixturevalue(joins)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    last_words = " ".join(words(generate_text("long", 30_000))[-30:])
    items = [
        (1, last_words),
        (1, last_words),
        (None, generate_text("no id", 40)),
        (3, None),
        (4, ""),
        (5, generate_text(20, 40)),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        make_document(40, f"{generate_text(20, 40)} {replace_words(last_words, 4)}"),
    ]
    documents = table(spark, "documents", rows, clashing=True)
    benchmark = table(spark, "benchmark", items, clashing=True)
    leaks_df = find_leaks(documents, benchmark).selectExpr("doc_id", "inline(leaks)")
    expected = [
        (7, 1, 0, 30_000),
        (None, None, 0, 40),
        *[(20, 5, 0, 40)] * 2,
        (40, 5, 0, 40),
        (40, 1, 1, 70),
    ]
    assert_same_rows(leaks_df, expected)
    clean_rows = [
        row
        for row in rows
        if row[0] not in (7, 20, 40) and row[1] != generate_text("no id", 40)
    ]
    assert_same_rows(
        drop_contaminated(documents, benchmark),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )
