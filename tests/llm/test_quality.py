"""Test quality metrics against a Python reference, and filtering and scoring with site-level priors."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    read_stored_rows,
    table,
    words,
    write_corpus,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.samples import frame
from tillstream.llm.corpus import load
from tillstream.llm.quality_classifier import score_quality, site_quality_scores
from tillstream.llm.quality_rules import (
    drop_rejected,
    host_quality_rules,
    evaluate_documents,
)
from tillstream.llm.shrinkage import (
    MAX_PRIOR_STRENGTH,
    estimate_prior_strength,
    extract_url_host,
    extract_url_section,
)


def reference_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * repeated_word_count > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def spam(seed):
    """Generate synthetic spam text made of pipe-separated words."""
    return " | ".join(words(generate_text(seed, 60)))


def assert_quality_counts(spark, corpus_dir):
    actual = collect_rows(host_quality_rules(spark, corpus_dir))
    expected = [
        (row[0], *reference_quality_counts(row[1]))
        for row in read_stored_rows(corpus_dir, "documents")
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert not any(row[6] and row[7] for row in actual)


def test_quality_counts_match_reference(spark, any_corpus):
    assert_quality_counts(spark, any_corpus)


def test_ngrams_and_lines_do_not_cross_document_boundaries(spark, tmp_path):
    rng = np.random.default_rng(1)
    fragments = ["a ", "a ", "a ", "b ", "\n", "\r\n", " ", "é<", "abcdefghijk "]
    texts = ["".join(rng.choice(fragments, size)) for size in rng.integers(0, 60, 400)]
    assert_quality_counts(
        spark,
        write_corpus(
            tmp_path, documents=[make_document(*row) for row in enumerate(texts)]
        ),
    )


def test_each_rule_flags_only_its_target_pattern(spark):
    clean_words = words(generate_text(1, 40))
    text_by_rule = {
        "too_short": " ".join(clean_words[:19]),
        "repeated_passages": " ".join(clean_words * 2),
        "symbols": spam(1),
        "repeated_lines": "".join(f"{word}\nmore\nless\n" for word in clean_words),
        "stutter": " ".join(word for word in clean_words for _ in range(3)),
        "shouting": "! ".join(clean_words).upper(),
        None: " ".join(clean_words[:20]),
    }
    rows = [
        make_document(doc_id, text, rule)
        for doc_id, (rule, text) in enumerate(text_by_rule.items())
    ]
    failed_rules_df = evaluate_documents(table(spark, "documents", rows)).select(
        "host", "failed_rules"
    )
    assert_same_rows(
        failed_rules_df, [(rule, [rule] if rule else []) for rule in text_by_rule]
    )


def test_rejects_clean_pages_from_spam_farms_but_not_small_sites(spark):
    page_counts = {f"site{i}": (40, 2 + i % 5) for i in range(12)} | {
        "farm": (4, 26),
        "tiny": (1, 2),
    }
    rows = [
        make_document(
            len(host or "") * 1000 + page,
            generate_text(page, 50) if page < clean_count else spam(page),
            host,
        )
        for host, (clean_count, spam_count) in (page_counts | {None: (1, 30)}).items()
        for page in range(clean_count + spam_count)
    ]
    expected = [row for row in rows if "|" not in row[1] and row[3] != "farm"]
    documents_df = table(spark, "documents", rows, clashing=True)
    accepted_df = (
        evaluate_documents(documents_df).where("kept").select("doc_id", "host")
    )
    assert_same_rows(accepted_df, [(row[0], row[3]) for row in expected])
    assert_same_rows(
        drop_rejected(documents_df), [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_rules_agree_with_sample_labels(spark, sample_corpus):
    predictions = dict(
        collect_rows(host_quality_rules(spark, sample_corpus).select("doc_id", "kept"))
    )
    confusion_matrix = Counter(
        (label, predictions[doc_id])
        for doc_id, label in read_stored_rows(sample_corpus, "labels")
    )
    assert confusion_matrix[1, False] <= 0.04 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


@pytest.mark.parametrize(
    ("true_strength", "expected"), [(20, 20), (1e9, MAX_PRIOR_STRENGTH)]
)
def test_estimates_beta_prior_strength(spark, true_strength, expected):
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 200, 3000)
    successes = rng.binomial(
        sizes, rng.beta(0.3 * true_strength, 0.7 * true_strength, len(sizes))
    )
    groups_df = frame(
        spark, zip(successes.tolist(), sizes.tolist()), "hits int, size int"
    )
    assert estimate_prior_strength(
        groups_df, "hits", "size", lit(0.3)
    ) == pytest.approx(expected, rel=0.1)


def test_extracts_host_and_section_from_url(spark):
    urls = [
        ("https://WWW.Site.example/blog/2/a?x=/y/",),
        ("http://m.example/top.html",),
        ("no url",),
        (None,),
    ]
    parsed_df = frame(spark, urls, "url string").select(
        extract_url_host().alias("host"), extract_url_section().alias("section")
    )
    assert collect_rows(parsed_df) == [
        ("site.example", "blog"),
        ("m.example", ""),
        (None, None),
        (None, None),
    ]


def test_classifier_predicts_held_out_labels(spark, sample_corpus):
    train_labels_df = load(spark, sample_corpus, "labels").where("doc_id % 3 > 0")
    scores_df = score_quality(
        load(spark, sample_corpus),
        train_labels_df,
        "source",
        "lang",
        most_training_rows=200,
    )
    predictions = dict(collect_rows(scores_df.select("doc_id", "kept")))
    holdout_matches = [
        predictions[doc_id] == label
        for doc_id, label in read_stored_rows(sample_corpus, "labels")
        if doc_id % 3 == 0
    ]
    assert np.mean(holdout_matches) >= 0.95


def test_ranks_identical_texts_by_path_then_host_then_corpus_prior(spark):
    # (good, bad) page counts per (host, path). Each path also gets one page whose text is identical across all paths.
    page_counts = {(f"good{n}", path): (20, 0) for n in range(3) for path in "ab"}
    page_counts |= {("bad", "a"): (0, 20), ("bad", "b"): (0, 20)}
    page_counts |= {
        ("good0", "spam"): (0, 20),
        ("good1", "new"): (0, 0),
        ("bad", "new"): (0, 0),
        ("sparse", "a"): (0, 0),
    }
    pages = [
        (text, host, path)
        for (host, path), (good_count, bad_count) in page_counts.items()
        for text in (
            *(generate_text(n, 60) for n in range(good_count)),
            *map(spam, range(bad_count)),
            generate_text("shared", 60),
        )
    ]
    rows = [make_document(doc_id, *page) for doc_id, page in enumerate(pages)]
    labels_df = table(
        spark, "labels", [(row[0], int("|" not in row[1])) for row in rows[::3]]
    )
    scores_df = score_quality(
        table(spark, "documents", rows), labels_df, "source", "lang"
    )
    scores_by_id = {row.doc_id: row for row in scores_df.collect()}
    shared_text_scores = {
        (row[3], row[2]): scores_by_id[row[0]]
        for row in rows
        if row[1] == generate_text("shared", 60)
    }
    expected_order = [
        ("bad", "a"),
        ("bad", "new"),
        ("sparse", "a"),
        ("good1", "new"),
        ("good1", "a"),
    ]
    assert (
        sorted(
            expected_order, key=lambda host_path: shared_text_scores[host_path].quality
        )
        == expected_order
    )
    assert (
        shared_text_scores["good0", "spam"].path_prior
        < 0.5
        < shared_text_scores["good0", "spam"].host_prior
    )
    assert shared_text_scores["sparse", "a"].path_prior == pytest.approx(
        np.mean(["|" not in row[1] for row in rows]), abs=0.02
    )
    assert len({score.text_quality for score in shared_text_scores.values()}) == 1


def test_scores_all_rows_with_edge_case_documents_and_labels(spark):
    label_rows = [
        (0, 0),
        (1, 0),
        (3, 0),
        (3, 1),
        (9, 1),
        (9, 1),
        (20, 1),
        (7, None),
        (None, 1),
        (99, 0),
    ]
    labels_df = table(spark, "labels", label_rows)
    documents_df = table(spark, "documents", EDGE_CASE_DOCUMENTS, clashing=True)
    scores = score_quality(documents_df, labels_df, "source", "lang").collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.quality <= 1 for row in scores)
    assert {0: False, 3: False, 10: True}.items() <= {
        row.doc_id: row.kept for row in scores
    }.items()


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_unlabeled_corpus_gets_neutral_scores_and_no_rejections(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    scores_df = site_quality_scores(spark, corpus_dir).select("quality", "kept")
    assert_same_rows(
        scores_df, [(0.5, True)] * len(read_stored_rows(corpus_dir, "documents"))
    )
