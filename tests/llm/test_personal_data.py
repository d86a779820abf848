"""Test that PII patterns match reference regexes and the semi-Markov CRF finds what they miss. All PII is synthetic."""

import hashlib
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    read_stored_rows,
    table,
    words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillstream.llm.personal_data import (
    add_pii_spans,
    fit_span_model,
    personal_data_spans,
    detect_pii_spans,
)
from tillstream.llm.pii_examples import generate_synthetic_passage
from tillstream.llm.pii_patterns import find_pattern_spans
from tillstream.llm.semi_markov import Segment, SemiMarkovField, compute_marginals


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def luhn(card_digits):
    return (
        sum(
            n if i % 2 == 0 else 2 * n - 9 * (n > 4)
            for i, n in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and luhn(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    if not re.search("[0-9@]", text):
        return []
    matches = (
        (kind, match)
        for kind, (pattern, _) in PII_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if PII_RULES[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def field(spark):
    rows = [
        make_document(
            i, generate_text(i, 60) if i % 5 else generate_text(i, 60).title()
        )
        for i in range(40)
    ]
    return fit_span_model(table(spark, "documents", rows))


TEXT_FRAGMENTS = [
    *"@@..+-_ (é٣",
    "a",
    "b.c",
    "0",
    "1.",
    "255",
    "256",
    "0001.",
    "4111",
    "1111" * 3,
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=30))
def test_linear_time_search_matches_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_long_character_runs_avoid_quadratic_time(field):
    text = " ".join(
        [
            "a" * 200_000,
            "1" * 200_000,
            "0" * 5000 + "1.2.3.4",
            "@" * 20_000,
            "+1" + " " * 200_000,
        ]
    )
    assert [span[0] for span in detect_pii_spans(text, field)] == ["ip"]


def enumerate_labellings(segments, num_tokens, start=0):
    """Return every segmentation of the tokens into entities (types 1 and 2) and non-entity tokens (type 0)."""
    if start == num_tokens:
        return [[]]
    heads = [(start, start + 1, 0)] + [
        (*seg[:2], kind) for seg in segments if seg.start == start for kind in (1, 2)
    ]
    return [
        [head, *tail]
        for head in heads
        for tail in enumerate_labellings(segments, num_tokens, head[1])
    ]


@pytest.mark.parametrize("seed", range(20))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for end in range(1, 10)
        for start in range(max(end - 3, 0), end)
        if rng.random() < 0.35
    ]
    segments = [Segment(*span, [span]) for span in spans]
    model = SemiMarkovField(spans, types=2)
    model.weights, model.transitions = rng.normal(size=model.weights.shape), rng.normal(
        size=(3, 3)
    )
    model.transitions[0, 0] = 0

    def score(labelling):
        transition_score = sum(
            model.transitions[pair]
            for pair in pairwise([0, *(kind for *_, kind in labelling), 0])
        )
        return transition_score + sum(
            model.weights[model.rows[start, end], kind - 1]
            for start, end, kind in labelling
            if kind
        )

    labellings = enumerate_labellings(segments, 9)
    assert model.decode(segments, longest=3) == [
        entity for entity in max(labellings, key=score) if entity[2]
    ]
    potentials = np.exp([score(labelling) for labelling in labellings])
    expected = [
        [
            potentials @ [(*span, kind) in labelling for labelling in labellings]
            for kind in (1, 2)
        ]
        for span in spans
    ]
    marginals, _ = compute_marginals(
        *np.array(spans).T, model.weights[1:], model.transitions
    )
    assert marginals == pytest.approx(np.array(expected) / potentials.sum())


def test_exact_span_precision_and_recall_on_held_out_passages(field):
    rng = random.Random("held out")
    filler_words = [word.strip(".,") for word in words(generate_text("other", 500))]
    passages = [generate_synthetic_passage(filler_words, rng) for _ in range(600)]
    expected = {(i, *span) for i, (_, spans) in enumerate(passages) for span in spans}
    predicted = {
        (i, *span[:3])
        for i, (text, _) in enumerate(passages)
        for span in detect_pii_spans(text, field)
    }
    assert len(expected & predicted) >= 0.93 * max(len(expected), len(predicted))


def test_model_detects_additional_pii_types_without_false_positives(field):
    expected = {
        "email": "pat [at] mail [dot] example",
        "phone": "(202) 555-0143",
        "secret": "0123456789abcdef0123456789abcdef01234567",
        "ssn": "000-12-3456",
        "name": "Dr. Robin Sample",
        "address": "12 Invented Street",
        "birthdate": "1980-02-11",
    }
    text = (
        'ask {name} of {address}, born {birthdate}, on {phone} or {email} about {ssn} and token = "{secret}" today. '
        "Version 2.14.1 came out on 2019-03-12 with 1,200 fixes, see order 1234567890123456 on page 12"
    ).format(**expected)
    assert [
        (kind, text[start:end]) for kind, start, end, _ in detect_pii_spans(text, field)
    ] == list(expected.items())


def test_keeps_pattern_spans_and_finds_no_spans_in_clean_text(spark, any_corpus):
    expected, texts = [], {}
    for doc_id, text, *_ in read_stored_rows(any_corpus, "documents"):
        spans, texts[doc_id] = reference_spans(text or ""), text or ""
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in PII_RULES),
                digest,
            )
        )
    actual = collect_rows(personal_data_spans(spark, any_corpus))
    assert_same_rows([row[:6] for row in actual], expected)
    for doc_id, *_, spans, _ in actual:
        pattern_spans = {
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(texts[doc_id])
        }
        assert pattern_spans <= set(spans.split(","))
        assert (
            not spans
            or pattern_spans
            or re.search('(?i)token = "|AKIA|555', texts[doc_id])
        )
        assert spans.count("secret") >= texts[doc_id].count('token = "')


def test_span_offsets_use_code_points_and_other_columns_are_preserved(spark, field):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        make_document(50, "\U0001f600" * 100_000 + " a@b.example"),
    ]
    actual_df = add_pii_spans(
        table(spark, "documents", rows, clashing=True).withColumn("spans", lit(0)),
        field,
    )
    assert_same_rows(
        actual_df.drop("spans"), [(*row, *CONFLICTING_COLUMNS) for row in rows]
    )
    assert collect_rows(actual_df.selectExpr("doc_id", "inline(spans)")) == [
        (50, "email", 100_001, 100_012, True)
    ]
