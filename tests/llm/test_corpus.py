"""Test behaviour shared by the operators: bounded sampling and invalid UTF-8 handling."""

from tests.llm.corpora import generate_text, table
from tests.support.compare import collect_rows
from tillstream.llm.corpus import sample_by_hash
from tillstream.llm.decontamination import find_leaks
from tillstream.llm.main_text import extract_main_text
from tillstream.llm.personal_data import add_pii_spans, fit_span_model
from tillstream.llm.token_counts import count_tokens


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        sorted(collect_rows(sample_by_hash(spark.range(5000, numPartitions=n), 40)))
        for n in (1, 7)
    )
    assert first == second
    assert len(set(first)) == 40
    assert sample_by_hash(spark.range(30), 40).count() == 30


def test_invalid_bytes_are_read_as_replacement_characters(spark):
    # A deliberately invalid UTF-8 byte followed by a fake email address.
    df = spark.sql(
        "SELECT 1L AS doc_id, string(X'FF') || ' a@b.example' AS text"
    ).selectExpr("*", "text AS html")
    assert extract_main_text(df).first().text == "\N{REPLACEMENT CHARACTER} a@b.example"
    assert add_pii_spans(df, fit_span_model(df, passages=5)).first().spans == [
        ("email", 2, 13, True)
    ]
    assert count_tokens(df, {"a": -1.0}).first().n_pretokens == 2
    assert (
        find_leaks(df, table(spark, "benchmark", [(1, generate_text(1, 20))]))
        .first()
        .leaks
        == []
    )
