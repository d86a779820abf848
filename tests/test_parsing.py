"""Tests for trimming, and for number and date parsing against the Java parsers whose formats the exports use."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, repeat

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formats import trim
from tests.support.shop import DATE_TEXTS, PRICE_TEXTS, QUANTITY_TEXTS
from tillstream.functions.dates import parse_invoice_date
from tillstream.functions.numbers import parse_int, parse_long, parse_price
from tillstream.functions.text import ascii_upper, clean_text, trimmed


def apply_to_texts(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return collect_rows(df.select("text", function("text")))


def parse_with_java(parse, texts):
    for text in texts:
        try:
            yield text, parse(trim(text))
        except (Py4JJavaError, PySparkException):
            yield text, None


def test_trims_exactly_the_whitespace_characters(spark):
    characters = [chr(code_point) for code_point in (*range(0x3100), 0xFEFF, 0x1F600)]
    texts = [
        None,
        "",
        *(
            text
            for char in characters
            for text in (char, f"{char}a", f"a{char}", f"{char} a{char}b{char}")
        ),
    ]
    assert apply_to_texts(spark, trimmed, texts) == [
        (text, trim(text)) for text in texts
    ]
    assert apply_to_texts(spark, clean_text, texts) == [
        (text, trim(text) or None) for text in texts
    ]


def test_only_ascii_letters_change_case(spark):
    assert apply_to_texts(spark, ascii_upper, ["az\xe9\xdf9"])[0][1] == "AZ\xe9\xdf9"


@pytest.mark.parametrize(
    ("function", "java_class", "method", "texts"),
    [
        (parse_int, "Integer", "parseInt", QUANTITY_TEXTS),
        (parse_long, "Long", "parseLong", QUANTITY_TEXTS),
        (parse_price, "Double", "parseDouble", PRICE_TEXTS),
    ],
)
def test_number_parsing_matches_java(spark, function, java_class, method, texts):
    parse = getattr(getattr(spark._jvm.java.lang, java_class), method)
    assert_same_rows(
        apply_to_texts(spark, function, texts),
        parse_with_java(parse, texts),
        tolerance=0,
    )


def test_non_ascii_digits_are_invalid(spark):
    assert (
        apply_to_texts(spark, parse_int, ["\N{ARABIC-INDIC DIGIT FIVE}"])[0][1] is None
    )


def test_date_parsing_matches_java(spark):
    java_time = spark._jvm.java.time
    formatter = java_time.format.DateTimeFormatter.ofPattern("M/d/yyyy H:mm")
    texts = (
        *DATE_TEXTS,
        "2/29/+400000 1:00",
        "1/1/+292278994 0:00",
        "1/1/+999999999 0:00",
        "1/1/+99999999999 0:00",
    )

    def parse(text):
        return (
            java_time.LocalDateTime.parse(text, formatter)
            .toInstant(java_time.ZoneOffset.UTC)
            .toEpochMilli()
        )

    assert_same_rows(
        apply_to_texts(spark, parse_invoice_date, texts), parse_with_java(parse, texts)
    )


@pytest.mark.parametrize("function", [parse_int, parse_price, parse_invoice_date])
def test_very_long_invalid_text_is_rejected_without_backtracking(spark, function):
    df = spark.range(1).select(
        concat(repeat(col("id").cast("string"), 300_000), lit("!")).alias("text")
    )
    assert collect_rows(df.select(function("text"))) == [(None,)]
