"""Tests for type casting, ID cleaning, list exploding and tokenization on handwritten rows."""

from datetime import date, datetime

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql.functions import col

from refinery.errors import DataCheckError, MissingColumnsError
from refinery.functions.digests import row_digest
from refinery.functions.times import parse_time, utc_day, utc_hour, utc_weekday
from refinery.functions.words import normalize_text
from refinery.operators.cleaning import (
    cast_columns,
    drop_negative,
    explode_list,
    strip_non_alphanumeric,
)
from refinery.operators.combine import check_rows_conserved, union_all
from refinery.operators.quality import negative_null_report
from refinery.operators.terms import explode_terms, prepare_tokens
from tests.awkward import TEXTS
from tests.support import assert_rows_equal, settings


def texts(spark, *values):
    return spark.createDataFrame(
        [(value, value) for value in values], "given string, value string"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("type_name", "expected"),
    [
        (
            "int",
            {"12": 12, "-3": -3, "x": None, "2147483648": None, "": None, None: None},
        ),
        ("double", {"2.5": 2.5, "x": None}),
        ("string", {" x ": " x ", None: None}),
        (
            "boolean",
            {
                "True": True,
                " n\t": False,
                "1": True,
                "None": None,
                "": None,
                "\x01y": None,
            },
        ),
        ("date", {"2021-03-14 23:30:00": date(2021, 3, 14), "2021-03-14": None}),
        (
            "timestamp",
            {
                "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
                "2021-02-30 10:00:00": None,
                "2021-03-14T02:30:00": None,
                " 2021-03-14 02:30:00": None,
                "2021-03-14 02:30:60": None,
                "0000-01-01 00:00:00": None,
            },
        ),
    ],
)
def test_cast_returns_null_for_invalid_values(spark, ansi, type_name, expected):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        cast_df = cast_columns(texts(spark, *expected), {"value": type_name})
        assert cast_df.dtypes[1] == ("value", type_name)
        assert_rows_equal(cast_df, expected.items())


def test_cast_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="decimal"):
        cast_columns(texts(spark, "1"), {"value": "decimal"})


def test_cast_accepts_custom_time_format(spark):
    cast_df = cast_columns(
        texts(spark, "9999-12-31", "31/12"), {"value": "date"}, time_format="yyyy-MM-dd"
    )
    assert_rows_equal(cast_df, [("9999-12-31", date(9999, 12, 31)), ("31/12", None)])


def test_numeric_columns_are_cast_without_string_conversion(spark):
    numbers_df = spark.createDataFrame([(2.9, 1), (1e30, 0)], "count double, flag int")
    assert_rows_equal(
        cast_columns(numbers_df, {"count": "int", "flag": "boolean"}),
        [(2, True), (None, False)],
    )


def test_date_parts_use_utc(spark):
    timestamp = parse_time(col("value"))
    date_parts_df = texts(spark, "1969-12-31 23:59:59", "2024-01-01 00:30:00").select(
        utc_day(timestamp), utc_weekday(timestamp), utc_hour(timestamp)
    )
    assert_rows_equal(
        date_parts_df, [(date(1969, 12, 31), 3, 23), (date(2024, 1, 1), 1, 0)]
    )


def test_strip_non_alphanumeric_keeps_only_ascii_letters_and_digits(spark):
    expected = {"a-B_3": "aB3", "Zürich & Co": "ZrichCo", "--": "", "": "", None: None}
    assert_rows_equal(
        strip_non_alphanumeric(texts(spark, *expected), ["value"]), expected.items()
    )


def test_explode_list_splits_on_literal_separator(spark):
    lists_df = texts(spark, "a, b, ", "a,b", "", None)
    expected = [
        ("a, b, ", "a"),
        ("a, b, ", "b"),
        ("a, b, ", ""),
        ("a,b", "a,b"),
        ("", ""),
    ]
    assert_rows_equal(explode_list(lists_df, "value"), expected)
    assert_rows_equal(
        explode_list(lists_df, "value", keep_null=True), [*expected, (None, None)]
    )
    assert_rows_equal(
        explode_list(texts(spark, "a.|b"), "value", ".|"),
        [("a.|b", "a"), ("a.|b", "b")],
    )


def test_drop_negative_drops_nulls_unless_keep_nulls_is_set(spark):
    numbers_df = spark.createDataFrame(
        [(0, 1), (-1, 1), (1, None), (None, -1)], "a int, b int"
    )
    assert_rows_equal(drop_negative(numbers_df, ["a", "b"]), [(0, 1)])
    assert_rows_equal(
        drop_negative(numbers_df, ["a", "b"], keep_nulls=True), [(0, 1), (1, None)]
    )
    assert_rows_equal(negative_null_report(numbers_df, ["a", "b"]), [(1, 1, 1, 1)])
    assert_rows_equal(negative_null_report(numbers_df.limit(0), ["a"]), [(0, 0)])


def test_union_all_resolves_columns_by_name(spark):
    first_df = spark.createDataFrame([("x", "y")], "a string, b string")
    second_df = spark.createDataFrame([("y", "x", 1)], "b string, a string, extra int")
    combined_df = union_all([first_df, second_df], ["a", "b"])
    assert_rows_equal(combined_df, [("x", "y"), ("x", "y")])
    check_rows_conserved(combined_df, {"first": first_df, "second": second_df})
    with pytest.raises(DataCheckError):
        check_rows_conserved(
            combined_df.distinct(), {"first": first_df, "second": second_df}
        )
    with pytest.raises(MissingColumnsError, match="part 1 lacks the columns extra"):
        union_all([first_df, second_df], ["a", "extra"])


def test_row_digest_matches_distinct_semantics(spark):
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("", "a", 0.0)]
    rows += [("a", "", None), ("null", "", None)]
    df = spark.createDataFrame(rows, "a string, b string, c double")
    assert (
        df.select(row_digest(df.schema)).distinct().count()
        == df.distinct().count()
        == 5
    )


@pytest.mark.parametrize("unused_words", [0, 12_000], ids=["short list", "long list"])
def test_tokenization_matches_spark_ml(spark, unused_words):
    stop_words = ["the", "and", "don't"]
    padded_stop_words = [*(f"unused{n}" for n in range(unused_words)), *stop_words]
    stop_words_df = spark.createDataFrame(
        [(word,) for word in padded_stop_words], "word string"
    )
    df = texts(spark, *TEXTS, *TEXTS)
    normalized_df = df.dropna().withColumn("value", normalize_text("value"))
    words_df = Tokenizer(inputCol="value", outputCol="words").transform(normalized_df)
    expected = (
        StopWordsRemover(inputCol="words", outputCol="kept", stopWords=stop_words)
        .transform(words_df)
        .collect()
    )

    tokens_df = prepare_tokens(df, "value", stop_words_df)
    assert_rows_equal(
        tokens_df, [(row.given, row.kept) for row in expected] + [(None, None)] * 2
    )
    terms_df = explode_terms(df, "value", stop_words_df)
    assert_rows_equal(
        terms_df, [(row.given, word) for row in expected for word in row.kept if word]
    )
