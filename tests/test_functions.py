"""Tests for column expressions using hand-picked values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from quadrel.frames import create_literal_df
from quadrel.functions.aggregates import (
    earliest_value,
    finite_mean,
    most_frequent,
    fraction_equal,
)
from quadrel.functions.codes import YES_NO, binarize_label, recode_values
from quadrel.functions.dates import (
    moment,
    month_bucket,
    parse_dmy_date,
    parse_iso_date,
    week_bucket,
)
from quadrel.functions.keys import fingerprint, is_held_out, surrogate_key, version_key
from quadrel.functions.numbers import linear_score, predicted_class
from quadrel.functions.sql_text import literal, quoted
from quadrel.functions.text import fill_template, has_special_character, strip
from quadrel.functions.vectors import is_valid_vector
from quadrel.plans.readmission.stays import with_diagnosis_categories
from tests.support.data import INF, NAN, EDGE_CASE_TEXTS


def assert_expression_results(spark, expression, cases, data_type="string"):
    """Check ``expression`` against each ``(input, expected)`` pair, with the input in column ``x``."""
    df = create_literal_df(spark, [(value,) for value, _ in cases], f"x {data_type}")
    assert [row[0] for row in df.select(expression).collect()] == [
        expected for _, expected in cases
    ]


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    values = [
        *EDGE_CASE_TEXTS,
        "\\u0041",
        "\0",
        "${env:HOME}",
        None,
        True,
        -7,
        2**40,
        0.1 + 0.2,
        -INF,
        datetime(1, 2, 3, 4, 5, 6, 7),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).toDF("a.`b` c").selectExpr(quoted("a.`b` c")).first()[0] == 0
    with pytest.raises(TypeError):
        literal(b"bytes")


def test_iso_dates_are_parsed_strictly(spark):
    invalid_dates = [
        "junk",
        "2021-02-30",
        "2021-2-1",
        "2021-02-01 ",
        "2021-02-01\n",
        "2021",
        "0000-01-01",
        "",
        None,
    ]
    cases = [
        ("2021-02-01", datetime(2021, 2, 1)),
        ("1582-10-10", datetime(1582, 10, 10)),
    ]
    assert_expression_results(
        spark, parse_iso_date("x"), cases + [(text, None) for text in invalid_dates]
    )


def test_dmy_dates_pivot_two_digit_years_at_69(spark):
    cases = [
        ("01/02/68", datetime(2068, 2, 1)),
        ("01/02/69", datetime(1969, 2, 1)),
        ("1/2/21", datetime(2021, 2, 1)),
    ]
    cases += [("29/2/00", datetime(2000, 2, 29))]
    invalid_dates = [
        "31/02/21",
        "1/2/2021",
        "1/13/21",
        "0/1/21",
        "1/2/1",
        " 1/2/21",
        "1/2/21\n",
        None,
    ]
    assert_expression_results(
        spark, parse_dmy_date("x"), cases + [(text, None) for text in invalid_dates]
    )


def test_date_functions_are_time_zone_independent(spark):
    dst_gap_time = datetime(2021, 3, 28, 2, 30)
    assert_expression_results(spark, moment(dst_gap_time), [("", dst_gap_time)])
    assert_expression_results(
        spark,
        month_bucket("x"),
        [(datetime(2021, 3, 31, 23, 59), date(2021, 3, 1))],
        "timestamp_ntz",
    )
    assert_expression_results(
        spark,
        week_bucket("x"),
        [(datetime(2025, 1, 5, 23, 59), date(2024, 12, 30))],
        "timestamp_ntz",
    )


def test_surrogate_key_and_holdout_hashes_are_deterministic(spark):
    assert_expression_results(
        spark, surrogate_key(["x"]), [("s1", "8ddf8780-39b7-0767-c4a5-bcf4f0c4f65e")]
    )
    assert_expression_results(
        spark, is_held_out("x", 347351516 / 2**32), [(1, True)], "bigint"
    )
    assert_expression_results(
        spark, is_held_out("x", 347351515 / 2**32), [(1, False)], "bigint"
    )


def test_fingerprints_distinguish_column_boundaries_nulls_and_microseconds(spark):
    timestamp = datetime(2021, 1, 1)
    rows = [
        ("a_b", "c", timestamp),
        ("a", "b_c", timestamp),
        ("a", None, timestamp),
        (None, "a", timestamp),
        ("a", "", timestamp),
        ("a", "", timestamp.replace(microsecond=1)),
    ]
    df = create_literal_df(spark, rows, "a string, b string, at timestamp_ntz")
    for key_fn in (fingerprint, version_key):
        assert df.select(key_fn(df.columns)).distinct().count() == len(rows)


def test_diagnosis_codes_between_ranges_have_no_chapter(spark):
    cases = {
        "139": 1,
        "139.5": 0,
        "250.83": 3,
        "008": 1,
        " 428": 7,
        "V57": 18,
        "E888": 19,
        "v45": 0,
        "?": 0,
        "1000": 0,
        None: 0,
    }
    codes_df = create_literal_df(spark, [(code,) for code in cases], "code string")
    assert dict(with_diagnosis_categories(codes_df, ["code"]).collect()) == cases


def test_labels_are_matched_exactly(spark):
    assert_expression_results(
        spark, binarize_label("x"), [("No", 0), ("NO", 1), ("After30", 1), (None, 1)]
    )
    assert_expression_results(
        spark,
        recode_values("x", YES_NO),
        [("Yes", 1), ("No", 0), ("yes", None), (None, None)],
    )
    assert_expression_results(
        spark, predicted_class("x"), [(0.5, 0), (0.5000001, 1), (None, None)], "double"
    )


def test_text_functions_handle_unicode_whitespace(spark):
    assert_expression_results(
        spark,
        strip(col("x")),
        [("\xa0\u3000 a\tb\r\n", "a\tb"), ("\u200ba", "\u200ba"), ("\x85", "")],
    )
    cases = [
        ("a 1\xa0\u2028", False),
        ("", False),
        ("é", True),
        ("a_b", True),
        ("４", True),
        (None, None),
    ]
    assert_expression_results(spark, has_special_character("x"), cases)


def test_fill_template_inserts_values_literally(spark):
    assert_expression_results(
        spark,
        fill_template("{a}|{b}!", a="x", b="x"),
        [("{b} %s \\1", "{b} %s \\1|{b} %s \\1!"), ("", "|!")],
    )


def test_valid_vector_requires_expected_length_and_finite_elements(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [None, None],
        [NAN, 1.0],
        [1.0, INF],
        [-INF, 1.0],
    ]
    cases = [([0.0, -3e38], True)] + [(vector, False) for vector in invalid_vectors]
    assert_expression_results(spark, is_valid_vector("x", 2), cases, "array<float>")


def test_linear_score_supports_thousands_of_terms(spark):
    assert_expression_results(
        spark, linear_score(1, [("x", 0.5)] * 2000), [(3, 3001.0)], "int"
    )


def test_aggregates_do_not_depend_on_row_order(spark):
    rows = [(5, "b", NAN), (4, "a", 1.0), (3, "b", INF), (2, "a", 2.0), (1, None, None)]
    aggregates = [
        earliest_value("x", "id"),
        most_frequent("x"),
        fraction_equal("x", "a"),
        finite_mean("y"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        df = create_literal_df(spark, ordered_rows, "id int, x string, y double")
        assert tuple(df.agg(*aggregates).first()) == ("a", "a", 0.4, 1.5)
