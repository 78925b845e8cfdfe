"""Edge-case tests for column expressions. All texts and request bodies are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leadsieve.functions import codes, dates, text
from leadsieve.functions.arithmetic import percent, ceil_percent_of, ratio_or_zero
from leadsieve.functions.columns import double_literal, quoted, string_array
from leadsieve.sources.literals import create_literal_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column `x` maps each key of a dictionary to its value."""

    def assert_maps(expression, sql_type: str, expected: dict) -> None:
        df = create_literal_df(spark, [(value,) for value in expected], f"x {sql_type}")
        assert dict(df.select("x", expression).collect()) == expected

    return assert_maps


def test_null_codes_pass_filters(check):
    check(
        codes.at_most_or_null(F.col("x"), 16),
        "bigint",
        {16: True, 17: False, None: True},
    )
    check(
        codes.not_equal_or_null(F.col("x"), 1),
        "bigint",
        {1: False, 2: True, None: True},
    )


def test_any_flag_set_requires_at_least_one_flag(spark):
    flags = create_literal_df(
        spark,
        [(1, 0), (0, 1), (1, None), (0, 0), (0, None), (None, None)],
        "a int, b int",
    )
    assert [
        row[0] for row in flags.select(codes.any_flag_set(["a", "b"])).collect()
    ] == [True] * 3 + [False] * 3


def test_only_paid_statuses_get_positive_label(check):
    check(
        codes.label_from_status(F.col("x")),
        "bigint",
        {5: 1, 6: 1, 13: 1, 15: 1, 4: 0, None: 0},
    )


def test_prediction_threshold_is_exclusive(check):
    check(
        codes.predict_label(F.col("x")),
        "double",
        {0.5: 0, 0.5000001: 1, 0.0: 0, 1.0: 1},
    )


def test_price_bands_include_top_edge_and_assign_nulls_to_last_band(check):
    bands = {
        -1.0: 1,
        499.0: 1,
        500.0: 2,
        1499.0: 2,
        1500.0: 3,
        3000.0: 3,
        3000.01: 4,
        None: 4,
    }
    check(codes.price_band(F.col("x")), "double", bands)


def test_empty_path_counts_as_present(check):
    check(codes.presence_flag(F.col("x")), "string", {"a.jpg": 1, "": 1, None: 0})


def test_cast_to_byte_returns_null_or_wraps_on_overflow(check):
    values = [127, 128, 200, -128, -129, 256, 2**63 - 1, -(2**63)]
    check(
        codes.cast_to_byte(F.col("x")),
        "bigint",
        {x: x if -128 <= x <= 127 else None for x in values},
    )
    check(
        codes.cast_to_byte(F.col("x"), "wrap"),
        "bigint",
        {x: (x + 128) % 256 - 128 for x in values},
    )
    with pytest.raises(ValueError, match="overflow"):
        codes.cast_to_byte(F.col("x"), "clip")


def test_parses_only_valid_dates_in_export_format(check):
    valid = {
        "2020-02-29": datetime(2020, 2, 29),
        "2023-03-26 02:30:00": datetime(2023, 3, 26, 2, 30),
        "2021-12-31 23:59:59.123456": datetime(2021, 12, 31, 23, 59, 59, 123456),
    }
    invalid = [
        "2021-02-29",
        "0000-00-00",
        "2021",
        "2021-1-5",
        " 2021-01-05",
        "2021-01-05 10:00",
        "2021-01-05 10:00:60",
    ]
    invalid += [
        "2021-01-05 10:00:00Z",
        "2021-01-05 10:00:00.1234567",
        "٢٠٢١-01-05",
        "",
        None,
    ]
    check(dates.parse_timestamp("x"), "string", valid | dict.fromkeys(invalid))


def test_strict_parsing_error_includes_column_name(check):
    check(
        dates.parse_timestamp("x", strict=True),
        "string",
        {"2021-09-01": datetime(2021, 9, 1), None: None},
    )
    with pytest.raises(Exception, match="column x: soon"):
        check(dates.parse_timestamp("x", strict=True), "string", {"soon": None})


def test_terms_are_lowercase_unigrams_and_bigrams(check):
    terms = {
        "Подготовка к ЕГЭ, 11": [
            "11",
            "егэ",
            "егэ 11",
            "к",
            "к егэ",
            "подготовка",
            "подготовка к",
        ],
        "да_ДА🙂да": ["да", "да да"],
        "ёж\u00a0еж": ["еж", "ёж", "ёж еж"],
        "one": ["one"],
        "...": [],
        None: [],
    }
    check(F.sort_array(text.distinct_terms("x")), "string", terms)


def test_extracts_first_non_empty_value_for_label(check):
    values = {
        "ЦЕЛЬ :\u00a0 Сдать  ЕГЭ\t\r\nцель: другая": "Сдать  ЕГЭ",
        "цель: ; цель: в 10:30": "в 10:30",
        "моя цель: нет; цель": None,
        "уровень: цель: нет": None,
        None: None,
    }
    check(text.extract_labelled_value(F.col("x"), "цель"), "string", values)


def test_division_handles_zero_denominator(check):
    check(percent(F.lit(1), F.col("x")), "bigint", {8: 12.5, 0: None})
    check(ratio_or_zero(F.lit(1), F.col("x")), "bigint", {8: 0.125, 0: 0.0})
    check(
        ceil_percent_of(F.col("x"), 15),
        "bigint",
        {0: 0, 1: 1, 20: 3, 21: 4, 10**15: 15 * 10**13},
    )


def test_identifiers_and_literals_round_trip_through_sql(spark):
    name, number = "it's `a`.\\b {0}", -0.1 - 0.2
    df = (
        spark.range(1)
        .toDF(name)
        .select(
            F.expr(quoted(name)), string_array([name]), F.expr(double_literal(number))
        )
    )
    assert tuple(df.first()) == (0, [name], number)
