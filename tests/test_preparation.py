"""Tests for order deduplication and joins, using small inputs that are easy to verify by hand."""

import math

import pytest

from leadsieve.operators.chains import resolve_parent_chains
from leadsieve.operators.features import FeatureSources, build_teacher_features
from leadsieve.operators.folding import distinct_merged_orders, merge_duplicate_orders
from leadsieve.rules import LABEL, MISSING_NOTE
from leadsieve.sources.literals import create_literal_df
from leadsieve.sources.schemas import LESSON_ORDERS, SUITABLE_TEACHERS, TEACHERS
from tests.comparing import assert_rows
from tests.made_up import make_dataframe


def test_paid_label_propagates_to_original_only_from_valid_direct_duplicate(spark):
    orders = make_dataframe(
        spark,
        LESSON_ORDERS,
        {"id": 1},
        {"id": 11, "original_order_id": 1, "status_id": 6},
        {"id": 2},
        {"id": 21, "original_order_id": 2},
        {"id": 22, "original_order_id": 21, "status_id": 6},
        {"id": 3},
        {"id": 31, "original_order_id": 3, "status_id": 6, "additional_status_id": 1},
        {"id": 41, "original_order_id": 4, "status_id": 6},
        {"id": 5, "status_id": 17},
    )
    assert_rows(
        merge_duplicate_orders(orders).select("id", LABEL), [(1, 1), (2, 0), (3, 0)]
    )


def test_versions_differing_only_in_dropped_columns_are_retained_until_join(spark):
    duplicates = [{"id": 1, "coef": math.nan}, {"id": 1, "coef": None}]
    orders = make_dataframe(
        spark, LESSON_ORDERS, *duplicates, {"id": 1, "comments": "called twice"}
    )
    assert merge_duplicate_orders(orders).count() == 2
    assert distinct_merged_orders(orders).count() == 1


@pytest.mark.parametrize(("overflow", "narrowed"), [("null", None), ("wrap", -56)])
def test_fills_nulls_and_downcasts_codes(spark, overflow, narrowed):
    prepared = merge_duplicate_orders(
        make_dataframe(spark, LESSON_ORDERS, {"id": 1, "source_id": 200}),
        overflow=overflow,
    )
    filled = prepared.select(
        "subject_id", "purpose", "home_metro_id", "pupil_category_new_id", "source_id"
    )
    assert_rows(filled, [(0, "data not entered", -1, -1, narrowed)])


def test_order_has_one_row_per_available_teacher_and_note(spark):
    orders = make_dataframe(spark, LESSON_ORDERS, {"id": 1}, {"id": 2}, {"id": 3})
    teachers = make_dataframe(spark, TEACHERS, *[{"id": 7, "rating": 4.5}] * 2)
    links = make_dataframe(
        spark,
        SUITABLE_TEACHERS,
        {"order_id": 1, "teacher_id": 7, "enable_assign": 1},
        {"order_id": 1, "teacher_id": 7, "enable_auto_assign": 1},
        {
            "order_id": 1,
            "teacher_id": 7,
            "enable_assign": 1,
            "contact_result": MISSING_NOTE,
        },
        {"order_id": 2, "teacher_id": 8, "enable_assign": 1, "contact_result": ""},
        {"order_id": 3, "teacher_id": 7, "enable_assign": 0},
        {"order_id": 4, "teacher_id": 7, "enable_assign": 1},
    )
    features_df = FeatureSources(
        distinct_merged_orders(orders),
        build_teacher_features(teachers),
        links,
        order_ids=orders,
    ).rows()
    expected = [
        (1, 7, MISSING_NOTE, 4.5, 0),
        (1, 7, MISSING_NOTE, 4.5, 0),
        (2, 8, "", None, None),
    ]
    assert_rows(
        features_df.select("id", "teacher_id", "contact_result", "rating", "has_photo"),
        expected,
    )


def test_resolves_long_chains_and_detects_cycles(spark):
    chain = [(key, key - 1 if key else None) for key in range(40)]
    edge_cases = [
        (100, 101),
        (101, 100),
        (102, 100),
        (200, 200),
        (300, 999),
        (301, 300),
        (400, 5),
        (400, None),
        (401, 9),
    ]
    expected = [(key, "root", 0, key) for key in range(40)]
    expected += [(key, "cycle", None, None) for key in (100, 101, 102, 200)]
    expected += [
        (300, "orphan", 999, 1),
        (301, "orphan", 999, 2),
        (400, "root", 400, 0),
        (401, "root", 0, 3),
    ]
    df = create_literal_df(
        spark, [*chain, *edge_cases, (401, 2)], "key bigint, parent bigint"
    )
    assert_rows(resolve_parent_chains(df, "key", "parent"), expected)
