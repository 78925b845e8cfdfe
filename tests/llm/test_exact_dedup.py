"""Tests that counting quotient filters are lossless and exact deduplication handles fingerprint collisions."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadsieve.llm.exact_dedup import find_exact_duplicates
from leadsieve.llm.quotient_filter import QuotientFilter
from tests.comparing import assert_rows
from tests.llm.corpus import documents

LONG_TEXT = "long text " * 300_000
ROWS = [
    *(
        (doc_id, "popular" if doc_id % 3 == 0 else f"text {doc_id % 700}")
        for doc_id in range(900)
    ),
    *enumerate(
        [
            None,
            "",
            " ",
            "Popular",
            "popular ",
            "é",
            "é",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + ".",
        ],
        start=1000,
    ),
    *[(2000, "repeated row"), (None, "no id"), (None, "popular")] * 2,
]


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([2, 5, 11, 40, 62]))
def test_merged_filters_preserve_exact_counts(data, bits):
    multiset = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.sampled_from([1, 1, 2, 3, 257, 2**40]),
        min_size=1,
    )
    parts = data.draw(st.lists(multiset, min_size=1, max_size=4))
    serialized = [
        QuotientFilter.from_sorted(*np.array(sorted(part.items())).T, bits).to_bytes()
        for part in parts
    ]
    merged = QuotientFilter.merge(map(QuotientFilter.from_bytes, serialized), bits)
    assert list(zip(*merged.items())) == sorted(
        sum(map(Counter, parts), Counter()).items()
    )


def test_serialized_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.unique(np.random.default_rng(1).integers(0, 2**28, 60_000))
    serialized = QuotientFilter.from_sorted(
        fingerprints, np.ones_like(fingerprints), 28
    ).to_bytes()
    assert 8 * len(serialized) < 17 * len(fingerprints)


@pytest.mark.parametrize(("spare_bits", "is_large"), [(12, False), (0, True)])
def test_groups_byte_identical_texts_despite_fingerprint_collisions(
    spark, request, spare_bits, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    expected = []
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    assert_rows(
        find_exact_duplicates(documents(spark, ROWS), spare_bits=spare_bits), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
