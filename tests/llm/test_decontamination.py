"""Tests that the prefix-filtered join matches a brute-force sliding-window search."""

import math
import random
from fractions import Fraction

import pytest

from leadsieve.llm.decontamination import ContaminationRule, find_contamination
from tests.comparing import assert_rows
from tests.llm.corpus import documents, generate_words, make_df, tokenize

ITEM_DDL = "item_id bigint, text string"
RNG = random.Random(1)
PASSAGE = generate_words("passage", 30)


def generate_common_text(num_words: int) -> str:
    """Generate text containing only high-frequency shingles."""
    return " ".join(RNG.choices(["ab", "ba"], k=num_words))


ITEMS = [
    *[(10, " ".join(PASSAGE))] * 2,
    (9, " ".join(PASSAGE[5:20]).upper().replace("É", "é")),
    *enumerate(
        [
            "Solo",
            "two words",
            "just three words",
            "five words in one item",
            None,
            "",
            "?!",
        ]
    ),
    (None, "nameless item"),
    *((item_id, generate_common_text(20)) for item_id in range(20, 25)),
]
ROWS = [
    *enumerate(
        [
            None,
            "",
            "solo",
            "SOLO, solo; two\nwords",
            "two",
            "a nameless item",
            "just three",
            "words",
        ]
    ),
    (10, ", ".join(PASSAGE)),
    (11, " ".join(PASSAGE[:12] + ["other"] + PASSAGE[13:25])),
    (12, " ".join(PASSAGE[:13] + generate_words(1, 247))),
    (13, " ".join(generate_words(1, 248) + PASSAGE[17:])),
    *[(None, "five words in one item just three words")] * 2,
    *((doc_id, generate_common_text(80)) for doc_id in range(20, 40)),
]


def sliding_window_reference(text: str | None, rule: ContaminationRule) -> tuple:
    words = tokenize(text)
    hits = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in ITEMS if tokenize(item)
    ):
        length = min(len(item), rule.window_words)
        size = min(length, rule.shingle_words)
        offsets = range(length - size + 1)
        min_matches = math.ceil(rule.containment * len(offsets))
        for window in (item[i : i + length] for i in range(len(item) - length + 1)):
            for start in range(len(words) - length + 1):
                if (
                    sum(
                        words[start + n : start + n + size] == window[n : n + size]
                        for n in offsets
                    )
                    >= min_matches
                ):
                    hits.update(range(start, start + length))
                    matched_ids.add(item_id)
    starts = sorted(n for n in hits if n - 1 not in hits)
    ends = sorted(n + 1 for n in hits if n + 1 not in hits)
    contaminated = bool(hits) and 20 * len(hits) >= len(words)
    return (
        len(words),
        len(hits),
        contaminated,
        sorted(map(str, matched_ids - {None})),
        starts,
        ends,
    )


@pytest.mark.parametrize(
    ("containment", "is_large"), [(Fraction(1), True), (Fraction(7, 10), False)]
)
def test_hits_items_and_spans_match_brute_force(spark, request, containment, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rule = ContaminationRule(containment=containment)
    result_df = find_contamination(
        documents(spark, ROWS), make_df(spark, ITEMS, ITEM_DDL), rule
    )
    flat_df = result_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        "contaminated",
        "item_ids",
        "spans.start",
        "spans.end",
    )
    assert_rows(
        flat_df,
        [(doc_id, *sliding_window_reference(text, rule)) for doc_id, text in ROWS],
    )


@pytest.mark.parametrize(("items", "n_hit"), [(ITEMS, 30), ([], 0)])
def test_long_document_is_fully_scanned(spark, items, n_hit):
    long_doc_df = documents(spark, [(1, "filler " * 500_000 + " ".join(PASSAGE))])
    result_df = find_contamination(long_doc_df, make_df(spark, items, ITEM_DDL))
    assert_rows(
        result_df.select("n_words", "n_hit", "contaminated"), [(500_030, n_hit, False)]
    )
