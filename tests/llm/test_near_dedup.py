"""Tests that ProbMinHash estimates probability Jaccard similarity and clusters match an all-pairs comparison."""

import itertools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from leadsieve.llm.near_dedup import SimilarityConfig, find_near_duplicates
from leadsieve.llm.probminhash import (
    WeightedShingles,
    probability_jaccard,
    compute_signatures,
)
from tests.comparing import assert_rows
from tests.llm.corpus import classes_of, documents, generate_words, tokenize


def weights_of(text: str | None) -> dict[tuple, float]:
    words = tokenize(text)
    shingles = Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in shingles.items()}


def reference_similarity(x: dict, y: dict) -> float:
    if x.keys().isdisjoint(y.keys()):
        return 0.0
    pair_counts = Counter((x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y)
    shared = ((a, b, n) for (a, b), n in pair_counts.items() if a and b)
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in pair_counts.items())
        for a, b, n in shared
    )


def apply_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    edit_positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def generate_texts() -> list[str | None]:
    base = generate_words("base", 110)
    passage = generate_words("passage", 70)
    long_doc = generate_words("long", 30_000)
    chain = itertools.accumulate(
        range(6),
        lambda words, seed: apply_edits(words, seed, 2),
        initial=generate_words("chain", 120),
    )
    word_lists = [
        # Most of these pairs fall just below the similarity threshold, so no pivot can resolve their buckets.
        *(apply_edits(base, seed, 2 + seed % 2) for seed in range(70)),
        *(passage + generate_words(seed, 6 + seed) for seed in range(50)),
        *(generate_words(seed, 40) for seed in range(100, 120)),
        *[generate_words("popular", 30)] * 80,
        *chain,
        *(
            long_doc,
            apply_edits(long_doc, 1, 200),
            long_doc[:20_000] + generate_words("other end", 10_000),
        ),
    ]
    return [
        *map(" ".join, word_lists),
        None,
        "",
        "!!!",
        "???",
        "???",
        "Two words",
        "two, WORDS.",
        "words two",
    ]


@pytest.mark.parametrize(
    "texts",
    [
        (
            " ".join(generate_words(1, 300)),
            " ".join(apply_edits(generate_words(1, 300), 1, 8)),
        ),
        ("a b c d e " * 40 + "f g h i j k", "a b c d e " * 2 + "f g h i j k l m n"),
        ("one", "One."),
        ("one", "two"),
    ],
)
def test_signature_match_rate_approximates_probability_jaccard(texts):
    shingles = WeightedShingles.of(pa.array(texts), 5)
    expected = reference_similarity(*map(weights_of, texts))
    assert probability_jaccard(shingles[0], shingles[1]) == pytest.approx(expected)
    signature_a, signature_b = compute_signatures(shingles, 4096)
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = generate_texts()[::9]
    batch_signatures = compute_signatures(WeightedShingles.of(pa.array(texts), 5), 128)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(
                WeightedShingles.of(pa.array([text], pa.string()), 5), 128
            )[0]
            == signature
        ).all()


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_brute_force_when_buckets_span_many_tiles(spark):
    texts = generate_texts()
    weights = list(map(weights_of, texts))
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if (texts[a] or "") == (texts[b] or "")
        or reference_similarity(weights[a], weights[b]) >= 0.8 - 1e-9
    ]
    clusters = classes_of(range(len(texts)), edges)
    expected = [
        (n, max(members), len(members), n == max(members), 1 + (n == 0))
        for n, members in clusters.items()
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    assert_rows(
        find_near_duplicates(
            documents(spark, rows), SimilarityConfig(block_bytes=20_000)
        ),
        expected,
    )
