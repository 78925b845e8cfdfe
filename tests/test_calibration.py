"""Tests that calibration matches exact isotonic regression, regardless of how scores are range-partitioned."""

import random
from collections import Counter

import numpy as np
import pytest

from leadsieve.operators.calibration import calibrate
from leadsieve.rules import LABEL
from leadsieve.sources.literals import create_literal_df
from tests.comparing import assert_rows

PROBABILITY_FUNCTIONS = {
    "sound": lambda score: score,
    "reversed": lambda score: 1 - score,
    "never": lambda score: 0,
}


@pytest.mark.usefixtures("as_if_large")
def test_calibration_matches_isotonic_max_min_formula(spark):
    rng, rows, expected = random.Random(1), [], []
    for scorer, probability_fn in PROBABILITY_FUNCTIONS.items():
        sampled_scores = [
            rng.choice([0.5, round(rng.random(), 2), round(rng.random(), 2)])
            for _ in range(600)
        ]
        outcomes = [
            (score, int(rng.random() < probability_fn(score)))
            for score in sampled_scores
        ]
        rows += [(scorer, *outcome) for outcome in outcomes]
        counts, paid_counts = Counter(sampled_scores), Counter(
            score for score, is_paid in outcomes if is_paid
        )
        scores = sorted(counts)
        n, p = (
            np.cumsum([0, *(counter[score] for score in scores)])
            for counter in (counts, paid_counts)
        )
        for end, score in enumerate(scores, start=1):
            calibrated_proba = max(
                ((p[end:] - p[start]) / (n[end:] - n[start])).min()
                for start in range(end)
            )
            expected.append(
                (
                    scorer,
                    score,
                    counts[score],
                    paid_counts[score],
                    float(calibrated_proba),
                )
            )
    assert_rows(
        calibrate(
            create_literal_df(
                spark, rows, f"scorer string, score double, {LABEL} tinyint"
            )
        ),
        expected,
    )
