"""Tests for staged margins: a boosted model's cumulative margin after each tree."""

import numpy as np
import pytest

from leadsieve.models import boosting
from leadsieve.models.forest import Node


@pytest.mark.parametrize(("depth", "bytes_per_row"), [(0, 1), (5, 1), (6, 1), (7, 2)])
def test_leaf_indices_use_compact_dtype_and_give_correct_margins(depth, bytes_per_row):
    num_leaves = 1 << depth
    thresholds = [
        (2 * i + 1) * (num_leaves >> level + 1) - 0.5
        for level in range(depth)
        for i in range(1 << level)
    ]
    tree = [
        Node("x", threshold, 2 * index + 1, 2 * index + 2, None, 1)
        for index, threshold in enumerate(thresholds)
    ]
    tree += [
        Node(None, None, None, None, float(value), 1) for value in range(num_leaves)
    ]
    values = np.arange(float(num_leaves))
    assert boosting._find_leaf_indices(tree, {"x": values}).itemsize == bytes_per_row
    np.testing.assert_array_equal(
        list(boosting._staged_margins([tree] * 2, ["x"], values[None])),
        [values, 2 * values],
    )
