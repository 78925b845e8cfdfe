"""Tests for an empty export: results are empty, but reports still list every column or stage."""

import pytest

from leadsieve.plans import association, audits, model_inputs, profiling
from leadsieve.streaming.labels import fold_duplicates_stream
from tests.comparing import collect_rows

# Maps each report job to its expected row count and the trailing values of every row.
EXPECTED_EMPTY_REPORTS = {
    association.pair_chi2: (190, (0, 0, 0, None)),
    audits.joined_null_counts: (56, (0, 0)),
    audits.link_integrity: (2, (0, 0, 0, 0, 0, 0)),
    model_inputs.feature_drift: (51, (0, 0, None, None, None, None)),
    model_inputs.scaler_statistics: (51, (0, None, None)),
    profiling.box_stats: (6, (None, None, None, None, None, 0, 0)),
    profiling.describe_numeric: (9, (0, None, None, None, None, None, None, None)),
    profiling.duplicate_row_stats: (4, (0, 0, None)),
    profiling.off_value_share: (2, (0, 0, None)),
}


@pytest.mark.parametrize("job", EXPECTED_EMPTY_REPORTS)
def test_reports_preserve_shape_on_empty_input(spark, empty_folder, job):
    row_count, suffix = EXPECTED_EMPTY_REPORTS[job]
    assert [row[-len(suffix) :] for row in collect_rows(job(spark, empty_folder))] == [
        suffix
    ] * row_count
