"""Test that streaming jobs match batch results regardless of how input arrives or when they are interrupted."""

import pytest
from leadsieve.plans.calls_sql import CHECKED_CALLS
from leadsieve.sources.schemas import PREDICT_CALLS
from leadsieve.sources.versions import read_versions
from leadsieve.streaming.calls import validate_calls_stream
from leadsieve.streaming.labels import fold_duplicates_stream
from leadsieve.streaming.metrics import running_metrics_stream
from tests.comparing import assert_matches_sql


def get_state_columns(spark, output_path) -> list[str]:
    state_df = spark.read.format("statestore").load(str(output_path / "_progress"))
    return [
        name
        for name, sql_type in state_df.select("key.*", "value.*").dtypes
        if sql_type != "void"
    ]


def fail_before_commit(process_available):
    """Wrap `process_available` to fail after a micro-batch is written but before it is committed to the checkpoint."""

    def process(stream_df, checkpoint_path, handle_batch, *args):
        def handle_and_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise OSError("power cut")

        process_available(stream_df, checkpoint_path, handle_and_fail, *args)

    return process


def test_routes_each_call_exactly_once_with_its_body(spark, small_folder, tmp_path):
    validate_calls_stream(spark, small_folder, str(tmp_path))
    calls_sql = (
        f"(SELECT DISTINCT * FROM predict_calls) JOIN ({CHECKED_CALLS}) USING (call_id)"
    )
    accepted_df = read_versions(spark, str(tmp_path / "accepted"), PREDICT_CALLS.ddl)
    assert_matches_sql(
        accepted_df,
        small_folder,
        f"SELECT call_id, received_at, body FROM {calls_sql} WHERE is_valid",
    )
    rejected_df = read_versions(
        spark, str(tmp_path / "rejected"), f"{PREDICT_CALLS.ddl}, error string"
    )
    assert_matches_sql(
        rejected_df,
        small_folder,
        f"SELECT * EXCLUDE (is_valid) FROM {calls_sql} WHERE NOT is_valid",
    )
    assert get_state_columns(spark, tmp_path) == ["call_id"]


def test_rejects_resuming_output_from_different_checkpoint(
    spark, dirty_folder, tmp_path
):
    running_metrics_stream(
        spark, dirty_folder, str(tmp_path / "out"), str(tmp_path / "progress")
    )
    with pytest.raises(FileExistsError, match="progress"):
        running_metrics_stream(
            spark, dirty_folder, str(tmp_path / "out"), str(tmp_path / "fresh")
        )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
