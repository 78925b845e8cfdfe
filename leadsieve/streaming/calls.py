"""Streaming validation of scoring calls: accept or quarantine each call and maintain daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.plans.calls import check_calls
from leadsieve.sources.filesystem import join_path
from leadsieve.sources.schemas import PREDICT_CALLS
from leadsieve.sources.versions import read_versions, write_version
from leadsieve.streaming import batches

_CALL_COUNTS_SCHEMA = "call_date date, accepted_calls bigint, rejected_calls bigint"


def validate_calls_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Deduplicate incoming calls, route them to `accepted` or `rejected` under `output`, and return daily counts.

    Each micro-batch also writes its own `daily_counts`, so computing the totals never requires rescanning the calls.
    """
    output, progress = batches.resolve_stream_locations(
        spark, "calls", output, progress
    )
    is_valid = F.col("is_valid")

    def route_calls(calls: DataFrame, batch_id: int) -> None:
        daily_counts = calls.groupBy(
            F.col("received_at").cast("date").alias("call_date")
        ).agg(
            F.count_if(is_valid).alias("accepted_calls"),
            F.count_if(~is_valid).alias("rejected_calls"),
        )
        write_version(
            calls.filter(is_valid).drop("is_valid", "error"),
            join_path(output, "accepted"),
            batch_id,
        )
        write_version(
            calls.filter(~is_valid).drop("is_valid"),
            join_path(output, "rejected"),
            batch_id,
        )
        write_version(daily_counts, join_path(output, "daily_counts"), batch_id)

    new_calls = batches.deduplicate_stream(
        batches.read_table_stream(spark, folder, PREDICT_CALLS), ["call_id"]
    )
    batches.process_available(check_calls(new_calls), progress, route_calls)
    counts = read_versions(
        spark, join_path(output, "daily_counts"), _CALL_COUNTS_SCHEMA
    )
    return counts.groupBy("call_date").agg(
        *(F.sum(name).alias(name) for name in ("accepted_calls", "rejected_calls"))
    )
