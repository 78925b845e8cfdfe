"""Incrementally update each scorer's monthly evaluation metrics as scored rows and their outcomes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.operators.metrics import (
    confusion_counts,
    label_score_log,
    precision_and_f1,
)
from leadsieve.sources.schemas import SCORE_LOG
from leadsieve.sources.versions import (
    list_complete_versions,
    read_versions,
    write_version,
)
from leadsieve.streaming import batches


def running_metrics_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Maintain a table of confusion counts, precision and F1 per scorer and month as score log files arrive.

    There is no watermark: late rows count toward their event-time month, and state is four counts per scorer and month.
    Each micro-batch writes a full snapshot as the latest output version.
    """
    output, progress = batches.resolve_stream_locations(
        spark, "monthly-metrics", output, progress
    )
    labelled_scores = label_score_log(
        batches.read_table_stream(spark, folder, SCORE_LOG)
    )
    month = F.trunc(F.col("scored_at").cast("date"), "month").alias("score_month")
    metrics = confusion_counts(labelled_scores, ["scorer", month]).select(
        "*", *precision_and_f1()
    )

    batches.process_available(
        metrics,
        progress,
        lambda df, batch_id: write_version(df, output, batch_id),
        "complete",
    )
    return read_versions(
        spark, output, metrics.schema, list_complete_versions(spark, output)[-1:]
    )
