"""Helpers for reading the corpus, materializing intermediate tables and filtering documents by ID."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.operators.joins import split_by_key_bitmap
from leadsieve.session import get_shuffle_partitions
from leadsieve.sources.filesystem import join_path
from leadsieve.sources.scratch import stored, temporary_folder
from leadsieve.sources.sizes import source_fits_broadcast, estimate_source_bytes

Materializer = Callable[[DataFrame], DataFrame]

_SOURCE_BYTES_PER_FILE = 8 << 20
_MIN_PARTITIONS_PER_FILE = 8
_AQE_COALESCE_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read one of the corpus Parquet tables: `documents`, `pages`, `labels` or `benchmark`."""
    return spark.read.parquet(join_path(corpus_dir, f"{table_name}.parquet"))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a shared temporary directory, which is deleted on exit."""
    with temporary_folder(spark, "work") as temp_dir:
        table_ids = itertools.count()
        yield lambda df: stored(
            _coalesce_small_output(df), join_path(temp_dir, f"table-{next(table_ids)}")
        )


def with_ids(documents: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in the materialized table `listed`, using a null-safe semi join."""
    candidates_df, _, ids_df = _prefilter_for_join(documents, listed)
    return candidates_df.join(
        ids_df, F.expr("row.doc_id <=> listed"), "left_semi"
    ).select("row.*")


def without_ids(documents: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `listed`: the complement of `with_ids`."""
    candidates_df, unmatched_df, ids_df = _prefilter_for_join(documents, listed)
    return (
        candidates_df.join(ids_df, F.expr("row.doc_id <=> listed"), "left_anti")
        .union(unmatched_df)
        .select("row.*")
    )


def _coalesce_small_output(df: DataFrame) -> DataFrame:
    """Repartition a small result to avoid writing one tiny file per shuffle partition.

    The rows are still computed at full parallelism. Nondeterministic plans are not repartitioned, because a task
    retry could produce different rows.
    """
    spark = df.sparkSession
    if all(
        spark.conf.get(conf_key).lower() == "true" for conf_key in _AQE_COALESCE_CONFS
    ):
        return df
    num_files = max(
        spark.sparkContext.defaultParallelism,
        estimate_source_bytes(df) // _SOURCE_BYTES_PER_FILE,
    )
    has_excess_partitions = (
        num_files * _MIN_PARTITIONS_PER_FILE <= get_shuffle_partitions(spark)
    )
    is_deterministic = df._jdf.queryExecution().analyzed().deterministic()
    return (
        df.repartition(num_files) if has_excess_partitions and is_deterministic else df
    )


def _prefilter_for_join(
    documents: DataFrame, listed: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the candidate documents to join, the definite non-matches that can skip the shuffle, and the IDs."""
    key = F.xxhash64(F.col("doc_id").cast("bigint")).alias("key")
    keyed_df = documents.select(F.struct("*").alias("row"), key)
    ids_df = listed.select(F.col("doc_id").alias("listed"), key)
    if source_fits_broadcast(ids_df):
        return keyed_df, keyed_df.limit(0), F.broadcast(ids_df)
    return *split_by_key_bitmap(keyed_df, ids_df, "key"), ids_df
