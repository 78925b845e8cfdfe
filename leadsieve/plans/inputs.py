"""Derived input tables shared across jobs, each built as a lazy plan over an input folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadsieve.operators.features import FeatureSources, build_teacher_features
from leadsieve.operators.folding import distinct_merged_orders
from leadsieve.operators.orders import build_order_features, valid_originals
from leadsieve.operators.repeats import CountedTables
from leadsieve.operators.splitting import split_by_key
from leadsieve.rules import LABEL, TEXT_FEATURES
from leadsieve.session import wide_rows_unfused
from leadsieve.sources.csv_files import read_csv
from leadsieve.sources.schemas import (
    FEATURE_TABLE,
    INCOMING_ORDERS,
    LESSON_ORDERS,
    SUITABLE_TEACHERS,
    TEACHERS,
    Table,
)
from leadsieve.sources.scratch import stored
from leadsieve.sources.tables import read_table, read_tables

FEATURE_INPUTS = (LESSON_ORDERS, TEACHERS, SUITABLE_TEACHERS)


def read_counted_tables(
    spark: SparkSession, folder: str, counted: CountedTables | None, *tables: Table
) -> list[DataFrame]:
    """Read the tables for a report that counts duplicate rows, using precomputed versions from `counted` if present."""
    return [
        (counted or {}).get(table.name, df)
        for table, df in zip(tables, read_tables(spark, folder, *tables))
    ]


def past_sources(
    spark: SparkSession, folder: str, keep: Sequence[str] | None = None
) -> FeatureSources:
    """Load the feature sources for labelled historical orders, with all order features or only those in `keep`."""
    orders, teachers, links = read_tables(spark, folder, *FEATURE_INPUTS)
    prepared_orders = distinct_merged_orders(orders, keep=keep)
    return FeatureSources(
        prepared_orders,
        build_teacher_features(teachers),
        links,
        order_ids=valid_originals(orders),
    )


def build_historical_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled feature rows for historical orders."""
    return past_sources(spark, folder).rows()


def read_feature_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the feature table CSV from the first of `paths` that contains one."""
    return read_csv(
        spark,
        *paths,
        schema=StructType.fromDDL(FEATURE_TABLE.ddl),
        never_null=TEXT_FEATURES
    )


def materialize_features(
    spark: SparkSession,
    folder: str,
    features_path: str | None = None,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the historical features materialized for repeated reads, without the unneeded `drop_columns`.

    If `features_path` is set, read them from there: as CSV if it ends in `.csv`, otherwise as Parquet.
    If not, build them from the input folder.
    """
    if not features_path:
        with wide_rows_unfused(spark):
            return stored(build_historical_features(spark, folder).drop(*drop_columns))
    if features_path.endswith(".csv"):
        return stored(read_feature_csv(spark, features_path).drop(*drop_columns))
    return FEATURE_TABLE.conform(spark.read.parquet(features_path)).drop(*drop_columns)


def load_features_with_split(
    spark: SparkSession,
    folder: str,
    features_path: str | None = None,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the output of `materialize_features` with a `split_name` column assigned by order id."""
    return split_by_key(
        materialize_features(spark, folder, features_path, drop_columns), LABEL, "id"
    )


def new_sources(
    spark: SparkSession, folder: str, orders_file: str | None = None
) -> FeatureSources:
    """Load the feature sources for the unlabelled incoming orders to be scored."""
    orders = build_order_features(
        read_table(spark, folder, INCOMING_ORDERS, orders_file)
    )
    teachers, links = read_tables(spark, folder, TEACHERS, SUITABLE_TEACHERS)
    return FeatureSources(
        orders.distinct(), build_teacher_features(teachers), links, order_ids=orders
    )
