"""Pairwise feature association and removal of redundant features."""

from pyspark.sql import DataFrame, SparkSession

from leadsieve.operators import feature_summaries
from leadsieve.operators.association import (
    chi2_matrix,
    phik_matrix,
    phik_from_chi2,
    find_redundant_columns,
)
from leadsieve.operators.features import build_teacher_features
from leadsieve.plans.inputs import past_sources
from leadsieve.plans.preparation import prepare_orders
from leadsieve.sources.schemas import TEACHERS
from leadsieve.sources.scratch import stored
from leadsieve.sources.tables import read_table

REDUNDANCY_THRESHOLD = 0.95


def _load_numeric_orders(spark: SparkSession, folder: str) -> DataFrame:
    return stored(prepare_orders(spark, folder).drop("id", "purpose"))


def _load_numeric_teachers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the teacher features, including yesterday's rating, in the export's column order."""
    teachers = read_table(spark, folder, TEACHERS)
    features_df = build_teacher_features(teachers, "rating_for_users_yesterday")
    return stored(
        features_df.selectExpr(
            *(name for name in teachers.columns if name in features_df.columns),
            "has_photo"
        )
    )


def _find_redundant_attributes(teachers: DataFrame, threshold: float) -> DataFrame:
    attributes = [name for name in teachers.columns if name != "id"]
    return find_redundant_columns(
        phik_matrix(teachers, attributes), attributes, threshold
    )


def pair_chi2(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the chi-square statistic for every pair of binned order features, including the label."""
    orders = _load_numeric_orders(spark, folder)
    return chi2_matrix(orders, orders.columns)


def association_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the phi-K association for every pair of order features, including the label."""
    orders = _load_numeric_orders(spark, folder)
    return phik_matrix(orders, orders.columns)


def association_teachers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the phi-K association for every pair of teacher attributes."""
    teachers = _load_numeric_teachers(spark, folder)
    return phik_matrix(teachers, teachers.columns)


def association_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the phi-K association for every pair of numeric columns in the feature table, including the label."""
    return phik_from_chi2(feature_summaries.chi2_matrix(past_sources(spark, folder)))


def prune_correlated(
    spark: SparkSession,
    folder: str,
    threshold: float = REDUNDANCY_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Report whether each teacher attribute is redundant with an earlier one.

    If `output` is given, also write the teachers there with the redundant attributes dropped.
    """
    teachers = _load_numeric_teachers(spark, folder)
    redundancy_df = _find_redundant_attributes(teachers, threshold)
    if output:
        redundancy_df = stored(redundancy_df)
        stored(_drop_redundant_columns(teachers, redundancy_df), output)
    return redundancy_df


def teachers_without_redundant_attributes(
    spark: SparkSession, folder: str, threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Return one row per teacher, dropping attributes that are redundant with an earlier attribute."""
    teachers = _load_numeric_teachers(spark, folder)
    return _drop_redundant_columns(
        teachers, _find_redundant_attributes(teachers, threshold)
    )


def _drop_redundant_columns(teachers: DataFrame, redundancy_df: DataFrame) -> DataFrame:
    return teachers.drop(
        *(row.column_name for row in redundancy_df.filter("dropped").collect())
    )
