"""Model input preparation for custom models: feature scaling, dataset splitting and text encoding."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.operators import feature_summaries
from leadsieve.operators.client_history import compute_client_history
from leadsieve.operators.features import FeatureSources
from leadsieve.operators.scaling import Scaler
from leadsieve.operators.splitting import flag_leaks, stratified_split
from leadsieve.operators.vocabulary import build_vocabulary, encode_texts
from leadsieve.plans.inputs import new_sources, past_sources
from leadsieve.rules import LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from leadsieve.sources.schemas import LESSON_ORDERS
from leadsieve.sources.scratch import stored
from leadsieve.sources.tables import read_table


def _build_scaled_features(sources: FeatureSources, statistics: DataFrame) -> DataFrame:
    """Build standardized feature rows. Orders and teachers are scaled once, before the joins fan them out."""
    scaler = Scaler.from_statistics(statistics)
    return replace(
        sources,
        orders=scaler.transform(sources.orders),
        teachers=scaler.transform(sources.teachers),
    ).rows()


def scaler_statistics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute and save each numeric feature's mean and population standard deviation for scaling in later runs."""
    return stored(
        feature_summaries.compute_statistics(past_sources(spark, folder)), output
    )


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize all numeric features in the feature table, passing through the id, label and text columns."""
    sources = past_sources(spark, folder)
    scaled_df = _build_scaled_features(
        sources, feature_summaries.compute_statistics(sources)
    )
    return scaled_df.selectExpr(
        "id", "teacher_id", LABEL, *TEXT_FEATURES, *NUMERIC_FEATURES
    )


def assemble_incoming_features(
    spark: SparkSession, folder: str, statistics: str | None = None
) -> DataFrame:
    """Assemble numeric feature arrays for incoming orders, scaled with statistics from historical orders.

    Features are sorted by name and nulls are filled with 0. Scaler statistics are loaded from the `statistics` path
    if given, and computed otherwise.
    """
    stats_df = (
        spark.read.parquet(statistics)
        if statistics
        else scaler_statistics(spark, folder)
    )
    features_sql = ", ".join(
        f"coalesce({name}, 0D)" for name in sorted(NUMERIC_FEATURES)
    )
    scaled_df = _build_scaled_features(new_sources(spark, folder), stats_df)
    return scaled_df.selectExpr(
        "id", "teacher_id", *TEXT_FEATURES, f"array({features_sql}) AS features"
    )


def split_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feature table's orders 72/18/10, stratified by label, so each order belongs to exactly one split."""
    orders = (
        past_sources(spark, folder, keep=[])
        .offers()
        .groupBy("id", LABEL)
        .agg(F.count("*").alias("feature_rows"))
    )
    return stratified_split(orders, LABEL, identity=["id"], keep=orders.columns)


def split_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split feature rows 72/18/10, stratified by label, and flag held-out rows whose order is in the training set."""
    offers_df = past_sources(spark, folder).offers()
    split_df = stratified_split(
        offers_df,
        LABEL,
        identity=offers_df.columns,
        keep=["id", "teacher_id", "contact_result", LABEL],
    )
    return flag_leaks(stored(split_df), "id")


def text_vocabulary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and save the unigram and bigram vocabulary of both text features, with a row count for each term."""
    text_df = past_sources(spark, folder, keep=["purpose"]).offers()
    return stored(build_vocabulary(text_df, TEXT_FEATURES), output)


def encode_text_terms(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode the text features of incoming orders as unigrams and bigrams from the historical vocabulary.

    The vocabulary is loaded from the `vocabulary` path if given, and built otherwise.
    """
    vocabulary_df = (
        spark.read.parquet(vocabulary) if vocabulary else text_vocabulary(spark, folder)
    )
    text_df = stored(
        new_sources(spark, folder).offers().select("id", "teacher_id", *TEXT_FEATURES)
    )
    return encode_texts(
        text_df,
        vocabulary_df,
        {"purpose": "purpose_terms", "contact_result": "contact_terms"},
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift of each numeric feature between the historical training data and incoming orders."""
    return feature_summaries.compute_drift(
        past_sources(spark, folder), new_sources(spark, folder)
    )


def client_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute point-in-time features for each order from the client's prior orders and payments."""
    return compute_client_history(read_table(spark, folder, LESSON_ORDERS))
