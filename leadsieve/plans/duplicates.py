"""Jobs that deduplicate orders and columns and report the cases that deduplication misses."""

from pyspark.sql import DataFrame, SparkSession

from leadsieve.operators.chains import resolve_parent_chains
from leadsieve.operators.folding import (
    find_lost_payments,
    propagate_label,
    summarize_groups,
)
from leadsieve.operators.row_versions import find_conflicting_versions
from leadsieve.operators.twins import (
    drop_duplicate_columns,
    get_duplicate_columns,
    find_equal_column_groups,
)
from leadsieve.sources.literals import create_literal_df
from leadsieve.sources.schemas import LESSON_ORDERS, TEACHERS
from leadsieve.sources.scratch import stored
from leadsieve.sources.tables import read_table


def propagate_paid_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label every valid order in a duplicate group as paid if any member of the group is paid."""
    return propagate_label(read_table(spark, folder, LESSON_ORDERS))


def duplicate_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each order's duplicates and flag whether merging them changes its label."""
    return summarize_groups(read_table(spark, folder, LESSON_ORDERS))


def duplicate_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve transitive duplicates to their root order, exposing chains, orphans and cycles that merging misses."""
    return resolve_parent_chains(
        read_table(spark, folder, LESSON_ORDERS), "id", "original_order_id"
    )


def payments_lost_in_folding(spark: SparkSession, folder: str) -> DataFrame:
    """List the paid orders whose label does not propagate to any prepared order, with the reason."""
    return find_lost_payments(read_table(spark, folder, LESSON_ORDERS))


def conflicting_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """List the order ids that have conflicting rows, along with the columns that differ."""
    return find_conflicting_versions(read_table(spark, folder, LESSON_ORDERS), "id")


def duplicate_columns(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report whether each column of the teacher export is identical to another, and whether it is dropped.

    If `output` is set, write the export there without the dropped columns.
    """
    teachers = read_table(spark, folder, TEACHERS)
    groups = find_equal_column_groups(teachers, "id")
    first_in_group = {name: group[0] for group in groups for name in group}
    dropped = set(get_duplicate_columns(groups))
    if output:
        stored(teachers.drop(*dropped), output)
    rows = [
        (name, name in first_in_group, first_in_group.get(name), name in dropped)
        for name in teachers.columns
    ]
    return create_literal_df(
        spark,
        rows,
        "column_name string, has_twin boolean, first_twin string, dropped boolean",
    )


def teachers_without_repeated_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the teacher export without its suffixed duplicate columns."""
    return drop_duplicate_columns(read_table(spark, folder, TEACHERS), "id")
