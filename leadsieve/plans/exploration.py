"""Full exploratory data analysis (EDA) of an export in a single run."""

from collections.abc import Callable
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from leadsieve.operators.association import phik_matrix
from leadsieve.operators.profile import class_balance, column_profile
from leadsieve.operators.repeats import CountedTables, counted_once
from leadsieve.operators.sketches import estimate_quartiles
from leadsieve.plans import association, audits, duplicates, preparation, profiling
from leadsieve.rules import LABEL, NUMERIC_FEATURES, NUMERIC_ORDER_FEATURES
from leadsieve.session import run_concurrently
from leadsieve.sources.filesystem import join_path
from leadsieve.sources.literals import create_literal_df
from leadsieve.sources.schemas import (
    LESSON_ORDERS,
    PREFERRED_TEACHERS,
    SUITABLE_TEACHERS,
)
from leadsieve.sources.scratch import new_scratch_path, stored
from leadsieve.sources.tables import read_tables

ReportFn = Callable[[], DataFrame]

# Columns that determine an order's month and whether cleaning retains the order and its links.
_CHECKED_COLUMNS = (
    "id",
    "order_date",
    "status_id",
    "subject_id",
    "additional_status_id",
    "original_order_id",
)


def _build_counted_tables(spark: SparkSession, folder: str) -> CountedTables:
    """The orders and links with their copies counted, once for all the reports in which a repeated row counts once."""
    column_maps = (
        profiling.CATEGORICAL_COLUMNS,
        profiling.CLASS_COLUMNS,
        profiling.NUMERIC_COLUMNS,
        profiling.BOX_PLOT_COLUMNS,
    )
    order_columns = sorted(
        {
            *_CHECKED_COLUMNS,
            *(name for columns in column_maps for name in columns[LESSON_ORDERS.name]),
        }
    )
    orders, suitable, preferred = read_tables(
        spark, folder, LESSON_ORDERS, SUITABLE_TEACHERS, PREFERRED_TEACHERS
    )
    steps = {
        LESSON_ORDERS.name: partial(counted_once, orders, "id", order_columns),
        SUITABLE_TEACHERS.name: partial(
            counted_once, suitable, "order_id", SUITABLE_TEACHERS.columns
        ),
        PREFERRED_TEACHERS.name: partial(
            counted_once, preferred, "order_id", PREFERRED_TEACHERS.columns
        ),
    }
    return run_concurrently(spark, steps)


def _build_report_sections(
    spark: SparkSession, folder: str
) -> dict[str, dict[str, ReportFn]]:
    """Return the report functions by section, in the order in which the tables are cleaned and joined."""

    def bind_job(job: Callable[..., DataFrame]) -> ReportFn:
        kwargs = {"counted": counted} if "counted" in signature(job).parameters else {}
        return partial(job, spark, folder, **kwargs)

    def bind_jobs(*jobs: Callable[..., DataFrame]) -> dict[str, ReportFn]:
        return {job.__name__: bind_job(job) for job in jobs}

    counted = _build_counted_tables(spark, folder)
    orders = stored(preparation.prepare_orders(spark, folder))
    features = preparation.build_feature_table(spark, folder)
    links = preparation.clean_link_tables(spark, folder, counted=counted)
    return {
        "raw_tables": bind_jobs(
            profiling.table_profile,
            profiling.sample_rows,
            profiling.missingness_map,
            profiling.duplicate_row_stats,
            profiling.distinct_counts,
            profiling.distinct_examples,
            duplicates.duplicate_columns,
        ),
        "distinct_rows": bind_jobs(
            profiling.value_counts,
            profiling.class_shares,
            profiling.monthly_volume,
            profiling.describe_numeric,
            profiling.box_stats,
            profiling.teacher_flag_balance,
            profiling.off_value_share,
        ),
        "prepared_orders": {
            "profile": partial(column_profile, orders),
            "label_balance": partial(class_balance, orders, LABEL),
            "quartiles": partial(estimate_quartiles, orders, NUMERIC_ORDER_FEATURES),
            "association": partial(
                phik_matrix, orders, [*NUMERIC_ORDER_FEATURES, LABEL]
            ),
        },
        "prepared_teachers": {
            "profile": partial(
                column_profile, preparation.prepare_teachers(spark, folder)
            ),
            "association": partial(association.association_teachers, spark, folder),
        },
        "prepared_links": {
            f"{link_type}_profile": partial(column_profile, df)
            for link_type, df in links.items()
        },
        "feature_table": {
            **bind_jobs(audits.cleaning_retention, audits.joined_null_counts),
            "profile": partial(column_profile, features),
            "label_balance": partial(class_balance, features, LABEL),
            "association": partial(phik_matrix, features, [*NUMERIC_FEATURES, LABEL]),
        },
    }


def exploration_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Profile each raw table between its cleaning steps, then the joined table, and write all reports to a folder.

    Each report is a Parquet table at `<output>/<section>/<report>`. Return a manifest of the reports with their
    row counts and columns, which is also written to `<output>/contents`.
    """
    output = output or new_scratch_path(spark, "exploration")

    def write_report(
        section: str, name: str, report_fn: ReportFn
    ) -> tuple[str, str, int, str]:
        report_df = stored(report_fn(), join_path(output, section, name))
        return section, name, report_df.count(), ",".join(report_df.columns)

    steps = {
        join_path(section, name): partial(write_report, section, name, report_fn)
        for section, reports in _build_report_sections(spark, folder).items()
        for name, report_fn in reports.items()
    }
    entries = run_concurrently(spark, steps).values()
    manifest = create_literal_df(
        spark,
        entries,
        "section string, report string, row_count bigint, column_names string",
    )
    return stored(manifest, join_path(output, "contents"))
