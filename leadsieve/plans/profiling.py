"""Data profiling for the raw tables: completeness, duplicates, value frequencies and outliers."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.operators import feature_summaries, histograms, profile, sketches
from leadsieve.operators.orders import order_checks, order_month
from leadsieve.operators.repeats import CountedTables, distinct_rows
from leadsieve.operators.sampling import draw_rows
from leadsieve.operators.unions import union_with_source
from leadsieve.plans.inputs import FEATURE_INPUTS, past_sources, read_counted_tables
from leadsieve.rules import AVAILABILITY_FLAGS, SEED
from leadsieve.sources.schemas import (
    LESSON_ORDERS,
    RAW_TABLES,
    SUITABLE_TEACHERS,
    TEACHERS,
    Table,
)
from leadsieve.sources.tables import read_table

# The client's requested ranges for teacher experience and age, in years.
TEACHER_PREFERENCE_COLUMNS = (
    "teacher_experience_from",
    "teacher_experience_to",
    "teacher_age_from",
    "teacher_age_to",
)

# Columns profiled by the reports below, keyed by table name.
CATEGORICAL_COLUMNS = {
    LESSON_ORDERS.name: (
        "status_id",
        "subject_id",
        "teacher_sex",
        "pupil_knowledgelvl",
        "lesson_duration",
        "planned_lesson_number",
        "pupil_category_new_id",
        "lessons_per_week",
        "source_id",
    ),
    TEACHERS.name: (
        "status_id",
        "russian_level_id",
        "rating_id",
        "rating",
        "is_pupils_needed",
        "sex",
        "amount_to_pay",
        "verification_status_id",
        "is_individual",
    ),
}

CLASS_COLUMNS = {
    LESSON_ORDERS.name: (
        "lessons_per_week",
        "chosen_teachers_only",
        "no_teachers_available",
    ),
    SUITABLE_TEACHERS.name: AVAILABILITY_FLAGS,
}

NUMERIC_COLUMNS = {
    LESSON_ORDERS.name: TEACHER_PREFERENCE_COLUMNS,
    TEACHERS.name: (
        "lesson_duration",
        "lesson_cost",
        "display_days",
        "star_rating",
        "rating_for_users_yesterday",
    ),
}

BOX_PLOT_COLUMNS = {
    LESSON_ORDERS.name: ("lesson_price", "minimal_price", *TEACHER_PREFERENCE_COLUMNS)
}

FREE_TEXT_COLUMNS = {
    LESSON_ORDERS.name: ("purpose", "add_info", "comments"),
    TEACHERS.name: (
        "information",
        "photo_path",
        "comments",
        "rules_confirmed_date",
        "last_visited",
        "remote_comments",
    ),
}

# Binary flags on a teacher's profile.
PROFILE_FLAGS = (
    "is_email_confirmed",
    "is_home_lessons",
    "is_external_lessons",
    "status_display",
    "is_confirmed",
    "is_display",
    "is_cell_phone_confirmed",
    "is_remote_lessons",
    "show_on_map",
    "send_mailing",
    "send_suitable_orders",
    "is_edited",
    "orders_allowed",
    "is_display_at_partners",
)

# Default lesson duration (in minutes) and price on a teacher's profile.
EXPECTED_LESSON_VALUES = {"lesson_duration": 60, "lesson_cost": 500}

FREQUENT_NOTE_MIN_SHARE = 0.002


def _report_per_table(
    spark: SparkSession,
    folder: str,
    tables: Sequence[Table],
    report: Callable[[DataFrame, Table], DataFrame],
    counted: CountedTables | None = None,
) -> DataFrame:
    loaded_tables = zip(read_counted_tables(spark, folder, counted, *tables), tables)
    return union_with_source(
        {table.name: report(rows, table) for rows, table in loaded_tables}
    )


def _select_from_distinct_rows(
    rows: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate the table's rows, then select the given columns."""
    if "*" in table.identity:
        return distinct_rows(rows, *columns)
    return rows.select(*table.identity, *columns).distinct().select(*columns)


def _build_histogram(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, Sequence[str]],
    counted: CountedTables | None,
    value_type: str = "double",
) -> DataFrame:
    """Build a value histogram for the given columns of each raw table, counting duplicate rows once."""

    def build_report(rows: DataFrame, table: Table) -> DataFrame:
        column_names = columns[table.name]
        return histograms.value_histogram(
            _select_from_distinct_rows(rows, table, column_names),
            column_names,
            value_type=value_type,
        )

    return _report_per_table(
        spark,
        folder,
        [table for table in RAW_TABLES if table.name in columns],
        build_report,
        counted,
    )


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts of the four raw tables, with each column's data type and non-null count."""
    return _report_per_table(
        spark, folder, RAW_TABLES, lambda rows, _: profile.column_profile(rows)
    )


def missingness_map(spark: SparkSession, folder: str, width: int = 1000) -> DataFrame:
    """Count nulls in the orders by id range and column to reveal gaps in the export."""
    return profile.null_counts_by_key_range(
        read_table(spark, folder, LESSON_ORDERS), "id", width
    )


def duplicate_row_stats(
    spark: SparkSession, folder: str, *, counted: CountedTables | None = None
) -> DataFrame:
    """Count the exact duplicate rows in each raw table."""

    def build_report(rows: DataFrame, table: Table) -> DataFrame:
        return profile.duplicate_row_counts(rows.select(*table.identity))

    return _report_per_table(spark, folder, RAW_TABLES, build_report, counted)


def value_counts(
    spark: SparkSession, folder: str, *, counted: CountedTables | None = None
) -> DataFrame:
    """Return ranked value counts for the categorical order and teacher columns to expose invalid codes."""
    return histograms.rank_values(
        _build_histogram(spark, folder, CATEGORICAL_COLUMNS, counted)
    )


def class_shares(
    spark: SparkSession, folder: str, *, counted: CountedTables | None = None
) -> DataFrame:
    """Return class percentages for lesson frequency, the order flags and the availability flags."""
    shares = histograms.value_shares(
        _build_histogram(spark, folder, CLASS_COLUMNS, counted, "bigint")
    )
    return shares.withColumnRenamed("value", "class_value")


def monthly_volume(
    spark: SparkSession, folder: str, *, counted: CountedTables | None = None
) -> DataFrame:
    """Count orders by month of year to show seasonality. Duplicate orders are included; identical rows count once."""
    orders = read_counted_tables(spark, folder, counted, LESSON_ORDERS)[0].filter(
        order_checks()["invalid_status"]
    )
    return (
        distinct_rows(orders, order_month())
        .dropna()
        .groupBy("order_month")
        .agg(F.count("*").alias("row_count"))
    )


def distinct_counts(
    spark: SparkSession, folder: str, *, counted: CountedTables | None = None
) -> DataFrame:
    """Count the distinct values in every order, teacher and link column, and flag the unique columns."""

    def build_report(rows: DataFrame, table: Table) -> DataFrame:
        return profile.distinct_value_counts(
            rows, table.identity, (counted or {}).get(table.name)
        )

    return _report_per_table(spark, folder, FEATURE_INPUTS, build_report)


def describe_numeric(
    spark: SparkSession, folder: str, *, counted: CountedTables | None = None
) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles for numeric order and teacher columns."""
    return histograms.describe(
        _build_histogram(spark, folder, NUMERIC_COLUMNS, counted)
    )


def box_stats(
    spark: SparkSession, folder: str, *, counted: CountedTables | None = None
) -> DataFrame:
    """Return box plot statistics and outlier counts for the price, experience and age columns in orders."""
    return histograms.box_plot_statistics(
        _build_histogram(spark, folder, BOX_PLOT_COLUMNS, counted).drop("table_name")
    )


def teacher_flag_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count the teachers who have each profile flag off, on or unset."""
    teachers = _select_from_distinct_rows(
        read_table(spark, folder, TEACHERS), TEACHERS, PROFILE_FLAGS
    )
    return profile.flag_balance(teachers, PROFILE_FLAGS)


def off_value_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of teachers whose lesson duration or cost differs from the default."""
    teachers = _select_from_distinct_rows(
        read_table(spark, folder, TEACHERS), TEACHERS, list(EXPECTED_LESSON_VALUES)
    )
    return profile.unexpected_value_counts(
        teachers, EXPECTED_LESSON_VALUES
    ).withColumnRenamed("row_count", "teacher_count")


def sample_rows(
    spark: SparkSession, folder: str, count: int = 3, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of the links, the largest table, for inspection."""
    return draw_rows(read_table(spark, folder, SUITABLE_TEACHERS), count, seed)


def distinct_examples(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the first distinct values of each free-text column to help assess its usefulness."""

    def build_report(rows: DataFrame, table: Table) -> DataFrame:
        return profile.first_distinct_values(
            rows, FREE_TEXT_COLUMNS[table.name], "id", count
        )

    return _report_per_table(spark, folder, (LESSON_ORDERS, TEACHERS), build_report)


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of every order, teacher and link column without shuffling the values."""
    return _report_per_table(
        spark,
        folder,
        FEATURE_INPUTS,
        lambda rows, _: sketches.estimate_distinct_counts(rows),
    )


def quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quartiles of all numeric features over the full feature table.

    An approximation would suffice, but weighting orders and teachers is exact and cheaper than sketching joined rows.
    """
    summary = histograms.five_number_summary(
        feature_summaries.compute_histogram(past_sources(spark, folder))
    )
    return summary.withColumnRenamed("column_name", "feature")


def frequent_notes_approx(
    spark: SparkSession, folder: str, share: float = FREQUENT_NOTE_MIN_SHARE
) -> DataFrame:
    """Find frequent values in the free-text contact notes, with approximate counts."""
    frequent_notes = sketches.frequent_values(
        read_table(spark, folder, SUITABLE_TEACHERS), "contact_result", share
    )
    return frequent_notes.withColumnRenamed("total", "total_notes")
