"""Schema definitions and schema enforcement for the input tables."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from leadsieve.functions.columns import quoted
from leadsieve.rules import (
    BYTE_COLUMNS,
    OUTCOME_COLUMNS,
    PREPARED_ORDER_COLUMNS,
    TEACHER_ATTRIBUTES,
)


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


@dataclass(frozen=True)
class Table:
    """An input table definition: its name within a folder and its columns with their SQL types.

    Missing columns are added as nulls if listed in `null_if_absent`, and left out if listed in `optional`. All other
    declared columns are required. Rows with the same values in the `identity` columns are duplicates.
    `export_file` is the file name used by the marketplace export, if it differs from the table name.
    """

    name: str
    columns: Mapping[str, str]
    null_if_absent: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    identity: tuple[str, ...] = ("*",)
    export_file: str | None = None

    @property
    def ddl(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self.columns.items()
        )

    def requiring_only(self, *required_columns: str) -> "Table":
        """Return a copy in which all but the given columns are optional."""
        return replace(
            self,
            optional=tuple(
                name for name in self.columns if name not in required_columns
            ),
        )

    def require_columns(
        self, present: Collection[str], file: str | None = None
    ) -> None:
        """Raise `MissingColumnError` listing any required columns missing from the table or one of its files."""
        missing = [
            name
            for name in self.columns
            if name not in {*present, *self.optional, *self.null_if_absent}
        ]
        if missing:
            suffix = f" in {file}" if file else ""
            raise MissingColumnError(
                f"Table {self.name} lacks the required column(s) {', '.join(missing)}{suffix}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate required columns, cast declared columns to their types and replace NaN with null.

        The casts handle types that dataframe libraries commonly produce: flags stored as booleans, and nullable
        integers stored as doubles. Undeclared columns, such as those duplicated in an export, keep their position.
        """
        actual_types = dict(df.dtypes)
        self.require_columns(actual_types)
        missing = [
            name
            for name in self.columns
            if name not in actual_types and name not in self.optional
        ]

        def build_column_expr(name: str) -> str:
            expr = quoted(name) if name in actual_types else "NULL"
            if actual_types.get(name) in ("float", "double"):
                expr = f"nanvl({expr}, NULL)"
            if name in self.columns and self.columns[name] != actual_types.get(name):
                expr = f"CAST({expr} AS {self.columns[name]})"
            return f"{expr} AS {quoted(name)}"

        return df.selectExpr(*map(build_column_expr, [*actual_types, *missing]))


LESSON_ORDERS = Table(
    "lesson_orders",
    {
        "id": "bigint",
        "order_date": "string",
        "subject_id": "bigint",
        "purpose": "string",
        "lesson_price": "double",
        "lesson_duration": "bigint",
        "home_metro_id": "bigint",
        "add_info": "string",
        "start_date": "string",
        "working_teacher_id": "bigint",
        "status_id": "bigint",
        "comments": "string",
        "amount_to_pay": "double",
        "planned_lesson_number": "bigint",
        "first_lesson_date": "string",
        "coef": "double",
        "creator_id": "bigint",
        "pupil_category_new_id": "bigint",
        "lessons_per_week": "bigint",
        "minimal_price": "double",
        "teacher_sex": "bigint",
        "teacher_experience_from": "bigint",
        "teacher_experience_to": "bigint",
        "lesson_place_new": "bigint",
        "pupil_knowledgelvl": "bigint",
        "teacher_age_from": "bigint",
        "teacher_age_to": "bigint",
        "chosen_teachers_only": "int",
        "no_teachers_available": "int",
        "source_id": "bigint",
        "original_order_id": "bigint",
        "client_id": "bigint",
        "additional_status_id": "bigint",
        "max_metro_distance": "double",
        "estimated_fee": "double",
        "payment_date": "string",
        "test_group": "bigint",
        "is_display_to_teachers": "int",
        "lesson_place": "string",
        "prefered_teacher_id": "bigint",
    },
    export_file="orders.feather",
)

# Deliveries of new and updated orders. Most outcomes are not yet known.
ORDER_DELIVERIES = Table(
    "incoming_orders",
    {**LESSON_ORDERS.columns, "received_at": "timestamp_ntz"},
    null_if_absent=OUTCOME_COLUMNS,
)

# The same files read for scoring, which does not need the delivery timestamp.
INCOMING_ORDERS = replace(
    ORDER_DELIVERIES, optional=("received_at",), export_file="orders_test.feather"
)

TEACHERS = Table(
    "teachers_info",
    {
        "id": "bigint",
        "date_update": "string",
        "reg_date": "string",
        "birth_date": "string",
        "teaching_start_date": "string",
        "user_id": "bigint",
        "is_email_confirmed": "int",
        "is_home_lessons": "int",
        "is_external_lessons": "int",
        "external_comments": "string",
        "lesson_duration": "bigint",
        "lesson_cost": "double",
        "status_id": "bigint",
        "status_relevant_date": "string",
        "status_school_id": "bigint",
        "status_college_id": "bigint",
        "status_display": "int",
        "russian_level_id": "bigint",
        "home_country_id": "bigint",
        "education": "bigint",
        "information": "string",
        "is_confirmed": "int",
        "is_display": "int",
        "rating_id": "bigint",
        "rating": "double",
        "comments": "string",
        "rules_confirmed_date": "string",
        "last_visited": "string",
        "is_pupils_needed": "int",
        "is_cell_phone_confirmed": "int",
        "effective_rating": "double",
        "area_id": "bigint",
        "registrar_id": "bigint",
        "pupil_needed_date": "string",
        "sex": "bigint",
        "amount_to_pay": "double",
        "is_remote_lessons": "int",
        "remote_comments": "string",
        "show_on_map": "int",
        "send_mailing": "int",
        "send_suitable_orders": "int",
        "rating_for_users": "double",
        "rating_for_admin": "double",
        "passport_id": "bigint",
        "is_edited": "int",
        "orders_allowed": "int",
        "display_days": "bigint",
        "verification_status_id": "bigint",
        "is_individual": "int",
        "partner_id": "bigint",
        "star_rating": "double",
        "rating_for_users_yesterday": "double",
        "review_num": "bigint",
        "relevance_date": "string",
        "is_display_at_partners": "int",
        "video_presentation_id": "bigint",
        "status_institution_id": "bigint",
        "free_time_relevance_date": "string",
        "photo_path": "string",
    },
    identity=("id",),
).requiring_only("id", *TEACHER_ATTRIBUTES, "photo_path")

SUITABLE_TEACHERS = Table(
    "suitable_teachers",
    {
        "teacher_id": "bigint",
        "order_id": "bigint",
        "contact_result": "string",
        "enable_auto_assign": "int",
        "enable_assign": "int",
    },
)

PREFERRED_TEACHERS = Table(
    "preferred_teachers",
    {"teacher_id": "bigint", "order_id": "bigint"},
    export_file="prefered_teachers_order_id.feather",
)

SCORE_LOG = Table(
    "score_log",
    {
        "order_id": "bigint",
        "teacher_id": "bigint",
        "scorer": "string",
        "score": "double",
        "scored_at": "timestamp_ntz",
        "status_id": "bigint",
    },
)

PREDICT_CALLS = Table(
    "predict_calls",
    {"call_id": "bigint", "received_at": "timestamp_ntz", "body": "string"},
)

STORED_TREES = Table(
    "stored_trees",
    {
        "tree_id": "bigint",
        "nodes": (
            "array<struct<feature:string,threshold:double,left_child:int,right_child:int,"
            "leaf_value:double,cover:bigint>>"
        ),
    },
)

# Output schema of `build_feature_table`. The order columns it downcasts or derives are tinyint.
FEATURE_TABLE = Table(
    "feature_table",
    {
        **{
            name: (
                "tinyint"
                if name in BYTE_COLUMNS
                else LESSON_ORDERS.columns.get(name, "tinyint")
            )
            for name in PREPARED_ORDER_COLUMNS
        },
        "teacher_id": "bigint",
        "contact_result": "string",
        **{name: TEACHERS.columns[name] for name in TEACHER_ATTRIBUTES},
        "has_photo": "tinyint",
    },
)

# The four tables that make up a marketplace export.
RAW_TABLES = (LESSON_ORDERS, TEACHERS, SUITABLE_TEACHERS, PREFERRED_TEACHERS)
