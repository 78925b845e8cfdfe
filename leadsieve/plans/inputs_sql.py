"""DuckDB reference SQL for the derived tables shared across jobs, over views named after the input tables."""

from collections.abc import Iterable

from leadsieve.rules import TEACHER_ATTRIBUTES
from leadsieve.sources.schemas import LESSON_ORDERS


def render_for_each(names: Iterable[str], template: str, separator: str = ", ") -> str:
    """Render `template` once per name, substituting the name for `{0}`, and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


def _nan_to_null_sql(table: str) -> str:
    return f"""
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)) THEN NULL
                ELSE COLUMNS(*) END AS "\\0"
    FROM {table}"""


IS_PAID = "coalesce(status_id IN (5, 6, 13, 15), false)"
IS_VALID_ORDER = (
    "((status_id > 16 OR subject_id > 36 OR additional_status_id = 1) IS NOT TRUE)"
)
IS_AVAILABLE = "coalesce(enable_assign = 1 OR enable_auto_assign = 1, false)"

PARSE_TIMESTAMP_TEMPLATE = r"""
    CASE WHEN regexp_full_match({0}, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?')
          AND {0} NOT LIKE '0000%' THEN TRY_CAST({0} AS TIMESTAMP) END"""
ORDER_MONTH = f"month({PARSE_TIMESTAMP_TEMPLATE.format('order_date')})::TINYINT"

ORDERS = _nan_to_null_sql("lesson_orders")
DELIVERIES = _nan_to_null_sql("incoming_orders")
TEACHERS = _nan_to_null_sql("teachers_info")
DISTINCT_ORDERS = f"SELECT DISTINCT * FROM ({ORDERS})"
DISTINCT_TEACHERS = f"SELECT DISTINCT * FROM ({TEACHERS})"


def _labelled_orders_sql(orders_sql: str) -> str:
    return f"""
    SELECT *, coalesce(original_order_id, id) AS order_group, {IS_PAID}::TINYINT AS own_paid,
           max({IS_PAID}::TINYINT) OVER (PARTITION BY coalesce(original_order_id, id)) AS fact_of_payment
    FROM (SELECT DISTINCT {", ".join(LESSON_ORDERS.columns)} FROM ({orders_sql}))
    WHERE {IS_VALID_ORDER}"""


def _prepared_orders_sql(orders_sql: str) -> str:
    return f"""
    SELECT id, coalesce(subject_id, 0) AS subject_id, coalesce(purpose, 'data not entered') AS purpose,
           lesson_duration, coalesce(home_metro_id, -1) AS home_metro_id,
           TRY_CAST(planned_lesson_number AS TINYINT) AS planned_lesson_number, coef,
           TRY_CAST(coalesce(pupil_category_new_id, -1) AS TINYINT) AS pupil_category_new_id,
           TRY_CAST(lessons_per_week AS TINYINT) AS lessons_per_week, minimal_price,
           TRY_CAST(teacher_sex AS TINYINT) AS teacher_sex,
           TRY_CAST(teacher_experience_from AS TINYINT) AS teacher_experience_from,
           TRY_CAST(teacher_experience_to AS TINYINT) AS teacher_experience_to,
           lesson_place_new, pupil_knowledgelvl, chosen_teachers_only, no_teachers_available,
           TRY_CAST(source_id AS TINYINT) AS source_id, test_group, fact_of_payment, {ORDER_MONTH} AS order_month,
           CASE WHEN lesson_price < 500 THEN 1 WHEN lesson_price < 1500 THEN 2 WHEN lesson_price <= 3000 THEN 3
                ELSE 4 END::TINYINT AS lesson_price_cat
    FROM ({_labelled_orders_sql(orders_sql)})
    WHERE original_order_id IS NULL"""


LABELLED_ORDERS = _labelled_orders_sql(ORDERS)
PREPARED_ORDERS = _prepared_orders_sql(ORDERS)

PREPARED_TEACHERS = f"""
    SELECT id, {", ".join(TEACHER_ATTRIBUTES)}, (photo_path IS NOT NULL)::TINYINT AS has_photo
    FROM ({DISTINCT_TEACHERS})"""


def _joined_orders_sql(orders_sql: str) -> str:
    return f"""
    SELECT orders.*, links.teacher_id, links.contact_result, teachers.* EXCLUDE (id)
    FROM (SELECT DISTINCT * FROM ({_prepared_orders_sql(orders_sql)})) AS orders
    LEFT JOIN (SELECT DISTINCT order_id, teacher_id, contact_result FROM suitable_teachers WHERE {IS_AVAILABLE}) AS links
           ON links.order_id = orders.id
    LEFT JOIN ({PREPARED_TEACHERS}) AS teachers ON teachers.id = links.teacher_id"""


def _features_sql(orders_sql: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce(contact_result, 'не заполнено') AS contact_result)
    FROM ({_joined_orders_sql(orders_sql)})
    WHERE teacher_id IS NOT NULL"""


JOINED_ORDERS = _joined_orders_sql(ORDERS)
HISTORICAL_FEATURES = _features_sql(ORDERS)
INCOMING_FEATURES = _features_sql(DELIVERIES)

TOKENIZE_TEMPLATE = r"regexp_extract_all(lower({0}), '[\pL\pN]+')"
HISTORICAL_TEXTS = f"""
    SELECT id, fact_of_payment, unnest(['purpose', 'contact_result']) AS column_name,
           unnest([purpose, contact_result]) AS text
    FROM ({HISTORICAL_FEATURES})"""
