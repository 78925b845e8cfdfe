"""Marketplace business rules: code definitions and the columns allowed as model features."""

LABEL = "fact_of_payment"
SEED = 42

# Order statuses 6 and 13 mean paid; 5 and 15 mean partially paid.
PAID_STATUSES = (5, 6, 13, 15)

# Codes above these limits are input errors. The excluded additional status marks a withdrawn order.
MAX_STATUS_ID = 16
MAX_SUBJECT_ID = 36
EXCLUDED_ADDITIONAL_STATUS = 1

# Bucket boundaries for the four lesson price bands.
PRICE_BAND_EDGES = (500, 1500, 3000)

# Fill values for fields that the client or teacher left blank.
ORDER_DEFAULTS = {
    "subject_id": 0,
    "purpose": "data not entered",
    "home_metro_id": -1,
    "pupil_category_new_id": -1,
}
MISSING_NOTE = "не заполнено"

# Required key in a scoring request, and the error returned when it is missing.
REQUIRED_CALL_KEY = "suitableTeachers"
INVALID_CALL_ERROR = "Invalid JSON data"

# A row is classified as paid when its probability is strictly above this threshold.
DECISION_THRESHOLD = 0.5

# Order columns that store dates as strings.
ORDER_DATES = ("order_date", "start_date", "first_lesson_date", "payment_date")

# Order columns whose plausible values fit in one byte.
BYTE_COLUMNS = (
    "teacher_sex",
    "planned_lesson_number",
    "pupil_category_new_id",
    "lessons_per_week",
    "teacher_experience_from",
    "teacher_experience_to",
    "teacher_age_from",
    "teacher_age_to",
    "source_id",
)

# Order columns populated after the order is placed. Excluded from the features to prevent target leakage.
OUTCOME_COLUMNS = (
    "status_id",
    "additional_status_id",
    "start_date",
    "first_lesson_date",
    "payment_date",
    "amount_to_pay",
    "estimated_fee",
    "comments",
    "lesson_place",
    "working_teacher_id",
    "prefered_teacher_id",
)

# A teacher is available for an order when either flag on the teacher-order link is 1.
AVAILABILITY_FLAGS = ("enable_assign", "enable_auto_assign")

# Order columns retained after preparation: those known at order time, plus the label.
PREPARED_ORDER_COLUMNS = (
    "id",
    "subject_id",
    "purpose",
    "lesson_duration",
    "home_metro_id",
    "planned_lesson_number",
    "coef",
    "pupil_category_new_id",
    "lessons_per_week",
    "minimal_price",
    "teacher_sex",
    "teacher_experience_from",
    "teacher_experience_to",
    "lesson_place_new",
    "pupil_knowledgelvl",
    "chosen_teachers_only",
    "no_teachers_available",
    "source_id",
    "test_group",
    LABEL,
    "order_month",
    "lesson_price_cat",
)

# Teacher profile columns used as features without transformation.
TEACHER_ATTRIBUTES = (
    "is_email_confirmed",
    "is_home_lessons",
    "is_external_lessons",
    "status_id",
    "status_display",
    "russian_level_id",
    "home_country_id",
    "education",
    "is_confirmed",
    "is_display",
    "rating_id",
    "rating",
    "is_cell_phone_confirmed",
    "effective_rating",
    "area_id",
    "registrar_id",
    "sex",
    "is_remote_lessons",
    "show_on_map",
    "send_mailing",
    "send_suitable_orders",
    "rating_for_users",
    "rating_for_admin",
    "is_edited",
    "orders_allowed",
    "display_days",
    "verification_status_id",
    "star_rating",
    "review_num",
    "is_display_at_partners",
    "video_presentation_id",
)

ORDER_FEATURES = tuple(
    name for name in PREPARED_ORDER_COLUMNS if name not in ("id", LABEL)
)
TEACHER_FEATURES = (*TEACHER_ATTRIBUTES, "has_photo")
TEXT_FEATURES = ("purpose", "contact_result")
NUMERIC_ORDER_FEATURES = tuple(
    name for name in ORDER_FEATURES if name not in TEXT_FEATURES
)
NUMERIC_FEATURES = (*NUMERIC_ORDER_FEATURES, *TEACHER_FEATURES)
