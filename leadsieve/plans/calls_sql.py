"""DuckDB SQL that restates the check of scoring calls. Unlike the job, DuckDB also accepts NaN and trailing commas."""

CALL_IS_VALID = """
    coalesce(list_contains(json_keys(CASE WHEN json_valid(body) THEN body END), 'suitableTeachers'), false)"""

CHECKED_CALLS = f"""
    SELECT DISTINCT call_id, {CALL_IS_VALID} AS is_valid, CASE WHEN NOT is_valid THEN 'Invalid JSON data' END AS error
    FROM predict_calls"""
