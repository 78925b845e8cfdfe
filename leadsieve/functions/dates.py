"""Timestamp parsing for the date strings in the exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd with optional HH:mm:ss and up to six fractional digits. A plain cast also accepts '2021' or a time zone.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)?\z"


def parse_timestamp(col_name: str, strict: bool = False) -> Column:
    """Parse a string column as `timestamp_ntz`. Invalid values become null, or fail the query if `strict` is set."""
    text = F.col(col_name)
    parsed = F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    error_message = F.concat(F.lit(f"Invalid date text in column {col_name}: "), text)
    return F.when(text.isNotNull(), F.coalesce(parsed, F.raise_error(error_message)))


def month_of_year(timestamp: Column) -> Column:
    """Extract the month (1 to 12) as a tinyint."""
    return F.month(timestamp).cast("tinyint")
