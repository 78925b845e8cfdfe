"""Input size estimates, based on file sizes Spark has already listed, and broadcast threshold checks."""

from pyspark.sql import DataFrame, SparkSession

from leadsieve.functions.columns import quoted


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources. A source of unknown size is treated as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes. It is negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def source_fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of a DataFrame's sources is within the broadcast threshold."""
    return estimate_source_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame, made_from: DataFrame | None = None) -> bool:
    """Return whether a DataFrame can be broadcast, assuming it only filters, labels or aggregates its source files.

    Dictionary encoding stores a long string once for any number of rows, so the decoded size of string columns is also
    checked. It is measured on the upstream DataFrame `made_from`, if that is given and has the same string columns.
    """
    string_cols = [name for name, sql_type in df.dtypes if "string" in sql_type]
    if not source_fits_broadcast(df):
        return False
    if not string_cols:
        return True
    measured_df = (
        made_from
        if made_from is not None and set(string_cols) <= set(made_from.columns)
        else df
    )
    sizes = measured_df.selectExpr(
        *(f"sum(octet_length(string({quoted(name)})))" for name in string_cols)
    ).first()
    return sum(filter(None, sizes)) <= get_broadcast_threshold(df.sparkSession)
