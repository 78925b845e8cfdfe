"""Running totals and ranks within groups of any size.

A window partitioned only by the group key would sort each group in a single task. Instead, the data is
range-partitioned and summed per range, and each range's window starts with a carry row holding the sums of all
preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsieve.functions.columns import quoted
from leadsieve.operators.unions import union_all
from leadsieve.sources.scratch import checkpoint_to_shared_folder

_RANGE_COL = "_range"
_IS_CARRY_COL = "_is_carry"


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive cumulative sum `running_<col>` and a group total `total_<col>` for each of `sum_cols`.

    Rows that tie on `order_by` land in the same range partition, so the sort key should be nearly unique per group.
    """
    # Range boundaries are sampled. Checkpoint to keep them stable across both uses below and across task retries.
    ranged_df = checkpoint_to_shared_folder(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _RANGE_COL, F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_cols)
    range_sums_df = ranged_df.groupBy(*group_cols, _RANGE_COL).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    carry_df = range_sums_df.select(
        *group_cols,
        _RANGE_COL,
        F.lit(True).alias(_IS_CARRY_COL),
        *(
            (F.sum(name).over(group_window.orderBy(_RANGE_COL)) - F.col(name)).alias(
                name
            )
            for name in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in sum_cols),
    )

    range_window = Window.partitionBy(_RANGE_COL, *group_cols).orderBy(
        F.desc(_IS_CARRY_COL), *order_by
    )
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_exprs = {
        f"running_{name}": F.sum(name).over(running_window) for name in sum_cols
    }
    total_exprs |= {
        f"total_{name}": F.max(f"total_{name}").over(running_window)
        for name in sum_cols
    }
    partitioned_df = union_all([ranged_df, carry_df]).repartitionById(
        max(ranged_df.rdd.getNumPartitions(), 1), _RANGE_COL
    )
    totals_df = partitioned_df.withColumns(total_exprs).filter(
        F.col(_IS_CARRY_COL).isNull()
    )
    return totals_df.select(*map(quoted, df.columns), *total_exprs)


def add_group_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the 1-based row number within each group (`place`), the `group_size`, and running totals of `sum_cols`."""
    totals_df = add_running_totals(
        df.withColumn("_row", F.lit(1)), group_cols, order_by, ["_row", *sum_cols]
    )
    return totals_df.withColumnsRenamed(
        {"running__row": "place", "total__row": "group_size"}
    ).drop("_row")


def global_row_number(*order_by: Column | str) -> Column:
    """Return a 1-based row number. Runs in one task, so is meant for reports with a row per model, scorer or feature."""
    return F.row_number().over(Window.orderBy(*order_by))
