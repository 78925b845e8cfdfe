"""Tests for the file layout of materialized intermediate tables."""

import pytest
from pyspark.sql import functions as F

from leadsieve.llm.tables import working_tables
from tests.comparing import assert_rows


@pytest.mark.usefixtures("as_if_large")
def test_small_table_is_compacted_unless_nondeterministic(spark, configure):
    cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", str(8 * cores))
    counts_df = spark.range(200 * cores).groupBy(F.expr("id DIV 2 AS pair")).count()
    with working_tables(spark) as materialize:
        deterministic_df = materialize(counts_df)
        nondeterministic_df = materialize(
            counts_df.withColumn("serial", F.monotonically_increasing_id())
        )
        assert (
            len(deterministic_df.inputFiles())
            <= cores
            < len(nondeterministic_df.inputFiles())
        )
        assert_rows(deterministic_df, [(pair, 2) for pair in range(100 * cores)])
