"""Test the query plan properties that the most expensive jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from leadsieve.plans import conversion, model_inputs, profiling
from leadsieve.plans.inputs import build_historical_features

pytestmark = pytest.mark.usefixtures("as_if_large")

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8_000
SPARK_DEFAULT_MAX_FIELDS = "100"


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def get_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_feature_table_uses_equi_joins_predicate_pushdown_and_column_pruning(
    spark, medium_folder, explain
):
    plan = explain(build_historical_features(spark, medium_folder))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Window|SinglePartition", plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*IsNull\(original_order_id\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*enable_assign", plan)
    assert not re.search("ReadSchema: .*(add_info|comments|information)", plan)


def test_link_deduplication_reuses_join_shuffle_without_hot_keys(
    spark, medium_folder, explain
):
    assert not re.search(
        r"Exchange hashpartitioning\(.*contact_result",
        explain(build_historical_features(spark, medium_folder)),
    )


def test_report_reads_only_required_columns(spark, small_folder, explain):
    plan = explain(conversion.conversion_by_month_and_price(spark, small_folder))
    scanned_columns = set(
        re.findall(r"(\w+):", ",".join(re.findall("ReadSchema: struct<(.*)>", plan)))
    )
    filter_columns = {
        "status_id",
        "subject_id",
        "additional_status_id",
        "original_order_id",
    }
    assert scanned_columns == {"id", "order_date", "lesson_price", *filter_columns}


@pytest.mark.parametrize(
    "job",
    [
        model_inputs.assemble_incoming_features,
        profiling.distinct_counts_approx,
        profiling.duplicate_row_stats,
    ],
)
def test_wide_table_codegen_stays_within_jit_method_size_limit(
    spark, small_folder, explain, configure, job
):
    df = job(spark, small_folder)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.codegen.maxFields", SPARK_DEFAULT_MAX_FIELDS)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
