"""Test that joins, running totals and deduplication are correct and distribute hot keys across tasks."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsieve.operators import audits, conversion, repeats
from leadsieve.operators.joins import frequent_keys, lookup, split_by_key_bitmap
from leadsieve.operators.ranking import add_running_totals, add_group_ranks
from leadsieve.operators.repeats import count_by_fingerprint
from leadsieve.plans.audits import cleaning_retention
from leadsieve.plans.inputs import new_sources, past_sources
from leadsieve.rules import LABEL
from leadsieve.sources.literals import create_literal_df
from leadsieve.sources.scratch import stored
from leadsieve.sources.sizes import fits_broadcast, source_fits_broadcast
from tests import made_up
from tests.comparing import assert_rows, collect_rows


def get_largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def count_shuffle_records(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written. Adaptive execution must be disabled."""

    def count_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def skewed_rows(spark):
    return stored(
        spark.range(6_000).selectExpr(
            "CASE WHEN id % 2 = 0 THEN 7 WHEN id > 9 THEN id END AS key", "id"
        )
    )


@pytest.fixture(scope="module")
def names(spark):
    return stored(
        spark.range(9_000).selectExpr("int(id / 2) AS key", "string(id) AS name")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed_rows, names, how):
    assert_rows(
        lookup(skewed_rows, names, ["key"], how),
        collect_rows(skewed_rows.join(names, "key", how)),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("condition", ["true", "key != 7"])
def test_distinct_lookup_deduplicates_with_or_without_hot_key(
    skewed_rows, names, condition
):
    df = skewed_rows.filter(condition)
    assert_rows(
        lookup(df.union(df), names, ["key"], distinct=True),
        collect_rows(df.join(names, "key", "left")),
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_distributes_hot_key_across_tasks(skewed_rows, names):
    assert get_largest_task_share(skewed_rows.join(names, "key", "left")) > 0.5
    assert get_largest_task_share(lookup(skewed_rows, names, ["key"])) < 0.2


@pytest.mark.usefixtures("as_if_large")
def test_inner_lookup_distributes_hot_key_in_lookup_table(skewed_rows, names):
    joined_df = lookup(names, skewed_rows, ["key"], "inner", table_keys=skewed_rows)
    assert_rows(joined_df, collect_rows(names.join(skewed_rows, "key")))
    assert get_largest_task_share(joined_df) < 0.25

    left_df = skewed_rows.filter("id < 100")
    right_df = skewed_rows.filter("id < 200").toDF("key", "other")
    assert_rows(
        lookup(left_df, right_df, ["key"], "inner", table_keys=right_df),
        collect_rows(left_df.join(right_df, "key")),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "sources"),
    [("lesson_orders", past_sources), ("incoming_orders", new_sources)],
)
def test_duplicates_of_hot_order_do_not_fan_out_links(
    spark, dirty_folder, dirty_tables, configure, tmp_path, name, sources
):
    hot_order_id = sources(spark, dirty_folder).order_ids.first().id
    links, orders = dirty_tables["suitable_teachers"], dirty_tables[name]
    hot_links = [
        {"teacher_id": i, "order_id": hot_order_id, "enable_assign": 1}
        for i in range(len(links) // 2)
    ]
    links = pa.concat_tables([links, pa.Table.from_pylist(hot_links, links.schema)])
    tables = dirty_tables | {"suitable_teachers": links}
    versions = orders.filter(pc.field("id") == hot_order_id)
    duplicated_tables = tables | {
        name: pa.concat_tables([orders, *[versions] * (len(orders) // len(versions))])
    }

    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "200")
    baseline_count, count_with_duplicates = (
        count_shuffle_records(
            sources(spark, made_up.write_export(tmp_path / label, export)).offers()
        )
        for label, export in (("plain", tables), ("repeated", duplicated_tables))
    )
    assert 0 < count_with_duplicates < 2 * baseline_count


def test_salted_key_count_scales_with_shuffle_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "400")
    assert (
        len(
            frequent_keys(
                stored(spark.range(30_000).selectExpr("id % 300 AS key")), ["key"]
            )
        )
        == 300
    )


def test_lookup_broadcasts_only_within_threshold(skewed_rows, names, configure, capsys):
    lookup(skewed_rows, names, ["key"]).explain()
    assert "Broadcast" in capsys.readouterr().out
    configure("spark.sql.autoBroadcastJoinThreshold", "1kb")
    lookup(skewed_rows, names, ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_small_file_with_long_repeated_strings_is_not_broadcast(spark):
    notes_df = stored(
        spark.range(2_000, numPartitions=1).selectExpr(
            "id", "repeat('long ', 2000) AS note"
        )
    )
    assert source_fits_broadcast(notes_df) and fits_broadcast(notes_df.select("id"))
    assert not fits_broadcast(notes_df)


def test_key_bitmap_filters_most_unmatched_rows_without_false_negatives(
    spark, configure
):
    rng = random.Random(1)
    keys = [
        -(2**63),
        2**63 - 1,
        -1,
        0,
        63,
        64,
        *(rng.randrange(-(2**40), 2**40) for _ in range(3_000)),
    ]
    df, lookup_df = (
        create_literal_df(spark, zip(values), "key bigint")
        for values in (keys, keys[:100])
    )
    for threshold, max_candidates in {
        "1kb": 300,
        "16b": len(keys),
        "-1": len(keys),
    }.items():
        configure("spark.sql.autoBroadcastJoinThreshold", threshold)
        candidates, unmatched = (
            [key for (key,) in collect_rows(split_df)]
            for split_df in split_by_key_bitmap(df, lookup_df, "key")
        )
        assert sorted(candidates + unmatched) == sorted(keys)
        assert set(keys[:100]) <= set(candidates) and len(candidates) <= max_candidates


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["big", "big", "big", "small", None]), step, rng.randint(-3, 9))
        for step in range(800)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        running_totals = list(accumulate(amount for _, _, amount in group_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]
    df = create_literal_df(spark, rows, "team string, step int, amount int")
    assert_rows(
        add_running_totals(df, ["team"], [F.desc("step")], ["amount"]), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_single_group_with_tied_scores_is_ranked_across_tasks(spark):
    ranked_df = add_group_ranks(
        spark.range(4_000).withColumn("score", F.lit(0.5)), [], [F.desc("score"), "id"]
    )
    assert_rows(ranked_df, [(i, 0.5, i + 1, 4_000) for i in range(4_000)])
    assert get_largest_task_share(ranked_df.filter("place > 0")) < 0.2


def test_fingerprints_distinguish_rows_that_collide_under_plain_hash(spark):
    variants = [
        (None, 1, "a", "b"),
        (1, None, "a", "b"),
        (1, 1, "ab", ""),
        (1, 1, "a", "b"),
        (1, 1, "ab", None),
    ]
    variants += [
        (1, 1, None, "ab"),
        (1, 1, "", "ab"),
        (None, None, None, None),
        (0, 0, "", ""),
    ]
    rows = [(1, 1, zero, *variant) for variant in variants for zero in (0.0, -0.0)]
    df = create_literal_df(
        spark, rows, "id int, `a.1` int, zero double, b int, c int, d string, e string"
    )
    assert_rows(count_by_fingerprint(df, "id"), [(1, 2)] * len(variants))


def test_word_partitions_scale_with_text_length_and_words_are_deduplicated_per_order(
    spark, monkeypatch
):
    monkeypatch.setattr(conversion, "_CHARACTERS_PER_TASK", 1_000)
    notes_df = spark.range(3_000).selectExpr(
        "least(id DIV 2, 1000) AS id", f"0 AS {LABEL}", "'call ' || id % 5 AS note"
    )
    words_df = conversion._explode_order_words(notes_df, "note")
    assert_rows(
        words_df,
        {
            (order_id, 0, word)
            for order_id, _, note in collect_rows(notes_df)
            for word in note.split()
        },
    )
    assert get_largest_task_share(words_df) < 0.15


def test_duplicate_narrow_rows_are_counted_in_small_tasks_without_skew(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(repeats, "_NARROW_ROWS_PER_TASK", 300)
    configure("spark.sql.autoBroadcastJoinThreshold", "64b")
    df = stored(
        spark.range(6_000).selectExpr(
            "IF(id < 3000, id DIV 2, NULL) AS `a.1`", "string(NULL) AS note"
        )
    )
    assert_rows(
        count_by_fingerprint(df, "`a.1`"),
        Counter(key for key, _ in collect_rows(df)).items(),
    )
    assert get_largest_task_share(count_by_fingerprint(df)) < 0.1
    configure("spark.sql.adaptive.enabled", "false")
    assert count_shuffle_records(count_by_fingerprint(df)) < 3_500


def test_links_are_aggregated_per_order_before_joining_retained_orders(
    spark, dirty_folder, monkeypatch
):
    join_keys = []

    def lookup_spy(df, *args, **kwargs):
        join_keys.extend(collect_rows(df.select("order_id")))
        return lookup(df, *args, **kwargs)

    monkeypatch.setattr(audits, "lookup", lookup_spy)
    cleaning_retention(spark, dirty_folder)
    assert max(Counter(join_keys).values()) == 2
