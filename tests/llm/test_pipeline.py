"""Tests for corpus pipeline stages on synthetic cases and jobs on the sample tables. Insults are made-up words."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadsieve.llm import jobs, jobs_sql
from leadsieve.llm.tables import read_corpus_table, with_ids, without_ids
from leadsieve.sources.scratch import stored
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.llm.corpus import documents, generate_words, make_df

DDL = "doc_id bigint, text string, source string"
ITEM = " ".join(generate_words("item", 20))
CLEAN = [
    (doc_id, " ".join(generate_words(doc_id, 60 + doc_id)), "abc"[doc_id % 3])
    for doc_id in range(60)
]
TOXIC = [
    (doc_id, " ".join(generate_words(doc_id, 30)) + ". You vexwit.", "a")
    for doc_id in range(100, 130)
]
CONTAMINATED = (200, f"{' '.join(generate_words(200, 50))} {ITEM}", "b")
DUPLICATES = [
    (-1, CLEAN[0][1], "c"),
    (-2, CLEAN[1][1] + " more", "c"),
    CLEAN[2],
    (-3, "", None),
]
EDGE_CASE_ROWS = [
    (300, None, None),
    (None, "without an id", "a"),
    (301, " ".join(generate_words("long", 50_000)), "long"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], int(row in TOXIC)) for row in CLEAN + TOXIC[:-3]]
    tables = {
        "documents": make_df(
            spark, [*CLEAN, *TOXIC, CONTAMINATED, *DUPLICATES, *EDGE_CASE_ROWS], DDL
        ),
        "labels": make_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": make_df(
            spark, [(9, ITEM), (10, ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_rows(spark, folder):
    docs_df = read_corpus_table(spark, folder, "documents")
    stage_rows = {}
    *transform_stages, (_, write) = corpus_pipeline.STAGES
    for name, stage in transform_stages:
        result_df = stored(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, stage_rows[name] = result_df, Counter(
            collect_rows(result_df.select("doc_id", "text", "source"))
        )

    assert stage_rows["toxicity"] == Counter(
        [*CLEAN, CONTAMINATED, *DUPLICATES, *EDGE_CASE_ROWS]
    )
    assert stage_rows["near_dedup"] == Counter([*CLEAN, CONTAMINATED, *EDGE_CASE_ROWS])
    assert stage_rows["decontamination"] == Counter([*CLEAN, *EDGE_CASE_ROWS])
    assert (
        stage_rows["mixing"].keys() <= stage_rows["decontamination"].keys()
        and max(stage_rows["mixing"].values()) == 2
    )
    assert_rows(
        write(spark, docs_df, folder).select("doc_id"),
        [row[:1] for row in stage_rows["mixing"].elements()],
    )


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, folder, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()


def test_filters_documents_by_id_above_broadcast_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "160b")
    rows = [(doc_id, "text") for doc_id in (None, *range(300))]
    ids = {None, *range(0, 300, 3)}
    ids_df = stored(make_df(spark, zip(ids), "doc_id bigint"))
    for filter_fn, is_listed in ((with_ids, True), (without_ids, False)):
        filtered_df = filter_fn(documents(spark, rows), ids_df).select("doc_id", "text")
        assert_rows(filtered_df, [row for row in rows if (row[0] in ids) == is_listed])


def test_contamination_report_hashes_item_ids_in_lexicographic_order(spark, folder):
    report_df = jobs.benchmark_contamination(spark, folder).filter("contaminated")
    expected = (200, 70, 20, 2, hashlib.sha256(b"10,9").hexdigest())
    assert_rows(
        report_df.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256"),
        [expected],
    )


def test_jobs_match_reference_sql_on_sample_data(spark, medium_folder):
    assert_matches_sql(
        jobs.exact_duplicate_groups(spark, medium_folder),
        medium_folder,
        jobs_sql.EXACT_DUPLICATES_SQL,
    )
    records_df = jobs.warc_round_trip(spark, medium_folder).drop("record_id", "file")
    assert_matches_sql(records_df, medium_folder, jobs_sql.WARC_RECORDS_SQL)


def test_toxicity_accuracy_on_held_out_sample_documents(spark, medium_folder):
    held_out_df = jobs.toxicity_scores(spark, medium_folder).filter("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, medium_folder, "labels"), "doc_id"
    )
    recall_by_label = dict(
        collect_rows(
            labelled_df.groupBy("toxic").agg(F.expr("avg(int(predicted = toxic))"))
        )
    )
    assert recall_by_label[0] > 0.95 and recall_by_label[1] > 0.6
