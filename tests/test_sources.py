"""Test reading and writing files. The corrupt files and edge-case strings are synthetic test data."""

import csv
import gzip
import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.feather
import pytest

from leadsieve.plans import association, duplicates
from leadsieve.sources import schemas
from leadsieve.sources.csv_files import read_csv, write_csv
from leadsieve.sources.feather import FeatherError, read_feather
from leadsieve.sources.literals import create_literal_df
from leadsieve.sources.scratch import get_shared_folder, stored, temporary_folder
from leadsieve.sources.tables import input_fingerprint, read_table
from tests import made_up
from tests.comparing import assert_rows

LZ4_FRAME_MAGIC = bytes.fromhex("04224d18")


def write_feather(path: Path, table: pa.Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.feather.write_feather(table, path, compression="zstd", chunksize=50)


def test_reads_all_feather_rows_across_multiple_partitions(spark, tmp_path):
    texts = [*made_up.SAMPLE_TEXTS, None]
    rows = [
        (2**62 + n if n % 5 else None, texts[n % len(texts)], n / 7 if n % 3 else None)
        for n in range(700)
    ]
    ids, notes, shares = zip(*rows)
    table = pa.table(
        {
            "id": ids,
            "note.1": notes,
            "share": [math.nan if x is None else x for x in shares],
        }
    )
    folder = tmp_path / "an export 100%"
    for name, part in {"a": table[:650], "b": table[650:], "empty": table[:0]}.items():
        write_feather(folder / f"{name}.feather", part)

    df = read_feather(spark, str(folder), bytes_per_task=5_000)
    assert df.dtypes == [("id", "bigint"), ("note.1", "string"), ("share", "double")]
    assert df.rdd.getNumPartitions() > 3
    assert_rows(df, rows)
    assert_rows(
        read_feather(spark, str(folder / "b.feather"), ["share", "id"]),
        zip(shares[650:], ids[650:]),
    )


def test_unsupported_arrow_types_are_widened(spark, tmp_path):
    columns = {
        "code": pa.array([200], pa.uint8()),
        "kind": pa.array(["online"]).dictionary_encode(),
        "at": pa.array([datetime(2023, 3, 26, 2, 30)], pa.timestamp("ns")),
        "nothing": pa.nulls(1),
    }
    write_feather(tmp_path / "typed.feather", pa.table(columns))
    assert_rows(
        read_feather(spark, str(tmp_path)),
        [(200, "online", datetime(2023, 3, 26, 2, 30), None)],
    )


@pytest.mark.parametrize("damage", ["cut off", "emptied", "other schema"])
def test_feather_error_includes_invalid_file_name(spark, tmp_path, damage):
    write_feather(tmp_path / "good.feather", pa.table({"id": [1]}))
    invalid_file = tmp_path / "suspect.feather"
    write_feather(invalid_file, pa.table({"id": ["one"]}))
    if damage != "other schema":
        invalid_file.write_bytes(
            invalid_file.read_bytes()[: 40 if damage == "cut off" else 0]
        )
    with pytest.raises(FeatherError, match="suspect.feather"):
        read_feather(spark, str(tmp_path))


def test_csv_round_trips_special_characters_in_standard_format(spark, tmp_path):
    texts = [
        *made_up.SAMPLE_TEXTS,
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "\r\n",
        "\r",
        "#1",
        "text",
        " ",
        "\ufeffmark",
        "null",
        "\0",
    ]
    rows = [(text, None if i % 2 else i / 3, i + 2**60) for i, text in enumerate(texts)]
    df = create_literal_df(spark, rows, "text string, share double, id bigint")
    folder = str(tmp_path / "rows")
    write_csv(df.limit(1), folder)
    write_csv(df.repartition(3), folder)

    assert_rows(read_csv(spark, folder, schema=df.schema, never_null=["text"]), rows)
    assert read_csv(spark, str(tmp_path / "absent"), folder).dtypes == df.dtypes
    written_texts = []
    for path in Path(folder).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            written_texts += [record["text"] for record in csv.DictReader(file)]
    assert sorted(written_texts) == sorted(texts)
    with pytest.raises(FileNotFoundError, match="absent"):
        read_csv(spark, str(tmp_path / "absent"))


def test_tables_are_cast_to_declared_schema(spark, tmp_path):
    raw_data = {
        "teacher_id": [7.0],
        "order_id": [1],
        "contact_result": ["007"],
        "enable_assign": [True],
    }
    made_up.add_parquet_file(
        tmp_path / "a",
        "suitable_teachers",
        pa.table(raw_data | {"enable_auto_assign": [math.nan]}),
    )
    (tmp_path / "suitable_teachers.csv").write_text(
        f"{','.join(raw_data)},enable_auto_assign\n7.0,1,007,True,\n"
    )
    for folder in (tmp_path / "a", tmp_path):
        links_df = read_table(spark, str(folder), schemas.SUITABLE_TEACHERS)
        assert dict(links_df.dtypes) == schemas.SUITABLE_TEACHERS.columns
        assert_rows(links_df, [(7, 1, "007", 1, None)])


def test_input_fingerprint_changes_when_file_is_added(spark, dirty_tables, tmp_path):
    fingerprints = set()
    for _ in range(2):
        made_up.add_parquet_file(tmp_path, "score_log", dirty_tables["score_log"])
        fingerprints |= {
            input_fingerprint(spark, str(tmp_path), schemas.SCORE_LOG) for _ in range(2)
        }
    assert len(fingerprints) == 2


def test_scratch_data_is_stored_in_shared_folder(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored(spark.range(3)).inputFiles()
    )
    with temporary_folder(spark, "trial") as folder:
        spark.range(3).write.parquet(folder)
    assert not Path(folder).exists()


@pytest.mark.parametrize("write", [stored, write_csv])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for output_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(3), str(output_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_cluster_without_shared_folder_raises_error():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_decoded_feather_table_is_cached_until_source_changes(
    spark, dirty_tables, tmp_path
):
    def read_links():
        return read_table(spark, str(tmp_path), schemas.SUITABLE_TEACHERS)

    write_feather(
        tmp_path / "suitable_teachers.feather", dirty_tables["suitable_teachers"]
    )
    assert (
        read_links().inputFiles() == read_links().inputFiles()
        and read_links().inputFiles()[0].endswith(".parquet")
    )
    write_feather(
        tmp_path / "suitable_teachers.feather", dirty_tables["suitable_teachers"][:3]
    )
    assert read_links().count() == 3


@pytest.mark.parametrize(
    "report", [duplicates.duplicate_columns, association.prune_correlated]
)
def test_column_reports_write_teachers_without_dropped_columns(
    spark, small_folder, tmp_path, report
):
    report_rows = report(spark, small_folder, output=str(tmp_path)).collect()
    output_df = spark.read.parquet(str(tmp_path))
    assert any(row.dropped for row in report_rows) and not output_df.isEmpty()
    assert {*output_df.columns, "id"} == {
        "id",
        *(row.column_name for row in report_rows if not row.dropped),
    }
