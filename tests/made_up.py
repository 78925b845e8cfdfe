"""Small synthetic test tables. All rows and texts are fictional, and the malformed ones are intentional."""

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.feather
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadsieve.sources import schemas
from leadsieve.sources.schemas import Table

SAMPLE_TEXTS = (
    "Подготовка к ЕГЭ, 11 класс",
    "подготовка к егэ",
    "Раздел: алгебра; ЦЕЛЬ:\u00a0сдать  ОГЭ \r\nуровень:;Уровень: средний; цель: другая",
    "пожелания: онлайн: вечером\nученик : 7 класс;без двоеточия",
    'он сказал "да", потом \\ нет',
    "ёлка_елка 🙂 ok",
    " outer spaces ",
    "line\nfeed\rand return",
    "не заполнено",
    "...",
    "",
    "слово " * 3_000 + "конец",
)

SAMPLE_DATES = (
    "2021-09-01",
    "2022-02-28 23:59:59.999999",
    "2023-03-26 02:30:00",
    "2020-02-29 00:00:00.5",
    "2023-02-30",
    "0000-00-00 00:00:00",
    "2023-05-01T10:00:00",
    "2023-05-01 24:00:00",
    "2023-05-01\n",
    "2023",
    "",
)

SAMPLE_JSON_BODIES = (
    json.dumps({"suitableTeachers": [{"id": 1}]}),
    ' {"suitableTeachers": null} ',
    '{"suitable\\u0054eachers": 1}',
    '{"data": {"suitableTeachers": []}}',
    '{"suitableTeachers": [1, 2',
    "{'suitableTeachers': []}",
    '["suitableTeachers"]',
    "",
    None,
)

_VALUES_BY_TYPE = {
    "bigint": (0, 1, 1, 2, 2, 3, 7, 60, 127, 128, -129, 2**40),
    "int": (0, 1),
    "double": (
        0.0,
        -0.0,
        0.1,
        1.5,
        499.0,
        500.0,
        1500.0,
        3000.0,
        3000.5,
        -20.0,
        1e9,
        math.nan,
    ),
    "string": SAMPLE_TEXTS,
}

HOT_ORDER, HOT_TEACHER = 1, 1


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling omitted columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def make_dataframe(spark: SparkSession, table: Table, *rows: Mapping) -> DataFrame:
    """Build a DataFrame conformed to the table's schema, as a job would read it."""
    return table.conform(
        spark.createDataFrame(
            make_arrow_table(table, rows), StructType.fromDDL(table.ddl)
        )
    )


def add_parquet_file(folder: Path, table_name: str, arrow_table: pa.Table) -> None:
    """Add one Parquet part file to the named table under `folder`."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def add_feather_file(folder: Path, table_name: str, arrow_table: pa.Table) -> None:
    """Add one Feather part file to the named table under `folder`."""
    table_dir = folder / f"{table_name}.feather"
    table_dir.mkdir(parents=True, exist_ok=True)
    pyarrow.feather.write_feather(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.feather"
    )


def write_export(folder: Path, tables: Mapping[str, pa.Table], files: int = 2) -> str:
    """Write each table as a directory of Parquet files and return the export's root path."""
    for name, arrow_table in tables.items():
        for part in split_table(arrow_table, files):
            add_parquet_file(folder, name, part)
    return str(folder)


def write_static_tables(folder: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write only the tables that stay static while orders are streamed."""
    return write_export(
        folder, {name: tables[name] for name in ("teachers_info", "suitable_teachers")}
    )


def split_table(arrow_table: pa.Table, num_parts: int) -> list[pa.Table]:
    """Split an Arrow table into `num_parts` consecutive slices."""
    part_size = math.ceil(arrow_table.num_rows / num_parts)
    return [
        arrow_table.slice(index * part_size, part_size) for index in range(num_parts)
    ]


def generate_random_tree(
    rng: random.Random, thresholds: Mapping[str, tuple[float, ...]], max_depth: int
) -> list[dict]:
    """Generate the nodes of a random tree up to `max_depth`. A path may split on the same feature more than once."""
    nodes = []

    def add_node(levels: int) -> int:
        node_index, node = len(nodes), {}
        nodes.append(node)
        if levels == 0 or (levels < max_depth and rng.random() < 0.2):
            node.update(leaf_value=rng.uniform(-1, 1), cover=rng.randint(1, 50))
        else:
            feature = rng.choice(list(thresholds))
            left = add_node(levels - 1)
            right = add_node(levels - 1)
            node.update(
                feature=feature,
                threshold=rng.choice(thresholds[feature]),
                left_child=left,
                right_child=right,
            )
            node.update(cover=nodes[left]["cover"] + nodes[right]["cover"])
        return node_index

    add_node(max_depth)
    return nodes


def generate_dirty_export(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all input tables with nulls, NaN, duplicates, conflicting versions, cycles and orphaned ids.

    The data is skewed: hot keys account for about a third of the rows.
    """
    rng = random.Random(seed)
    start = datetime(2024, 1, 30)

    def choice_or_null(*values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def sample_id(hot_key: int, ids: range) -> int:
        return hot_key if rng.random() < 1 / 3 else rng.choice(ids)

    def make_row(table: Table) -> dict:
        return {
            name: choice_or_null(
                *(SAMPLE_DATES if "date" in name else _VALUES_BY_TYPE[sql_type])
            )
            for name, sql_type in table.columns.items()
            if sql_type in _VALUES_BY_TYPE
        }

    def make_order(order_id: int, ids: range) -> dict:
        return make_row(schemas.LESSON_ORDERS) | {
            "id": order_id,
            "original_order_id": (
                sample_id(HOT_ORDER, ids) if rng.random() < 0.5 else None
            ),
            "status_id": choice_or_null(1, 2, 4, 5, 6, 13, 15, 16, 16, 17),
            "subject_id": choice_or_null(1, 2, 3, 36, 36, 37),
            "additional_status_id": choice_or_null(0, 1, 2, 2, 3, 3),
        }

    def with_versions(orders: list[dict]) -> list[dict]:
        edits = (
            {"comments": "edited"},
            {"coef": 2.5},
            {"purpose": None},
            {"status_id": 6},
            {"original_order_id": 2},
        )
        return orders + [
            row | rng.choice(edits) for row in rng.choices(orders, k=len(orders) // 4)
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
        return rng.sample(all_rows, len(all_rows))

    history_ids = range(-20, 220)
    incoming_ids = range(200, 290)
    teacher_ids = range(1, 31)
    history = [make_order(order_id, history_ids) for order_id in history_ids[:-10]]
    history += [
        {"id": HOT_ORDER},
        {"id": 1_000, "original_order_id": 1_000},
        {"id": 2**60 + 1},
    ]
    history += [
        {"id": 2_000 + i, "original_order_id": 2_000 + i - 1 if i else HOT_ORDER}
        for i in range(9)
    ]
    history += [
        {"id": 3_000 + i, "original_order_id": 3_000 + (i + 1) % 3} for i in range(4)
    ]
    incoming = with_versions(
        [make_order(order_id, incoming_ids) for order_id in incoming_ids]
    )
    incoming = [
        row | {"received_at": start + timedelta(days=rng.randrange(4))}
        for row in incoming + incoming[:20]
    ]

    def make_link() -> dict:
        return {
            "order_id": sample_id(HOT_ORDER, range(10, 300)),
            "teacher_id": sample_id(HOT_TEACHER, teacher_ids),
        }

    links = [make_row(schemas.SUITABLE_TEACHERS) | make_link() for _ in range(1_200)]
    teachers = [
        make_row(schemas.TEACHERS) | {"id": teacher_id, "partner_id": None}
        for teacher_id in teacher_ids[:-3]
    ]
    teachers = [
        row | {"registrar_id": None, "star_rating": 0.1, "is_edited": row["is_display"]}
        for row in teachers
    ]

    def make_log_row(scorer: str, score: float | None, status: int | None) -> dict:
        scored_at = start + timedelta(days=rng.randrange(400))
        return make_link() | {
            "scorer": scorer,
            "score": score,
            "status_id": status,
            "scored_at": scored_at,
        }

    log = [
        make_log_row("fine", choice_or_null(rng.random()), choice_or_null(1, 2, 6, 13))
        for _ in range(300)
    ]
    log += [
        make_log_row(
            "tied",
            choice_or_null(0.0, 0.5, 0.75, 1.0, math.nan),
            choice_or_null(1, 5, 15),
        )
        for _ in range(200)
    ]
    log += [
        make_log_row("never paid", 0.25, 1),
        make_log_row("always paid", 0.75, 6),
        make_log_row("silent", None, 6),
    ]
    calls = [
        {
            "call_id": i,
            "received_at": start + timedelta(hours=5 * i),
            "body": rng.choice(SAMPLE_JSON_BODIES),
        }
        for i in range(60)
    ]
    thresholds = {
        "coef": (0.1, 500.0),
        "source_id": (1.0, 2.5),
        "rating": (0.0, 1500.0),
        "has_photo": (0.5,),
    }
    trees = [
        {"tree_id": depth, "nodes": generate_random_tree(rng, thresholds, depth)}
        for depth in range(5)
    ]

    teacher_table = make_arrow_table(schemas.TEACHERS, with_duplicates(teachers))
    for name, values in {
        "rating.1": teacher_table["rating"],
        "review_num__1": teacher_table["review_num"].cast(pa.float64()),
        "sex__1": teacher_table["area_id"].fill_null(5),
    }.items():
        teacher_table = teacher_table.append_column(name, values)
    return {
        "lesson_orders": make_arrow_table(
            schemas.LESSON_ORDERS, with_duplicates(with_versions(history))
        ),
        "incoming_orders": make_arrow_table(
            schemas.ORDER_DELIVERIES, with_duplicates(incoming)
        ),
        "teachers_info": teacher_table,
        "suitable_teachers": make_arrow_table(
            schemas.SUITABLE_TEACHERS, with_duplicates(links)
        ),
        "preferred_teachers": make_arrow_table(
            schemas.PREFERRED_TEACHERS,
            with_duplicates([make_link() for _ in range(60)]),
        ),
        "score_log": make_arrow_table(schemas.SCORE_LOG, with_duplicates(log)),
        "predict_calls": make_arrow_table(
            schemas.PREDICT_CALLS, with_duplicates(calls)
        ),
        "stored_trees": make_arrow_table(schemas.STORED_TREES, trees),
    }
