"""Store a corpus as a single token id stream, sorted by `doc_id`, in files of compressed bit or byte planes."""

import itertools
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.llm.batches import (
    arrow_schema,
    to_list_array,
    lengths_to_offsets,
    run_starts,
)
from leadsieve.llm.planes import PlaneLayout, PlaneReader, PlaneWriter
from leadsieve.llm.shards import (
    Folder,
    StagedFile,
    read_manifest,
    read_shards,
    partition_by_range,
    write_shards,
)
from leadsieve.llm.tables import select_id_and_text, working_tables
from leadsieve.llm.tokenizing import TextEncoder
from leadsieve.operators.ranking import add_running_totals

_SORT_KEY = ("doc_id", "text_hash")
_DOCUMENT_DDL = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, file string, ids array<bigint>"

# Capped because each file's document index is built in memory.
_MAX_DOCUMENTS_PER_FILE = 500_000
_BYTES_PER_ROW = 32
_READ_BATCH_IDS = 1 << 20


def write_tokens(
    documents: DataFrame,
    location: str,
    tokenizer_path: str | Path,
    eos_id: int,
    *,
    plane_bits: int = 8,
    block_ids: int = 1 << 18,
    file_ids: int = 1 << 28,
    range_bytes: int | None = None,
) -> DataFrame:
    """Encode each full text with a `tokenizers` file, append `eos_id`, write the ids and return the file manifest.

    A file is closed after the document that brings it to `file_ids` ids; see `leadsieve.llm.planes` for the format.
    Texts are range-partitioned by document id in a single shuffle and encoded by the task that writes them.

    A null or empty text is written as just the EOS id, and a long text spans as many blocks as needed. Every row is
    written, including duplicates. Null document ids sort first, and rows with the same id are ordered by a hash of
    their text.
    """
    encoder = TextEncoder(tokenizer_path)
    layout = PlaneLayout(
        plane_bits,
        -(-max(encoder.largest_id, eos_id).bit_length() // plane_bits),
        block_ids,
    )
    eos_suffix = np.array([eos_id], np.uint32)
    # Workers reuse broadcast values across tasks, so this dict caches each worker's first encoder and its word cache.
    worker_cache = documents.sparkSession.sparkContext.broadcast({})

    def write_range(folder: Folder, rows: Iterator[dict]) -> Iterator[dict]:
        encode = worker_cache.value.setdefault("encoder", encoder).encode
        for file_index, first_row in enumerate(rows):
            with StagedFile(folder, first_row["range"], file_index, ".planes") as file:
                writer = PlaneWriter(file, layout)
                for row in itertools.chain([first_row], rows):
                    writer.add(
                        row["doc_id"], np.concatenate([encode(row["text"]), eos_suffix])
                    )
                    if (
                        writer.tokens >= file_ids
                        or len(writer.documents) >= _MAX_DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
            yield file.manifest_entry() | {
                "documents": len(writer.documents),
                "tokens": writer.tokens,
            }

    texts = select_id_and_text(documents).withColumn("text_hash", F.xxhash64("text"))
    with working_tables(documents.sparkSession) as materialize:
        sizes = materialize(
            texts.select(
                *_SORT_KEY, (F.octet_length("text") + _BYTES_PER_ROW).alias("bytes")
            )
        )
        sorted_texts = partition_by_range(
            texts, _SORT_KEY, sizes, range_bytes
        ).sortWithinPartitions(*_SORT_KEY)
    return write_shards(
        sorted_texts.drop("text_hash"),
        location,
        write_range,
        "documents bigint, tokens bigint",
    )


def read_tokens(
    spark: SparkSession, location: str, *, with_ids: bool = True
) -> DataFrame:
    """Decode the plane files committed by `write_tokens` into one row per document.

    `start` is the document's offset in the full stream. `n_tokens`, `ids` and `ids_crc32` (the checksum of the ids
    as little-endian 32-bit integers) all include the EOS id. If `with_ids` is false, the `ids` column is null.
    """
    schema = arrow_schema(_DOCUMENT_DDL)

    def read_file(file: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
        reader = PlaneReader(file)
        starts = lengths_to_offsets(reader.documents["n_tokens"])
        for first, end in itertools.pairwise(
            [*run_starts(starts[:-1] // _READ_BATCH_IDS), len(reader.documents)]
        ):
            documents, offsets = (
                reader.documents[first:end],
                starts[first : end + 1] - starts[first],
            )
            ids = reader.read(starts[first], starts[end]).astype("<u4", copy=False)
            columns = {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": starts[first:end] + entry["running_tokens"] - entry["tokens"],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[begin:stop])
                    for begin, stop in itertools.pairwise(offsets)
                ],
                "file": [entry["file"]] * len(documents),
                "ids": (
                    to_list_array(offsets, ids.astype(np.int64))
                    if with_ids
                    else [None] * len(documents)
                ),
            }
            yield pa.RecordBatch.from_pydict(columns, schema)

    manifest = add_running_totals(
        read_manifest(spark, location), [], ["file"], ["tokens"]
    )
    return read_shards(manifest, location, read_file, _DOCUMENT_DDL)
