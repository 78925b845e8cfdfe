"""Running NumPy code over texts in slices of bounded size, however large Spark's Arrow batches are."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Working arrays take some tens of times the bytes of their texts.
_SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have the session send texts to Python a few megabytes at a time, unless its owner has chosen a size.

    Spark's default is 64 MB, of which the JVM and the worker each hold several copies outside the heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a Spark schema. It needs the session, so tasks cannot call it."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces that hold a megabyte of text and one more row at most. No text is cut."""
    for batch in batches:
        sizes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        firsts = run_starts((np.cumsum(sizes) - sizes) // _SLICE_BYTES)
        for first, end in itertools.pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)
    # Workers outlive their tasks, and allocators would hold on to the most that any of them needed.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one by one."""
    return itertools.chain.from_iterable(
        piece.to_pylist() for piece in iter_slices(batches)
    )


def map_slices(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Mapping], ddl: str
) -> DataFrame:
    """Apply `work`, which returns the columns of `ddl` by name, to every slice of the rows."""
    limit_arrow_batch_size(rows.sparkSession)
    schema = arrow_schema(ddl)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in iter_slices(batches):
            yield pa.RecordBatch.from_pydict(work(piece), schema)

    run.__name__ = work.__name__
    return rows.mapInArrow(run, ddl)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of 31-bit numbers, in ascending order."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[run_starts(pairs)]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(firsts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The values as a column of arrays that are cut at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
