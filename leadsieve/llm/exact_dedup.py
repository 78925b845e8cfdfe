"""Exact deduplication: find candidates by counting fingerprints in quotient filters, then verify by comparing bytes."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.llm.batches import run_starts
from leadsieve.llm.quotient_filter import QuotientFilter
from leadsieve.llm.tables import select_id_and_text
from leadsieve.operators.joins import lookup, split_by_key_bitmap
from leadsieve.session import get_shuffle_partitions
from leadsieve.sources.scratch import stored
from leadsieve.sources.sizes import source_fits_broadcast

# Approximate limit on the fingerprints a task holds in memory while building or merging filters.
_MAX_IN_MEMORY_FINGERPRINTS = 1 << 20


def find_exact_duplicates(documents: DataFrame, *, spare_bits: int = 12) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row, keeping the largest id per text.

    Each partition counts its fingerprints in one filter per shard of the fingerprint space, and the filters are merged
    by shard, so only a few bytes per document are shuffled. Only texts whose fingerprint occurs more than once are then
    grouped by their bytes; the false positive rate for unique texts is about `2 ** -spare_bits`. Both steps combine
    duplicates map-side, so groups can be of any size.

    Null text is treated as empty, and long text is compared in full. A null id sorts before all other ids.
    Duplicate rows count towards `group_size`, and every row in a group whose id equals `keep_id` is marked `kept`.
    """
    texts = select_id_and_text(documents).withColumn("text_hash", F.xxhash64("text"))
    digests = stored(
        texts.select("doc_id", "text_hash", F.sha2("text", 256).alias("text_sha256"))
    )

    row_count = digests.count()
    shard_bits = max(
        row_count // _MAX_IN_MEMORY_FINGERPRINTS,
        get_shuffle_partitions(documents.sparkSession) - 1,
    ).bit_length()
    filter_bits = min(
        max((row_count >> shard_bits).bit_length() + spare_bits, 2), 62 - shard_bits
    )
    fingerprint = F.shiftrightunsigned(
        "text_hash", 64 - shard_bits - filter_bits
    ).alias("fingerprint")
    duplicate_fingerprints = stored(
        _find_duplicate_fingerprints(digests.select(fingerprint), filter_bits)
    )

    groups = stored(_group_duplicate_texts(texts, fingerprint, duplicate_fingerprints))
    return lookup(digests.drop("text_hash"), groups, ["text_sha256"]).selectExpr(
        "doc_id",
        "coalesce(largest_id, doc_id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "doc_id <=> coalesce(largest_id, doc_id) AS kept",
        "text_sha256",
    )


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, filter_bits: int
) -> DataFrame:
    """Return the fingerprints that occur more than once. The bits above `filter_bits` are the shard id."""

    def build_shard_filters(buffer: list[np.ndarray]) -> pa.RecordBatch:
        distinct, counts = np.unique(np.concatenate(buffer), return_counts=True)
        shards, low_bits = np.divmod(distinct, 1 << filter_bits)
        starts = run_starts(shards)
        filters = [
            QuotientFilter.from_sorted(
                low_bits[start:end], counts[start:end], filter_bits
            ).to_bytes()
            for start, end in itertools.pairwise([*starts, len(distinct)])
        ]
        return pa.record_batch({"shard": shards[starts], "filter": filters})

    def build_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch["fingerprint"].to_numpy())
            if sum(map(len, buffer)) >= _MAX_IN_MEMORY_FINGERPRINTS:
                yield build_shard_filters(buffer)
                buffer = []
        if buffer:
            yield build_shard_filters(buffer)

    def merge_filters(shard: pa.Table) -> pa.Table:
        merged = QuotientFilter.merge(
            map(QuotientFilter.from_bytes, shard["filter"].to_pylist()), filter_bits
        )
        low_bits, counts = merged.items()
        return pa.table(
            {
                "fingerprint": shard["shard"][0].as_py() << filter_bits
                | low_bits[counts > 1]
            }
        )

    filters = fingerprints.mapInArrow(build_filters, "shard bigint, filter binary")
    return filters.groupBy("shard").applyInArrow(merge_filters, "fingerprint bigint")


def _group_duplicate_texts(
    texts: DataFrame, fingerprint: Column, duplicate_fingerprints: DataFrame
) -> DataFrame:
    """Return one row per text that occurs more than once."""
    fingerprinted = texts.select("doc_id", "text", fingerprint)
    if source_fits_broadcast(duplicate_fingerprints):
        candidates = fingerprinted.join(
            F.broadcast(duplicate_fingerprints), "fingerprint", "left_semi"
        )
    else:
        candidates, _ = split_by_key_bitmap(
            fingerprinted, duplicate_fingerprints, "fingerprint"
        )
    groups = candidates.groupBy("text").agg(
        F.max("doc_id").alias("largest_id"), F.count("*").alias("copies")
    )
    return groups.filter("copies > 1").select(
        F.sha2("text", 256).alias("text_sha256"), "largest_id", "copies"
    )
