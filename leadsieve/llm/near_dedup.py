"""Near-duplicate detection: ProbMinHash LSH generates candidates, and exact probability Jaccard verifies them.

The algorithm neither materializes all pairs in a bucket nor caps bucket sizes:

1. Identical texts are deduplicated into a single node.
2. A candidate pair must collide in several bands, so each node can be pruned from its largest buckets without losing
   candidates. This filters out most texts that only share a passage.
3. Each bucket member is verified against a single pivot. This resolves buckets of two and almost all groups of near
   duplicates, regardless of their size.
4. In buckets that still contain multiple classes, texts with too much unique content to match anything are excluded.
   The rest are compared within tiles of bounded size, which emit only the edges that merge classes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.llm.batches import (
    to_list_array,
    map_slices,
    lengths_to_offsets,
    run_starts,
)
from leadsieve.llm.components import connected_components, map_to_components
from leadsieve.llm.probminhash import (
    WeightedShingles,
    compute_band_keys,
    probability_jaccard,
    compute_signatures,
)
from leadsieve.llm.tables import (
    Materializer,
    select_id_and_text,
    with_ids,
    without_ids,
    working_tables,
)
from leadsieve.operators.joins import lookup
from leadsieve.session import get_shuffle_partitions
from leadsieve.sources.scratch import stored
from leadsieve.sources.sizes import estimate_source_bytes

_EDGE_DDL = "a bigint, b bigint"
_ROUNDING_TOLERANCE = 1e-9
_BYTES_PER_ROW = 256
_STORED_BYTES_PER_SHINGLE_SHARD = 8 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate (fewer than `agreeing_bands` of the `bands` collide) is 1 in 80,000 at
    the threshold and 1 in 20 million at similarity 0.85. `block_bytes` sets the tile size and never affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4
    agreeing_bands: int = 3
    block_bytes: int = 1 << 19


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, `class_size`, `kept` flag and number of input `rows`.

    A class is a connected component of texts that are identical or have a similarity of at least `config.threshold`.
    Its largest ID is the `class_id` and the retained document. Texts are compared in full; see `WeightedShingles` for
    how short ones are handled. Null text is treated as empty, and text without words matches only exact duplicates.
    Rows with the same ID count as one document, using the text with the greatest SHA-256. Null IDs are excluded.
    """
    texts = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    with working_tables(documents.sparkSession) as materialize:
        sketches = materialize(_compute_sketches(texts, config))
        nodes = materialize(
            sketches.groupBy("digest").agg(
                F.max("doc_id").alias("node"), F.first("buckets").alias("buckets")
            )
        )
        members = materialize(_prune_bucket_memberships(nodes, config, materialize))
        candidate_texts = with_ids(
            texts, materialize(members.selectExpr("node AS doc_id").distinct())
        )
        node_texts = materialize(
            candidate_texts.groupBy("doc_id")
            .agg(F.max_by("text", _digest()))
            .toDF("node", "text")
        )

        classes = connected_components(
            _find_pivot_edges(members, node_texts, config, materialize), materialize
        )
        merged_classes = connected_components(
            _find_remaining_edges(members, classes, node_texts, config, materialize),
            materialize,
        )

        assignments = lookup(
            sketches.drop("buckets"),
            nodes.selectExpr("digest", "node AS class"),
            ["digest"],
            "inner",
        )
        assignments = materialize(assignments.drop("digest"))
        for components in (classes, merged_classes):
            assignments = (
                assignments
                if components.isEmpty()
                else materialize(map_to_components(assignments, "class", components))
            )
        class_stats = assignments.groupBy("class").agg(
            F.max("doc_id").alias("largest_id"), F.count("*").alias("size")
        )
        return stored(
            lookup(
                assignments, materialize(class_stats.filter("size > 1")), ["class"]
            ).selectExpr(
                "doc_id",
                "coalesce(largest_id, doc_id) AS class_id",
                "coalesce(size, 1) AS class_size",
                "doc_id = coalesce(largest_id, doc_id) AS kept",
                "rows",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `find_near_duplicates` class. Rows with a null ID are all kept."""
    classes = find_near_duplicates(documents, config)
    unique_rows = without_ids(
        documents, stored(classes.filter("NOT kept OR rows > 1").select("doc_id"))
    )
    duplicate_ids = classes.filter("kept AND rows > 1")
    if duplicate_ids.isEmpty():
        return unique_rows
    versions = with_ids(documents, duplicate_ids).select(
        "doc_id", F.struct("*").alias("row"), _digest()
    )
    return unique_rows.union(
        versions.groupBy("doc_id")
        .agg(F.max_by("row", "digest").alias("row"))
        .select("row.*")
    )


def _digest() -> Column:
    return F.expr("unhex(sha2(coalesce(string(text), ''), 256)) AS digest")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's `doc_id`, `rows`, `digest` and LSH `buckets` (one per band)."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = WeightedShingles.of(batch["text"], config.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(shingle_sets, config.bands * config.band_size),
            config.bands,
        )
        has_words = np.diff(shingle_sets.offsets) > 0
        buckets = to_list_array(
            lengths_to_offsets(has_words * config.bands), band_keys[has_words].ravel()
        )
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "buckets": buckets,
        }

    sketches = map_slices(
        texts.select("*", _digest()),
        sketch_batch,
        "doc_id bigint, digest binary, buckets array<bigint>",
    )
    max_by_digest = F.max(F.struct("digest", "buckets")).alias("chosen")
    return (
        sketches.groupBy("doc_id")
        .agg(F.count("*").alias("rows"), max_by_digest)
        .select("doc_id", "rows", "chosen.*")
    )


def _prune_bucket_memberships(
    nodes: DataFrame, config: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return (`node`, `bucket`) pairs for shared buckets, excluding each node's `agreeing_bands - 1` largest ones.

    All nodes rank buckets in the same order, so two nodes sharing `agreeing_bands` buckets both remain in the smallest.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(members.groupBy("bucket").count().filter("count > 1"))
    buckets_by_size = F.sort_array(
        F.collect_set(F.struct("count", "bucket")), asc=False
    )["bucket"]
    retained_buckets = F.filter(
        buckets_by_size, lambda _, index: index >= config.agreeing_bands - 1
    )
    pruned = (
        lookup(members, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(retained_buckets.alias("buckets"))
    )
    return pruned.select("node", F.explode("buckets").alias("bucket"))


def _find_pivot_edges(
    members: DataFrame,
    node_texts: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return the verified edges between each bucket member and the bucket's pivot (its smallest node ID)."""

    def verify_pairs(pairs: pa.RecordBatch) -> dict:
        node_sets, pivot_sets = (
            WeightedShingles.of(pairs[name], config.shingle_words)
            for name in ("text", "pivot_text")
        )
        similarities = np.array(
            [
                probability_jaccard(node_sets[row], pivot_sets[row])
                for row in range(len(pairs))
            ]
        )
        matches = pairs.select(["node", "pivot"]).filter(
            similarities >= config.threshold - _ROUNDING_TOLERANCE
        )
        return {"a": matches["node"], "b": matches["pivot"]}

    pivots = materialize(members.groupBy("bucket").agg(F.min("node").alias("pivot")))
    pairs = materialize(
        lookup(members, pivots, ["bucket"], "inner")
        .select("node", "pivot")
        .filter("node != pivot")
        .distinct()
    )
    with_pivots = lookup(
        pairs, node_texts.toDF("pivot", "pivot_text"), ["pivot"], "inner"
    )
    repartitioned = with_pivots.repartition(
        get_shuffle_partitions(members.sparkSession), "node"
    )
    return map_slices(repartitioned.join(node_texts, "node"), verify_pairs, _EDGE_DDL)


def _find_remaining_edges(
    members: DataFrame,
    classes: DataFrame,
    node_texts: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return the edges between classes that share a bucket but were not connected through its pivot.

    Buckets with the same largest class form one group, so a large class is shuffled once instead of once per band.
    """
    members = materialize(
        map_to_components(members.withColumn("class", F.col("node")), "class", classes)
    )
    class_counts = members.groupBy("bucket", "class").count()
    buckets = class_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "class"))["class"].alias("group"),
        ((F.sum("count") > 2) & (F.count("*") > 1)).alias("unsettled"),
    )
    unresolved_members = lookup(
        members, materialize(buckets.filter("unsettled")), ["bucket"], "inner"
    )
    group_members = materialize(
        unresolved_members.select("group", "node", "class").distinct()
    )
    if group_members.isEmpty():
        return group_members.selectExpr("group AS a", "class AS b")

    texts = materialize(node_texts.join(group_members, "node", "left_semi"))
    texts = materialize(
        texts.join(_find_isolated_nodes(texts, config), "node", "left_anti")
    )
    member_sizes = group_members.join(
        texts.select("node", (F.octet_length("text") + _BYTES_PER_ROW).alias("bytes")),
        "node",
    )
    tiles = _partition_into_tiles(
        materialize(member_sizes), texts, config.block_bytes, materialize
    )
    return tiles.groupBy("group", "tile").applyInArrow(
        lambda tile: _find_spanning_edges(tile, config), _EDGE_DDL
    )


def _find_isolated_nodes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return nodes that cannot match any other, using a text's shared shingle weight as an upper bound on similarity."""
    num_shards = max(
        get_shuffle_partitions(texts.sparkSession),
        estimate_source_bytes(texts) // _STORED_BYTES_PER_SHINGLE_SHARD,
    )

    def deduplicate_shingles(
        shingles: np.ndarray, nodes: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Deduplicate shingles, zeroing the weight of those that occur in multiple nodes."""
        distinct_shingles, first_indices, node_counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        return (
            distinct_shingles,
            nodes[first_indices],
            weights[first_indices] * (node_counts == 1),
        )

    def shard_shingles(batch: pa.RecordBatch) -> dict:
        shingle_sets = WeightedShingles.of(batch["text"], config.shingle_words)
        columns = deduplicate_shingles(
            shingle_sets.shingles.view(np.int64),
            batch["node"].to_numpy()[shingle_sets.owners],
            shingle_sets.weights,
        )
        shard_ids = (columns[0] >> 32) * num_shards >> 32
        offsets = np.append(run_starts(shard_ids), len(shard_ids))
        shingles, nodes, weights = (
            to_list_array(offsets, column) for column in columns
        )
        return {
            "shard": shard_ids[offsets[:-1]],
            "shingles": shingles,
            "nodes": nodes,
            "weights": weights,
        }

    def sum_unique_weights(shard: pa.Table) -> pa.Table:
        columns = (
            pc.list_flatten(shard[name]).to_numpy()
            for name in ("shingles", "nodes", "weights")
        )
        _, nodes, weights = deduplicate_shingles(*columns)
        nodes, node_indices = np.unique(nodes, return_inverse=True)
        offsets = np.array([0, len(nodes)])
        return pa.table(
            {
                "node": to_list_array(offsets, nodes),
                "weight": to_list_array(offsets, np.bincount(node_indices, weights)),
            }
        )

    schema = "shard bigint, shingles array<bigint>, nodes array<bigint>, weights array<double>"
    sharded = map_slices(texts, shard_shingles, schema)
    partial_sums = sharded.groupBy("shard").applyInArrow(
        sum_unique_weights, "node array<bigint>, weight array<double>"
    )
    unique_weights = (
        partial_sums.select(F.inline(F.arrays_zip("node", "weight")))
        .groupBy("node")
        .agg(F.sum("weight").alias("weight"))
    )
    return unique_weights.filter(
        F.col("weight") > 1 - config.threshold + _ROUNDING_TOLERANCE
    ).select("node")


def _partition_into_tiles(
    members: DataFrame, texts: DataFrame, block_bytes: int, materialize: Materializer
) -> DataFrame:
    """Split each group into blocks and assign each pair of blocks a `tile`, unless both belong to the largest class."""
    is_outer = F.col("class") != F.col("group")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("bytes")).otherwise(0)) / block_bytes
        )

    num_inner = F.greatest(count_blocks(~is_outer), F.lit(1))
    block_counts = members.groupBy("group").agg(
        count_blocks(is_outer).alias("outer_blocks"), num_inner.alias("inner_blocks")
    )
    num_outer, num_inner, node_hash = (
        F.col("outer_blocks"),
        F.col("inner_blocks"),
        F.xxhash64("node"),
    )
    block = F.when(is_outer, F.pmod(node_hash, num_outer)).otherwise(
        num_outer + F.pmod(node_hash, num_inner)
    )
    paired_blocks = F.array_remove(
        F.sequence(
            F.lit(0), F.when(is_outer, num_outer + num_inner).otherwise(num_outer) - 1
        ),
        block,
    )
    tile_ids = F.transform(
        paired_blocks,
        lambda other: F.least(block, other) * (num_outer + num_inner)
        + F.greatest(block, other),
    )
    joined = lookup(
        members, materialize(block_counts.filter(num_outer > 0)), ["group"], "inner"
    ).join(texts, "node")
    return joined.select("group", F.explode(tile_ids).alias("tile"), "class", "text")


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest over the classes in one tile: at most n - 1 edges for n classes."""
    tile = tile.take(pc.sort_indices(pc.equal(tile["class"], tile["group"])))
    shingle_sets = WeightedShingles.of(
        tile["text"].combine_chunks(), config.shingle_words
    )
    distinct_shingles, codes = np.unique(shingle_sets.shingles, return_inverse=True)
    min_similarity = config.threshold - _ROUNDING_TOLERANCE
    labels = tile["class"].to_numpy().copy()
    edges = []

    for i in range(len(shingle_sets) - 1):
        if (labels[i:] == labels[i]).all():
            break
        start, end = shingle_sets.offsets[i : i + 2]
        dense_weights = np.zeros(len(distinct_shingles))
        dense_weights[codes[start:end]] = shingle_sets.weights[start:end]
        shared_weights = dense_weights[codes[end:]]
        tail_offsets = shingle_sets.offsets[i + 1 : -1] - end
        # If the shared shingles have total weights a and b in two texts, their similarity is at most ab / (a + b - ab).
        a = np.add.reduceat(shared_weights, tail_offsets)
        b = np.add.reduceat(
            shingle_sets.weights[end:] * (shared_weights > 0), tail_offsets
        )
        for j in np.flatnonzero(a * b > min_similarity * (a + b - a * b)) + i + 1:
            if (
                labels[j] != labels[i]
                and probability_jaccard(shingle_sets[i], shingle_sets[j])
                >= min_similarity
            ):
                edges.append((labels[i], labels[j]))
                labels[labels == labels[j]] = labels[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
